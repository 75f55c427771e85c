"""Check that sketch and sample estimates stay within their stated error bounds."""

from math import ceil, sqrt

import numpy as np
import pytest
from pyspark.sql.functions import desc, explode, lit, sequence

from dockstats.plans.estimates import sampling, sketches
from dockstats.sources import inputs
from tests.builders import at, raw_status, status_row
from tests.compare import assert_same_rows, run_sql


def assert_rank_error(row, exact: list, percentiles, max_rank_error: float) -> None:
    exact = np.sort(exact)
    for percentile in percentiles:
        estimate = row[f"p{percentile}"]
        left_index, right_index = (
            np.searchsorted(exact, estimate, side) for side in ("left", "right")
        )
        target_rank = percentile / 100 * len(exact)
        tolerance = max_rank_error * len(exact) + 1
        assert left_index < right_index
        assert left_index + 1 - tolerance <= target_rank <= right_index + tolerance


def query_values_by_group(data_dir: str, sql: str) -> dict:
    rows = [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]
    return {row[:-1]: row[-1] for row in rows}


def test_fill_percentiles(spark, any_dir):
    exact = query_values_by_group(
        any_dir,
        """SELECT feed_id, hour, list(bikes / (bikes + docks))
        FROM observations WHERE usable GROUP BY ALL""",
    )
    rows = sketches.approx_availability_quantiles(spark, any_dir).collect()
    assert len(rows) == len(exact)
    for row in rows:
        assert row.snapshots == len(exact[row[:2]])
        assert_rank_error(row, exact[row[:2]], (10, 50, 90), 0.01)


def test_freshness_percentiles(spark, any_dir):
    exact = query_values_by_group(
        any_dir,
        """SELECT date, measure, list(seconds) FROM (
            SELECT
                date,
                date_trunc('second', captured_at) AS polled,
                unnest(['arrival_delay', 'report_age']) AS measure,
                unnest([
                    date_diff('second', polled, date_trunc('second', arrived_at)),
                    epoch(timezone('America/New_York', polled))::BIGINT - last_reported
                ]) AS seconds
            FROM observations
        ) WHERE seconds >= 0 GROUP BY ALL""",
    )
    rows = sketches.approx_data_freshness(spark, any_dir).collect()
    assert len(rows) == len(exact)
    for row in rows:
        seconds = exact[row[:2]]
        assert (row.observations, row.longest) == (len(seconds), max(seconds))
        assert_rank_error(row, seconds, (50, 95, 99), 0.001)


def test_distinct_station_counts(spark, any_dir):
    exact = query_values_by_group(
        any_dir,
        """SELECT period, date_trunc(unit, date)::DATE, [
            count(*),
            count(DISTINCT station_id),
            count(DISTINCT station_id) FILTER (kind = 'empty'),
            count(DISTINCT station_id) FILTER (kind = 'full')
        ] FROM (
            SELECT *,
                unnest(['daily', 'weekly', 'monthly']) AS period,
                unnest(['day', 'week', 'month']) AS unit
            FROM observations WHERE station_id IS NOT NULL
        ) GROUP BY ALL""",
    )
    rows = sketches.approx_station_counts(spark, any_dir).collect()
    assert len(rows) == len(exact)
    for row in rows:
        snapshot_count, *station_counts = exact[row[:2]]
        assert row.snapshots == snapshot_count
        assert list(row[3:]) == pytest.approx(station_counts, rel=0.05, abs=1)


def test_separately_loaded_daily_sketches_merge_at_high_cardinality(warehouse):
    for day, first_id in (
        ("2023-04-03", 0),
        ("2023-04-04", 100_000),
        ("2023-04-04", 100_000),
    ):
        ids = explode(sequence(lit(first_id), lit(first_id + 199_999)))
        status_df = raw_status(status_row(1, f"{day} 08:00")).withColumn(
            "station_id", ids
        )
        sketches.store_station_sketches(status_df, warehouse, at(day).date())
    weekly_row = (
        sketches.estimate_distinct_stations(warehouse)
        .where("time_period = 'weekly'")
        .first()
    )
    assert (weekly_row.snapshots, weekly_row.empty_stations) == (400_000, 0)
    assert weekly_row.stations == pytest.approx(300_000, rel=0.05)


def test_stratified_sample_draws_ten_percent_of_each_stratum_uniformly(spark, any_dir):
    population = run_sql(
        any_dir,
        """SELECT feed_id, station_id, date_trunc('hour', slot) AS period_start, date, hour,
            avg(bikes) AS bikes
        FROM observations WHERE station_id IS NOT NULL GROUP BY ALL""",
    ).to_pandas()
    sample = sampling.dashboard_sample(spark, any_dir).toArrow().to_pandas()
    joined = population.merge(sample, how="left", validate="one_to_one")
    matched = joined.dropna(subset="weight")
    assert len(matched) == len(sample)
    np.testing.assert_allclose(matched.avg_bikes_available, matched.bikes)
    for _, stratum in joined.groupby(["feed_id", "date"]):
        assert stratum.weight.count() == ceil(len(stratum) / 10)
        assert stratum.weight.sum() == pytest.approx(len(stratum))
    for _, hour_group in joined.groupby("hour"):
        assert (
            abs(hour_group.weight.sum() - len(hour_group))
            <= 4 * sqrt(len(population)) + 20
        )


def test_sample_does_not_depend_on_row_order(spark, odd_dir):
    status_df = inputs.raw_status(spark, odd_dir)
    shuffled_df = status_df.repartition(5, "capture_id").sortWithinPartitions(
        desc("arrived_at")
    )
    assert_same_rows(
        sampling.sample_station_hours(status_df),
        sampling.sample_station_hours(shuffled_df),
    )
