"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from dockstats.operators import documents, skew
from dockstats.operators.hourly import station_hours
from dockstats.operators.status import readings
from dockstats.plans.dashboard import overview, scorecard
from dockstats.plans.geography import neighbours
from dockstats.plans.pipeline import archive, ingest, retention
from dockstats.plans.planning import demand
from dockstats.plans.quality import completeness, duplicates
from dockstats.plans.steps import averaging, casting
from dockstats.plans.usage import flows, service
from dockstats.session import settings_applied
from dockstats.sources import inputs
from dockstats.sources.scratch import materialize
from dockstats.sources.tables import Table
from tests.builders import at, raw_status, series, status_row, values, write_data_dir
from tests.plans import get_physical_plan

# Shrink the target partition size so that small inputs are written like large ones.
SMALL_PARTITIONS_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}


def count_shuffles(plan: str) -> int:
    return plan.count("Exchange hashpartitioning")


def test_hourly_means_prune_columns_and_aggregate_before_single_shuffle(
    spark, sample_dir
):
    hourly_df = station_hours(inputs.raw_status(spark, sample_dir))
    plan = get_physical_plan(
        hourly_df.select("station_id", "period_start", "avg_bikes_available")
    )
    assert (
        "struct<station_id:string,num_bikes_available:bigint,date:string,hour:string>"
        in plan
    )
    assert count_shuffles(plan) == 1 and plan.index("Exchange") < plan.index(
        "partial_avg"
    )


def test_hot_key_is_deduplicated_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(readings(inputs.raw_status(spark, sample_dir)))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        completeness.frozen_stations,
        flows.daily_stock_needs,
        flows.rebalancing_events,
        flows.station_flows,
        service.station_uptime,
        service.stockout_episodes,
    ],
)
def test_time_series_queries_reuse_station_partitioning(spark, sample_dir, query):
    plan = get_physical_plan(query(spark, sample_dir))
    assert count_shuffles(plan) == 2 and plan.count("FileScan") == 1


def test_date_filters_are_pushed_down_to_parquet(spark, sample_dir):
    key_filter_plan = get_physical_plan(casting.scan_day_files(spark, sample_dir))
    assert (
        "GreaterThanOrEqual(snapshot_key,20230403), LessThan(snapshot_key,20230404)"
        in key_filter_plan
    )
    assert (
        get_physical_plan(overview.station_drilldown(spark, sample_dir)).count(
            "In(date, [2023-03-27"
        )
        == 2
    )


def test_payload_is_parsed_once_in_the_jvm(spark, sample_dir):
    validated_df = documents.validate_documents(
        inputs.status_feed(spark, sample_dir), documents.STATUS
    )
    plan = get_physical_plan(
        documents.get_latest_snapshots(validated_df, documents.STATUS)
    )
    assert plan.count("parseJson") == 1 and "Python" not in plan


def test_top_ten_avoids_global_sort(spark, sample_dir):
    plan = get_physical_plan(scorecard.high_usage_stations(spark, sample_dir))
    assert "TakeOrderedAndProject(limit=10" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "query",
    [
        averaging.project_availability,
        duplicates.duplicate_station_candidates,
        neighbours.nearest_charging_station,
        neighbours.neighbour_correlation,
    ],
)
def test_large_inputs_use_equi_joins_and_broadcast_only_top_n_rows(
    spark, sample_dir, query
):
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(query(spark, sample_dir))
    assert "Cartesian" not in plan and "NestedLoop" not in plan
    top_n_broadcasts = re.findall(
        r"BroadcastExchange.*\n(?:.*Filter.*\n)?.*TakeOrderedAndProject", plan
    )
    assert len(top_n_broadcasts) == plan.count("BroadcastExchange")


@pytest.fixture
def write_plans(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of the latest write to each table."""
    plans, original_write = {}, Table._write

    def capture_plan_and_write(table, df, mode):
        plans[table.spec.name] = get_physical_plan(df)
        original_write(table, df, mode)

    monkeypatch.setattr(Table, "_write", capture_plan_and_write)
    return plans


@pytest.mark.parametrize("copies", [100, 1_100_000])
def test_compaction_shuffles_full_rows_once(spark, warehouse, write_plans, copies):
    entries_df = spark.range(-copies, 400_000, 1, 4).selectExpr(
        "greatest(id, 0) div 4 AS capture_id", "int(greatest(id, 0) % 4) AS entry_no"
    )
    template_df = raw_status(status_row(1, "2023-04-02 08:00", status=None)).drop(
        *entries_df.columns
    )
    status_df = materialize(entries_df.crossJoin(template_df))
    with settings_applied(spark, SMALL_PARTITIONS_CONF):
        totals_df = archive.compact(status_df, warehouse)
    assert write_plans[archive.COMPACTED_STATUS.name].count("Exchange") == 1
    assert values(totals_df, *totals_df.columns[2:]) == [
        (400_000 + copies, 400_000, 100_000, 1_200_000)
    ]


def test_expiring_many_snapshots_uses_broadcast_join(spark, warehouse, write_plans):
    late_row = status_row(2, "2023-03-01 00:00", arrived_at=at("2023-04-20"))
    status_df = raw_status(*series(1, "2023-03-01 00:00", [3] * 1000), late_row)
    ingest.bootstrap_snapshot_store(status_df, documents.STATUS, warehouse, "day")
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "2k"}):
        retention.expire(warehouse, documents.STATUS, at("2023-05-01"))
    plan = write_plans["raw_status"]
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert values(
        ingest.read_stored_snapshots(warehouse, documents.STATUS), "station_id"
    ) == ["1", "2"]


@pytest.mark.parametrize(
    "query",
    [
        completeness.fill_status_gaps,
        completeness.frozen_stations,
        demand.lost_demand_estimate,
        flows.daily_stock_needs,
        service.station_uptime,
        service.stockout_episodes,
    ],
)
def test_time_series_partition_count_scales_with_input(
    spark, tmp_path, monkeypatch, query
):
    rows = [
        row
        for n in range(5)
        for row in series(n, "2023-04-02 08:00", [3, 1, 0, 0, 2] * 2)
    ]
    data_dir = write_data_dir(tmp_path, raw_status=rows)
    expected = values(query(spark, data_dir), "station_id", "*")
    input_bytes = skew.source_bytes(inputs.raw_status(spark, data_dir))
    task_bytes = input_bytes // (2 * spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(skew, "STORED_BYTES_PER_TASK", task_bytes)
    result_df = query(spark, data_dir)
    assert re.search(
        rf"hashpartitioning\(station_id#\d+, {input_bytes // task_bytes}\)",
        get_physical_plan(result_df),
    )
    assert expected and values(result_df, "station_id", "*") == expected


def simulate_large_scan(monkeypatch, df) -> int:
    """Lower the bytes per task so the scan needs more tasks than cores; return the task count."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    monkeypatch.setattr(
        skew, "STORED_BYTES_PER_TASK", skew.source_bytes(df) // (2 * cores)
    )
    return skew.estimate_partition_count(df)


def test_stock_needs_sort_only_after_repartitioning_by_input_size(
    spark, tmp_path, monkeypatch
):
    stale_rows = series(1, "2023-04-02 08:00", [9, 9, 9, 9])
    latest_rows = series(1, "2023-04-02 08:00", [3, 1, 2, 6])
    invalid_rows = [
        *series("x", "2023-04-02 08:00", [2, 1]),
        latest_rows[0] | {"hour": "x"},
    ]
    data_dir = write_data_dir(
        tmp_path, raw_status=[*latest_rows, *stale_rows, *latest_rows, *invalid_rows]
    )
    num_partitions = simulate_large_scan(
        monkeypatch, inputs.raw_status(spark, data_dir)
    )
    needs_df = flows.daily_stock_needs(spark, data_dir)
    plan = get_physical_plan(needs_df)
    assert "Sort" not in plan[plan.rindex("Exchange") :] and plan.count("FileScan") == 1
    assert (
        re.findall(r"Exchange hashpartitioning\(\S+, (\d+)\)", plan)
        == [str(num_partitions)] * 2
    )
    assert values(needs_df, "station_id", *needs_df.columns[2:]) == [(1, 3, 2, 3, 3, 1)]


def test_skewed_slot_in_large_input_is_deduplicated_before_shuffle(spark, monkeypatch):
    num_duplicates = 2 * skew.HOT_KEY_ROW_THRESHOLD
    entries_df = spark.range(-num_duplicates, 6, 1, 4).selectExpr(
        "string(greatest(id, 0) div 2) AS station_id",
        f"int(id + {num_duplicates}) AS entry_no",
        "id AS num_bikes_available",
    )
    template_df = raw_status(status_row(1, "2023-04-02 08:00")).drop(
        *entries_df.columns
    )
    status_df = materialize(entries_df.crossJoin(template_df))
    num_partitions = simulate_large_scan(monkeypatch, status_df)
    result_df = readings(status_df)
    plan = get_physical_plan(result_df)
    assert re.search(rf"hashpartitioning\(station_slot#\d+L, {num_partitions}\)", plan)
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert skew.find_hot_keys(status_df, "station_id") == ["0"]
    assert values(result_df, "station_id", "bikes") == [(0, 1), (1, 3), (2, 5)]


@pytest.mark.parametrize(
    ("shares", "tasks"), [(150, 150), (1_000, 200), (8_000, 1_000)]
)
def test_partition_count_is_capped_until_partitions_grow_large(
    monkeypatch, shares, tasks
):
    status_df = materialize(raw_status(status_row(1, "2023-04-02 08:00")))
    monkeypatch.setattr(
        skew, "source_bytes", lambda _: shares * skew.STORED_BYTES_PER_TASK
    )
    assert re.search(
        rf"hashpartitioning\(station_slot#\d+L, {tasks}\)",
        get_physical_plan(readings(status_df)),
    )
