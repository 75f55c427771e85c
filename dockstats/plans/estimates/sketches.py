"""Approximate percentiles and distinct counts from bounded-size sketches.

Each input partition builds its own sketches, and only those are shuffled and merged.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    try_subtract,
    when,
)

from dockstats import schemas
from dockstats.days import NETWORK_ZONE, Days, normalize_days
from dockstats.functions import clock, stock
from dockstats.operators.ranking import top_per_group
from dockstats.operators.status import filter_valid_station_ids, observations
from dockstats.sources import inputs
from dockstats.sources.snapshots import filter_by_row_date
from dockstats.sources.tables import TableSpec, Warehouse

_STATION_SETS = ("stations", "empty_stations", "full_stations")

# 2**14 HyperLogLog (HLL) registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14

STATION_SKETCHES = TableSpec(
    "daily_station_sketches",
    schemas.build_schema(
        date=schemas.DATE,
        snapshots=schemas.LONG,
        **dict.fromkeys(_STATION_SETS, schemas.BINARY),
    ),
    "date",
)


def _approx_percentiles(
    value: Column, percentiles: list[int], rank_error: float
) -> list[Column]:
    """Build `p<percentile>` aggregate columns with a relative rank error below `rank_error`."""
    estimates = percentile_approx(
        value, [p / 100 for p in percentiles], ceil(4 / rank_error)
    )
    return [
        estimates[i].alias(f"p{percentile}") for i, percentile in enumerate(percentiles)
    ]


def compute_fill_percentiles(raw_status: DataFrame) -> DataFrame:
    """Estimate fill ratio percentiles over usable snapshots, per network and hour of day."""
    return (
        observations(raw_status)
        .filter(stock.is_usable())
        .groupBy("feed_id", "hour")
        .agg(
            count("*").alias("snapshots"),
            *_approx_percentiles(stock.fill(), [10, 50, 90], 0.01),
        )
    )


def compute_freshness_percentiles(
    raw_status: DataFrame, time_zone: str = NETWORK_ZONE
) -> DataFrame:
    """Estimate daily 'arrival_delay' and 'report_age' percentiles in seconds, ignoring negatives."""
    captured_at = col("captured_at")
    arrived_at = col("arrived_at")
    latencies = observations(raw_status).select(
        "date",
        (clock.to_wall_seconds(arrived_at) - clock.to_wall_seconds(captured_at)).alias(
            "arrival_delay"
        ),
        try_subtract(
            clock.to_epoch_seconds(captured_at, time_zone), "last_reported"
        ).alias("report_age"),
    )
    return (
        latencies.unpivot("date", None, "measure", "seconds")
        .filter(col("seconds") >= 0)
        .groupBy("date", "measure")
        .agg(
            count("*").alias("observations"),
            F.max("seconds").alias("longest"),
            *_approx_percentiles(col("seconds"), [50, 95, 99], 0.001),
        )
    )


def store_station_sketches(
    raw_status: DataFrame, warehouse: Warehouse, days: Days = None
) -> None:
    """Overwrite the partitions for `days` with HLL sketches of reporting, empty and full stations."""
    station_id = col("station_id")
    id_exprs = (
        station_id,
        when(stock.is_empty(), station_id),
        when(stock.is_full(), station_id),
    )
    sketches = [
        hll_sketch_agg(id_expr, _SKETCH_BITS).alias(name)
        for name, id_expr in zip(_STATION_SETS, id_exprs)
    ]
    by_day = filter_valid_station_ids(
        observations(filter_by_row_date(raw_status, days))
    ).groupBy("date")
    daily_sketches = by_day.agg(count("*").alias("snapshots"), *sketches)
    warehouse.table(STATION_SKETCHES).replace_partitions(
        daily_sketches, normalize_days(days)
    )


def estimate_distinct_stations(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct stations per day, week and month using only the stored daily sketches."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in _STATION_SETS
    ]
    return (
        warehouse.table(STATION_SKETCHES)
        .read()
        .select("*", clock.explode_calendar_periods(col("date")))
        .groupBy("time_period", "period_date")
        .agg(F.sum("snapshots").alias("snapshots"), *estimates)
    )


def find_heavy_hitter_ids(status: DataFrame, k: int = 20) -> DataFrame:
    """Find station ids that account for at least `1 / k` of a day's rows.

    Partial aggregation already reduces a hot key to one row per input partition, so an exact count
    costs no more than a sketch would. `estimated_rows` is therefore exact.
    """
    counts = (
        filter_valid_station_ids(observations(status))
        .groupBy("date", "station_id")
        .count()
    )
    daily_totals = counts.groupBy("date").agg(F.sum("count").alias("day_rows"))
    # At most `k` ids can reach the threshold, so only the top `k` are joined to the daily totals.
    return (
        top_per_group(counts, ["date"], [desc("count"), "station_id"], k)
        .join(daily_totals, "date")
        .filter(col("count") * k >= col("day_rows"))
        .select("date", "station_id", "day_rows", col("count").alias("estimated_rows"))
    )


def approx_availability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of station fill ratios per network and hour of day."""
    return compute_fill_percentiles(inputs.raw_status(spark, data_dir))


def approx_data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of report age at poll time and of capture-to-arrival latency."""
    return compute_freshness_percentiles(inputs.raw_status(spark, data_dir))


def approx_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of reporting, empty and full stations per day, week and month."""
    warehouse = Warehouse.scratch(spark)
    store_station_sketches(inputs.raw_status(spark, data_dir), warehouse)
    return estimate_distinct_stations(warehouse)


def approx_flooding_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter ids in the status data, such as a default id shared by many units."""
    return find_heavy_hitter_ids(inputs.raw_status(spark, data_dir))
