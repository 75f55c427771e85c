"""Station service metrics: stock-outs (empty or full) and outages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    last,
    lead,
    row_number,
    struct,
    try_divide,
    when,
)

from dockstats.functions import clock, stock
from dockstats.operators.ranking import top_per_group
from dockstats.operators.status import (
    repartition_by_station,
    readings,
    station_time_window,
    with_run_number,
)
from dockstats.sources import inputs

# First and last hour of day (inclusive) of each weekday rush period.
RUSH_HOURS = {"morning": (7, 9), "evening": (16, 18)}


def find_stockout_episodes(readings_df: DataFrame) -> DataFrame:
    """Group consecutive readings of one stock-out kind into episodes, splitting at missing slots.

    An episode has `recovered` if the very next slot has a bike (if empty) or a free dock (if full).
    """
    next_reading = lead(struct("slot_no", "bikes", "docks")).over(station_time_window())
    recovers_next_slot = expr(
        "next.slot_no = slot_no + 1 AND IF(kind = 'empty', next.bikes, next.docks) > 0"
    )
    # Gaps and islands: slot number minus row number is constant across consecutive slots.
    island_key = col("slot_no") - row_number().over(station_time_window())
    stockouts_df = (
        repartition_by_station(readings_df)
        .withColumns({"kind": stock.stockout_kind(), "next": next_reading})
        .filter(col("kind").isNotNull())
        .withColumn("unbroken", island_key)
    )
    return (
        with_run_number(stockouts_df, station_time_window(), "kind", "unbroken")
        .groupBy("station_id", "run_no", "kind")
        .agg(
            clock.slot_start(F.min("slot_no")).alias("started_at"),
            clock.slot_start(F.max("slot_no") + 1).alias("ended_at"),
            clock.slots_to_minutes(count("*")).alias("minutes"),
            (count_if(recovers_next_slot) > 0).alias("recovered"),
        )
        .select("station_id", "started_at", "ended_at", "kind", "minutes", "recovered")
    )


def measure_uptime(readings_df: DataFrame) -> DataFrame:
    """Compute uptime and outages from the three service flags, skipping unknown states."""
    # Forward-fill so a reading with a null state stays in the preceding run without being counted.
    last_known_state = last("is_up", ignorenulls=True).over(station_time_window())
    is_up = expr("is_installed AND is_renting AND is_returning")
    flagged_df = (
        repartition_by_station(readings_df)
        .withColumn("is_up", is_up)
        .withColumn("last_known", last_known_state)
    )
    down_slot = when(~col("is_up"), col("slot_no"))
    runs_df = (
        with_run_number(flagged_df, station_time_window(), "last_known")
        .groupBy("station_id", "run_no")
        .agg(
            count_if("is_up").alias("up"),
            count(down_slot).alias("down"),
            clock.slots_to_minutes(F.max(down_slot) - F.min(down_slot) + 1).alias(
                "outage_minutes"
            ),
        )
    )
    return runs_df.groupBy("station_id").agg(
        F.sum("up").alias("up_readings"),
        F.sum("down").alias("down_readings"),
        try_divide(F.sum("up"), F.sum("up") + F.sum("down")).alias("uptime"),
        count("outage_minutes").alias("outages"),
        avg("outage_minutes").alias("mean_outage_minutes"),
        F.max("outage_minutes").alias("longest_outage_minutes"),
    )


def rank_rush_hour_stockouts(readings_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` stations by stock-out readings per network and weekday rush period."""
    rush_period = coalesce(
        *(when(col("hour").between(*hours), name) for name, hours in RUSH_HOURS.items())
    )
    group_columns = ["feed_id", "date", "rush"]
    stockout_counts_df = (
        readings_df.withColumn("rush", rush_period)
        .filter(
            col("rush").isNotNull() & ~clock.is_weekend(col("date")) & stock.is_usable()
        )
        .groupBy(*group_columns, "station_id")
        .agg(
            count("*").alias("readings"),
            count(stock.stockout_kind()).alias("failed_readings"),
        )
        .filter(col("failed_readings") > 0)
    )
    return top_per_group(
        stockout_counts_df,
        group_columns,
        [desc("failed_readings"), "station_id"],
        top_n,
    ).select(
        *group_columns,
        "rank",
        "station_id",
        "readings",
        "failed_readings",
        (col("failed_readings") / col("readings")).alias("failed_share"),
    )


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stock-out episode with its duration and recovery status."""
    return find_stockout_episodes(readings(inputs.raw_status(spark, data_dir)))


def station_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's uptime, outage count and time to repair."""
    return measure_uptime(readings(inputs.raw_status(spark, data_dir)))


def rush_hour_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three stations most often empty or full per network and weekday rush period."""
    return rank_rush_hour_stockouts(readings(inputs.raw_status(spark, data_dir)))
