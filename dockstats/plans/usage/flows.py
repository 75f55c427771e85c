"""Rides and truck rebalancing, inferred from stock changes because the feeds have no trip data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, lit, try_divide, when

from dockstats.functions import clock, stock
from dockstats.operators.status import readings, steps, with_bike_change
from dockstats.sources import inputs


def infer_flows(readings_df: DataFrame) -> DataFrame:
    """Infer hourly pickups (stock decreases) and returns (increases) while a station is renting."""
    hour_no = clock.floor_div(col("slot_no"), clock.SLOTS_PER_HOUR)
    return (
        steps(readings_df)
        .filter("was_renting")
        .groupBy("station_id", hour_no.alias("period_start"))
        .agg(
            count("*").alias("steps"),
            F.sum(greatest(-col("change"), lit(0))).alias("pickups"),
            F.sum(greatest("change", lit(0))).alias("returns"),
            F.sum("change").alias("net_flow"),
        )
        .withColumn("period_start", clock.hour_start(col("period_start")))
    )


def detect_truck_moves(
    readings_df: DataFrame, min_bikes: int = stock.TRUCK_MOVE_THRESHOLD
) -> DataFrame:
    """Find stock changes of at least `min_bikes`, with the minutes until the next stock-out."""
    # Sort descending so later readings form an expanding frame, which Spark computes incrementally.
    lookahead_window = (
        Window.partitionBy("station_id")
        .orderBy(desc("slot_no"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    event_columns = {
        "is_move": (F.abs("change") >= min_bikes) & col("was_renting"),
        "stockout_slot": when(stock.stockout_kind().isNotNull(), col("slot_no")),
    }
    return (
        with_bike_change(readings_df)
        .withColumns(event_columns)
        .filter("is_move OR stockout_slot IS NOT NULL")
        .withColumn("next_stockout", F.min("stockout_slot").over(lookahead_window))
        .filter("is_move")
        .select(
            "station_id",
            clock.slot_start(col("slot_no")).alias("slot"),
            when(col("change") > 0, "drop_off")
            .otherwise("collection")
            .alias("direction"),
            "bikes_before",
            col("bikes").alias("bikes_after"),
            clock.slots_to_minutes(col("next_stockout") - col("slot_no")).alias(
                "minutes_held"
            ),
        )
    )


def derive_stock_needs(
    readings_df: DataFrame, truck_move_threshold: int = stock.TRUCK_MOVE_THRESHOLD
) -> DataFrame:
    """Compute each station's daily peak cumulative net outflow and inflow, ignoring truck moves."""
    cumulative_window = Window.partitionBy("station_id", "date").orderBy("slot_no")
    return (
        with_bike_change(readings_df)
        .withColumn(
            "by_riders", when(F.abs("change") < truck_move_threshold, col("change"))
        )
        .withColumn("balance", F.sum("by_riders").over(cumulative_window))
        .groupBy("station_id", "date")
        .agg(
            count("by_riders").alias("steps"),
            greatest(-F.min("balance"), lit(0)).alias("bikes_needed"),
            greatest(F.max("balance"), lit(0)).alias("docks_needed"),
            F.sum("by_riders").alias("net_change"),
            F.min(when(col("bikes") >= 0, col("bikes"))).alias("idle_bikes"),
        )
        .filter(col("steps") > 0)
    )


def estimate_fleet_in_use(readings_df: DataFrame) -> DataFrame:
    """Estimate bikes in use as the day's peak docked count minus each slot's docked count.

    Only slots with the same station count are compared, so missing stations do not count as rides.
    """
    fleet_window = Window.partitionBy(
        "feed_id", clock.slot_date(col("slot_no")), "stations"
    )
    return (
        readings_df.filter(col("bikes") >= 0)
        .groupBy("feed_id", "slot_no")
        .agg(count("*").alias("stations"), F.sum("bikes").alias("docked_bikes"))
        .select(
            "feed_id",
            clock.slot_start(col("slot_no")).alias("slot"),
            "stations",
            "docked_bikes",
            F.max("docked_bikes").over(fleet_window).alias("fleet_size"),
        )
        .withColumn("bikes_in_use", col("fleet_size") - col("docked_bikes"))
        .withColumn("in_use_share", try_divide("bikes_in_use", "fleet_size"))
    )


def station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly pickups and returns per station."""
    return infer_flows(readings(inputs.raw_status(spark, data_dir)))


def rebalancing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely truck drop-offs and collections, with the time until the next stock-out."""
    return detect_truck_moves(readings(inputs.raw_status(spark, data_dir)))


def daily_stock_needs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's start-of-day bike and free dock requirements, and idle bike count."""
    return derive_stock_needs(readings(inputs.raw_status(spark, data_dir)))


def fleet_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of bikes in use per network and slot."""
    return estimate_fleet_in_use(readings(inputs.raw_status(spark, data_dir)))
