"""Data quality rules that flag raw rows which would silently distort the availability table."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    expr,
    least,
    struct,
    try_add,
    zeroifnull,
)

from dockstats.functions import clock, geo
from dockstats.functions.labels import explode_labels
from dockstats.operators.stations import get_daily_stations, typed_info
from dockstats.operators.status import filter_valid_station_ids, observations, readings
from dockstats.sources import inputs


def _status_rules() -> dict[str, Column]:
    return {
        "bad_id": col("station_id").isNull(),
        "null_count": expr("bikes IS NULL OR docks IS NULL OR disabled IS NULL"),
        "negative_count": least("bikes", "docks", "disabled") < 0,
        "type_mismatch": col("bikes") != try_add("iconic_count", "ebikes"),
        "key_mismatch": col("snapshot_key") != col("slot_key"),
    }


def check_status(raw_status: DataFrame) -> DataFrame:
    """Count rule violations and duplicate (station, slot) rows per network and day."""
    rules = _status_rules()
    rules["failed_rows"] = reduce(or_, rules.values())
    slot_key = clock.slot_key(col("date"), col("hour"), col("minute"))
    # Count distinct slots with a bitmap to avoid shuffling one row per slot.
    block_counts = (
        observations(raw_status.withColumn("slot_key", slot_key))
        .groupBy("feed_id", "date", "station_id", clock.slot_block(col("slot_no")))
        .agg(
            count("*").alias("total_rows"),
            *(count_if(is_violated).alias(name) for name, is_violated in rules.items()),
            bit_count(bit_or(clock.slot_bit(col("slot_no")))).alias("slots"),
        )
        .withColumn(
            "surplus_rows", expr("IF(station_id IS NULL, 0, total_rows - slots)")
        )
    )
    totals = [
        F.sum(name).alias(name) for name in ("total_rows", *rules, "surplus_rows")
    ]
    return block_counts.groupBy("feed_id", "date").agg(*totals)


def check_info(raw_info: DataFrame) -> DataFrame:
    """Return one row per station info row and violated rule, deduplicating redelivered rows."""
    join_keys = ["station_id", "date"]
    checked_rows = (
        typed_info(raw_info)
        .select(
            "capture_id",
            "entry_no",
            *join_keys,
            expr("name IS NULL OR trim(name) = ''").alias("no_name"),
            (~geo.is_valid_position(col("lat"), col("lon"))).alias("bad_position"),
            expr("(capacity >= 1 OR is_virtual_station) IS NOT TRUE").alias(
                "bad_capacity"
            ),
        )
        .distinct()
    )
    duplicate_ids = (
        filter_valid_station_ids(checked_rows)
        .groupBy(join_keys)
        .count()
        .filter(col("count") > 1)
    )
    violated_rule = explode_labels(
        bad_id=col("station_id").isNull(),
        repeated_id=col("count").isNotNull(),
        no_name=col("no_name"),
        bad_position=col("bad_position"),
        bad_capacity=col("bad_capacity"),
    )
    return checked_rows.join(duplicate_ids, join_keys, "left").select(
        "capture_id", "entry_no", violated_rule.alias("rule"), *join_keys
    )


def reconcile_feeds(raw_status: DataFrame, raw_info: DataFrame) -> DataFrame:
    """Find mismatches between the two feeds per station and day, and count affected readings."""
    join_keys = ["station_id", "date"]
    status_counts = (
        readings(raw_status)
        .groupBy(
            *join_keys,
            expr("bikes + docks + disabled").alias("total"),
            "is_charging_station",
        )
        .count()
    )
    daily_info = get_daily_stations(raw_info).select(
        *join_keys, struct("capacity", "is_charging_station").alias("info")
    )
    issue = explode_labels(
        no_info=col("info").isNull(),
        no_status=col("count").isNull(),
        over_capacity=col("total") > col("info.capacity"),
        charging_differs=col("is_charging_station") != col("info.is_charging_station"),
    )
    return (
        status_counts.join(daily_info, join_keys, "full")
        .withColumn("issue", issue)
        .groupBy(*join_keys, "issue")
        .agg(zeroifnull(F.sum("count")).alias("readings"))
    )


def status_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw status rows that fail quality checks, per network and day."""
    return check_status(inputs.raw_status(spark, data_dir))


def info_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag info rows that would cause duplicate, incomplete or mislocated availability rows."""
    return check_info(inputs.raw_info(spark, data_dir))


def reconcile_status_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stations missing from a feed, counts above capacity and mismatched charging flags."""
    return reconcile_feeds(
        inputs.raw_status(spark, data_dir), inputs.raw_info(spark, data_dir)
    )
