"""Gaps and stale periods in the ten-minute time series."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    bit_or,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    date_sub,
    explode,
    expr,
    lead,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    replace,
    sequence,
    split,
    when,
)

from dockstats.functions import clock
from dockstats.operators.status import (
    repartition_by_station,
    filter_valid_station_ids,
    observations,
    readings,
    station_time_window,
    with_run_number,
)
from dockstats.sources import inputs


def find_missed_polls(status: DataFrame) -> DataFrame:
    """Find the gaps between each network's observed slots; `gap_end` is exclusive.

    The union of all networks is added as an extra series with a null `feed_id`. A gap is flagged
    `all_feeds_down` when it exactly matches a gap in that series.
    """
    # Shuffle slots as bitmaps and sort them as contiguous runs.
    slot_bitmaps = (
        observations(status)
        .groupBy("feed_id", clock.slot_block(col("slot_no")).alias("block"))
        .agg(bit_or(clock.slot_bit(col("slot_no"))).alias("seen"))
        .withColumn("feed_id", explode(array("feed_id", lit(None))))
        .groupBy("feed_id", "block")
        .agg(bit_or("seen").alias("seen"))
    )
    next_run_start = lead("first").over(Window.partitionBy("feed_id").orderBy("first"))
    gaps = (
        slot_bitmaps.select(
            "feed_id", clock.explode_slot_runs(col("block"), col("seen"))
        )
        .select(
            "feed_id", (col("last") + 1).alias("start"), next_run_start.alias("end")
        )
        .filter(col("end") > col("start"))
    )
    outage_flags = gaps.groupBy("start", "end").agg(
        bool_or(col("feed_id").isNull()).alias("all_feeds_down")
    )
    return (
        gaps.join(outage_flags, ["start", "end"])
        .filter(col("feed_id").isNotNull())
        .select(
            "feed_id",
            clock.slot_start(col("start")).alias("gap_start"),
            clock.slot_start(col("end")).alias("gap_end"),
            (col("end") - col("start")).cast("bigint").alias("missed_slots"),
            "all_feeds_down",
        )
    )


def _daily_slot_bitmap() -> Column:
    """Aggregate a day's slots into a 144-digit bit string, latest first, where 1 means observed."""
    num_blocks = clock.SLOTS_PER_DAY // clock.SLOTS_PER_BLOCK
    block_no = pmod(clock.slot_block(col("slot_no")), num_blocks)
    bit = clock.slot_bit(col("slot_no"))
    masks = [
        bit_or(when(block_no == i, bit).otherwise(0))
        for i in reversed(range(num_blocks))
    ]
    return concat(*(lpad(F.bin(mask), clock.SLOTS_PER_BLOCK, "0") for mask in masks))


def measure_coverage(status: DataFrame) -> DataFrame:
    """Count observed slots and hours per station and day, from its first to last observed day."""
    observed_days = (
        filter_valid_station_ids(observations(status))
        .groupBy("station_id", col("date").alias("seen_on"))
        .agg(_daily_slot_bitmap().alias("pattern"))
    )
    next_seen = lead("seen_on").over(
        Window.partitionBy("station_id").orderBy("seen_on")
    )
    empty_bitmap = "0" * clock.SLOTS_PER_DAY
    all_days = (
        observed_days.withColumn("until", coalesce(date_sub(next_seen, 1), "seen_on"))
        .withColumn("date", explode(sequence("seen_on", "until")))
        .withColumn(
            "pattern",
            when(expr("date = seen_on"), col("pattern")).otherwise(empty_bitmap),
        )
    )
    slots_seen = length(replace("pattern", lit("0")))
    hour_masks = regexp_extract_all("pattern", lit(f"(.{{{clock.SLOTS_PER_HOUR}}})"))
    return all_days.select(
        "station_id",
        "date",
        slots_seen.alias("slots_seen"),
        (slots_seen / clock.SLOTS_PER_DAY).alias("coverage"),
        array_size(F.filter(hour_masks, lambda mask: mask.contains("1"))).alias(
            "hours_seen"
        ),
        array_size(F.filter(hour_masks, lambda mask: ~mask.contains("0"))).alias(
            "complete_hours"
        ),
        length(array_max(split("pattern", "1+"))).alias("longest_gap"),
    )


def find_stale_periods(station_readings: DataFrame, min_minutes: int = 60) -> DataFrame:
    """Find runs of a station's readings with an unchanged `last_reported`, ignoring nulls."""
    timestamped = repartition_by_station(
        station_readings.filter(col("last_reported").isNotNull())
    )
    return (
        with_run_number(timestamped, station_time_window(), "last_reported")
        .groupBy("station_id", "run_no")
        .agg(
            clock.slot_start(F.min("slot_no")).alias("first_slot"),
            clock.slot_start(F.max("slot_no")).alias("last_slot"),
            clock.slots_to_minutes(F.max("slot_no") - F.min("slot_no")).alias(
                "minutes"
            ),
            count("*").alias("readings"),
            F.min("last_reported").alias("last_reported"),
        )
        .filter(col("minutes") >= min_minutes)
        .drop("run_no")
    )


def forward_fill_gaps(station_readings: DataFrame, max_minutes: int = 60) -> DataFrame:
    """Forward-fill the missing slots between readings that are at most `max_minutes` apart."""
    slots_to_next = lead("slot_no").over(station_time_window()) - col("slot_no")
    fill_span = when(
        clock.slots_to_minutes(col("to_next")) <= max_minutes, col("to_next")
    )
    return (
        repartition_by_station(station_readings)
        .withColumn("to_next", slots_to_next)
        .withColumn("age", explode(sequence(lit(0), fill_span.otherwise(1) - 1)))
        .select(
            "station_id",
            clock.slot_start(col("slot_no") + col("age")).alias("slot"),
            "bikes",
            "ebikes",
            "docks",
            (col("age") > 0).alias("is_filled"),
            (col("age") * clock.SLOT_MINUTES).alias("age_minutes"),
        )
    )


def missed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a network's status polls produced no snapshot."""
    return find_missed_polls(inputs.raw_status(spark, data_dir))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily coverage per station, to help identify hourly means based on sparse data."""
    return measure_coverage(inputs.raw_status(spark, data_dir))


def frozen_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of an hour or more in which a station was in the feed but not reporting."""
    return find_stale_periods(readings(inputs.raw_status(spark, data_dir)))


def fill_status_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a regular ten-minute series per station, with short gaps forward-filled."""
    return forward_fill_gaps(readings(inputs.raw_status(spark, data_dir)))
