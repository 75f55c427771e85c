"""The three base views of status data used by the analyses.

* *Observations* are status rows with typed keys and short column names, including duplicates.
* *Readings* are observations deduplicated to the latest per station and slot.
* *Steps* are two consecutive readings of a station one slot apart, with the change in bikes.

Many units can share one id, so observations can be arbitrarily skewed by station. A station has at
most 144 readings a day, so per-station windows always run over readings rather than raw rows.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, shiftleft, struct, when

from dockstats.functions import clock, stock, text
from dockstats.operators.ranking import CAPTURE_ORDER, get_latest_per_key
from dockstats.operators.skew import estimate_partition_count


def cast_key_columns(status: DataFrame) -> DataFrame:
    """Cast the id, date, hour and minute if they are strings. Invalid values become null."""
    parsers = dict.fromkeys(["station_id", "hour", "minute"], text.to_integer)
    parsers["date"] = text.to_date
    string_cols = (
        name for name, dtype in status.dtypes if name in parsers and dtype == "string"
    )
    return status.withColumns({name: parsers[name](col(name)) for name in string_cols})


def observations(status: DataFrame) -> DataFrame:
    """Cast the keys of raw or staged status rows, and add `slot_no` and four short-named counts."""
    return cast_key_columns(status).withColumns(
        {
            "slot_no": clock.slot_number(col("date"), col("hour"), col("minute")),
            "bikes": col("num_bikes_available"),
            "ebikes": stock.electric_count(col("boost_count"), col("efit_count")),
            "docks": col("num_docks_available"),
            "disabled": col("num_docks_disabled"),
        }
    )


def filter_valid_station_ids(df: DataFrame) -> DataFrame:
    """Keep the rows with a non-null `station_id`."""
    return df.filter(col("station_id").isNotNull())


def readings(raw_status: DataFrame) -> DataFrame:
    """Return the latest observation for each station and slot."""
    # A single 64-bit key lets Spark sort without comparing whole rows.
    slot_no = col("slot_no")
    packed_key = shiftleft(col("station_id").cast("bigint"), 32) + slot_no
    keyed = observations(raw_status).withColumn("station_slot", packed_key)
    # Recompute the date and hour afterwards to keep them out of the shuffles.
    return (
        get_latest_per_key(keyed, "station_slot")
        .withColumns(
            {"date": clock.slot_date(slot_no), "hour": clock.slot_hour(slot_no)}
        )
        .drop("station_slot", "minute", *CAPTURE_ORDER)
    )


def repartition_by_station(readings: DataFrame) -> DataFrame:
    """Repartition by station for window functions, scaling the partition count with input size.

    Readings compress to a few bytes in a shuffle. Based on that size, Spark would assign many
    millions to one task, and each downstream window and aggregation buffers them in memory again.
    """
    num_partitions = estimate_partition_count(readings)
    return (
        readings.repartition(num_partitions, "station_id")
        if num_partitions
        else readings
    )


def station_time_window() -> WindowSpec:
    """Return a window partitioned by station and ordered by slot."""
    return Window.partitionBy("station_id").orderBy("slot_no")


def with_bike_change(readings: DataFrame) -> DataFrame:
    """Compare each reading with the station's previous reading.

    `change` is the net change in bikes, and null unless the two form a step: one slot apart, both
    with non-negative counts. `was_renting` is false if either reading has `is_renting` false.
    """

    def lag_column(name: str) -> Column:
        return lag(name).over(station_time_window())

    is_step = expr("slot_no - slot_before = 1 AND bikes >= 0 AND bikes_before >= 0")
    partitioned = repartition_by_station(readings)
    return partitioned.withColumns(
        {
            "slot_before": lag_column("slot_no"),
            "bikes_before": lag_column("bikes"),
            "docks_before": lag_column("docks"),
            "renting_before": lag_column("is_renting"),
        }
    ).withColumns(
        {
            "change": when(is_step, col("bikes") - col("bikes_before")),
            "was_renting": expr(
                "is_renting IS NOT FALSE AND renting_before IS NOT FALSE"
            ),
        }
    )


def steps(readings: DataFrame) -> DataFrame:
    """Return the later reading of each step, with the columns added by `with_bike_change`."""
    return with_bike_change(readings).filter(col("change").isNotNull())


def with_run_number(
    df: DataFrame, window: WindowSpec, *cols: Column | str
) -> DataFrame:
    """Add `run_no`, which starts at 1 in each window partition and increments as `cols` change."""
    state = struct(*cols)
    is_run_start = (~state.eqNullSafe(lag(state).over(window))).cast("int")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        df.withColumn("starts_run", is_run_start)
        .withColumn("run_no", F.sum("starts_run").over(running_window))
        .drop("starts_run")
    )
