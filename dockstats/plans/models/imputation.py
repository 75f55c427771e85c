"""Impute gaps in hourly bike availability caused by missed polls."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_from_unix_date,
    day,
    desc,
    exp,
    explode,
    greatest,
    last,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from dockstats.functions import clock
from dockstats.operators.hourly import get_valid_station_hours
from dockstats.sources import inputs

# Beyond this many hours, an observation is barely more informative than the seasonal mean.
_DECAY_HOURS = 6.0


def is_held_out() -> Column:
    """Flag a deterministic 5% holdout set, spread across stations, hours of day and dates."""
    return (col("station_id").cast("bigint") + col("hour") + 5 * day("date")) % 20 == 0


def impute(hourly_df: DataFrame, held_out: Column) -> DataFrame:
    """Impute the gaps between a station's observed hours, plus held-out hours for evaluation.

    Estimates are linearly interpolated between the nearest observations that are not held out. In
    long gaps they decay towards the station's seasonal mean for that time of day. A station with no
    such observations is imputed as 0. `actual_bikes` is null except in held-out hours.
    """
    by_station = Window.partitionBy("station_id")
    asc_window = by_station.orderBy("hour_no")
    desc_window = by_station.orderBy(desc("hour_no"))
    hour_no = col("hour_no")
    hourly_grid = (
        hourly_df.select(
            "station_id",
            struct("hour_no", "bikes", held_out.alias("held_out")).alias("known"),
            coalesce(lead("hour_no").over(asc_window) - 1, hour_no).alias("until"),
        )
        .withColumn("hour_no", explode(sequence("known.hour_no", "until")))
        .withColumn("known", when(hour_no == col("known.hour_no"), col("known")))
        .withColumn("taught", when(~col("known.held_out"), col("known")))
    )
    is_weekend = clock.is_weekend(date_from_unix_date(clock.floor_div(hour_no, 24)))
    seasonal_window = Window.partitionBy("station_id", is_weekend, pmod(hour_no, 24))
    window_cols = {
        "earlier": last("taught", ignorenulls=True).over(asc_window),
        "later": last("taught", ignorenulls=True).over(desc_window),
        "usual": coalesce(
            *(avg("taught.bikes").over(w) for w in (seasonal_window, by_station))
        ),
    }

    prev_gap = hour_no - col("earlier.hour_no")
    next_gap = col("later.hour_no") - hour_no
    interpolated = (col("earlier.bikes") * next_gap + col("later.bikes") * prev_gap) / (
        prev_gap + next_gap
    )
    local_estimate = coalesce(interpolated, "earlier.bikes", "later.bikes")
    weight = exp((1 - least(prev_gap, next_gap)) / _DECAY_HOURS)
    estimate = greatest(weight * local_estimate + (1 - weight) * col("usual"), lit(0.0))
    return (
        hourly_grid.withColumns(window_cols)
        .filter(col("taught").isNull())
        .select(
            "station_id",
            clock.hour_start(hour_no).alias("period_start"),
            col("known.bikes").alias("actual_bikes"),
            estimate.alias("estimated_bikes"),
        )
    )


def impute_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute bike availability for missing station hours, plus held-out hours for evaluation."""
    return impute(
        get_valid_station_hours(inputs.raw_status(spark, data_dir)), is_held_out()
    )
