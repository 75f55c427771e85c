"""Weekly station availability profiles and anomaly detection.

Exact percentiles are computed over one station's readings or hourly rows at one time of day, so
group sizes grow only with the date range.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, median, percentile

from dockstats.functions import clock, stock
from dockstats.functions.labels import share
from dockstats.operators.hourly import get_valid_station_hours
from dockstats.operators.status import readings
from dockstats.sources import inputs

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826


def build_weekly_profile(readings_df: DataFrame) -> DataFrame:
    """Compute each station's bike count distribution by weekday and hour from usable readings."""
    percentiles = percentile("bikes", [0.1, 0.5, 0.9])
    return (
        readings_df.filter(stock.is_usable())
        .repartition("station_id")
        .groupBy("station_id", clock.week_day(col("date")).alias("week_day"), "hour")
        .agg(
            count("*").alias("readings"),
            avg("bikes").alias("mean_bikes"),
            percentiles[0].alias("p10_bikes"),
            percentiles[1].alias("median_bikes"),
            percentiles[2].alias("p90_bikes"),
            share(col("bikes") > 0).alias("bike_chance"),
            share(col("docks") > 0).alias("dock_chance"),
        )
    )


def flag_anomalies(
    hourly_df: DataFrame, min_score: float = 3.0, min_samples: int = 5
) -> DataFrame:
    """Find outliers among valid hours by robust z-score per station, hour of day and day type.

    The MAD has a floor of one bike, so small changes at a low-variance station are not flagged.
    """
    baseline_window = Window.partitionBy("station_id", "weekend", "hour")
    deviation = col("bikes") - col("usual_bikes")
    scaled_mad = MAD_TO_SIGMA * greatest(
        median(F.abs(deviation)).over(baseline_window), lit(1.0)
    )
    return (
        hourly_df.withColumns(
            {
                "usual_bikes": median("bikes").over(baseline_window),
                "peers": count("*").over(baseline_window),
            }
        )
        .filter(col("peers") >= min_samples)
        .withColumn("spread", scaled_mad)
        .select(
            "station_id",
            clock.hour_start(col("hour_no")).alias("period_start"),
            col("bikes").alias("avg_bikes_available"),
            "usual_bikes",
            "spread",
            (deviation / col("spread")).alias("score"),
        )
        .filter(F.abs("score") > min_score)
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's expected bikes and availability probability by weekday and hour."""
    return build_weekly_profile(readings(inputs.raw_status(spark, data_dir)))


def availability_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station hours whose bike count is an outlier for that station and time."""
    return flag_anomalies(get_valid_station_hours(inputs.raw_status(spark, data_dir)))
