"""Measure the error that duplicate and invalid rows introduce into the published hourly means.

The availability table averages all raw rows unfiltered, including duplicates, repeat captures,
outages and negative counts. These metrics show consumers which stations' figures are unreliable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from dockstats.functions import stock
from dockstats.operators.hourly import get_valid_station_hours
from dockstats.operators.ranking import stable
from dockstats.operators.status import readings
from dockstats.sources import inputs


def measure_distortion(raw_status: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Compare each station's published hourly mean bikes with the mean of its usable readings.

    `unfounded_hours` counts hours with no usable reading, and `distorted_hours` counts those off by
    at least `tolerance` bikes. A positive `mean_bias` means the table overstates the bike count.
    """
    hour_keys = ["station_id", "date", "hour"]
    clean_means = (
        readings(raw_status)
        .filter(stock.is_usable())
        .groupBy(hour_keys)
        .agg(avg("bikes").alias("clean_bikes"))
    )
    error = col("bikes") - col("clean_bikes")
    return (
        get_valid_station_hours(raw_status)
        .join(clean_means, hour_keys, "left")
        .groupBy("station_id")
        .agg(
            count("*").alias("hours"),
            count_if(error.isNull()).alias("unfounded_hours"),
            count_if(stable(F.abs(error)) >= tolerance).alias("distorted_hours"),
            avg(error).alias("mean_bias"),
            F.max(F.abs(error)).alias("worst_error"),
        )
    )


def hourly_mean_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate and invalid rows distort each station's published hourly means."""
    return measure_distortion(inputs.raw_status(spark, data_dir))
