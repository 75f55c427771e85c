"""Changepoint detection for each station's e-bike supply, without a predefined cutoff date.

A before/after comparison assumes that the price change caused the shift in supply. If it did, the
detected changepoints should cluster on that date.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, least, var_pop

from dockstats.operators.ranking import stable, top_per_group
from dockstats.operators.status import filter_valid_station_ids, observations
from dockstats.sources import inputs


def detect_changepoints(status: DataFrame, min_days: int = 3) -> DataFrame:
    """Find the date that best splits each station's daily mean e-bike counts into two segments.

    Each segment has at least `min_days` observed days. `explained` is the fraction of variance
    explained by the two segment means. Stations with zero variance are omitted.
    """
    daily_means = (
        filter_valid_station_ids(observations(status))
        .filter(col("ebikes") >= 0)
        .groupBy("station_id", "date")
        .agg(avg("ebikes").alias("ebikes"))
    )
    station_window = Window.partitionBy("station_id").orderBy("date")
    preceding_window = station_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = station_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    splits = daily_means.select(
        "station_id",
        col("date").alias("shift_date"),
        count("*").over(preceding_window).alias("days_before"),
        (count("*").over(full_window) - count("*").over(preceding_window)).alias(
            "days_after"
        ),
        avg("ebikes").over(preceding_window).alias("mean_before"),
        (
            F.sum("ebikes").over(full_window) - F.sum("ebikes").over(preceding_window)
        ).alias("sum_after"),
        var_pop("ebikes").over(full_window).alias("variance"),
    )
    split_weight = expr("days_before * days_after / power(days_before + days_after, 2)")
    scored_splits = (
        splits.filter(least("days_before", "days_after") >= min_days)
        .filter(stable(col("variance")) > 0)
        .withColumn("mean_after", col("sum_after") / col("days_after"))
        .withColumn(
            "explained",
            split_weight * expr("power(mean_after - mean_before, 2) / variance"),
        )
    )
    sort_order = [-stable(col("explained")), "shift_date"]
    best_splits = top_per_group(scored_splits, ["station_id"], sort_order, 1)
    return best_splits.drop("sum_after", "variance", "rank")


def ebike_supply_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's strongest e-bike supply changepoint, with the means before and after."""
    return detect_changepoints(inputs.raw_status(spark, data_dir))
