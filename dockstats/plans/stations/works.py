"""Measure the impact of station modifications by comparing service levels before and after."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    explode,
    lag,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from dockstats.functions import stock
from dockstats.functions.labels import explode_labels
from dockstats.operators.stations import get_daily_stations
from dockstats.operators.status import observations
from dockstats.sources import inputs


def detect_station_modifications(station_days: DataFrame) -> DataFrame:
    """Find the dates when a station first appeared as 'enlarged', 'reduced' or 'electrified'."""
    date_window = Window.partitionBy("station_id").orderBy("date")
    modification = explode_labels(
        enlarged=col("capacity_after") > col("capacity_before"),
        reduced=col("capacity_after") < col("capacity_before"),
        electrified=col("is_charging_station") & ~col("was_charging"),
    )
    return station_days.withColumns(
        {
            "capacity_before": lag("capacity").over(date_window),
            "capacity_after": col("capacity"),
            "was_charging": lag("is_charging_station").over(date_window),
        }
    ).select(
        "station_id",
        "date",
        modification.alias("work"),
        "capacity_before",
        "capacity_after",
    )


def compare_service_before_after(
    modifications: DataFrame, status: DataFrame, days: int = 7
) -> DataFrame:
    """Compute service metrics from usable snapshots `days` days before and after each modification.

    The modification date belongs to the 'after' period. Snapshots are pre-aggregated by day, and
    each modification is equi-joined to only the dates in its two periods.
    """
    station_days = (
        observations(status)
        .filter(stock.is_usable())
        .groupBy("station_id", col("date").alias("seen_on"))
        .agg(
            count("*").alias("snapshots"),
            count(stock.stockout_kind()).alias("stockouts"),
            F.sum("ebikes").alias("ebikes_sum"),
            count("ebikes").alias("ebikes_count"),
        )
    )
    comparison_dates = sequence(date_sub("date", days), date_add("date", days - 1))
    is_after = col("seen_on") >= col("date")
    return (
        modifications.withColumn("seen_on", explode(comparison_dates))
        .join(station_days, ["station_id", "seen_on"], "left")
        .groupBy(modifications.columns)
        .agg(
            *_service_metrics("before", ~is_after), *_service_metrics("after", is_after)
        )
    )


def _service_metrics(period: str, in_period: Column) -> list[Column]:
    def sum_in_period(column: str) -> Column:
        return F.sum(when(in_period, col(column)))

    return [
        zeroifnull(sum_in_period("snapshots")).alias(f"snapshots_{period}"),
        (sum_in_period("stockouts") / sum_in_period("snapshots")).alias(
            f"stockout_share_{period}"
        ),
        try_divide(sum_in_period("ebikes_sum"), sum_in_period("ebikes_count")).alias(
            f"ebikes_{period}"
        ),
    ]


def station_works_impact(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Compare stockouts and e-bike counts before and after each resizing or electrification."""
    modifications = detect_station_modifications(
        get_daily_stations(inputs.raw_info(spark, data_dir))
    )
    return compare_service_before_after(
        modifications, inputs.raw_status(spark, data_dir), days
    )
