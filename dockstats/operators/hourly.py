"""Hourly averages per station and the availability rows derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, hour, lit

from dockstats import schemas
from dockstats.functions import clock, stock
from dockstats.operators.skew import salted_join
from dockstats.operators.status import filter_valid_station_ids, observations

# Station detail columns included in each availability row.
DETAIL_COLUMNS = ("name", "capacity", "is_charging_station", "lat", "lon")

# Maps each output column to the observation column it averages.
MEAN_COLUMNS = {
    "avg_bikes_available": "bikes",
    "avg_ebikes_available": "ebikes",
    "avg_docks_available": "docks",
    "avg_docks_disabled": "disabled",
}


def availability_aggregates() -> list[Column]:
    """Return the four means and the availability ratio (a ratio of means, not a mean of ratios)."""
    ratio = stock.availability_ratio(avg("bikes"), avg("docks"))
    means = [
        avg(input_col).alias(output_col)
        for output_col, input_col in MEAN_COLUMNS.items()
    ]
    return [*means, ratio.alias("avg_availability_ratio")]


def with_hour_labels(hourly_df: DataFrame) -> DataFrame:
    """Derive `hour_no`, `period_start`, `week_day` and `time_period` from `date` and `hour`."""
    hour_no = clock.hour_number(col("date"), col("hour"))
    return hourly_df.withColumns(
        {
            "hour_no": hour_no,
            "period_start": clock.hour_start(hour_no),
            "week_day": clock.week_day(col("date")),
            "time_period": lit("hourly"),
        }
    )


def station_hours(status: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Average raw or staged status per station and hour.

    Duplicate and out-of-service rows are included. Rows without a valid id are grouped together.
    """
    grouped = observations(status).groupBy(*also_by, "station_id", "date", "hour")
    return with_hour_labels(
        grouped.agg(count("*").alias("snapshots"), *availability_aggregates())
    )


def get_distinct_station_hours(availability: DataFrame) -> DataFrame:
    """Return the availability table's station hours, dropping duplicates from the details join."""
    hourly_df = availability.select(
        "station_id", "date", "period_start", *schemas.AVERAGE_FIELDS
    ).distinct()
    return with_hour_labels(hourly_df.withColumn("hour", hour("period_start")))


def get_valid_station_hours(status: DataFrame) -> DataFrame:
    """Return station hours with a valid id and a non-null mean `bikes`, adding a `weekend` flag."""
    return (
        filter_valid_station_ids(station_hours(status))
        .select(
            "station_id",
            "date",
            "hour",
            "hour_no",
            clock.is_weekend(col("date")).alias("weekend"),
            col("avg_bikes_available").alias("bikes"),
        )
        .filter(col("bikes").isNotNull())
    )


def join_station_details(
    hourly_df: DataFrame, details: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join station details, producing one row per match and nulls for unmatched hours."""
    return salted_join(
        hourly_df, details.select(*join_keys, *DETAIL_COLUMNS), join_keys, "left"
    )


def availability_rows(
    hourly_df: DataFrame, details: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Join station hours to their details and select the availability table's columns."""
    return join_station_details(hourly_df, details, join_keys).select(
        schemas.AVAILABILITY.names
    )
