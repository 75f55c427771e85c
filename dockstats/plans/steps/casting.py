"""Raw-to-staging transformation steps, each returning its input columns alongside its output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockstats import schemas
from dockstats.days import PRICE_CHANGE
from dockstats.functions import clock, stock, text
from dockstats.operators.stations import typed_info
from dockstats.operators.status import cast_key_columns
from dockstats.plans.pipeline.staging import cast_status
from dockstats.sources import inputs
from dockstats.sources.snapshots import filter_by_row_date

_ENTRY_KEY = ["capture_id", "entry_no"]


def scan_day_files(
    spark: SparkSession, data_dir: str, day: date = PRICE_CHANGE
) -> DataFrame:
    """Read the raw status snapshots stored under the given day."""
    return inputs.raw_status(spark, data_dir, filed_under=day).select(
        schemas.RAW_STATUS.names
    )


def filter_target_date(
    spark: SparkSession, data_dir: str, day: date = PRICE_CHANGE
) -> DataFrame:
    """Return the typed status rows for one date, regardless of the day they are stored under."""
    return cast_status(filter_by_row_date(inputs.raw_status(spark, data_dir), day))


def cast_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw status row's station ID, hour and minute to integers."""
    raw_status = inputs.raw_status(spark, data_dir).withColumn(
        "id_text", col("station_id")
    )
    return cast_key_columns(raw_status).select(
        *_ENTRY_KEY, "id_text", "station_id", "hour", "minute"
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw status row's date string into a date."""
    return inputs.raw_status(spark, data_dir).select(
        *_ENTRY_KEY,
        col("date").alias("date_text"),
        text.to_date(col("date")).alias("date")
    )


def week_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the day of the week for each raw status row."""
    day_name = clock.week_day(col("date"))
    return parse_date(spark, data_dir).select(
        *_ENTRY_KEY, "date", day_name.alias("week_day")
    )


def electric_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the e-bike count for each raw status row."""
    ebike_count = stock.electric_count(col("boost_count"), col("efit_count"))
    return inputs.raw_status(spark, data_dir).select(
        *_ENTRY_KEY, "boost_count", "efit_count", ebike_count.alias("electric_count")
    )


def split_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each information row's station name into its two street names."""
    info_df = typed_info(inputs.raw_info(spark, data_dir))
    return info_df.select(*_ENTRY_KEY, "name", "street_1", "street_2")


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all information rows to the station dimension schema."""
    return schemas.conform(
        typed_info(inputs.raw_info(spark, data_dir)), schemas.STAGED_INFO
    )
