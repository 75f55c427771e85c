"""Load raw snapshots by day into the typed status table and the station dimension."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds

from dockstats import schemas
from dockstats.days import NETWORK_ZONE, Days, normalize_days
from dockstats.functions import clock, stock
from dockstats.operators.stations import typed_info
from dockstats.operators.status import cast_key_columns
from dockstats.session import run_concurrently
from dockstats.sources import inputs
from dockstats.sources.snapshots import filed_under, key_matches_date
from dockstats.sources.tables import TableSpec, Warehouse

STAGED_STATUS = TableSpec(
    "stg_station_status", schemas.STAGED_STATUS, "date", ("station_id", "hour")
)
STAGED_INFO = TableSpec(
    "stg_station_information", schemas.STAGED_INFO, None, ("station_id",)
)

# Raw status rows whose snapshot key has no valid date or does not match the row's date.
MISFILED_STATUS = TableSpec(
    "set_aside_status", schemas.RAW_STATUS, "date", ("snapshot_key",)
)


class MissingSnapshotsError(LookupError):
    """Raised before any write when a requested day has no snapshots."""


def require_snapshots(raw_snapshots: DataFrame, days: Days, feed_kind: str) -> None:
    """Raise `MissingSnapshotsError` if any of the given days has no snapshots."""
    if days is None:
        return
    # Each `isEmpty` check stops at the first matching row.
    if missing_days := [
        str(day)
        for day in normalize_days(days)
        if filed_under(raw_snapshots, day).isEmpty()
    ]:
        raise MissingSnapshotsError(
            f"no {feed_kind} snapshots for {', '.join(missing_days)}"
        )


def cast_status(raw_status: DataFrame, time_zone: str = NETWORK_ZONE) -> DataFrame:
    """Cast raw status rows to the staging schema, with `last_reported_datetime` in `time_zone`."""
    reported_epoch = clock.valid_epoch_or_null(col("last_reported"))
    derived_columns = {
        "last_reported": timestamp_seconds(reported_epoch),
        "last_reported_datetime": clock.to_local_time(reported_epoch, time_zone),
        "electric_count": stock.electric_count(col("boost_count"), col("efit_count")),
        "week_day": clock.week_day(col("date")),
    }
    return (
        cast_key_columns(raw_status)
        .withColumns(derived_columns)
        .select(schemas.STAGED_STATUS.names)
    )


def write_status(raw_status: DataFrame, warehouse: Warehouse, days: Days) -> None:
    """Overwrite the staged partitions for `days`, quarantining rows whose key and date disagree."""
    staged_rows = cast_status(raw_status.filter(key_matches_date()))
    mismatched_rows = raw_status.filter(~key_matches_date())
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(STAGED_STATUS).replace_partitions(
            staged_rows, normalize_days(days)
        ),
        lambda: warehouse.table(MISFILED_STATUS).upsert(
            mismatched_rows, ["capture_id", "entry_no"]
        ),
    )


def write_info(raw_info: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the station dimension with the given raw rows."""
    warehouse.table(STAGED_INFO).overwrite(typed_info(raw_info))


def load_status(raw_status: DataFrame, warehouse: Warehouse, days: Days = None) -> None:
    """Stage status snapshots for `days` (default: all), leaving other partitions unchanged."""
    require_snapshots(raw_status, days, "status")
    write_status(filed_under(raw_status, days), warehouse, days)


def load_info(raw_info: DataFrame, warehouse: Warehouse, day: date) -> None:
    """Overwrite the station dimension with one day's information snapshots."""
    require_snapshots(raw_info, day, "information")
    write_info(filed_under(raw_info, day), warehouse)


def stage_status(spark: SparkSession, data_dir: str, days: Days = None) -> DataFrame:
    """Load `days` (default: all) and return the typed status table."""
    warehouse = Warehouse.scratch(spark)
    load_status(inputs.raw_status(spark, data_dir), warehouse, days)
    return warehouse.table(STAGED_STATUS).read()


def stage_info(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[date] = (date(2023, 4, 11), date(2023, 4, 3)),
) -> DataFrame:
    """Load `days` in order and return the station dimension, which holds only the last load."""
    warehouse = Warehouse.scratch(spark)
    raw_info = inputs.raw_info(spark, data_dir)
    for day in days:
        load_info(raw_info, warehouse, day)
    return warehouse.table(STAGED_INFO).read()
