"""Recompute hourly aggregates affected by files that arrived after their nightly run."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, zeroifnull

from dockstats import schemas
from dockstats.days import Days, normalize_days
from dockstats.functions import text
from dockstats.operators.hourly import station_hours
from dockstats.sources import inputs
from dockstats.sources.scratch import materialize
from dockstats.sources.snapshots import filter_by_row_date
from dockstats.sources.tables import TableSpec, Warehouse

HOURLY_STATUS = TableSpec(
    "hourly_status",
    schemas.build_schema(
        station_id=schemas.INT,
        date=schemas.DATE,
        period_start=schemas.TIMESTAMP_NTZ,
        snapshots=schemas.LONG,
        **schemas.AVERAGE_FIELDS,
    ),
    "date",
    ("station_id", "period_start"),
)


def is_after_nightly_cutoff() -> Column:
    """Return whether a raw row arrived after 01:01 on the day after its date."""
    midnight = text.to_date(col("date")).cast("timestamp_ntz")
    return col("arrived_at") > midnight + expr("INTERVAL '1 01:01' DAY TO MINUTE")


def store_nightly_hours(
    raw_status: DataFrame, warehouse: Warehouse, days: Days = None
) -> None:
    """Write hourly aggregates for `days`, using only rows that arrived by the nightly cutoff."""
    on_time_rows = filter_by_row_date(raw_status, days).filter(
        ~is_after_nightly_cutoff()
    )
    warehouse.table(HOURLY_STATUS).replace_partitions(
        station_hours(on_time_rows), normalize_days(days)
    )


def reprocess_late_dates(
    raw_status: DataFrame, warehouse: Warehouse, candidate_days: Days = None
) -> DataFrame:
    """Rebuild only dates with late rows and return before/after metrics for the affected hours.

    A daily run can limit `candidate_days` to the last few days, since files rarely arrive later.
    """
    table = warehouse.table(HOURLY_STATUS).for_update()
    # A struct join key is null-safe on its fields, so the group with a null station id matches too.
    station_hour = struct("station_id", "period_start").alias("station_hour")
    late_rows = filter_by_row_date(raw_status, candidate_days).filter(
        is_after_nightly_cutoff()
    )
    late_hours = materialize(station_hours(late_rows).select(station_hour, "date"))
    affected_days = table.partitions_of(late_hours)

    def read_metrics(suffix: str) -> DataFrame:
        return table.read(affected_days).select(
            station_hour,
            col("snapshots").alias(f"rows_{suffix}"),
            col("avg_bikes_available").alias(f"avg_bikes_{suffix}"),
        )

    metrics_before = materialize(
        late_hours.join(read_metrics("before"), "station_hour", "left")
    )
    table.replace_partitions(
        station_hours(filter_by_row_date(raw_status, affected_days)), affected_days
    )
    return metrics_before.join(read_metrics("after"), "station_hour").select(
        "station_hour.*",
        zeroifnull("rows_before").alias("rows_before"),
        "avg_bikes_before",
        "rows_after",
        "avg_bikes_after",
    )


def repair_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the affected hourly metrics before and after reprocessing late-arriving files."""
    warehouse = Warehouse.scratch(spark)
    raw_status = inputs.raw_status(spark, data_dir)
    store_nightly_hours(raw_status, warehouse)
    return reprocess_late_dates(raw_status, warehouse)
