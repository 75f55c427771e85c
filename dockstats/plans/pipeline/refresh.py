"""The nightly run: stage one day of both feeds and rebuild that day's availability."""

import logging
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, zeroifnull

from dockstats.days import Days, normalize_days, yesterday
from dockstats.functions import text
from dockstats.operators.hourly import availability_rows, station_hours
from dockstats.plans.pipeline import staging
from dockstats.plans.pipeline.availability import AVAILABILITY
from dockstats.session import run_concurrently
from dockstats.sources import inputs
from dockstats.sources.scratch import materialize
from dockstats.sources.snapshots import filed_under
from dockstats.sources.tables import Namespace, Table, Warehouse, scratch_namespace

log = logging.getLogger(__name__)

CORE_TABLES = (staging.STAGED_STATUS, staging.STAGED_INFO, AVAILABILITY)


def create_core_tables(warehouse: Warehouse) -> list[Table]:
    """Return the staged status, station dimension and availability tables, creating any missing."""
    return [warehouse.table(spec) for spec in CORE_TABLES]


def build_from_staged(warehouse: Warehouse, days: Days) -> None:
    """Rebuild availability for `days` from staged status and the current station dimension.

    In a `Namespace`, the staged tables are resolved by name, regardless of storage location.
    """
    hourly_status = station_hours(
        warehouse.read(staging.STAGED_STATUS, normalize_days(days))
    )
    availability = availability_rows(
        hourly_status, warehouse.read(staging.STAGED_INFO), ["station_id"]
    )
    warehouse.table(AVAILABILITY).replace_partitions(availability, normalize_days(days))


def audit_catalog(namespace: Namespace) -> DataFrame:
    """Return daily control totals per core table, with its catalog column count and partitioning."""
    measure_columns = ("num_bikes_available", "capacity", "avg_bikes_available")
    totals = []
    for spec, measure_column in zip(CORE_TABLES, measure_columns):
        columns = namespace.spark.catalog.listColumns(namespace.name_of(spec))
        partitioned_by = ", ".join(
            column.name for column in columns if column.isPartition
        )
        by_date = namespace.read(spec).groupBy(
            lit(spec.name).alias("table_name"), "date"
        )
        totals.append(
            by_date.agg(
                count("*").alias("row_count"),
                count_distinct("station_id").alias("stations"),
                zeroifnull(F.sum(col(measure_column).cast("double"))).alias("total"),
                lit(len(columns)).alias("column_count"),
                lit(partitioned_by or None).cast("string").alias("partitioned_by"),
            )
        )
    return reduce(DataFrame.union, totals)


def refresh(
    raw_status: DataFrame,
    raw_info: DataFrame,
    warehouse: Warehouse,
    day: date | None = None,
    now: datetime | None = None,
) -> date:
    """Refresh the three core tables for `day` (default: the day before `now`) and return that day.

    Both feeds are checked before the first write, so missing input leaves the data unchanged.
    Refreshing a past day also reverts the station dimension to that day.
    """
    day = day or yesterday(now)
    create_core_tables(warehouse)
    run_concurrently(
        warehouse.spark,
        lambda: staging.require_snapshots(raw_status, day, "status"),
        lambda: staging.require_snapshots(raw_info, day, "information"),
    )
    run_concurrently(
        warehouse.spark,
        lambda: staging.write_status(filed_under(raw_status, day), warehouse, day),
        lambda: staging.write_info(filed_under(raw_info, day), warehouse),
    )
    build_from_staged(warehouse, day)
    log.info("refreshed %s", day)
    return day


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    backfill_day: date = date(2023, 4, 2),
    nightly_run_at: datetime = datetime(2023, 4, 4, 1, 1),
) -> DataFrame:
    """Return availability after a manual backfill, a nightly refresh and a rerun of that refresh."""
    warehouse = Warehouse.scratch(spark)
    raw_feeds = inputs.raw_status(spark, data_dir), inputs.raw_info(spark, data_dir)
    refresh(*raw_feeds, warehouse, backfill_day)
    refresh(*raw_feeds, warehouse, now=nightly_run_at)
    refresh(*raw_feeds, warehouse, now=nightly_run_at)
    return warehouse.table(AVAILABILITY).read()


def rebuild_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build availability from staged catalog tables and return the core tables' control totals."""
    raw_status = inputs.raw_status(spark, data_dir)
    raw_info = inputs.raw_info(spark, data_dir)
    last_day = raw_info.select(text.to_date(F.max("date"))).first()[0]
    with scratch_namespace(spark) as namespace:
        create_core_tables(namespace)
        run_concurrently(
            spark,
            lambda: staging.load_status(raw_status, namespace),
            lambda: staging.write_info(filed_under(raw_info, last_day), namespace),
        )
        build_from_staged(namespace, days=None)
        return materialize(audit_catalog(namespace))
