"""Replay refresh requests and find the days that need a rerun."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    date_sub,
    expr,
    lit,
    when,
)

from dockstats import schemas
from dockstats.functions import text
from dockstats.plans.pipeline.availability import AVAILABILITY, build_availability
from dockstats.sources import inputs
from dockstats.sources.tables import TableSpec, Warehouse

# The outcome of each request: 'refused' (invalid date), 'no_data', 'superseded' or 'built'.
REQUEST_OUTCOMES = TableSpec(
    "refresh_outcomes",
    schemas.build_schema(
        **schemas.get_column_types(schemas.REFRESH_REQUESTS),
        date=schemas.DATE,
        outcome=schemas.STRING
    ),
    cluster_by=("request_id",),
)


def resolve_target_dates(requests: DataFrame) -> DataFrame:
    """Parse `target_date` into `date`: the day before the request if blank, null if invalid."""
    target_date = col("target_date")
    previous_day = date_sub(col("requested_at").cast("date"), 1)
    is_blank = target_date.isNull() | (target_date == "")
    return requests.withColumn(
        "date", when(is_blank, previous_day).otherwise(text.to_exact_date(target_date))
    )


def _get_requested_days(requests: DataFrame) -> DataFrame:
    """Return the request count and last run time for each requested day."""
    return (
        resolve_target_dates(requests)
        .filter(col("date").isNotNull())
        .groupBy("date")
        .agg(count("*").alias("requests"), F.max("requested_at").alias("last_run_at"))
    )


def _join_last_run(
    raw_snapshots: DataFrame, requested_days: DataFrame, how: str
) -> DataFrame:
    # One row per day is small enough to broadcast; a shuffle by date would leave most tasks idle.
    last_runs = requested_days.select(col("date").cast("string"), "last_run_at")
    return raw_snapshots.join(broadcast(last_runs), "date", how)


def replay_requests(
    requests: DataFrame,
    raw_status: DataFrame,
    raw_info: DataFrame,
    warehouse: Warehouse,
) -> None:
    """Rebuild availability as if the requests had run in order, and record their outcomes.

    Each request reads only the data that had arrived by then and overwrites its whole day. Only
    the latest request per day affects the result, so all days can be built in one pass.
    """
    requested_days = _get_requested_days(requests)
    availability = warehouse.table(AVAILABILITY)
    partitions = availability.partitions_of(requested_days)
    feeds_as_of_last_run = (
        _join_last_run(df, requested_days, "inner").filter("arrived_at <= last_run_at")
        for df in (raw_status, raw_info)
    )
    build_availability(*feeds_as_of_last_run, warehouse, partitions)

    built_days = (
        availability.read(partitions)
        .select("date", lit(True).alias("has_rows"))
        .distinct()
    )
    outcome = (
        when(col("date").isNull(), "refused")
        .when(col("has_rows").isNull(), "no_data")
        .when(col("requested_at") < col("last_run_at"), "superseded")
        .otherwise("built")
    )
    enriched = (
        resolve_target_dates(requests)
        .join(requested_days, "date", "left")
        .join(built_days, "date", "left")
    )
    warehouse.table(REQUEST_OUTCOMES).upsert(
        enriched.withColumn("outcome", outcome), ["request_id"]
    )


def find_pending_days(requests: DataFrame, raw_status: DataFrame) -> DataFrame:
    """Return the refresh state and unprocessed row count for each day with requests or data."""
    requested_days = _get_requested_days(requests)
    arrival_stats = (
        _join_last_run(raw_status, requested_days, "left")
        .groupBy("date")
        .agg(
            count("*").alias("raw_rows"),
            count_if(expr("(arrived_at <= last_run_at) IS NOT TRUE")).alias(
                "missed_rows"
            ),
            F.max("arrived_at").alias("last_arrival"),
        )
        .withColumn("date", text.to_date(col("date")))
    )
    state = (
        when(col("raw_rows") == 0, "no_data")
        .when(col("requests") == 0, "never_run")
        .when(col("missed_rows") > 0, "stale")
        .otherwise("current")
    )
    return (
        requested_days.join(arrival_stats, "date", "full")
        .fillna(0, ["requests", "raw_rows", "missed_rows"])
        .withColumn("state", state)
    )


def replay_refresh_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the availability table after replaying the nightly and manual refresh requests."""
    warehouse = Warehouse.scratch(spark)
    raw_feeds = inputs.raw_status(spark, data_dir), inputs.raw_info(spark, data_dir)
    replay_requests(inputs.refresh_requests(spark, data_dir), *raw_feeds, warehouse)
    return warehouse.table(AVAILABILITY).read()


def pending_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which days were never refreshed or received files after their last refresh."""
    requests = inputs.refresh_requests(spark, data_dir)
    return find_pending_days(requests, inputs.raw_status(spark, data_dir))
