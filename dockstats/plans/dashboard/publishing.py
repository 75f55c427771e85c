"""Daily jobs that rebuild the dashboard's tables."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, lit

from dockstats.days import PRICE_CHANGE, Days, normalize_days
from dockstats.operators.hourly import get_distinct_station_hours
from dockstats.operators.stations import current_stations, get_daily_stations
from dockstats.operators.status import filter_valid_station_ids, readings
from dockstats.plans.dashboard import ebikes, overview, scorecard
from dockstats.plans.pipeline.availability import AVAILABILITY, build_availability
from dockstats.session import run_concurrently
from dockstats.sources import inputs
from dockstats.sources.scratch import materialize, scratch_scope
from dockstats.sources.snapshots import filter_by_row_date
from dockstats.sources.tables import TableSpec, Warehouse

SUMMARY_TABLE_NAME = "dashboard_summary"


def publish_hourly_reports(
    raw_info: DataFrame,
    warehouse: Warehouse,
    days: Days = None,
    cutoff: date = PRICE_CHANGE,
    top_n: int = 10,
) -> dict[str, TableSpec]:
    """Overwrite the hourly reports from the stored availability table, without reading raw status.

    Each table is named after its query, except `SUMMARY_TABLE_NAME`. Returns the specs by name.
    """
    with scratch_scope(warehouse.spark):
        hourly_df, stations, daily_stations = run_concurrently(
            warehouse.spark,
            lambda: materialize(
                get_distinct_station_hours(
                    warehouse.read(AVAILABILITY, normalize_days(days))
                )
            ),
            lambda: materialize(current_stations(raw_info)),
            lambda: materialize(get_daily_stations(filter_by_row_date(raw_info, days))),
        )
        reports = {
            SUMMARY_TABLE_NAME: build_summary(hourly_df, daily_stations, cutoff),
            "network_overview": overview.sum_over_stations(hourly_df),
            "charging_comparison": overview.compare_by_charging_flag(
                hourly_df, daily_stations
            ),
            "availability_cube": overview.build_cube(hourly_df, stations),
            "rolling_availability": overview.compute_moving_averages(hourly_df),
            "ebikes_before_after": ebikes.compare_before_after(hourly_df, cutoff),
            "top_ebike_stations": ebikes.rank_by_ebikes(hourly_df, stations, top_n),
        }
        return _publish_reports(warehouse, reports)


def publish_usage_reports(
    raw_status: DataFrame, raw_info: DataFrame, warehouse: Warehouse, top_n: int = 10
) -> dict[str, TableSpec]:
    """Overwrite the stock-out and turnover reports, which need a finer grain than hourly means."""
    with scratch_scope(warehouse.spark):
        stations = current_stations(raw_info)
        turnover = materialize(
            scorecard.measure_turnover(readings(raw_status), stations)
        )
        reports = {
            "full_empty_stations": scorecard.find_frequent_stockouts(raw_status),
            "high_usage_stations": scorecard.rank_by_turnover(
                turnover, top_n, busiest_first=True
            ),
            "underused_stations": scorecard.rank_by_turnover(
                turnover, top_n, busiest_first=False
            ),
        }
        return _publish_reports(warehouse, reports)


def build_summary(
    hourly_df: DataFrame, daily_stations: DataFrame, cutoff: date
) -> DataFrame:
    """Union the dashboard's three main views into one table, with `report` identifying the view.

    'overview' has hourly totals across all stations, 'station' has per-station means before and
    on or after `cutoff`, and 'charging' has means by each day's published charging flag.
    """
    flags = daily_stations.select("station_id", "date", "is_charging_station")
    hourly_df = hourly_df.withColumn("after_change", col("date") >= cutoff)
    views = [
        ("overview", hourly_df, ["period_start"], F.sum),
        (
            "station",
            filter_valid_station_ids(hourly_df),
            ["station_id", "after_change"],
            avg,
        ),
        (
            "charging",
            hourly_df.join(flags, ["station_id", "date"], "left"),
            flags.columns[2:],
            avg,
        ),
    ]
    measures = ["bikes", "ebikes", "docks"]
    view_dfs = (
        df.groupBy(lit(report).alias("report"), *keys).agg(
            count_distinct("station_id").alias("stations"),
            count("*").alias("station_hours"),
            *(agg_func(f"avg_{name}_available").alias(name) for name in measures),
        )
        for report, df, keys, agg_func in views
    )
    group_cols = [key for _, _, keys, _ in views for key in keys]
    summary_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), view_dfs
    )
    return summary_df.select(
        "report", *group_cols, "stations", "station_hours", *measures
    )


def _publish_reports(
    warehouse: Warehouse, reports: dict[str, DataFrame]
) -> dict[str, TableSpec]:
    """Materialize all reports before overwriting any, so a failed query leaves the tables intact."""
    spark = warehouse.spark
    materialized_dfs = run_concurrently(
        spark, *(partial(materialize, df) for df in reports.values())
    )
    tables = [
        warehouse.table(
            TableSpec(name, df.schema.toNullable(), cluster_by=(df.columns[0],))
        )
        for name, df in reports.items()
    ]
    run_concurrently(
        spark,
        *(partial(table.overwrite, df) for table, df in zip(tables, materialized_dfs)),
    )
    return {table.spec.name: table.spec for table in tables}


def publish_dashboard(
    spark: SparkSession, data_dir: str, cutoff: date = PRICE_CHANGE
) -> DataFrame:
    """Build the availability table once, publish hourly reports from it and return the summary."""
    warehouse = Warehouse.scratch(spark)
    raw_info = inputs.raw_info(spark, data_dir)
    build_availability(inputs.raw_status(spark, data_dir), raw_info, warehouse)
    return warehouse.read(
        publish_hourly_reports(raw_info, warehouse, cutoff=cutoff)[SUMMARY_TABLE_NAME]
    )
