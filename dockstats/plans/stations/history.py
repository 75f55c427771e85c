"""Station history (SCD Type 2), preserving changes lost when the dimension is overwritten daily."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lag,
    last,
    lead,
    sort_array,
    struct,
)

from dockstats import schemas
from dockstats.days import Days
from dockstats.functions import stock
from dockstats.functions.labels import explode_labels
from dockstats.operators.hourly import station_hours
from dockstats.operators.ranking import get_latest_per_group
from dockstats.operators.stations import get_daily_stations, typed_info
from dockstats.operators.status import filter_valid_station_ids, with_run_number
from dockstats.sources import inputs
from dockstats.sources.snapshots import filter_by_row_date
from dockstats.sources.tables import TableSpec, Warehouse

_OBSERVATION_SCHEMA = schemas.build_schema(
    date=schemas.DATE,
    captured_at=schemas.TIMESTAMP_NTZ,
    capture_id=schemas.LONG,
    entry_no=schemas.INT,
)

# Each version records its source row for each day in `sightings`. This lets a late-arriving capture
# be merged without rereading the raw snapshots, even for a day in the middle of a version.
STATION_HISTORY = TableSpec(
    "station_history",
    schemas.build_schema(
        {"station_id", "version_no", "valid_from"},
        station_id=schemas.INT,
        version_no=schemas.INT,
        valid_from=schemas.DATE,
        valid_to=schemas.DATE,
        last_seen=schemas.DATE,
        **schemas.STATION_DETAIL_FIELDS,
        sightings=schemas.array_of(_OBSERVATION_SCHEMA),
    ),
    cluster_by=("station_id",),
)


def derive_versions(station_days: DataFrame) -> DataFrame:
    """Collapse successive station days with equal details into versions; `valid_to` is exclusive."""
    date_window = Window.partitionBy("station_id").orderBy("date")
    version_window = Window.partitionBy("station_id").orderBy("version_no")
    return (
        with_run_number(station_days, date_window, *schemas.STATION_DETAIL_FIELDS)
        .withColumn("version_no", col("run_no").cast("int"))
        .groupBy("station_id", "version_no", *schemas.STATION_DETAIL_FIELDS)
        .agg(
            F.min("date").alias("valid_from"),
            F.max("date").alias("last_seen"),
            sort_array(collect_list(struct(*_OBSERVATION_SCHEMA.names))).alias(
                "sightings"
            ),
        )
        .withColumn("valid_to", lead("valid_from").over(version_window))
    )


def merge_history(raw_info: DataFrame, warehouse: Warehouse, days: Days = None) -> None:
    """Merge station info rows for any dates into the history; the result matches a full rebuild."""
    table = warehouse.table(STATION_HISTORY).for_update()
    columns = ["station_id", *schemas.STATION_DETAIL_FIELDS]
    new_rows = filter_valid_station_ids(
        typed_info(filter_by_row_date(raw_info, days))
    ).select(*columns, *_OBSERVATION_SCHEMA.names)
    existing_rows = (
        table.read()
        .join(new_rows.select("station_id").distinct(), "station_id", "left_semi")
        .select(*columns, inline("sightings"))
    )
    station_days = get_latest_per_group(
        existing_rows.unionByName(new_rows), ["station_id", "date"]
    )
    table.upsert(derive_versions(station_days), ["station_id"])


def list_changes(raw_info: DataFrame) -> DataFrame:
    """Diff each daily snapshot against the network's previous one, regardless of any date gap."""
    keys = ["feed_id", "date", "station_id"]
    valid_rows = filter_valid_station_ids(typed_info(raw_info))
    daily_info = get_latest_per_group(valid_rows, keys)
    details = struct("name", "capacity", "lat", "lon", "is_charging_station")
    date_pairs = (
        valid_rows.select("feed_id", "date")
        .distinct()
        .withColumn(
            "previous_date",
            lag("date").over(Window.partitionBy("feed_id").orderBy("date")),
        )
        .filter(col("previous_date").isNotNull())
    )
    current = daily_info.select(*keys, details.alias("after")).join(
        date_pairs, ["feed_id", "date"]
    )
    previous = (
        daily_info.select(*keys, details.alias("before"))
        .withColumnRenamed("date", "previous_date")
        .join(date_pairs, ["feed_id", "previous_date"])
    )

    def has_changed(field: str) -> Column:
        in_both = col("before").isNotNull() & col("after").isNotNull()
        return in_both & ~col(f"before.{field}").eqNullSafe(col(f"after.{field}"))

    change = explode_labels(
        added=col("before").isNull(),
        removed=col("after").isNull(),
        renamed=has_changed("name"),
        resized=has_changed("capacity"),
        moved=has_changed("lat") | has_changed("lon"),
        charging=has_changed("is_charging_station"),
    )
    return current.join(previous, [*keys, "previous_date"], "full").select(
        *keys,
        change.alias("change"),
        "previous_date",
        col("before.capacity").alias("capacity_before"),
        col("after.capacity").alias("capacity_after"),
    )


def with_last_known_details(hourly_rows: DataFrame, raw_info: DataFrame) -> DataFrame:
    """As-of join each station hour to the latest details published on or before its date.

    Each station hour is returned exactly once. The inputs are unioned and details forward-filled
    per station, which costs one sort, whereas a range join would compare every hour with every day.
    """
    details = struct(
        "name", "capacity", "is_charging_station", col("date").alias("info_date")
    )
    daily_info = get_daily_stations(raw_info).select(
        "station_id", "date", details.alias("details")
    )
    fill_window = (
        Window.partitionBy("station_id")
        .orderBy("date", col("hour").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        hourly_rows.unionByName(daily_info, allowMissingColumns=True)
        .withColumn("details", last("details", ignorenulls=True).over(fill_window))
        .filter(col("hour").isNotNull())
        .select(*hourly_rows.columns, "details.*")
    )


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each station's details, with its validity period."""
    warehouse = Warehouse.scratch(spark)
    merge_history(inputs.raw_info(spark, data_dir), warehouse)
    return warehouse.table(STATION_HISTORY).read().drop("sightings")


def station_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change log of stations added, removed, renamed, resized, moved or electrified."""
    return list_changes(inputs.raw_info(spark, data_dir))


def availability_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly availability with as-of details, tolerating missing or duplicate info rows."""
    hourly_rows = station_hours(inputs.raw_status(spark, data_dir))
    return with_last_known_details(
        hourly_rows, inputs.raw_info(spark, data_dir)
    ).select(
        "station_id",
        "period_start",
        "avg_bikes_available",
        "avg_ebikes_available",
        "name",
        "capacity",
        "is_charging_station",
        "info_date",
        stock.per_dock(col("avg_bikes_available"), col("capacity")).alias("fill_rate"),
    )
