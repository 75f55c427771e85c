"""Raw snapshot storage. All rows of one network and snapshot key are written or replaced together.

Snapshots of all networks are partitioned by key prefix and sorted by key within files. A capture
with no stations is stored as one placeholder row with a null `entry_no`, so that a late-arriving
older capture cannot overwrite it. The readers in this module filter out placeholder rows.

A row is *misfiled* when its date differs from the date in its snapshot key. The store indexes the
partitions holding misfiled rows by date, so all rows of a date can be read without a full scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    lit,
    regexp_extract,
    struct,
    when,
)
from pyspark.sql.types import StructType

from dockstats import schemas
from dockstats.days import Days, normalize_days
from dockstats.functions import clock, text
from dockstats.session import cached
from dockstats.sources.files import Location
from dockstats.sources.scratch import materialize
from dockstats.sources.tables import SchemaMismatchError, Table, TableSpec, is_table

PARTITION_COLUMN = "snapshot_folder"

# Length of the snapshot key prefix used for partitioning. Finer partitions make replacing a
# snapshot cheaper and suit large volumes; coarser ones produce fewer files.
PARTITION_GRAINS = {
    "day": len("yyyyMMdd"),
    "hour": len("yyyyMMdd_HH"),
    "slot": len("yyyyMMdd_HH-mm"),
}

# History that is bulk loaded, rather than poll by poll, does not benefit from small partitions.
BULK_GRAIN = "day"

_MISFILED_INDEX_DIR = "_strays"

_DATE_PREFIX_PATTERN = r"^[0-9]{8}(_[0-9]{2}(-[0-9]{2})?)?"

# A letter prefix stops Spark from inferring a numeric type for partition values.
_PARTITION_PREFIX = "k"


def build_store_spec(name: str, raw_schema: StructType) -> TableSpec:
    """Build the table spec for a snapshot store with the given raw schema."""
    store_schema = schemas.build_schema(
        **schemas.get_column_types(raw_schema), **{PARTITION_COLUMN: schemas.STRING}
    )
    return TableSpec(
        name,
        store_schema,
        PARTITION_COLUMN,
        ("snapshot_key", "feed_id", "capture_id", "entry_no"),
    )


def with_partition_column(
    df: DataFrame, store: Table, grain: str | None = None
) -> DataFrame:
    """Add the store's partition column. Keys without a date prefix share one partition.

    The first write fixes the store's `grain`, which defaults to 'hour'. With a different grain,
    existing snapshots would be looked up in the wrong partition and then duplicated.
    """
    stored_grain = (store.location / "_grain").record_once(grain or "hour")
    if grain not in (None, stored_grain):
        raise SchemaMismatchError(
            f"{store.location.path} has a folder per {stored_grain}, not per {grain}"
        )
    prefix = regexp_extract("snapshot_key", _DATE_PREFIX_PATTERN, 0).substr(
        1, PARTITION_GRAINS[stored_grain]
    )
    return df.withColumn(PARTITION_COLUMN, concat(lit(_PARTITION_PREFIX), prefix))


def prepare_partitioned_write(
    df: DataFrame,
    store: Table,
    grain: str | None = None,
    stamps: DataFrame | None = None,
) -> DataFrame:
    """Add the partition column and index the partitions of misfiled rows before a write.

    The index is updated first, so an interrupted write can leave extra entries but no missing ones.
    `stamps` is an optional cheaper DataFrame containing every `date` and `snapshot_key` in `df`.
    """
    index_dir = store.location / _MISFILED_INDEX_DIR
    if store.for_update().is_new():
        index_dir.make_folder()
    if index_dir.exists():
        misfiled_df = (df if stamps is None else stamps).filter(~key_matches_date())
        index_df = with_partition_column(misfiled_df, store, grain).select(
            text.to_exact_date(col("date")), PARTITION_COLUMN
        )
        for day, partition in index_df.distinct().collect():
            if day:
                (index_dir / f"{day}/{partition}").make_folder()
    return with_partition_column(df, store, grain)


def key_matches_date() -> Column:
    """Return a predicate that is true when a raw row's snapshot key starts with the row's date."""
    return col("snapshot_key").startswith(clock.day_key(col("date")))


def drop_placeholders(df: DataFrame) -> DataFrame:
    """Drop placeholder rows, keeping only station entries."""
    return df.filter(col("entry_no").isNotNull())


def read_snapshots(
    spark: SparkSession, path: str, raw_schema: StructType, days: Days = None
) -> DataFrame:
    """Read raw rows from a snapshot store or plain Parquet files, optionally filtered by key date.

    Store partitions outside `days` are not listed, so a long history adds no cost.
    """
    store = Location(spark, path)
    globs = None if days is None or not is_table(store) else _partition_globs(days)
    return filed_under(_read_partitions(store, raw_schema, globs), days)


def read_by_row_date(
    spark: SparkSession, path: str, raw_schema: StructType, days: Days
) -> DataFrame:
    """Read raw rows like `read_snapshots`, but filter by row date instead of key date."""
    store, globs = Location(spark, path), None
    if days is not None and (store / _MISFILED_INDEX_DIR).exists():
        globs = [
            *_partition_globs(days),
            *_list_misfiled_partitions(store / _MISFILED_INDEX_DIR, days),
        ]
    return filter_by_row_date(_read_partitions(store, raw_schema, globs), days)


def _read_partitions(
    store: Location, raw_schema: StructType, globs: list[str] | None
) -> DataFrame:
    reader = store.spark.read.schema(raw_schema)
    paths = {store.path}
    if globs:
        paths = {
            directory.path
            for directory in store.glob(f"{PARTITION_COLUMN}={{{','.join(globs)}}}")
        }
        reader = reader.option("basePath", store.path)
    df = reader.parquet(*paths)
    if PARTITION_COLUMN not in df.columns:
        return df
    if (index_dir := store / _MISFILED_INDEX_DIR).exists():
        # Store the index path in column metadata so `filter_by_row_date` can prune partitions.
        df = df.withMetadata(PARTITION_COLUMN, {_MISFILED_INDEX_DIR: index_dir.path})
    return drop_placeholders(df)


def filter_by_snapshot_key(raw_df: DataFrame, snapshot_key: str) -> DataFrame:
    """Return the snapshots with the given key, pruning a store's other partitions."""
    if PARTITION_COLUMN in raw_df.columns:
        raw_df = raw_df.filter(
            lit(_PARTITION_PREFIX + snapshot_key).startswith(col(PARTITION_COLUMN))
        )
    return raw_df.filter(col("snapshot_key") == snapshot_key)


def filed_under(raw_df: DataFrame, days: Days) -> DataFrame:
    """Return the snapshots whose key starts with one of `days`, regardless of row date."""
    if days is None:
        return raw_df
    if PARTITION_COLUMN in raw_df.columns:
        raw_df = raw_df.filter(_partition_filter(days))
    return raw_df.filter(_starts_with(col("snapshot_key"), _key_prefixes(days)))


def filter_by_row_date(raw_df: DataFrame, days: Days) -> DataFrame:
    """Return the raw rows whose `date` is one of `days`, regardless of partition."""
    if days is None:
        return raw_df
    if PARTITION_COLUMN in raw_df.columns and (
        index_path := raw_df.schema[PARTITION_COLUMN].metadata.get(_MISFILED_INDEX_DIR)
    ):
        misfiled_partitions = _list_misfiled_partitions(
            Location(raw_df.sparkSession, index_path), days
        )
        raw_df = raw_df.filter(
            _partition_filter(days) | col(PARTITION_COLUMN).isin(misfiled_partitions)
        )
    return raw_df.filter(
        col("date").isin([day.isoformat() for day in normalize_days(days)])
    )


def _list_misfiled_partitions(index_dir: Location, days: Days) -> list[str]:
    entries = (
        index_dir.glob(f"{{{','.join(map(str, normalize_days(days)))}}}/*")
        if normalize_days(days)
        else []
    )
    return sorted({entry.path.rpartition("/")[2] for entry in entries})


def _partition_filter(days: Days) -> Column:
    return _starts_with(
        col(PARTITION_COLUMN), [_PARTITION_PREFIX + day for day in _key_prefixes(days)]
    )


def _partition_globs(days: Days) -> list[str]:
    return [f"{_PARTITION_PREFIX}{day}*" for day in _key_prefixes(days)]


def _key_prefixes(days: Days) -> list[str]:
    return [day.isoformat().replace("-", "") for day in normalize_days(days)]


def _starts_with(column: Column, prefixes: Sequence[str]) -> Column:
    """Match any of the equal-length `prefixes`, adding bounds for Parquet predicate pushdown."""
    if not prefixes:
        return lit(False)
    first, last = min(prefixes), max(prefixes)
    upper_bound = last[:-1] + chr(ord(last[-1]) + 1)
    return (
        (column >= first)
        & (column < upper_bound)
        & column.substr(1, len(first)).isin(prefixes)
    )


def upsert_snapshots(
    table: Table,
    incoming_df: DataFrame,
    key: Sequence[str] = ("snapshot_key", "feed_id"),
    recency: Sequence[str] = ("captured_at", "capture_id"),
) -> DataFrame:
    """Upsert each incoming snapshot unless the stored one with the same key is at least as recent.

    `incoming_df` holds the rows of one capture per key. Only partitions with a replaced snapshot
    are rewritten; new snapshots in other partitions are appended. Returns each incoming key with
    its `action`: 'inserted', 'replaced' or 'kept'.
    """
    key = list(key)
    if table.for_update().is_new():
        table.replace_partitions(incoming_df)
        return incoming_df.select(*key, lit("inserted").alias("action")).distinct()
    with cached(incoming_df):
        actions_df = materialize(
            _resolve_upsert_actions(table, incoming_df, key, recency)
        )
        _write_changes(
            table, incoming_df, actions_df.filter(col("action") != "kept"), key
        )
    return actions_df.select(*key, "action")


def _resolve_upsert_actions(
    table: Table, incoming_df: DataFrame, key: list[str], recency: Sequence[str]
) -> DataFrame:
    """Return each incoming key with its partition and upsert `action`."""
    partition_col = table.spec.partition_by
    latest_version = F.max(struct(*recency))
    incoming_versions_df = incoming_df.groupBy(*key, partition_col).agg(
        latest_version.alias("offered")
    )
    stored_versions_df = (
        table.read(table.partitions_of(incoming_df))
        .groupBy(key)
        .agg(latest_version.alias("stored"))
    )
    action = (
        when(col("stored").isNull(), "inserted")
        .when(col("offered") > col("stored"), "replaced")
        .otherwise("kept")
    )
    return incoming_versions_df.join(stored_versions_df, key, "left").select(
        *key, partition_col, action.alias("action")
    )


def _write_changes(
    table: Table, incoming_df: DataFrame, changes_df: DataFrame, key: list[str]
) -> None:
    partition_col = table.spec.partition_by
    partition_flags = (
        changes_df.groupBy(partition_col)
        .agg(bool_or(col("action") == "replaced"))
        .collect()
    )
    rewrite_partitions = [
        name for name, has_replacement in partition_flags if has_replacement
    ]
    append_partitions = [
        name for name, has_replacement in partition_flags if not has_replacement
    ]
    upserts_df = incoming_df.join(changes_df, key, "left_semi")
    if rewrite_partitions:
        # Materialize the replaced keys so Spark can tell when they are small enough to broadcast.
        replaced_keys_df = materialize(
            changes_df.filter(col("action") == "replaced").select(key)
        )
        retained_df = table.read(rewrite_partitions).join(
            replaced_keys_df, key, "left_anti"
        )
        table.rewrite(
            retained_df, upserts_df.filter(col(partition_col).isin(rewrite_partitions))
        )
    if append_partitions:
        table.append(upserts_df.filter(col(partition_col).isin(append_partitions)))
