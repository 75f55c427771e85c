"""Parquet tables with a declared schema and partition-level reloads.

Every replacement is a dynamic partition overwrite: Spark stages the new files and commits them only
after all tasks succeed, so a failed run keeps the old rows. The commit itself is not atomic, so a
table supports one writer at a time, and the next writer recovers an interrupted commit.
"""

import json
import logging
import time
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    raise_error,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from dockstats.operators.ranges import RANGE_COLUMN, partition_by_range, is_plain_scan
from dockstats.operators.skew import is_small_input
from dockstats.schemas import conform
from dockstats.session import cached, settings_applied
from dockstats.sources.files import Location, TemporaryFolder
from dockstats.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

_SCHEMA_FILE = "_schema.ddl"
_TIE_BREAKER_COLUMN = "tie_breaker"

# Unpartitioned tables use one constant partition so they can be overwritten in the same way.
_WHOLE_COLUMN, _WHOLE_VALUE = "part", "all"

# Keep splits small: rewrite tasks sort their input, which takes about 25x its file size in memory.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}


class SchemaMismatchError(ValueError):
    """Raised when stored data does not have the expected columns or types."""


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and layout. Rows are sorted by `cluster_by` within each file.

    If `drops_copies` is set, each write removes exact duplicate rows from its input.
    """

    name: str
    schema: StructType
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    drops_copies: bool = False


class Table:
    """A directory-backed table. Opening it creates it if missing, or else validates its schema."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.location = Location(spark, path)
        self._partition_column = spec.partition_by or _WHOLE_COLUMN
        self._create_if_absent()

    def partitions(self) -> set[str]:
        """Return the existing partition values as strings."""
        prefix = f"{self._partition_column}="
        return {
            name[len(prefix) :]
            for name in self.location.names()
            if name.startswith(prefix)
        }

    def is_new(self) -> bool:
        """Return True if no rows have been written yet."""
        prefix = f"{self._partition_column}="
        return not any(name.startswith(prefix) for name in self.location.names())

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values in `df`."""
        if self.spec.partition_by is None:
            return [_WHOLE_VALUE]
        return [
            row[0] for row in df.select(self.spec.partition_by).distinct().collect()
        ]

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table, or only `partitions` without listing the others."""
        if partitions is None:
            paths = [self.location.path]
        else:
            paths = [
                self._folder(value).path for value in self._stored_among(partitions)
            ]
        reader = self.spark.read.schema(self.spec.schema).option(
            "basePath", self.location.path
        )
        return reader.parquet(*paths).select(self.spec.schema.names)

    def for_update(self) -> "Table":
        """Recover any interrupted commit and return this table.

        A writer must call this before reading data it will replace. A writer killed after deleting
        an old partition leaves the complete new one in staging. Only a writer may move it into
        place, because a reader cannot distinguish an interrupted commit from one in progress.
        """
        for success_marker in self.location.glob(".spark-staging-*/_SUCCESS"):
            staging_dir = success_marker.parent()
            for name in staging_dir.names():
                target = self.location / name
                if (
                    name.startswith(f"{self._partition_column}=")
                    and not target.exists()
                ):
                    log.warning("restoring %s from an interrupted write", target.path)
                    (staging_dir / name).move_to(target)
        return self

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        self.for_update()._write(self._dealt_to_files(df), "append")
        self._changed()

    def replace_partitions(
        self, df: DataFrame, partitions: Collection | None = None
    ) -> None:
        """Overwrite `partitions` with `df`, leaving the other partitions unchanged.

        A listed partition that receives no rows is emptied, and a row outside the listed partitions
        fails the write. If `partitions` is None, the partitions present in `df` are replaced.
        """
        if partitions is not None:
            name = self.spec.partition_by
            partition_error = raise_error(
                f"a row lies outside the {name} partitions being replaced"
            )
            df = df.withColumn(
                name,
                when(col(name).isin(list(partitions)), col(name)).otherwise(
                    partition_error
                ),
            )
        self._replace(df, self.for_update()._stored_among(partitions or ()))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._replace(df, self.for_update().partitions())

    def append_new(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append only the rows whose key is not in the table yet, making the call idempotent."""
        if self.for_update().is_new():
            self.append(df)
            return
        with cached(df):
            self.append(
                _null_safe_anti_join(df, self.read(self.partitions_of(df)), key)
            )

    def upsert(
        self, df: DataFrame, key: Sequence[str], delete: DataFrame | None = None
    ) -> None:
        """Upsert `df` by `key` and remove the existing rows whose key appears in `delete`.

        Only affected partitions are rewritten, so a key must always map to the same partition.
        """
        if self.for_update().is_new():
            self.replace_partitions(df)
            return
        with cached(df):
            changes_df = df if delete is None else df.unionByName(delete)
            affected_partitions = self.partitions_of(changes_df)
            retained_df = _null_safe_anti_join(
                self.read(affected_partitions), changes_df, key
            )
            merged_df = retained_df.unionByName(conform(df, self.spec.schema))
            self._replace(merged_df, self._stored_among(affected_partitions))

    def rewrite(self, retained_df: DataFrame, new_df: DataFrame) -> None:
        """Rewrite the affected partitions with their retained rows plus a small `new_df`.

        The retained rows are already clustered, so they are copied without a shuffle.
        """
        retained_df = conform(retained_df, self.spec.schema)
        merged_df = retained_df.unionByName(self._dealt_to_files(new_df))
        with settings_applied(self.spark, _SMALL_SPLIT_SETTINGS):
            self._write(merged_df, "overwrite")
        self._changed()

    def draft(self) -> "Table":
        """Create a hidden, empty table with the same spec, to write, validate and `publish`."""
        draft_dir = TemporaryFolder(self.location, "_draft")
        return Table(self.spark, f"{draft_dir.path}/{self.spec.name}", self.spec)

    def publish(self, draft: "Table") -> None:
        """Publish a draft, renaming new partitions into place and overwriting existing ones."""
        draft_partitions = draft.partitions()
        existing_partitions = self.for_update().partitions()
        if draft_partitions & existing_partitions:
            self.replace_partitions(draft.read(draft_partitions & existing_partitions))
        for value in draft_partitions - existing_partitions:
            draft._folder(value).move_to(self._folder(value))
        self._changed()

    def register(self, name: str) -> None:
        """Register the table's declared columns and current files in the catalog under `name`."""
        partition_by = self.spec.partition_by
        partition_clause = f"PARTITIONED BY ({partition_by})" if partition_by else ""
        location = self.location if partition_by else self._folder(_WHOLE_VALUE)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({self._columns_ddl()}) USING parquet "
            f"{partition_clause} LOCATION {_quote_path(location)}"
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(name)
        self.spark.catalog.refreshTable(name)

    def _changed(self) -> None:
        """Hook called after every completed write."""

    def _columns_ddl(self) -> str:
        return ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}{'' if field.nullable else ' NOT NULL'}"
            for field in self.spec.schema
        )

    def _create_if_absent(self) -> None:
        declared_ddl = (
            f"({self._columns_ddl()}) PARTITIONED BY ({self._partition_column})"
        )
        if (
            stored_ddl := (self.location / _SCHEMA_FILE).record_once(declared_ddl)
        ) != declared_ddl:
            raise SchemaMismatchError(
                f"{self.location.path} is {stored_ddl}, not {declared_ddl}"
            )

    def _folder(self, value: str) -> Location:
        return self.location / f"{self._partition_column}={value}"

    def _stored_among(self, partitions: Collection) -> list[str]:
        return sorted(
            {str(value) for value in partitions if self._folder(value).exists()}
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        start_time = time.monotonic()
        (
            df.sortWithinPartitions(self._partition_column, *self.spec.cluster_by)
            .write.mode(mode)
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self._partition_column)
            .parquet(self.location.path)
        )
        log.info(
            "wrote %s (%s) in %.1f s",
            self.location.path,
            mode,
            time.monotonic() - start_time,
        )

    def _dealt_to_files(self, df: DataFrame) -> DataFrame:
        """Range-partition `df` in clustering order so each file covers a narrow key range."""
        df = conform(df, self.spec.schema)
        partition_col = self._partition_column
        if self.spec.partition_by is None:
            df = df.withColumn(partition_col, lit(_WHOLE_VALUE))
        if is_small_input(df):
            # Rebalancing produces about one file per partition and avoids range sampling.
            return self._without_copies(df).hint("rebalance", partition_col)
        # Add a tie-breaker so that even a single hot key is split: the source partition ID, or a
        # row hash if duplicates must be co-located for deduplication.
        tie_breaker = (
            F.hash(*df.columns) if self.spec.drops_copies else spark_partition_id()
        )
        df = df.withColumn(_TIE_BREAKER_COLUMN, tie_breaker)
        key = [partition_col, *self.spec.cluster_by, _TIE_BREAKER_COLUMN]
        # Spark's built-in sampling reuses upstream shuffles, which a second read would recompute.
        repartitioned_df = (
            partition_by_range(df, key)
            if is_plain_scan(df)
            else df.repartitionByRange(*key)
        )
        return self._without_copies(repartitioned_df).drop(
            _TIE_BREAKER_COLUMN, RANGE_COLUMN
        )

    def _without_copies(self, df: DataFrame) -> DataFrame:
        return df.distinct() if self.spec.drops_copies else df

    def _replace(self, df: DataFrame, stale_partitions: Collection[str]) -> None:
        partition_dirs = [self._folder(value) for value in stale_partitions]
        old_files = [
            next(partition_dir.names(), None) for partition_dir in partition_dirs
        ]
        self._write(self._dealt_to_files(df), "overwrite")
        # A dynamic overwrite skips partitions that got no rows, so those still hold the old files.
        for partition_dir, old_file in zip(partition_dirs, old_files):
            if old_file and (partition_dir / old_file).exists():
                empty_df = self.read(()).drop(self._partition_column)
                empty_df.write.mode("overwrite").parquet(partition_dir.path)
        self._changed()


class _CatalogTable(Table):
    """A table that keeps its catalog entry up to date."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec, name: str):
        super().__init__(spark, path, spec)
        self._name = name
        self._changed()

    def _changed(self) -> None:
        self.register(self._name)


def _quote_path(location: Location) -> str:
    return "'" + location.qualified().replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_table(location: Location) -> bool:
    """Return True if `location` holds a `Table`, whose files may be rewritten at any time."""
    return (location / _SCHEMA_FILE).exists()


def _null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of `left_df` whose join key is not in `right_df`, treating nulls as equal."""
    right_keys_df = right_df.select(struct(*key).alias("other_key")).distinct()
    return left_df.join(right_keys_df, struct(*key) == col("other_key"), "left_anti")


class Warehouse:
    """A directory of tables, each in a subdirectory named after the table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._opened: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse for a trial run. It lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, spec: TableSpec) -> Table:
        """Open a table, creating it with its declared schema if it does not exist."""
        table = self._opened.get(spec.name)
        if table is None or table.spec != spec:
            table = self._opened[spec.name] = self._open(spec)
        return table

    def read(self, spec: TableSpec, partitions: Collection | None = None) -> DataFrame:
        """Read a table written by another job, optionally limited to `partitions`."""
        return self.table(spec).read(partitions)

    def _open(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.path(spec.name), spec)


class Namespace(Warehouse):
    """A warehouse backed by a session catalog database, which is created if it does not exist.

    Tables are read by name and written to their catalog location. Unregistered tables are created
    under `root`, which defaults to the database location.
    """

    def __init__(self, spark: SparkSession, database: str, root: str | None = None):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        super().__init__(spark, root or spark.catalog.getDatabase(database).locationUri)
        self.database = database

    def name_of(self, spec: TableSpec) -> str:
        return f"{self.database}.{spec.name}"

    def read(self, spec: TableSpec, partitions: Collection | None = None) -> DataFrame:
        if not self.spark.catalog.tableExists(self.name_of(spec)):
            self.table(spec)
        df = self.spark.table(self.name_of(spec)).select(spec.schema.names)
        if partitions is None:
            return df
        return df.filter(col(spec.partition_by).isin(list(partitions)))

    def _open(self, spec: TableSpec) -> Table:
        name = self.name_of(spec)
        path = self.path(spec.name)
        if self.spark.catalog.tableExists(name):
            metadata_json = self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {name} AS JSON"
            ).first()[0]
            path = json.loads(metadata_json).get("location", "")
            suffix = "" if spec.partition_by else f"/{_WHOLE_COLUMN}={_WHOLE_VALUE}"
            if not (path and path.endswith(suffix)):
                raise SchemaMismatchError(
                    f"{name} can be read, but not safely replaced, from here"
                )
            path = path.removesuffix(suffix)
        return _CatalogTable(self.spark, path, spec, name)


@contextmanager
def scratch_namespace(spark: SparkSession) -> Iterator[Namespace]:
    """Create a temporary database in a scratch directory and drop it on exit."""
    database = f"dockstats_{uuid4().hex}"
    location = Location(spark, create_scratch_folder(spark))
    spark.sql(f"CREATE DATABASE {database} LOCATION {_quote_path(location)}")
    try:
        yield Namespace(spark, database)
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
