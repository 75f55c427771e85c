"""Compact archived raw status and read it with schemas merged across loader versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    count_distinct,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from dockstats import schemas
from dockstats.days import Days
from dockstats.functions import text
from dockstats.operators.skew import estimate_partition_count, thin_copies
from dockstats.sources import inputs
from dockstats.sources.drift import read_merged
from dockstats.sources.scratch import materialize
from dockstats.sources.snapshots import filter_by_row_date
from dockstats.sources.tables import TableSpec, Warehouse

COMPACTED_STATUS = TableSpec(
    "compacted_status",
    schemas.RAW_STATUS,
    "date",
    ("station_id", "hour"),
    drops_copies=True,
)

_NETWORK_DAY_KEY = ["date", "feed_id"]

# Captures for each network and date are salted into this many buckets to validate them in parallel.
_SALT_BUCKETS = 4

# Duplicates shuffle to the same task. If any network and date has more than this many, they are
# partially deduplicated first to limit skew.
_DUPLICATE_SKEW_THRESHOLD = 1_000_000


class ControlTotalsError(RuntimeError):
    """The compacted files did not match the input's control totals and were not published."""


def compact(
    raw_status: DataFrame, warehouse: Warehouse, days: Days = None
) -> DataFrame:
    """Compact raw status into a few large files per date, dropping redelivered duplicates.

    The input is never modified. The new files are published only if their control totals, which
    include a checksum of all values, match the input's. Returns the totals per date and network.
    """
    source_df = filter_by_row_date(raw_status, days).select(schemas.RAW_STATUS.names)
    table = warehouse.table(COMPACTED_STATUS)
    draft = table.draft()
    expected = materialize(_compute_input_totals(source_df))
    skewed_groups = expected.filter(
        col("rows_before") - col("before.entries") > _DUPLICATE_SKEW_THRESHOLD
    )
    draft.append(source_df if skewed_groups.isEmpty() else thin_copies(source_df))
    actual = _compute_control_totals(
        _select_checksum_columns(draft.read()).withColumn("count", lit(1)),
        _NETWORK_DAY_KEY,
        "after",
    )
    totals = materialize(expected.join(actual, _NETWORK_DAY_KEY, "full"))
    if mismatch := totals.filter("NOT (before <=> after)").first():
        raise ControlTotalsError(f"compacted files differ from their input: {mismatch}")
    table.publish(draft)
    return totals.select(
        text.to_date(col("date")).alias("date"),
        "feed_id",
        "rows_before",
        "rows_after",
        "after.captures",
        "after.bikes_total",
    )


def _select_checksum_columns(df: DataFrame) -> DataFrame:
    """Select the inputs to the control totals: key, capture id, bike count and full-row hash."""
    checksum = xxhash64(*df.columns).alias("hash")
    return df.select(*_NETWORK_DAY_KEY, "capture_id", "num_bikes_available", checksum)


def _compute_input_totals(df: DataFrame) -> DataFrame:
    """Compute control totals for input that may contain duplicates.

    A single shuffle co-locates both duplicate rows and the rows of each capture.
    """
    salt = pmod(F.hash("capture_id"), _SALT_BUCKETS)
    num_partitions = (
        estimate_partition_count(df) or df.sparkSession.sparkContext.defaultParallelism
    )
    salted_df = (
        _select_checksum_columns(df)
        .repartition(num_partitions, *_NETWORK_DAY_KEY, salt)
        .withColumn("share", salt)
    )
    return _compute_control_totals(
        salted_df.groupBy(salted_df.columns).count(),
        [*_NETWORK_DAY_KEY, "share"],
        "before",
    )


def _compute_control_totals(
    entries: DataFrame, group_cols: list[str], phase: str
) -> DataFrame:
    """Compute the row count and the totals that deduplication must preserve, per network and date.

    Totals are pre-aggregated by `group_cols`, which must not split a capture across groups.
    """
    partial_totals = entries.groupBy(group_cols).agg(
        F.sum("count").alias("rows"),
        count("*").alias("entries"),
        count_distinct("capture_id").alias("captures"),
        zeroifnull(F.sum("num_bikes_available")).alias("bikes_total"),
        bit_xor("hash").alias("checksum"),
    )
    sums = (F.sum(name).alias(name) for name in ("entries", "captures", "bikes_total"))
    invariants = struct(*sums, bit_xor("checksum").alias("checksum"))
    return partial_totals.groupBy(_NETWORK_DAY_KEY).agg(
        F.sum("rows").alias(f"rows_{phase}"), invariants.alias(phase)
    )


def compact_raw_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all raw status and return the control totals."""
    return compact(inputs.raw_status(spark, data_dir), Warehouse.scratch(spark))


def scan_parquet_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw status from the current and legacy loaders, merging their schemas."""
    paths = [
        inputs.table_path(spark, data_dir, name)
        for name in ("raw_status", "legacy_status")
    ]
    return read_merged(spark, paths, schemas.RAW_STATUS)
