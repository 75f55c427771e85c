"""Range partitioning for file scans, with partitions small enough to sort in memory.

Spark's built-in range partitioning reads every full row a second time just to sample its keys, and
its partition count does not scale with the row count. This module samples only the keys.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    from_json,
    get,
    lit,
    octet_length,
    sort_array,
    struct,
    to_json,
    when,
    zeroifnull,
)

from dockstats.session import cached

RANGE_COLUMN = "range_no"

# Target in-memory size of a range. Smaller ranges are used only to keep all cores busy.
MAX_RANGE_BYTES = 192 << 20
_MIN_RANGE_BYTES = 32 << 20

_ROWS_PER_SAMPLE = 500
_SAMPLES_PER_RANGE = 200


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether `df` reads directly from files, so rescanning a few columns is cheap."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def partition_by_range(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Range-partition by `key`, numbering ranges in `RANGE_COLUMN`. Equal keys are co-located."""
    key_struct = struct(*key).cast(df.select(*key).schema.toNullable())
    sampled = df.sample(1 / _ROWS_PER_SAMPLE, seed=0)
    with cached(
        sampled.select(key_struct.alias("key"), _estimate_row_bytes(df).alias("size"))
    ) as sample:
        num_samples, size = sample.agg(count("*"), zeroifnull(F.sum("size"))).first()
        size, cores = (
            size * _ROWS_PER_SAMPLE,
            df.sparkSession.sparkContext.defaultParallelism,
        )
        target_ranges = max(
            ceil(size / MAX_RANGE_BYTES), min(cores, size // _MIN_RANGE_BYTES)
        )
        if (num_ranges := min(target_ranges, num_samples)) <= 1:
            return df.withColumn(RANGE_COLUMN, lit(0)).hint("rebalance", key[0])
        bounds = _compute_range_bounds(
            sample.sample(min(1.0, num_ranges * _SAMPLES_PER_RANGE / num_samples), 1),
            num_ranges,
        )
    df = df.withColumns({RANGE_COLUMN: lit(0), "range_key": key_struct})
    # Binary search for the number of bounds below the key.
    for step in (1 << bit for bit in reversed(range((num_ranges - 1).bit_length()))):
        exceeds_bound = get(bounds, col(RANGE_COLUMN) + (step - 1)) < col("range_key")
        df = df.withColumn(
            RANGE_COLUMN, col(RANGE_COLUMN) + when(exceeds_bound, step).otherwise(0)
        )
    return df.drop("range_key").repartitionById(num_ranges, RANGE_COLUMN)


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    varlen_cols = (name for name, dtype in df.dtypes if dtype in ("string", "binary"))
    return sum(
        (zeroifnull(octet_length(name)) for name in varlen_cols),
        lit(8 * len(df.columns)),
    )


def _compute_range_bounds(sample: DataFrame, num_ranges: int) -> Column:
    """Return the boundary keys that split a sample into equal-sized ranges, as a constant array."""
    keys = sample.agg(sort_array(collect_list("key")).alias("keys"))
    upper_bound = f"keys[int((bigint(n) * size(keys) - 1) div {num_ranges})]"
    bounds = keys.selectExpr(
        f"transform(sequence(1, {num_ranges - 1}), n -> {upper_bound}) AS cuts"
    )
    return from_json(
        lit(bounds.select(to_json("cuts")).first()[0]), bounds.schema[0].dataType
    )
