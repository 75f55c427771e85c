"""Utilities for handling data skew and sizing partitions."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    spark_partition_id,
)

# Caps the broadcast list of hot keys. Any key beyond the cap holds less than one
# ten-thousandth of the rows, and is joined unsalted with the same result.
MAX_SALTED_KEYS = 10_000

# Target on-disk input size per task: roughly 700,000 rows of status data.
STORED_BYTES_PER_TASK = 6 << 20

# A task that sorts its rows only once can handle this multiple of `STORED_BYTES_PER_TASK`.
_MAX_SHARES = 8

# A key with more rows than this would overload the task that processes it.
HOT_KEY_ROW_THRESHOLD = 100_000

_ROWS_PER_SAMPLE = 1_000

_UNKNOWN_SIZE = 2**63 - 1


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    rows_per_shard: int = 1_000,
) -> DataFrame:
    """Run an inner or left equi-join, salting hot keys to spread their `right` rows across tasks.

    Adaptive query execution splits neither the right side of a left join nor a key with small
    input but large output. Here a hot key's right rows are hashed into shards, and its left rows
    are replicated once per shard.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"cannot salt a {how} join")
    key = list(key)
    hot_keys = (
        right.groupBy(key)
        .agg(ceil(count("*") / rows_per_shard).cast("int").alias("shards"))
        .filter(col("shards") > 1)
        .orderBy(desc("shards"), *key)
        .limit(MAX_SALTED_KEYS)
    )
    num_shards = coalesce("shards", lit(1))
    # Including the partition id spreads identical rows too, and is stable across task retries.
    salt = pmod(F.hash(*right.columns, spark_partition_id()), num_shards)
    right = right.join(broadcast(hot_keys), key, "left").select(
        *right.columns, salt.alias("shard"), lit(True).alias("matched")
    )
    all_salts = expr("IF(shards IS NULL, array(0), sequence(0, shards - 1))")
    left = left.join(broadcast(hot_keys), key, "left").withColumn(
        "shard", explode(all_salts)
    )
    # A hot key always has matches, so a replica joined to an empty shard is not an unmatched row.
    return (
        left.join(right, [*key, "shard"], how)
        .filter(col("matched") | col("shards").isNull())
        .drop("shard", "shards", "matched")
    )


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the most frequent non-null keys over `HOT_KEY_ROW_THRESHOLD`, based on a sample."""
    counts = rows.sample(1 / _ROWS_PER_SAMPLE, seed=0).groupBy(key).count().dropna()
    hot_keys = counts.filter(col("count") * _ROWS_PER_SAMPLE > HOT_KEY_ROW_THRESHOLD)
    top_keys = hot_keys.orderBy(desc("count"), key).limit(MAX_SALTED_KEYS)
    return [row[key] for row in top_keys.collect()]


def spread(rows: DataFrame) -> DataFrame:
    """Repartition an input with too few partitions, so expensive per-row work uses all cores."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() * 2 > cores:
        return rows
    return rows.repartition(cores)


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a small table with few files across all cores. Larger tables are not shuffled.

    Spark divides such a file into many splits, but a single task reads its only row group.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if is_small_input(rows) and 0 < 2 * len(rows.inputFiles()) <= cores:
        return rows.repartition(cores)
    return rows


def thin_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch, so bursts of duplicates do not reach a shuffle.

    This is the map-side step that streaming deduplication lacks. Duplicates across batches remain.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def source_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the plan's sources, or at least 2**63 - 1 if unknown."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def estimate_partition_count(rows: DataFrame) -> int | None:
    """Return a partition count proportional to input size, or None if that is small or unknown."""
    size = source_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = size // STORED_BYTES_PER_TASK
    return num_partitions if num_partitions > cores and size < _UNKNOWN_SIZE else None


def estimate_scan_partition_count(rows: DataFrame) -> int | None:
    """Like `estimate_partition_count`, for a file scan that is shuffled and then sorted once.

    Above the bypass merge threshold, Spark buffers a whole split in memory to write the shuffle.
    The count is capped at that threshold unless cores would idle or partitions would be too large.
    """
    if not (num_partitions := estimate_partition_count(rows)):
        return None
    sc = rows.sparkSession.sparkContext
    threshold = int(sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return min(
        num_partitions,
        max(threshold, sc.defaultParallelism, num_partitions // _MAX_SHARES),
    )


def is_small_input(rows: DataFrame) -> bool:
    """Return whether the total source size is within the advisory shuffle partition size."""
    spark = rows.sparkSession
    size = source_bytes(rows)
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return size <= spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )
