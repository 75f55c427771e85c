"""Top-N selection, deduplication, ranking and running totals for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from dockstats.operators.ranges import is_plain_scan
from dockstats.operators.skew import find_hot_keys, estimate_scan_partition_count

# Sort columns that order raw rows from oldest to newest.
CAPTURE_ORDER = ("captured_at", "capture_id", "entry_no")


def stable(score: Column) -> Column:
    """Round a score for ranking, so floating-point summation order cannot break ties."""
    return F.round(score, 9)


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their `rank`.

    Spark applies the limit within each input partition before the shuffle, so even a very large
    group shuffles only a few rows per partition.
    """
    rank = row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def get_latest_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[str] = CAPTURE_ORDER
) -> DataFrame:
    """Return the latest row of each group, according to the `order` columns."""
    return top_per_group(df, group, [desc(name) for name in order], 1).drop("rank")


def get_latest_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return the latest row per key, optimized for few duplicates. Null keys are dropped.

    `get_latest_per_group` fully sorts each input split, which here would remove very few rows. A
    large scan is therefore repartitioned first, in proportion to its size. Only hot keys are still
    deduplicated before the shuffle; which keys are treated as hot does not affect the result.
    """
    keyed = df.dropna(subset=[key])
    if not (
        is_plain_scan(df) and (num_partitions := estimate_scan_partition_count(df))
    ):
        return get_latest_per_group(keyed, [key])
    if not (hot_keys := find_hot_keys(df, key)):
        return get_latest_per_group(keyed.repartition(num_partitions, key), [key])
    is_hot = col(key).isin(hot_keys)
    non_skewed = keyed.filter(~is_hot).repartition(num_partitions, key)
    return get_latest_per_group(non_skewed, [key]).unionByName(
        get_latest_per_group(keyed.filter(is_hot), [key])
    )


def top(df: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the first `limit` rows in ascending `order`, with their `rank`."""
    keyed = df.select(struct(*order).alias("key"), struct(*df.columns).alias("row"))
    top_rows = keyed.orderBy("key").limit(limit)
    ordered = top_rows.agg(
        sort_array(collect_list(struct("key", "row"))).alias("leaders")
    )
    return ordered.select(posexplode("leaders")).select(
        "col.row.*", (col("pos") + 1).alias("rank")
    )


def with_running_total(
    df: DataFrame,
    group: Sequence[str],
    band: Column,
    order: Sequence[str],
    amount: Column,
) -> DataFrame:
    """Add the group `total` and running total `so_far` of `amount`, without sorting whole groups.

    Rows are ordered by `band` and then by `order`. Each band is summed in its own window partition,
    then offset by the totals of the preceding bands.
    """
    df = df.withColumn("band", band)
    band_keys = [*group, "band"]
    group_window = Window.partitionBy(*group)
    offsets = (
        df.groupBy(band_keys)
        .agg(F.sum(amount).alias("in_band"))
        .select(
            *band_keys,
            (
                F.sum("in_band").over(group_window.orderBy("band")) - col("in_band")
            ).alias("offset"),
            F.sum("in_band").over(group_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy(band_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.join(offsets, band_keys)
        .withColumn("so_far", col("offset") + F.sum(amount).over(running_window))
        .drop("band", "offset")
    )


def with_group_rank(
    df: DataFrame, group: Sequence[str], band: Column, order: Sequence[str]
) -> DataFrame:
    """Add `group_size` and each row's `rank` by `band` and `order`, for groups of any size."""
    counted = with_running_total(df, group, band, order, lit(1))
    return counted.withColumnsRenamed({"so_far": "rank", "total": "group_size"})
