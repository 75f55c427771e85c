"""Joins and prefix sums that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import BinaryType, DataType, StringType, StructType

from dockstats.operators.ranking import with_running_total
from dockstats.sources.scratch import materialize

# Salting spreads the rows of one key across at most this many tasks.
NUM_SALTS = 4096


def salt(*columns: Column | str) -> Column:
    return pmod(xxhash64(*columns), lit(NUM_SALTS))


def join_lookup_table(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_by: Column | str
) -> DataFrame:
    """Left join to a materialized lookup table with unique keys and only scalar or struct columns.

    The table is broadcast if its estimated size is within the session's broadcast threshold.
    Otherwise rows are salted by `salt_by`, and each lookup row is replicated only for the salts
    that occur with its key. For a null-safe join, wrap the key in a struct.
    """
    size_bytes = (
        lookup.select(F.sum(_estimate_value_bytes(struct("*"), lookup.schema))).first()[
            0
        ]
        or 0
    )
    if size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold():
        return df.join(broadcast(lookup), join_key, "left")
    salted = df.withColumn("salt", salt(salt_by))
    salted_lookup = salted.select(join_key, "salt").distinct().join(lookup, join_key)
    return salted.join(salted_lookup, [join_key, "salt"], "left").drop("salt")


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(8),
        )
    if isinstance(data_type, StringType | BinaryType):
        return coalesce(octet_length(value), lit(0)).cast("long") + 8
    return lit(8)


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    amount: Column,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, the sum of `amount` over the preceding rows in each group.

    Rows are range-partitioned, so a large group is spread across many tasks. The result does not
    depend on the partition boundaries. Null keys form their own group, and nulls sort first.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
        "range", spark_partition_id()
    )
    group_keys = {f"same_{column}": struct(column) for column in group_by}
    totals = with_running_total(
        materialize(partitioned).withColumns(group_keys),
        list(group_keys),
        col("range"),
        order_by,
        amount,
    )
    return totals.select(*df.columns, (col("so_far") - amount).alias(output_col))
