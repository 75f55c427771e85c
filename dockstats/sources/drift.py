"""Read Parquet files with schema drift as a single dataset."""

from collections.abc import Iterable, Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, when, xxhash64
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    NumericType,
    StructType,
)

from dockstats.schemas import get_column_types
from dockstats.sources.files import resolve_arrow_filesystem
from dockstats.sources.tables import SchemaMismatchError


def read_merged(
    spark: SparkSession,
    paths: Sequence[str],
    declared_schema: StructType = StructType(),
) -> DataFrame:
    """Read all Parquet files under `paths`, merging their schemas by column name.

    Declared columns come first and keep their declared type; the rest are sorted by name. Numeric
    types are coerced to a common type, and values that overflow it become null. Any other type
    conflict raises `SchemaMismatchError`.
    """
    dfs = [df for path in paths for df in _read_schema_groups(spark, path)]
    declared_types = get_column_types(declared_schema)
    types_by_column: dict[str, set[DataType]] = {
        name: {dtype} for name, dtype in declared_types.items()
    }
    for df in dfs:
        for field in df.schema:
            types_by_column.setdefault(field.name, set()).add(field.dataType)
    column_names = [
        *declared_types,
        *sorted(types_by_column.keys() - declared_types.keys()),
    ]
    target_types = {
        name: _resolve_common_type(name, types_by_column[name]) for name in column_names
    } | declared_types
    return reduce(DataFrame.union, (_align_columns(df, target_types) for df in dfs))


def _read_schema_groups(spark: SparkSession, path: str) -> list[DataFrame]:
    """Read a path as one DataFrame, or as one per schema if column types conflict."""
    try:
        return [spark.read.parquet(path, mergeSchema=True)]
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    reader = spark.read.option("basePath", path)
    return [reader.parquet(*files) for files in _group_files_by_schema(spark, path)]


def _group_files_by_schema(spark: SparkSession, path: str) -> Iterable[list[str]]:
    """Group files by schema, reading their Parquet footers on the executors in a single job.

    File paths are collected to the driver, as they are whenever Spark plans a file scan.
    """

    @arrow_udf("string")
    def read_schema_signatures(file_uris: pa.Array) -> pa.Array:
        locations = (
            resolve_arrow_filesystem(unquote(uri)) for uri in file_uris.to_pylist()
        )
        footers = (
            pq.read_metadata(file_path, filesystem=fs) for fs, file_path in locations
        )
        return pa.array(
            [repr(sorted(map(repr, footer.schema))) for footer in footers], pa.string()
        )

    path_column = col("_metadata.file_path")
    files_df = spark.read.load(path, "binaryFile").select(
        path_column, xxhash64(read_schema_signatures(path_column))
    )
    files_by_schema: dict[int, list[str]] = {}
    for uri, schema_hash in files_df.collect():
        files_by_schema.setdefault(schema_hash, []).append(unquote(uri))
    return files_by_schema.values()


def _resolve_common_type(name: str, dtypes: Iterable[DataType]) -> DataType:
    dtypes = set(dtypes)
    if len(dtypes) == 1:
        return dtypes.pop()
    if all(isinstance(dtype, IntegralType) for dtype in dtypes):
        return LongType()
    if all(isinstance(dtype, NumericType) for dtype in dtypes):
        return DoubleType()
    type_names = " and ".join(sorted(dtype.simpleString() for dtype in dtypes))
    raise SchemaMismatchError(
        f"column {name} is stored as {type_names}, which cannot be reconciled"
    )


def _align_columns(df: DataFrame, target_types: dict[str, DataType]) -> DataFrame:
    source_types = get_column_types(df.schema)

    def cast_column(name: str, dtype: DataType) -> Column:
        if name not in source_types:
            return lit(None).cast(dtype)
        value = col(f"`{name}`")
        if isinstance(source_types[name], FractionalType) and isinstance(
            dtype, IntegralType
        ):
            # The cast alone would clamp 2**63 to the maximum long instead of returning null.
            value = when(value < float(2**63), value)
        return value.try_cast(dtype)

    return df.select(
        [cast_column(name, dtype).alias(name) for name, dtype in target_types.items()]
    )
