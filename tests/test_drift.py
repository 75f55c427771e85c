import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dockstats import schemas
from dockstats.session import settings_applied
from dockstats.sources.drift import read_merged
from dockstats.sources.tables import SchemaMismatchError
from tests.builders import values
from tests.plans import run_and_count_jobs


def write_files(folder, *tables: dict) -> list[str]:
    paths = [str(folder / f"{n}.parquet") for n in range(len(tables))]
    for path, columns in zip(paths, tables):
        pq.write_table(pa.table(columns), path)
    return paths


def test_merges_files_with_different_columns_and_numeric_types(spark, tmp_path):
    write_files(
        tmp_path,
        {"id": [1], "seen": [2**62 + 1]},
        {
            "seen": [7.9, float("nan"), 2.0**63],
            "id": [2, 3, 4],
            "note": ["a", "b", "c"],
        },
        {"id": pa.array([5], pa.int32())},
    )
    merged_df = read_merged(
        spark, [str(tmp_path)], schemas.build_schema(seen=schemas.LONG)
    )
    assert merged_df.dtypes == [
        ("seen", "bigint"),
        ("id", "bigint"),
        ("note", "string"),
    ]
    assert values(merged_df, "id", "seen", "note") == [
        (1, 2**62 + 1, None),
        (2, 7, "a"),
        (3, None, "b"),
        (4, None, "c"),
        (5, None, None),
    ]


def test_merging_many_files_with_alternating_types_runs_few_jobs(spark, tmp_path):
    folder = tmp_path / "a 100% mix"
    folder.mkdir()
    write_files(folder, *({"seen": [n + 0.5 if n % 2 else n]} for n in range(1_000)))
    declared_schema = schemas.build_schema(seen=schemas.LONG)
    with settings_applied(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "4"}
    ):
        merged_df, job_count = run_and_count_jobs(
            lambda: read_merged(spark, [str(folder)], declared_schema)
        )
    assert job_count <= 6 and values(merged_df, "seen") == list(range(1_000))


def test_merged_schema_does_not_depend_on_path_order(spark, tmp_path):
    paths = write_files(tmp_path, {"b": [1]}, {"b": [2.5], "a": [True]})
    for ordered_paths in (paths, paths[::-1]):
        assert read_merged(spark, ordered_paths).dtypes == [
            ("a", "boolean"),
            ("b", "double"),
        ]


def test_mixed_string_and_numeric_types_raise_schema_mismatch(spark, tmp_path):
    write_files(tmp_path, {"seen": [1]}, {"seen": ["today"]})
    with pytest.raises(
        SchemaMismatchError, match="seen is stored as bigint and string"
    ):
        read_merged(spark, [str(tmp_path)])
