import os
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, input_file_name, lit

from dockstats import schemas
from dockstats.operators import ranges
from dockstats.session import settings_applied
from dockstats.sources.scratch import (
    IterationCheckpointer,
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_scratch_root,
)
from dockstats.sources.tables import (
    Namespace,
    SchemaMismatchError,
    TableSpec,
    Warehouse,
    scratch_namespace,
)
from tests.builders import list_parquet_files, make_dataframe, values

MONDAY = date(2023, 4, 3)
TUESDAY = date(2023, 4, 4)
NOTE_SCHEMA = schemas.build_schema(
    {"note"}, id=schemas.INT, date=schemas.DATE, note=schemas.STRING
)
PARTITIONED_SPEC = TableSpec("notes", NOTE_SCHEMA, "date", ("id",))
UNPARTITIONED_SPEC = TableSpec("notes", NOTE_SCHEMA)


def notes(*rows):
    return make_dataframe(
        [dict(zip(NOTE_SCHEMA.names, row)) for row in rows], NOTE_SCHEMA
    )


@pytest.fixture
def table(warehouse):
    table = warehouse.table(PARTITIONED_SPEC)
    table.append(notes((1, MONDAY, "a"), (None, MONDAY, "b"), (1, TUESDAY, "c")))
    return table


@pytest.mark.parametrize("spec", [PARTITIONED_SPEC, UNPARTITIONED_SPEC])
def test_new_table_is_empty_with_declared_schema(warehouse, spec):
    df = warehouse.table(spec).read()
    assert df.schema == NOTE_SCHEMA.toNullable()
    assert df.count() == 0


def test_opening_table_with_mismatched_spec_fails(warehouse, table):
    with pytest.raises(SchemaMismatchError):
        warehouse.table(
            replace(PARTITIONED_SPEC, schema=schemas.build_schema(date=schemas.DATE))
        )
    with pytest.raises(SchemaMismatchError):
        warehouse.table(UNPARTITIONED_SPEC)


def test_replace_partitions_preserves_files_in_other_partitions(table):
    tuesday_files = list_parquet_files(f"{table.location.path}/date={TUESDAY}")
    table.replace_partitions(notes((2, MONDAY, "d")), [MONDAY])
    assert values(table.read(), "note") == ["c", "d"]
    assert tuesday_files < list_parquet_files(table.location.path)


def test_replace_partitions_clears_target_partition_on_empty_input(table):
    table.replace_partitions(notes(), [MONDAY])
    assert values(table.read(), "note") == ["c"]


def test_replace_partitions_fails_on_rows_outside_target_partitions(table):
    with pytest.raises(SparkRuntimeException, match="outside the date partitions"):
        table.replace_partitions(notes((2, MONDAY, "d"), (2, TUESDAY, "e")), [MONDAY])
    assert values(table.read(), "note") == ["a", "b", "c"]


@pytest.mark.parametrize("spec", [PARTITIONED_SPEC, UNPARTITIONED_SPEC])
def test_null_in_required_column_fails_and_preserves_existing_rows(warehouse, spec):
    table = warehouse.table(spec)
    table.overwrite(notes((1, MONDAY, "a")))
    with pytest.raises(SparkRuntimeException, match="note must not be null"):
        table.overwrite(notes((2, MONDAY, "b"), (3, MONDAY, None)))
    assert values(table.read(), "note") == ["a"]


def test_interrupted_partition_swap_is_recovered_on_write_not_on_read(
    spark, warehouse, table
):
    # Simulate a killed writer: Monday's partition is removed but not replaced, Tuesday's untouched.
    root = Path(table.location.path)
    writer = notes((2, MONDAY, "d"), (2, TUESDAY, "e")).write.partitionBy("date")
    writer.parquet(str(root / ".spark-staging-finished"))
    (root / ".spark-staging-unfinished" / "date=2023-04-05").mkdir(parents=True)
    (root / f"date={MONDAY}").rename(root / "_removed")
    reopened = Warehouse(spark, warehouse.root).table(PARTITIONED_SPEC)
    assert values(reopened.read(), "note") == ["c"]
    reopened.append_new(notes((2, MONDAY, "again"), (3, MONDAY, "f")), ["id", "date"])
    assert values(reopened.read(), "note") == ["c", "d", "f"]
    assert reopened.partitions() == {str(MONDAY), str(TUESDAY)}


def test_write_aligns_columns_to_schema_by_name(table):
    table.overwrite(
        notes((1, MONDAY, "a")).select(lit(5).alias("extra"), "note", "date")
    )
    assert values(table.read(), "id", "date", "note") == [(None, MONDAY, "a")]
    for invalid_df in (notes().drop("note"), notes().withColumn("id", col("note"))):
        with pytest.raises(AnalysisException):
            table.append(invalid_df)


@pytest.mark.parametrize("spec", [PARTITIONED_SPEC, UNPARTITIONED_SPEC])
def test_overwrite_replaces_all_existing_rows(warehouse, spec):
    table = warehouse.table(spec)
    table.overwrite(notes((1, MONDAY, "a")))
    table.overwrite(notes((1, TUESDAY, "b")))
    assert values(table.read(), "note") == ["b"]
    table.overwrite(notes())
    assert table.read().count() == 0


def test_upsert_matches_null_keys_and_supports_deletes(table):
    updates_df = notes((None, MONDAY, "d"), (2, MONDAY, "e"))
    table.upsert(updates_df, ["id", "date"], delete=notes((1, TUESDAY, "c")))
    assert values(table.read(), "note") == ["a", "d", "e"]


def test_append_new_is_idempotent(table):
    for _ in range(2):
        table.append_new(notes((None, MONDAY, "x"), (2, MONDAY, "d")), ["id", "date"])
    assert values(table.read(), "note") == ["a", "b", "c", "d"]


def test_draft_is_visible_only_after_publish(table):
    draft = table.draft()
    draft.append(notes((1, TUESDAY, "d"), (1, date(2023, 4, 5), "e")))
    assert values(table.read(), "note") == ["a", "b", "c"]
    table.publish(draft)
    assert values(table.read(), "note") == ["a", "b", "d", "e"]


def test_read_lists_only_files_in_requested_partitions(table):
    df = table.read([TUESDAY, date(2020, 1, 1)])
    assert values(df, "note") == ["c"]
    assert all(f"date={TUESDAY}" in path for path in df.inputFiles())
    assert table.read([]).count() == 0


@pytest.mark.parametrize(
    "spec", [PARTITIONED_SPEC, replace(UNPARTITIONED_SPEC, cluster_by=("id",))]
)
def test_rows_are_clustered_within_files(warehouse, spec):
    table = warehouse.table(spec)
    table.overwrite(notes(*((n * 7 % 20, MONDAY, "a") for n in range(20))))
    assert [row.id for row in table.read().collect()] == list(range(20))


def test_large_partition_is_split_across_tasks(spark, table):
    df = spark.range(0, 40_000, 1, 4).select(
        F.hash("id").alias("id"), lit(MONDAY).alias("date"), lit("a").alias("note")
    )
    size_keys = ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize")
    with settings_applied(
        spark, {f"spark.sql.adaptive.{key}": "32k" for key in size_keys}
    ):
        table.replace_partitions(df)
    assert len(table.read([MONDAY]).inputFiles()) == 4


def test_date_partition_is_split_into_files_with_narrow_id_ranges(spark, warehouse):
    schema = schemas.build_schema(station_id=schemas.INT, date=schemas.DATE)
    table = warehouse.table(TableSpec("sightings", schema, "date", ("station_id",)))
    # Mimic a day of polls: every input partition contains every station, and one ID is a hot key.
    station_id = expr("int(IF(id % 10 = 0, 1000, 1000 + id % 501))").alias("station_id")
    df = spark.range(0, 100_000, 1, 8).select(station_id, lit(MONDAY).alias("date"))
    small_files_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "25",
    }
    with settings_applied(spark, small_files_conf):
        table.replace_partitions(df)
    id_bounds = F.min("station_id").alias("low"), F.max("station_id").alias("high")
    files = (
        table.read()
        .groupBy(input_file_name())
        .agg(*id_bounds, count("*").alias("n"))
        .collect()
    )
    assert max(file.high - file.low for file in files) < 50
    assert (
        max(file.n for file in files) < 8_000
        and sum(file.low == 1000 for file in files) > 1
    )


@pytest.mark.parametrize("spec", [PARTITIONED_SPEC, UNPARTITIONED_SPEC])
def test_registered_table_is_queryable_with_sql(spark, tmp_path, spec):
    table = Warehouse(spark, os.path.relpath(tmp_path / "it's here")).table(spec)
    table.append(notes((1, MONDAY, "a")))
    name = f"notes_by_{spec.partition_by}"
    table.register(name)
    assert values(
        spark.sql(f"SELECT * FROM {name} WHERE date = '2023-04-03'"), "note"
    ) == ["a"]
    assert sorted(spark.table(name).columns) == sorted(NOTE_SCHEMA.names)


@pytest.mark.parametrize("spec", [PARTITIONED_SPEC, UNPARTITIONED_SPEC])
def test_namespace_writes_use_catalog_location_and_are_immediately_visible(
    spark, tmp_path, spec
):
    with scratch_namespace(spark) as namespace:
        Namespace(spark, namespace.database, str(tmp_path / "far away")).table(spec)
        for row in ((1, MONDAY, "a"), (2, TUESDAY, "b")):
            namespace.table(spec).overwrite(notes(row))
            assert values(spark.table(namespace.name_of(spec)), *NOTE_SCHEMA.names) == [
                row
            ]
    assert list_parquet_files(tmp_path / "far away")
    assert not spark.catalog.databaseExists(namespace.database)


def test_checkpointer_keeps_only_latest_iteration(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.store(spark.range(1).coalesce(1))
    (path,) = first_df.inputFiles()
    assert values(checkpointer.store(first_df.selectExpr("id + 1 AS id")), "id") == [1]
    assert not Path(path.removeprefix("file:")).exists()


def test_materialize_writes_under_scratch_root(spark):
    (path,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert get_scratch_root(spark).removeprefix("file:") in path


def test_scratch_scope_deletes_only_its_own_folders(spark):
    outside = create_scratch_folder(spark)
    with scratch_scope(spark):
        inside = create_scratch_folder(spark)
    exists = [
        Path(folder.removeprefix("file:")).exists() for folder in (outside, inside)
    ]
    assert exists == [True, False]


def test_scratch_root_requires_shared_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    ("master", "folder"), [("local[2]", "file:/wh"), ("yarn", "hdfs:///wh")]
)
def test_scratch_root_defaults_to_warehouse_directory(master, folder):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": folder}
    )
    assert get_scratch_root(session) == f"{folder}/scratch"


@pytest.mark.parametrize("size", [300_000, 900_000])
def test_file_size_stays_bounded_as_input_grows(spark, warehouse, monkeypatch, size):
    monkeypatch.setattr(ranges, "MAX_RANGE_BYTES", 3_300_000)
    # Include one hot key and some null IDs.
    id_col = expr(
        "int(CASE WHEN id % 3 = 0 THEN 7 WHEN id % 11 > 0 THEN id % 1000 END)"
    )
    df = spark.range(0, size, 1, 16).select(
        id_col.alias("id"), lit(MONDAY).alias("date"), lit("a").alias("note")
    )
    table = warehouse.table(PARTITIONED_SPEC)
    with settings_applied(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    ):
        table.append(materialize(df))
    by_file = table.read().groupBy(input_file_name())
    files = by_file.agg(
        expr("max(id) - min(id) AS width"), count("*").alias("n")
    ).collect()
    assert (
        max(file.n for file in files) < 150_000
        and sum(file.width or 0 for file in files) < 1000
    )
    assert table.read().count() == size and table.read().exceptAll(df).isEmpty()


def test_rewrite_distributes_large_files_across_tasks(spark, warehouse):
    table = warehouse.table(PARTITIONED_SPEC)
    for note_id in range(3):
        table.append(notes((note_id, MONDAY, "a")))
    # Simulate 20 MB files read by a single core.
    large_files_conf = {
        "spark.sql.files.openCostInBytes": "20m",
        "spark.sql.files.minPartitionNum": "1",
    }
    with settings_applied(spark, large_files_conf):
        table.rewrite(table.read(), notes((3, MONDAY, "b")))
    assert (
        values(table.read(), "id") == [0, 1, 2, 3]
        and len(table.read().inputFiles()) == 4
    )
