"""Test archive import and landing folder ingestion on synthetic files, some deliberately corrupt."""

import math
import os
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

from dockstats import schemas
from dockstats.jobs import Jobs
from dockstats.operators.documents import INFO, STATUS
from dockstats.plans.pipeline import importing, landing
from dockstats.plans.pipeline.ingest import get_quarantine_table, read_stored_snapshots
from dockstats.session import settings_applied
from tests.builders import (
    at,
    list_parquet_files,
    make_dataframe,
    info_entry,
    payload,
    status_entry,
    values,
)
from tests.plans import get_stage_task_counts


def parquet(num_rows: int = 1, **columns) -> bytes:
    """Serialize a flat snapshot with date, hour, minute and `columns`; None omits a column."""
    time_columns = {
        "date": ["2023-04-02"] * num_rows,
        "hour": ["08"] * num_rows,
        "minute": ["00"] * num_rows,
    }
    table_columns = {
        name: column
        for name, column in (time_columns | columns).items()
        if column is not None
    }
    pq.write_table(pa.table(table_columns), sink := pa.BufferOutputStream())
    return sink.getvalue().to_pybytes()


def archived_file_row(
    file_id: int, key: str, content: bytes | None, time: str = "09:00"
) -> dict:
    name = f"station_status_{key}.parquet"
    written_at = at(f"2023-04-02 {time}")
    return dict(
        zip(schemas.ARCHIVED_FILES.names, (file_id, 1, name, written_at, content))
    )


def test_import_conforms_or_rejects_files_and_keeps_latest_per_snapshot(warehouse):
    doubles = [2.9, -2.9, math.nan, math.inf, 2.0**63, -(2.0**63)]
    accepted = [
        archived_file_row(1, "a", parquet(6, last_reported=doubles, extra=[0] * 6)),
        archived_file_row(
            2, "b", parquet(last_reported=[2**62 + 1], efit_count=pa.nulls(1))
        ),
        archived_file_row(4, "c", parquet(last_reported=pa.array([4], pa.int32()))),
        archived_file_row(3, "c", parquet(last_reported=[3])),
        archived_file_row(5, "c", parquet(last_reported=[5]), "08:59"),
    ]
    invalid_contents = {
        "not_parquet": [None, b"", parquet()[:-9]],
        "wrong_type": [
            parquet(efit_count=["1"]),
            parquet(station_id=[1]),
            parquet(hour=[8]),
        ],
        "no_stamp": [parquet(date=None), parquet(2, minute=["00", None])],
    }
    cases = [
        (verdict, "a", content)
        for verdict, contents in invalid_contents.items()
        for content in contents
    ]
    cases += [("unreadable_name", key, parquet()) for key in ("", "a (copy)", "é")]
    rejected = [
        archived_file_row(10 + n, *case[1:], "10:00") for n, case in enumerate(cases)
    ]

    def import_and_read_last_reported(*files: dict) -> list:
        importing.import_files(
            make_dataframe(list(files), schemas.ARCHIVED_FILES), STATUS, warehouse
        )
        stored_df = read_stored_snapshots(warehouse, STATUS)
        return [
            row[-1]
            for row in values(stored_df, "snapshot_key", "entry_no", "last_reported")
        ]

    duplicated_files = (accepted + rejected) * 2
    assert import_and_read_last_reported(*duplicated_files) == [
        2,
        -2,
        None,
        None,
        None,
        -(2**63),
        2**62 + 1,
        4,
    ]
    verdicts = values(
        importing.get_rejected_files_table(warehouse, STATUS).read(),
        "file_id",
        "verdict",
    )
    assert [verdict for _, verdict in verdicts] == [case[0] for case in cases]
    assert import_and_read_last_reported(
        archived_file_row(0, "a", parquet(0), "09:01")
    ) == [2**62 + 1, 4]
    files_before = list_parquet_files(warehouse.root)
    assert (
        import_and_read_last_reported(*duplicated_files) == [2**62 + 1, 4]
        and list_parquet_files(warehouse.root) == files_before
    )


def test_sample_archive_import_matches_per_file_reads(spark, sample_dir):
    latest_snapshots = {}
    archive = pq.read_table(f"{sample_dir}/status_files.parquet").to_pylist()
    for file in sorted(archive, key=lambda file: (file["written_at"], file["file_id"])):
        name, extension = os.path.splitext(file["file_name"])
        content = file["content"] or b""
        if (
            name.startswith("station_status_")
            and " " not in name
            and extension == ".parquet"
        ):
            table = (
                pq.read_table(pa.BufferReader(content))
                if content.endswith(b"PAR1")
                else None
            )
            has_time_columns = table is not None and {"date", "hour", "minute"} <= set(
                table.column_names
            )
            if has_time_columns and table["num_bikes_available"].type != pa.string():
                latest_snapshots[
                    file["feed_id"], name.removeprefix("station_status_")
                ] = table.to_pylist()

    def cast_float_to_long(value):
        if isinstance(value, float):
            return int(value) if abs(value) < 2**63 else None
        return value

    imported_df = importing.import_snapshot_files(spark, sample_dir)
    data_columns = imported_df.columns[:-3]
    assert values(imported_df, *imported_df.columns[-3:], *data_columns) == [
        (
            *snapshot_id,
            entry_no,
            *(cast_float_to_long(row.get(name)) for name in data_columns),
        )
        for snapshot_id in sorted(latest_snapshots)
        for entry_no, row in enumerate(latest_snapshots[snapshot_id])
    ]


def test_every_landed_file_has_a_recorded_outcome(warehouse, tmp_path):
    def write_landing_file(feed: str, name: str, text: str) -> None:
        path = tmp_path / folder / f"{feed}_feed" / "feed_id=3" / f"{name}.json"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)

    def ingest_and_read_outcomes() -> list:
        Jobs(str(tmp_path / folder), warehouse).ingest_landed()
        columns = "snapshot_key", "outcome", "date", "stored_capture_id", "stored_rows"
        return values(landing.read_file_outcomes(warehouse), *columns)

    folder, april_2, april_3 = "first delivery", date(2023, 4, 2), date(2023, 4, 3)
    write_landing_file(
        "status", "20230402T235500~capture=1", payload(status_entry(1), status_entry(2))
    )
    write_landing_file("status", "20230402T235600~capture=2", "")
    write_landing_file(
        "status", "20230402T235459.9~capture=3~key=by%20hand%2F1+1", payload()
    )
    write_landing_file("status", "20230431T080000", payload(status_entry(9)))
    write_landing_file("info", "20230402T235900~capture=1", payload(info_entry(1)))
    expected = [
        ("20230402", "stored", april_2, 1, 1),
        ("20230403_00-00", "rejected", april_3, 1, 0),
        ("20230403_00-00", "stored", april_3, 1, 2),
        ("20230431T080000.json", "rejected", None, None, 0),
        ("by hand/1+1", "stored", april_2, 3, 0),
    ]
    assert ingest_and_read_outcomes() == expected
    reasons = values(get_quarantine_table(warehouse, STATUS).read(), "verdict")
    assert reasons == ["not_json", "unreadable_name"]
    assert read_stored_snapshots(warehouse, INFO).count() == 1
    files_before = list_parquet_files(warehouse.root)
    assert (
        ingest_and_read_outcomes() == expected
        and list_parquet_files(warehouse.root) == files_before
    )

    folder = "second delivery"
    write_landing_file("status", "20230403T000100~capture=4", payload(status_entry(5)))
    assert ingest_and_read_outcomes()[1:4] == [
        ("20230403_00-00", outcome, april_3, 4, row_count)
        for outcome, row_count in (("rejected", 0), ("stored", 1), ("superseded", 0))
    ]


def test_landing_ingest_packs_files_into_few_tasks_and_skips_hidden_files(
    spark, warehouse, tmp_path
):
    cores = spark.sparkContext.defaultParallelism
    folder = tmp_path / "landing" / "status_feed"
    visible_files = [
        f"feed_id={n % 3}/20230402T080100~capture={n}.json" for n in range(20 * cores)
    ]
    visible_files.append(
        f"_batch=1/feed_id=1/april/20230402T080100~capture={len(visible_files)}.json"
    )
    hidden_files = [
        "_tmp/feed_id=1/a.json",
        "feed_id=1/.tmp/a.json",
        "feed_id=1/_a.json",
        "a.json.part",
    ]
    for name in visible_files + hidden_files:
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(payload(status_entry(1)))
    with settings_applied(spark, {"spark.sql.files.openCostInBytes": "128m"}):
        task_counts = get_stage_task_counts(
            lambda: landing.ingest_landing_folder(str(folder.parent), warehouse)
        )
    assert max(task_counts) <= 10 * cores
    assert values(landing.read_file_outcomes(warehouse), "capture_id") == list(
        range(len(visible_files))
    )
