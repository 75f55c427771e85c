"""Tests for document validation and snapshot ingestion, using valid and malformed synthetic data."""

import json
from datetime import date

import pytest

from dockstats import schemas
from dockstats.operators import documents
from dockstats.operators.documents import INFO, STATUS
from dockstats.plans.pipeline.ingest import (
    bootstrap_snapshot_store,
    ingest,
    merge_documents,
    get_quarantine_table,
    read_stored_snapshots,
)
from dockstats.plans.quality.documents import count_entry_keys
from dockstats.plans.steps.storing import land_status_snapshots
from dockstats.sources import inputs, snapshots
from dockstats.sources.tables import SchemaMismatchError
from tests.builders import (
    at,
    list_parquet_files,
    document_row,
    info_entry,
    landed,
    payload,
    raw_status,
    status_entry,
    status_row,
    values,
    write_data_dir,
)
from tests.plans import count_files_read


def drop_key(entry: dict, key: str) -> dict:
    return {name: value for name, value in entry.items() if name != key}


def collect_verdicts(feed, bodies) -> list[str]:
    document_rows = [document_row("2023-04-02 08:01", payload=body) for body in bodies]
    validated_df = documents.validate_documents(landed(*document_rows), feed)
    return [verdict for _, verdict in values(validated_df, "capture_id", "verdict")]


def test_status_verdicts():
    entry = status_entry(vehicles=[("EFIT", 1)])
    valid = payload(status_entry())
    cases = {
        "ok": [
            payload(),
            f" {valid}\n",
            payload(drop_key(entry, "last_reported")),
            payload(dict.fromkeys(entry) | {"vehicle_types_available": []}),
            payload(status_entry(vehicles=[(None, None)], extra={"status": 5})),
            valid.replace('"status"', '"status": 5, "status"'),
        ],
        "not_json": [
            None,
            "",
            " ",
            "<html>",
            valid[:-1],
            valid + "]",
            valid + valid,
            f"{valid},{valid}",
        ]
        + [
            valid.replace('"', "'"),
            valid.replace("10", "NaN"),
            valid.replace("}]", "},]"),
        ],
        "no_stations": [
            "null",
            "7",
            f"[{valid}]",
            '{"data": []}',
            '{"data": {"stations": "[]"}}',
        ]
        + [valid.replace("data", "Data"), json.dumps(valid)],
        "missing_key": [
            payload(entry, drop_key(entry, "status")),
            payload(entry | {"status": 5}, drop_key(entry, "vehicle_types_available")),
            payload(None),
            payload([entry]),
            payload(json.dumps(entry)),
            valid.replace("is_renting", "IS_RENTING"),
        ],
        "wrong_type": [
            *(
                payload(status_entry(bikes=bikes))
                for bikes in ("3", 3.0, True, [3], 2**63)
            ),
            payload(entry | {"station_id": 1}),
            payload(entry | {"is_renting": 1}),
            payload(entry | {"last_reported": "now"}),
            *(
                payload(entry | {"vehicle_types_available": vehicles})
                for vehicles in (
                    None,
                    {},
                    "[]",
                    [None],
                    [{"count": 1}],
                    [{"vehicle_type_id": "A"}],
                )
            ),
            payload(status_entry(vehicles=[("EFIT", "1")])),
        ],
    }
    expected = [(body, verdict) for verdict, bodies in cases.items() for body in bodies]
    bodies = [body for body, _ in expected]
    assert list(zip(bodies, collect_verdicts(STATUS, bodies))) == expected


def test_coordinates_accept_any_json_number():
    bodies = [payload(info_entry(lat=lat)) for lat in (45, 45.5, 1e-9, None, "45")]
    assert collect_verdicts(INFO, bodies) == ["ok"] * 4 + ["wrong_type"]


def test_vehicle_counts_use_last_exact_type_match(warehouse):
    entry = status_entry(
        vehicles=[("EFIT", 1), ("EFIT", 4), ("boost", 2), ("ICONIC", None)]
    )
    ingest(landed(document_row("2023-04-02 08:01", entry)), STATUS, warehouse)
    assert values(
        read_stored_snapshots(warehouse, STATUS), *schemas.VEHICLE_COUNT_FIELDS
    ) == [(None, 0, 4)]


def test_large_document_is_flattened_without_truncation(warehouse):
    entries = [info_entry(n, address="ü" * 2000) for n in range(1500)]
    ingest(landed(document_row("2023-04-02 23:59", *entries)), INFO, warehouse)
    stored_df = read_stored_snapshots(warehouse, INFO)
    actual = values(
        stored_df, "entry_no", "station_id", "length(address)", "snapshot_key"
    )
    assert actual == [(n, str(n), 2000, "20230402") for n in range(1500)]


@pytest.mark.parametrize(
    "newer_entries", [[status_entry(3)], []], ids=["shorter", "empty"]
)
@pytest.mark.parametrize("newer_first", [False, True])
def test_latest_capture_supersedes_entire_slot(warehouse, newer_entries, newer_first):
    older = document_row("2023-04-02 08:01", status_entry(1), status_entry(2))
    newer = document_row("2023-04-02 08:04", *newer_entries)
    other_network = document_row("2023-04-02 08:02", status_entry(9), feed_id=2)
    first, second = (newer, older) if newer_first else (older, newer)
    ingest(landed(first, other_network), STATUS, warehouse)
    actions_df = ingest(landed(second), STATUS, warehouse)
    assert values(actions_df, "action") == ["kept" if newer_first else "replaced"]
    expected = [entry["station_id"] for entry in newer_entries] + ["9"]
    assert values(read_stored_snapshots(warehouse, STATUS), "station_id") == expected
    assert (
        values(inputs.raw_status(warehouse.spark, warehouse.root), "station_id")
        == expected
    )


def test_ingest_is_idempotent_and_deduplicates_quarantine(warehouse):
    malformed = document_row("2023-04-02 08:04", payload="{")
    batch_df = landed(
        document_row("2023-04-02 08:01", status_entry()), malformed, malformed
    )
    ingest(batch_df, STATUS, warehouse)
    files = list_parquet_files(warehouse.root)
    ingest(batch_df, STATUS, warehouse)
    assert list_parquet_files(warehouse.root) == files
    assert read_stored_snapshots(warehouse, STATUS).count() == 1
    assert values(
        get_quarantine_table(warehouse, STATUS).read(), "verdict", "payload"
    ) == [("not_json", "{")]


def test_new_snapshots_are_appended_without_rewriting_partition(warehouse):
    ingest(landed(document_row("2023-04-02 08:01", status_entry())), STATUS, warehouse)
    files = list_parquet_files(warehouse.root)
    ingest(landed(document_row("2023-04-02 08:11", status_entry())), STATUS, warehouse)
    assert files < list_parquet_files(warehouse.root)


@pytest.mark.parametrize(("grain", "day_files"), [("day", 1), ("hour", 2), ("slot", 3)])
def test_filtering_by_snapshot_key_or_day_prunes_partitions(
    warehouse, grain, day_files
):
    times = [
        "2023-04-02 08:01",
        "2023-04-02 08:11",
        "2023-04-02 09:01",
        "2023-04-03 08:01",
    ]
    document_rows = [
        document_row(time, status_entry(n)) for n, time in enumerate(times)
    ]
    document_rows.append(
        document_row(times[0], status_entry(7), key_override="by/hand=1")
    )
    ingest(landed(*document_rows), STATUS, warehouse, grain)
    raw_df = inputs.raw_status(warehouse.spark, warehouse.root)

    for key, station in (("20230402_08-10", "1"), ("by/hand=1", "7")):
        assert values(snapshots.filter_by_snapshot_key(raw_df, key), "station_id") == [
            station
        ]
        assert count_files_read(snapshots.filter_by_snapshot_key(raw_df, key)) <= 2
    day_df = snapshots.filed_under(raw_df, date(2023, 4, 2))
    assert values(day_df, "station_id") == ["0", "1", "2"]
    assert count_files_read(day_df) == day_files
    pruned_df = inputs.raw_status(
        warehouse.spark, warehouse.root, filed_under=date(2023, 4, 2)
    )
    assert (
        values(pruned_df, "station_id") == ["0", "1", "2"]
        and len(pruned_df.inputFiles()) == day_files
    )
    assert inputs.raw_status(
        warehouse.spark, warehouse.root, date(2020, 1, 1)
    ).isEmpty()


def test_partition_grain_is_fixed_by_first_write(warehouse):
    older_df, newer_df = (
        landed(document_row(f"2023-04-02 08:0{n}", status_entry(n))) for n in (1, 2)
    )
    ingest(older_df, STATUS, warehouse, grain="hour")
    with pytest.raises(SchemaMismatchError, match="a folder per hour, not per day"):
        ingest(newer_df, STATUS, warehouse, grain="day")
    ingest(newer_df, STATUS, warehouse)
    assert values(read_stored_snapshots(warehouse, STATUS), "station_id") == ["2"]


def test_merge_upserts_by_capture_time_and_skips_unchanged_partitions(warehouse):
    existing_rows = [
        status_row(1, slot) for slot in ("2023-04-01 08:00", "2023-04-02 08:00")
    ]
    bootstrap_snapshot_store(
        raw_status(*existing_rows, *existing_rows), STATUS, warehouse
    )
    unchanged_files = {
        path
        for path in list_parquet_files(warehouse.root)
        if "20230401" in path.parent.name
    }
    batch_df = landed(
        document_row("2023-04-01 08:01", status_entry(1, bikes=9)),
        document_row("2023-04-02 08:02", status_entry(1, bikes=5)),
        document_row("2023-04-03 08:01"),
    )
    columns = "snapshot_key", "action", "row_count", "bikes_total"
    assert values(merge_documents(batch_df, warehouse), *columns) == [
        ("20230401_08-00", "kept", 2, 6),
        ("20230402_08-00", "replaced", 1, 5),
        ("20230403_08-00", "inserted", 0, 0),
    ]
    files = list_parquet_files(warehouse.root)
    assert unchanged_files and unchanged_files < files
    assert values(merge_documents(batch_df, warehouse), "action") == ["kept"] * 3
    assert list_parquet_files(warehouse.root) == files


def test_ingests_one_json_file_per_document(spark, warehouse, tmp_path):
    feed_dir = tmp_path / "landing" / "feed_id=5"
    feed_dir.mkdir(parents=True)
    multiline_json = json.dumps(json.loads(payload(status_entry(7))), indent=2)
    (feed_dir / "20230402T235500.json").write_text(multiline_json)
    ingest(inputs.read_json_documents(spark, str(feed_dir.parent)), STATUS, warehouse)
    stored_df = read_stored_snapshots(warehouse, STATUS)
    assert values(
        stored_df, "feed_id", "station_id", "captured_at", "snapshot_key"
    ) == [(5, "7", at("2023-04-02 23:55"), "20230403_00-00")]


def test_slot_replacement_skips_other_hourly_partitions_by_default(warehouse):
    polls = [
        document_row(f"2023-04-02 {time}", status_entry(1))
        for time in ("08:01", "09:01")
    ]
    ingest(landed(*polls), STATUS, warehouse)
    (other_hour_file,) = (
        path for path in list_parquet_files(warehouse.root) if "_09" in path.parent.name
    )
    # Corrupt the file so that any attempt to read it as Parquet fails.
    other_hour_file.write_text("unreadable")
    ingest(landed(document_row("2023-04-02 08:02", status_entry(2))), STATUS, warehouse)
    raw_df = inputs.raw_status(warehouse.spark, warehouse.root)
    assert values(
        snapshots.filter_by_snapshot_key(raw_df, "20230402_08-00"), "station_id"
    ) == ["2"]
    assert other_hour_file.read_text() == "unreadable"


def test_latest_capture_is_listed_even_when_empty(spark, tmp_path):
    polls = [
        ("08:01", [status_entry()]),
        ("08:02", []),
        ("08:11", [status_entry()] * 2),
    ]
    document_rows = [
        document_row(f"2023-04-02 {time}", *entries) for time, entries in polls
    ]
    snapshots_df = land_status_snapshots(
        spark, write_data_dir(tmp_path, status_feed=document_rows)
    )
    assert values(snapshots_df, "minute(captured_at)", "entries") == [(2, 0), (11, 2)]


def test_duplicate_key_counts_once_and_empty_entry_counts_as_missing():
    body = '{"data": {"stations": [{"a": 1, "a": null}, {}, 5]}}'
    key_counts_df = count_entry_keys(
        landed(document_row("2023-04-02 08:01", payload=body)), STATUS
    )
    count_columns = "entries_with_key", "null_values", "entries_without_key"
    assert values(key_counts_df, "entry_key", *count_columns) == [("a", 1, 1, 1)]
