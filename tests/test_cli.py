import inspect
import os
from datetime import date
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dockstats import cli, schemas
from dockstats.days import NETWORK_ZONE
from dockstats.jobs import JOBS
from dockstats.operators.documents import INFO, STATUS
from dockstats.plans.pipeline.availability import AVAILABILITY
from dockstats.plans.pipeline.importing import get_rejected_files_table
from dockstats.plans.pipeline.ingest import bootstrap_snapshot_store
from dockstats.plans.pipeline.staging import MISFILED_STATUS
from dockstats.session import STREAM_SETTINGS, settings_applied
from dockstats.sources import inputs
from dockstats.sources.snapshots import filter_by_row_date
from dockstats.streaming.supply import LIVE_AVAILABILITY, LIVE_BOARD
from tests.builders import (
    at,
    list_parquet_files,
    document_row,
    info_entry,
    info_row,
    payload,
    raw_info,
    raw_status,
    status_entry,
    status_row,
    values,
    write_data_dir,
)
from tests.plans import count_files_read


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("data"),
        status_feed=[
            document_row(f"2023-04-0{day} 08:01", status_entry(7)) for day in (1, 2, 3)
        ],
        info_feed=[document_row("2023-04-02 00:01", info_entry(7, name="Quay"))],
        raw_status=[
            status_row(7, "2023-04-02 08:00", arrived_at=at("2023-04-04 00:00")),
            status_row(7, "2023-04-02 08:10"),
        ],
        raw_info=[info_row(7)],
        refresh_requests=[
            {
                "request_id": 1,
                "requested_at": at("2023-04-05"),
                "target_date": "2023-04-02",
            }
        ],
    )


def run(command: str) -> None:
    cli.main(command.split())


def test_end_to_end_from_feed_documents_to_saved_report(data_dir, warehouse, tmp_path):
    root = warehouse.root
    run(f"job ingest-status --data {data_dir} --warehouse {root}")
    run(f"job ingest-info --data {data_dir} --warehouse {root}")
    run(f"job refresh --data {root} --warehouse {root} --date 2023-04-02")
    assert values(warehouse.table(AVAILABILITY).read(), "day(date)", "name") == [
        (2, "Quay")
    ]
    run(
        f"job backfill --data {root} --warehouse {root} --date 2023-04-02 --until 2023-04-09"
    )
    assert values(warehouse.table(AVAILABILITY).read(), "day(date)") == [2, 3]
    run(f"query network_overview --data {root} --output {tmp_path}/report")
    assert pq.read_table(tmp_path / "report")["bikes"].to_pylist() == [3.0] * 3


# These jobs need inputs other than the data directory's tables and are tested separately.
COMMANDS_WITH_OTHER_INPUTS = (
    "import",
    "staged",
    "ingest-landed",
    "expire",
    "dashboard",
)


@pytest.mark.parametrize(
    "job", [job for job in JOBS if not job.startswith(COMMANDS_WITH_OTHER_INPUTS)]
)
def test_every_job_writes_to_the_warehouse(job, data_dir, warehouse):
    takes_date = {"day", "days"} & inspect.signature(JOBS[job]).parameters.keys()
    date_option = "--date 2023-04-02" if takes_date else ""
    run(f"job {job} --data {data_dir} --warehouse {warehouse.root} {date_option}")
    assert list_parquet_files(warehouse.root)


def test_refresh_steps_can_run_as_separate_jobs(data_dir, warehouse):
    root = warehouse.root
    for job in ("ingest-status", "ingest-info"):
        run(f"job {job} --data {data_dir} --warehouse {root} --date 2023-04-02")
    assert values(inputs.raw_status(warehouse.spark, root), "date") == ["2023-04-02"]
    for job in ("stage-status", "stage-info", "staged-availability"):
        run(f"job {job} --data {root} --warehouse {root} --date 2023-04-02")
    assert values(warehouse.table(AVAILABILITY).read(), "day(date)", "name") == [
        (2, "Quay")
    ]


def test_dashboard_builds_after_raw_snapshots_expire(data_dir, warehouse):
    path_options = f"--data {data_dir} --warehouse {warehouse.root}"
    run(f"job from-feeds {path_options}")
    run(f"job expire {path_options} --as-of 2023-04-05T00:00 --keep-days 1")
    assert inputs.raw_status(warehouse.spark, warehouse.root).isEmpty()
    run(f"job dashboard --data {warehouse.root} --warehouse {warehouse.root}")
    assert (
        pq.read_table(warehouse.path("network_overview"))["bikes"].to_pylist()
        == [3.0] * 3
    )


@pytest.mark.parametrize("job", ["availability", "backfill"])
def test_single_day_build_reads_only_that_day_and_its_misfiled_rows(
    spark, warehouse, job
):
    rows = [status_row(7, f"2023-04-0{day} 08:00", bikes=day) for day in range(1, 6)]
    misfiled = status_row(7, "2023-04-02 08:10", bikes=8, snapshot_key="20230404_08-10")
    bootstrap_snapshot_store(raw_status(*rows, misfiled), STATUS, warehouse)
    bootstrap_snapshot_store(raw_info(info_row(7)), INFO, warehouse)
    assert (
        count_files_read(
            filter_by_row_date(
                inputs.raw_status(spark, warehouse.root), date(2023, 4, 2)
            )
        )
        == 2
    )
    # Corrupt the other days' files so that the job fails if it opens one.
    for path in list_parquet_files(warehouse.root):
        if "k20230402" not in path.parent.name and "k20230404" not in path.parent.name:
            path.write_text("unreadable")
    run(
        f"job {job} --data {warehouse.root} --warehouse {warehouse.root} --date 2023-04-02"
    )
    # A backfill runs staging first, which quarantines misfiled rows.
    expected = ([5.0], []) if job == "availability" else ([2.0], [8])
    avg_bikes = values(warehouse.read(AVAILABILITY), "avg_bikes_available")
    assert (
        avg_bikes,
        values(warehouse.read(MISFILED_STATUS), "num_bikes_available"),
    ) == expected


def test_rejects_option_unsupported_by_job(data_dir, warehouse):
    with pytest.raises(SystemExit):
        run(
            f"job replay --data {data_dir} --warehouse {warehouse.root} --date 2023-04-02"
        )


def test_missing_day_exits_with_error_message(data_dir, warehouse):
    with pytest.raises(SystemExit, match="no status snapshots for 2023-01-01"):
        run(
            f"job refresh --data {data_dir} --warehouse {warehouse.root} --date 2023-01-01"
        )


def test_snapshot_archive_is_imported_and_refreshed(spark, warehouse, tmp_path):
    def write_snapshot_file(feed: str, *rows: dict) -> None:
        schema = schemas.RAW_STATUS if feed == "status" else schemas.RAW_INFO
        columns = [
            name for name in schema.names if name not in schemas.PROVENANCE_FIELDS
        ]
        (tmp_path / feed).mkdir(exist_ok=True)
        path = tmp_path / feed / f"station_{feed}_{rows[0]['snapshot_key']}.parquet"
        pq.write_table(pa.Table.from_pylist(list(rows)).select(columns), path)

    write_snapshot_file(
        "status",
        status_row(7, "2023-04-02 08:00", 2),
        status_row(8, "2023-04-02 08:00", 1),
    )
    write_snapshot_file(
        "status", status_row(7, "2023-04-02 08:10", 4, last_reported=float("nan"))
    )
    write_snapshot_file("status", status_row(7, "2023-04-02 08:20", 9))
    write_snapshot_file("status", status_row(7, "2023-04-03 08:00"))
    write_snapshot_file("info", info_row(7, name="Quay"))
    for day in (2, 3):
        (tmp_path / "status" / f"station_status_2023040{day}_08-30.parquet").touch()
    root = warehouse.root
    for feed in ("status", "info", "status"):
        run(
            f"job import-{feed} --data {tmp_path / feed} --warehouse {root} --date 2023-04-02"
        )
    rejected = values(
        get_rejected_files_table(warehouse, STATUS).read(), "file_name", "verdict"
    )
    assert rejected == [("station_status_20230402_08-30.parquet", "not_parquet")]
    assert values(
        inputs.raw_status(spark, root), "snapshot_key", "entry_no", "last_reported"
    ) == [
        ("20230402_08-00", 0, 1680436800),
        ("20230402_08-00", 1, 1680436800),
        ("20230402_08-10", 0, None),
        ("20230402_08-20", 0, 1680436800),
    ]
    run(
        f"job refresh --data {root} --warehouse {root} --date 2023-04-02 --database city"
    )
    published_df = spark.table("city.bike_availability")
    assert values(published_df, "name", "avg_bikes_available") == [
        ("Quay", 5.0),
        (None, 1.0),
    ]


def test_query_accepts_parameters_as_options(data_dir, tmp_path):
    query_options = "--station-ids 7 8 --first 2023-04-02 --last 2023-04-02"
    run(
        f"query station_drilldown --data {data_dir} {query_options} --output {tmp_path}/report"
    )
    assert pq.read_table(tmp_path / "report")["station_id"].to_pylist() == [7]


def test_stream_can_run_once(spark, data_dir, warehouse, tmp_path):
    path_options = f"--data {data_dir} --warehouse {warehouse.root} --checkpoint {tmp_path}/progress"
    with settings_applied(spark, STREAM_SETTINGS):
        run(f"stream live-board {path_options} --once")
    assert values(warehouse.table(LIVE_BOARD).read(), "station_id", "state") == [
        (7, "ok")
    ]


def test_chained_streams_emit_closed_hourly_windows_from_json_files(
    spark, warehouse, tmp_path
):
    def write_landing_file(feed: str, time: str, entry: dict) -> None:
        polled_at = at(f"2023-04-02 {time}")
        path = (
            tmp_path
            / "landing"
            / f"{feed}_feed"
            / "feed_id=1"
            / f"{polled_at:%Y%m%dT%H%M%S}.json"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(payload(entry))
        os.utime(
            path, (polled_at.replace(tzinfo=ZoneInfo(NETWORK_ZONE)).timestamp(),) * 2
        )

    write_landing_file("info", "00:01", info_entry(7, name="Quay"))
    for time, bikes in (("08:01", 2), ("08:11", 4), ("10:01", 9)):
        write_landing_file("status", time, status_entry(7, bikes))
    stream_options = (
        f"--warehouse {warehouse.root} --checkpoint {tmp_path}/progress --once"
    )
    with settings_applied(spark, STREAM_SETTINGS):
        run(
            f"stream ingest-status --data {tmp_path}/landing --json-files {stream_options}"
        )
        with pytest.raises(ValueError, match="follow its log"):
            run(f"stream hourly-availability --data {warehouse.root} {stream_options}")
        for feed in ("status", "info"):
            run(
                f"stream {feed}-log --data {tmp_path}/landing --json-files {stream_options}"
            )
        run(f"stream hourly-availability --data {warehouse.root} {stream_options}")
    hourly_df = warehouse.table(LIVE_AVAILABILITY).read()
    assert values(hourly_df, "name", "hour(period_start)", "avg_bikes_available") == [
        ("Quay", 8, 3.0)
    ]


def test_queries_are_listed_with_descriptions(capsys):
    run("list")
    assert "The stations that are often full or often empty." in capsys.readouterr().out
