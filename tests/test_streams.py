"""Tests for streaming queries across multiple micro-batches, restarts and batch replays."""

import os
from collections.abc import Callable
from dataclasses import dataclass, replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from dockstats import schemas
from dockstats.operators.documents import STATUS
from dockstats.plans.pipeline.ingest import get_quarantine_table, read_stored_snapshots
from dockstats.sources.tables import TableSpec, Warehouse
from dockstats.streaming import alerts, feeds, silence, supply
from dockstats.streaming.lateness import read_late_rows
from dockstats.streaming.runs import OutOfOrderError, StreamRun, await_all
from tests.builders import (
    make_arrow_table,
    at,
    document_row,
    info_row,
    payload,
    series,
    status_entry,
    status_row,
    values,
)
from tests.compare import assert_same_rows, run_sql, run_sql_spec
from tests.odd_data import write_edge_case_data


@dataclass
class StreamCase:
    query: Callable
    start: Callable
    stored: Callable[[Warehouse], DataFrame]
    streamed: tuple[str, ...] = ("raw_status",)
    static: tuple[str, ...] = ()
    sets_late_rows_aside: bool = False


def table(spec: TableSpec) -> Callable[[Warehouse], DataFrame]:
    return lambda warehouse: warehouse.table(spec).read()


STREAMS = [
    StreamCase(
        feeds.stream_ingest_status,
        feeds.start_ingest,
        lambda warehouse: read_stored_snapshots(warehouse, STATUS),
        streamed=("status_feed",),
    ),
    StreamCase(
        feeds.stream_status_log,
        feeds.start_log,
        feeds.logged_rows,
        streamed=("status_feed",),
    ),
    StreamCase(
        feeds.stream_station_dimension,
        feeds.start_station_dimension,
        feeds.network_stations,
        streamed=("info_feed",),
    ),
    StreamCase(
        supply.stream_hourly_availability,
        supply.start_hourly_availability,
        table(supply.LIVE_AVAILABILITY),
        static=("raw_info",),
        sets_late_rows_aside=True,
    ),
    StreamCase(
        supply.stream_sliding_supply,
        supply.start_sliding_supply,
        table(supply.SLIDING_SUPPLY),
        sets_late_rows_aside=True,
    ),
    StreamCase(
        supply.stream_live_board, supply.start_live_board, table(supply.LIVE_BOARD)
    ),
    StreamCase(
        alerts.stream_stockout_alerts,
        alerts.start_stockout_alerts,
        table(alerts.STOCKOUT_ALERTS),
        sets_late_rows_aside=True,
    ),
    StreamCase(
        silence.stream_silent_stations,
        silence.start_silent_stations,
        table(silence.SILENCE_ALERTS),
        sets_late_rows_aside=True,
    ),
    StreamCase(
        alerts.stream_capacity_breaches,
        alerts.start_capacity_breaches,
        table(alerts.CAPACITY_BREACHES),
        streamed=("raw_status", "raw_info"),
    ),
]


class FailBeforeCommitRun(StreamRun):
    """A run that fails after writing its first batch, before Spark commits it."""

    def start_batches(self, name, stream, handler, mode="append"):
        def process_and_fail(*args):
            handler(*args)
            raise RuntimeError("power cut")

        return super().start_batches(name, stream, process_and_fail, mode)

    def start_appending(self, name, stream, table):
        """Inject a failure mid-write for log tables, which have no batch handler to fail in."""
        if table.endswith("_log"):
            stream = stream.filter("IF(entry_no < 2, true, raise_error('power cut'))")
        return super().start_appending(name, stream, table)


def write_stream_input(input_dir: Path, arrow_table: pa.Table) -> str:
    input_dir.mkdir(exist_ok=True)
    file_index = len(list(input_dir.iterdir()))
    path = input_dir / f"{file_index}.parquet"
    pq.write_table(arrow_table, path)
    os.utime(path, (1_700_000_000 + file_index,) * 2)
    return str(input_dir)


@pytest.fixture
def run(warehouse, tmp_path) -> StreamRun:
    return StreamRun(warehouse, str(tmp_path / "checkpoint"), every=None, max_files=1)


@pytest.fixture
def send(tmp_path) -> Callable[..., str]:
    return lambda *rows: write_stream_input(
        tmp_path / "status", make_arrow_table(list(rows), schemas.RAW_STATUS)
    )


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.query.__name__)
def test_result_is_unaffected_by_batching_restarts_and_replays(stream, run, tmp_path):
    data_dir = write_edge_case_data(tmp_path / "data", seed=2)
    paths = [str(tmp_path / name) for name in stream.streamed]
    paths += [f"{data_dir}/{name}.parquet" for name in stream.static]

    def write_chunks(*chunk_indices: int) -> None:
        for name in stream.streamed:
            rows = pq.read_table(f"{data_dir}/{name}.parquet").sort_by("arrived_at")
            chunk_size = -(-rows.num_rows // 4)
            for index in chunk_indices:
                write_stream_input(
                    tmp_path / name, rows.slice(index * chunk_size, chunk_size)
                )

    write_chunks(0)
    await_all(stream.start(*paths, run))
    write_chunks(1)
    with pytest.raises(StreamingQueryException, match="power cut"):
        await_all(stream.start(*paths, FailBeforeCommitRun(**vars(run))))
    write_chunks(2, 3)
    await_all(stream.start(*paths, run))

    expected = run_sql_spec(stream.query, data_dir)
    assert_same_rows(
        stream.stored(run.warehouse).select(expected.schema.names), expected
    )
    if stream.sets_late_rows_aside:
        slot_expr = "(date || ' ' || hour || ':' || minute)::TIMESTAMP"
        expected_late = run_sql(
            data_dir,
            f"FROM raw_status WHERE arrived_at > {slot_expr} + INTERVAL 1 HOUR",
        )
        name = stream.query.__name__.removeprefix("stream_")
        assert_same_rows(read_late_rows(name, run.warehouse), expected_late)


@pytest.fixture(scope="module")
def backlog(spark, tmp_path_factory) -> tuple[str, Warehouse]:
    """Return a data directory and its raw rows as single-batch logs, each file spanning all days."""
    base_dir = tmp_path_factory.mktemp("backlog")
    data_dir = write_edge_case_data(base_dir / "data", seed=3)
    run = StreamRun(
        Warehouse(spark, str(base_dir / "logs")),
        str(base_dir / "checkpoint"),
        every=None,
    )
    for name, schema in (
        ("raw_status", schemas.RAW_STATUS),
        ("raw_info", schemas.RAW_INFO),
    ):
        stream_df = run.read(f"{data_dir}/{name}.parquet", schema).repartition(3)
        await_all([run.start_appending(name, stream_df, name)])
    return data_dir, run.warehouse


@pytest.mark.parametrize(
    "stream",
    [stream for stream in STREAMS if "raw_status" in stream.streamed],
    ids=lambda stream: stream.query.__name__,
)
def test_reading_log_with_max_files_loses_no_rows(stream, backlog, run):
    data_dir, log_warehouse = backlog
    await_all(
        stream.start(*map(log_warehouse.path, stream.streamed + stream.static), run)
    )
    expected = run_sql_spec(stream.query, data_dir)
    assert_same_rows(
        stream.stored(run.warehouse).select(expected.schema.names), expected
    )


@pytest.mark.parametrize(
    "start", [supply.start_sliding_supply, silence.start_silent_stations]
)
def test_out_of_order_files_fail_the_run(run, send, start):
    for time in ("12:00", "12:10", "08:00"):
        source = send(status_row(1, f"2023-04-02 {time}"))
    with pytest.raises(
        (OutOfOrderError, StreamingQueryException), match="batch 2 has 1 or more"
    ):
        await_all(start(source, replace(run, state_partitions=1)))


def test_checkpoint_pins_shard_and_state_partition_counts(run, send, tmp_path):
    sources = send(), write_stream_input(
        tmp_path / "info", make_arrow_table([info_row(1)], schemas.RAW_INFO)
    )
    queries = alerts.start_capacity_breaches(
        *sources, replace(run, state_partitions=1), shards=2
    )
    await_all(queries)
    assert queries[0].lastProgress.stateOperators[0].numShufflePartitions == 1
    with pytest.raises(ValueError, match="begun with 2 shards, not 3"):
        alerts.start_capacity_breaches(*sources, run, shards=3)


def test_finalized_hours_use_latest_info_without_rereading_old_files(
    run, send, tmp_path
):
    def write_info(mtime_days: int, row: dict) -> Path:
        path = tmp_path / "info" / f"{mtime_days}.parquet"
        path.parent.mkdir(exist_ok=True)
        pq.write_table(make_arrow_table([row], schemas.RAW_INFO), path)
        os.utime(path, (mtime_days * 86_400,) * 2)
        return path

    def process_batch(*rows: dict) -> None:
        await_all(
            supply.start_hourly_availability(send(*rows), str(tmp_path / "info"), run)
        )

    oldest_file = write_info(1, info_row(1, "2023-04-01", name="Quay"))
    write_info(2, info_row(2, "2023-04-01", name="Mill"))
    open_window_rows = (status_row(station, "2023-04-02 10:00") for station in (1, 2))
    process_batch(status_row(2, "2023-04-02 08:00"), *open_window_rows)
    # Corrupt the file so that any attempt to reread it fails.
    oldest_file.write_text("unreadable")
    os.utime(oldest_file, (86_400,) * 2)
    write_info(3, info_row(2, "2023-04-02", name="Old Mill"))
    process_batch(status_row(1, "2023-04-02 12:00"))
    actual = values(
        run.warehouse.read(supply.LIVE_AVAILABILITY), "hour(period_start)", "name"
    )
    assert actual == [(8, "Mill"), (10, "Old Mill"), (10, "Quay")]
    assert not Path(run.warehouse.path("bike_availability")).exists()


def test_info_files_arriving_with_old_mtime_are_read(run, send, tmp_path):
    def write_info(filename: str, mtime_days: int, row: dict) -> None:
        path = tmp_path / "info" / filename
        path.parent.mkdir(exist_ok=True)
        pq.write_table(make_arrow_table([row], schemas.RAW_INFO), path)
        os.utime(path, (mtime_days * 86_400,) * 2)

    def process_batch(*times: str) -> None:
        rows = [
            status_row(station, f"2023-04-02 {time}")
            for time in times
            for station in (1, 2)
        ]
        await_all(
            supply.start_hourly_availability(send(*rows), str(tmp_path / "info"), run)
        )

    write_info("first.parquet", 30, info_row(1, "2023-04-01", name="Quay"))
    process_batch("08:00", "10:00")
    write_info("moved in [100%].parquet", 1, info_row(2, "2023-04-01", name="Mill"))
    write_info("first.parquet", 2, info_row(1, "2023-04-02", name="New Quay"))
    process_batch("12:00")
    process_batch("14:00")
    hourly_df = run.warehouse.read(supply.LIVE_AVAILABILITY)
    assert values(hourly_df, "station_id", "hour(period_start)", "name") == [
        *[(1, 8, "Quay"), (1, 10, "New Quay"), (1, 12, "New Quay")],
        *[(2, 8, None), (2, 10, "Mill"), (2, 12, "Mill")],
    ]


def test_silence_alert_opens_on_timeout_and_updates_when_station_resumes(run, send):
    def process_and_get_alerts(*events):
        rows = [status_row(station, f"2023-04-02 {time}") for station, time in events]
        await_all(silence.start_silent_stations(send(*rows), run))
        alerts_df = run.warehouse.table(silence.SILENCE_ALERTS).read()
        return values(alerts_df, "station_id", "silent_minutes")

    assert process_and_get_alerts((1, "08:00"), (2, "10:00")) == []
    assert process_and_get_alerts((2, "10:10")) == [(1, None)]
    assert process_and_get_alerts((1, "11:20"), (2, "11:20")) == [(1, 200), (2, 70)]
    # Rows within the allowed lateness shorten one alert and retract the other.
    assert process_and_get_alerts((1, "10:20"), (2, "10:40")) == [(1, 140)]
    assert process_and_get_alerts((1, "12:20"), (1, "13:20"), (1, "13:30")) == [
        (1, 140),
        (2, None),
    ]


@pytest.mark.parametrize("kind", ["hourly", "sliding"])
def test_row_at_allowed_lateness_boundary_is_included(run, send, tmp_path, kind):
    info_dir = write_stream_input(
        tmp_path / "info", make_arrow_table([info_row(1)], schemas.RAW_INFO)
    )
    delayed_row = status_row(
        1, "2023-04-02 08:50", bikes=9, arrived_at=at("2023-04-02 09:50")
    )
    send(status_row(1, "2023-04-02 08:40", bikes=3), status_row(1, "2023-04-02 09:50"))
    send()
    send(delayed_row)
    status_dir = send(status_row(1, "2023-04-02 10:00"))
    if kind == "hourly":
        await_all(supply.start_hourly_availability(status_dir, info_dir, run))
        assert values(
            run.warehouse.read(supply.LIVE_AVAILABILITY), "avg_bikes_available"
        ) == [6.0]
    else:
        await_all(supply.start_sliding_supply(status_dir, run))
        windows_df = (
            run.warehouse.table(supply.SLIDING_SUPPLY)
            .read()
            .filter("hour(span_start) = 8")
        )
        assert values(windows_df, "mean_bikes") == [6.0, 6.0]


def test_stockout_alert_is_emitted_after_two_hours_without_further_stockouts(run, send):
    def process_and_get_alerts(*rows):
        await_all(alerts.start_stockout_alerts(send(*rows), run))
        return values(
            run.warehouse.table(alerts.STOCKOUT_ALERTS).read(), "kind", "slots"
        )

    assert (
        process_and_get_alerts(*series(1, "2023-04-02 08:00", [0] * 3 + [5] * 11)) == []
    )
    assert process_and_get_alerts(status_row(1, "2023-04-02 10:20")) == [("empty", 3)]


def test_processing_time_stream_stays_active_after_malformed_document(
    warehouse, tmp_path
):
    def write_document(**fields):
        row = document_row("2023-04-02 08:01", **fields)
        return write_stream_input(
            tmp_path / "landing", make_arrow_table([row], schemas.LANDED_DOCUMENTS)
        )

    run = StreamRun(warehouse, str(tmp_path / "checkpoint"), every="1 second")
    # The payload is intentionally truncated.
    (query,) = feeds.start_ingest(write_document(payload='{"data'), run)
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()


def test_stream_can_start_with_empty_landing_directory(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    run = StreamRun(
        warehouse, str(tmp_path / "checkpoint"), every="1 second", json_files=True
    )
    (query,) = feeds.start_ingest(str(landing_dir), run)
    try:
        feed_dir = tmp_path / "feed_id=4"
        feed_dir.mkdir()
        (feed_dir / "20230402T080100.json").write_text(payload(status_entry(7)))
        (feed_dir / "20230402T081100.json.part").write_text("{")
        (feed_dir / "20230402T080100_retry.json").write_text(payload(status_entry(8)))
        feed_dir.rename(landing_dir / feed_dir.name)
        # The first call may return after a directory listing that began before the files arrived.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(
        read_stored_snapshots(warehouse, STATUS), "feed_id", "station_id"
    ) == [(4, "7")]
    assert values(
        get_quarantine_table(warehouse, STATUS).read(), "verdict", "key_override"
    ) == [("unreadable_name", "20230402T080100_retry.json")]


def count_state_rows_updated(queries) -> int:
    batches = (batch for query in queries for batch in query.recentProgress)
    return sum(
        state.numRowsUpdated for batch in batches for state in batch.stateOperators
    )


def test_backlog_state_retains_only_rows_in_open_windows(spark, run, send):
    rows = series(1, "2023-04-02 00:00", [4] * 144)
    await_all(queries := supply.start_sliding_supply(send(*rows), run))
    assert count_state_rows_updated(queries) == 0
    assert spark.read.parquet(f"{run.checkpoint}/open_span_rows").count() == 12

    delayed_row = status_row(
        2, "2023-04-02 22:50", bikes=11, arrived_at=at("2023-04-02 23:50")
    )
    await_all(supply.start_sliding_supply(send(delayed_row, rows[-1]), run))
    windows = values(
        run.warehouse.read(supply.SLIDING_SUPPLY), "snapshots", "mean_bikes"
    )
    assert windows == [(3, 4.0)] * 2 + [(6, 4.0)] * 45 + [(7, 5.0)] * 2


def test_backlog_state_retains_only_rows_that_can_still_breach_capacity(
    spark, run, send, tmp_path
):
    def write_info(*rows: dict) -> str:
        return write_stream_input(
            tmp_path / "info", make_arrow_table(list(rows), schemas.RAW_INFO)
        )

    status_dir = send(*series(1, "2023-04-01 00:00", [4] * 5 * 144))
    daily_info = [
        info_row(1, f"2023-04-0{day}", capacity=9 if day == 1 else 10)
        for day in range(1, 6)
    ]
    await_all(
        queries := alerts.start_capacity_breaches(
            status_dir, write_info(*daily_info), run
        )
    )
    assert count_state_rows_updated(queries) == len(daily_info)
    state_df = spark.read.parquet(f"{run.checkpoint}/matchable_rows")
    assert values(state_df.filter("capacity IS NULL"), "min(day(captured_at))") == [4]

    delayed_row = info_row(
        1, "2023-04-04 12:00", capacity=8, arrived_at=at("2023-04-05 12:00")
    )
    await_all(
        alerts.start_capacity_breaches(
            status_dir, write_info(delayed_row, delayed_row), run
        )
    )
    assert (
        values(run.warehouse.read(alerts.CAPACITY_BREACHES), "capacity")
        == [8] * 144 + [9] * 144
    )
