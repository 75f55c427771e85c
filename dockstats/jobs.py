"""Scheduler entry points for batch jobs and streams that load a data directory into a warehouse."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dockstats.days import (
    PRICE_CHANGE,
    Days,
    normalize_days,
    day_range,
    get_local_now,
    yesterday,
)
from dockstats.operators.documents import INFO, STATUS, Feed
from dockstats.plans.dashboard import publishing, scorecard
from dockstats.plans.estimates import sketches
from dockstats.plans.pipeline import (
    archive,
    availability,
    backfill,
    importing,
    ingest,
    landing,
    refresh,
    repair,
    requests,
    retention,
    staging,
)
from dockstats.plans.stations import dimension, history
from dockstats.sources import inputs
from dockstats.sources.files import Location
from dockstats.sources.snapshots import read_by_row_date
from dockstats.sources.tables import Warehouse
from dockstats.streaming import alerts, feeds, silence, supply
from dockstats.streaming.runs import StreamRun


class Jobs:
    """Batch jobs. Each public method is a CLI command, with its parameters exposed as options."""

    def __init__(self, data_dir: str, warehouse: Warehouse):
        self._spark = warehouse.spark
        self._data_dir = data_dir
        self._warehouse = warehouse

    def ingest_status(
        self, days: Days = None, grain: str | None = None, json_files: bool = False
    ) -> None:
        """Flatten the status documents that landed on the given days into raw snapshots."""
        ingest.ingest(
            self._documents(STATUS, json_files, days), STATUS, self._warehouse, grain
        )

    def ingest_info(
        self, days: Days = None, grain: str | None = None, json_files: bool = False
    ) -> None:
        """Flatten the information documents that landed on the given days into raw snapshots."""
        ingest.ingest(
            self._documents(INFO, json_files, days), INFO, self._warehouse, grain
        )

    def ingest_landed(self, grain: str | None = None) -> None:
        """Ingest both feeds' response files from a landing directory, accounting for every file."""
        landing.ingest_landing_folder(self._data_dir, self._warehouse, grain)

    def import_status(
        self, feed_id: int = 1, days: Days = None, grain: str | None = None
    ) -> None:
        """Import flat Parquet files, one per status snapshot, into the raw store."""
        self._import_files(STATUS, feed_id, days, grain)

    def import_info(
        self, feed_id: int = 1, days: Days = None, grain: str | None = None
    ) -> None:
        """Import flat Parquet files, one per information snapshot, into the raw store."""
        self._import_files(INFO, feed_id, days, grain)

    def adopt_status(self, grain: str | None = None) -> None:
        """Bootstrap the raw status store from an externally populated raw status table."""
        ingest.bootstrap_snapshot_store(self._status(), STATUS, self._warehouse, grain)

    def merge_status(self, grain: str | None = None, json_files: bool = False) -> None:
        """Merge landed status documents into a bootstrapped store."""
        ingest.merge_documents(
            self._documents(STATUS, json_files), self._warehouse, grain
        )

    def stage_status(self, days: Days = None) -> None:
        """Load raw status for the given days into the typed staging table."""
        staging.load_status(self._status(days), self._warehouse, days)

    def stage_info(self, day: date | None = None) -> None:
        """Load one day's snapshot (default: yesterday) as the station dimension."""
        day = day or yesterday()
        staging.load_info(self._info(day), self._warehouse, day)

    def availability(self, days: Days = None) -> None:
        """Rebuild hourly availability for the given days from raw snapshots."""
        raw_dfs = self._dated(STATUS, days), self._dated(INFO, days)
        availability.build_availability(*raw_dfs, self._warehouse, days)

    def staged_availability(
        self, day: date | None = None, until: date | None = None
    ) -> None:
        """Rebuild availability for a date range (default: yesterday) from the staging tables."""
        day = day or yesterday()
        refresh.build_from_staged(self._warehouse, day_range(day, until or day))

    def refresh(self, day: date | None = None) -> None:
        """Stage one day (default: yesterday) and rebuild its availability."""
        day = day or yesterday()
        refresh.refresh(self._status(day), self._info(day), self._warehouse, day)

    def from_feeds(
        self, days: Days = None, grain: str | None = None, json_files: bool = False
    ) -> None:
        """Ingest both feeds and rebuild availability in one run."""
        document_dfs = (self._documents(feed, json_files) for feed in (STATUS, INFO))
        availability.build_from_documents(*document_dfs, self._warehouse, days, grain)

    def backfill(self, days: Days = None, name: str = "history") -> None:
        """Stage and build a date range, resuming an earlier run of the same name."""
        dates = normalize_days(days) or [date.min, date.max]
        raw_dfs = self._dated(STATUS, days), self._info(days)
        backfill.backfill(*raw_dfs, self._warehouse, dates[0], dates[-1], name)

    def replay(self) -> None:
        """Replay the refresh requests."""
        requests_df = inputs.refresh_requests(self._spark, self._data_dir)
        requests.replay_requests(
            requests_df, self._status(), self._info(), self._warehouse
        )

    def hourly_status(self, days: Days = None) -> None:
        """Write hourly averages, without station attributes, as of each day's nightly run."""
        repair.store_nightly_hours(self._dated(STATUS, days), self._warehouse, days)

    def repair(self, days: Days = None) -> None:
        """Reprocess hourly status for days with files that arrived after the nightly run."""
        repair.reprocess_late_dates(self._dated(STATUS, days), self._warehouse, days)

    def compact(self, days: Days = None) -> None:
        """Compact raw status for the given days into a few large files."""
        archive.compact(self._dated(STATUS, days), self._warehouse, days)

    def expire(
        self, as_of: datetime | None = None, keep_days: int = retention.RETENTION_DAYS
    ) -> None:
        """Remove snapshots older than the retention period from the warehouse's raw stores."""
        as_of = as_of or get_local_now()
        for feed in (STATUS, INFO):
            retention.expire(self._warehouse, feed, as_of, keep_days)

    def rollups(self, days: Days = None) -> None:
        """Rebuild the daily, weekly and monthly availability rollups that cover the given days."""
        availability.build_rollups(self._status(), self._warehouse, days)

    def upsert_stations(self, json_files: bool = False) -> None:
        """Upsert landed information documents into the one-row-per-station dimension."""
        dimension.upsert_from_documents(
            self._documents(INFO, json_files), self._warehouse
        )

    def history(self, days: Days = None) -> None:
        """Merge information snapshots for the given days into the station history."""
        history.merge_history(self._dated(INFO, days), self._warehouse, days)

    def scorecard(self, cutoff: date = PRICE_CHANGE) -> None:
        """Rebuild the station scorecard."""
        scorecard.publish_scorecard(
            self._status(), self._info(), self._warehouse, cutoff
        )

    def dashboard(
        self, days: Days = None, cutoff: date = PRICE_CHANGE, count: int = 10
    ) -> None:
        """Rebuild the dashboard's hourly reports from the stored availability table."""
        publishing.publish_hourly_reports(
            self._info(), self._warehouse, days, cutoff, count
        )

    def usage_reports(self, days: Days = None, count: int = 10) -> None:
        """Rebuild the dashboard's stockout and turnover reports from raw status."""
        status_df = self._dated(STATUS, days)
        publishing.publish_usage_reports(
            status_df, self._info(), self._warehouse, count
        )

    def sketches(self, days: Days = None) -> None:
        """Rebuild the distinct-station sketches for the given days."""
        sketches.store_station_sketches(
            self._dated(STATUS, days), self._warehouse, days
        )

    def _status(self, partition_days: Days = None) -> DataFrame:
        return inputs.raw_status(self._spark, self._data_dir, partition_days)

    def _info(self, partition_days: Days = None) -> DataFrame:
        return inputs.raw_info(self._spark, self._data_dir, partition_days)

    def _dated(self, feed: Feed, days: Days) -> DataFrame:
        path = inputs.table_path(self._spark, self._data_dir, f"raw_{feed.kind}")
        return read_by_row_date(self._spark, path, feed.raw_schema, days)

    def _documents(self, feed: Feed, json_files: bool, days: Days = None) -> DataFrame:
        read = inputs.read_json_documents if json_files else inputs.read_documents
        path = inputs.table_path(self._spark, self._data_dir, f"{feed.kind}_feed")
        return inputs.filter_by_arrival_date(read(self._spark, path), days)

    def _import_files(self, feed: Feed, feed_id: int, days: Days, grain: str) -> None:
        files = inputs.read_archive(self._spark, self._data_dir, feed_id, days)
        importing.import_files(files, feed, self._warehouse, grain)


@dataclass(frozen=True)
class Stream:
    """A stream definition: its input tables and the function that starts it from their paths."""

    tables: tuple[str, ...]
    start_on_paths: Callable[..., list[StreamingQuery]]

    def start(self, data_dir: str, run: StreamRun, **options) -> list[StreamingQuery]:
        """Start the stream on the tables in `data_dir`, preferring `<table>_log` if it exists."""

        def resolve_source_path(name: str) -> str:
            log = Location(run.spark, data_dir) / f"{name}_log"
            return (
                log.path
                if log.exists()
                else inputs.table_path(run.spark, data_dir, name)
            )

        return self.start_on_paths(
            *map(resolve_source_path, self.tables), run, **options
        )


JOBS = {
    name.replace("_", "-"): job
    for name, job in vars(Jobs).items()
    if not name.startswith("_")
}

STREAMS = {
    "ingest-status": Stream(("status_feed",), feeds.start_ingest),
    "ingest-info": Stream(("info_feed",), partial(feeds.start_ingest, feed=INFO)),
    "status-log": Stream(("status_feed",), feeds.start_log),
    "info-log": Stream(("info_feed",), partial(feeds.start_log, feed=INFO)),
    "station-dimension": Stream(("info_feed",), feeds.start_station_dimension),
    "hourly-availability": Stream(
        ("raw_status", "raw_info"), supply.start_hourly_availability
    ),
    "sliding-supply": Stream(("raw_status",), supply.start_sliding_supply),
    "live-board": Stream(("raw_status",), supply.start_live_board),
    "stockout-alerts": Stream(("raw_status",), alerts.start_stockout_alerts),
    "silent-stations": Stream(("raw_status",), silence.start_silent_stations),
    "capacity-breaches": Stream(
        ("raw_status", "raw_info"), alerts.start_capacity_breaches
    ),
}
