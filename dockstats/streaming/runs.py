"""Configure, start and monitor streaming queries."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from dockstats import schemas
from dockstats.session import settings_applied
from dockstats.sources import inputs
from dockstats.sources.files import Location
from dockstats.sources.scratch import create_scratch_folder, scratch_scope
from dockstats.sources.tables import Warehouse, is_table

log = logging.getLogger(__name__)

POLL_INTERVAL = "10 minutes"

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Spark's file sink records a log's committed batches in this subdirectory.
_SPARK_METADATA_DIR = "_spark_metadata"

BatchHandler = Callable[[DataFrame, Warehouse, int], object]


class OutOfOrderError(RuntimeError):
    """Raised when on-time rows reach a stream after their window has closed."""

    def __init__(self, row_count: int, batch_id: int):
        super().__init__(
            f"batch {batch_id} has {row_count} or more rows of periods that are closed, because files "
            "were not read in the order of arrival; run again on a new checkpoint without max_files"
        )


@dataclass(frozen=True)
class StreamRun:
    """A stream's output warehouse, checkpoint location and trigger settings.

    `every` is the trigger interval; if None, the stream processes all available data and stops.
    `max_files` limits the landed files per batch. A restarted stream resumes from its checkpoint.
    With `json_files`, documents are read as one JSON file per response instead of Parquet.
    `state_partitions` is applied on the first start and fixed for the lifetime of the checkpoint.
    """

    warehouse: Warehouse
    checkpoint: str
    every: str | None = POLL_INTERVAL
    max_files: int | None = None
    json_files: bool = False
    state_partitions: int | None = None

    @classmethod
    def trial(cls, spark: SparkSession) -> "StreamRun":
        """Create a run that processes the available data once into a scratch warehouse."""
        return cls(Warehouse.scratch(spark), create_scratch_folder(spark), every=None)

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def read(self, source: str, schema: StructType) -> DataFrame:
        """Stream a single Parquet file, or a directory of Parquet files from oldest to newest."""
        location = Location(self.spark, source)
        if location.is_file():
            # The file source rejects a plain file path but accepts a glob that matches one file.
            parent_dir, separator, name = source.rpartition("/")
            source = f"{parent_dir}{separator}{{{name}}}"
        elif is_table(location):
            raise ValueError(
                f"rewritten rows of {source} would arrive twice; follow its log"
            )
        elif self.max_files and (location / _SPARK_METADATA_DIR).exists():
            # Files within a batch are not ordered by time. If the batch were split, its first
            # files would close windows that the remaining files still have rows for.
            log.info(
                "%s is a log, and is read in whole batches whatever max_files says",
                source,
            )
            return self.spark.readStream.schema(schema).parquet(source)
        return self._reader().schema(schema).parquet(source)

    def read_documents(self, source: str) -> DataFrame:
        """Read the documents in a landing directory as a stream."""
        if not self.json_files:
            return self.read(source, schemas.LANDED_DOCUMENTS)
        return inputs.files_as_documents(
            self._reader().text(source, **inputs.JSON_FILE_OPTIONS)
        )

    def _reader(self) -> DataStreamReader:
        reader = self.spark.readStream
        return (
            reader.option("maxFilesPerTrigger", self.max_files)
            if self.max_files
            else reader
        )

    def start_appending(
        self, name: str, stream_df: DataFrame, table_name: str
    ) -> StreamingQuery:
        """Write each row exactly once to an append-only Parquet directory in the warehouse."""
        writer = stream_df.writeStream.format("parquet").option(
            "path", self.warehouse.path(table_name)
        )
        return self.start(name, writer)

    def start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query with its own checkpoint under this run's checkpoint directory."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{self.checkpoint}/{name}"
        ).trigger(**trigger)
        # AQE never coalesces state partitions, so default to one partition per core.
        num_cores = self.spark.sparkContext.defaultParallelism
        num_partitions = (
            self.state_partitions
            or self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
            or num_cores
        )
        with settings_applied(
            self.spark, {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)}
        ):
            return writer.start()

    def start_batches(
        self,
        name: str,
        stream_df: DataFrame,
        handler: BatchHandler,
        mode: str = "append",
    ) -> StreamingQuery:
        """Call `handler` on each batch. It must be idempotent, as the last batch may be retried."""
        # Stateful streams disable AQE, but the table writes in `handler` need it.
        aqe_conf = {_AQE_ENABLED_KEY: self.spark.conf.get(_AQE_ENABLED_KEY)}

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            session = batch_df.sparkSession
            with settings_applied(session, aqe_conf), scratch_scope(session):
                handler(batch_df, Warehouse(session, self.warehouse.root), batch_id)

        return self.start(
            name, stream_df.writeStream.outputMode(mode).foreachBatch(run_batch)
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error.

    Spark silently drops rows behind the watermark; this raises `OutOfOrderError` if it does.
    """
    active_queries, last_checked = list(queries), {}
    try:
        while active_queries:
            for query in list(active_queries):
                if query.awaitTermination(1):
                    active_queries.remove(query)
                if (progress := query.lastProgress) and last_checked.get(
                    query
                ) != progress.timestamp:
                    last_checked[query] = progress.timestamp
                    _check_no_watermark_drops(query)
    finally:
        for query in active_queries:
            query.stop()


def _check_no_watermark_drops(query: StreamingQuery) -> None:
    for progress in query.recentProgress:
        if dropped_count := sum(
            op.numRowsDroppedByWatermark for op in progress.stateOperators
        ):
            raise OutOfOrderError(dropped_count, progress.batchId)
