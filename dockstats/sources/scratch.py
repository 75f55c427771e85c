"""Scratch space on the cluster's shared storage, which survives executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from dockstats.sources.files import Location, TemporaryFolder

_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`, or else one in Spark's warehouse folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir", "file:")
    if warehouse_dir.startswith("file:") and not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"{warehouse_dir.rstrip('/')}/scratch"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared directory that lasts until the application ends."""
    return _create_temp_folder(spark).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in the block on exit. Needed by long-running streams."""
    scope_dir = TemporaryFolder(Location(spark, get_scratch_root(spark)), "dockstats")
    token = _SCOPE.set(scope_dir.path)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        scope_dir.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read them back, so they are computed only once.

    This truncates lineage like a checkpoint. It also replaces Spark's size estimates, which blow up
    across loop iterations, with actual file sizes for planning downstream joins.
    """
    return _materialise(create_scratch_folder(rows.sparkSession), rows)


class IterationCheckpointer:
    """Checkpoints loop state to a scratch table and deletes the previous iteration's table."""

    def __init__(self):
        self._latest: TemporaryFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`. The DataFrame returned by the previous call becomes unreadable."""
        previous_dir, self._latest = self._latest, _create_temp_folder(
            rows.sparkSession
        )
        materialized_df = _materialise(self._latest.path, rows)
        if previous_dir:
            previous_dir.discard()
        return materialized_df


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(
        Location(spark, _SCOPE.get() or get_scratch_root(spark)), "dockstats"
    )


def _materialise(path: str, rows: DataFrame) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
