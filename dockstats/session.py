"""Helpers for creating a Spark session and sharing it across the steps of a job."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import Context, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These can be set only at application startup. Jobs, loops and streams run many similar plans,
# which start faster when generated code is cached rather than reloaded for each session.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "500",
}

# Duplicate object keys are valid JSON, and this is the only Spark setting that allows them.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Only JSON_SETTINGS affects results, so a session without the other settings also works.
DEFAULT_SETTINGS = {
    **JSON_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Long-running streams keep their state on disk in RocksDB so it can exceed executor memory.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit `master` under spark-submit."""
    builder = SparkSession.builder.appName("dockstats")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    return apply_default_settings(spark, DEFAULT_SETTINGS)


def apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> SparkSession:
    """Apply defaults for settings not already configured by the cluster or the caller."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame across actions. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently; wait for all, then raise the first failure."""

    def run_in_session(context: Context, action: Callable[[], object]) -> object:
        # With no active session, a new thread plans with default settings and misses the cache.
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return context.run(action)

    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(run_in_session), copy_context(), action
            )
            for action in actions
        ]
    return [future.result() for future in futures]
