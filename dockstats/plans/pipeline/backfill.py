"""Resumable backfill of the staging and availability tables.

Each step overwrites whole days and is checkpointed only after it succeeds. A restart skips
checkpointed steps. Steps are idempotent, so one that finished without a checkpoint is safely rerun.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from functools import partial, reduce
from itertools import batched, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from dockstats import schemas
from dockstats.functions import clock
from dockstats.operators.hourly import availability_rows, station_hours
from dockstats.operators.stations import typed_info
from dockstats.plans.pipeline.availability import AVAILABILITY
from dockstats.plans.pipeline.staging import (
    MISFILED_STATUS,
    STAGED_STATUS,
    write_status,
)
from dockstats.session import run_concurrently
from dockstats.sources import inputs
from dockstats.sources.snapshots import filter_by_row_date, filed_under
from dockstats.sources.tables import TableSpec, Warehouse

log = logging.getLogger(__name__)

BACKFILL_PROGRESS = TableSpec(
    "backfill_progress",
    schemas.build_schema(
        backfill=schemas.STRING, step=schemas.STRING, date=schemas.DATE
    ),
)


def backfill(
    raw_status: DataFrame,
    raw_info: DataFrame,
    warehouse: Warehouse,
    first: date = date.min,
    last: date = date.max,
    name: str = "history",
    days_per_step: int = 7,
    should_stop: Callable[[str, Sequence[date]], bool] = lambda step, days: False,
) -> bool:
    """Backfill every date from `first` to `last` that has status rows; return whether it finished.

    Rerunning with the same `name` resumes, and a new name starts over. `should_stop` is checked
    after each 'staged' or 'built' step, for example to stop when a maintenance window ends.
    """
    progress_table = warehouse.table(BACKFILL_PROGRESS).for_update()
    checkpoints = (
        progress_table.read().filter(col("backfill") == name).select("step", "date")
    )
    completed = {tuple(row) for row in checkpoints.collect()}
    status_in_range = raw_status.filter(
        col("date").between(first.isoformat(), last.isoformat())
    )
    date_rows = status_in_range.select("date").distinct().collect()
    dates = sorted(date.fromisoformat(row.date) for row in date_rows)
    steps = {
        "staged": lambda days: write_status(
            filter_by_row_date(raw_status, days), warehouse, days
        ),
        "built": lambda days: _build_from_staged(raw_info, warehouse, days),
    }
    for pending_steps in _iter_pending_steps(dates, days_per_step, completed):
        run_concurrently(
            warehouse.spark,
            *(partial(steps[step], days) for step, days in pending_steps.items()),
        )
        for step, days in pending_steps.items():
            progress_table.append(
                _build_progress_rows(warehouse.spark, name, step, days)
            )
            log.info("backfill %s: %s %s to %s", name, step, days[0], days[-1])
        if any(should_stop(step, days) for step, days in pending_steps.items()):
            return False
    return True


def _iter_pending_steps(
    dates: list[date], days_per_step: int, completed: set[tuple[str, date]]
) -> Iterator[dict[str, list[date]]]:
    """Yield pending steps that can run concurrently: build one batch while staging the next."""
    batches = [(), *batched(dates, days_per_step), ()]
    for prev_batch, next_batch in pairwise(batches):
        pending_steps = {
            step: pending_days
            for step, days in (("built", prev_batch), ("staged", next_batch))
            if (pending_days := [day for day in days if (step, day) not in completed])
        }
        if pending_steps:
            yield pending_steps


def _build_from_staged(
    raw_info: DataFrame, warehouse: Warehouse, days: list[date]
) -> None:
    """Rebuild the availability partitions for `days` from staged status.

    As in the nightly run, each date's station dimension uses the info snapshots keyed to that date.
    """
    station_dim = typed_info(filed_under(raw_info, days)).withColumn(
        "date", clock.key_day(col("snapshot_key"))
    )
    hourly_df = station_hours(warehouse.read(STAGED_STATUS, days))
    availability = availability_rows(hourly_df, station_dim, ["station_id", "date"])
    warehouse.table(AVAILABILITY).replace_partitions(availability, days)


def _build_progress_rows(
    spark: SparkSession, name: str, step: str, days: list[date]
) -> DataFrame:
    dates = spark.tvf.explode(lit(days)).toDF("date")
    return dates.withColumns({"backfill": lit(name), "step": lit(step)})


def audit_days(warehouse: Warehouse) -> DataFrame:
    """Compute control totals per date from the stored tables."""
    staged_totals = (
        warehouse.table(STAGED_STATUS)
        .read()
        .groupBy("date", "station_id", "hour")
        .agg(count("*").alias("rows"), F.sum("num_bikes_available").alias("bikes"))
        .groupBy("date")
        .agg(
            F.sum("rows").alias("staged_rows"),
            F.sum("bikes").alias("bikes_total"),
            count("*").alias("station_hours"),
        )
    )
    row_counts = (
        warehouse.table(spec).read().groupBy("date").agg(count("*").alias(count_col))
        for spec, count_col in (
            (MISFILED_STATUS, "set_aside_rows"),
            (AVAILABILITY, "availability_rows"),
        )
    )
    total_cols = [
        "staged_rows",
        "set_aside_rows",
        "bikes_total",
        "station_hours",
        "availability_rows",
    ]
    joined = reduce(
        lambda left, right: left.join(right, "date", "full"), row_counts, staged_totals
    )
    return joined.select("date", *total_cols).fillna(0, total_cols)


def resume_backfill(
    spark: SparkSession, data_dir: str, stop_day: date = date(2023, 4, 3)
) -> DataFrame:
    """Run a backfill until `stop_day` is staged, resume it, and return the control totals."""
    warehouse = Warehouse.scratch(spark)
    raw_inputs = inputs.raw_status(spark, data_dir), inputs.raw_info(spark, data_dir)
    backfill(
        *raw_inputs,
        warehouse,
        should_stop=lambda step, days: step == "staged" and stop_day in days,
    )
    backfill(*raw_inputs, warehouse)
    return audit_days(warehouse)
