"""Split the status stream into on-time rows and late rows, which the nightly refresh handles.

Lateness is based on a row's arrival time rather than the watermark, so it does not depend on batch
boundaries. As long as files are read in arrival order, no on-time row can lag the latest slot by
more than the allowed delay, so a watermark with that delay drops none of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from dockstats import schemas
from dockstats.functions import clock, text
from dockstats.operators.status import observations
from dockstats.sources.tables import Warehouse
from dockstats.streaming.runs import StreamRun

ALLOWED_DELAY_MINUTES = 60
ALLOWED_DELAY_SLOTS = ALLOWED_DELAY_MINUTES // clock.SLOT_MINUTES


def is_late() -> Column:
    """Return whether a raw status row arrived more than the allowed delay after its slot."""
    hour, minute = (text.to_integer(col(name)) for name in ("hour", "minute"))
    slot_no = clock.slot_number(text.to_date(col("date")), hour, minute)
    return col("arrived_at") > clock.slot_start(slot_no + ALLOWED_DELAY_SLOTS)


def get_on_time_observations(raw_status: DataFrame) -> DataFrame:
    """Return the on-time observations, with their slot as `event_time`."""
    on_time_df = observations(raw_status.filter(~is_late()))
    return on_time_df.withColumn("event_time", clock.slot_to_event_time(col("slot_no")))


def start_late_rows_stream(
    name: str, raw_status: DataFrame, run: StreamRun
) -> StreamingQuery:
    """Write the late rows of stream `name` to a side output, unchanged and exactly once."""
    return run.start_appending(
        f"{name}_late", raw_status.filter(is_late()), f"{name}_late_status"
    )


def read_late_rows(name: str, warehouse: Warehouse) -> DataFrame:
    """Read the late rows from the side output of stream `name`."""
    path = warehouse.path(f"{name}_late_status")
    return warehouse.spark.read.schema(schemas.RAW_STATUS).parquet(path)
