"""Table-backed state for streams that would otherwise hold every row in Spark's state store.

Spark evicts state only after a batch, so its state grows as large as the largest backlog. Here each
batch is processed as a static table, and only rows that later batches may need are persisted.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dockstats import schemas
from dockstats.session import settings_applied
from dockstats.sources.files import Location
from dockstats.sources.tables import SchemaMismatchError, Table, TableSpec, is_table

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_TARGET_ROWS_PER_TASK = 1_000_000


class BatchStateStore:
    """State carried between batches, stored in a table at `path` with the schema of `batch_df`.

    Batches alternate between two partitions, so a retried batch reads the same previous state.
    """

    def __init__(self, path: str, batch_df: DataFrame, batch_id: int):
        spark = batch_df.sparkSession
        if batch_id > 0 and not is_table(Location(spark, path)):
            raise SchemaMismatchError(
                f"{path} is missing; start again on a new checkpoint"
            )
        state_schema = schemas.build_schema(
            **schemas.get_column_types(batch_df.schema), turn=schemas.INT
        )
        self.batch_id = batch_id
        self._turn = batch_id % 2
        self._table = Table(
            spark, path, TableSpec("memory", state_schema, "turn")
        ).for_update()

    def recall(self) -> DataFrame:
        """Read the state saved by the previous batch."""
        return self._table.read([1 - self._turn]).drop("turn")

    def keep(self, rows: DataFrame) -> None:
        """Save `rows` as the complete state for the next batch."""
        self._table.replace_partitions(
            rows.withColumn("turn", lit(self._turn)), [self._turn]
        )


@contextmanager
def shuffles_sized_for(spark: SparkSession, rows: int) -> Iterator[int]:
    """Temporarily scale up shuffle partitions for a large backlog; yield the partition count."""
    num_partitions = max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), -(-rows // _TARGET_ROWS_PER_TASK)
    )
    with settings_applied(spark, {_SHUFFLE_PARTITIONS_KEY: str(num_partitions)}):
        yield num_partitions
