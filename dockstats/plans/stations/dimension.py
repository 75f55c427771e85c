"""Station dimension (SCD Type 1): one row per station, including those dropped from the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from dockstats import schemas
from dockstats.operators import documents
from dockstats.operators.documents import INFO
from dockstats.operators.stations import current_stations
from dockstats.plans.pipeline.ingest import load_with_quarantine
from dockstats.sources import inputs
from dockstats.sources.scratch import materialize
from dockstats.sources.tables import TableSpec, Warehouse

STATIONS = TableSpec(
    "stations",
    schemas.build_schema(
        {"station_id"},
        station_id=schemas.INT,
        **schemas.STATION_DETAIL_FIELDS,
        feed_id=schemas.LONG,
        captured_at=schemas.TIMESTAMP_NTZ,
    ),
    cluster_by=("station_id",),
)


def initialise_dimension(raw_info: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the dimension with each station's latest details."""
    warehouse.table(STATIONS).overwrite(current_stations(raw_info))


def upsert_from_documents(landed_docs: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert each station's latest entry if the station is new or the stored capture is older.

    Returns the full dimension with an `action` column: 'inserted', 'updated' or 'unchanged'.
    """
    table = warehouse.table(STATIONS).for_update()
    details = struct(*schemas.STATION_DETAIL_FIELDS)
    action = (
        when(col("stored_at").isNull(), "inserted")
        .when(details != col("stored_details"), "updated")
        .otherwise("unchanged")
    )

    def upsert(validated: DataFrame) -> DataFrame:
        accepted = documents.with_snapshot_key(
            validated.filter(documents.is_accepted()), INFO
        )
        existing_rows = table.read().select(
            "station_id",
            col("captured_at").alias("stored_at"),
            details.alias("stored_details"),
        )
        updates = materialize(
            current_stations(documents.flatten_documents(accepted, INFO))
            .join(existing_rows, "station_id", "left")
            .filter("stored_at IS NULL OR captured_at > stored_at")
            .select(*STATIONS.schema.names, action.alias("action"))
        )
        table.upsert(updates, ["station_id"])
        return updates.select("station_id", "action")

    actions = load_with_quarantine(
        documents.validate_documents(landed_docs, INFO), INFO, warehouse, upsert
    )
    return (
        table.read().join(actions, "station_id", "left").fillna("unchanged", ["action"])
    )


def upsert_station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station dimension after upserting the newly landed station info documents."""
    warehouse = Warehouse.scratch(spark)
    initialise_dimension(inputs.raw_info(spark, data_dir), warehouse)
    return upsert_from_documents(inputs.info_feed(spark, data_dir), warehouse)
