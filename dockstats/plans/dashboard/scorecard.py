"""Station metrics that identify frequently full or empty, high-usage and underused stations.

The feeds contain no trip data, so usage is measured as *turnover*: the mean absolute change in bikes
between consecutive slots, per dock. It includes truck rebalancing and misses rentals and returns
that cancel out.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, greatest, when

from dockstats import schemas
from dockstats.days import PRICE_CHANGE
from dockstats.functions import stock
from dockstats.functions.labels import share
from dockstats.operators.ranking import stable, top
from dockstats.operators.stations import current_stations
from dockstats.operators.status import (
    filter_valid_station_ids,
    observations,
    readings,
    steps,
    with_bike_change,
)
from dockstats.sources import inputs
from dockstats.sources.tables import TableSpec, Warehouse

# Minimum share of usable snapshots for a station to count as frequently empty or frequently full.
FREQUENT_STOCKOUT_SHARE = 0.1

SCORECARD = TableSpec(
    "station_scorecard",
    schemas.build_schema(
        {"station_id"},
        station_id=schemas.INT,
        name=schemas.STRING,
        capacity=schemas.LONG,
        readings=schemas.LONG,
        ebikes_before=schemas.DOUBLE,
        ebikes_after=schemas.DOUBLE,
        empty_share=schemas.DOUBLE,
        full_share=schemas.DOUBLE,
        turnover=schemas.DOUBLE,
    ),
    cluster_by=("station_id",),
)


def find_frequent_stockouts(
    status: DataFrame, min_share: float = FREQUENT_STOCKOUT_SHARE
) -> DataFrame:
    """Find stations whose empty share or full share of usable snapshots is at least `min_share`.

    This reads snapshots because hourly means hide short stock-outs.
    """
    return (
        filter_valid_station_ids(observations(status))
        .filter(stock.is_usable())
        .groupBy("station_id")
        .agg(
            count("*").alias("snapshots"),
            count_if(stock.is_empty()).alias("empty_snapshots"),
            count_if(stock.is_full()).alias("full_snapshots"),
            share(stock.is_empty()).alias("empty_share"),
            share(stock.is_full()).alias("full_share"),
        )
        .filter(greatest("empty_share", "full_share") >= min_share)
    )


def measure_turnover(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute turnover for each station with consecutive readings and a positive capacity."""
    turnover = stock.per_dock(col("mean_change"), col("capacity"))
    return (
        steps(readings)
        .groupBy("station_id")
        .agg(count("*").alias("steps"), avg(F.abs("change")).alias("mean_change"))
        .join(stations.filter(col("capacity") > 0), "station_id")
        .select("station_id", "name", "capacity", "steps", turnover.alias("turnover"))
    )


def rank_by_turnover(
    turnover_df: DataFrame, top_n: int, busiest_first: bool
) -> DataFrame:
    """Return the `top_n` stations by turnover, descending if `busiest_first` and else ascending."""
    score = stable(col("turnover"))
    ranked_df = top(
        turnover_df, [-score if busiest_first else score, col("station_id")], top_n
    )
    return ranked_df.select(
        "station_id", "rank", "name", "capacity", "steps", "turnover"
    )


def score_stations(readings: DataFrame, stations: DataFrame, cutoff: date) -> DataFrame:
    """Compute pre/post-`cutoff` e-bike means, stock-outs and turnover per station in either feed."""
    is_after = col("date") >= cutoff
    metrics = (
        with_bike_change(readings)
        .groupBy("station_id")
        .agg(
            count("*").alias("readings"),
            avg(when(~is_after, col("ebikes"))).alias("ebikes_before"),
            avg(when(is_after, col("ebikes"))).alias("ebikes_after"),
            share(when(stock.is_usable(), stock.is_empty())).alias("empty_share"),
            share(when(stock.is_usable(), stock.is_full())).alias("full_share"),
            avg(F.abs("change")).alias("mean_change"),
        )
    )
    return (
        metrics.join(stations, "station_id", "full")
        .fillna(0, ["readings"])
        .withColumn("turnover", stock.per_dock(col("mean_change"), col("capacity")))
        .select(SCORECARD.schema.names)
    )


def publish_scorecard(
    raw_status: DataFrame,
    raw_info: DataFrame,
    warehouse: Warehouse,
    cutoff: date = PRICE_CHANGE,
) -> None:
    """Overwrite the scorecard table."""
    scores = score_stations(readings(raw_status), current_stations(raw_info), cutoff)
    warehouse.table(SCORECARD).overwrite(scores)


def full_empty_stations(
    spark: SparkSession, data_dir: str, min_share: float = FREQUENT_STOCKOUT_SHARE
) -> DataFrame:
    """The stations that are often full or often empty."""
    return find_frequent_stockouts(inputs.raw_status(spark, data_dir), min_share)


def underused_stations(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the stations with the lowest turnover per dock."""
    readings_df = readings(inputs.raw_status(spark, data_dir))
    stations = current_stations(inputs.raw_info(spark, data_dir))
    return rank_by_turnover(
        measure_turnover(readings_df, stations), top_n, busiest_first=False
    )


def high_usage_stations(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the stations with the highest turnover per dock."""
    readings_df = readings(inputs.raw_status(spark, data_dir))
    stations = current_stations(inputs.raw_info(spark, data_dir))
    return rank_by_turnover(
        measure_turnover(readings_df, stations), top_n, busiest_first=True
    )


def station_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per station: e-bikes before/after the price change, stock-outs and usage."""
    warehouse = Warehouse.scratch(spark)
    raw_inputs = inputs.raw_status(spark, data_dir), inputs.raw_info(spark, data_dir)
    publish_scorecard(*raw_inputs, warehouse)
    return warehouse.table(SCORECARD).read()
