"""A weighted, stratified sample of station hours for low-latency charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, lit, shiftright, xxhash64

from dockstats.operators.hourly import station_hours
from dockstats.operators.ranking import with_group_rank
from dockstats.operators.status import filter_valid_station_ids
from dockstats.sources import inputs
from dockstats.sources.scratch import materialize

# The leading hash bits split even the largest (network, day) stratum into 256 evenly sized bands.
_BAND_BITS = 8


def sample_station_hours(
    raw_status: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly `ceil(n / downsample_factor)` of the n station hours per network and day.

    Rows with the lowest key hashes are selected, so the sample is deterministic. `weight` is the
    number of station hours that each sampled row represents.
    """
    key_cols = ["feed_id", "station_id", "period_start"]
    mean_cols = ["avg_bikes_available", "avg_ebikes_available"]
    population_df = materialize(
        filter_valid_station_ids(station_hours(raw_status, also_by=["feed_id"])).select(
            *key_cols, "date", *mean_cols
        )
    )
    sample_size = ceil(col("group_size") / downsample_factor)
    ranked_df = with_group_rank(
        population_df.withColumn("lot", xxhash64(lit(seed), *key_cols)),
        group=["feed_id", "date"],
        band=shiftright("lot", 64 - _BAND_BITS),
        order=["lot", "station_id", "period_start"],
    )
    return ranked_df.filter(col("rank") <= sample_size).select(
        *key_cols, *mean_cols, (col("group_size") / sample_size).alias("weight")
    )


def dashboard_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of station hours, stratified by network and day."""
    return sample_station_hours(inputs.raw_status(spark, data_dir))
