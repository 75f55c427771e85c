"""Time-to-recovery estimates for empty or full stations.

Mean episode duration would understate a rider's wait, because many long episodes end in a missed
poll rather than a recovery. The Kaplan-Meier estimator treats those episodes as right-censored.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, product

from dockstats.functions import clock
from dockstats.operators.status import readings
from dockstats.plans.usage.service import find_stockout_episodes
from dockstats.sources import inputs


def estimate_recovery(episodes_df: DataFrame) -> DataFrame:
    """Estimate the stock-out survival curve (`still_out`) per kind and starting hour of day.

    Returns one row per duration at which an episode recovered. `at_risk` counts the episodes
    observed at that duration: those that recovered then and all that lasted longer.
    """
    start_hour = clock.slot_hour(clock.nearest_slot(col("started_at"))).alias("hour")
    curve_window = Window.partitionBy("kind", "hour")
    longer_episode_count = F.sum("episodes").over(
        curve_window.orderBy(desc("minutes"))
    ) - col("episodes")
    survival_prob = product(1 - col("recoveries") / col("at_risk")).over(
        curve_window.orderBy("minutes")
    )
    return (
        episodes_df.groupBy("kind", start_hour, "minutes")
        .agg(count("*").alias("episodes"), count_if("recovered").alias("recoveries"))
        .withColumn("at_risk", longer_episode_count + col("recoveries"))
        .filter(col("recoveries") > 0)
        .select(
            "kind",
            "hour",
            "minutes",
            "at_risk",
            "recoveries",
            survival_prob.alias("still_out"),
        )
    )


def stockout_recovery_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that a station is still empty or full, by minutes elapsed."""
    return estimate_recovery(
        find_stockout_episodes(readings(inputs.raw_status(spark, data_dir)))
    )
