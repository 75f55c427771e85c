"""Stockout probabilities by stock level, using one Markov chain per station."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline,
    least,
    lit,
    map_from_arrays,
    map_values,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from dockstats.functions import clock
from dockstats.operators.status import readings, steps
from dockstats.sources import inputs


def compute_stockout_probabilities(readings_df: DataFrame) -> DataFrame:
    """Compute the one-hour and three-hour stockout probabilities per station and stock level.

    Transition probabilities are the station's observed transition frequencies. Level 0 is an
    absorbing state, as is any level with no outgoing transitions. A chain has at most one
    transition per observed pair of levels, so it is collected into one row and iterated there,
    which avoids a join for each of the 18 slots.
    """
    transition_counts = (
        steps(readings_df)
        .filter(col("bikes_before") > 0)
        .groupBy("station_id", "bikes_before", "bikes")
        .count()
        .withColumn(
            "steps",
            F.sum("count").over(Window.partitionBy("station_id", "bikes_before")),
        )
    )
    transition = struct(
        col("bikes").alias("to"), (col("count") / col("steps")).alias("chance")
    )
    chains = (
        transition_counts.groupBy(
            "station_id", col("bikes_before").alias("level"), "steps"
        )
        .agg(sort_array(collect_list(transition)).alias("moves"))
        .groupBy("station_id")
        .agg(collect_list(struct("level", "steps", "moves")).alias("chain"))
        .select("station_id", "chain.level", "chain.steps", "chain.moves")
    )
    slots_per_hour = clock.SLOTS_PER_HOUR
    return (
        chains.withColumn("now", array_repeat(lit(0.0), array_size("level")))
        .withColumn(
            "empty_within_1h", _propagate_probabilities(col("now"), slots_per_hour)
        )
        .withColumn(
            "empty_within_3h",
            _propagate_probabilities(col("empty_within_1h"), 2 * slots_per_hour),
        )
        .withColumnRenamed("level", "bikes")
        .select(
            "station_id",
            inline(arrays_zip("bikes", "steps", "empty_within_1h", "empty_within_3h")),
        )
    )


def _propagate_probabilities(probabilities: Column, num_slots: int) -> Column:
    """Extend each level's stockout probability from a horizon of n slots to n + `num_slots`."""

    def advance_one_slot(prob_by_level: Column, _: Column) -> Column:
        def add_transition(acc: Column, transition: Column) -> Column:
            stockout_prob = when(transition["to"] == 0, 1.0).otherwise(
                try_element_at(prob_by_level, transition["to"])
            )
            return least(
                acc + transition["chance"] * coalesce(stockout_prob, lit(0.0)), lit(1.0)
            )

        updated_probs = transform(
            "moves",
            lambda transitions: aggregate(transitions, lit(0.0), add_transition),
        )
        return map_from_arrays("level", updated_probs)

    initial_probs = map_from_arrays("level", probabilities)
    return aggregate(
        lit(list(range(num_slots))), initial_probs, advance_one_slot, map_values
    )


def stockout_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-hour and three-hour stockout probabilities for every station and stock level."""
    return compute_stockout_probabilities(readings(inputs.raw_status(spark, data_dir)))
