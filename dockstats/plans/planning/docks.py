"""Reallocate unused docks to frequently full stations in the same network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, expr, least, struct, when

from dockstats.functions import stock
from dockstats.functions.labels import id_band
from dockstats.operators.ranking import with_running_total
from dockstats.operators.stations import current_stations
from dockstats.operators.status import observations
from dockstats.sources import inputs
from dockstats.sources.scratch import materialize

# Number of free docks a station keeps at peak occupancy.
RESERVE_DOCKS = 2

# A station needs more docks if it is full in at least 1 in N snapshots.
FREQUENTLY_FULL_DENOMINATOR = 20


def find_dock_needs(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Return stations with a `role` of 'donor' or 'receiver' and their `docks` surplus or deficit.

    A donor's surplus is its minimum free dock count across usable snapshots, minus a reserve. A
    receiver's deficit is its capacity times the fraction of snapshots in which it was full.
    """
    usage_stats = (
        observations(status)
        .filter(stock.is_usable())
        .groupBy("station_id")
        .agg(
            count("*").alias("snapshots"),
            count_if(stock.is_full()).alias("full"),
            F.min("docks").alias("always_free"),
        )
    )
    is_frequently_full = col("full") * FREQUENTLY_FULL_DENOMINATOR >= col("snapshots")
    deficit = ceil(col("capacity") * col("full") / col("snapshots"))
    surplus = least("always_free", "capacity") - RESERVE_DOCKS
    return (
        usage_stats.join(stations.filter(col("capacity") > 0), "station_id")
        .select(
            "feed_id",
            "station_id",
            "capacity",
            when(is_frequently_full, "receiver").otherwise("donor").alias("role"),
            when(is_frequently_full, deficit).otherwise(surplus).alias("docks"),
        )
        .filter(col("docks") > 0)
    )


def allocate_docks(dock_needs: DataFrame) -> DataFrame:
    """Allocate the lesser of each network's total dock surplus and deficit, largest amounts first.

    `docks_moved` is the number a station gives or receives; `new_capacity` is its resulting size.
    """
    dock_needs = materialize(dock_needs)
    role_totals = (
        F.sum(expr(f"IF(role = '{role}', docks, 0)")) for role in ("donor", "receiver")
    )
    budgets = dock_needs.groupBy("feed_id").agg(least(*role_totals).alias("budget"))
    cumulative_needs = with_running_total(
        dock_needs,
        group=["feed_id", "role"],
        band=struct(-col("docks"), id_band(col("station_id"))),
        order=["station_id"],
        amount=col("docks"),
    )
    docks_moved = expr("greatest(0, least(docks, budget - (so_far - docks)))")
    return cumulative_needs.join(budgets, "feed_id").select(
        *dock_needs.columns,
        docks_moved.alias("docks_moved"),
        (col("capacity") + expr("IF(role = 'donor', -1, 1)") * docks_moved).alias(
            "new_capacity"
        ),
    )


def dock_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend which stations should give or receive docks, keeping total capacity unchanged."""
    stations = current_stations(inputs.raw_info(spark, data_dir))
    return allocate_docks(find_dock_needs(inputs.raw_status(spark, data_dir), stations))
