"""Estimate how capacity, charging, weekends and the price change affect e-bike availability."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, struct, zeroifnull

from dockstats.days import PRICE_CHANGE
from dockstats.functions import clock
from dockstats.operators.hourly import station_hours
from dockstats.operators.stations import current_stations
from dockstats.sources import inputs


def fit_effects(hourly_df: DataFrame, stations: DataFrame, cutoff: date) -> DataFrame:
    """Fit an OLS regression of hourly e-bike availability on six terms; return one row per term.

    One aggregation yields the 6x6 normal equations. The terms are integers, so the system can be
    solved exactly and singularity detected without a tolerance. If it is singular, all coefficients
    are null.
    """
    is_charging = col("is_charging_station")
    is_after_cutoff = col("date") >= cutoff
    terms = {
        "intercept": lit(1),
        "capacity": col("capacity"),
        "charging": is_charging,
        "weekend": clock.is_weekend(col("date")),
        "after": is_after_cutoff,
        "charging_after": is_charging & is_after_cutoff,
    }
    y = col("avg_ebikes_available")
    # Pre-aggregate by term values so the slow, exact decimal products run on few rows.
    group_stats = (
        hourly_df.join(
            stations.select("station_id", "capacity", "is_charging_station"),
            "station_id",
        )
        .dropna(subset=["capacity", "is_charging_station", "avg_ebikes_available"])
        .groupBy(*(term.cast("bigint").alias(name) for name, term in terms.items()))
        .agg(
            count("*").alias("n"),
            F.sum(y).alias("y"),
            F.sum(y * y).alias("yy"),
            F.min(y).alias("low"),
            F.max(y).alias("high"),
        )
    )
    gram_rows = (
        array(*(expr(f"sum(CAST(n AS DECIMAL(38, 0)) * {a} * {b})") for b in terms))
        for a in terms
    )
    sums = group_stats.agg(
        zeroifnull(F.sum("n")).alias("n"),
        array(*gram_rows).alias("xx"),
        array(*(F.sum(col(name) * col("y")) for name in terms)).alias("xy"),
        F.sum("yy").alias("yy"),
        (F.min("low") < F.max("high")).alias("varies"),
    ).first()

    coefficients = _solve_normal_equations(sums.xx, sums.xy) if sums.n else None
    r_squared = None
    if coefficients and sums.varies:
        ss_mean = sums.xy[0] ** 2 / sums.n
        ss_fitted = sum(coef * moment for coef, moment in zip(coefficients, sums.xy))
        r_squared = (ss_fitted - ss_mean) / (sums.yy - ss_mean)
    rows = (
        struct(lit(name).alias("term"), lit(coef).cast("double").alias("coefficient"))
        for name, coef in zip(terms, coefficients or [None] * len(terms))
    )
    return hourly_df.sparkSession.tvf.inline(array(*rows)).withColumns(
        {
            "observations": lit(sums.n).cast("bigint"),
            "r_squared": lit(r_squared).cast("double"),
        }
    )


def _solve_normal_equations(
    gram: list[list], moments: list[float]
) -> list[float] | None:
    """Solve the normal equations by Gauss-Jordan elimination with exact fractions.

    Returns None on a zero pivot, which in a Gram matrix means the terms are linearly dependent.
    """
    rows = [
        [Fraction(value) for value in (*row, moment)]
        for row, moment in zip(gram, moments)
    ]
    for column in range(len(rows)):
        if not (pivot := rows[column][column]):
            return None
        pivot_row = [value / pivot for value in rows[column]]
        rows = [
            [value - row[column] * p for value, p in zip(row, pivot_row)]
            for row in rows
        ]
        rows[column] = pivot_row
    return [float(row[-1]) for row in rows]


def station_attribute_effects(
    spark: SparkSession, data_dir: str, cutoff: date = PRICE_CHANGE
) -> DataFrame:
    """Estimate the effects of station attributes, weekends and the price change on e-bikes."""
    hourly_df = station_hours(inputs.raw_status(spark, data_dir))
    return fit_effects(
        hourly_df, current_stations(inputs.raw_info(spark, data_dir)), cutoff
    )
