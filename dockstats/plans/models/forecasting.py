"""Short-term forecasts of bike availability and stockout risk per station.

Each model is shared by all stations. Station-specific behaviour is captured by features derived
from the station's history, which default to zero or a prior if it has none. These features use
leave-one-out encoding on training rows to limit target leakage.
"""

from datetime import date

from pyspark.ml import Predictor
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    sqrt,
    tanh,
    when,
    zeroifnull,
)

from dockstats.functions import clock, stock
from dockstats.operators.hourly import get_valid_station_hours
from dockstats.operators.status import (
    repartition_by_station,
    readings,
    station_time_window,
)
from dockstats.sources import inputs
from dockstats.sources.scratch import materialize

# Train/test split: models train on earlier dates and predict from this date onwards.
FIRST_PREDICTED_DAY = date(2023, 4, 8)


def _station_window() -> WindowSpec:
    return Window.partitionBy("station_id")


def _seasonal_window() -> WindowSpec:
    return Window.partitionBy("station_id", "weekend", "hour")


def _target_encode(
    value: Column, window: WindowSpec, prior: float = 0.0, prior_rows: int = 1
) -> Column:
    """Return the leave-one-out mean over training rows in `window`, smoothed towards `prior`."""
    train_mask = col("is_training").cast("int")
    loo_sum = F.sum(value * train_mask).over(window) - value * train_mask
    loo_count = F.sum(train_mask).over(window) - train_mask
    return (loo_sum + prior * prior_rows) / (loo_count + prior_rows)


def _fit_and_score(
    estimator: Predictor, dataset: DataFrame, feature_cols: list[str], untrained: Column
) -> Column:
    """Fit a linear model to `label` on the training rows; return its linear predictor as a Column.

    Falls back to `untrained` if the training rows have fewer than two distinct labels.
    """
    train_df = dataset.filter("is_training")
    if not train_df.agg(F.min("label") < F.max("label")).first()[0]:
        return untrained
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    model = estimator.fit(assembler.transform(train_df))
    terms = (
        float(coef) * col(name) for coef, name in zip(model.coefficients, feature_cols)
    )
    return sum(terms, lit(model.intercept))


def forecast_hours(
    hourly_df: DataFrame, first_day: date, horizon: int = 3
) -> DataFrame:
    """Forecast each observed hour from `first_day` onwards, `horizon` hours ahead.

    A ridge regression predicts the change in bikes since the forecast origin.
    """

    def lag_bikes(lag_hours: int) -> Column:
        lag_window = (
            _station_window().orderBy("hour_no").rangeBetween(-lag_hours, -lag_hours)
        )
        return F.max("bikes").over(lag_window)

    # End training at the first forecast's origin to avoid look-ahead bias.
    last_training_hour = clock.hour_number(lit(first_day), lit(-horizon))
    last_known = col("last_known")

    def compute_mean_reversion(window: WindowSpec) -> Column:
        return _target_encode(last_known, window) - last_known * _target_encode(
            lit(1), window
        )

    features = {
        "usual_change": _target_encode(col("label"), _seasonal_window()),
        "below_usual_for_hour": compute_mean_reversion(_seasonal_window()),
        "below_usual_for_station": compute_mean_reversion(_station_window()),
        "trend": zeroifnull(last_known - col("hour_before")),
    }
    dataset = materialize(
        hourly_df.withColumns(
            {"last_known": lag_bikes(horizon), "hour_before": lag_bikes(horizon + 1)}
        )
        .filter(last_known.isNotNull())
        .withColumn("label", col("bikes") - last_known)
        .withColumn("is_training", col("hour_no") <= last_training_hour)
        .withColumns(features)
    )
    ridge = LinearRegression(regParam=0.01, solver="normal")
    predicted_change = _fit_and_score(
        ridge, dataset, list(features), untrained=lit(0.0)
    )
    return dataset.filter(col("date") >= first_day).select(
        "station_id",
        clock.hour_start(col("hour_no")).alias("period_start"),
        col("bikes").alias("actual_bikes"),
        last_known.alias("last_known_bikes"),
        greatest(last_known + predicted_change, lit(0.0)).alias("predicted_bikes"),
    )


def predict_stockouts(readings_df: DataFrame, first_day: date) -> DataFrame:
    """Predict the probability that a non-empty station runs out of bikes within the next hour.

    Predictions are made on the hour from `first_day` onwards, using a logistic regression on the
    current bike count and the station's historical drawdowns and stockout rates.
    """
    next_hour_window = station_time_window().rangeBetween(1, clock.SLOTS_PER_HOUR)
    bikes, label = col("bikes"), col("label")
    drawdown = bikes - col("lowest")
    features = {
        "log_bikes": log(bikes),
        "scarcity": 1 / bikes,
        "usual_fall": tanh(_target_encode(drawdown, _seasonal_window()) / bikes),
        "usual_swing": log(
            _target_encode(F.abs(drawdown), _station_window(), prior=1.0, prior_rows=5)
        ),
        "hour_rate": log(
            _target_encode(label, _seasonal_window(), prior=0.03, prior_rows=3)
        ),
        "station_rate": log(
            _target_encode(label, _station_window(), prior=0.03, prior_rows=10)
        ),
    }
    first_slot = clock.slot_number(lit(first_day), lit(0), lit(0))
    dataset = materialize(
        repartition_by_station(readings_df)
        .select(
            "station_id",
            "slot_no",
            "hour",
            "bikes",
            clock.is_weekend(col("date")).alias("weekend"),
            (col("slot_no") + clock.SLOTS_PER_HOUR < first_slot).alias("is_training"),
            F.min("bikes").over(next_hour_window).alias("lowest"),
            F.max(when(stock.is_empty(), 1).otherwise(0))
            .over(next_hour_window)
            .alias("label"),
        )
        .filter(
            f"slot_no % {clock.SLOTS_PER_HOUR} = 0 AND bikes > 0 AND lowest IS NOT NULL"
        )
        .withColumns(features)
    )
    # With so few features, Newton steps need far fewer passes over the data than gradient steps.
    logistic = GeneralizedLinearRegression(family="binomial", regParam=1e-4, tol=1e-3)
    log_odds = _fit_and_score(logistic, dataset, list(features), untrained=-bikes)
    return dataset.filter(col("slot_no") >= first_slot).select(
        "station_id",
        clock.slot_start(col("slot_no")).alias("slot"),
        "bikes",
        (label == 1).alias("went_empty"),
        (1 / (1 + exp(-log_odds))).alias("risk"),
    )


def backtest_seasonal_baseline(hourly_df: DataFrame) -> DataFrame:
    """Compute per-station error metrics for an expanding-window seasonal mean forecast.

    Each hour is predicted from the same hour and day type (weekday or weekend) on earlier dates.
    """
    history_window = (
        _seasonal_window().orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    )
    error = col("bikes") - col("predicted")
    return (
        hourly_df.withColumn("predicted", avg("bikes").over(history_window))
        .filter(col("predicted").isNotNull())
        .groupBy("station_id")
        .agg(
            count("*").alias("scored_hours"),
            avg("bikes").alias("mean_actual"),
            avg("predicted").alias("mean_predicted"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error**2)).alias("rmse"),
        )
    )


def forecast_bikes(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Forecast each station's hourly bike availability three hours ahead."""
    return forecast_hours(
        get_valid_station_hours(inputs.raw_status(spark, data_dir)), first_day
    )


def stockout_risk(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Predict each non-empty station's probability of a stockout within the next hour."""
    return predict_stockouts(readings(inputs.raw_status(spark, data_dir)), first_day)


def seasonal_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each station's own history predicts its hourly bike availability."""
    return backtest_seasonal_baseline(
        get_valid_station_hours(inputs.raw_status(spark, data_dir))
    )
