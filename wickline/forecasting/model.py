"""Fit forecasting methods per pair and generate predictions from the resulting model table."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from wickline.forecasting.methods import ForecastMethod, Prediction
from wickline.forecasting.training import (
    MIN_ROWS,
    DEFAULT_TARGET,
    get_observed_series,
    is_duplicate_timestamp,
)
from wickline.functions.utc import shift_time
from wickline.operators.keyed import alias_columns
from wickline.schemas import PAIR_COL

# Published forecasts default to seven periods ahead, with a 95% prediction interval.
DEFAULT_HORIZON = 7
DEFAULT_CONFIDENCE_LEVEL = 0.95

_LAGS = {f"{name}_{lag}": (name, lag) for lag in (1, 2) for name in ("ts", "value")}


def z_score(level: float = DEFAULT_CONFIDENCE_LEVEL) -> float:
    """Return the two-sided normal critical value, rounded to match the conventional 1.959964."""
    if not 0 < level < 1:
        raise ValueError(f"an interval level lies between 0 and 1, unlike {level}")
    return round(NormalDist().inv_cdf((1 + level) / 2), 6)


def fit(
    bars: DataFrame,
    *methods: ForecastMethod,
    target: str = DEFAULT_TARGET,
    min_rows: int = MIN_ROWS,
) -> DataFrame:
    """Fit all ``methods`` in one pass and return a model table with one row per pair.

    Pairs with duplicate timestamps or fewer than ``min_rows`` rows are skipped.
    """
    return filter_full_history_models(
        fit_with_holdouts(
            bars, *methods, holdouts=[0], target=target, min_rows=min_rows
        )
    )


def fit_with_holdouts(
    bars: DataFrame,
    *methods: ForecastMethod,
    holdouts: Sequence[int],
    target: str = DEFAULT_TARGET,
    min_rows: int = MIN_ROWS,
) -> DataFrame:
    """Like ``fit``, but return one row per pair and ``holdout``, sharing one shuffle and sort.

    Each pair's last ``holdout`` rows are excluded from that fit and returned in ``held_out``.
    """

    def with_age_and_lags(df: DataFrame, desc_window: WindowSpec) -> DataFrame:
        lag_cols = {
            alias: F.lead(*lag_spec).over(desc_window)
            for alias, lag_spec in _LAGS.items()
        }
        return df.withColumns({"age": F.row_number().over(desc_window), **lag_cols})

    series = get_observed_series(
        bars,
        target,
        F.desc("ts"),
        before=max(holdouts) + max(method.memory for method in methods),
        after=max(lag for _, lag in _LAGS.values()),
    )
    is_training = F.col("age") > 0
    holdout_struct = F.struct(
        (1 - F.col("age")).alias("step"), "ts", F.col("value").alias("actual")
    )
    training_cols = {
        name: F.when(is_training, F.col(name))
        for name in ("ts", "value", "age", *_LAGS)
    }
    observations = (
        series.apply(with_age_and_lags)
        .rows()
        .withColumn("holdout", F.explode(F.lit(list(holdouts))))
        .withColumns(
            {
                "age": F.col("age") - F.col("holdout"),
                "_repeats": is_duplicate_timestamp(),
            }
        )
        .withColumns(
            {"_held_out": F.when(~is_training, holdout_struct), **training_cols}
        )
    )

    aggregates = {
        "n": F.count("value"),
        "first_time": F.min("ts"),
        "last_time": F.max("ts"),
        "last_value": F.max_by("value", "ts"),
        "magnitude": F.max(F.abs("value")),
        "_repeats": F.bool_or("_repeats"),
        "held_out": F.sort_array(F.collect_list("_held_out")),
    }
    for method in methods:
        aggregates |= method.parameters()
    models = observations.groupBy(PAIR_COL, "holdout").agg(*alias_columns(aggregates))
    return models.filter((F.col("n") >= min_rows) & ~F.col("_repeats")).drop("_repeats")


def filter_full_history_models(models: DataFrame) -> DataFrame:
    """Return the models fitted on their pair's full history, with no rows held out."""
    return models.filter(F.col("holdout") == 0).drop("holdout", "held_out")


def explode_future_steps(
    model: DataFrame, method: ForecastMethod, horizon: int = DEFAULT_HORIZON
) -> DataFrame:
    """Explode each model into one row per future ``step``, with that step's timestamp ``ts``."""
    if horizon < 1:
        raise ValueError(f"a horizon is at least 1 step, unlike {horizon}")
    steps = model.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return steps.withColumn("ts", shift_time("last_time", method.period, F.col("step")))


def explode_holdout_steps(models: DataFrame) -> DataFrame:
    """Explode each model into one row per held-out ``step``, with its ``ts`` and ``actual``."""
    return models.select(*models.drop("held_out").columns, F.inline("held_out"))


def with_prediction(
    steps: DataFrame, method: ForecastMethod, level: float = DEFAULT_CONFIDENCE_LEVEL
) -> DataFrame:
    """Add ``forecast``, ``lower_bound`` and ``upper_bound`` to model rows with a step and time."""
    return steps.withColumns(method.predict(z_score(level))._asdict())


def predict(
    model: DataFrame,
    method: ForecastMethod,
    horizon: int = DEFAULT_HORIZON,
    level: float = DEFAULT_CONFIDENCE_LEVEL,
) -> DataFrame:
    """Predict the next ``horizon`` values for each fitted pair, with prediction intervals."""
    predictions = with_prediction(
        explode_future_steps(model, method, horizon), method, level
    )
    return predictions.select(PAIR_COL, "step", "ts", *Prediction._fields)


def forecast(
    bars: DataFrame,
    method: ForecastMethod,
    horizon: int = DEFAULT_HORIZON,
    level: float = DEFAULT_CONFIDENCE_LEVEL,
) -> DataFrame:
    """Fit ``method`` to each pair's open prices and predict the next ``horizon`` values."""
    return predict(fit(bars, method), method, horizon, level)
