"""Out-of-sample forecast evaluation: holdout tests, cross-validation and backtesting."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wickline.forecasting.methods import Drift, ForecastMethod, Prediction
from wickline.forecasting.model import (
    DEFAULT_HORIZON,
    DEFAULT_CONFIDENCE_LEVEL,
    fit_with_holdouts,
    filter_full_history_models,
    explode_future_steps,
    explode_holdout_steps,
    with_prediction,
    z_score,
)
from wickline.forecasting.training import (
    MIN_ROWS,
    DEFAULT_TARGET,
    get_observed_series,
    is_duplicate_timestamp,
)
from wickline.operators.keyed import alias_columns
from wickline.runtime import materialize
from wickline.schemas import PAIR_COL

# Minimum number of training rows for a model's errors to be representative of the method.
MIN_HISTORY_ROWS = 30

# A challenger must improve by this fraction of the price level, to rule out floating-point noise.
_MIN_IMPROVEMENT = 1e-9


def predict_holdout(
    bars: DataFrame,
    method: ForecastMethod,
    *,
    target: str = DEFAULT_TARGET,
    min_rows: int = MIN_ROWS,
    horizon: int = DEFAULT_HORIZON,
    level: float = DEFAULT_CONFIDENCE_LEVEL,
) -> DataFrame:
    """Hold out each pair's last ``horizon`` rows and return their actual and predicted values."""
    models = fit_with_holdouts(
        bars, method, holdouts=[horizon], target=target, min_rows=min_rows
    )
    predictions = with_prediction(explode_holdout_steps(models), method, level)
    return predictions.select(PAIR_COL, "step", "ts", "actual", *Prediction._fields)


def _build_error_metrics() -> dict[str, Column]:
    abs_error = F.abs(F.col("actual") - F.col("forecast"))
    is_covered = F.col("actual").between(F.col("lower_bound"), F.col("upper_bound"))
    return {
        "mae": F.avg(abs_error),
        "rmse": F.sqrt(F.avg(abs_error * abs_error)),
        "mape": F.avg(F.try_divide(abs_error, F.abs("actual"))),
        "smape": F.avg(
            F.try_divide(2 * abs_error, F.abs("actual") + F.abs("forecast"))
        ),
        "coverage": F.avg(is_covered.cast("double")),
    }


def compute_accuracy_metrics(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute error metrics and interval coverage by ``group_cols``, or per pair by default.

    Relative errors are fractions; terms with a zero denominator are excluded.
    """
    return predictions.groupBy(*(group_cols or [PAIR_COL])).agg(
        *alias_columns(_build_error_metrics())
    )


def cross_validate(
    bars: DataFrame,
    method: ForecastMethod,
    *,
    folds: int = 4,
    horizon: int = DEFAULT_HORIZON,
    level: float = DEFAULT_CONFIDENCE_LEVEL,
) -> DataFrame:
    """Compute each pair's accuracy over its last ``folds`` horizons, refitting for each fold.

    Adds two metrics to those of ``compute_accuracy_metrics``. ``direction_accuracy`` is the
    fraction of forecasts that move in the correct direction from the last known value.
    ``interval_score`` is the Winkler score (lower is better): the interval width plus a penalty
    for each miss, so that wide intervals are not rewarded for coverage alone.
    """
    holdouts = [fold * horizon for fold in range(1, folds + 1)]
    steps = explode_holdout_steps(
        fit_with_holdouts(bars, method, holdouts=holdouts, min_rows=MIN_HISTORY_ROWS)
    )
    predictions = with_prediction(steps.filter(F.col("step") <= horizon), method, level)

    actual = F.col("actual")
    last_value = F.col("last_value")
    forecast, lower, upper = map(F.col, Prediction._fields)
    is_direction_correct = F.signum(forecast - last_value) == F.signum(
        actual - last_value
    )
    miss_distance = F.greatest(lower - actual, actual - upper, F.lit(0.0))
    metrics = {
        "folds": (F.count("*") / horizon).cast("int"),
        **_build_error_metrics(),
        "direction_accuracy": F.avg(is_direction_correct.cast("double")),
        "interval_score": F.avg(upper - lower + 2 * miss_distance / (1 - level)),
    }
    return predictions.groupBy(PAIR_COL).agg(*alias_columns(metrics))


def compare_methods(
    bars: DataFrame,
    *methods: ForecastMethod,
    horizon: int = DEFAULT_HORIZON,
    level: float = DEFAULT_CONFIDENCE_LEVEL,
) -> DataFrame:
    """Compute sMAPE and coverage per method and step, over all pairs with enough history.

    All methods are fitted in the same pass and tested on the same held-out open prices.
    """
    steps = explode_holdout_steps(
        fit_with_holdouts(bars, *methods, holdouts=[horizon], min_rows=MIN_HISTORY_ROWS)
    )

    def build_prediction_struct(method: ForecastMethod) -> Column:
        prediction = method.predict(z_score(level))
        return F.struct(
            F.lit(method.name).alias("method"), *alias_columns(prediction._asdict())
        )

    predictions = steps.select(
        "step", "actual", F.inline(F.array(*map(build_prediction_struct, methods)))
    )
    return compute_accuracy_metrics(predictions, "method", "step").select(
        "method", "step", "smape", "coverage"
    )


def forecast_with_best_method(
    bars: DataFrame,
    incumbent: ForecastMethod,
    challenger: ForecastMethod,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Forecast each pair using the method with the lower MAE on its last ``horizon`` opens."""
    incumbent_forecast, challenger_forecast = (
        method.predict(z_score()).forecast for method in (incumbent, challenger)
    )

    def compute_mae(forecast: Column) -> Column:
        return F.avg(F.abs(F.col("actual") - forecast))

    models = materialize(
        fit_with_holdouts(bars, incumbent, challenger, holdouts=[0, horizon]), "trials"
    )
    mae_gain = compute_mae(incumbent_forecast) - compute_mae(challenger_forecast)
    pair_gains = (
        explode_holdout_steps(models).groupBy(PAIR_COL).agg(mae_gain.alias("gain"))
    )
    use_challenger = F.col("gain") > _MIN_IMPROVEMENT * F.col("magnitude")
    return explode_future_steps(
        filter_full_history_models(models).join(pair_gains, PAIR_COL),
        incumbent,
        horizon,
    ).select(
        PAIR_COL,
        F.when(use_challenger, challenger.name)
        .otherwise(incumbent.name)
        .alias("method"),
        "step",
        "ts",
        F.when(use_challenger, challenger_forecast)
        .otherwise(incumbent_forecast)
        .alias("forecast"),
    )


def _fit_expanding_drift_models(bars: DataFrame, horizon: int) -> DataFrame:
    """Fit an expanding-window drift model at each row and add the next ``horizon`` actuals."""

    def with_lags_and_leads(df: DataFrame, window: WindowSpec) -> DataFrame:
        lead_cols = {
            f"actual_{h}": F.lead("value", h).over(window)
            for h in range(1, horizon + 1)
        }
        change = F.col("value") - F.lag("value").over(window)
        return df.withColumns(
            {"ts_1": F.lag("ts").over(window), "change": change, **lead_cols}
        )

    change = F.col("change")
    series = get_observed_series(
        bars, DEFAULT_TARGET, F.asc("ts"), before=1, after=horizon
    )
    running_sums = series.apply(with_lags_and_leads).rows_with_running_sums(
        {
            "n": F.lit(1),
            "first_value": F.when(change.isNull(), F.col("value")).otherwise(0.0),
            "squares": F.coalesce(change * change, F.lit(0.0)),
        }
    )
    total_change = F.col("value") - F.col("first_value")
    drift = F.try_divide(total_change, F.col("n") - 1)
    sse = F.greatest(F.col("squares") - total_change * drift, F.lit(0.0))
    return running_sums.withColumns(
        {
            "last_value": F.col("value"),
            "drift": drift,
            "drift_sd": F.sqrt(F.try_divide(sse, F.col("n") - 2)),
        }
    )


def backtest_drift(
    bars: DataFrame,
    *,
    min_rows: int = MIN_HISTORY_ROWS,
    horizon: int = DEFAULT_HORIZON,
    level: float = DEFAULT_CONFIDENCE_LEVEL,
) -> DataFrame:
    """Backtest the drift forecast as if refitted at every row, scoring each pair and step.

    Every refit is derived from running sums, so the full history needs only a single pass.
    ``naive_mae`` is the error of a naive baseline that repeats the last open price.
    """

    def score_step(step: int) -> Column:
        actual = F.when(F.col("n") >= min_rows, F.col(f"actual_{step}"))
        forecast, lower, upper = Drift.predict_step(F.lit(step), z_score(level))

        def average_over_origins(metric: Column) -> Column:
            return F.avg(F.when(actual.isNotNull(), metric))

        return F.struct(
            F.lit(step).alias("step"),
            F.count(actual).alias("origins"),
            average_over_origins(F.abs(actual - forecast)).alias("mae"),
            average_over_origins(F.abs(actual - F.col("value"))).alias("naive_mae"),
            average_over_origins(actual.between(lower, upper).cast("double")).alias(
                "coverage"
            ),
        )

    scores = F.array(*[score_step(step) for step in range(1, horizon + 1)])
    return (
        _fit_expanding_drift_models(bars, horizon)
        .groupBy(PAIR_COL)
        .agg(
            scores.alias("scores"), F.bool_or(is_duplicate_timestamp()).alias("repeats")
        )
        .filter(~F.col("repeats"))
        .select(PAIR_COL, F.inline("scores"))
        .filter(F.col("origins") > 0)
    )
