"""Jobs that train and store forecasting models and publish their predictions."""

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.forecasting.direction import (
    direction_examples,
    fit_direction_model,
    score_direction,
)
from wickline.forecasting.evaluation import compute_accuracy_metrics
from wickline.forecasting.methods import FORECAST_METHODS, ForecastMethod, Momentum
from wickline.forecasting.model import (
    DEFAULT_HORIZON,
    DEFAULT_CONFIDENCE_LEVEL,
    fit_with_holdouts,
    filter_full_history_models,
    explode_holdout_steps,
    predict,
    with_prediction,
)
from wickline.forecasting.reports import actuals_with_forecast
from wickline.forecasting.training import (
    DEFAULT_TARGET,
    OnError,
    enforce_error_policy,
    find_skipped_series,
    training_view,
)
from wickline.functions.utc import (
    timestamp_lit,
    get_max_timestamp,
    duration_to_micros,
    utc_date,
)
from wickline.jobs.scope import FULL_SCOPE, Scope
from wickline.operators.prices import get_daily_closes, filter_priced_bars
from wickline.runtime import materialize, run_concurrently
from wickline.schemas import END, PAIR_COL, PERIOD_START_COL
from wickline.sources.table import DERIVED_VIEWS, Table

TRAINING_VIEW = "training_view"


@dataclass(frozen=True)
class ForecastSettings:
    """Forecast configuration. ``on_error="abort"`` raises instead of skipping a series."""

    method: ForecastMethod = Momentum()
    target: str = DEFAULT_TARGET
    horizon: int = DEFAULT_HORIZON
    level: float = DEFAULT_CONFIDENCE_LEVEL
    on_error: OnError = "skip"

    def __post_init__(self) -> None:
        if self.horizon < 1 or not 0 < self.level < 1:
            raise ValueError(
                "the horizon must be at least 1, and the level between 0 and 1"
            )


DEFAULT_FORECAST_SETTINGS = ForecastSettings()


class ForecastTables:
    """Forecast job tables stored under the ``output`` directory."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.model = Table(spark, f"{output}/forecast_model")
        self.skipped = Table(spark, f"{output}/forecast_skipped")
        self.metrics = Table(spark, f"{output}/forecast_metrics")
        self.forecasts = Table(spark, f"{output}/forecasts")
        self.with_actuals = Table(spark, f"{output}/actuals_with_forecast")

    def as_fitted(self, settings: ForecastSettings) -> ForecastSettings:
        """Return a copy of ``settings`` with the stored model's method, period and target."""
        fit_params = self.model.properties()
        method = FORECAST_METHODS[fit_params["method"]](
            timedelta(microseconds=fit_params["period_micros"])
        )
        return replace(settings, method=method, target=fit_params["target"])


def train_model(
    bars: DataFrame,
    output: str,
    settings: ForecastSettings = DEFAULT_FORECAST_SETTINGS,
    scope: Scope = FULL_SCOPE,
) -> ForecastTables:
    """Fit once, then overwrite the model, its holdout metrics and the list of skipped pairs.

    The training data is also registered as the temporary view ``training_view``.
    """
    tables = ForecastTables(bars.sparkSession, output)
    method, target = settings.method, settings.target
    training_data = training_view(bars, target)
    training_data.createOrReplaceTempView(TRAINING_VIEW)

    fits = fit_with_holdouts(
        training_data, method, holdouts=[0, settings.horizon], target=target
    )
    fits = materialize(fits, "trials")
    model = filter_full_history_models(fits)
    skipped = find_skipped_series(training_data, model, target)
    enforce_error_policy(skipped, settings.on_error)
    metrics = compute_accuracy_metrics(
        with_prediction(explode_holdout_steps(fits), method, settings.level)
    )
    fit_params = {
        "method": method.name,
        "period_micros": duration_to_micros(method.period),
        "target": target,
    }
    run_concurrently(
        bars.sparkSession,
        lambda: scope.replace(tables.model, model, fit_params),
        lambda: scope.replace(tables.metrics, metrics),
        lambda: scope.replace(tables.skipped, skipped),
    )
    return tables


def publish_forecasts(
    tables: ForecastTables,
    settings: ForecastSettings = DEFAULT_FORECAST_SETTINGS,
    scope: Scope = FULL_SCOPE,
) -> Table:
    """Overwrite the forecasts using the stored model and the horizon and level in ``settings``."""
    model = scope.read(tables.model)
    method = tables.as_fitted(settings).method
    scope.replace(
        tables.forecasts, predict(model, method, settings.horizon, settings.level)
    )
    return tables.forecasts


def build_forecasts(
    bars: DataFrame,
    output: str,
    settings: ForecastSettings = DEFAULT_FORECAST_SETTINGS,
    *,
    retrain: bool = True,
    scope: Scope = FULL_SCOPE,
) -> ForecastTables:
    """Train the model, publish forecasts and union them with all actuals for charting.

    With ``retrain=False`` the stored model is reused, e.g. for a different horizon or confidence
    level. Registering the combined table in the catalog also registers ``training_view``.
    """
    if retrain:
        train_model(bars, output, settings, scope)
    tables = ForecastTables(bars.sparkSession, output)
    target = tables.as_fitted(settings).target
    forecasts = scope.read(publish_forecasts(tables, settings, scope))
    training_sql = f"SELECT {PERIOD_START_COL}, actual AS {target}, {PAIR_COL} FROM rows WHERE forecast IS NULL"
    properties = {DERIVED_VIEWS: {TRAINING_VIEW: training_sql}}
    scope.replace(
        tables.with_actuals, actuals_with_forecast(bars, forecasts, target), properties
    )
    return tables


def train_and_score_direction(
    bars: DataFrame, model_table: Table, test_days: int = 90
) -> DataFrame:
    """Train and store a direction model, then score it on a holdout of the last ``test_days``."""
    latest_date = utc_date(
        timestamp_lit(get_max_timestamp(filter_priced_bars(bars), END))
    )
    cutoff = F.date_sub(latest_date, test_days)
    examples = materialize(
        direction_examples(get_daily_closes(bars)), "direction-examples"
    )
    model_table.replace(
        fit_direction_model(examples.filter(F.col("known_on") <= cutoff))
    )
    return score_direction(examples.filter(F.col("date") >= cutoff), model_table.read())
