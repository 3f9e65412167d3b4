"""Open price and volume forecasts per asset pair, and their evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.forecasting import evaluation, reports, training
from wickline.forecasting.exponential import tune_smoothing
from wickline.forecasting.methods import Drift, Momentum, Trend, WeeklyLevel
from wickline.forecasting.model import fit, forecast
from wickline.functions.symbols import remove_quotes
from wickline.functions.utc import HOUR
from wickline.jobs.forecasts import (
    ForecastSettings,
    publish_forecasts,
    train_and_score_direction,
    train_model,
)
from wickline.runtime import materialize, new_working_dir
from wickline.schemas import PAIR_COL, PERIOD_START_COL, VOLUME_COL
from wickline.sources.datasets import read_dataset
from wickline.sources.table import Table


def forecast_skip_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each pair's series for forecasting and report the reason for any skip.

    A pair needs at least three open prices and no duplicate timestamps. Gaps and constant prices
    are allowed.
    """
    return training.validate_series(read_dataset(spark, data_dir, "historical_data"))


def forecast_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, persist and return the drift and trend parameters for each pair's open price.

    The model table is sufficient to produce forecasts and intervals without the training data.
    """
    model = fit(read_dataset(spark, data_dir, "historical_data"), Drift(), Trend())
    stored_model = Table(spark, new_working_dir(spark, "model")).replace(model).read()
    model_params = stored_model.drop("magnitude", "trend_mean_x", "trend_sxx")
    return model_params.withColumnRenamed("last_value", "last_open")


def forecast_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each pair's next seven opens using a random walk with drift, with 95% intervals.

    The mean historical change is extrapolated from the last open. Values are not clipped at zero.
    """
    forecasts = forecast(read_dataset(spark, data_dir, "historical_data"), Drift())
    return forecasts.select(
        PAIR_COL, remove_quotes().alias("series"), *forecasts.drop(PAIR_COL).columns
    )


def forecast_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each pair's next seven opens using a linear trend, with 95% intervals.

    The trend is fitted on calendar time, so it handles series with gaps better than drift does.
    """
    return forecast(read_dataset(spark, data_dir, "historical_data"), Trend())


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift forecast error metrics and interval coverage on each pair's last seven opens.

    Those opens are held out from training. ``mape`` and ``smape`` are fractions, not percentages.
    """
    bars = read_dataset(spark, data_dir, "historical_data")
    return evaluation.compute_accuracy_metrics(
        evaluation.predict_holdout(bars, Drift())
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the drift forecast at each horizon, simulating daily retraining.

    Every row from a pair's 30th onward is a forecast origin. ``naive_mae`` is the baseline: the
    error of carrying the last open forward.
    """
    return evaluation.backtest_drift(read_dataset(spark, data_dir, "historical_data"))


def forecast_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the drift forecast on each pair's last four weeks.

    The result includes error metrics, directional accuracy and the interval score.
    """
    return evaluation.cross_validate(
        read_dataset(spark, data_dir, "historical_data"), Drift()
    )


def forecast_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each pair's next seven opens using the more accurate of drift and trend.

    The method is selected on the last seven opens and refitted on all rows. Ties resolve to drift.
    """
    bars = read_dataset(spark, data_dir, "historical_data")
    return evaluation.forecast_with_best_method(
        bars, incumbent=Drift(), challenger=Trend()
    )


def forecast_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the momentum, drift and trend methods at each horizon, across all pairs."""
    bars = read_dataset(spark, data_dir, "historical_data")
    return evaluation.compare_methods(bars, Momentum(), Drift(), Trend())


def actuals_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all stored open prices with the drift forecasts for charting."""
    bars = read_dataset(spark, data_dir, "historical_data")
    return reports.actuals_with_forecast(bars, forecast(bars, Drift()))


def forecast_vs_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the drift forecast with actual open prices from later daily batches.

    ``outcome`` is below, within or above the interval, or pending until the actual arrives.
    """
    forecasts = forecast(read_dataset(spark, data_dir, "historical_data"), Drift())
    batches = read_dataset(spark, data_dir, "daily_batches")
    return reports.compare_with_actuals(forecasts, batches)


def forecast_with_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a timeline per pair of opens, drift forecasts and the point-in-time moving average.

    Averages are dated by period end, so each open is joined to the previous bar's average.
    """
    bars = read_dataset(spark, data_dir, "historical_data")
    return reports.build_chart_timeline(
        bars, materialize(forecast(bars, Drift()), "forecasts")
    )


def forecast_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each pair's last seven opens and forecast them using the momentum method.

    This evaluates the daily job's default method on pairs with at least 30 training opens.
    """
    bars = read_dataset(spark, data_dir, "historical_data")
    predictions = evaluation.predict_holdout(
        bars, Momentum(), min_rows=evaluation.MIN_HISTORY_ROWS
    )
    return predictions.withColumnRenamed("ts", PERIOD_START_COL)


def forecast_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each pair's next seven hourly opens using the momentum method, with 95% intervals.

    The model, its holdout metrics and the skipped pairs are persisted as in the daily job.
    """
    bars = read_dataset(spark, data_dir, "real_time_data")
    settings = ForecastSettings(method=Momentum(period=HOUR))
    tables = train_model(bars, new_working_dir(spark, "hourly-forecast"), settings)
    return publish_forecasts(tables, settings).read()


def forecast_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each pair's last seven daily volumes and forecast them.

    Volume dips at weekends and has spikes, so it is forecast using a smoothed level with a weekend
    factor.
    """
    bars = read_dataset(spark, data_dir, "historical_data")
    predictions = evaluation.predict_holdout(
        bars, WeeklyLevel(), target=VOLUME_COL, min_rows=evaluation.MIN_HISTORY_ROWS
    )
    return predictions.select(
        PAIR_COL, "step", F.col("ts").alias(PERIOD_START_COL), "actual", "forecast"
    )


def forecast_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a higher next close for each of the last 90 days.

    A single logistic regression for all pairs is trained on earlier data, with recent price changes
    and indicators as features. Scoring uses the persisted model.
    """
    model_table = Table(spark, new_working_dir(spark, "direction-model"))
    return train_and_score_direction(
        read_dataset(spark, data_dir, "historical_data"), model_table
    )


def forecast_smoothing_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exponential smoothing factor that best predicts each pair's next open.

    The grid search covers 0.01 to 1. An optimum near 1 indicates that the series is a random walk.
    """
    return tune_smoothing(read_dataset(spark, data_dir, "historical_data"))
