"""Forecast-versus-actual reports for charts, monitoring and alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.forecasting.methods import Drift, Prediction
from wickline.forecasting.model import (
    DEFAULT_HORIZON,
    DEFAULT_CONFIDENCE_LEVEL,
    with_prediction,
)
from wickline.forecasting.training import DEFAULT_TARGET
from wickline.functions.symbols import remove_quotes
from wickline.functions.utc import utc_date
from wickline.operators.indicators import with_moving_averages
from wickline.operators.keyed import lookup_join, semi_join, all_not_null
from wickline.operators.prices import get_daily_closes
from wickline.operators.series import pair_window
from wickline.schemas import BAR_KEY, PAIR_COL, RUN_AT_COL, PERIOD_START_COL


def _classify_against_interval(value_col: str) -> Column:
    return (
        F.when(F.col(value_col) < F.col("lower_bound"), "below")
        .when(F.col(value_col) > F.col("upper_bound"), "above")
        .otherwise("within")
    )


def actuals_with_forecast(
    bars: DataFrame, forecasts: DataFrame, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Union each bar's ``actual`` with the forecasts, which use unquoted symbols as labels."""
    actuals = bars.select(*BAR_KEY, F.col(target).alias("actual"))
    predictions = forecasts.select(
        remove_quotes().alias(PAIR_COL),
        F.col("ts").alias(PERIOD_START_COL),
        *Prediction._fields
    )
    return actuals.unionByName(predictions, allowMissingColumns=True)


def compare_with_actuals(forecasts: DataFrame, runs: DataFrame) -> DataFrame:
    """Join each forecast to the first open delivered for its timestamp and classify the outcome."""
    earliest_run_highest_open = F.struct(RUN_AT_COL, -F.col(DEFAULT_TARGET))
    actuals = (
        runs.filter(all_not_null(*BAR_KEY, DEFAULT_TARGET))
        .groupBy(PAIR_COL, F.col(PERIOD_START_COL).alias("ts"))
        .agg(F.min_by(DEFAULT_TARGET, earliest_run_highest_open).alias("actual"))
    )
    outcome = F.when(F.col("actual").isNull(), "pending").otherwise(
        _classify_against_interval("actual")
    )
    joined = forecasts.join(actuals, [PAIR_COL, "ts"], "left")
    return joined.select(*forecasts.columns, "actual", outcome.alias("outcome"))


def build_chart_timeline(bars: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Build a timeline of opens, forecasts and 7-row moving averages for pairs with a forecast.

    Averages are dated by the end of their bar, so each open joins to the previous bar's average.
    """
    opens = semi_join(
        bars.filter(all_not_null(*BAR_KEY, DEFAULT_TARGET)), forecasts, [PAIR_COL]
    )
    timeline = opens.select(
        PAIR_COL,
        F.col(PERIOD_START_COL).alias("ts"),
        F.col(DEFAULT_TARGET).alias("actual"),
    )
    timeline = timeline.unionByName(
        forecasts.select(PAIR_COL, "ts", "forecast"), allowMissingColumns=True
    )
    moving_averages = with_moving_averages(get_daily_closes(bars), pair_window("date"))
    dated_timeline = timeline.withColumn("date", utc_date("ts"))
    return lookup_join(
        dated_timeline,
        moving_averages.select(PAIR_COL, "date", "ma_7_day"),
        [PAIR_COL, "date"],
    ).drop("date")


def find_out_of_band_trades(
    trades: DataFrame,
    drift_model: DataFrame,
    horizon: int = DEFAULT_HORIZON,
    level: float = DEFAULT_CONFIDENCE_LEVEL,
) -> DataFrame:
    """Return trades priced outside the next midnight's prediction interval, with their ``side``."""
    step = F.datediff(utc_date("traded_at"), utc_date("last_time")) + 1
    trades_with_model = lookup_join(
        trades, drift_model, [PAIR_COL], "inner"
    ).withColumn("step", F.when(step.between(1, horizon), step))
    classified_trades = with_prediction(trades_with_model, Drift(), level).withColumn(
        "side", _classify_against_interval("price")
    )
    return classified_trades.filter(F.col("side") != "within").select(
        *trades.columns, "side"
    )
