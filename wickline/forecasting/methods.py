"""Forecasting methods, each defined by aggregates for fitting and an expression for prediction.

The aggregates are mergeable, so fitting never needs to hold a whole series in memory.
Drift and trend follow Hyndman and Athanasopoulos, *Forecasting: Principles and Practice*.
"""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import timedelta
from typing import ClassVar, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.functions.utc import DAY, duration_to_micros, micros_between, utc_date


class Prediction(NamedTuple):
    """A point forecast and its prediction interval."""

    forecast: Column
    lower_bound: Column
    upper_bound: Column


def _symmetric_prediction(forecast: Column, margin: Column) -> Prediction:
    return Prediction(forecast, forecast - margin, forecast + margin)


def _zero_if_null(value: Column) -> Column:
    return F.coalesce(value, F.lit(0.0))


@dataclass(frozen=True)
class ForecastMethod(ABC):
    """Base class for methods that forecast a series whose bars are ``period`` apart."""

    name: ClassVar[str]
    # Lookback: the number of most recent rows for which the method needs an exact ``age``.
    memory: ClassVar[int] = 0
    period: timedelta = DAY

    @abstractmethod
    def parameters(self) -> dict[str, Column]:
        """Return the aggregates that estimate the model parameters from a pair's training rows.

        Each row has ``ts`` and ``value``, their first two lags (``ts_1``, ``value_1``, ``ts_2``,
        ``value_2``), and ``age``, which is 1 for the latest row.
        """

    @abstractmethod
    def predict(self, z: float) -> Prediction:
        """Forecast ``step`` rows ahead, at time ``ts``, with a margin of ``z`` standard errors.

        Implementations can reference the fitted parameters, as well as ``n``, ``first_time``,
        ``last_time`` and ``last_value``.
        """

    def _periods(self, start_col: str, end_col: str) -> Column:
        return micros_between(start_col, end_col) / duration_to_micros(self.period)


class Drift(ForecastMethod):
    """A random walk with drift. Consecutive rows are treated as consecutive periods."""

    name = "drift"

    def parameters(self) -> dict[str, Column]:
        total_change = F.max_by("value", "ts") - F.min_by("value", "ts")
        return {
            "drift": F.try_divide(total_change, F.count("value") - 1),
            "drift_sd": F.stddev_samp(F.col("value") - F.col("value_1")),
        }

    def predict(self, z: float) -> Prediction:
        return self.predict_step(F.col("step"), z)

    @staticmethod
    def predict_step(step: Column, z: float) -> Prediction:
        """Forecast ``step`` rows ahead. Drift depends on the step count, not on the timestamp."""
        margin = z * F.col("drift_sd") * F.sqrt(step * (1 + step / (F.col("n") - 1)))
        return _symmetric_prediction(
            F.col("last_value") + step * F.col("drift"), margin
        )


class Trend(ForecastMethod):
    """A least-squares linear trend over calendar time, suitable for series with gaps."""

    name = "trend"

    def parameters(self) -> dict[str, Column]:
        x = F.unix_micros("ts") / duration_to_micros(self.period)
        y = F.col("value")
        slope = F.regr_slope(y, x)
        mean_x = F.avg(x) - F.min(x)
        sse = F.greatest(F.regr_syy(y, x) - slope * F.regr_sxy(y, x), F.lit(0.0))
        return {
            "trend_intercept": F.avg(y) - slope * mean_x,
            "trend_slope": slope,
            "trend_sd": F.sqrt(F.try_divide(sse, F.count(y) - 2)),
            "trend_mean_x": mean_x,
            "trend_sxx": F.regr_sxx(y, x),
        }

    def predict(self, z: float) -> Prediction:
        x = self._periods("first_time", "ts")
        leverage = 1 / F.col("n") + (x - F.col("trend_mean_x")) ** 2 / F.col(
            "trend_sxx"
        )
        forecast = F.col("trend_intercept") + F.col("trend_slope") * x
        return _symmetric_prediction(
            forecast, z * F.col("trend_sd") * F.sqrt(1 + leverage)
        )


class Momentum(ForecastMethod):
    """An AR(1) model of log returns, with ``carry`` as the autoregressive coefficient.

    Returns to or from a bad tick (non-positive, or off by a factor of 3) are excluded from the fit.
    If the last tick is bad, the forecast starts from the previous price. Returns across gaps are
    scaled to one period. A series without valid positive prices falls back to a plain random walk.
    """

    name = "momentum"
    memory = 1

    _LARGEST_MOVE = math.log(3)
    _LARGEST_CARRY = 0.5
    # The AR coefficient is shrunk towards 0, by half for a series with this many returns.
    _HALF_TRUST_MOVES = 30

    def _move(self, lag_suffix: str, prev_lag_suffix: str) -> Column:
        log_return = F.ln(f"value{lag_suffix}") - F.ln(f"value{prev_lag_suffix}")
        periods = F.greatest(
            self._periods(f"ts{prev_lag_suffix}", f"ts{lag_suffix}"), F.lit(1.0)
        )
        return F.when(
            F.abs(log_return) < self._LARGEST_MOVE, log_return / F.sqrt(periods)
        )

    def parameters(self) -> dict[str, Column]:
        log_return = self._move("", "_1")
        prev_return = self._move("_1", "_2")
        num_returns = F.count(log_return)
        sum_squares = F.sum(log_return * log_return)
        shrinkage_factor = num_returns / (num_returns + self._HALF_TRUST_MOVES)
        ar_coef = (
            _zero_if_null(F.try_divide(F.sum(log_return * prev_return), sum_squares))
            * shrinkage_factor
        )
        ar_coef = F.greatest(
            F.least(ar_coef, F.lit(self._LARGEST_CARRY)), F.lit(-self._LARGEST_CARRY)
        )
        is_latest = F.col("age") == 1
        is_bad_tick = log_return.isNull() & prev_return.isNotNull()
        cleaned_value = F.when(is_bad_tick, F.col("value_1")).otherwise(F.col("value"))
        return {
            "anchor": F.max(F.when(is_latest, cleaned_value)),
            "last_move": _zero_if_null(F.max(F.when(is_latest, log_return))),
            "carry": ar_coef,
            "moves": num_returns,
            "move_sd": F.sqrt(
                F.try_divide(sum_squares, num_returns) * (1 - ar_coef * ar_coef)
            ),
            "step_rms": F.sqrt(F.avg((F.col("value") - F.col("value_1")) ** 2)),
        }

    def predict(self, z: float) -> Prediction:
        base_price = F.col("anchor")
        ar_coef = F.col("carry")
        num_returns = F.col("moves")
        periods_ahead = F.ceil(self._periods("last_time", "ts"))

        def sum_geometric_series(ratio: Column) -> Column:
            return ratio * (1 - F.pow(ratio, periods_ahead)) / (1 - ratio)

        cumulative_coef = sum_geometric_series(ar_coef)
        sd_scale = F.sqrt(
            periods_ahead
            - 2 * cumulative_coef
            + sum_geometric_series(ar_coef * ar_coef)
        ) / (1 - ar_coef)
        # First-order correction from the normal quantile to Student's t, for small samples.
        quantile = z + (z**3 + z) / (4 * num_returns)
        log_prediction = _symmetric_prediction(
            F.col("last_move") * cumulative_coef, quantile * F.col("move_sd") * sd_scale
        )
        random_walk = _symmetric_prediction(
            base_price, z * F.col("step_rms") * F.sqrt(periods_ahead)
        )
        has_valid_prices = (base_price > 0) & (num_returns > 0)
        return Prediction._make(
            F.when(has_valid_prices, base_price * F.exp(log_ratio)).otherwise(fallback)
            for log_ratio, fallback in zip(log_prediction, random_walk, strict=True)
        )


class WeeklyLevel(ForecastMethod):
    """An exponentially weighted level with a multiplicative weekend effect, for daily volumes.

    The model is fitted in log space to limit the influence of spikes. A pair whose recent volumes
    were mostly non-positive gets a forecast of zero.
    """

    name = "weekly_level"
    memory = 90

    _DECAY = 0.9
    # The weekend effect is shrunk towards 0, by half for a series with this many weekend days.
    _HALF_TRUST_DAYS = 3

    @staticmethod
    def _is_weekend() -> Column:
        return F.weekday(utc_date("ts")) >= 5

    def parameters(self) -> dict[str, Column]:
        log_value = F.ln("value")
        is_weekend = self._is_weekend()
        weekend_log_value = F.when(is_weekend, log_value)
        shrinkage_factor = F.count(weekend_log_value) / (
            F.count(weekend_log_value) + self._HALF_TRUST_DAYS
        )
        weekend_effect = (
            _zero_if_null(
                F.avg(weekend_log_value) - F.avg(F.when(~is_weekend, log_value))
            )
            * shrinkage_factor
        )
        recency_weight = F.when(
            F.col("age") <= self.memory, F.pow(F.lit(self._DECAY), "age")
        )
        weight = F.when(log_value.isNotNull(), recency_weight)
        adjusted_sum = F.sum(weight * log_value) - weekend_effect * _zero_if_null(
            F.sum(F.when(is_weekend, weight))
        )
        is_trading = F.sum(weight) > F.sum(recency_weight) / 2
        return {
            "log_level": F.when(is_trading, adjusted_sum / F.sum(weight)),
            "weekend_effect": weekend_effect,
            "log_sd": _zero_if_null(
                F.sqrt(F.avg((log_value - F.ln("value_1")) ** 2) / 2)
            ),
        }

    def predict(self, z: float) -> Prediction:
        weekend_effect = F.when(self._is_weekend(), F.col("weekend_effect")).otherwise(
            0.0
        )
        log_prediction = _symmetric_prediction(
            F.col("log_level") + weekend_effect, z * F.col("log_sd")
        )
        return Prediction._make(
            _zero_if_null(F.exp(log_value)) for log_value in log_prediction
        )


FORECAST_METHODS = {
    method.name: method for method in (Momentum, Drift, Trend, WeeklyLevel)
}
