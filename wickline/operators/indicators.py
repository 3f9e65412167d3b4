"""Moving averages, volatility, relative strength and the price/volume ratio.

Window frames count rows, not days: gaps are not filled, and early rows use partial frames. The
``with_*`` steps take the window as an argument, so they work at daily, hourly and trade grain,
and steps on the same window share one shuffle and one sort.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wickline.operators.bars import filter_priced_trades
from wickline.operators.prices import to_daily_prices, filter_priced_bars
from wickline.operators.ranges import range_partition_series
from wickline.operators.series import PairSeries, WindowStep, trailing
from wickline.schemas import CLOSE_COL, END, PAIR_COL, VOLUME_COL

# Frame lengths in rows: a week and a month for averages and volatility, two weeks for the RSI.
SHORT_WINDOW = 7
LONG_WINDOW = 30
RSI_WINDOW = 14
# Maximum number of preceding rows that any indicator depends on.
LOOKBACK_ROWS = LONG_WINDOW - 1

# The value columns of the four indicator tables, each keyed on pair and date.
MODELS = {
    "moving_avg": (CLOSE_COL, "ma_7_day", "ma_30_day"),
    "volatility": (CLOSE_COL, "volatility_7_day", "volatility_30_day"),
    "rsi": ("avg_gain", "avg_loss", "rsi_14_day"),
    "volume_trend": (CLOSE_COL, VOLUME_COL, "price_volume_ratio"),
}
MODEL_KEY = (PAIR_COL, "date")
INTRADAY_COLUMNS = ("ma_7", "ma_30", "volatility_7", "volatility_30", "rsi_14")


def with_moving_averages(
    rows: DataFrame, window: WindowSpec, *, price: str = CLOSE_COL, suffix: str = "_day"
) -> DataFrame:
    """Add the 7- and 30-row moving averages. Null prices count toward the frame length."""
    return rows.withColumns(
        {
            f"ma_{length}{suffix}": F.avg(price).over(trailing(window, length))
            for length in (SHORT_WINDOW, LONG_WINDOW)
        }
    )


def with_volatility(
    rows: DataFrame, window: WindowSpec, *, price: str = CLOSE_COL, suffix: str = "_day"
) -> DataFrame:
    """Add the sample standard deviation of the last 7 and 30 price levels."""
    return rows.withColumns(
        {
            f"volatility_{length}{suffix}": F.stddev_samp(price).over(
                trailing(window, length)
            )
            for length in (SHORT_WINDOW, LONG_WINDOW)
        }
    )


def with_price_change(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the previous close, the absolute and relative change, and the gain and loss.

    Gain and loss are never negative, and both are 0 where the change is null.
    """
    change = F.col(CLOSE_COL) - F.col("prev_close")
    return rows.withColumn("prev_close", F.lag(CLOSE_COL).over(window)).withColumns(
        {
            "change": change,
            "change_ratio": F.try_divide(change, "prev_close"),
            "gain": F.when(change > 0, change).otherwise(0.0),
            "loss": F.when(change < 0, -change).otherwise(0.0),
        }
    )


def relative_strength_index(avg_gain: Column, avg_loss: Column) -> Column:
    """Compute the RSI from the average gain and loss. The RSI is 100 when the loss is zero."""
    return F.when(avg_loss == 0, 100.0).otherwise(100 - 100 / (1 + avg_gain / avg_loss))


def with_rsi(rows: DataFrame, window: WindowSpec, *, suffix: str = "_day") -> DataFrame:
    """Add the 14-row simple moving averages of gains and losses, and the resulting RSI."""
    frame = trailing(window, RSI_WINDOW)
    return (
        with_price_change(rows, window)
        .withColumns(
            {f"avg_{name}": F.avg(name).over(frame) for name in ("gain", "loss")}
        )
        .withColumn(
            f"rsi_{RSI_WINDOW}{suffix}",
            relative_strength_index(F.col("avg_gain"), F.col("avg_loss")),
        )
    )


def with_price_volume_ratio(rows: DataFrame) -> DataFrame:
    """Add the close divided by the volume; null for a zero or missing volume."""
    return rows.withColumn("price_volume_ratio", F.try_divide(CLOSE_COL, VOLUME_COL))


def with_indicators(
    rows: DataFrame, window: WindowSpec, *, suffix: str = "_day"
) -> DataFrame:
    """Add all close price indicators. Spark prunes any that are unused downstream."""
    for step in (with_rsi, with_moving_averages, with_volatility):
        rows = step(rows, window, suffix=suffix)
    return rows


def with_intraday_indicators(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Apply ``with_indicators`` without the ``_day`` column suffix."""
    return with_indicators(rows, window, suffix="")


def _apply_window_step(
    bars: DataFrame, step: WindowStep, *extra_cols: str
) -> DataFrame:
    """Apply ``step`` to all daily bars as stored, including duplicates and nulls.

    Rows with a null pair form their own series. Duplicate dates are ordered by close.
    """
    prices = to_daily_prices(bars).select(*MODEL_KEY, CLOSE_COL, *extra_cols)
    order = [F.asc_nulls_last("date"), F.asc_nulls_last(CLOSE_COL)]
    return PairSeries.of(prices, order, before=LOOKBACK_ROWS).apply(step).rows()


def price_changes(bars: DataFrame) -> DataFrame:
    """Compute each daily bar's change from the previous close."""
    return _apply_window_step(bars, with_price_change)


def compute_daily_indicators(bars: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute moving averages, volatility, RSI and the price/volume ratio for each daily bar.

    ``extra_cols`` are passed through unchanged.
    """
    indicators = with_price_volume_ratio(
        _apply_window_step(bars, with_indicators, VOLUME_COL, *extra_cols)
    )
    return indicators.drop("prev_close", "change", "change_ratio", "gain", "loss")


def split_indicator_models(indicators: DataFrame) -> dict[str, DataFrame]:
    """Split ``compute_daily_indicators`` output into the four ``MODELS`` tables, keyed by name."""
    return {
        model: indicators.select(*MODEL_KEY, *columns)
        for model, columns in MODELS.items()
    }


def build_indicator_model(bars: DataFrame, model: str) -> DataFrame:
    """Build a single table from ``MODELS``. The price/volume ratio alone needs no shuffle."""
    if model == "volume_trend":
        return with_price_volume_ratio(to_daily_prices(bars)).select(
            *MODEL_KEY, *MODELS[model]
        )
    return split_indicator_models(compute_daily_indicators(bars))[model]


def hourly_indicators(bars: DataFrame) -> DataFrame:
    """Compute all indicators per pair and period end.

    Bars are deduplicated by keeping the highest close, then the highest volume.
    """
    series = PairSeries.of_greatest(
        filter_priced_bars(bars), [END], [CLOSE_COL, VOLUME_COL], before=LOOKBACK_ROWS
    )
    indicators = with_price_volume_ratio(series.apply(with_intraday_indicators).rows())
    return indicators.select(
        PAIR_COL, END, CLOSE_COL, *INTRADAY_COLUMNS, "price_volume_ratio"
    )


def trade_indicators(trades: DataFrame) -> DataFrame:
    """Compute the previous price, moving averages and volatility for each deduplicated trade."""
    order = ["traded_at", "trade_id"]
    series = range_partition_series(
        filter_priced_trades(trades), order, ["price"], before=LOOKBACK_ROWS
    ).apply(
        lambda rows, window: rows.withColumn("prev_price", F.lag("price").over(window)),
        partial(with_moving_averages, price="price", suffix=""),
        partial(with_volatility, price="price", suffix=""),
    )
    return series.rows().select(
        "trade_id",
        PAIR_COL,
        "traded_at",
        "price",
        "prev_price",
        "ma_7",
        "ma_30",
        "volatility_30",
    )
