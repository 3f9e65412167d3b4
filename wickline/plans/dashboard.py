"""Queries for the market dashboard's charts and tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.utc import DAY, subtract_clamped, get_max_timestamp
from wickline.operators import dashboard, signals
from wickline.operators.prices import get_daily_closes, filter_priced_bars
from wickline.schemas import END
from wickline.sources.datasets import read_dataset


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a pair traded more than twice its recent average volume.

    The average covers the seven preceding rows, so the spike itself does not inflate it.
    """
    return signals.volume_spikes(read_dataset(spark, data_dir, "historical_data"))


def market_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    exchanges: Sequence[str] = ("QORVEX",),
    coins: Sequence[str] = ("ZYRAQ",),
    days: int = 90,
) -> DataFrame:
    """Return recent closes and moving averages for the selected exchanges and coins.

    A pair needs to match only one of the two lists. Averages are computed before the date filter,
    so narrowing the filter removes rows but never changes a value.
    """
    bars = read_dataset(spark, data_dir, "historical_data")
    latest_timestamp = get_max_timestamp(filter_priced_bars(bars), END)
    start_date = (
        subtract_clamped(latest_timestamp, (days - 1) * DAY).date()
        if latest_timestamp
        else None
    )
    filters = dashboard.MarketFilter(exchanges, coins, start_date)
    return filters.dates(dashboard.price_chart(get_daily_closes(filters.pairs(bars))))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each date.

    A pair is ranked only if it has a positive close on that date and the previous calendar day.
    """
    return signals.top_movers(
        get_daily_closes(read_dataset(spark, data_dir, "historical_data"))
    )


def ma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates on which a pair's 7-row moving average crossed its 30-row moving average.

    Detection starts at a pair's 30th row. Averages that only touch do not count as a crossover.
    """
    return signals.ma_crossovers(
        get_daily_closes(read_dataset(spark, data_dir, "historical_data"))
    )


def band_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes more than two standard deviations from their pair's 30-row moving average."""
    return signals.band_breakouts(
        get_daily_closes(read_dataset(spark, data_dir, "historical_data"))
    )


def rsi_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a pair stayed overbought or oversold.

    Overbought is an RSI of at least 70, and oversold at most 30. An episode is ``ongoing`` if it
    includes the pair's latest row.
    """
    return signals.rsi_episodes(
        get_daily_closes(read_dataset(spark, data_dir, "historical_data"))
    )


def period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's trailing day, week, month and year returns, and drawdown from peak."""
    return dashboard.period_returns(
        get_daily_closes(read_dataset(spark, data_dir, "historical_data"))
    )


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pairs, trades and turnover by quote currency, exchange and month, with subtotals.

    Subtotal rows have null in the rolled-up column. Quote currencies are never summed together.
    """
    return dashboard.activity_summary(read_dataset(spark, data_dir, "historical_data"))


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's latest daily close, yearly range, live price and stale feed flag.

    A feed is stale if it lags more than two hours behind the latest bar across all pairs.
    """
    daily_bars = read_dataset(spark, data_dir, "historical_data")
    return dashboard.market_overview(
        daily_bars, read_dataset(spark, data_dir, "real_time_data")
    )


def coin_price_across_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's volume-weighted daily price and lowest- and highest-priced exchanges.

    Only spot markets are included, and each quote currency is priced separately.
    """
    return dashboard.coin_prices(read_dataset(spark, data_dir, "historical_data"))


def live_price_vs_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hourly close with the daily moving averages as of the start of that hour.

    Later daily bars never affect a row, which avoids look-ahead bias.
    """
    daily_bars = read_dataset(spark, data_dir, "historical_data")
    return dashboard.live_price_vs_averages(
        read_dataset(spark, data_dir, "real_time_data"), daily_bars
    )
