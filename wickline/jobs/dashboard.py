"""Job that publishes the source tables for dashboard charts."""

from functools import partial

from pyspark.sql import DataFrame

from wickline.operators import dashboard, signals
from wickline.operators.dashboard import MarketFilter
from wickline.operators.indicators import with_price_change
from wickline.operators.prices import get_daily_closes
from wickline.operators.series import pair_window
from wickline.operators.sketches import market_breadth
from wickline.runtime import cached, run_concurrently
from wickline.sources.table import Table

DEFAULT_MARKET_FILTER = MarketFilter()


def publish_dashboard(
    daily_bars: DataFrame,
    hourly_bars: DataFrame,
    output: str,
    market_filter: MarketFilter = DEFAULT_MARKET_FILTER,
) -> dict[str, Table]:
    """Overwrite one table per chart under ``output`` and return the tables by name.

    ``market_filter`` filters every table by pair, and tables with a daily grain by date as well.
    Charts based on closing prices share one scan and one shuffle of the daily bars.
    """
    spark = daily_bars.sparkSession
    daily = market_filter.pairs(daily_bars)
    hourly = market_filter.pairs(hourly_bars)
    with cached(get_daily_closes(daily), eager=True) as closes:
        daily_charts = {
            "price_chart": dashboard.price_chart(closes),
            "price_changes": with_price_change(closes, pair_window("date")),
            "volume_spikes": signals.volume_spikes(daily),
            "top_movers": signals.top_movers(closes),
            "ma_crossovers": signals.ma_crossovers(closes),
            "band_breakouts": signals.band_breakouts(closes),
            "market_breadth": market_breadth(closes),
            "coin_prices": dashboard.coin_prices(daily),
        }
        charts = {
            **{name: market_filter.dates(df) for name, df in daily_charts.items()},
            "market_overview": dashboard.market_overview(daily, hourly),
            "period_returns": dashboard.period_returns(closes),
            "rsi_episodes": signals.rsi_episodes(closes),
            "activity_summary": dashboard.activity_summary(daily),
        }
        tables = {name: Table(spark, f"{output}/{name}") for name in charts}
        run_concurrently(
            spark, *[partial(tables[name].replace, df) for name, df in charts.items()]
        )
    return tables
