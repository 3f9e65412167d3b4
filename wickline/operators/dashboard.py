"""Build the datasets for a market dashboard."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.symbols import (
    SEGMENT_NAMES,
    is_spot_pair,
    segment_count,
    parse_symbol,
)
from wickline.functions.utc import DAY, shift_time, utc_date
from wickline.operators.balance import deduplicate_by_time
from wickline.operators.indicators import LONG_WINDOW, MODELS, with_moving_averages
from wickline.operators.keyed import (
    greatest_per_key,
    lookup_join,
    all_not_null,
    top_per_key,
)
from wickline.operators.merge import PROVISIONAL_PERIOD
from wickline.operators.prices import (
    get_daily_closes,
    to_daily_prices,
    filter_priced_bars,
)
from wickline.operators.series import pair_window, cumulative_frame
from wickline.schemas import (
    BAR_KEY,
    CLOSE_COL,
    END,
    PAIR_COL,
    PERIOD_START_COL,
    VOLUME_COL,
)


@dataclass(frozen=True)
class MarketFilter:
    """Filter for pairs matching any of ``exchanges`` or ``coins``, within an inclusive date range.

    Unset criteria are ignored. Apply ``pairs`` before computing a chart to avoid shuffling excluded
    pairs, and ``dates`` afterwards so that window frames still include the earlier history.
    """

    exchanges: Sequence[str] = ()
    coins: Sequence[str] = ()
    first_date: date | None = None
    last_date: date | None = None

    def pairs(self, df: DataFrame) -> DataFrame:
        """Filter rows to the selected pairs."""
        if not (self.exchanges or self.coins):
            return df
        segments = parse_symbol()
        return df.filter(
            segments["exchange"].isin(*self.exchanges)
            | segments["coin"].isin(*self.coins)
        )

    def dates(self, df: DataFrame) -> DataFrame:
        """Filter rows to the selected ``date`` range."""
        if self.first_date:
            df = df.filter(F.col("date") >= self.first_date)
        return df.filter(F.col("date") <= self.last_date) if self.last_date else df


def price_chart(closes: DataFrame) -> DataFrame:
    """Return daily closes with their moving averages and parsed symbol segments."""
    chart = with_moving_averages(closes, pair_window("date")).withColumns(
        parse_symbol()
    )
    return chart.select(PAIR_COL, *SEGMENT_NAMES, "date", *MODELS["moving_avg"])


def period_returns(
    closes: DataFrame, lookback_days: Sequence[int] = (1, 7, 30, 365)
) -> DataFrame:
    """Compute each pair's latest close, its return over each lookback, and its drawdown.

    A return is measured from the last close at least that many calendar days earlier, so it is null
    for a pair with insufficient history.
    """
    age_days = F.datediff(F.max("date").over(Window.partitionBy(PAIR_COL)), "date")
    latest_close = F.max_by(CLOSE_COL, "date")

    def compute_return(days: int) -> Column:
        base_close = F.max_by(CLOSE_COL, F.when(F.col("_age") >= days, F.col("date")))
        return (F.try_divide(latest_close, base_close) - 1).alias(f"change_{days}_day")

    by_pair = closes.withColumn("_age", age_days).groupBy(PAIR_COL)
    return by_pair.agg(
        F.max("date").alias("date"),
        latest_close.alias(CLOSE_COL),
        *map(compute_return, lookback_days),
        (1 - F.try_divide(latest_close, F.max(CLOSE_COL))).alias("drawdown"),
    )


def activity_summary(bars: DataFrame) -> DataFrame:
    """Summarize pairs, bars, trades and turnover by quote, exchange and month, with subtotals.

    Turnover is in the quote currency, so there is no grand total across quotes.
    """
    valid_bars = bars.filter(
        all_not_null(PERIOD_START_COL, CLOSE_COL)
        & (segment_count() >= len(SEGMENT_NAMES))
    )
    bars_with_day = valid_bars.withColumn("day", utc_date(PERIOD_START_COL))
    daily_bars = deduplicate_by_time(
        bars_with_day, [PAIR_COL], ["day"], [CLOSE_COL, VOLUME_COL, "trades_count"]
    )
    # Pre-aggregate by month, because grouping sets replicate their input once per set.
    monthly_totals = daily_bars.groupBy(
        PAIR_COL, F.trunc("day", "month").alias("month")
    ).agg(
        F.count("*").alias("bars"),
        F.coalesce(F.sum("trades_count"), F.lit(0)).alias("trades_count"),
        F.coalesce(F.sum(F.col(CLOSE_COL) * F.col(VOLUME_COL)), F.lit(0.0)).alias(
            "turnover"
        ),
    )
    grouping_sets = [
        ("quote", "exchange", "month"),
        ("quote", "exchange"),
        ("quote", "month"),
        ("quote",),
    ]
    sums = [F.sum(name).alias(name) for name in ("bars", "trades_count", "turnover")]
    grouped = monthly_totals.withColumns(parse_symbol()).groupingSets(
        grouping_sets, *grouping_sets[0]
    )
    return grouped.agg(F.count_distinct(PAIR_COL).alias("pairs"), *sums)


def _summarize_daily_bars(bars: DataFrame) -> DataFrame:
    closes = greatest_per_key(filter_priced_bars(bars), [PAIR_COL, END], [CLOSE_COL])
    recent_closes = top_per_key(closes, [PAIR_COL], [F.desc(END)], LONG_WINDOW)
    latest_stats = recent_closes.groupBy(PAIR_COL).agg(
        F.max(END).alias("daily_end"),
        F.max_by(CLOSE_COL, END).alias("daily_close"),
        F.avg(CLOSE_COL).alias("ma_30_day"),
    )
    return (
        lookup_join(closes, latest_stats, [PAIR_COL], "inner")
        .filter(F.col(END) > shift_time("daily_end", DAY, -365))
        .groupBy(*latest_stats.columns)
        .agg(F.max(CLOSE_COL).alias("year_high"), F.min(CLOSE_COL).alias("year_low"))
    )


def market_overview(
    daily_bars: DataFrame,
    hourly_bars: DataFrame,
    stale_after: timedelta = PROVISIONAL_PERIOD,
) -> DataFrame:
    """Return each pair's latest daily close, one-year range and live price.

    A pair ``is_stale`` if its hourly bars lag the latest of any pair by more than ``stale_after``.
    """
    hourly_prices = filter_priced_bars(hourly_bars).withColumnsRenamed(
        {END: "live_end", CLOSE_COL: "live_close"}
    )
    freshness_cutoff = hourly_prices.agg(
        shift_time(F.max("live_end"), -stale_after)
    ).scalar()
    live_prices = greatest_per_key(
        hourly_prices, [PAIR_COL], ["live_end", "live_close"]
    )
    overview = _summarize_daily_bars(daily_bars).join(live_prices, PAIR_COL, "full")
    return overview.withColumns(
        {
            "is_stale": F.col("live_end") < freshness_cutoff,
            "live_ratio": F.try_divide("live_close", "daily_close"),
        }
    )


def coin_prices(bars: DataFrame) -> DataFrame:
    """Compute the volume-weighted spot close per coin, quote and date.

    Also returns the lowest and highest close and the exchange that reported each.
    """
    spot_bars = filter_priced_bars(bars).filter((F.col(CLOSE_COL) > 0) & is_spot_pair())
    exchange_prices = to_daily_prices(spot_bars).withColumns(parse_symbol())
    group_cols = ["date", "coin", "quote"]
    weight = F.when(F.col(VOLUME_COL) > 0, F.col(VOLUME_COL))
    prices = (
        deduplicate_by_time(
            exchange_prices, group_cols, ["exchange"], [CLOSE_COL, VOLUME_COL]
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("exchanges"),
            F.min(CLOSE_COL).alias("low_close"),
            F.min(F.struct(CLOSE_COL, "exchange"))["exchange"].alias("low_exchange"),
            F.max(CLOSE_COL).alias("high_close"),
            F.min(F.struct(-F.col(CLOSE_COL), "exchange"))["exchange"].alias(
                "high_exchange"
            ),
            F.coalesce(F.sum(weight), F.lit(0.0)).alias("total_volume"),
            (F.sum(weight * F.col(CLOSE_COL)) / F.sum(weight)).alias("weighted_close"),
        )
    )
    return prices.select("coin", "quote", "date", *prices.drop(*group_cols).columns)


def live_price_vs_averages(hourly_bars: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Join each hourly close to the latest daily moving averages as of the start of its hour.

    This as-of join avoids a range condition: lookup dates are unioned with the daily rows, the
    averages are forward-filled in date order, and the hourly bars are then joined on pair and date.
    """
    valid_hourly = hourly_bars.filter(all_not_null(*BAR_KEY, CLOSE_COL))
    averages = with_moving_averages(
        get_daily_closes(daily_bars), pair_window("date")
    ).select(
        PAIR_COL,
        "date",
        F.struct(F.col("date").alias("daily_date"), "ma_7_day", "ma_30_day").alias(
            "known"
        ),
    )
    lookup_dates = valid_hourly.select(
        PAIR_COL, utc_date(PERIOD_START_COL).alias("date"), F.lit(True).alias("wanted")
    )
    fill_window = cumulative_frame(pair_window("date", F.asc_nulls_first("wanted")))
    as_of_averages = (
        averages.unionByName(lookup_dates.distinct(), allowMissingColumns=True)
        .withColumn("known", F.last("known", ignorenulls=True).over(fill_window))
        .filter("wanted")
        .select(PAIR_COL, "date", "known.*")
    )
    hourly_closes = greatest_per_key(valid_hourly, BAR_KEY, [CLOSE_COL]).withColumn(
        "date", utc_date(PERIOD_START_COL)
    )
    joined = lookup_join(hourly_closes, as_of_averages, [PAIR_COL, "date"]).drop("date")
    return joined.withColumn("ratio_to_ma_30", F.try_divide(CLOSE_COL, "ma_30_day"))
