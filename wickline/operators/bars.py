"""Aggregate trades into OHLCV bars, and roll bars up to longer periods."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.utc import floor_time, shift_time, utc_date
from wickline.operators.balance import deduplicate_by_time
from wickline.operators.keyed import all_not_null
from wickline.schemas import (
    BAR_COLUMNS,
    BAR_VALUE_COLUMNS,
    CLOSE_COL,
    END,
    PAIR_COL,
    PRICE_COLUMNS,
    PERIOD_START_COL,
    VOLUME_COL,
)

# Allowed lateness for live bars; a trade delayed by more than this is considered too late.
TRADE_WATERMARK_DELAY = timedelta(hours=2)


def filter_priced_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a non-null pair, timestamp and price. A zero price is valid."""
    return trades.filter(all_not_null(PAIR_COL, "traded_at", "price"))


def with_period_start(trades: DataFrame, period: timedelta) -> DataFrame:
    """Add the start of the period that contains each trade."""
    return trades.withColumn(PERIOD_START_COL, floor_time("traded_at", period))


def deduplicate_trades(
    trades: DataFrame, period: timedelta, value_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate priced trades by period, pair and ID, keeping ``value_cols`` for aggregation."""
    period_trades = with_period_start(filter_priced_trades(trades), period)
    return deduplicate_by_time(
        period_trades, [PERIOD_START_COL, PAIR_COL], ["trade_id"], value_cols
    )


def trades_to_partial_bars(trades: DataFrame) -> DataFrame:
    """Convert each trade from ``with_period_start`` to a partial bar for ``merge_partial_bars``.

    A partial bar stores its first and last trade as structs, so merging can break timestamp ties.
    """
    trade = F.struct("traded_at", "trade_id", "price")
    return trades.select(
        PERIOD_START_COL,
        PAIR_COL,
        trade.alias("first_trade"),
        trade.alias("last_trade"),
        F.col("price").alias("price_high"),
        F.col("price").alias("price_low"),
        F.coalesce("quantity", F.lit(0.0)).alias(VOLUME_COL),
        F.lit(1).cast("long").alias("trades_count"),
    )


def merge_partial_bars(partials: DataFrame) -> DataFrame:
    """Merge partial bars of disjoint trades into one per pair and period, regardless of order."""
    return partials.groupBy(PERIOD_START_COL, PAIR_COL).agg(
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
        F.max("price_high").alias("price_high"),
        F.min("price_low").alias("price_low"),
        F.sum(VOLUME_COL).alias(VOLUME_COL),
        F.sum("trades_count").alias("trades_count"),
    )


def finalize_bars(partials: DataFrame, period: timedelta) -> DataFrame:
    """Convert merged partial bars to the bar schema."""
    first_trade = F.col("first_trade")
    last_trade = F.col("last_trade")
    return partials.withColumns(
        {
            END: shift_time(PERIOD_START_COL, period),
            "time_open": first_trade["traded_at"],
            "time_close": last_trade["traded_at"],
            "price_open": first_trade["price"],
            CLOSE_COL: last_trade["price"],
        }
    ).select(*BAR_COLUMNS)


def bars_from_trades(trades: DataFrame, period: timedelta) -> DataFrame:
    """Aggregate distinct trades, including late ones, into one bar per pair and period.

    The trades are scanned once. Deduplication partitions them evenly regardless of pair skew, and
    only partial bars are shuffled after that.
    """
    columns = "trade_id", PAIR_COL, "traded_at", "price", "quantity"
    distinct_trades = with_period_start(
        filter_priced_trades(trades).select(*columns).distinct(), period
    )
    return finalize_bars(
        merge_partial_bars(trades_to_partial_bars(distinct_trades)), period
    )


def roll_up_daily_bars(
    daily_bars: DataFrame, grains: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Roll daily bars up to weeks (starting Monday), months, quarters or years in one pass.

    Bars with a null price are dropped. For duplicate dates, only the greatest bar is kept.
    """
    valid_bars = daily_bars.filter(
        all_not_null(PAIR_COL, PERIOD_START_COL, *PRICE_COLUMNS)
    ).withColumn("day", utc_date(PERIOD_START_COL))
    periods = [
        F.struct(
            F.lit(grain).alias("grain"), F.trunc("day", grain).alias("period_start")
        )
        for grain in grains
    ]
    return (
        deduplicate_by_time(
            valid_bars, [PAIR_COL], ["day"], [PERIOD_START_COL, *BAR_VALUE_COLUMNS]
        )
        .select("*", F.inline(F.array(*periods)))
        .groupBy("grain", PAIR_COL, "period_start")
        .agg(
            F.min_by("price_open", "day").alias("price_open"),
            F.max("price_high").alias("price_high"),
            F.min("price_low").alias("price_low"),
            F.max_by(CLOSE_COL, "day").alias(CLOSE_COL),
            F.coalesce(F.sum(VOLUME_COL), F.lit(0.0)).alias(VOLUME_COL),
            F.coalesce(F.sum("trades_count"), F.lit(0)).alias("trades_count"),
            F.count("*").alias("days"),
        )
    )
