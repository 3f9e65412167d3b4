"""Approximate aggregations that use mergeable sketches to avoid holding whole groups in memory."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.functions.symbols import extract_exchange
from wickline.functions.utc import DAY, duration_to_micros, micros_between, utc_date
from wickline.operators.bars import TRADE_WATERMARK_DELAY, deduplicate_trades
from wickline.operators.keyed import all_not_null
from wickline.operators.prices import compute_daily_price_ratios
from wickline.schemas import PAIR_COL, PERIOD_START_COL

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14


def _quantiles(
    column: str, probabilities: Mapping[str, float], rank_error: float
) -> list[Column]:
    """Return named quantiles from one sketch, each within ``rank_error`` of its true rank."""
    values = F.percentile_approx(
        column, list(probabilities.values()), round(1 / rank_error)
    )
    return [values[index].alias(name) for index, name in enumerate(probabilities)]


def estimate_price_bands(trades: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of trade prices per pair and day."""
    quantile_cols = _quantiles(
        "price", {"p05": 0.05, "p50": 0.5, "p95": 0.95}, rank_error=0.001
    )
    grouped_trades = deduplicate_trades(trades, DAY, ["price"]).groupBy(
        PERIOD_START_COL, PAIR_COL
    )
    summary = grouped_trades.agg(F.count("*").alias("trades_count"), *quantile_cols)
    return summary.select(
        PAIR_COL,
        utc_date(PERIOD_START_COL).alias("day"),
        *summary.drop(PAIR_COL, PERIOD_START_COL).columns,
    )


def market_breadth(closes: DataFrame) -> DataFrame:
    """Count rising and falling pairs per date and estimate quantiles of their price ratios."""
    ratio = F.col("price_ratio")
    quantile_cols = _quantiles(
        "price_ratio", {"p10": 0.1, "p50": 0.5, "p90": 0.9}, rank_error=0.001
    )
    return (
        compute_daily_price_ratios(closes)
        .groupBy("date")
        .agg(
            F.count("*").alias("pairs"),
            F.count_if(ratio > 1).alias("rising"),
            F.count_if(ratio < 1).alias("falling"),
            *quantile_cols,
        )
    )


def estimate_active_pairs(
    trades: DataFrame, lookback_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate the distinct pairs traded per exchange over each window in ``lookback_days``.

    Trades are scanned once to build a sketch per exchange and day; longer windows merge them.
    """
    daily_sketches = (
        trades.filter(all_not_null(PAIR_COL, "traded_at"))
        .groupBy(
            extract_exchange().alias("exchange"), utc_date("traded_at").alias("day")
        )
        .agg(F.hll_sketch_agg(F.xxhash64(PAIR_COL), _REGISTER_BITS).alias("pairs"))
    )
    window = Window.partitionBy("exchange").orderBy(F.unix_date("day"))
    merged_sketches = {
        f"pairs_{days}_day": F.hll_union_agg("pairs").over(
            window.rangeBetween(1 - days, 0)
        )
        for days in lookback_days
    }
    # Union each sketch with itself so the estimate depends only on its registers, not input order.
    estimates = [
        F.hll_sketch_estimate(F.hll_union(name, name)).alias(name)
        for name in merged_sketches
    ]
    return daily_sketches.withColumns(merged_sketches).select(
        "exchange", "day", *estimates
    )


def estimate_feed_delay(
    trades: DataFrame, late_threshold: timedelta = TRADE_WATERMARK_DELAY
) -> DataFrame:
    """Estimate latency percentiles in microseconds per exchange, with an exact late trade count."""
    delays = trades.filter(all_not_null(PAIR_COL, "traded_at")).select(
        "trade_id",
        extract_exchange().alias("exchange"),
        micros_between("traded_at", "received_at").alias("delay"),
    )
    quantile_cols = _quantiles(
        "delay", {"p50_us": 0.5, "p99_us": 0.99, "p999_us": 0.999}, rank_error=1e-4
    )
    return (
        delays.distinct()
        .groupBy("exchange")
        .agg(
            F.count("*").alias("trades_count"),
            F.count_if(F.col("delay") > duration_to_micros(late_threshold)).alias(
                "late_trades"
            ),
            *quantile_cols,
        )
    )
