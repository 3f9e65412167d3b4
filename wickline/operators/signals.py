"""Trading signals per pair: volume spikes, top movers, crossovers, breakouts and RSI episodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.balance import deduplicate_by_time
from wickline.operators.indicators import (
    LONG_WINDOW,
    RSI_WINDOW,
    with_indicators,
    with_moving_averages,
    with_rsi,
)
from wickline.operators.keyed import all_not_null, top_per_key
from wickline.operators.prices import to_daily_prices, compute_daily_price_ratios
from wickline.operators.series import pair_window, cumulative_frame
from wickline.schemas import CLOSE_COL, END, PAIR_COL, VOLUME_COL

# Relative tolerance for treating moving averages as equal, to ignore floating-point noise.
_LEVEL_TOLERANCE = 1e-9


def volume_spikes(
    bars: DataFrame, lookback_rows: int = 7, factor: float = 2.0
) -> DataFrame:
    """Find dates on which volume exceeded ``factor`` times its mean over the preceding rows."""
    valid_bars = to_daily_prices(
        bars.filter(all_not_null(PAIR_COL, END) & (F.col(VOLUME_COL) >= 0))
    )
    return (
        deduplicate_by_time(valid_bars, [PAIR_COL], ["date"], [VOLUME_COL])
        .withColumn(
            "avg_volume",
            F.avg(VOLUME_COL).over(pair_window("date").rowsBetween(-lookback_rows, -1)),
        )
        .withColumn("spike_ratio", F.try_divide(VOLUME_COL, "avg_volume"))
        .filter(F.round("spike_ratio", 9) > factor)
    )


def top_movers(closes: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each date's top day-over-day gainers and losers, breaking ties by ascending pair."""
    ratio = F.col("price_ratio")
    movers = compute_daily_price_ratios(closes).filter(ratio != 1)
    scored_movers = movers.withColumns(
        {
            "side": F.when(ratio > 1, "gainer").otherwise("loser"),
            "_score": F.when(ratio > 1, -ratio).otherwise(ratio),
        }
    )
    ranked_movers = top_per_key(
        scored_movers, ["date", "side"], [F.col("_score"), F.col(PAIR_COL)], top_n
    )
    return ranked_movers.select(
        "date", "side", "place", PAIR_COL, CLOSE_COL, "prev_close", "price_ratio"
    )


def ma_crossovers(closes: DataFrame) -> DataFrame:
    """Find crossovers of the 7-row and 30-row moving averages, once both windows are full."""
    window = pair_window("date")
    ma_diff = F.col("ma_7_day") - F.col("ma_30_day")
    has_direction = (F.col("_row") >= LONG_WINDOW) & (
        F.abs(ma_diff) > _LEVEL_TOLERANCE * F.abs("ma_30_day")
    )
    return (
        with_moving_averages(closes, window)
        .withColumn("_row", F.row_number().over(window))
        .filter(has_direction)
        .withColumn("direction", F.when(ma_diff > 0, "up").otherwise("down"))
        .withColumn("_previous", F.lag("direction").over(window))
        .filter(F.col("direction") != F.col("_previous"))
        .select(PAIR_COL, "date", "direction", CLOSE_COL, "ma_7_day", "ma_30_day")
    )


def band_breakouts(closes: DataFrame, num_stddevs: float = 2.0) -> DataFrame:
    """Find closes outside the Bollinger Bands, once the 30-row window is full.

    The bands are ``num_stddevs`` standard deviations from the mean. ``distance`` is the z-score.
    """
    window = pair_window("date")
    z_score = F.try_divide(F.col(CLOSE_COL) - F.col("ma_30_day"), "volatility_30_day")
    return (
        with_indicators(closes, window)
        .withColumns({"_row": F.row_number().over(window), "distance": z_score})
        .filter(
            (F.col("_row") >= LONG_WINDOW)
            & (F.round(F.abs("distance"), 9) > num_stddevs)
        )
        .select(
            PAIR_COL, "date", CLOSE_COL, "ma_30_day", "volatility_30_day", "distance"
        )
    )


def rsi_episodes(
    closes: DataFrame, overbought: float = 70, oversold: float = 30
) -> DataFrame:
    """Group each pair's consecutive overbought or oversold rows, excluding the RSI warm-up."""
    window = pair_window("date")
    rsi = F.when(F.col("_row") > RSI_WINDOW, F.round("rsi_14_day", 6))
    zone = F.when(rsi >= overbought, "overbought").when(rsi <= oversold, "oversold")
    zone_entry_date = F.when(
        ~F.col("zone").eqNullSafe(F.col("_previous_zone")), F.col("date")
    )
    return (
        with_rsi(closes, window)
        .withColumns(
            {"_row": F.row_number().over(window), "_next": F.lead("date").over(window)}
        )
        .withColumn("zone", zone)
        .withColumn("_previous_zone", F.lag("zone").over(window))
        .filter(all_not_null("zone"))
        .withColumn("start_date", F.max(zone_entry_date).over(cumulative_frame(window)))
        .groupBy(PAIR_COL, "zone", "start_date")
        .agg(
            F.max("date").alias("end_date"),
            F.count("*").alias("bars"),
            F.min_by(CLOSE_COL, "date").alias("start_close"),
            F.max_by(CLOSE_COL, "date").alias("end_close"),
            F.bool_or(F.col("_next").isNull()).alias("ongoing"),
        )
    )
