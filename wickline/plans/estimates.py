"""Approximate market-wide summaries."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import sketches
from wickline.operators.prices import get_daily_closes
from wickline.sources.datasets import read_dataset


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of trade prices per pair and day.

    Each is an observed price from that day, with a rank error of at most 0.1%. The count is exact.
    """
    return sketches.estimate_price_bands(read_dataset(spark, data_dir, "trades"))


def approx_market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rising and falling pairs per date and estimate deciles of their price ratios.

    The counts are exact, and each decile has a rank error of at most 0.1%.
    """
    return sketches.market_breadth(
        get_daily_closes(read_dataset(spark, data_dir, "historical_data"))
    )


def approx_active_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct pairs traded on each exchange over the last 1, 7 and 30 days.

    Large counts are approximate, with a standard error below 1%.
    """
    return sketches.estimate_active_pairs(read_dataset(spark, data_dir, "trades"))


def approx_feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each exchange's feed latency, to help tune the watermark delay for live bars.

    Percentiles are in microseconds. ``late_trades`` is the exact count delayed by over two hours.
    """
    return sketches.estimate_feed_delay(read_dataset(spark, data_dir, "trades"))
