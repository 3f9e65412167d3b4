"""Queries that resample trades and bars to other intervals."""

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.utc import DAY, HOUR
from wickline.operators.bars import bars_from_trades, roll_up_daily_bars
from wickline.operators.prices import get_daily_closes, forward_fill_closes
from wickline.sources.datasets import read_dataset


def bars_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw trades into daily bars.

    Days are UTC. Open and close are determined by trade time and then ID, so late trades are fully
    included. Trades are deduplicated, and a day without trades has no bar.
    """
    return bars_from_trades(read_dataset(spark, data_dir, "trades"), DAY)


def bars_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw trades into hourly bars.

    Follows the same rules as ``bars_daily``.
    """
    return bars_from_trades(read_dataset(spark, data_dir, "trades"), HOUR)


def bars_weekly_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily bars into weekly and monthly bars.

    Weeks start on Monday. Incomplete periods are included; ``days`` is the number of daily bars.
    """
    return roll_up_daily_bars(read_dataset(spark, data_dir, "historical_data"))


def daily_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each pair's daily closes and add a seven-calendar-day moving average.

    Missing dates use the last known close, and ``days_stale`` is its age in days.
    """
    return forward_fill_closes(
        get_daily_closes(read_dataset(spark, data_dir, "historical_data"))
    )
