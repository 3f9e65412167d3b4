"""Backfills of the streaming jobs, replaying stored feeds in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from wickline.runtime import new_working_dir
from wickline.schemas import RUN_AT_COL
from wickline.sources.datasets import read_dataset
from wickline.streaming.bar_tables import (
    InsertOnlyBars,
    LiveForecasts,
    LiveIndicators,
    UpsertBars,
)
from wickline.streaming.feeds import replay
from wickline.streaming.responses import DailyRefresh, FeedHealth, HourlyRefresh
from wickline.streaming.trades import ForecastAlerts, LiveHourlyBars, LiveTicker


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each hourly bar.

    Versions are ordered by ``run_at``, not by arrival. Rows with a null key are quarantined.
    """
    job = UpsertBars(spark, new_working_dir(spark, "upsert"))
    return replay(job, read_dataset(spark, data_dir, "hourly_batches"), RUN_AT_COL)


def stream_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first version of each daily bar.

    A bar with a new key is inserted regardless of its age. Rows with a null key are quarantined.
    """
    job = InsertOnlyBars(spark, new_working_dir(spark, "insert-only"))
    return replay(job, read_dataset(spark, data_dir, "daily_batches"), RUN_AT_COL)


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly indicators after merging new, revised and late bars into the stored bars.

    A changed close also updates the next 29 rows, so the table always matches a full rebuild.
    """
    existing_df = read_dataset(spark, data_dir, "real_time_data")
    job = LiveIndicators(spark, new_working_dir(spark, "live-indicators"), existing_df)
    return replay(job, read_dataset(spark, data_dir, "hourly_batches"), RUN_AT_COL)


def stream_forecast_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's seven-day drift forecast, refitted as daily bars arrive.

    The first open delivered for each day is kept, and stored opens take precedence.
    """
    existing_df = read_dataset(spark, data_dir, "historical_data")
    job = LiveForecasts(spark, new_working_dir(spark, "live-forecasts"), existing_df)
    return replay(job, read_dataset(spark, data_dir, "daily_batches"), RUN_AT_COL)


def stream_bars_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades that arrived at most two hours late into hourly bars.

    Incomplete bars are published and then updated. Trades past the cutoff go to a separate table.
    """
    job = LiveHourlyBars(spark, new_working_dir(spark, "live-bars"))
    return replay(job, read_dataset(spark, data_dir, "trades"), "received_at")


def stream_live_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's latest price, with that day's running price range and volume.

    A late trade counts towards its trade date, but never overwrites a more recent price.
    """
    job = LiveTicker(spark, new_working_dir(spark, "ticker"))
    return replay(job, read_dataset(spark, data_dir, "trades"), "received_at")


def stream_forecast_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days with trades outside the prediction interval for the pair's next open.

    Uses the drift model's 95% interval, up to seven days after the pair's last stored bar.
    """
    existing_df = read_dataset(spark, data_dir, "historical_data")
    job = ForecastAlerts(spark, new_working_dir(spark, "alerts"), existing_df)
    return replay(job, read_dataset(spark, data_dir, "trades"), "received_at")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, empty and stale hourly polls per exchange and hour.

    A poll is stale if all of its bars started more than two hours before it was fetched.
    """
    job = FeedHealth(spark, new_working_dir(spark, "feed-health"))
    return replay(job, read_dataset(spark, data_dir, "latest_responses"), "fetched_at")


def stream_latest_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly table after running the hourly refresh on each micro-batch of polls."""
    existing_df = read_dataset(spark, data_dir, "real_time_data")
    job = HourlyRefresh(spark, new_working_dir(spark, "hourly-refresh"), existing_df)
    return replay(job, read_dataset(spark, data_dir, "latest_responses"), "fetched_at")


def stream_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's state after running the daily pipeline on every history response.

    The schema matches ``job_daily``. Each response is a separate run, so a pair that fails on one
    retains its previous snapshot rows, regardless of how the responses were batched.
    """
    existing_df = read_dataset(spark, data_dir, "historical_data")
    job = DailyRefresh(spark, new_working_dir(spark, "daily-refresh"), existing_df)
    return replay(job, read_dataset(spark, data_dir, "history_responses"), "fetched_at")
