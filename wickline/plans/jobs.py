"""Queries that run the batch jobs against copies of the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.utc import EPOCH, get_max_timestamp
from wickline.jobs import analytics, daily, forecasts, loads
from wickline.operators.indicators import MODEL_KEY, MODELS
from wickline.operators.keyed import union_all
from wickline.runtime import run_concurrently, new_working_dir
from wickline.schemas import CLOSE_COL, END, VOLUME_COL
from wickline.sources.datasets import read_dataset
from wickline.sources.table import Table

_FRAMES = ("ma_7_day", "ma_30_day", "volatility_7_day", "volatility_30_day")


def _copy_daily_table(spark: SparkSession, data_dir: str) -> Table:
    table = loads.daily_table(spark, new_working_dir(spark, "daily-bars"))
    return table.create_if_absent(read_dataset(spark, data_dir, "historical_data"))


def _copy_hourly_table(spark: SparkSession, data_dir: str) -> Table:
    table = loads.hourly_table(spark, new_working_dir(spark, "hourly-bars"))
    return table.create_if_absent(read_dataset(spark, data_dir, "real_time_data"))


def job_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed history responses and return the updated daily table.

    New bars from valid responses are staged as compressed CSV and appended; invalid responses are
    quarantined. If several responses contain the same day, the earliest takes precedence.
    """
    responses = read_dataset(spark, data_dir, "history_responses")
    return loads.load_history(responses, _copy_daily_table(spark, data_dir)).read()


def job_latest_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly refresh for every landed poll and return the updated hourly table.

    In fetch order, each poll with bars deletes its pair's last two hours and upserts its own bars.
    Failed and empty polls are no-ops.
    """
    responses = read_dataset(spark, data_dir, "latest_responses")
    return loads.refresh_latest(responses, _copy_hourly_table(spark, data_dir)).read()


def job_staged_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged files and union both bar tables; ``target`` identifies each row's table.

    Files are applied in staging order: daily files are insert-only and hourly files are upserted.
    A malformed line or an unknown feed quarantines the entire file.
    """
    daily_table, hourly_table = run_concurrently(
        spark,
        lambda: _copy_daily_table(spark, data_dir),
        lambda: _copy_hourly_table(spark, data_dir),
    )
    files = read_dataset(spark, data_dir, "staged_files")
    quarantine = Table(spark, new_working_dir(spark, "refused-files"))
    loads.load_staged_files(files, daily_table, hourly_table, quarantine)
    return union_all(
        daily_table.read().select(F.lit("historical_data").alias("target"), "*"),
        hourly_table.read().select(F.lit("real_time_data").alias("target"), "*"),
    )


def job_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analytics build and join the current versions of the four indicator snapshots.

    The build overwrites the four indicator tables, validates them and snapshots the pairs that
    pass, so pairs with a null or duplicate date, or a null close, are excluded.
    """
    bars = read_dataset(spark, data_dir, "historical_data")
    run_at = get_max_timestamp(bars, END) or EPOCH
    tables = analytics.build_indicators(
        bars, new_working_dir(spark, "analytics"), run_at
    )
    current_versions = analytics.join_indicator_tables(
        *[tables.snapshot(model).open_versions() for model in MODELS]
    )
    return current_versions.select(
        *MODEL_KEY,
        CLOSE_COL,
        VOLUME_COL,
        *_FRAMES,
        *MODELS["rsi"],
        "price_volume_ratio",
        "valid_from"
    )


def job_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast job and return all actual opens plus a seven-day forecast per pair.

    The job persists a momentum model, its holdout metrics and the skipped pairs, and predicts from
    the stored model. Each row has either an ``actual`` or a forecast with its 95% interval.
    """
    bars = read_dataset(spark, data_dir, "historical_data")
    return forecasts.build_forecasts(
        bars, new_working_dir(spark, "forecast")
    ).with_actuals.read()


def job_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline and return a summary per pair.

    The summary covers bars, data quality checks, latest indicators and the next forecast. The
    pipeline runs the history load, then the analytics build and the forecast job on the merged
    table. A failed check excludes a pair's indicators but not its forecast.
    """
    responses = read_dataset(spark, data_dir, "history_responses")
    table = _copy_daily_table(spark, data_dir)
    output_dir = new_working_dir(spark, "analytics")
    daily.run_daily_pipeline(
        responses,
        table,
        output_dir,
        get_max_timestamp(responses, "fetched_at") or EPOCH,
    )
    return daily.summarize_daily_pipeline(
        table, output_dir, read_dataset(spark, data_dir, "historical_data")
    )


def job_trades_to_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw trades into daily bars, then build and join the four indicator tables.

    As elsewhere, bars are dated by period end: trades on 1 March produce the row dated 2 March.
    """
    trades = read_dataset(spark, data_dir, "trades")
    tables = analytics.build_indicators_from_trades(
        trades, new_working_dir(spark, "analytics")
    )
    joined = analytics.join_indicator_tables(*tables.read().values())
    return joined.select(
        *MODEL_KEY, CLOSE_COL, VOLUME_COL, *_FRAMES, "rsi_14_day", "price_volume_ratio"
    )
