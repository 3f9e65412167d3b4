"""Data quality checks on the indicator tables, and audits of their source bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.utc import get_max_timestamp
from wickline.jobs.analytics import publish_validated_averages, run_checks
from wickline.operators import audits, checks
from wickline.operators.indicators import (
    compute_daily_indicators,
    split_indicator_models,
)
from wickline.operators.keyed import union_all
from wickline.operators.prices import get_daily_closes, to_daily_prices
from wickline.runtime import new_working_dir
from wickline.schemas import END, GRAINS
from wickline.sources.datasets import read_dataset
from wickline.sources.table import Table


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure counts per pair for the five not-null checks.

    The checks cover ``date`` in all four indicator tables and the close in ``moving_avg``. Rows
    with a null pair form their own group.
    """
    return checks.find_null_failures(
        to_daily_prices(read_dataset(spark, data_dir, "historical_data"))
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate dates for each pair.

    ``distinct_closes`` is 1 when the duplicates have the same close. A higher value indicates a
    conflict that needs resolving.
    """
    return checks.find_duplicate_dates(
        to_daily_prices(read_dataset(spark, data_dir, "historical_data"))
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the nine checks on the four indicator tables.

    The report has one row per check, even if the check passes or the tables are empty.
    """
    models = split_indicator_models(
        compute_daily_indicators(read_dataset(spark, data_dir, "historical_data"))
    )
    return run_checks(spark, models, new_working_dir(spark, "quality")).results.read()


def checked_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each pair's moving averages from its latest daily batch that passed validation.

    A batch with a null date, null close or duplicate date is logged and leaves the pair's
    published rows unchanged. A pair that never passes has no published rows.
    """
    output_dir = new_working_dir(spark, "checked-publish")
    published_table = publish_validated_averages(
        read_dataset(spark, data_dir, "daily_batches"),
        Table(spark, f"{output_dir}/moving_avg"),
        Table(spark, f"{output_dir}/failure_log"),
    )
    return published_table.read()


def bar_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all consistency rule violations in the stored daily and hourly bars.

    A valid bar has no nulls, positive prices between its low and high, non-negative volume and
    trade count, trade times within its period, and the expected period length.
    """
    violation_dfs = [
        audits.find_rule_violations(
            read_dataset(spark, data_dir, grain.dataset), grain.period
        ).select(F.lit(grain.period_id).alias("period_id"), "*")
        for grain in GRAINS
    ]
    return union_all(*violation_dfs)


def missing_day_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in each pair's daily history and how many days the next fetch can backfill.

    The fetch lookback is 1,095 days, so older gaps are permanent.
    """
    return audits.missing_day_ranges(read_dataset(spark, data_dir, "historical_data"))


def refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backfill range for each incomplete pair, avoiding a full three-year refetch."""
    bars_df = read_dataset(spark, data_dir, "historical_data")
    return audits.build_refetch_plan(bars_df, get_max_timestamp(bars_df, END))


def suspect_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily closes above or below both adjacent closes by more than a factor of three."""
    return audits.find_suspect_closes(
        get_daily_closes(read_dataset(spark, data_dir, "historical_data"))
    )


def hourly_daily_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's aggregated hourly bars with its daily bar.

    ``status`` is match, no_daily_bar, incomplete (values differ and hours are missing) or mismatch.
    """
    hourly_df = read_dataset(spark, data_dir, "real_time_data")
    return audits.reconcile_feeds(
        hourly_df, read_dataset(spark, data_dir, "historical_data")
    )
