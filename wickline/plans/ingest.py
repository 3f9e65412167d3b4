"""Ingestion and filtering of bars from API responses and staged files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.utc import get_max_timestamp
from wickline.jobs import extracts
from wickline.operators import selection
from wickline.operators.keyed import union_all
from wickline.runtime import new_working_dir
from wickline.schemas import END, GRAINS
from wickline.sources.csv_stage import CsvStage
from wickline.sources.datasets import read_dataset
from wickline.sources.staged_files import parse_files


def json_payload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid history responses into one row per bar, with its response ID and position.

    No bars are filtered, so any stored bar can be traced to its source payload. A non-200 status,
    malformed JSON or a single type mismatch quarantines the entire response.
    """
    responses = read_dataset(spark, data_dir, "history_responses")
    return extracts.flatten_responses(responses, new_working_dir(spark, "payload-rows"))


def history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each pair's three-year history from its latest valid response, staged through CSV.

    Period starts are truncated to UTC midnight. To match the request, the result is limited to the
    1,095 days before the fetch date and to the earliest 2,000 bars.
    """
    responses = read_dataset(spark, data_dir, "history_responses")
    return extracts.extract_history(
        responses, new_working_dir(spark, "history-extract")
    )


def latest_bar_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's latest hourly bar across all polls, and export it as CSV.

    Bars are ranked by period start, so a late-arriving older bar does not replace a newer one.
    """
    responses = read_dataset(spark, data_dir, "latest_responses")
    return extracts.extract_latest(responses, new_working_dir(spark, "latest-extract"))


def response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of every response in both feeds, and flag those that still need a retry.

    A failed or empty response needs no refetch once a later one for its pair and feed has bars.
    Invalid responses are quarantined with their payload.
    """
    feeds = {
        "history": read_dataset(spark, data_dir, "history_responses"),
        "latest": read_dataset(spark, data_dir, "latest_responses"),
    }
    return extracts.audit_feeds(feeds, new_working_dir(spark, "response-audit"))


def csv_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse typed bars from all staged files that have no malformed lines.

    Fields are mapped by position, ignoring the header, and empty fields become null. A rejected
    file is quarantined with its first error and does not affect other files.
    """
    files = read_dataset(spark, data_dir, "staged_files")
    return extracts.flatten_files(files, new_working_dir(spark, "typed-load"))


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each staged file's validation status and first error, if any.

    This is a dry run of the load. A malformed line has either the wrong ``field_count``, which
    includes invalid quoting, or a ``bad_value`` in one column.
    """
    files = read_dataset(spark, data_dir, "staged_files")
    return parse_files(files).drop("feed", "staged_at", "bars")


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily bars to compressed CSV files and read them back.

    The round trip preserves microsecond timestamps, full price precision and any character in a
    pair name. The only exception is an empty name, which is read back as null.
    """
    stage = CsvStage(spark, new_working_dir(spark, "export"), compressed=True)
    return stage.replace(
        read_dataset(spark, data_dir, "historical_data", spread=True)
    ).read()


def lookback_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the daily bars to the three years before the latest period end.

    The reference time comes from the data rather than the system clock, so reruns are reproducible.
    """
    bars = read_dataset(spark, data_dir, "historical_data")
    return selection.filter_to_lookback(bars, get_max_timestamp(bars, END))


def history_row_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's earliest 2,000 daily bars, the row limit of one history request.

    ``truncated`` flags the pairs whose history exceeds the limit.
    """
    return selection.get_earliest_bars(read_dataset(spark, data_dir, "historical_data"))


def latest_n_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's latest stored bar at daily and hourly grain.

    ``period_id`` identifies the grain. Duplicates of the latest period resolve to the row with the
    highest values.
    """
    latest_per_grain = [
        selection.get_latest_bars(
            read_dataset(spark, data_dir, grain.dataset), count=1
        ).select(F.lit(grain.period_id).alias("period_id"), "*")
        for grain in GRAINS
    ]
    return union_all(*latest_per_grain)
