"""Jobs that parse raw responses and staged files into typed bars and quarantine unusable input."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.operators import audits, selection
from wickline.operators.keyed import all_not_null, union_all
from wickline.runtime import cached, materialize, run_concurrently
from wickline.schemas import BAR_COLUMNS, PAIR_COL, PERIOD_START_COL
from wickline.sources.csv_stage import CsvStage
from wickline.sources.responses import (
    parse_responses,
    response_bars,
    filter_unusable_responses,
)
from wickline.sources.staged_files import file_bars, parse_files, rejection_reason
from wickline.sources.table import Table


def _write_quarantine(df: DataFrame, output: str) -> None:
    Table(df.sparkSession, f"{output}/quarantine").replace(df)


def stage_and_reload(stage: CsvStage, bars: DataFrame) -> DataFrame:
    """Stage response bars as CSV and read them back, mapping columns by position."""
    # CSV does not distinguish empty strings from nulls, but a response's pair is never null.
    return stage.replace(bars).read().fillna({PAIR_COL: ""})


def refused_files(parsed: DataFrame, reason: Column) -> DataFrame:
    """Return files with a non-null rejection ``reason`` and the location of their first error."""
    return (
        parsed.withColumn("reason", reason)
        .filter(all_not_null("reason"))
        .drop("bars", "status")
    )


def flatten_responses(responses: DataFrame, output: str) -> DataFrame:
    """Flatten valid responses into bars, with ``response_id`` and ``position`` for lineage."""
    parsed = materialize(parse_responses(responses), "parsed-responses")
    _write_quarantine(filter_unusable_responses(parsed), output)
    return response_bars(parsed).drop("fetched_at")


def extract_history(
    responses: DataFrame, output: str, lookback_days: int = selection.LOOKBACK_DAYS
) -> DataFrame:
    """Overwrite the CSV at ``<output>/extract`` with each pair's latest usable history."""
    spark = responses.sparkSession
    stage = CsvStage(spark, f"{output}/extract", date_only=[PERIOD_START_COL])
    with cached(parse_responses(responses), eager=True) as parsed:
        bars = selection.extract_requested_history(
            selection.get_latest_responses(parsed), lookback_days
        )
        extracted, _ = run_concurrently(
            spark,
            lambda: stage_and_reload(stage, bars.select("response_id", *BAR_COLUMNS)),
            lambda: _write_quarantine(filter_unusable_responses(parsed), output),
        )
    return extracted


def extract_latest(responses: DataFrame, output: str) -> DataFrame:
    """Overwrite the CSV at ``<output>/extract`` with each pair's latest bar, if there are any bars."""
    latest_bars = selection.get_latest_polled_bars(parse_responses(responses))
    latest_bars = materialize(latest_bars, "newest-bars")
    if not latest_bars.isEmpty():
        CsvStage(responses.sparkSession, f"{output}/extract").replace(latest_bars)
    return latest_bars


def audit_feeds(feeds: Mapping[str, DataFrame], output: str) -> DataFrame:
    """Return the outcome of every response in ``feeds`` and quarantine the unusable ones."""
    outcomes = [
        parse_responses(responses).drop("bars").withColumn("feed", F.lit(feed))
        for feed, responses in feeds.items()
    ]
    parsed = materialize(union_all(*outcomes), "response-outcomes")
    _write_quarantine(filter_unusable_responses(parsed), output)
    return audits.audit_responses(parsed)


def flatten_files(files: DataFrame, output: str) -> DataFrame:
    """Flatten valid files into one bar per line, with ``file_id`` and ``line_number`` for lineage."""
    parsed = materialize(parse_files(files), "parsed-files")
    _write_quarantine(refused_files(parsed, rejection_reason()), output)
    return file_bars(parsed).drop("staged_at")
