"""Receipts and high-water marks that track which input a table has already processed."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.utc import get_min_timestamp, timestamp_lit
from wickline.operators.keyed import anti_join, union_all
from wickline.runtime import cached
from wickline.schemas import RUN_AT_COL
from wickline.sources.table import Table

log = logging.getLogger(__name__)

LAST_RUN = "last_run"

_ROW_HASH = "row_hash"


def filter_unprocessed_deliveries(
    deliveries: DataFrame, arrival: Sequence[str], *tables: Table
) -> DataFrame:
    """Return the deliveries that have no receipt in any of ``tables``.

    The ``arrival`` columns identify a delivery; the first is its timestamp. Receipts older than
    the earliest delivery are filtered out, so the join cost does not grow with table history.
    """
    schema = deliveries.select(*arrival).schema
    timestamp_col = arrival[0]
    receipts = [
        table_receipts
        for table in tables
        if (table_receipts := table.receipts(schema)) is not None
    ]
    if not receipts:
        return deliveries
    processed = union_all(*receipts).filter(
        F.col(timestamp_col)
        >= timestamp_lit(get_min_timestamp(deliveries, timestamp_col))
    )
    return anti_join(deliveries, processed, arrival)


def _with_row_hash(df: DataFrame) -> DataFrame:
    null_flags = [F.col(name).isNull() for name in df.columns]
    return df.withColumn(_ROW_HASH, F.xxhash64(*df.columns, *null_flags))


def build_row_receipts(df: DataFrame, *columns: str) -> DataFrame:
    """Build one receipt per row, for deliveries that may arrive in multiple parts."""
    return _with_row_hash(df).select(*columns, _ROW_HASH)


def filter_unprocessed_rows(
    df: DataFrame, arrival: Sequence[str], *tables: Table
) -> DataFrame:
    """Return rows with no receipt from ``build_row_receipts``; duplicates of processed rows are dropped."""
    return filter_unprocessed_deliveries(
        _with_row_hash(df), [*arrival, _ROW_HASH], *tables
    ).drop(_ROW_HASH)


def filter_new_runs(deliveries: DataFrame, table: Table) -> DataFrame:
    """Return rows from runs newer than the last run recorded by ``table``."""
    last_run = table.mark(LAST_RUN)
    if last_run is None:
        return deliveries
    return deliveries.filter(F.col(RUN_AT_COL) > F.timestamp_micros(F.lit(last_run)))


def get_late_run_quarantine(table: Table) -> Table:
    """Return the quarantine for rows that arrive after ``table`` recorded their run or a later one."""
    return Table(table.spark, f"{table.path}/late_runs")


def quarantine_late_runs(deliveries: DataFrame, table: Table) -> None:
    """Quarantine the unprocessed, late-arriving rows that ``filter_new_runs`` skips.

    Intended for history tables, which record the state as of each run and cannot be backfilled.
    """
    last_run = table.mark(LAST_RUN)
    if last_run is None:
        return
    quarantine = get_late_run_quarantine(table)
    skipped_rows = deliveries.filter(
        F.col(RUN_AT_COL) <= F.timestamp_micros(F.lit(last_run))
    )
    with cached(
        filter_unprocessed_rows(skipped_rows, [RUN_AT_COL], table, quarantine)
    ) as late_rows:
        if late_count := late_rows.count():
            log.warning(
                "%d rows came too late for their run; see %s",
                late_count,
                quarantine.path,
            )
            quarantine.append(
                late_rows, receipts=build_row_receipts(late_rows, RUN_AT_COL)
            )
