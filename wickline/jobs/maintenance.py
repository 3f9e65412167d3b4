"""Table maintenance operations: merge, upsert, purge, correct and repair.

Each change is committed atomically, and reads and rewrites only the affected partitions.
This requires the table's partition column to be part of the key.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions.utc import (
    DAY,
    subtract_clamped,
    get_min_timestamp,
    timestamp_lit,
)
from wickline.jobs.receipts import build_row_receipts, filter_unprocessed_rows
from wickline.operators import merge
from wickline.operators.audits import with_rejection_reason
from wickline.operators.keyed import anti_join, all_not_null
from wickline.operators.repair import with_removal_reason
from wickline.runtime import cached, scratch_tables
from wickline.schemas import BAR_KEY
from wickline.sources.table import Table


def insert_deliveries(
    table: Table, deliveries: DataFrame, arrival: Sequence[str]
) -> Table:
    """Insert bars with new keys in delivery order, without updating existing rows.

    Rows with the same ``arrival`` values form a delivery. Late deliveries and later parts of a
    partial delivery still insert any keys that are missing when they arrive.
    """
    pending = filter_unprocessed_rows(deliveries, arrival, table)
    existing = table.read(table.partitions_of(pending))
    new_bars = merge.get_new_deliveries(existing, pending, arrival).select(
        existing.columns
    )
    return table.append(new_bars, receipts=build_row_receipts(pending, *arrival))


def upsert_deliveries(
    table: Table,
    deliveries: DataFrame,
    arrival: Sequence[str],
    key: Sequence[str] = BAR_KEY,
) -> Table:
    """Upsert each delivery in order by deleting matching keys and inserting all of its rows.

    Rows with the same ``arrival`` values form a delivery. Deliveries may arrive out of order or in
    parts: each key ends up with the rows from the latest delivery that contains it.
    """
    pending = filter_unprocessed_rows(deliveries, arrival, table)
    receipts = build_row_receipts(pending, *arrival, *key)
    updates = pending
    inserts = merge.get_latest_deliveries(pending, arrival, key)
    if (existing_receipts := table.receipts(receipts.schema)) is not None:
        recent_receipts = existing_receipts.filter(
            F.col(arrival[0]) >= timestamp_lit(get_min_timestamp(pending, arrival[0]))
        )
        updates, inserts = merge.split_updates_and_inserts(
            inserts, recent_receipts, arrival, key
        )
    affected_partitions = table.partitions_of(pending)
    unchanged = anti_join(table.read(affected_partitions), updates, key)
    return table.rewrite(
        affected_partitions,
        unchanged.unionByName(inserts.select(unchanged.columns)),
        receipts=receipts,
    )


def upsert(
    table: Table, batch: DataFrame, key: Sequence[str], **commit_metadata: Any
) -> Table:
    """Upsert ``batch`` into ``table``, replacing all existing rows that match on ``key``."""
    if not table.exists():
        return table.replace(batch, **commit_metadata)
    with cached(batch):
        affected_partitions = table.partitions_of(batch)
        if affected_partitions or commit_metadata:
            merged = merge.upsert_batch(table.read(affected_partitions), batch, key)
            table.rewrite(affected_partitions, merged, **commit_metadata)
    return table


@contextmanager
def improving(
    table: Table, batch: DataFrame, key: Sequence[str], rank: Column
) -> Iterator[DataFrame]:
    """Yield the ``batch`` rows that ``upsert_by_rank`` would write, and commit them on success."""
    existing = table.read(table.partitions_of(batch))
    with cached(
        merge.select_ranked_upserts(existing, batch, key, rank)
    ) as flagged_upserts:
        upserts = flagged_upserts.drop("displaces")
        upsert_count, update_count = flagged_upserts.agg(
            F.count("*"), F.count_if("displaces")
        ).first()
        yield upserts
        if update_count:
            stale_partitions = table.partitions_of(flagged_upserts.filter("displaces"))
            table.rewrite(
                stale_partitions,
                merge.upsert_batch(table.read(stale_partitions), upserts, key),
            )
        elif upsert_count:
            table.append(upserts)


def upsert_by_rank(
    table: Table, batch: DataFrame, key: Sequence[str], rank: Column
) -> Table:
    """Keep the highest-ranked row per key across ``table`` and ``batch``.

    The operation is idempotent and independent of batch order. New keys are appended; a
    partition is rewritten only if one of its rows is replaced.
    """
    with improving(table, batch, key, rank):
        return table


def purge_recent(
    table: Table, as_of: datetime, lookback: timedelta = merge.PROVISIONAL_PERIOD
) -> Table:
    """Delete provisional bars, i.e. those that start at or after ``as_of - lookback``."""
    recent_partitions = table.partitions_since(subtract_clamped(as_of, lookback))
    return table.rewrite(
        recent_partitions,
        merge.purge_provisional(
            table.read(recent_partitions), timestamp_lit(as_of), lookback
        ),
    )


def refused_corrections(table: Table) -> Table:
    """Return the table of each bar's latest correction rejected by ``apply_corrections``, with its ``reason``."""
    return Table(table.spark, f"{table.path}/refused_corrections")


def apply_corrections(table: Table, runs: DataFrame) -> Table:
    """Update existing daily bars with source corrections, which the daily load ignores.

    Corrections that would degrade a bar's data quality are quarantined instead, so a pair that
    passes the checks continues to pass.
    """
    existing = table.read(table.partitions_of(runs))
    with scratch_tables(table.spark) as write_scratch:
        corrections = write_scratch(
            with_rejection_reason(
                merge.get_corrected_bars(existing, runs), existing, DAY
            ),
            "corrections",
        )
        upsert(
            refused_corrections(table),
            corrections.filter(all_not_null("reason")),
            BAR_KEY,
        )
        return upsert(
            table, corrections.filter(F.col("reason").isNull()).drop("reason"), BAR_KEY
        )


def repair_history(bars: DataFrame, target_table: Table, quarantine: Table) -> Table:
    """Overwrite ``target_table`` with the daily bars that pass the checks, and quarantine the rest.

    ``bars`` may be read from the target table itself. Rejected rows are quarantined before they
    are removed, and retrying a repair interrupted between the two writes does not duplicate them.
    """
    checkpoint_key = f"repair of {target_table.path}"
    version = target_table.version()
    with cached(with_removal_reason(bars)) as flagged_bars:
        if quarantine.mark(checkpoint_key) != version:
            quarantine.append(
                flagged_bars.filter(all_not_null("reason")),
                marks={checkpoint_key: version},
            )
        return target_table.replace(
            flagged_bars.filter(F.col("reason").isNull()).drop("reason")
        )
