"""Jobs that load the daily and hourly bar tables from raw responses and staged files.

Each response or file goes to exactly one table (a bar table or the quarantine), which commits a
receipt for it along with its rows. Reruns therefore parse only new input, and an interruption at
any step leaves no partial writes.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.utc import subtract_clamped, get_min_timestamp, timestamp_lit
from wickline.jobs.extracts import refused_files, stage_and_reload
from wickline.jobs.maintenance import insert_deliveries, upsert_deliveries
from wickline.jobs.receipts import filter_unprocessed_deliveries
from wickline.operators import merge
from wickline.operators.keyed import semi_join
from wickline.operators.selection import LOOKBACK_DAYS, extract_requested_history
from wickline.runtime import cached, run_concurrently
from wickline.schemas import BAR_SCHEMA, PAIR_COL, PERIOD_START_COL
from wickline.sources import staged_files
from wickline.sources.csv_stage import CsvStage
from wickline.sources.partitioning import partition_by_day, partition_by_month
from wickline.sources.responses import (
    ARRIVAL_ORDER,
    parse_responses,
    filter_unusable_responses,
    filter_usable_responses,
)
from wickline.sources.table import Table

log = logging.getLogger(__name__)


def daily_table(spark: SparkSession, path: str) -> Table:
    """Return a table of daily bars, partitioned by month."""
    return Table(spark, path, partition_by_month())


def hourly_table(spark: SparkSession, path: str) -> Table:
    """Return a table of hourly bars, partitioned by day."""
    return Table(spark, path, partition_by_day())


def get_response_quarantine(table: Table) -> Table:
    """Return the quarantine for ``table``, holding rejected and empty responses and their outcomes."""
    return Table(table.spark, f"{table.path}/quarantine")


@contextmanager
def _materialize_parsed(parsed: DataFrame, verdict: str) -> Iterator[DataFrame]:
    """Cache ``parsed`` before concurrent steps read it, and log counts by the ``verdict`` column."""
    with cached(parsed):
        counts = dict(parsed.groupBy(verdict).count().collect())
        log.info("new deliveries by %s: %s", verdict, counts)
        yield parsed


def _append_to_quarantine(
    quarantine: Table, df: DataFrame, arrival: Sequence[str]
) -> None:
    quarantine.append(df, receipts=df.select(*arrival))


def _load_responses(
    responses: DataFrame, table: Table, load_fn: Callable[[DataFrame], None]
) -> None:
    """Parse new responses once, pass those with bars to ``load_fn`` and quarantine the rest."""
    quarantine = get_response_quarantine(table.create_if_absent(BAR_SCHEMA))
    pending = filter_unprocessed_deliveries(responses, ARRIVAL_ORDER, table, quarantine)
    with _materialize_parsed(parse_responses(pending), "outcome") as parsed:
        run_concurrently(
            table.spark,
            lambda: load_fn(filter_usable_responses(parsed)),
            lambda: _append_to_quarantine(
                quarantine, filter_unusable_responses(parsed), ARRIVAL_ORDER
            ),
        )


def load_history(
    responses: DataFrame,
    table: Table,
    lookback_days: int = LOOKBACK_DAYS,
    **labels: str,
) -> Table:
    """Insert daily bars from history responses whose pair and day are not yet in the table.

    The load is insert-only, so corrections are ignored. Each response repeats years of existing
    bars; these are dropped first, so only new bars pass through the compressed CSV stage.
    The response timestamp, response ID and ``labels`` are stored if the table has those columns.
    """
    stage = CsvStage(
        table.spark,
        f"{table.path}/stage",
        compressed=True,
        date_only=[PERIOD_START_COL],
    )

    def insert_new_bars(usable_responses: DataFrame) -> None:
        bars = extract_requested_history(usable_responses, lookback_days)
        existing = table.read(table.partitions_of(bars))
        new_bars = merge.get_new_deliveries(
            semi_join(existing, usable_responses, [PAIR_COL]), bars, ARRIVAL_ORDER
        )
        labelled = new_bars.withColumns(
            {name: F.lit(label) for name, label in labels.items()}
        )
        staged = stage_and_reload(stage, labelled.select(existing.columns))
        table.append(staged, receipts=usable_responses.select(*ARRIVAL_ORDER))

    _load_responses(responses, table, insert_new_bars)
    return table


def refresh_latest(
    responses: DataFrame,
    table: Table,
    purge: timedelta | None = merge.PROVISIONAL_PERIOD,
) -> Table:
    """Upsert the hourly bars from each poll, replacing overlapping bars of the same pair.

    A poll first deletes its pair's bars within the ``purge`` window, as they may be incomplete.
    Purged bars are lost unless redelivered; ``purge=None`` disables purging. Rejected and empty
    polls change no bars. Polls may arrive out of order: each receipt stores the poll's bars, so
    newer polls that were already applied can be replayed after a late-arriving one.
    """
    stage = CsvStage(table.spark, f"{table.path}/stage")

    def apply_polls(polls: DataFrame) -> None:
        min_fetched_at = get_min_timestamp(polls, "fetched_at")
        if min_fetched_at is None:
            log.warning("no new poll has any bars; %s stays as it is", table.path)
            return
        polls = receipts = polls.select(*ARRIVAL_ORDER, PAIR_COL, "bars")
        if (applied_polls := table.receipts(receipts.schema)) is not None:
            recent_polls = applied_polls.filter(
                F.col("fetched_at") >= timestamp_lit(min_fetched_at)
            )
            if not recent_polls.isEmpty():
                polls = polls.unionByName(
                    merge.find_polls_to_replay(recent_polls, polls)
                )
        batch = stage_and_reload(stage, merge.replay_polls(polls, purge))
        affected_partitions = table.partitions_of(batch)
        if purge is None:
            existing = table.read(affected_partitions)
        else:
            affected_partitions |= table.partitions_since(
                subtract_clamped(min_fetched_at, purge)
            )
            existing = merge.purge_polled_pairs(
                table.read(affected_partitions), polls, purge
            )
        merged = merge.upsert_batch(existing, batch)
        table.rewrite(affected_partitions, merged, receipts=receipts)

    _load_responses(responses, table, apply_polls)
    return table


def load_staged_files(
    files: DataFrame, daily: Table, hourly: Table, quarantine: Table
) -> None:
    """Insert new bars from staged daily files and upsert hourly ones, atomically per file.

    Files with an invalid line or an unknown feed go to ``quarantine`` with a rejection reason.
    """
    daily.create_if_absent(BAR_SCHEMA)
    hourly.create_if_absent(BAR_SCHEMA)
    pending = filter_unprocessed_deliveries(
        files, staged_files.ARRIVAL, daily, hourly, quarantine
    )
    feed = F.col("feed")
    reason = F.when(feed.isin("daily", "hourly"), staged_files.rejection_reason())

    with _materialize_parsed(staged_files.parse_files(pending), "status") as parsed:
        daily_bars = staged_files.file_bars(parsed.filter(feed == "daily"))
        hourly_bars = staged_files.file_bars(parsed.filter(feed == "hourly"))
        rejected = refused_files(parsed, reason.otherwise("unknown_feed"))
        run_concurrently(
            daily.spark,
            lambda: insert_deliveries(daily, daily_bars, staged_files.ARRIVAL),
            lambda: upsert_deliveries(hourly, hourly_bars, staged_files.ARRIVAL),
            lambda: _append_to_quarantine(quarantine, rejected, staged_files.ARRIVAL),
        )
