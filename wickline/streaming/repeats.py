"""Trade deduplication across micro-batches, backed by a ledger table of processed trade keys."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from wickline.runtime import cached
from wickline.schemas import PAIR_COL
from wickline.sources.table import Table
from wickline.streaming.batches import MicroBatch

_LEDGER_COLUMNS = ["trade_id", "received_at", PAIR_COL]


@contextmanager
def first_sightings(
    batch: MicroBatch, trades: DataFrame, ledger: Table
) -> Iterator[DataFrame]:
    """Yield deduplicated trades not yet in ``ledger``, and append their keys if the block succeeds.

    Unlike watermark-based deduplication, this is exact for any arrival order and keeps no state
    in memory. Duplicates share the original ``received_at`` timestamp, so only the ledger's date
    partitions that occur in ``batch`` are read.
    """
    ledger.create_if_absent(trades.select(_LEDGER_COLUMNS).schema)
    seen_keys = ledger.read(ledger.partitions_of(batch.rows))
    deduplicated = trades.dropDuplicates(_LEDGER_COLUMNS)
    with cached(
        deduplicated.join(seen_keys, _LEDGER_COLUMNS, "left_anti")
    ) as new_trades:
        yield new_trades
        batch.append(ledger, new_trades.select(_LEDGER_COLUMNS))
