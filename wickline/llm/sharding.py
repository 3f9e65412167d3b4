"""Split a corpus into ordered, size-balanced shards by histogram sort (Kalé and Krishnan, 1993).

Sample-based range partitioning balances rows rather than bytes and is nondeterministic. Instead,
each pass here counts the exact bytes between candidate boundaries (probes), using only keys and
sizes. If no boundary is within tolerance of a target, the interval containing that target is
refined with more probes. The texts are then shuffled once, directly to their final partition.
"""

import math
from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from wickline.llm.documents import get_unique_column_name
from wickline.runtime import materialize, get_shuffle_partitions

# A sort key is 32 hex digits: the caller's 64-bit key followed by a 64-bit tiebreaker.
_TIE_BITS = 64
_AFTER_ALL_KEYS = "G"
_PROBES_PER_TARGET = 32
# Boundaries within a shard only balance task load, so a quarter of a task's bytes is close enough.
_TASK_TOLERANCE = 0.25


@dataclass(frozen=True)
class Splitter:
    """A range boundary: the range's smallest sort key and the number of rows before it."""

    key: str
    rows_below: int


def stored_size(text: Column) -> Column:
    """Return the UTF-8 byte length of a text (0 for null) plus one terminator byte."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _sort_key(key: Column) -> Column:
    unsigned_key = F.coalesce(key.cast("long").bitwiseXOR(-(1 << 63)), F.lit(0))
    key_parts = unsigned_key, F.xxhash64("doc_id", "text")
    return F.concat(*(F.lpad(F.hex(part), 16, "0") for part in key_parts))


def _interval_number(sort_key: Column, boundaries: list[str]) -> Column:
    """Return each key's interval index: the number of sorted ``boundaries`` at or below it."""
    edges = np.array(boundaries, dtype="S32")

    @F.arrow_udf("int")
    def find_interval(keys: pa.Array) -> pa.Array:
        keys = keys.to_numpy(zero_copy_only=False).astype("S32")
        return pa.array(np.searchsorted(edges, keys, side="right"), pa.int32())

    return find_interval(sort_key)


def _histogram(sizes_df: DataFrame, probes: set[str]) -> list[Row]:
    """Return the key range, bytes and row count of each non-empty probe interval, in key order."""
    group_cols = [_interval_number(F.col("key"), sorted(probes))] if probes else []
    histogram_df = sizes_df.groupBy(*group_cols).agg(
        F.min("key").alias("first"),
        F.max("key").alias("last"),
        F.sum("size").alias("bytes"),
        F.count("*").alias("rows"),
    )
    return sorted(
        histogram_df.filter("rows > 0").collect(), key=lambda interval: interval.first
    )


def _probes_inside(interval: Row, n_probes: int) -> set[str]:
    """Return evenly spaced probes, splitting ties only if the interval contains no other key."""
    first, last = int(interval.first, 16), int(interval.last, 16)
    shift = _TIE_BITS if first >> _TIE_BITS != last >> _TIE_BITS else 0
    first, last = first >> shift, last >> shift
    probes = (last - (last - first) * step // n_probes for step in range(n_probes))
    return {f"{probe << shift:032X}" for probe in probes}


def find_splitters(
    sizes_df: DataFrame, targets: list[tuple[float, float]]
) -> list[Splitter]:
    """Find a splitter for each (fraction, tolerance) target, both relative to the total bytes.

    Each splitter has that fraction of the bytes below it, within the tolerance. If one row spans
    the whole tolerance range, its nearer edge is used. Each pass collects at most
    ``_PROBES_PER_TARGET + 2`` intervals per target, regardless of corpus size.
    """
    probes: set[str] = set()
    while True:
        intervals = _histogram(sizes_df, probes)
        edges = [interval.first for interval in intervals] + [_AFTER_ALL_KEYS]
        bytes_below = list(
            accumulate((interval.bytes for interval in intervals), initial=0)
        )
        rows_below = list(
            accumulate((interval.rows for interval in intervals), initial=0)
        )
        if not intervals:
            return [Splitter(_AFTER_ALL_KEYS, 0)] * len(targets)
        splitters = []
        probes = set()
        unmet_counts = Counter()
        for fraction, tolerance in targets:
            target = fraction * bytes_below[-1]
            idx = bisect_right(bytes_below, target) - 1
            error, nearest = min(
                (abs(bytes_below[i] - target), i) for i in (idx, idx + 1)
            )
            splitters.append(Splitter(edges[nearest], rows_below[nearest]))
            probes.update(edges[idx : idx + 2])
            if (
                error > tolerance * bytes_below[-1]
                and intervals[idx].first != intervals[idx].last
            ):
                unmet_counts[idx] += 1
        if not unmet_counts:
            return splitters
        for idx, count in unmet_counts.items():
            probes |= _probes_inside(intervals[idx], count * _PROBES_PER_TARGET)


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    key: Column | None = None,
    tolerance: float = 0.01,
) -> DataFrame:
    """Sort ``docs`` by the integer ``key`` into ``n_shards`` shards balanced by ``stored_size``.

    Adds ``shard`` and ``slot``, the consecutive zero-based position within the shard. Each shard is
    within ``tolerance`` of the mean size, or within one document if that is larger. The default key
    is a hash of id and text, which gives a pseudorandom order. The same hash breaks ties, and equal
    keys are split across shards only when needed to meet the tolerance. Large shards are sorted by
    multiple tasks.

    Null keys sort first. A null or empty text has size 1. Rows with the same key, id and text get
    adjacent slots in one shard and count as one document for balancing. With fewer documents than
    shards, some shards are empty. Added columns overwrite existing columns of the same name, and
    empty input produces an empty result.
    """
    if n_shards < 1 or tolerance < 0:
        raise ValueError("there must be at least one shard, and no negative tolerance")
    sort_key = _sort_key(F.xxhash64("doc_id", "text") if key is None else key)
    sizes_df = docs.select(
        sort_key.alias("key"), stored_size(F.col("text")).alias("size")
    )
    tasks_per_shard = math.ceil(get_shuffle_partitions(docs.sparkSession) / n_shards)
    n_tasks = n_shards * tasks_per_shard
    targets = [
        (
            i / n_tasks,
            (
                _TASK_TOLERANCE / n_tasks
                if i % tasks_per_shard
                else tolerance / n_shards / 2
            ),
        )
        for i in range(1, n_tasks)
    ]
    splitters = find_splitters(materialize(sizes_df, "shard-sizes"), targets)
    rows_below = [0, *(splitter.rows_below for splitter in splitters)]
    slot_offsets = [
        rows_below[i] - rows_below[i - i % tasks_per_shard] for i in range(n_tasks)
    ]

    order_col = get_unique_column_name(docs, "_order")
    task_col = get_unique_column_name(docs, "_task")
    row_num = F.row_number().over(
        Window.partitionBy("shard", task_col).orderBy(order_col)
    )
    return (
        docs.withColumn(order_col, sort_key)
        .withColumn(
            task_col, _interval_number(F.col(order_col), [s.key for s in splitters])
        )
        .repartitionById(n_tasks, task_col)
        .withColumn("shard", F.floor(F.col(task_col) / tasks_per_shard).cast("int"))
        .withColumn(
            "slot",
            F.lit(np.array(slot_offsets, np.int64))[F.col(task_col)] + row_num - 1,
        )
        .drop(order_col, task_col)
    )


def write_shards(
    docs: DataFrame, output_dir: str, n_shards: int, **options
) -> DataFrame:
    """Shard ``docs``, write them to a new directory as ``shard=N`` Parquet, and read them back."""
    sharded_df = assign_shards(docs, n_shards, **options)
    sharded_df.write.partitionBy("shard").parquet(output_dir)
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)
