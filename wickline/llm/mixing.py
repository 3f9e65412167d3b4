"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, repeated once per allowed epoch. A
document's virtual finish time is the cumulative word count of its queue, including itself, divided
by the source's weight. Sorting all queues by finish time interleaves them so that *every* prefix of
the mix approximates the weights. An exhausted source's share is redistributed to the others, and
the mix is truncated at the budget. Only ids and sizes are sorted; texts are joined back at the end.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from wickline.llm.arrays import word_count
from wickline.llm.documents import (
    build_document_key,
    shuffle_join,
    get_unique_column_name,
    with_struct_fields,
)
from wickline.runtime import materialize

# Weights are configured per source and broadcast. Group finer-grained sources before mixing.
MAX_SOURCES = 100_000

Source = str | None


def _collect_sorted_by_source(df: DataFrame) -> list[Row]:
    rows = df.orderBy(F.col("source").asc_nulls_last()).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"cannot weigh more than {MAX_SOURCES} sources")
    return rows


def list_sources(docs: DataFrame) -> list[Source]:
    """Return the distinct sources in code point order, nulls last."""
    return [
        row.source
        for row in _collect_sorted_by_source(docs.select("source").distinct())
    ]


def allocate_source_budgets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: int,
) -> dict[Source, float]:
    """Allocate ``budget`` by weight, redistributing any source's shortfall to the others."""
    positive_weights = {
        name: Fraction(weights[name]) for name in sizes if weights.get(name, 0) > 0
    }
    targets = dict.fromkeys(sizes, 0.0)
    remaining_budget = Fraction(budget)
    remaining_weight = sum(positive_weights.values())
    for name in sorted(
        positive_weights, key=lambda name: sizes[name] / positive_weights[name]
    ):
        target = min(
            remaining_budget * positive_weights[name] / remaining_weight,
            max_epochs * sizes[name],
        )
        targets[name] = float(target)
        remaining_budget -= target
        remaining_weight -= positive_weights[name]
    return targets


def with_cumulative_size(
    df: DataFrame, order_by: list[str], output_column: str
) -> DataFrame:
    """Add a global running total of ``size``, including the current row, in ``order_by`` order.

    Rows are range-partitioned, and each partition adds its local running total to the sum of the
    preceding partitions. The partitioned rows are materialized because Spark resamples range
    boundaries on every action. Only one total per partition is gathered and broadcast.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    running_window = Window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    partition_totals = partitioned.groupBy("range").agg(F.sum("size").alias("size"))
    preceding_total = F.sum("size").over(running_window.orderBy("range")) - F.col(
        "size"
    )
    offsets = partition_totals.select("range", preceding_total.alias("before"))
    local_total = F.sum("size").over(
        running_window.partitionBy("range").orderBy(*order_by)
    )
    joined = partitioned.join(F.broadcast(offsets), "range")
    return joined.withColumn(output_column, F.col("before") + local_total).drop(
        "range", "before"
    )


def _row_key(docs: DataFrame) -> Column:
    """Build a key that matches only for rows that are equal in every column."""
    other_columns = [
        F.col(f"`{name.replace('`', '``')}`") for name in docs.drop("text").columns
    ]
    return build_document_key(F.xxhash64("text", F.to_json(F.struct(*other_columns))))


@dataclass(frozen=True)
class MixPlan:
    """A planned mix of ``docs``.

    ``sized`` has one row per input row, identified by ``row``. ``schedule`` has one row for each
    time a document is sampled, with its ``epoch`` and its word offset in the mix, ``mix_offset``.
    """

    docs: DataFrame
    sized: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return each input row's doc_id, size, source_size, target, taken, copies and source.

        ``taken`` is the number of words the row contributes to the mix.
        """
        counts = self.schedule.groupBy("row").agg(F.count("*").alias("copies"))
        joined = shuffle_join(self.sized, counts, "row", "left").fillna({"copies": 0})
        sampled_words = (F.col("size") * F.col("copies")).alias("taken")
        return joined.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "copies",
            "source",
        )

    def documents(self, *, positions: bool = True) -> DataFrame:
        """Return each input row once for every time it is sampled.

        If ``positions`` is true, add ``epoch`` and ``mix_offset``, which gives the training order.
        """
        key_column = get_unique_column_name(self.docs, "_key")
        position_column = get_unique_column_name(self.docs, "_place")
        mix_positions = self.schedule.select(
            F.col("key").alias(key_column),
            F.struct("epoch", "mix_offset").alias(position_column),
        )
        unique_docs = self.docs.withColumn(
            key_column, _row_key(self.docs)
        ).dropDuplicates([key_column])
        mixed = shuffle_join(unique_docs, mix_positions, key_column)
        return (
            with_struct_fields(mixed, F.col(position_column)) if positions else mixed
        ).drop(key_column, position_column)


def _build_source_table(
    docs: DataFrame,
    sizes: dict[Source, int],
    weights: Mapping[Source, float],
    targets: dict[Source, float],
) -> DataFrame:
    """Build a lookup table of each source's queue index, size, weight, target and word offset."""
    queued_sizes = (
        size if weights.get(name, 0) > 0 else 0 for name, size in sizes.items()
    )
    offsets = accumulate(queued_sizes, initial=0)
    sources = [
        {
            "name": name,
            "queue": queue_index,
            "source_size": size,
            "words_before": words_before,
            "weight": float(weights.get(name, 0)),
            "target": targets[name],
        }
        for queue_index, ((name, size), words_before) in enumerate(
            zip(sizes.items(), offsets)
        )
    ]
    fields = (
        "name string, queue int, source_size long, words_before long, weight double"
    )
    parsed = F.from_json(
        F.lit(json.dumps(sources)), f"array<struct<{fields}, target double>>"
    )
    return docs.sparkSession.range(1, numPartitions=1).select(F.inline(parsed))


def plan_mix(
    docs: DataFrame,
    weights: Mapping[Source, float],
    *,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the total word count, using ``weights`` per ``source``.

    Documents are sampled whole and at most ``max_epochs`` times, so each source is within about one
    document of its target, and the mix never exceeds the budget. The result is deterministic for
    the same rows and ``seed``, regardless of partitioning; source name breaks ties in finish time.

    A null source maps to ``None``. Sources without a positive weight are excluded. Null and empty
    texts have size 0 and are queued normally, as are rows with null or duplicate ids.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "the budget must not be negative, and there must be at least one epoch"
        )
    doc_sizes = docs.select(
        _row_key(docs).alias("key"),
        "source",
        word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        F.monotonically_increasing_id().alias("row"),
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    totals = _collect_sorted_by_source(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("size"))
    )
    source_sizes = {row.source: row.size for row in totals}
    budget = budget_share * sum(source_sizes.values())
    targets = allocate_source_budgets(source_sizes, weights, budget, max_epochs)
    sources = F.broadcast(_build_source_table(docs, source_sizes, weights, targets))
    doc_sizes = doc_sizes.join(sources, F.col("source").eqNullSafe(F.col("name")))

    queued = (
        doc_sizes.filter(F.col("weight") > 0)
        .select("key", "size", "draw", "row", "queue", "words_before", "weight")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn("draw", F.xxhash64("draw", "epoch"))
    )
    queue_order = ["queue", "epoch", "draw", "key", "row"]
    words_in_queue = F.col("words_queued") - max_epochs * F.col("words_before")
    finish_times = with_cumulative_size(queued, queue_order, "words_queued").select(
        (words_in_queue / F.col("weight")).alias("finish_time"), *queue_order, "size"
    )
    interleaved = with_cumulative_size(
        finish_times, ["finish_time", *queue_order], "words_mixed"
    )
    offset = (F.col("words_mixed") - F.col("size")).alias("mix_offset")
    sampled = interleaved.filter(F.col("words_mixed") <= budget)
    return MixPlan(
        docs, doc_sizes, sampled.select("key", "row", "epoch", "finish_time", offset)
    )
