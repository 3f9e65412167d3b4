"""Test that weighted fair queueing is deterministic and meets source targets in every prefix."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    make_edge_case_documents,
    make_text,
    count_text_shuffles,
)
from tests.support import collect_records, values
from wickline.llm import queries
from wickline.llm.mixing import plan_mix, list_sources, allocate_source_budgets


def make_corpus(doc_counts):
    rng = random.Random(4)
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return [
        (i, make_text(rng.randint(1, 20), i), "en", source)
        for i, source in enumerate(sources)
    ]


def test_redistributes_budget_from_exhausted_sources():
    sizes = {"a": 10, "b": 60, None: 500, "d": 9}
    weights = {"a": 3, "b": 1, None: 2}
    assert allocate_source_budgets(sizes, weights, 30, 2) == {
        "a": 15,
        "b": 5,
        None: 10,
        "d": 0,
    }
    assert allocate_source_budgets(sizes, weights, 320, 2) == {
        "a": 20,
        "b": 100,
        None: 200,
        "d": 0,
    }
    assert allocate_source_budgets(sizes, weights, 600, 2) == {
        "a": 20,
        "b": 120,
        None: 460,
        "d": 0,
    }
    assert allocate_source_budgets(sizes, weights, 9000, 2) == {
        "a": 20,
        "b": 120,
        None: 1000,
        "d": 0,
    }


def test_schedule_is_ordered_by_finish_time_and_truncated_at_budget(spark):
    rows = make_corpus({"hot": 600, "b": 150, None: 10, "unused": 20})
    weights = {"hot": 2, "b": 1, None: 3}
    sizes = {doc_id: len(text.split()) for doc_id, text, *_ in rows}
    budget = 1.2 * sum(sizes.values())
    mix = plan_mix(documents(spark, rows), weights, budget_share=1.2, max_epochs=2)
    schedule_df = mix.schedule.select(
        "mix_offset", "finish_time", "epoch", "key.doc_id"
    )
    offsets, finish_times, epochs, doc_ids = zip(
        *values(schedule_df, *schedule_df.columns)
    )

    assert list(finish_times) == sorted(finish_times)
    *expected_offsets, total_words = accumulate(
        (sizes[doc_id] for doc_id in doc_ids), initial=0
    )
    assert list(offsets) == expected_offsets
    assert budget - 20 < total_words <= budget
    words_by_source = Counter()
    sample_counts = Counter()
    for doc_id, finish_time, epoch in zip(doc_ids, finish_times, epochs):
        source = rows[doc_id][3]
        words_by_source[source] += sizes[doc_id]
        assert finish_time == words_by_source[source] / weights[source]
        assert epoch == sample_counts[doc_id]
        sample_counts[doc_id] += 1
    hot_doc_ids = [doc_id for doc_id in doc_ids if doc_id < 600][:600]
    assert hot_doc_ids != sorted(hot_doc_ids) == list(range(600))

    for row in collect_records(mix.report()):
        assert row["taken"] == sample_counts[row["doc_id"]] * sizes[row["doc_id"]]
        assert words_by_source[row["source"]] == pytest.approx(row["target"], abs=20)
    assert Counter(values(mix.documents(), "doc_id")) == sample_counts
    assert count_text_shuffles(mix.documents()) == 1


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = documents(spark, make_corpus({"a": 60, "b": 60}))

    def get_sampled_sizes(df, seed):
        mix = plan_mix(df, {"a": 1, "b": 1}, budget_share=0.5, seed=seed)
        return values(mix.report(), "doc_id", "taken")

    assert (
        get_sampled_sizes(docs.coalesce(1), 0)
        == get_sampled_sizes(docs.repartition(5), 0)
        != get_sampled_sizes(docs, 1)
    )


def test_sources_are_in_code_point_order_with_null_last(spark):
    names = ["B", "a10", "a2", "é", "￿", "\U0001f600", None]
    docs = documents(spark, [(1, "x", None, name) for name in reversed(names)])
    assert list_sources(docs) == names


def test_source_totals_are_within_one_document_of_target_on_sample_data(
    spark, sample_dir
):
    report = queries.source_mix(spark, sample_dir).toPandas()
    assert (report.taken <= 2 * report["size"]).all()
    source_stats = report.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * report["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"]
    ).all()


def test_full_budget_samples_every_edge_case_row_twice(spark):
    docs = make_edge_case_documents(spark).withColumn(
        "lang", F.create_map(F.lit("a"), F.col("doc_id"))
    )
    result = collect_records(
        plan_mix(docs, {None: 1}, budget_share=2, max_epochs=2).documents()
    )
    assert_preserves_columns(result, docs, ("epoch", "mix_offset"))
    assert values(result, "doc_id", "text") == values(
        collect_records(docs) * 2, "doc_id", "text"
    )
