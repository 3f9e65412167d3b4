"""Tests that histogram sort yields ordered, contiguous, size-balanced shards for any sort key."""

import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    make_edge_case_documents,
    stored,
)
from tests.support import get_executed_plan, collect_records, values
from wickline.llm import queries
from wickline.llm.sharding import assign_shards, write_shards


def get_byte_size(text):
    return len((text or "").encode()) + 1


def assert_contiguous_slots(result):
    assignments = values(result, "shard", "slot")
    counts = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


@pytest.mark.parametrize(
    "key", ["doc_id", "if(doc_id % 3 = 0, NULL, pow(-1.02, doc_id))", "xxhash64(text)"]
)
def test_shards_are_ordered_and_balanced_despite_duplicates(spark, key):
    rng = random.Random(5)
    rows = [
        (i, "é" * rng.randrange(20) + str(i) if i % 3 else "c" * 30)
        for i in range(2000)
    ]
    docs = documents(spark, rows).withColumn("by", F.expr(key).cast("long"))
    result = collect_records(assign_shards(docs, 5, key=F.col("by"), tolerance=0.01))
    assert_contiguous_slots(result)
    keys = [
        (sort_key is not None, sort_key)
        for _, _, sort_key in values(result, "shard", "slot", "by")
    ]
    assert keys == sorted(keys) and len(keys) == len(rows)
    mean_bytes = sum(get_byte_size(text) for _, text in rows) / 5
    for shard in range(5):
        shard_bytes = sum(
            get_byte_size(row["text"]) for row in result if row["shard"] == shard
        )
        assert shard_bytes == pytest.approx(mean_bytes, rel=0.01)


def test_sharding_shuffles_once_and_is_independent_of_partitioning(spark):
    def build_sharded_df(num_partitions):
        docs = spark.range(500, numPartitions=num_partitions)
        return assign_shards(
            docs.selectExpr("id AS doc_id", "string(id) AS text"), 3, tolerance=0
        )

    assert get_executed_plan(build_sharded_df(2)).count("Exchange") == 1
    columns = "doc_id", "shard", "slot"
    assert values(build_sharded_df(1), *columns) == values(
        build_sharded_df(4), *columns
    )


def test_sample_documents_round_trip(spark, sample_dir):
    result = collect_records(queries.balanced_shards(spark, sample_dir))
    assert_contiguous_slots(result)
    assert values(result, "doc_id", "size", "text_crc32") == [
        (doc_id, get_byte_size(text), zlib.crc32(text.encode()))
        for doc_id, text in values(stored(sample_dir, "documents"), "doc_id", "text")
    ]
    assert set(values(result, "shard")) == set(range(16))


@pytest.mark.parametrize("shards", [1, 20])
def test_handles_edge_case_rows(spark, tmp_path, shards):
    docs = make_edge_case_documents(spark)
    result = collect_records(write_shards(docs, str(tmp_path / "shards"), shards))
    assert_preserves_columns(result, docs, ("shard", "slot"))
    assert_contiguous_slots(result)
    assert values(result, "doc_id", "text") == values(docs, "doc_id", "text")
