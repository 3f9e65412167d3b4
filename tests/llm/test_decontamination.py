"""Test winnowing-based decontamination against a brute-force n-gram comparison."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    make_long_text,
    make_edge_case_documents,
    make_text,
    table,
    words,
)
from tests.support import collect_records, values
from wickline.llm.decontamination import drop_contaminated, mark_contamination, winnow

ADDED_COLUMNS = ("n_words", "n_hit", "hit_spans", "item_ids", "contaminated")


def normalize_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def assert_matches_brute_force(result, items):
    ids_by_ngram = {}
    for item_id, text in items:
        item_words = normalize_words(text)
        for i in range(max(len(item_words) - 9, 1) if item_words else 0):
            ids_by_ngram.setdefault(tuple(item_words[i : i + 10]), set()).add(item_id)
    for row in result:
        doc_words = normalize_words(row["text"])
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, ids_by_ngram)):
            for i in range(len(doc_words) - length + 1):
                if (ngram := tuple(doc_words[i : i + length])) in ids_by_ngram:
                    hit_positions.update(range(i, i + length))
                    matched_ids |= ids_by_ngram[ngram]
        assert {
            i for span in row["hit_spans"] for i in range(*span.values())
        } == hit_positions
        assert (row["n_words"], row["n_hit"]) == (len(doc_words), len(hit_positions))
        assert row["contaminated"] == bool(hit_positions)
        assert row["item_ids"] == sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("options", [{}, {"gram": 3, "max_broadcast_fingerprints": 0}])
def test_matches_brute_force_with_frequent_hash_ties(spark, options):
    rng = random.Random(2)

    def random_text(count):
        return "".join(
            rng.choice("aAab") + rng.choice([" ", ", ", "_"]) for _ in range(count)
        )

    items = [
        (i, random_text(count)) for i, count in enumerate([8, 9, 10, 11, 14, 25] * 2)
    ]
    docs = documents(spark, [(i, random_text(rng.randrange(60))) for i in range(200)])
    result = collect_records(
        mark_contamination(docs, table(spark, "benchmark", items), **options)
    )
    assert 20 < sum(row["contaminated"] for row in result) < 190
    assert_matches_brute_force(result, items)


def test_drops_ten_word_overlaps_and_keeps_nine_at_any_offset(spark):
    item_words = words(40, "item")
    rows = [
        (
            100 * length + i,
            " ".join([*words(i, i), *item_words[i : i + length], "end"]).upper(),
        )
        for length in (9, 10)
        for i in range(31)
    ]
    benchmark = table(spark, "benchmark", [(1, " ".join(item_words))])
    clean_df = drop_contaminated(documents(spark, rows), benchmark)
    assert values(clean_df, "doc_id") == list(range(900, 931))


def test_winnowing_selects_a_third_of_ngrams_and_covers_every_window(spark):
    docs = documents(spark, [(1, make_text(3000, 1))]).select(
        F.split("text", " ").alias("words")
    )
    (positions,) = docs.select(winnow(F.col("words"), 10, 6)).first()
    assert 900 < len(positions) < 1100
    assert max(curr - prev for prev, curr in zip([-1, *positions], positions)) <= 5


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    items = [
        (10, make_long_text()[-300:]),
        (9, make_long_text()[-200:]),
        (9, make_long_text()[:200]),
        (2, "日本語"),
        (None, make_text(30, "one")),
        (3, None),
        (4, "?!"),
        *[(5, make_text(12, "twice"))] * 2,
    ]
    docs = make_edge_case_documents(spark)
    result = collect_records(mark_contamination(docs, table(spark, "benchmark", items)))
    assert_preserves_columns(result, docs, ADDED_COLUMNS)
    assert len(result) == docs.count()
    assert sum(row["contaminated"] for row in result) == 7
    assert_matches_brute_force(result, items)
