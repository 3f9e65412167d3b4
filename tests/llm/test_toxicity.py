"""Tests that the subword model flags held-out toxic text and unseen misspellings, not clean text."""

import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    make_long_text,
    make_edge_case_documents,
    make_edge_case_rows,
    make_text,
    stored,
    table,
    write_tables,
)
from tests.support import collect_records, values
from wickline.llm import queries, samples, toxicity
from wickline.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    train,
)

# Synthetic insults, and misspellings of them that never appear in the training data.
INSULTS = ("zworvyx", "quojjywax")
MISSPELLINGS = ("ZWORVYXX!", "zworvy", "kwojjywax")


def make_labelled_texts(count):
    rng = random.Random(10)
    toxic_suffixes = [
        " ".join(rng.choices(INSULTS, k=2)) if i % 5 == 0 else "" for i in range(count)
    ]
    return [
        (i, f"{make_text(60, i)} {toxic_suffixes[i]}", int(i % 5 == 0))
        for i in range(count)
    ]


def trained_model():
    _, texts, labels = zip(*make_labelled_texts(300))
    return train(pa.array(texts), np.array(labels), 0.2, TrainingConfig())


def test_embeddings_and_scores_generalize_to_unseen_misspellings():
    model = trained_model()
    known, unseen = model.embed(pa.array([INSULTS[0], MISSPELLINGS[0]]))
    assert known @ unseen > 0.99 * np.linalg.norm(known) * np.linalg.norm(unseen) > 0
    toxic_texts = [f"{make_text(40, word)} {word} {word}" for word in MISSPELLINGS]
    assert model.scores(pa.array(toxic_texts)).min() > 0.5
    assert (
        model.scores(pa.array([make_text(40, f"clean {i}") for i in range(200)])).max()
        < 0.3
    )


def test_short_text_is_flagged_for_full_insult_but_not_fragment():
    fragment_score, insult_score = trained_model().scores(
        pa.array(["swore awaxe", f"you {INSULTS[0]}"])
    )
    assert fragment_score < 0.3 < insult_score


def test_detects_toxicity_at_end_of_long_text():
    texts = pa.array([make_long_text(), make_long_text() + f" {INSULTS[0]}" * 3000])
    clean_score, toxic_score = trained_model().scores(texts)
    assert clean_score < 0.3 < toxic_score


def test_held_out_accuracy_on_sample_data(spark, large_dir):
    labels = {row["doc_id"]: row["toxic"] for row in stored(large_dir, "labels")}
    result = collect_records(queries.toxicity_scores(spark, large_dir))
    for row in result:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert row["predicted"] == (row["score"] >= 0.3)
    eval_rows = [row for row in result if row["held_out"] and row["doc_id"] in labels]
    assert (
        np.mean([row["predicted"] for row in eval_rows if labels[row["doc_id"]]]) > 0.9
    )
    assert (
        np.mean([row["predicted"] for row in eval_rows if not labels[row["doc_id"]]])
        < 0.01
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    rows = make_labelled_texts(120)

    def compute_scores(name, flip_held_out):
        is_flipped = [
            flip_held_out and zlib.crc32(str(doc_id).encode()) % 4 == 2
            for doc_id, _, _ in rows
        ]
        labels = [(doc_id, 1, label ^ is_flipped[doc_id]) for doc_id, _, label in rows]
        data_dir = write_tables(
            tmp_path / name, documents=[row[:2] for row in rows], labels=labels
        )
        return values(queries.toxicity_scores(spark, data_dir), "doc_id", "score")

    assert compute_scores("true", False) == compute_scores("flipped", True)


def test_sample_is_balanced_deduplicated_and_within_row_and_size_limits(spark):
    rows = [
        (i, make_text(10, i % 900), "common" if i % 10 else "rare") for i in range(2000)
    ]
    rows.append((2000, "x" * 2000, "rare"))
    labelled_df = documents(spark, rows).withColumnRenamed("lang", "label")
    sampled_df = samples.sample_balanced(
        labelled_df, samples.label_counts(labelled_df), "doc_id", 400
    )
    texts, labels = (
        column.to_pylist() for column in samples.collect_texts(sampled_df, 100, 8000)
    )
    assert len(set(texts)) == len(texts) == 100 and 35 < labels.count("rare") < 65
    capped_texts = samples.collect_texts(sampled_df, 100, 3000)[0].to_pylist()
    assert (
        2900 < len("".join(capped_texts)) <= 3000
        and capped_texts == texts[: len(capped_texts)]
    )


@pytest.mark.parametrize(
    "labels,score", [([], 0.1), ([(4, 1, 0), (5, 1, 0), (6, 1, 0)], 0.025)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, make_edge_case_rows())
    model = fit_toxicity(docs, table(spark, "labels", labels))
    assert values(score_toxicity(docs, model), "score") == pytest.approx(
        [score] * docs.count()
    )


def test_handles_edge_case_documents_and_labels(spark):
    rows = [
        (doc_id + 100, text, label) for doc_id, text, label in make_labelled_texts(200)
    ]
    labels = [(doc_id, None, label) for doc_id, _, label in rows * 2]
    labels += [
        (None, 1, 1),
        (1, 1, 0),
        (2, 1, None),
        (4, 1, 0),
        (7, 1, 7),
        (9999, 1, 1),
    ]
    training_docs = documents(spark, make_edge_case_rows() + [row[:2] for row in rows])
    model = fit_toxicity(training_docs, table(spark, "labels", labels))
    docs = make_edge_case_documents(spark)
    result = collect_records(score_toxicity(docs, model))
    assert_preserves_columns(result, docs, ("score", "predicted"))
    assert values(result, "predicted") == [0] * len(make_edge_case_rows())
    assert len({row["score"] for row in result if row["doc_id"] in (1, 2, 3)}) == 1
    assert drop_toxic(training_docs, model).count() == len(make_edge_case_rows()) + 160


def test_training_on_large_vocabulary_has_bounded_peak_memory():
    rng = random.Random(1)
    labels = np.arange(1500) % 2
    words = [[f"{rng.getrandbits(28):x}" for _ in range(250)] for _ in labels]
    texts = pa.array(
        [
            " ".join([*doc_words, *INSULTS[:label]])
            for doc_words, label in zip(words, labels)
        ]
    )
    tracemalloc.start()
    try:
        model = train(texts, labels, 0.5, TrainingConfig())
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 96 << 20
    assert np.array_equal(model.scores(texts[:20]) > 0.5, labels[:20])


def test_fit_releases_training_sample_memory(spark, monkeypatch):
    allocated_bytes = []
    monkeypatch.setattr(
        toxicity,
        "release_free_memory",
        lambda: allocated_bytes.append(pa.total_allocated_bytes()),
    )
    rows = [(doc_id, make_text(200, doc_id)) for doc_id in range(20)]
    labels = spark.range(20).selectExpr("id AS doc_id", "id % 2 AS toxic")
    fit_toxicity(documents(spark, rows), labels)
    assert allocated_bytes[0] - allocated_bytes[-1] >= sum(
        len(text) for _, text in rows
    )
