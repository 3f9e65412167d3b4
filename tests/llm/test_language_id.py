"""Test CRF language identification: exact inference, code-switching and held-out accuracy."""

import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    make_edge_case_documents,
    make_text,
    stored,
    write_tables,
)
from tests.support import collect_records, values
from wickline.llm import queries
from wickline.llm.crf import forward_backward
from wickline.llm.language_id import (
    TrainingConfig,
    fit_languages,
    identify_languages,
    train,
)

# Two synthetic languages that share half of their letters.
ALPHABETS = {"aa": "abcdefghiklmnoprstu", "zz": "aeioumnprsvwxyzäöüß"}
FAST_TRAINING_CONFIG = TrainingConfig(steps=30)


def make_language_text(language, count, seed):
    return make_text(count, seed, letters=ALPHABETS[language])


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(11)
    offsets = np.array([0, 2, 2, 7, 8, 11])
    emissions = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    posterior = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for start, stop in pairwise(offsets):
        positions = np.arange(start, stop)
        paths = [
            np.array(path, int) for path in product(range(3), repeat=len(positions))
        ]
        scores = [
            emissions[positions, p].sum() + transitions[p[:-1], p[1:]].sum()
            for p in paths
        ]
        for path, probability in zip(paths, np.exp(scores) / np.exp(scores).sum()):
            posterior[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual_posterior, actual_counts = forward_backward(emissions, transitions, offsets)
    assert np.allclose(actual_posterior, posterior) and np.allclose(
        actual_counts, transition_counts
    )


def test_detects_code_switching_and_disambiguates_shared_words_by_context():
    languages = list(ALPHABETS) * 20
    texts = [
        f"{make_language_text(language, 100, i)} sun moon"
        for i, language in enumerate(languages)
    ]
    model = train(pa.array(texts), pa.array(languages), FAST_TRAINING_CONFIG)
    assert model.transitions[0, 0] > model.transitions[0, 1] + 1
    assert {"sun", "moon"} <= set(model.lexicon.to_pylist())
    mixed_text = "black kite sun 12 light field zwäx vyßö moon würz üzyx thick belt"
    (row,) = model.label(pa.array([mixed_text])).to_pylist()
    spans = [tuple(span.values()) for span in row["spans"]]
    assert spans == [(0, 6, "aa"), (6, 11, "zz"), (11, 13, "aa")]
    assert row["lang_pred"] == "aa" and abs(row["score"] - 8 / 12) < 0.1


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in stored(sample_dir, "documents")}
    result = collect_records(queries.document_languages(spark, sample_dir))
    assert len(result) == len(labels) and all(0 <= row["score"] <= 1 for row in result)
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in result if row["held_out"]
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.98


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    languages = [
        "zz" if zlib.crc32(str(i).encode()) % 4 == 2 else "aa" for i in range(40)
    ]
    rows = [
        (i, make_language_text(language, 30, i), language)
        for i, language in enumerate(languages)
    ]
    result = queries.document_languages(spark, write_tables(tmp_path, documents=rows))
    assert set(values(result, "held_out", "lang_pred")) == {(False, "aa"), (True, "aa")}


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    other_lang_rows = [
        (i, make_language_text("zz", 80, i), "zz") for i in range(20)
    ] + [(20, "1 2 3", "digits")]
    train_df = docs.withColumn("lang", F.when(F.col("doc_id") > 0, "aa")).unionByName(
        documents(spark, other_lang_rows), allowMissingColumns=True
    )
    model = fit_languages(train_df, FAST_TRAINING_CONFIG)
    assert model.languages == ["aa", "zz"]
    result = collect_records(identify_languages(docs, model))
    assert_preserves_columns(result, docs, ("lang_pred", "score", "spans"))
    assert len(result) == docs.count()
    for row in result:
        if not (row["text"] or "").strip():
            assert (row["lang_pred"], row["score"], row["spans"]) == ("und", 0, [])
        elif row["doc_id"] != -8:
            assert row["lang_pred"] == "aa" and 0.9 < row["score"] <= 1
    assert model.label(pa.array(["12 + 3 = 15!"])).field("lang_pred").to_pylist() == [
        "und"
    ]


def test_predicts_undetermined_without_training_labels(spark):
    docs = documents(spark, [(1, "some words"), (2, None)])
    result = identify_languages(docs, fit_languages(docs))
    assert values(result, "lang_pred", "score", "spans") == [("und", 0, [])] * 2
