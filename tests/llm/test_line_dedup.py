"""Test winnowing-based line and passage deduplication against a brute-force implementation."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_preserves_columns,
    documents,
    make_edge_case_documents,
    make_text,
)
from tests.support import collect_records, values
from wickline.llm import line_dedup, passages
from wickline.llm.documents import document_key
from wickline.llm.line_dedup import RunThreshold, remove_repeated_runs


def remove_seen_passages(text, length, seen):
    """Return the lines of ``text`` without the n-grams in ``seen``, adding new ones to ``seen``."""
    words, removed = text.split(), set()
    for start in range(len(words) - length + 1):
        ngram = tuple(words[start : start + length])
        if ngram in seen:
            removed.update(range(start, start + length))
        seen.add(ngram)
    positions, lines = iter(range(len(words))), []
    for line in text.split("\n"):
        kept_words = [
            word
            for word in re.findall(r"\S+\s*", line)
            if next(positions) not in removed
        ]
        lines.append(line.replace(line.strip(), "".join(kept_words).strip()))
    return lines


def brute_force_dedup(rows, threshold, passage_words=50):
    """Remove all previously seen passages, and previously seen line runs that meet ``threshold``."""
    seen_runs = set()
    seen_ngrams = set()
    cleaned_rows = []
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        nonblank_indices, removed = [
            i for i, line in enumerate(lines) if line.strip()
        ], set()
        for start in range(len(nonblank_indices)):
            for end in range(start + 1, len(nonblank_indices) + 1):
                run = tuple(lines[i].strip() for i in nonblank_indices[start:end])
                meets_threshold = (
                    len(run) >= threshold.lines
                    or len(" ".join(run).split()) >= threshold.words
                )
                if meets_threshold and run in seen_runs:
                    removed.update(nonblank_indices[start:end])
                seen_runs.add(run)
        lines = remove_seen_passages(text, passage_words, seen_ngrams)
        removed.update(i for i in nonblank_indices if not lines[i].strip())
        kept_lines = [line for i, line in enumerate(lines) if i not in removed]
        cleaned_rows.append((doc_id, "\n".join(kept_lines), len(removed)))
    return cleaned_rows


@pytest.mark.parametrize(
    "shortest", [RunThreshold(3, 9), RunThreshold(5, 14), RunThreshold(1, 1)]
)
def test_line_dedup_matches_brute_force(spark, shortest):
    rng = random.Random(3)
    lines = [
        "",
        " ",
        "a",
        " a\r",
        "b",
        "c c",
        make_text(4, 1),
        make_text(5, 2),
        make_text(9, 3),
    ]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(25)))) for i in range(60)]
    result = remove_repeated_runs(documents(spark, rows), shortest)
    assert values(
        result, "doc_id", "clean_text", "n_removed_lines"
    ) == brute_force_dedup(rows, shortest)


@pytest.mark.parametrize("passage_words", [2, 8, 50])
def test_passage_dedup_matches_brute_force_with_random_line_breaks(
    spark, passage_words
):
    rng = random.Random(5)
    source = rng.choices(["a", "b", "cé", "d"], k=400) + ["a"] * 70

    def random_text():
        starts = rng.choices(range(len(source)), k=rng.randrange(4))
        words = [
            "",
            *(word for i in starts for word in source[i : i + rng.randrange(140)]),
        ]
        separators = rng.choices(
            [" "] * 20 + ["\t ", "\n", " \r\n", "\n \n  "], k=len(words)
        )
        return "".join(word + sep for word, sep in zip(words, separators))

    rows = [(i, random_text()) for i in range(60)]
    result = remove_repeated_runs(documents(spark, rows), passage_words=passage_words)
    expected = brute_force_dedup(rows, RunThreshold(), passage_words)
    assert values(result, "doc_id", "clean_text", "n_removed_lines") == expected


def test_keeps_only_first_occurrence_of_single_line_footer(spark):
    footer = make_text(5, "footer")
    rows = [(i, f"{make_text(20, i)}\n{footer}") for i in range(4)]
    expected = [rows[0], *((i, make_text(20, i)) for i in range(1, 4))]
    assert (
        values(remove_repeated_runs(documents(spark, rows)), "doc_id", "clean_text")
        == expected
    )


def test_removes_passages_that_start_or_end_mid_line(spark):
    head = make_text(20, 1)
    middle = make_text(10, 2)
    tail = make_text(20, 3)
    short_passage = make_text(49, 4)
    rows = [
        (1, f"one {head}\n{middle}\n{tail} two {short_passage}"),
        (2, f"  three {head}\r\n{middle}\n\n{tail} four"),
        (3, f"five {head} {middle} {tail} six {short_passage} seven"),
    ]
    result = {
        row["doc_id"]: row
        for row in collect_records(remove_repeated_runs(documents(spark, rows)))
    }
    assert result[1]["clean_text"] == result[1]["text"]
    assert result[2]["clean_text"] == "  three\r\n\nfour"
    assert result[3]["clean_text"] == f"five six {short_passage} seven"
    assert result[3]["removed_passages"] == [{"start": 1, "end": 51}]


@pytest.mark.parametrize("shortest", [RunThreshold(), RunThreshold(3, 50)])
def test_removes_only_duplicates_that_meet_length_threshold(spark, shortest):
    passage = make_text(shortest.words, 1)
    short_passage = make_text(shortest.words - 1, 2)
    rows = [
        (3, f"own\n{passage}\nx\n\ny\nz\nmore\n{short_passage}"),
        (1, f"{passage}\n{short_passage}"),
        (2, "x\ny\nz"),
        (4, "x\ny"),
    ]
    deduped_df = remove_repeated_runs(documents(spark, rows), shortest)
    result = {row["doc_id"]: row for row in collect_records(deduped_df)}
    assert result[3]["clean_text"] == f"own\n\nmore\n{short_passage}"
    assert result[3]["removed_runs"] == [{"start": 1, "end": 3}, {"start": 4, "end": 6}]
    assert all(
        result[doc_id]["clean_text"] == result[doc_id]["text"] for doc_id in (1, 2, 4)
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    result = collect_records(remove_repeated_runs(docs))
    added_columns = (
        "clean_text",
        "removed_runs",
        "n_removed_lines",
        "removed_passages",
    )
    assert_preserves_columns(result, docs, added_columns)
    assert len(result) == docs.count()
    changed_rows = [row for row in result if row["clean_text"] != row["text"]]
    assert values(changed_rows, "doc_id", "clean_text") == [(5, ""), (5, ""), (6, "")]


def test_long_duplicate_line_is_compared_once_without_adjacent_lines(spark):
    text = "\n".join(make_text(6, i) for i in range(20))
    tables = {}

    def capture_table(df, purpose):
        tables[purpose] = df
        return df

    line_dedup._find_duplicate_lines(
        documents(spark, [(1, text), (2, text)]), RunThreshold(), capture_table
    )
    assert tables["line-runs"].count() == 40


def test_winnowing_plan_contains_single_lambda(spark, capsys):
    docs = spark.range(2).selectExpr(
        "id AS doc_id", "repeat(concat(id, ' '), 60) AS text"
    )
    passages._split_into_segments(
        docs.select(document_key().alias("document"), "text"), 50
    ).explain()
    assert capsys.readouterr().out.count("lambdafunction") == 1


@pytest.mark.parametrize("count, length", [(1, 30_000), (16, 5), (17, 5)])
def test_passage_removal_strategies_are_equivalent(spark, count, length):
    rng = random.Random(count)
    words = [f"é{i}" for i in range(2 * count * length)]
    separators = rng.choices(
        [" ", " ", "\x0b", "\x0c\t", "\n", " \r\n", "\n \n  "], k=len(words)
    )
    text = " \n\t" + "".join(word + sep for word, sep in zip(words, separators))
    spans = [(start, start + length) for start in range(0, len(words), 2 * length)]
    removed_unigrams = {(word,) for start, end in spans for word in words[start:end]}
    schema = "text string, spans array<struct<start:int,end:int>>"
    df = spark.createDataFrame([(text, spans)], schema)
    counts = passages._count_kept_and_removed_words(df.spans)
    lines, per_run_result, per_word_result = df.select(
        passages.remove_passages_from_lines(df.text, df.spans),
        passages._remove_word_runs(df.text, counts),
        passages._remove_words_individually(df.text, counts),
    ).first()
    assert per_run_result == per_word_result
    expected = [
        line.strip() and line
        for line in remove_seen_passages(text, 1, removed_unigrams)
    ]
    assert [line.strip() and line for line in lines] == expected
