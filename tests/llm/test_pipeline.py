"""Test that each corpus pipeline stage removes exactly the rows it is meant to filter out."""

from collections import Counter

from corpus_pipeline import STAGES, run
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    make_text,
    with_conflicting_columns,
    write_tables,
)
from tests.llm.test_tokens import needs_tokenizers
from tests.support import values
from wickline.runtime import materialize


@needs_tokenizers
def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    question = make_text(15, "question")
    clean = {i: make_text(80, i) for i in range(100, 200)}
    # The toxic term is synthetic.
    toxic = {i: f"zworvyx {make_text(80, i)} zworvyx" for i in range(200, 230)}
    duplicates = {300: clean[100], 301: clean[101] + " and more"}
    contaminated = {400: f"{make_text(40, 400)} {question.upper()}"}
    texts_by_id = clean | toxic | duplicates | contaminated
    rows = make_edge_case_rows() + [
        (i, text, "en", f"source{i % 3}") for i, text in texts_by_id.items()
    ]
    labels = [(i, 1, int(i in toxic)) for i in range(100, 225)]
    sf_dir = write_tables(tmp_path, labels=labels, benchmark=[(1, question)])

    docs = with_conflicting_columns(documents(spark, rows))
    columns = docs.columns
    id_counts = {"input": Counter(row[0] for row in rows)}
    for name, stage in STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, sf_dir), name)
        id_counts[name] = Counter(values(docs.select("doc_id"), "doc_id"))

    assert id_counts["input"] - id_counts["toxicity"] == Counter(list(toxic))
    assert id_counts["toxicity"] - id_counts["near_dedup"] == Counter(
        [*duplicates, 5, 6, None]
    )
    assert id_counts["near_dedup"] - id_counts["decontamination"] == Counter(
        list(contaminated)
    )
    assert set(id_counts["mixing"]) <= set(id_counts["decontamination"])
    assert {id_counts["mixing"][doc_id] for doc_id in clean} == {2}
    assert id_counts["token_ids"] == id_counts["mixing"]


@needs_tokenizers
def test_empty_tables(spark, tmp_path):
    result = run(spark, write_tables(tmp_path))
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert result.collect() == []
