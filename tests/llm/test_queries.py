"""Tests that full-table queries match their reference SQL, if any, and handle empty tables."""

import duckdb
import pytest

from tests.llm.corpus import write_tables
from tests.support import assert_same_rows
from wickline.llm import queries, queries_sql
from wickline.llm.tables import TABLE_SCHEMAS

QUERIES_WITH_SQL = [
    "archived_pages",
    "quality_verdicts",
    "benchmark_overlap",
    "deduplicated_lines",
    "near_duplicates",
]
QUERIES_WITHOUT_SQL = [
    "toxicity_scores",
    "token_stream",
    "balanced_shards",
    "document_languages",
    "source_mix",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(spark, sample_dir, name):
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    actual = getattr(queries, name)(spark, sample_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_query_returns_no_rows_on_empty_tables(spark, tmp_path, name):
    assert getattr(queries, name)(spark, write_tables(tmp_path)).collect() == []
