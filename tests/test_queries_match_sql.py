"""Check that every query with reference SQL returns the same rows as DuckDB."""

import re
from pathlib import Path

import pytest

from tests.support import assert_matches_sql, assert_same_rows
from wickline.plans.catalog import all_queries, sql_of

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if sql_of(query)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    assert_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_documented_columns(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    assert result.count() == (9 if name == "quality_report" else 0)
    docs = (Path(__file__).parent.parent / "docs/queries.md").read_text()
    assert re.search(
        rf"^\| `{name}` \|.*\| {', '.join(result.columns)} \|$", docs, re.MULTILINE
    )


@pytest.mark.parametrize(
    "other", [[1e-8], [1e-8, 1e-8], [1.000001e-8, None], [1e-8, 0.0]]
)
def test_assert_same_rows_detects_small_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows([{"x": x} for x in other], [{"x": 1e-8}, {"x": None}])
