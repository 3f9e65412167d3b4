"""Small test corpora for the text operators. All words, insults and addresses are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import create_df
from wickline.llm.tables import TABLE_SCHEMAS

# Names that collide (case-insensitively) with output or temporary columns, or that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "Score",
        "kept",
        "n_words",
        "size",
        "shard",
        "slot",
        "epoch",
        "spans",
        "clean_text",
    ),
    *(
        "document",
        "key",
        "row",
        "label",
        "draw",
        "words",
        "node",
        "range",
        "page",
        "payload",
    ),
    *(
        "_result",
        "_document",
        "_finding",
        "_key",
        "_place",
        "_order",
        "_task",
        "a.b",
        "odd `name`",
    ),
)


def words(count, seed, letters="abcdefghiklmnoprstu"):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def make_text(count, seed, **options):
    return " ".join(words(count, seed, **options)) + "."


def make_long_text(n_lines=3000):
    """Return a text long enough (60,000 words by default) to hang any quadratic-time step."""
    return "\n".join(make_text(20, f"long {i}") for i in range(n_lines))


def make_edge_case_rows():
    """Return (doc_id, text) rows with nulls, blank and long texts, and duplicate ids and rows."""
    duplicate_text = make_text(60, "twice")
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, make_long_text()),
        (5, duplicate_text),
        (5, duplicate_text),
        (6, duplicate_text),
        (7, make_text(30, "one")),
        (7, make_text(30, "other")),
        (None, make_text(30, "nameless")),
        (None, duplicate_text),
        (None, None),
        (-8, "Ünïcode text 日本語 \U0001f600 \x00 ends."),
    ]


def table(spark, name, rows):
    """Create a DataFrame with the named table's schema, padding short tuples with nulls."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    return create_df(spark, [dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark, rows):
    return table(spark, "documents", rows)


def with_conflicting_columns(df):
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_documents(spark):
    return with_conflicting_columns(documents(spark, make_edge_case_rows()))


def assert_preserves_columns(result, docs, added_columns):
    """Assert that each input and added column appears once and extra columns keep their values."""
    replaced_columns = {name.lower() for name in added_columns}
    passthrough_columns = [
        name for name in docs.columns if name.lower() not in replaced_columns
    ]
    assert sorted(result[0]) == sorted([*passthrough_columns, *added_columns])
    assert all(
        row[name] == "extra" for row in result for name in passthrough_columns[5:]
    )


def count_text_shuffles(df):
    """Count the shuffles in the physical plan of ``df`` that include the ``text`` column."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(df._jdf.queryExecution(), "formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    return sum(
        bool(re.search(r"\b(text|first)#", columns)) for columns in exchange_inputs
    )


def write_tables(output_dir, **rows_by_table):
    """Write all text tables to ``output_dir`` from tuples. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def stored(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
