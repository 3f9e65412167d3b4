"""Helpers for building small test inputs and comparing results regardless of row order."""

import json
import math
import re
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from wickline.functions.utc import DAY, HOUR
from wickline.plans.catalog import all_queries, sql_of
from wickline.schemas import BAR_SCHEMA, BAR_COLUMNS, DATASET_SCHEMAS
from wickline.sources.table import Table

BASE_TIME = datetime(2026, 3, 1, tzinfo=UTC)
# Linear fits use sums of squares, so their floating-point error scales with the price level.
LINEAR_FIT_QUERIES = ("forecast_fit", "forecast_trend", "forecast_model_selection")


def day(number):
    return BASE_TIME + number * DAY


def hour(number):
    return BASE_TIME + number * HOUR


def bar(pair, start, price, period=DAY, **overrides):
    """Build a consistent OHLCV bar whose open, high, low and close all equal ``price``."""
    has_start = start is not None
    return {
        "time_period_start": start,
        "time_period_end": start + period if has_start else None,
        "time_open": start + timedelta(microseconds=107) if has_start else None,
        "time_close": start + period - timedelta(seconds=1) if has_start else None,
        **dict.fromkeys(
            ("price_open", "price_high", "price_low", "price_close"), price
        ),
        "volume_traded": 2.0,
        "trades_count": 3,
        "asset_pair": pair,
        **overrides,
    }


def make_hourly_bar(pair, number, price, **overrides):
    return bar(pair, None if number is None else hour(number), price, HOUR, **overrides)


def make_daily_series(pair, prices, first_day=0, **overrides):
    return [
        bar(pair, day(i), price, **overrides)
        for i, price in enumerate(prices, first_day)
    ]


def make_trade(
    trade_id, pair, traded_at, price, quantity=1.0, delay=timedelta(seconds=1)
):
    return {
        "trade_id": trade_id,
        "asset_pair": pair,
        "traded_at": traded_at,
        "received_at": (traded_at or BASE_TIME) + delay,
        "price": price,
        "quantity": quantity,
    }


def serialize_value(value):
    return (
        f"{value.date()}T{value:%H:%M:%S.%f}0Z"
        if isinstance(value, datetime)
        else value
    )


def to_json_payload(bars):
    return json.dumps(
        [
            {name: serialize_value(row[name]) for name in BAR_COLUMNS[:-1]}
            for row in bars
        ]
    )


def response(response_id, pair, fetched_at, body, status=200):
    """Build a landed API response record. ``body`` is a list of bars or a raw payload."""
    return {
        "response_id": response_id,
        "asset_pair": pair,
        "fetched_at": fetched_at,
        "status_code": status,
        "payload": to_json_payload(body) if isinstance(body, list) else body,
    }


def to_csv_line(row):
    def format_field(value):
        text = "" if value is None else str(serialize_value(value))
        return '"' + text.replace('"', '""') + '"' if set(text) & set('",') else text

    return ",".join(format_field(row[name]) for name in BAR_COLUMNS)


def make_staged_file(file_id, feed, staged_at, lines, line_end="\n"):
    """Build a staged CSV file record. Each item in ``lines`` is a bar or raw text."""
    csv_lines = [line if isinstance(line, str) else to_csv_line(line) for line in lines]
    return {
        "file_id": file_id,
        "file_name": f"{feed}.csv",
        "feed": feed,
        "staged_at": staged_at,
        "content": line_end.join([",".join(BAR_COLUMNS), *csv_lines]),
    }


def create_df(spark, rows, schema=BAR_SCHEMA):
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_datasets(data_dir, **rows_by_dataset):
    """Write all input datasets to ``data_dir`` as Parquet. Omitted datasets are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in DATASET_SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows_by_dataset.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in DATASET_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_records(result):
    """Return the rows of a DataFrame or Arrow table as dicts, with timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result if isinstance(result, list) else result.to_pylist()


def _order(values):
    """Return a row sort key that tolerates floating-point rounding errors."""
    exact_keys = [
        repr(v) if not isinstance(v, datetime) else str(v.timestamp()) for v in values
    ]
    float_keys = [f"{v + 0.0:.5e}" for v in values if isinstance(v, float)]
    return [
        key if not isinstance(v, float) else "" for v, key in zip(values, exact_keys)
    ], float_keys


def values(result, *columns):
    """Return the given columns as sorted tuples (scalars for a single column), nulls first."""
    rows = [tuple(row[name] for name in columns) for row in collect_records(result)]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]


def assert_same_rows(actual, expected, row_tolerance=0.0):
    """Assert that both results have the same multiset of rows, comparing doubles to nine digits.

    ``row_tolerance`` also allows an absolute error, given as a fraction of the largest-magnitude
    double in the expected row.
    """
    actual = collect_records(actual)
    expected = collect_records(expected)
    assert len(actual) == len(expected)
    columns = list(expected[0]) if expected else []
    assert not actual or set(actual[0]) == set(columns)

    def sort_rows(rows):
        return sorted(([row[name] for name in columns] for row in rows), key=_order)

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        abs_tol = row_tolerance * max(
            (abs(v) for v in expected_row if isinstance(v, float)), default=0
        )
        for name, a, b in zip(columns, actual_row, expected_row):
            both_doubles = isinstance(a, float) and isinstance(b, float)
            is_match = (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=abs_tol)
                if both_doubles
                else a == b
            )
            assert (
                is_match
            ), f"{name}: {a!r} is not {b!r}\n got {actual_row}\n not {expected_row}"


def assert_matches_sql(spark, name, data_dir):
    """Assert that a catalog query matches the schema and rows of its reference SQL.

    The result must be non-empty, and the plan must have no Cartesian product or nested loop join.
    """
    query = all_queries()[name]
    result = query(spark, data_dir)
    actual = result.toArrow()
    expected = run_sql(sql_of(query), data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows > 0
    assert_same_rows(actual, expected, 1e-7 if name in LINEAR_FIT_QUERIES else 0.0)
    assert not re.search("CartesianProduct|NestedLoopJoin", _get_plan(result))


def _get_plan(df):
    # Avoid explain(), which prints to the stdout shared by all test threads.
    return df._jdf.queryExecution().simpleString()


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return _get_plan(df).partition("\n+- == Initial Plan ==")[0]


def count_files_read(df):
    """Return the number of files read by a simple scan."""
    df = df.select("*")
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numFiles").value()


def count_parquet_rows(directories):
    """Return the total row count of the Parquet files in ``directories``."""
    files = [
        file for directory in directories for file in Path(directory).glob("*.parquet")
    ]
    return sum(pq.read_metadata(file).num_rows for file in files)


def read_published_tables(spark, root):
    """Return the rows of every Parquet table under ``root``, keyed by relative path."""
    table_dirs = [versions_dir.parent for versions_dir in Path(root).rglob("versions")]
    return {
        str(table_dir.relative_to(root)): collect_records(
            Table(spark, str(table_dir)).read()
        )
        for table_dir in table_dirs
        if table_dir.name != "stage"
    }


def new_session_with_conf(spark, conf_overrides):
    """Create a session from ``spark`` with config overrides that are isolated from other tests."""
    session = spark.newSession()
    for name, value in conf_overrides.items():
        session.conf.set(name, value)
    return session
