"""Fuzz the parsers against pure-Python reference implementations.

All payloads and lines are synthetic and deliberately corrupted.
"""

import json
import math
import random
import re
import string
from collections import Counter
from datetime import UTC, datetime

from tests.support import (
    bar,
    to_csv_line,
    day,
    create_df,
    to_json_payload,
    collect_records,
    response,
    make_staged_file,
)
from wickline.schemas import BAR_COLUMNS, RESPONSE_SCHEMA, STAGED_FILE_SCHEMA
from wickline.sources.responses import parse_responses
from wickline.sources.staged_files import parse_files

NUM_CASES = 20_000
FIELDS = BAR_COLUMNS[:-1]
NOISE_TOKENS = [
    *"0369.,:-+eETZ\"'\\/[]{} \t\r\x00٣",
    "",
    "null",
    "true",
    '""',
    "{}",
    "[]",
    "NaN",
    "1e9",
]
TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}(\.[0-9]{1,7})?Z"
)


def generate_mutations(text, token_pattern):
    """Yield copies of ``text`` with a few characters or whole tokens randomly replaced."""
    rng = random.Random(9)
    for _ in range(NUM_CASES):
        mutated = text
        for _ in range(rng.choice([1, 1, 2, 3])):
            start = rng.randrange(len(mutated) + 1)
            span = start, start + rng.choice([0, 1, 1, 5])
            if rng.random() < 0.4:
                span = rng.choice(
                    [
                        span,
                        *[
                            match.span()
                            for match in re.finditer(token_pattern, mutated)
                        ],
                    ]
                )
            replacement = rng.choice(
                NOISE_TOKENS if rng.random() < 0.6 else string.digits
            )
            mutated = mutated[: span[0]] + replacement + mutated[span[1] :]
        yield mutated


def require(condition):
    if not condition:
        raise ValueError


def cast_value(name, value):
    if value is None or name == "asset_pair":
        return value
    if name.startswith("time"):
        require(isinstance(value, str) and re.fullmatch(TIMESTAMP_PATTERN, value))
        return datetime.fromisoformat(value).astimezone(UTC)
    if name == "trades_count":
        require(type(value) is int and -(2**63) <= value < 2**63)
        return value
    require(type(value) in (int, float) and math.isfinite(value))
    return float(value)


def reference_parse_payload(payload):
    try:
        records = json.loads(payload, parse_constant=lambda _: require(False))
        require(
            isinstance(records, list)
            and all(isinstance(record, dict) for record in records)
        )
    except ValueError:
        return "malformed", None
    try:
        bars = [
            {name: cast_value(name, record.get(name)) for name in FIELDS}
            for record in records
        ]
    except ValueError:
        return "bad_value", None
    return "ok" if bars else "empty", bars


def split_fields(line):
    fragments, fields = [], []
    for fragment in line.split(","):
        fragments.append(fragment)
        field = ",".join(fragments)
        if field.count('"') % 2 == 0:
            is_quoted = field.startswith('"') and field.endswith('"')
            unquoted = field[1:-1] if is_quoted else field
            require('"' not in (unquoted.replace('""', "") if is_quoted else unquoted))
            fields.append(unquoted.replace('""', '"'))
            fragments = []
    require(not fragments and len(fields) == len(BAR_COLUMNS))
    return fields


def reference_parse_field(name, text):
    if not text or name == "asset_pair":
        return text or None
    if name.startswith("time"):
        return cast_value(name, text + "T00:00:00Z" if len(text) == 10 else text)
    require(set(text) <= set("0123456789+-.eE"))
    return cast_value(name, int(text) if name == "trades_count" else float(text))


def reference_parse_line(line):
    row, name = {}, None
    try:
        for name, text in zip(BAR_COLUMNS, split_fields(line)):
            row[name] = reference_parse_field(name, text)
    except ValueError:
        return "bad_value" if name else "field_count", name, None
    return None, None, [{"line_number": 2, **row}]


def test_fuzzed_json_payloads_match_reference_parser(spark):
    valid_payload = (
        to_json_payload([bar("", day(-2), 12.5)])[:-1]
        + ', {"extra": {"a": [1]}, "price_low": 1}]'
    )
    payloads = list(generate_mutations(valid_payload, r'"[^"]*"|[0-9.]+|\{[^{}]*\}'))
    responses = [
        response(i, "A", day(1), payload) for i, payload in enumerate(payloads)
    ]
    parsed = collect_records(
        parse_responses(create_df(spark, responses, RESPONSE_SCHEMA).repartition(8))
    )
    mismatches = [
        (payloads[row["response_id"]], row["outcome"])
        for row in parsed
        if (row["outcome"], row["bars"])
        != reference_parse_payload(payloads[row["response_id"]])
    ]
    assert mismatches == []
    outcome_counts = Counter(row["outcome"] for row in parsed)
    assert (
        min(outcome_counts[outcome] for outcome in ("ok", "bad_value", "malformed"))
        > NUM_CASES / 10
    )


def test_fuzzed_csv_lines_match_reference_parser(spark):
    valid_line = to_csv_line(
        bar('A,"B"', day(-2), 12.5, time_period_start="2026-02-27", price_low=1e-8)
    )
    lines = list(generate_mutations(valid_line, "[^,]+"))
    files = [
        make_staged_file(i, "daily", day(1), [line]) for i, line in enumerate(lines)
    ]
    parsed = collect_records(
        parse_files(create_df(spark, files, STAGED_FILE_SCHEMA).repartition(8))
    )
    mismatches = [
        (line, row["first_error"], row["first_bad_column"])
        for line, row in zip(
            lines, sorted(parsed, key=lambda row: row["file_id"]), strict=True
        )
        if (row["first_error"], row["first_bad_column"], row["bars"])
        != reference_parse_line(line)
    ]
    assert mismatches == []
    error_counts = Counter(row["first_error"] for row in parsed)
    assert (
        min(error_counts[error] for error in (None, "bad_value", "field_count"))
        > NUM_CASES / 10
    )
