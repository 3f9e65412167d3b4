"""Test validation of responses and staged files. All payloads and lines here are synthetic."""

import gzip
from datetime import UTC, datetime

from tests.support import (
    bar,
    day,
    get_executed_plan,
    create_df,
    to_json_payload,
    collect_records,
    response,
    make_staged_file,
    values,
)
from wickline.schemas import RESPONSE_SCHEMA, STAGED_FILE_SCHEMA
from wickline.sources.datasets import read_dataset
from wickline.sources.landing import read_response_files, read_staged_csv_files
from wickline.sources.responses import (
    parse_responses,
    response_bars,
    filter_usable_responses,
)
from wickline.sources.staged_files import file_bars, parse_files

PAYLOAD_OUTCOMES = {
    "[{}]": "ok",
    ' [ {"price_open" :\n1e-8, "trades_count": null} ]\n': "ok",
    '[{"PRICE_OPEN": "x", "meta": {"price_open": "x", "list": [1, "]"]}}]': "ok",
    '[{"time_open": "2024-02-29T23:59:59Z"}]': "ok",
    "[]": "empty",
    "[\n]": "empty",
    None: "malformed",
    "": "malformed",
    "null": "malformed",
    '"[]"': "malformed",
    '{"price_open": 1}': "malformed",
    '[{"price_open": 1}': "malformed",
    '[{"price_open": "x"}, {"price_open": 1': "malformed",
    "[{}] and more": "malformed",
    "[{}],[{}]": "malformed",
    '[{}]],"other":[[{}]': "malformed",
    '[{}],[{"time_open": "end of payload"}]': "malformed",
    '[{"price_open":1}],[{"time_open":"end of payload"}]]} junk': "malformed",
    "[{},]": "malformed",
    "[{'price_open': 1}]": "malformed",
    '[{"price_open": NaN}]': "malformed",
    '[{"price_open": "x"}, null]': "malformed",
    "[1]": "malformed",
    "[[]]": "malformed",
    '[{"price_open": "1.5"}]': "bad_value",
    '[{"price_open": "NaN"}]': "bad_value",
    '[{"price_open": ""}]': "bad_value",
    '[{"price_open": true}]': "bad_value",
    '[{"price_open": [1]}]': "bad_value",
    '[{"price_open": 1e999}]': "bad_value",
    '[{"trades_count": 1.5}]': "bad_value",
    '[{"trades_count": 12.0}]': "bad_value",
    '[{"trades_count": 1e3}]': "bad_value",
    '[{"trades_count": 99999999999999999999}]': "bad_value",
    '[{}, {"time_open": 1772323200}]': "bad_value",
    '[{"time_open": "2026-02-29T00:00:00Z"}]': "bad_value",
    '[{"time_open": "2026-03-01T24:00:00Z"}]': "bad_value",
    '[{"time_open": "2026-03-01T00:00:60Z"}]': "bad_value",
    '[{"time_open": "2026-03-01T00:00:00.12345678Z"}]': "bad_value",
    '[{"time_open": "2026-03-01T00:00:00"}]': "bad_value",
    '[{"time_open": "2026-03-01T00:00:00Z\\n"}]': "bad_value",
    '[{"time_open": "2026-03-01"}]': "bad_value",
}

EXPECTED_LINE_ERRORS = {
    ",,,,,,,,,,": (None, None),
    '"2026-03-01","",,,1e-8,.5,5.,-1E+3,+2,"7","A,""B"""': (None, None),
    ",,,,,,,,,": ("field_count", None),
    ",,,,,,,,,,,": ("field_count", None),
    " ": ("field_count", None),
    ',,,,,,,,,,"open': ("field_count", None),
    ',,,,,,,,,,"A"B': ("field_count", None),
    ',,,,x,,,,,,A"B': ("field_count", None),
    "2026-02-30,,,,x,,,,,,A": ("bad_value", "time_period_start"),
    ",2026-03-01 00:00:00,,,,,,,,,A": ("bad_value", "time_period_end"),
    ",,,,NaN,,,,,,A": ("bad_value", "price_open"),
    ",,,,,1d,,,,,A": ("bad_value", "price_high"),
    ",,,,,, 1,,,,A": ("bad_value", "price_low"),
    ",,,,,,,1e999,,,A": ("bad_value", "price_close"),
    ",,,,,,,,,1.5,A": ("bad_value", "trades_count"),
}


def test_classifies_payload_outcomes(spark):
    responses = [
        response(i, "A", day(1), payload) for i, payload in enumerate(PAYLOAD_OUTCOMES)
    ]
    outcomes = values(
        parse_responses(create_df(spark, responses, RESPONSE_SCHEMA)),
        "response_id",
        "outcome",
    )
    assert (
        dict(zip(PAYLOAD_OUTCOMES, (outcome for _, outcome in outcomes)))
        == PAYLOAD_OUTCOMES
    )


def test_http_status_takes_precedence_over_payload(spark):
    responses = [
        response(1, "A", day(1), "[{}]", None),
        response(2, "A", day(1), "[{}]", 429),
    ]
    parsed = parse_responses(create_df(spark, responses, RESPONSE_SCHEMA))
    assert values(parsed, "outcome", "bar_count") == [
        ("http_error", None),
        ("no_answer", None),
    ]


def test_parsing_preserves_precision(spark):
    payload = """[{"time_open": "2026-03-08T02:30:00.1234569Z",
        "volume_traded": 1528.3049299999998, "trades_count": 9007199254740993}]"""
    responses = create_df(spark, [response(1, "A", day(1), payload)], RESPONSE_SCHEMA)
    (row,) = collect_records(response_bars(parse_responses(responses)))
    assert row["time_open"] == datetime(2026, 3, 8, 2, 30, 0, 123456, UTC)
    assert (row["volume_traded"], row["trades_count"]) == (
        1528.3049299999998,
        9007199254740993,
    )
    assert (row["position"], row["price_close"], row["asset_pair"]) == (1, None, "A")


def test_filters_do_not_duplicate_json_parsing(spark, awkward_dir):
    parsed = parse_responses(read_dataset(spark, awkward_dir, "history_responses"))
    assert (
        get_executed_plan(response_bars(filter_usable_responses(parsed))).count(
            "from_json("
        )
        == 2
    )


def test_classifies_csv_line_errors(spark):
    files = [
        make_staged_file(i, "daily", day(1), [line])
        for i, line in enumerate(EXPECTED_LINE_ERRORS)
    ]
    parsed = parse_files(create_df(spark, files, STAGED_FILE_SCHEMA))
    errors = values(parsed, "file_id", "first_error", "first_bad_column")
    assert (
        dict(zip(EXPECTED_LINE_ERRORS, (error[1:] for error in errors)))
        == EXPECTED_LINE_ERRORS
    )


def test_invalid_line_rejects_only_its_own_file(spark):
    valid_bar = bar('A,"B" ', day(0), 1.5)
    files = [
        make_staged_file(
            1, "daily", day(1), ["", valid_bar, "", valid_bar, ""], line_end="\r\n"
        ),
        make_staged_file(2, "daily", day(1), [valid_bar, "", "x", valid_bar, "y"]),
        make_staged_file(3, "daily", day(1), [""]),
    ]
    parsed = parse_files(create_df(spark, files, STAGED_FILE_SCHEMA))
    assert values(
        parsed, "file_id", "status", "data_lines", "bad_lines", "first_bad_line"
    ) == [
        (1, "loadable", 2, 0, None),
        (2, "rejected", 4, 2, 4),
        (3, "empty", 0, 0, None),
    ]
    loaded = file_bars(parsed)
    assert values(loaded, "file_id", "line_number") == [(1, 3), (1, 5)]
    assert collect_records(loaded.select(*valid_bar)) == [valid_bar, valid_bar]


def test_parses_very_long_quoted_field(spark):
    pair = 'a"b,' * 50_000
    files = create_df(
        spark,
        [make_staged_file(1, "daily", day(1), [bar(pair, day(0), 1.0)])],
        STAGED_FILE_SCHEMA,
    )
    assert values(file_bars(parse_files(files)), "asset_pair") == [pair]


def test_saved_bodies_are_read_as_responses(spark, tmp_path):
    for pair, body in {
        "007": to_json_payload([bar("", day(0), 2.0)]),
        "B": "<html>\n</html>",
    }.items():
        (tmp_path / f"asset_pair={pair}").mkdir()
        (tmp_path / f"asset_pair={pair}" / "body.json").write_text(body)
    responses = read_response_files(spark.read, str(tmp_path))
    assert responses.dtypes == create_df(spark, [], RESPONSE_SCHEMA).dtypes
    outcomes = values(parse_responses(responses), "asset_pair", "outcome")
    assert outcomes == [("007", "ok"), ("B", "malformed")]


def test_saved_csv_files_are_read_as_staged_files(spark, tmp_path):
    row = bar("A", day(0), 2.0)
    content = make_staged_file(0, "daily", day(1), [row])["content"]
    (tmp_path / "feed=daily").mkdir()
    (tmp_path / "feed=daily" / "bars.csv.gz").write_bytes(
        gzip.compress(content.encode())
    )
    files = read_staged_csv_files(spark.read, str(tmp_path))
    assert files.dtypes == create_df(spark, [], STAGED_FILE_SCHEMA).dtypes
    assert values(files, "feed", "file_name") == [("daily", "bars.csv.gz")]
    assert collect_records(file_bars(parse_files(files)).select(*row)) == [row]
