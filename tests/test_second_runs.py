"""Test incremental runs on populated tables: late-arriving data, partial input and small changes."""

from datetime import timedelta

import pytest

from tests.support import (
    bar,
    make_daily_series,
    day,
    create_df,
    hour,
    make_hourly_bar,
    response,
    count_parquet_rows,
    values,
)
from wickline.jobs import analytics, loads, maintenance
from wickline.jobs.receipts import get_late_run_quarantine
from wickline.jobs.snapshots import snapshot_bars
from wickline.operators.checks import find_failures
from wickline.operators.indicators import (
    compute_daily_indicators,
    split_indicator_models,
)
from wickline.plans import merges
from wickline.schemas import (
    BAR_SCHEMA,
    DELIVERED_BAR_SCHEMA,
    RESPONSE_SCHEMA,
    RUN_AT_COL,
)
from wickline.sources.datasets import read_dataset
from wickline.sources.partitioning import partition_by_month
from wickline.sources.table import Table

# Maps each poll hour to the start hours of its bars. Each bar's price is set to its poll hour.
POLLS = {1: [0], 3: [2, 3, None], 4: [3, 4], 9: [3, 8, 9, None], 10: [10]}


@pytest.mark.parametrize("landings", [[[1, 9, 10], [3, 4]], [[10, 4], [9], [3, 1]]])
@pytest.mark.parametrize(
    "purge, expected",
    [
        (None, {0: 1, 2: 3, 3: 9, 4: 4, 8: 9, 9: 9, 10: 10}),
        (timedelta(hours=2), {0: 1, 3: 9, 4: 4, 10: 10}),
    ],
)
def test_refresh_latest_handles_out_of_order_polls(
    spark, tmp_path, landings, purge, expected
):
    table = loads.hourly_table(spark, str(tmp_path))
    responses = []
    for poll_hours in landings:
        for poll_hour in poll_hours:
            bars = [
                make_hourly_bar("", start, float(poll_hour))
                for start in POLLS[poll_hour]
            ]
            responses.append(response(poll_hour, "A", hour(poll_hour), bars))
        loads.refresh_latest(create_df(spark, responses, RESPONSE_SCHEMA), table, purge)
    assert values(table.read(), "time_period_start", "price_close") == [
        (None, 3),
        (None, 9),
        *[(hour(start), price) for start, price in expected.items()],
    ]


@pytest.mark.parametrize(
    "apply, closes",
    [
        (maintenance.insert_deliveries, [1, 3, 5]),
        (maintenance.upsert_deliveries, [1, 2, 3, 5]),
    ],
)
def test_applies_partial_and_late_runs(spark, tmp_path, apply, closes):
    table = loads.hourly_table(spark, str(tmp_path)).create_if_absent(BAR_SCHEMA)
    rows = [("A", 1.0, 2), ("A", 2.0, 2), ("B", 3.0, 2), ("A", 4.0, 1), ("C", 5.0, 1)]
    bars = [
        make_hourly_bar(pair, 0, close, run_at=day(run)) for pair, close, run in rows
    ]
    for batch in (bars[:1], bars[:3], bars[3:], bars):
        apply(table, create_df(spark, batch, DELIVERED_BAR_SCHEMA), [RUN_AT_COL])
    assert values(table.read(), "price_close") == closes


def record_versions(runs, folder):
    return snapshot_bars(runs, folder, hard_deletes=False).table


def publish_averages(runs, folder):
    tables = [
        Table(runs.sparkSession, f"{folder}/{name}") for name in ("published", "log")
    ]
    return analytics.publish_validated_averages(runs, *tables)


@pytest.mark.parametrize("job", [record_versions, publish_averages])
def test_history_jobs_quarantine_late_rows_once(spark, tmp_path, job):
    rows = [("first", 2), ("rest of the run", 2), ("late run", 1), ("next run", 3)]
    bars = [bar(pair, day(0), 1.0, run_at=day(run)) for pair, run in rows]
    for batch in (bars[:1], bars, bars):
        table = job(create_df(spark, batch, DELIVERED_BAR_SCHEMA), str(tmp_path))
    assert values(table.read(), "asset_pair") == ["first", "next run"]
    quarantined = get_late_run_quarantine(table).read()
    assert values(quarantined, "asset_pair") == ["late run", "rest of the run"]


def test_rejects_corrections_that_degrade_bar_quality(spark, tmp_path):
    cases = {
        "better": ({}, {"volume_traded": 5.0}, None),
        "mends": ({"price_close": None}, {}, None),
        "as bad": ({"volume_traded": -1.0}, {"volume_traded": -2.0}, None),
        "no close": (
            {"volume_traded": None},
            {"price_close": None},
            "missing_price_close",
        ),
        "zero": ({}, {"price_close": 0.0}, "price_not_positive, price_order"),
        "negative": ({}, {"volume_traded": -1.0}, "negative_amount"),
        "moves": (
            {"time_period_end": hour(23.9999)},
            {"volume_traded": 5.0},
            "other_date",
        ),
    }
    stored = [bar(pair, day(0), 1.0, **old) for pair, (old, _, _) in cases.items()]
    corrections = [
        bar(pair, day(0), 1.0, run_at=day(2), **new)
        for pair, (_, new, _) in cases.items()
    ]
    table = loads.daily_table(spark, str(tmp_path)).create_if_absent(
        create_df(spark, stored)
    )
    for _ in range(2):
        maintenance.apply_corrections(
            table, create_df(spark, corrections, DELIVERED_BAR_SCHEMA)
        )
    reasons = {pair: reason for pair, (_, _, reason) in cases.items() if reason}
    rejected = maintenance.refused_corrections(table).read()
    assert values(rejected, "asset_pair", "reason") == sorted(reasons.items())
    expected = [
        old if old["asset_pair"] in reasons else new
        for old, new in zip(stored, corrections)
    ]
    assert values(table.read(), *BAR_SCHEMA.names) == values(
        expected, *BAR_SCHEMA.names
    )


def test_corrections_add_no_failing_pairs_in_sample_data(spark, large_dir):
    def get_failing_pairs(bars):
        return set(
            values(
                find_failures(split_indicator_models(compute_daily_indicators(bars))),
                "asset_pair",
            )
        )

    failing_before = get_failing_pairs(
        read_dataset(spark, large_dir, "historical_data")
    )
    assert (
        get_failing_pairs(merges.apply_corrections(spark, large_dir)) <= failing_before
    )


def make_year_of_bars():
    return [
        row
        for pair in "AB"
        for row in make_daily_series(pair, [1.0 + i % 9 for i in range(360)])
    ]


@pytest.mark.parametrize("missing, most_rows", [(100, 120), (359, 1)])
def test_new_bar_rewrites_only_affected_month_partitions(
    spark, tmp_path, missing, most_rows
):
    bars = make_year_of_bars()
    late_df = create_df(
        spark, [{RUN_AT_COL: day(400), **bars.pop(missing)}], DELIVERED_BAR_SCHEMA
    )
    table = Table(spark, str(tmp_path), partition_by_month("date"))
    folders_before = set(
        analytics.create_incremental_table(create_df(spark, bars), table).folders()
    )
    analytics.refresh_incrementally(late_df, table)
    assert 0 < count_parquet_rows(set(table.folders()) - folders_before) <= most_rows
    assert count_parquet_rows(table.folders()) == 720


def test_deleted_date_rewrites_one_month_of_open_versions(spark, tmp_path):
    bars = make_year_of_bars()
    tables = analytics.build_indicators(create_df(spark, bars), str(tmp_path), day(400))
    snapshot = tables.snapshot("rsi")
    folders_before = set(snapshot.table.folders())
    analytics.build_indicators(
        create_df(spark, bars[:100] + bars[101:]), str(tmp_path), day(401)
    )
    assert count_parquet_rows(set(snapshot.table.folders()) - folders_before) == 60
    assert (snapshot.versions().count(), snapshot.open_versions().count()) == (720, 719)


def test_check_results_are_not_published_after_write_failure(spark, tmp_path):
    (tmp_path / "rsi").mkdir()
    (tmp_path / "rsi/rows").write_text("a file where a folder belongs")
    with pytest.raises(Exception, match="rsi/rows"):
        analytics.build_indicators(
            create_df(spark, make_daily_series("A", [1.0])), str(tmp_path), day(9)
        )
    assert not analytics.QualityReport(spark, str(tmp_path)).failures.exists()
