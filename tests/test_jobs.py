"""Test quarantining, incremental processing and crash recovery in batch jobs."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    bar,
    make_daily_series,
    day,
    create_df,
    hour,
    make_hourly_bar,
    read_published_tables,
    collect_records,
    response,
    run_sql,
    make_staged_file,
    values,
    write_datasets,
)
from wickline.functions.utc import timestamp_lit
from wickline.jobs import analytics, daily, extracts, loads
from wickline.jobs.dashboard import publish_dashboard
from wickline.jobs.forecasts import ForecastTables
from wickline.operators.indicators import MODEL_KEY, MODELS
from wickline.operators.selection import extract_requested_history
from wickline.plans import indicators_sql, jobs, jobs_sql, quality_sql
from wickline.plans.catalog import all_queries, sql_of
from wickline.schemas import (
    DELIVERED_BAR_SCHEMA,
    GRAINS,
    RESPONSE_SCHEMA,
    RUN_AT_COL,
    STAGED_FILE_SCHEMA,
)
from wickline.sources.csv_stage import CsvStage
from wickline.sources.datasets import read_dataset
from wickline.sources.partitioning import partition_by_month
from wickline.sources.responses import parse_responses
from wickline.sources.table import Table


def fail(*args, **kwargs):
    raise RuntimeError("failed for the test")


def test_history_load_keeps_requested_bars_and_quarantines_bad_responses(
    spark, tmp_path
):
    bars = [
        bar("", day(1), 1.0),
        bar("", hour(50), 2.0),
        bar("", day(3), 3.0),
        bar("", None, 4.0),
    ]
    responses = [
        response(1, "A", hour(80), [bar("", day(0), 0.5), *bars]),
        response(2, "A", hour(81), "[]"),
        # Synthetic HTML error page.
        response(3, "B", hour(82), "<html>"),
    ]
    table = loads.daily_table(spark, str(tmp_path))
    loads.load_history(
        create_df(spark, responses, RESPONSE_SCHEMA), table, lookback_days=2
    )
    assert values(table.read(), "time_period_start", "price_close") == [
        (day(1), 1),
        (day(2), 2),
    ]
    quarantined = values(
        loads.get_response_quarantine(table).read(), "response_id", "outcome", "payload"
    )
    assert quarantined == [(2, "empty", "[]"), (3, "malformed", "<html>")]
    assert list(tmp_path.glob("stage/**/*.csv.gz"))


def test_limit_keeps_earliest_bars_per_response(spark):
    prices = {day(2): 1.0, hour(30): 9.0, day(1): 3.0, day(0): 4.0, day(-2000): 5.0}
    bars = [bar("", start, price) for start, price in prices.items()]
    responses = create_df(
        spark,
        [response(response_id, "A", day(5), bars) for response_id in (1, 2)],
        RESPONSE_SCHEMA,
    )
    history_df = extract_requested_history(parse_responses(responses), limit=2)
    assert values(history_df, "price_close") == [4, 4, 9, 9]


def test_late_arriving_response_is_loaded(spark, tmp_path):
    table = loads.daily_table(spark, str(tmp_path))
    responses = [response(9, "A", day(5), [bar("", day(1), 1.0)])]
    loads.load_history(create_df(spark, responses, RESPONSE_SCHEMA), table)
    responses.append(
        response(1, "A", day(3), [bar("", day(0), 2.0), bar("", day(1), 3.0)])
    )
    loads.load_history(create_df(spark, responses, RESPONSE_SCHEMA), table)
    assert values(table.read(), "price_close") == [1, 2]


@pytest.mark.parametrize(
    "options, closes", [({}, [1, 3, 4]), ({"purge": None}, [1, 2, 3, 4])]
)
def test_purge_deletes_stored_bar_unless_disabled(spark, tmp_path, options, closes):
    stored = [
        make_hourly_bar("A", 8, 1.0),
        make_hourly_bar("A", 9, 2.0),
        make_hourly_bar("B", 9, 3.0),
    ]
    table = loads.hourly_table(spark, str(tmp_path)).create_if_absent(
        create_df(spark, stored)
    )
    responses = [
        response(1, "A", hour(10.1), [make_hourly_bar("", 10, 4.0)]),
        response(2, "B", hour(10), []),
    ]
    loads.refresh_latest(create_df(spark, responses, RESPONSE_SCHEMA), table, **options)
    assert values(table.read(), "price_close") == closes


def test_rejected_files_are_quarantined_with_reason(spark, tmp_path):
    valid_bar = bar("A", day(0), 1.0)
    # The malformed lines are synthetic.
    files = [
        make_staged_file(1, "daily", day(1), [valid_bar]),
        make_staged_file(2, "Daily", day(1), [valid_bar]),
        make_staged_file(3, "hourly", day(1), [valid_bar, "a,b"]),
        make_staged_file(4, "hourly", day(1), [",,,,n/a,,,,,,A"]),
    ]
    tables = [
        Table(spark, f"{tmp_path}/{name}") for name in ("daily", "hourly", "refused")
    ]
    loads.load_staged_files(create_df(spark, files, STAGED_FILE_SCHEMA), *tables)
    assert [table.read().count() for table in tables] == [1, 0, 3]
    assert values(tables[2].read(), "file_id", "reason") == [
        (2, "unknown_feed"),
        (3, "field_count"),
        (4, "bad_value price_open"),
    ]


def test_empty_response_preserves_latest_extract(spark, tmp_path):
    for bars in ([make_hourly_bar("", 1, 5.0)], []):
        responses = create_df(spark, [response(1, "A", hour(2), bars)], RESPONSE_SCHEMA)
        assert extracts.extract_latest(responses, str(tmp_path)).count() == len(bars)
        assert values(CsvStage(spark, f"{tmp_path}/extract").read(), "price_close") == [
            5
        ]


def test_audit_quarantines_all_unusable_responses(spark, awkward_dir, tmp_path):
    responses = read_dataset(spark, awkward_dir, "latest_responses")
    unusable = extracts.audit_feeds({"latest": responses}, str(tmp_path)).filter(
        "outcome != 'ok'"
    )
    columns = ("response_id", "outcome", "payload")
    quarantined = Table(spark, f"{tmp_path}/quarantine").read()
    assert values(quarantined, *columns) == values(
        unusable.join(responses, "response_id"), *columns
    )


def test_pair_failing_checks_is_published_and_reported_but_not_snapshotted(
    spark, tmp_path
):
    first_batch = make_daily_series("good", [1.0, 2.0]) + make_daily_series(
        "bad", [5.0, 6.0]
    )
    tables = analytics.build_indicators(
        create_df(spark, first_batch), str(tmp_path), day(10)
    )
    assert tables.quality.passed()

    second_batch = (
        make_daily_series("good", [9.0, 3.0], first_day=1)
        + [bar("bad", day(2), 7.0)] * 2
    )
    analytics.build_indicators(create_df(spark, second_batch), str(tmp_path), day(11))
    assert not tables.quality.passed()
    failures = tables.quality.failures.read()
    assert values(failures, "asset_pair", "check_name") == [("bad", "unique")] * 4
    assert values(tables.quality.results.read(), "passed") == [False] * 4 + [True] * 5
    assert values(tables.table("moving_avg").read(), "price_close") == [3, 7, 7, 9]
    assert values(tables.snapshot("moving_avg").versions(), "price_close") == [
        1,
        2,
        3,
        5,
        6,
    ]
    for model in MODELS:
        closed_versions = (
            tables.snapshot(model).versions().filter("valid_to IS NOT NULL")
        )
        assert values(closed_versions, *MODEL_KEY, "valid_to") == [
            ("good", date(2026, 3, 2), day(11))
        ]


def test_incremental_refresh_matches_full_rebuild(spark, tmp_path):
    bars = make_daily_series(
        "A", [float(i * i % 17) for i in range(900)]
    ) + make_daily_series("B", [1.0])
    late_bars = [bars.pop(i) for i in (899, 400, 0)]
    table, rebuilt = (
        Table(spark, f"{tmp_path}/{name}", partition_by_month("date")) for name in "ab"
    )
    analytics.create_incremental_table(create_df(spark, bars), table)
    analytics.create_incremental_table(create_df(spark, bars + late_bars), rebuilt)
    runs = create_df(
        spark,
        [{RUN_AT_COL: day(901), **row} for row in late_bars],
        DELIVERED_BAR_SCHEMA,
    )
    assert analytics.refresh_incrementally(runs, table).count() == 1 + 30 + 30
    assert analytics.refresh_incrementally(runs, table).count() == 0
    assert_same_rows(table.read(), rebuilt.read())


def test_validated_publish_resumes_across_runs(
    spark, awkward_dir, tmp_path, stop_at_every_step
):
    def publish(runs, subdir):
        tables = [
            Table(spark, f"{tmp_path}/{subdir}/{name}") for name in ("published", "log")
        ]
        analytics.publish_validated_averages(runs, *tables)
        return [table.read() for table in tables]

    runs = read_dataset(spark, awkward_dir, "daily_batches")
    publish(runs.filter(F.col(RUN_AT_COL) <= timestamp_lit(hour(240))), "continued")
    stop_at_every_step(tmp_path, lambda: publish(runs, "continued"))
    published, log = publish(runs, "continued")
    assert_same_rows(published, run_sql(quality_sql.CHECKED_PUBLISH, awkward_dir))
    assert_same_rows(log, publish(runs, "at once")[1])
    assert len(set(values(log, "column_name", "check_name"))) == 3


def test_dashboard_tables_match_reference_sql(spark, awkward_dir, tmp_path):
    bars = [read_dataset(spark, awkward_dir, grain.dataset) for grain in GRAINS]
    tables = publish_dashboard(*bars, str(tmp_path))
    queries = {name: query for name, query in all_queries().items() if name in tables}
    assert len(queries) == 8
    for name, query in queries.items():
        assert_same_rows(tables[name].read(), run_sql(sql_of(query), awkward_dir))


def daily_chain(spark, data_dir, root):
    responses = read_dataset(spark, data_dir, "history_responses")
    daily.run_daily_pipeline(
        responses, loads.daily_table(spark, f"{root}/daily"), root, day(20)
    )


def hourly_refresh(spark, data_dir, root):
    responses = read_dataset(spark, data_dir, "latest_responses")
    loads.refresh_latest(responses, loads.hourly_table(spark, f"{root}/hourly"))


def staged_file_load(spark, data_dir, root):
    tables = [Table(spark, f"{root}/{name}") for name in ("daily", "hourly", "refused")]
    loads.load_staged_files(read_dataset(spark, data_dir, "staged_files"), *tables)


def trades_to_indicators(spark, data_dir, root):
    analytics.build_indicators_from_trades(
        read_dataset(spark, data_dir, "trades"), root
    )


@pytest.mark.parametrize(
    "job", [daily_chain, hourly_refresh, staged_file_load, trades_to_indicators]
)
def test_job_interrupted_at_every_step_matches_uninterrupted_run(
    spark, awkward_dir, tmp_path, stop_at_every_step, job
):
    baseline_root = f"{tmp_path}/smooth"
    interrupted_root = f"{tmp_path}/bumpy"
    daily_bars = read_dataset(spark, awkward_dir, "historical_data")
    hourly_bars = read_dataset(spark, awkward_dir, "real_time_data")
    for root in (baseline_root, interrupted_root):
        loads.daily_table(spark, f"{root}/daily").replace(daily_bars)
        loads.hourly_table(spark, f"{root}/hourly").replace(hourly_bars)
    job(spark, awkward_dir, baseline_root)
    assert (
        stop_at_every_step(tmp_path, lambda: job(spark, awkward_dir, interrupted_root))
        >= 6
    )
    actual = read_published_tables(spark, interrupted_root)
    expected = read_published_tables(spark, baseline_root)
    assert actual.keys() == expected.keys()
    for name, rows in expected.items():
        assert_same_rows(actual[name], rows)


def test_failed_load_skips_downstream_jobs(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(CsvStage, "replace", fail)
    with pytest.raises(RuntimeError, match="failed for the test"):
        daily_chain(spark, awkward_dir, str(tmp_path))
    assert [folder.name for folder in tmp_path.iterdir()] == ["daily"]


@pytest.mark.parametrize(
    "branch, survivor",
    [
        ("build_indicators", "actuals_with_forecast"),
        ("build_forecasts", "snapshot_rsi"),
    ],
)
def test_branch_failure_does_not_block_other_branch(
    spark, awkward_dir, tmp_path, monkeypatch, branch, survivor
):
    monkeypatch.setattr(daily, branch, fail)
    with pytest.raises(RuntimeError, match="failed for the test"):
        daily_chain(spark, awkward_dir, str(tmp_path))
    assert Table(spark, f"{tmp_path}/{survivor}").read().count() > 0
    assert ForecastTables(spark, str(tmp_path)).model.exists() == (
        branch != "build_forecasts"
    )


@pytest.mark.parametrize("market", ["sample", "awkward"])
def test_daily_summary_is_consistent_with_merged_table(
    spark, sample_dir, awkward_dir, tmp_path, market
):
    data_dir = sample_dir if market == "sample" else awkward_dir
    merged = collect_records(run_sql(jobs_sql.JOB_HISTORY_LOAD, data_dir))
    expected_sql = f"""
        SELECT asset_pair, count(*) AS bars,
            count(*) - (
                SELECT count(*) FROM '{data_dir}/historical_data.parquet' earlier
                WHERE earlier.asset_pair = merged.asset_pair
            ) AS bars_added,
            count(DISTINCT date) = count(*) AND count(price_close) = count(*) AS checks_passed,
            if(checks_passed, bars, 0) AS snapshot_rows, max(date) AS last_date,
            if(checks_passed, arg_max(ma_30_day, date), NULL) AS ma_30_day,
            if(checks_passed, any_value(last_rsi), NULL) AS rsi_14_day,
            if(any_value(next_time) IS NULL, 0, 7) AS forecast_rows,
            any_value(next_time) AS next_time
        FROM ({indicators_sql.MOVING_AVG}) merged
        JOIN (
            SELECT asset_pair, arg_max(rsi_14_day, date) AS last_rsi
            FROM ({indicators_sql.RSI_14}) GROUP BY ALL
        ) USING (asset_pair)
        LEFT JOIN (
            SELECT asset_pair, max(time_period_start) + INTERVAL 1 DAY AS next_time
            FROM historical_data WHERE price_open IS NOT NULL AND time_period_start IS NOT NULL
            GROUP BY ALL HAVING count(*) >= 3 AND count(*) = count(DISTINCT time_period_start)
        ) USING (asset_pair)
        GROUP BY merged.asset_pair
    """
    summary = collect_records(jobs.job_daily(spark, data_dir))
    for row in summary:
        assert (row.pop("next_forecast") is None) == (row["next_time"] is None)
    assert_same_rows(
        summary, run_sql(expected_sql, write_datasets(tmp_path, historical_data=merged))
    )
