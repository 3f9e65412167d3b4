"""End-to-end CLI tests, from raw file ingestion to SQL queries on the published tables."""

import os
import shutil
import subprocess
import sys
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    bar,
    make_daily_series,
    day,
    hour,
    make_hourly_bar,
    to_json_payload,
    response,
    run_sql,
    make_staged_file,
    make_trade,
    values,
    write_datasets,
)
from wickline.cli.main import main
from wickline.plans import bars_sql
from wickline.sources.csv_stage import CsvStage
from wickline.sources.table import Table


def make_cli_helpers(spark, base_dir):
    """Return helpers to run a CLI command (``~`` expands to ``base_dir``) and read a table there."""

    def run_cli(command, *extra_args):
        return main([*command.replace("~", str(base_dir)).split(), *extra_args], spark)

    def read_values(table_name, *columns):
        return values(Table(spark, f"{base_dir}/{table_name}").read(), *columns)

    return run_cli, read_values


def save(path, text, landed_at):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    os.utime(path, (landed_at.timestamp(),) * 2)


def test_daily_pipeline_runs_from_raw_responses_to_sql(spark, tmp_path):
    run_cli, read_values = make_cli_helpers(spark, tmp_path)
    history = to_json_payload(make_daily_series("", [1.0, 2.0, 6.0]))
    save(tmp_path / "landing/asset_pair=A/history.json", history, day(3))
    assert (
        run_cli(
            "daily-chain --raw --responses ~/landing --table ~/raw/bars --output ~/out"
        )
        == 0
    )
    assert run_cli("check-indicators --output ~/out") == 0
    run_cli("forecast --bars ~/raw/bars --output ~/out --stored-model --horizon 2")
    run_cli("extract-history --raw --responses ~/landing --output ~/out")
    statement = """
        SELECT max(ma_7_day) AS average, (SELECT count(*) FROM raw.bars) AS bars,
            (SELECT count(*) FROM analytics.forecasts) AS forecasts
        FROM analytics.snapshot_moving_avg
    """
    database_args = "--database raw ~/raw --database analytics ~/out"
    run_cli(f"sql {database_args} --save-as ~/answer --statement", statement)
    assert read_values("answer", "average", "bars", "forecasts") == [(3, 3, 2)]


def test_failed_checks_exit_nonzero_until_table_is_repaired(spark, tmp_path):
    run_cli, read_values = make_cli_helpers(spark, tmp_path)
    write_datasets(tmp_path, historical_data=[bar("A", day(0), 1.0)] * 2)
    run_cli("import-bars --bars ~/historical_data.parquet --table ~/bars")
    run_cli("build-indicators --bars ~/bars --output ~/out --run-at 2026-03-05")
    assert run_cli("check-indicators --output ~/out") == 1
    run_cli("repair --table ~/bars --quarantine ~/removed")
    run_cli("build-indicators --bars ~/bars --output ~/out --run-at 2026-03-06")
    assert run_cli("check-indicators --output ~/out") == 0
    assert read_values("out/snapshot_rsi", "opened_run") == [day(5)]


def test_hourly_polls_are_loaded_extracted_purged_and_compacted(spark, tmp_path):
    run_cli, read_values = make_cli_helpers(spark, tmp_path)
    responses = [
        response(i, "A", hour(i + 1), [make_hourly_bar("", i, float(i))])
        for i in (1, 2, 3)
    ]
    write_datasets(tmp_path, latest_responses=responses)
    run_cli(
        "refresh-latest --responses ~/latest_responses.parquet --table ~/bars --no-purge"
    )
    assert read_values("bars", "price_close") == [1, 2, 3]
    run_cli("purge --table ~/bars --run-at 2026-03-01T04:00 --purge-hours 1")
    run_cli("compact --table ~/bars")
    assert read_values("bars", "price_close") == [1, 2]
    run_cli(
        "audit-responses --responses ~/latest_responses.parquet --hourly --output ~/out"
    )
    assert (
        read_values("out/response_audit", "feed", "outcome") == [("latest", "ok")] * 3
    )
    run_cli("extract-latest --responses ~/latest_responses.parquet --output ~/out")
    assert values(CsvStage(spark, f"{tmp_path}/out/extract").read(), "price_close") == [
        3
    ]


def test_csv_export_round_trips_through_staged_files(spark, tmp_path, capsys):
    run_cli, read_values = make_cli_helpers(spark, tmp_path)
    bars = make_daily_series('A,"B"', [1.5, 1e-8])
    write_datasets(tmp_path, historical_data=bars)
    run_cli("export-csv --bars ~/historical_data.parquet --output ~/export")
    shutil.copytree(capsys.readouterr().out.strip(), tmp_path / "files/feed=daily")
    hourly_file = make_staged_file(0, "hourly", day(1), [make_hourly_bar("C", 1, 7.0)])
    save(tmp_path / "files/feed=hourly/bars.csv", hourly_file["content"], day(1))
    run_cli(
        "load-files --raw --files ~/files --daily-table ~/d --hourly-table ~/h --quarantine ~/q"
    )
    assert read_values("d", *bars[0]) == values(bars, *bars[0])
    assert read_values("h", "price_close") == [7]


def test_runs_are_merged_upserted_versioned_and_corrected(spark, tmp_path):
    run_cli, read_values = make_cli_helpers(spark, tmp_path)
    batch_rows = [
        bar("A", day(0), float(i), run_at=day(i), time_close=hour(i)) for i in (1, 2)
    ]
    write_datasets(tmp_path, daily_batches=batch_rows)
    run_cli("load-runs --runs ~/daily_batches.parquet --table ~/first")
    run_cli("load-runs --runs ~/daily_batches.parquet --table ~/last --hourly")
    run_cli(
        "snapshot-bars --runs ~/daily_batches.parquet --table ~/versions --hard-deletes"
    )
    closes = [
        read_values(name, "price_close") for name in ("first", "last", "versions")
    ]
    assert closes == [[1], [2], [1, 2]]
    run_cli("apply-corrections --runs ~/daily_batches.parquet --table ~/first")
    assert read_values("first", "price_close") == [2]


def test_runs_refresh_and_publish_moving_averages(spark, tmp_path):
    run_cli, read_values = make_cli_helpers(spark, tmp_path)
    batch_rows = make_daily_series("A", [3.0, 5.0], run_at=day(2))
    write_datasets(
        tmp_path, historical_data=[bar("A", day(0), 1.0)], daily_batches=batch_rows
    )
    runs_arg = "--runs ~/daily_batches.parquet"
    run_cli(
        f"refresh-indicators {runs_arg} --bars ~/historical_data.parquet --table ~/rolling"
    )
    run_cli(f"publish-checked {runs_arg} --output ~/out")
    assert read_values("rolling", "ma_7_day") == [1, 3]
    assert read_values("out/checked_moving_avg", "ma_7_day") == [3, 4]


def test_dashboard_filtered_by_coin_and_date_uses_earlier_history(spark, tmp_path):
    run_cli, read_values = make_cli_helpers(spark, tmp_path)
    bars = make_daily_series("X_SPOT_A_USD", [1.0, 3.0, 8.0]) + make_daily_series(
        "X_SPOT_B_USD", [1.0] * 3
    )
    write_datasets(tmp_path, historical_data=bars)
    filter_args = "--coins A --first-date 2026-03-03 --last-date 2026-03-03"
    run_cli(f"dashboard --bars ~/historical_data.parquet --output ~/out {filter_args}")
    assert read_values("out/price_chart", "coin", "ma_7_day") == [("A", 2)]
    assert read_values("out/price_changes", "change") == [2]
    assert read_values("out/market_overview", "daily_close", "live_close") == [
        (8, None)
    ]


def test_batch_and_streaming_jobs_process_trades(spark, tmp_path):
    run_cli, read_values = make_cli_helpers(spark, tmp_path)
    write_datasets(
        tmp_path,
        trades=[make_trade(1, "A", hour(1), 2.0), make_trade(2, "A", hour(30), 4.0)],
    )
    run_cli("trades-to-indicators --trades ~/trades.parquet --output ~/out")
    assert read_values("out/moving_avg", "ma_7_day") == [2, 3]
    run_cli("stream --job ticker --landing ~/trades* --output ~/live")
    assert read_values("live/board", "price_high") == [4]


def test_raw_response_stream_resumes_after_restart(spark, tmp_path):
    run_cli, read_values = make_cli_helpers(spark, tmp_path)
    for hour_offset in (1, 5):
        payload = to_json_payload(
            [make_hourly_bar("", hour_offset, float(hour_offset))]
        )
        save(
            tmp_path / f"landing/asset_pair=A/{hour_offset}.json",
            payload,
            hour(hour_offset + 1),
        )
        run_cli(
            "stream --job hourly --raw --landing ~/landing --output ~/live --max-files 1"
        )
    assert read_values("live/hourly_bars", "asset_pair", "price_close") == [
        ("A", 1),
        ("A", 5),
    ]


@pytest.mark.parametrize("options", ["--job ticker --raw", "--job alerts"])
def test_stream_rejects_invalid_option_combinations(spark, tmp_path, options):
    run_cli, _ = make_cli_helpers(spark, tmp_path)
    with pytest.raises(SystemExit, match="--raw|--stored-bars"):
        run_cli(f"stream {options} --landing ~/landing --output ~/live")


def test_entry_point_runs_query_in_own_spark_session(spark, awkward_dir, tmp_path):
    command = [
        "query",
        "--name",
        "bars_daily",
        "--data",
        awkward_dir,
        "--save-as",
        str(tmp_path),
    ]
    result = subprocess.run(
        [sys.executable, "-m", "wickline", *command],
        cwd=Path(__file__).parent.parent,
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert (
        result.returncode == 0 and "published version 1" in result.stderr
    ), result.stderr
    assert_same_rows(
        Table(spark, str(tmp_path)).read(), run_sql(bars_sql.BARS_DAILY, awkward_dir)
    )
