"""Test streaming jobs: crash recovery, batch replay, out-of-order data and side outputs."""

from datetime import timedelta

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
    response,
    count_parquet_rows,
    run_sql,
    make_trade,
    values,
)
from wickline.functions.utc import EPOCH, HOUR, from_micros, shift_time
from wickline.jobs.analytics import build_indicators
from wickline.jobs.daily import run_daily_pipeline
from wickline.jobs.loads import daily_table
from wickline.operators.checks import Unique
from wickline.operators.incremental import (
    compute_first_published_indicators,
    find_backfilled_pairs,
)
from wickline.operators.indicators import compute_daily_indicators, hourly_indicators
from wickline.operators.keyed import union_all
from wickline.operators.prices import to_daily_prices
from wickline.plans import jobs, streams, streams_sql
from wickline.schemas import END, PERIOD_START_COL
from wickline.sources.datasets import read_dataset
from wickline.streaming import feeds
from wickline.streaming.bar_tables import (
    InsertOnlyBars,
    LiveForecasts,
    LiveIndicators,
    UpsertBars,
)
from wickline.streaming.feeds import read_landing_stream
from wickline.streaming.responses import DailyRefresh, FeedHealth, HourlyRefresh
from wickline.streaming.trades import ForecastAlerts, LiveHourlyBars, LiveTicker

# Maps each job class to its input dataset, initial bar datasets and expected-result SQL.
ORDER_INDEPENDENT_JOBS = {
    UpsertBars: ("hourly_batches", [], streams_sql.STREAM_UPSERT),
    InsertOnlyBars: ("daily_batches", [], streams_sql.STREAM_INSERT_ONLY),
    LiveIndicators: (
        "hourly_batches",
        ["real_time_data"],
        streams_sql.STREAM_INDICATORS,
    ),
    LiveForecasts: (
        "daily_batches",
        ["historical_data"],
        streams_sql.STREAM_FORECAST_REFRESH,
    ),
    LiveHourlyBars: ("trades", [], streams_sql.STREAM_BARS_HOURLY),
    LiveTicker: ("trades", [], streams_sql.STREAM_LIVE_TICKER),
    ForecastAlerts: ("trades", ["historical_data"], streams_sql.STREAM_FORECAST_ALERTS),
    FeedHealth: ("latest_responses", [], streams_sql.STREAM_FEED_HEALTH),
    HourlyRefresh: (
        "latest_responses",
        ["real_time_data"],
        streams_sql.STREAM_LATEST_REFRESH,
    ),
}


def write_to_landing(job, rows):
    if isinstance(rows, list):
        rows = create_df(job.spark, rows, job.input_schema)
    rows.write.mode("append").parquet(f"{job.output}/landing")


def process_available(job):
    stream_df = read_landing_stream(
        job.spark, f"{job.output}/landing", job.input_schema
    )
    job.start(stream_df).awaitTermination()


def write_and_process(job, rows):
    write_to_landing(job, rows)
    process_available(job)


@pytest.mark.parametrize("kind", ORDER_INDEPENDENT_JOBS)
def test_out_of_order_batches_match_sql_after_crashes_and_replays(
    spark, awkward_dir, tmp_path, stop_at_every_step, kind
):
    feed, initial_datasets, expected_sql = ORDER_INDEPENDENT_JOBS[kind]
    job = kind(
        spark,
        str(tmp_path),
        *[read_dataset(spark, awkward_dir, name) for name in initial_datasets],
    )
    first_batch, second_batch = read_dataset(spark, awkward_dir, feed).randomSplit(
        [1.0, 1.0], seed=3
    )
    write_and_process(job, first_batch)
    write_to_landing(job, second_batch)
    assert stop_at_every_step(tmp_path, lambda: process_available(job)) >= 2
    assert_same_rows(job.result(), run_sql(expected_sql, awkward_dir))


def test_live_bars_and_late_trades_recover_from_crashes_and_replays(
    spark, awkward_dir, tmp_path, stop_at_every_step
):
    job = LiveHourlyBars(spark, str(tmp_path))
    trades = read_dataset(spark, awkward_dir, "trades")
    write_and_process(job, trades.filter(F.col("received_at") <= day(11)))
    write_to_landing(job, trades.filter(F.col("received_at") > day(10)))
    assert stop_at_every_step(tmp_path, lambda: process_available(job)) == 6
    assert_same_rows(job.result(), run_sql(streams_sql.STREAM_BARS_HOURLY, awkward_dir))
    late_trades_sql = """
        SELECT DISTINCT * FROM trades
        WHERE asset_pair NOTNULL AND price NOTNULL AND received_at > traded_at + INTERVAL 2 HOUR
    """
    assert_same_rows(job.too_late.read(), run_sql(late_trades_sql, awkward_dir))


def test_hourly_refresh_recovers_from_crashes_and_replays(
    spark, awkward_dir, tmp_path, stop_at_every_step
):
    job = HourlyRefresh(
        spark, str(tmp_path), read_dataset(spark, awkward_dir, "real_time_data")
    )
    polls = read_dataset(spark, awkward_dir, "latest_responses")
    write_and_process(job, polls.filter(F.col("fetched_at") <= hour(10)))
    write_to_landing(job, polls)
    assert stop_at_every_step(tmp_path, lambda: process_available(job)) == 6
    assert_same_rows(
        job.result(), run_sql(streams_sql.STREAM_LATEST_REFRESH, awkward_dir)
    )


def test_partial_bar_is_published_then_updated(spark, tmp_path):
    job = LiveHourlyBars(spark, str(tmp_path))
    columns = ("price_open", "price_close", "trades_count")
    first_trade = make_trade(1, "A", hour(1.5), 10.0)
    write_and_process(
        job, [first_trade, make_trade(2, "B", day(9), 1.0, delay=hour(1) - day(9))]
    )
    assert values(job.result(), *columns) == [(1, 1, 1), (10, 10, 1)]

    boundary_trade = make_trade(3, "A", hour(1), 8.0, delay=2 * HOUR)
    late_trade = make_trade(
        4, "A", hour(1.9), 99.0, delay=2 * HOUR + timedelta(microseconds=1)
    )
    write_and_process(job, [first_trade, boundary_trade, late_trade])
    assert values(job.result(), *columns) == [(1, 1, 1), (8, 10, 2)]
    assert values(job.too_late.read(), "trade_id") == [4]


@pytest.mark.parametrize("kind, close", [(UpsertBars, 99), (InsertOnlyBars, 11)])
def test_null_key_rows_are_quarantined_once(
    spark, tmp_path, stop_at_every_step, kind, close
):
    job = kind(spark, str(tmp_path))
    write_and_process(
        job,
        [
            make_hourly_bar("A", 9, 11.0, run_at=day(1)),
            make_hourly_bar(None, 9, 1.0, run_at=day(1)),
        ],
    )
    write_to_landing(
        job,
        [
            make_hourly_bar("A", 9, 99.0, run_at=day(2)),
            make_hourly_bar("A", None, 2.0, run_at=day(2)),
        ],
    )
    stop_at_every_step(tmp_path, lambda: process_available(job))
    assert values(job.result(), "price_close") == [close]
    assert values(job.quarantine.read(), "price_close") == [1, 2]

    versions = job.bars.version(), job.quarantine.version()
    write_and_process(job, [])
    assert (job.bars.version(), job.quarantine.version()) == versions


def test_out_of_order_trades_are_aggregated_or_quarantined(spark, tmp_path):
    job = LiveHourlyBars(spark, str(tmp_path))
    write_and_process(
        job, [make_trade(1, "B", hour(6), 1.0), make_trade(2, "B", day(9), 1.0)]
    )
    write_and_process(
        job,
        [
            make_trade(3, "A", hour(1.5), 2.0),
            make_trade(4, "A", hour(-6), 3.0, delay=7 * HOUR),
        ]
        * 2,
    )
    assert values(job.result(), "asset_pair", "trades_count") == [
        ("A", 1),
        ("B", 1),
        ("B", 1),
    ]
    assert values(job.too_late.read(), "trade_id") == [4]


def track_partition_reads(table):
    """Patch ``table.read`` and return a set that accumulates the partitions it reads."""
    partitions_read, original_read = set(), table.read

    def read_and_track(partitions=None):
        partitions_read.update(table.partitions() if partitions is None else partitions)
        return original_read(partitions)

    table.read = read_and_track
    return partitions_read


def test_live_indicators_prune_partitions_and_match_full_rebuild(spark, tmp_path):
    closes = {("A", offset): float(offset * offset % 23) for offset in range(0, 720, 2)}
    closes |= {("sparse", offset): float(offset) for offset in (0, 300)}

    def make_bars():
        return [
            make_hourly_bar(pair, offset, close)
            for (pair, offset), close in closes.items()
        ]

    job = LiveIndicators(spark, str(tmp_path), create_df(spark, make_bars()))
    partitions_read = track_partition_reads(job.indicators)
    steps = [
        ([("A", 720)], 624, 31),
        ([("A", 721), ("A", 722), ("sparse", 722), ("A", 615)], 624, 8),
        ([("A", 630)], 624, 5),
        ([("A", 900), ("sparse", 900)], 804, 6),
    ]
    for changes, cutoff_hour, max_partitions in steps:
        partitions_read.clear()
        closes |= dict.fromkeys(changes, 99.0)
        write_and_process(
            job,
            [
                make_hourly_bar(pair, offset, 99.0, run_at=day(300))
                for pair, offset in changes
            ],
        )
        assert from_micros(job.before_cut.mark("cut")) == hour(cutoff_hour)
        assert len(partitions_read) <= max_partitions
    rebuilt = hourly_indicators(create_df(spark, make_bars())).withColumn(
        PERIOD_START_COL, shift_time(END, -HOUR)
    )
    assert_same_rows(job.result(), rebuilt.select(job.result().columns))


def test_live_forecasts_read_and_rewrite_only_affected_bucket(spark, tmp_path):
    stored = [
        row
        for pair in range(40)
        for row in make_daily_series(str(pair), [1.0, 2.0, 3.0])
    ]
    job = LiveForecasts(spark, str(tmp_path), create_df(spark, stored))
    write_and_process(
        job, [{**row, "run_at": day(9), "price_open": 9.0} for row in stored]
    )
    assert (job.opens.version(), job.forecasts.version()) == (1, 1)

    partitions_read = track_partition_reads(job.opens)
    folders_before = set(job.forecasts.folders())
    write_and_process(job, [bar("7", day(3), 7.0, run_at=day(9))])
    assert len(partitions_read) == 1
    assert (
        count_parquet_rows(set(job.forecasts.folders()) - folders_before)
        <= count_parquet_rows(folders_before) / 4
    )
    assert values(job.result().filter("step = 1"), "forecast") == [4] * 39 + [9]


def test_replay_scales_batch_count_with_input_and_preserves_order(
    spark, tmp_path, monkeypatch
):
    job = LiveTicker(spark, str(tmp_path))
    batches = []
    monkeypatch.setattr(
        job, "apply", lambda batch: batches.append(values(batch.rows, "trade_id"))
    )
    monkeypatch.setattr(feeds, "_BATCH_ROWS_PER_TASK", 2)
    trades = [make_trade(i, "A", hour(i), 1.0) for i in reversed(range(80))]
    feeds.replay(job, create_df(spark, trades, job.input_schema), "received_at")
    assert batches == [list(range(start, start + 16)) for start in range(0, 80, 16)]


def test_job_compacts_tables_periodically(spark, tmp_path):
    job = InsertOnlyBars(spark, str(tmp_path))
    job.compact_every = 3
    for batch_index, folder_count in enumerate([1, 2, 1]):
        write_and_process(job, [make_hourly_bar("A", batch_index, 1.0, run_at=day(1))])
        assert len(job.bars.folders()) == folder_count
    assert job.result().count() == 3


def test_new_checkpoint_is_not_treated_as_replay(spark, tmp_path):
    first_job = LiveTicker(spark, f"{tmp_path}/first")
    write_and_process(first_job, [make_trade(1, "A", hour(1), 5.0)])
    second_job = LiveTicker(spark, f"{tmp_path}/second")
    second_job.board, second_job.ledger = first_job.board, first_job.ledger
    write_and_process(
        second_job, [make_trade(1, "A", hour(1), 5.0), make_trade(2, "A", hour(2), 6.0)]
    )
    assert values(second_job.result(), "last_price", "day_trades") == [(6, 2)]


def test_processing_time_trigger_keeps_query_active(spark, tmp_path):
    job = LiveTicker(spark, str(tmp_path))
    write_to_landing(job, [make_trade(1, "A", hour(1), 5.0)])
    query = job.start(
        read_landing_stream(spark, f"{tmp_path}/landing", job.input_schema), "0 seconds"
    )
    try:
        query.processAllAvailable()
        write_to_landing(job, [make_trade(2, "A", hour(25), 6.0)])
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert values(job.result(), "day_open", "day_trades") == [(6, 1)]


def test_daily_refresh_matches_batch_job(spark, awkward_dir):
    streamed = streams.stream_daily_refresh(spark, awkward_dir)
    # A single batch run never snapshots a pair that fails its checks, but the stream keeps
    # the snapshots taken before the pair started failing.
    normalized_snapshot_rows = F.when(
        F.col("checks_passed"), F.col("snapshot_rows")
    ).otherwise(0)
    batch = jobs.job_daily(spark, awkward_dir)
    assert_same_rows(
        streamed.withColumn("snapshot_rows", normalized_snapshot_rows), batch
    )


STORED_DAILY_BARS = [
    *make_daily_series("fails late", [1.0, 2.0]),
    *make_daily_series("has a gap", [4.0, 5.0], first_day=1),
    *make_daily_series("quiet", [7.0, 8.0, 9.0]),
]
HISTORY_RESPONSES = [
    response(1, "fails late", day(3), make_daily_series("", [1.0, 2.0, 3.0])),
    response(2, "has a gap", day(4), make_daily_series("", [6.0], first_day=3)),
    response(3, "fails late", day(5), make_daily_series("", [None, 5.0], first_day=3)),
    response(4, "has a gap", day(5), make_daily_series("", [30.0, 4.0, 5.0, 6.0, 7.0])),
]


def test_daily_refresh_output_is_independent_of_batching_and_crashes(
    spark, tmp_path, stop_at_every_step
):
    stored = create_df(spark, STORED_DAILY_BARS)
    single_batch_job, multi_batch_job = (
        DailyRefresh(spark, f"{tmp_path}/{name}", stored) for name in ("one", "two")
    )
    write_and_process(single_batch_job, HISTORY_RESPONSES)
    write_and_process(multi_batch_job, HISTORY_RESPONSES[:1])
    write_to_landing(multi_batch_job, HISTORY_RESPONSES[1:])
    assert (
        stop_at_every_step(tmp_path, lambda: process_available(multi_batch_job)) >= 10
    )
    expected = read_published_tables(spark, single_batch_job.output)
    for name, rows in read_published_tables(spark, multi_batch_job.output).items():
        for row in rows + expected[name]:
            row.pop("batch", None)
        assert_same_rows(rows, expected[name])
    assert values(
        expected["snapshot_moving_avg"], "asset_pair", "opened_run", "ma_7_day"
    ) == [
        *[
            ("fails late", EPOCH, 1),
            ("fails late", EPOCH, 1.5),
            ("fails late", day(3), 2),
        ],
        *[("has a gap", EPOCH, 4), ("has a gap", EPOCH, 4.5), ("has a gap", day(4), 5)],
        *[("has a gap", day(5), 10.4), ("has a gap", day(5), 30)],
        *[("quiet", EPOCH, 7), ("quiet", EPOCH, 7.5), ("quiet", EPOCH, 8)],
    ]


def test_daily_refresh_matches_per_response_runs_and_skips_rebuild_without_new_bars(
    spark, tmp_path
):
    stored = create_df(spark, STORED_DAILY_BARS)
    batch_output = f"{tmp_path}/by hand"
    table = daily_table(spark, f"{tmp_path}/bars").create_if_absent(stored)
    build_indicators(stored, batch_output, EPOCH)
    for response_row in HISTORY_RESPONSES[1::2]:
        responses = create_df(spark, [response_row], DailyRefresh.input_schema)
        run_daily_pipeline(responses, table, batch_output, response_row["fetched_at"])
    job = DailyRefresh(spark, f"{tmp_path}/stream", stored)
    write_and_process(job, HISTORY_RESPONSES[1::2])
    streamed = read_published_tables(spark, job.output)
    for name, rows in read_published_tables(spark, batch_output).items():
        assert_same_rows(streamed[name], rows)

    def list_versions():
        return set(tmp_path.glob("stream/*/versions/*")) - set(
            tmp_path.glob("*/daily_bars/*/*")
        )

    versions_before = list_versions()
    write_and_process(
        job,
        [
            HISTORY_RESPONSES[1],
            response(9, "quiet", day(6), make_daily_series("", [7.0, 8.0])),
        ],
    )
    assert list_versions() == versions_before


def create_loads_df(spark, *loads):
    """Create bars with a ``turn`` (load sequence) column from ``(load_seq, pair, days)`` tuples."""
    load_dfs = [
        create_df(
            spark,
            [
                make_daily_series(pair, [1.0 + offset * offset % 17], first_day=offset)[
                    0
                ]
                for offset in days
            ],
        )
        .withColumn("turn", F.lit(load_seq).cast("int"))
        .withColumn("run_at", F.lit(EPOCH))
        for load_seq, pair, days in loads
    ]
    return union_all(*load_dfs)


def test_find_backfilled_pairs_excludes_append_only_pairs(spark):
    append_only_loads = (None, "grows", [0, 1]), (1, "grows", [2]), (2, "grows", [5])
    bars = create_loads_df(
        spark,
        *append_only_loads,
        (None, "filled", [0, 2]),
        (1, "filled", [3]),
        (2, "filled", [1]),
    )
    assert values(
        find_backfilled_pairs(to_daily_prices(bars), "turn"), "asset_pair"
    ) == ["filled"]


def test_published_bars_fill_window_frames_but_are_not_republished(spark):
    gaps = [40, 75, 90]
    published = (None, "A", sorted(set(range(100)).difference(gaps)))
    bars = create_loads_df(
        spark, published, (1, "A", [40, 100]), (2, "A", [75, 90, 101])
    )
    rebuilds = [
        compute_daily_indicators(
            bars.filter(f"turn IS NULL OR turn <= {load_seq}"), "turn"
        )
        .filter(F.col("turn") == load_seq)
        .drop("turn")
        for load_seq in (1, 2)
    ]
    first_published = compute_first_published_indicators(bars, F.col("turn"))
    assert_same_rows(first_published.select(rebuilds[0].columns), union_all(*rebuilds))


def test_unique_check_finds_duplicate_dates_before_and_after_epoch(spark):
    days = [*range(-40, 40), -17, -16, -1, 0, 0, 15, 16, None, None]
    df = spark.range(1).select(F.lit("A").alias("asset_pair"), F.explode(F.lit(days)))
    df = df.withColumn("date", F.date_from_unix_date("col"))
    expected = df.dropna().groupBy("asset_pair", "date").count().filter("count > 1")
    assert_same_rows(Unique("rsi", "date").violations(df, ["asset_pair"]), expected)


def test_small_table_bucket_count_uses_default_parallelism(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    job = DailyRefresh(session, str(tmp_path), create_df(session, STORED_DAILY_BARS))
    assert job.bars.partitioning().buckets == spark.sparkContext.defaultParallelism
