"""Check that skew handling balances tasks, preserves results and adds no overhead without skew."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    collect_records,
    run_sql,
    values,
    new_session_with_conf,
)
from wickline.functions.utc import DAY
from wickline.operators import runs
from wickline.operators.balance import MIN_SKEW_ROWS, measure_key_distribution
from wickline.operators.bars import bars_from_trades
from wickline.operators.indicators import trade_indicators
from wickline.operators.keyed import lookup_join
from wickline.operators.ranges import range_partition_series
from wickline.operators.selection import get_earliest_bars
from wickline.operators.series import PairSeries, pair_window, cumulative_frame
from wickline.plans.catalog import all_queries
from wickline.plans.ingest_sql import HISTORY_ROW_CAP
from wickline.sources.datasets import read_dataset

QUERIES = all_queries()
# These settings split the longer edge-case series into chunks of at most one window frame.
AGGRESSIVE_SKEW_CONF = {MIN_SKEW_ROWS: "1", "spark.sql.shuffle.partitions": "24"}


@pytest.mark.parametrize(
    "name",
    """
    history_row_cap moving_avg volatility rsi_14 price_change hourly_indicators trade_indicators
    indicators_incremental exponential_moving_avg bars_daily bars_weekly_monthly activity_summary
    missing_day_ranges snapshot_rsi forecast_fit forecast_metrics forecast_backtest purge_losses
    job_latest_refresh job_indicators stream_indicators forecast_model_selection
    forecast_cross_validation dedupe_history
    """.split(),
)
def test_skew_splitting_preserves_results(spark, awkward_dir, name):
    assert_matches_sql(
        new_session_with_conf(spark, AGGRESSIVE_SKEW_CONF), name, awkward_dir
    )


@pytest.mark.parametrize(
    "name", ["forecast_holdout", "forecast_volume", "forecast_smoothing_fit"]
)
def test_skew_splitting_preserves_fitted_models(spark, awkward_dir, name):
    expected = collect_records(QUERIES[name](spark, awkward_dir))
    assert_same_rows(
        QUERIES[name](new_session_with_conf(spark, AGGRESSIVE_SKEW_CONF), awkward_dir),
        expected,
    )


@pytest.mark.parametrize(
    "name", ["historical_data", "real_time_data", "trades", "latest_responses"]
)
def test_edge_case_data_is_skewed_only_under_aggressive_conf(spark, awkward_dir, name):
    df = read_dataset(spark, awkward_dir, name)
    assert measure_key_distribution(df, ["asset_pair"]).is_even
    df = read_dataset(
        new_session_with_conf(spark, AGGRESSIVE_SKEW_CONF), awkward_dir, name
    )
    assert not measure_key_distribution(df, ["asset_pair"]).is_even


@pytest.mark.parametrize("limit", [1, 40, 500])
def test_skew_splitting_preserves_row_cap_and_flag(spark, awkward_dir, limit):
    bars = read_dataset(
        new_session_with_conf(spark, AGGRESSIVE_SKEW_CONF),
        awkward_dir,
        "historical_data",
    )
    expected = run_sql(HISTORY_ROW_CAP.replace("2000", str(limit)), awkward_dir)
    assert_same_rows(get_earliest_bars(bars, limit), expected)


def create_skewed_df(spark, num_rows):
    """Create a DataFrame with a third of its rows on one hot key and a third null-key duplicates."""
    group = F.col("id") % 3
    pair = F.when(group == 0, "long").when(
        group == 1, (F.col("id") % 500).cast("string")
    )
    time = F.when(group == 2, 7).otherwise(F.col("id"))
    return spark.range(num_rows, numPartitions=16).select(
        pair.alias("asset_pair"), time.alias("time")
    )


def with_neighbours(rows, window):
    return rows.withColumn("nearby", F.sum("time").over(window.rowsBetween(-4, 2)))


def test_skewed_rows_are_balanced_across_tasks(spark):
    series = PairSeries.of(
        create_skewed_df(spark, 600_000), ["time"], before=4, after=2
    )
    df = series.apply(with_neighbours).rows().withColumn("task", F.spark_partition_id())
    rows_per_task = values(
        df.groupBy("task").agg(F.count("nearby").alias("rows")), "rows"
    )
    assert sum(rows_per_task) == 600_000
    assert max(rows_per_task) < 600_000 / 5


def test_split_frames_and_running_sums_match_unsplit_window(spark):
    df = create_skewed_df(new_session_with_conf(spark, {MIN_SKEW_ROWS: "1"}), 3000)
    window = pair_window("time")
    expected = with_neighbours(df, window).withColumn(
        "total", F.sum("time").over(cumulative_frame(window))
    )
    series = PairSeries.of(df, ["time"], before=4, after=2).apply(with_neighbours)
    assert_same_rows(series.rows_with_running_sums({"total": F.col("time")}), expected)


def test_range_partitioning_balances_hot_key_and_duplicates(spark):
    def with_rolling_sum(rows, window):
        return rows.withColumn("total", F.sum("time").over(window.rowsBetween(-29, 0)))

    df = create_skewed_df(spark, 600_000).fillna({"asset_pair": "copied"})
    partitioned = (
        range_partition_series(df, ["time"], [], before=29)
        .apply(with_rolling_sum)
        .rows()
    )
    partition_stats = (
        partitioned.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("total"))
        .collect()
    )
    expected = with_rolling_sum(df.distinct(), pair_window("time")).agg(
        F.count("*"), F.sum("total")
    )
    assert tuple(
        sum(row[column] for row in partition_stats) for column in (1, 2)
    ) == tuple(expected.first())
    assert max(count for _, count, _ in partition_stats) < 400_000 / 4


@pytest.mark.parametrize(
    "job, scans",
    [(trade_indicators, 2), (lambda trades: bars_from_trades(trades, DAY), 1)],
)
def test_trade_jobs_avoid_redundant_scans(spark, sample_dir, job, scans):
    trades = read_dataset(
        new_session_with_conf(spark, AGGRESSIVE_SKEW_CONF), sample_dir, "trades"
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    plan = get_executed_plan(job(trades.mapInArrow(count_rows, trades.schema)))
    assert ("_chunk" in plan) == (job is trade_indicators)
    assert rows_read.value == scans * trades.count()


def test_lookup_join_on_aggregate_allows_aqe_skew_join(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    }
    df = create_skewed_df(new_session_with_conf(spark, skew_join_conf), 90_000).filter(
        "asset_pair IS NOT NULL"
    )
    min_times = df.groupBy("asset_pair").agg(F.min("time").alias("first"))
    assert "skew=true" not in get_executed_plan(
        df.join(min_times, "asset_pair", "left")
    )
    assert "skew=true" in get_executed_plan(lookup_join(df, min_times, ["asset_pair"]))


def test_exceeding_run_broadcast_limit_preserves_results(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(runs, "_MAX_BROADCAST_RUNS", 0)
    session = new_session_with_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    assert_matches_sql(session, "price_as_of_each_run", awkward_dir)
    assert_matches_sql(session, "scd2_hard_deletes", awkward_dir)


@pytest.mark.parametrize(
    "name",
    """
    price_change hourly_indicators trade_indicators rsi_wilder exponential_moving_avg
    bars_weekly_monthly daily_gap_fill ma_crossovers rsi_episodes coin_price_across_exchanges
    volume_spikes approx_price_quantiles forecast_drift forecast_metrics forecast_backtest
    history_row_cap band_breakouts period_returns forecast_cross_validation check_not_null
    """.split(),
)
def test_unskewed_data_uses_one_shuffle_and_no_python_udfs(spark, sample_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, sample_dir))
    assert plan.count("Exchange ") == 1
    assert "SinglePartition" not in plan
    assert "Python" not in plan


@pytest.mark.parametrize("name", ["latest_n_bars", "top_movers"])
def test_top_n_queries_apply_partial_limit_before_shuffle(spark, sample_dir, name):
    plan_lines = get_executed_plan(QUERIES[name](spark, sample_dir)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    lookback_plan = get_executed_plan(QUERIES["lookback_filter"](spark, sample_dir))
    drift_plan = get_executed_plan(QUERIES["forecast_drift"](spark, sample_dir))
    assert "GreaterThanOrEqual(time_period_start" in lookback_plan
    assert (
        "struct<time_period_start:timestamp,price_open:double,asset_pair:string>"
        in drift_plan
    )
