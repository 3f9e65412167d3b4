"""Check that approximate aggregates match exact results within their error bounds."""

import math
import random
from datetime import timedelta

import pytest

from tests.support import (
    bar,
    day,
    hour,
    collect_records,
    run_sql,
    make_trade,
    values,
    write_datasets,
)
from wickline.operators.sketches import estimate_active_pairs
from wickline.plans import estimates
from wickline.plans.shared_sql import RATIOS, TICKS
from wickline.sources.datasets import read_dataset

TIMED_TRADES_CTE = """timed AS (
    SELECT DISTINCT *, split_part(asset_pair, '_', 1) AS exchange, traded_at::DATE AS day
    FROM trades WHERE asset_pair IS NOT NULL AND traded_at IS NOT NULL
)"""


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write datasets with groups far too large for the sketches to represent exactly."""
    rng = random.Random(4)
    trades = [
        make_trade(
            trade_id,
            "X_SPOT_HOT_USD" if trade_id % 2 else f"X_SPOT_{rng.randrange(30_000)}_USD",
            hour(1) if trade_id % 2 else day(rng.randrange(35)),
            rng.lognormvariate(0, 1),
            delay=timedelta(seconds=rng.paretovariate(0.7)),
        )
        for trade_id in range(120_000)
    ]
    bars = [
        bar(str(pair), day(i), rng.uniform(1, 2))
        for pair in range(9000)
        for i in (0, 1)
    ]
    folder = tmp_path_factory.mktemp("crowded")
    return write_datasets(
        folder, trades=trades + trades[:2] * 20_000, historical_data=bars
    )


@pytest.fixture(params=["awkward_dir", "sample_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def match_rows_by_key(estimated, exact, *key):
    """Assert that both results have the same keys and return (estimated, exact) row pairs."""
    estimated, exact = collect_records(estimated), collect_records(exact)
    assert exact and values(estimated, *key) == values(exact, *key)
    sorted_results = [
        sorted(rows, key=lambda row: [row[k] for k in key])
        for rows in (estimated, exact)
    ]
    return zip(*sorted_results)


def assert_quantiles(row, sorted_values, quantiles, rank_error):
    for name, quantile in quantiles.items():
        min_rank = max(math.floor((quantile - rank_error) * len(sorted_values)), 1)
        assert (
            row[name]
            in sorted_values[
                min_rank - 1 : math.ceil((quantile + rank_error) * len(sorted_values))
            ]
        )
    assert [row[name] for name in quantiles] == sorted(row[name] for name in quantiles)


def test_price_quantiles_within_rank_error(spark, data_dir):
    exact_sql = f"""
        WITH {TICKS} SELECT asset_pair, traded_at::DATE AS day, list(price ORDER BY price) AS prices
        FROM ticks GROUP BY ALL
    """
    bands = estimates.approx_price_quantiles(spark, data_dir)
    for row, exact in match_rows_by_key(
        bands, run_sql(exact_sql, data_dir), "asset_pair", "day"
    ):
        assert row["trades_count"] == len(exact["prices"])
        assert_quantiles(
            row, exact["prices"], {"p05": 0.05, "p50": 0.5, "p95": 0.95}, 0.01
        )


def test_market_breadth_within_rank_error(spark, data_dir):
    exact_sql = f"""
        WITH {RATIOS}
        SELECT date, list(price_ratio ORDER BY price_ratio) AS ratios FROM ratios GROUP BY ALL
    """
    breadth = estimates.approx_market_breadth(spark, data_dir)
    for row, exact in match_rows_by_key(breadth, run_sql(exact_sql, data_dir), "date"):
        ratios = exact["ratios"]
        counts = (
            len(ratios),
            sum(ratio > 1 for ratio in ratios),
            sum(ratio < 1 for ratio in ratios),
        )
        assert (row["pairs"], row["rising"], row["falling"]) == counts
        assert_quantiles(row, ratios, {"p10": 0.1, "p50": 0.5, "p90": 0.9}, 0.01)


def test_feed_delay_within_rank_error(spark, data_dir):
    exact_sql = f"""
        WITH {TIMED_TRADES_CTE}
        SELECT exchange, list_sort(list(epoch_us(received_at) - epoch_us(traded_at))) AS delays,
            count(*) FILTER (received_at > traded_at + INTERVAL 2 HOUR) AS late
        FROM timed GROUP BY ALL
    """
    quantiles = {"p50_us": 0.5, "p99_us": 0.99, "p999_us": 0.999}
    delays = estimates.approx_feed_delay(spark, data_dir)
    for row, exact in match_rows_by_key(
        delays, run_sql(exact_sql, data_dir), "exchange"
    ):
        assert (row["trades_count"], row["late_trades"]) == (
            len(exact["delays"]),
            exact["late"],
        )
        assert_quantiles(row, exact["delays"], quantiles, 0.0005)


def test_active_pair_counts_within_relative_error(spark, data_dir):
    count_exprs = ", ".join(
        f"count(DISTINCT asset_pair) FILTER (today.day - timed.day < {days}) AS pairs_{days}_day"
        for days in (1, 7, 30)
    )
    exact_sql = f"""
        WITH {TIMED_TRADES_CTE}
        SELECT exchange, today.day, {count_exprs}
        FROM (SELECT DISTINCT exchange, day FROM timed) today JOIN timed USING (exchange)
        WHERE timed.day <= today.day GROUP BY ALL
    """
    active_pairs = estimates.approx_active_pairs(spark, data_dir)
    for row, exact in match_rows_by_key(
        active_pairs, run_sql(exact_sql, data_dir), "exchange", "day"
    ):
        for name in ("pairs_1_day", "pairs_7_day", "pairs_30_day"):
            assert row[name] == pytest.approx(exact[name], rel=0.03)


def test_distinct_counts_ignore_row_order_and_duplicates(spark, crowded_dir):
    trades = read_dataset(spark, crowded_dir, "trades")
    baseline = estimate_active_pairs(trades)
    shuffled = estimate_active_pairs(trades.union(trades).repartition(5))
    assert values(shuffled, *baseline.columns) == values(baseline, *baseline.columns)
