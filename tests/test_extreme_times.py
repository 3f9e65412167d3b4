"""Test jobs with boundary, Gregorian cutover and pre-epoch timestamps."""

from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pytest

from tests.support import (
    assert_matches_sql,
    bar,
    hour,
    response,
    make_trade,
    write_datasets,
)
from wickline.functions.utc import DAY, HOUR

START_DATES = [(1, 1, 1), (1582, 10, 3), (1969, 12, 29), (2026, 3, 1), (9999, 12, 24)]


def write_extreme_time_datasets(output_dir):
    rows = defaultdict(list)
    for pair_id, start_date in enumerate(START_DATES):
        pair, start = f"pair {pair_id}", datetime(*start_date, tzinfo=UTC)
        daily_bars = [bar(pair, start + i * DAY, 1.0 + i * i) for i in range(5)]
        hourly_bars = [bar(pair, start + i * HOUR, 1.0 + i * i, HOUR) for i in range(5)]
        rows["historical_data"] += daily_bars[:4]
        rows["real_time_data"] += hourly_bars[:4]
        rows["hourly_batches"] += [
            {**row, "run_at": hour(9), "price_close": 7.0} for row in hourly_bars
        ]
        rows["history_responses"].append(
            response(pair_id, pair, start + 6 * DAY, daily_bars)
        )
        rows["latest_responses"].append(response(pair_id, pair, start, hourly_bars[3:]))
        rows["trades"] += [
            make_trade(
                10 * pair_id + i, pair, start + i * DAY, 90.0 + i, delay=timedelta(0)
            )
            for i in range(5)
        ]
    return write_datasets(output_dir, **rows)


@pytest.mark.parametrize(
    "name",
    """
    csv_export purge_recent job_history_load job_latest_refresh job_trades_to_indicators
    stream_indicators stream_bars_hourly stream_live_ticker stream_forecast_alerts
    stream_latest_refresh
    """.split(),
)
def test_extreme_times(spark, tmp_path, name):
    assert_matches_sql(spark, name, write_extreme_time_datasets(tmp_path))
