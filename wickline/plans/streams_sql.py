"""DuckDB SQL equivalents of the final tables in ``plans.streams``, without micro-batching."""

from wickline.plans.jobs_sql import JOB_LATEST_REFRESH
from wickline.plans.shared_sql import (
    BAR,
    BAR_VALUES_DESC,
    HAS_KEY,
    INTRADAY_ALIASES,
    TICKS,
    build_bars_query,
    build_drift_ctes,
    build_indicators_cte,
    build_training_opens_cte,
    build_response_ctes,
)

STREAM_UPSERT = f"""
SELECT DISTINCT ON (asset_pair, time_period_start) {BAR}, run_at FROM hourly_batches
WHERE {HAS_KEY} ORDER BY run_at DESC, {BAR_VALUES_DESC}
"""

STREAM_INSERT_ONLY = f"""
SELECT DISTINCT ON (asset_pair, time_period_start) {BAR}, run_at FROM daily_batches
WHERE {HAS_KEY} ORDER BY run_at, {BAR_VALUES_DESC}
"""

STREAM_INDICATORS = f"""
WITH closes AS (
    SELECT DISTINCT ON (asset_pair, time_period_start) *
    FROM (FROM real_time_data UNION ALL BY NAME FROM hourly_batches)
    WHERE {HAS_KEY} AND price_close IS NOT NULL ORDER BY run_at DESC NULLS LAST, price_close DESC
), {build_indicators_cte("closes", order="time_period_start")}
SELECT asset_pair, time_period_start, price_close, {INTRADAY_ALIASES} FROM indicators
"""

STREAM_FORECAST_REFRESH = f"""
WITH bars AS (
    SELECT DISTINCT ON (asset_pair, time_period_start) *
    FROM (FROM historical_data UNION ALL BY NAME FROM daily_batches)
    WHERE price_open IS NOT NULL ORDER BY run_at NULLS FIRST, price_open DESC
), {build_training_opens_cte("bars")}, {build_drift_ctes()}
FROM drift_forecasts
"""

STREAM_BARS_HOURLY = f"""
WITH {TICKS}, timely AS (FROM ticks WHERE received_at <= traded_at + INTERVAL 2 HOUR)
{build_bars_query("timely", "hour")}
"""

STREAM_LIVE_TICKER = f"""
WITH {TICKS}
SELECT DISTINCT ON (asset_pair) asset_pair, time_close AS last_time, price_close AS last_price,
    price_open AS day_open, price_high AS day_high, price_low AS day_low,
    volume_traded AS day_volume, trades_count AS day_trades
FROM ({build_bars_query("ticks", "day")}) ORDER BY time_period_start DESC
"""

STREAM_FORECAST_ALERTS = f"""
WITH {TICKS}, {build_training_opens_cte()}, {build_drift_ctes()}
SELECT asset_pair, traded_at::DATE AS day, count(*) FILTER (price > upper_bound) AS above,
    count(*) FILTER (price < lower_bound) AS below, min(traded_at) AS first_breach
FROM ticks JOIN drift_forecasts USING (asset_pair)
WHERE ts::DATE = traded_at::DATE + 1 AND price NOT BETWEEN lower_bound AND upper_bound
GROUP BY ALL
"""

STREAM_FEED_HEALTH = f"""
WITH {build_response_ctes("latest_responses")}, fresh AS (
    SELECT response_id FROM response_bars WHERE time_period_start >= fetched_at - INTERVAL 2 HOUR
)
SELECT split_part(asset_pair, '_', 1) AS exchange, date_trunc('hour', fetched_at) AS hour_start,
    count(*) AS polls, count(*) FILTER (outcome NOT IN ('ok', 'empty')) AS rejected,
    count(*) FILTER (outcome = 'empty') AS empty,
    count(*) FILTER (outcome = 'ok' AND response_id NOT IN (FROM fresh)) AS stale
FROM responses GROUP BY exchange, hour_start
"""

STREAM_LATEST_REFRESH = JOB_LATEST_REFRESH
