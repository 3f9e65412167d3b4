"""DuckDB SQL equivalents of the queries in ``plans.jobs``, except those with momentum forecasts."""

from wickline.plans.shared_sql import (
    BAR,
    FILE_LINES_CTES,
    PRICE_VOLUME_RATIO,
    PRICES,
    REQUESTED_BARS_CTES,
    TICKS,
    build_bars_query,
    build_indicators_cte,
    build_insert_only_query,
    build_response_ctes,
    build_upsert_query,
)

JOB_HISTORY_LOAD = f"""
WITH {REQUESTED_BARS_CTES}
SELECT {BAR} FROM ({build_insert_only_query("historical_data", "requested_bars", "fetched_at, response_id")})
"""

JOB_LATEST_REFRESH = f"""
WITH {build_response_ctes("latest_responses")}
SELECT {BAR} FROM (FROM real_time_data UNION ALL BY NAME FROM response_bars) bar
WHERE NOT EXISTS (
    FROM response_bars later
    WHERE later.asset_pair = bar.asset_pair
        AND (bar.response_id IS NULL
            OR (later.fetched_at, later.response_id) > (bar.fetched_at, bar.response_id))
        AND (bar.time_period_start >= later.fetched_at - INTERVAL 2 HOUR
            OR bar.time_period_start = later.time_period_start)
)
"""

JOB_STAGED_FILE_LOAD = f"""
WITH {FILE_LINES_CTES},
staged AS (SELECT file_bars.*, feed, staged_at FROM file_bars JOIN staged_files USING (file_id)),
daily AS (FROM staged WHERE feed = 'daily'),
hourly AS (FROM staged WHERE feed = 'hourly')
SELECT 'historical_data' AS target, {BAR}
FROM ({build_insert_only_query("historical_data", "daily", "staged_at, file_id")})
UNION ALL
SELECT 'real_time_data', {BAR} FROM ({build_upsert_query("real_time_data", "hourly", "staged_at, file_id")})
"""

JOB_INDICATORS = f"""
WITH {PRICES}, {build_indicators_cte("prices")}
SELECT asset_pair, date, price_close, volume_traded, ma_7_day, ma_30_day,
    volatility_7_day, volatility_30_day, avg_gain, avg_loss, rsi_14_day, {PRICE_VOLUME_RATIO},
    date::TIMESTAMPTZ AS valid_from
FROM indicators
WHERE asset_pair IN (
    SELECT asset_pair FROM prices GROUP BY asset_pair
    HAVING count(DISTINCT date) = count(*) AND count(price_close) = count(*)
)
"""

JOB_TRADES_TO_INDICATORS = f"""
WITH {TICKS}, closes AS (SELECT *, time_period_end::DATE AS date FROM ({build_bars_query("ticks", "day")})),
    {build_indicators_cte("closes")}
SELECT asset_pair, date, price_close, volume_traded, ma_7_day, ma_30_day,
    volatility_7_day, volatility_30_day, rsi_14_day, {PRICE_VOLUME_RATIO}
FROM indicators
"""
