"""DuckDB reference queries for ``plans.bars``."""

from wickline.plans.shared_sql import (
    CLOSES,
    BAR_VALUES_DESC,
    HAS_KEY,
    TICKS,
    build_bars_query,
)

BARS_DAILY = f"WITH {TICKS} {build_bars_query('ticks', 'day')}"

BARS_HOURLY = f"WITH {TICKS} {build_bars_query('ticks', 'hour')}"

BARS_WEEKLY_MONTHLY = f"""
WITH days AS (
    SELECT DISTINCT ON (asset_pair, day) *, time_period_start::DATE AS day FROM historical_data
    WHERE {HAS_KEY} AND price_open + price_high + price_low + price_close IS NOT NULL
    ORDER BY time_period_start DESC, {BAR_VALUES_DESC}
)
SELECT grain, asset_pair, date_trunc(grain, day)::DATE AS period_start,
    arg_min(price_open, day) AS price_open, max(price_high) AS price_high,
    min(price_low) AS price_low, arg_max(price_close, day) AS price_close,
    sum(coalesce(volume_traded, 0)) AS volume_traded,
    sum(coalesce(trades_count, 0))::BIGINT AS trades_count, count(*) AS days
FROM (SELECT *, unnest(['week', 'month']) AS grain FROM days) GROUP BY ALL
"""

DAILY_GAP_FILL = f"""
WITH {CLOSES}, calendar AS (
    SELECT asset_pair, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM closes GROUP BY asset_pair
)
SELECT calendar.*, price_close, (calendar.date - closes.date)::INT AS days_stale,
    avg(price_close) OVER (
        PARTITION BY calendar.asset_pair ORDER BY calendar.date ROWS 6 PRECEDING
    ) AS ma_7_calendar
FROM calendar
ASOF JOIN closes ON closes.asset_pair = calendar.asset_pair AND closes.date <= calendar.date
"""
