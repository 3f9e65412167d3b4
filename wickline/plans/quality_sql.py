"""DuckDB SQL equivalents of the queries in ``plans.quality``."""

from wickline.plans.shared_sql import (
    BAR,
    VALUE_RULE_VIOLATIONS,
    CLOSES,
    HAS_KEY,
    PRICES,
    build_indicators_cte,
)

_ALL_MODELS = "unnest(['moving_avg', 'volatility', 'rsi', 'volume_trend'])"

CHECK_NOT_NULL = f"""
WITH {PRICES}
SELECT {_ALL_MODELS} AS model, 'date' AS column_name, asset_pair, count(*) AS failures
FROM prices WHERE date IS NULL GROUP BY asset_pair
UNION ALL
SELECT 'moving_avg', 'price_close', asset_pair, count(*)
FROM prices WHERE price_close IS NULL GROUP BY asset_pair
"""

CHECK_UNIQUE = f"""
WITH {PRICES}
SELECT asset_pair, date, count(*) AS n_records, count(DISTINCT [price_close]) AS distinct_closes
FROM prices WHERE date IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

QUALITY_REPORT = f"""
SELECT *, failures = 0 AS passed FROM (
    SELECT {_ALL_MODELS} AS model, 'date' AS column_name, 'not_null' AS check_name,
        count(*) AS failures
    FROM historical_data WHERE time_period_end IS NULL
    UNION ALL
    SELECT {_ALL_MODELS}, 'date', 'unique', count(*) FROM ({CHECK_UNIQUE})
    UNION ALL
    SELECT 'moving_avg', 'price_close', 'not_null', count(*)
    FROM historical_data WHERE price_close IS NULL
)
"""

CHECKED_PUBLISH = f"""
WITH prices AS (
    SELECT run_at, asset_pair, time_period_end::DATE AS date, price_close FROM daily_batches
), passing AS (
    SELECT asset_pair, run_at FROM prices GROUP BY ALL
    HAVING count(DISTINCT date) = count(*) AND count(price_close) = count(*)
), published AS (
    FROM prices
    JOIN (SELECT asset_pair, max(run_at) AS run_at FROM passing GROUP BY ALL)
    USING (asset_pair, run_at)
), {build_indicators_cte("published")}
SELECT asset_pair, date, price_close, ma_7_day, ma_30_day, run_at AS published_run FROM indicators
"""

_ANY_COLUMN_IS_NULL = " OR ".join(f"{name} IS NULL" for name in BAR.split(","))

BAR_CONSISTENCY = f"""
FROM (
    SELECT period_id, asset_pair, time_period_start, unnest([
        if({_ANY_COLUMN_IS_NULL}, 'missing_value', NULL),
        {VALUE_RULE_VIOLATIONS}
    ]) AS rule_name
    FROM (
        SELECT '1DAY' AS period_id, 24 AS hours, * FROM historical_data
        UNION ALL SELECT '1HRS', 1, * FROM real_time_data
    )
)
WHERE rule_name IS NOT NULL
"""

MISSING_DAY_RANGES = f"""
WITH days AS (
    SELECT DISTINCT asset_pair, time_period_start::DATE AS day FROM historical_data WHERE {HAS_KEY}
), missing AS (
    SELECT asset_pair, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM days GROUP BY asset_pair
    EXCEPT FROM days
)
SELECT asset_pair, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS missing_days,
    (count(*) FILTER ((SELECT max(day) + 1 FROM days) - day <= 1095))::INT AS refetchable_days
FROM (
    SELECT *, day - (row_number() OVER (PARTITION BY asset_pair ORDER BY day))::INT AS gap
    FROM missing
)
GROUP BY asset_pair, gap
"""

REFETCH_PLAN = f"""
WITH days AS (
    SELECT DISTINCT asset_pair, time_period_start::DATE AS day,
        (SELECT max(time_period_end)::DATE FROM historical_data) AS today
    FROM historical_data WHERE {HAS_KEY}
), missing AS (
    SELECT asset_pair, unnest(range(min(day), today, INTERVAL 1 DAY))::DATE AS day, today
    FROM days GROUP BY asset_pair, today
    EXCEPT FROM days
)
SELECT asset_pair, min(day)::TIMESTAMPTZ AS time_start, (max(day) + 1)::TIMESTAMPTZ AS time_end,
    count(*) AS missing_days
FROM missing WHERE today - day <= 1095 GROUP BY asset_pair
"""

SUSPECT_CLOSES = f"""
WITH {CLOSES}
SELECT *, lag(price_close) OVER w AS prev_close, lead(price_close) OVER w AS next_close,
    CASE WHEN price_close > 3 * prev_close AND price_close > 3 * next_close THEN 'spike'
        WHEN 3 * price_close < prev_close AND 3 * price_close < next_close THEN 'dip' END AS kind
FROM closes WINDOW w AS (PARTITION BY asset_pair ORDER BY date)
QUALIFY prev_close > 0 AND next_close > 0 AND kind IS NOT NULL
"""

HOURLY_DAILY_RECONCILE = f"""
WITH hourly AS (
    SELECT DISTINCT ON (asset_pair, date_trunc('hour', time_period_start)) * FROM real_time_data
    WHERE {HAS_KEY} AND price_close IS NOT NULL AND volume_traded IS NOT NULL
    ORDER BY price_close DESC, volume_traded DESC
), rolled_up AS (
    SELECT asset_pair, time_period_start::DATE AS day, count(*) AS hours,
        arg_max(price_close, time_period_start) AS hourly_close, sum(volume_traded) AS hourly_volume
    FROM hourly GROUP BY ALL
), daily AS (
    SELECT DISTINCT ON (asset_pair, day) asset_pair, time_period_start::DATE AS day,
        price_close AS daily_close, volume_traded AS daily_volume
    FROM historical_data WHERE price_close IS NOT NULL AND volume_traded IS NOT NULL
    ORDER BY price_close DESC, volume_traded DESC
)
SELECT *, CASE WHEN daily_close IS NULL THEN 'no_daily_bar'
    WHEN hourly_close = daily_close
        AND abs(hourly_volume - daily_volume) <= 1e-9 * abs(daily_volume) THEN 'match'
    WHEN hours < 24 THEN 'incomplete' ELSE 'mismatch' END AS status
FROM rolled_up LEFT JOIN daily USING (asset_pair, day)
"""
