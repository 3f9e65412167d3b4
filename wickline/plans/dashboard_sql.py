"""DuckDB reference queries for ``plans.dashboard``."""

from wickline.plans.shared_sql import (
    CLOSES,
    HAS_KEY,
    INDICATORS_CTES,
    IS_PRICED,
    RATIOS,
)

_SEGMENTS = "string_split(asset_pair, '_')"

VOLUME_SPIKES = """
SELECT *, volume_traded / avg_volume AS spike_ratio FROM (
    SELECT *, avg(volume_traded) OVER (
        PARTITION BY asset_pair ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    ) AS avg_volume
    FROM (
        SELECT asset_pair, time_period_end::DATE AS date, max(volume_traded) AS volume_traded
        FROM historical_data
        WHERE asset_pair IS NOT NULL AND time_period_end IS NOT NULL AND volume_traded >= 0
        GROUP BY ALL
    )
)
WHERE avg_volume > 0 AND round(spike_ratio, 9) > 2
"""

MARKET_FILTER = f"""
WITH {INDICATORS_CTES}
SELECT asset_pair, {_SEGMENTS}[1] AS exchange, {_SEGMENTS}[2] AS market, {_SEGMENTS}[3] AS coin,
    {_SEGMENTS}[4] AS quote, date, price_close, ma_7_day, ma_30_day
FROM indicators
WHERE (exchange = 'QORVEX' OR coin = 'ZYRAQ') AND (SELECT max(date) FROM closes) - date < 90
"""

TOP_MOVERS = f"""
WITH {RATIOS}
SELECT date, side, place::INT AS place, asset_pair, price_close, prev_close, price_ratio FROM (
    SELECT *, 'gainer' AS side,
        row_number() OVER (PARTITION BY date ORDER BY price_ratio DESC, asset_pair) AS place
    FROM ratios WHERE price_ratio > 1
    UNION ALL
    SELECT *, 'loser', row_number() OVER (PARTITION BY date ORDER BY price_ratio, asset_pair)
    FROM ratios WHERE price_ratio < 1
)
WHERE place <= 10
"""

MA_CROSSOVERS = f"""
WITH {INDICATORS_CTES}
SELECT asset_pair, date, if(ma_7_day > ma_30_day, 'up', 'down') AS direction,
    price_close, ma_7_day, ma_30_day
FROM indicators WHERE place >= 30 AND abs(ma_7_day - ma_30_day) > 1e-9 * abs(ma_30_day)
QUALIFY direction <> lag(direction) OVER (PARTITION BY asset_pair ORDER BY date)
"""

BAND_BREAKOUTS = f"""
WITH {INDICATORS_CTES}
SELECT asset_pair, date, price_close, ma_30_day, volatility_30_day,
    (price_close - ma_30_day) / nullif(volatility_30_day, 0) AS distance
FROM indicators WHERE place >= 30 AND round(abs(distance), 9) > 2
"""

RSI_EPISODES = f"""
WITH {INDICATORS_CTES}, zoned AS (
    SELECT *, place = max(place) OVER (PARTITION BY asset_pair) AS is_last,
        CASE WHEN round(rsi_14_day, 6) >= 70 THEN 'overbought'
            WHEN round(rsi_14_day, 6) <= 30 THEN 'oversold' END AS zone
    FROM indicators WHERE place >= 15
)
SELECT asset_pair, zone, min(date) AS start_date, max(date) AS end_date, count(*) AS bars,
    arg_min(price_close, date) AS start_close, arg_max(price_close, date) AS end_close,
    bool_or(is_last) AS ongoing
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY asset_pair, zone ORDER BY date) AS episode
    FROM zoned WHERE zone IS NOT NULL
)
GROUP BY asset_pair, zone, episode
"""

_RETURN_COLUMNS = ", ".join(f"""price_close / nullif((
        SELECT price_close FROM closes
        WHERE asset_pair = latest.asset_pair AND date <= latest.date - {days}
        ORDER BY date DESC LIMIT 1
    ), 0) - 1 AS change_{days}_day""" for days in (1, 7, 30, 365))

PERIOD_RETURNS = f"""
WITH {CLOSES}, latest AS (
    SELECT DISTINCT ON (asset_pair) *, max(price_close) OVER (PARTITION BY asset_pair) AS peak
    FROM closes ORDER BY date DESC
)
SELECT asset_pair, date, price_close, {_RETURN_COLUMNS}, 1 - price_close / nullif(peak, 0) AS drawdown
FROM latest
"""

ACTIVITY_SUMMARY = f"""
SELECT quote, exchange, month, count(DISTINCT asset_pair) AS pairs, count(*) AS bars,
    sum(coalesce(trades_count, 0))::BIGINT AS trades_count,
    sum(coalesce(price_close * volume_traded, 0)) AS turnover
FROM (
    SELECT DISTINCT ON (asset_pair, time_period_start::DATE) *, {_SEGMENTS}[1] AS exchange,
        {_SEGMENTS}[4] AS quote, date_trunc('month', time_period_start)::DATE AS month
    FROM historical_data WHERE {HAS_KEY} AND price_close IS NOT NULL AND len({_SEGMENTS}) >= 4
    ORDER BY price_close DESC, volume_traded DESC NULLS LAST, trades_count DESC NULLS LAST
)
GROUP BY quote, CUBE (exchange, month)
"""

MARKET_OVERVIEW = f"""
WITH closes AS (
    SELECT asset_pair, time_period_end AS ends, max(price_close) AS price,
        row_number() OVER w AS age, first(time_period_end) OVER w AS daily_end
    FROM historical_data WHERE {IS_PRICED} GROUP BY asset_pair, time_period_end
    WINDOW w AS (PARTITION BY asset_pair ORDER BY time_period_end DESC)
), daily AS (
    SELECT asset_pair, daily_end, arg_min(price, age) AS daily_close,
        avg(price) FILTER (age <= 30) AS ma_30_day,
        max(price) FILTER (ends + INTERVAL 365 DAY > daily_end) AS year_high,
        min(price) FILTER (ends + INTERVAL 365 DAY > daily_end) AS year_low
    FROM closes GROUP BY asset_pair, daily_end
), live AS (
    SELECT DISTINCT ON (asset_pair) asset_pair, time_period_end AS live_end,
        price_close AS live_close,
        time_period_end + INTERVAL 2 HOUR < max(time_period_end) OVER () AS is_stale
    FROM real_time_data WHERE {IS_PRICED} ORDER BY time_period_end DESC, price_close DESC
)
SELECT *, live_close / nullif(daily_close, 0) AS live_ratio
FROM daily FULL JOIN live USING (asset_pair)
"""

COIN_PRICE_ACROSS_EXCHANGES = f"""
SELECT parts[3] AS coin, parts[4] AS quote, date, count(*) AS exchanges,
    min(price_close) AS low_close, first(parts[1] ORDER BY price_close, parts[1]) AS low_exchange,
    max(price_close) AS high_close,
    first(parts[1] ORDER BY price_close DESC, parts[1]) AS high_exchange,
    coalesce(sum(volume_traded) FILTER (volume_traded > 0), 0) AS total_volume,
    weighted_avg(price_close, if(volume_traded > 0, volume_traded, NULL)) AS weighted_close
FROM (
    SELECT DISTINCT ON (asset_pair, date) *, time_period_end::DATE AS date, {_SEGMENTS} AS parts
    FROM historical_data
    WHERE {IS_PRICED} AND price_close > 0 AND len(parts) = 4 AND parts[2] = 'SPOT'
    ORDER BY price_close DESC, volume_traded DESC NULLS LAST
)
GROUP BY parts[3], parts[4], date
"""

LIVE_PRICE_VS_AVERAGES = f"""
WITH {INDICATORS_CTES}, hours AS (
    SELECT asset_pair, time_period_start, max(price_close) AS price_close
    FROM real_time_data WHERE {HAS_KEY} AND price_close IS NOT NULL GROUP BY ALL
)
SELECT hours.*, date AS daily_date, ma_7_day, ma_30_day,
    hours.price_close / nullif(ma_30_day, 0) AS ratio_to_ma_30
FROM hours ASOF LEFT JOIN indicators
    ON indicators.asset_pair = hours.asset_pair AND date <= time_period_start::DATE
"""
