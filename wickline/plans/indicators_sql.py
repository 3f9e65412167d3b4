"""DuckDB SQL equivalents of the queries in ``plans.indicators``."""

from wickline.plans.shared_sql import (
    CLOSES,
    INDICATORS_CTES,
    INTRADAY_ALIASES,
    IS_PRICED,
    PRICE_VOLUME_RATIO,
    PRICES,
    TICKS,
    build_indicators_cte,
)

DAILY_PRICES = (
    f"WITH {PRICES} SELECT * EXCLUDE (time_period_start, time_period_end) FROM prices"
)


def _indicator_sql(value_columns: str) -> str:
    indicators_cte = build_indicators_cte(
        "prices", order="date NULLS LAST, price_close NULLS LAST"
    )
    return f"WITH {PRICES}, {indicators_cte} SELECT asset_pair, date, {value_columns} FROM indicators"


MOVING_AVG = _indicator_sql("price_close, ma_7_day, ma_30_day")
VOLATILITY = _indicator_sql("price_close, volatility_7_day, volatility_30_day")
RSI_14 = _indicator_sql("avg_gain, avg_loss, rsi_14_day")
VOLUME_TREND = _indicator_sql(f"price_close, volume_traded, {PRICE_VOLUME_RATIO}")
PRICE_CHANGE = _indicator_sql(
    "price_close, prev_close, change, change / nullif(prev_close, 0) AS change_ratio, gain, loss"
)

HOURLY_INDICATORS = f"""
WITH closes AS (
    SELECT DISTINCT ON (asset_pair, time_period_end) * FROM real_time_data WHERE {IS_PRICED}
    ORDER BY price_close DESC, volume_traded DESC NULLS LAST
), {build_indicators_cte("closes", order="time_period_end")}
SELECT asset_pair, time_period_end, price_close, {INTRADAY_ALIASES}, {PRICE_VOLUME_RATIO}
FROM indicators
"""

TRADE_INDICATORS = f"""
WITH {TICKS}, closes AS (SELECT *, price AS price_close FROM ticks),
    {build_indicators_cte("closes", order="traded_at, trade_id")}
SELECT trade_id, asset_pair, traded_at, price, prev_close AS prev_price,
    ma_7_day AS ma_7, ma_30_day AS ma_30, volatility_30_day AS volatility_30
FROM indicators
"""

INDICATORS_INCREMENTAL = f"""
WITH closes AS (
    SELECT DISTINCT ON (asset_pair, date)
        asset_pair, time_period_end::DATE AS date, price_close, run_at IS NOT NULL AS is_new
    FROM (FROM historical_data UNION ALL BY NAME FROM daily_batches) WHERE {IS_PRICED}
    ORDER BY run_at NULLS FIRST, price_close DESC
), {build_indicators_cte("closes")}
SELECT asset_pair, date, is_new, price_close,
    ma_7_day, ma_30_day, volatility_7_day, volatility_30_day
FROM indicators
QUALIFY bool_or(is_new) OVER (PARTITION BY asset_pair ORDER BY date ROWS 29 PRECEDING)
"""

RSI_WILDER = f"""
WITH RECURSIVE {INDICATORS_CTES}, smoothed AS (
    SELECT asset_pair, place, avg_gain, avg_loss FROM indicators WHERE place = 15
    UNION ALL
    SELECT c.asset_pair, c.place, (13 * avg_gain + gain) / 14, (13 * avg_loss + loss) / 14
    FROM smoothed s JOIN changes c ON c.asset_pair = s.asset_pair AND c.place = s.place + 1
)
SELECT asset_pair, date, avg_gain, avg_loss,
    if(avg_loss = 0, 100, 100 * avg_gain / (avg_gain + avg_loss)) AS rsi_wilder
FROM changes LEFT JOIN smoothed USING (asset_pair, place)
"""

EXPONENTIAL_MOVING_AVG = f"""
WITH RECURSIVE {CLOSES}, numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY asset_pair ORDER BY date) AS place FROM closes
), smoothed AS (
    SELECT *, price_close AS ema_7, price_close AS ema_30 FROM numbered WHERE place = 1
    UNION ALL
    SELECT n.*, 2 / 8 * n.price_close + 6 / 8 * ema_7, 2 / 31 * n.price_close + 29 / 31 * ema_30
    FROM smoothed s JOIN numbered n ON n.asset_pair = s.asset_pair AND n.place = s.place + 1
)
SELECT * EXCLUDE (place) FROM smoothed
"""
