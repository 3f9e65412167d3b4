"""DuckDB SQL equivalents of the closed-form queries in ``plans.forecasts``."""

from wickline.plans.shared_sql import (
    INDICATORS_CTES,
    FORECAST_STEPS,
    build_drift_ctes,
    build_training_opens_cte,
)

_TRAINING_OPENS = "(FROM opens WHERE rows_after >= 7)"


def _trend_fit_sql(source: str) -> str:
    return f"""(
    SELECT asset_pair, a, b, count(*) AS n, max(ts) AS last_time, max(x) AS last_x,
        avg(x) AS mean_x, var_pop(x) * count(*) AS sxx,
        sqrt(sum((y - a - b * x) ** 2) / (count(*) - 2)) AS s
    FROM (
        SELECT *, regr_intercept(y, x) OVER pair AS a, regr_slope(y, x) OVER pair AS b
        FROM {source} WINDOW pair AS (PARTITION BY asset_pair)
    )
    GROUP BY asset_pair, a, b
)"""


FORECAST_SKIP_INVALID = """
SELECT asset_pair, count(*) AS input_rows, count(ts) AS training_rows,
    min(ts) AS first_time, max(ts) AS last_time,
    count(DISTINCT ts) FILTER (copies > 1) AS repeated_times,
    CASE WHEN training_rows < 3 THEN 'too_short'
        WHEN repeated_times > 0 THEN 'repeated_time' ELSE 'ok' END AS status
FROM (
    SELECT asset_pair, if(price_open IS NULL, NULL, time_period_start) AS ts,
        count(ts) OVER (PARTITION BY asset_pair, ts) AS copies
    FROM historical_data WHERE asset_pair IS NOT NULL
)
GROUP BY asset_pair
"""

FORECAST_FIT = f"""
WITH {build_training_opens_cte()}, {build_drift_ctes()}
SELECT drift_models.*, a AS trend_intercept, b AS trend_slope, s AS trend_sd
FROM drift_models JOIN {_trend_fit_sql("opens")} USING (asset_pair)
"""

FORECAST_DRIFT = f"""
WITH {build_training_opens_cte()}, {build_drift_ctes()}
SELECT asset_pair, replace(asset_pair, '"', '') AS series, * EXCLUDE (asset_pair)
FROM drift_forecasts
"""

FORECAST_TREND = f"""
WITH {build_training_opens_cte()}
SELECT asset_pair, step, last_time + to_days(step) AS ts, a + b * (last_x + step) AS forecast,
    forecast - margin AS lower_bound, forecast + margin AS upper_bound
FROM (
    SELECT *, 1.959964 * s * sqrt(1 + 1 / n + (last_x + step - mean_x) ** 2 / sxx) AS margin
    FROM {_trend_fit_sql("opens")}, {FORECAST_STEPS}
)
"""

_ERROR_METRICS = """avg(abs(y - forecast)) AS mae, sqrt(avg((y - forecast) ** 2)) AS rmse,
    avg(abs(y - forecast) / nullif(abs(y), 0)) AS mape,
    avg(2 * abs(y - forecast) / nullif(abs(y) + abs(forecast), 0)) AS smape"""

FORECAST_METRICS = f"""
WITH {build_training_opens_cte(min_rows=10)}, {build_drift_ctes(_TRAINING_OPENS)}
SELECT asset_pair, {_ERROR_METRICS},
    count(*) FILTER (y BETWEEN lower_bound AND upper_bound) / 7 AS coverage
FROM opens JOIN drift_forecasts USING (asset_pair) WHERE step = 7 - rows_after
GROUP BY asset_pair
"""

_REFITTED_FORECASTS = f"""origins AS (
    SELECT asset_pair, place AS n, y AS last_open, (y - first(y) OVER w) / (place - 1) AS b,
        stddev_samp(change) OVER w AS s
    FROM opens WINDOW w AS (PARTITION BY asset_pair ORDER BY ts) QUALIFY place >= 30
), forecasts AS (
    SELECT *, n + step AS place, last_open + step * b AS forecast,
        1.959964 * s * sqrt(step * (1 + step / (n - 1))) AS margin
    FROM origins, {FORECAST_STEPS}
)"""

FORECAST_BACKTEST = f"""
WITH {build_training_opens_cte(min_rows=31)}, {_REFITTED_FORECASTS}
SELECT asset_pair, step, count(*) AS origins, avg(abs(y - forecast)) AS mae,
    avg(abs(y - last_open)) AS naive_mae,
    count(*) FILTER (y BETWEEN forecast - margin AND forecast + margin) / count(*) AS coverage
FROM forecasts JOIN opens USING (asset_pair, place) GROUP BY asset_pair, step
"""

FORECAST_CROSS_VALIDATION = f"""
WITH {build_training_opens_cte()}, {_REFITTED_FORECASTS}
SELECT asset_pair, count(DISTINCT n)::INT AS folds, {_ERROR_METRICS},
    avg((y BETWEEN forecast - margin AND forecast + margin)::INT) AS coverage,
    avg((sign(forecast - last_open) = sign(y - last_open))::INT) AS direction_accuracy,
    avg(2 * margin + 40 * greatest(abs(y - forecast) - margin, 0)) AS interval_score
FROM forecasts JOIN opens USING (asset_pair, place) WHERE rows_after + step IN (7, 14, 21, 28)
GROUP BY asset_pair
"""

FORECAST_MODEL_SELECTION = f"""
WITH {build_training_opens_cte(min_rows=10)}, {build_drift_ctes()}, choices AS (
    WITH {build_drift_ctes(_TRAINING_OPENS)}
    SELECT asset_pair, if(
        avg(abs(y - last_open - (7 - rows_after) * drift) - abs(y - a - b * x))
            FILTER (rows_after < 7) > 1e-9 * max(abs(y)),
        'trend', 'drift'
    ) AS method
    FROM opens JOIN drift_models USING (asset_pair)
    JOIN {_trend_fit_sql(_TRAINING_OPENS)} USING (asset_pair)
    GROUP BY asset_pair
)
SELECT asset_pair, method, step, ts,
    if(method = 'trend', a + b * (last_x + step), forecast) AS forecast
FROM choices JOIN drift_forecasts USING (asset_pair) JOIN {_trend_fit_sql("opens")} USING (asset_pair)
"""

ACTUALS_WITH_FORECAST = f"""
WITH {build_training_opens_cte()}, {build_drift_ctes()}
SELECT asset_pair, time_period_start, price_open AS actual FROM historical_data
UNION ALL BY NAME
SELECT replace(asset_pair, '"', '') AS asset_pair, ts AS time_period_start,
    * EXCLUDE (asset_pair, step, ts)
FROM drift_forecasts
"""

FORECAST_VS_DELIVERED = f"""
WITH {build_training_opens_cte()}, {build_drift_ctes()}, delivered AS (
    SELECT asset_pair, time_period_start AS ts,
        first(price_open ORDER BY run_at, price_open DESC) AS actual
    FROM daily_batches WHERE price_open IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN actual IS NULL THEN 'pending' WHEN actual < lower_bound THEN 'below'
    WHEN actual > upper_bound THEN 'above' ELSE 'within' END AS outcome
FROM drift_forecasts LEFT JOIN delivered USING (asset_pair, ts)
"""

FORECAST_WITH_INDICATORS = f"""
WITH {build_training_opens_cte()}, {build_drift_ctes()}, {INDICATORS_CTES}, timeline AS (
    SELECT asset_pair, ts, y AS actual FROM opens
    UNION ALL BY NAME SELECT asset_pair, ts, forecast FROM drift_forecasts
)
SELECT timeline.*, ma_7_day
FROM timeline
LEFT JOIN indicators ON indicators.asset_pair = timeline.asset_pair AND date = ts::DATE
"""
