"""DuckDB SQL equivalents of the queries in ``plans.history``."""

from wickline.plans.shared_sql import (
    HAS_KEY,
    IS_PRICED,
    PRICE_VOLUME_RATIO,
    build_indicators_cte,
)

_RUNS = """runs AS (
    SELECT run_at, row_number() OVER w AS run_number, lead(run_at) OVER w AS next_run
    FROM (SELECT DISTINCT run_at FROM daily_batches) WINDOW w AS (ORDER BY run_at)
)"""


def _deliveries_cte(source: str) -> str:
    return f"""deliveries AS (
    SELECT DISTINCT ON (asset_pair, time_period_start, run_at) * FROM {source}
    WHERE {HAS_KEY} AND time_close IS NOT NULL
    ORDER BY time_close DESC, price_close DESC NULLS LAST, volume_traded DESC NULLS LAST
)"""


SCD2_SNAPSHOT = f"""
WITH {_deliveries_cte("hourly_batches")}
SELECT asset_pair, time_period_start, price_close, volume_traded, time_close AS valid_from,
    lead(time_close) OVER (PARTITION BY asset_pair, time_period_start ORDER BY run_at) AS valid_to,
    md5(json_object(
        'asset_pair', asset_pair,
        'time_period_start', strftime(time_period_start, '%Y-%m-%dT%H:%M:%S.%f'),
        'valid_from', strftime(time_close, '%Y-%m-%dT%H:%M:%S.%f'),
        'opened_run', strftime(run_at, '%Y-%m-%dT%H:%M:%S.%f')
    )) AS scd_id
FROM deliveries d
WHERE NOT EXISTS (
    FROM deliveries e
    WHERE e.asset_pair = d.asset_pair AND e.time_period_start = d.time_period_start
        AND e.run_at < d.run_at AND e.time_close >= d.time_close
)
"""

SCD2_HARD_DELETES = f"""
WITH {_RUNS}, {_deliveries_cte("daily_batches")}, streaks AS (
    SELECT *, run_number - row_number() OVER (
        PARTITION BY asset_pair, time_period_start ORDER BY run_at
    ) AS streak
    FROM deliveries JOIN runs USING (run_at)
), openings AS (
    SELECT *, last(next_run) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS deleted_at
    FROM streaks
    WINDOW w AS (PARTITION BY asset_pair, time_period_start, streak ORDER BY run_at)
    QUALIFY (time_close <= max(time_close) OVER (w ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW))
        IS NOT TRUE
)
SELECT asset_pair, time_period_start, price_close, run_at AS opened_run, time_close AS valid_from,
    coalesce(lead(time_close) OVER w, deleted_at) AS valid_to,
    CASE WHEN lead(time_close) OVER w IS NOT NULL THEN 'update'
        WHEN deleted_at IS NOT NULL THEN 'delete' END AS closed_by
FROM openings WINDOW w AS (PARTITION BY asset_pair, time_period_start, streak ORDER BY run_at)
"""


def _model_history_sql(value_columns: str) -> str:
    return f"""
WITH {_RUNS}, closes AS (
    SELECT DISTINCT ON (run_at, asset_pair, date) *, time_period_end::DATE AS date
    FROM daily_batches WHERE {IS_PRICED} ORDER BY price_close DESC, volume_traded DESC NULLS LAST
), {build_indicators_cte("closes", series="run_at, asset_pair")}, absences AS (
    FROM (SELECT DISTINCT asset_pair, date FROM closes), (SELECT run_at FROM runs)
    EXCEPT SELECT asset_pair, date, run_at FROM closes
)
SELECT DISTINCT ON (asset_pair, date, valid_to)
    asset_pair, date, {value_columns}, run_at AS opened_run, date::TIMESTAMPTZ AS valid_from, valid_to
FROM (
    SELECT *, (
        SELECT min(a.run_at) FROM absences a
        WHERE a.asset_pair = i.asset_pair AND a.date = i.date AND a.run_at > i.run_at
    ) AS valid_to
    FROM indicators i
)
ORDER BY run_at
"""


SNAPSHOT_MOVING_AVG = _model_history_sql("price_close, ma_7_day, ma_30_day")
SNAPSHOT_VOLATILITY = _model_history_sql(
    "price_close, volatility_7_day, volatility_30_day"
)
SNAPSHOT_RSI = _model_history_sql("avg_gain, avg_loss, rsi_14_day")
SNAPSHOT_VOLUME_TREND = _model_history_sql(
    f"price_close, volume_traded, {PRICE_VOLUME_RATIO}"
)

PRICE_AS_OF_EACH_RUN = f"""
SELECT DISTINCT ON (as_of, asset_pair)
    as_of, asset_pair, time_period_start, price_close, run_at AS delivered_at
FROM (SELECT DISTINCT run_at AS as_of FROM hourly_batches) JOIN hourly_batches ON run_at <= as_of
WHERE {HAS_KEY}
ORDER BY time_period_start DESC, run_at DESC, price_close DESC NULLS LAST
"""
