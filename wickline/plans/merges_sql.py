"""DuckDB SQL equivalents of the queries in ``plans.merges``."""

from wickline.plans.jobs_sql import JOB_LATEST_REFRESH
from wickline.plans.shared_sql import (
    BAR,
    VALUE_RULE_VIOLATIONS,
    BAR_VALUES_DESC,
    HAS_KEY,
    IS_PRICED,
    build_insert_only_query,
    build_response_ctes,
    build_upsert_query,
)

MERGE_INSERT_ONLY = build_insert_only_query(
    "historical_data", "daily_batches", "run_at"
)

UPSERT_REPLACE = build_upsert_query("real_time_data", "hourly_batches", "run_at")

DELETE_OVERLAP = """
SELECT *, EXISTS (
    FROM hourly_batches batch
    WHERE batch.time_period_start = bar.time_period_start AND batch.asset_pair = bar.asset_pair
) AS replaced
FROM real_time_data bar
WHERE time_period_start IN (SELECT time_period_start FROM hourly_batches)
"""

PURGE_RECENT = """
FROM real_time_data
WHERE (time_period_start >= (SELECT max(time_period_end) - INTERVAL 2 HOUR FROM real_time_data))
    IS NOT TRUE
"""

PURGE_LOSSES = f"""
WITH {build_response_ctes("latest_responses")}
SELECT asset_pair, time_period_start, bool_or(response_id IS NULL) AS was_stored,
    count(response_id) AS deliveries
FROM (FROM real_time_data UNION ALL BY NAME FROM response_bars)
ANTI JOIN ({JOB_LATEST_REFRESH}) USING (asset_pair, time_period_start)
WHERE {HAS_KEY} GROUP BY ALL
"""

IGNORED_CORRECTIONS = """
WITH kept AS (
    SELECT DISTINCT ON (asset_pair, time_period_start) * FROM historical_data
    ORDER BY price_close DESC NULLS LAST, volume_traded DESC NULLS LAST
), delivered AS (
    SELECT DISTINCT ON (asset_pair, time_period_start) * FROM daily_batches
    ORDER BY run_at DESC, price_close DESC NULLS LAST, volume_traded DESC NULLS LAST
)
SELECT asset_pair, time_period_start,
    kept.price_close AS stored_close, delivered.price_close AS delivered_close,
    kept.volume_traded AS stored_volume, delivered.volume_traded AS delivered_volume, run_at
FROM kept JOIN delivered USING (asset_pair, time_period_start)
WHERE stored_close IS DISTINCT FROM delivered_close
    OR stored_volume IS DISTINCT FROM delivered_volume
"""

_MISSING_VALUES = ", ".join(
    f"if({name} IS NULL, '{name}', NULL)" for name in BAR.split(",")
)
_VIOLATIONS = f"[{_MISSING_VALUES}, {VALUE_RULE_VIOLATIONS}]"

APPLY_CORRECTIONS = f"""
WITH delivered AS (
    SELECT DISTINCT ON (asset_pair, time_period_start) *, 24 AS hours, {_VIOLATIONS} AS faults
    FROM daily_batches SEMI JOIN ({IGNORED_CORRECTIONS}) USING (asset_pair, time_period_start)
    ORDER BY run_at DESC, price_close DESC NULLS LAST, volume_traded DESC NULLS LAST,
        {BAR_VALUES_DESC}
), harmless AS (
    SELECT {BAR} FROM delivered WHERE NOT EXISTS (
        FROM (SELECT *, 24 AS hours, {_VIOLATIONS} AS faults FROM historical_data) kept
        WHERE kept.asset_pair = delivered.asset_pair
            AND kept.time_period_start = delivered.time_period_start
            AND (NOT list_has_all(kept.faults, delivered.faults)
                OR kept.time_period_end::DATE <> delivered.time_period_end::DATE)
    )
)
FROM historical_data ANTI JOIN harmless USING (asset_pair, time_period_start)
UNION ALL FROM harmless
"""

DEDUPE_HISTORY = f"""
FROM historical_data WHERE {HAS_KEY} AND {IS_PRICED}
QUALIFY row_number() OVER (
    PARTITION BY asset_pair, time_period_end::DATE
    ORDER BY time_close DESC NULLS LAST, time_period_start DESC, {BAR_VALUES_DESC}
) = 1
"""
