"""DuckDB SQL equivalents of the queries in ``plans.ingest``."""

from wickline.plans.shared_sql import (
    BAR,
    BAR_VALUES,
    FILE_LINES_CTES,
    BAR_VALUES_DESC,
    HAS_KEY,
    REQUESTED_BARS_CTES,
    build_response_ctes,
)

JSON_PAYLOAD_ROWS = f"""
WITH {build_response_ctes("history_responses")}
SELECT response_id, position, {BAR} FROM response_bars
"""

HISTORY_SCAN = f"""
WITH {REQUESTED_BARS_CTES}
SELECT response_id, {BAR} FROM requested_bars
WHERE response_id IN (
    SELECT last(response_id ORDER BY fetched_at, response_id)
    FROM responses WHERE outcome = 'ok' GROUP BY asset_pair
)
"""

LATEST_BAR_SCAN = f"""
WITH {build_response_ctes("latest_responses")}
SELECT {BAR}, response_id, fetched_at FROM response_bars WHERE time_period_start IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY asset_pair
    ORDER BY time_period_start DESC, fetched_at DESC, response_id DESC, position DESC
) = 1
"""

_BOTH_FEEDS = """(
    SELECT 'history' AS feed, * FROM history_responses
    UNION ALL SELECT 'latest', * FROM latest_responses
)"""

RESPONSE_AUDIT = f"""
WITH {build_response_ctes(_BOTH_FEEDS)}
SELECT feed, response_id, asset_pair, outcome, if(outcome IN ('ok', 'empty'), length, NULL) AS bars,
    outcome <> 'ok' AND NOT EXISTS (
        FROM responses retry
        WHERE retry.outcome = 'ok' AND retry.feed = r.feed AND retry.asset_pair = r.asset_pair
            AND (retry.fetched_at, retry.response_id) > (r.fetched_at, r.response_id)
    ) AS needs_refetch
FROM responses r
"""

CSV_TYPED_LOAD = f"WITH {FILE_LINES_CTES} FROM file_bars"

CSV_LOAD_REPORT = f"""
WITH {FILE_LINES_CTES}
SELECT file_id, file_name,
    CASE WHEN count(line_number) = 0 THEN 'empty'
        WHEN count(fault) > 0 THEN 'rejected' ELSE 'loadable' END AS status,
    count(line_number) AS data_lines, count(fault) AS bad_lines,
    min(line_number) FILTER (fault IS NOT NULL) AS first_bad_line,
    first(fault ORDER BY line_number) FILTER (fault IS NOT NULL) AS first_error,
    first(bad_column ORDER BY line_number) FILTER (fault IS NOT NULL) AS first_bad_column
FROM staged_files LEFT JOIN file_lines USING (file_id)
GROUP BY file_id, file_name
"""

CSV_EXPORT = (
    "SELECT * REPLACE (nullif(asset_pair, '') AS asset_pair) FROM historical_data"
)

LOOKBACK_FILTER = """
FROM historical_data
WHERE (SELECT max(time_period_end)::DATE FROM historical_data) - time_period_start::DATE
    BETWEEN 1 AND 1095
"""

HISTORY_ROW_CAP = f"""
SELECT {BAR},
    (row_number() OVER (pair ORDER BY time_period_start, {BAR_VALUES}))::INT AS position,
    count(*) OVER pair > 2000 AS truncated
FROM historical_data WHERE {HAS_KEY}
WINDOW pair AS (PARTITION BY asset_pair)
QUALIFY position <= 2000
"""

LATEST_N_BARS = f"""
FROM (
    SELECT '1DAY' AS period_id, * FROM historical_data
    UNION ALL SELECT '1HRS', * FROM real_time_data
)
WHERE {HAS_KEY}
QUALIFY row_number() OVER (
    PARTITION BY period_id, asset_pair ORDER BY time_period_start DESC, {BAR_VALUES_DESC}
) = 1
"""
