"""Shared fragments for the DuckDB reference queries. The session time zone must be UTC.

The SQL favours readability over performance and shares no code with the Spark implementation.
"""

BAR_VALUES = """time_period_end, time_open, time_close, price_open, price_high, price_low,
    price_close, volume_traded, trades_count"""
BAR = f"time_period_start, {BAR_VALUES}, asset_pair"
BAR_VALUES_DESC = ", ".join(f"{name} DESC NULLS LAST" for name in BAR_VALUES.split(","))

HAS_KEY = "asset_pair IS NOT NULL AND time_period_start IS NOT NULL"
IS_PRICED = (
    "asset_pair IS NOT NULL AND time_period_end IS NOT NULL AND price_close IS NOT NULL"
)

# One expression per rule: its name if violated, else null. `hours` is the expected bar length.
VALUE_RULE_VIOLATIONS = """
    if(price_high < price_open OR price_high < price_low OR price_high < price_close
        OR price_low > price_open OR price_low > price_close, 'price_order', NULL),
    if(price_open <= 0 OR price_high <= 0 OR price_low <= 0 OR price_close <= 0,
        'price_not_positive', NULL),
    if(volume_traded < 0 OR trades_count < 0, 'negative_amount', NULL),
    if(time_open < time_period_start OR time_open >= time_period_end
        OR time_close < time_period_start OR time_close >= time_period_end
        OR time_open > time_close, 'trade_time', NULL),
    if(time_period_start + to_hours(hours) <> time_period_end, 'period_length', NULL)
"""

PRICES = "prices AS (SELECT time_period_end::DATE AS date, * FROM historical_data)"

CLOSES = f"""closes AS (
    SELECT asset_pair, time_period_end::DATE AS date, max(price_close) AS price_close
    FROM historical_data WHERE {IS_PRICED} GROUP BY ALL
)"""

RATIOS = f"""{CLOSES}, ratios AS (
    SELECT today.*, before.price_close AS prev_close,
        today.price_close / before.price_close AS price_ratio
    FROM closes today
    JOIN closes before ON before.asset_pair = today.asset_pair AND before.date = today.date - 1
    WHERE today.price_close > 0 AND before.price_close > 0
)"""

TICKS = """ticks AS (
    SELECT DISTINCT * FROM trades
    WHERE asset_pair IS NOT NULL AND traded_at IS NOT NULL AND price IS NOT NULL
)"""


def build_bars_query(ticks_table: str, unit: str) -> str:
    """Build a query that aggregates deduplicated trades into OHLCV bars of one ``unit`` each."""
    return f"""
    SELECT date_trunc('{unit}', traded_at) AS time_period_start,
        date_trunc('{unit}', traded_at) + INTERVAL 1 {unit} AS time_period_end,
        min(traded_at) AS time_open, max(traded_at) AS time_close,
        first(price ORDER BY traded_at, trade_id) AS price_open,
        max(price) AS price_high, min(price) AS price_low,
        last(price ORDER BY traded_at, trade_id) AS price_close,
        sum(coalesce(quantity, 0)) AS volume_traded, count(*) AS trades_count, asset_pair
    FROM {ticks_table} GROUP BY ALL"""


def build_indicators_cte(
    closes_table: str, order: str = "date", series: str = "asset_pair"
) -> str:
    """Build the ``indicators`` CTE, which adds a row number (``place``) and rolling indicators."""
    return f"""numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY {series} ORDER BY {order}) AS place FROM {closes_table}
), changes AS (
    SELECT *, lag(price_close) OVER (PARTITION BY {series} ORDER BY place) AS prev_close,
        price_close - prev_close AS change,
        CASE WHEN change > 0 THEN change ELSE 0 END AS gain,
        CASE WHEN change < 0 THEN -change ELSE 0 END AS loss
    FROM numbered
), indicators AS (
    SELECT *,
        avg(price_close) OVER (w ROWS 6 PRECEDING) AS ma_7_day,
        avg(price_close) OVER (w ROWS 29 PRECEDING) AS ma_30_day,
        list_stddev_samp(list(price_close) OVER (w ROWS 6 PRECEDING)) AS volatility_7_day,
        list_stddev_samp(list(price_close) OVER (w ROWS 29 PRECEDING)) AS volatility_30_day,
        avg(gain) OVER (w ROWS 13 PRECEDING) AS avg_gain,
        avg(loss) OVER (w ROWS 13 PRECEDING) AS avg_loss,
        if(avg_loss = 0, 100, 100 * avg_gain / (avg_gain + avg_loss)) AS rsi_14_day
    FROM changes WINDOW w AS (PARTITION BY {series} ORDER BY place)
)"""


INDICATORS_CTES = f"{CLOSES}, {build_indicators_cte('closes')}"
INTRADAY_ALIASES = """ma_7_day AS ma_7, ma_30_day AS ma_30, volatility_7_day AS volatility_7,
    volatility_30_day AS volatility_30, rsi_14_day AS rsi_14"""
PRICE_VOLUME_RATIO = "price_close / nullif(volume_traded, 0) AS price_volume_ratio"


def build_training_opens_cte(
    bars_table: str = "historical_data", min_rows: int = 3
) -> str:
    """Build the ``opens`` CTE of training rows for eligible pairs, numbered in both directions."""
    return f"""opens AS (
    SELECT asset_pair, time_period_start AS ts, price_open AS y,
        row_number() OVER w AS place, count(*) OVER pair - row_number() OVER w AS rows_after,
        price_open - lag(price_open) OVER w AS change,
        (epoch_us(time_period_start) - epoch_us(min(time_period_start) OVER pair)) / 864e8 AS x
    FROM {bars_table} WHERE {HAS_KEY} AND price_open IS NOT NULL
    WINDOW pair AS (PARTITION BY asset_pair), w AS (pair ORDER BY time_period_start)
    QUALIFY count(*) OVER pair >= {min_rows}
        AND count(*) OVER pair = count(DISTINCT time_period_start) OVER pair
)"""


FORECAST_STEPS = "(SELECT unnest(range(1, 8))::INT AS step)"


def build_drift_ctes(opens_table: str = "opens") -> str:
    """Build the ``drift_models`` and ``drift_forecasts`` CTEs from the training rows."""
    return f"""drift_models AS (
    SELECT asset_pair, count(*) AS n, min(ts) AS first_time, max(ts) AS last_time,
        arg_max(y, ts) AS last_open, (arg_max(y, ts) - arg_min(y, ts)) / (count(*) - 1) AS drift,
        stddev_samp(change) AS drift_sd
    FROM {opens_table} GROUP BY asset_pair
), drift_forecasts AS (
    SELECT asset_pair, step, last_time + to_days(step) AS ts, last_open + step * drift AS forecast,
        forecast - 1.959964 * drift_sd * sqrt(step * (1 + step / (n - 1))) AS lower_bound,
        forecast + 1.959964 * drift_sd * sqrt(step * (1 + step / (n - 1))) AS upper_bound
    FROM drift_models, {FORECAST_STEPS}
)"""


_TIMESTAMP_FIELDS = ("time_period_start", "time_period_end", "time_open", "time_close")
_DECIMAL_FIELDS = (
    "price_open",
    "price_high",
    "price_low",
    "price_close",
    "volume_traded",
)
_FIELDS = (*_TIMESTAMP_FIELDS, *_DECIMAL_FIELDS, "trades_count")
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_OF_DAY_PATTERN = r"T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,7})?Z"


def _parse_timestamp_sql(expr: str, pattern: str) -> str:
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS TIMESTAMPTZ), NULL)"


def _parse_decimal_sql(expr: str) -> str:
    format_check = (
        rf"regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    )
    cast_expr = f"try_cast({expr} AS DOUBLE)"
    return f"if({format_check} AND isfinite({cast_expr}), {cast_expr}, NULL)"


def _parse_integer_sql(expr: str) -> str:
    return (
        rf"if(regexp_full_match({expr}, '[+-]?\d+'), try_cast({expr} AS BIGINT), NULL)"
    )


def build_response_ctes(landing_table: str) -> str:
    """Build the ``responses`` (one outcome per response) and ``response_bars`` CTEs."""
    parse_exprs = [
        *[
            _parse_timestamp_sql(
                f"element ->> '{name}'", _DATE_PATTERN + _TIME_OF_DAY_PATTERN
            )
            for name in _TIMESTAMP_FIELDS
        ],
        *[
            _parse_decimal_sql(f"(element -> '{name}')::VARCHAR")
            for name in _DECIMAL_FIELDS
        ],
        _parse_integer_sql("(element -> 'trades_count')::VARCHAR"),
    ]
    typed_columns = ", ".join(
        f"{expr} AS {name}" for expr, name in zip(parse_exprs, _FIELDS, strict=True)
    )
    any_parse_failed = " OR ".join(
        f"((element ->> '{name}') NOTNULL AND {name} ISNULL)" for name in _FIELDS
    )
    return f"""arrays AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id,
        if(json_type(try_cast(payload AS JSON)) = 'ARRAY', payload, NULL) AS body
    FROM {landing_table}
), elements AS (
    SELECT row_id, position, json_type(element) = 'OBJECT' AS is_object, {typed_columns}, {any_parse_failed} AS mistyped
    FROM (
        SELECT row_id, unnest(json_extract(body, '$[*]')) AS element,
            unnest(range(1, json_array_length(body)::INT + 1))::INT AS position
        FROM arrays
    )
), responses AS (
    SELECT arrays.* EXCLUDE (payload, body), json_array_length(body)::BIGINT AS length,
        CASE WHEN status_code IS NULL THEN 'no_answer'
            WHEN status_code <> 200 THEN 'http_error'
            WHEN body IS NULL OR row_id IN (SELECT row_id FROM elements WHERE NOT is_object)
                THEN 'malformed'
            WHEN row_id IN (SELECT row_id FROM elements WHERE mistyped) THEN 'bad_value'
            WHEN length = 0 THEN 'empty'
            ELSE 'ok' END AS outcome
    FROM arrays
), response_bars AS (
    SELECT response_id, fetched_at, position, {BAR}
    FROM responses JOIN elements USING (row_id) WHERE outcome = 'ok'
)"""


REQUESTED_BARS_CTES = f"""{build_response_ctes("history_responses")}, requested_bars AS (
    SELECT * FROM (
        SELECT * REPLACE (date_trunc('day', time_period_start) AS time_period_start)
        FROM response_bars
    )
    WHERE fetched_at::DATE - time_period_start::DATE BETWEEN 1 AND 1095
    WINDOW w AS (PARTITION BY response_id ORDER BY time_period_start, position)
    QUALIFY row_number() OVER w <= 2000
)"""


def _build_file_lines_ctes() -> str:
    parse_exprs = [
        *[
            _parse_timestamp_sql(
                f"fields[{index}]", f"{_DATE_PATTERN}({_TIME_OF_DAY_PATTERN})?"
            )
            for index in range(1, 5)
        ],
        *[_parse_decimal_sql(f"fields[{index}]") for index in range(5, 10)],
        _parse_integer_sql("fields[10]"),
    ]
    typed_columns = ", ".join(
        f"{expr} AS {name}" for expr, name in zip(parse_exprs, _FIELDS, strict=True)
    )
    bad_column_cases = " ".join(
        f"WHEN fields[{index}] <> '' AND {name} IS NULL THEN '{name}'"
        for index, name in enumerate(_FIELDS, start=1)
    )
    field_pattern = '("(?:[^"]|"")*"|[^",]*),'
    unquote_expr = """if(text LIKE '"%', replace(text[2:-2], '""', '"'), text)"""
    return rf"""split_lines AS (
    SELECT file_id, unnest(lines) AS line, unnest(range(1, len(lines) + 1))::INT AS line_number
    FROM (SELECT file_id, regexp_split_to_array(content, '\r?\n') AS lines FROM staged_files)
), file_lines AS (
    SELECT file_id, line_number, {typed_columns}, nullif(fields[11], '') AS asset_pair,
        CASE WHEN NOT has_eleven THEN NULL {bad_column_cases} END AS bad_column,
        CASE WHEN NOT has_eleven THEN 'field_count'
            WHEN bad_column IS NOT NULL THEN 'bad_value' END AS fault
    FROM (
        SELECT file_id, line_number,
            regexp_full_match(line || ',', '({field_pattern}){{11}}') AS has_eleven,
            [{unquote_expr} FOR text IN regexp_extract_all(line || ',', '{field_pattern}', 1)] AS fields
        FROM split_lines WHERE line_number > 1 AND line <> ''
    )
), file_bars AS (
    SELECT file_id, line_number, {BAR} FROM file_lines
    WHERE file_id NOT IN (SELECT file_id FROM file_lines WHERE fault IS NOT NULL)
)"""


FILE_LINES_CTES = _build_file_lines_ctes()


def build_insert_only_query(
    target_table: str, source_table: str, sequence_columns: str
) -> str:
    """Build a query for the target after insert-only merges in ``sequence_columns`` order."""
    order = ", ".join(f"{name} NULLS FIRST" for name in sequence_columns.split(","))
    return _build_merge_query(target_table, source_table, order)


def build_upsert_query(
    target_table: str, source_table: str, sequence_columns: str
) -> str:
    """Build a query for the target after upserts in ``sequence_columns`` order."""
    order = ", ".join(f"{name} DESC NULLS LAST" for name in sequence_columns.split(","))
    return _build_merge_query(target_table, source_table, order)


def _build_merge_query(target_table: str, source_table: str, order: str) -> str:
    return f"""
    SELECT * FROM (FROM {target_table} UNION ALL BY NAME FROM {source_table})
    QUALIFY NOT ({HAS_KEY})
        OR rank() OVER (PARTITION BY asset_pair, time_period_start ORDER BY {order}) = 1"""
