"""DuckDB reference queries for :mod:`tickloom.plans.fetches`."""

from tickloom.plans import shared_sql as sql

_LOOKBACK_RANGES = f"""(
    SELECT *, {sql.local("as_of")} AS local_end,
        local_end::DATE + to_hours(greatest(10, hour(local_end) - 2)) AS local_start
    FROM fetch_runs)"""

REQUEST_GRID = f"""
SELECT run_id, token, interval_name, symbol, exchange_name,
    strftime(local_start, '%Y-%m-%d %H:%M') AS fromdate, strftime(local_end, '%Y-%m-%d %H:%M') AS todate,
    local_start > local_end AS inverted
FROM {_LOOKBACK_RANGES}, instruments, timeframes
"""

_CLASSIFIED_RESPONSES = f"""(
    SELECT *, TRY_CAST(payload AS JSON) AS body,
        error_text IS NULL AND {sql.json_text_if_truthy("body", "status")} IS NULL AS refused,
        if(refused, coalesce(body ->> '$.errorcode', 'Unknown'), NULL) AS code,
        if(refused, coalesce(body ->> '$.message', 'Unknown API error'), error_text) AS message,
        CASE WHEN error_text ILIKE '%rate%' OR code = 'AB1004' THEN 'retryable'
            WHEN error_text IS NOT NULL OR refused THEN 'error'
            WHEN json_array_length(body, '$.data') > 0 THEN 'ok'
            ELSE 'empty' END AS outcome
    FROM candle_responses)"""

RESPONSE_TRIAGE = f"""
SELECT response_id, outcome, code, message,
    if(outcome = 'ok', json_array_length(body, '$.data'), 0)::INT AS n_candles
FROM {_CLASSIFIED_RESPONSES}
"""

REQUEST_OUTCOMES = f"""
SELECT run_id, symbol, timeframe, response_id, attempts,
    if(a.outcome = 'retryable', if(attempts = 3, 'exhausted', 'pending'), a.outcome) AS outcome
FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, symbol, timeframe ORDER BY response_id)::INT AS attempts
    FROM {_CLASSIFIED_RESPONSES}) a
WHERE attempts <= 3
QUALIFY row_number() OVER (
    PARTITION BY run_id, symbol, timeframe ORDER BY if(a.outcome = 'retryable', 10 - attempts, attempts)) = 1
"""

_CANDLE_VALUES = ", ".join(
    sql.number(f"candle ->> '$[{index}]'") + f" AS {name}"
    for index, name in enumerate(sql.OHLCV.split(", "), 1)
)

CANDLE_DECODE = rf"""
WITH elements AS (
    SELECT *, unnest(candles) AS candle, unnest(range(len(candles)))::INT AS pos
    FROM (
        SELECT response_id, symbol, timeframe, json_extract(body, '$.data[*]') AS candles
        FROM {_CLASSIFIED_RESPONSES} WHERE outcome = 'ok')
), timed AS (
    SELECT *, TRY_CAST(regexp_extract(candle ->> '$[0]',
        '^\d\d\d\d-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)$') AS TIMESTAMPTZ)
        AS bar_ts
    FROM elements
)
SELECT response_id, pos, {sql.BAR_KEY}, {_CANDLE_VALUES} FROM timed
QUALIFY bool_and(bar_ts IS NOT NULL AND json_array_length(candle) <= 6) OVER (PARTITION BY response_id)
"""

LOAD_REPORT = f"""
SELECT run_id, symbol, timeframe, count(*) AS n_rows, count(DISTINCT bar_ts) AS n_bars,
    count(DISTINCT bar_ts) FILTER (run_id = first_run AND row_id IS NULL) AS n_new,
    min(bar_ts) AS first_ts, max(bar_ts) AS last_ts
FROM (SELECT *, min(run_id) OVER (PARTITION BY {sql.BAR_KEY}) AS first_run FROM candles)
LEFT JOIN {sql.FIRST_STORED} USING ({sql.BAR_KEY})
GROUP BY ALL
"""

_FETCHED_TICKS = f"""(
    SELECT * FROM ticks JOIN {_LOOKBACK_RANGES} ON ingest_ts <= as_of AND {sql.local("ts")} BETWEEN local_start AND local_end
    WHERE symbol IN (SELECT symbol FROM instruments))"""

_FETCHED_BARS = sql.with_indicators(
    sql.timeframe_bars(_FETCHED_TICKS, "run_id, symbol"), "run_id, symbol, timeframe"
)

SCHEDULED_REFRESH = f"""
SELECT {sql.BAR_KEY}, run_id, {sql.OHLCV}, {sql.INDICATORS} FROM {sql.deduplicate_bars(_FETCHED_BARS, "run_id")}
"""
