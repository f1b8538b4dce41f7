"""DuckDB SQL equivalents of the queries in :mod:`tickloom.plans.history`."""

from tickloom.plans import shared_sql as sql

BAR_RANGE_SCAN = f"""
SELECT {sql.BAR_KEY}, {sql.OHLCV} FROM {sql.FIRST_STORED}
WHERE symbol IN (SELECT symbol FROM instruments WHERE exchange_type = 1) AND timeframe IN ('3min', '15min')
    AND bar_ts BETWEEN TIMESTAMPTZ '2025-02-04 10:00:00+05:30' AND TIMESTAMPTZ '2025-02-06 12:30:00+05:30'
"""

BARS_UNION = f"""
SELECT origin, source_id, run_id, {sql.BAR_KEY},
    row_number() OVER (PARTITION BY {sql.BAR_KEY} ORDER BY origin DESC, source_id)::INT AS version_no,
    {sql.OHLCV}
FROM (
    SELECT *, 'stored' AS origin, row_id AS source_id FROM stored_bars
    UNION ALL BY NAME
    SELECT *, 'fetched' AS origin, candle_id AS source_id FROM candles)
"""

NEW_BARS = f"""
SELECT {sql.BAR_KEY}, mark_ts, {sql.OHLCV} FROM {sql.FIRST_CANDLES}
LEFT JOIN (SELECT symbol, timeframe, max(bar_ts) AS mark_ts FROM stored_bars GROUP BY ALL)
    USING (symbol, timeframe)
WHERE mark_ts IS NULL OR bar_ts > mark_ts
"""

BARS_DEDUP = f"""
SELECT {sql.BAR_KEY}, row_id, {sql.OHLCV}, count(*) OVER bar AS n_copies FROM stored_bars
WINDOW bar AS (PARTITION BY {sql.BAR_KEY}) QUALIFY row_id = min(row_id) OVER bar
"""

BARS_MERGE = f"SELECT {sql.BAR_KEY}, origin, {sql.OHLCV} FROM ({BARS_UNION}) WHERE version_no = 1"

BARS_UPSERT = f"""
SELECT {sql.BAR_KEY},
    CASE WHEN row_id IS NULL THEN 'inserted'
        WHEN candle_id IS NOT NULL AND stored IS DISTINCT FROM fetched THEN 'updated'
        ELSE 'kept' END AS action,
    unnest(if(candle_id IS NULL, stored, fetched))
FROM (SELECT {sql.BAR_KEY}, row_id, struct_pack({sql.OHLCV}) AS stored FROM {sql.FIRST_STORED})
FULL JOIN (SELECT {sql.BAR_KEY}, candle_id, struct_pack({sql.OHLCV}) AS fetched FROM {sql.LAST_CANDLES})
    USING ({sql.BAR_KEY})
"""

_UPSERTED = sql.with_indicators(f"({BARS_UPSERT})", "symbol, timeframe")

INDICATOR_UPDATE = f"""
SELECT {sql.BAR_KEY}, min(bar_ts) FILTER (action <> 'kept') OVER (PARTITION BY series_no) AS dirty_from,
    close, {sql.INDICATORS}
FROM {_UPSERTED} QUALIFY bar_ts >= dirty_from
"""

HISTORY_REBUILD = (
    f"SELECT {sql.BAR_KEY}, {sql.OHLCV}, {sql.INDICATORS} FROM {_UPSERTED}"
)
