"""DuckDB reference queries for :mod:`tickloom.plans.audits`."""

from tickloom.plans import shared_sql as sql
from tickloom.plans.files_sql import CSV_READ
from tickloom.plans.history_sql import BARS_UNION

_RULES = {
    "missing_value": "open + high + low + close + volume IS NULL",
    "nonpositive_price": "open <= 0 OR high <= 0 OR low <= 0 OR close <= 0",
    "bad_range": "high < open OR high < close OR high < low OR low > open OR low > close",
    "negative_volume": "volume < 0",
    "off_grid": "epoch_us(bar_ts) % (bar_minutes * 60000000::BIGINT) <> 0",
}

BAR_VALIDATION = " UNION ALL ".join(
    f"""
    SELECT candle_id, '{rule}' AS rule, {sql.BAR_KEY}
    FROM candles JOIN timeframes USING (timeframe) WHERE {violation_predicate}"""
    for rule, violation_predicate in _RULES.items()
)

BAR_GAPS = f"""
WITH present AS (
    SELECT {sql.BAR_KEY} FROM stored_bars UNION SELECT {sql.BAR_KEY} FROM candles
), expected AS (
    SELECT *, {sql.from_local("trade_date + to_minutes(555 + slot * bar_minutes)")} AS bar_ts
    FROM (SELECT DISTINCT symbol, timeframe, {sql.local_date("bar_ts")} AS trade_date FROM present)
    JOIN timeframes USING (timeframe) JOIN range(375) slots(slot) ON slot * bar_minutes < 375
), missing AS (
    SELECT *, slot - row_number() OVER (PARTITION BY symbol, timeframe, trade_date ORDER BY slot) AS gap_no
    FROM expected ANTI JOIN present USING ({sql.BAR_KEY})
)
SELECT symbol, timeframe, min(bar_ts) AS gap_start, max(bar_ts + to_minutes(bar_minutes)) AS gap_end,
    count(*)::INT AS n_missing
FROM missing GROUP BY symbol, timeframe, trade_date, gap_no
"""

REFETCH_REQUESTS = f"""
SELECT token, interval_name, symbol, exchange_name,
    strftime(min({sql.local("gap_start")}), '%Y-%m-%d %H:%M') AS fromdate,
    strftime(max({sql.local("gap_end")} - to_minutes(bar_minutes)), '%Y-%m-%d %H:%M') AS todate,
    sum(n_missing)::BIGINT AS n_missing
FROM ({BAR_GAPS}) JOIN instruments USING (symbol) JOIN timeframes USING (timeframe)
GROUP BY token, interval_name, symbol, exchange_name, {sql.local_date("gap_start")}
"""

_BATCH_LINES = f"""(
    SELECT {sql.BAR_KEY}, line_no, close, volume, [{sql.INDICATORS}] AS carried
    FROM ({CSV_READ}) WHERE layout = 'batch')"""

STALE_INDICATOR_AUDIT = f"""
SELECT symbol, timeframe, indicator, count(*) AS n_bars, count(fresh) FILTER (kept IS NULL) AS n_missing,
    count(kept) FILTER (fresh IS NULL OR abs(kept - fresh) > 1e-6 * greatest(abs(fresh), 1)) AS n_stale
FROM (
    SELECT symbol, timeframe, unnest({sql.INDICATORS.split(", ")}) AS indicator,
        unnest(carried) AS kept, unnest([{sql.INDICATORS}]) AS fresh
    FROM {sql.with_indicators(sql.deduplicate_bars(_BATCH_LINES, "line_no"), "symbol, timeframe")})
GROUP BY ALL
"""

FROZEN_BAR_AUDIT = f"""
SELECT {sql.BAR_KEY}, n_versions, kept.close AS kept_close, latest.close AS latest_close,
    kept.volume AS kept_volume, latest.volume AS latest_volume
FROM (
    SELECT {sql.BAR_KEY}, count(*) AS n_versions,
        first(struct_pack({sql.OHLCV}) ORDER BY version_no) AS kept,
        last(struct_pack({sql.OHLCV}) ORDER BY version_no) AS latest
    FROM ({BARS_UNION}) GROUP BY ALL)
WHERE kept IS DISTINCT FROM latest
"""

_CANDLES_WITH_END_TS = f"""(
    SELECT *, bar_ts + to_minutes(bar_minutes) AS end_ts FROM {sql.LAST_CANDLES} JOIN timeframes USING (timeframe))"""

_ALL_VALUES_MATCH = " AND ".join(
    f"coalesce(abs({name} - rolled_{name}) <= 1e-6, {name} IS NULL AND rolled_{name} IS NULL)"
    for name in sql.OHLCV.split(", ")
)

ROLLUP_RECONCILE = f"""
SELECT {sql.BAR_KEY}, n_members,
    CASE WHEN n_members <> bar_minutes THEN 'incomplete' WHEN {_ALL_VALUES_MATCH} THEN 'match' ELSE 'mismatch' END
        AS status,
    close, rolled_close
FROM (
    SELECT c.*, count(m.bar_ts) AS n_members,
        first(m.open ORDER BY m.bar_ts) FILTER (m.open IS NOT NULL) AS rolled_open,
        max(m.high) AS rolled_high, min(m.low) AS rolled_low, sum(m.volume) AS rolled_volume,
        last(m.close ORDER BY m.bar_ts) FILTER (m.close IS NOT NULL) AS rolled_close
    FROM {_CANDLES_WITH_END_TS} c
    LEFT JOIN (SELECT * FROM {sql.LAST_CANDLES} WHERE timeframe = '1min') m
        ON m.symbol = c.symbol AND m.bar_ts >= c.bar_ts AND m.bar_ts < c.end_ts
    WHERE c.timeframe <> '1min' GROUP BY ALL)
"""

LIVE_BATCH_RECONCILE = f"""
SELECT *, CASE WHEN close IS NULL OR live_close IS NULL THEN 'unchecked'
    WHEN abs(live_close - close) <= 0.001 * abs(close) + 1e-9 THEN 'agree' ELSE 'differ' END AS status
FROM (
    SELECT c.symbol, timeframe, bar_ts, count(seq) AS n_ticks, close,
        last(price ORDER BY ts, seq) FILTER (price IS NOT NULL) / 100 AS live_close
    FROM {_CANDLES_WITH_END_TS} c LEFT JOIN ticks t ON t.symbol = c.symbol AND ts >= bar_ts AND ts < end_ts
    GROUP BY ALL)
"""
