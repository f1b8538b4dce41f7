"""DuckDB reference queries for :mod:`tickloom.plans.files`."""

from tickloom.plans import shared_sql as sql
from tickloom.plans.fetches_sql import CANDLE_DECODE

_VALUE_COLUMNS = f"{sql.OHLCV}, {sql.INDICATORS}"
_FIELDS = ", ".join(
    sql.number(f"fields[{index}]") + f" AS {name}"
    for index, name in enumerate(_VALUE_COLUMNS.split(", "), 2)
)

CSV_READ = rf"""
WITH kinds AS (
    SELECT 'live' AS layout, timeframe, '(?s)^live_(.*)_' || timeframe || '\.csv$' AS pattern FROM timeframes
    UNION ALL
    SELECT 'batch', timeframe, '(?s)^(.*)_' || interval_name || '\.csv$' FROM timeframes
), lines AS (
    SELECT *, regexp_extract(file_name, pattern, 1) AS symbol, string_split(line_text, ',') AS fields,
        regexp_extract(fields[1], '^\s*(\d\d\d\d-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d([+-]\d\d:\d\d)?)\s*$', 1)
            AS time_text,
        TRY_CAST(time_text || if(length(time_text) = 19, '+05:30', '') AS TIMESTAMPTZ) AS bar_ts
    FROM bar_files JOIN kinds ON regexp_matches(file_name, pattern)
)
SELECT file_name, line_no, layout, {sql.BAR_KEY}, {_FIELDS}
FROM lines WHERE len(fields) IN (6, 11) AND bar_ts IS NOT NULL
"""

_IN_CANDLE_UNITS = ", ".join(
    (
        name
        if name in ("volume", "rsi14")
        else f"{name} / if(layout = 'live', 100, 1) AS {name}"
    )
    for name in _VALUE_COLUMNS.split(", ")
)

CSV_HISTORY_IMPORT = f"""
SELECT {sql.BAR_KEY}, layout, {_IN_CANDLE_UNITS} FROM {sql.deduplicate_bars(f"({CSV_READ})", "layout, line_no")}
"""

RESTART_DUPLICATES = f"""
SELECT {sql.BAR_KEY}, count(*) AS n_copies, min(line_no) AS first_line, max(line_no) AS last_line,
    first(close ORDER BY line_no) AS first_close, last(close ORDER BY line_no) AS last_close
FROM ({CSV_READ}) WHERE layout = 'live' GROUP BY ALL HAVING count(*) > 1
"""

_STORED_AND_FETCHED = f"""(
    SELECT * FROM ({CSV_READ}) WHERE layout = 'batch'
    UNION ALL BY NAME
    SELECT * FROM {sql.with_indicators(f"({CANDLE_DECODE})", "response_id", "pos")})"""

CANDLE_REFRESH = f"""
SELECT {sql.BAR_KEY}, {_VALUE_COLUMNS}
FROM {sql.deduplicate_bars(_STORED_AND_FETCHED, "line_no NULLS LAST, response_id, pos")}
"""

CSV_EXPORT = f"""
SELECT symbol || '_' || interval_name AS series_name, n AS row_no,
    strftime({sql.local("bar_ts")}, '%Y-%m-%d %H:%M:%S+05:30') AS datetime_text, {_VALUE_COLUMNS}
FROM {sql.with_indicators(sql.FIRST_CANDLES, "symbol, timeframe")} JOIN timeframes USING (timeframe)
"""
