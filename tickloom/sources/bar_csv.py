"""Read and write bars as one CSV file per series, in the two layouts that existing tools read.

======  ===========================  =============================  =========
layout  file name                    time                           RSI field
======  ===========================  =============================  =========
batch   ``ACME_THREE_MINUTE.csv``    ``2025-02-05 09:15:00+05:30``  ``RSI``
live    ``live_ACME_3min.csv``       ``2025-02-05 09:15:00``        ``RSI14``
======  ===========================  =============================  =========

The symbol and timeframe appear only in the file name. Legacy batch files have no columns after volume.

There is no schema inference: both layouts are read into the declared enriched bar schema. Lines are
parsed here because Spark's CSV reader can neither provide line numbers nor distinguish a truncated
line from a shorter legacy one.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    get,
    length,
    lit,
    raise_error,
    regexp_extract,
    split,
    struct,
    substring,
    when,
)

from tickloom.functions import clock
from tickloom.functions.columns import with_computed
from tickloom.functions.numbers import parse_number, strip, format_two_decimals
from tickloom.functions.timeframes import map_lookup
from tickloom.market import MARKET, TIMEFRAMES, Timeframe
from tickloom.schemas import BAR_KEY, INDICATORS, OHLCV
from tickloom.sources.text_files import (
    TextFolder,
    append_named_files,
    write_named_files,
)

# The columns after the timestamp, in file order.
VALUE_COLUMNS = (*OHLCV, *INDICATORS)
EXTENSION = ".csv"


@dataclass(frozen=True)
class CsvLayout:
    """The file naming convention, header and timestamp format of a bar CSV file."""

    name: str
    prefix: str
    header: str
    spell: Callable[[Timeframe], str]
    format_time: Callable[[Column | str, str], Column]

    def suffix(self, timeframe: Timeframe) -> str:
        """Return the file name suffix for a timeframe, including the extension."""
        return f"_{self.spell(timeframe)}{EXTENSION}"


BATCH_LAYOUT = CsvLayout(
    name="batch",
    prefix="",
    header="Datetime,Open,High,Low,Close,Volume,EMA9,EMA20,EMA50,RSI,VWAP",
    spell=lambda tf: tf.interval_name,
    format_time=clock.format_with_offset,
)
LIVE_LAYOUT = CsvLayout(
    name="live",
    prefix="live_",
    header="Datetime,Open,High,Low,Close,Volume,EMA9,EMA20,EMA50,RSI14,VWAP",
    spell=lambda tf: tf.label,
    format_time=clock.format_second,
)


class ParsedBarFiles(NamedTuple):
    """Typed ``bars`` with their source file and line number, and the ``unreadable`` lines that failed to parse."""

    bars: DataFrame
    unreadable: DataFrame


def build_file_glob(
    timeframes: Sequence[Timeframe], layouts: Sequence[CsvLayout]
) -> str:
    """Build a glob that matches every file of the given timeframes and layouts."""
    return (
        "*{"
        + ",".join(
            layout.spell(tf) + EXTENSION for layout in layouts for tf in timeframes
        )
        + "}"
    )


def read_bar_files(
    spark: SparkSession,
    folder: str,
    timeframes: Sequence[Timeframe] = TIMEFRAMES,
    layouts: Sequence[CsvLayout] = (LIVE_LAYOUT, BATCH_LAYOUT),
    zone: str = MARKET.zone,
) -> ParsedBarFiles:
    """Read ``folder`` recursively with :func:`parse_lines`, keeping line numbers and malformed lines."""
    files = TextFolder(
        spark, folder, build_file_glob(timeframes, layouts), recursive=True
    )
    return parse_lines(files.numbered_lines(), timeframes, layouts, zone)


def scan_bars(
    spark: SparkSession,
    folder: str,
    layout: CsvLayout,
    timeframes: Sequence[Timeframe] = TIMEFRAMES,
    zone: str = MARKET.zone,
) -> DataFrame:
    """Recursively read one layout's files under ``folder`` in a single pass, returning only the enriched bars."""
    lines = TextFolder(
        spark, folder, build_file_glob(timeframes, [layout]), recursive=True
    ).lines()
    parsed = parse_lines(
        lines.withColumn("line_no", lit(None)), timeframes, [layout], zone
    )
    return parsed.bars.select(*BAR_KEY, *VALUE_COLUMNS)


def parse_lines(
    lines: DataFrame,
    timeframes: Sequence[Timeframe] = TIMEFRAMES,
    layouts: Sequence[CsvLayout] = (LIVE_LAYOUT, BATCH_LAYOUT),
    zone: str = MARKET.zone,
) -> ParsedBarFiles:
    """Parse rows of ``file_name``, ``line_no`` and ``line_text`` whose file name matches one of ``layouts``.

    Headers and blank lines are skipped, and empty or invalid values become null. ``time_text``
    holds the original timestamp string.
    """
    series = coalesce(
        *(_parse_file_name(layout, tf) for layout in layouts for tf in timeframes)
    )
    fields = col("fields")
    has_all_fields = array_size(fields).isin(1 + len(OHLCV), 1 + len(VALUE_COLUMNS))
    lines = (
        with_computed(lines, series=series, fields=split("line_text", ","))
        .where(col("series").isNotNull())
        .withColumn("time_text", strip(get(fields, 0)))
        .transform(
            with_computed,
            bar_ts=when(has_all_fields, clock.parse_wall_time(col("time_text"), zone)),
        )
    )
    values = [
        parse_number(get(fields, index)).alias(name)
        for index, name in enumerate(VALUE_COLUMNS, 1)
    ]
    is_bar = col("bar_ts").isNotNull()
    is_header = has_all_fields & (col("time_text") == "Datetime")
    reason = (
        when(has_all_fields, "bad_time").otherwise("bad_field_count").alias("reason")
    )
    return ParsedBarFiles(
        bars=lines.where(is_bar).select(
            "file_name", "line_no", "series.*", "bar_ts", *values, "time_text"
        ),
        unreadable=lines.where(
            ~is_bar & ~is_header & (strip(col("line_text")) != "")
        ).select("file_name", "line_no", "line_text", reason),
    )


def _parse_file_name(layout: CsvLayout, timeframe: Timeframe) -> Column:
    """Parse ``file_name`` into a struct of layout, symbol and timeframe, or null if it does not match."""
    file_name = col("file_name")
    prefix = layout.prefix
    suffix = layout.suffix(timeframe)
    symbol_length = length(file_name) - len(prefix + suffix)
    symbol = substring(file_name, len(prefix) + 1, symbol_length)
    series = struct(
        lit(layout.name).alias("layout"),
        symbol.alias("symbol"),
        lit(timeframe.label).alias("timeframe"),
    )
    return when(
        file_name.startswith(prefix)
        & file_name.endswith(suffix)
        & (symbol_length >= 0),
        series,
    )


def to_layout(
    bars: DataFrame,
    layout: CsvLayout,
    timeframes: Sequence[Timeframe] = TIMEFRAMES,
    zone: str = MARKET.zone,
) -> DataFrame:
    """Convert enriched bars to ``file_name``, ``bar_ts`` and the layout's eleven columns, with the time as a string."""
    timeframe = col("timeframe")
    suffix = coalesce(
        map_lookup(timeframe, {tf.label: layout.suffix(tf) for tf in timeframes}),
        raise_error(concat(lit("no file name is known for the timeframe "), timeframe)),
    )
    file_name = concat(lit(layout.prefix), "symbol", suffix)
    formatted = bars.select(
        file_name, "bar_ts", layout.format_time("bar_ts", zone), *VALUE_COLUMNS
    )
    return formatted.toDF("file_name", "bar_ts", *layout.header.split(","))


def write_bar_files(
    bars: DataFrame,
    folder: str,
    layout: CsvLayout,
    timeframes: Sequence[Timeframe] = TIMEFRAMES,
    zone: str = MARKET.zone,
) -> None:
    """Write one time-ordered file with a header for each series in ``bars``, overwriting any existing file.

    Nulls are written as empty fields, and numbers with enough precision to round-trip.
    """
    write_named_files(
        _to_csv_lines(bars, layout, timeframes, zone), folder, ["bar_ts"], layout.header
    )


def append_daily_files(
    bars: DataFrame,
    folder: str,
    layout: CsvLayout,
    timeframes: Sequence[Timeframe] = TIMEFRAMES,
    zone: str = MARKET.zone,
) -> None:
    """Append new bars to each series' daily file, such as ``live_ACME_3min/2025-02-05/live_ACME_3min.csv``.

    The append is idempotent: lines already in the file are skipped.
    """
    lines = _to_csv_lines(bars, layout, timeframes, zone)
    day = clock.local_date("bar_ts", zone).cast("string")
    append_named_files(lines.withColumn("part", day), folder, ["bar_ts"], layout.header)


def _to_csv_lines(
    bars: DataFrame, layout: CsvLayout, timeframes: Sequence[Timeframe], zone: str
) -> DataFrame:
    fields = (
        expr(f"coalesce(string({name}), '')") for name in layout.header.split(",")
    )
    return to_layout(bars, layout, timeframes, zone).withColumn(
        "line_text", concat_ws(",", *fields)
    )


def extract_log_symbol(line: Column) -> Column:
    """Extract the symbol from a line produced by :func:`format_log_line`."""
    return regexp_extract(line, r"^\[CANDLE [^\]]*\] (.*) \S+ \S+ \| O:", 1)


def format_log_line(zone: str = MARKET.zone) -> Column:
    """Format an enriched bar as a log line, with numbers to two decimals and nulls as ``None``."""
    formatted_values = [
        coalesce(format_two_decimals(col(name)), lit("None")) for name in VALUE_COLUMNS
    ]
    return format_string(
        "[CANDLE %s] %s %s | O:%s H:%s L:%s C:%s V:%s | EMA9:%s EMA20:%s EMA50:%s RSI14:%s VWAP:%s",
        "timeframe",
        "symbol",
        clock.format_second("bar_ts", zone),
        *formatted_values,
    )
