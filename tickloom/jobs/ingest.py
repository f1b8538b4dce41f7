"""Ingestion jobs. Each job writes rejected records to a quarantine table alongside its output."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, when

from tickloom.market import MARKET, TIMEFRAMES, Market, Timeframe
from tickloom.operators import feed, quality, responses
from tickloom.operators.history import deduplicate_bars_by_order
from tickloom.schemas import BAR_KEY
from tickloom.sources import bar_csv
from tickloom.sources.table import Table, bar_table
from tickloom.workspace import checkpoint, run_concurrently


def quarantine_rows(df: DataFrame, path: str, key_cols: Sequence[str]) -> None:
    """Append ``df`` to the quarantine table at ``path``, skipping keys that already exist."""
    Table(df.sparkSession, path, df.schema).append_missing(df, key_cols)


def ingest_feed(
    messages: DataFrame, instruments: DataFrame, folder: str, zone: str = MARKET.zone
) -> Table:
    """Append ticks from feed messages to ``<folder>/ticks``, partitioned by date, and return that table.

    Messages without ticks are written to ``<folder>/quarantine``. Previously ingested ticks are skipped.
    """
    spark = messages.sparkSession
    entries = checkpoint(feed.explode_messages(messages))
    ticks = feed.typed_ticks(entries, instruments)
    table = Table(spark, f"{folder}/ticks", ticks.schema, dated_by="ts", zone=zone)
    run_concurrently(
        spark,
        lambda: table.append_missing(ticks, ["msg_id", "pos"]),
        lambda: quarantine_rows(
            feed.filter_messages_without_ticks(entries),
            f"{folder}/quarantine",
            ["msg_id"],
        ),
    )
    return table


class ValidationTables(NamedTuple):
    """Output tables of a validation job."""

    clean: Table
    quarantine: Table


def _write_validation_tables(
    df: DataFrame, result_col: str, is_valid: Column, folder: str
) -> ValidationTables:
    spark = df.sparkSession
    clean = Table(spark, f"{folder}/clean", df.drop(result_col).schema)
    quarantine = Table(spark, f"{folder}/quarantine", df.schema)
    run_concurrently(
        spark,
        lambda: clean.replace(df.where(is_valid)),
        lambda: quarantine.replace(df.where(~is_valid)),
    )
    return ValidationTables(clean, quarantine)


def validate_ticks(
    ticks: DataFrame, folder: str, market: Market = MARKET
) -> ValidationTables:
    """Split ticks into ``<folder>/clean`` and ``<folder>/quarantine``, with the rejection reason in ``verdict``."""
    return _write_validation_tables(
        quality.with_tick_verdict(ticks, market),
        "verdict",
        col("verdict") == "ok",
        folder,
    )


def validate_candles(
    candles: DataFrame, folder: str, timeframes: Sequence[Timeframe] = TIMEFRAMES
) -> ValidationTables:
    """Split candles into ``<folder>/clean`` and ``<folder>/quarantine``, with violations listed in ``rules``."""
    return _write_validation_tables(
        quality.with_rule_violations(candles, timeframes),
        "rules",
        array_size("rules") == 0,
        folder,
    )


def decode_responses(raw_responses: DataFrame, quarantine_path: str) -> DataFrame:
    """Decode valid responses into candles and quarantine the rest with their rejection reason."""
    validated = responses.examine(raw_responses)
    validated = checkpoint(
        validated.withColumn("payload", when(col("outcome") != "ok", col("payload")))
    )
    quarantine_rows(
        responses.get_rejected_responses(validated), quarantine_path, ["response_id"]
    )
    return responses.decode(validated)


def parse_csv_bars(files: bar_csv.ParsedBarFiles, quarantine_path: str) -> DataFrame:
    """Return the bars from parsed CSV files and quarantine malformed lines with their file name and line number."""
    quarantine_rows(
        files.unreadable, quarantine_path, ["file_name", "line_no", "line_text"]
    )
    return files.bars.drop("time_text")


def import_csv_history(
    spark: SparkSession,
    csv_folder: str,
    target: str,
    timeframes: Sequence[Timeframe] = TIMEFRAMES,
    market: Market = MARKET,
) -> Table:
    """Recursively import batch and live CSV files into ``<target>/bars``, normalizing to the candle price unit.

    Deduplication prefers batch rows over live rows, then the lowest line number. Indicators are not recomputed.
    Malformed lines are written to ``<target>/quarantine``.
    """
    files = bar_csv.read_bar_files(spark, csv_folder, timeframes, zone=market.zone)
    parsed = parse_csv_bars(files, f"{target}/quarantine")
    is_live = col("layout") == bar_csv.LIVE_LAYOUT.name
    deduplicated = deduplicate_bars_by_order(
        parsed.withColumn("is_live", is_live),
        ["is_live", "line_no"],
        ["layout", *bar_csv.VALUE_COLUMNS],
    )
    scale = when(is_live, market.live_price_scale).otherwise(1.0)
    price_cols = [
        name for name in bar_csv.VALUE_COLUMNS if name not in ("volume", "rsi14")
    ]
    bars = deduplicated.withColumns(
        {name: col(name) / scale for name in price_cols}
    ).drop("is_live", "line_no")
    table = bar_table(spark, f"{target}/bars", bars.schema, market.zone)
    table.append_missing(bars, BAR_KEY)
    return table
