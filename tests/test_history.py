"""Tests for the bar history jobs: idempotency, incremental loads and recovery from interruption."""

import re

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests.support.compare import assert_same_rows, run_sql
from tests.support.faults import inject_task_failure, stopping_before
from tests.support.rows import make_bars, make_df, minute, values
from tickloom.jobs import history
from tickloom.jobs.ingest import validate_candles
from tickloom.jobs.refresh import replay_schedule
from tickloom.operators.history import first_by, deduplicate_bars, scan_range
from tickloom.operators.indicators import with_indicators
from tickloom.plans import fetches_sql, history_sql, streams_sql
from tickloom.schemas import BAR_KEY, INDICATORS, OHLCV
from tickloom.sources.inputs import load


@pytest.fixture
def stored(spark, odd_tables):
    return load(spark, odd_tables, "stored_bars")


@pytest.fixture
def fetched(spark, odd_tables):
    return load(spark, odd_tables, "candles")


def make_candles(spark, closes_by_minute):
    rows = [
        (offset, 1, "ACME", "1min", minute(offset), *[close] * 4, 1)
        for offset, close in closes_by_minute.items()
    ]
    return make_df(spark, "candles", rows)


def test_incremental_and_repeated_merges_match_single_merge(
    spark, odd_tables, stored, fetched, tmp_path
):
    table = history.get_merge_table(spark, str(tmp_path))
    history.init_merged_history(table, stored)
    history.merge(table, fetched.where("candle_id < 0"))
    with stopping_before("version="):
        history.merge(table, fetched)
    history.merge(table, inject_task_failure(fetched))
    history.merge(table, fetched)
    assert_same_rows(table.read(), run_sql(streams_sql.STREAM_CANDLE_MERGE, odd_tables))


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = history.get_upsert_table(spark, str(tmp_path))
    table.replace(
        make_candles(spark, {-1440: 9, 0: 10, 1: 11}).withColumn("action", lit("kept"))
    )
    fetched = make_candles(spark, {0: 10, 1: 99, 2: 12})
    with stopping_before("version="):
        history.upsert(table, fetched)
    assert values(table.read(), "close", by="bar_ts") == [9, 10, 11]

    for _ in range(2):
        history.upsert(table, fetched)
        expected = [(9, "kept"), (10, "kept"), (99, "updated"), (12, "inserted")]
        assert values(table.read(), "close", "action", by="bar_ts") == expected
    assert len(list(tmp_path.glob("*/*/trade_date=2025-02-04"))) == 1


def test_incremental_indicator_updates_match_full_rebuild(
    spark, odd_tables, stored, fetched, tmp_path
):
    table = history.get_enriched_table(spark, str(tmp_path))
    history.init_enriched_history(table, deduplicate_bars(stored, first_by("row_id")))
    history.update_indicators(table, fetched.where("candle_id < 0"))
    history.update_indicators(table, fetched.where("candle_id >= 0"))
    assert history.update_indicators(table, fetched).isEmpty()
    updated = table.read().select(*BAR_KEY, *OHLCV, *INDICATORS)
    assert_same_rows(updated, run_sql(history_sql.HISTORY_REBUILD, odd_tables))


def test_indicator_update_resumes_after_long_run_of_null_closes(spark, tmp_path):
    closes = [10 + index % 4 for index in range(20)] + [None] * 30
    table = history.get_enriched_table(spark, str(tmp_path))
    history.init_enriched_history(table, make_bars(spark, closes))
    assert values(
        history.update_indicators(table, make_candles(spark, {50: 20})), "dirty_from"
    ) == [minute(50)]
    expected = with_indicators(make_bars(spark, [*closes, 20]))
    assert_same_rows(table.read().select(*expected.columns), expected)


def test_bar_table_files_are_sorted_by_symbol_and_timestamp(
    spark, odd_tables, stored, tmp_path
):
    history.deduplicate(stored, f"{tmp_path}/cleaned")
    history.build_from_ticks(load(spark, odd_tables, "ticks"), f"{tmp_path}/built")
    for name in ("cleaned", "built"):
        files = list(tmp_path.glob(f"{name}/*/timeframe=*/trade_date=*/*.parquet"))
        assert files
        for file in files:
            assert (
                pd.read_parquet(file)
                .set_index(["symbol", "bar_ts"])
                .index.is_monotonic_increasing
            )


def test_interrupted_rebuild_leaves_previous_version_readable(
    spark, stored, fetched, tmp_path
):
    table = history.rebuild(
        stored.limit(0), make_candles(spark, {0: 10}), str(tmp_path)
    )
    with stopping_before("version="):
        history.rebuild(stored, fetched, str(tmp_path))
    assert values(table.read(), "close") == [10]


def test_replaying_merged_runs_is_idempotent(spark, odd_tables, tmp_path):
    ticks, runs, instruments = (
        load(spark, odd_tables, name) for name in ("ticks", "fetch_runs", "instruments")
    )
    replay_schedule(ticks, runs.where("run_id <= 5"), instruments, str(tmp_path))
    table = replay_schedule(ticks, runs, instruments, str(tmp_path))
    assert_same_rows(table.read(), run_sql(fetches_sql.SCHEDULED_REFRESH, odd_tables))


def test_validation_routes_each_candle_to_exactly_one_table(fetched, tmp_path):
    clean, quarantine = validate_candles(fetched, str(tmp_path))
    assert_same_rows(clean.read().union(quarantine.read().drop("rules")), fetched)
    assert clean.read().where("high < low OR close IS NULL").isEmpty()


def test_second_tick_load_preserves_existing_bars(spark, tmp_path):
    def make_ticks(*trades):
        return make_df(
            spark,
            "ticks",
            [
                (seq, symbol, minute(offset), seq, 1, None)
                for seq, symbol, offset in trades
            ],
        )

    history.build_from_ticks(
        make_ticks((1, "A", 0), (2, "A", 15), (3, "B", 0)), str(tmp_path)
    )
    table = history.build_from_ticks(
        make_ticks((4, "A", 1440), (5, "A", 1), (6, "C", 0)), str(tmp_path)
    )
    assert values(table.read(), "symbol", "close", by="close") == [
        ("A", 1),
        ("A", 2),
        ("B", 3),
        ("A", 4),
        ("C", 6),
    ]


@pytest.mark.parametrize("kind", ["merged", "upserted", "rebuilt"])
def test_range_scan_prunes_date_partitions(spark, stored, tmp_path, capsys, kind):
    candles = make_candles(spark, {-1440: 9, 0: 10, 1: 11, 2: 12, 1440: 13})
    if kind == "merged":
        history.merge(table := history.get_merge_table(spark, str(tmp_path)), candles)
    elif kind == "upserted":
        history.upsert(table := history.get_upsert_table(spark, str(tmp_path)), candles)
    else:
        table = history.rebuild(stored.limit(0), candles, str(tmp_path))
    result = scan_range(
        table.scan(),
        make_df(spark, "symbol string", [["ACME"]]),
        ["1min"],
        minute(0),
        minute(1),
    )
    assert values(result, "close", by="bar_ts") == [10, 11]
    result.explain("formatted")
    assert re.search(
        "PartitionFilters: .*trade_date.* >= 2025-02-05.* <= 2025-02-05",
        capsys.readouterr().out,
    )


@pytest.mark.parametrize("recent_bars", [20, 3, 0])
def test_indicator_update_reads_old_partitions_only_when_needed(
    spark, tmp_path, recent_bars
):
    closes = {
        offset: 10 + offset % 7
        for offset in [*range(-30 * 1440, -30 * 1440 + 20), *range(recent_bars)]
    }
    table = history.get_enriched_table(spark, str(tmp_path))
    history.init_enriched_history(table, make_candles(spark, closes))
    if recent_bars == 20:
        # Corrupt the old partition's file so that any attempt to read it fails.
        next(tmp_path.glob("*/*/trade_date=2025-01-06/*.parquet")).write_text(
            "not Parquet"
        )
    history.update_indicators(table, make_candles(spark, {50: 20}))
    expected = with_indicators(make_candles(spark, closes | {50: 20})).select(
        *BAR_KEY, *OHLCV, *INDICATORS
    )
    actual = table.scan().where("trade_date = '2025-02-05'").select(*expected.columns)
    assert_same_rows(actual, expected.where(col("bar_ts") >= minute(0)))
