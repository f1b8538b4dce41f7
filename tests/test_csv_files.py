"""Tests for storing bars as one CSV file per series. All files, including malformed lines, are synthetic."""

import json

import pytest
from pyspark.sql.functions import explode, lit

from tests.support.compare import assert_same_rows
from tests.support.faults import inject_task_failure, stopping_before
from tests.support.rows import make_bars, make_df, values
from tickloom.jobs.ingest import import_csv_history
from tickloom.jobs.refresh import refresh_csv_history
from tickloom.market import THREE_MINUTE
from tickloom.operators.indicators import with_indicators
from tickloom.sources.bar_csv import (
    BATCH_LAYOUT,
    LIVE_LAYOUT,
    read_bar_files,
    write_bar_files,
)
from tickloom.sources.table import Table
from tickloom.sources.text_files import TextFolder


def read_lines(path):
    return path.read_text().splitlines()


def test_layout_determines_file_name_header_and_timestamp_format(spark, tmp_path):
    bars = with_indicators(make_bars(spark, [10.5], [0]))
    write_bar_files(bars, str(tmp_path), BATCH_LAYOUT)
    write_bar_files(bars, str(tmp_path), LIVE_LAYOUT)
    assert {path.name: read_lines(path) for path in tmp_path.iterdir()} == {
        "ACME_ONE_MINUTE.csv": [
            BATCH_LAYOUT.header,
            "2025-02-05 09:15:00+05:30,10.5,10.5,10.5,10.5,0.0,10.5,10.5,10.5,,",
        ],
        "live_ACME_1min.csv": [
            LIVE_LAYOUT.header,
            "2025-02-05 09:15:00,10.5,10.5,10.5,10.5,0.0,10.5,10.5,10.5,,",
        ],
    }


@pytest.mark.parametrize(
    "layout", [BATCH_LAYOUT, LIVE_LAYOUT], ids=lambda layout: layout.name
)
def test_edge_case_symbols_and_numbers_round_trip(spark, tmp_path, layout):
    symbols = [
        "",
        "a/b",
        "../up",
        ".dot",
        "_under",
        "50%",
        "%41",
        "a+b c",
        "x:y",
        "[*]",
        "📈",
        "live_X_3min",
        "a\nb",
    ]
    symbols += ["L" * length for length in (57, 240, 241, 242, 300, 301)] + [
        "é/%41" * 100
    ]
    bars = make_bars(spark, [0.1 + 0.2, None, 1e-300, -1.5e22])
    bars = with_indicators(bars.withColumn("symbol", explode(lit(symbols))))
    write_bar_files(bars, str(tmp_path / "with space"), layout)
    actual = read_bar_files(spark, str(tmp_path / "with space")).bars
    assert values(actual, *bars.columns, by="symbol bar_ts") == values(
        bars, by="symbol bar_ts"
    )


def test_export_overwrites_only_exported_series(spark, tmp_path):
    (tmp_path / "ACME_ONE_MINUTE.csv").write_text("old")
    (tmp_path / "OTHER_ONE_MINUTE.csv").write_text("old")
    write_bar_files(
        with_indicators(make_bars(spark, [1, 2])), str(tmp_path), BATCH_LAYOUT
    )
    assert len(read_lines(tmp_path / "ACME_ONE_MINUTE.csv")) == 3
    assert read_lines(tmp_path / "OTHER_ONE_MINUTE.csv") == ["old"]


def test_chunked_write_matches_unchunked_write_despite_task_failures(
    spark, tmp_path, request
):
    bars = with_indicators(
        make_bars(spark, list(range(300))).union(make_bars(spark, [1], symbol="SHORT"))
    )
    write_bar_files(bars, f"{tmp_path}/whole", BATCH_LAYOUT)
    request.getfixturevalue("short_pieces")
    write_bar_files(inject_task_failure(bars), f"{tmp_path}/pieces", BATCH_LAYOUT)
    unchunked, chunked = (
        {path.name: read_lines(path) for path in tmp_path.glob(f"{subdir}/*")}
        for subdir in ("whole", "pieces")
    )
    assert len(unchunked["ACME_ONE_MINUTE.csv"]) == 301
    assert chunked == unchunked


def test_write_rejects_timeframe_without_file_name(spark, tmp_path):
    with pytest.raises(Exception, match="no file name is known for the timeframe 1min"):
        write_bar_files(
            with_indicators(make_bars(spark, [1])),
            str(tmp_path),
            BATCH_LAYOUT,
            [THREE_MINUTE],
        )


def test_line_numbers_are_continuous_across_input_splits(spark, tmp_path):
    (tmp_path / "long.txt").write_text(
        "".join(f"{number}\n" for number in range(1, 3001))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    lines = TextFolder(session, str(tmp_path), "*.txt").numbered_lines()
    assert values(lines, "line_no", "line_text", by="line_no") == [
        (number, str(number)) for number in range(1, 3001)
    ]


def test_import_normalizes_prices_and_quarantines_malformed_lines_idempotently(
    spark, tmp_path
):
    source_dir = tmp_path / "files"
    target_dir = tmp_path / "target"
    source_dir.mkdir()
    batch_lines = [
        BATCH_LAYOUT.header,
        "2025-02-05 09:15:00+05:30,1,1,1,7,5",
        "",
        "torn,1",
        "",
    ]
    (source_dir / "A_B_ONE_MINUTE.csv").write_text("\r\n".join(batch_lines))
    live_lines = [
        f"2025-02-05 09:{time},100,100,100,900,5,,,,60,"
        for time in ("15:00", "16:00", "61:00")
    ]
    (source_dir / "live_A_B_1min.csv").write_text("\n".join(live_lines))
    (source_dir / "notes.csv").write_text("not a bar file")
    for _ in range(2):
        bars = import_csv_history(spark, str(source_dir), str(target_dir)).read()
    assert values(
        bars, "symbol", "layout", "close", "volume", "rsi14", by="bar_ts"
    ) == [
        ("A_B", "batch", 7, 5, None),
        ("A_B", "live", 9, 5, 60),
    ]
    quarantine = Table(
        spark,
        f"{target_dir}/quarantine",
        "file_name string, line_no bigint, reason string",
    ).read()
    assert values(quarantine, by="file_name") == [
        ("A_B_ONE_MINUTE.csv", 4, "bad_field_count"),
        ("live_A_B_1min.csv", 3, "bad_time"),
    ]


def test_refresh_preserves_stored_rows_and_can_rerun_after_interruption(
    spark, tmp_path
):
    (tmp_path / "ACME_ONE_MINUTE.csv").write_text(
        "2025-02-05 09:16:00+05:30,11,11,11,11,1\n"
    )
    candles = [
        [f"2025-02-05T09:{time}+05:30", 99, 99, 99, 99, 1]
        for time in ("17:00.5", "16:00", "15:00")
    ]
    payload = json.dumps({"status": True, "data": candles})
    calls = [
        ("ACME", "1min", payload, None),
        ("NEW", "3min", payload, None),
        ("LOST", "1min", None, "timeout"),
    ]
    responses = make_df(
        spark,
        "candle_responses",
        [(index, 1, *call) for index, call in enumerate(calls)],
    )

    with stopping_before("rows_fetched"):
        refresh_csv_history(responses, str(tmp_path))
    bars_after_interrupt = read_bar_files(spark, str(tmp_path)).bars
    report = refresh_csv_history(responses, str(tmp_path))

    assert_same_rows(read_bar_files(spark, str(tmp_path)).bars, bars_after_interrupt)
    merged = bars_after_interrupt.where("symbol = 'ACME'")
    assert values(merged, "close", "ema9", by="line_no") == [
        (99, 99),
        (11, None),
        (99, 99),
    ]
    assert values(report, by="symbol") == [("ACME", "1min", 3), ("NEW", "3min", 3)]
    assert sorted(path.name for path in tmp_path.glob("*.csv")) == [
        "ACME_ONE_MINUTE.csv",
        "NEW_THREE_MINUTE.csv",
    ]
    audit_table = Table(
        spark, f"{tmp_path}/_audit/unusable_responses", "symbol string, reason string"
    )
    assert values(audit_table.read()) == [("LOST", "error")]


def test_refresh_rewrites_only_changed_files(spark, tmp_path):
    first, second = (f"2025-02-05 09:{time}:00+05:30,1,1,1,1,1" for time in (15, 16))
    stored_lines = {
        "GAINS 5%": [first],
        "SAME": [first, second],
        "CLEAN": [first],
        "TWICE": [first] * 2,
    }
    stored_lines["REVERSED"] = [second, first]
    originals = {
        symbol: "\n".join([BATCH_LAYOUT.header, *lines])
        for symbol, lines in stored_lines.items()
    }
    for symbol, text in originals.items():
        (tmp_path / f"{symbol}_ONE_MINUTE.csv").write_text(text)
    payload = json.dumps(
        {"status": True, "data": [["2025-02-05T09:16:00+05:30", 9, 9, 9, 9, 9]]}
    )
    calls = [
        (index, 1, symbol, "1min", payload, None)
        for index, symbol in enumerate(["GAINS 5%", "SAME"])
    ]

    def refresh_and_count_rewritten_rows(**options):
        refresh_csv_history(
            make_df(spark, "candle_responses", calls), str(tmp_path), **options
        )
        files = {symbol: tmp_path / f"{symbol}_ONE_MINUTE.csv" for symbol in originals}
        return {
            symbol: len(read_lines(file)) - 1
            for symbol, file in files.items()
            if file.read_text() != originals[symbol]
        }

    assert refresh_and_count_rewritten_rows() == {"GAINS 5%": 2}
    assert refresh_and_count_rewritten_rows(tidy_all=True) == {
        "GAINS 5%": 2,
        "TWICE": 1,
        "REVERSED": 2,
    }
