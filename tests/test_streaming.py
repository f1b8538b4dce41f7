"""Tests that streaming output is unaffected by micro-batch boundaries, restarts and redelivery."""

import json
from functools import partial
from itertools import product

import pytest

from tests.support.compare import assert_same_rows, run_sql
from tests.support.faults import stopping_after_batch, stopping_before
from tests.support.rows import (
    at,
    make_bars,
    make_df,
    minute,
    make_ticks,
    to_pandas,
    values,
)
from tickloom.jobs.ingest import import_csv_history
from tickloom.market import MARKET, ONE_MINUTE
from tickloom.operators.bars import ohlcv
from tickloom.operators.indicators import with_indicators
from tickloom.plans import streams_sql
from tickloom.schemas import BAR_SCHEMA, INPUT_SCHEMAS, OHLCV
from tickloom.sources import archive, bar_csv
from tickloom.sources.inputs import load
from tickloom.sources.table import Table, bar_table
from tickloom.streaming import bars, indicators, live, monitors, resume, sinks, ticks
from tickloom.streaming.replay import replay

# (local time, price, volume) in arrival order. Covers out-of-order ticks within a bar, a gap, and a tick two bars late.
TRADES = [
    ("09:15:05", 100, 10),
    ("09:15:40", 104, 5),
    ("09:15:20", 98, 5),
    ("09:16:00", 101, 0),
    ("09:18:30", 110, 20),
    ("09:15:50", 103, 10),
    ("09:19:00", 120, 50),
]

JOBS = {
    "current bars": (
        bars.current_bars_job,
        "ticks",
        "seq",
        "/bars/",
        streams_sql.STREAM_MULTI_BARS,
    ),
    "quote board": (
        bars.quote_board_job,
        "ticks",
        "seq",
        "/board/",
        streams_sql.STREAM_QUOTE_BOARD,
    ),
    "indicators": (
        indicators.candle_indicators_job,
        "candles",
        "candle_id",
        "/tails/",
        streams_sql.STREAM_INDICATORS,
    ),
    "alerts": (
        indicators.crossover_alerts_job,
        "ticks",
        "seq",
        "/alerts/",
        streams_sql.STREAM_CROSSOVER_ALERTS,
    ),
    "resends": (
        ticks.deduplicate_job,
        "ticks",
        "ingest_ts",
        "/memory/",
        streams_sql.STREAM_TICK_DEDUP,
    ),
    "late ticks": (
        ticks.late_ticks_job,
        "ticks",
        "seq",
        "/late/",
        streams_sql.STREAM_LATE_TICKS,
    ),
    "tick buffer": (
        monitors.tick_buffer_job,
        "ticks",
        "seq",
        "/buffers/",
        streams_sql.STREAM_TICK_BUFFER,
    ),
    "resumed bars": (
        resume.resume_job,
        "ticks",
        "seq",
        "/last_bars/",
        streams_sql.LIVE_RESUME,
    ),
    "open bars": (
        live.open_bars_job,
        "feed_messages",
        "msg_id",
        "/buffers/",
        streams_sql.LIVE_OPEN_BARS,
    ),
    "closed bars": (
        live.closed_bars_job,
        "feed_messages",
        "msg_id",
        "/seen/",
        streams_sql.LIVE_CLOSED_BARS,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_failure_during_or_after_a_batch(
    spark, odd_tables, tmp_path, frequent_compaction, name
):
    job, table, arrival_col, failure_path, expected_sql = JOBS[name]
    if table == "feed_messages":
        job = partial(
            job,
            **{
                name: load(spark, odd_tables, name)
                for name in ("instruments", "subscriptions")
            },
        )
    if job is resume.resume_job:
        job = partial(
            job,
            csv_folder=archive.restore_archive(load(spark, odd_tables, "bar_files")),
        )
    run = partial(
        replay,
        load(spark, odd_tables, table),
        arrival_col,
        job,
        deliveries=4,
        folder=str(tmp_path),
    )
    with stopping_before(f"{failure_path}version=0000000001"):
        run()
    with stopping_after_batch(2):
        run()
    assert_same_rows(run(), run_sql(expected_sql, odd_tables))


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        pytest.param(
            bars.finished_bars_job, "ticks", streams_sql.STREAM_BARS, id="finished bars"
        ),
        pytest.param(
            monitors.feed_outages_job,
            "feed_messages",
            streams_sql.STREAM_FEED_OUTAGES,
            id="outages",
        ),
    ],
)
def test_state_store_survives_multiple_restarts(
    spark, odd_tables, job, table, statement
):
    output_df = replay(load(spark, odd_tables, table), "ingest_ts", job, deliveries=5)
    assert_same_rows(output_df, run_sql(statement, odd_tables))


def test_candle_merge_is_idempotent_when_a_batch_is_redelivered(
    spark, odd_tables, tmp_path
):
    job = partial(
        bars.candle_merge_job,
        stored=load(spark, odd_tables, "stored_bars"),
        compact_every=2,
    )
    run = partial(
        replay,
        load(spark, odd_tables, "candles"),
        "candle_id",
        job,
        deliveries=3,
        folder=str(tmp_path),
    )
    with stopping_before("-patch"):
        run()
    with stopping_after_batch(2):
        run()
    assert_same_rows(run(), run_sql(streams_sql.STREAM_CANDLE_MERGE, odd_tables))


def test_current_bars_table_has_one_row_per_bar(spark, tmp_path):
    ticks_df = make_ticks(spark, *TRADES)
    job = partial(bars.current_bars_job, timeframes=[ONE_MINUTE])
    replay(ticks_df, "seq", job, deliveries=4, folder=str(tmp_path))
    assert_same_rows(
        bar_table(spark, f"{tmp_path}/bars", BAR_SCHEMA).read().drop("timeframe"),
        ohlcv(ticks_df, 1),
    )


def make_messages(spark, tick_specs):
    """Build synthetic feed messages from (message ID, symbol, minute offset, batch) tuples."""
    rows = [
        (
            msg_id,
            minute(time),
            1,
            json.dumps({"token": "unlisted", "name": symbol, "ltp": 100 + time}),
            batch,
        )
        for msg_id, symbol, time, batch in tick_specs
    ]
    return make_df(spark, f"{INPUT_SCHEMAS['feed_messages']}, batch int", rows)


def read_quarantine(spark, folder):
    return Table(
        spark, f"{folder}/quarantine", "msg_id bigint, reason string, payload string"
    ).read()


def make_live_job(spark, job, **kwargs):
    instruments = make_df(spark, "instruments", [("700", "ACME", "MAIN", 1)])
    subscriptions = make_df(spark, "subscriptions", [(1, 1, ["700", "unlisted"])])
    return partial(
        job,
        instruments=instruments,
        subscriptions=subscriptions,
        timeframes=[ONE_MINUTE],
        **kwargs,
    )


@pytest.fixture
def messages(spark):
    """Return TRADES as synthetic feed messages in three batches. The last batch redelivers the fifth message."""
    rows = [
        (
            msg_id,
            at(time),
            1,
            json.dumps(
                {
                    "token": 700,
                    "time": at(time).timestamp(),
                    "ltp": price,
                    "volume": volume,
                }
            ),
        )
        for msg_id, (time, price, volume) in enumerate(TRADES)
    ]
    batches = zip([0, 0, 1, 1, 1, 2, 2, 2], [*rows, rows[4]], strict=True)
    schema = "msg_id bigint, ingest_ts timestamp, exchange_type int, payload string, batch int"
    return make_df(spark, schema, [(*row, batch) for batch, row in batches])


def test_closed_bars_exclude_late_ticks_and_redelivered_messages(
    spark, messages, tmp_path
):
    run = partial(
        replay,
        messages,
        "batch",
        make_live_job(spark, live.closed_bars_job),
        3,
        str(tmp_path),
    )
    with stopping_before("/log/batch-0000000001"):
        run()
    output_df = run()
    assert values(output_df, *OHLCV, "vwap", by="bar_ts") == [
        (100, 104, 98, 104, 20, 104),
        (101, 101, 101, 101, 0, 104),
        (110, 110, 110, 110, 20, 107),
    ]
    assert_same_rows(
        bar_csv.scan_bars(spark, f"{tmp_path}/csv", bar_csv.LIVE_LAYOUT), output_df
    )
    assert values(read_quarantine(spark, tmp_path)) == [
        (4, "redelivered", values(messages, "payload")[4])
    ]
    log_lines = values(sinks.console_job(spark, str(tmp_path)).output(), by="value")
    assert len(log_lines) == 3
    assert log_lines[0] == (
        "[CANDLE 1min] ACME 2025-02-05 09:15:00 | O:100.00 H:104.00 L:98.00 C:104.00 V:20.00"
        " | EMA9:None EMA20:None EMA50:None RSI14:None VWAP:104.00"
    )


def test_late_tick_opens_no_bar_but_affects_vwap_while_buffered(spark, messages):
    output_df = replay(
        messages,
        "batch",
        make_live_job(spark, live.open_bars_job, capacity=3),
        deliveries=3,
    )
    last_vwap = (110 * 20 + 103 * 10 + 120 * 50) / 80
    assert values(output_df, "bar_ts", "close", "volume", "vwap", by="bar_ts") == [
        (at("09:15"), 100, 10, 100),
        (at("09:16"), 101, 0, 104),
        (at("09:18"), 110, 20, 107.6),
        (at("09:19"), 120, 50, last_vwap),
    ]


def test_future_dated_tick_suppresses_earlier_bars_even_after_eviction(spark):
    times = [0, 30, 1, 2, 3, 4, 5, 31]
    payloads = [
        json.dumps({"token": 700, "time": minute(time).timestamp(), "ltp": 1})
        for time in times
    ]
    messages = make_df(
        spark,
        "feed_messages",
        [(msg_id, minute(0), 1, text) for msg_id, text in enumerate(payloads)],
    )
    output_df = replay(
        messages,
        "msg_id",
        make_live_job(spark, live.open_bars_job, capacity=1),
        deliveries=3,
    )
    assert values(output_df, "bar_ts", by="bar_ts") == [
        minute(0),
        minute(30),
        minute(31),
    ]


def test_adversarial_payloads_do_not_crash_the_live_job(spark, tmp_path):
    # Synthetic adversarial payloads.
    long_name = "é" * 5000
    payloads = [
        json.dumps({"token": "unlisted", "name": name, "ltp": 1e40})
        for name in (long_name, "../\0")
    ]
    payloads += ['{"token":"700","ltp":"junk"}', "[" * 5000 + "]" * 5000, None]
    messages = make_df(
        spark,
        "feed_messages",
        [(msg_id, minute(0), 1, text) for msg_id, text in enumerate(payloads)],
    )
    output_df = replay(
        messages, "msg_id", make_live_job(spark, live.open_bars_job), 1, str(tmp_path)
    )
    assert values(output_df, "symbol", by="symbol") == ["../\0", long_name]
    assert_same_rows(
        bar_csv.scan_bars(spark, f"{tmp_path}/csv", bar_csv.LIVE_LAYOUT), output_df
    )
    quarantined = values(
        read_quarantine(spark, tmp_path), "reason", "payload", by="msg_id"
    )
    assert quarantined == list(zip(["junk_price", "no_tick", "no_tick"], payloads[2:]))


@pytest.mark.parametrize("deliveries", [1, 2])
@pytest.mark.parametrize(
    ("job", "n_bars"), [(live.open_bars_job, 3), (live.closed_bars_job, 2)]
)
def test_messages_with_out_of_order_ids_are_processed(
    spark, tmp_path, job, n_bars, deliveries
):
    interleaved_df = make_messages(
        spark,
        [(msg_id, "AB"[msg_id % 2], msg_id // 2, msg_id % 2) for msg_id in range(6)],
    )
    output_df = replay(
        interleaved_df,
        "batch",
        make_live_job(spark, job),
        2 * deliveries - 1,
        str(tmp_path),
    )
    assert len(list(tmp_path.glob("seen/version=*"))) == deliveries
    assert values(output_df, "symbol", "bar_ts", by="symbol bar_ts") == list(
        product("AB", map(minute, range(n_bars)))
    )
    assert read_quarantine(spark, tmp_path).isEmpty()


@pytest.mark.parametrize(
    ("job", "state", "n_rows"),
    [(live.open_bars_job, "buffers", 1), (live.closed_bars_job, "tails", 2)],
)
def test_live_job_writes_state_only_for_symbols_in_the_batch(
    spark, tmp_path, job, state, n_rows
):
    messages = make_messages(
        spark, [(0, "BUSY", 0, 0), (1, "SILENT", 0, 0), (2, "BUSY", 1, 1)]
    )
    replay(messages, "batch", make_live_job(spark, job), 6, str(tmp_path))
    assert (
        values(Table(spark, f"{tmp_path}/{state}", "symbol string").read_version(1))
        == ["BUSY"] * n_rows
    )


def test_candle_job_writes_state_only_for_symbols_in_the_batch(spark, tmp_path):
    rows = [(0, 0, "BUSY", 0), (1, 0, "SILENT", 0), (2, 1, "BUSY", 1)]
    candles = make_df(
        spark,
        "candles",
        [(*ids, symbol, "1min", minute(time), *[1] * 5) for *ids, symbol, time in rows],
    )
    replay(candles, "run_id", indicators.candle_indicators_job, 6, str(tmp_path))
    assert (
        values(Table(spark, f"{tmp_path}/tails", "symbol string").read_version(1))
        == ["BUSY"] * 2
    )


def test_live_output_is_compacted_by_date_and_round_trips_for_any_symbol(
    spark, tmp_path, frequent_compaction
):
    symbols = ["ACME", "L" * 57, "é" * 300]
    times = [0, 1, 2, 3, 1440, 1441]
    pairs = product(enumerate(times), symbols)
    messages = make_messages(
        spark, [(i, name, time, batch) for i, ((batch, time), name) in enumerate(pairs)]
    )
    output_df = replay(
        messages,
        "batch",
        make_live_job(spark, live.open_bars_job),
        18,
        f"{tmp_path}/live",
    )
    csv_dir = tmp_path / "live/csv"

    line_counts = {
        path.parent.name: len(path.read_text().splitlines())
        for path in csv_dir.glob("live_ACME_1min/*/*")
    }
    assert line_counts == {"2025-02-05": 1 + 4, "2025-02-06": 1 + 2}
    assert len(output_df.inputFiles()) == 2
    assert all("/timeframe=1min/trade_date=" in file for file in output_df.inputFiles())
    imported_df = import_csv_history(spark, str(csv_dir), f"{tmp_path}/imported").read()
    assert sorted(values(imported_df, "symbol", "bar_ts")) == list(
        product(symbols, map(minute, times))
    )

    rows = [
        (seq, name, minute(time), 1, 1, None)
        for seq, (time, name) in enumerate(product([*times, 1442], symbols))
    ]
    job = partial(resume.resume_job, csv_folder=str(csv_dir), timeframes=[ONE_MINUTE])
    assert (
        values(replay(make_df(spark, "ticks", rows), "seq", job), "bar_ts")
        == [minute(1442)] * 3
    )


@pytest.mark.parametrize(("symbols", "n_lines"), [((), 1500), (["A B"], 300)])
def test_console_prints_all_lines_for_selected_symbols(
    spark, tmp_path, capsys, symbols, n_lines
):
    enriched_df = with_indicators(
        make_bars(spark, [1] * 1200).union(make_bars(spark, [1] * 300, symbol="A B"))
    )
    sinks.BarSink(spark, str(tmp_path), [ONE_MINUTE], MARKET.zone).append(
        enriched_df, 0
    )
    sinks.console_job(spark, str(tmp_path), symbols).catch_up()
    assert len(set(capsys.readouterr().out.splitlines())) == n_lines


def test_buffer_evicts_in_arrival_order_across_restarts(spark):
    summary_df = replay(
        make_ticks(spark, *TRADES),
        "seq",
        partial(monitors.tick_buffer_job, capacity=3),
        deliveries=3,
    )
    assert values(summary_df) == [
        ("ACME", 3, 4, 5, 7, at("09:15:50"), at("09:19"), 103, 120, 80)
    ]


def test_pruning_ticks_within_a_task_preserves_counts_and_buffered_ticks(
    spark, odd_tables, monkeypatch
):
    monkeypatch.setattr(monitors, "_CONDENSE_ROWS", 300)
    ticks_df = load(spark, odd_tables, "ticks")
    summary_df = replay(
        ticks_df, "seq", partial(monitors.tick_buffer_job, capacity=15), deliveries=1
    )
    seqs_by_symbol = to_pandas(ticks_df).groupby("symbol").seq
    expected = [
        (symbol, max(0, len(seqs) - 15), seqs.nlargest(15).min())
        for symbol, seqs in seqs_by_symbol
    ]
    assert (
        values(summary_df, "symbol", "n_evicted", "first_seq", by="symbol") == expected
    )


def test_each_duplicate_tick_resets_the_deduplication_ttl(spark):
    arrivals = [0, 10, 20, 30.01]
    ticks_df = make_df(
        spark,
        "ticks",
        [
            (seq, "ACME", minute(0), None, 1, minute(m))
            for seq, m in enumerate(arrivals)
        ],
    )
    assert values(
        replay(ticks_df, "ingest_ts", ticks.deduplicate_job, deliveries=8),
        "seq",
        by="seq",
    ) == [0, 3]
