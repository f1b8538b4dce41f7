"""End-to-end CLI tests, from input files to output files. The feed messages are synthetic."""

import json
import time

import pytest

from tests.support.compare import assert_same_rows, run_sql
from tests.support.rows import minute, values
from tickloom.cli import main
from tickloom.plans import bars_sql, history_sql, ticks_sql
from tickloom.plans.catalog import QUERIES
from tickloom.schemas import ENRICHED_BAR_SCHEMA
from tickloom.sources.inputs import read_input_stream
from tickloom.sources.table import bar_table
from tickloom.streaming.bars import quote_board_job


def inputs(folder, *tables):
    return [f"--{table.replace('_', '-')}={folder}/{table}.parquet" for table in tables]


def write_landing_file(path, rows):
    path.parent.mkdir(exist_ok=True)
    staging_path = path.with_name(f".{path.name}")
    staging_path.write_text(
        "\n".join(json.dumps(row, default=lambda ts: ts.isoformat()) for row in rows)
    )
    staging_path.rename(path)


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_query_writes_parquet(spark, odd_tables, tmp_path):
    main(
        ["query", "latest_price", f"--tables={odd_tables}", f"--output={tmp_path}/out"]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        run_sql(ticks_sql.LATEST_PRICE, odd_tables),
    )


def test_rebuilt_history_round_trips_through_csv(spark, odd_tables, tmp_path):
    main(
        [
            "rebuild",
            *inputs(odd_tables, "stored_bars", "candles"),
            f"--output={tmp_path}/history",
        ]
    )
    main(["export-csv", f"--table={tmp_path}/history", f"--csv={tmp_path}/csv"])
    main(["import-csv", f"--csv={tmp_path}/csv", f"--output={tmp_path}/imported"])
    imported_bars = bar_table(
        spark, f"{tmp_path}/imported/bars", ENRICHED_BAR_SCHEMA
    ).read()
    assert_same_rows(imported_bars, run_sql(history_sql.HISTORY_REBUILD, odd_tables))


def test_bars_command_writes_multiple_timeframes_to_one_table(
    spark, odd_tables, tmp_path
):
    main(
        [
            "bars",
            *inputs(odd_tables, "ticks"),
            f"--output={tmp_path}",
            "--timeframes",
            "15min",
            "1h:ONE_HOUR:60",
        ]
    )
    output_bars = bar_table(spark, str(tmp_path), ENRICHED_BAR_SCHEMA).read()
    assert set(values(output_bars, "timeframe")) == {"15min", "1h"}
    bars_15min = output_bars.where("timeframe = '15min'").drop("timeframe")
    assert_same_rows(bars_15min, run_sql(bars_sql.BARS_WITH_INDICATORS, odd_tables))


@pytest.mark.parametrize(
    ("command", "tables", "target", "written"),
    [
        ("refresh", ["candle_responses"], "--csv", "ACME-FUT_ONE_MINUTE.csv"),
        (
            "ingest",
            ["feed_messages", "instruments"],
            "--output",
            "ticks/*/trade_date=*",
        ),
        (
            "schedule",
            ["ticks", "fetch_runs", "instruments"],
            "--output",
            "*/timeframe=3min",
        ),
    ],
)
def test_batch_command_writes_output(
    odd_tables, tmp_path, command, tables, target, written
):
    main([command, *inputs(odd_tables, *tables), target, str(tmp_path)])
    assert list(tmp_path.glob(written))


def test_live_command_resumes_after_restart(spark, tmp_path):
    write_landing_file(
        tmp_path / "instruments.json",
        [{"token": "7", "symbol": "ACME", "exchange_name": "M", "exchange_type": 1}],
    )
    write_landing_file(
        tmp_path / "subscriptions.json",
        [{"subscription_id": 1, "exchange_type": 1, "tokens": ["7"]}],
    )
    command = [
        "live",
        "--once",
        "--bars=open",
        "--format=json",
        "--timeframes=1min",
        f"--output={tmp_path}/out",
    ]
    command += [
        f"--{name}={tmp_path}/{name}.json" for name in ("instruments", "subscriptions")
    ]
    for index in range(2):
        payload = json.dumps({"token": "7", "ltp": 100 + index})
        message = {
            "msg_id": index,
            "ingest_ts": minute(index),
            "exchange_type": 1,
            "payload": payload,
        }
        write_landing_file(tmp_path / "feed" / f"{index}.json", [message])
        main([*command, f"--feed-messages={tmp_path}/feed"])
    _, *data_lines = (
        (tmp_path / "out/csv/live_ACME_1min/2025-02-05/live_ACME_1min.csv")
        .read_text()
        .splitlines()
    )
    assert [line.split(",")[:2] for line in data_lines] == [
        ["2025-02-05 09:15:00", "100.0"],
        ["2025-02-05 09:16:00", "101.0"],
    ]


def test_streaming_job_ingests_files_as_they_arrive(spark, tmp_path):
    (tmp_path / "ticks").mkdir()
    job = quote_board_job(
        read_input_stream(spark, "ticks", f"{tmp_path}/ticks", "json"),
        f"{tmp_path}/out",
    )
    query = job.start(every="100 milliseconds")
    try:
        for seq, (price, expected_price) in enumerate(
            [(10, 10), (float("nan"), 10), (12, 12)]
        ):
            write_landing_file(
                tmp_path / "ticks" / f"{seq}.json",
                [{"seq": seq, "symbol": "A", "ts": minute(seq), "price": price}],
            )
            time.sleep(0.2)
            query.processAllAvailable()
            assert values(job.output(), "price", "day_open") == [(expected_price, 10)]
    finally:
        query.stop()


def test_rejects_invalid_timeframe_during_argument_parsing(capsys):
    with pytest.raises(SystemExit):
        main(["bars", "--ticks=in", "--output=out", "--timeframes=7min"])
    assert "LABEL:NAME:MINUTES" in capsys.readouterr().err
