"""Market bars and technical indicators on Spark."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import history, ingest, refresh
from tickloom.market import MARKET, TIMEFRAMES, Timeframe
from tickloom.plans.catalog import QUERIES
from tickloom.schemas import ENRICHED_BAR_SCHEMA
from tickloom.session import build_session, local_settings
from tickloom.sources import bar_csv
from tickloom.sources.inputs import read_input, read_input_stream
from tickloom.sources.table import bar_table
from tickloom.streaming import live, sinks

_LAYOUTS = {
    layout.name: layout for layout in (bar_csv.BATCH_LAYOUT, bar_csv.LIVE_LAYOUT)
}
_LIVE_JOBS = {"closed": live.closed_bars_job, "open": live.open_bars_job}


class Options(argparse.Namespace):
    """Parsed command-line arguments with a lazily initialized SparkSession."""

    @cached_property
    def spark(self) -> SparkSession:
        """Return the active session or create one: local if ``--cores`` is set, else configured by ``spark-submit``."""
        return SparkSession.getActiveSession() or build_session(
            local_settings(self.cores) if self.cores else None
        )

    def read(self, table_name: str) -> DataFrame:
        """Read an input table from the path given by the option of the same name."""
        return read_input(
            self.spark, table_name, getattr(self, table_name), self.format
        )


def _list_queries(_: Options) -> None:
    """List the built-in queries."""
    print(
        "".join(
            f"{name:26}{inspect.getdoc(query)}\n" for name, query in QUERIES.items()
        ),
        end="",
    )


def _run_query(options: Options) -> None:
    """Run a built-in query over a folder of input tables."""
    result_df = QUERIES[options.name](options.spark, options.tables)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _run_refresh(options: Options) -> None:
    """Merge fetched candle responses, with indicators, into a folder of CSV files."""
    responses = options.read("candle_responses")
    report = refresh.refresh_csv_history(
        responses, options.csv, options.timeframes, options.zone, options.tidy_all
    )
    report.show(truncate=False)


def _run_live(options: Options) -> None:
    """Stream feed messages from a landing folder and append bars with indicators."""
    live_job = _LIVE_JOBS[options.bars](
        read_input_stream(
            options.spark, "feed_messages", options.feed_messages, options.format
        ),
        options.output,
        options.read("instruments"),
        options.read("subscriptions"),
        options.timeframes,
        zone=options.zone,
    )
    jobs = (
        [live_job]
        if options.echo is None
        else [live_job, sinks.console_job(options.spark, options.output, options.echo)]
    )
    if options.once:
        for job in jobs:
            job.catch_up()
    else:
        for job in jobs:
            job.start(options.every)
        options.spark.streams.awaitAnyTermination()


def _run_ingest(options: Options) -> None:
    """Parse landed feed messages into a table of ticks."""
    ingest.ingest_feed(
        options.read("feed_messages"),
        options.read("instruments"),
        options.output,
        options.zone,
    )


def _bars(options: Options) -> None:
    """Build a table of bars with indicators from ticks."""
    for timeframe in options.timeframes:
        history.build_from_ticks(
            options.read("ticks"), options.output, timeframe, zone=options.zone
        )


def _run_schedule(options: Options) -> None:
    """Replay a schedule of fetch runs from ticks into a table of bars."""
    ticks, runs, instruments = map(options.read, ("ticks", "fetch_runs", "instruments"))
    refresh.replay_schedule(
        ticks, runs, instruments, options.output, options.timeframes, options.zone
    )


def _run_rebuild(options: Options) -> None:
    """Overwrite a table of bars with the latest version of each bar and recompute its indicators."""
    history.rebuild(
        options.read("stored_bars"),
        options.read("candles"),
        options.output,
        zone=options.zone,
    )


def _import_csv(options: Options) -> None:
    """Load a folder of batch and live CSV files into a table of bars."""
    market = replace(MARKET, zone=options.zone)
    ingest.import_csv_history(
        options.spark, options.csv, options.output, options.timeframes, market
    )


def _export_csv(options: Options) -> None:
    """Write a table of bars as one CSV file per series."""
    bars = bar_table(options.spark, options.table, ENRICHED_BAR_SCHEMA, options.zone)
    if not bars.exists():
        raise SystemExit(f"there is no table at {options.table}")
    bar_csv.write_bar_files(
        bars.read(),
        options.csv,
        _LAYOUTS[options.layout],
        options.timeframes,
        options.zone,
    )


def _parse_timeframe(text: str) -> Timeframe:
    for timeframe in TIMEFRAMES:
        if text == timeframe.label:
            return timeframe
    try:
        label, interval_name, minutes = text.split(":")
        return Timeframe(label, interval_name, int(minutes))
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"{text!r} is neither a standard label nor LABEL:NAME:MINUTES"
        ) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine with that many cores"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Options], None], *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    def add_job(
        name: str, handler: Callable[[Options], None], *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler, *path_options)
        subparser.add_argument(
            "--format",
            choices=["parquet", "json"],
            default="parquet",
            help="of the input tables",
        )
        subparser.add_argument(
            "--zone",
            default=MARKET.zone,
            help="the exchange's time zone (default: %(default)s)",
        )
        subparser.add_argument(
            "--timeframes",
            nargs="+",
            type=_parse_timeframe,
            default=TIMEFRAMES,
            help="such as 1min 5min:FIVE_MINUTE:5",
        )
        return subparser

    add_command("list", _list_queries)
    query_cmd = add_command("query", _run_query, "tables")
    query_cmd.add_argument("name", choices=QUERIES, metavar="NAME")
    query_cmd.add_argument(
        "--output",
        metavar="PATH",
        help="write all rows as Parquet instead of showing some",
    )

    refresh_cmd = add_job("refresh", _run_refresh, "candle-responses", "csv")
    refresh_cmd.add_argument(
        "--tidy-all",
        action="store_true",
        help="also sort and deduplicate series that were not fetched",
    )
    live_cmd = add_job(
        "live", _run_live, "feed-messages", "instruments", "subscriptions", "output"
    )
    live_cmd.add_argument(
        "--bars",
        choices=_LIVE_JOBS,
        default="closed",
        help="write a bar when it closes or opens",
    )
    live_cmd.add_argument(
        "--every",
        default="5 seconds",
        help="how often to look for input (default: %(default)s)",
    )
    live_cmd.add_argument(
        "--once", action="store_true", help="stop when the landed messages are done"
    )
    live_cmd.add_argument(
        "--echo",
        nargs="*",
        metavar="SYMBOL",
        help="print the new bars of these symbols, or of all",
    )
    add_job("ingest", _run_ingest, "feed-messages", "instruments", "output")
    add_job("bars", _bars, "ticks", "output")
    add_job("schedule", _run_schedule, "ticks", "fetch-runs", "instruments", "output")
    add_job("rebuild", _run_rebuild, "stored-bars", "candles", "output")
    add_job("import-csv", _import_csv, "csv", "output")
    add_job("export-csv", _export_csv, "table", "csv").add_argument(
        "--layout", choices=_LAYOUTS, default="batch"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected command."""
    options = _build_parser().parse_args(argv, Options())
    options.run(options)
