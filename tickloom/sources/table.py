"""Versioned Parquet tables with atomic commits, so an interrupted write leaves existing data readable.

Plain Parquet has no transactions, and overwriting in place loses rows if the job fails. Here every
change is an ordinary Spark write into a new version folder::

    bars/version=0000000000-replace/timeframe=1min/trade_date=2025-02-05/part-....parquet
    bars/version=0000000001-append/...
    bars/version=0000000002-patch/...

``replace`` supersedes all earlier versions, ``patch`` supersedes only the partitions that it contains,
and ``append`` only adds rows. Concurrent writers are not supported.
"""

import re
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import takewhile
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, struct
from pyspark.sql.types import DateType, StructField, StructType

from tickloom.functions import clock
from tickloom.market import MARKET
from tickloom.sources.folders import Folder
from tickloom.workspace import checkpoint

_VERSION = re.compile(r"version=(\d+)-(replace|patch|append)")

COMPACT_EVERY_SETTING = "spark.tickloom.compactEvery"
DEFAULT_COMPACT_EVERY = 60


def should_compact(spark: SparkSession, batch_id: int) -> bool:
    """Return whether this micro-batch should compact earlier batches' small files. Deterministic across retries."""
    return (batch_id + 1) % int(
        spark.conf.get(COMPACT_EVERY_SETTING, str(DEFAULT_COMPACT_EVERY))
    ) == 0


class _Version(NamedTuple):
    number: int
    kind: str
    name: str


class Table:
    """A versioned Parquet table at ``path`` that reads as empty until the first write.

    ``dated_by`` names a timestamp column whose local date becomes a ``trade_date`` partition column
    after those in ``partition_by``. ``sort_by`` sets the sort order within each file.

    Streaming jobs pass their batch ID as ``version`` when writing. Writing an existing version is a
    no-op, which makes batch replays idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        *,
        partition_by: Sequence[str] = (),
        dated_by: str | None = None,
        sort_by: Sequence[str] = (),
        zone: str = MARKET.zone,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.zone = zone
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self._derived = (
            {"trade_date": clock.local_date(dated_by, zone)} if dated_by else {}
        )
        self._partition_by = [*partition_by, *self._derived]
        self._sort_by = list(sort_by)
        self._written_here: dict[str, Callable[[], None]] = {}

    def exists(self) -> bool:
        """Return whether the table has any committed version."""
        return bool(self._versions())

    def scan(self, before: int | None = None) -> DataFrame:
        """Read the table, including any derived ``trade_date`` column for partition pruning.

        ``before`` selects the snapshot just before that version.
        """
        return self._scan(self._live_paths(before))

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table with only the columns in its schema."""
        return self.scan(before).drop(*self._derived)

    def read_version(self, version: int) -> DataFrame:
        """Read only the rows written in the given version."""
        return self._scan(self.folder.names(f"version={version:010d}-*")).drop(
            *self._derived
        )

    def read_appended(self, before: int | None = None) -> DataFrame:
        """Read only the rows appended since the last ``replace`` or ``patch``."""
        return self._scan(self._recent_appends(before)).drop(*self._derived)

    def read_around(self, rows: DataFrame, before: int | None = None) -> DataFrame:
        """Read every partition that ``rows`` would be written to. Other whole partitions may be included."""
        if not (self._partition_by and self._versions(before)):
            return self.read(before)
        # Safe to collect: only the distinct values of each partition column, such as calendar dates.
        distinct_exprs = (
            collect_set(struct(name))[name] for name in self._partition_by
        )
        partition_values = rows.withColumns(self._derived).agg(*distinct_exprs).first()
        partition_filters = (
            col(name).isin(values) | (col(name).isNull() & lit(None in values))
            for name, values in zip(self._partition_by, partition_values)
        )
        return (
            self.scan(before)
            .where(reduce(and_, partition_filters))
            .drop(*self._derived)
        )

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append ``rows`` as a new version."""
        self._write(rows, "append", version)

    def accumulate(self, rows: DataFrame, batch_id: int) -> None:
        """Append a micro-batch, periodically compacting the partitions affected by it and by recent appends."""
        if should_compact(self.spark, batch_id):
            rows = checkpoint(rows.to(self.schema))
            existing_rows = self.read_around(
                rows.union(self.read_appended(batch_id)), batch_id
            )
            self.replace_partitions(rows.union(existing_rows), batch_id)
        else:
            self.append(rows, batch_id)

    def append_missing(self, rows: DataFrame, key_cols: Sequence[str]) -> None:
        """Append the rows whose key is not yet in the table. Equal keys must map to the same partition."""
        if self.exists():
            rows = checkpoint(rows)
            rows = rows.join(
                self.read_around(rows).select(*key_cols), list(key_cols), "left_anti"
            )
        self.append(rows)

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the whole table with ``rows``, which may be derived from the table itself."""
        self._write(rows, "replace", version)

    def replace_partitions(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite only the partitions present in ``rows``, like a dynamic partition overwrite."""
        self._write(rows, "patch", version)

    def compact(self, appends: int = 1) -> None:
        """Rewrite the affected partitions as one version once at least ``appends`` appends have accumulated."""
        if len(self._recent_appends()) >= appends:
            self.replace_partitions(self.read_around(self.read_appended()))

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            null_exprs = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in self.schema
            )
            return self.spark.sql(
                f"SELECT {', '.join(null_exprs)} LIMIT 0"
            ).withColumns(self._derived)
        root = str(self.folder)
        schema = StructType(
            [*self.schema, *(StructField(name, DateType()) for name in self._derived)]
        )
        df = (
            self.spark.read.schema(schema)
            .option("basePath", root)
            .parquet(*(f"{root}/{path}" for path in paths))
        )
        return df.selectExpr(*schema.names)

    def _write(self, rows: DataFrame, kind: str, version: int | None) -> None:
        committed_versions = [v.number for v in self._versions()]
        if version in committed_versions:
            return
        if version is None:
            version = max(committed_versions, default=-1) + 1
        if kind != "append":
            self._remove_own_hidden_versions(version)
        rows = rows.to(self.schema).withColumns(self._derived)
        if self._partition_by:
            # Rebalance so that small partitions produce few files while AQE splits large ones.
            rows = rows.hint("rebalance", *self._partition_by)
        if self._sort_by:
            rows = rows.sortWithinPartitions(*self._partition_by, *self._sort_by)
        name = f"version={version:010d}-{kind}"
        if delete_version := self.folder.publish(
            name, rows.write.partitionBy(*self._partition_by).parquet
        ):
            self._written_here[name] = delete_version

    def _remove_own_hidden_versions(self, before: int) -> None:
        """Delete superseded versions, only those written by this instance, to limit storage growth in long runs."""
        if len(self._written_here) > 1:
            live_versions = {
                path.partition("/")[0] for path in self._live_paths(before)
            }
            for _, _, name in self._versions(before):
                if name in self._written_here and name not in live_versions:
                    self._written_here.pop(name)()

    def _versions(self, before: int | None = None) -> list[_Version]:
        """List the committed versions, oldest first."""
        matches = filter(None, map(_VERSION.fullmatch, self.folder.names()))
        versions = [_Version(int(match[1]), match[2], match[0]) for match in matches]
        return [
            version for version in versions if before is None or version.number < before
        ]

    def _recent_appends(self, before: int | None = None) -> list[str]:
        newest_first = reversed(self._versions(before))
        return [
            version.name
            for version in takewhile(lambda v: v.kind == "append", newest_first)
        ]

    def _live_paths(self, before: int | None) -> list[str]:
        """Return the relative paths of the versions, or partitions within them, that have not been superseded."""
        live_paths, patched_partitions, has_patch = [], set(), False
        for _, kind, name in reversed(self._versions(before)):
            has_patch |= kind == "patch"
            partitions = self._partitions(name) if has_patch else {""}
            if partitions & patched_partitions:
                live_paths += [
                    name + partition
                    for partition in sorted(partitions - patched_partitions)
                ]
            elif partitions:
                live_paths.append(name)
            if kind == "replace":
                break
            if kind == "patch":
                patched_partitions |= partitions
        return live_paths

    def _partitions(self, version: str) -> set[str]:
        paths = {""}
        for column in self._partition_by:
            folders = {path: self.folder / (version + path) for path in paths}
            paths = {
                f"{path}/{name}"
                for path, folder in folders.items()
                for name in folder.names(f"{column}=*")
            }
        return paths


def bar_table(
    spark: SparkSession, path: str, schema: StructType | str, zone: str = MARKET.zone
) -> Table:
    """Return a bar table partitioned by timeframe and trade date, with files sorted by symbol and timestamp."""
    return Table(
        spark,
        path,
        schema,
        partition_by=["timeframe"],
        dated_by="bar_ts",
        sort_by=["symbol", "bar_ts"],
        zone=zone,
    )
