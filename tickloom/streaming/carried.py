"""Per-symbol state persisted across micro-batches without rewriting inactive symbols on every batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tickloom.sources.table import Table, should_compact
from tickloom.workspace import broadcast_if_small, is_trivially_broadcastable


def latest_written(rows: DataFrame) -> DataFrame:
    """Return the rows with the latest ``batch_no`` for each symbol."""
    latest_batch_id = F.max("batch_no").over(Window.partitionBy("symbol"))
    return (
        rows.withColumn("_last_batch", latest_batch_id)
        .where("batch_no = _last_batch")
        .drop("_last_batch")
    )


class SymbolStateStore:
    """A state table with a few rows per symbol, each tagged with the ``batch_no`` that wrote it.

    A micro-batch appends rows only for its own symbols, and ``select_current`` filters out stale rows on read.
    Periodic compaction removes the stale rows and is the only time an inactive symbol's state is rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        select_current: Callable[[DataFrame], DataFrame] = latest_written,
    ) -> None:
        self._table = Table(spark, path, f"{schema}, batch_no bigint")
        self._current = select_current

    def of_symbols(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Return the state saved before ``batch_id`` for the symbols in ``rows``."""
        state = self._table.read(before=batch_id)
        if not self._table.exists():
            return state
        symbols = rows.select("symbol").distinct()
        if not is_trivially_broadcastable(state):
            symbols = broadcast_if_small(symbols)
        return self._current(state.join(symbols, "symbol", "left_semi"))

    def save(self, rows: DataFrame, batch_id: int) -> None:
        """Save a micro-batch's state rows. This is a no-op if an earlier attempt already committed them."""
        rows = rows.withColumn("batch_no", lit(batch_id)).to(self._table.schema)
        if should_compact(rows.sparkSession, batch_id):
            self._table.replace(
                self._current(rows.union(self._table.read(before=batch_id))), batch_id
            )
        else:
            self._table.append(rows, batch_id)
