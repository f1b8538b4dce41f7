"""Corpus table schemas and helpers for joining operator results back to documents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    make_valid_utf8,
    row_number,
    xxhash64,
)

from tickloom.workspace import (
    broadcast_if_small,
    get_broadcast_row_limit,
    checkpoint,
    repartition_if_small,
)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Up to this many hot keys bypass the shuffle join. With the top N removed, no key has more than 1/N of all rows.
MAX_HOT_KEYS = 10_000

# Spark does not split a file into partitions smaller than this.
_MIN_SPLIT_BYTES = 4 * 2**20


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` with its declared schema."""
    return spark.read.schema(TABLES[table]).parquet(f"{data_dir}/{table}.parquet")


def clean_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return coalesce(make_valid_utf8("text"), lit(""))


def text_key() -> Column:
    """Return a hash of the text, used to distinguish different documents that share an id."""
    return xxhash64(clean_text()).alias("text_key")


def select_texts(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Select ``doc_id``, cleaned ``text`` and ``columns``. Input too small to split is repartitioned across all cores."""
    texts = docs.select(
        col("doc_id").cast("bigint"), clean_text().alias("text"), *columns
    )
    return repartition_if_small(texts, _MIN_SPLIT_BYTES)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    size: Column | None = None,
    stored: bool = False,
) -> DataFrame:
    """Join ``df``, which may be arbitrarily skewed on ``key``, to a ``lookup`` table with one row per key.

    A small lookup table is broadcast; ``size`` gives each row's size as an equivalent number of narrow
    rows. For a large table, only the hot keys are broadcast and the rest use a sort-merge join. The
    table is checkpointed to shared storage first, unless it is already ``stored``.
    """
    lookup = lookup if stored else checkpoint(lookup)
    total_size = (
        lookup.count() if size is None else lookup.agg(F.sum(size)).first()[0] or 0
    )
    if total_size <= get_broadcast_row_limit(df.sparkSession):
        return df.join(broadcast(lookup), key, how)
    max_row_size = 1 if size is None else lookup.agg(F.max(size)).first()[0]
    hot_key_limit = min(
        MAX_HOT_KEYS, get_broadcast_row_limit(df.sparkSession) // max_row_size
    )
    hot_keys = broadcast(
        checkpoint(
            df.groupBy(key)
            .count()
            .orderBy(desc("count"), key)
            .limit(hot_key_limit)
            .select(key)
        )
    )
    hot_joined = df.join(hot_keys, key, "left_semi").join(
        broadcast(lookup.join(hot_keys, key, "left_semi")), key, how
    )
    return hot_joined.unionByName(
        df.join(hot_keys, key, "left_anti").join(lookup.hint("merge"), key, how)
    )


def filter_kept_docs(
    docs: DataFrame, results: DataFrame, group: str = "text_key"
) -> DataFrame:
    """Return the documents an operator kept, given its ``doc_id``, ``text_key`` and ``kept`` for every row.

    Kept rows are deduplicated by id and the ``group`` column of ``results``. Only the keys of dropped
    or duplicated rows are joined, so text is not shuffled as long as those are few enough to
    broadcast. The documents are scanned a second time only if a kept row has duplicates.
    """
    flags = results.select("doc_id", "text_key", group, "kept").toDF(
        "id", "key", "of", "kept"
    )
    decisions = flags.groupBy("id", "key", "of").agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    should_keep = col("kept") & (
        row_number().over(Window.partitionBy("id", "of").orderBy("key")) == 1
    )
    decisions = decisions.select("id", "key", "rows", should_keep.alias("stays"))
    dropped_or_duplicated = checkpoint(
        decisions.where(~col("stays") | (col("rows") > 1)).drop("rows")
    )

    keyed_docs = docs.select(*DOCUMENT_COLUMNS, text_key())
    join_condition = col("doc_id").eqNullSafe(col("id")) & (
        col("text_key") == col("key")
    )
    kept_docs = keyed_docs.join(
        broadcast_if_small(dropped_or_duplicated, stored=True),
        join_condition,
        "left_anti",
    )
    duplicate_keys = dropped_or_duplicated.where("stays")
    if not duplicate_keys.isEmpty():
        duplicate_docs = keyed_docs.join(
            broadcast_if_small(duplicate_keys, stored=True), join_condition, "left_semi"
        )
        kept_docs = kept_docs.union(
            duplicate_docs.dropDuplicates(["doc_id", "text_key"])
        )
    return kept_docs.drop("text_key")
