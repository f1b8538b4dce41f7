"""Queries that run each operator with production settings on a directory of tables. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    sha2,
    transform,
)

from tickloom.llm import (
    exact_dedup,
    licences,
    mixing,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    simhash,
    token_counts,
)
from tickloom.llm.corpus import load
from tickloom.llm.vocabulary import WordPieces


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the retained document id and the size of its exact-duplicate group."""
    return exact_dedup.deduplicate(load(spark, data_dir, "documents")).drop("text_key")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences and the matching sentences as comma-separated strings."""
    scanned = licences.scan_licences(load(spark, data_dir, "documents"))
    return scanned.withColumns(
        {name: array_join(name, ",") for name in ("licences", "sentences")}
    )


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count and greedy WordPiece token count."""
    return token_counts.count_tokens(
        load(spark, data_dir, "documents"), WordPieces.read()
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and ``kept`` flag from a model fitted to ``labels``."""
    docs = load(spark, data_dir, "documents")
    ratings = quality_classifier.grades_from_flags(load(spark, data_dir, "labels"))
    return quality_classifier.grade(docs, quality_classifier.fit(docs, ratings))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training windows and a checksum of its token ids."""
    return packing.with_checksums(
        packing.pack(load(spark, data_dir, "documents"))
    ).drop("ids")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_near_duplicates(load(spark, data_dir, "documents")).drop(
        "text_key"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, distances from its language reference and ``kept`` flag."""
    docs = load(spark, data_dir, "documents")
    return quality_rules.apply_rules(
        docs, quality_rules.build_language_references(docs)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's entity counts by kind, a digest of its entity spans, and all spans to mask as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return personal_data.sanitise(load(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            array_size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in personal_data.ENTITY_KINDS
        ),
        sha2(format_spans(filter_spans(*personal_data.ENTITY_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def raked_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated inclusion probability and whether it is in a sample of half the tokens."""
    return mixing.mix(load(spark, data_dir, "documents"))
