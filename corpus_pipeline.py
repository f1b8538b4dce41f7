"""Build packed training windows from raw documents: quality filtering, exact and near deduplication, mixing, packing.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return the retained documents with
exactly the ``documents`` schema. Null text is treated as empty but passed through unchanged, and
empty input produces empty output. Rows with the same id and text count as one document:
deduplication stages emit it at most once, and the other stages treat all its rows identically.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm import exact_dedup, mixing, packing, quality_classifier, simhash
from tickloom.llm.corpus import DOCUMENT_COLUMNS, load, filter_kept_docs
from tickloom.session import build_session
from tickloom.workspace import materialize_as_parquet


def keep_well_graded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a classifier trained on ``labels`` rates high quality and safe; without labels, keep all."""
    grades = quality_classifier.grades_from_flags(load(spark, sf_dir, "labels"))
    return quality_classifier.select(
        docs.select(*DOCUMENT_COLUMNS), quality_classifier.fit(docs, grades)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, keeping the document with the largest id in each group."""
    return filter_kept_docs(docs, exact_dedup.deduplicate(docs), group="text_sha256")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the document with the smallest id in each connected component."""
    return filter_kept_docs(
        docs,
        simhash.find_near_duplicates(docs, shingle_words=3, max_distance=2),
        group="component_id",
    )


def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, flattening the source, language and topic distributions."""
    return mixing.sample(docs.select(*DOCUMENT_COLUMNS))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into windows that preserve the mixture proportions, returning one row per document chunk."""
    return packing.with_checksums(packing.pack(docs))


PIPELINE_STAGES = [
    ("quality_classifier", keep_well_graded),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", draw_mixture),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared folder."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Turn a folder with the tables ``documents`` and ``labels`` into Parquet with one row per training window."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables")
    parser.add_argument("output")
    args = parser.parse_args()
    spark = SparkSession.getActiveSession() or build_session()
    packing.assemble_windows(run(spark, args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
