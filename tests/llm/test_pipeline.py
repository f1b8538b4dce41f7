"""Test the pipeline stages individually and end to end on a small corpus seeded with junk and duplicates."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import documents, make_edge_case_rows, prose, make_document_rows
from tests.support.rows import make_arrow_table, make_df, values
from tickloom.llm.corpus import DOCUMENT_COLUMNS, TABLES, load, join_lookup

JUNK, COPIED, NEAR_COPY = range(200, 240), 5, 301


def write_corpus(folder, docs: list[tuple], labels: list[tuple]) -> str:
    for name, rows in (("documents", docs), ("labels", labels)):
        pq.write_table(make_arrow_table(TABLES[name], rows), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    # Deliberately corrupt these texts to simulate low-quality documents.
    junk_rows = make_document_rows(
        (prose(seed).upper().replace(" ", "!! ") for seed in JUNK), JUNK.start
    )
    duplicate_rows = make_document_rows(
        [prose(COPIED).lower(), prose(6).replace(" ", "\n")], 300
    )
    labels = [(doc_id, int(doc_id not in JUNK), 0) for doc_id in range(0, JUNK.stop, 2)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        make_document_rows(map(prose, range(200))) + junk_rows + duplicate_rows,
        labels,
    )


def test_stages_remove_expected_documents_and_pack_the_rest(spark, corpus):
    docs = load(spark, corpus, "documents")
    removed_ids = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        before, after = values(docs), values(stage(spark, docs, corpus))
        assert set(after) <= set(before)
        removed_ids.append({row[0] for row in set(before) - set(after)})
        docs = make_df(spark, TABLES["documents"], after)
    assert removed_ids[:3] == [set(JUNK), {COPIED}, {NEAR_COPY}]
    assert 70 < len(removed_ids[3]) < 130
    assert set(values(corpus_pipeline.run(spark, corpus), "doc_id")) == set(
        values(docs, "doc_id")
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.PIPELINE_STAGES[:-1])
def test_stage_preserves_edge_case_values_and_drops_extra_columns(
    spark, corpus, name, stage
):
    result_df = stage(spark, documents(spark, make_edge_case_rows()), corpus)
    assert tuple(result_df.columns) == DOCUMENT_COLUMNS
    assert Counter() < Counter(values(result_df)) <= Counter(make_edge_case_rows())


def test_exact_dedup_handles_duplicate_rows_and_reused_ids(session, corpus):
    id_text_pairs = [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (2, "c"),
        (3, "B"),
        (None, "d"),
        (None, "a"),
        (4, None),
        (4, ""),
    ]
    rows = [(*pair, None, None, None) for pair in [*id_text_pairs, (5, "e"), (5, "E")]]
    actual = values(
        corpus_pipeline.drop_exact_copies(session, documents(session, rows), corpus),
        "doc_id",
        "text",
    )
    expected = [(1, "a"), (2, "c"), (3, "b"), (None, "d"), (4, ""), (5, "e")]
    assert Counter(
        (doc_id, (text or "").lower()) for doc_id, text in actual
    ) == Counter(expected)


def test_exact_dedup_plan_has_single_scan_without_duplicate_rows(
    session, corpus, capsys
):
    deduped_df = corpus_pipeline.drop_exact_copies(
        session, load(session, corpus, "documents"), corpus
    )
    deduped_df.explain()
    assert capsys.readouterr().out.count("FileScan parquet") == 1
    assert set(values(load(session, corpus, "documents"), "doc_id")) - set(
        values(deduped_df, "doc_id")
    ) == {COPIED}


def test_cli_handles_empty_corpus(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv",
        ["corpus_pipeline.py", write_corpus(tmp_path, [], []), f"{tmp_path}/windows"],
    )
    corpus_pipeline.main()
    windows_df = spark.read.parquet(f"{tmp_path}/windows")
    assert windows_df.isEmpty() and windows_df.columns == [
        "sequence_id",
        "ids",
        "n_tokens",
        "offsets",
    ]


def test_join_lookup_above_broadcast_threshold_does_not_drop_or_duplicate_rows(cramped):
    keys = [*[1] * 20, 2, 2, 3, 4, 9, None]
    lookup_df = make_df(
        cramped, "key int, square int", [(key, key * key) for key in range(1, 5)]
    )
    joined_df = join_lookup(make_df(cramped, "key int", zip(keys)), lookup_df, "key")
    assert Counter(values(joined_df)) == Counter(
        (key, key * key if key in (1, 2, 3, 4) else None) for key in keys
    )
