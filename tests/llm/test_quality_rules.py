"""Tests for quality rules: counts against a brute-force implementation, and distances on known outliers."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    COMMON_WORDS,
    documents,
    make_edge_case_rows,
    prose,
    make_document_rows,
)
from tests.support.rows import values
from tickloom.llm.quality_rules import (
    apply_rules,
    jensen_shannon,
    build_language_references,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def brute_force_base_metrics(doc_id: int | None, text: str) -> tuple:
    words = re.findall(WORD_PATTERN, text)
    lines = text.split("\n")
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(
            line in lines[:index]
            for index, line in enumerate(lines)
            if re.search(WORD_PATTERN, line)
        ),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (seed, prose(seed, lang=lang), lang, "site", 0)
        for seed in range(40)
        for lang in COMMON_WORDS
    ]
    rows += [
        (90, prose(1), "rare", "site", 0),
        (91, prose(1, 3000), None, "site", 0),
        (92, "1 " * 3000, "xx", "", 0),
    ]
    return build_language_references(documents(spark, rows), common_words=8)


def test_jensen_shannon_matches_hand_computed_distances():
    distances = jensen_shannon(np.array([[4, 0], [0, 9], [3, 3], [0, 0]]), [5, 0])
    assert distances == pytest.approx(
        [0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5, np.nan], nan_ok=True
    )


def test_references_aggregate_all_documents_of_languages_with_enough_words(references):
    assert references.keys() == {"en", "de", "xx"}
    assert references["xx"].word_counts == [3000]
    for lang, common_words in COMMON_WORDS.items():
        texts = [prose(seed, lang=lang) for seed in range(40)]
        word_counts = Counter(" ".join(texts).lower().replace(".", "").split())
        assert references[lang].common_words == sorted(common_words)
        assert references[lang].word_counts[:-1] == [
            word_counts[word] for word in sorted(common_words)
        ]
        assert sum(references[lang].word_counts) == word_counts.total()
        assert sum(references[lang].character_counts) == sum(map(len, texts))


def test_base_metrics_match_brute_force_on_edge_cases_and_repetitive_texts(
    spark, references
):
    passage = prose(3, 15)
    texts = ["a " * 8, "a " * 9, "x\nx\n \n \nx\r\nx\r\n\n#<>"]
    texts += [f"{passage} {prose(4, n_words)} {passage}" for n_words in (69, 70)]
    rows = make_edge_case_rows() + make_document_rows(texts, 100)
    result = apply_rules(documents(spark, rows), references)
    assert Counter(values(result, *BASE_COLUMNS)) == Counter(
        brute_force_base_metrics(row[0], row[1] or "") for row in rows
    )
    assert result.where(
        "kept AND base_failed OR (n_words = 0) != (word_distance IS NULL)"
    ).isEmpty()


def test_rejects_texts_diverging_from_language_reference_unless_short(
    spark, references
):
    # Deliberately corrupted for the test.
    cases = [
        (prose(100), "en", True),
        (prose(101, lang="de"), None, True),
        (prose(102, lang="de"), "rare", True),
        (prose(103, lang="de"), "en", False),
        (prose(104, 30, "de"), "en", True),
        (prose(105).upper(), "en", False),
        (prose(106).replace(" ", "$$$ "), None, False),
    ]
    rows = [
        (doc_id, text, lang, "site", 0) for doc_id, (text, lang, _) in enumerate(cases)
    ]
    assert values(
        apply_rules(documents(spark, rows), references), "kept", by="doc_id"
    ) == [case[2] for case in cases]
    assert all(values(apply_rules(documents(spark, rows), {}), "kept"))


def test_smallest_of_many_languages_uses_its_own_reference(spark):
    # The language labels are synthetic.
    rows = [(seed, prose(seed), f"lang{seed}", "site", 0) for seed in range(1000)]
    docs = documents(
        spark, [*rows, (1000, prose(0, 100, "de").upper(), "capitals", "site", 0)]
    )
    references = build_language_references(docs, min_words=100)
    assert values(apply_rules(docs, references), "kept") == [True] * 1001
    assert len(references) == 1001


def test_references_handle_edge_case_rows_and_empty_table(spark):
    assert build_language_references(
        documents(spark, make_edge_case_rows())
    ).keys() == {"en"}
    assert build_language_references(documents(spark, [])) == {}
    assert apply_rules(documents(spark, []), {}).isEmpty()
