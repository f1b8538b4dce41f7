"""Tests for the token-counting automaton against brute-force greedy matching and a WordPiece tokenizer."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.support import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    prose,
    make_document_rows,
)
from tests.support.rows import values
from tickloom.llm.token_counts import PieceAutomaton, count_tokens
from tickloom.llm.vocabulary import WordPieces

VOCABULARY_STRATEGY = st.frozensets(
    st.text("abc", min_size=1, max_size=5).map(str.encode), max_size=12
)


def count_greedy_tokens(
    word: bytes, pieces: WordPieces, max_piece_length: int = 130
) -> int:
    start = count = 0
    while start < len(word):
        vocabulary = pieces.continuing if start else pieces.starting
        match_ends = [
            end
            for end in range(start + 1, min(len(word), start + max_piece_length) + 1)
            if word[start:end] in vocabulary
        ]
        if not match_ends:
            return 0
        start, count = match_ends[-1], count + 1
    return count


def test_failed_long_match_emits_multiple_pieces():
    automaton = PieceAutomaton(
        WordPieces(frozenset([b"a", b"abcdx"]), frozenset([b"b", b"c", b"cdy", b"dz"]))
    )
    assert [
        automaton.count(word) for word in (b"abcdx", b"abcdy", b"abcdz", b"abcd", b"z")
    ] == [1, 3, 4, 0, 0]


@settings(max_examples=500, deadline=None)
@given(
    VOCABULARY_STRATEGY,
    VOCABULARY_STRATEGY,
    st.booleans(),
    st.text("abc", max_size=12).map(str.encode),
)
def test_automaton_matches_greedy_count_for_any_vocabulary(
    starting, continuing, include_alphabet, word
):
    letters = {b"a", b"b", b"c"} if include_alphabet else set()
    pieces = WordPieces(starting | letters, continuing | letters)
    assert PieceAutomaton(pieces).count(word) == count_greedy_tokens(word, pieces)


def test_counts_match_wordpiece_tokenizer(spark, tmp_path):
    tokens = [
        "[UNK]",
        "the",
        "bake",
        "##.",
        "##limo",
        *SYLLABLES,
        *(f"##{syllable}" for syllable in SYLLABLES),
    ]
    tokenizer = Tokenizer(
        models.WordPiece({token: token_id for token_id, token in enumerate(tokens)})
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "pieces.json"))
    texts = list(map(prose, range(5)))
    token_counts = count_tokens(
        documents(spark, make_document_rows(texts)),
        WordPieces.read(str(tmp_path / "pieces.json")),
    )
    expected = [
        (len(encoding.ids), encoding.ids.count(0))
        for encoding in map(tokenizer.encode, texts)
    ]
    assert values(token_counts, "n_tokens", "n_unknown", by="doc_id") == expected


def test_byte_level_vocabulary_handles_edge_case_rows_and_empty_table(spark):
    pieces = WordPieces.read()
    assert count_greedy_tokens("café".encode(), pieces) == 1
    split_docs = [
        (row[0], (row[1] or "").encode().split()) for row in make_edge_case_rows()
    ]
    expected = Counter(
        (
            doc_id,
            len(words),
            sum(count_greedy_tokens(word, pieces) for word in words),
            0,
        )
        for doc_id, words in split_docs
    )
    assert (
        Counter(values(count_tokens(documents(spark, make_edge_case_rows()), pieces)))
        == expected
    )
    assert count_tokens(documents(spark, []), pieces).isEmpty()
