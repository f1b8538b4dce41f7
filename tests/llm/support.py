"""Helpers for building small test corpora. All texts, names and numbers in these tests are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.rows import make_df
from tickloom.llm.corpus import TABLES

COMMON_WORDS = {
    "en": "the of and to a in is that".split(),
    "de": "der die und in den von zu das".split(),
}
SYLLABLES = "ba ke li mo nu ra se ti vo wen dor gal".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO",
    "one two\nthree\n",
    "Äpfel äPFEL İstanbul ſ \u212a",
    "no\u00a0break \u2003 em\x85next\x1cline \x00 nul",
    "\U0001f600 \U0001d4b3 中文字 e\u0301 \ufeffmark",
    "it's we'LL 'quoted' 3.14 x2y   \n\n  end ",
    "before<|endoftext|>after <|endoftext|>",
    "x" * 20_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "kept keep_id text_key digest shard node root least rows id key stays count words topic n_tokens cell "
    "probability spans terms term sentences queue place ids grade grading score position block system opening row draw"
).split()


def prose(seed: int, words: int = 120, lang: str = "en") -> str:
    """Generate sentences of synthetic words, about a third of which are stop words of ``lang``."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 1 / 3:
            return rng.choice(COMMON_WORDS[lang])
        return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))

    sentences = (
        " ".join(generate_word() for _ in range(min(10, words - offset)))
        for offset in range(0, words, 10)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_edge_case_rows() -> list[tuple]:
    """Build ``documents`` rows with nulls in every column, unusual and long texts, a duplicate row and a reused id."""
    texts = [*EDGE_CASE_TEXTS, prose(0, 60_000), *map(prose, range(1, 9))]
    rows = [
        (doc_id, text, "en", f"site{doc_id % 3}", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[-1],
        (rows[-2][0], prose(9), "de", "site0", 1),
        (None, prose(10), None, None, None),
    ]


def make_document_rows(texts: Iterable[str | None], first_id: int = 0) -> list[tuple]:
    """Build ``documents`` rows with consecutive ids and a single language and source."""
    return [
        (doc_id, text, "en", "site", len(text or ""))
        for doc_id, text in enumerate(texts, first_id)
    ]


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a corpus table, adding ``CONFLICTING_COLUMNS`` to expose column name collisions."""
    return make_df(spark, TABLES[name], rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("clash"))
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, "documents", rows)
