"""Detect licence notices by sentence matching, using built-in Spark SQL functions and no shuffle.

See German et al., "A Sentence-Matching Method for Automatic License Identification of Source Code
Files" (2010). Sentences with legal keywords are normalised and mapped to sentence ids, and ordered
rules are matched against that sequence. This keeps a notice with an added, missing or reordered
legal sentence from being misclassified as the licence it resembles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    upper,
    when,
)

from tickloom.functions.columns import with_computed
from tickloom.llm import spans
from tickloom.llm.corpus import select_texts
from tickloom.llm.licence_rules import (
    CATEGORIES,
    KEYWORD_PATTERNS,
    NEUTRAL_SENTENCE_IDS,
    RULES,
    SENTENCE_PATTERNS,
)

UNKNOWN = "UNKNOWN"

_KEYWORD_PATTERN = f"(?i){'|'.join(KEYWORD_PATTERNS)}"

# A sentence ends at terminal punctuation not followed by a lowercase letter or digit, at a colon that ends
# a line, or at a line that is blank apart from comment markers. Other newlines are treated as line wrapping.
_SENTENCE_END_PATTERN = r"[.!?]\s++(?![a-z0-9])|:[ \t\r]*+\n|\n[ \t\r*#/]*+\n"

_NOT_NEGATED_PATTERN = "(?<!\\b(?:not|never|no longer|not be|isn t) )"


def scan_licences(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``licences``, ``category``, ``sentences`` and ``needs_review`` for every row.

    ``licences`` lists distinct licences in order of appearance, and ``category`` is the most restrictive
    of their categories. ``sentences`` lists the sentence ids found. ``needs_review`` is true if a
    non-neutral legal sentence matches no rule. A text without a notice, including an empty text, has no
    licences and the category ``none``. Rows are scanned independently, regardless of their ids.
    """
    text = col("text")
    legal_sentences = F.filter(
        split(text, _SENTENCE_END_PATTERN),
        lambda sentence: sentence.rlike(_KEYWORD_PATTERN),
    )
    sentence_ids = flatten(
        transform(transform(legal_sentences, _normalise_sentence), _match_sentence_ids)
    )
    df = with_computed(
        select_texts(docs),
        sentences=when(text.rlike(_KEYWORD_PATTERN), sentence_ids).otherwise(array()),
    )

    sequence = concat(array_join("sentences", " "), lit(" "))
    for rule in RULES:
        replacement = f"={CATEGORIES.index(rule.category)}={rule.licence} "
        sequence = regexp_replace(sequence, rf"(?<!\S){rule.sequence}", replacement)
    df = with_computed(df.drop("text"), matched=sequence)

    max_category_index = array_max(
        regexp_extract_all("matched", lit("=([0-9])="))
    ).cast("int")
    return df.select(
        "doc_id",
        array_distinct(regexp_extract_all("matched", lit(r"=[0-9]=(\S+)"))).alias(
            "licences"
        ),
        coalesce(get(lit(list(CATEGORIES)), max_category_index), lit("none")).alias(
            "category"
        ),
        "sentences",
        col("matched")
        .rlike(rf"(?<!\S)(?!(?:{'|'.join(NEUTRAL_SENTENCE_IDS)}) )[^= ]")
        .alias("needs_review"),
    )


def _normalise_sentence(sentence: Column) -> Column:
    words = regexp_replace(
        lower(sentence), r"(?:[^a-z0-9.]|(?<![0-9])\.|\.(?![0-9]))++", " "
    )
    return replace(trim(words), lit("licenc"), lit("licens"))


def _match_sentence_ids(sentence: Column) -> Column:
    """Return the matching sentence ids in order. Several can match, since headers often omit full stops between lines."""

    def match_pattern(sentence_id: str, sentence_pattern: str) -> Column:
        pattern = rf"\b{_NOT_NEGATED_PATTERN}{sentence_pattern}(?!\S)"

        def to_offset_and_id(match: Column) -> Column:
            resolved_id = regexp_replace(match["value"], pattern, sentence_id)
            return struct(match["start"].alias("at"), resolved_id.alias("name"))

        return when(
            sentence.rlike(pattern),
            transform(spans.find_matches(sentence, pattern), to_offset_and_id),
        )

    matches = sort_array(
        flatten(
            array_compact(
                array(*(match_pattern(*entry) for entry in SENTENCE_PATTERNS))
            )
        )
    )
    joined_ids = replace(upper(array_join(matches["name"], ",")), lit(" "), lit("-"))
    return split(regexp_replace(joined_ids, "^$", UNKNOWN), ",")
