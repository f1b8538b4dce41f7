"""Detect and redact personal data (PII) and the terms that disclose it, using only built-in Spark SQL.

Regular expressions match the protected *entities*: e-mail addresses, IP addresses, card and phone
numbers. A *term* discloses an entity if their pointwise mutual information (PMI) over the corpus
approaches the entity's information content; see Sanchez and Batet, "C-sanitized: A Privacy Model for
Document Redaction and Sanitization" (2016). Disclosing terms are masked everywhere, including in
documents that do not mention the entity.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    forall,
    length,
    lit,
    log2,
    lower,
    map_from_entries,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tickloom.functions.columns import with_computed
from tickloom.llm import spans
from tickloom.llm.corpus import join_lookup, text_key, select_texts
from tickloom.workspace import (
    materialize_as_parquet,
    get_broadcast_row_limit,
    checkpoint,
)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = aggregate(
        transform(split(reverse(_extract_digits(value)), ""), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )
    return when(
        length(_extract_digits(value)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


class _EntityKind(NamedTuple):
    needs: str
    pattern: str
    is_valid: Callable[[Column], Column]


# Each entity kind has a prefilter character that every match contains, a regex and a match validator.
# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on very long runs.
ENTITY_KINDS = {
    "email": _EntityKind(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": _EntityKind(
        ".", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address
    ),
    "card": _EntityKind("", r"[0-9](?:[ -]?[0-9]){11,}+", _passes_luhn),
    "phone": _EntityKind(
        "+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}

TERM_KIND = "term"

# A term is a run of letters, compared in lower case. Longer runs are split into multiple terms.
TERM_PATTERN = r"\p{L}{4,40}"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Disclosure thresholds: a term must reveal at least 1 / ``strictness`` of an entity's information content.

    A term and an entity co-occur if they appear in the same document, at any distance. They must co-occur in
    at least ``min_texts`` distinct texts; otherwise any rare word would disclose the entities in its document.
    """

    strictness: float = 1.05
    min_texts: int = 2


def sanitise(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Redact each row, returning ``doc_id``, the ``spans`` to mask and the ``sanitised`` text.

    Spans have ``start``, ``end``, ``kind`` and ``replacement``, and are sorted by start, then kind.
    An entity is replaced with its kind, such as ``[EMAIL]``. A term is replaced with its ``broader``
    term from ``taxonomy``, or removed if it has none or the broader term is also disclosing.

    The result depends on a row's text, not its id. An empty text has no spans.
    """
    texts = select_texts(docs, text_key())
    disclosing_terms = checkpoint(find_disclosing_terms(docs, policy).select("term"))
    text_terms = texts.select(
        "text_key", explode(_extract_terms(col("text"))).alias("term")
    )
    occurrences = join_lookup(
        text_terms, _build_replacements(disclosing_terms, taxonomy), "term", "inner"
    )
    terms_by_text = occurrences.groupBy("text_key").agg(
        collect_set(struct("term", "replacement")).alias("terms")
    )
    texts_with_terms = join_lookup(
        texts, terms_by_text, "text_key", size=array_size("terms")
    )

    def find_term_spans(replacements: Column) -> Column:
        def to_span(match: Column) -> Column:
            return _build_span(
                match, TERM_KIND, try_element_at(replacements, lower(match["value"]))
            )

        word_spans = transform(spans.find_matches(col("text"), TERM_PATTERN), to_span)
        return F.filter(word_spans, lambda span: span["replacement"].isNotNull())

    term_spans = when(
        col("terms").isNotNull(), spans.let(map_from_entries("terms"), find_term_spans)
    ).otherwise(array())
    texts_with_spans = with_computed(
        texts_with_terms,
        spans=sort_array(concat(_extract_entities(col("text")), term_spans)),
    )
    return texts_with_spans.select(
        "doc_id",
        transform("spans", lambda span: span.dropFields("rank", "value")).alias(
            "spans"
        ),
        spans.replaced(col("text"), col("spans")).alias("sanitised"),
    )


def find_disclosing_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each disclosing ``term`` with its maximum PMI, in ``bits``, with any entity it discloses.

    Counts are document frequencies over all rows. Only entities and terms that cannot reach the threshold are pruned.
    """
    texts = select_texts(docs, text_key())
    mentions = materialize_as_parquet(_extract_mentions(texts), "mentions")
    information = log2(docs.count() / col("with_entity"))
    n_texts = count("*").alias("texts")
    has_min_texts = col("texts") >= policy.min_texts

    # A term with a higher document frequency cannot reach the threshold, even if it is in all of the entity's documents.
    max_doc_freq = ceil(
        col("with_entity") * F.pow(2, information - information / policy.strictness)
    )
    text_entities = mentions.select(
        "text_key", "copies", explode("entities").alias("entity")
    )
    entities = (
        text_entities.groupBy("entity")
        .agg(F.sum("copies").alias("with_entity"), n_texts)
        .where(has_min_texts)
    )
    entities = checkpoint(
        entities.select("entity", "with_entity", max_doc_freq.alias("ceiling"))
    )
    text_entities = join_lookup(text_entities, entities, "entity", "inner", stored=True)

    text_terms = mentions.select("text_key", explode("terms").alias("term"))
    candidates = checkpoint(
        text_terms.groupBy("term").agg(n_texts).where(has_min_texts).select("term")
    )
    terms = texts.select(
        explode(array_distinct(_extract_terms(col("text")))).alias("term")
    )
    if candidates.count() <= get_broadcast_row_limit(docs.sparkSession):
        terms = terms.join(broadcast(candidates), "term", "left_semi")
    global_max_doc_freq = entities.agg(F.max("ceiling")).first()[0] or 0
    doc_freqs = terms.groupBy("term").agg(count("*").alias("with_term"))
    text_terms = join_lookup(
        text_terms,
        doc_freqs.where(
            col("with_term").between(policy.min_texts, global_max_doc_freq)
        ),
        "term",
        "inner",
    )

    cooccurrences = (
        text_entities.join(text_terms.hint("merge"), "text_key")
        .where(col("with_term") <= col("ceiling"))
        .groupBy("entity", "with_entity", "term", "with_term")
        .agg(F.sum("copies").alias("together"), n_texts)
    )
    pmi = information + log2(col("together") / col("with_term"))
    disclosing_pairs = cooccurrences.where(
        has_min_texts & (pmi > 0) & (pmi >= information / policy.strictness)
    )
    return disclosing_pairs.groupBy("term").agg(F.max(pmi).alias("bits"))


def _build_span(match: Column, kind: str, replacement: Column) -> Column:
    return struct(
        match["start"].alias("start"),
        lit([*ENTITY_KINDS, TERM_KIND].index(kind)).alias("rank"),
        match["end"].alias("end"),
        lit(kind).alias("kind"),
        replacement.alias("replacement"),
        match["value"].alias("value"),
    )


def _extract_entities(text: Column) -> Column:
    def find_entity_spans(name: str, kind: _EntityKind) -> Column:
        valid_matches = F.filter(
            spans.find_matches(text, kind.pattern),
            lambda match: kind.is_valid(match["value"]),
        )
        entity_spans = transform(
            valid_matches,
            lambda match: _build_span(match, name, lit(f"[{name.upper()}]")),
        )
        return when(text.contains(kind.needs), entity_spans).otherwise(array())

    return concat(
        *(find_entity_spans(name, kind) for name, kind in ENTITY_KINDS.items())
    )


def _extract_terms(text: Column) -> Column:
    return transform(
        regexp_extract_all(text, lit(TERM_PATTERN), 0), lambda term: lower(term)
    )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return each distinct text that contains an entity, as its hashed ``entities``, ``terms`` and number of ``copies``."""

    def hash_entity(span: Column) -> Column:
        return xxhash64(
            span["kind"], regexp_replace(lower(span["value"]), "[ ()-]", "")
        )

    texts_with_entities = with_computed(
        texts, entities=_extract_entities(col("text"))
    ).where(array_size("entities") > 0)
    mentions = texts_with_entities.select(
        "text_key",
        array_distinct(transform("entities", hash_entity)).alias("entities"),
        array_distinct(_extract_terms(col("text"))).alias("terms"),
    )
    return mentions.groupBy("text_key", "entities", "terms").agg(
        count("*").alias("copies")
    )


def _build_replacements(
    disclosing_terms: DataFrame, taxonomy: DataFrame | None
) -> DataFrame:
    if taxonomy is None:
        return disclosing_terms.withColumn("replacement", lit(""))
    edges = taxonomy.select(
        lower("term").alias("narrow"), lower("broader").alias("term"), "broader"
    )
    safe_edges = edges.join(disclosing_terms, "term", "left_anti").groupBy(
        col("narrow").alias("term")
    )
    return disclosing_terms.join(
        safe_edges.agg(F.min("broader").alias("replacement")), "term", "left"
    ).fillna("", ["replacement"])
