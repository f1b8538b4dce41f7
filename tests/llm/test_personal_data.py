"""Test PII masking against plain regexes and disclosure scores against hand-computed values. All PII is synthetic."""

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.support import documents, make_edge_case_rows, prose, make_document_rows
from tests.support.rows import make_df, values
from tickloom.llm.personal_data import DisclosurePolicy, find_disclosing_terms, sanitise

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.-+ _(0\né\U0001f600\ufeff",
    *[
        "a@b.example",
        "192.0.2.7",
        "0000000000001.2.3.255",
        "1.2.3.256",
        "4111 1111-1111 1111",
        "000000000000",
    ],
    *["+1 (202) 555-0143", "+1234567", "99", "word"],
]


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        checksum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and checksum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 9 <= len(digits) <= 15


def brute_force_mask(text: str) -> tuple[tuple, str]:
    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (*match.span(), kind) for kind, match in matches if is_valid(kind, match[0])
    ]
    spans.sort(key=lambda span: span[0])
    masked, cursor = "", 0
    for start, end, kind in spans:
        masked += f"{text[cursor:start]}[{kind.upper()}]" if start >= cursor else ""
        cursor = max(cursor, end)
    return tuple(spans), masked + text[cursor:]


def make_clinic_corpus() -> list[tuple]:
    """Build a corpus where "Quillon" always co-occurs with one email address and "Zembla" nearly always does.

    "write" is common across the corpus, and "Onlyonce" appears only in duplicates of a single text.
    """
    letters = [
        f"{prose(seed, 30)} {'z' * 90} Write Quillon, ann@clinic.example Zembla"
        for seed in range(9)
    ]
    other_texts = [f"Write {prose(seed, 30)}" for seed in range(20, 197)]
    return make_document_rows(
        [
            *letters,
            "\U0001f600 ZEMBLA, Zemblan",
            *["Onlyonce 192.0.2.7"] * 5,
            *other_texts,
        ]
    )


def get_terms_exclusive_to_letters() -> set[str]:
    """Return terms found in at least two of the nine letters and nowhere else; they fully disclose the address."""
    doc_terms = [
        set(re.findall("[a-z]{4,40}", row[1].lower())) for row in make_clinic_corpus()
    ]
    letter_doc_freq = Counter(term for terms in doc_terms[:9] for term in terms)
    return {term for term, count in letter_doc_freq.items() if count >= 2}.difference(
        *doc_terms[9:]
    )


def test_masking_matches_brute_force_on_edge_cases_and_random_fragments(spark):
    rng = random.Random(0)
    rows = make_edge_case_rows() + make_document_rows(
        ("".join(rng.choices(FRAGMENTS, k=9)) for _ in range(1500)), 100
    )
    actual = Counter()
    entities_only_policy = DisclosurePolicy(min_texts=len(rows) + 1)
    for doc_id, spans, text in values(
        sanitise(documents(spark, rows), entities_only_policy)
    ):
        actual[
            doc_id,
            tuple((span["start"], span["end"], span["kind"]) for span in spans),
            text,
        ] += 1
    assert actual == Counter((row[0], *brute_force_mask(row[1] or "")) for row in rows)


def test_long_runs_and_many_entities_avoid_stack_overflow_and_quadratic_time(spark):
    long_runs = [
        "7" * 300_000,
        "1 " * 200_000,
        "a" * 300_000 + " @",
        "+1" + " " * 300_000,
        "a@b" + ".c" * 100_000,
    ]
    sanitised_df = sanitise(
        documents(spark, make_document_rows([*long_runs, "é a@b.example " * 30_000]))
    )
    assert values(sanitised_df, "sanitised", by="doc_id") == [
        *long_runs[:4],
        "[EMAIL]",
        "é [EMAIL] " * 30_000,
    ]


def test_disclosure_bits_match_hand_computed_values(session):
    information_content = math.log2(192 / 9)
    expected = {
        "quillon": information_content,
        "zembla": information_content + math.log2(9 / 10),
    }
    expected |= dict.fromkeys(get_terms_exclusive_to_letters(), information_content)
    assert dict(
        values(find_disclosing_terms(documents(session, make_clinic_corpus())))
    ) == pytest.approx(expected)


def test_disclosing_terms_are_generalised_or_removed_everywhere(session):
    taxonomy = make_df(
        session,
        "term string, broader string",
        [("Zembla", "a country"), ("quillon", "Zembla")],
    )
    rows = make_clinic_corpus()
    texts = values(
        sanitise(documents(session, rows), taxonomy=taxonomy), "sanitised", by="doc_id"
    )
    body = re.sub(
        rf"(?i)\b(?:{'|'.join(get_terms_exclusive_to_letters())})\b", "", prose(0, 30)
    )
    assert texts[0] == f"{body}  Write , [EMAIL] a country"
    assert texts[9:11] == ["\U0001f600 a country, Zemblan", "Onlyonce [IP]"]
    assert texts[15:] == [row[1] for row in rows[15:]]


def test_redacts_heading_name_that_discloses_signature_email(spark):
    # The name and email address are fictional.
    bodies = [prose(seed, 200) for seed in range(3)]
    letters = [f"Quillon: {body} ann@clinic.example" for body in bodies]
    texts = values(
        sanitise(documents(spark, make_document_rows([*letters, *bodies * 5]))),
        "sanitised",
        by="doc_id",
    )
    assert texts == [*(f": {body} [EMAIL]" for body in bodies), *bodies * 5]


def test_disclosure_matches_brute_force_over_all_entity_term_pairs(session):
    texts = [
        f"{prose(seed, 40)} 192.0.2.{seed % 25} or 198.51.100.{seed % 2}"
        for seed in range(40)
    ]
    texts += [*texts[:5], *(prose(seed, 40) for seed in range(30, 100))]
    parsed_docs = [
        (text, {*re.findall("[a-z]{4,40}", text.lower())}, {*text.split()[-3::2]})
        for text in texts
    ]
    doc_freq = Counter(term for _, terms, _ in parsed_docs for term in terms)
    expected = {}
    for entity in set().union(*(entities for _, _, entities in parsed_docs[:45])):
        entity_docs = [
            (text, terms) for text, terms, entities in parsed_docs if entity in entities
        ]
        information_content = math.log2(len(texts) / len(entity_docs))
        for term in doc_freq:
            cooccurrences = [text for text, terms in entity_docs if term in terms]
            bits = (
                information_content + math.log2(len(cooccurrences) / doc_freq[term])
                if len(set(cooccurrences)) >= 2
                else 0
            )
            if bits >= information_content / 1.5:
                expected[term] = max(bits, expected.get(term, 0))
    actual_df = find_disclosing_terms(
        documents(session, make_document_rows(texts)), DisclosurePolicy(strictness=1.5)
    )
    assert expected and dict(values(actual_df)) == pytest.approx(expected)


def test_handles_empty_input(spark):
    assert sanitise(documents(spark, [])).isEmpty()
