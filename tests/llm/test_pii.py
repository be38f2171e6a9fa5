"""Tests for redacting PII and the terms that disclose it. All addresses and numbers are synthetic."""

import math
import random
import re

import pytest

from orderloom.llm import tables
from orderloom.llm.pii import (
    RedactionPolicy,
    find_disclosing_terms,
    sanitise,
    sanitise_texts,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_numbered_documents,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def is_card(text: str) -> bool:
    luhn_sum = sum(
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(text)))
    )
    return 16 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[tuple]:
    return [
        (entity_type, *match.span())
        for entity_type, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def make_cooccurrence_corpus() -> list[str]:
    """Build a corpus where two terms co-occur with one email. Only the first has a common stem."""
    texts = [f"{generate_text(n, 20)} the mark" for n in range(60)]
    signature = "the Marzipanka Zyxwv jo@example.org"
    texts += [
        f"{generate_text(n, 30)} {signature} {generate_text(-n, 30)}" for n in range(9)
    ]
    return [
        *texts,
        "İ 😀 MARZIPANKA, alias zyxwv.",
        *["Unique words, copied: a@example.org"] * 5,
    ]


def test_entity_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = (
        "a@b.c _ . @ - + 😀 é 7 12 0255.1.1.1 1.2.3.256 4111111111111111".split()
    )
    fragments += [
        " ",
        " ",
        "\n",
        "+1 (555) 010-9999",
        "4111-1111-1111-1112",
        "4111 1111 1111 1111",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 14)) for n in range(1500)]
    texts += [None, "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "x@example.org, 😀 " * 3_000]
    result = sanitise(
        make_numbered_documents(spark, texts), RedactionPolicy(max_disclosure=2)
    )
    rows_by_id = collect_by_id(result)
    for n, text in enumerate(texts):
        assert [
            tuple(span)[:3] for span in rows_by_id[n].spans
        ] == find_reference_spans(text), text
        redacted_offsets = {
            offset
            for _, start, end in find_reference_spans(text)
            for offset in range(start, end)
        }
        remaining_text = "".join(
            character
            for offset, character in enumerate(text or "")
            if offset not in redacted_offsets
        )
        assert re.sub(r"\[[A-Z]+\]", "", rows_by_id[n].text or "") == remaining_text
    assert not uses_python_udf(result)


def test_disclosure_is_pmi_divided_by_entity_information_content(spark):
    texts = make_cooccurrence_corpus()
    scores = dict(
        find_disclosing_terms(make_numbered_documents(spark, texts)).collect()
    )
    expected_score = math.log(len(texts) * 9 / (9 * 10)) / math.log(len(texts) / 9)
    injected_term_scores = dict.fromkeys(
        ["marzipanka", "zyxwv", "zyx*"], expected_score
    )
    # One randomly generated stem occurs in only two documents, and both contain the email address.
    assert [
        "jo@example.org" in text for text in texts if re.search(r"\bibo", text)
    ] == [True, True]
    assert scores == pytest.approx(injected_term_scores | {"ibo*": 1.0})


@pytest.mark.parametrize("broadcast_rows", [tables.BROADCAST_ROWS, 0])
def test_disclosing_terms_are_generalised_or_removed_in_all_documents(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", broadcast_rows)
    texts = make_cooccurrence_corpus()
    rows_by_id = collect_by_id(sanitise(make_numbered_documents(spark, texts)))
    assert [rows_by_id[n].text for n in range(60)] == texts[:60]
    assert " the mar* [REMOVED] [EMAIL] " in rows_by_id[60].text
    assert rows_by_id[69].text == "İ 😀 mar*, alias [REMOVED]."
    assert [tuple(span)[:3] for span in rows_by_id[69].spans] == [
        ("term", 4, 14),
        ("term", 22, 27),
    ]
    assert rows_by_id[70].text == "Unique words, copied: [EMAIL]"


def test_redacts_signature_shared_by_distinct_documents(spark):
    # The signature is synthetic test data.
    padding = "with kind regards " * 4
    signature = f"{padding} Zyxwv Quuxstreet jo@example.org {padding}"
    texts = [
        f"{generate_text(n, 20)} {signature if n < 12 else padding}" for n in range(60)
    ]
    rows_by_id = collect_by_id(sanitise(make_numbered_documents(spark, texts)))
    assert all(" [REMOVED] [REMOVED] [EMAIL] " in rows_by_id[n].text for n in range(12))
    assert [rows_by_id[n].text for n in range(12, 60)] == texts[12:]


def test_redacts_name_regardless_of_distance_from_entity(spark):
    # The name and card number are synthetic test data.
    filler = "room 12 and so on " * 40
    texts = [
        f"Zyxwv {generate_text(n, 5)} {filler} card 4111 1111 1111 1111"
        for n in range(10)
    ]
    texts += [f"{generate_text(n, 5)} {filler} card" for n in range(10, 60)]
    rows_by_id = collect_by_id(sanitise(make_numbered_documents(spark, texts)))
    assert all(
        rows_by_id[n].text == f"[REMOVED] {generate_text(n, 5)} {filler} card [CARD]"
        for n in range(10)
    )
    assert [rows_by_id[n].text for n in range(10, 60)] == texts[10:]


@pytest.mark.parametrize("threshold", [0.6, 0.95])
def test_disclosure_matches_brute_force_pair_counts(spark, threshold):
    def extract_terms_and_stems(text: str) -> set[str]:
        return {
            form for term in re.findall(r"\w+", text) for form in (term, f"{term[:3]}*")
        }

    # The email addresses are synthetic. Some of their local parts also appear as standalone words.
    rng = random.Random(0)
    addresses = [f"u{n}x@example.org" for n in range(8)]
    address_samples = (
        rng.choices(addresses, [40, 9, 5, 3, 2, 2, 1, 1], k=n % 3) for n in range(150)
    )
    texts = [
        " ".join([generate_text(n, 25, "abcdef", 4), *sample])
        for n, sample in enumerate(address_samples)
    ]
    texts += [*texts[:20], "u1x wrote", "u2x is u2x@example.org"]
    terms_per_doc = [extract_terms_and_stems(text) for text in texts]
    expected = {}
    for term in extract_terms_and_stems(re.sub(r"\S+@\S+", " ", " ".join(texts))):
        texts_with_term = [
            text for text, doc_terms in zip(texts, terms_per_doc) if term in doc_terms
        ]
        for address in addresses:
            cooccurrences = [text for text in texts_with_term if address in text]
            if len(set(cooccurrences)) >= 2:
                information_content = math.log(
                    len(texts) / sum(address in text for text in texts)
                )
                disclosure = (
                    1
                    + math.log(len(cooccurrences) / len(texts_with_term))
                    / information_content
                )
                if disclosure >= expected.get(term, threshold):
                    expected[term] = disclosure
    result = find_disclosing_terms(
        make_numbered_documents(spark, texts), RedactionPolicy(max_disclosure=threshold)
    )
    assert "u2x" in expected and dict(result.collect()) == pytest.approx(expected)


def test_handles_edge_case_rows_and_long_character_runs_preserving_columns(spark):
    long_runs = f"{'a' * 300_000} {'1' * 300_000} {'1 ' * 100_000}x "
    rows = [
        (1, "10.0.0.1"),
        (1, "10.0.0.1"),
        (None, "a@b.c"),
        (2, None, None, None),
        (3, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (4, long_runs + "z@b" + ".c" * 50_000)])
    )
    result = sanitise_texts(docs)
    assert result.columns == docs.columns
    texts = [text for _, text in to_sorted_rows(result, "doc_id", "text")]
    assert texts == ["[EMAIL]", "[IP]", "[IP]", None, "", long_runs + "[EMAIL]"]


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).isEmpty()
