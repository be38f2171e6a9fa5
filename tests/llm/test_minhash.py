"""Tests for MinHash deduplication against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from orderloom.llm.minhash import (
    MinHashConfig,
    _InvertedIndex,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    documents,
    reference_connected_components,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_sorted_rows


def brute_force_dedup(texts: list[str | None], shingle_size: int) -> list[tuple]:
    shingles = []
    for text in texts:
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        starts = range(max(len(words) - shingle_size, 0) + 1) if words else ()
        shingles.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    ids = list(range(len(texts)))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    return [
        (n, len(shingles[n]), root, n == root)
        for n, root in reference_connected_components(ids, edges).items()
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_mixed_texts() -> list[str | None]:
    rng = random.Random(0)
    base_text = generate_text(1, 150)
    long_text = generate_text(2, 30_000)
    chain_words = generate_text(3, 400).split()
    variants = [apply_random_edits(base_text, rng.randrange(7), rng) for _ in range(90)]
    threshold_words = generate_text(4, 103).split()
    texts = [
        *variants,
        *(apply_random_edits(text, 1, rng) for text in variants[:40]),
        *(" ".join(chain_words[start : start + 200]) for start in range(0, 200, 15)),
        *(f"{generate_text(5, 60)} {generate_text(100 + n, 5 + n)}" for n in range(25)),
        *(" ".join(threshold_words[:length]) for length in (103, 83, 66)),
        *(long_text, long_text + " more", long_text[: len(long_text) // 2]),
        *(
            None,
            None,
            "",
            " \n",
            "a b",
            "A\tB",
            "a b c",
            "É",
            "é",
            "x y",
            "z z z z z",
            "z " * 9,
        ),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity", [MinHashConfig(4), MinHashConfig(5, block_documents=12)]
)
def test_groups_match_brute_force_with_single_or_multiple_blocks(spark, similarity):
    texts = make_mixed_texts()
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(make_numbered_documents(spark, texts)), similarity
    )
    assert to_sorted_rows(groups_df) == brute_force_dedup(
        texts, similarity.shingle_words
    )


def test_inverted_index_returns_exactly_the_signatures_meeting_match_threshold():
    signatures = np.random.default_rng(0).integers(0, 2, (200, 64)).astype(np.uint64)
    index = _InvertedIndex(signatures, 36)
    for probe, signature in enumerate(signatures[:30]):
        expected = np.flatnonzero((signatures == signature).sum(axis=1) >= 36)
        assert (
            index.matching(probe, np.ones(200, dtype=bool)).tolist()
            == expected.tolist()
        )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 50)
    near_duplicate = f"{text} end"
    rows = [
        (2, text),
        (1, near_duplicate),
        (3, other_text),
        (3, other_text),
        (None, text),
        (4, None, None, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_sorted_rows(deduped_df, "doc_id", "text") == [
        (None, text),
        (1, near_duplicate),
        (3, other_text),
        (4, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
