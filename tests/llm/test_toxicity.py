"""Tests for the labelling functions, label model and classifier. All toxic texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm.label_model import fit_label_model
from orderloom.llm.toxicity import score_toxicity, train_toxicity_model
from orderloom.llm.voters import (
    ABUSE_THRESHOLDS,
    LEXICONS,
    PATTERNS,
    LabellingFunctions,
)
from tests.builders import make_df
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_numbered_documents,
    generate_text,
    with_conflicting_columns,
)

KNOWN_TOXIC_WORDS = [
    "idiot",
    "moron",
    "pathetic",
    "worthless",
    "scum",
    "vermin",
    "bastard",
]
SYNTHETIC_WORDS = ["zorq", "wuxt", "yrrs", "quv", "stuzz", "ryxu"]


def make_toxicity_corpus(toxic_words: list[str]) -> list[str]:
    """Build a corpus in which every fifth text is toxic."""
    rng = random.Random(0)
    suffixes = (
        " ".join(rng.sample(toxic_words, 3)) if n % 5 == 0 else "" for n in range(500)
    )
    return [f"{generate_text(n, 60)} {suffix}" for n, suffix in enumerate(suffixes)]


def test_labelling_functions_match_whole_words_stems_and_patterns():
    labelling_functions = LabellingFunctions(LEXICONS, PATTERNS)
    texts = ["IDIOTS,scum!", "foolproof trashcan", "Oh, shut up", None, "a clown"]
    matched_names = [
        [
            name
            for bit, name in enumerate(labelling_functions.names)
            if vote_mask >> bit & 1
        ]
        for vote_mask in labelling_functions.vote(pa.array(texts)).to_pylist()
    ]
    assert matched_names == [
        ["insults", "dehumanising", *ABUSE_THRESHOLDS],
        [],
        ["dismissal"],
        [],
        ["insults"],
    ]


def test_label_model_recovers_accuracies_and_downweights_correlated_votes():
    rng = np.random.default_rng(0)
    true_labels = rng.random(50_000) < 0.2
    vote_probs = np.where(
        true_labels[:, None], [0.8, 0.7, 0.6, 0.7, 0.4], [0.02, 0.05, 0.03, 0.04, 0.2]
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    votes = np.column_stack(
        [votes, votes[:, 4] ^ (rng.random(len(true_labels)) < 0.02)]
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [true_labels[mask].mean() for mask in votes.T], abs=0.03
    )
    assert model.parents[5] == 4 or model.parents[4] == 5
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0]], bool)
    )
    assert correlated_posterior < 0.1 and independent_posterior > 0.9


@pytest.mark.parametrize("labelled", [False, True])
def test_unlabelled_documents_are_classified(spark, labelled):
    texts = make_toxicity_corpus(SYNTHETIC_WORDS if labelled else KNOWN_TOXIC_WORDS)
    docs = with_conflicting_columns(make_numbered_documents(spark, texts))
    rows = [(n, int(n % 5 == 0)) for n in range(250)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (9999, 1),
    ]
    labels = make_df(spark, "doc_id long, toxic int", *rows) if labelled else None
    model = train_toxicity_model(docs, labels, max_training_rows=400)
    scores = collect_by_id(score_toxicity(docs, model))
    assert [n for n in range(500) if scores[n].score >= 0.5] == list(range(0, 500, 5))

    text_with_toxic_suffix = f"{generate_text(1, 50_000)} {' '.join(texts[::5])}"
    edge_cases = [
        (1, None, None, None),
        (None, ""),
        (2, texts[0]),
        (2, texts[0]),
        (3, text_with_toxic_suffix),
    ]
    scored_rows = score_toxicity(documents(spark, edge_cases), model).collect()
    predictions = [(row.doc_id, row.score >= 0.5) for row in scored_rows]
    assert predictions == [(1, False), (None, False), (2, True), (2, True), (3, True)]


def test_model_retains_rare_terms_in_large_vocabulary(spark):
    # Both vocabularies are synthetic. The first yields thousands of higher-frequency term forms.
    rng = random.Random(0)
    common_terms = ["".join(rng.choices("qrstuvwxyz", k=8)) for _ in range(800)]
    rare_terms = ["".join(rng.choices("αβγδεζηθ", k=8)) for _ in range(20)]
    toxic_terms_per_doc = (
        [common_terms[n % 40 :: 40] for n in range(480)]
        + [rare_terms] * 8
        + [[]] * 2_000
    )
    texts = [
        " ".join([generate_text(n, 30), *words])
        for n, words in enumerate(toxic_terms_per_doc)
    ]
    rows = [(n, int(bool(words))) for n, words in enumerate(toxic_terms_per_doc)]
    labels = make_df(spark, "doc_id long, toxic int", *rows)
    model = train_toxicity_model(make_numbered_documents(spark, texts), labels)
    unseen_texts = [
        " ".join([generate_text(9_000, 30), *rare_terms]),
        generate_text(9_001, 50),
    ]
    toxic_score, clean_score = model.score(pa.array(unseen_texts)).to_pylist()
    assert clean_score < 0.5 <= toxic_score
    assert {*common_terms, *rare_terms} <= set(model.features.groups[-1])


def test_model_trained_on_empty_input_scores_below_threshold(spark):
    empty_df = documents(spark, [])
    model = train_toxicity_model(empty_df)
    assert score_toxicity(empty_df, model).isEmpty()
    assert (
        0
        < score_toxicity(make_numbered_documents(spark, ["idiot"]), model).first().score
        < 0.5
    )
