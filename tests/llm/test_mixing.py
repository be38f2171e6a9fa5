"""Tests that fitted sampling rates meet the token target for each domain and source."""

import math
from collections import Counter

import numpy as np
import pytest

from orderloom.llm.mixing import (
    resample_documents,
    compute_domain_posteriors,
    fit_sampling_rates,
    train_domain_classifier,
)
from orderloom.llm.queries import MIXING_POWER, fit_standard_mixture
from tests.builders import make_df
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)

MEMBERS_SCHEMA = "doc_id long, digest long, source string, n_tokens long, posteriors map<string,double>"
LABELS_SCHEMA = "doc_id long, domain string"


@pytest.fixture
def members(spark):
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([0.6, 0.2, 0.1], 600).tolist()
    rows = [
        (
            n,
            0,
            "hot" if n % 3 else "other",
            int(rng.integers(10, 200)),
            dict(zip("abc", posterior)),
        )
        for n, posterior in enumerate(posteriors)
    ]
    return make_df(spark, MEMBERS_SCHEMA, *rows).coalesce(2)


def test_expected_tokens_meet_domain_and_source_targets(members):
    weights = {"a": 0.4, "b": 0.35, "c": 0.25}
    mixture = fit_sampling_rates(
        members, weights, {"hot": 0.3, "other": 0.7}, budget=40_000, tolerance=1e-4
    )
    rows = mixture.rates.collect()
    for domain, weight in weights.items():
        expected_tokens = sum(
            row.rate * row.n_tokens * row.posteriors[domain] for row in rows
        )
        assert expected_tokens == pytest.approx(40_000 * weight, rel=0.005)
        assert mixture.expected["domain", domain] == pytest.approx(expected_tokens)
    hot_tokens = sum(row.rate * row.n_tokens for row in rows if row.source == "hot")
    assert hot_tokens == pytest.approx(12_000, rel=0.005)
    assert all(
        0 <= math.floor(row.rate) <= row.copies <= math.ceil(row.rate) for row in rows
    )
    assert sum(row.copies * row.n_tokens for row in rows) == pytest.approx(
        40_000, rel=0.1
    )


@pytest.mark.parametrize("unnamed", [0, 30])
def test_sources_of_any_size_get_temperature_scaled_share(spark, unnamed):
    sources = ["hot"] * 75 + [f"small_{n}" for n in range(150)] + [None] * unnamed
    docs = documents(
        spark, [(n, generate_text(n, 20), "en", name) for n, name in enumerate(sources)]
    )
    labels = make_df(
        spark, "doc_id long, quality int", *((n, 1) for n in range(0, 225, 5))
    )
    mixture = fit_standard_mixture(docs, labels)
    tokens_by_source = Counter()
    for row in mixture.rates.collect():
        tokens_by_source[row.source] += row.rate * row.n_tokens
    small_source_target = 225 * 20 / (75**MIXING_POWER + 150)
    targets = {"hot": small_source_target * 75**MIXING_POWER, None: unnamed * 20}
    assert tokens_by_source == pytest.approx(
        {name: targets.get(name, small_source_target) for name in sources}, rel=0.01
    )
    assert dict(
        mixture.sources.select("source", "expected").collect()
    ) == pytest.approx(tokens_by_source)


def test_rates_are_clipped_when_target_is_infeasible(members):
    mixture = fit_sampling_rates(
        members, {"a": 0, "b": 0, "c": 0.9, "absent": 0.1}, max_rate=2, max_steps=5
    )
    rates = [row.rate for row in mixture.rates.collect()]
    assert (min(rates), max(rates)) == (0, 2)
    assert mixture.expected["domain", "c"] < mixture.target["domain", "c"]
    assert mixture.expected["domain", "absent"] == 0


def test_unlabelled_and_edge_case_documents_are_classified_and_resampled(spark):
    def make_domain_text(seed: int, domain: str) -> str:
        return generate_text(seed, 40, letters=domain, longest=4)

    domains = ["abc" if n % 4 else "xyz" for n in range(120)]
    rows = [(n, make_domain_text(n, domain)) for n, domain in enumerate(domains)]
    rows += [
        (200, None, None, None),
        (201, ""),
        (None, make_domain_text(1, "xyz")),
        rows[4],
    ]
    rows += [(202, "xyz " * 20 + "abc " * 50_000)]
    docs = with_conflicting_columns(documents(spark, rows))
    labels = make_df(
        spark, LABELS_SCHEMA, *enumerate(domains[:60]), (0, "xyz"), (61, None)
    )
    posteriors_df = compute_domain_posteriors(
        docs, train_domain_classifier(docs, labels)
    )
    rows_by_id = collect_by_id(posteriors_df)
    assert all(rows_by_id[n].posteriors[domains[n]] > 0.9 for n in range(60, 120))
    assert rows_by_id[202].posteriors["abc"] > 0.9
    assert (rows_by_id[200].n_tokens, rows_by_id[4].n_tokens) == (0, 80)
    prior = {"abc": 45 / 60, "xyz": 15 / 60}
    assert (
        rows_by_id[200].posteriors == rows_by_id[201].posteriors == pytest.approx(prior)
    )

    rates_df = fit_sampling_rates(
        posteriors_df, {"abc": 0.5, "xyz": 0.5}, budget=6_000
    ).rates
    resampled_df = resample_documents(docs, rates_df)
    copies = Counter(
        {row.doc_id: row.copies * (1 + (row.doc_id == 4)) for row in rates_df.collect()}
    )
    assert Counter(row.doc_id for row in resampled_df.collect()) == copies
    assert (
        copies[None] >= 2
        and resampled_df.columns == docs.columns
        and not uses_python_udf(resampled_df)
    )


@pytest.mark.parametrize("rows", [[], [(1, "some text")]])
def test_resampling_is_noop_without_labels_or_rows(spark, rows):
    docs = documents(spark, rows)
    posteriors_df = compute_domain_posteriors(
        docs, train_domain_classifier(docs, make_df(spark, LABELS_SCHEMA))
    )
    assert (
        resample_documents(
            docs, fit_sampling_rates(posteriors_df, {"a": 1.0}).rates
        ).collect()
        == docs.collect()
    )
