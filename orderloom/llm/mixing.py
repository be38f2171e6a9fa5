"""Resample a corpus to target mixture weights using soft domain assignments.

A classifier trained on labelled data assigns each document a posterior over the domains. A document
sampled at rate r contributes r * tokens * posterior to each domain, and r * tokens to its source.
Projected gradient descent finds the rates whose expected totals are closest to the targets. Each
step runs one aggregation by source over a narrow table. There can be as many sources as documents,
so source totals stay in a DataFrame and only one value per domain is collected to the driver.

Tokens are words. Rows with the same id, source and text are each counted and share a sampling rate.
A null id is treated as a regular id, a null source has no target, and labels with a null id or
domain are ignored. Extra columns pass through unchanged. Empty input produces empty output.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    explode_outer,
    expr,
    floor,
    lit,
    log,
    map_from_arrays,
    pmod,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from orderloom.llm.columns import WORD_PATTERN, extract_matches, deterministic_uniform
from orderloom.llm.tables import broadcast_if_small, stratified_sample, store
from orderloom.operators.joins import lookup_join
from orderloom.scratch import IterationState
from orderloom.session import SHUFFLE_CLEANUP_SETTINGS, default_settings

NUM_FEATURES = 1 << 16
_KEY = ("doc_id", "digest")
# Each step grows the rate expression, so checkpoint periodically to truncate the query plan.
_STEPS_PER_CHECKPOINT = 5


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes over hashed word suffixes. ``weights`` has at most ``NUM_FEATURES`` rows."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    weights: DataFrame


@dataclass(frozen=True)
class Mixture:
    """Fitted ``rates``, with ``target`` and ``expected`` tokens keyed by ``("domain", name)``.

    ``sources`` holds the available (``supply``), ``target`` and ``expected`` tokens per ``source``.
    """

    rates: DataFrame
    target: dict[tuple[str, str], float]
    expected: dict[tuple[str, str], float]
    sources: DataFrame


@dataclass(frozen=True)
class _TokenTotals:
    """Expected token counts for ``sources`` and ``domains`` after a gradient step.

    The convergence metrics cover only sources with a target. ``error`` is their weighted squared
    error, ``miss`` the maximum deviation from a target, and ``move`` the maximum change since the
    previous step. The last two are fractions of the source's available tokens.
    """

    sources: DataFrame
    domains: list[float]
    error: float
    miss: float
    move: float


def train_domain_classifier(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000, seed: int = 0
) -> DomainClassifier:
    """Train a ``domain`` classifier on up to roughly ``max_training_rows`` labelled documents."""
    sample = stratified_sample(
        labels.select("doc_id", "domain").distinct(), "domain", max_training_rows, seed
    )
    sample = store(sample)
    domain_sizes = sorted(
        sample.groupBy("domain").agg(F.sum("weight"), F.count("*")).collect()
    )
    domains = tuple(domain for domain, _, _ in domain_sizes)
    examples = docs.select("doc_id", "text").join(
        broadcast_if_small(sample, sum(num_rows for _, _, num_rows in domain_sizes)),
        "doc_id",
    )
    words = examples.select(
        "domain", explode(extract_matches("text", WORD_PATTERN)).alias("word")
    )
    domain_counts = array(*(count_if(col("domain") == domain) for domain in domains))
    feature_counts = words.groupBy(_hash_word_suffix("word").alias("feature")).agg(
        domain_counts.cast("array<long>").alias("counts")
    )
    feature_counts = store(feature_counts)
    vocab_size, *totals = feature_counts.agg(
        F.count("*"), *(F.sum(col("counts")[k]) for k in range(len(domains)))
    ).first()
    log_likelihoods = (
        log((col("counts")[k] + 1) / ((total or 0) + vocab_size)).alias(f"weight_{k}")
        for k, total in enumerate(totals)
    )
    log_priors = tuple(math.log(num_docs) for _, num_docs, _ in domain_sizes)
    return DomainClassifier(
        domains, log_priors, feature_counts.select("feature", *log_likelihoods)
    )


def compute_domain_posteriors(
    docs: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Materialize the ``source``, ``n_tokens`` and ``posteriors`` map for each distinct row.

    Words are strongly correlated, so the mean log-likelihood is scaled by the square root of the
    word count. A null or empty text has zero tokens, and its posterior equals the prior.
    """
    tokenized = docs.select(
        "doc_id",
        _hash_text_and_source(),
        "source",
        extract_matches("text", WORD_PATTERN).alias("words"),
    )
    with_length = tokenized.withColumn("length", size("words"))
    words = with_length.select(
        *_KEY, "source", "length", explode_outer("words").alias("word")
    )
    weighted = words.join(
        broadcast(classifier.weights),
        _hash_word_suffix("word") == col("feature"),
        "left",
    )
    logits = [
        coalesce(avg(f"weight_{k}"), lit(0.0)) * sqrt(F.max("length")) + log_prior
        for k, log_prior in enumerate(classifier.log_priors)
    ]
    scored = weighted.groupBy(*_KEY, "source").agg(
        F.count("word").alias("n_tokens"),
        array(*logits).cast("array<double>").alias("scores"),
    )
    odds = transform("scores", lambda score: exp(score - array_max("scores")))
    total = aggregate("odds", lit(0.0), lambda acc, value: acc + value)
    posteriors = map_from_arrays(
        lit(list(classifier.domains)).cast("array<string>"),
        transform("odds", lambda value: value / total),
    )
    columns = (*_KEY, "source", "n_tokens", posteriors.alias("posteriors"))
    return store(scored.withColumn("odds", odds).select(*columns))


def compute_tempered_weights(
    tokens: Mapping[str, float], power: float
) -> dict[str, float]:
    """Normalize ``tokens ** power`` into weights. A power below 1 upweights small groups."""
    total = sum(count**power for count in tokens.values())
    return (
        {name: count**power / total for name, count in tokens.items()} if total else {}
    )


def estimate_domain_tokens(posteriors: DataFrame) -> dict[str, float]:
    """Return expected tokens per domain from the output of :func:`compute_domain_posteriors`."""
    shares = posteriors.select(
        "n_tokens", explode("posteriors").alias("domain", "share")
    )
    return dict(
        sorted(shares.groupBy("domain").agg(expr("sum(n_tokens * share)")).collect())
    )


def compute_tempered_source_weights(posteriors: DataFrame, power: float) -> DataFrame:
    """Return a tempered ``weight`` per ``source`` with tokens, preserving their combined share."""
    sources = store(posteriors.groupBy("source").agg(F.sum("n_tokens").alias("tokens")))
    total_tokens = sources.agg(F.sum("tokens")).first()[0]
    valid_sources = sources.dropna().filter("tokens > 0")
    tempered = F.pow("tokens", float(power))
    valid_tokens, tempered_total = valid_sources.agg(
        F.sum("tokens"), F.sum(tempered)
    ).first()
    scale = valid_tokens / total_tokens / tempered_total if valid_tokens else 0.0
    return valid_sources.select("source", (tempered * scale).alias("weight"))


def fit_sampling_rates(
    posteriors: DataFrame,
    domain_weights: Mapping[str, float],
    source_weights: DataFrame | Mapping[str, float] | None = None,
    budget: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_steps: int = 50,
    seed: int = 0,
) -> Mixture:
    """Fit a ``rate`` between 0 and ``max_rate`` for each row, and sample its number of ``copies``.

    Weights are fractions of the token ``budget``, which defaults to the corpus size. Each squared
    error is divided by the tokens available for its target, which bounds the curvature and gives a
    safe step size. Momentum increases while the loss decreases. Fitting stops early when the totals
    stop changing, or when each is within ``tolerance`` of its target, relative to its available
    tokens. Infeasible targets are approached as closely as the bounds allow; check ``expected`` in
    the result. A ``source_weights`` DataFrame must have one row per ``source`` with its ``weight``.
    """
    spark = posteriors.sparkSession
    if not isinstance(source_weights, DataFrame):
        weight_rows = [
            (name, float(weight)) for name, weight in (source_weights or {}).items()
        ]
        source_weights = spark.createDataFrame(
            weight_rows, "source string, weight double"
        )
    min_source_weight = source_weights.agg(F.min("weight")).first()[0]
    if any(weight < 0 for weight in (*domain_weights.values(), min_source_weight or 0)):
        raise ValueError("weights must not be negative")
    shares = {
        f"share_{k}": _get_domain_posterior(name)
        for k, name in enumerate(domain_weights)
    }
    token_sums = (
        F.sum(col("n_tokens") * share) for share in (lit(1.0), *shares.values())
    )
    total_tokens, *domain_tokens = (
        total or 0.0 for total in posteriors.agg(*token_sums).first()
    )
    budget = total_tokens if budget is None else budget
    targets = [budget * weight for weight in domain_weights.values()]
    initial_rate = min(budget / total_tokens, max_rate) if total_tokens else 1
    step_size = 1 / max(1, bool(domain_weights) + (min_source_weight is not None))

    def compute_loss(totals: _TokenTotals) -> float:
        per_domain = zip(targets, totals.domains, domain_tokens)
        return totals.error + sum(
            (target - expected) ** 2 / n for target, expected, n in per_domain if n
        )

    def all_close(left: Sequence[float], right: Sequence[float], tol: float) -> bool:
        return all(abs(a - b) <= tol * n for a, b, n in zip(left, right, domain_tokens))

    source_targets = source_weights.select(
        "source", (col("weight") * float(budget)).alias("target")
    )
    rate_columns = dict.fromkeys(["rate", "previous"], lit(float(initial_rate)))
    rate_state = IterationState(spark)
    steps_since_restart = 0
    rates = rate_state.advance(
        lookup_join(posteriors, source_targets, ["source"]).withColumns(
            shares | rate_columns
        )
    )
    # Retain the totals of every step since the last checkpoint, as the rates still depend on them.
    totals_states = cycle(
        [IterationState(spark) for _ in range(_STEPS_PER_CHECKPOINT + 1)]
    )
    previous = current = _compute_token_totals(rates, shares, next(totals_states))
    for step in range(max_steps):
        if step and step % _STEPS_PER_CHECKPOINT == 0:
            rates = rate_state.advance(rates)
        momentum = steps_since_restart / (steps_since_restart + 3)
        lookahead = [
            curr + momentum * (curr - prev)
            for curr, prev in zip(current.domains, previous.domains)
        ]
        domain_updates = {
            share: step_size * (target - expected) / tokens
            for share, target, expected, tokens in zip(
                shares, targets, lookahead, domain_tokens
            )
            if tokens
        }
        residual = expr(f"target - expected - {momentum}D * (expected - before)")
        source_updates = current.sources.select(
            "source", try_divide(step_size * residual, "supply").alias("pull")
        )
        rates = _update_rates(
            lookup_join(rates, source_updates, ["source"]),
            domain_updates,
            momentum,
            max_rate,
        )
        previous, current = current, _compute_token_totals(
            rates, shares, next(totals_states)
        )
        if current.miss <= tolerance and all_close(current.domains, targets, tolerance):
            break
        if current.move <= tolerance / 10 and all_close(
            current.domains, previous.domains, tolerance / 10
        ):
            break
        steps_since_restart = (
            steps_since_restart + 1
            if compute_loss(current) < compute_loss(previous)
            else 0
        )

    copies = floor(col("rate") + deterministic_uniform(seed, *_KEY)).cast("int")
    # Checkpoint so that filter pushdown cannot duplicate the step expressions exponentially.
    final_rates = rate_state.advance(
        rates.drop(*shares, "previous", "target").withColumn("copies", copies)
    )
    keys = [("domain", name) for name in domain_weights]
    sources = current.sources.drop("before")
    return Mixture(
        final_rates, dict(zip(keys, targets)), dict(zip(keys, current.domains)), sources
    )


def resample_documents(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Repeat or drop each row of ``docs``, unmodified, according to its ``copies`` in ``rates``."""
    overrides = store(
        rates.filter("copies != 1").select(struct(*_KEY).alias("key"), "copies")
    )
    keyed = docs.select(
        struct("*").alias("row"), struct("doc_id", _hash_text_and_source()).alias("key")
    )
    joined = keyed.join(broadcast_if_small(overrides, overrides.count()), "key", "left")
    repeats = array_repeat(lit(0), coalesce("copies", lit(1)))
    return joined.select("row", explode(repeats)).select("row.*")


def _hash_word_suffix(word_col: str) -> Column:
    return when(
        col(word_col).isNotNull(), pmod(F.hash(F.right(word_col, lit(4))), NUM_FEATURES)
    )


def _hash_text_and_source() -> Column:
    return xxhash64("text", col("source").isNull(), "source").alias("digest")


def _get_domain_posterior(domain: str) -> Column:
    return coalesce(try_element_at("posteriors", lit(domain)), lit(0.0))


def _update_rates(
    rates: DataFrame,
    domain_updates: Mapping[str, float],
    momentum: float,
    max_rate: float,
) -> DataFrame:
    """Apply momentum, source (``pull``) and posterior-weighted domain updates, then clip rates."""
    deltas = [f"(rate - previous) * {momentum}D", "coalesce(pull, 0D)"]
    deltas += [f"{share} * {update}D" for share, update in domain_updates.items()]
    new_rate = expr(f"least(greatest(rate + {' + '.join(deltas)}, 0D), {max_rate}D)")
    return rates.withColumns({"rate": new_rate, "previous": col("rate")}).drop("pull")


def _compute_token_totals(
    rates: DataFrame, share_cols: Collection[str], state: IterationState
) -> _TokenTotals:
    """Materialize source totals at the current rates, observing domain totals in the same pass."""
    factors = {"supply": "1D", "expected": "rate", "before": "previous"}
    factors |= {share: f"rate * {share}" for share in share_cols}
    sources = rates.groupBy("source", "target").agg(
        *(
            expr(f"sum(n_tokens * {factor})").alias(name)
            for name, factor in factors.items()
        )
    )
    abs_error = F.abs(col("target") - col("expected"))
    abs_change = when(col("target").isNotNull(), F.abs(col("expected") - col("before")))
    observation = Observation()
    observed = sources.observe(
        observation,
        F.sum(try_divide(abs_error * abs_error, "supply")).alias("error"),
        F.max(try_divide(abs_error, "supply")).alias("miss"),
        F.max(try_divide(abs_change, "supply")).alias("move"),
        *(F.sum(share).alias(share) for share in share_cols),
    )
    with default_settings(rates.sparkSession, SHUFFLE_CLEANUP_SETTINGS):
        source_totals = state.advance(observed.drop(*share_cols))
    metrics = {name: value or 0.0 for name, value in observation.get.items()}
    domain_totals = [metrics[share] for share in share_cols]
    return _TokenTotals(
        source_totals, domain_totals, metrics["error"], metrics["miss"], metrics["move"]
    )
