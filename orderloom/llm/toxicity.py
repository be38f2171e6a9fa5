"""Toxicity scoring with weak supervision.

1. Labelling functions (lexicons and patterns) vote on every document. If labels are provided,
   additional lexicons are mined from the words and stems that indicate toxicity, in any language.
2. A label model estimates the accuracies and correlations of the labelling functions from the
   corpus-wide vote pattern counts, and converts each document's votes into a posterior label.
3. A logistic regression is trained on those posteriors. Its features also include terms outside
   the lexicons and match density, so a single match does not give a long text a high score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    lit,
    log,
    lower,
    substring,
)

from orderloom.llm.batches import apply_batch_udf
from orderloom.llm.columns import TERM_PATTERN, extract_matches
from orderloom.llm.label_model import LabelModel, fit_label_model, sigmoid
from orderloom.llm.tables import stratified_sample, store, materialize_sample_texts
from orderloom.llm.voters import (
    LEXICONS,
    PATTERNS,
    LabellingFunctions,
    find_terms,
    to_search_key,
)
from orderloom.operators.joins import lookup_join

# The label model takes one count per vote pattern, so this bounds its input size.
MAX_VOTERS = 18
STEM_LENGTHS = range(3, 8)
# Minimum lift in toxic texts and minimum log-likelihood ratio for a term to be indicative.
MIN_LIFT = 10.0
MIN_EVIDENCE = 8.0

_DENSITY_SCALE = 10.0
_UNTRAINED_LOGIT = -3.0
_REGULARIZATION_STRENGTH = 1.0
_GRADIENT_STEPS = 500


@dataclass(frozen=True)
class FeatureExtractor:
    """Extracts a binary presence feature per term, followed by a density feature per term group."""

    groups: Sequence[Sequence[str]]

    @property
    def size(self) -> int:
        return len(self._group_of_term()) + len(self.groups)

    def extract(self, texts: pa.Array) -> pa.MapArray:
        term_to_group = self._group_of_term()
        density_indices = [
            len(term_to_group) + group for group in term_to_group.values()
        ]
        rows = []
        for matches, word_count in find_terms(texts, list(term_to_group)):
            group_counts = Counter(
                density_indices[term_index] for term_index in matches
            )
            density = {
                g: np.log1p(_DENSITY_SCALE * n / np.sqrt(word_count))
                for g, n in group_counts.items()
            }
            rows.append(sorted((dict.fromkeys(matches, 1.0) | density).items()))
        return pa.array(rows, pa.map_(pa.int32(), pa.float64()))

    def _group_of_term(self) -> dict[str, int]:
        term_to_group: dict[str, int] = {}
        for group, terms in enumerate(self.groups):
            for term in terms:
                term_to_group.setdefault(term, group)
        return term_to_group


@dataclass(frozen=True)
class ToxicityModel:
    """Trained classifier, with its labelling functions and label model retained for inspection."""

    voters: LabellingFunctions
    label_model: LabelModel
    features: FeatureExtractor
    weights: np.ndarray

    def score(self, texts: pa.Array) -> pa.Array:
        logits = _SparseDesignMatrix(
            self.features.extract(texts), self.features.size
        ).logits(self.weights)
        return pa.array(sigmoid(logits).round(6))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: LabellingFunctions = LabellingFunctions(LEXICONS, PATTERNS),
    num_mined_lexicons: int = 7,
    max_training_rows: int = 16_000,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the texts in ``docs`` and optional ``labels`` (``doc_id``, ``toxic``).

    Votes are counted over all documents. Term mining and classifier training use samples capped at
    roughly ``max_training_rows``. Null labels, conflicting labels and labels with no matching
    document are ignored. If ``docs`` is empty, the model gives every text a low score.
    """
    if len(voters.names) + num_mined_lexicons > MAX_VOTERS:
        raise ValueError(f"at most {MAX_VOTERS} voters are supported")
    spark = docs.sparkSession
    if labels is None:
        labels = docs.select("doc_id", lit(0).alias("toxic")).limit(0)
    labels_by_doc = labels.filter(col("toxic").isin(0, 1)).groupBy("doc_id")
    valid_labels_df = store(
        labels_by_doc.agg(avg("toxic").alias("belief")).filter(col("belief").isin(0, 1))
    )

    examples_df = materialize_sample_texts(
        stratified_sample(valid_labels_df, "belief", max_training_rows, seed), docs
    )
    voters = _add_mined_lexicons(
        voters, _mine_indicative_terms(examples_df), num_mined_lexicons
    )
    votes_df = store(
        docs.select(
            "doc_id", apply_batch_udf(voters.vote, "text", "long").alias("votes")
        )
    )
    pattern_counts = (
        lookup_join(votes_df, valid_labels_df, ["doc_id"])
        .groupBy("votes", "belief")
        .count()
        .toArrow()
    )
    pattern_counts = pattern_counts.sort_by(
        [("votes", "ascending"), ("belief", "ascending")]
    )
    patterns, known_labels, counts = (
        column.to_numpy() for column in pattern_counts.columns
    )
    label_model = fit_label_model(_unpack_votes(patterns, voters), counts, known_labels)

    patterns = np.unique(patterns)
    posteriors = {
        "votes": patterns,
        "belief": label_model.posterior(_unpack_votes(patterns, voters)),
    }
    weak_labels_df = votes_df.join(
        broadcast(spark.createDataFrame(pa.table(posteriors))), "votes"
    )
    weak_labels_df = weak_labels_df.select(
        "doc_id", "belief", (col("belief") >= 0.5).alias("is_likely")
    )
    examples_df = materialize_sample_texts(
        stratified_sample(weak_labels_df, "is_likely", max_training_rows, seed + 1),
        docs,
    )
    extractor = FeatureExtractor(
        [*voters.lexicons.values(), _mine_indicative_terms(examples_df)]
    )
    features_col = apply_batch_udf(extractor.extract, "text", "map<int,double>").alias(
        "values"
    )
    training_table = (
        examples_df.select("doc_id", "belief", "weight", features_col)
        .toArrow()
        .sort_by("doc_id")
    )
    return ToxicityModel(
        voters, label_model, extractor, _fit_logistic(training_table, extractor.size)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, based only on its full text.

    Null and empty texts score the same as any text with no matches. Null and duplicate ids are
    preserved, and other columns are ignored. Empty input produces an empty DataFrame.
    """
    return docs.select(
        "doc_id", apply_batch_udf(model.score, "text", "double").alias("score")
    )


def _unpack_votes(patterns: np.ndarray, voters: LabellingFunctions) -> np.ndarray:
    return (patterns[:, None] >> np.arange(len(voters.names)) & 1).astype(bool)


def _mine_indicative_terms(examples_df: DataFrame) -> list[str]:
    """Return words and stems associated with high ``belief``, by descending log-likelihood ratio.

    Words are deduplicated per text, so a stem's count grows with distinct words, not with repeats.
    """
    words = array_distinct(extract_matches(lower("text"), TERM_PATTERN))
    tokenized_df = examples_df.select("belief", words.alias("words"))
    toxic_words, total_words = tokenized_df.selectExpr(
        "sum(belief * size(words))", "sum(size(words))"
    ).first()
    if not toxic_words or toxic_words >= total_words:
        return []

    def get_candidate_terms(word: Column) -> Column:
        stems = (
            concat(substring(word, 1, length), lit("*")) for length in STEM_LENGTHS
        )
        max_stems = greatest(F.length(word) - STEM_LENGTHS[0] + 1, lit(0))
        return F.slice(array(word, *stems), 1, 1 + max_stems)

    term_counts_df = (
        tokenized_df.select("belief", explode("words").alias("word"))
        .groupBy("word")
        .agg(F.sum("belief").alias("toxic"), count("*").alias("all"))
        .withColumn("term", explode(get_candidate_terms(col("word"))))
        .groupBy("term")
        .agg(F.round(F.sum("toxic"), 6).alias("toxic"), F.sum("all").alias("all"))
    )
    toxic_count = col("toxic")
    non_toxic_count = col("all") - col("toxic")
    base_rate = toxic_words / total_words
    log_likelihood_ratio = sum(
        coalesce(observed * log(observed / (expected_rate * col("all"))), lit(0.0))
        for observed, expected_rate in (
            (toxic_count, base_rate),
            (non_toxic_count, 1 - base_rate),
        )
    )
    lift = toxic_count / (non_toxic_count + 0.5) * (1 - base_rate) / base_rate
    indicative_df = term_counts_df.filter(
        (lift >= MIN_LIFT) & (log_likelihood_ratio >= MIN_EVIDENCE)
    )
    return [
        row.term
        for row in indicative_df.orderBy(log_likelihood_ratio.desc(), "term").collect()
    ]


def _add_mined_lexicons(
    voters: LabellingFunctions, terms: Sequence[str], num_lexicons: int
) -> LabellingFunctions:
    """Assign ``terms`` round-robin to new lexicons, skipping any that overlap an included term."""
    existing_terms = [term for lexicon in voters.lexicons.values() for term in lexicon]
    prefix_lengths = {len(to_search_key(term)) for term in existing_terms} | {
        1 + n for n in STEM_LENGTHS
    }
    seen_keys, seen_prefixes = set(), set()

    def get_prefixes(key: str) -> set[str]:
        first_word = key[: key.find(" ", 1) + 1] or key
        return {key, first_word, *(key[:length] for length in prefix_lengths)}

    def register_key(key: str) -> None:
        seen_keys.add(key)
        seen_prefixes.update(get_prefixes(key))

    for term in existing_terms:
        register_key(to_search_key(term))
    new_terms = []
    for term in terms:
        key = to_search_key(term)
        if key not in seen_prefixes and seen_keys.isdisjoint(get_prefixes(key)):
            register_key(key)
            new_terms.append(term)
    mined_lexicons = {
        f"mined_{n}": new_terms[n::num_lexicons]
        for n in range(min(num_lexicons, len(new_terms)))
    }
    return LabellingFunctions({**voters.lexicons, **mined_lexicons}, voters.patterns)


class _SparseDesignMatrix:
    """Sparse feature matrix in coordinate (COO) format, with a trailing intercept column."""

    def __init__(self, features: pa.MapArray, size: int):
        self.count = len(features)
        row_indices = np.arange(len(features))
        self.rows = np.append(
            np.repeat(row_indices, np.diff(features.offsets)), row_indices
        )
        self.columns = np.append(features.keys, np.full(self.count, size))
        self.values = np.append(features.items, np.ones(self.count))

    def logits(self, weights: np.ndarray) -> np.ndarray:
        weighted_values = self.values * weights[self.columns]
        return _UNTRAINED_LOGIT + np.bincount(self.rows, weighted_values, self.count)

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * row_weights[self.rows])


def _fit_logistic(examples: pa.Table, size: int) -> np.ndarray:
    """Minimise weighted cross-entropy against soft labels using accelerated gradient descent."""
    weights = lookahead = np.zeros(size + 1)
    if not len(examples):
        return weights
    design_matrix = _SparseDesignMatrix(examples["values"].combine_chunks(), size)
    soft_labels = examples["belief"].to_numpy()
    sample_weights = examples["weight"].to_numpy()
    sample_weights = sample_weights / sample_weights.mean()
    curvature = (
        design_matrix.column_sums(
            sample_weights * np.bincount(design_matrix.rows, design_matrix.values)
        )
        / 4
    )
    for step in range(_GRADIENT_STEPS):
        errors = sample_weights * (
            sigmoid(design_matrix.logits(lookahead)) - soft_labels
        )
        gradient = (
            design_matrix.column_sums(errors) + _REGULARIZATION_STRENGTH * lookahead
        )
        previous_weights = weights
        weights = lookahead - gradient / (curvature + _REGULARIZATION_STRENGTH)
        lookahead = weights + step / (step + 3) * (weights - previous_weights)
    return weights
