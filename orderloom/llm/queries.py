"""Queries that run each corpus operator on its full table with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    to_json,
    transform,
    transform_values,
    when,
)

from orderloom.llm import bpe, mixing, pii
from orderloom.llm.bpe_vocabulary import Vocabulary, get_tokenizer_path
from orderloom.llm.embedding_dedup import cluster_similar_vectors
from orderloom.llm.language import identify_languages, train_language_model
from orderloom.llm.minhash import MinHashConfig, find_near_duplicate_groups
from orderloom.llm.quality import assess_quality
from orderloom.llm.sharding import assign_shards
from orderloom.llm.tables import read_corpus
from orderloom.llm.token_shards import write_token_shards
from orderloom.llm.toxicity import score_toxicity, train_toxicity_model
from orderloom.scratch import new_scratch_folder

WORD_VOCABULARY_FILE = "word_bpe_49k.json"
BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
NUM_SHARDS = 24
RECORD_OVERHEAD = 8
LOW_QUALITY = "low_quality"
LOW_QUALITY_WEIGHT = 0.03
MIXING_POWER = 0.7


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes its language and source thresholds."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assessed_df = assess_quality(read_corpus(spark, sf_dir))
    return assessed_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_signals"
    )


def mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copies in the standard mixture."""
    rates_df = fit_standard_mixture(
        read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "labels")
    ).rates
    posteriors = to_json(transform_values("posteriors", lambda _, p: F.round(p, 6)))
    rate = F.round("rate", 6).alias("rate")
    return rates_df.select(
        "doc_id", "source", "n_tokens", posteriors.alias("posteriors"), rate, "copies"
    )


def fit_standard_mixture(docs: DataFrame, labels: DataFrame) -> mixing.Mixture:
    """Fit a mixture that caps low-quality text and upsamples small languages and sources.

    Domains are learned from ``labels``: one for low-quality text and one per language for good text.
    """
    labelled_df = labels.select("doc_id", "quality").join(
        docs.select("doc_id", "lang"), "doc_id"
    )
    quality = col("quality")
    domain = when(quality == 0, LOW_QUALITY).when(quality == 1, col("lang"))
    classifier = mixing.train_domain_classifier(
        docs, labelled_df.withColumn("domain", domain)
    )
    posteriors_df = mixing.compute_domain_posteriors(docs, classifier)
    domain_tokens = mixing.estimate_domain_tokens(posteriors_df)
    total_tokens = sum(domain_tokens.values()) or 1
    low_quality_weight = min(
        LOW_QUALITY_WEIGHT, domain_tokens.pop(LOW_QUALITY, 0) / total_tokens
    )
    lang_weights = mixing.compute_tempered_weights(domain_tokens, MIXING_POWER)
    weights = {LOW_QUALITY: low_quality_weight} | {
        name: (1 - low_quality_weight) * w for name, w in lang_weights.items()
    }
    return mixing.fit_sampling_rates(
        posteriors_df,
        weights,
        mixing.compute_tempered_source_weights(posteriors_df, MIXING_POWER),
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. The third marked ``held_out`` is excluded from training."""
    docs = read_corpus(spark, sf_dir)
    is_held_out = _assign_fold(3) == 1
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def training_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token shards to shared scratch storage; return one row per sequence."""
    output_dir = new_scratch_folder(spark, "token_shards")
    return write_token_shards(
        read_corpus(spark, sf_dir), output_dir.path, get_tokenizer_path(BYTE_RANKS_FILE)
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts and spans of each document's PII and the terms that disclose it."""

    def filter_spans(*kind_names: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kind_names))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    kinds = [kind.name for kind in pii.BASE_KINDS]
    return pii.sanitise(read_corpus(spark, sf_dir)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def interleaved_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards balanced by row count and source mix."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    metadata_df = read_corpus(spark, sf_dir).select(
        "doc_id",
        "source",
        (length(text_bytes).cast("long") + RECORD_OVERHEAD).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    balance_strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded_df = assign_shards(metadata_df, NUM_SHARDS)
    return sharded_df.select(
        "doc_id", "size", "text_crc32", balance_strategy, "shard", "slot", grown_shard
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    return encode_and_decode(read_corpus(spark, sf_dir)).drop("token_ids")


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """Encode each text with the word vocabulary; return ``token_ids`` and round-trip checksums."""
    vocabulary = Vocabulary.load(get_tokenizer_path(WORD_VOCABULARY_FILE))
    return bpe.encode(docs, vocabulary, round_trip=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity. Training excludes labels for the fifth marked ``held_out``."""
    docs = read_corpus(spark, sf_dir)
    is_held_out = _assign_fold(5) == 0
    model = train_toxicity_model(
        docs, read_corpus(spark, sf_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scores_df = score_toxicity(docs, model)
    return scores_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's same-label matches (cosine threshold 0.98) and connected component."""
    return cluster_similar_vectors(read_corpus(spark, sf_dir, "embeddings"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component (Jaccard threshold 0.8, four-word shingles)."""
    return find_near_duplicate_groups(
        read_corpus(spark, sf_dir), MinHashConfig(shingle_words=4)
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
