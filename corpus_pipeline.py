"""Corpus pipeline: language identification, deduplication, PII redaction, mixing and tokenisation.

Each stage consumes the output of the previous one. All stages except the last preserve their input
columns, including extra ones. Empty input produces empty output, and texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from orderloom.llm.language import filter_by_language, train_language_model
from orderloom.llm.minhash import drop_near_duplicates
from orderloom.llm.mixing import resample_documents
from orderloom.llm.pii import sanitise_texts
from orderloom.llm.queries import encode_and_decode, fit_standard_mixture
from orderloom.llm.tables import read_corpus, store

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Reduce the Arrow batch size, unless the session already configures it.

    Each batch is buffered several times off-heap. The setting is not restored because stages are
    lazy and only execute when the caller writes the result.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the detected language and drop documents in unrecognised languages.

    The model is trained on labelled rows. Texts that are null, empty or have no letters are dropped.
    """
    _configure_arrow_batch_size(spark)
    return filter_by_language(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (0.8 similarity on five-word shingles).

    Duplicate rows are kept once. Rows with no id or no words never match and are retained.
    """
    _configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def sanitise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and the terms that disclose it. No rows are dropped, and nulls are preserved."""
    return sanitise_texts(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target domain and source weights.

    Rows with no words are sampled at the prior's rate. A null source has no target weight.
    """
    return resample_documents(
        docs, fit_standard_mixture(docs, read_corpus(spark, sf_dir, "labels")).rates
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, with checksums of the ids and of the decoded text.

    Null and empty texts produce no tokens. Duplicate rows are encoded individually.
    """
    _configure_arrow_batch_size(spark)
    return encode_and_decode(docs)


STAGES = [
    ("language_id", identify_language),
    ("minhash_near_dedup", remove_near_duplicates),
    ("pii", sanitise_personal_data),
    ("mixing", mix_sources),
    ("bpe", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
