"""Language identification with string kernels.

The similarity of two texts is the number of character n-grams (n = 1 to 3) they share, normalized
to 1 for identical texts: a blended-spectrum presence kernel (Ionescu et al., EMNLP 2014). One kernel
ridge regression per language is fitted on a small basis of landmark texts (the Nystrom method).
Tasks accumulate the normal equations, leaving a linear system with one equation per landmark.
Scoring takes two matrix products per batch of texts and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, length, lit, row_number, struct, xxhash64

from orderloom.llm.batches import apply_batch_udf, sorted_distinct
from orderloom.llm.tables import stratified_sample, store

UNDETERMINED = "und"
# Longer texts are still used for training, but become landmarks only if short ones run out.
LANDMARK_CHARS = 20_000

_SPACE_CODE_POINT = ord(" ")
_CODE_POINT_BITS = np.uint64(21)
_TEXT_BATCH_SIZE = 256
_NGRAM_BATCH_SIZE = 8192
_TRAINING_TASKS = 8


def extract_ngrams(text: str) -> np.ndarray:
    """Return the sorted distinct n-grams of the full text, each packed losslessly into an integer.

    Case is ignored, and each run of ASCII digits, punctuation and whitespace becomes one space.
    """
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_separator = (code_points < ord("a")) | (
        (code_points > ord("z")) & (code_points < 128)
    )
    is_repeated_separator = np.append(False, is_separator[1:] & is_separator[:-1])
    code_points = np.where(is_separator, _SPACE_CODE_POINT, code_points)[
        ~is_repeated_separator
    ].astype(np.uint64)
    bigrams = code_points[:-1] << _CODE_POINT_BITS | code_points[1:]
    trigrams = sorted_distinct(bigrams[:-1] << _CODE_POINT_BITS | code_points[2:])
    bigrams = sorted_distinct(np.append(trigrams >> _CODE_POINT_BITS, bigrams[-1:]))
    unigrams = sorted_distinct(bigrams >> _CODE_POINT_BITS)
    return np.concatenate([unigrams[unigrams != _SPACE_CODE_POINT], bigrams, trigrams])


class Landmarks:
    """The model's basis texts, stored as a bit-packed n-gram by landmark presence matrix."""

    def __init__(self, ngram_sets: Sequence[np.ndarray]):
        self.grams = sorted_distinct(np.concatenate(ngram_sets))
        self.sizes = np.array([len(ngrams) for ngrams in ngram_sets])
        self.bits = np.zeros(
            (len(self.grams), (len(ngram_sets) + 7) // 8), dtype=np.uint8
        )
        for index, ngrams in enumerate(ngram_sets):
            self.bits[np.searchsorted(self.grams, ngrams), index // 8] |= (
                128 >> index % 8
            )

    def kernel(self, texts: Sequence[str]) -> np.ndarray:
        """Return the similarity matrix between ``texts`` and the landmarks."""
        ngram_sets = [extract_ngrams(text) for text in texts]
        sizes = np.array([len(ngrams) for ngrams in ngram_sets])
        ngrams = np.concatenate(ngram_sets)
        indices = np.searchsorted(self.grams, ngrams)
        is_known = self.grams.take(indices, mode="clip") == ngrams
        is_used = np.bincount(indices[is_known], minlength=len(self.grams)) > 0
        text_presence = np.zeros((len(texts), is_used.sum()), dtype=bool)
        rows = np.repeat(np.arange(len(texts)), sizes)
        text_presence[rows[is_known], np.cumsum(is_used)[indices[is_known]] - 1] = True
        bits = self.bits[is_used]
        shared_counts = np.zeros((len(texts), len(self.sizes)))
        for start in range(0, len(bits), _NGRAM_BATCH_SIZE):
            chunk = slice(start, start + _NGRAM_BATCH_SIZE)
            landmark_presence = np.unpackbits(
                bits[chunk], axis=1, count=len(self.sizes)
            )
            shared_counts += text_presence[:, chunk].astype(
                np.float32
            ) @ landmark_presence.astype(np.float32)
        return shared_counts / np.sqrt(np.maximum(np.outer(sizes, self.sizes), 1))


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``coefficients`` has a row per landmark and a column per language."""

    languages: tuple[str, ...] = ()
    landmarks: Landmarks | None = None
    coefficients: np.ndarray | None = None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's top-scoring language and its regression score, clipped to [0, 1]."""
        best_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        for start in range(0, len(texts) if self.languages else 0, _TEXT_BATCH_SIZE):
            chunk = enumerate(texts.slice(start, _TEXT_BATCH_SIZE).to_pylist(), start)
            valid_texts = {
                row: text for row, text in chunk if any(map(str.isalpha, text or ""))
            }
            if valid_texts:
                raw_scores = (
                    self.landmarks.kernel(list(valid_texts.values()))
                    @ self.coefficients
                )
                raw_scores = raw_scores.round(6)
                best_indices[list(valid_texts)] = raw_scores.argmax(axis=1)
                scores[list(valid_texts)] = raw_scores.max(axis=1).clip(0, 1)
        predicted_langs = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays(
            [predicted_langs, scores], ["lang_pred", "score"]
        )


def train_language_model(
    docs: DataFrame,
    landmarks: int = 256,
    ridge: float = 0.01,
    max_training_rows: int = 20_000,
    seed: int = 0,
) -> LanguageModel:
    """Train a ``lang`` classifier on the full text of up to about ``max_training_rows`` documents.

    Rows with a null language or no letters are skipped. If no rows remain, the model has no
    languages and predicts ``und`` for every text.
    """
    sample = stratified_sample(
        docs.select("doc_id", "text", "lang"), "lang", max_training_rows, seed
    )
    sample = store(sample.filter(col("text").rlike(r"\p{L}")).select("text", "lang"))
    text_hash = xxhash64(lit(seed), "text")
    lang_window = Window.partitionBy("lang").orderBy(
        length("text") > LANDMARK_CHARS, text_hash
    )
    ranked = sample.withColumn("turn", row_number().over(lang_window)).filter(
        col("turn") <= landmarks
    )
    landmark_rows = ranked.orderBy("turn", "lang").take(landmarks)
    if not landmark_rows:
        return LanguageModel()
    languages = tuple(
        sorted(row.lang for row in sample.select("lang").distinct().collect())
    )
    texts = sorted({row.text for row in landmark_rows})
    basis = Landmarks([extract_ngrams(text) for text in texts])

    def accumulate_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(basis.sizes), len(basis.sizes) + len(languages)))
        for batch in batches:
            for start in range(0, len(batch), _TEXT_BATCH_SIZE):
                chunk = batch.slice(start, _TEXT_BATCH_SIZE).to_pydict()
                kernel = basis.kernel(chunk["text"])
                sums += kernel.T @ np.hstack(
                    [kernel, np.equal.outer(chunk["lang"], languages)]
                )
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = sample.repartition(_TRAINING_TASKS).mapInArrow(
        accumulate_normal_equations, "sums binary"
    )
    sums = sum(
        np.frombuffer(row.sums).reshape(len(texts), -1)
        for row in partial_sums.collect()
    )
    gram_matrix, targets = np.hsplit(sums, [len(texts)])
    coefficients = np.linalg.lstsq(
        gram_matrix + ridge * basis.kernel(texts), targets, rcond=1e-12
    )[0]
    return LanguageModel(languages, basis, coefficients)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, based only on its full text.

    Text that is null or has no letters is labelled ``und`` with score 0. Text in an unknown script
    scores 0, and ties are broken alphabetically by language. Null and duplicate ids are preserved,
    and other columns are ignored. Empty input produces empty output.
    """
    return docs.select("doc_id", _predict_language(model)).select(
        "doc_id", "prediction.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in ``languages`` and scores at least ``min_score``.

    ``lang`` is set to the predicted language.
    """
    predicted_lang = col("prediction.lang_pred")
    score = col("prediction.score")
    allowed_langs = [
        lang for lang in model.languages if languages is None or lang in languages
    ]
    return (
        docs.select(struct("*").alias("row"), _predict_language(model))
        .filter(
            predicted_lang.isin(allowed_langs)
            & (predicted_lang != UNDETERMINED)
            & (score >= min_score)
        )
        .select(col("row").withField("lang", predicted_lang).alias("row"))
        .select("row.*")
    )


def _predict_language(model: LanguageModel) -> Column:
    return apply_batch_udf(
        model.predict, "text", "lang_pred string, score double"
    ).alias("prediction")
