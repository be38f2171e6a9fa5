"""Tests for quality metrics and adaptive thresholds per language and source."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from orderloom.llm.quality import (
    RELATIVE_ERROR,
    QualityRules,
    assess_quality,
    filter_quality,
    fit_thresholds,
    sketch_signals,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_numbered_documents,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_sorted_rows

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(3)}
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab#😀\x01    \n\r\t", k=n)) for n in range(0, 400, 5)]
    texts += [None, "", "a", "a a a", "a a a a", "x\n \nx\n \nx\r\n", "so " * 100_000]
    texts += [
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}",
        generate_text(3, 60_000) + generate_text(3, 9),
    ]
    result = assess_quality(
        with_conflicting_columns(make_numbered_documents(spark, texts))
    )
    assert to_sorted_rows(result, "doc_id", *METRIC_COLUMNS) == [
        (n, *compute_reference_metrics(t)) for n, t in enumerate(texts)
    ]
    assert result.filter("base_failed AND kept").isEmpty()
    assert not uses_python_udf(result)


def test_thresholds_adapt_to_language_and_source(spark):
    long_words = generate_text(0, 100, longest=24)
    rows = [(n, generate_text(n, 100), "en", "web") for n in range(100, 400)]
    rows += [
        (n, generate_text(n, 100, longest=24), "de", "news") for n in range(400, 460)
    ]
    rows += [
        (n, generate_text(n, 100).replace("a", "#"), "en", None)
        for n in range(500, 560)
    ]
    rows += [(1, long_words, "en", "web"), (2, long_words, "de", "news")]
    rows += [(3, long_words, "de", "tiny source"), (4, long_words, None, None)]
    rows += [
        (5, generate_text(0, 100).replace("a", "#"), "en", "web"),
        (6, generate_text(0, 100).upper()),
    ]
    rows_by_id = collect_by_id(assess_quality(documents(spark, rows)))
    failed_signals = {
        n: row.failed_signals for n, row in rows_by_id.items() if not row.kept
    }
    assert failed_signals == {
        1: ["word_length"],
        4: ["word_length"],
        5: ["symbols"],
        6: ["capitals"],
    }


def test_merged_sketches_estimate_quartiles_within_error_bound(spark):
    texts = [generate_text(n, 20, longest=3 + n) for n in range(101)]
    docs = make_numbered_documents(spark, texts)
    sketches = [
        sketch_signals(docs.filter(col("doc_id") % 2 == parity)) for parity in (0, 1)
    ]
    bounds = (
        fit_thresholds(sketches[0].union(sketches[1]), QualityRules(fence=0))
        .first()
        .bounds["word_length"]
    )
    exact_quartiles = np.quantile(
        [compute_reference_metrics(text)[1] / 20 for text in texts], [0.25, 0.75]
    )
    assert tuple(bounds) == pytest.approx(exact_quartiles, rel=RELATIVE_ERROR)


def test_filter_preserves_columns_and_valid_rows_with_duplicate_or_null_ids(spark):
    valid_rows = [
        (1, generate_text(1, 80)),
        (1, generate_text(1, 80)),
        (None, generate_text(2, 80), None, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*valid_rows, (1, "short"), (2, None)])
    )
    filtered_df = filter_quality(docs, fit_thresholds(sketch_signals(docs)))
    assert filtered_df.columns == docs.columns
    assert to_sorted_rows(filtered_df, "doc_id") == [(None,), (1,), (1,)]


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(documents(spark, [])).isEmpty()
