"""Quality filtering with adaptive thresholds per language and source.

Typical word length and capital letter ratio differ between, say, German news and English forums.
Each signal is therefore summarised per language and source in a quantile sketch, and a document
is rejected if a signal falls far outside its own group's interquartile range.

The sketch is a DDSketch (Masson et al., VLDB 2019) stored as rows of logarithmic buckets. Sketches
merge by adding counts, so the result is independent of partitioning, a hot source is aggregated to
a few hundred rows before any shuffle, and sketches from separate crawls can simply be unioned.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    log,
    map_from_entries,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    try_element_at,
    when,
)

from orderloom.llm.columns import WORD_PATTERN, bind_once, extract_matches
from orderloom.llm.tables import store
from orderloom.operators.joins import lookup_join

GROUP_COLUMNS = ("lang", "source")
RELATIVE_ERROR = 0.01
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


@dataclass(frozen=True)
class QualitySignal:
    """The ratio ``count / per``. Differences below ``resolution`` are treated as noise."""

    name: str
    count: str
    per: str
    resolution: float
    can_be_too_low: bool = False


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.5, can_be_too_low=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.02),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.03),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.12),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.12),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the base rules and the per-group outlier thresholds.

    ``fence`` is the interquartile range (IQR) multiplier. A group with fewer than ``min_group``
    documents falls back to its language's merged sketch, then to the corpus-wide sketch.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 3.0
    min_group: int = 50


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each document's id, group, counts, ``base_failed``, ``kept`` and ``failed_signals``.

    Text is read once and never shuffled. Null or empty text has zero counts and fails the base
    rules. A null language or source forms its own group. Null and duplicate ids are preserved,
    thresholds are inclusive, and other columns are ignored. Empty input returns an empty result.
    """
    counts_df = store(
        docs.select(
            "doc_id", *GROUP_COLUMNS, compute_text_counts("text").alias("counts")
        )
    )
    assessed_df = _apply_quality_rules(
        counts_df, fit_thresholds(_build_sketches(counts_df), rules), rules
    )
    return assessed_df.select(
        "doc_id", *GROUP_COLUMNS, "counts.*", "base_failed", "kept", "failed_signals"
    )


def filter_quality(
    docs: DataFrame, thresholds_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the passing rows of ``docs`` unchanged. Groups without thresholds use only the base rules."""
    # A generator stops the optimizer from inlining the count expression into every filter predicate.
    counts = explode(array(compute_text_counts("text"))).alias("counts")
    counts_df = docs.select(struct("*").alias("row"), *GROUP_COLUMNS, counts)
    return (
        _apply_quality_rules(counts_df, thresholds_df, rules)
        .filter("kept")
        .select("row.*")
    )


def sketch_signals(docs: DataFrame) -> DataFrame:
    """Build a sketch per language, source and signal, as a ``documents`` count per ``bucket``."""
    return _build_sketches(
        docs.select(*GROUP_COLUMNS, compute_text_counts("text").alias("counts"))
    )


def fit_thresholds(
    sketches_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``bounds`` per language and source, mapping each signal to ``low`` and ``high``.

    ``sketches_df`` is the output of :func:`sketch_signals`, or a union of several such outputs.
    """
    sketches_df = store(sketches_df)
    group_quartiles_df = _estimate_quartiles(sketches_df, GROUP_COLUMNS, "own")
    lang_quartiles_df = _estimate_quartiles(sketches_df, ["lang"], "language")
    quartiles_df = lookup_join(
        group_quartiles_df, lang_quartiles_df, ["lang", "signal"], nulls_match=True
    )
    quartiles_df = lookup_join(
        quartiles_df, _estimate_quartiles(sketches_df, [], "corpus"), ["signal"]
    )
    quartiles = (
        when(col("own.documents") >= rules.min_group, col("own"))
        .when(col("language.documents") >= rules.min_group, col("language"))
        .otherwise(col("corpus"))
    )
    resolutions = create_map(
        *(lit(x) for s in QUALITY_SIGNALS for x in (s.name, s.resolution))
    )
    margin = rules.fence * greatest(
        quartiles.upper - quartiles.lower, resolutions[col("signal")]
    )
    is_two_sided = col("signal").isin(
        [s.name for s in QUALITY_SIGNALS if s.can_be_too_low]
    )
    bounds = struct(
        when(is_two_sided, quartiles.lower - margin).alias("low"),
        (quartiles.upper + margin).alias("high"),
    )
    entries = collect_list(struct("signal", bounds))
    return quartiles_df.groupBy(*GROUP_COLUMNS).agg(
        map_from_entries(entries).alias("bounds")
    )


def compute_text_counts(text: Column | str) -> Column:
    """Return a struct of the counts used by the quality signals, computed over the full text."""

    def build_counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": size(extract_matches(text, r"[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": size(extract_matches(text, r"\p{Lu}")),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    lines_expr = F.filter(
        split(coalesce(text, lit("")), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        extract_matches(text, WORD_PATTERN),
        lambda words: bind_once(lines_expr, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram. Sorting makes duplicate trigrams adjacent."""
    indexed_trigrams = transform(
        F.slice(words, 3, size(words)),
        lambda third_word, i: concat_ws(" ", words[i], words[i + 1], third_word, i),
    )

    def find_duplicates(sorted_trigrams: Column) -> Column:
        return bind_once(
            transform(
                sorted_trigrams, lambda trigram: substring_index(trigram, " ", 3)
            ),
            lambda keys: F.filter(
                sorted_trigrams,
                lambda _, i: (keys[i] == get(keys, i - 1))
                | (keys[i] == get(keys, i + 1)),
            ),
        )

    start_positions = transform(
        bind_once(sort_array(indexed_trigrams), find_duplicates),
        lambda trigram: substring_index(trigram, " ", -1).cast("int"),
    )
    word_positions = flatten(
        transform(start_positions, lambda start: array(start, start + 1, start + 2))
    )
    return size(array_distinct(word_positions))


def _compute_signals() -> Column:
    """Compute the signals from the ``counts`` column. Values are null for text with no words."""
    counts = col("counts")
    return array(
        *(
            struct(
                lit(s.name).alias("signal"),
                try_divide(counts[s.count], counts[s.per]).alias("value"),
            )
            for s in QUALITY_SIGNALS
        )
    )


def _build_sketches(counts_df: DataFrame) -> DataFrame:
    signals_df = counts_df.select(*GROUP_COLUMNS, inline(_compute_signals())).filter(
        col("value").isNotNull()
    )
    # log(0) is undefined, so zero values get a null bucket, which sorts first.
    bucket = ceil(log("value") / math.log(_BUCKET_GROWTH_FACTOR)).alias("bucket")
    return signals_df.groupBy(*GROUP_COLUMNS, "signal", bucket).agg(
        F.count("*").alias("documents")
    )


def _estimate_quartiles(
    sketches_df: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Merge the sketches by ``group_cols`` and estimate the lower and upper quartiles."""
    merged_df = sketches_df.groupBy(*group_cols, "signal", "bucket").agg(
        F.sum("documents").alias("n")
    )
    window = Window.partitionBy(*group_cols, "signal")
    cumulative_share = F.sum("n").over(window.orderBy("bucket")) / F.sum("n").over(
        window
    )
    bucket_value = coalesce(
        2 * F.pow(_BUCKET_GROWTH_FACTOR, "bucket") / (_BUCKET_GROWTH_FACTOR + 1),
        lit(0.0),
    )
    summary = struct(
        F.min(when(col("share") >= 0.25, bucket_value)).alias("lower"),
        F.min(when(col("share") >= 0.75, bucket_value)).alias("upper"),
        F.sum("n").alias("documents"),
    )
    return (
        merged_df.withColumn("share", cumulative_share)
        .groupBy(*group_cols, "signal")
        .agg(summary.alias(output_col))
    )


def _apply_quality_rules(
    counts_df: DataFrame, thresholds_df: DataFrame, rules: QualityRules
) -> DataFrame:
    def is_out_of_bounds(signal: Column) -> Column:
        bounds = try_element_at("bounds", signal.signal)
        return (signal.value < bounds.low) | (signal.value > bounds.high)

    counts = col("counts")
    is_too_repetitive = (
        100 * counts.n_repeat_words > rules.max_repeat_percent * counts.n_words
    )
    return (
        lookup_join(counts_df, thresholds_df, GROUP_COLUMNS, nulls_match=True)
        .withColumn(
            "base_failed", (counts.n_words < rules.min_words) | is_too_repetitive
        )
        .withColumn(
            "failed_signals", F.filter(_compute_signals(), is_out_of_bounds).signal
        )
        .withColumn("kept", ~col("base_failed") & (size("failed_signals") == 0))
    )
