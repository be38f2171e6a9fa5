"""Match web shop listing titles to catalogue products by text similarity.

The score is the cosine similarity of IDF-weighted term sets. Candidate pairs come from blocking on
shared terms. In a small block, a title is compared with every product. In a large block, it is
compared only with the product with the smallest norm, which scores highest among those sharing no
further terms with it, and the block is then split on one more term. A title is pruned from a block
once its remaining terms cannot reach its current best score. The best match is therefore exact, and
the number of comparisons per title does not grow with the catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_join,
    bool_or,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    log1p,
    lower,
    posexplode,
    regexp_extract_all,
    sha1,
    size,
    sort_array,
    sqrt,
    struct,
    unhex,
    when,
)

from orderloom.functions.text import is_missing, null_if_missing
from orderloom.operators.joins import lookup_join
from orderloom.operators.orders import select_line_fields
from orderloom.operators.reshape import flatten_lines, union_batches
from orderloom.scratch import IterationState, materialize, materialize_with_count

MIN_SIMILARITY = 0.5
# Round scores so that floating-point summation order cannot affect tie-breaking.
_DECIMAL_PLACES = 9
# Blocks with more products are split further. This affects performance only, not results.
_MAX_GOODS_PER_BLOCK = 8

# Chinese has no spaces, so it is tokenised into character bigrams, or a unigram if isolated.
_WORD_PATTERN = (
    r"([\p{L}\p{M}&&[^\p{IsHan}]]+|\p{N}+|(?<!\p{IsHan})\p{IsHan}(?!\p{IsHan}))"
)
_HAN_BIGRAM_PATTERN = r"(?=(\p{IsHan}{2}))"


def extract_terms(text: Column) -> Column:
    """Tokenise text into sorted, distinct terms, ignoring case, punctuation and word order."""
    tokens = [
        regexp_extract_all(lower(text), lit(p), 1)
        for p in (_WORD_PATTERN, _HAN_BIGRAM_PATTERN)
    ]
    return sort_array(array_distinct(concat(*tokens)))


def match_listings(
    docs: DataFrame, stock_records: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return each listing title's most frequently booked product and its best text match.

    The match is null if no product scores at least ``min_similarity``.
    """
    titles = _get_most_booked_goods_per_title(docs).withColumn(
        "terms", extract_terms(col("trade_goods_name"))
    )
    # Texts with the same terms are compared only once.
    terms_hash = unhex(sha1(array_join("terms", " ")))
    corpus = union_batches([titles, _build_catalogue(stock_records)])
    texts, text_count = materialize_with_count(
        corpus.withColumn("term_set", terms_hash)
    )
    best_matches = _find_best_matches(
        materialize(_build_term_vectors(texts, text_count)), min_similarity
    )
    matches = best_matches.filter(col("similarity") >= min_similarity)
    listings = texts.filter("trade_goods_name IS NOT NULL").drop("goods_no")
    return lookup_join(listings, matches, ["term_set"]).selectExpr(
        "trade_goods_name",
        "booked_goods_no",
        "goods_no AS matched_goods_no",
        "similarity",
    )


def _get_most_booked_goods_per_title(docs: DataFrame) -> DataFrame:
    lines = flatten_lines(
        docs.select(select_line_fields("trade_goods_name", "goods_no"))
    )
    goods_no = col("goods_no")
    most_booked = F.min(when(goods_no.isNotNull(), struct(-col("count"), goods_no)))
    return (
        lines.filter(~is_missing("trade_goods_name"))
        .groupBy("trade_goods_name", null_if_missing(goods_no).alias("goods_no"))
        .count()
        .groupBy("trade_goods_name")
        .agg(most_booked["goods_no"].alias("booked_goods_no"))
    )


def _build_catalogue(stock_records: DataFrame) -> DataFrame:
    """Return the terms and lowest ``goods_no`` for each distinct brand and name ever stocked."""
    description = concat_ws(
        " ", null_if_missing("brand_name"), null_if_missing("goods_name")
    )
    return (
        stock_records.filter(~is_missing("goods_no"))
        .groupBy(description.alias("wording"))
        .agg(F.min("goods_no").alias("goods_no"))
        .select("goods_no", extract_terms(col("wording")).alias("terms"))
    )


def _build_term_vectors(texts: DataFrame, text_count: int) -> DataFrame:
    """Build an IDF-weighted vector per term set, separately for titles and products.

    ``mass`` is the squared norm and ``entries`` holds the weighted terms, rarest first. Document
    frequencies include titles, which down-weights marketing terms. Terms found only in titles or
    only in products count towards ``mass`` but are omitted from ``entries``.
    """
    terms = texts.select("term_set", "goods_no", explode("terms").alias("term"))
    vocabulary = terms.groupBy("term").agg(
        count("goods_no").alias("goods"),
        count("*").alias("uses"),
        (log1p(text_count / count("*")) ** 2).alias("weight"),
    )
    entries = sort_array(collect_set(struct("goods", "term", "uses", "weight")))
    return (
        lookup_join(terms, vocabulary, ["term"], "inner")
        .groupBy("term_set", isnull("goods_no").alias("is_title"))
        .agg(F.min("goods_no").alias("goods_no"), entries.alias("entries"))
        .withColumn("mass", _sum_weights(col("entries")))
        .withColumn(
            "entries", F.filter("entries", lambda e: (e.goods > 0) & (e.goods < e.uses))
        )
    )


def _sum_weights(entries: Column) -> Column:
    return aggregate(entries.weight, lit(0.0), lambda total, weight: total + weight)


def _find_best_matches(vectors: DataFrame, min_similarity: float) -> DataFrame:
    """Find each title's best match, refining blocks one term per pass until no large ones remain."""
    block_state = IterationState(vectors.sparkSession)
    match_state = IterationState(vectors.sparkSession)
    members = vectors.withColumns({"block": lit(""), "shared": lit(0.0)})
    matches = vectors.select(
        "term_set", "goods_no", lit(0.0).alias("similarity")
    ).limit(0)
    is_large = col("goods") > _MAX_GOODS_PER_BLOCK
    while True:
        observation = Observation()
        refined = _refine_blocks(members, matches, min_similarity)
        members = block_state.advance(
            refined.observe(observation, count_if("is_title").alias("titles"))
        )
        if not observation.get["titles"]:
            return matches
        titles = members.filter("is_title")
        goods = members.filter("NOT is_title")
        candidates = goods.filter(
            ~is_large | (col("term_set") == col("lightest.term_set"))
        )
        pairs = titles.join(
            candidates.selectExpr("block", "term_set AS goods_set"), "block"
        )
        matches = match_state.advance(
            _select_top_match(
                matches.unionByName(_compute_cosine_similarities(pairs, vectors))
            )
        )
        members = members.filter(is_large).drop("goods", "lightest")


def _refine_blocks(
    members: DataFrame, best_matches: DataFrame, min_similarity: float
) -> DataFrame:
    """Split each block on its members' remaining terms and prune by similarity upper bound."""
    exploded = members.select(
        "*", posexplode("entries").alias("place", "entry")
    ).withColumns(
        {
            "block": concat_ws(" ", "block", "entry.term"),
            "shared": col("shared") + col("entry.weight"),
            "entries": F.slice("entries", col("place") + 2, size("entries")),
        }
    )
    max_overlap = col("shared") + _sum_weights(col("entries"))
    threshold = greatest(when(col("is_title"), col("similarity")), lit(min_similarity))

    def can_meet_threshold(other_squared_norm: Column) -> Column:
        return (
            max_overlap / sqrt(col("mass") * other_squared_norm) + 10**-_DECIMAL_PLACES
            >= threshold
        )

    candidates = lookup_join(
        exploded, best_matches.drop("goods_no"), ["term_set"]
    ).filter(can_meet_threshold(max_overlap))
    sort_key = struct(
        F.round("mass", _DECIMAL_PLACES).alias("mass"), "goods_no", "term_set"
    )
    block_stats = candidates.groupBy("block").agg(
        count("goods_no").alias("goods"),
        F.min(when(~col("is_title"), sort_key)).alias("lightest"),
        bool_or("is_title").alias("has_title"),
    )
    joined = lookup_join(
        candidates, block_stats.filter("has_title AND goods > 0"), ["block"], "inner"
    )
    should_keep = ~col("is_title") | can_meet_threshold(
        greatest(max_overlap, "lightest.mass")
    )
    return joined.filter(should_keep).drop("similarity", "place", "entry", "has_title")


def _compute_cosine_similarities(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute the cosine similarity of each distinct (``term_set``, ``goods_set``) pair."""
    titles = vectors.filter("is_title").select("term_set", "mass", "entries")
    goods = vectors.filter("NOT is_title").selectExpr(
        "term_set AS goods_set",
        "goods_no",
        "mass AS goods_mass",
        "entries.term AS goods_terms",
    )
    unique_pairs = pairs.select("term_set", "goods_set").distinct()
    joined = lookup_join(
        lookup_join(unique_pairs, titles, ["term_set"], "inner"),
        goods,
        ["goods_set"],
        "inner",
    )
    shared_entries = F.filter(
        "entries", lambda entry: array_contains("goods_terms", entry.term)
    )
    cosine = _sum_weights(shared_entries) / sqrt(col("mass") * col("goods_mass"))
    return joined.select(
        "term_set", "goods_no", F.round(cosine, _DECIMAL_PLACES).alias("similarity")
    )


def _select_top_match(scores: DataFrame) -> DataFrame:
    best_goods_no = F.min(struct(-col("similarity"), "goods_no"))["goods_no"]
    return scores.groupBy("term_set").agg(
        best_goods_no.alias("goods_no"), F.max("similarity").alias("similarity")
    )
