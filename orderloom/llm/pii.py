"""Redact personally identifiable information (PII) and terms that could disclose it.

Regex patterns detect the protected entities: addresses and numbers. Redacting only those would
leave correlated terms, such as a username or street that always appears with one. Following Sanchez
and Batet, "C-sanitized" (JASIST 2016), a term t discloses the fraction PMI(e; t) / IC(e) of an
entity e's information, with probabilities estimated from document frequencies in the corpus. A term
that reaches the disclosure threshold is replaced everywhere: with its stem if the stem is safe by
the same measure, otherwise with the redaction marker.

Texts without entities are shuffled only if the term matches are too numerous to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    forall,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from orderloom.llm.columns import (
    TERM_PATTERN,
    bind_once,
    extract_matches,
    exclusive_scan,
)
from orderloom.llm.tables import broadcast_if_small, is_small, join_by_hash, store
from orderloom.operators.joins import lookup_join

TERM_KIND = "term"
REDACTION_MARKER = "[REMOVED]"


@dataclass(frozen=True)
class EntityKind:
    """A PII type, defined by a Java regex, a match validator and a normalizer for comparison."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull
    identity: Callable[[Column], Column] = lower


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]+", "")


def _is_ip(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(match: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        reversed_digits = split(reverse(digits), "").cast("array<int>")
        doubled = transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
        reduced = transform(
            doubled, lambda value: when(value > 9, value - 9).otherwise(value)
        )
        return aggregate(reduced, lit(0), _add) % 10 == 0

    return bind_once(
        _extract_digits(match),
        lambda d: when(length(d).between(16, 19), passes_luhn(d)),
    )


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(8, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# runtime and stack overflows on long runs of letters or digits.
BASE_KINDS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    EntityKind("ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    EntityKind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card, _extract_digits),
    EntityKind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone, _extract_digits),
)


@dataclass(frozen=True)
class RedactionPolicy:
    """Entity kinds to redact and thresholds for detecting terms that disclose them.

    A term and an entity co-occur if they appear anywhere in the same document. A term is redacted
    if its disclosure for any entity is at least ``max_disclosure`` and they co-occur in at least
    ``min_contexts`` distinct texts, since duplicates of a document are not independent evidence.
    Every text containing an entity must match the ``trigger`` regex, a prefilter that lets other
    texts skip the entity patterns.
    """

    kinds: Sequence[EntityKind] = BASE_KINDS
    trigger: str = "[0-9@]"
    max_disclosure: float = 0.95
    min_contexts: int = 2
    stem_length: int = 3


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Return ``doc_id``, the redacted ``text`` and the replaced ``spans`` for each row of ``docs``.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points (end exclusive), and a
    ``replacement``. Spans are ordered by kind (policy kinds, then ``term``) and then by start, and
    may overlap. Null and empty texts are returned unchanged with no spans. Rows with null or
    duplicate ids each count as a document and produce an output row. Other columns are ignored, and
    empty input produces empty output.
    """
    with_spans = _with_redaction_spans(docs.select("doc_id", "text"), policy)
    return with_spans.select("row.doc_id", _redact_row_text().alias("text"), "spans")


def sanitise_texts(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Redact the ``text`` column as in :func:`sanitise`, leaving other columns unchanged."""
    redacted_row = col("row").withField("text", _redact_row_text())
    return (
        _with_redaction_spans(docs, policy)
        .select(redacted_row.alias("row"))
        .select("row.*")
    )


def find_disclosing_terms(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return lowercase terms and stems (e.g. ``abc*``) whose ``disclosure`` reaches the threshold.

    Terms that occur only inside entity mentions are omitted, as they are redacted with the mention.
    """
    texts = docs.select("text")
    num_docs = texts.count()
    entity_texts = _find_texts_with_entities(texts, policy)
    is_supported = (count("*") >= policy.min_contexts).alias("is_supported")
    mentions = entity_texts.select(
        "context", "copies", explode("entities").alias("entity")
    )
    entities = (
        mentions.groupBy("entity")
        .agg(F.sum("copies").alias("with_entity"), is_supported)
        .filter(col("is_supported") & (col("with_entity") < num_docs))
    )
    mentions = store(
        lookup_join(mentions, entities.drop("is_supported"), ["entity"], "inner")
    )
    context_terms = (
        entity_texts.join(mentions, "context", "left_semi")
        .select(
            "context",
            explode(_extract_terms_and_stems(col("text"), policy)).alias("term"),
        )
        .select("*", _hash_term("term"))
    )

    def compute_disclosure(joint_count: Column, entity_count: Column) -> Column:
        information = log(num_docs / entity_count)
        return try_divide(
            information + log(joint_count / col("with_term")), information
        )

    def may_disclose(entity_count: Column) -> Column:
        # The joint count cannot exceed the term or entity count. The resulting upper bound grows
        # with ``entity_count``, so a term pruned for the most frequent entity is pruned for all.
        return (
            compute_disclosure(least(entity_count, "with_term"), entity_count)
            >= policy.max_disclosure
        )

    max_entity_count = mentions.agg(F.max("with_entity")).first()[0] or 1
    candidates = store(
        context_terms.groupBy("hash")
        .agg(is_supported)
        .filter("is_supported")
        .select("hash")
    )
    frequencies = _count_document_frequencies(candidates, texts, entity_texts, policy)
    rare_terms = store(frequencies.filter(may_disclose(lit(max_entity_count))))
    return (
        join_by_hash(context_terms, rare_terms, rare_terms.count())
        .join(mentions, "context")
        .filter(may_disclose(col("with_entity")))
        .groupBy("entity", "with_entity", "term", "with_term")
        .agg(F.sum("copies").alias("both"), is_supported)
        .filter("is_supported")
        .groupBy("term")
        .agg(
            F.max(compute_disclosure(col("both"), col("with_entity"))).alias(
                "disclosure"
            )
        )
        .filter(col("disclosure") >= policy.max_disclosure)
    )


def _find_texts_with_entities(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return each distinct ``text`` with ``entities``, its ``copies`` count and ``context`` id."""
    entities = array_distinct(
        _extract_if_triggered(col("text"), policy, _hash_entities)
    )
    deduped = (
        texts.filter(size(entities) > 0).groupBy("text").agg(count("*").alias("copies"))
    )
    # Materialize the ids immediately, because they would change if recomputed.
    new_columns = {"entities": entities, "context": monotonically_increasing_id()}
    return store(deduped.withColumns(new_columns))


def _count_document_frequencies(
    candidates: DataFrame,
    texts: DataFrame,
    entity_texts: DataFrame,
    policy: RedactionPolicy,
) -> DataFrame:
    """Return the document frequency (``with_term``) of candidates that occur outside a mention."""
    text = col("text")
    terms = texts.select(explode(_extract_terms_and_stems(text, policy)).alias("term"))
    terms = terms.select(_hash_term("term"))
    if is_small(candidates.count()):
        terms = terms.join(broadcast(candidates), "hash", "left_semi")
    frequencies = terms.groupBy("hash").agg(count("*").alias("with_term"))
    mention_only_terms = entity_texts.select(
        "copies", explode(_extract_mention_only_terms(text, policy)).alias("term")
    )
    mention_only_counts = mention_only_terms.groupBy(_hash_term("term")).agg(
        F.sum("copies").alias("covered")
    )
    return (
        lookup_join(
            lookup_join(candidates, frequencies, ["hash"], "inner"),
            mention_only_counts,
            ["hash"],
        )
        .filter(col("with_term") > coalesce("covered", lit(0)))
        .drop("covered")
    )


def _with_redaction_spans(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return each input row as a ``row`` struct, along with the ``spans`` to redact."""
    join_key = struct("doc_id", xxhash64("text").alias("digest")).alias("key")
    keyed = docs.select(struct("*").alias("row"), join_key)
    hits = store(
        _find_term_hits(keyed, store(find_disclosing_terms(docs, policy)), policy)
    )
    num_hits = hits.agg(F.sum(size("hits"))).first()[0] or 0
    text = col("row.text")
    spans = concat(
        coalesce(_extract_if_triggered(text, policy, _build_entity_spans), array()),
        when(col("hits").isNull(), array()).otherwise(
            _build_term_spans(text, col("hits"))
        ),
    )
    joined = keyed.join(broadcast_if_small(hits, num_hits), "key", "left")
    return joined.select("row", spans.alias("spans"))


def _build_term_replacements(
    disclosing_terms: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Map each disclosing term's ``hash`` to its stem if safe, or else to the redaction marker."""
    unsafe_stems = disclosing_terms.select(
        col("term").alias("stem"), lit(True).alias("unsafe")
    )
    stemmed = lookup_join(
        disclosing_terms.withColumn("stem", _stem_term(col("term"), policy)),
        unsafe_stems,
        ["stem"],
    )
    is_stem_safe = col("unsafe").isNull() & (length("term") > policy.stem_length)
    replacement = (
        when(is_stem_safe, col("stem")).otherwise(REDACTION_MARKER).alias("replacement")
    )
    return stemmed.select(_hash_term("term"), replacement)


def _find_term_hits(
    keyed: DataFrame, disclosing_terms: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return ``hits`` (term index and replacement) for each row that contains disclosing terms."""
    terms = keyed.select(
        "key",
        posexplode(extract_matches("row.text", TERM_PATTERN)).alias("index", "term"),
    )
    hashed = terms.select("key", "index", _hash_term(lower("term")))
    matched = join_by_hash(
        hashed,
        _build_term_replacements(disclosing_terms, policy),
        disclosing_terms.count(),
    )
    hits = sort_array(collect_set(struct("index", "replacement")))
    return matched.groupBy("key").agg(hits.alias("hits"))


def _hash_term(term: Column | str) -> Column:
    return xxhash64(term).alias("hash")


def _extract_terms(text: Column) -> Column:
    return extract_matches(lower(text), TERM_PATTERN)


def _stem_term(term: Column, policy: RedactionPolicy) -> Column:
    return concat(substring(term, 1, policy.stem_length), lit("*"))


def _extract_terms_and_stems(text: Column, policy: RedactionPolicy) -> Column:
    """Return the distinct terms in ``text`` and their stems."""
    return bind_once(
        array_distinct(_extract_terms(text)),
        lambda terms: array_union(
            terms, transform(terms, lambda term: _stem_term(term, policy))
        ),
    )


def _extract_mention_only_terms(text: Column, policy: RedactionPolicy) -> Column:
    """Return the terms and stems that occur only inside entity mentions in ``text``."""

    def exclude_outside_terms(spans: Column) -> Column:
        blank_spans = transform(
            spans, lambda span: span.withField("replacement", lit(" "))
        )
        outside_terms = _extract_terms_and_stems(
            _replace_spans(text, blank_spans), policy
        )
        return array_except(
            _extract_terms_and_stems(mention_text, policy), outside_terms
        )

    mention_text = concat_ws(
        " ", *(_find_mentions(text, kind).match for kind in policy.kinds)
    )
    return bind_once(
        _extract_if_triggered(text, policy, _build_entity_spans), exclude_outside_terms
    )


def _extract_if_triggered(
    text: Column,
    policy: RedactionPolicy,
    extractor: Callable[[Column, EntityKind, RedactionPolicy], Column],
) -> Column:
    arrays = (extractor(text, kind, policy) for kind in policy.kinds)
    return when(text.rlike(policy.trigger), concat(*arrays))


def _add(one: Column, other: Column) -> Column:
    return one + other


def _find_matches_with_offsets(text: Column, pattern: str) -> Column:
    """Return each ``match`` of ``pattern`` with its ``start`` offset."""

    def attach_offsets(matches: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return transform(
            exclusive_scan(segment_lengths, _add),
            lambda offset, i: struct(
                matches[i].alias("match"), (offset + length(gaps[i])).alias("start")
            ),
        )

    return bind_once(
        extract_matches(text, pattern),
        lambda matches: when(size(matches) == 0, array()).otherwise(
            bind_once(split(text, pattern), lambda gaps: attach_offsets(matches, gaps))
        ),
    )


def _find_mentions(text: Column, kind: EntityKind) -> Column:
    return F.filter(
        _find_matches_with_offsets(text, kind.pattern),
        lambda candidate: kind.is_valid(candidate.match),
    )


def _hash_entities(text: Column, kind: EntityKind, policy: RedactionPolicy) -> Column:
    """Hash the entity kind and normalized value of each mention."""
    return transform(
        _find_mentions(text, kind),
        lambda mention: xxhash64(lit(kind.name), kind.identity(mention.match)),
    )


def _build_span(kind: str, occurrence: Column, replacement: Column) -> Column:
    return struct(
        lit(kind).alias("kind"),
        occurrence.start.alias("start"),
        (occurrence.start + length(occurrence.match)).alias("end"),
        replacement.alias("replacement"),
    )


def _build_entity_spans(
    text: Column, kind: EntityKind, policy: RedactionPolicy
) -> Column:
    marker = lit(f"[{kind.name.upper()}]")
    return transform(
        _find_mentions(text, kind),
        lambda mention: _build_span(kind.name, mention, marker),
    )


def _build_term_spans(text: Column, hits: Column) -> Column:
    return bind_once(
        _find_matches_with_offsets(text, TERM_PATTERN),
        lambda terms: transform(
            hits, lambda hit: _build_span(TERM_KIND, terms[hit.index], hit.replacement)
        ),
    )


def _redact_row_text() -> Column:
    return _replace_spans(col("row.text"), col("spans"))


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace ``spans`` in ``text``, skipping any span that is fully contained in another."""
    sortable_spans = transform(
        spans, lambda span, i: struct(span.start, -span.end, i, span.alias("span"))
    )

    def splice(characters: Column, sorted_spans: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(characters, start + 1, greatest(end, start) - start), ""
            )

        def build_segment(span: Column, prev_end: Column) -> Column:
            prefix = slice_text(prev_end, span.start)
            return when(span.end > prev_end, concat(prefix, span.replacement))

        prev_ends = exclusive_scan(
            sorted_spans.end, lambda one, other: greatest(one, other)
        )
        tail = slice_text(array_max(sorted_spans.end), size(characters))
        return concat(
            array_join(zip_with(sorted_spans, prev_ends, build_segment), ""), tail
        )

    spliced = bind_once(
        split(text, ""),
        lambda characters: bind_once(
            sort_array(sortable_spans).span, lambda s: splice(characters, s)
        ),
    )
    return when(size(spans) == 0, text).otherwise(spliced)
