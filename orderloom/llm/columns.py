"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    element_at,
    flatten,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A term is a sequence of letters, marks and digits.
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"

_SCAN_BLOCK_SIZE = 64


def extract_matches(text: Column | str, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``; null text gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often array functions use it."""
    return transform(array(value), lambda bound: body(bound))[0]


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the arguments to a uniform value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an exclusive prefix scan of the integer array ``values``, starting from 0.

    Appending to an array copies it, so the scan runs over small blocks, with a second scan over the
    block totals. ``combine`` must be associative.
    """

    def scan(items: Column, initial: Column) -> Column:
        running_totals = aggregate(
            items,
            array(initial).cast("array<int>"),
            lambda acc, item: array_append(acc, combine(element_at(acc, -1), item)),
        )
        return F.slice(running_totals, 1, size(items))

    def split_into_blocks(items: Column) -> Column:
        starts = sequence(lit(1), greatest(size(items), lit(1)), lit(_SCAN_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE))

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(blocks, lambda block: aggregate(block, lit(0), combine))
        return bind_once(
            scan(totals, lit(0)),
            lambda offsets: flatten(
                transform(blocks, lambda block, i: scan(block, offsets[i]))
            ),
        )

    return bind_once(bind_once(values, split_into_blocks), scan_blocks)
