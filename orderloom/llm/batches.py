"""Helpers for work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def apply_batch_udf(
    function: Callable[[pa.Array], pa.Array], column: Column | str, returns: str
) -> Column:
    """``function`` applied to ``column`` in batches, once even if the result is filtered on."""

    def apply(values: pa.Array) -> pa.Array:
        return function(values)

    return arrow_udf(apply, returns).asNondeterministic()(column)


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``limit`` bytes of ``text``. Rows stay whole."""
    for batch in batches:
        filled = np.cumsum(pc.binary_length(batch["text"]).fill_null(0)) // limit
        starts = np.flatnonzero(np.diff(filled, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, which is several times slower on short integer arrays."""
    ordered = np.sort(values)
    is_first = np.ones(len(ordered), dtype=bool)
    is_first[1:] = ordered[1:] != ordered[:-1]
    return ordered[is_first]


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one mix in which every bit depends on every other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
