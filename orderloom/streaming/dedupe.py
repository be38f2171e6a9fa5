"""Deduplicate streams, including those heavily skewed toward one repeated row."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, no matter how late its duplicates arrive.

    Streaming ``dropDuplicates`` has no partial aggregation before its shuffle, so all copies of a
    row would go to one task. To limit that skew, each Arrow batch is deduplicated map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()
