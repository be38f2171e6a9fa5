"""Request exports by time window through a user-supplied exporter.

The ERP truncates exports at a row limit, so an export that reaches the limit is discarded and both
halves of its window are requested instead. Each task recursively bisects its own windows.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping
from datetime import timedelta
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.sources import decoding

# Pickle these modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(decoding)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a window's columns and returns a workbook of the rows in [window_start, window_end).
Exporter = Callable[[Mapping[str, Any]], bytes]

MIN_WINDOW_LENGTH = timedelta(hours=1)

_RESPONSE_SCHEMA = pa.schema(
    {
        "depth": pa.int32(),
        "row_count": pa.int64(),
        "outcome": pa.string(),
        "file_name": pa.string(),
        "file_bytes": pa.binary(),
    }
)


def request_exports(
    windows: DataFrame,
    exporter: Exporter,
    row_limit: int,
    output_dir: str,
    connections: int,
) -> DataFrame:
    """Export each ``window_start`` to ``window_end``, writing a row per request to ``output_dir``.

    The ``outcome`` is ``loaded``, ``split`` (the workbook is discarded), ``unreadable``, or
    ``oversized`` for a window that reaches the limit but is too short to split. An exception from
    the exporter fails the task, which Spark then retries.
    """

    def request_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([*batch.schema, *_RESPONSE_SCHEMA])
            for window in batch.to_pylist():
                for response in _request(window, 0, exporter, row_limit):
                    yield pa.RecordBatch.from_pylist([response], schema)

    schema = StructType([*windows.schema, *from_arrow_schema(_RESPONSE_SCHEMA)])
    windows.repartition(connections).mapInArrow(request_batches, schema).write.parquet(
        output_dir
    )
    return windows.sparkSession.read.schema(schema).parquet(output_dir)


def _request(
    window: dict, depth: int, exporter: Exporter, row_limit: int
) -> Iterator[dict]:
    start = window["window_start"]
    end = window["window_end"]
    file_name, content = f"{start:%Y%m%dT%H%M%S}_{depth}.xlsx", exporter(window)
    response = {**window, "depth": depth, "file_name": file_name}
    try:
        response["row_count"] = max(
            sum(1 for _ in decoding.decode_file(file_name, content)) - 1, 0
        )
    except decoding.DECODING_ERRORS:
        yield {**response, "outcome": "unreadable", "file_bytes": content}
        return
    limit_reached = response["row_count"] >= row_limit
    if not limit_reached or end - start < 2 * MIN_WINDOW_LENGTH:
        yield {
            **response,
            "outcome": "oversized" if limit_reached else "loaded",
            "file_bytes": content,
        }
        return
    # Free the discarded workbook, or every recursion level would keep one in memory.
    del content
    yield {**response, "outcome": "split"}
    midpoint = start + (end - start) / 2
    for half in ({"window_end": midpoint}, {"window_start": midpoint}):
        yield from _request(window | half, depth + 1, exporter, row_limit)
