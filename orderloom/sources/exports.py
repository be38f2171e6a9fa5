"""Read exported workbooks and CSV files, parallelized by file.

Spark has no XLSX reader, and its CSV reader can neither map columns by each file's own header nor
report a record's position in its file. Tasks therefore decode whole files, which the ERP's row cap
keeps small.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice, zip_longest

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    arrays_overlap,
    col,
    lit,
    size,
    substring_index,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.schemas.spec import TableSpec
from orderloom.scratch import Scratch
from orderloom.sources import decoding
from orderloom.sources.tables import ensure_parallelism

# Pickle these modules by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(decoding)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The ERP truncates exports at this many rows.
EXPORT_ROW_CAP = 500_000

_BATCH_ROWS = 10_000
_SUMMARY_TYPE = pa.struct(
    {
        "labels": pa.list_(pa.string()),
        "record_count": pa.int64(),
        "ignored_cells": pa.int64(),
        "problem": pa.string(),
    }
)


@dataclass(frozen=True)
class Exports:
    """Decoded export files. Both DataFrames retain the input's file metadata columns.

    ``records`` has the zero-based ``record_no``, the declared columns as strings, and an ``extras``
    map of cells under undeclared labels. ``files`` has each file's ``record_count``, the results of
    :func:`check_header_labels`, an ``ignored_cells`` count of non-empty cells under a blank or
    duplicate label, and any decoding error in ``problem``.
    """

    records: DataFrame
    files: DataFrame


def list_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the files under ``input_dir`` for :func:`read_exports`, with the path as ``file_id``."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(input_dir)
    )
    return files.select(
        col("path").alias("file_id"),
        substring_index("path", "/", -1).alias("file_name"),
        col("content").alias("file_bytes"),
    )


def decode_exports(files: DataFrame, spec: TableSpec) -> DataFrame:
    """Decode each file into one row per record, plus one ``summary`` row.

    Columns are matched by header label, in any order. An unreadable file yields no records.
    """
    column_types = dict.fromkeys(spec.names, pa.string())
    added = column_types | {
        "record_no": pa.int64(),
        "extras": pa.map_(pa.string(), pa.string()),
    }
    return _decode(files, spec.labels, pa.schema(added))


def summarise_exports(files: DataFrame) -> DataFrame:
    """Return only the ``summary`` row of each file, regardless of its table."""
    return _decode(files, None, pa.schema([]))


def check_header_labels(spec: TableSpec) -> dict[str, Column]:
    """Build columns that compare the header in a file's ``summary`` with the labels of ``spec``."""

    def build_label_array(names: Iterable[str]) -> Column:
        return lit([spec.labels[name] for name in names]).cast("array<string>")

    actual = col("summary.labels")
    known = build_label_array(spec.names)
    expected = build_label_array(field.name for field in spec.fields if field.label)
    is_missing_required = (
        size(array_except(build_label_array(spec.required), actual)) > 0
    )
    return {
        "missing_labels": array_except(expected, actual),
        "extra_labels": array_except(actual, known),
        "unrecognised": (
            is_missing_required | ~arrays_overlap(actual, known)
        ).eqNullSafe(True),
    }


def read_exports(files: DataFrame, spec: TableSpec, scratch: Scratch) -> Exports:
    """Decode ``files`` (``file_name``, ``file_bytes``) once, materializing them in ``scratch``."""
    decoded = scratch.materialize(decode_exports(files, spec))
    summaries = decoded.where("record_no IS NULL").select(
        *files.drop("file_bytes").columns,
        *(f"summary.{name}" for name in ("record_count", "ignored_cells", "problem")),
        *(check.alias(name) for name, check in check_header_labels(spec).items()),
    )
    return Exports(decoded.where("record_no IS NOT NULL").drop("summary"), summaries)


def _decode(
    files: DataFrame, labels: Mapping[str, str] | None, added: pa.Schema
) -> DataFrame:
    added = added.append(pa.field("summary", _SUMMARY_TYPE))
    schema = StructType([*files.drop("file_bytes").schema, *from_arrow_schema(added)])
    return ensure_parallelism(files).mapInArrow(
        partial(_decode_batches, labels=labels, added=added), schema
    )


def _decode_batches(
    batches: Iterator[pa.RecordBatch],
    labels: Mapping[str, str] | None,
    added: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        metadata_batch = batch.drop_columns(["file_bytes"])
        schema = pa.schema([*metadata_batch.schema, *added])
        for file_metadata, content in zip(
            metadata_batch.to_pylist(), batch["file_bytes"]
        ):
            yield from _decode_file_to_batches(
                file_metadata, content.as_py(), labels, schema
            )


def _decode_file_to_batches(
    file_metadata: dict,
    content: bytes,
    labels: Mapping[str, str] | None,
    schema: pa.Schema,
) -> list[pa.RecordBatch]:
    """Return a file's record batches and summary, or only the summary if ``labels`` is None.

    Only one chunk at a time is held as Python objects. Chunks are buffered as compact Arrow batches
    until the whole file has decoded without error.
    """

    def build_batch(columns: dict[str, Sequence], num_rows: int) -> pa.RecordBatch:
        values = [
            columns.get(name) or [file_metadata.get(name)] * num_rows
            for name in schema.names
        ]
        return pa.record_batch(values, schema)

    batches, record_count, ignored_cells = [], 0, 0
    try:
        rows = decoding.decode_file(file_metadata["file_name"], content)
        header = next(rows, [])
        while records := list(islice(rows, _BATCH_ROWS)):
            cells: dict[str, list] = {}
            for label, *values in zip_longest(header, *records):
                if label and label not in cells:
                    cells[label] = values
                else:
                    ignored_cells += sum(map(bool, values))
            if labels is not None:
                columns = {
                    name: cells.pop(label, None) for name, label in labels.items()
                }
                columns["extras"] = [
                    list(zip(cells, row)) for row in zip(*cells.values())
                ]
                columns["record_no"] = list(
                    range(record_count, record_count + len(records))
                )
                batches.append(build_batch(columns, len(records)))
            record_count += len(records)
    except decoding.DECODING_ERRORS as error:
        error_message = f"{type(error).__name__}: {error}"
        return [build_batch({"summary": [(None, 0, 0, error_message)]}, 1)]
    header_labels = list(dict.fromkeys(filter(None, header)))
    return [
        *batches,
        build_batch(
            {"summary": [(header_labels, record_count, ignored_cells, None)]}, 1
        ),
    ]
