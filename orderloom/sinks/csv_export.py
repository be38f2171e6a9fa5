"""Write spreadsheet-compatible CSV exports and read them back losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from orderloom.operators.conform import apply_labels, strip_labels
from orderloom.schemas.spec import TableSpec
from orderloom.session import WIDE_ROW_SETTINGS, default_settings

BYTE_ORDER_MARK = "\ufeff"

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_csv(df: DataFrame, spec: TableSpec, folder: str) -> None:
    """Write ``df`` to a new ``folder``, one file per task, with the ``spec`` labels as headers.

    Spreadsheets only detect UTF-8 if the file starts with a byte order mark (BOM). Spark has no
    BOM option, so it is prepended to the first header. Timestamps include fractional seconds only
    when they are nonzero.
    """
    timestamp_cols = [
        f.name for f in df.schema if isinstance(f.dataType, TimestampNTZType)
    ]
    labelled_df = apply_labels(
        df.withColumns({c: df[c].cast("string") for c in timestamp_cols}), spec
    )
    first_col, *other_cols = labelled_df.columns
    output_df = labelled_df.toDF(BYTE_ORDER_MARK + first_col, *other_cols)
    with default_settings(df.sparkSession, WIDE_ROW_SETTINGS):
        output_df.write.options(**_CSV_OPTIONS, emptyValue="").csv(folder)


def read_csv(spark: SparkSession, spec: TableSpec, folder: str) -> DataFrame:
    """Read :func:`write_csv` output. Empty strings become null; a header mismatch is an error."""
    schema = StructType(
        [StructField(spec.labels[f.name], f.dataType) for f in spec.schema]
    )
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    df = reader.csv(folder, multiLine=True, enforceSchema=False, mode="FAILFAST")
    return strip_labels(df, spec)
