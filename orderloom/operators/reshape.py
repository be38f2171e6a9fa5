"""Project and flatten nested order documents. None of these operators trigger a shuffle."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, lit, struct, transform, when
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from orderloom.functions.quoting import quoted
from orderloom.operators.conform import nulls_to_blank, replace_columns

MAX_DISCOVERED_COLUMNS = 2_000
LINES = "goods_detail"
LINE_PREFIX = "goods_"

# An order's nested collections other than its lines. Flattened tables exclude them.
SIDE_COLLECTIONS = (
    "goods_serial",
    "other_payment_fees",
    "package_detail",
    "trade_order_assembly_goods_dto_list",
    "trade_order_column_ext",
    "trade_order_goods_column_exts",
    "trade_order_pay_list",
    "trade_order_pre",
    "trade_order_refund_time",
)


def project_schema(schema: StructType, paths: Iterable[str]) -> StructType:
    """Prune ``schema`` to the dotted ``paths``, in path order. Paths can traverse arrays."""
    paths_by_field: dict[str, list[str]] = {}
    for path in paths:
        head, _, rest = path.partition(".")
        if head not in schema.names:
            raise ValueError(f"no field {head!r} among {schema.names}")
        paths_by_field.setdefault(head, []).append(rest)
    return StructType(
        [
            StructField(n, _project_type(schema[n].dataType, subpaths))
            for n, subpaths in paths_by_field.items()
        ]
    )


def project_fields(docs: DataFrame, paths: Iterable[str]) -> DataFrame:
    """Select the fields at dotted ``paths``, preserving nesting, null arrays and null elements."""
    return docs.select(
        *(
            _project_column(
                col(quoted(f.name)), docs.schema[f.name].dataType, f.dataType
            ).alias(f.name)
            for f in project_schema(docs.schema, paths)
        )
    )


def drop_side_collections(docs: DataFrame) -> DataFrame:
    return docs.drop(*SIDE_COLLECTIONS)


def flatten_lines(
    docs: DataFrame, prefix: str = "", keep_lineless: bool = False
) -> DataFrame:
    """Explode to one row per line: header columns, zero-based ``line_pos`` and prefixed fields.

    With ``keep_lineless``, an order without lines keeps one row, with a null position.
    """
    if LINES not in docs.columns:
        return docs.selectExpr("*", "CAST(NULL AS int) AS line_pos").filter(
            lit(keep_lineless)
        )
    header_columns = [quoted(name) for name in docs.columns if name != LINES]
    explode_func = "posexplode_outer" if keep_lineless else "posexplode"
    line_fields = docs.schema[LINES].dataType.elementType.names
    return docs.selectExpr(
        *header_columns, f"{explode_func}({LINES}) AS (line_pos, _line)"
    ).selectExpr(
        *header_columns,
        "line_pos",
        *(f"_line.{quoted(n)} AS {quoted(prefix + n)}" for n in line_fields),
    )


def is_first_order_row() -> Column:
    """Flag one flattened row per order: its first line, or its only row if it has no lines."""
    return coalesce("line_pos", lit(0)) == 0


def nested_to_json(df: DataFrame, blank_if_empty: bool = True) -> DataFrame:
    """Serialize arrays, maps and structs to compact JSON strings, preserving nested nulls."""
    json_exprs = {}
    for field in df.schema:
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            column = quoted(field.name)
            json_expr = f"to_json({column}, map('ignoreNullFields', 'false'))"
            is_struct = isinstance(field.dataType, StructType)
            has_value = f"{column} IS NOT NULL" if is_struct else f"size({column}) > 0"
            json_exprs[field.name] = (
                f"IF({has_value}, {json_expr}, '')" if blank_if_empty else json_expr
            )
    return replace_columns(df, json_exprs)


def build_wide_table(docs: DataFrame) -> DataFrame:
    """Build the raw wide table, with a flat column for every header and line field of ``docs``."""
    flattened = flatten_lines(
        drop_side_collections(docs), LINE_PREFIX, keep_lineless=True
    )
    return nulls_to_blank(nested_to_json(flattened))


def discover_columns(candidates: DataFrame) -> list[Row]:
    """Collect and sort ``candidates``, one row per output column. Raise if there are too many."""
    column_rows = candidates.take(MAX_DISCOVERED_COLUMNS + 1)
    if len(column_rows) > MAX_DISCOVERED_COLUMNS:
        raise ValueError(
            f"the input names more than {MAX_DISCOVERED_COLUMNS} different columns"
        )
    return sorted(column_rows)


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union all batches by column name, keeping duplicates."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def _project_type(data_type: DataType, paths: list[str]) -> DataType:
    if "" in paths:
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(_project_type(data_type.elementType, paths))
    if isinstance(data_type, StructType):
        return project_schema(data_type, paths)
    raise ValueError(f"no field {paths[0]!r} inside a {data_type.simpleString()}")


def _project_column(
    column: Column, source_type: DataType, target_type: DataType
) -> Column:
    if source_type == target_type:
        return column
    if isinstance(target_type, ArrayType):
        return transform(
            column,
            lambda x: _project_column(
                x, source_type.elementType, target_type.elementType
            ),
        )
    fields = [
        _project_column(column[f.name], source_type[f.name].dataType, f.dataType).alias(
            f.name
        )
        for f in target_type
    ]
    return when(column.isNotNull(), struct(*fields))
