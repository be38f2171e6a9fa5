"""Parse and validate the landed responses of the ERP's feeds.

A body is ``{code, subCode, msg, result: {data: ...}}``. It is parsed as a variant rather than with
``from_json``, which would convert decimals through a double and accept ``1,234.50`` as a number.
Every value is extracted as its original string and strictly converted downstream.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    lit,
    map_keys,
    posexplode,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from orderloom.functions.conversion import FRACTION, parse_column
from orderloom.functions.quoting import literal, quoted
from orderloom.functions.text import first_non_empty, has_text
from orderloom.operators.reshape import discover_columns, project_schema
from orderloom.schemas.landed import LANDED_TABLES, ORDER, STOCK_RECORD
from orderloom.schemas.spec import TableSpec
from orderloom.scratch import materialize
from orderloom.session import default_settings
from orderloom.sources.tables import ensure_parallelism

SUCCESS_CODE = 200
_END_SENTINEL = "end of response body"
# Duplicate keys are valid JSON, and the last value is used. Spark reads this at planning time.
_DUPLICATE_KEY_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


@dataclass(frozen=True)
class Feed:
    """A feed's pagination settings, records path and record schema.

    ``record`` uses snake case; the feed sends camel case, except for the field name overrides in
    ``spellings``. A feed with a ``cursor_path`` paginates by cursor, any other by page number.
    """

    page_column: str
    records_path: str
    record: StructType
    cursor_path: str | None = None
    sub_code_fails: bool = False
    spellings: Mapping[str, str] = field(default_factory=dict)

    def with_fields(self, paths: Iterable[str]) -> Feed:
        """Return a copy of this feed with its record schema pruned to the dotted ``paths``."""
        return replace(self, record=project_schema(self.record, paths))

    def field_list(self) -> str:
        """Return the comma-separated API field names to request, with dotted paths into arrays."""
        paths = []
        for struct_field in self.record:
            name = self.spellings.get(struct_field.name, _camel_case(struct_field.name))
            nested_names = getattr(
                getattr(struct_field.dataType, "elementType", None), "names", []
            )
            paths += [
                f"{name}.{_camel_case(nested_name)}" for nested_name in nested_names
            ] or [name]
        return ",".join(paths)

    def for_table(self, spec: TableSpec) -> Feed:
        """Return a copy of this feed that reads only the source fields of ``spec``."""
        source_fields = {field.source or field.name for field in spec.fields}
        return self.with_fields(
            name for name in self.record.names if name in source_fields
        )


ORDER_FEED = Feed(
    page_column="scroll_id",
    records_path="result.data.trades",
    record=ORDER,
    cursor_path="result.data.scrollId",
    sub_code_fails=True,
    spellings={"shop_code": "shopcode"},
)
STOCK_FEED = Feed(
    page_column="page_index", records_path="result.data", record=STOCK_RECORD
)
WAREHOUSE_FEED = Feed(
    "page_index", "result.data.warehouseInfo", LANDED_TABLES["warehouses"]
)


def is_valid_response() -> Column:
    return col("reason").isNull()


def validate_responses(responses: DataFrame, feed: Feed) -> DataFrame:
    """Add the parsed ``document``, its ``code`` and ``sub_code``, and a failure ``reason``.

    ``reason`` is ``no_body``, ``not_json``, ``bad_code``, ``sub_code``, or null if valid.
    """
    # The parser ignores trailing content, so wrap the body in an array with a sentinel to detect
    # it. Exploding the result prevents each downstream filter from re-parsing the body.
    wrapped_body = concat(lit("["), "body", lit(f',"{_END_SENTINEL}"]'))
    document = explode(array(try_parse_json(wrapped_body)))
    with default_settings(responses.sparkSession, _DUPLICATE_KEY_SETTINGS):
        parsed = ensure_parallelism(responses).withColumn("document", document)
    envelope = when(
        try_variant_get("document", "$[1]", "string") == _END_SENTINEL,
        try_variant_get("document", "$[0]", "struct<code: string, subCode: string>"),
    )
    with_envelope = parsed.withColumn("_envelope", envelope).selectExpr(
        "*", "_envelope.code AS code", "_envelope.subCode AS sub_code"
    )
    reason = (
        when(col("body").isNull(), "no_body")
        .when(col("_envelope").isNull(), "not_json")
        .when(~col("code").eqNullSafe(SUCCESS_CODE), "bad_code")
        .when(has_text("sub_code") & feed.sub_code_fails, "sub_code")
    )
    validated = with_envelope.withColumn(
        "code", parse_column("code", FRACTION)
    ).withColumn("reason", reason)
    return validated.withColumn("code", col("code").try_cast("int")).drop("_envelope")


def extract_payload(path: str, data_type: str) -> Column:
    """Extract the value at ``path`` from a validated response, or null if it is invalid."""
    return when(
        is_valid_response(), try_variant_get("document", f"$[0].{path}", data_type)
    )


def unwrap_pages(responses: DataFrame, feed: Feed) -> DataFrame:
    """Validate responses and add their ``records``, ``record_count`` and any ``next_cursor``.

    Only invalid responses retain their ``body``. A valid response without data has no records.
    """
    source_type, target_type = (
        _text_type(ArrayType(feed.record), feed, camel_case)
        for camel_case in (True, False)
    )
    record_count = array_size(extract_payload(feed.records_path, "array<variant>"))
    columns = {
        "records": extract_payload(feed.records_path, source_type).cast(target_type),
        "record_count": coalesce(record_count, lit(0)),
        "body": when(~is_valid_response(), col("body")),
    }
    if feed.cursor_path:
        columns["next_cursor"] = extract_payload(feed.cursor_path, "string")
    return validate_responses(responses, feed).withColumns(columns).drop("document")


def explode_page_records(
    pages: DataFrame, feed: Feed, *passthrough_columns: str
) -> DataFrame:
    """Return one row per record: ``passthrough_columns``, ``record_pos`` and its string fields."""
    exploded = pages.select(
        *passthrough_columns, posexplode("records").alias("record_pos", "_record")
    )
    records = exploded.select(*passthrough_columns, "record_pos", "_record.*")
    for name, alias in feed.spellings.items():
        if name in feed.record.names:
            records = records.withColumn(name, first_non_empty(alias, name)).drop(alias)
    return records


def read_records(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return the records of all valid responses, with one string column per distinct key.

    Intended for fields that no table declares yet; key discovery takes an extra pass. Nested values
    are returned as JSON strings. When names differ only in case, all but the first get a numeric
    suffix.
    """
    position_columns = ["response_id", "record_pos"]
    exploded = posexplode(
        extract_payload(feed.records_path, "array<map<string, string>>")
    )
    validated = validate_responses(responses, feed)
    records = materialize(
        validated.select("response_id", exploded.alias("record_pos", "record"))
    )
    keys = records.select(explode(map_keys("record"))).distinct()
    name_counts = Counter(position_columns)
    columns = []
    for (key,) in discover_columns(keys):
        name_counts[key.lower()] += 1
        name = (
            key
            if name_counts[key.lower()] == 1
            else f"{key}_{name_counts[key.lower()]}"
        )
        columns.append(f"record[{literal(key)}] AS {quoted(name)}")
    return records.selectExpr(*position_columns, *columns)


def _camel_case(name: str) -> str:
    first, *words = name.split("_")
    return first + "".join(map(str.capitalize, words))


def _text_type(data_type: DataType, feed: Feed, camel_case: bool) -> str:
    """Return the DDL for ``data_type`` with string leaf types and camel or snake case names."""
    if isinstance(data_type, ArrayType):
        return f"array<{_text_type(data_type.elementType, feed, camel_case)}>"
    if not isinstance(data_type, StructType):
        return "string"
    field_ddls = []
    for struct_field in data_type:
        name = _camel_case(struct_field.name) if camel_case else struct_field.name
        for alias in filter(None, (name, feed.spellings.get(struct_field.name))):
            field_ddls.append(
                f"{alias}: {_text_type(struct_field.dataType, feed, camel_case)}"
            )
    return f"struct<{', '.join(field_ddls)}>"
