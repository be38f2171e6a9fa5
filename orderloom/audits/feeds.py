"""Feed audits: incomplete fetches, failed responses and schema drift."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    posexplode_outer,
    schema_of_variant,
    try_variant_get,
    when,
)

from orderloom.operators.joins import lookup_join
from orderloom.operators.reshape import union_batches
from orderloom.scratch import materialize
from orderloom.sinks.runs import JobRun
from orderloom.sources.paging import audit_fetches, pages_read
from orderloom.sources.responses import (
    ORDER_FEED,
    Feed,
    is_valid_response,
    extract_payload,
    unwrap_pages,
    validate_responses,
)

_RECORDS_SCHEMA = "array<map<string, variant>>"


def fetch_audit(responses: DataFrame, feed: Feed) -> DataFrame:
    """Check each fetch for completeness before it is used to overwrite a table."""
    pages = materialize(unwrap_pages(responses, feed).drop("records", "body"))
    return audit_fetches(pages, pages_read(pages, feed))


def quarantine_rejected_responses(
    sources: Mapping[str, tuple[DataFrame, Feed]], run: JobRun
) -> DataFrame:
    """Return invalid responses from the landing tables, flagging those recovered by a retry.

    The responses are also written, with their bodies, to the quarantine of ``run``.
    """
    all_responses = materialize(
        union_batches(
            unwrap_pages(responses, feed).select(
                lit(name).alias("source_table"),
                "response_id",
                "fetch_id",
                col(feed.page_column).cast("string").alias("page"),
                "reason",
                "code",
                "sub_code",
                "body",
            )
            for name, (responses, feed) in sources.items()
        )
    )
    run.quarantine("failed_responses", all_responses, ~is_valid_response())
    page_keys = ["source_table", "fetch_id", "page"]
    valid_pages = (
        all_responses.filter(is_valid_response())
        .select(*page_keys, lit(True).alias("recovered"))
        .distinct()
    )
    rejected = lookup_join(
        all_responses.filter(~is_valid_response()), valid_pages, page_keys
    )
    return rejected.fillna({"recovered": False}).drop("page", "body")


def profile_order_fields(responses: DataFrame) -> DataFrame:
    """Profile every order and line field by frequency and JSON type.

    Field names are discovered from the data, so new, renamed or retyped fields show up here first.
    """
    orders = validate_responses(responses, ORDER_FEED).select(
        explode(extract_payload(ORDER_FEED.records_path, _RECORDS_SCHEMA)).alias(
            "order"
        )
    )
    lines = try_variant_get(col("order")["goodsDetail"], "$", _RECORDS_SCHEMA)
    order_and_lines = concat(
        array("order"), coalesce(lines, array().cast(_RECORDS_SCHEMA))
    )
    fields = orders.select(posexplode(order_and_lines).alias("place", "record")).select(
        when(col("place") == 0, "order").otherwise("line").alias("level"),
        posexplode_outer("record").alias("field_pos", "field_name", "value"),
    )
    value_type = col("kind")
    is_nested = value_type.startswith("ARRAY") | value_type.startswith("OBJECT")
    string_value = when(value_type == "STRING", col("value").cast("string"))
    count_conditions = {
        "null_values": value_type == "VOID",
        "text_values": value_type == "STRING",
        "number_values": ~is_nested & ~value_type.isin("VOID", "STRING", "BOOLEAN"),
        "boolean_values": value_type == "BOOLEAN",
        "nested_values": is_nested,
        "empty_texts": string_value == "",
    }
    field_stats = materialize(
        fields.withColumn("kind", schema_of_variant("value"))
        .groupBy("level", "field_name")
        .agg(
            count_if(coalesce("field_pos", lit(0)) == 0).alias("records_opened"),
            count("*").alias("present"),
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
    )
    record_counts = field_stats.groupBy("level").agg(
        F.sum("records_opened").alias("records")
    )
    absent_count = (col("records") - col("present")).alias("absent")
    profile = lookup_join(
        field_stats.filter("field_name IS NOT NULL"), record_counts, ["level"]
    )
    return profile.select(
        "level", "field_name", "present", absent_count, *count_conditions
    )
