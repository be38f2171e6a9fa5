"""The history of all raw order documents, partitioned by order date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    count,
    count_distinct,
    input_file_name,
    lit,
    to_date,
    trunc,
)

from orderloom.operators.merge import split_into_batches
from orderloom.scratch import Scratch
from orderloom.sinks.catalog import Database, Table
from orderloom.sinks.loads import append_rows
from orderloom.sinks.partitioning import Partitioning

ORDER_HISTORY = "order_history"


def append_order_history(docs: DataFrame, database: Database) -> Table:
    """Append all ``docs`` unchanged, one batch per calendar week of ``landed_at``, oldest first."""
    dated_docs = docs.withColumn("order_date", to_date("trade_time"))
    table = database.table(ORDER_HISTORY, dated_docs.schema, Partitioning("order_date"))
    with Scratch(database.spark) as scratch:
        staged = scratch.materialize(
            dated_docs.withColumn("week", _landing_week()), "week"
        )
        for batch in split_into_batches(staged, "week"):
            append_rows(table, batch.drop("week"))
    return table


def summarize_history_by_date(history: DataFrame) -> DataFrame:
    """Return record counts, total payment and file count per order date of the stored history."""
    return (
        history.withColumn("file", input_file_name())
        .groupBy("order_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("trade_no").alias("order_count"),
            count_distinct(_landing_week()).alias("load_count"),
            coalesce(F.sum(array_size("goods_detail.goods_no")), lit(0)).alias(
                "line_count"
            ),
            F.sum("payment").alias("payment"),
            count_distinct("file").alias("file_count"),
        )
    )


def _landing_week() -> Column:
    return trunc(to_date("landed_at"), "week")
