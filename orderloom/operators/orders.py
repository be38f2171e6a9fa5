"""Derive the current state of each order from its landed document versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, expr, lit

from orderloom.functions.measures import NET_FIELDS, net_amount
from orderloom.functions.text import first_non_empty
from orderloom.operators.dedupe import keep_last_per_key
from orderloom.operators.reshape import LINES, flatten_lines

# Sorts an order's documents oldest first. Null timestamps sort first; ingestion order breaks ties.
VERSION_ORDER = ("gmt_modified", "doc_id")

# Codes that the ERP uses in order headers and lines.
READY_TO_SHIP = 30
CANCELLED = 90
GIFT = "1"
REFUNDED = "2"
REFUND_CLAIMS = ("1", "2", "3")


def is_deleted() -> Column:
    """Return true only where the delete flag is 1; a null flag means not deleted."""
    return col("is_delete").eqNullSafe(1)


def is_cancelled() -> Column:
    return col("trade_status").eqNullSafe(CANCELLED)


def is_gift() -> Column:
    return col("is_gift").eqNullSafe(GIFT)


def is_refunded() -> Column:
    return col("refund_status").eqNullSafe(REFUNDED)


def shipping_warehouse() -> Column:
    """Return the line's warehouse, falling back to the order's."""
    return first_non_empty("inventory_warehouse_name", "warehouse_name")


def element_count(array: Column | str) -> Column:
    """Return the length of an array, or zero if it is null."""
    return coalesce(array_size(array), lit(0))


def select_line_fields(*names: str) -> Column:
    """Project the line array to ``names`` in a form that allows Parquet nested column pruning."""
    return expr(
        f"arrays_zip({', '.join(f'{LINES}.{name}' for name in names)}) AS {LINES}"
    )


def exclude_deleted(docs: DataFrame) -> DataFrame:
    return docs.filter(~is_deleted())


def exclude_gifts(lines: DataFrame) -> DataFrame:
    return lines.filter(~is_gift())


def get_latest_documents(
    docs: DataFrame, *columns: Column | str, where: Column | None = None
) -> DataFrame:
    """Return the key, version and ``columns`` of each order's latest document, even if deleted.

    ``where`` applies to the latest document. Filtering before deduplication would let an older
    document replace a newer one that fails the predicate. Non-matching documents therefore still
    take part in deduplication, but only their key and version columns are read and shuffled.
    """
    id_columns = ("trade_no", *VERSION_ORDER)
    payload_columns = [
        c for c in columns if not (isinstance(c, str) and c in id_columns)
    ]
    if where is None:
        return keep_last_per_key(
            docs.select(*id_columns, *payload_columns), ["trade_no"], VERSION_ORDER
        )
    matched = docs.filter(where).select(
        *id_columns, *payload_columns, lit(True).alias("_passes")
    )
    unmatched = docs.filter(~where.eqNullSafe(True)).select(*id_columns)
    candidates = matched.unionByName(unmatched, allowMissingColumns=True)
    return (
        keep_last_per_key(candidates, ["trade_no"], VERSION_ORDER)
        .filter("_passes")
        .drop("_passes")
    )


def get_current_orders(
    docs: DataFrame, *columns: Column | str, where: Column | None = None
) -> DataFrame:
    """Like :func:`get_latest_documents`, but exclude orders whose latest document is a deletion."""
    latest_docs = get_latest_documents(
        docs, *columns, is_deleted().alias("_deleted"), where=where
    )
    return latest_docs.filter("NOT _deleted").drop("_deleted")


def get_current_lines(
    docs: DataFrame,
    header_columns: Sequence[Column | str],
    line_fields: Sequence[str],
    where: Column | None = None,
    keep_lineless: bool = False,
) -> DataFrame:
    """Return one row per line of each current order.

    Rows have ``trade_no``, ``header_columns``, ``line_pos`` and ``line_fields``, where the derived
    field ``net`` is the line's net amount. The result is still partitioned by order, so grouping
    it by ``trade_no`` needs no further shuffle.
    """
    source_fields = [
        name
        for field in line_fields
        for name in (NET_FIELDS if field == "net" else [field])
    ]
    orders = get_current_orders(
        docs,
        *header_columns,
        select_line_fields(*dict.fromkeys(source_fields)),
        where=where,
    )
    lines = flatten_lines(orders, keep_lineless=keep_lineless)
    return lines.withColumn("net", net_amount()) if "net" in line_fields else lines


def get_order_versions(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate by order and modification time, keeping the last ingested document."""
    timestamped_docs = docs.filter(col("gmt_modified").isNotNull())
    versions = timestamped_docs.select("trade_no", *VERSION_ORDER, *columns)
    return keep_last_per_key(versions, ["trade_no", "gmt_modified"], ["doc_id"]).drop(
        "doc_id"
    )
