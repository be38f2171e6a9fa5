"""Current stock from a stream of pulls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from orderloom.functions.measures import sum_amounts
from orderloom.operators.joins import lookup_join
from orderloom.scratch import Scratch
from orderloom.sinks.catalog import Database
from orderloom.sinks.loads import merge_batch
from orderloom.sinks.partitioning import Partitioning
from orderloom.streaming.runner import for_each_batch

_KEY = ("warehouse_name", "goods_no", "sku_name", "pulled_on")
STOCK_FIELDS = (*_KEY, "current_quantity", "can_use_quantity")
# Warehouse names do not make good folder names, so the table is partitioned by their hashes.
_WAREHOUSE_PARTITIONING = Partitioning("warehouse_bucket")
_NUM_BUCKETS = 1024


def maintain_latest_stock(
    stock_records: DataFrame, database: Database, every: str | None = None
) -> DataFrame:
    """Keep stock per warehouse and SKU, each warehouse's newest pull replacing its older ones.

    Rows of the same pull add up over batches, late rows of an older pull change nothing, and a
    warehouse that misses a pull keeps its last one. A batch rewrites only its own warehouses.
    """
    records = stock_records.selectExpr(
        *_KEY,
        "1L AS record_count",
        "current_quantity AS stock_qty",
        "can_use_quantity AS available_qty",
    )
    records = records.withColumn(
        _WAREHOUSE_PARTITIONING.name, pmod(F.hash("warehouse_name"), _NUM_BUCKETS)
    )
    table = database.table(
        "latest_stock", _aggregate_stock(records).schema, _WAREHOUSE_PARTITIONING
    )

    def apply(batch: DataFrame, batch_id: int, scratch: Scratch) -> None:
        def combine(stored: DataFrame) -> DataFrame:
            return _newest(stored.unionByName(batch), scratch)

        merge_batch(
            table, batch_id, combine, _WAREHOUSE_PARTITIONING.partitions_of(batch)
        )

    for_each_batch(database, table.name, records, apply, every)
    return table.read().drop(_WAREHOUSE_PARTITIONING.name)


def _newest(stock: DataFrame, scratch: Scratch) -> DataFrame:
    # Once stored, the list of pulls has a known size, so the stock is not shuffled to meet it.
    pulls = stock.groupBy("warehouse_name").agg(F.max("pulled_on").alias("pulled_on"))
    newest = lookup_join(
        stock, scratch.materialize(pulls), pulls.columns, "inner", nulls_match=True
    )
    return _aggregate_stock(newest)


def _aggregate_stock(stock: DataFrame) -> DataFrame:
    return stock.groupBy(*_KEY, _WAREHOUSE_PARTITIONING.name).agg(
        F.sum("record_count").alias("record_count"),
        sum_amounts("stock_qty").alias("stock_qty"),
        sum_amounts("available_qty").alias("available_qty"),
    )
