"""Run streaming queries with checkpoints stored alongside their tables.

By default a job processes all available data and stops, which suits scheduled runs; the next call
resumes from the checkpoint. If the trigger interval ``every`` is set, it keeps running instead.

No job sets a watermark, because documents can arrive weeks late and must still be processed. State
is therefore retained indefinitely on disk and grows with the number of keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderloom.scratch import Scratch
from orderloom.session import default_settings, is_local_mode
from orderloom.sinks.catalog import Database

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def append_to_tables(
    database: Database, streams: Mapping[str, DataFrame], every: str | None = None
) -> None:
    """Append each stream to the table named by its key, using Spark's exactly-once file sink."""
    with _await_queries(database.spark) as queries:
        for name, stream_df in streams.items():
            writer = _build_writer(stream_df, database, name, every).format("parquet")
            path = (database.folder / "tables" / name).path
            queries.append(writer.toTable(database.qualified(name), path=path))
    for name in streams:
        database.spark.catalog.refreshTable(database.qualified(name))


def for_each_batch(
    database: Database,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int, Scratch], None],
    every: str | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch's new or updated rows, ID and scratch space.

    The last batch may be reprocessed after a restart, so ``process_batch`` must be idempotent. For
    a stateful stream it should materialize the batch first, so that state is updated only once and
    downstream steps use adaptive query execution (AQE), which Spark disables in stateful streams.
    """

    def process_with_scratch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(database.spark) as scratch:
            process_batch(batch_df, batch_id, scratch)

    with _await_queries(database.spark) as queries:
        writer = _build_writer(stream_df, database, name, every).outputMode("update")
        queries.append(writer.foreachBatch(process_with_scratch).start())


def get_stream_join_settings(spark: SparkSession) -> dict[str, str]:
    """Return stream-stream join settings, or an empty dict if a non-RocksDB provider is set.

    Even an empty state store uses memory and preallocates disk space. These settings use one store
    per partition instead of four and disable preallocation.
    """
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    if provider and not provider.endswith(".RocksDBStateStoreProvider"):
        return {}
    return {
        "spark.sql.streaming.join.stateFormatVersion": "3",
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    }


def _build_writer(
    stream_df: DataFrame, database: Database, name: str, every: str | None
) -> DataStreamWriter:
    checkpoint = database.state_folder / "checkpoints" / name
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint.path)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


@contextmanager
def _await_queries(spark: SparkSession) -> Iterator[list[StreamingQuery]]:
    """Wait for the queries started in the block; if one fails, stop the others and raise."""
    settings = dict(_ROCKSDB_STATE_SETTINGS)
    if is_local_mode(spark):
        # Each shuffle partition has its own state store, and AQE cannot coalesce them.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    queries: list[StreamingQuery] = []
    try:
        with default_settings(spark, settings):
            yield queries
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
