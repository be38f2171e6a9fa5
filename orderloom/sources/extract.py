"""Extract a paginated feed through a user-supplied page reader.

A fetch paginates through one time window or warehouse. Its pages are requested sequentially, so
parallelism comes from the number of fetches; plan windows small enough to have many. The page
reader handles request signing, transport and credentials.
"""

from __future__ import annotations

import json
import sys
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lit, monotonically_increasing_id, row_number, xxhash64
from pyspark.sql.types import StructType

from orderloom.sources.paging import INITIAL_CURSOR
from orderloom.sources.responses import SUCCESS_CODE, Feed

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of records the ERP returns per page.
PAGE_SIZE = 200
_RESPONSES_PER_BATCH = 50

# Takes a request and returns the response body. A request contains the fetch's columns, the
# feed's page column, the requested ``fields`` and the ``attempt`` number.
PageReader = Callable[[Mapping[str, Any]], str | None]


@dataclass(frozen=True)
class RequestPolicy:
    """Concurrency, rate limit and retry settings for the upstream service.

    At most ``connections`` fetches run concurrently. Each waits ``pause_seconds`` between pages,
    and ``backoff_seconds`` times the number of failed attempts before retrying a page.
    """

    connections: int = 8
    attempts: int = 5
    pause_seconds: float = 0.5
    backoff_seconds: float = 3.0


def build_window_fetches(windows: DataFrame) -> DataFrame:
    """Build one order feed fetch per ``window_start`` and ``window_end``, numbered sequentially.

    Whether the windows are fixed-size or planned, their count is bounded by the time range.
    """
    fetch_id = row_number().over(Window.orderBy("window_start")).cast("long")
    return windows.select(fetch_id.alias("fetch_id"), "window_start", "window_end")


def build_full_feed_fetch(
    spark: SparkSession, feed: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Build the single fetch for a feed not split by warehouse: ``total`` or ``warehouse_list``."""
    null_warehouse = spark.range(1, numPartitions=1).selectExpr(
        "string(NULL) AS warehouse_code"
    )
    return build_warehouse_fetches(null_warehouse, page_size).withColumn(
        "feed", lit(feed)
    )


def build_warehouse_fetches(
    warehouse_codes: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Build one stock feed fetch per row of ``warehouse_codes``, which must be distinct."""
    return warehouse_codes.select(
        xxhash64("warehouse_code").alias("fetch_id"),
        lit("warehouse").alias("feed"),
        "warehouse_code",
        lit(page_size).alias("page_size"),
    )


def extract_feed(
    fetches: DataFrame,
    feed: Feed,
    reader: PageReader,
    output_dir: str,
    policy: RequestPolicy = RequestPolicy(),
) -> DataFrame:
    """Run all ``fetches`` on the executors and land every response, including failures.

    ``fetches`` has a ``fetch_id``, any other columns the reader needs and, for page-number
    pagination, a ``page_size``. Responses are written to ``output_dir``, which must not exist, and
    read back, so downstream actions never call the service again. A retried task repeats only its
    own fetches.
    """
    paginator = _Paginator(
        reader,
        policy,
        feed.field_list(),
        feed.page_column,
        feed.records_path,
        feed.cursor_path,
        feed.sub_code_fails,
    )
    page_type = "string" if feed.cursor_path else "int"
    response_fields = StructType.fromDDL(
        f"{feed.page_column} {page_type}, attempt int, landed_at timestamp_ntz,"
        " body string, error string"
    )
    responses = (
        fetches.repartition(policy.connections)
        .mapInArrow(
            partial(_fetch_batches, paginator),
            StructType([*fetches.schema, *response_fields]),
        )
        .select(monotonically_increasing_id().alias("response_id"), "*")
    )
    responses.write.parquet(output_dir)
    return fetches.sparkSession.read.schema(responses.schema).parquet(output_dir)


@dataclass(frozen=True)
class _Paginator:
    """Executor-side paginator. Holds plain values, as ``Feed`` may not be importable there."""

    reader: PageReader
    pacing: RequestPolicy
    fields: str
    page_column: str
    records_path: str
    cursor_path: str | None
    sub_code_fails: bool

    def responses(self, fetch: dict) -> Iterator[dict]:
        """Yield every response of a fetch until it ends, cycles or exhausts a page's retries."""
        page = INITIAL_CURSOR if self.cursor_path else 0
        visited = set()
        while page is not None and page not in visited:
            time.sleep(self.pacing.pause_seconds if visited else 0)
            visited.add(page)
            for attempt in range(1, self.pacing.attempts + 1):
                time.sleep(self.pacing.backoff_seconds * (attempt - 1))
                response = self._request(
                    {**fetch, self.page_column: page, "attempt": attempt}
                )
                yield response
                document = self._good_document(response["body"])
                if document is not None:
                    break
            else:
                return
            page = self._next_page(fetch, page, document)

    def _request(self, request: dict) -> dict:
        try:
            body, error = self.reader({**request, "fields": self.fields}), None
        except Exception as exc:
            # Record only the exception type: the message may contain a signed URL.
            body, error = None, type(exc).__name__
        return {**request, "landed_at": datetime.now(), "body": body, "error": error}

    def _good_document(self, body: str | None) -> dict | None:
        try:
            document = json.loads(body or "")
        except ValueError:
            return None
        if not isinstance(document, dict) or str(document.get("code")) != str(
            SUCCESS_CODE
        ):
            return None
        has_sub_code = document.get("subCode") not in (None, "")
        return None if self.sub_code_fails and has_sub_code else document

    def _next_page(
        self, fetch: dict, page: str | int, document: dict
    ) -> str | int | None:
        records = _get_nested_value(document, self.records_path)
        record_count = len(records) if isinstance(records, list) else 0
        if not record_count:
            return None
        if not self.cursor_path:
            return page + 1 if record_count >= fetch["page_size"] else None
        cursor = _get_nested_value(document, self.cursor_path)
        return None if cursor in (None, "") else str(cursor)


def _get_nested_value(value: Any, path: str) -> Any:
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def _fetch_batches(
    walk: _Paginator, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    response_fields = {
        walk.page_column: pa.string() if walk.cursor_path else pa.int32(),
        "attempt": pa.int32(),
        "landed_at": pa.timestamp("us"),
        "body": pa.string(),
        "error": pa.string(),
    }
    for batch in batches:
        schema = pa.schema([*batch.schema, *pa.schema(response_fields)])
        buffer = []
        for fetch in batch.to_pylist():
            for response in walk.responses(fetch):
                buffer.append(response)
                if len(buffer) == _RESPONSES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer = []
        yield pa.RecordBatch.from_pylist(buffer, schema)
