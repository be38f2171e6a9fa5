"""Reconstruct each fetch's page sequence from landed responses and check it for completeness.

Responses may be out of order, duplicated or missing. A fetch consists of the first valid response
for each page reachable from the first page through the feed's pagination.
All of this runs on page metadata; the records themselves are joined in last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from orderloom.functions.measures import or_zero
from orderloom.functions.text import has_text
from orderloom.operators.chains import walk_chains
from orderloom.operators.dedupe import keep_first_per_key
from orderloom.operators.joins import lookup_join
from orderloom.scratch import materialize
from orderloom.sources.responses import (
    Feed,
    is_valid_response,
    explode_page_records,
    unwrap_pages,
)

INITIAL_CURSOR = ""
# End states of a fetch with no missing pages. The incomplete end states are 'broken' and 'loop'.
COMPLETE_END_STATES = ("empty_page", "no_cursor", "short_page")


def pages_read(pages: DataFrame, feed: Feed) -> DataFrame:
    """Select the valid, reachable unwrapped ``pages``, with their ``page_no`` in the fetch.

    A page that completes its fetch has an ``end_state``; any other page references the next one
    in ``successor``.
    """
    resolved_pages = (
        _follow_cursors(pages) if feed.cursor_path else _follow_page_numbers(pages)
    )
    return resolved_pages.select(
        "fetch_id", "response_id", "page_no", "record_count", "successor", "end_state"
    )


def extract_fetched_records(
    pages: DataFrame, resolved_pages: DataFrame, feed: Feed, *passthrough_columns: str
) -> DataFrame:
    """Return the records of ``resolved_pages`` with ``fetch_id``, ``page_no`` and ``record_pos``.

    Each record also includes its page's ``passthrough_columns``.
    """
    numbered_pages = pages.join(
        resolved_pages.select("response_id", "page_no"), "response_id"
    )
    return explode_page_records(
        numbered_pages, feed, "fetch_id", "page_no", *passthrough_columns
    )


def scan_feed(responses: DataFrame, feed: Feed) -> DataFrame:
    """Return the records of all reachable pages in ``responses``, including incomplete fetches."""
    pages = materialize(unwrap_pages(responses, feed).drop("body"))
    return extract_fetched_records(pages, pages_read(pages, feed), feed)


def audit_fetches(pages: DataFrame, resolved_pages: DataFrame) -> DataFrame:
    """Return each fetch's response, page and record counts, end state and ``complete`` flag."""
    response_counts = pages.groupBy("fetch_id").agg(
        count("*").alias("responses"), count("reason").alias("failed_responses")
    )
    # Successors are unique unless the last page points back to an already visited page.
    has_cycle = count_distinct("successor") < count("successor")
    pagination_stats = resolved_pages.groupBy("fetch_id").agg(
        count("*").alias("pages_read"),
        F.sum("record_count").alias("records_read"),
        coalesce(F.max("end_state"), when(has_cycle, "loop")).alias("end_state"),
    )
    end_state = coalesce("end_state", lit("broken"))
    unused_count = col("responses") - col("failed_responses") - or_zero("pages_read")
    return response_counts.join(pagination_stats, "fetch_id", "left").select(
        "fetch_id",
        "responses",
        "failed_responses",
        or_zero("pages_read").alias("pages_read"),
        or_zero("records_read").alias("records_read"),
        unused_count.alias("unused_responses"),
        end_state.alias("end_state"),
        end_state.isin(*COMPLETE_END_STATES).alias("complete"),
    )


def _first_valid_responses(
    pages: DataFrame, page_column: str, *columns: str
) -> DataFrame:
    page_key = ["fetch_id", page_column]
    valid_pages = pages.filter(is_valid_response()).select(
        *page_key, "response_id", "record_count", *columns
    )
    return keep_first_per_key(valid_pages, page_key, ["response_id"])


def _follow_cursors(pages: DataFrame) -> DataFrame:
    end_state = when(col("record_count") == 0, "empty_page").when(
        ~has_text("next_cursor"), "no_cursor"
    )
    links = _first_valid_responses(pages, "scroll_id", "next_cursor").select(
        col("fetch_id").alias("chain"),
        col("scroll_id").alias("node"),
        when(end_state.isNull(), col("next_cursor")).alias("successor"),
        end_state.alias("end_state"),
        "response_id",
        "record_count",
    )
    reachable_pages = walk_chains(links, INITIAL_CURSOR)
    return reachable_pages.withColumnsRenamed({"chain": "fetch_id", "step": "page_no"})


def _follow_page_numbers(pages: DataFrame) -> DataFrame:
    """Select each fetch's pages from 0 through the first that is short or has no next page."""
    numbered_pages = pages.filter(col("page_index") >= 0).withColumnRenamed(
        "page_index", "page_no"
    )
    is_short = col("record_count") < col("page_size")
    valid_pages = _first_valid_responses(
        numbered_pages, "page_no", "page_size"
    ).withColumns(
        {
            "end_state": when(is_short, "short_page"),
            "successor": when(~is_short, col("page_no").cast("long") + 1),
        }
    )
    next_pages = valid_pages.selectExpr(
        "fetch_id", "page_no AS successor", "true AS next"
    )
    page_bounds = (
        valid_pages.join(next_pages, ["fetch_id", "successor"], "left")
        .groupBy("fetch_id")
        .agg(
            F.min("page_no").alias("first_page"),
            F.min(when(col("next").isNull(), col("page_no"))).alias("last_page"),
        )
        .filter("first_page = 0")
    )
    return lookup_join(valid_pages, page_bounds, ["fetch_id"], "inner").filter(
        "page_no <= last_page"
    )
