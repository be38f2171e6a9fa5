"""Corpus builders and test helpers. All texts, names and numbers are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

SCHEMA = "doc_id long, text string, lang string, source string"
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "kept",
    "digest",
    "counts",
    "weight",
    "spans",
    "prediction",
    "a.b",
)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` tuples with optional language and source."""
    return make_df(
        spark, SCHEMA, *[(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    )


def make_numbered_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def generate_text(
    seed: int, num_words: int, letters: str = "abcdefghijklmnop", longest: int = 7
) -> str:
    rng = random.Random(seed)
    word_chars = (
        rng.choices(letters, k=rng.randint(3, longest)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_chars))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))


def reference_connected_components(
    node_ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    component_ids = {node: node for node in node_ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids
