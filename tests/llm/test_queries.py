"""End-to-end tests for the built-in corpus queries and pipeline on full tables."""

import re
import zlib

import pytest

import corpus_pipeline
from orderloom.llm import queries
from orderloom.llm.tables import read_corpus, store
from orderloom.plain_sql import load_plain_sql
from orderloom.sources.tables import table_path
from tests.builders import make_df
from tests.llm.corpus import collect_by_id, with_conflicting_columns, split_words
from tests.support import assert_same_rows, run_duckdb_query


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def join_with_corpus(query, spark, data_dir: str, table: str):
    return (
        query(spark, data_dir)
        .join(read_corpus(spark, data_dir, table), "doc_id")
        .toPandas()
    )


@pytest.mark.parametrize(
    "query", [queries.near_duplicates, queries.embedding_duplicates]
)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_same_rows(
        query(spark, data_dir).toArrow(),
        run_duckdb_query(load_plain_sql(query), data_dir),
    )


def test_adaptive_thresholds_match_quality_labels(spark, data_dir):
    rows = join_with_corpus(queries.quality_verdicts, spark, data_dir, "labels").query(
        "not base_failed"
    )
    assert (rows.kept == rows.quality).mean() > 0.99


def test_mixing_downsamples_low_quality_documents(spark, data_dir):
    rows = join_with_corpus(queries.mixing_rates, spark, data_dir, "labels")
    low_quality_rate, high_quality_rate = rows.groupby("quality").rate.mean()
    assert low_quality_rate < 0.8 < high_quality_rate


def test_predicts_language_of_held_out_documents(spark, data_dir):
    rows = join_with_corpus(queries.language_predictions, spark, data_dir, "documents")
    assert list(rows.held_out) == [zlib.crc32(b"%d" % n) % 3 == 1 for n in rows.doc_id]
    assert (rows.lang == rows.lang_pred)[rows.held_out].mean() > 0.99


def test_predicts_toxicity_of_held_out_documents(spark, data_root):
    rows = join_with_corpus(
        queries.toxicity_scores, spark, str(data_root / "sf0.1"), "labels"
    )
    false_positive_rate, recall = rows[rows.held_out].groupby("toxic").predicted.mean()
    assert false_positive_rate < 0.01 and recall > 0.9


def test_shard_sizes_and_checksums_use_utf8_bytes(spark, data_dir):
    rows = join_with_corpus(queries.interleaved_shards, spark, data_dir, "documents")
    assert list(rows["size"]) == [len(text.encode()) + 8 for text in rows.text]
    assert list(rows.text_crc32) == [zlib.crc32(text.encode()) for text in rows.text]


def test_each_pipeline_stage_applies_its_transformation(spark, data_dir):
    input_df = read_corpus(spark, data_dir)
    first_row = input_df.where("doc_id = 0").first()
    words = first_row.text.split()
    edge_cases = [(-1, "1 2"), (-2, None), (-3, ""), (-4, " ".join(words[::2] * 300))]
    edge_cases += [(None, " ".join(words[::-1])), tuple(first_row)]
    docs = with_conflicting_columns(
        input_df.union(make_df(spark, input_df.schema, *edge_cases))
    )
    columns = docs.columns
    snapshots = [collect_by_id(docs)]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns, name
        input_count = docs.count()
        docs = store(stage(spark, docs, data_dir))
        snapshots.append(collect_by_id(docs))
    raw, identified, deduped, sanitised, resampled, encoded = snapshots
    rejected_ids = raw.keys() - identified.keys()
    assert rejected_ids >= {-1, -2, -3} and all(
        len(split_words(raw[n].text)) <= 2 for n in rejected_ids
    )
    assert len({row.text for row in deduped.values()}) == len(deduped) < len(identified)
    assert sanitised.keys() == deduped.keys() > {None, -4, 0}
    for doc_id, row in sanitised.items():
        assert "@mail" not in row.text and row.n_chars == len(row.text)
        assert row.text == raw[doc_id].text or re.search("[0-9@]", raw[doc_id].text)
    assert encoded.keys() == resampled.keys() < sanitised.keys()
    assert docs.count() == input_count > len(resampled)


def test_pipeline_returns_no_rows_for_empty_input(spark, data_dir, tmp_path):
    for name in ("documents", "labels"):
        read_corpus(spark, data_dir, name).limit(0).write.parquet(
            table_path(tmp_path, name)
        )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).isEmpty()
