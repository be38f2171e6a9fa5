"""Approximate aggregates stay within error bounds, and models beat baselines on held-out orders."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from orderloom.models import listing_match, queries, recommendations
from orderloom.models.demand import forecast_weekly_demand
from orderloom.models.refund_risk import score_refund_risk
from orderloom.models.segments import CENTRES_TABLE, segment_customers
from orderloom.models.shipping_time import predict_shipping_hours
from orderloom.reports import queries as reports
from orderloom.sinks.runs import JobRun
from orderloom.sources.tables import read_table
from tests.builders import (
    parse_datetime,
    day,
    make_order_docs,
    make_df,
    make_landed_table,
    make_line,
    make_order,
)
from tests.support import to_sorted_rows, run_duckdb_query

CURRENT_ORDERS_CTE = """
    WITH o AS (
        FROM order_docs QUALIFY is_delete IS DISTINCT FROM 1 AND row_number() OVER (
            PARTITION BY trade_no ORDER BY gmt_modified DESC NULLS LAST, doc_id DESC) = 1
    ), l AS (SELECT customer_code, trade_time, unnest(goods_detail, max_depth := 2) FROM o)
"""


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.1")


def query_current_orders(data_dir, sql):
    """Run ``sql`` in DuckDB over current orders ``o`` and their lines ``l``; return sorted rows."""
    return to_sorted_rows(run_duckdb_query(CURRENT_ORDERS_CTE + sql, data_dir))


def test_approx_distinct_customers_are_within_five_percent(spark, data_dir):
    exact = query_current_orders(
        data_dir,
        """SELECT ['shop_month', 'shop', 'month', 'total'][grouping(shop_name, month) + 1],
            shop_name, month, count(*), count(DISTINCT customer_code)
        FROM (SELECT *, date_trunc('month', trade_time)::DATE AS month FROM o)
        WHERE month IS NOT NULL AND customer_code <> '' GROUP BY CUBE (shop_name, month)""",
    )
    estimates = to_sorted_rows(reports.approx_distinct_customers(spark, data_dir))
    assert [row[:4] for row in estimates] == [row[:4] for row in exact]
    assert all(
        abs(a[4] - b[4]) <= max(2, b[4] * 0.05) for a, b in zip(estimates, exact)
    )


def test_shipping_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = """SELECT warehouse_name, list(epoch_us(consign_time - pay_time) // 1000000)
        FROM o WHERE consign_time >= pay_time GROUP BY 1"""
    durations_by_warehouse = dict(query_current_orders(data_dir, sql))
    estimates = to_sorted_rows(reports.approx_shipping_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in estimates} == {
        k: len(v) for k, v in durations_by_warehouse.items()
    }
    for warehouse, _, *quantiles in estimates:
        durations = np.array(durations_by_warehouse[warehouse])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in durations
            assert (
                (durations < value).mean() - 0.005
                <= probability
                <= (durations <= value).mean() + 0.005
            )


def test_forecast_beats_last_week_and_zero_baselines(spark, data_dir):
    forecast = to_sorted_rows(queries.goods_demand_forecast(spark, data_dir))
    assert [row[:3] for row in forecast] == query_current_orders(
        data_dir,
        """SELECT goods_no,
            sum(if(trade_time::DATE BETWEEN '2025-06-12' AND '2025-06-18', sell_count, 0)),
            sum(if(trade_time::DATE BETWEEN '2025-06-19' AND '2025-06-25', sell_count, 0))
        FROM l WHERE sell_count > 0 AND goods_no <> ''
        GROUP BY 1 HAVING min(trade_time) < '2025-06-19'""",
    )
    previous, actual, predicted = np.array([row[1:] for row in forecast], dtype=float).T
    assert predicted.min() >= 0
    assert abs(actual - predicted).sum() < min(
        abs(actual - previous).sum(), actual.sum()
    )


def test_forecast_has_no_leakage_from_target_week(spark, run):
    def make_sale(goods, time, count=5):
        return make_order(
            f"{goods}{time}", make_line(None, goods, sell_count=count), trade_time=time
        )

    weeks = ("2025-05-25", "2025-06-01", "2025-06-08", "2025-06-18 23:59")
    steady_sales = [make_sale(goods, time) for goods in "ab" for time in weeks]
    edge_cases = [
        make_sale("b", "2025-06-19", 900),
        make_sale("new", "2025-06-20"),
        make_sale("a", None),
        make_sale("", None),
    ]
    forecast = forecast_weekly_demand(
        make_order_docs(spark, *steady_sales, *edge_cases), day("2025-06-19"), run
    )
    assert to_sorted_rows(forecast) == [
        ("a", 5, 0, pytest.approx(5)),
        ("b", 5, 900, pytest.approx(5)),
    ]
    assert spark.read.json(f"{run.folder.path}/summary.json").first().zero_error == 900


def test_refund_scores_rank_refunded_lines_higher(spark, data_dir, run):
    order_docs = read_table(spark, data_dir, "order_docs")
    scored = score_refund_risk(order_docs, parse_datetime("2025-05-26"), run).toPandas()
    sql = "SELECT count(*), count_if(refund_status = '2') FROM l WHERE trade_time >= '2025-05-26'"
    ((line_count, refunded_count),) = query_current_orders(data_dir, sql)
    assert (len(scored), scored.refunded.sum()) == (line_count, int(refunded_count))
    assert scored.refund_probability.between(0, 1).all()
    mean_rank = scored.refund_probability.rank()[scored.refunded].mean()
    auc = (mean_rank - (int(refunded_count) + 1) / 2) / (
        line_count - int(refunded_count)
    )
    assert auc >= 0.65
    assert run.scores["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_shipping_predictions_beat_median_baseline(spark, data_dir):
    hours_sql = "epoch(consign_time - pay_time) / 3600"
    ((median, holdout_count),) = query_current_orders(
        data_dir,
        f"""SELECT median({hours_sql}) FILTER (pay_time < '2025-05-26'),
            count(*) FILTER (pay_time >= '2025-05-26') FROM o WHERE {hours_sql} >= 0""",
    )
    predictions = queries.shipping_time_model(spark, data_dir).toPandas()
    assert (
        len(predictions) == holdout_count
        and predictions.predicted_hours.between(0, 1e6).all()
    )
    mae = (predictions.actual_hours - predictions.predicted_hours).abs().mean()
    assert mae <= 0.85 * (predictions.actual_hours - median).abs().mean()


@pytest.mark.parametrize("past_orders", [0, 1])
def test_models_handle_sparse_history_and_unseen_values(spark, database, past_orders):
    train_fields = {
        "trade_time": "2025-05-01",
        "pay_time": "2025-05-01",
        "consign_time": "2025-05-02",
    }
    holdout_fields = {
        "pay_time": "2025-06-20",
        "consign_time": "2025-06-20",
        "shop_name": "unseen",
    }
    history = [make_order("old", make_line(), **train_fields)][:past_orders]
    order_docs = make_order_docs(
        spark,
        *history,
        make_order("new", None, make_line(sell_price="9e13"), **holdout_fields),
    )
    cutoff = parse_datetime("2025-06-01")
    risks = to_sorted_rows(
        score_refund_risk(order_docs, cutoff, JobRun(database, "refunds"))
    )
    assert len(risks) == 2 and all(0 <= row[-1] <= 1 for row in risks)
    predictions = predict_shipping_hours(order_docs, cutoff, JobRun(database, "waits"))
    ((_, actual_hours, predicted_hours),) = to_sorted_rows(predictions)
    assert actual_hours == 0 and 0 <= predicted_hours < 25


def test_segments_explain_most_of_the_variance(spark, data_dir, database):
    order_docs = read_table(spark, data_dir, "order_docs")
    customers = to_sorted_rows(
        segment_customers(order_docs, day("2025-06-25"), database)
    )
    assert [row[:4] for row in customers] == query_current_orders(
        data_dir,
        """SELECT customer_code, DATE '2025-06-25' - max(trade_time)::DATE, count(*),
            coalesce(sum(payment), 0)
        FROM o WHERE customer_code <> '' AND trade_time < '2025-06-26' GROUP BY 1""",
    )
    features = np.log1p(np.array([row[1:4] for row in customers], dtype=float).clip(0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = [features[[row[4] == n for row in customers]] for n in range(5)]
    assert (
        sum(((s - s.mean(axis=0)) ** 2).sum() for s in segments)
        <= 0.45 * (features**2).sum()
    )
    centres = to_sorted_rows(database.read(CENTRES_TABLE))
    assert np.allclose(
        [row[2:5] for row in centres], [s.mean(axis=0) for s in segments]
    )


def test_customers_with_identical_features_share_a_segment(spark, database):
    order_docs = make_order_docs(
        spark,
        *(make_order(code or "none", customer_code=code) for code in ("a", "b", "")),
    )
    assert to_sorted_rows(
        segment_customers(order_docs, day("2025-06-25"), database), "segment"
    ) == [(0,), (0,)]


def test_recommendations_exclude_past_purchases_and_predict_holdout_purchases(
    spark, data_dir, run
):
    sql = """SELECT DISTINCT trade_time < '2025-06-01', customer_code, goods_no FROM l
        WHERE customer_code <> '' AND goods_no <> '' AND trade_time IS NOT NULL"""
    purchases = query_current_orders(data_dir, sql)
    train_pairs = {
        (customer, goods) for is_past, customer, goods in purchases if is_past
    }
    holdout_pairs = {
        (customer, goods) for is_past, customer, goods in purchases if not is_past
    }
    order_docs = read_table(spark, data_dir, "order_docs")
    result = to_sorted_rows(
        recommendations.recommend_goods(order_docs, parse_datetime("2025-06-01"), run)
    )
    recommended = {(customer, goods) for customer, _, goods, _ in result}
    assert Counter(customer for customer, _ in recommended) == {
        c: 5 for c, _ in train_pairs
    }
    assert not recommended & train_pairs
    assert len(recommended & holdout_pairs) == run.scores["hits"]
    assert run.scores["hits"] >= 0.7 * run.scores["best_seller_hits"] > 0


def test_recommendations_match_brute_force_scoring(spark, run, many_partitions):
    rng = random.Random(4)
    catalogue = [f"g{n:02}" for n in range(14)]
    baskets = {
        f"c{n}": set(rng.choices(catalogue, range(1, 15), k=3)) for n in range(150)
    }
    baskets["walk-in"] = set(catalogue[2:])
    buyer_counts = Counter(goods for basket in baskets.values() for goods in basket)
    peer_groups = defaultdict(list)
    for customer, basket in baskets.items():
        eligible_goods = [
            (buyer_counts[g], g)
            for g in basket
            if buyer_counts[g] >= recommendations.MIN_BUYERS
        ]
        peer_groups[min(eligible_goods, default=None)].append(customer)
    expected = []
    for members in peer_groups.values():
        weights = {
            g: n * recommendations.PRIOR_PEERS / len(baskets)
            for g, n in buyer_counts.items()
        }
        weights = {
            g: sum(g in baskets[peer] for peer in members) + weights[g] for g in weights
        }
        for customer in members:
            ranked = sorted(
                set(buyer_counts) - baskets[customer], key=lambda g: (-weights[g], g)
            )
            expected += [
                (customer, rank, goods) for rank, goods in enumerate(ranked[:5], 1)
            ]
    orders = [
        make_order(c, *(make_line(None, g) for g in baskets[c]), customer_code=c)
        for c in baskets
    ]
    result = recommendations.recommend_goods(
        make_order_docs(spark, *orders), parse_datetime("2025-07-01"), run
    )
    assert to_sorted_rows(result.drop("score")) == sorted(expected)


def test_most_titles_match_their_recorded_goods(spark, data_dir):
    stocked_goods = {
        goods
        for (goods,) in query_current_orders(
            data_dir, "SELECT DISTINCT goods_no FROM stock_records"
        )
    }
    matches = to_sorted_rows(queries.listing_goods_match(spark, data_dir))
    assert [row[:2] for row in matches] == query_current_orders(
        data_dir,
        r"""SELECT title, first(goods ORDER BY n DESC, goods)
            FILTER (goods NOT IN ('', 'nan', 'None', 'NaT', '\N'))
        FROM (SELECT line.trade_goods_name AS title, line.goods_no AS goods, count(*) AS n
              FROM (SELECT unnest(goods_detail) AS line FROM order_docs) GROUP BY ALL)
        WHERE title NOT IN ('', 'nan', 'None', 'NaT', '\N') GROUP BY 1""",
    )
    assert (
        np.mean(
            [row[1] == row[2] for row in matches if row[1] and row[1] in stocked_goods]
        )
        >= 0.8
    )
    assert all(
        score is None if goods is None else 0 <= score <= 1
        for *_, goods, score in matches
    )


def test_terms_ignore_case_spacing_and_order(spark):
    texts = make_df(
        spark, "t string", ("Brö 薄荷面霜 M12 茶",), ("茶\u3000m-12【薄荷面霜】BRÖ",)
    )
    terms = ["12", "brö", "m", "茶", "荷面", "薄荷", "面霜"]
    assert to_sorted_rows(texts.select(listing_match.extract_terms(col("t")))) == [
        (terms,),
        (terms,),
    ]


def test_listing_matches_agree_with_brute_force_cosine_similarity(spark):
    rng = random.Random(5)

    def make_texts(count, words):
        return {
            " ".join(sorted(rng.sample(words, rng.randint(1, 5)))) for _ in range(count)
        }

    names = sorted(make_texts(40, "abcdefghijkl"))
    titles = sorted(make_texts(60, "abcdefghijklxyz"))
    doc_freq = Counter(word for text in names + titles for word in text.split())

    def squared_norm(words):
        return sum(
            math.log1p((len(names + titles) + 1) / doc_freq[word]) ** 2
            for word in words
        )

    def cosine_similarity(title, name):
        title_terms = set(title.split())
        name_terms = set(name.split())
        return round(
            squared_norm(title_terms & name_terms)
            / math.sqrt(squared_norm(title_terms) * squared_norm(name_terms)),
            9,
        )

    best_matches = {
        title: max(names, key=lambda name: cosine_similarity(title, name))
        for title in titles
    }
    expected = [
        (t, name if cosine_similarity(t, name) >= 0.5 else None)
        for t, name in best_matches.items()
    ]
    order_docs = make_order_docs(
        spark,
        make_order(
            "A", *(make_line(trade_goods_name=t) for t in [*titles, "~", "nan"])
        ),
    )
    stock_records = make_landed_table(
        spark, "stock_records", *({"goods_no": n, "goods_name": n} for n in names)
    )
    matches = listing_match.match_listings(
        order_docs, stock_records, min_similarity=0.5
    )
    assert to_sorted_rows(matches, "trade_goods_name", "matched_goods_no") == [
        *expected,
        ("~", None),
    ]
