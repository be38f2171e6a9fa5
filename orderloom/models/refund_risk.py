"""Predict an order line's refund probability from features available at order time."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from orderloom.functions.measures import or_zero, safe_divide
from orderloom.functions.times import timestamp_ntz_literal
from orderloom.models.training import fit_and_save, clipped_log1p
from orderloom.operators.orders import get_current_lines, is_refunded
from orderloom.scratch import Scratch, materialize
from orderloom.sinks.runs import JobRun

_HEADER_CATEGORICAL_FEATURES = ("shop_name", "trade_type")
_LINE_CATEGORICAL_FEATURES = ("cate_name", "brand_name", "is_gift", "is_fit")


def score_refund_risk(docs: DataFrame, cutoff: datetime, run: JobRun) -> DataFrame:
    """Train on the lines ordered before ``cutoff`` and score all later ones.

    Saves the model and reports ``area_under_roc`` on the scored lines to ``run``.
    """
    discount = 1 - coalesce(safe_divide("net", "sell_total"), lit(1))
    numeric_features = {
        "price": clipped_log1p("sell_price"),
        "quantity": clipped_log1p("sell_count"),
        "is_return": (or_zero("sell_count") < 0).cast("double"),
        "discount": least(greatest(discount, lit(0)), lit(1)),
    }
    feature_cols = [
        *_HEADER_CATEGORICAL_FEATURES,
        *_LINE_CATEGORICAL_FEATURES,
        *numeric_features,
    ]
    line_fields = [
        *_LINE_CATEGORICAL_FEATURES,
        "sell_price",
        "sell_count",
        "net",
        "refund_status",
    ]
    lines = get_current_lines(
        docs, [*_HEADER_CATEGORICAL_FEATURES, "trade_time"], line_fields
    )
    labelled = lines.withColumns(
        {**numeric_features, "label": is_refunded().cast("double")}
    )
    is_before_cutoff = col("trade_time") < timestamp_ntz_literal(cutoff)
    # Disable standardisation so that regularisation shrinks rare categories towards the mean.
    estimator = LogisticRegression(
        family="binomial", regParam=3e-4, standardization=False, maxIter=25, tol=1e-4
    )
    with Scratch(docs.sparkSession) as scratch:
        examples = scratch.materialize(
            labelled.select(
                "trade_no", "line_pos", "trade_time", "label", *feature_cols
            )
        )
        model = fit_and_save(
            estimator, examples.filter(is_before_cutoff), feature_cols, run
        )
        predictions = materialize(
            model.transform(examples.filter(~is_before_cutoff)).select(
                "trade_no",
                "line_pos",
                col("label").cast("boolean").alias("refunded"),
                vector_to_array(col("probability"))[1].alias("refund_probability"),
            )
        )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="refund_probability")
    auc = evaluator.evaluate(
        predictions.withColumn("label", col("refunded").cast("double"))
    )
    run.score(area_under_roc=auc)
    return predictions
