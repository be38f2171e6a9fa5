"""Predict an order's payment-to-shipping time from features available at payment."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expm1,
    greatest,
    hour,
    lit,
    log1p,
    percentile_approx,
    weekday,
)

from orderloom.functions.times import hours_between, timestamp_ntz_literal
from orderloom.models.training import fit_and_save, clipped_log1p
from orderloom.operators.orders import get_current_orders, element_count
from orderloom.operators.reshape import LINES
from orderloom.scratch import Scratch, materialize
from orderloom.sinks.runs import JobRun

_CATEGORICAL_FEATURES = ("warehouse_name", "logistic_name", "shop_name", "trade_type")


def predict_shipping_hours(docs: DataFrame, cutoff: datetime, run: JobRun) -> DataFrame:
    """Train on the shipped orders paid before ``cutoff`` and predict all later ones.

    Delays are multiplicative and long-tailed, so the linear model is fitted on log-transformed
    hours, which targets the median. Saves the model and reports its mean absolute error to ``run``,
    along with that of a baseline that always predicts the training median.
    """
    derived = {
        "pay_hour": hour("pay_time").cast("string"),
        "pay_weekday": weekday("pay_time").cast("string"),
        "lines": clipped_log1p(element_count(f"{LINES}.sell_count")),
        "actual_hours": hours_between("pay_time", "consign_time"),
    }
    feature_cols = [*_CATEGORICAL_FEATURES, "pay_hour", "pay_weekday", "lines"]
    columns = (column.alias(name) for name, column in derived.items())
    shipped = get_current_orders(
        docs, "pay_time", *_CATEGORICAL_FEATURES, *columns
    ).filter("actual_hours >= 0")
    is_before_cutoff = col("pay_time") < timestamp_ntz_literal(cutoff)
    estimator = LinearRegression(
        regParam=1e-3, standardization=False, maxIter=25, tol=1e-4
    )
    with Scratch(docs.sparkSession) as scratch:
        examples = scratch.materialize(
            shipped.withColumn("label", log1p("actual_hours"))
        )
        model = fit_and_save(
            estimator, examples.filter(is_before_cutoff), feature_cols, run
        )
        median = (
            examples.filter(is_before_cutoff)
            .agg(percentile_approx("actual_hours", 0.5))
            .first()[0]
        )
        predicted_hours = greatest(expm1("prediction"), lit(0.0)).alias(
            "predicted_hours"
        )
        scored = model.transform(examples.filter(~is_before_cutoff))
        predictions = materialize(
            scored.select("trade_no", "actual_hours", predicted_hours)
        )
    errors = predictions.agg(
        avg(F.abs(col("actual_hours") - col("predicted_hours"))).alias("model_error"),
        avg(F.abs(col("actual_hours") - median)).alias("median_error"),
    )
    run.score(**errors.first().asDict())
    return predictions
