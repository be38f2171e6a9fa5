"""Segment customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    datediff,
    expm1,
    lit,
    stddev_pop,
    struct,
)

from orderloom.functions.measures import sum_or_zero
from orderloom.functions.text import has_text
from orderloom.functions.times import timestamp_ntz_literal
from orderloom.models.training import clipped_log1p
from orderloom.operators.orders import get_current_orders
from orderloom.operators.ranges import DAY
from orderloom.scratch import materialize
from orderloom.sinks.catalog import Database
from orderloom.sinks.loads import publish

CENTRES_TABLE = "customer_segment_centres"
_RFM_FEATURES = ("recency_days", "order_count", "paid_amount")


def segment_customers(
    docs: DataFrame,
    as_of: date,
    database: Database,
    num_segments: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Cluster customers with k-means on log-transformed, standardised RFM features.

    Publishes each segment's size and centroid, in both standardised and original units.
    """
    is_before_cutoff = F.col("trade_time") < timestamp_ntz_literal(as_of + DAY)
    customers = materialize(
        get_current_orders(docs, "customer_code", "trade_time", "payment")
        .filter(has_text("customer_code") & is_before_cutoff)
        .groupBy("customer_code")
        .agg(
            datediff(lit(as_of), F.max("trade_time")).alias("recency_days"),
            count("*").alias("order_count"),
            sum_or_zero("payment").alias("paid_amount"),
        )
    )
    standardised, has_variance = _standardise_features(customers)
    if has_variance:
        vectors = standardised.withColumn("features", array_to_vector(F.col("point")))
        model = KMeans(
            k=num_segments, seed=seed, tol=0.01, predictionCol="segment"
        ).fit(vectors)
        segmented = model.transform(vectors)
    else:
        segmented = standardised.withColumn("segment", lit(0))
    centroids = segmented.groupBy("segment").agg(
        count("*").alias("customers"),
        *(
            avg(F.col("point")[i]).alias(f"{name}_score")
            for i, name in enumerate(_RFM_FEATURES)
        ),
        *(expm1(avg(clipped_log1p(name))).alias(name) for name in _RFM_FEATURES),
    )
    publish(database, CENTRES_TABLE, centroids)
    return segmented.select(*customers.columns, "segment")


def _standardise_features(customers: DataFrame) -> tuple[DataFrame, bool]:
    """Return the customers with log-RFM z-scores in ``point``, and whether any feature varies."""
    log_features = [clipped_log1p(name) for name in _RFM_FEATURES]
    moments = customers.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_features)
    ).first()
    variance_flags = [(stddev or 0) > 1e-9 for _, stddev in moments]
    z_scores = [
        (col - mean) / stddev if has_variance else lit(0.0)
        for col, (mean, stddev), has_variance in zip(
            log_features, moments, variance_flags
        )
    ]
    return customers.withColumn("point", array(*z_scores)), any(variance_flags)
