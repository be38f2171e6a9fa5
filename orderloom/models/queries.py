"""Entry points that run each model on a directory of landed tables.

Each model is trained on older orders and evaluated on newer ones. Saved models and evaluation
metrics are written to a new run directory under the session's shared directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.defaults import AS_OF
from orderloom.models.demand import forecast_weekly_demand
from orderloom.models.listing_match import match_listings
from orderloom.models.recommendations import recommend_goods
from orderloom.models.refund_risk import score_refund_risk
from orderloom.models.segments import segment_customers
from orderloom.models.shipping_time import predict_shipping_hours
from orderloom.operators.ranges import DAY, TimeRange
from orderloom.sinks.catalog import Database
from orderloom.sinks.runs import JobRun
from orderloom.sources.tables import read_table, read_tables


def goods_demand_forecast(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast the last week's demand for each product from the preceding weeks."""
    docs = read_table(spark, data_dir, "order_docs")
    return forecast_weekly_demand(
        docs, as_of - 6 * DAY, JobRun.scratch(spark, "demand_forecast")
    )


def refund_risk_model(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Score the refund risk of order lines from the last 31 days."""
    docs = read_table(spark, data_dir, "order_docs")
    cutoff = TimeRange.rolling_days(as_of).start
    return score_refund_risk(docs, cutoff, JobRun.scratch(spark, "refund_risk"))


def shipping_time_model(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Predict the hours from payment to shipping for the orders paid in the last 31 days."""
    docs = read_table(spark, data_dir, "order_docs")
    cutoff = TimeRange.rolling_days(as_of).start
    return predict_shipping_hours(docs, cutoff, JobRun.scratch(spark, "shipping_time"))


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend."""
    docs = read_table(spark, data_dir, "order_docs")
    return segment_customers(docs, as_of, Database.scratch(spark))


def goods_recommendations(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Recommend five unpurchased products per customer, based on purchases before this month."""
    docs = read_table(spark, data_dir, "order_docs")
    cutoff = TimeRange.month_to_date(as_of).start
    return recommend_goods(docs, cutoff, JobRun.scratch(spark, "recommendations"))


def listing_goods_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match web shop listing titles to catalogue products by text similarity."""
    return match_listings(*read_tables(spark, data_dir, "order_docs", "stock_records"))
