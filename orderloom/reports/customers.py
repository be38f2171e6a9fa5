"""Customer retention reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, months_between

from orderloom.functions.measures import safe_divide, sum_amounts, sum_or_zero
from orderloom.functions.text import has_text
from orderloom.functions.times import start_of_month
from orderloom.operators.orders import get_current_orders


def build_monthly_cohorts(docs: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by the month of their first order.

    Orders are pre-aggregated by customer and month to avoid skew: even the shared walk-in customer
    code contributes only one row per month to the window functions.
    """
    activity = (
        get_current_orders(docs, "customer_code", "trade_time", "payment")
        .filter(has_text("customer_code") & col("trade_time").isNotNull())
        .groupBy("customer_code", start_of_month("trade_time").alias("month"))
        .agg(count("*").alias("orders"), sum_or_zero("payment").alias("paid"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_code"))
        )
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_activity = activity.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers"),
        F.sum("orders").alias("order_count"),
        sum_amounts("paid").alias("paid_amount"),
    )
    # Every customer is active in their first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "order_count",
        "paid_amount",
        safe_divide("active_customers", cohort_size).alias("retention"),
    )
