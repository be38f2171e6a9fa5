"""Forecast next week's demand per product.

Most products sell too rarely for a per-product model, and promotions lift all of them at once. Each
forecast is therefore the product's exponentially decayed share of past sales times a typical week's
total volume. A fixed quantity is then deducted, because a slow-moving product's most likely sales
are below its mean. The decay factor and deduction are tuned by backtesting on recent weeks.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from itertools import product
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from orderloom.functions.measures import sum_amounts, sum_or_zero
from orderloom.functions.text import has_text
from orderloom.operators.orders import get_current_lines
from orderloom.scratch import materialize
from orderloom.sinks.runs import JobRun

# Hyperparameter grid: a week's weight relative to the following week, and the quantity deducted.
DECAY_FACTORS = (1.0, 0.85, 0.6)
DEDUCTIONS = (0.0, 0.25, 0.5, 0.75, 1.0, 1.5)
# Weeks are numbered backwards: 0 is the week to forecast and 1 the week before it.
BACKTEST_WEEKS = (1, 2, 3)


def forecast_weekly_demand(docs: DataFrame, week_start: date, run: JobRun) -> DataFrame:
    """Forecast the seven days from ``week_start`` for every product sold before that day.

    Trains on earlier orders only. The result includes the week's actual sales. Reports the total
    absolute error to ``run``, along with the errors of the previous-week and zero baselines.
    """
    weeks_back = ceil(datediff(lit(week_start), "trade_time") / 7).alias("week")
    weekly_sales = materialize(
        get_current_lines(docs, [weeks_back], ["goods_no", "sell_count"])
        .filter(has_text("goods_no") & expr("sell_count > 0 AND week >= 0"))
        .groupBy("goods_no", "week")
        .agg(sum_amounts("sell_count").alias("qty"))
    )
    history = weekly_sales.filter("week > 0")
    weekly_totals = dict(
        history.groupBy("week").agg(F.sum("qty").cast("double")).collect()
    )
    decay, deduction = _tune_hyperparameters(history, weekly_totals)
    median_weekly_total = median(
        weekly_totals.get(week, 0.0) for week in BACKTEST_WEEKS
    )
    expected_qty = _decayed_sales_share(0, decay, weekly_totals) * median_weekly_total
    forecast = (
        weekly_sales.groupBy("goods_no")
        .agg(
            F.max("week").alias("first_week"),
            _quantity_sold_in_week(1).alias("previous_qty"),
            _quantity_sold_in_week(0).alias("actual_qty"),
            greatest(expected_qty - deduction, lit(0.0)).alias("forecast_qty"),
        )
        .filter("first_week > 0")
        .drop("first_week")
    )
    errors = forecast.selectExpr(
        "sum(abs(actual_qty - forecast_qty)) AS forecast_error",
        "double(sum(abs(actual_qty - previous_qty))) AS previous_week_error",
        "double(sum(actual_qty)) AS zero_error",
    )
    run.score(**errors.first().asDict())
    return forecast


def _quantity_sold_in_week(week: int) -> Column:
    return sum_or_zero(when(col("week") == week, col("qty")))


def _decayed_sales_share(
    week: int, decay: float, weekly_totals: Mapping[int, float]
) -> Column:
    """Return a product's exponentially decayed share of all sales before ``week``."""
    decayed_total = sum(
        qty * decay ** (w - week) for w, qty in weekly_totals.items() if w > week
    )
    decayed_qty = expr(
        f"sum(IF(week > {week}, double(qty) * pow({decay}, week - {week}), 0))"
    )
    return decayed_qty / (decayed_total or 1.0)


def _tune_hyperparameters(
    history: DataFrame, weekly_totals: Mapping[int, float]
) -> tuple[float, float]:
    """Grid-search decay and deduction, backtesting with actual totals to avoid promotion bias."""
    trials = [
        struct(
            lit(decay).alias("decay"),
            (
                _decayed_sales_share(week, decay, weekly_totals)
                * weekly_totals.get(week, 0.0)
            ).alias("expected"),
            _quantity_sold_in_week(week).cast("double").alias("sold"),
        )
        for decay, week in product(DECAY_FACTORS, BACKTEST_WEEKS)
    ]
    errors = (
        history.groupBy("goods_no")
        .agg(array(*trials).alias("trials"))
        .select(inline("trials"))
        .withColumn("deduction", explode(lit(list(DEDUCTIONS))))
        .groupBy("decay", "deduction")
        .agg(
            expr(
                "round(sum(abs(sold - greatest(expected - deduction, 0))), 3) AS error"
            )
        )
        .select("error", "decay", "deduction")
    )
    return tuple(
        min(errors.collect(), default=(0.0, DECAY_FACTORS[0], DEDUCTIONS[0]))[1:]
    )
