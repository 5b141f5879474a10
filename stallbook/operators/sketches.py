"""Approximate aggregations using mergeable sketches, for metrics that would otherwise shuffle every order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.money import REVENUE, order_value
from stallbook.functions.times import month_start
from stallbook.operators.filters import (
    filter_completed,
    filter_dated,
    filter_paid_sales,
)
from stallbook.sources.scratch import materialize_with_metrics

# A HyperLogLog sketch with 2^14 registers takes at most 16 KiB and has a standard error of 0.8%.
HLL_PRECISION = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 2_000
# Amounts below this have at most 15 digits, so they round-trip through a double without precision loss.
_EXACT_IN_DOUBLE = 10**13


def category_buyers(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Estimate distinct buyers of completed orders per category by month, year and ``all`` from monthly sketches."""
    monthly_sketches = (
        filter_dated(filter_completed(orders))
        .join(items.select("item_id", "category_id"), "item_id")
        .groupBy("category_id", month_start("created_at").alias("month"))
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("buyer_id", HLL_PRECISION).alias("buyers"),
        )
    )
    periods = F.expr(
        "explode(array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all'))"
    )
    return (
        monthly_sketches.withColumn("sales_period", periods)
        .groupBy("category_id", "sales_period")
        .agg(
            F.sum("orders").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
        )
    )


def daily_buyers(orders: DataFrame) -> DataFrame:
    """Aggregate orders into one bounded-size row per day, with the order count and an HLL sketch of buyers."""
    return (
        filter_dated(orders)
        .groupBy(F.to_date("created_at").alias("order_date"))
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("buyer_id", HLL_PRECISION).alias("buyers"),
        )
    )


def merge_daily_buyers(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one per day. The inputs must cover disjoint sets of orders."""
    agg_exprs = (
        F.sum("orders").alias("orders"),
        F.hll_union_agg("buyers").alias("buyers"),
    )
    return summaries.groupBy("order_date").agg(*agg_exprs)


def rolling_buyers(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Compute order counts and approximate distinct buyers over the trailing ``days`` for each date in ``summaries``."""
    return (
        summaries.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.expr("order_date + age").alias("window_end"))
        .agg(
            F.min("age").alias("newest"),
            F.sum("orders").alias(f"orders_{days}d"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias(
                f"approx_buyers_{days}d"
            ),
        )
        .filter("newest = 0")
        .drop("newest")
        .withColumnRenamed("window_end", "order_date")
    )


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of paid order values per month and currency. Each is an actual order's value."""
    group_keys = ["sales_month", "currency"]
    values = (
        filter_dated(filter_paid_sales(orders))
        .select(
            month_start("created_at").alias("sales_month"),
            "currency",
            order_value().alias("value"),
        )
        .filter("value IS NOT NULL")
    )
    quantile_array = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantiles = (
        quantile_array[index].cast(REVENUE).alias(name)
        for index, name in enumerate(QUANTILES)
    )
    estimates, metrics = materialize_with_metrics(
        values.groupBy(*group_keys).agg(F.count("*").alias("orders"), *quantiles),
        inexact=F.count_if(
            F.greatest(*(F.abs(name) for name in QUANTILES)) >= _EXACT_IN_DOUBLE
        ),
    )
    if not metrics["inexact"]:
        return estimates
    # The sketch stores doubles, so very large estimates lose cent precision. Look up the original decimal values.
    large_values = values.filter(F.abs("value") >= _EXACT_IN_DOUBLE).join(
        estimates, group_keys
    )
    exact_values = large_values.groupBy(*group_keys).agg(
        *(
            F.expr(
                f"min(IF(double(value) = double({name}), value, NULL)) AS exact_{name}"
            )
            for name in QUANTILES
        )
    )
    return estimates.join(exact_values, group_keys, "left").select(
        *group_keys,
        "orders",
        *(F.coalesce(f"exact_{name}", name).alias(name) for name in QUANTILES),
    )


def hot_items(requests: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return listings that receive at least ``min_share`` of all purchase requests, including redeliveries.

    Counts are partially aggregated before the shuffle, so an exact count costs about the same as an estimate.
    """
    item_requests = requests.filter("item_id IS NOT NULL")
    return (
        item_requests.groupBy("item_id")
        .agg(F.count("*").alias("approx_requests"))
        .withColumn("total_requests", item_requests.agg(F.count("*")).scalar())
        .filter(F.col("approx_requests") / F.col("total_requests") >= min_share)
    )
