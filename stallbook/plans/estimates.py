"""Approximate queries backed by bounded-size sketches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stallbook.jobs.extracts import DAILY_BUYERS, summarize_daily_buyers
from stallbook.model.tables import ITEMS, ORDERS, PURCHASE_REQUESTS
from stallbook.operators import sketches
from stallbook.plans.context import open_warehouse, read_table
from stallbook.sources.warehouse import read_tables


def approx_category_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, yearly and all-time distinct buyer counts for each category."""
    return sketches.category_buyers(*read_tables(spark, data_dir, ORDERS, ITEMS))


def approx_rolling_buyers(
    spark: SparkSession,
    data_dir: str,
    days: int = 30,
    since: date | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Store daily buyer sketches and use them to estimate the active buyers in each trailing window."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    summarize_daily_buyers(warehouse, since)
    return sketches.rolling_buyers(warehouse.read(DAILY_BUYERS), days)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of paid order value by month and currency."""
    return sketches.order_value_quantiles(read_table(spark, data_dir, ORDERS))


def approx_hot_items(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: listings with a large enough share of purchase requests to cause stock contention."""
    return sketches.hot_items(read_table(spark, data_dir, PURCHASE_REQUESTS), share)
