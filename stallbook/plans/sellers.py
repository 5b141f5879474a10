"""Seller reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stallbook.jobs.extracts import stored_paid_sales
from stallbook.model.tables import CATEGORIES, CUSTOMERS, ITEMS, ORDERS
from stallbook.operators import sellers
from stallbook.operators.sellers import (
    BIRTHDAY_SALES_MONTH,
    BIRTHDAY_SALES_THRESHOLD,
    MOBILE_PHONES,
    REPORT_YEAR,
    TOP_SELLERS,
)
from stallbook.plans.context import RUN_DATE, open_warehouse, read_table
from stallbook.sources.warehouse import read_tables


def birthday_sellers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    year: int = REPORT_YEAR,
    month: int = BIRTHDAY_SALES_MONTH,
    threshold: int = BIRTHDAY_SALES_THRESHOLD,
) -> DataFrame:
    """Return active sellers with a birthday on ``as_of`` and more than ``threshold`` sales in the given month."""
    return sellers.birthday_sellers(
        *read_tables(spark, data_dir, CUSTOMERS, ORDERS), as_of, year, month, threshold
    )


def seller_birthday_calendar(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    year: int = REPORT_YEAR,
    month: int = BIRTHDAY_SALES_MONTH,
    threshold: int = BIRTHDAY_SALES_THRESHOLD,
) -> DataFrame:
    """Return each seller's next birthday and whether they will qualify for the birthday report."""
    return sellers.birthday_calendar(
        *read_tables(spark, data_dir, CUSTOMERS, ORDERS), as_of, year, month, threshold
    )


def monthly_category_sales(
    spark: SparkSession,
    data_dir: str,
    category: str = MOBILE_PHONES,
    year: int = REPORT_YEAR,
    currency: str | None = None,
) -> DataFrame:
    """Return paid orders, units and revenue per seller and month for one category and year."""
    tables = read_tables(spark, data_dir, ORDERS, ITEMS, CATEGORIES)
    return sellers.monthly_category_sales(*tables, category, year, currency)


def top_sellers_by_month(
    spark: SparkSession,
    data_dir: str,
    category: str = MOBILE_PHONES,
    year: int = REPORT_YEAR,
    k: int = TOP_SELLERS,
) -> DataFrame:
    """Return each month's top ``k`` sellers by revenue, with their names, for one category and year."""
    tables = read_tables(spark, data_dir, ORDERS, ITEMS, CATEGORIES, CUSTOMERS)
    return sellers.top_sellers_by_month(*tables, category, year, k)


def top_sellers_from_extract(
    spark: SparkSession,
    data_dir: str,
    category: str = MOBILE_PHONES,
    year: int = REPORT_YEAR,
    k: int = TOP_SELLERS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Rank sellers per month from one year of the paid-sales extract, creating the extract if it is missing."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    tables = (warehouse.read(table) for table in (ITEMS, CATEGORIES, CUSTOMERS))
    return sellers.top_sellers_from_extract(
        stored_paid_sales(warehouse), *tables, category, year, k
    )


def top_sellers_with_subcategories(
    spark: SparkSession,
    data_dir: str,
    category: str = MOBILE_PHONES,
    year: int = REPORT_YEAR,
    currency: str = "ARS",
    k: int = TOP_SELLERS,
) -> DataFrame:
    """Rank sellers per month in a single currency across a category and all its subcategories."""
    tables = read_tables(spark, data_dir, ORDERS, ITEMS, CATEGORIES, CUSTOMERS)
    return sellers.top_sellers_with_subcategories(*tables, currency, category, year, k)


def top_sellers_every_category(
    spark: SparkSession, data_dir: str, k: int = TOP_SELLERS
) -> DataFrame:
    """Rank sellers per month, category and currency over the full order history."""
    return sellers.top_sellers_every_category(
        *read_tables(spark, data_dir, ORDERS, ITEMS, CUSTOMERS), k
    )


def seller_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's monthly revenue, month-over-month ratio and year-to-date total."""
    return sellers.monthly_growth(read_table(spark, data_dir, ORDERS))


def seller_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sellers by revenue, with cumulative shares and ABC tiers to show revenue concentration."""
    return sellers.revenue_concentration(read_table(spark, data_dir, ORDERS))


def seller_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's cancellations, returns, and exact median and 90th percentile delivery time in hours."""
    return sellers.fulfilment_metrics(read_table(spark, data_dir, ORDERS))
