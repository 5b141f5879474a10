"""Queries on the item table and the category hierarchy."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.times import timestamp_literal
from stallbook.jobs import listings as listing_jobs
from stallbook.model.tables import CATEGORIES, CUSTOMERS, ITEM_REPORTS, ITEMS, ORDERS
from stallbook.operators import hierarchy, listings, orders
from stallbook.plans.context import (
    RUN_DATE,
    RUN_TIME,
    WEEK_START,
    open_warehouse,
    read_table,
)
from stallbook.sources.warehouse import read_tables


def latest_item_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest seller report for each listing, without validating it."""
    return listings.latest_reports(read_table(spark, data_dir, ITEM_REPORTS))


def merge_item_reports(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Upsert each listing's latest valid report into the item table, and return all items with their merge action."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    listing_jobs.merge_item_reports(
        warehouse, read_table(spark, data_dir, ITEM_REPORTS), run_time
    )
    actions = (
        warehouse.read(listing_jobs.APPLIED_REPORTS)
        .filter(F.col("updated_at") == timestamp_literal(run_time))
        .groupBy("item_id")
        .agg(F.expr("IF(bool_and(was_stored), 'updated', 'inserted') AS action"))
    )
    return (
        warehouse.read(ITEMS)
        .select(
            "item_id",
            *listings.REPORTED_COLUMNS,
            "created_at",
            "updated_at",
            "updated_by",
            "deleted_at"
        )
        .join(actions, "item_id", "left")
        .fillna("kept", ["action"])
    )


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-deleted listings with the same seller and title."""
    return listings.duplicates(read_table(spark, data_dir, ITEMS))


def unsellable_active_items(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Find active listings that are deleted, expired, out of stock, missing a seller or in a hidden category."""
    return listings.unsellable(
        *read_tables(spark, data_dir, ITEMS, CUSTOMERS, CATEGORIES), as_of
    )


def stock_cover(
    spark: SparkSession, data_dir: str, as_of: date = WEEK_START
) -> DataFrame:
    """Compute days of stock cover for each active listing from its sales rate over the last four weeks."""
    return listings.stock_cover(*read_tables(spark, data_dir, ITEMS, ORDERS), as_of)


def category_paths(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store and return each category's root, computed level and path of category names."""
    paths = listing_jobs.store_category_paths(
        open_warehouse(spark, data_dir, warehouse_dir)
    )
    return paths.select("category_id", "root_id", "level", "path")


def move_category_branches(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Reparent active subtrees of deactivated categories (which are retained for history) and return the new tree."""
    tree = listing_jobs.move_category_branches(
        open_warehouse(spark, data_dir, warehouse_dir), run_time
    )
    return tree.select(
        "category_id", "parent_id", "moved", "level", "path", "updated_at"
    )


def category_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category closure table, so that all ancestors or descendants can be found with a single join."""
    return hierarchy.closure(read_table(spark, data_dir, CATEGORIES))


def unreachable_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories made unreachable by a cycle or a missing parent, and their non-deleted listings."""
    return hierarchy.unreachable(*read_tables(spark, data_dir, CATEGORIES, ITEMS))


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly paid sales for each category, including all its descendants."""
    return orders.category_rollup(
        *read_tables(spark, data_dir, ORDERS, ITEMS, CATEGORIES)
    )
