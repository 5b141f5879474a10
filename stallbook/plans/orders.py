"""Partitioning, extract and reporting queries for the order table."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.logic import any_true
from stallbook.functions.times import timestamp_literal
from stallbook.jobs import extracts
from stallbook.jobs.load import load_unchecked
from stallbook.jobs.updates import apply_field_updates
from stallbook.model.tables import FIELD_UPDATES, ITEMS, ORDERS, SNAPSHOTS
from stallbook.operators import baskets, orders, updates
from stallbook.operators.keyed import union_all
from stallbook.plans.context import (
    HISTORY_START,
    MIDWEEK,
    RUN_TIME,
    open_warehouse,
    read_table,
)
from stallbook.sources.exports import read_export
from stallbook.sources.warehouse import read_tables, replace


def order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's total and final price, and flag whether either overflows its column type."""
    return orders.compute_amounts(read_table(spark, data_dir, ORDERS))


def partition_orders_by_month(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rewrite all orders into monthly partitions to enable partition pruning, and summarize each partition."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    warehouse.commit(replace(ORDERS, warehouse.read(ORDERS)))
    return orders.month_summary(warehouse.read(ORDERS))


def paid_sales_extract(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the narrow paid-sales extract, partitioned by month, and return the stored rows."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    extracts.extract_paid_sales(warehouse)
    return warehouse.read(extracts.PAID_SALES).select(
        "order_id",
        "anio",
        "mes",
        "seller_id",
        "item_id",
        "quantity",
        "currency",
        "final_price",
    )


def refresh_paid_sales(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply pending status updates to the paid-sales extract and return the sales added and removed."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    changes = extracts.refresh_paid_sales(
        warehouse, read_table(spark, data_dir, FIELD_UPDATES)
    )
    return changes.drop("item_id", "currency", "order_value")


def sync_orders_and_paid_sales(
    spark: SparkSession,
    data_dir: str,
    new_orders_from: date = HISTORY_START,
    late_updates_from: date = MIDWEEK,
    run_time: datetime = RUN_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Keep orders and the paid-sales extract in sync across loads and updates, and report how each sale changed.

    Both tables are seeded with orders that are undated or older than ``new_orders_from``. Three batches follow, each in
    a single commit to both tables: the remaining orders, updates received before ``late_updates_from``, then the rest.
    """
    warehouse = open_warehouse(spark, None, warehouse_dir)
    all_orders, field_updates = read_tables(spark, data_dir, ORDERS, FIELD_UPDATES)
    is_new = any_true(F.col("created_at") >= timestamp_literal(new_orders_from))
    is_late = any_true(F.col("received_at") >= timestamp_literal(late_updates_from))
    load_unchecked(warehouse, {ORDERS: all_orders.filter(~is_new)})
    initial_sales = extracts.stored_paid_sales(warehouse)
    load_unchecked(warehouse, {ORDERS: all_orders.filter(is_new)})
    for batch in (field_updates.filter(~is_late), field_updates.filter(is_late)):
        apply_field_updates(warehouse, batch, [ORDERS], run_time)
    return orders.compare_sales(initial_sales, warehouse.read(extracts.PAID_SALES))


def load_listings_and_orders(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load listing and order files without validation, fill missing columns with defaults, and return those columns.

    No rows are rejected and nulls in the source files are preserved. Existing rows are left unchanged.
    """
    warehouse = open_warehouse(spark, None, warehouse_dir)
    raw_tables = {
        table: read_export(spark, data_dir, table, run_time)
        for table in (ITEMS, ORDERS)
    }
    load_unchecked(warehouse, raw_tables)
    loaded = union_all(
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name", f"{table.key} AS row_id", "*"
        )
        for table in raw_tables
    )
    return loaded.select(
        *(
            "table_name",
            "row_id",
            "status",
            "stock_quantity",
            "discount",
            "taxes",
            "shipping_cost",
            "final_price",
        ),
        *(
            "payment_status",
            "shipping_status",
            "payment_method",
            "created_at",
            "updated_at",
        ),
    )


def order_state_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders, units and buyers by year and by order, payment and shipping status, including all subtotals."""
    return orders.state_rollup(read_table(spark, data_dir, ORDERS))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order status change with its previous value and validity period."""
    return updates.status_history(*read_tables(spark, data_dir, FIELD_UPDATES, ORDERS))


def order_guard_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored orders that violate a purchase guard or are inconsistent with their listing."""
    return orders.audit_purchase_guards(*read_tables(spark, data_dir, ORDERS, ITEMS))


def order_price_vs_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's unit price with the listing's latest snapshot price before the order date."""
    return orders.compare_price_to_snapshot(
        *read_tables(spark, data_dir, ORDERS, SNAPSHOTS)
    )


def items_bought_together(
    spark: SparkSession, data_dir: str, k: int = 5, min_shared: int = 2
) -> DataFrame:
    """For each listing, return the other listings most often purchased by the same buyers in the same month."""
    return baskets.bought_together(read_table(spark, data_dir, ORDERS), k, min_shared)
