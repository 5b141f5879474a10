"""Purchase request processing and the nightly close that runs it."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.times import timestamp_literal
from stallbook.jobs.bookkeeping import get_log_entries
from stallbook.jobs.close import close_day, is_closed
from stallbook.jobs.purchases import PURCHASE_DECISIONS, place_purchases
from stallbook.model.tables import (
    CUSTOMERS,
    ITEM_REPORTS,
    ITEMS,
    ORDERS,
    PURCHASE_REQUESTS,
    SNAPSHOTS,
)
from stallbook.operators import purchases
from stallbook.operators.keyed import flag_existing_ids
from stallbook.plans.context import (
    EARLY_RUN_TIME,
    RUN_TIME,
    WEEK_END,
    open_warehouse,
    read_table,
)
from stallbook.sources.warehouse import Warehouse, read_tables


def _read_logged_decisions(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    return get_log_entries(warehouse, PURCHASE_DECISIONS, requests)


def _dry_run_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.trial_decisions(
        *read_tables(spark, data_dir, PURCHASE_REQUESTS, ITEMS, CUSTOMERS, ORDERS)
    )


def process_purchases(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    strict: bool = False,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Process purchase requests in arrival order and return each request's outcome and remaining stock."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    requests = read_table(spark, data_dir, PURCHASE_REQUESTS)
    place_purchases(warehouse, requests, run_time, strict)
    return _read_logged_decisions(warehouse, requests).select(
        "request_id", "item_id", "outcome", "stock_after"
    )


def purchase_new_orders(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Process purchase requests and return the resulting orders with their request ids."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    requests = read_table(spark, data_dir, PURCHASE_REQUESTS)
    place_purchases(warehouse, requests, run_time)
    accepted = (
        _read_logged_decisions(warehouse, requests)
        .filter(purchases.ACCEPTED)
        .select("request_id", "order_number")
    )
    return accepted.join(
        warehouse.read(ORDERS, [(f"{run_time:%Y-%m}",)]), "order_number"
    ).select(
        *("request_id", "order_id", "order_number", "buyer_id", "seller_id", "item_id"),
        *(
            "quantity",
            "unit_price",
            "total_amount",
            "discount",
            "taxes",
            "shipping_cost",
            "final_price",
            "currency",
        ),
        *(
            "status",
            "payment_status",
            "shipping_status",
            "payment_method",
            "created_at",
            "updated_at",
        ),
    )


def purchase_closing_stock(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Process purchase requests and return each listing's opening and closing stock."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    requests = read_table(spark, data_dir, PURCHASE_REQUESTS)
    place_purchases(warehouse, requests, run_time)
    return (
        warehouse.read(ITEMS)
        .join(
            purchases.sales_per_item(_read_logged_decisions(warehouse, requests)),
            "item_id",
            "left",
        )
        .fillna(0, ["units_sold"])
        .withColumn("opening_stock", F.expr("int(stock_quantity + units_sold)"))
        .select(
            "item_id",
            "opening_stock",
            "units_sold",
            "stock_quantity",
            "status",
            "updated_at",
        )
    )


def purchase_rejection_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyer-facing message for each request rejected by a purchase guard."""
    return purchases.rejection_messages(_dry_run_decisions(spark, data_dir))


def lost_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's demand lost to insufficient stock, and the time it sells out."""
    return purchases.lost_demand(_dry_run_decisions(spark, data_dir))


def purchases_with_restocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's outcome and price when seller reports are interleaved with the purchases."""
    return purchases.decide_with_restocks(
        *read_tables(spark, data_dir, PURCHASE_REQUESTS, ITEM_REPORTS, ITEMS)
    )


def nightly_close(
    spark: SparkSession,
    data_dir: str,
    business_date: date = WEEK_END,
    run_time: datetime = RUN_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Merge listing reports, process purchases and write the snapshot, then return each listing's closing state."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    reports, requests = read_tables(spark, data_dir, ITEM_REPORTS, PURCHASE_REQUESTS)
    close_day(warehouse, reports, requests, business_date, run_time)
    closing_state = (
        warehouse.read(ITEMS)
        .select("item_id", "price", "currency", "status", "stock_quantity")
        .join(
            purchases.sales_per_item(_read_logged_decisions(warehouse, requests)),
            "item_id",
            "left",
        )
        .fillna(0, ["orders_placed", "units_sold"])
    )
    snapshot = warehouse.read(SNAPSHOTS, [(business_date,)])
    return flag_existing_ids(
        closing_state, "item_id", snapshot.select("item_id"), "in_snapshot"
    )


def reprocess_closed_day(
    spark: SparkSession,
    data_dir: str,
    business_date: date = WEEK_END,
    first_run_time: datetime = EARLY_RUN_TIME,
    run_time: datetime = RUN_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Reprocess a closed day with late-arriving messages, and return each run's sales per listing.

    The first close covers messages received before ``first_run_time`` and is skipped if the day is already closed.
    Replayed reports do not restore stock, replayed requests keep their outcome, and the snapshot is corrected.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    in_first_run = F.col("received_at") < timestamp_literal(first_run_time)
    reports, requests = read_tables(spark, data_dir, ITEM_REPORTS, PURCHASE_REQUESTS)
    if not is_closed(warehouse, business_date):
        close_day(
            warehouse,
            reports.filter(in_first_run),
            requests.filter(in_first_run),
            business_date,
            first_run_time,
        )
    close_day(warehouse, reports, requests, business_date, run_time)
    aggregations = {
        "first_orders": F.count_if(in_first_run),
        "late_orders": F.count_if(~in_first_run),
        "units_sold": F.sum("quantity"),
    }
    accepted = _read_logged_decisions(warehouse, requests).filter(purchases.ACCEPTED)
    sales = accepted.groupBy("item_id").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    snapshot = warehouse.read(SNAPSHOTS, [(business_date,)]).selectExpr(
        "item_id",
        *(f"{name} AS snapshot_{name}" for name in ("price", "status", "created_at")),
    )
    return (
        warehouse.read(ITEMS)
        .select("item_id", "price", "currency", "status", "stock_quantity")
        .join(sales, "item_id", "left")
        .fillna(0, list(aggregations))
        .join(snapshot, "item_id", "left")
    )
