"""Plans that replay stored feeds through a streaming job in micro-batches and return its output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stallbook.jobs.listings import APPLIED_REPORTS
from stallbook.jobs.purchases import LIVE_DECISIONS, PURCHASE_DECISIONS
from stallbook.jobs.signups import SIGNUP_DECISIONS
from stallbook.model.tables import ITEMS, ORDERS
from stallbook.operators.keyed import (
    join_summary,
    latest_by_key,
    bloom_prefilter,
    union_all,
)
from stallbook.operators.listings import REPORT_ORDER
from stallbook.operators.purchases import ACCEPTED
from stallbook.operators.sellers import MOBILE_PHONES, SALES_MEASURES, TOP_SELLERS
from stallbook.plans.context import RUN_TIME, open_warehouse
from stallbook.sources.warehouse import Warehouse, read_tables
from stallbook.streaming import listings, orders, purchases, signups
from stallbook.streaming.runner import StreamJob, backfill

DEFAULT_BATCHES = 3


def _run_stream_job(
    job: StreamJob,
    spark: SparkSession,
    data_dir: str,
    batches: int,
    warehouse_dir: str | None,
) -> Warehouse:
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    backfill(job, warehouse, read_tables(spark, data_dir, *job.feeds), batches)
    return warehouse


def stream_purchases(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    batches: int = DEFAULT_BATCHES,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Accept or reject purchase requests in arrival order, decrementing stock as they arrive, then create orders."""
    warehouse = _run_stream_job(
        purchases.PurchaseDecisions(run_time), spark, data_dir, batches, warehouse_dir
    )
    decisions = warehouse.read(LIVE_DECISIONS)
    return decisions.select(
        "request_id", "item_id", "outcome", "stock_after", "unit_price", "currency"
    )


def stream_order_placement(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    batches: int = DEFAULT_BATCHES,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Place orders and apply listing reports on arrival; return each request with its order and final listing state."""
    warehouse = _run_stream_job(
        purchases.OrderPlacement(run_time), spark, data_dir, batches, warehouse_dir
    )
    decisions = warehouse.read(PURCHASE_DECISIONS)
    decision_columns = ("request_id", "item_id", "outcome", "stock_after")
    order_columns = ("order_id", "unit_price", "currency", "final_price")
    accepted = decisions.filter(ACCEPTED).select(*decision_columns, "order_number")
    stored_orders = bloom_prefilter(
        warehouse.read(ORDERS), accepted, "order_number"
    ).select("order_number", *order_columns)
    accepted_with_orders = accepted.join(stored_orders, "order_number", "left").select(
        *decision_columns, *order_columns
    )
    outcomes = union_all(
        [
            accepted_with_orders,
            decisions.filter(f"NOT {ACCEPTED}").select(*decision_columns),
        ]
    )
    closing_state = warehouse.read(ITEMS).selectExpr(
        "item_id", "stock_quantity AS closing_stock", "status AS closing_status"
    )
    return join_summary(outcomes, closing_state, "item_id").select(
        *outcomes.columns, "closing_stock", "closing_status"
    )


def stream_hourly_demand(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Maintain request and unit counts per hour and category, handling late and duplicate messages."""
    warehouse = _run_stream_job(
        purchases.HourlyDemand(), spark, data_dir, batches, warehouse_dir
    )
    return warehouse.read(purchases.HOURLY_DEMAND).drop("day")


def stream_buyer_sessions(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Maintain each buyer's shopping sessions, which serve as a proxy for carts."""
    warehouse = _run_stream_job(
        purchases.BuyerSessions(), spark, data_dir, batches, warehouse_dir
    )
    return warehouse.read(purchases.BUYER_SESSIONS).drop("day")


def stream_stale_quotes(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Track buyers whose quoted price differs from the price the seller reported within the preceding hour."""
    warehouse = _run_stream_job(
        purchases.StaleQuotes(), spark, data_dir, batches, warehouse_dir
    )
    return warehouse.read(purchases.STALE_QUOTES).drop("requested_at", "day")


def stream_item_updates(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    batches: int = DEFAULT_BATCHES,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Update listings to their latest reported price, stock and status, and return them with the applied report id."""
    warehouse = _run_stream_job(
        listings.ItemUpdates(run_time), spark, data_dir, batches, warehouse_dir
    )
    latest_reports = latest_by_key(
        warehouse.read(APPLIED_REPORTS), ["item_id"], REPORT_ORDER
    ).select("item_id", "report_id")
    items = warehouse.read(ITEMS).select(
        "item_id", *listings.OFFER_COLUMNS, "updated_by", "updated_at"
    )
    return items.join(latest_reports, "item_id", "left")


def stream_item_snapshots(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Maintain each reported listing's daily closing state and price range, correcting past days as needed."""
    warehouse = _run_stream_job(
        listings.ItemDays(), spark, data_dir, batches, warehouse_dir
    )
    return warehouse.read(listings.REPORTED_DAYS).drop("reported_at")


def stream_top_sellers(
    spark: SparkSession,
    data_dir: str,
    category: str = MOBILE_PHONES,
    k: int = TOP_SELLERS,
    batches: int = DEFAULT_BATCHES,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Maintain a category's monthly seller ranking as orders arrive."""
    warehouse = _run_stream_job(
        orders.TopSellers(category, k), spark, data_dir, batches, warehouse_dir
    )
    return warehouse.read(orders.SELLER_RANKING).select(
        "anio", "mes", "ranking", "seller_id", *SALES_MEASURES
    )


def stream_order_states(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Maintain order counts by status and payment status as updates arrive."""
    return _run_stream_job(
        orders.OrderStates(), spark, data_dir, batches, warehouse_dir
    ).read(orders.ORDER_STATE_COUNTS)


def stream_signups(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    batches: int = DEFAULT_BATCHES,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Register users as signups arrive and return the outcome of each signup."""
    warehouse = _run_stream_job(
        signups.Signups(run_time), spark, data_dir, batches, warehouse_dir
    )
    detail_exprs = (
        f"IF(outcome = 'accepted', {name}, NULL) AS {name}" for name in ("email", "dni")
    )
    return warehouse.read(SIGNUP_DECISIONS).selectExpr(
        "signup_id", "outcome", *detail_exprs
    )
