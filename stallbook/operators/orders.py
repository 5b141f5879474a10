"""Order reports: amounts, audits, rollups and the paid sales extract."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.logic import all_matching_labels, differs, first_matching_label
from stallbook.functions.money import (
    ORDER_VALUE,
    amounts_overflow,
    final_price,
    order_value,
    revenue,
    total_amount,
)
from stallbook.functions.text import coalesce_unknown
from stallbook.operators import hierarchy
from stallbook.operators.filters import filter_dated
from stallbook.operators.keyed import union_all
from stallbook.operators.sellers import sales_with_category


def compute_amounts(orders: DataFrame) -> DataFrame:
    """Compute each order's total amount and final price, and flag overflows."""
    return orders.select(
        "order_id",
        "currency",
        total_amount().alias("total_amount"),
        final_price().alias("final_price"),
        amounts_overflow().alias("overflow"),
    )


def select_sale_columns(orders: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the columns used by the seller reports. ``order_value`` holds the final price even when it overflows."""
    return orders.select(
        "order_id",
        *extra_cols,
        F.year("created_at").alias("anio"),
        F.month("created_at").alias("mes"),
        "seller_id",
        "item_id",
        "quantity",
        "currency",
        final_price().alias("final_price"),
        order_value().cast(ORDER_VALUE).alias("order_value"),
    )


def compare_sales(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two versions of the extract, returning each sale's latest values and its ``change_type``."""
    sale = F.struct(
        "anio", "mes", "seller_id", "item_id", "quantity", "currency", "final_price"
    )
    old = before.select("order_id", sale.alias("old"))
    new = after.select("order_id", sale.alias("new"))
    change_conditions = {
        "added": F.isnull("old"),
        "removed": F.isnull("new"),
        "changed": differs("old.quantity", "new.quantity")
        | differs("old.final_price", "new.final_price"),
    }
    return (
        old.join(new, "order_id", "full")
        .withColumn("sale", F.coalesce("new", "old"))
        .select(
            "order_id",
            "sale.*",
            first_matching_label(change_conditions, otherwise="kept").alias(
                "change_type"
            ),
        )
    )


def month_summary(orders: DataFrame) -> DataFrame:
    """Summarize each ``order_month`` partition of the order table."""
    return orders.groupBy("order_month").agg(
        F.count("*").alias("orders"),
        F.count_distinct("seller_id").alias("sellers"),
        F.sum("quantity").alias("units"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )


def state_rollup(orders: DataFrame) -> DataFrame:
    """Roll up orders, units and distinct buyers by year and the three statuses, with subtotals shown as ``ALL``."""
    levels = ["order_year", "status", "payment_status", "shipping_status"]
    # Pre-aggregate by buyer so the rollup doesn't expand every order into five rows.
    per_buyer = (
        orders.withColumn("order_year", F.year("created_at").cast("string"))
        .groupBy(
            *(coalesce_unknown(level).alias(level) for level in levels), "buyer_id"
        )
        .agg(F.count("*").alias("orders"), F.sum("quantity").alias("units"))
    )
    subtotals = per_buyer.rollup(*levels).agg(
        (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("orders").alias("orders"),
        F.sum("units").alias("units"),
        F.count_distinct("buyer_id").alias("buyers"),
    )
    return subtotals.fillna("ALL", levels).select(
        "depth", *levels, "orders", "units", "buyers"
    )


def category_rollup(
    orders: DataFrame, items: DataFrame, categories: DataFrame
) -> DataFrame:
    """Aggregate paid sales by year and currency for each category, including its descendants."""
    # Pre-aggregate by seller before the join fans rows out to the category's ancestors.
    per_seller = (
        filter_dated(sales_with_category(orders, items))
        .withColumns(
            {"descendant_id": F.col("category_id"), "order_year": F.year("created_at")}
        )
        .groupBy("descendant_id", "order_year", "currency", "seller_id")
        .agg(
            F.count("*").alias("orders"),
            F.sum("quantity").alias("units"),
            revenue().alias("revenue"),
        )
    )
    return (
        per_seller.join(hierarchy.closure(categories), "descendant_id")
        .groupBy(F.col("ancestor_id").alias("category_id"), "order_year", "currency")
        .agg(
            F.sum("orders").alias("orders"),
            F.expr("sum(IF(distance = 0, orders, 0)) AS direct_orders"),
            F.sum("units").alias("units"),
            F.count_distinct("seller_id").alias("sellers"),
            F.sum("revenue").alias("revenue"),
        )
    )


def audit_purchase_guards(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Audit stored orders for purchase guard violations and listing mismatches, one row per order and finding."""
    conditions = {
        "self_purchase": "buyer_id = seller_id",
        "unknown_item": "listing IS NULL",
        "owner_purchase": "buyer_id = listing.seller_id AND buyer_id <> seller_id",
        "seller_mismatch": "seller_id <> listing.seller_id",
        "currency_mismatch": "currency <> listing.currency",
        "before_publication": "date(created_at) < listing.published_at",
        "after_end": "date(created_at) > listing.end_date",
        "after_deletion": "created_at > listing.deleted_at",
    }
    listings = items.selectExpr(
        "item_id",
        "struct(seller_id, currency, published_at, end_date, deleted_at) AS listing",
    )
    findings = all_matching_labels(
        {finding: F.expr(condition) for finding, condition in conditions.items()}
    )
    return (
        orders.join(listings, "item_id", "left")
        .filter(" OR ".join(conditions.values()))
        .select("order_id", F.explode(findings).alias("finding"), "item_id")
    )


def compare_price_to_snapshot(orders: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compare each order's unit price with its listing's latest snapshot before the order date, where one exists."""
    # Most orders predate the snapshot history, and filtering on a literal lets the scan skip them.
    history_start = snapshots.agg(F.min("snapshot_date")).first()[0]
    recent_orders = orders.filter(
        F.col("created_at") > F.lit(history_start).cast("timestamp_ntz")
    ).selectExpr(
        "order_id",
        "item_id",
        "unit_price",
        "currency",
        "date(created_at) AS order_date",
    )
    # The lookup is per listing and day, so window partition size is bounded by the date range, not order volume.
    join_keys = ["item_id", "order_date"]
    closing_states = snapshots.selectExpr(
        "item_id",
        "snapshot_date + 1 AS order_date",
        "struct(snapshot_date, price, status, currency) AS close",
    )
    last_close = F.last("close", ignorenulls=True).over(
        Window.partitionBy("item_id").orderBy("order_date")
    )
    lookup = union_all(
        [recent_orders.select(join_keys).distinct(), closing_states]
    ).withColumn("snapshot", last_close)
    matched_snapshots = lookup.filter("close IS NULL AND snapshot IS NOT NULL").drop(
        "close"
    )
    return recent_orders.join(matched_snapshots, join_keys).selectExpr(
        "order_id",
        "item_id",
        "unit_price",
        "snapshot.snapshot_date",
        "snapshot.price AS snapshot_price",
        "snapshot.status AS snapshot_status",
        "IF(currency = snapshot.currency, unit_price - snapshot.price, NULL) AS price_difference",
    )
