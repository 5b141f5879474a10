"""Customer reports: contacts, roles, regional sales, retention and relationships between accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.logic import first_matching_label, coalesce_zero
from stallbook.functions.money import revenue
from stallbook.functions.text import ascii_lower, matches, coalesce_unknown
from stallbook.functions.times import month_start, seconds_between
from stallbook.model.rules import LIVE_PRIMARY, PHONE_NUMBER_PATTERN
from stallbook.operators.filters import (
    filter_completed,
    filter_dated,
    filter_not_deleted,
    filter_paid_sales,
)
from stallbook.operators.graph import connected_components, page_rank
from stallbook.operators.keyed import join_summary, latest_by_key, union_all
from stallbook.operators.ordered import previous_non_null, scan_groups
from stallbook.sources.scratch import materialize_for_join


def _summarize_contacts(
    contacts: DataFrame, id_column: str, detail_columns: list[str], count_column: str
) -> DataFrame:
    """Return each customer's count of non-deleted contacts and the details of the latest primary one."""
    primary_contact = F.max_by(
        F.struct(id_column, *detail_columns),
        F.when(F.col("is_primary"), F.col(id_column)),
    )
    return (
        filter_not_deleted(contacts)
        .groupBy("customer_id")
        .agg(primary_contact.alias("contact"), F.count("*").alias(count_column))
        .select("customer_id", "contact.*", count_column)
    )


def contact_cards(
    customers: DataFrame, addresses: DataFrame, phones: DataFrame
) -> DataFrame:
    """Return each non-deleted customer's primary address and phone, with no fallback to non-primary contacts."""
    address_columns = ["street", "number", "city", "zip_code"]
    phone_columns = ["country_code", "area_code", "phone_number"]
    return (
        filter_not_deleted(customers)
        .join(
            _summarize_contacts(
                addresses, "address_id", address_columns, "live_addresses"
            ),
            "customer_id",
            "left",
        )
        .join(
            _summarize_contacts(phones, "phone_id", phone_columns, "live_phones"),
            "customer_id",
            "left",
        )
        .select(
            "customer_id",
            "email",
            "address_id",
            *address_columns,
            "phone_id",
            *phone_columns,
            coalesce_zero("live_addresses").alias("live_addresses"),
            coalesce_zero("live_phones").alias("live_phones"),
        )
    )


def classify_roles(
    customers: DataFrame, items: DataFrame, orders: DataFrame
) -> DataFrame:
    """Classify each customer as buyer, seller, both or none. Having a listing counts as selling."""
    side_by_column = {
        "orders_bought": "buyer",
        "orders_sold": "seller",
        "listings": "owner",
    }
    activity_dfs = [
        orders.selectExpr(
            "stack(2, buyer_id, 'buyer', seller_id, 'seller') AS (customer_id, side)",
            "created_at",
        ),
        items.selectExpr("seller_id AS customer_id", "'owner' AS side"),
    ]
    activity = (
        union_all(activity_dfs)
        .groupBy("customer_id")
        .agg(
            *(
                F.count_if(F.col("side") == side).alias(name)
                for name, side in side_by_column.items()
            ),
            F.max("created_at").alias("last_order_at"),
        )
    )
    is_buyer = F.expr("orders_bought > 0")
    is_seller = F.expr("orders_sold + listings > 0")
    return customers.join(activity, "customer_id", "left").select(
        "customer_id",
        F.isnull("deleted_at").alias("is_live"),
        first_matching_label(
            {"both": is_buyer & is_seller, "buyer": is_buyer, "seller": is_seller},
            otherwise="none",
        ).alias("role"),
        *(coalesce_zero(name).alias(name) for name in side_by_column),
        "last_order_at",
    )


def sales_by_region(orders: DataFrame, addresses: DataFrame) -> DataFrame:
    """Aggregate paid sales by year, currency, and the country and state of the buyer's primary address."""
    sales_per_buyer = (
        filter_dated(filter_paid_sales(orders))
        .groupBy("buyer_id", F.year("created_at").alias("order_year"), "currency")
        .agg(F.count("*").alias("orders"), revenue().alias("revenue"))
    )
    primary_addresses = latest_by_key(
        addresses.filter(LIVE_PRIMARY), ["customer_id"], ["address_id"]
    )
    region_columns = [
        coalesce_unknown(F.expr(f"nullif(upper(trim({name})), '')")).alias(name)
        for name in ("country", "state")
    ]
    return (
        sales_per_buyer.join(
            primary_addresses.selectExpr("customer_id AS buyer_id", "country", "state"),
            "buyer_id",
            "left",
        )
        .groupBy(*region_columns, "order_year", "currency")
        .agg(
            F.sum("orders").alias("orders"),
            F.count("*").alias("buyers"),
            F.sum("revenue").alias("revenue"),
        )
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly buyer retention from completed orders, with cohorts defined by the month of the first one."""
    # Both windows see one row per month, regardless of order volume.
    active_months = (
        filter_dated(filter_completed(orders))
        .select("buyer_id", month_start("created_at").alias("month"))
        .distinct()
    )
    return (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("buyer_id"))
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("active_buyers"))
        .withColumn(
            "cohort_size",
            F.min_by("active_buyers", "months_since").over(
                Window.partitionBy("cohort_month")
            ),
        )
        .withColumn("retention", F.expr("active_buyers / cohort_size"))
    )


def _extract_identifiers(customers: DataFrame, phones: DataFrame) -> DataFrame:
    """Return the (customer_id, kind, value) rows used to link accounts, excluding blanks and placeholder numbers."""
    account_identifiers = customers.withColumn(
        "email", ascii_lower("email")
    ).selectExpr("customer_id", "stack(2, 'dni', dni, 'email', email) AS (kind, value)")
    phone_number = F.col("phone_number")
    phone_identifiers = (
        filter_not_deleted(phones)
        .filter(
            matches(phone_number, PHONE_NUMBER_PATTERN) & ~matches(phone_number, "0+")
        )
        .join(customers.select("customer_id"), "customer_id", "left_semi")
        .selectExpr("customer_id", "'phone' AS kind", "phone_number AS value")
    )
    return account_identifiers.filter("value <> ''").unionByName(phone_identifiers)


def linked_accounts(
    customers: DataFrame, phones: DataFrame, orders: DataFrame
) -> DataFrame:
    """Group accounts that are transitively linked by shared national ids, emails or phone numbers.

    ``linked_purchases`` counts a customer's purchases from other members of their group.
    """
    identifiers = _extract_identifiers(customers, phones)
    # Linking each account to the identifier's lowest customer id gives the same components as linking every pair.
    shared_identifiers = (
        identifiers.groupBy("kind", "value")
        .agg(F.min("customer_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = join_summary(
        identifiers, shared_identifiers, ["kind", "value"], "inner"
    ).select("customer_id", "first_holder")
    members = materialize_for_join(
        connected_components(edges).toDF("customer_id", "group_id")
    )
    members_with_size = join_summary(
        members,
        members.groupBy("group_id").agg(F.count("*").alias("group_size")),
        "group_id",
    )
    purchases = (
        orders.filter("buyer_id <> seller_id")
        .join(members.toDF("buyer_id", "group_id"), "buyer_id")
        .join(
            members.toDF("seller_id", "group_id"),
            ["seller_id", "group_id"],
            "left_semi",
        )
        .groupBy(F.col("buyer_id").alias("customer_id"))
        .agg(F.count("*").alias("linked_purchases"))
    )
    return (
        customers.join(members_with_size, "customer_id", "left")
        .join(purchases, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(group_id, customer_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
            "coalesce(linked_purchases, 0) AS linked_purchases",
        )
    )


def _filter_trades(orders: DataFrame) -> DataFrame:
    return filter_completed(orders).filter("buyer_id <> seller_id")


def trade_network_rank(
    orders: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Score customers by PageRank, treating each completed order as an edge from buyer to seller."""
    edges = (
        _filter_trades(orders)
        .groupBy("buyer_id", "seller_id")
        .count()
        .toDF("source", "target", "weight")
    )
    return page_rank(edges, damping, iterations).toDF("customer_id", "score", "buyers")


def reciprocal_trades(orders: DataFrame) -> DataFrame:
    """Find customer pairs who bought from each other, with the shortest time between orders in opposite directions."""
    pair_keys = ["customer_a", "customer_b"]
    trades = filter_dated(_filter_trades(orders)).selectExpr(
        "least(buyer_id, seller_id) AS customer_a",
        "greatest(buyer_id, seller_id) AS customer_b",
        "buyer_id < seller_id AS a_buys",
        "created_at",
        "order_id",
    )
    mutual_pairs = (
        trades.groupBy(*pair_keys)
        .agg(F.expr("min(a_buys) <> max(a_buys) AS is_mutual"))
        .filter("is_mutual")
    )
    # The closest orders in opposite directions are always consecutive, so only adjacent rows are compared.
    timeline = scan_groups(
        join_summary(trades, mutual_pairs, pair_keys, "left_semi"),
        pair_keys,
        ["created_at", "order_id"],
        previous=previous_non_null(F.struct("a_buys", "created_at")),
    )
    gap_seconds = F.when(
        F.expr("previous.a_buys <> a_buys"),
        seconds_between("previous.created_at", "created_at"),
    )
    return timeline.groupBy(*pair_keys).agg(
        F.expr("count_if(a_buys) AS a_bought"),
        F.expr("count_if(NOT a_buys) AS b_bought"),
        F.min(gap_seconds).cast("bigint").alias("closest_seconds"),
    )
