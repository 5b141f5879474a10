"""Definitions of the marketplace's seven stored tables and the five feeds that update them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallbook.functions.money import MONEY, ORDER_TOTAL, final_price, total_amount
from stallbook.functions.times import TIMESTAMP, month_label
from stallbook.model.schema import NOW, Field, Table, fields, sharded_table, text


def _id_field(name: str) -> Field:
    return Field(name, "bigint", required=True)


def _order_month() -> Column:
    return F.coalesce(month_label("created_at"), F.lit("unknown"))


_CREATED_AT = Field("created_at", TIMESTAMP, default=NOW)
_AUDIT_FIELDS = (
    _CREATED_AT,
    Field("updated_at", TIMESTAMP, default=NOW),
    text("updated_by", 50),
)
_DELETED_AT = Field("deleted_at", TIMESTAMP)

# One row per user, who can be both a buyer and a seller. ``dni`` is the national id number.
CUSTOMERS = Table(
    "customer_account",
    (
        _id_field("customer_id"),
        text("first_name", 50, required=True),
        text("last_name", 50, required=True),
        text("dni", 10, required=True),
        text("gender", 10, required=True),
        text("email", 254, required=True),
        Field("birth_date", "date", required=True),
        *_AUDIT_FIELDS,
        _DELETED_AT,
    ),
)

ADDRESSES = Table(
    "address",
    (
        _id_field("address_id"),
        _id_field("customer_id"),
        text("street", 30, required=True),
        text("number", 20, required=True),
        text("apartment", 20),
        text("city", 30, required=True),
        text("state", 50),
        text("country", 30, required=True),
        text("zip_code", 10),
        Field("is_primary", "boolean", default=False),
        *_AUDIT_FIELDS,
        _DELETED_AT,
    ),
)

PHONES = Table(
    "phone",
    (
        _id_field("phone_id"),
        _id_field("customer_id"),
        text("phone_number", 20, required=True),
        text("country_code", 5, required=True),
        text("area_code", 5),
        text("type", 20),
        Field("is_primary", "boolean", default=False),
        *_AUDIT_FIELDS,
        _DELETED_AT,
    ),
)

# The category hierarchy. Root categories have a null ``parent_id``.
CATEGORIES = Table(
    "category",
    (
        _id_field("category_id"),
        Field("parent_id", "bigint"),
        Field("level", "int", default=0),
        text("name", 60, required=True),
        text("description", 255, required=True),
        text("path", 500),
        Field("is_active", "boolean", default=True),
        *_AUDIT_FIELDS,
    ),
)

# The current state of each listing. History is stored in the snapshot table.
ITEMS = sharded_table(
    "item",
    (
        _id_field("item_id"),
        _id_field("seller_id"),
        _id_field("category_id"),
        text("title", 255, required=True),
        text("description"),
        Field("price", MONEY, required=True),
        text("currency", 3, required=True),
        Field("stock_quantity", "int", default=0),
        text("status", 20, default="DRAFT"),
        Field("published_at", "date"),
        Field("end_date", "date"),
        *_AUDIT_FIELDS,
        _DELETED_AT,
    ),
    changing=(
        *(
            "seller_id",
            "category_id",
            "title",
            "price",
            "currency",
            "stock_quantity",
            "status",
        ),
        *("updated_at", "updated_by", "deleted_at"),
    ),
)

# Each order is for a single listing; there is no cart. Seller and price are recorded as of purchase time.
ORDERS = Table(
    "order_table",
    (
        _id_field("order_id"),
        text("order_number", 20, required=True),
        _id_field("buyer_id"),
        _id_field("seller_id"),
        _id_field("item_id"),
        Field("quantity", "int", required=True),
        Field("unit_price", MONEY, required=True),
        Field("discount", MONEY, default=0),
        Field("taxes", MONEY, default=0),
        Field("shipping_cost", MONEY, default=0),
        text("currency", 3, required=True),
        text("status", 20, default="CREATED"),
        text("payment_status", 20, default="PENDING"),
        text("shipping_status", 20, default="PENDING"),
        text("payment_method", 20, default="CREDIT_CARD"),
        Field("delivered_at", TIMESTAMP),
        *_AUDIT_FIELDS,
    ),
    generated={
        Field("total_amount", ORDER_TOTAL): total_amount,
        Field("final_price", ORDER_TOTAL): final_price,
        text("order_month"): _order_month,
    },
    partition_by=("order_month",),
    sort_by=("status", "seller_id"),
    changing=(
        *(
            "status",
            "payment_status",
            "shipping_status",
            "quantity",
            "discount",
            "taxes",
            "shipping_cost",
        ),
        *("buyer_id", "seller_id", "delivered_at", "updated_at", "updated_by"),
    ),
)

# End-of-day snapshots of each listing's price and status.
SNAPSHOTS = Table(
    "item_daily_snapshot",
    (
        _id_field("snapshot_id"),
        _id_field("item_id"),
        Field("snapshot_date", "date", required=True),
        Field("price", MONEY, required=True),
        text("status", 20, required=True),
        text("currency", 3, required=True),
        _CREATED_AT,
    ),
    partition_by=("snapshot_date",),
    sort_by=("item_id",),
)

STORED_TABLES = (CUSTOMERS, ADDRESSES, PHONES, CATEGORIES, ITEMS, ORDERS, SNAPSHOTS)

# Feeds use at-least-once delivery: rows with the same message id are exact duplicates, including ``received_at``.
PURCHASE_REQUESTS = Table(
    "purchase_request",
    (
        *fields(
            request_id="bigint",
            requested_at=TIMESTAMP,
            received_at=TIMESTAMP,
            order_number="string",
        ),
        *fields(buyer_id="bigint", seller_id="bigint", item_id="bigint"),
        *fields(quantity="int", unit_price=MONEY, currency="string"),
        *ORDERS.pick("discount", "taxes", "shipping_cost"),
        text("payment_method", default=ORDERS["payment_method"].default),
    ),
)

ITEM_REPORTS = Table(
    "item_report",
    fields(
        report_id="bigint",
        reported_at=TIMESTAMP,
        received_at=TIMESTAMP,
        item_id="bigint",
        seller_id="bigint",
        category_id="bigint",
        title="string",
        price=MONEY,
        currency="string",
        stock_quantity="int",
        status="string",
        updated_by="string",
    ),
)

FIELD_UPDATES = Table(
    "field_update",
    fields(
        update_id="bigint",
        changed_at=TIMESTAMP,
        received_at=TIMESTAMP,
        order_id="bigint",
        customer_id="bigint",
        address_id="bigint",
        phone_id="bigint",
        category_id="bigint",
        column_name="string",
        new_value="string",
        updated_by="string",
    ),
)

DELETE_REQUESTS = Table(
    "delete_request",
    fields(
        delete_id="bigint",
        requested_at=TIMESTAMP,
        received_at=TIMESTAMP,
        operation="string",
        customer_id="bigint",
        address_id="bigint",
        phone_id="bigint",
        item_id="bigint",
        category_id="bigint",
        requested_by="string",
    ),
)

SIGNUPS = Table(
    "signup", fields(signup_id="bigint", received_at=TIMESTAMP, payload="string")
)

FEEDS = (PURCHASE_REQUESTS, ITEM_REPORTS, FIELD_UPDATES, DELETE_REQUESTS, SIGNUPS)
