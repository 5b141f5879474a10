"""Tests for data quality rules and their enforcement on load. The invalid values are synthetic."""

from datetime import date, datetime

from stallbook.functions.times import timestamp_literal
from stallbook.jobs.load import REJECTED_ROWS, load_tables
from stallbook.model.rules import RULES
from stallbook.model.tables import CATEGORIES, CUSTOMERS, ORDERS, STORED_TABLES
from stallbook.operators.keyed import union_all
from stallbook.operators.validation import violations
from stallbook.sources.warehouse import Warehouse, read_tables
from tests.builders import (
    LONG_AGO,
    address,
    category,
    customer,
    to_dataframe,
    item,
    order,
    phone,
    snapshot,
)
from tests.comparison import collect_sorted_rows

DAY = date(2025, 9, 1)


def read_stored_tables(spark, data_dir: str) -> dict:
    return dict(zip(STORED_TABLES, read_tables(spark, data_dir, *STORED_TABLES)))


def test_each_rule_flags_only_its_own_violations(spark, tables):
    valid_edge_cases = [
        customer(1, dni="1234567", deleted_at=LONG_AGO),
        customer(2, email="USER1@example.com"),
        address(1, 1, is_primary=True, zip_code=None),
        address(2, 1, is_primary=True, deleted_at=LONG_AGO),
        phone(1, 1, phone_number="11112222", type=None),
        phone(2, 2, phone_number="11112222"),
        category(1, level=0),
        category(2, parent_id=2),
        item(1, price=0, stock_quantity=0, end_date=DAY, published_at=None),
        order(1, unit_price=0, discount=5, status=None),
        snapshot(1, 1, date(2025, 8, 1), status="SOLD"),
    ]
    invalid_rows_by_rule = {
        "CK_CUSTOMER_DNI": [
            customer(10, dni="123456"),
            customer(11, dni="123456789"),
            customer(12, dni="7654321\n"),
        ],
        "CK_CUSTOMER_EMAIL": [customer(13, email="a@example.c")],
        "CK_CUSTOMER_GENDER": [customer(14, gender="f")],
        "UQ_CUSTOMER_EMAIL": [
            customer(15, deleted_at=LONG_AGO),
            customer(16, email="user15@example.com"),
        ],
        "UQ_CUSTOMER_DNI": [customer(17, dni="5555555"), customer(18, dni="5555555")],
        "CK_ADDRESS_ZIP": [address(10, 1, zip_code="١٢٣٤")],
        "UQ_CUSTOMER_PRIMARY_ADDRESS": [
            address(11, 2, is_primary=True),
            address(12, 2, is_primary=True),
        ],
        "FK_ADDRESS_CUSTOMER": [address(13, 99)],
        "CK_PHONE_TYPE": [phone(10, 1, type="")],
        "CK_PHONE_NUMBER": [phone(11, 1, phone_number="1234567")],
        "UQ_PHONE_CUSTOMER": [
            phone(12, 1, phone_number="33334444"),
            phone(13, 1, phone_number="33334444"),
        ],
        "UQ_CUSTOMER_PRIMARY_PHONE": [
            phone(14, 1, is_primary=True),
            phone(15, 1, is_primary=True),
        ],
        "FK_PHONE_CUSTOMER": [phone(16, 99)],
        "CK_CATEGORY_LEVEL": [category(10, level=-1)],
        "UQ_CATEGORY_NAME": [category(11, name="Twin"), category(12, 1, name="Twin")],
        "FK_CATEGORY_PARENT": [category(13, 99)],
        "CK_ITEM_PRICE": [item(10, price="-0.01")],
        "CK_ITEM_STOCK": [item(11, stock_quantity=-1)],
        "CK_ITEM_STATUS": [item(12, status="SOLD")],
        "CK_ITEM_DATES": [item(13, published_at=DAY, end_date=DAY)],
        "FK_ITEM_SELLER": [item(14, seller_id=99)],
        "FK_ITEM_CATEGORY": [item(15, category_id=99)],
        "CK_ORDER_QTY": [order(10, quantity=0)],
        "CK_ORDER_PRICE": [order(11, unit_price=-1)],
        "CK_ORDER_STATUS": [order(12, status="PAID")],
        "CK_PAYMENT_STATUS": [order(13, payment_status="PAID ")],
        "CK_SHIPPING_STATUS": [order(14, shipping_status="SHIPPED")],
        "CK_PAYMENT_METHOD": [order(15, payment_method="CASH")],
        "UQ_ORDER_NUMBER": [order(16), order(17, order_number="O-16")],
        "FK_ORDER_BUYER": [order(18, buyer_id=99)],
        "FK_ORDER_SELLER": [order(19, seller_id=99)],
        "FK_ORDER_ITEM": [order(20, item_id=99)],
        "CK_SNAPSHOT_PRICE": [snapshot(10, 10, DAY, price=-1)],
        "CK_SNAPSHOT_STATUS": [snapshot(11, 11, DAY, status="SOLD_OUT")],
        "UQ_ITEM_SNAPSHOT_DATE": [snapshot(12, 1, DAY), snapshot(13, 1, DAY)],
        "FK_SNAPSHOT_ITEM": [snapshot(14, 99, DAY)],
    }
    assert invalid_rows_by_rule.keys() == {rule.name for rule in RULES}
    data_dir = tables(
        *valid_edge_cases,
        *(row for rows in invalid_rows_by_rule.values() for row in rows),
    )
    expected = sorted(
        (row.table.name, rule, row[row.table.key])
        for rule, rows in invalid_rows_by_rule.items()
        for row in rows
    )
    assert (
        collect_sorted_rows(violations(read_stored_tables(spark, data_dir))) == expected
    )


def test_defaults_fill_missing_columns_and_preserve_explicit_nulls(spark):
    now = datetime(2025, 9, 22)
    input_df = to_dataframe(spark, order(1, taxes=None)).drop(
        "discount", "status", "payment_method", "created_at", "updated_by"
    )
    filled_df = ORDERS.with_defaults(input_df, timestamp_literal(now))
    assert collect_sorted_rows(
        filled_df,
        "taxes",
        "discount",
        "status",
        "payment_method",
        "created_at",
        "updated_by",
    ) == [(None, 0, "CREATED", "CREDIT_CARD", now, None)]


def test_incremental_load_skips_existing_rows_and_validates_new_rows_against_them(
    spark, tables, tmp_path
):
    first_batch = [
        customer(5),
        customer(6),
        category(1),
        item(1, seller_id=5),
        order(1, buyer_id=6, seller_id=5, taxes=2),
    ]
    second_batch = [
        customer(1, email="user5@example.com"),
        customer(2, dni="5555555", gender="?"),
        customer(3, dni="5555555"),
        customer(4),
        customer(4, dni="4444444", email="other@example.com"),
        category(2, parent_id=1),
        category(3, parent_id=3),
        item(2, seller_id=1),
        order(2, buyer_id=6, seller_id=5, item_id=2),
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    for rows in (first_batch, first_batch + second_batch):
        load_tables(warehouse, read_stored_tables(spark, tables(*rows)))

    rejected_df = union_all(
        warehouse.read(rejected_table).selectExpr(
            "rule", "reason", f"{table.key} AS id"
        )
        for table, rejected_table in REJECTED_ROWS.items()
    )
    assert collect_sorted_rows(rejected_df) == [
        ("CK_CUSTOMER_GENDER", "check", 2),
        ("FK_CATEGORY_PARENT", "reference", 3),
        ("FK_ITEM_SELLER", "reference", 2),
        ("FK_ORDER_ITEM", "reference", 2),
        ("PK_CUSTOMER_ACCOUNT", "unique", 4),
        ("PK_CUSTOMER_ACCOUNT", "unique", 4),
        ("UQ_CUSTOMER_EMAIL", "unique", 1),
    ]
    assert collect_sorted_rows(warehouse.read(CUSTOMERS), "customer_id") == [
        (3,),
        (5,),
        (6,),
    ]
    assert collect_sorted_rows(warehouse.read(CATEGORIES), "category_id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(
        warehouse.read(ORDERS), "order_id", "total_amount", "final_price"
    ) == [(1, 10, 12)]
