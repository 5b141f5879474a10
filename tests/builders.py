"""Test row builders with valid, overridable defaults. All names, emails and national ids are synthetic."""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stallbook.model import tables
from stallbook.model.schema import Table
from stallbook.operators.sellers import MOBILE_PHONES

LONG_AGO = datetime(2019, 6, 1)
JANUARY = datetime(2020, 1, 15)
FEED_START = datetime(2025, 9, 15)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}


class Record(dict):
    """A row with a reference to its table. Omitted columns are null, and decimal columns accept numbers or strings."""

    def __init__(self, table: Table, row_id: int, defaults: dict, values: dict):
        merged = {table.key: row_id} | defaults | values
        assert set(merged) <= set(table.columns), set(merged) - set(table.columns)
        self.table = table
        for field in table.fields:
            value = merged.get(field.name)
            self[field.name] = (
                Decimal(str(value))
                if value is not None and "decimal" in field.type
                else value
            )


def minute(number: float) -> datetime:
    """Return the timestamp ``number`` minutes after ``FEED_START``."""
    return FEED_START + timedelta(minutes=number)


def _stored_record(table: Table, row_id: int, values: dict, **defaults) -> Record:
    return Record(
        table,
        row_id,
        {"created_at": LONG_AGO, "updated_at": LONG_AGO} | defaults,
        values,
    )


def _message_record(feed: Table, message_id: int, values: dict, **defaults) -> Record:
    """Build a message whose event and arrival times default to ``message_id`` minutes after ``FEED_START``."""
    timestamps = {
        name: minute(message_id) for name in feed.columns if name.endswith("_at")
    }
    return Record(feed, message_id, timestamps | defaults, values)


def customer(row_id: int, **values) -> Record:
    identity = {
        "dni": str(10_000_000 + row_id),
        "email": f"user{row_id}@example.com",
        "gender": "F",
    }
    names = {"first_name": f"First{row_id}", "last_name": f"Last{row_id}"}
    return _stored_record(
        tables.CUSTOMERS,
        row_id,
        values,
        **identity,
        **names,
        birth_date=date(1990, 9, 22),
    )


def address(row_id: int, customer_id: int, **values) -> Record:
    address_fields = {
        "street": "Calle Falsa",
        "number": "123",
        "city": "Rosario",
        "country": "Argentina",
    }
    return _stored_record(
        tables.ADDRESSES,
        row_id,
        values,
        customer_id=customer_id,
        **address_fields,
        is_primary=False,
    )


def phone(row_id: int, customer_id: int, **values) -> Record:
    phone_fields = {"phone_number": str(40_000_000 + row_id), "country_code": "54"}
    return _stored_record(
        tables.PHONES,
        row_id,
        values,
        customer_id=customer_id,
        **phone_fields,
        is_primary=False,
    )


def category(row_id: int, parent_id: int | None = None, **values) -> Record:
    """Build a category row. Category 1 is ``MOBILE_PHONES``, which the standard reports cover."""
    name = MOBILE_PHONES if row_id == 1 else f"C{row_id}"
    return _stored_record(
        tables.CATEGORIES,
        row_id,
        values,
        parent_id=parent_id,
        name=name,
        description="-",
        is_active=True,
    )


def _offer_defaults() -> dict:
    return {
        "title": "Phone",
        "price": 10,
        "currency": "ARS",
        "stock_quantity": 5,
        "status": "ACTIVE",
    }


def item(row_id: int, **values) -> Record:
    return _stored_record(
        tables.ITEMS, row_id, values, seller_id=1, category_id=1, **_offer_defaults()
    )


def _purchase_defaults() -> dict:
    amounts = {
        "quantity": 1,
        "unit_price": 10,
        "discount": 0,
        "taxes": 0,
        "shipping_cost": 0,
        "currency": "ARS",
    }
    return {
        "buyer_id": 2,
        "seller_id": 1,
        "item_id": 1,
        "payment_method": "TRANSFER",
        **amounts,
    }


def order(row_id: int, **values) -> Record:
    statuses = {
        "status": "COMPLETED",
        "payment_status": "PAID",
        "shipping_status": "DELIVERED",
    }
    order_fields = {"order_number": f"O-{row_id}", "created_at": JANUARY}
    return _stored_record(
        tables.ORDERS,
        row_id,
        values,
        **order_fields,
        **statuses,
        **_purchase_defaults(),
    )


def snapshot(row_id: int, item_id: int, day: date, **values) -> Record:
    state = {"price": 10, "status": "ACTIVE", "currency": "ARS", "created_at": LONG_AGO}
    return Record(
        tables.SNAPSHOTS,
        row_id,
        {"item_id": item_id, "snapshot_date": day, **state},
        values,
    )


def request(message_id: int, **values) -> Record:
    return _message_record(
        tables.PURCHASE_REQUESTS,
        message_id,
        values,
        order_number=f"R-{message_id}",
        **_purchase_defaults(),
    )


def report(message_id: int, **values) -> Record:
    return _message_record(
        tables.ITEM_REPORTS,
        message_id,
        values,
        item_id=1,
        seller_id=1,
        category_id=1,
        **_offer_defaults(),
    )


def update(
    message_id: int, column_name: str | None, new_value: str | None, **values
) -> Record:
    return _message_record(
        tables.FIELD_UPDATES,
        message_id,
        values,
        column_name=column_name,
        new_value=new_value,
    )


def deletion(message_id: int, operation: str | None, **values) -> Record:
    return _message_record(
        tables.DELETE_REQUESTS, message_id, values, operation=operation
    )


def signup_payload(number: int, **values) -> str:
    """Return a signup JSON payload with valid defaults."""
    person = {
        "first_name": "Ana",
        "last_name": "Paz",
        "gender": "F",
        "birth_date": "1990-01-31",
    }
    return json.dumps(
        person
        | {"dni": str(20_000_000 + number), "email": f"new{number}@example.com"}
        | values
    )


def signup(message_id: int, payload: str | None, **values) -> Record:
    return _message_record(tables.SIGNUPS, message_id, values, payload=payload)


def _to_arrow_table(table: Table, rows: list[Record]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema([(field.name, _ARROW_TYPES[field.type]) for field in table.fields]),
    )


def to_dataframe(spark: SparkSession, *rows: Record) -> DataFrame:
    """Create a DataFrame from rows of a single table."""
    return spark.createDataFrame(
        _to_arrow_table(rows[0].table, list(rows)), rows[0].table.schema
    )


def write_exports(output_dir: Path, rows: Iterable[Record]) -> str:
    """Split the rows by table and write all twelve tables as Parquet files in ``output_dir``."""
    rows = list(rows)
    for table in (*tables.STORED_TABLES, *tables.FEEDS):
        arrow_table = _to_arrow_table(
            table, [row for row in rows if row.table is table]
        )
        # Category exports don't include the path column.
        exported = (
            arrow_table.drop_columns("path")
            if table is tables.CATEGORIES
            else arrow_table
        )
        pq.write_table(exported, output_dir / f"{table.name}.parquet")
    return str(output_dir)
