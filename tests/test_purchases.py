"""Tests for stock allocation, purchase processing and the daily close."""

import random
from datetime import date, datetime

import pytest
from hypothesis import strategies as st

from stallbook.jobs import close
from stallbook.model.tables import (
    ITEM_REPORTS,
    ITEMS,
    ORDERS,
    PURCHASE_REQUESTS,
    SNAPSHOTS,
)
from stallbook.plans.purchases import purchase_rejection_messages
from stallbook.sources.warehouse import Warehouse
from tests.builders import category, customer, item, order, report, request
from tests.comparison import collect_sorted_rows

NOW = datetime(2025, 9, 22)
LATER = datetime(2025, 10, 1)
CUSTOMER_RECORDS = (customer(1), customer(2), customer(3))


_UNITS = st.integers(0, 12) | st.just(2**31 - 1)


def test_rejection_messages_show_item_state_at_request_time(spark, tables):
    requests = [
        request(request_id, quantity=quantity)
        for request_id, quantity in enumerate([3, 4, 2, 1])
    ]
    data_dir = tables(*CUSTOMER_RECORDS, item(1), *requests, request(4, item_id=None))
    assert collect_sorted_rows(
        purchase_rejection_messages(spark, data_dir), "request_id", "message"
    ) == [
        (
            1,
            "No hay stock suficiente para el ítem 1. Stock disponible: 2, cantidad solicitada: 4",
        ),
        (3, "No se puede comprar un item que no está activo 1. Estado actual=SOLD_OUT"),
        (4, "No existe el item <NULL>"),
    ]


def test_failed_daily_close_resumes_without_repeating_completed_stages(
    spark, warehouse_of, monkeypatch
):
    warehouse = warehouse_of(
        *CUSTOMER_RECORDS,
        category(1),
        report(1, stock_quantity=7),
        request(2, quantity=3)
    )
    feeds = (warehouse.read(ITEM_REPORTS), warehouse.read(PURCHASE_REQUESTS))
    day = date(2025, 9, 21)

    def raise_connection_error(*args):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(close, "populate_snapshot", raise_connection_error)
        close.close_day(warehouse, *feeds, day, NOW)
    reopened = Warehouse(spark, warehouse.root)
    close.close_day(reopened, *feeds, day, LATER)

    assert collect_sorted_rows(
        reopened.read(ITEMS), "stock_quantity", "updated_at"
    ) == [(4, NOW)]
    assert reopened.read(ORDERS).count() == 1
    assert collect_sorted_rows(
        reopened.read(SNAPSHOTS), "item_id", "snapshot_date"
    ) == [(1, day)]
