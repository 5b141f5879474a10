"""Tests for streaming jobs under failures, late-arriving messages and redelivery."""

import random

import pytest
from stallbook.model.tables import CUSTOMERS, ITEMS
from stallbook.sources.warehouse import Warehouse, append
from stallbook.streaming import listings
from tests.builders import (
    signup_payload,
    to_dataframe,
    item,
    minute,
    report,
    request,
    signup,
)
from tests.comparison import collect_sorted_rows


def test_batch_is_retried_after_concurrent_commit(spark, warehouse_of, monkeypatch):
    warehouse = warehouse_of(item(1))

    def commit_with_conflict(*writes):
        monkeypatch.undo()
        Warehouse(spark, warehouse.root).commit(
            append(ITEMS, to_dataframe(spark, item(2)))
        )
        warehouse.commit(*writes)

    warehouse.commit()
    monkeypatch.setattr(warehouse, "commit", commit_with_conflict)
    listings.ItemUpdates().apply_batch(
        warehouse, to_dataframe(spark, report(1, price=12)), batch_id=0
    )
    assert collect_sorted_rows(warehouse.read(ITEMS), "item_id", "price") == [
        (1, 12),
        (2, 10),
    ]
