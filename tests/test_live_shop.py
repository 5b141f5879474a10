"""Hand-computed test cases for processing requests and reports in arrival order and reprocessing a closed day."""

from datetime import datetime

import pytest
from stallbook.model.tables import ITEM_REPORTS, ITEMS, ORDERS, PURCHASE_REQUESTS
from stallbook.plans import purchases
from stallbook.plans.context import EARLY_RUN_TIME, RUN_TIME
from stallbook.sources import files
from stallbook.sources.warehouse import Warehouse
from stallbook.streaming.purchases import OrderPlacement
from tests.builders import category, customer, item, minute, report, request
from tests.comparison import collect_sorted_rows

BASE_RECORDS = (customer(1), customer(2), category(1), item(1))


class BatchRecorder(OrderPlacement):
    """Test spy that records the selected columns of each micro-batch without writing to the warehouse."""

    def __init__(self, *columns: str):
        self.columns, self.batches = columns, []

    def writes(self, warehouse, batch_df):
        self.batches.append(collect_sorted_rows(batch_df, *self.columns))
        return []


def test_reprocessing_closed_day_corrects_snapshot_without_restoring_sold_stock(
    spark, tables, tmp_path
):
    late_arrival = {"received_at": datetime(2025, 9, 21, 18)}
    early_messages = [report(1, stock_quantity=3, price=12), request(3, quantity=2)]
    late_messages = [
        request(2, order_number="R-3", **late_arrival),
        request(4, **late_arrival),
        report(5, item_id=2, **late_arrival),
    ]
    data_dir = tables(*BASE_RECORDS, *early_messages, *late_messages)
    reprocessed_df = purchases.reprocess_closed_day(
        spark, data_dir, warehouse_dir=str(tmp_path)
    )
    assert collect_sorted_rows(reprocessed_df) == [
        (1, 12, "ARS", "SOLD_OUT", 0, 1, 1, 3, 12, "SOLD_OUT", EARLY_RUN_TIME),
        (2, 10, "ARS", "ACTIVE", 5, 0, 0, 0, 10, "ACTIVE", RUN_TIME),
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    assert collect_sorted_rows(
        warehouse.read(ORDERS), "order_number", "created_at"
    ) == [("R-3", EARLY_RUN_TIME), ("R-4", RUN_TIME)]
    assert collect_sorted_rows(warehouse.read(ITEMS), "item_id", "stock_quantity") == [
        (1, 0),
        (2, 5),
    ]
