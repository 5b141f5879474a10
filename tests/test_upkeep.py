"""Tests for account merges, category moves, delivery updates and file loads, with hand-computed expected results."""

from stallbook.jobs import load
from stallbook.model.tables import (
    ADDRESSES,
    CATEGORIES,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PHONES,
)
from stallbook.plans.context import RUN_TIME
from stallbook.sources.exports import read_export
from tests.builders import (
    LONG_AGO,
    address,
    category,
    customer,
    to_dataframe,
    item,
    minute,
    order,
    phone,
    update,
)
from tests.comparison import collect_sorted_rows


def test_defaults_apply_per_file_before_filters_and_load_is_idempotent(
    spark, warehouse_of, tmp_path
):
    items_dir = str(tmp_path / "item.parquet")
    to_dataframe(
        spark, item(1, status=None, stock_quantity=None, created_at=None)
    ).write.parquet(items_dir)
    to_dataframe(spark, item(2)).drop("status", "stock_quantity").write.mode(
        "append"
    ).parquet(items_dir)
    to_dataframe(spark, item(3)).drop("created_at").write.mode("append").parquet(
        items_dir
    )
    raw_df = read_export(spark, str(tmp_path), ITEMS, RUN_TIME)
    warehouse = warehouse_of()
    assert collect_sorted_rows(raw_df.filter("status = 'DRAFT'"), "item_id") == [(2,)]
    assert collect_sorted_rows(raw_df.filter("status IS NULL"), "item_id") == [(1,)]

    for _ in range(2):
        load.load_unchecked(warehouse, {ITEMS: raw_df})
    assert collect_sorted_rows(
        warehouse.read(ITEMS), "item_id", "status", "stock_quantity", "created_at"
    ) == [
        (1, None, None, None),
        (2, "DRAFT", 0, LONG_AGO),
        (3, "ACTIVE", 5, RUN_TIME),
    ]
