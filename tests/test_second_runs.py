"""Tests that reruns on an existing warehouse process all new input and are idempotent for replayed input."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pyarrow.parquet as pq

from stallbook.jobs import load
from stallbook.model.tables import FEEDS, ITEMS, ORDERS, STORED_TABLES
from stallbook.plans import customers, estimates, purchases, quality
from stallbook.plans.catalog import QUERIES, get_reference_sql
from stallbook.sources.warehouse import Warehouse, append
from tests import chaos
from tests.builders import (
    category,
    customer,
    signup_payload,
    to_dataframe,
    item,
    order,
    report,
    request,
    signup,
    update,
)
from tests.comparison import assert_matches_sql, collect_sorted_rows

BASE_RECORDS = (customer(1), customer(2), customer(3), category(1), item(1))


def test_streams_process_overlapping_feeds_exactly_once(
    spark, tables, chaos_dir, tmp_path
):
    rows = chaos.generate_marketplace(seed=1)
    arrival_times = sorted(row["received_at"] for row in rows if row.table in FEEDS)
    early_messages = [
        row
        for row in rows
        if row.table in FEEDS
        and row["received_at"] < arrival_times[len(arrival_times) // 2]
    ]
    first_feed_dir = tables(
        *early_messages, *[row for row in rows if row.table is ORDERS][::2]
    )

    def assert_rerun_matches_sql(name: str) -> None:
        root = str(tmp_path / name)
        Warehouse(spark, root, exports=chaos_dir).commit()
        QUERIES[name](spark, first_feed_dir, batches=1, warehouse_dir=root)
        result_df = QUERIES[name](spark, chaos_dir, batches=1, warehouse_dir=root)
        if sql := get_reference_sql(name):
            assert_matches_sql(result_df, chaos_dir, sql)
        else:
            assert_matches_sql(
                result_df.drop("order_id"),
                chaos_dir,
                get_reference_sql(f"{name}_without_ids"),
            )

    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                assert_rerun_matches_sql,
                [name for name in QUERIES if name.startswith("stream_")],
            )
        )


def test_nightly_close_rerun_processes_late_arriving_records(spark, tables, tmp_path):
    purchases.nightly_close(
        spark, tables(*BASE_RECORDS, request(1)), warehouse_dir=str(tmp_path)
    )
    extended_feeds_dir = tables(request(1), report(2, price=12), request(3))
    rerun_df = purchases.nightly_close(
        spark, extended_feeds_dir, warehouse_dir=str(tmp_path)
    )
    assert collect_sorted_rows(
        rerun_df, "price", "stock_quantity", "orders_placed"
    ) == [(12, 4, 2)]


def test_signup_rerun_detects_existing_customer_and_reports_only_current_batch(
    spark, tables, tmp_path
):
    customers.register_signups(
        spark, tables(signup(1, signup_payload(1))), warehouse_dir=str(tmp_path)
    )
    second_batch_dir = tables(signup(2, signup_payload(2, email="new1@example.com")))
    outcomes_df = customers.register_signups(
        spark, second_batch_dir, warehouse_dir=str(tmp_path)
    )
    assert collect_sorted_rows(outcomes_df, "signup_id", "outcome") == [
        (2, "already_registered")
    ]


def test_rolling_counts_are_exact_for_any_start_date_and_update_incrementally(
    spark, tables, tmp_path
):
    root = str(tmp_path)
    data_dir = tables(order(1, created_at=datetime(2020, 1, 1)), order(2))
    initial_df = estimates.approx_rolling_buyers(
        spark, data_dir, since=date(2020, 1, 10), warehouse_dir=root
    )
    assert collect_sorted_rows(initial_df, "orders_30d") == [(1,), (2,)]

    warehouse = Warehouse(spark, root)
    warehouse.commit(
        append(
            ORDERS,
            to_dataframe(spark, order(3, created_at=datetime(2020, 1, 1), buyer_id=3)),
        )
    )
    assert collect_sorted_rows(
        warehouse.added_since(ORDERS, warehouse.mark("buyers_summarized")), "order_id"
    ) == [(3,)]
    for since in (None, date(2020, 1, 10)):
        rerun_df = estimates.approx_rolling_buyers(
            spark, data_dir, since=since, warehouse_dir=root
        )
        assert collect_sorted_rows(rerun_df, "orders_30d", "approx_buyers_30d") == [
            (2, 2),
            (3, 2),
        ]


def test_missing_file_columns_use_defaults_and_explicit_nulls_are_preserved(
    spark, tables, tmp_path
):
    data_dir = tables(*BASE_RECORDS, request(1, quantity=2), request(2, taxes=None))

    def drop_parquet_columns(table: str, *columns: str) -> None:
        path = f"{data_dir}/{table}.parquet"
        pq.write_table(pq.read_table(path).drop_columns(list(columns)), path)

    drop_parquet_columns(
        "purchase_request", "discount", "shipping_cost", "payment_method"
    )
    new_orders_df = purchases.purchase_new_orders(spark, data_dir)
    assert collect_sorted_rows(new_orders_df, "payment_method", "final_price") == [
        ("CREDIT_CARD", None),
        ("CREDIT_CARD", 20),
    ]

    drop_parquet_columns("item", "status", "stock_quantity", "created_at")
    quality.load_marketplace(spark, data_dir, warehouse_dir=str(tmp_path))
    loaded_df = (
        Warehouse(spark, str(tmp_path)).read(ITEMS).filter("created_at IS NOT NULL")
    )
    assert collect_sorted_rows(loaded_df, "status", "stock_quantity") == [("DRAFT", 0)]
