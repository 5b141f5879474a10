"""Tests for the command-line interface."""

from datetime import date

import pytest

from stallbook.cli import build_parser, main
from stallbook.model.tables import SNAPSHOTS
from stallbook.plans.catalog import QUERIES
from stallbook.sources.warehouse import Warehouse
from stallbook.streaming.listings import REPORTED_DAYS
from tests.builders import customer, to_dataframe, item, order, report
from tests.comparison import collect_sorted_rows


def test_help_lists_every_query():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in QUERIES)


def test_passes_options_to_query_and_writes_result(spark, tables, tmp_path):
    data_dir = tables(customer(1), order(1))
    output_path = str(tmp_path / "report")
    main(
        [
            "birthday_sellers",
            data_dir,
            "--as-of",
            "2030-09-22",
            "--threshold",
            "0",
            "--output",
            output_path,
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_path), "customer_id", "ventas_enero_2020"
    ) == [(1, 1)]


def test_snapshot_defaults_to_today_and_requires_warehouse_dir(spark, tables, tmp_path):
    main(["populate_item_snapshot", tables(item(1)), "--warehouse-dir", str(tmp_path)])
    assert collect_sorted_rows(
        Warehouse(spark, str(tmp_path)).read(SNAPSHOTS), "snapshot_date"
    ) == [(date.today(),)]
    with pytest.raises(ValueError, match="pass it as warehouse_dir"):
        main(["populate_item_snapshot", str(tmp_path)])


def test_backfill_requires_explicit_dates():
    parse_args = build_parser().parse_args
    args = parse_args(
        ["backfill_item_snapshots", "raw", "--dates", "2025-01-01", "2025-01-03"]
    )
    assert args.dates == [date(2025, 1, 1), date(2025, 1, 3)]
    with pytest.raises(SystemExit):
        parse_args(["backfill_item_snapshots", "raw"])


def test_follow_processes_existing_files_in_landing_directory(spark, tmp_path):
    to_dataframe(spark, report(1), report(2, price=12)).write.parquet(
        str(tmp_path / "landing" / "item_report")
    )
    main(
        ["follow", "item_days", str(tmp_path / "landing"), str(tmp_path / "warehouse")]
    )
    item_days_df = Warehouse(spark, str(tmp_path / "warehouse")).read(REPORTED_DAYS)
    assert collect_sorted_rows(item_days_df, "price", "low_price") == [(12, 10)]
