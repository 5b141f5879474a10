"""Tests for writing daily snapshots."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stallbook.jobs import snapshots as jobs
from stallbook.model.tables import ITEMS, SNAPSHOTS
from stallbook.operators import snapshots
from stallbook.sources.warehouse import Warehouse, replace
from tests.builders import LONG_AGO, to_dataframe, item, minute, report, snapshot
from tests.comparison import collect_sorted_rows

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 9, day) for day in (15, 16, 17))
NOW = datetime(2025, 9, 22)
LATER = datetime(2025, 9, 23)


def test_backfill_rerun_updates_values_and_preserves_ids_and_other_partitions(
    spark, warehouse_of
):
    warehouse = warehouse_of(item(1), snapshot(40, 1, TUESDAY, price=8))
    jobs.backfill_snapshots(warehouse, [WEDNESDAY, MONDAY], NOW)
    original_metadata = collect_sorted_rows(
        warehouse.read(SNAPSHOTS), "snapshot_id", "snapshot_date", "created_at"
    )
    monday_dirs = warehouse.folders(SNAPSHOTS, [(MONDAY,)])

    warehouse.commit(replace(ITEMS, to_dataframe(spark, item(1, price=12))))
    jobs.backfill_snapshots(warehouse, [TUESDAY, WEDNESDAY], LATER)

    snapshots_df = warehouse.read(SNAPSHOTS)
    assert collect_sorted_rows(snapshots_df, "snapshot_date", "price") == [
        (MONDAY, 10),
        (TUESDAY, 12),
        (WEDNESDAY, 12),
    ]
    assert (
        collect_sorted_rows(snapshots_df, "snapshot_id", "snapshot_date", "created_at")
        == original_metadata
    )
    assert (
        original_metadata[0] == (40, TUESDAY, LONG_AGO)
        and len({row[0] for row in original_metadata}) == 3
    )
    assert warehouse.folders(SNAPSHOTS, [(MONDAY,)]) == monday_dirs


def test_snapshot_defaults_to_today_and_quarantines_only_invalid_items(warehouse_of):
    warehouse = warehouse_of(
        item(1, status="DRAFT"),
        item(2, deleted_at=LONG_AGO),
        item(3, status="SOLD_OUT", currency="ARS  "),
        item(4, status=None),
        item(5, price=-1),
    )
    jobs.populate_snapshot(warehouse)
    assert collect_sorted_rows(
        warehouse.read(SNAPSHOTS, [(date.today(),)]), "item_id"
    ) == [(1,), (2,), (3,)]
    quarantined_rows = collect_sorted_rows(
        warehouse.read(jobs.QUARANTINED_ITEMS), "item_id", "reason"
    )
    assert quarantined_rows == [(4, "NOT_NULL_STATUS"), (5, "CK_SNAPSHOT_PRICE")]


def test_failed_snapshot_reports_date_and_preserves_existing_rows(
    spark, warehouse_of, monkeypatch
):
    warehouse = warehouse_of(item(1))
    jobs.populate_snapshot(warehouse, MONDAY, NOW)
    original_rows = collect_sorted_rows(warehouse.read(SNAPSHOTS))
    failing_df = warehouse.read(SNAPSHOTS).filter(F.raise_error("disk full").isNull())
    monkeypatch.setattr(snapshots, "merge_snapshot", lambda *args: failing_df)
    with pytest.raises(jobs.SnapshotError, match="(?s)2025-09-15.*disk full"):
        jobs.populate_snapshot(warehouse, MONDAY, LATER)
    assert (
        collect_sorted_rows(Warehouse(spark, warehouse.root).read(SNAPSHOTS))
        == original_rows
    )


def test_strict_snapshot_is_published_atomically(spark, warehouse_of):
    warehouse = warehouse_of(
        item(1), item(2, status="SOLD_OUT"), snapshot(1, 1, MONDAY, price=8)
    )
    with pytest.raises(
        jobs.SnapshotValidationError, match="2025-09-15.*CK_SNAPSHOT_STATUS.*item 2"
    ):
        jobs.publish_snapshot_strict(warehouse, MONDAY, NOW)
    assert collect_sorted_rows(warehouse.read(SNAPSHOTS), "item_id", "price") == [
        (1, 8)
    ]

    warehouse.commit(replace(ITEMS, to_dataframe(spark, item(1), item(2))))
    jobs.publish_snapshot_strict(warehouse, MONDAY, NOW)
    assert collect_sorted_rows(warehouse.read(SNAPSHOTS), "item_id", "price") == [
        (1, 10),
        (2, 10),
    ]


def test_rebuild_history_overwrites_only_requested_dates(spark, warehouse_of):
    warehouse = warehouse_of(item(1))
    jobs.rebuild_history(
        warehouse,
        to_dataframe(spark, report(1, price=11, reported_at=minute(24 * 60))),
        MONDAY,
        WEDNESDAY,
    )
    jobs.rebuild_history(
        warehouse, to_dataframe(spark, report(2, price="12.50")), WEDNESDAY, WEDNESDAY
    )
    assert collect_sorted_rows(
        warehouse.read(jobs.END_OF_DAY_HISTORY), "snapshot_date", "price", "report_id"
    ) == [
        (MONDAY, 10, None),
        (TUESDAY, 11, 1),
        (WEDNESDAY, Decimal("12.50"), 2),
    ]
