"""Plans that write the daily item snapshot and query its history."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.logic import first_matching_label
from stallbook.jobs import snapshots as snapshot_jobs
from stallbook.model.tables import ITEM_REPORTS, ITEMS, SNAPSHOTS
from stallbook.operators import snapshots
from stallbook.operators.keyed import flag_existing_ids
from stallbook.plans.context import (
    HISTORY_END,
    HISTORY_START,
    RUN_TIME,
    WEEK_END,
    WEEK_START,
    open_warehouse,
    read_table,
)
from stallbook.sources.warehouse import read_tables, replace

_log = logging.getLogger(__name__)


def preview_item_snapshot(
    spark: SparkSession, data_dir: str, snapshot_date: date = WEEK_START
) -> DataFrame:
    """Preview a date's snapshot without writing it: each listing's price, status, currency and any rule violation."""
    snapshot = snapshots.build_item_snapshot(
        read_table(spark, data_dir, ITEMS), [snapshot_date]
    )
    return snapshot.withColumnRenamed("reason", "broken_rule")


def populate_item_snapshot(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = HISTORY_END,
    run_time: datetime = RUN_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Upsert one date's snapshot of all listings and return the snapshot table with the action taken on each row."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    previous_max_id = warehouse.highest_id(SNAPSHOTS)
    snapshot_jobs.populate_snapshot(warehouse, snapshot_date, run_time)
    upserted = snapshots.build_item_snapshot(
        warehouse.read(ITEMS), [snapshot_date]
    ).filter("reason IS NULL")
    action = first_matching_label(
        {
            "inserted": F.col("snapshot_id") > previous_max_id,
            "updated": F.col("is_taken"),
        },
        "kept",
    )
    stored = warehouse.read(SNAPSHOTS)
    is_target_date = F.col("snapshot_date") == snapshot_date
    flagged = flag_existing_ids(
        stored.filter(is_target_date), "item_id", upserted.select("item_id"), "is_taken"
    )
    return flagged.unionByName(
        stored.filter(~is_target_date), allowMissingColumns=True
    ).select(*SNAPSHOTS.columns, action.alias("action"))


def backfill_item_snapshots(
    spark: SparkSession,
    data_dir: str,
    dates: Sequence[date] = (date(2025, 9, 7), HISTORY_END, WEEK_START),
    run_time: datetime = RUN_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Backfill snapshots for the given dates from the current state of all listings and return those dates' rows."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    snapshot_jobs.backfill_snapshots(warehouse, dates, run_time)
    return warehouse.read(SNAPSHOTS, [(day,) for day in dates])


def publish_snapshot_strict(
    spark: SparkSession,
    data_dir: str,
    snapshot_date: date = WEEK_START,
    run_time: datetime = RUN_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Publish a date's snapshot only if all listings pass validation, and return the failure count for each rule."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    try:
        snapshot_jobs.publish_snapshot_strict(warehouse, snapshot_date, run_time)
        published = True
    except snapshot_jobs.SnapshotValidationError as error:
        _log.warning("%s", error)
        published = False
    return snapshots.audit_items(warehouse.read(ITEMS)).select(
        "rule",
        F.lit(snapshot_date).alias("snapshot_date"),
        "failing_items",
        "first_item_id",
        F.lit(published).alias("published"),
        warehouse.read(SNAPSHOTS).agg(F.count("*")).scalar().alias("stored_rows"),
    )


def rebuild_end_of_day_history(
    spark: SparkSession,
    data_dir: str,
    first_day: date = WEEK_START,
    last_day: date = WEEK_END,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Rebuild, store and return each listing's actual end-of-day price and status for a past date range."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    snapshot_jobs.rebuild_history(
        warehouse, read_table(spark, data_dir, ITEM_REPORTS), first_day, last_day
    )
    return warehouse.read(snapshot_jobs.END_OF_DAY_HISTORY).filter(
        F.col("snapshot_date").between(first_day, last_day)
    )


def item_state_periods(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store and return the snapshot history as periods in which a listing didn't change."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    warehouse.commit(
        replace(
            snapshot_jobs.STATE_PERIODS,
            snapshots.state_periods(warehouse.read(SNAPSHOTS)),
        )
    )
    return warehouse.read(snapshot_jobs.STATE_PERIODS)


def item_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price or currency change between a listing's consecutive snapshots."""
    return snapshots.price_changes(read_table(spark, data_dir, SNAPSHOTS))


def item_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings that made each day-over-day status transition."""
    return snapshots.status_transitions(read_table(spark, data_dir, SNAPSHOTS))


def snapshot_gaps(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
) -> DataFrame:
    """Return the date ranges in which a listing's snapshots are missing and need a backfill."""
    return snapshots.find_snapshot_gaps(
        *read_tables(spark, data_dir, ITEMS, SNAPSHOTS), first_day, last_day
    )


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose latest snapshot is missing, orphaned or different from the item table."""
    return snapshots.drift(*read_tables(spark, data_dir, ITEMS, SNAPSHOTS))


def category_price_index(
    spark: SparkSession, data_dir: str, base_day: date = HISTORY_START
) -> DataFrame:
    """Return each category's daily price index, normalized to 100 on ``base_day``."""
    return snapshots.category_price_index(
        *read_tables(spark, data_dir, SNAPSHOTS, ITEMS), base_day
    )
