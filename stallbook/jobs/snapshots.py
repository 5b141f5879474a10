"""Daily item snapshot jobs. Each run overwrites only its own date partitions and preserves existing row ids."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.model.schema import Table, fields
from stallbook.model.tables import ITEMS, SNAPSHOTS
from stallbook.operators import snapshots
from stallbook.operators.snapshots import SNAPSHOT_KEY, STATE_COLUMNS
from stallbook.sources.warehouse import Warehouse, replace_partitions

_DAILY_STATE = SNAPSHOTS.pick(*SNAPSHOT_KEY, *STATE_COLUMNS)

QUARANTINED_ITEMS = Table(
    "unstorable_item",
    (*_DAILY_STATE, *fields(reason="string")),
    partition_by=("snapshot_date",),
)
END_OF_DAY_HISTORY = Table(
    "item_end_of_day",
    (*_DAILY_STATE, *fields(report_id="bigint")),
    partition_by=("snapshot_date",),
    sort_by=("item_id",),
)
STATE_PERIODS = Table(
    "item_state_period",
    (
        *fields(item_id="bigint", valid_from="date", valid_to="date", last_seen="date"),
        *SNAPSHOTS.pick(*STATE_COLUMNS),
        *fields(snapshots="bigint"),
    ),
)


class SnapshotError(RuntimeError):
    """Raised when a snapshot could not be written. Readers still see the data from before the run."""

    def __init__(self, dates: Sequence[date], cause: object):
        super().__init__(
            f"The item snapshot for {', '.join(map(str, dates))} was not stored: {cause}"
        )


class SnapshotValidationError(SnapshotError):
    """Raised in strict mode when a listing violates a constraint of the snapshot table."""


def backfill_snapshots(
    warehouse: Warehouse, dates: Sequence[date], run_time: datetime | None = None
) -> None:
    """Upsert the current state of every listing for each date, quarantining rows that can't be stored."""
    run_time = run_time or datetime.now()
    partitions = [(day,) for day in dates]
    try:
        snapshot_df = snapshots.build_item_snapshot(warehouse.read(ITEMS), dates)
        merged_df = snapshots.merge_snapshot(
            warehouse.read(SNAPSHOTS, partitions),
            snapshot_df.filter("reason IS NULL"),
            warehouse.highest_id(SNAPSHOTS),
            run_time,
        )
        warehouse.commit(
            replace_partitions(SNAPSHOTS, merged_df, partitions),
            replace_partitions(
                QUARANTINED_ITEMS, snapshot_df.filter("reason IS NOT NULL"), partitions
            ),
        )
    except Exception as error:
        raise SnapshotError(dates, error) from error


def populate_snapshot(
    warehouse: Warehouse,
    snapshot_date: date | None = None,
    run_time: datetime | None = None,
) -> None:
    """Write the snapshot for one date (default: today). Reruns don't duplicate rows or change ids."""
    backfill_snapshots(warehouse, [snapshot_date or date.today()], run_time)


def publish_snapshot_strict(
    warehouse: Warehouse,
    snapshot_date: date | None = None,
    run_time: datetime | None = None,
) -> None:
    """Write a date's snapshot if all listings satisfy the constraints; otherwise raise ``SnapshotValidationError``."""
    snapshot_date = snapshot_date or date.today()
    violation_message = F.format_string(
        "%s is broken by %d items, first by item %d",
        "rule",
        "failing_items",
        "first_item_id",
    )
    violations_df = snapshots.audit_items(warehouse.read(ITEMS)).filter(
        "failing_items > 0"
    )
    if error_summary := violations_df.agg(
        F.array_join(F.collect_list(violation_message), "; ")
    ).first()[0]:
        raise SnapshotValidationError([snapshot_date], error_summary)
    populate_snapshot(warehouse, snapshot_date, run_time)


def rebuild_history(
    warehouse: Warehouse, reports_df: DataFrame, first_day: date, last_day: date
) -> None:
    """Rebuild the end-of-day history partitions for an inclusive date range from the listing feed."""
    partitions = [
        (date.fromordinal(day),)
        for day in range(first_day.toordinal(), last_day.toordinal() + 1)
    ]
    history_df = snapshots.end_of_day_history(
        warehouse.read(ITEMS), reports_df, first_day, last_day
    )
    warehouse.commit(replace_partitions(END_OF_DAY_HISTORY, history_df, partitions))
