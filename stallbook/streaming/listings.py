"""Streaming jobs on listing reports: the item table's latest state and end-of-day snapshots."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.logic import first_matching_label
from stallbook.functions.money import MONEY
from stallbook.jobs.bookkeeping import quarantine
from stallbook.jobs.listings import APPLIED_REPORTS, REFUSED_REPORTS, reports_to_apply
from stallbook.model.schema import Table, fields
from stallbook.model.tables import ITEM_REPORTS, ITEMS, SNAPSHOTS
from stallbook.operators.keyed import (
    flag_existing_ids,
    update_rows,
    deduplicate_messages,
)
from stallbook.operators.listings import REPORT_ORDER
from stallbook.operators.snapshots import (
    SNAPSHOT_KEY,
    STATE_COLUMNS,
    aggregate_daily_states,
    reported_states,
)
from stallbook.operators.validation import row_violation_conditions
from stallbook.sources.scratch import materialize, materialize_for_join_with_metrics
from stallbook.sources.warehouse import (
    Warehouse,
    Write,
    append,
    replace_partitions,
    collect_shard_partitions,
)
from stallbook.streaming.runner import StreamJob

REPORTED_DAYS = Table(
    "reported_item_day",
    (
        *SNAPSHOTS.pick(*SNAPSHOT_KEY, *STATE_COLUMNS),
        *ITEM_REPORTS.pick(*REPORT_ORDER),
        *fields(low_price=MONEY, high_price=MONEY),
    ),
    partition_by=("snapshot_date",),
    sort_by=("item_id",),
)

OFFER_COLUMNS = ("price", "currency", "stock_quantity", "status")


@dataclass
class ItemUpdates(StreamJob):
    """Update each existing listing's price, stock and status from its latest valid report. Never inserts listings.

    Updated rows are timestamped with ``run_time``, which defaults to the micro-batch's processing time.
    """

    run_time: datetime | None = None

    name = "item_updates"
    feeds = (ITEM_REPORTS,)

    def writes(self, warehouse: Warehouse, batch: DataFrame) -> Sequence[Write]:
        items = materialize(
            warehouse.lookup(ITEMS, batch).select(ITEMS.amendments.columns)
        )
        violations = {"unknown_item": ~F.col("is_listed")} | row_violation_conditions(
            ITEMS, OFFER_COLUMNS, length=F.length
        )
        flagged = flag_existing_ids(
            deduplicate_messages(batch, "report_id"),
            "item_id",
            items.select("item_id"),
            "is_listed",
        )
        validated = materialize(
            flagged.withColumn("reason", first_matching_label(violations))
        )
        latest_reports, metrics = materialize_for_join_with_metrics(
            reports_to_apply(warehouse, validated, self.run_time or datetime.now()),
            shards=collect_shard_partitions("item_id"),
        )
        assignments = {
            name: F.col(f"change.{name}")
            for name in (*OFFER_COLUMNS, "updated_by", "updated_at")
        }
        updated_items = update_rows(
            items.join(latest_reports, "item_id", "left_semi"),
            latest_reports,
            "item_id",
            assignments,
        )
        return [
            *warehouse.amend(ITEMS, updated_items, metrics["shards"]),
            append(
                APPLIED_REPORTS,
                latest_reports.withColumnRenamed("is_listed", "was_stored"),
            ),
            quarantine(warehouse, REFUSED_REPORTS, validated),
        ]


class ItemDays(StreamJob):
    """Maintain each listing's daily closing state and price range. Late reports update the row for their event date."""

    name = "item_days"
    feeds = (ITEM_REPORTS,)

    def select(self, reports: DataFrame) -> DataFrame:
        return reported_states(reports).withColumns(
            {"low_price": F.col("price"), "high_price": F.col("price")}
        )

    def writes(self, warehouse: Warehouse, batch: DataFrame) -> Sequence[Write]:
        partitions = REPORTED_DAYS.partitions_of(batch)
        daily_states = aggregate_daily_states(
            warehouse.read(REPORTED_DAYS, partitions).unionByName(batch)
        )
        return [replace_partitions(REPORTED_DAYS, daily_states, partitions)]
