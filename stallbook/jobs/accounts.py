"""Account deduplication. Customers, contacts, listings and orders are updated atomically, so no row is orphaned."""

from datetime import datetime

from pyspark.sql import functions as F

from stallbook.functions.times import TIMESTAMP, timestamp_literal
from stallbook.jobs.extracts import BUYERS_SUMMARIZED, paid_sales_after_change
from stallbook.model.schema import Table, fields
from stallbook.model.tables import ADDRESSES, CUSTOMERS, ITEMS, ORDERS, PHONES
from stallbook.operators.accounts import (
    IS_MERGED_AWAY,
    duplicate_accounts,
    reassign_to_survivors,
    merge_contacts,
)
from stallbook.sources.scratch import (
    materialize_with_metrics,
    materialize_for_join_with_metrics,
)
from stallbook.sources.warehouse import (
    Warehouse,
    append,
    replace,
    collect_shard_partitions,
)

# Maps each removed account to its surviving account, for consumers that still reference the old id.
MERGED_ACCOUNTS = Table(
    "merged_account",
    fields(customer_id="bigint", survivor_id="bigint", merged_at=TIMESTAMP),
)

_CUSTOMER_ID_COLUMNS = {ITEMS: ("seller_id",), ORDERS: ("buyer_id", "seller_id")}


def merge_duplicate_accounts(
    warehouse: Warehouse, run_time: datetime | None = None
) -> None:
    """Keep one account per national id and reassign the duplicates' records to it. No-op if there are no duplicates."""
    run_time = run_time or datetime.now()
    customers_df = warehouse.read(CUSTOMERS)
    survivor_map_df, account_metrics = materialize_for_join_with_metrics(
        duplicate_accounts(customers_df), accounts=F.count("*")
    )
    if not account_metrics["accounts"]:
        return
    removed_df = survivor_map_df.filter(IS_MERGED_AWAY)
    marks = {}
    writes = [
        replace(CUSTOMERS, customers_df.join(removed_df, "customer_id", "left_anti")),
        append(
            MERGED_ACCOUNTS,
            removed_df.withColumn("merged_at", timestamp_literal(run_time)),
        ),
    ]
    for table in (ADDRESSES, PHONES):
        writes.append(
            replace(
                table,
                merge_contacts(warehouse.read(table), table, survivor_map_df, run_time),
            )
        )
    for table, id_columns in _CUSTOMER_ID_COLUMNS.items():
        updated_df, update_metrics = materialize_with_metrics(
            reassign_to_survivors(
                warehouse.read(table).drop("description"),
                survivor_map_df,
                id_columns,
                run_time,
            ),
            shards=collect_shard_partitions(table.key),
        )
        writes += warehouse.amend(table, updated_df, update_metrics["shards"])
        if table is ORDERS and update_metrics["shards"]:
            writes += paid_sales_after_change(warehouse, updated_df)
            marks[BUYERS_SUMMARIZED] = None
    warehouse.commit(*writes, marks=marks)
