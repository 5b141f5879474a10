"""Write amplification tests: a job's write volume is proportional to the data it changes."""

import pytest
from stallbook.model.schema import SHARD_BITS
from stallbook.model.tables import CUSTOMERS, ITEMS, ORDERS, STORED_TABLES
from stallbook.sources.warehouse import append, replace
from stallbook.streaming.listings import ItemUpdates
from stallbook.streaming.purchases import PurchaseDecisions
from tests.builders import (
    category,
    customer,
    deletion,
    to_dataframe,
    item,
    order,
    report,
    request,
    update,
)
from tests.comparison import collect_sorted_rows

SECOND_SHARD_ID = 1 << SHARD_BITS
BASE_RECORDS = (
    customer(1),
    customer(2),
    category(1),
    item(1),
    item(SECOND_SHARD_ID),
    order(1),
    order(2),
    order(SECOND_SHARD_ID),
)


def test_table_rewrite_compacts_amendments_and_lookup_reads_one_shard(
    spark, warehouse_of
):
    warehouse = warehouse_of(*BASE_RECORDS)
    warehouse.commit(
        *warehouse.amend(
            ITEMS, to_dataframe(spark, item(SECOND_SHARD_ID, price=12)), [(1,)]
        )
    )
    warehouse.commit(replace(ITEMS, warehouse.read(ITEMS)))
    matched_df = warehouse.lookup(
        ITEMS, to_dataframe(spark, report(1, item_id=SECOND_SHARD_ID))
    )
    assert collect_sorted_rows(matched_df, "price") == [
        (12,)
    ] and not warehouse.folders(ITEMS.amendments)
    assert ["shard=1" in file for file in matched_df.inputFiles()] == [True]
