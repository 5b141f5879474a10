"""Streaming jobs on orders: the live seller ranking, and live counts per order state."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.logic import any_true, differs
from stallbook.functions.money import REVENUE
from stallbook.functions.text import coalesce_unknown
from stallbook.functions.times import TIMESTAMP
from stallbook.jobs.bookkeeping import filter_unprocessed
from stallbook.model.schema import Table, fields, sharded_table
from stallbook.model.tables import CATEGORIES, FIELD_UPDATES, ITEMS, ORDERS
from stallbook.operators import hierarchy, sellers
from stallbook.operators.filters import filter_paid_sales
from stallbook.operators.keyed import sum_by_key, deduplicate_messages
from stallbook.operators.updates import (
    SALE_STATES,
    edited_value,
    last_edits,
    sale_state_edits,
)
from stallbook.sources.scratch import materialize, materialize_for_join_with_metrics
from stallbook.sources.warehouse import (
    Warehouse,
    Write,
    append,
    replace,
    replace_partitions,
)
from stallbook.streaming.runner import StreamJob

_SELLER_MONTH = (
    *fields(seller_id="bigint", anio="int", mes="int"),
    *fields(cantidad_ventas="bigint", cantidad_productos="bigint", monto_total=REVENUE),
)
SELLER_TOTALS = Table(
    "live_seller_total", _SELLER_MONTH, partition_by=("anio",), sort_by=("mes",)
)
SELLER_RANKING = Table(
    "live_seller_ranking",
    (*_SELLER_MONTH, *fields(ranking="int")),
    partition_by=("anio",),
)
COUNTED_SALES = sharded_table("counted_sale", ORDERS.pick("order_id"))

_EDIT_TYPE = f"struct<changed_at: {TIMESTAMP}, update_id: bigint, new_value: string>"
ORDER_STATE_EDITS = sharded_table(
    "order_state_edit",
    fields(order_id="bigint", last_status=_EDIT_TYPE, last_payment_status=_EDIT_TYPE),
)
ORDER_STATE_COUNTS = Table(
    "order_state_count",
    fields(
        status="string", payment_status="string", orders="bigint", moved_in="bigint"
    ),
)


@dataclass
class TopSellers(StreamJob):
    """Maintain a category's top ``k`` sellers per month. Each order counts once, in its creation month, even if late."""

    category: str = sellers.MOBILE_PHONES
    k: int = sellers.TOP_SELLERS

    name = "top_sellers"
    feeds = (ORDERS,)
    arrival_column = "order_id"

    def select(self, orders: DataFrame) -> DataFrame:
        amount_columns = (
            "quantity",
            "unit_price",
            "shipping_cost",
            "taxes",
            "discount",
        )
        return filter_paid_sales(orders).select(
            "order_id", "seller_id", "item_id", "created_at", *amount_columns
        )

    def writes(self, warehouse: Warehouse, batch: DataFrame) -> Sequence[Write]:
        categories = hierarchy.named(warehouse.read(CATEGORIES), self.category)
        sales = sellers.filter_by_categories(
            filter_unprocessed(warehouse, COUNTED_SALES, batch),
            warehouse.lookup(ITEMS, batch),
            categories,
        )
        new_sales = materialize(deduplicate_messages(sales, "order_id"))
        batch_totals = sellers.monthly_totals(new_sales)
        partitions = SELLER_TOTALS.partitions_of(batch_totals)
        totals = sum_by_key(
            [warehouse.read(SELLER_TOTALS, partitions), batch_totals],
            ["anio", "mes", "seller_id"],
        )
        return [
            append(COUNTED_SALES, new_sales),
            replace_partitions(SELLER_TOTALS, totals, partitions),
            replace_partitions(
                SELLER_RANKING, sellers.rank_monthly_sellers(totals, self.k), partitions
            ),
        ]


class OrderStates(StreamJob):
    """Maintain order counts per status and payment status, including how many reached that state through updates.

    The first micro-batch counts the full orders table. Counts are then updated incrementally: each affected
    order decrements its previous state's count and increments its new state's count.
    """

    name = "order_states"
    feeds = (FIELD_UPDATES,)

    def select(self, updates: DataFrame) -> DataFrame:
        return sale_state_edits(updates)

    def writes(self, warehouse: Warehouse, batch: DataFrame) -> Sequence[Write]:
        latest_columns, previous_columns = (
            [f"{prefix}_{name}" for name in SALE_STATES]
            for prefix in ("last", "earlier")
        )
        previous_edits = last_edits(warehouse.lookup(ORDER_STATE_EDITS, batch)).toDF(
            "order_id", *previous_columns
        )
        merged = last_edits(batch).join(previous_edits, "order_id", "left")
        merged = merged.withColumns(
            {
                new: F.greatest(new, old)
                for new, old in zip(latest_columns, previous_columns)
            }
        )
        new_edits, metrics = materialize_for_join_with_metrics(
            merged.filter(any_true(*map(differs, latest_columns, previous_columns))),
            orders=F.count("*"),
        )
        if not warehouse.holds(ORDER_STATE_COUNTS):
            orders_by_state = warehouse.read(ORDERS).groupBy(
                *(coalesce_unknown(name).alias(name) for name in SALE_STATES)
            )
            counts = orders_by_state.agg(
                F.count("*").alias("orders"), F.lit(0).cast("bigint").alias("moved_in")
            )
        elif metrics["orders"]:
            counts = warehouse.read(ORDER_STATE_COUNTS)
        else:
            return []
        affected_orders = warehouse.lookup(ORDERS, new_edits).join(
            new_edits, "order_id"
        )
        deltas = affected_orders.select(
            F.inline(
                F.array(
                    _state_count_delta("earlier", -1), _state_count_delta("last", 1)
                )
            )
        )
        return [
            append(ORDER_STATE_EDITS, new_edits),
            replace(
                ORDER_STATE_COUNTS,
                sum_by_key([counts, deltas], SALE_STATES).filter("orders > 0"),
            ),
        ]


def _state_count_delta(prefix: str, sign: int) -> Column:
    """Return a signed count delta for an order's state after applying its ``earlier`` or ``last`` edits."""
    state = [
        coalesce_unknown(edited_value(f"{prefix}_{name}", name)).alias(name)
        for name in SALE_STATES
    ]
    state_changed = F.struct(*state) != F.struct(
        *(coalesce_unknown(name).alias(name) for name in SALE_STATES)
    )
    return F.struct(
        *state,
        F.lit(sign).alias("orders"),
        (state_changed.cast("int") * sign).alias("moved_in"),
    )
