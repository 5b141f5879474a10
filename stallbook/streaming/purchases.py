"""Streaming jobs on purchase requests: decisions, orders, hourly demand, shopping sessions and stale quotes."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.money import MONEY
from stallbook.functions.times import TIMESTAMP, floor_minutes
from stallbook.jobs.bookkeeping import filter_unprocessed
from stallbook.jobs.purchases import (
    LIVE_DECISIONS,
    book_live_purchases,
    settle,
    trading_writes,
)
from stallbook.model.schema import daily_table, fields
from stallbook.model.tables import ITEM_REPORTS, ITEMS, PURCHASE_REQUESTS
from stallbook.operators import shopping
from stallbook.operators.keyed import (
    sum_by_key,
    join_summary,
    union_all,
    deduplicate_messages,
)
from stallbook.operators.purchases import ACCEPTED, ARRIVAL_ORDER, decide, with_listing
from stallbook.sources.scratch import materialize, materialize_with_metrics
from stallbook.sources.warehouse import Warehouse, Write, append, replace_partitions
from stallbook.streaming.runner import StreamJob

COUNTED_REQUESTS = daily_table(
    "counted_request",
    PURCHASE_REQUESTS.pick("request_id", "requested_at"),
    "requested_at",
)
HOURLY_DEMAND = daily_table(
    "hourly_demand",
    fields(
        window_start=TIMESTAMP,
        category_id="bigint",
        requests="bigint",
        units="bigint",
        late_requests="bigint",
    ),
    "window_start",
)

SESSION_REQUESTS = daily_table(
    "session_request",
    PURCHASE_REQUESTS.pick("request_id", "requested_at", "buyer_id", "item_id"),
    "requested_at",
)
BUYER_SESSIONS = daily_table(
    "buyer_session",
    fields(
        buyer_id="bigint",
        session_start=TIMESTAMP,
        session_end=TIMESTAMP,
        requests="bigint",
        items="bigint",
    ),
    "session_end",
)

PRICE_OBSERVATIONS = daily_table(
    "price_sighting",
    (
        *fields(message_id="bigint", is_report="boolean", seen_at=TIMESTAMP),
        *ITEMS.pick("item_id", "price", "currency"),
    ),
    "seen_at",
)
STALE_QUOTES = daily_table(
    "stale_quote",
    (
        *fields(
            request_id="bigint",
            requested_at=TIMESTAMP,
            item_id="bigint",
            report_id="bigint",
        ),
        *fields(
            quoted_price=MONEY,
            quoted_currency="string",
            listed_price=MONEY,
            listed_currency="string",
        ),
    ),
    "requested_at",
)


@dataclass
class PurchaseDecisions(StreamJob):
    """Accept or reject each request once, in arrival order, and decrement stock for accepted requests.

    Orders are created when the job has caught up, or otherwise by the nightly close. Updated rows are timestamped
    with ``run_time``, which defaults to the micro-batch's processing time.
    """

    run_time: datetime | None = None

    name = "purchase_decisions"
    feeds = (PURCHASE_REQUESTS,)

    def writes(self, warehouse: Warehouse, batch: DataFrame) -> Sequence[Write]:
        new_requests = deduplicate_messages(
            filter_unprocessed(warehouse, LIVE_DECISIONS, batch), "request_id"
        )
        decided = decide(
            with_listing(new_requests, warehouse.lookup(ITEMS, batch)), ARRIVAL_ORDER
        )
        accepted_price_columns = {
            name: F.expr(f"IF({ACCEPTED}, {name}, NULL)")
            for name in ("unit_price", "currency")
        }
        decisions, stock_writes = settle(
            warehouse,
            decided.withColumns(accepted_price_columns),
            self.run_time or datetime.now(),
        )
        return [append(LIVE_DECISIONS, decisions), *stock_writes]

    def caught_up(self, warehouse: Warehouse) -> None:
        warehouse.refresh()
        book_live_purchases(warehouse, self.run_time)


@dataclass
class OrderPlacement(StreamJob):
    """Create orders and decrement stock from purchase requests, and upsert listings from reports.

    Each micro-batch commits its orders, listings and rejections together. The job shares its logs with the nightly
    close, so both can safely receive the same message. Rows are timestamped with ``run_time``, which defaults to the
    micro-batch's processing time.
    """

    run_time: datetime | None = None

    name = "order_placement"
    feeds = (PURCHASE_REQUESTS, ITEM_REPORTS)

    def select(self, requests: DataFrame, reports: DataFrame) -> DataFrame:
        return union_all([requests, reports])

    def writes(self, warehouse: Warehouse, batch: DataFrame) -> Sequence[Write]:
        requests, reports = (
            batch.filter(F.isnotnull(feed.key)).select(feed.columns)
            for feed in self.feeds
        )
        return trading_writes(
            warehouse, requests, reports, self.run_time or datetime.now()
        )


class HourlyDemand(StreamJob):
    """Count requests and units per hour and category. Late requests are counted in their event-time window."""

    name = "hourly_demand"
    feeds = (PURCHASE_REQUESTS,)

    def select(self, requests: DataFrame) -> DataFrame:
        return requests.filter("quantity > 0").select(
            "request_id", "requested_at", "received_at", "item_id", "quantity"
        )

    def writes(self, warehouse: Warehouse, batch: DataFrame) -> Sequence[Write]:
        new_requests = materialize(
            filter_unprocessed(warehouse, COUNTED_REQUESTS, batch).distinct()
        )
        counts = (
            new_requests.join(
                warehouse.read(ITEMS).select("item_id", "category_id"), "item_id"
            )
            .groupBy(
                floor_minutes("requested_at", 60).alias("window_start"), "category_id"
            )
            .agg(
                F.count("*").alias("requests"),
                F.sum("quantity").alias("units"),
                F.expr(
                    "count_if(received_at > requested_at + INTERVAL 1 HOUR) AS late_requests"
                ),
            )
        )
        partitions = COUNTED_REQUESTS.partitions_of(new_requests)
        totals = sum_by_key(
            [warehouse.read(HOURLY_DEMAND, partitions).drop("day"), counts],
            ["window_start", "category_id"],
        )
        return [
            append(COUNTED_REQUESTS, new_requests),
            replace_partitions(HOURLY_DEMAND, totals, partitions),
        ]


class BuyerSessions(StreamJob):
    """Sessionize each buyer's requests. A late request may extend or merge existing sessions."""

    name = "buyer_sessions"
    feeds = (PURCHASE_REQUESTS,)

    def select(self, requests: DataFrame) -> DataFrame:
        return requests.filter("buyer_id IS NOT NULL").select(SESSION_REQUESTS.columns)

    def writes(self, warehouse: Warehouse, batch: DataFrame) -> Sequence[Write]:
        gap = timedelta(minutes=shopping.SESSION_GAP_MINUTES)
        new_requests, request_metrics = materialize_with_metrics(
            filter_unprocessed(warehouse, SESSION_REQUESTS, batch).distinct(),
            first_day=F.to_date(F.min("requested_at") - gap),
        )
        affected_ranges = new_requests.groupBy("buyer_id").agg(
            (F.min("requested_at") - gap).alias("reach_start"),
            (F.max("requested_at") + gap).alias("reach_end"),
        )
        recent_sessions, session_metrics = materialize_with_metrics(
            warehouse.read(BUYER_SESSIONS)
            .filter(F.col("day") >= F.lit(request_metrics["first_day"]))
            .join(affected_ranges, "buyer_id", "left")
            .withColumn(
                "is_reopened",
                F.expr(
                    "(session_end >= reach_start AND session_start <= reach_end) IS TRUE"
                ),
            ),
            first_day=F.expr("date(min(IF(is_reopened, session_start, NULL)))"),
        )
        # A buyer's reopened sessions are consecutive, so a single time range covers exactly their requests.
        reopened_ranges = (
            recent_sessions.filter("is_reopened")
            .groupBy("buyer_id")
            .agg(
                F.min("session_start").alias("span_start"),
                F.max("session_end").alias("span_end"),
            )
        )
        logged_requests = warehouse.read(SESSION_REQUESTS).filter(
            F.col("day") >= F.lit(session_metrics["first_day"])
        )
        previous_requests = join_summary(
            logged_requests, reopened_ranges, "buyer_id", "inner"
        ).filter("requested_at BETWEEN span_start AND span_end")
        rebuilt_sessions = shopping.sessionize(
            new_requests.unionByName(previous_requests.select(new_requests.columns))
        )
        sessions = union_all(
            [recent_sessions.filter("NOT is_reopened"), rebuilt_sessions]
        )
        partitions = BUYER_SESSIONS.partitions_of(recent_sessions)
        return [
            append(SESSION_REQUESTS, new_requests),
            replace_partitions(BUYER_SESSIONS, sessions, partitions),
        ]


class StaleQuotes(StreamJob):
    """Find requests whose quote differs from the seller's recently reported price, regardless of arrival order."""

    name = "stale_quotes"
    feeds = (PURCHASE_REQUESTS, ITEM_REPORTS)

    def select(self, requests: DataFrame, reports: DataFrame) -> DataFrame:
        return shopping.union_price_observations(requests, reports)

    def writes(self, warehouse: Warehouse, batch: DataFrame) -> Sequence[Write]:
        new_observations = materialize(
            filter_unprocessed(
                warehouse, PRICE_OBSERVATIONS, batch, ["message_id", "is_report"]
            ).distinct()
        )
        # A new message invalidates its listing's results for that day and, if just before midnight, the next day.
        affected_days = F.array(
            F.to_date("seen_at"), F.to_date(F.col("seen_at") + shopping.QUOTE_LIFETIME)
        )
        affected_keys, metrics = materialize_with_metrics(
            new_observations.select(
                "item_id", F.explode(affected_days).alias("day")
            ).distinct(),
            days=F.collect_set("day"),
        )
        partitions = [(day,) for day in metrics["days"]]
        lookback_partitions = [(day - timedelta(days=1),) for day in metrics["days"]]
        observations = warehouse.read(
            PRICE_OBSERVATIONS, partitions + lookback_partitions
        ).unionByName(PRICE_OBSERVATIONS.with_generated(new_observations))
        recomputed = shopping.find_stale_quotes(
            quotes=observations.filter("NOT is_report").join(
                affected_keys, ["item_id", "day"], "left_semi"
            ),
            listed=observations.filter("is_report").join(
                affected_keys, "item_id", "left_semi"
            ),
        )
        unaffected = warehouse.read(STALE_QUOTES, partitions).join(
            affected_keys, ["item_id", "day"], "left_anti"
        )
        stale_quotes = union_all([unaffected, recomputed])
        return [
            append(PRICE_OBSERVATIONS, new_observations),
            replace_partitions(STALE_QUOTES, stale_quotes, partitions),
        ]
