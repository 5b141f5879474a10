"""Buyer activity: sessionization and stale price quote detection."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.times import floor_minutes
from stallbook.operators.ordered import as_of_join

SESSION_GAP_MINUTES = 30
QUOTE_LIFETIME = timedelta(hours=1)


def sessionize(
    requests: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Group deduplicated requests into sessions per buyer. Inactivity longer than ``gap_minutes`` starts a new one.

    Requests in the same ``gap_minutes`` time bucket always share a session, so only one row per bucket is
    sorted. Window partition size is therefore bounded by the time range, not by a buyer's request volume.
    """
    bucketed_requests = requests.withColumn(
        "slot", floor_minutes("requested_at", gap_minutes)
    )
    buyer_window = Window.partitionBy("buyer_id").orderBy("slot")
    is_same_session = F.col("first_at") <= F.lag("last_at").over(
        buyer_window
    ) + timedelta(minutes=gap_minutes)
    session_starts = (
        bucketed_requests.groupBy("buyer_id", "slot")
        .agg(
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
        )
        .withColumn(
            "opens_at", F.when(is_same_session, None).otherwise(F.col("first_at"))
        )
        .select(
            "buyer_id",
            "slot",
            F.max("opens_at").over(buyer_window).alias("session_start"),
        )
    )
    return (
        bucketed_requests.join(session_starts, ["buyer_id", "slot"])
        .groupBy("buyer_id", "session_start")
        .agg(
            F.max("requested_at").alias("session_end"),
            F.count("*").alias("requests"),
            F.count_distinct("item_id").alias("items"),
        )
    )


def union_price_observations(requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Union prices quoted to buyers and reported by sellers into one schema, distinguished by ``is_report``."""
    quoted = requests.select(
        "request_id", F.lit(False), "item_id", "requested_at", "unit_price", "currency"
    )
    listed = reports.filter("price >= 0").select(
        "report_id", F.lit(True), "item_id", "reported_at", "price", "currency"
    )
    observations = quoted.union(listed).toDF(
        "message_id", "is_report", "item_id", "seen_at", "price", "currency"
    )
    return observations.dropna(subset=["item_id", "price", "currency"])


def find_stale_quotes(quotes: DataFrame, listed: DataFrame) -> DataFrame:
    """Return quotes whose price or currency differs from the listing's latest report within ``QUOTE_LIFETIME``."""
    order_by = ["seen_at", "message_id"]
    columns = ["item_id", *order_by, "price", "currency"]
    return (
        as_of_join(
            quotes.select(columns),
            listed.select(columns),
            "item_id",
            order_by,
            order_by,
            "report",
        )
        .filter(F.col("report.seen_at") >= F.col("seen_at") - QUOTE_LIFETIME)
        .filter("price <> report.price OR currency <> report.currency")
        .selectExpr(
            "message_id AS request_id",
            "item_id",
            "report.message_id AS report_id",
            "price AS quoted_price",
            "currency AS quoted_currency",
            "report.price AS listed_price",
            "report.currency AS listed_currency",
            "seen_at AS requested_at",
        )
    )
