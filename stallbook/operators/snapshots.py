"""Daily item snapshots: creation, reconstruction from reports, and history analysis.

A listing has at most one snapshot per day, so every per-listing window partition is bounded by the date range.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stallbook.functions.logic import differs, first_matching_label
from stallbook.functions.money import safe_divide
from stallbook.functions.times import timestamp_literal
from stallbook.model.tables import SNAPSHOTS
from stallbook.operators.keyed import assign_ids, latest_by_key, union_all, upsert
from stallbook.operators.listings import REPORT_ORDER, states_price_and_status
from stallbook.operators.validation import row_violation_conditions

STATE_COLUMNS = ("price", "status", "currency")
SNAPSHOT_KEY = ("item_id", "snapshot_date")


def snapshot_violation_conditions(strict: bool) -> dict[str, Column]:
    """Return violation conditions for the snapshot table constraints that a stored listing can fail.

    Purchases mark a listing SOLD_OUT, but the snapshot table declares only SOLD. Under strict validation, one
    sold-out listing invalidates a day's snapshot, so SOLD_OUT is allowed unless ``strict`` is set.
    """
    conditions = row_violation_conditions(SNAPSHOTS, STATE_COLUMNS)
    if not strict:
        conditions["CK_SNAPSHOT_STATUS"] &= F.col("status") != "SOLD_OUT"
    applicable_rules = (
        "NOT_NULL_STATUS",
        "CK_SNAPSHOT_STATUS",
        "CK_SNAPSHOT_PRICE",
        "LENGTH_CURRENCY",
    )
    return {rule: conditions[rule] for rule in applicable_rules}


def build_item_snapshot(items: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Snapshot the current state of every listing once per date, including drafts and deleted listings.

    ``reason`` names the violated constraint that prevents a row from being stored, if any. Dates are only
    labels, so past dates get current values. Use ``end_of_day_history`` for point-in-time values.
    """
    snapshot_date = F.explode(F.lit(sorted(set(dates))).cast("array<date>"))
    reason = first_matching_label(snapshot_violation_conditions(strict=False))
    return items.select(
        "item_id",
        snapshot_date.alias("snapshot_date"),
        *STATE_COLUMNS,
        reason.alias("reason"),
    )


def merge_snapshot(
    existing: DataFrame, updates: DataFrame, highest_id: int, run_time: datetime
) -> DataFrame:
    """Upsert snapshot rows. ``snapshot_id`` and ``created_at`` are assigned on insert and preserved on update."""
    updates_with_ids = assign_ids(updates, "new_id", highest_id, SNAPSHOT_KEY)
    on_insert = {
        "snapshot_id": F.col("change.new_id"),
        "created_at": timestamp_literal(run_time),
    }
    return upsert(existing, updates_with_ids, SNAPSHOT_KEY, on_insert)


def audit_items(items: DataFrame) -> DataFrame:
    """Return the count and lowest id of the listings that violate each strict snapshot constraint."""
    results = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(is_violated).alias("failing_items"),
            F.min(F.when(is_violated, F.col("item_id"))).alias("first_item_id"),
        )
        for rule, is_violated in snapshot_violation_conditions(strict=True).items()
    ]
    return items.agg(F.array(*results).alias("results")).select(F.inline("results"))


def reported_states(reports: DataFrame) -> DataFrame:
    """Select reports that are valid as snapshot rows, using the report date as ``snapshot_date``."""
    return reports.filter(
        states_price_and_status()
        & (F.length("currency") <= SNAPSHOTS["currency"].max_length)
    ).select(
        "item_id",
        F.to_date("reported_at").alias("snapshot_date"),
        *STATE_COLUMNS,
        *REPORT_ORDER,
    )


def aggregate_daily_states(states: DataFrame) -> DataFrame:
    """Aggregate states with price ranges into the latest state and overall price range per listing and day.

    The output schema matches the input, so a day's stored row can be merged with late-arriving reports.
    """
    return (
        states.groupBy(*SNAPSHOT_KEY)
        .agg(
            F.max(F.struct(*REPORT_ORDER, *STATE_COLUMNS)).alias("last"),
            F.min("low_price").alias("low_price"),
            F.max("high_price").alias("high_price"),
        )
        .select(*SNAPSHOT_KEY, "last.*", "low_price", "high_price")
    )


def end_of_day_history(
    items: DataFrame, reports: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Rebuild each listing's end-of-day states by forward-filling its reports, falling back to its stored row."""
    reported = reported_states(reports).filter(F.col("snapshot_date") <= last_day)
    states = union_all([reported, items.select("item_id", *STATE_COLUMNS)])
    changes = latest_by_key(
        states.withColumn("since", F.greatest("snapshot_date", F.lit(first_day))),
        ["item_id", "since"],
        REPORT_ORDER,
    )
    end_date = F.coalesce(
        F.lead("since").over(Window.partitionBy("item_id").orderBy("since")) - 1,
        F.lit(last_day),
    )
    return changes.withColumn("until", end_date).select(
        "item_id",
        F.explode(F.sequence("since", "until")).alias("snapshot_date"),
        *STATE_COLUMNS,
        "report_id",
    )


def _history_window() -> WindowSpec:
    return Window.partitionBy("item_id").orderBy("snapshot_date")


def _with_previous(snapshots: DataFrame) -> DataFrame:
    """Add lag columns (``previous_date``, ``previous_price``, etc.) from the listing's previous snapshot."""
    sources = {
        "previous_date": "snapshot_date",
        **{f"previous_{name}": name for name in STATE_COLUMNS},
    }
    return snapshots.withColumns(
        {
            name: F.lag(source).over(_history_window())
            for name, source in sources.items()
        }
    )


def price_changes(snapshots: DataFrame) -> DataFrame:
    """Return snapshots whose price or currency differs from the listing's previous snapshot."""
    return (
        _with_previous(snapshots)
        .filter("price <> previous_price OR currency <> previous_currency")
        .select(
            *SNAPSHOT_KEY,
            "price",
            "currency",
            "previous_date",
            "previous_price",
            "previous_currency",
            F.when(
                F.expr("currency = previous_currency"),
                safe_divide("price", "previous_price"),
            ).alias("price_ratio"),
        )
    )


def state_periods(snapshots: DataFrame) -> DataFrame:
    """Build SCD Type 2 periods of unchanged price, status and currency. Missing days don't end a period."""
    starts_period = differs(
        F.struct(*STATE_COLUMNS),
        F.lag(F.struct(*STATE_COLUMNS)).over(_history_window()),
    )
    valid_from = F.max(F.when(F.col("starts_period"), F.col("snapshot_date"))).over(
        _history_window()
    )
    return (
        snapshots.withColumn("starts_period", starts_period)
        .withColumn("valid_from", valid_from)
        .groupBy("item_id", "valid_from", *STATE_COLUMNS)
        .agg(F.max("snapshot_date").alias("last_seen"), F.count("*").alias("snapshots"))
        .withColumn(
            "valid_to",
            F.lead("valid_from").over(
                Window.partitionBy("item_id").orderBy("valid_from")
            ),
        )
        .select(
            "item_id",
            "valid_from",
            "valid_to",
            "last_seen",
            *STATE_COLUMNS,
            "snapshots",
        )
    )


def status_transitions(snapshots: DataFrame) -> DataFrame:
    """Count listings per day-over-day status transition, with each transition's share of its ``from_status``."""
    return (
        _with_previous(snapshots)
        .filter("previous_date = snapshot_date - 1")
        .groupBy(
            "snapshot_date",
            F.col("previous_status").alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(F.count("*").alias("items"))
        .withColumn(
            "share",
            F.col("items")
            / F.sum("items").over(Window.partitionBy("snapshot_date", "from_status")),
        )
    )


def find_snapshot_gaps(
    items: DataFrame, snapshots: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Find date ranges within the period where a listing existed but has no snapshot."""
    snapshot_dates = (
        snapshots.filter(F.col("snapshot_date").between(first_day, last_day))
        .groupBy("item_id")
        .agg(F.collect_set("snapshot_date").alias("days"))
    )
    start_dates = items.select(
        "item_id", F.greatest(F.to_date("created_at"), F.lit(first_day)).alias("since")
    )
    # Add sentinel dates before and after the expected range, so every gap lies between two adjacent elements.
    boundary_dates = F.concat(
        F.array(F.col("since") - 1),
        F.sort_array(
            F.filter(F.coalesce("days", F.array()), lambda day: day >= F.col("since"))
        ),
        F.array(F.lit(last_day + timedelta(days=1))),
    )
    return (
        start_dates.filter(F.col("since") <= last_day)
        .join(snapshot_dates, "item_id", "left")
        .select("item_id", boundary_dates.alias("posts"))
        .selectExpr("item_id", "posts", "posexplode(posts) AS (place, post)")
        .selectExpr(
            "item_id", "post + 1 AS gap_start", "get(posts, place + 1) - 1 AS gap_end"
        )
        .filter("gap_start <= gap_end")
        .withColumn("missing_days", F.datediff("gap_end", "gap_start") + 1)
    )


def drift(items: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return listings that differ between the item table and their latest snapshot, with the values from both."""
    item_cols, snapshot_cols = (
        [f"{prefix}_{name}" for name in STATE_COLUMNS]
        for prefix in ("item", "snapshot")
    )
    current_items = items.select("item_id", F.lit(True), *STATE_COLUMNS).toDF(
        "item_id", "is_listed", *item_cols
    )
    latest_snapshots = latest_by_key(snapshots, ["item_id"], ["snapshot_date"]).select(
        *SNAPSHOT_KEY, *STATE_COLUMNS
    )
    drift_type = first_matching_label(
        {
            "never_snapshotted": F.isnull("snapshot_date"),
            "unknown_item": F.isnull("is_listed"),
            "changed": differs(F.struct(*item_cols), F.struct(*snapshot_cols)),
        }
    )
    return (
        current_items.join(
            latest_snapshots.toDF(*SNAPSHOT_KEY, *snapshot_cols), "item_id", "full"
        )
        .select(
            "item_id",
            drift_type.alias("drift"),
            *item_cols,
            "snapshot_date",
            *snapshot_cols,
        )
        .filter("drift IS NOT NULL")
    )


def category_price_index(
    snapshots: DataFrame, items: DataFrame, base_day: date
) -> DataFrame:
    """Compute each category's daily price index: 100 times the geometric mean of prices relative to ``base_day``."""
    priced_snapshots = snapshots.filter(
        (F.col("price") > 0) & (F.col("snapshot_date") >= base_day)
    )
    base_prices = (
        priced_snapshots.filter(F.col("snapshot_date") == base_day)
        .selectExpr("item_id", "currency", "price AS base_price")
        .join(items.select("item_id", "category_id"), "item_id")
    )
    return (
        priced_snapshots.join(base_prices, ["item_id", "currency"])
        .groupBy("category_id", "snapshot_date")
        .agg(
            F.count("*").alias("items"),
            F.expr("count_if(price > base_price) AS dearer"),
            F.expr("count_if(price < base_price) AS cheaper"),
            (F.exp(F.avg(F.log(safe_divide("price", "base_price")))) * 100).alias(
                "price_index"
            ),
        )
    )
