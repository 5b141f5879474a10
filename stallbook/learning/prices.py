"""Detect pricing errors and fake discounts by comparing price changes with their category's distribution."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.logic import first_matching_label
from stallbook.functions.times import TIMESTAMP
from stallbook.learning.features import is_valid_price
from stallbook.operators.ordered import following, previous_non_null, scan_groups
from stallbook.sources.scratch import materialize, materialize_with_metrics

# A price change is a jump if it is at least this many standard deviations from the category mean and its ratio
# exceeds that of an ordinary promotion.
JUMP_MIN_Z_SCORE = 4
JUMP_FACTOR = 1.25
# A discount is fake if a stable price rises abnormally and drops soon after, leaving little net saving.
MIN_STABLE_DURATION = timedelta(days=3)
FAKE_DISCOUNT_RISE_Z_SCORE = 2
FAKE_DISCOUNT_WINDOW = timedelta(days=14)
FAKE_DISCOUNT_MIN_DROP = 0.10
FAKE_DISCOUNT_MAX_SAVING = 0.05
# Number of price changes at which a category's statistics carry the same weight as the marketplace-wide prior.
CATEGORY_PRIOR_CHANGES = 30
# Clip changes to about a doubling or halving when computing statistics, so that outliers don't skew the baseline.
_MAX_NORMAL_LOG_CHANGE = 0.7
_MIN_STDDEV = 0.01

_EVENT_ORDER_COLUMNS = ["seen_at", "is_snapshot", "row_id"]


def price_anomalies(
    snapshots: DataFrame, reports: DataFrame, items: DataFrame
) -> DataFrame:
    """Return one row per listing and ``finding`` type, with its ``occurrences`` count and most severe occurrence.

    The finding types are ``impossible_price`` (zero, negative or the placeholder), ``fake_discount`` and
    ``price_jump``. ``usual_price`` and ``price`` are the prices before and after the anomaly. ``seen_at`` and
    ``surprise`` (a z-score) describe its first price change: the jump, or the increase before the discount.
    """
    price_changes = _with_z_scores(
        materialize(_get_price_changes(snapshots, reports, items))
    )
    changes_with_context = scan_groups(
        price_changes,
        ["item_id"],
        _EVENT_ORDER_COLUMNS,
        last_change_at=previous_non_null(
            F.expr("IF(old_price IS NULL, NULL, seen_at)")
        ),
        cut=following(F.struct("seen_at", "price", "move")),
    )
    is_fake_discount = (
        F.coalesce(
            F.col("seen_at") >= F.col("last_change_at") + MIN_STABLE_DURATION,
            F.lit(True),
        )
        & (F.col("surprise") >= FAKE_DISCOUNT_RISE_Z_SCORE)
        & (F.col("cut.seen_at") <= F.col("seen_at") + FAKE_DISCOUNT_WINDOW)
        & (F.expm1("cut.move") <= -FAKE_DISCOUNT_MIN_DROP)
        & (F.col("cut.price") >= F.col("old_price") * (1 - FAKE_DISCOUNT_MAX_SAVING))
    )
    anomaly_rules = {
        "impossible_price": ~is_valid_price("price"),
        "fake_discount": is_fake_discount,
        "price_jump": (F.abs("surprise") >= JUMP_MIN_Z_SCORE)
        & (F.exp(F.abs("move")) > JUMP_FACTOR),
    }
    final_price = F.expr("IF(finding = 'fake_discount', cut.price, price) AS price")
    usual_price = F.col("old_price").alias("usual_price")
    details = F.struct(
        "category_id", "seen_at", "currency", final_price, usual_price, "surprise"
    )
    most_severe = F.max_by(details, F.struct(F.abs("surprise"), *_EVENT_ORDER_COLUMNS))
    return (
        changes_with_context.withColumn("finding", first_matching_label(anomaly_rules))
        .filter("finding IS NOT NULL")
        .groupBy("item_id", "finding")
        .agg(F.count("*").alias("occurrences"), most_severe.alias("worst"))
        .select("item_id", "finding", "occurrences", "worst.*")
    )


def _get_price_changes(
    snapshots: DataFrame, reports: DataFrame, items: DataFrame
) -> DataFrame:
    """Return each listing's first price and later changes. ``move`` is the log price ratio, null if not comparable."""
    closing_prices = snapshots.selectExpr(
        "item_id",
        f"CAST(snapshot_date + 1 AS {TIMESTAMP}) - INTERVAL 1 MICROSECOND AS seen_at",
        "true AS is_snapshot",
        "snapshot_id AS row_id",
        "price",
        "currency",
        "bigint(NULL) AS reported_category_id",
    )
    reported_prices = reports.dropna(
        subset=["item_id", "price", "currency"]
    ).selectExpr(
        "item_id",
        "reported_at",
        "false",
        "report_id",
        "price",
        "currency",
        "category_id",
    )
    observations = closing_prices.union(reported_prices.distinct())
    is_comparable = (
        F.expr("currency = earlier.currency")
        & is_valid_price("price")
        & is_valid_price("earlier.price")
    )
    return (
        scan_groups(
            observations,
            ["item_id"],
            _EVENT_ORDER_COLUMNS,
            earlier=previous_non_null(F.struct("price", "currency")),
        )
        .filter("NOT earlier <=> struct(price, currency)")
        .join(items.select("item_id", "category_id"), "item_id", "left")
        .select(
            "item_id",
            *_EVENT_ORDER_COLUMNS,
            "price",
            "currency",
            F.coalesce("category_id", "reported_category_id").alias("category_id"),
            F.col("earlier.price").alias("old_price"),
            F.when(is_comparable, F.log("price") - F.log("earlier.price")).alias(
                "move"
            ),
        )
    )


def _with_z_scores(price_changes: DataFrame) -> DataFrame:
    """Add each price change's z-score as ``surprise``, using its category's smoothed mean and standard deviation."""
    clipped = F.least(
        F.greatest("move", F.lit(-_MAX_NORMAL_LOG_CHANGE)),
        F.lit(_MAX_NORMAL_LOG_CHANGE),
    )
    category_stats, global_stats = materialize_with_metrics(
        price_changes.filter("move IS NOT NULL")
        .groupBy("category_id")
        .agg(
            F.count("*").alias("moves"),
            F.sum(clipped).alias("total"),
            F.sum(clipped * clipped).alias("squares"),
        ),
        total=F.sum("total") / F.sum("moves"),
        squares=F.sum("squares") / F.sum("moves"),
    )
    mean, mean_square = (
        (F.col(name) + (global_stats[name] or 0) * CATEGORY_PRIOR_CHANGES)
        / (F.col("moves") + CATEGORY_PRIOR_CHANGES)
        for name in ("total", "squares")
    )
    stddev = F.sqrt(F.greatest(mean_square - mean * mean, F.lit(_MIN_STDDEV**2)))
    return (
        price_changes.join(category_stats, "category_id", "left")
        .fillna(0, ["moves", "total", "squares"])
        .select(
            *price_changes.columns, ((F.col("move") - mean) / stddev).alias("surprise")
        )
    )
