"""Daily order forecasts by category.

Most categories are too sparse to model as separate time series, so the current level and weekly seasonality
are pooled across the marketplace. Each category's forecast uses its long-run share, adjusted for its recent
deviation from that share. The lower its volume, the more that adjustment is shrunk.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.logic import coalesce_zero
from stallbook.operators.filters import created_before
from stallbook.sources.scratch import materialize_with_metrics

# Weekly decay factors for order weights: recent for the current level, long-run for shares and seasonality.
RECENT_DECAY = 0.7
LONG_RUN_DECAY = 0.97
# Prior strength: the recent order count at which a category's own level and its long-run share have equal weight.
CATEGORY_PRIOR_ORDERS = 100


def forecast_orders(
    orders_df: DataFrame, items_df: DataFrame, cutoff: date, days: int = 28
) -> DataFrame:
    """Forecast daily orders per category for ``days`` days starting at ``cutoff``, using only earlier orders.

    ``actual_orders`` holds the observed count for each day, for backtesting.
    """
    history_df, totals = materialize_with_metrics(
        _aggregate_category_history(
            created_before(orders_df, cutoff + timedelta(days=days)), items_df, cutoff
        ),
        recent=coalesce_zero(F.sum("recent")),
        weekdays=F.array(
            *(coalesce_zero(F.sum(F.col("weekdays")[day])) for day in range(7))
        ),
        days=coalesce_zero(F.max("days")),
    )
    long_run_total = sum(totals["weekdays"]) or 1
    weeks, remaining_days = divmod(totals["days"], 7)
    weighted_days = (
        7 * (1 - RECENT_DECAY**weeks) / (1 - RECENT_DECAY)
        + remaining_days * RECENT_DECAY**weeks
    )

    expected = F.col("long_run") / long_run_total * totals["recent"]
    level = (
        expected
        * (F.col("recent") + CATEGORY_PRIOR_ORDERS)
        / (expected + CATEGORY_PRIOR_ORDERS)
        / (weighted_days or 1)
    )
    # Add-one smoothing prevents a short history from giving any weekday a zero forecast.
    seasonality = F.lit(
        [7 * (weight + 1) / (long_run_total + 7) for weight in totals["weekdays"]]
    )
    return history_df.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    ).select(
        "category_id",
        F.date_add(F.lit(cutoff), "ahead").alias("forecast_date"),
        coalesce_zero(F.try_element_at("actuals", "ahead")).alias("actual_orders"),
        (level * seasonality[F.col("ahead") % 7]).alias("forecast_orders"),
    )


def _aggregate_category_history(
    orders_df: DataFrame, items_df: DataFrame, cutoff: date
) -> DataFrame:
    """Compute decayed order counts, ``days`` of history and later actuals per category with orders before ``cutoff``."""
    day_offset = F.col("ahead")

    def apply_decay(decay: float) -> Column:
        # Measure age in whole weeks to avoid biasing any weekday.
        return F.when(
            day_offset < 0,
            F.col("count") * F.pow(decay, F.floor((-day_offset - 1) / 7)),
        )

    long_run_count = apply_decay(LONG_RUN_DECAY)
    return (
        orders_df.join(items_df.select("item_id", "category_id"), "item_id")
        .groupBy(
            "category_id",
            F.datediff(F.to_date("created_at"), F.lit(cutoff)).alias("ahead"),
        )
        .count()
        .groupBy("category_id")
        .agg(
            F.sum(apply_decay(RECENT_DECAY)).alias("recent"),
            F.sum(long_run_count).alias("long_run"),
            F.array(
                *(
                    F.sum(F.when(F.pmod(day_offset, F.lit(7)) == day, long_run_count))
                    for day in range(7)
                )
            ).alias("weekdays"),
            F.max(-day_offset).alias("days"),
            F.map_from_entries(
                F.collect_list(F.when(day_offset >= 0, F.struct("ahead", "count")))
            ).alias("actuals"),
        )
        .filter("days > 0")
    )
