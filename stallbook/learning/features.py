"""Feature engineering helpers shared across models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.logic import coalesce_zero
from stallbook.sources.scratch import materialize, materialize_for_join

# The price column's maximum value. Sellers enter it as a placeholder when they have no price yet.
PLACEHOLDER_PRICE = "9999999999.99"


def is_valid_price(price_column: str) -> Column:
    """Return whether the price is positive and below the placeholder value."""
    return F.expr(f"{price_column} > 0 AND {price_column} < {PLACEHOLDER_PRICE}")


def compute_target_stats(
    train_df: DataFrame, keys: Sequence[str], target: Column | str
) -> DataFrame:
    """Compute the target sum and row count per key. The result stays a DataFrame to support high-cardinality keys."""
    stats_df = train_df.groupBy(*keys).agg(
        F.sum(target).alias("past_sum"), F.count("*").alias("past_count")
    )
    return materialize_for_join(stats_df)


def with_target_encoding(
    df: DataFrame,
    stats_df: DataFrame,
    output_column: str,
    prior: float,
    strength: float,
    own_target: str | None = None,
) -> DataFrame:
    """Add the per-key target mean as ``output_column``, smoothed toward ``prior`` with a pseudocount of ``strength``.

    For training rows, pass the label column as ``own_target`` to use leave-one-out encoding and avoid target leakage.
    """
    past_sum = coalesce_zero("past_sum")
    past_count = coalesce_zero("past_count")
    if own_target:
        past_sum = past_sum - F.col(own_target)
        past_count = past_count - 1
    join_keys = [
        column
        for column in stats_df.columns
        if column not in ("past_sum", "past_count")
    ]
    smoothed_mean = (past_sum + prior * strength) / (past_count + strength)
    return (
        df.join(stats_df, join_keys, "left")
        .withColumn(output_column, smoothed_mean)
        .drop("past_sum", "past_count")
    )


def stage_in_deterministic_order(df: DataFrame, *keys: str) -> DataFrame:
    """Materialize the rows partitioned and sorted by unique keys, so that seeded sampling is reproducible."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(
        df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    )
