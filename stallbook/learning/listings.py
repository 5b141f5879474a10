"""Department and price suggestions for new listings.

Both models are DataFrames, so neither the vocabulary nor the per-seller statistics have to fit on one machine.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.text import ascii_lower
from stallbook.learning.features import (
    is_valid_price,
    compute_target_stats,
    with_target_encoding,
)
from stallbook.operators import hierarchy
from stallbook.operators.filters import created_before, created_since
from stallbook.operators.keyed import join_summary
from stallbook.sources.scratch import materialize_with_metrics

# Price factor keys, coarsest first, and their smoothing strength: the listing count at which shrinkage is 50%.
PRICE_FACTOR_SMOOTHING = {
    ("currency",): 0.01,
    ("category_id",): 0.5,
    ("category_id", "seller_id"): 10,
}


def tokenize_title(title: Column | str) -> Column:
    """Split the full title into distinct, ASCII-lowercased words, dropping tokens with digits such as model code X200."""
    tokens = F.regexp_extract_all(ascii_lower(title), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.array_distinct(F.filter(tokens, lambda token: ~token.rlike(r"\p{N}")))


def compute_word_votes(train_df: DataFrame) -> DataFrame:
    """Compute the most frequent ``root_id`` and a vote weight for each word in the labelled titles.

    The weight is the squared fraction of the word's titles in that root category, smoothed by adding 1 to the
    denominator. A product name therefore outweighs both a rare word and an adjective common to all departments.
    """
    words_df = train_df.select(
        "root_id", F.explode(tokenize_title("title")).alias("word")
    )
    counts_df = words_df.groupBy("word", "root_id").count()
    return counts_df.groupBy("word").agg(
        F.expr("min_by(root_id, struct(-count, root_id)) AS voted_root_id"),
        # Decimal sums don't depend on row order, so identical titles always get the same prediction.
        F.expr(
            "CAST(pow(max(count) / (sum(count) + 1), 2) AS decimal(7, 6)) AS weight"
        ),
    )


def suggest_departments(
    items_df: DataFrame, categories_df: DataFrame, cutoff: date
) -> DataFrame:
    """Predict a root category from the title of each listing created since ``cutoff``, training on earlier listings.

    Titles with no known words fall back to the largest department.
    """
    labelled_df = items_df.join(hierarchy.roots(categories_df), "category_id", "left")
    train_df = created_before(labelled_df, cutoff).filter("root_id IS NOT NULL")
    fallback_root_id = (
        train_df.groupBy("root_id")
        .count()
        .agg(F.expr("min_by(root_id, struct(-count, root_id))"))
        .scalar()
    )
    words_df = created_since(labelled_df, cutoff).select(
        "item_id",
        F.col("root_id").alias("actual_root_id"),
        F.explode_outer(tokenize_title("title")).alias("word"),
    )
    return (
        join_summary(words_df, compute_word_votes(train_df), "word")
        .groupBy("item_id", "actual_root_id", "voted_root_id")
        .agg(F.sum("weight").alias("votes"))
        .groupBy("item_id", "actual_root_id")
        .agg(F.expr("max_by(voted_root_id, struct(votes, voted_root_id)) AS winner"))
        .select(
            "item_id",
            "actual_root_id",
            F.coalesce("winner", fallback_root_id).alias("suggested_root_id"),
        )
    )


def suggest_prices(items_df: DataFrame, cutoff: date) -> DataFrame:
    """Suggest a price for each listing created since ``cutoff``, in its own currency, training on earlier listings.

    The suggestion is the global geometric mean times one multiplier per factor. Each multiplier is fitted
    to the residuals of the coarser factors and defaults to 1 for unseen values.
    """
    listings_df = items_df.select(
        "item_id", "seller_id", "category_id", "currency", "price", "created_at"
    )
    train_df, metrics = materialize_with_metrics(
        created_before(listings_df, cutoff)
        .filter(is_valid_price("price"))
        .withColumn("log_price", F.log("price")),
        mean=F.coalesce(F.avg("log_price"), F.lit(0.0)),
    )

    def adjust_estimate(
        df: DataFrame, stats_df: DataFrame, strength: float
    ) -> DataFrame:
        encoded_df = with_target_encoding(
            df, stats_df, "adjustment", prior=0, strength=strength
        )
        return encoded_df.withColumn("estimate", F.expr("estimate + adjustment"))

    train_df = train_df.withColumn("estimate", F.lit(metrics["mean"]))
    scoring_df = created_since(listings_df, cutoff).withColumn(
        "estimate", F.lit(metrics["mean"])
    )
    for keys, strength in PRICE_FACTOR_SMOOTHING.items():
        stats_df = compute_target_stats(train_df, keys, F.expr("log_price - estimate"))
        train_df = adjust_estimate(train_df, stats_df, strength)
        scoring_df = adjust_estimate(scoring_df, stats_df, strength)
    return scoring_df.select(
        "item_id", "currency", "price", F.exp("estimate").alias("suggested_price")
    )
