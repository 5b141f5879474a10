"""Recommend listings to buyers without scoring the full buyer-listing cross join.

Buyers are clustered by the categories they buy from; the ``taste`` column holds the cluster id. Each cluster has a
shortlist of listings recently popular with its members, and each buyer gets the top ones they are eligible for.
Buyers who exhaust the shortlist fall back to their cluster's full ranking, and then to the global ranking.
The shortlist size therefore affects performance but not the result.
"""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.learning.features import stage_in_deterministic_order
from stallbook.operators.filters import filter_completed, created_before
from stallbook.operators.keyed import join_summary, top_k, union_all
from stallbook.operators.ordered import running_total, scan_groups
from stallbook.sources.scratch import materialize, materialize_with_metrics

NUM_BUYER_CLUSTERS = 24
CATEGORY_BUCKETS = 1 << 13
HALF_LIFE_DAYS = 730
SHORTLIST_MULTIPLIER = 5
# Number of ranking positions that one task looks up for one buyer.
_RANKING_PAGE_SIZE = 10_000

_BUYER_ITEM_KEY = ["buyer_id", "item_id"]


def recommend(
    orders: DataFrame,
    items: DataFrame,
    cutoff: date,
    k: int = 10,
    shortlist_multiplier: int = SHORTLIST_MULTIPLIER,
) -> DataFrame:
    """Return the top ``k`` listings per buyer with a completed order before ``cutoff``; later orders are ignored.

    Candidates are active, non-deleted listings with at least one purchase, excluding the buyer's own purchases and
    listings. A positive ``score`` is the listing's time-decayed buyer count within the buyer's cluster; a negative
    one is its negated global rank.
    """
    history, metrics = materialize_with_metrics(
        _build_purchase_history(orders, items, cutoff), purchases=F.count("*")
    )
    candidates = history.filter("is_candidate")
    exclusions = union_all(
        [
            candidates.select(_BUYER_ITEM_KEY),
            candidates.selectExpr("owner_id AS buyer_id", "item_id").distinct(),
        ]
    )
    buyer_clusters = (
        _cluster_buyers(history)
        if metrics["purchases"]
        else history.selectExpr("buyer_id", "0 AS taste")
    )

    scores = (
        candidates.join(buyer_clusters, "buyer_id")
        .groupBy("taste", "item_id")
        .agg(F.expr("double(sum(weight)) AS score"))
    )
    shortlist_recs, metrics = materialize_with_metrics(
        _recommend_from_shortlists(
            scores, exclusions, buyer_clusters, k, k * shortlist_multiplier
        ),
        unserved=F.count_if(F.size("picks") < k),
    )
    complete_recs = shortlist_recs.filter(F.size("picks") == k).selectExpr(
        "buyer_id", "posexplode(picks) AS (place, pick)"
    )
    ranked_recs = complete_recs.selectExpr(
        "buyer_id", "place + 1 AS ranking", "pick.item_id", "pick.score"
    )
    if not metrics["unserved"]:
        return ranked_recs

    fallback_buyers = shortlist_recs.filter(F.size("picks") < k).select(
        "buyer_id", "taste"
    )
    popularity = (
        candidates.groupBy("item_id")
        .agg(F.sum("weight").alias("score"))
        .withColumn("taste", F.lit(0))
    )
    cluster_recs = _recommend_from_full_ranking(scores, exclusions, fallback_buyers, k)
    global_recs = _recommend_from_full_ranking(
        popularity, exclusions, fallback_buyers.withColumn("taste", F.lit(0)), k
    )
    fallback_recs = union_all(
        [cluster_recs, global_recs.withColumn("score", F.expr("double(-place)"))]
    )
    deduplicated_recs = fallback_recs.groupBy(_BUYER_ITEM_KEY).agg(
        F.max("score").alias("score")
    )
    return ranked_recs.unionByName(
        top_k(deduplicated_recs, ["buyer_id"], [F.desc("score"), "item_id"], k)
    )


def _build_purchase_history(
    orders: DataFrame, items: DataFrame, cutoff: date
) -> DataFrame:
    """Return one row per buyer and purchased listing; ``weight`` decays exponentially from the last purchase."""
    age_days = F.datediff(F.lit(cutoff), F.to_date(F.max("created_at")))
    weight = F.greatest(F.pow(0.5, age_days / HALF_LIFE_DAYS), F.lit(0.001)).cast(
        "decimal(7,6)"
    )
    listings = items.selectExpr(
        "item_id",
        "category_id",
        "seller_id AS owner_id",
        "status = 'ACTIVE' AND deleted_at IS NULL AS is_candidate",
    )
    purchases = (
        created_before(filter_completed(orders), cutoff)
        .groupBy(_BUYER_ITEM_KEY)
        .agg(weight.alias("weight"))
    )
    return purchases.join(listings, "item_id", "left")


def _cluster_buyers(history: DataFrame) -> DataFrame:
    """Assign each buyer a cluster id (``taste``) using spherical k-means over IDF-weighted purchase categories."""
    # Hash into buckets first to bound the size of each buyer's set, however many categories they buy from.
    bucket = F.pmod(F.hash("category_id"), F.lit(CATEGORY_BUCKETS * 8))
    profiles = stage_in_deterministic_order(
        history.groupBy("buyer_id").agg(F.collect_set(bucket).alias("categories")),
        "buyer_id",
    )
    stages = [
        HashingTF(
            inputCol="categories", outputCol="bought", numFeatures=CATEGORY_BUCKETS
        ),
        IDF(inputCol="bought", outputCol="weighted"),
        Normalizer(inputCol="weighted", outputCol="features"),
        KMeans(
            k=NUM_BUYER_CLUSTERS, maxIter=8, seed=0, solver="row", predictionCol="taste"
        ),
    ]
    return materialize(
        Pipeline(stages=stages)
        .fit(profiles)
        .transform(profiles)
        .select("buyer_id", "taste")
    )


def _recommend_from_shortlists(
    scores: DataFrame,
    exclusions: DataFrame,
    buyer_clusters: DataFrame,
    k: int,
    shortlist_size: int,
) -> DataFrame:
    """Return up to ``k`` ``picks`` per buyer from their cluster's shortlist, skipping their ``exclusions``."""
    # There are at most NUM_BUYER_CLUSTERS * shortlist_size entries, which bounds the broadcasts and arrays below.
    entries = materialize(
        top_k(scores, ["taste"], [F.desc("score"), "item_id"], shortlist_size)
    )
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("ranking", "item_id", "score"))
    )
    shortlists = entries.groupBy("taste").agg(sorted_entries.alias("entries"))
    exclusions_by_buyer = (
        exclusions.join(F.broadcast(entries), "item_id", "left_semi")
        .groupBy("buyer_id")
        .agg(F.collect_set("item_id").alias("struck_out"))
    )
    eligible_entries = F.expr(
        "filter(entries, entry -> array_contains(struck_out, entry.item_id) IS NOT TRUE)"
    )
    return (
        buyer_clusters.join(exclusions_by_buyer, "buyer_id", "left")
        .join(F.broadcast(shortlists), "taste", "left")
        .select(
            "buyer_id",
            "taste",
            F.slice(F.coalesce(eligible_entries, F.array()), 1, k).alias("picks"),
        )
    )


def _recommend_from_full_ranking(
    scores: DataFrame, exclusions: DataFrame, buyers: DataFrame, k: int
) -> DataFrame:
    """Return at least the top ``k`` eligible listings by ``score`` in each buyer's cluster, or all if fewer exist.

    For a buyer with n excluded listings, only the first n + k positions need to be checked.
    """
    negated_scores = scores.withColumn("best_first", -F.col("score"))
    ranking = scan_groups(
        negated_scores,
        ["taste"],
        ["best_first", "item_id"],
        place=running_total(F.lit(1)),
    )
    exclusions = exclusions.join(buyers, "buyer_id", "left_semi")
    positions = (
        union_all([buyers, exclusions])
        .groupBy("buyer_id")
        .agg(F.max("taste").alias("taste"), (F.count("item_id") + k).alias("depth"))
        .withColumn(
            "page", F.expr(f"explode(sequence(1, depth, {_RANKING_PAGE_SIZE}))")
        )
        .repartition("buyer_id", "page")
        .selectExpr(
            "buyer_id",
            "taste",
            f"explode(sequence(page, least(page + {_RANKING_PAGE_SIZE - 1}, depth))) AS place",
        )
    )
    candidates = join_summary(positions, ranking, ["taste", "place"], "inner").select(
        *_BUYER_ITEM_KEY, "score", "place"
    )
    return candidates.join(exclusions, _BUYER_ITEM_KEY, "left_anti")
