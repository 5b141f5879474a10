"""Exact co-purchase counts for listings, regardless of basket size.

In a narrow basket each item has a bounded number of partners, so Spark counts the pairs directly. A wide basket,
such as a reseller's, would produce a quadratic number of pairs, so its pairs are never enumerated. Wide baskets
are only used to add to the counts of pairs found in narrow baskets, and to find each item's top k partners by
wide baskets alone. Those k partners outrank every other pair, so no other pair can reach the ranking.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.logic import coalesce_zero
from stallbook.operators.filters import filter_completed, filter_dated
from stallbook.operators.keyed import sum_by_key, join_summary, top_k, union_all
from stallbook.sources.scratch import (
    materialize,
    materialize_for_join,
    materialize_with_metrics,
    materialize_for_join_with_metrics,
)

MAX_NARROW_BASKET_SIZE = 200
BLOCK_ITEMS = 1024
# Growth factor between successive id ranges of candidate partners.
_RANGE_GROWTH = 8

_BASKET_KEY = ["buyer_id", "month"]
_PAIR_COUNTS_SCHEMA = "item_id bigint, other_item_id bigint, shared_baskets bigint"


def bought_together(
    orders: DataFrame,
    k: int = 5,
    min_shared: int = 2,
    narrow: int = MAX_NARROW_BASKET_SIZE,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return each listing's top ``k`` partners by shared baskets, among those sharing at least ``min_shared``.

    A basket holds the listings in one buyer's completed orders for one month. ``narrow`` and
    ``block_items`` are tuning parameters and do not affect the result.
    """
    month = F.expr("year(created_at) * 12 + month(created_at) AS month")
    basket_items = materialize(
        filter_dated(filter_completed(orders))
        .select("buyer_id", month, "item_id")
        .distinct()
    )
    # Items in fewer than min_shared baskets can't form a qualifying pair and don't count towards basket size.
    item_counts = basket_items.groupBy("item_id").agg(F.count("*").alias("baskets"))
    frequent_items = materialize_for_join(
        item_counts.filter(F.col("baskets") >= min_shared)
    )
    basket_items = basket_items.join(frequent_items, "item_id", "left_semi")
    wide_baskets, metrics = materialize_for_join_with_metrics(
        basket_items.groupBy(_BASKET_KEY).count().filter(F.col("count") > narrow),
        baskets=F.count("*"),
    )
    if metrics["baskets"]:
        pair_counts = _count_pairs_with_wide_baskets(
            basket_items, wide_baskets, k, min_shared, block_items
        )
    else:
        pair_counts = _symmetrize_pairs(_count_narrow_pairs(basket_items, "item_id"))
    top_pairs = _top_k_per_item(
        pair_counts.filter(F.col("shared_baskets") >= min_shared), k
    )
    return top_pairs.join(frequent_items, "item_id").selectExpr(
        "item_id",
        "ranking",
        "other_item_id",
        "shared_baskets",
        "shared_baskets / baskets AS confidence",
    )


def _count_pairs_with_wide_baskets(
    basket_items: DataFrame,
    wide_baskets: DataFrame,
    k: int,
    min_shared: int,
    block_items: int,
) -> DataFrame:
    """Count shared baskets per candidate pair. Counts are exact for every pair that reaches the top ``k``."""
    wide_items = basket_items.join(wide_baskets, _BASKET_KEY, "left_semi")
    degrees = materialize_for_join(
        wide_items.groupBy("item_id").agg(F.count("*").alias("degree"))
    )
    narrow_items = basket_items.join(wide_baskets, _BASKET_KEY, "left_anti").join(
        degrees, "item_id", "left"
    )
    pairs = _prune_candidate_pairs(
        materialize(_count_narrow_pairs(narrow_items, "degree", "item_id")),
        degrees,
        k,
        min_shared,
    )
    pair_counts = [
        _symmetrize_pairs(_add_wide_overlap(materialize(pairs), wide_items)),
        _top_k_in_wide_baskets(
            wide_items, degrees.filter(F.col("degree") >= min_shared), k, block_items
        ),
    ]
    return (
        union_all(pair_counts)
        .groupBy("item_id", "other_item_id")
        .agg(F.max("shared_baskets").alias("shared_baskets"))
    )


def _prune_candidate_pairs(
    pairs: DataFrame, degrees: DataFrame, k: int, min_shared: int
) -> DataFrame:
    """Keep pairs that could reach either item's top ``k`` if they also shared every wide basket of ``low``."""
    kth_pairs = _top_k_per_item(
        _symmetrize_pairs(pairs).filter(F.col("shared_baskets") > min_shared), k
    ).filter(F.col("ranking") == k)
    thresholds = materialize_for_join(kth_pairs.select("item_id", "shared_baskets"))
    upper_bound = F.col("shared_baskets") + coalesce_zero("degree")
    return (
        pairs.join(degrees.toDF("low", "degree"), "low", "left")
        .filter(upper_bound >= min_shared)
        .join(thresholds.toDF("low", "low_bar"), "low", "left")
        .join(thresholds.toDF("high", "high_bar"), "high", "left")
        .filter(
            upper_bound >= F.least(coalesce_zero("low_bar"), coalesce_zero("high_bar"))
        )
        .select(pairs.columns)
    )


def _top_k_per_item(pairs: DataFrame, k: int) -> DataFrame:
    return top_k(pairs, ["item_id"], [F.desc("shared_baskets"), "other_item_id"], k)


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, low, high, high, low) AS (item_id, other_item_id)", "shared_baskets"
    )


def _count_narrow_pairs(basket_items: DataFrame, *order_by: str) -> DataFrame:
    """Count shared narrow baskets per item pair, where ``low`` sorts before ``high`` by ``order_by``."""
    preceding_window = (
        Window.partitionBy(_BASKET_KEY)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        basket_items.withColumn(
            "earlier_items", F.collect_list("item_id").over(preceding_window)
        )
        .selectExpr("explode(earlier_items) AS low", "item_id AS high")
        .groupBy("low", "high")
        .agg(F.count("*").alias("shared_baskets"))
    )


def _add_wide_overlap(pairs: DataFrame, wide_items: DataFrame) -> DataFrame:
    """Add each pair's shared wide baskets using 64-month bitmasks, joining on the lower-degree item first."""
    month_masks = wide_items.groupBy(
        "item_id", "buyer_id", F.shiftright("month", 6).alias("era")
    ).agg(F.expr("bit_or(shiftleft(1L, month & 63)) AS months"))
    month_masks = materialize_for_join(month_masks)
    overlaps = (
        pairs.join(month_masks.toDF("low", "buyer_id", "era", "low_months"), "low")
        .join(
            month_masks.toDF("high", "buyer_id", "era", "high_months"),
            ["high", "buyer_id", "era"],
        )
        .selectExpr(
            "low", "high", "bit_count(low_months & high_months) AS shared_baskets"
        )
    )
    return sum_by_key([pairs, overlaps], ["low", "high"])


def _top_k_in_wide_baskets(
    wide_items: DataFrame, degrees: DataFrame, k: int, block_items: int
) -> DataFrame:
    """Return each item's top ``k`` partners by wide baskets alone, considering only the items in ``degrees``.

    Candidates are searched in growing id ranges. Ties go to the lower id, so an item's search stops as soon as ``k``
    partners share all of its baskets, which usually happens in the first range. In later ranges, a candidate
    can only qualify if its ``degree`` exceeds the item's current k-th highest shared count.
    """
    top_pairs = wide_items.sparkSession.createDataFrame([], _PAIR_COUNTS_SCHEMA).limit(
        0
    )
    item_count = degrees.count()
    if not item_count:
        return top_pairs
    range_sizes = [block_items]
    while range_sizes[-1] < item_count:
        range_sizes.append(range_sizes[-1] * _RANGE_GROWTH)
    quantiles = [min(range_size / item_count, 1.0) for range_size in range_sizes]
    range_ends = degrees.agg(F.percentile_approx("item_id", quantiles)).first()[0]

    basket_items = materialize(wide_items.join(degrees, "item_id"))
    query_items, candidates, pending_count = basket_items, basket_items, item_count
    for range_size, range_end in zip(range_sizes, range_ends):
        in_range = (
            F.col("item_id") <= range_end if range_size < item_count else F.lit(True)
        )
        block_counts = (
            math.ceil(count / block_items)
            for count in (pending_count, min(range_size, item_count))
        )
        top_pairs = materialize(
            _top_k_per_item(
                union_all(
                    [
                        top_pairs,
                        _top_k_per_tile(
                            query_items, candidates.filter(in_range), *block_counts, k
                        ),
                    ]
                ),
                k,
            )
        )
        thresholds = top_pairs.filter(F.col("ranking") == k).selectExpr(
            "item_id", "shared_baskets AS bar"
        )
        query_items, metrics = materialize_with_metrics(
            basket_items.join(thresholds, "item_id", "left").filter(
                coalesce_zero("bar") < F.col("degree")
            ),
            items=F.ceil(F.sum(1 / F.col("degree"))),
            lowest_bar=F.min(coalesce_zero("bar")),
        )
        if not metrics["items"]:
            break
        pending_count, candidates = metrics["items"], candidates.filter(
            ~in_range & (F.col("degree") > metrics["lowest_bar"])
        )
    return top_pairs.drop("ranking")


def _top_k_per_tile(
    query_items: DataFrame,
    candidates: DataFrame,
    num_query_blocks: int,
    num_candidate_blocks: int,
    k: int,
) -> DataFrame:
    """Hash both sides into blocks and return each query item's top ``k`` partners per tile (pair of blocks)."""

    def group_by_block(
        basket_items: DataFrame, num_blocks: int, *column_names: str
    ) -> DataFrame:
        block = F.pmod(F.xxhash64("item_id"), F.lit(num_blocks))
        return (
            basket_items.groupBy(*_BASKET_KEY, block)
            .agg(F.collect_list("item_id"))
            .toDF(*_BASKET_KEY, *column_names)
        )

    # Tiles are small but compute-heavy, so an explicit partition count stops Spark coalescing them into a few tasks.
    num_partitions = int(
        query_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    candidate_blocks = group_by_block(
        candidates, num_candidate_blocks, "other_block", "other_items"
    )
    blocks_per_basket = candidate_blocks.groupBy(_BASKET_KEY).agg(
        F.collect_list("other_block").alias("other_blocks")
    )
    return (
        join_summary(
            group_by_block(query_items, num_query_blocks, "block", "items"),
            blocks_per_basket,
            _BASKET_KEY,
        )
        .withColumn("other_block", F.explode("other_blocks"))
        .join(candidate_blocks, [*_BASKET_KEY, "other_block"])
        .select("block", "other_block", "items", "other_items")
        .repartition(num_partitions, "block", "other_block")
        .groupBy("block", "other_block")
        .applyInArrow(_make_tile_ranker(k), _PAIR_COUNTS_SCHEMA)
    )


def _make_tile_ranker(k: int, chunk_size: int = 1024):
    """Build the UDF that ranks one tile by multiplying two incidence matrices. It is nested so it is pickled by value."""

    def build_incidence_matrix(item_lists: pa.ListArray, ids: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(item_lists), len(ids)), np.float32)
        row_indices = np.repeat(
            np.arange(len(item_lists)), item_lists.value_lengths().to_numpy()
        )
        matrix[row_indices, np.searchsorted(ids, item_lists.flatten().to_numpy())] = 1
        return matrix

    def rank_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = other_ids = np.empty(0, np.int64)
        pair_counts = np.zeros((0, 0))
        for batch in batches:
            prev_ids = ids
            prev_other_ids = other_ids
            prev_counts = pair_counts
            ids = np.union1d(ids, batch["items"].flatten().to_numpy())
            other_ids = np.union1d(other_ids, batch["other_items"].flatten().to_numpy())
            pair_counts = np.zeros((len(ids), len(other_ids)))
            pair_counts[
                np.ix_(
                    np.searchsorted(ids, prev_ids),
                    np.searchsorted(other_ids, prev_other_ids),
                )
            ] = prev_counts
            for start in range(0, len(batch), chunk_size):
                baskets = batch.slice(start, chunk_size)
                pair_counts += build_incidence_matrix(
                    baskets["items"], ids
                ).T @ build_incidence_matrix(baskets["other_items"], other_ids)
        _, self_pair_rows, self_pair_columns = np.intersect1d(
            ids, other_ids, return_indices=True
        )
        pair_counts[self_pair_rows, self_pair_columns] = 0

        row_indices = np.arange(len(ids))
        for _ in range(k):
            # Columns are sorted by id, so argmax breaks ties by the lowest id.
            best_columns = pair_counts.argmax(axis=1)
            counts = pair_counts[row_indices, best_columns].astype(np.int64)
            partners = pa.record_batch(
                {
                    "item_id": ids,
                    "other_item_id": other_ids[best_columns],
                    "shared_baskets": counts,
                }
            )
            yield partners.filter(counts > 0)
            pair_counts[row_indices, best_columns] = 0

    return rank_tile
