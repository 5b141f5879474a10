"""Exact top-k search by inner product, with block-max pruning.

See Mallia et al., "Faster Learned Sparse Retrieval with Block-Max Pruning" (2024). Each dimension is split into a
positive and a negative term, so that the upper bounds also hold for negative components.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.arrays import lengths_to_offsets, run_offsets
from stallbook.llm.staging import StagedTable, stage
from stallbook.llm.workers import ship_package
from stallbook.operators.keyed import top_k

_NO_SCORE = np.iinfo(np.int64).min
_TOP_SCORE = np.iinfo(np.int64).max
_MIN_SHARD_SIZE = 2048
_QUERY_BATCH_SIZE = 1024
_BLOCK_BATCH_SIZE = 64


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null for a null vector or null/non-finite components."""
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def find_nearest_neighbors(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    k: int = 20,
    block_size: int = 32,
    tile_components: int = 1 << 21,
) -> DataFrame:
    """Return each query's top ``k`` neighbors by inner product: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have a ``vec_id`` and a ``vector`` of integers. Ties go to the smaller id, and self-matches are
    excluded by id. Both sides are hash-partitioned into shards of about ``tile_components`` values. Each shard pair
    (tile) is one bounded task that emits only its top ``k`` per query. Neither side is broadcast.

    Rows with a null id or vector are dropped, and short vectors are zero-padded. Duplicate candidate rows are ranked
    separately, while duplicate queries are deduplicated. Scores saturate at the 64-bit limits.
    """
    spark = vectors_df.sparkSession
    ship_package(spark)
    queries = _deduplicate_vectors(queries_df)
    vectors = _deduplicate_vectors(vectors_df)
    dim = max(queries.measures["width"] or 0, vectors.measures["width"] or 0, 1)
    tile_rows = max(tile_components // max(dim, 64), 1)
    min_shards = min(
        spark.sparkContext.defaultParallelism, vectors.count // _MIN_SHARD_SIZE
    )
    n_vector_shards = max(-(-vectors.count // tile_rows), min_shards, 1)
    n_query_shards = max(-(-queries.count // tile_rows), 1)

    def search_tile(tile_queries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
        tile_vectors = tile_vectors.sort_by("vec_id")
        index = BlockIndex(
            tile_vectors["vec_id"].to_numpy(),
            _to_matrix(tile_vectors["vector"], dim),
            block_size,
        )
        rows, scores = index.search(
            tile_queries["query_id"].to_numpy(),
            _to_matrix(tile_queries["query"], dim),
            k,
        )
        is_match = scores > _NO_SCORE
        matched_tables = (
            tile_queries.select(["query_id", "query_hash"]).take(
                np.nonzero(is_match)[0]
            ),
            tile_vectors.select(["vec_id", "copies"]).take(rows[is_match]),
        )
        columns = {
            name: table[name] for table in matched_tables for name in table.column_names
        }
        return pa.table(columns | {"score": scores[is_match]})

    query_tiles_df = queries.rows.selectExpr(
        "vec_id AS query_id",
        "xxhash64(vector) AS query_hash",
        "vector AS query",
        f"pmod(xxhash64(vec_id, vector), {n_query_shards}) AS lane",
        f"explode(sequence(0L, {n_vector_shards - 1})) AS shard",
    )
    vector_tiles_df = vectors.rows.selectExpr(
        "*",
        f"explode(sequence(0L, {n_query_shards - 1})) AS lane",
        f"pmod(xxhash64(vec_id, vector), {n_vector_shards}) AS shard",
    )
    candidates_df = (
        query_tiles_df.groupBy("lane", "shard")
        .cogroup(vector_tiles_df.groupBy("lane", "shard"))
        .applyInArrow(
            search_tile,
            "query_id long, query_hash long, vec_id long, copies long, score long",
        )
        .selectExpr("*", f"explode(sequence(1, least(copies, {k}))) AS copy")
    )
    ranked_df = top_k(
        candidates_df, ["query_id", "query_hash"], [F.desc("score"), "vec_id"], k
    )
    return ranked_df.select(
        "query_id", F.col("ranking").alias("rank"), "vec_id", "score"
    )


class BlockIndex:
    """A block-max index of vectors sorted by id. Each block stores its term maxima, and its rows as a forward index."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int):
        self._ids = ids
        self._vectors = vectors
        self._block_size = block_size
        self._starts = np.arange(0, len(ids), block_size)
        self._highest = np.maximum.reduceat(vectors, self._starts)
        self._lowest = np.minimum.reduceat(vectors, self._starts)
        self.blocks_scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and scores of each query's top ``k``. Unfilled slots have the minimum int64 score."""
        rows = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), _NO_SCORE)
        # float64 multiplication is fastest, and is exact as long as every sum stays below 2^53.
        fits_float64 = (
            _max_abs(queries) * _max_abs(self._vectors) * queries.shape[1] < 1 << 53
        )
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            self._fill(
                query_ids[batch],
                queries[batch].astype(float if fits_float64 else object),
                rows[batch],
                scores[batch],
            )
        return rows, scores

    def _fill(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        rows: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        """Update each query's top k in place, scoring blocks by descending bound until none can beat the k-th score."""
        signed_terms = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        bounds = _inner_products(signed_terms, np.hstack([self._highest, self._lowest]))
        block_order = np.argsort(-bounds, axis=1, kind="stable")
        n_processed = 0
        while True:
            blocks = block_order[
                :, n_processed : n_processed + min(n_processed + 1, _BLOCK_BATCH_SIZE)
            ]
            n_processed += blocks.shape[1]
            should_score = _outranks_kth(
                np.take_along_axis(bounds, blocks, 1),
                self._starts[blocks],
                scores[:, -1:],
                rows[:, -1:],
            )
            if not should_score.any():
                return
            by_block = np.argsort(blocks[should_score])
            query_idx = np.nonzero(should_score)[0][by_block]
            block_idx = blocks[should_score][by_block]
            self.blocks_scored += len(block_idx)

            candidates = [
                (
                    np.repeat(np.arange(len(rows)), rows.shape[1]),
                    rows.ravel(),
                    scores.ravel(),
                )
            ]
            offsets = run_offsets(block_idx)
            for start, group in zip(
                self._starts[block_idx[offsets[:-1]]].tolist(),
                np.split(query_idx, offsets[1:-1]),
            ):
                block_rows = np.arange(
                    start, min(start + self._block_size, len(self._ids))
                )
                products = _inner_products(queries[group], self._vectors[block_rows])
                is_better = _outranks_kth(
                    products, block_rows, scores[group, -1:], rows[group, -1:]
                )
                query_pos, row_pos = np.nonzero(
                    is_better & (query_ids[group, None] != self._ids[block_rows])
                )
                candidates.append(
                    (
                        group[query_pos],
                        block_rows[row_pos],
                        products[query_pos, row_pos],
                    )
                )
            query, row, score = map(np.concatenate, zip(*candidates))
            top_idx = np.lexsort((row, ~score, query))[
                lengths_to_offsets(np.bincount(query))[:-1, None]
                + np.arange(rows.shape[1])
            ]
            rows[:], scores[:] = row[top_idx], score[top_idx]


def _outranks_kth(
    scores: np.ndarray, rows: np.ndarray, kth_scores: np.ndarray, kth_rows: np.ndarray
) -> np.ndarray:
    return (scores > kth_scores) | ((scores == kth_scores) & (rows < kth_rows))


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    products = queries @ vectors.T.astype(queries.dtype)
    return (
        np.clip(products, -_TOP_SCORE, _TOP_SCORE)
        if products.dtype == object
        else products
    ).astype(np.int64)


def _max_abs(matrix: np.ndarray) -> int:
    return max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    is_present = np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[is_present] = pc.list_flatten(vectors).fill_null(0).to_numpy()
    return matrix


def _deduplicate_vectors(df: DataFrame) -> StagedTable:
    valid_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()
    return stage(
        valid_df.groupBy("vec_id", "vector").agg(F.count("*").alias("copies")),
        width=F.max(F.size("vector")),
    )
