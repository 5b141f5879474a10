"""Tests for block-max nearest-neighbor search against brute-force scoring."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stallbook.llm.plain_sql import NEAREST_EMBEDDINGS
from stallbook.llm.queries import nearest_embeddings
from stallbook.llm.search import BlockIndex, find_nearest_neighbors, quantize
from tests.comparison import assert_same_table
from tests.llm.builders import run_sql, table


def brute_force_top_k(ids, vectors, query_id, query, k):
    scores = (
        (sum(x * y for x, y in zip(query, vector)), vec_id)
        for vec_id, vector in zip(ids, vectors)
    )
    return sorted(
        (pair for pair in scores if pair[1] != query_id),
        key=lambda pair: (-pair[0], pair[1]),
    )[:k]


@pytest.mark.parametrize(
    ("spread", "block_size", "k"),
    [(1, 4, 5), (50, 7, 20), (3, 1000, 3), (10**9, 16, 4)],
)
def test_pruning_is_exact_with_ties_and_negative_or_large_components(
    spread, block_size, k
):
    vectors = np.random.default_rng(k).integers(-spread, spread + 1, (300, 4))
    ids = np.arange(300) * 3
    neighbor_indices, scores = BlockIndex(ids, vectors, block_size).search(
        ids[:40], vectors[:40], k
    )
    for query_index in range(40):
        expected = brute_force_top_k(
            ids.tolist(),
            vectors.tolist(),
            ids[query_index],
            vectors[query_index].tolist(),
            k,
        )
        assert (
            list(zip(scores[query_index], ids[neighbor_indices[query_index]]))
            == expected
        )


def test_prunes_blocks_that_cannot_reach_kth_score():
    vectors = np.repeat(np.eye(50, dtype=np.int64), 16, axis=0)
    ids = np.arange(800)
    index = BlockIndex(ids, vectors, block_size=16)
    index.search(ids[::16], vectors[::16], k=5)
    assert index.blocks_scored == 50


def test_ranking_is_exact_across_tiles_with_skew_and_edge_cases(spark):
    rng = np.random.default_rng(0)
    valid_rows = [
        (n, [2.0, 2.0, 2.0] if n % 3 == 0 else (rng.integers(-9, 9, 3) / 4).tolist())
        for n in range(90)
    ]
    valid_rows += [valid_rows[3], (91, [9.0]), (100, [])]
    invalid_rows = [
        (110, None),
        (120, [1.0, None]),
        (130, [float("nan")]),
        (140, [float("-inf")]),
        (None, [9.0, 9.0]),
    ]
    input_df = table(
        spark,
        valid_rows + invalid_rows,
        vec_id=pa.int64(),
        score=pa.list_(pa.float32()),
    )
    vectors_df = input_df.withColumns(
        {"vector": quantize(F.col("score"), 2), "shard": F.lit("extra")}
    )
    actual_df = find_nearest_neighbors(
        vectors_df.filter("vec_id % 5 = 0"),
        vectors_df,
        k=6,
        block_size=4,
        tile_components=64 * 10,
    )

    ids = [n for n, _ in valid_rows]
    quantized = [
        np.floor(2 * np.array(vector)).astype(int).tolist() for _, vector in valid_rows
    ]
    expected = [
        (query_id, rank, vec_id, score)
        for query_id, query in zip(ids, quantized)
        if query_id % 5 == 0
        for rank, (score, vec_id) in enumerate(
            brute_force_top_k(ids, quantized, query_id, query, 6), 1
        )
    ]
    assert sorted(actual_df.collect()) == expected
    assert (
        find_nearest_neighbors(vectors_df.limit(0), vectors_df, k=6).collect()
        == find_nearest_neighbors(vectors_df, vectors_df.limit(0)).collect()
        == []
    )


def test_sample_embedding_neighbors_match_reference_sql(spark, sample_dir):
    expected = run_sql(sample_dir("sf0.01"), "embeddings", NEAREST_EMBEDDINGS)
    assert_same_table(
        nearest_embeddings(spark, sample_dir("sf0.01")).toArrow(), expected
    )
