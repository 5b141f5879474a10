"""Tests for the prefix-tree Jaccard similarity join against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.llm import jaccard
from stallbook.llm.jaccard import find_near_duplicate_groups
from stallbook.llm.prefix_tree import PrefixTree
from stallbook.llm.staging import stage
from tests.llm.builders import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text


def build_prefix_tree(sets, sizes, vocab_size: int) -> PrefixTree:
    tree = PrefixTree(vocab_size)
    for set_id, (tokens, size) in enumerate(zip(sets, sizes)):
        tree.insert(set_id, tokens, size)
    return tree


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)),
        min_size=1,
        max_size=12,
    ),
    st.sampled_from([30, 75, 100]),
    st.sampled_from([1, 100]),
)
def test_prefix_tree_pairs_match_brute_force(cases, threshold_percent, scale):
    sets = [
        np.array(
            [t * scale + offset for t in sorted(tokens) for offset in range(scale)]
        )
        for tokens, _ in cases
    ]
    sizes = np.array(
        [(len(tokens) + unshared_count) * scale for tokens, unshared_count in cases]
    )
    actual = build_prefix_tree(sets, sizes, 10 * scale).similar(
        sets, sizes, threshold_percent
    )
    overlaps = {
        (a, b): len(np.intersect1d(sets[a], sets[b]))
        for a in range(len(sets))
        for b in range(len(sets))
    }
    expected = [
        pair
        for pair, overlap in overlaps.items()
        if 100 * overlap >= threshold_percent * (sizes[[*pair]].sum() - overlap)
    ]
    assert (
        sorted((set_id, probe) for set_id, probes in actual for probe in probes)
        == expected
    )


def test_prunes_subtree_that_cannot_reach_threshold():
    similar_sets = [np.array([*range(20), 20 + set_id]) for set_id in range(100)]
    tree = build_prefix_tree(similar_sets, [21] * 100, 200)
    assert (
        list(tree.similar([np.arange(20, 41)], np.array([21]), 75)) == []
        and tree.nodes_visited == 1
    )


def brute_force_clusters(rows) -> Counter:
    tokenized_texts = [(text or "").encode().lower().split() for _, text in rows]
    shingles = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in tokenized_texts
    ]
    components = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            link_counts.update((a, b))
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                for i in merged:
                    components[i] = merged
    component_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return Counter(
        (rows[i][0], len(shingles[i]), component_ids[i], link_counts[i])
        for i in range(len(rows))
    )


def make_near_duplicate_corpus() -> list[tuple]:
    rng = random.Random(0)
    base_words = generate_text(1, 80).split()
    unique_words = [f"w{i}" for i in range(400)]

    def make_variant() -> str:
        edit_positions = rng.sample(range(80), rng.randint(1, 3))
        return " ".join(
            rng.choice("xyz") if position in edit_positions else word
            for position, word in enumerate(base_words)
        )

    texts = (
        [make_variant() for _ in range(130)]
        + [generate_text(2, 30)] * 120
        + [generate_text(2, 30).upper().replace(" ", "\t\n")]
    )
    texts += [" ".join(unique_words[start : start + 44]) for start in range(0, 60, 5)]
    texts += [
        " ".join(unique_words[200 : 200 + word_count]) for word_count in (34, 44, 45)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 70))) for _ in range(60)]
    texts += [generate_text(seed, 40) for seed in range(10, 30)] + [
        f"{LONG_TEXT} and more"
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, " ".join(base_words))]


def test_links_and_components_match_brute_force(as_if_huge):
    rows = make_near_duplicate_corpus()
    actual = find_near_duplicate_groups(
        documents(as_if_huge, rows), block_sets=24
    ).collect()
    assert Counter(
        (row.doc_id, row.n_shingles, row.component_id, row.n_links) for row in actual
    ) == brute_force_clusters(rows)


def test_duplicate_rows_do_not_inflate_overlap(spark):
    # The two texts share 32 of their 48 distinct shingles.
    rows = 2 * [
        (start, " ".join(f"w{start + offset}" for offset in range(44)))
        for start in (0, 8)
    ]
    actual = (
        find_near_duplicate_groups(documents(spark, rows))
        .select("doc_id", "component_id", "n_links")
        .collect()
    )
    assert sorted(actual) == [(0, 0, 1), (0, 0, 1), (8, 8, 1), (8, 8, 1)]


@pytest.fixture
def seats(monkeypatch):
    """Return a callable that counts the set-to-tile assignments made so far."""
    assignment_dfs, original_fn = [], jaccard._seats
    monkeypatch.setattr(
        jaccard,
        "_seats",
        lambda *args: assignment_dfs.append(original_fn(*args)) or assignment_dfs[-1],
    )
    return lambda: sum(df.count() for df in assignment_dfs)


def make_cluster_with_outliers() -> list[tuple]:
    """Build a fully connected near-duplicate cluster, plus outliers that each link to only one member."""
    base_text = generate_text(7, 64)
    cluster = [f"{base_text} a{i} b{i} c{i}" for i in range(960)]
    outliers = [
        f"{text} {generate_text(i, 20, f'o{i} p q r s')}"
        for i, text in enumerate(cluster[:12])
    ]
    return list(enumerate(cluster + outliers, 1000))


def test_components_only_mode_is_exact_and_skips_intra_cluster_comparisons(
    spark, seats
):
    rows = make_near_duplicate_corpus() + make_cluster_with_outliers()
    actual = find_near_duplicate_groups(
        documents(spark, rows), count_links=False, block_sets=24
    ).collect()
    expected = Counter(row[:3] for row in brute_force_clusters(rows).elements())
    assert (
        Counter((row.doc_id, row.n_shingles, row.component_id) for row in actual)
        == expected
    )
    assert seats() < 6 * len(rows)


def test_counts_dense_cluster_links_without_intra_cluster_comparisons(spark, seats):
    rows = make_cluster_with_outliers()
    # A 10-word unique suffix puts a pair exactly at the threshold; an 11-word suffix puts it just below.
    suffixes = [
        " ".join(f"{prefix}{word_count}-{i}" for i in range(word_count))
        for word_count in (10, 11)
        for prefix in "uv"
    ]
    borderline_texts = [f"{generate_text(7, 64)} {suffix}" for suffix in suffixes]
    rows += [*enumerate(borderline_texts, 3000), *rows[:3], (None, rows[5][1])]
    actual = find_near_duplicate_groups(documents(spark, rows), block_sets=24).collect()
    assert Counter(
        (row.doc_id, row.n_shingles, row.component_id, row.n_links) for row in actual
    ) == brute_force_clusters(rows)
    assert seats() < 3 * len(rows)


def test_counts_each_link_once_when_branching_cluster_spans_partitions(
    spark, monkeypatch
):
    partition_exprs = (
        "set_id",
        "size",
        "pmod(xxhash64(set_id), 3) AS home",
        "explode(sequence(0L, 2L)) AS other",
    )
    monkeypatch.setattr(
        jaccard,
        "_visits",
        lambda ordered_sets, _: stage(ordered_sets.rows.selectExpr(*partition_exprs)),
    )
    base_text = generate_text(8, 100)
    suffixes = [
        generate_text(seed, word_count, "ba du fi go")
        for seed, word_count in ((1, 14), (2, 16), (3, 30))
    ]
    texts = [f"{base_text} {suffix} own{i}" for suffix in suffixes for i in range(40)]
    texts += [
        f"{base_text.split(maxsplit=words_to_drop)[-1]} own{i}"
        for words_to_drop in (3, 7, 12)
        for i in range(40)
    ]
    random.Random(1).shuffle(texts)
    rows = list(enumerate(texts + texts[:20]))
    actual = find_near_duplicate_groups(documents(spark, rows), block_sets=8).collect()
    assert Counter(
        (row.doc_id, row.n_shingles, row.component_id, row.n_links) for row in actual
    ) == brute_force_clusters(rows)
