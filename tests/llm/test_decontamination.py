"""Test block-max WAND against brute-force BM25, and benchmark leak detection on synthetic documents."""

import math
from collections import Counter

import numpy as np
import pytest

from stallbook.llm.arrays import lengths_to_offsets, segment_ids
from stallbook.llm.bm25 import Bm25Index
from stallbook.llm.decontamination import ItemIndex, drop_leaks, flag_leaks
from stallbook.llm.words import HashedTexts, mix64
from tests.llm.builders import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    benchmark,
    documents,
    generate_text,
)

QUESTION = generate_text(1, 20)
ANSWER = generate_text(2, 12)
ITEMS = [
    f"{QUESTION}? {ANSWER}",
    generate_text(3, 64),
    generate_text(4, 300),
    f"{generate_text(5, 15)}\nAnswer: yes",
    "too short",
    None,
    "",
]


def brute_force_scores(entries: list[list[int]], query: set[int]) -> list[float]:
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean(list(map(len, entries)))

    def score(entry: list[int], terms: set[int]) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        idf = {
            term: math.log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            for term in entry
        }
        return sum(
            idf[term] * tf * 2.2 / (tf + length_norm)
            for term, tf in Counter(entry).items()
            if term in terms
        )

    return [score(entry, query) / score(entry, set(entry)) for entry in entries]


@pytest.mark.parametrize(
    ("block_size", "threshold"), [(1, 0.11), (4, 0.41), (8, 0.73), (500, 0.27)]
)
def test_index_search_matches_brute_force_bm25(block_size, threshold):
    rng = np.random.default_rng(block_size)
    entries, queries = (
        [(rng.zipf(1.3, rng.integers(1, 25)) % 300).tolist() for _ in range(n)]
        for n in (90, 40)
    )

    def hash_sequences(sequences) -> HashedTexts:
        return HashedTexts(
            mix64(np.concatenate(sequences).astype(np.uint64)),
            lengths_to_offsets(list(map(len, sequences))),
        )

    index = Bm25Index(hash_sequences(entries), block_size)
    hashed_queries = hash_sequences(queries)
    positions, terms = index.lookup(hashed_queries.values)
    hits = index.search(segment_ids(hashed_queries.bounds)[positions], terms, threshold)
    actual = {(query, entry): score for query, entry, score in hits}
    reference_scores = dict(
        np.ndenumerate([brute_force_scores(entries, set(query)) for query in queries])
    )
    assert actual and actual == pytest.approx(
        {pair: score for pair, score in reference_scores.items() if score >= threshold}
    )


def leaks(*texts: str) -> list[tuple]:
    index = ItemIndex(range(len(ITEMS)), [(item or "").encode() for item in ITEMS])
    matches = index.leaks(
        [text.encode() for text in texts], min_score=0.25, min_overlap=0.5
    )
    return sorted(
        (text_index, leak["item_id"], leak["leaked"]) for text_index, leak in matches
    )


def test_detects_item_at_any_offset_across_passages():
    texts = [
        f"{generate_text(9, offset)} {ITEMS[1]} {generate_text(8, offset % 3)}"
        for offset in range(200)
    ]
    assert leaks(*texts) == [(text_index, 1, "both") for text_index in range(200)]


def test_detects_modified_and_partial_copies_but_ignores_shared_vocabulary():
    words = ITEMS[1].split()
    edited = " ".join(
        "changed" if position % 9 == 0 else word for position, word in enumerate(words)
    )
    reformatted = "“" + ", \n".join(words).upper() + "”"
    texts = [
        edited,
        reformatted,
        QUESTION,
        ANSWER,
        ITEMS[2],
        " ".join(sorted(words)),
        "yes",
        "too short",
        "",
    ]
    assert leaks(*texts) == [
        (0, 1, "both"),
        (1, 1, "both"),
        (2, 0, "question"),
        (3, 0, "answer"),
        (4, 2, "both"),
    ]


def test_flags_leaks_and_preserves_rows_with_multiple_indexes(as_if_huge):
    contaminated_rows = [
        (1, f"{LONG_TEXT} {ITEMS[0]} {ITEMS[2]}"),
        (None, ITEMS[1]),
        (904, ITEMS[3]),
        (904, ITEMS[3]),
    ]
    docs = documents(as_if_huge, contaminated_rows + EDGE_CASE_ROWS)
    items = benchmark(as_if_huge, [*ITEMS, ITEMS[1]])
    rows = flag_leaks(docs, items, index_bytes=2000).collect()
    assert len(rows) == len(contaminated_rows + EDGE_CASE_ROWS)
    flagged = Counter((row.doc_id, *row.item_ids) for row in rows if row.contaminated)
    assert flagged == {(1, 0, 2): 1, (None, 1): 1, (904, 3): 2}


def test_empty_benchmark_drops_no_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    assert Counter(drop_leaks(docs, benchmark(spark, [])).collect()) == Counter(
        docs.collect()
    )
