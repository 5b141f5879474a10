"""Tests for quality filtering by importance resampling, evaluated on unlabelled documents."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from stallbook.llm.quality import classify, drop_low_quality, gumbel_key, kth_largest
from tests.llm.builders import EDGE_CASE_ROWS, documents, labels, generate_text

KINDS = ("clean",) * 6 + ("toxic", "toxic", "shouted", "piped", "stuttered")


def make_text(doc_id: int) -> str:
    """Generate synthetic text and apply the corruption for its kind, if any."""
    words = generate_text(doc_id, 80).split()
    corrupted_by_kind = {
        "toxic": [*words[:30], "numbskull", *words[30:], "dunce"],
        "shouted": [f"{word.upper()}!!" for word in words],
        "piped": [f"{word} |" for word in words],
        "stuttered": [word for word in words[:20] for _ in range(4)],
    }
    return " ".join(corrupted_by_kind.get(get_text_kind(doc_id), words))


def get_text_kind(doc_id: int) -> str:
    return KINDS[doc_id % len(KINDS)]


ROWS = [(doc_id, make_text(doc_id)) for doc_id in range(660)]
LABELS = [
    (n, int(get_text_kind(n) in ("clean", "toxic")), int(get_text_kind(n) == "toxic"))
    for n in range(440)
]
EDGE_CASE_LABELS = [
    LABELS[0],
    (1, None, None),
    (None, 1, 0),
    (900, 1, 0),
    (12345, 0, 1),
]


def test_keeps_only_clean_unlabelled_documents_and_flags_toxicity(as_if_huge):
    actual = classify(
        documents(as_if_huge, ROWS + EDGE_CASE_ROWS),
        labels(as_if_huge, LABELS + EDGE_CASE_LABELS),
    ).collect()
    unlabelled = [row for row in actual if row.doc_id in range(440, 660)]
    assert Counter(get_text_kind(row.doc_id) for row in unlabelled if row.keep) == {
        "clean": 120
    }
    assert all(
        row.toxic == (get_text_kind(row.doc_id) == "toxic") for row in unlabelled
    )
    assert len(actual) == len(set(ROWS + EDGE_CASE_ROWS))
    assert not any(row.selected for row in actual if row.doc_id in (900, 901, 902))


def test_samples_exactly_k_documents(spark):
    sampled = (
        classify(documents(spark, ROWS), labels(spark, LABELS), k=100, max_labels=200)
        .filter("selected")
        .collect()
    )
    assert len(sampled) == 100 and {get_text_kind(row.doc_id) for row in sampled} <= {
        "clean",
        "toxic",
    }


def test_gumbel_sampling_is_proportional_to_weight_and_kth_largest_is_exact(spark):
    df = spark.range(40_000)
    key = gumbel_key(F.log(1 + 2 * (F.col("id") % 2)), "id")
    keys = df.select(key).toArrow()[0].to_numpy()
    assert kth_largest(df, key, 2000, bins=64) == np.sort(keys)[-2000]
    assert 0.71 < (np.argsort(keys)[-2000:] % 2).mean() < 0.78


def test_drops_only_texts_without_words_when_labels_are_empty(spark):
    actual = drop_low_quality(
        documents(spark, EDGE_CASE_ROWS), labels(spark, [])
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(
        EDGE_CASE_ROWS[3:]
    )
