"""Tests for word and n-gram hashing against a Python reference, and for salted joins on a skewed key."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stallbook.llm.arrays import slice_by_bytes
from stallbook.llm.staging import join_salted, stage_counts
from stallbook.llm.words import WHITESPACE_TABLE, distinct, hash_words, hash_ngrams

PIECES = st.sampled_from(
    [b"a", b"A", b"b", b" ", b"\n", b"\x00", b"\xc3\xa9", b"abcdefgh", b"x" * 17]
)


@settings(deadline=None)
@given(st.lists(st.lists(PIECES, max_size=20).map(b"".join), max_size=6))
def test_ngram_hashes_match_if_and_only_if_words_match(texts):
    hashes = hash_ngrams(hash_words(texts, WHITESPACE_TABLE), 3)
    pairs = set()
    for i, text in enumerate(texts):
        words = text.lower().split()
        ngrams = [
            tuple(words[start : start + 3])
            for start in range(max(len(words) - 2, bool(words)))
        ]
        pairs |= set(zip(ngrams, hashes.of(i).tolist(), strict=True))
        assert len(distinct(hashes).of(i)) == len(set(ngrams))
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


def test_slices_cover_column_without_splitting_values():
    column = pa.array(["abc", None, "defghijk", "", "l", "mn"])
    assert [
        column[row_slice].to_pylist() for row_slice in slice_by_bytes(column, 4)
    ] == [["abc", None, "defghijk"], ["", "l"], ["mn"]]


def test_salted_join_spreads_skewed_key_across_partitions(as_if_huge):
    session = as_if_huge.newSession()
    for config_key in (
        "spark.stallbook.broadcastBytes",
        "spark.sql.autoBroadcastJoinThreshold",
    ):
        session.conf.set(config_key, "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(9000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id DIV 2) AS key"
    )
    joined_df = join_salted(
        skewed_df,
        stage_counts(skewed_df.groupBy("key").agg(F.count("*").alias("n"))),
        ["key"],
    )
    actual = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert (
        sorted(actual.id) == list(range(9000))
        and (actual.n == actual.groupby("key").id.transform("size")).all()
    )
    assert actual[actual.key == -1].task.nunique() >= 3
