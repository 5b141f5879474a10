"""Skew-resistant operations on keyed tables. None of them sends all rows for a key to a single task."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum number of 64-bit words (one per row) in the Bloom filter that ``bloom_prefilter`` broadcasts.
_BLOOM_FILTER_WORDS = 1 << 21


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_key(partial_totals: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge partial totals by summing every non-key column per key."""
    combined = union_all(partial_totals)
    return combined.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in combined.columns if name not in keys)
    )


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``ranking``.

    Spark plans this as a window group limit, so each task shuffles at most ``k`` rows per group.
    """
    ranking = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("ranking", ranking).filter(F.col("ranking") <= k)


def latest_by_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``version_columns``. Null versions are treated as oldest."""
    return top_k(df, keys, [F.desc(column) for column in version_columns], 1).drop(
        "ranking"
    )


def deduplicate_messages(messages: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per message id. The result is partitioned by that id, so a join on it needs no further shuffle."""
    return top_k(messages, [id_column], [id_column], 1).drop("ranking")


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str] | str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a summary with one row per key, allowing Spark to split skewed partitions.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. A summary grouped
    or joined on the same keys would retain that partitioning, so it is passed through a generator to discard it.
    """
    unpartitioned = summary.select(F.inline(F.array(F.struct("*"))))
    return df.join(unpartitioned, keys if isinstance(keys, str) else list(keys), how)


def semi_join(df: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``df`` whose keys exist in ``other``. Handles key skew on either side."""
    return join_summary(df, other.select(*keys).distinct(), keys, "left_semi")


def bloom_prefilter(df: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose keys may exist in ``other``, without shuffling ``df``.

    Builds a bounded-size Bloom filter from the keys of ``other``; key types must match on both sides. False positives
    are rare up to about ten million keys and increase beyond that, so an exact join must follow.
    """
    hash_expr = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"pmod(shiftright({hash_expr}, 18), {_BLOOM_FILTER_WORDS})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = other.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(bitmask).alias("sieve_bits")
    )
    might_contain = (word_index == F.col("sieve_word")) & (
        F.col("sieve_bits").bitwiseAND(bitmask) == bitmask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def flag_existing_ids(
    df: DataFrame, id_column: str, ids: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether ``id_column`` is in ``ids``, a single column of distinct values."""
    existing_ids = ids.toDF(id_column).withColumn(flag_column, F.lit(True))
    return join_summary(df, existing_ids, id_column).withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )


def update_rows(
    target: DataFrame, changes: DataFrame, key: str, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply ``assignments`` to target rows with a matching change, leaving other rows unchanged.

    ``changes`` must have at most one row per key. Assignments can reference target columns by name
    and the matching change through the ``change`` struct.
    """
    joined = target.join(
        changes.select(key, F.struct("*").alias("change")), key, "left"
    )
    is_matched = F.col("change").isNotNull()
    return joined.select(
        *(
            (
                F.when(is_matched, assignments[name]).otherwise(F.col(name)).alias(name)
                if name in assignments
                else name
            )
            for name in target.columns
        )
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    on_insert: Mapping[str, Column],
) -> DataFrame:
    """Upsert ``source`` into ``target``, recording in ``action`` whether each row was updated, inserted or kept.

    Source values, including nulls, overwrite target values. Columns missing from the source are unchanged on existing
    rows. On new rows they are null unless set by ``on_insert``, which can reference the source row as ``change``.
    """
    value_columns = [name for name in source.columns if name not in keys]
    joined = target.withColumn("is_stored", F.lit(True)).join(
        source.select(*keys, F.struct(*value_columns).alias("change")),
        list(keys),
        "full",
    )
    is_changed = F.col("change").isNotNull()
    is_new = F.col("is_stored").isNull()
    merged_columns = {
        name: F.when(is_changed, F.col(f"change.{name}")).otherwise(F.col(name))
        for name in value_columns
        if name in target.columns
    }
    merged_columns |= {
        name: F.when(is_new, value).otherwise(F.col(name))
        for name, value in on_insert.items()
    }
    action = F.when(is_new, "inserted").when(is_changed, "updated").otherwise("kept")
    return joined.withColumns({**merged_columns, "action": action}).select(
        *target.columns, "action"
    )


def assign_ids(
    df: DataFrame, id_column: str, max_existing_id: int, keys: Sequence[str]
) -> DataFrame:
    """Assign each row a unique id greater than ``max_existing_id``. ``keys`` must uniquely identify a row.

    Rows are hashed into one bucket per shuffle partition, and ids are interleaved across buckets. This takes
    a single shuffle, leaves few gaps, and is deterministic across task retries.
    """
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_buckets))
    row_index = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("bigint")
        - 1
    )
    return df.withColumn(
        id_column, row_index * num_buckets + bucket + (max_existing_id + 1)
    )
