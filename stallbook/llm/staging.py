"""Staging of intermediate tables in shared scratch storage, and skew-resistant joins against them."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stallbook.sources.scratch import (
    broadcast_if_small,
    materialize_iteration,
    compact_partitions,
    can_broadcast,
)

DOC_KEY = ("doc_id", "text_hash")
_STAGING_CONF = {
    # Shuffle files are never reread once the result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Both the executor and its Python worker retain the memory allocated for their largest batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_HASH_TABLE_ENTRY_BYTES = 48
_MIN_ROWS_PER_SALT = 100


def doc_key_columns() -> list[Column]:
    """Return a composite key that tolerates null or duplicate ids. Rows with the same id and text are one document."""
    return [F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash")]


def corpus_order(*tiebreakers: Column | str) -> Column:
    """Return a sort key that orders by ``doc_id``, nulls last. Requires the ``DOC_KEY`` columns."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOC_KEY, *tiebreakers)


@dataclass(frozen=True)
class StagedTable:
    """A materialized table and the metrics collected while writing it."""

    rows: DataFrame
    count: int
    bytes: int
    measures: Mapping

    @property
    def for_join(self) -> DataFrame:
        return broadcast_if_small(self.rows, self.bytes)


def stage(
    df: DataFrame, source: StagedTable | None = None, /, **metrics: Column
) -> StagedTable:
    """Materialize ``df`` in shared scratch storage so it survives executor loss, and clean up its shuffle files.

    If given, the size of the upstream ``source`` table limits the number of output files.
    """
    df = compact_partitions(df, source.bytes) if source else df
    size_exprs = [_size(name, type_name) for name, type_name in df.dtypes]
    row_bytes = F.expr(" + ".join([f"{_HASH_TABLE_ENTRY_BYTES}L", *size_exprs]))
    previous_conf = _configure(df.sparkSession, _STAGING_CONF)
    try:
        staged_df, observed = materialize_iteration(
            df, count=F.count("*"), bytes=F.sum(row_bytes), **metrics
        )
    finally:
        _configure(df.sparkSession, previous_conf)
    return StagedTable(staged_df, observed["count"], observed["bytes"] or 0, observed)


def _configure(spark: SparkSession, settings: Mapping[str, str]) -> dict[str, str]:
    """Apply the Spark settings and return their previous values."""
    previous_conf = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    return previous_conf


def _size(column: str, type_name: str) -> str:
    quoted_name = "`{}`".format(column.replace("`", "``"))
    if type_name == "array<bigint>":
        return f"16 + 8 * coalesce(array_size({quoted_name}), 0)"
    if type_name.startswith(("string", "binary", "array", "struct")):
        return f"16 + coalesce(octet_length(CAST({quoted_name} AS string)), 0)"
    return "8"


def with_annotations(
    docs: DataFrame,
    annotations: StagedTable,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add or replace document columns using ``annotations``, which must have at most one row per document key.

    ``build_columns`` receives the matching row as a struct, or null if the document has no match.
    """
    joined_df, struct_col = _join_annotations(docs, annotations)
    return joined_df.withColumns(dict(build_columns(F.col(struct_col)))).drop(
        struct_col
    )


def filter_by_annotations(
    docs: DataFrame, annotations: StagedTable, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Return, unchanged, the documents whose annotation struct (see ``with_annotations``) satisfies ``predicate``."""
    joined_df, struct_col = _join_annotations(docs, annotations)
    return joined_df.filter(predicate(F.col(struct_col))).drop(struct_col)


def _join_annotations(
    docs: DataFrame, annotations: StagedTable
) -> tuple[DataFrame, str]:
    struct_col = f"facts_{uuid.uuid4().hex}"
    annotations_df = broadcast_if_small(
        annotations.rows.select(F.struct("*").alias(struct_col)), annotations.bytes
    )
    join_condition = F.expr(
        f"doc_id <=> {struct_col}.doc_id AND xxhash64(text) = {struct_col}.text_hash"
    )
    return docs.join(annotations_df, join_condition, "left"), struct_col


def stage_counts(counts: DataFrame, source: StagedTable | None = None) -> StagedTable:
    """Stage a table with one row per key and that key's row count in ``n``, recording the total and maximum count."""
    return stage(counts, source, total=F.sum("n"), largest=F.max("n"))


def join_salted(
    df: DataFrame,
    right: StagedTable,
    join_keys: Sequence[str],
    how: str = "inner",
    counts: StagedTable | None = None,
) -> DataFrame:
    """Join on keys that may be heavily skewed in ``df``. ``counts`` (default ``right``) comes from ``stage_counts``.

    Unless ``right`` is small enough to broadcast, keys with more than half an average partition's rows are salted.
    There are fewer hot keys than twice the partition count, so the hot key list can always be broadcast.
    """
    spark = df.sparkSession
    counts = counts or right
    join_keys = list(join_keys)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = max(
        -(-(counts.measures["total"] or 0) // (2 * n_partitions)), _MIN_ROWS_PER_SALT
    )
    if (
        can_broadcast(spark, right.bytes)
        or (counts.measures["largest"] or 0) <= rows_per_salt
    ):
        return df.join(right.for_join, join_keys, how)
    hot_keys_df = counts.rows.filter(F.col("n") > rows_per_salt).select(
        *join_keys, F.ceil(F.col("n") / rows_per_salt).alias("lanes")
    )
    salted_df = df.join(F.broadcast(hot_keys_df), join_keys, "left").select(
        *df.columns,
        F.coalesce(F.pmod(F.xxhash64(*df.columns), "lanes"), F.lit(0)).alias("lane"),
    )
    replicated_df = right.rows.join(
        F.broadcast(hot_keys_df), join_keys, "left"
    ).selectExpr(
        *right.rows.columns, "explode(sequence(0L, coalesce(lanes, 1) - 1)) AS lane"
    )
    return salted_df.join(replicated_df, [*join_keys, "lane"], how).drop("lane")


def with_partition_offsets(totals_df: DataFrame) -> DataFrame:
    """Add ``base``, the exclusive prefix sum of ``n_tokens`` in ``part`` order. Expects one row per Spark partition."""
    running_window = Window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return totals_df.withColumn(
        "base", F.sum("n_tokens").over(running_window) - F.col("n_tokens")
    )


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in the open interval (0, 1), deterministic across runs and retries."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(1 << 52)
