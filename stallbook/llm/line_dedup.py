"""Corpus-wide deduplication of repeated passages, using sliding windows of lines. Pure Spark SQL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.llm.staging import (
    DOC_KEY,
    corpus_order,
    doc_key_columns,
    join_salted,
    stage,
    stage_counts,
    with_annotations,
)

_WINDOW_HASH_COLUMNS = ("hash_one", "hash_two")
_SPANS_SCHEMA = "array<struct<first_line: int, last_line: int>>"
_TRIM_CHARS = " \t\r\f\v"


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove every run of ``window`` lines that has already occurred, in an earlier document or in the same one.

    Replaces ``text`` and adds ``removed_spans`` (merged ranges of zero-based line numbers) and ``lines_removed``.
    Documents are ordered by ``doc_id``, nulls last. Lines are trimmed of whitespace before comparison.
    Blank lines don't count towards a window, and are removed only if they fall inside a removed window.

    Every row is returned. A null text, or one with too few lines, is unchanged, and one that loses all its lines
    becomes empty. Rows with the same id and text are one document and get the same result. A line in a duplicate
    window is removed even if it is also part of a first occurrence, so five identical lines are reduced to one.
    """
    windows = stage(_hash_line_windows(docs, window)).rows
    position = corpus_order("first_line")
    counts = windows.groupBy(*_WINDOW_HASH_COLUMNS).agg(
        F.count("*").alias("n"), F.min(position).alias("first_place")
    )
    occurrences = join_salted(
        windows, stage_counts(counts.filter("n > 1")), _WINDOW_HASH_COLUMNS
    )
    duplicates = occurrences.filter(position > F.col("first_place"))
    by_doc = duplicates.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_set(F.struct("first_line", "last_line"))).alias(
            "windows"
        )
    )

    def build_columns(annotation: Column) -> dict[str, Column]:
        spans = F.coalesce(annotation["spans"], F.array().cast(_SPANS_SCHEMA))
        return {
            "text": F.when(annotation.isNull(), F.col("text")).otherwise(
                _remove_spans(spans)
            ),
            "removed_spans": spans,
            "lines_removed": F.aggregate(
                spans,
                F.lit(0),
                lambda acc, span: acc + span.last_line - span.first_line + 1,
            ),
        }

    return with_annotations(
        docs,
        stage(by_doc.select(*DOC_KEY, _merge_windows("windows").alias("spans"))),
        build_columns,
    )


def _hash_line_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return each window's first and last line numbers and 128-bit hash, so the text itself is never shuffled."""

    def hash_line(line: Column, line_number: Column) -> Column:
        return F.when(
            line != "",
            F.struct(line_number.alias("number"), F.xxhash64(line).alias("hash")),
        )

    def hash_window(start: Column) -> Column:
        lines = [F.col("marks")[start + offset] for offset in range(window)]
        hashes = [line["hash"] for line in lines]
        return F.struct(
            lines[0]["number"].alias("first_line"),
            lines[-1]["number"].alias("last_line"),
            F.xxhash64(*hashes).alias("hash_one"),
            F.xxhash64(F.lit(window), *hashes).alias("hash_two"),
        )

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_TRIM_CHARS))
    )
    hashed = docs.select(
        *doc_key_columns(),
        F.array_compact(F.transform(trimmed, hash_line)).alias("marks"),
    )
    starts = F.when(
        F.size("marks") >= window, F.sequence(F.lit(0), F.size("marks") - window)
    )
    return hashed.select(*DOC_KEY, F.inline(F.transform(starts, hash_window)))


def _merge_windows(windows: str) -> Column:
    """Merge sorted windows that overlap or are adjacent. Windows never nest, so comparing neighbours is enough."""
    starts = f"filter({windows}, (w, i) -> coalesce(get({windows}, i - 1).last_line + 1 < w.first_line, true))"
    ends = f"filter({windows}, (w, i) -> coalesce(w.last_line + 1 < get({windows}, i + 1).first_line, true))"
    return F.expr(f"arrays_zip({starts}.first_line, {ends}.last_line)").cast(
        _SPANS_SCHEMA
    )


def _remove_spans(spans: Column) -> Column:
    """Return ``text`` without the lines covered by ``spans``."""

    def get_remaining_lines(lines: Column) -> Column:
        ends = F.concat(F.array(F.lit(-1)), spans["last_line"])
        starts = F.concat(spans["first_line"], F.array(F.size(lines)))
        return F.flatten(
            F.zip_with(
                ends,
                starts,
                lambda end, start: F.slice(lines, end + 2, start - end - 1),
            )
        )

    # Passing the lines as a lambda's argument splits the text once rather than once per gap between spans.
    return F.array_join(
        F.transform(F.array(F.split("text", "\n")), get_remaining_lines)[0], "\n"
    )
