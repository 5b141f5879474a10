"""Idempotency helpers. Jobs log the messages they process in the same commit as the resulting writes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.model.schema import Field, Table, daily_table, text
from stallbook.operators.keyed import join_summary, bloom_prefilter
from stallbook.sources.scratch import materialize_for_join
from stallbook.sources.warehouse import Warehouse, Write, append


def quarantine_table(name: str, feed: Table, *extra_fields: Field) -> Table:
    """Define a table for rejected messages, with all feed columns plus ``reason``, partitioned by date received."""
    return daily_table(
        name, (*feed.fields, *extra_fields, text("reason")), "received_at"
    )


def filter_unprocessed(
    warehouse: Warehouse,
    log_table: Table,
    messages_df: DataFrame,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the messages not yet in a partitioned log table, matching on ``keys`` (default: the table's key).

    Duplicates of a message share a partition, so only the batch's partitions are read, and these are prefiltered
    by the batch's keys before any shuffle. The lookup is materialized, so it runs once however often the result
    is read. The messages themselves are only shuffled if much of the batch is already logged.
    """
    if not warehouse.holds(log_table):
        return messages_df
    keys = list(keys or [log_table.key])
    logged_keys_df = warehouse.read(
        log_table, log_table.partitions_of(messages_df)
    ).select(keys)
    return messages_df.join(
        materialize_for_join(bloom_prefilter(logged_keys_df, messages_df, *keys)),
        keys,
        "left_anti",
    )


def get_log_entries(
    warehouse: Warehouse, log_table: Table, messages_df: DataFrame
) -> DataFrame:
    """Return the log entries for the given messages, whether written by this run or an earlier one."""
    recent_df = filter_log_since(warehouse.read(log_table), messages_df, "received_at")
    return recent_df.join(messages_df.select(log_table.key), log_table.key, "left_semi")


def quarantine(warehouse: Warehouse, table: Table, validated_df: DataFrame) -> Write:
    """Build a write that appends the distinct messages with a rejection ``reason``, skipping any already quarantined."""
    rejected_df = (
        validated_df.filter("reason IS NOT NULL").select(table.columns).distinct()
    )
    return append(table, filter_unprocessed(warehouse, table, rejected_df))


def filter_log_since(
    log_df: DataFrame, messages_df: DataFrame, time_column: str
) -> DataFrame:
    """Return log entries since the earliest message. Older ones can't supersede a message, so their files are skipped."""
    return log_df.filter(
        F.col(time_column) >= messages_df.agg(F.min(time_column)).scalar()
    )


def filter_newer_changes(
    changes_df: DataFrame,
    log_df: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
) -> DataFrame:
    """Return changes newer than the latest logged version of their key, so duplicate or late ones can't revert updates."""
    latest_versions_df = log_df.groupBy(*keys).agg(
        F.max(F.struct(*version_columns)).alias("applied")
    )
    is_newer = F.isnull("applied") | (F.struct(*version_columns) > F.col("applied"))
    return (
        join_summary(changes_df, latest_versions_df, keys)
        .filter(is_newer)
        .drop("applied")
    )
