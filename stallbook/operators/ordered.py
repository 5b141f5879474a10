"""Running totals, lag/lead lookups and as-of joins that stay parallel under heavy key skew.

A window function sorts an entire group in one task, so only regular groups use a plain window. A hot group
is range-partitioned into consecutive slices; the window runs within each slice, and one summary row per
slice carries state across slices. Results are exact in both cases.

``order_by`` always lists column names, sorted ascending, and must have no ties within a group.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stallbook.functions.logic import coalesce_zero
from stallbook.operators.keyed import union_all
from stallbook.sources.scratch import (
    broadcast_if_small,
    materialize,
    materialize_for_join,
    materialize_with_metrics,
)

SLICE = "slice_id"

# Session config key for the row count above which a group is treated as hot.
HOT_GROUP_SETTING = "spark.stallbook.hotGroupRows"
_HOT_GROUP_ROWS = 50_000
_HOT_GROUP_ENTRY_BYTES = 24


def split_hot_groups(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], rescan: bool = False
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular groups and hot groups (None if there are none), adding ``slice_id`` to the latter.

    Slice ids are non-decreasing in each group's sort order. The input is read more than once, so it is materialized
    first. Set ``rescan`` to skip this when the rows come directly from files and are cheaper to read again.
    """
    conf = rows.sparkSession.conf
    threshold = int(conf.get(HOT_GROUP_SETTING, str(_HOT_GROUP_ROWS)))
    if not rescan:
        rows, input_metrics = materialize_with_metrics(rows, rows=F.count("*"))
        if input_metrics["rows"] <= threshold:
            return rows, None
    # Hash collisions are harmless: at worst a regular group is also sliced.
    group_hash = F.xxhash64(*keys)
    hot_groups, hot_metrics = materialize_with_metrics(
        rows.groupBy(group_hash.alias("hot_hash"))
        .count()
        .filter(F.col("count") > threshold),
        groups=F.count("*"),
        members=F.sum("count"),
    )
    if not hot_metrics["groups"]:
        return rows, None
    hot_groups = broadcast_if_small(
        hot_groups, hot_metrics["groups"] * _HOT_GROUP_ENTRY_BYTES
    )
    is_hot = group_hash == F.col("hot_hash")
    num_slices = min(
        math.ceil(hot_metrics["members"] / threshold),
        int(conf.get("spark.sql.shuffle.partitions")),
    )
    sliced_rows = rows.join(hot_groups, is_hot, "left_semi").repartitionByRange(
        num_slices, *keys, *order_by
    )
    # Range bounds are sampled, so materialize the slices to keep their ids stable across reads.
    return rows.join(hot_groups, is_hot, "left_anti"), materialize(
        sliced_rows.withColumn(SLICE, F.spark_partition_id())
    )


def join_slices(
    rows: DataFrame, slice_summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a summary with one row per group and slice. The join key is a struct, which makes it null-safe."""
    slice_key = F.struct(*keys, SLICE).alias("slice_key")
    summary = materialize_for_join(
        slice_summary.select("*", slice_key).drop(*keys, SLICE)
    )
    return (
        rows.select("*", slice_key).join(summary, "slice_key", "left").drop("slice_key")
    )


@dataclass(frozen=True)
class WindowScan:
    """A window function and the logic for carrying its state across slices."""

    within: Callable[[WindowSpec], Column]
    summarize: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    resume: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def running_total(value: Column) -> WindowScan:
    """Build a scan for the cumulative sum of a non-null value, including the current row."""
    return WindowScan(
        within=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summarize=lambda sort_key: F.sum(value),
        carry=lambda summary, window: coalesce_zero(
            F.sum(summary).over(_preceding_frame(window))
        ),
        resume=lambda local, carried: local + carried,
    )


def running_max(value: Column) -> WindowScan:
    """Build a scan for the cumulative maximum, including the current row."""
    return WindowScan(
        within=lambda window: F.max(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summarize=lambda sort_key: F.max(value),
        carry=lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        resume=F.greatest,
    )


def group_total(value: Column) -> WindowScan:
    """Build a scan for the sum of a non-null value over the whole group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowScan(
        within=lambda window: F.sum(value).over(window.rowsBetween(*unbounded_frame)),
        summarize=lambda sort_key: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*unbounded_frame)
        ),
        resume=lambda local, carried: carried,
    )


def previous_non_null(value: Column) -> WindowScan:
    """Build a scan for the last non-null value before the current row in the group."""
    return WindowScan(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summarize=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        carry=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        resume=F.coalesce,
    )


def following(value: Column) -> WindowScan:
    """Build a scan for the value on the group's next row, like ``lead``. The value must be non-null."""
    return WindowScan(
        within=lambda window: F.lead(value).over(window),
        summarize=lambda sort_key: F.min_by(value, sort_key),
        carry=lambda summary, window: F.lead(summary).over(window),
        resume=F.coalesce,
    )


def scan_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    rescan: bool = False,
    **scans: WindowScan,
) -> DataFrame:
    """Add one column per scan, partitioning by ``keys`` and sorting by ``order_by``."""
    return union_all(_scan_split_groups(rows, keys, order_by, rescan, scans).values())


def _scan_split_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    rescan: bool,
    scans: Mapping[str, WindowScan],
) -> dict[bool, DataFrame]:
    """Scan regular and hot groups separately and return the results keyed by whether the groups are hot."""
    regular_rows, hot_rows = split_hot_groups(rows, keys, order_by, rescan)
    results = {False: _apply_window_scans(regular_rows, keys, order_by, scans)}
    return (
        results
        if hot_rows is None
        else results | {True: _scan_slices(hot_rows, keys, order_by, scans)}
    )


def _apply_window_scans(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: Mapping[str, WindowScan],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return rows.withColumns({name: scan.within(window) for name, scan in scans.items()})


def _scan_slices(
    hot_rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: Mapping[str, WindowScan],
) -> DataFrame:
    cross_slice_window = Window.partitionBy(*keys).orderBy(SLICE)
    carried_state = (
        hot_rows.groupBy(*keys, SLICE)
        .agg(
            *(
                scan.summarize(F.struct(*order_by)).alias(name)
                for name, scan in scans.items()
            )
        )
        .withColumns(
            {
                name: scan.carry(F.col(name), cross_slice_window)
                for name, scan in scans.items()
            }
        )
        .select(*keys, SLICE, F.struct(*scans).alias("carried"))
    )
    local_results = _apply_window_scans(
        join_slices(hot_rows, carried_state, keys), [*keys, SLICE], order_by, scans
    )
    merged_columns = {
        name: scan.resume(F.col(name), F.col(f"carried.{name}"))
        for name, scan in scans.items()
    }
    return local_results.withColumns(merged_columns).drop("carried", SLICE)


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    event_order: Sequence[str],
    state_order: Sequence[str],
    state_column: str,
    rescan: bool = False,
    postprocess: Callable[[DataFrame, bool], DataFrame] = lambda joined, is_hot: joined,
) -> DataFrame:
    """Join each event to the latest state for its key at or before the event time, as the struct ``state_column``.

    ``event_order`` and ``state_order`` each name a time column and a tie-breaking id. The struct is null if no state
    matches or the key is null. The two sides are merged in time order, so each event matches at most one state.

    Set ``rescan`` if both sides are already materialized. ``postprocess`` is applied separately to the events of regular
    keys and hot keys, while the former are still partitioned by the key and need no further shuffle.
    """
    sort_columns = ["at_time", "is_event", "at_id"]

    def add_sort_columns(
        rows: DataFrame, order_by: Sequence[str], is_event: bool
    ) -> DataFrame:
        timestamp, row_id = map(F.col, order_by)
        return rows.withColumns(
            dict(zip(sort_columns, (timestamp, F.lit(is_event), row_id)))
        )

    state_updates = add_sort_columns(
        states.dropna(subset=key), state_order, is_event=False
    ).select(key, *sort_columns, F.struct(*states.drop(key).columns).alias("new_state"))
    timeline = union_all(
        [add_sort_columns(events, event_order, is_event=True), state_updates]
    )
    results = _scan_split_groups(
        timeline,
        [key],
        sort_columns,
        rescan,
        {state_column: previous_non_null(F.col("new_state"))},
    )
    return union_all(
        postprocess(
            rows.filter("is_event").select(*events.columns, state_column), is_hot
        )
        for is_hot, rows in results.items()
    )
