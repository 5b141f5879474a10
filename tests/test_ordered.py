"""Tests for ordered scans and as-of joins on skewed data."""

import random

import pytest
from pyspark.sql import functions as F

from stallbook.operators.ordered import (
    SLICE,
    as_of_join,
    following,
    group_total,
    previous_non_null,
    running_total,
    scan_groups,
    split_hot_groups,
)
from tests.comparison import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("tiny_hot_groups")


def test_hot_group_is_split_into_ordered_slices(spark):
    df = spark.range(3000).selectExpr("IF(id % 3 = 0, -1, id) AS key", "id")
    regular_df, hot_df = split_hot_groups(df, ["key"], ["id"])
    assert regular_df.count() == 2000
    slice_ids = [slice_id for _, slice_id in collect_sorted_rows(hot_df, "id", SLICE)]
    assert slice_ids == sorted(slice_ids) and len(slice_ids) == 1000
    assert max(map(slice_ids.count, set(slice_ids))) < 250


def test_scans_carry_state_across_slices(spark):
    rng = random.Random(0)
    groups = {
        key: [rng.randint(-5, 30) for _ in range(size)]
        for key, size in [(None, 40), (1, 90), (2, 3), (3, 1)]
    }
    rows = [
        (key, index, value)
        for key, values in groups.items()
        for index, value in enumerate(values)
    ]
    value = F.col("value")
    scanned_df = scan_groups(
        spark.createDataFrame(rows, "key int, turn int, value int"),
        ["key"],
        ["turn"],
        so_far=running_total(value),
        total=group_total(value),
        last_loss=previous_non_null(F.when(value < 0, value)),
        next_value=following(value),
    )

    def build_expected_row(key, index, value):
        values = groups[key]
        prior_negatives = [None, *(x for x in values[:index] if x < 0)]
        return (
            key,
            index,
            value,
            sum(values[: index + 1]),
            sum(values),
            prior_negatives[-1],
            [*values, None][index + 1],
        )

    assert collect_sorted_rows(scanned_df) == [build_expected_row(*row) for row in rows]


def test_as_of_join_matches_latest_state_at_or_before_event_time(spark):
    rng = random.Random(0)
    events, states = (
        [
            (row_id, rng.choice([1, 1, 1, 2, None]), rng.randint(0, 20))
            for row_id in range(60)
        ]
        for _ in "ab"
    )
    input_dfs = (
        spark.createDataFrame(rows, "id int, key int, time int")
        for rows in (events, states)
    )
    joined_df = as_of_join(*input_dfs, "key", ["time", "id"], ["time", "id"], "state")

    def get_latest_state_id(key, event_time):
        candidates = [
            (state_time, state_id)
            for state_id, state_key, state_time in states
            if key is not None and state_key == key and state_time <= event_time
        ]
        return max(candidates, default=(None, None))[1]

    actual = collect_sorted_rows(joined_df.selectExpr("id", "state.id AS state_id"))
    assert actual == [
        (event_id, get_latest_state_id(key, event_time))
        for event_id, key, event_time in events
    ]
