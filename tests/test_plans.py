"""Tests for the physical plan properties that jobs rely on for large tables."""

import re

import pytest
from pyspark.sql import functions as F
from stallbook.model.tables import (
    CUSTOMERS,
    DELETE_REQUESTS,
    ITEMS,
    ORDERS,
    PURCHASE_REQUESTS,
    STORED_TABLES,
)
from stallbook.operators import validation
from stallbook.operators.filters import filter_created_in
from stallbook.operators.keyed import join_summary, bloom_prefilter
from stallbook.plans import sellers
from stallbook.sources.scratch import BROADCAST_SETTING, materialize_for_join
from stallbook.sources.warehouse import append, read_tables, replace
from tests.builders import (
    LONG_AGO,
    customer,
    deletion,
    to_dataframe,
    item,
    order,
    report,
    request,
    update,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def without_auto_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_seller_ranking_prunes_scan_and_limits_groups_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(sellers.top_sellers_by_month(spark, sample_dir("sf0.001")))
    for pushed_filter in (
        "GreaterThanOrEqual(created_at,2020-01-01",
        "LessThan(created_at,2021-01-01",
        "EqualTo(status,",
    ):
        assert pushed_filter in plan
    assert "order_number" not in plan and "description" not in plan
    assert re.search(r"row_number\(\), 5, Partial", plan)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_single_month_read_prunes_partitions(warehouse_of, plan_of):
    warehouse = warehouse_of(order(1), order(2, created_at=LONG_AGO))
    warehouse.commit(replace(ORDERS, warehouse.read(ORDERS)))
    january_df = filter_created_in(warehouse.read(ORDERS), 2020, 1)
    assert re.search(
        r"PartitionFilters: .*order_month#\d+ >= 2020-01", plan_of(january_df)
    )
    assert [
        "order_month=2020-01" in file
        for file in warehouse.read(ORDERS, [("2020-01",)]).inputFiles()
    ] == [True]


def test_join_summary_uses_skew_join_for_hot_key(without_auto_broadcast, plan_of):
    session = without_auto_broadcast
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(100_000, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, id, -1) AS key", "xxhash64(id) AS value"
    )
    joined_df = join_summary(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in plan_of(joined_df, "simple")


@pytest.mark.parametrize(("text_length", "is_broadcast"), [(10, True), (1000, False)])
def test_materialize_for_join_broadcasts_only_below_size_threshold(
    without_auto_broadcast, plan_of, text_length, is_broadcast
):
    session = without_auto_broadcast
    session.conf.set(BROADCAST_SETTING, "10000")
    lookup_df = materialize_for_join(
        session.range(100).withColumn("text", F.repeat(F.lit("x"), text_length))
    )
    assert (
        "BroadcastHashJoin" in plan_of(session.range(1000).join(lookup_df, "id"))
    ) == is_broadcast


def operators_before_shuffle(plan: str, scanned_column: str) -> list[str]:
    """Return the operators between each scan of the column and its first downstream Exchange."""
    nodes = [
        (len(indent), node)
        for indent, node in re.findall(r"^([^A-Z\n]*)([A-Z].*)", plan, re.MULTILINE)
    ]
    paths = []
    for index, (depth, node) in enumerate(nodes):
        if re.match(rf"FileScan parquet \[[^\]]*{scanned_column}#", node):
            ancestors = []
            for candidate_depth, candidate in reversed(nodes[:index]):
                if candidate_depth < depth:
                    ancestors = [*ancestors, candidate]
                    depth = candidate_depth
            paths.append(" ".join(ancestors).partition("Exchange")[0])
    return paths


@pytest.fixture
def stored(without_auto_broadcast, sample_dir):
    tables = (*STORED_TABLES, PURCHASE_REQUESTS, DELETE_REQUESTS)
    return dict(
        zip(tables, read_tables(without_auto_broadcast, sample_dir("sf0.001"), *tables))
    )


def test_order_foreign_key_checks_shuffle_only_distinct_keys(
    stored, plan_of, monkeypatch
):
    captured_plans = []

    def capture_plan_and_materialize(df):
        captured_plans.append(plan_of(df, "simple"))
        return materialize_for_join(df)

    monkeypatch.setattr(
        validation, "materialize_for_join", capture_plan_and_materialize
    )
    orphans_df = validation.find_orphans({ORDERS: stored[ORDERS]}, stored)
    assert [
        "HashAggregate" in operators
        for operators in operators_before_shuffle(captured_plans[0], "buyer_id")
    ] == [True]
    assert "hashpartitioning" not in plan_of(orphans_df, "simple")


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    retained_ids = {
        row.id
        for row in bloom_prefilter(
            spark.range(200_000), spark.range(0, 200_000, 100), "id"
        ).collect()
    }
    assert retained_ids >= set(range(0, 200_000, 100)) and len(retained_ids) < 2020


def test_single_month_export_read_pushes_down_range_filter(warehouse_of, plan_of):
    january_df = warehouse_of(order(1), order(2, created_at=LONG_AGO)).read(
        ORDERS, [("2020-01",)]
    )
    assert (
        "GreaterThanOrEqual(created_at,2020-01-01" in plan_of(january_df)
        and january_df.count() == 1
    )


def test_read_tables_enables_skew_join_and_preserves_user_settings(spark, sample_dir):
    session = spark.newSession()
    force_skew_join_setting = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session.conf.unset(force_skew_join_setting)
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "7")
    read_tables(session, sample_dir("sf0.001"), ORDERS)
    assert session.conf.get(force_skew_join_setting) == "true"
    assert (
        float(session.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionFactor"))
        == 7
    )
