"""Tests for atomic multi-table commits and checkpoint directory configuration."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stallbook.model.tables import CUSTOMERS, ITEMS, ORDERS
from stallbook.operators.keyed import assign_ids
from stallbook.sources.scratch import get_checkpoint_folder
from stallbook.sources.warehouse import (
    ConcurrentCommitError,
    Warehouse,
    append,
    replace,
    replace_partitions,
)
from tests.builders import LONG_AGO, customer, write_exports, to_dataframe, item, order
from tests.comparison import collect_sorted_rows


def test_failed_write_aborts_entire_commit(spark, warehouse_of):
    warehouse = warehouse_of(customer(1), item(1))
    failing_df = warehouse.read(ITEMS).filter(F.raise_error("disk full").isNull())
    with pytest.raises(PySparkException, match="disk full"):
        warehouse.commit(
            append(CUSTOMERS, to_dataframe(spark, customer(2))),
            replace(ITEMS, failing_df),
            marks={"done": True},
        )
    reopened = Warehouse(spark, warehouse.root)
    assert not reopened.holds(CUSTOMERS) and reopened.mark("done") is None
    assert collect_sorted_rows(warehouse.read(CUSTOMERS), "customer_id") == [(1,)]


def test_commit_from_stale_version_fails_until_refresh(spark, tmp_path):
    first_writer, second_writer = (Warehouse(spark, str(tmp_path)) for _ in range(2))
    first_writer.commit(append(ITEMS, to_dataframe(spark, item(1))))
    with pytest.raises(ConcurrentCommitError):
        second_writer.commit(append(ITEMS, to_dataframe(spark, item(2))))
    second_writer.refresh()
    second_writer.commit(append(ITEMS, to_dataframe(spark, item(3))))
    assert collect_sorted_rows(second_writer.read(ITEMS), "item_id") == [(1,), (3,)]
    assert collect_sorted_rows(first_writer.read(ITEMS), "item_id") == [(1,)]


def test_empty_overwrite_clears_partition_including_export_rows(spark, warehouse_of):
    warehouse = warehouse_of(order(1), order(2, created_at=LONG_AGO))
    warehouse.commit(
        append(ORDERS, to_dataframe(spark, order(4), order(3, created_at=None)))
    )
    warehouse.commit(
        replace_partitions(
            ORDERS, to_dataframe(spark, order(9)).limit(0), [("2020-01",)]
        )
    )
    assert collect_sorted_rows(warehouse.read(ORDERS), "order_id", "order_month") == [
        (2, "2019-06"),
        (3, "unknown"),
    ]
    assert warehouse.highest_id(ORDERS) == 4


def test_paths_support_spaces_and_accented_characters(spark, tmp_path):
    exports_dir = tmp_path / "año fiscal"
    exports_dir.mkdir()
    warehouse = Warehouse(
        spark,
        str(tmp_path / "mi almacén"),
        exports=write_exports(exports_dir, [order(1)]),
    )
    warehouse.commit(append(ORDERS, to_dataframe(spark, order(2))))
    assert collect_sorted_rows(
        Warehouse(spark, warehouse.root).read(ORDERS), "order_id"
    ) == [(1,), (2,)]


def test_assigned_ids_are_unique_dense_and_independent_of_partitioning(spark):
    df = spark.range(5000)
    single_partition_rows, multi_partition_rows = (
        collect_sorted_rows(
            assign_ids(df.repartition(num_partitions), "new_id", 100, ["id"])
        )
        for num_partitions in (1, 7)
    )
    ids = {new_id for _, new_id in single_partition_rows}
    assert (
        single_partition_rows == multi_partition_rows
        and len(ids) == 5000
        and 100 < min(ids)
        and max(ids) < 6000
    )


def test_checkpoint_dir_comes_from_session_config(spark):
    assert get_checkpoint_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    assert get_checkpoint_folder(spark) in spark.sparkContext.getCheckpointDir()


def test_cluster_without_checkpoint_dir_raises_error():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
