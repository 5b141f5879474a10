"""Default run dates and warehouse helpers shared by the named queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from stallbook.model.schema import Table
from stallbook.sources.scratch import new_scratch_path
from stallbook.sources.warehouse import Warehouse, is_warehouse, read_tables

# By default, the queries reproduce the close for the week of 15 September 2025. The jobs and the
# CLI default to the current date and time instead.
HISTORY_START = date(2025, 9, 1)
HISTORY_END = date(2025, 9, 14)
WEEK_START = date(2025, 9, 15)
MIDWEEK = date(2025, 9, 18)
WEEK_END = date(2025, 9, 21)
EARLY_RUN_TIME = datetime(2025, 9, 21, 12)
RUN_DATE = date(2025, 9, 22)
RUN_TIME = datetime(2025, 9, 22)


def open_warehouse(
    spark: SparkSession, data_dir: str | None, warehouse_dir: str | None
) -> Warehouse:
    """Open the target warehouse. A new warehouse is seeded from ``data_dir``, or starts empty if that is None."""
    root = warehouse_dir or new_scratch_path(spark, "warehouse")
    if data_dir and is_warehouse(spark, data_dir) and not is_warehouse(spark, root):
        raise ValueError(
            f"A new warehouse starts from raw tables. To write to {data_dir}, pass it as warehouse_dir."
        )
    return Warehouse(spark, root, exports=data_dir)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a single table from ``data_dir``."""
    return read_tables(spark, data_dir, table)[0]
