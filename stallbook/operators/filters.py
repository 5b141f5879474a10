"""Common row filters for reports. All of them are pushed down to the Parquet scan."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.times import timestamp_literal


def filter_not_deleted(rows: DataFrame) -> DataFrame:
    """Return rows that are not soft-deleted."""
    return rows.filter("deleted_at IS NULL")


def filter_dated(rows: DataFrame) -> DataFrame:
    """Return rows with a non-null ``created_at``."""
    return rows.filter("created_at IS NOT NULL")


def filter_completed(orders: DataFrame) -> DataFrame:
    """Return completed orders, regardless of payment status."""
    return orders.filter("status = 'COMPLETED'")


def filter_paid_sales(orders: DataFrame) -> DataFrame:
    """Return orders that are both completed and paid."""
    return filter_completed(orders).filter("payment_status = 'PAID'")


def created_before(rows: DataFrame, day: date) -> DataFrame:
    """Return rows created before the start of ``day``."""
    return rows.filter(F.col("created_at") < timestamp_literal(day))


def created_since(rows: DataFrame, day: date) -> DataFrame:
    """Return rows created on or after ``day``."""
    return rows.filter(F.col("created_at") >= timestamp_literal(day))


def filter_created_in(
    orders: DataFrame, year: int, month: int | None = None
) -> DataFrame:
    """Return orders created in the given calendar year or month.

    Unlike ``year(created_at)``, a range predicate allows data skipping with Parquet statistics. If the
    table is partitioned by month, partition pruning also skips the files of other months.
    """
    first_month, last_month = (month, month) if month else (1, 12)
    if "order_month" in orders.columns:
        orders = orders.filter(
            F.col("order_month").between(
                f"{year:04d}-{first_month:02d}", f"{year:04d}-{last_month:02d}"
            )
        )
    return created_before(
        created_since(orders, date(year, first_month, 1)),
        date(year + last_month // 12, last_month % 12 + 1, 1),
    )
