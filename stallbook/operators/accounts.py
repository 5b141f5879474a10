"""Deduplicate customers by merging accounts that share a national id into a single surviving account.

``duplicates`` is always the output of ``duplicate_accounts``. Records are selected with aggregates or group limits, so
a skewed key (a national id with many accounts, or a user with many contacts) never sends all its rows to one task.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.logic import any_true
from stallbook.functions.text import matches
from stallbook.functions.times import timestamp_literal
from stallbook.model.rules import DNI_PATTERN, LIVE_PRIMARY
from stallbook.model.schema import Table
from stallbook.model.tables import ADDRESSES, ITEMS, ORDERS, PHONES
from stallbook.operators.keyed import join_summary, top_k, union_all

IS_MERGED_AWAY = "customer_id <> survivor_id"


def duplicate_accounts(customers: DataFrame) -> DataFrame:
    """Map each account that shares a well-formed national id to the ``survivor_id`` of its group.

    The survivor is the non-deleted account with the lowest id, or the lowest id if all are deleted. It maps to itself.
    """
    with_valid_dni = customers.filter(matches(F.col("dni"), DNI_PATTERN))
    survivor = F.min_by(
        "customer_id", F.struct(F.isnotnull("deleted_at"), "customer_id")
    )
    groups = with_valid_dni.groupBy("dni").agg(
        survivor.alias("survivor_id"), F.count("*").alias("accounts")
    )
    return join_summary(
        with_valid_dni, groups.filter("accounts > 1"), "dni", "inner"
    ).select("customer_id", "survivor_id")


def reassign_to_survivors(
    df: DataFrame,
    duplicates: DataFrame,
    foreign_keys: Sequence[str],
    run_time: datetime,
) -> DataFrame:
    """Remap ``foreign_keys`` from merged accounts to survivors. Return only the changed rows, with a new ``updated_at``."""
    id_mapping = duplicates.filter(IS_MERGED_AWAY)
    new_columns = {column: f"new_{column}" for column in foreign_keys}
    joined = df
    for column, new_column in new_columns.items():
        joined = joined.join(id_mapping.toDF(column, new_column), column, "left")
    return (
        joined.filter(F.coalesce(*new_columns.values()).isNotNull())
        .withColumns(
            {
                column: F.coalesce(new_column, column)
                for column, new_column in new_columns.items()
            }
        )
        .withColumn("updated_at", timestamp_literal(run_time))
        .select(df.columns)
    )


def merge_contacts(
    contacts: DataFrame, table: Table, duplicates: DataFrame, run_time: datetime
) -> DataFrame:
    """Return all addresses or phones, with those of merged accounts reassigned to their survivors.

    Each survivor keeps one row per phone number and at most one non-deleted primary contact. Both selections prefer
    non-deleted rows, then primary rows, then the survivor's own rows, then the lowest id.
    """
    preference = F.struct(
        F.isnotnull("deleted_at"),
        ~any_true(F.col("is_primary")),
        F.expr(IS_MERGED_AWAY),
        table.key,
    )
    candidates = contacts.join(duplicates, "customer_id").withColumn(
        "preference", preference
    )
    if table is PHONES:
        candidates = top_k(
            candidates, ["survivor_id", "phone_number"], ["preference"], 1
        )
    primary_id = F.min_by(table.key, "preference").alias("primary_id")
    primaries = candidates.filter(LIVE_PRIMARY).groupBy("survivor_id").agg(primary_id)
    is_demoted = F.expr(f"{LIVE_PRIMARY} AND {table.key} <> primary_id")
    merged = join_summary(candidates, primaries, "survivor_id").withColumns(
        {
            "customer_id": F.col("survivor_id"),
            "is_primary": F.when(is_demoted, False).otherwise(F.col("is_primary")),
            "updated_at": F.when(
                is_demoted | F.expr(IS_MERGED_AWAY), timestamp_literal(run_time)
            ).otherwise(F.col("updated_at")),
        }
    )
    unaffected = contacts.join(duplicates, "customer_id", "left_anti")
    return union_all(df.select(table.columns) for df in (unaffected, merged))


def add_account_summary(
    users: DataFrame, tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Add contact, listing, purchase and sale counts and primary contact ids. Expects one row per user."""

    def make_entry(
        kind: str, customer_column: str, primary_id_expr: str = "bigint(NULL)"
    ) -> Column:
        return F.expr(
            f"named_struct('kind', '{kind}', 'customer_id', {customer_column}, 'primary_id', {primary_id_expr})"
        )

    entries_by_table = {
        ADDRESSES: [
            make_entry(
                "addresses", "customer_id", f"IF({LIVE_PRIMARY}, address_id, NULL)"
            )
        ],
        PHONES: [
            make_entry("phones", "customer_id", f"IF({LIVE_PRIMARY}, phone_id, NULL)")
        ],
        ITEMS: [make_entry("items", "seller_id")],
        ORDERS: [make_entry("purchases", "buyer_id"), make_entry("sales", "seller_id")],
    }
    kinds = ["addresses", "phones", "items", "purchases", "sales"]
    totals = (
        union_all(
            tables[table].select(F.inline(F.array(*entries)))
            for table, entries in entries_by_table.items()
        )
        .join(users, "customer_id", "left_semi")
        .groupBy("customer_id")
        .agg(
            *(F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds),
            F.expr(
                "min(primary_id) FILTER (WHERE kind = 'addresses') AS primary_address_id"
            ),
            F.expr(
                "min(primary_id) FILTER (WHERE kind = 'phones') AS primary_phone_id"
            ),
        )
    )
    return users.join(totals, "customer_id", "left").fillna(0, kinds)
