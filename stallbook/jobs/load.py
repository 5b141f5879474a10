"""Jobs that load raw rows into the warehouse, with or without constraint validation."""

from pyspark.sql import DataFrame

from stallbook.jobs.extracts import paid_sales_after_insert
from stallbook.model.rules import get_parent_tables
from stallbook.model.schema import Table, fields
from stallbook.model.tables import (
    ADDRESSES,
    CATEGORIES,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PHONES,
    SNAPSHOTS,
    STORED_TABLES,
)
from stallbook.operators.keyed import bloom_prefilter, union_all
from stallbook.operators.validation import Tables, find_key_conflicts, validate_batch
from stallbook.sources.scratch import run_in_parallel, materialize
from stallbook.sources.warehouse import Warehouse, Write, append, replace

# Foreign key dependency order: each table is loaded after the tables it references.
LOAD_STAGES = ((CUSTOMERS, CATEGORIES), (ADDRESSES, PHONES, ITEMS), (ORDERS, SNAPSHOTS))

REJECTED_ROWS = {
    table: Table(
        f"rejected_{table.name}",
        (*table.fields, *fields(reason="string", rule="string")),
    )
    for table in STORED_TABLES
}
VIOLATIONS = Table(
    "rule_violation", fields(row_id="bigint", table_name="string", rule="string")
)


def load_tables(warehouse: Warehouse, raw_tables: Tables) -> None:
    """Validate the raw rows and append the valid ones, creating any missing tables.

    Rows whose id already exists are skipped, so reruns are idempotent. All other rejected rows,
    including children of rejected parent rows, overwrite ``rejected_<table>``.
    """
    existing_tables = {table: warehouse.read(table) for table in STORED_TABLES}
    batches = {
        table: raw_tables[table].join(df.select(table.key), table.key, "left_anti")
        for table, df in existing_tables.items()
    }
    conflicts = run_in_parallel(
        warehouse.spark,
        lambda table: find_key_conflicts(batches[table], existing_tables[table], table),
        STORED_TABLES,
    )
    conflicts_by_table = dict(zip(STORED_TABLES, conflicts))

    def build_validated_writes(table: Table) -> list[Write]:
        parents = {
            parent: warehouse.read(parent) for parent in get_parent_tables(table)
        }
        validated_df = materialize(
            validate_batch(batches[table], table, conflicts_by_table[table], parents)
        )
        valid_df = validated_df.filter("reason IS NULL")
        rejected_df = validated_df.filter("reason IS NOT NULL")
        derived_writes = (
            paid_sales_after_insert(warehouse, valid_df) if table is ORDERS else []
        )
        return [
            append(table, valid_df),
            replace(REJECTED_ROWS[table], rejected_df),
            *derived_writes,
        ]

    for stage in LOAD_STAGES:
        warehouse.commit(
            *(
                write
                for writes in run_in_parallel(
                    warehouse.spark, build_validated_writes, stage
                )
                for write in writes
            )
        )


def load_unchecked(warehouse: Warehouse, raw_tables: Tables) -> None:
    """Append rows without validation, in one commit with the derived paid sales. Input ids must be unique.

    Rows whose id already exists are skipped, so reruns are idempotent.
    """
    writes = []
    for table, df in raw_tables.items():
        existing_ids_df = bloom_prefilter(
            warehouse.read(table).select(table.key), df, table.key
        )
        new_df = df.join(existing_ids_df, table.key, "left_anti")
        writes += [
            append(table, new_df),
            *(paid_sales_after_insert(warehouse, new_df) if table is ORDERS else []),
        ]
    warehouse.commit(*writes)


def load_report(warehouse: Warehouse) -> DataFrame:
    """Return each table's stored row count and the last load's rejected row counts by reason."""
    counts = []
    for table in STORED_TABLES:
        df = union_all([warehouse.read(table), warehouse.read(REJECTED_ROWS[table])])
        counts.append(
            df.selectExpr(
                f"'{table.name}' AS table_name",
                "count(*) AS rows_read",
                "count_if(reason IS NULL) AS rows_loaded",
                *(
                    f"count_if(reason = '{reason}') AS failed_{reason}"
                    for reason in ("check", "unique", "reference")
                ),
            )
        )
    return union_all(counts)
