"""Validated loads and data quality checks for stored tables and incoming feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.jobs.load import VIOLATIONS, load_report, load_tables
from stallbook.model.rules import (
    PRIMARY_CONTACT_KEYS,
    RULES,
    After,
    AtLeast,
    CheckConstraint,
    Matches,
    OneOf,
    Unique,
    get_rules,
)
from stallbook.model.tables import (
    FEEDS,
    FIELD_UPDATES,
    ITEM_REPORTS,
    ITEMS,
    ORDERS,
    PURCHASE_REQUESTS,
    STORED_TABLES,
)
from stallbook.operators import updates, validation
from stallbook.operators.keyed import union_all
from stallbook.plans.context import open_warehouse, read_table
from stallbook.sources.warehouse import read_tables, replace


def _read_stored_tables(spark: SparkSession, data_dir: str) -> validation.Tables:
    return dict(zip(STORED_TABLES, read_tables(spark, data_dir, *STORED_TABLES)))


def _run_checks(
    spark: SparkSession, data_dir: str, *kinds: type[CheckConstraint]
) -> DataFrame:
    return union_all(
        validation.find_check_violations(
            read_table(spark, data_dir, table), table, checks
        )
        for table in STORED_TABLES
        if (checks := get_rules(table, *kinds))
    )


def load_marketplace(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the seven tables from raw data, quarantine invalid rows, and return the outcome counts per table."""
    warehouse = open_warehouse(spark, None, warehouse_dir)
    load_tables(warehouse, _read_stored_tables(spark, data_dir))
    return load_report(warehouse)


def constraint_scorecard(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store all violations of named rules and return one row per rule with its violation count."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    tables = _read_stored_tables(spark, data_dir)
    warehouse.commit(replace(VIOLATIONS, validation.violations(tables)))
    return validation.build_scorecard(tables, warehouse.read(VIOLATIONS))


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchase requests and listing reports with nulls in columns that their target table requires."""
    # A purchase takes its price and currency from the listing.
    targets = {
        PURCHASE_REQUESTS: (ORDERS, {"unit_price", "currency"}),
        ITEM_REPORTS: (ITEMS, set()),
    }
    violation_dfs = []
    for feed, (table, derived_columns) in targets.items():
        source_columns = set(feed.columns) - derived_columns
        required_columns = [
            field.name
            for field in table.fields
            if field.required and field.name in source_columns
        ]
        violation_dfs.append(
            validation.find_missing_values(
                read_table(spark, data_dir, feed), feed, required_columns
            )
        )
    return union_all(violation_dfs)


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored strings that exceed their column's maximum length."""
    return union_all(
        validation.find_length_violations(rows, table)
        for table, rows in _read_stored_tables(spark, data_dir).items()
    )


def check_numeric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each quantity and amount in the update feed, returning the number or the reason parsing failed."""
    return updates.numeric_verdicts(read_table(spark, data_dir, FIELD_UPDATES))


def check_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed national ids, emails, zip codes and phone numbers."""
    return _run_checks(spark, data_dir, Matches)


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find genders, phone types, statuses and payment methods that are not among the allowed values."""
    return _run_checks(spark, data_dir, OneOf)


def check_ranges_and_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find numbers below their lower bound, and listings whose end date is not after their publication date."""
    return _run_checks(spark, data_dir, AtLeast, After).drop("bad_value")


def check_repeated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate message ids within each feed."""
    first_received_at = F.min("received_at").alias("received_at")
    return union_all(
        validation.find_duplicate_ids(
            read_table(spark, data_dir, feed), feed, first_received_at
        )
        for feed in FEEDS
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows with a duplicate business key, along with the id of the first row in each group."""
    unique_rules = [
        rule
        for rule in RULES
        if isinstance(rule, Unique) and rule not in PRIMARY_CONTACT_KEYS
    ]
    return validation.duplicates(_read_stored_tables(spark, data_dir), unique_rules)


def check_single_primary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with more than one non-deleted primary address or phone."""
    return union_all(
        validation.find_duplicate_keys(
            read_table(spark, data_dir, rule.table), rule
        ).selectExpr(
            f"'{rule.name}' AS rule",
            "customer_id",
            "group_size AS primary_rows",
            "first_row_id",
            "last_row_id",
        )
        for rule in PRIMARY_CONTACT_KEYS
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows that reference a nonexistent customer, listing or category."""
    tables = _read_stored_tables(spark, data_dir)
    return validation.find_orphans(tables, tables)
