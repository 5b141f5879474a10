"""Customer registration and reporting queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.times import timestamp_literal
from stallbook.jobs import signups as signup_jobs
from stallbook.jobs.accounts import MERGED_ACCOUNTS, merge_duplicate_accounts
from stallbook.jobs.bookkeeping import get_log_entries
from stallbook.model.tables import ADDRESSES, CUSTOMERS, ITEMS, ORDERS, PHONES, SIGNUPS
from stallbook.operators import accounts, customers, signups
from stallbook.plans.context import RUN_TIME, open_warehouse, read_table
from stallbook.sources.scratch import materialize_for_join
from stallbook.sources.warehouse import read_tables


def register_signups(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Create customers and their contacts from signup forms, and return the outcome of each signup."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    signup_forms = read_table(spark, data_dir, SIGNUPS)
    signup_jobs.register_signups(warehouse, signup_forms, run_time)
    decisions = get_log_entries(warehouse, signup_jobs.SIGNUP_DECISIONS, signup_forms)
    contact_exprs = (
        f"IF(outcome = 'accepted', {name}, NULL) AS {name}"
        for name in ("email", "addresses", "phones")
    )
    return decisions.selectExpr("signup_id", "outcome", "customer_id", *contact_exprs)


def merge_duplicate_customers(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Merge accounts that share a national id, and return a summary of each surviving account."""
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    merge_duplicate_accounts(warehouse, run_time)
    merged = warehouse.read(MERGED_ACCOUNTS).filter(
        F.col("merged_at") == timestamp_literal(run_time)
    )
    survivors = materialize_for_join(
        merged.groupBy("survivor_id").count().toDF("customer_id", "accounts_removed")
    )
    return accounts.add_account_summary(
        survivors,
        {table: warehouse.read(table) for table in (ADDRESSES, PHONES, ITEMS, ORDERS)},
    )


def unpack_signup_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode signup addresses and phones into rows, indicating where the primary flag was defaulted."""
    return signups.unpack_contacts(read_table(spark, data_dir, SIGNUPS))


def customer_contact_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per non-deleted customer with their email, primary address and primary phone."""
    return customers.contact_cards(
        *read_tables(spark, data_dir, CUSTOMERS, ADDRESSES, PHONES)
    )


def customer_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each customer as a buyer, a seller, both or neither, with their order and listing counts."""
    return customers.classify_roles(
        *read_tables(spark, data_dir, CUSTOMERS, ITEMS, ORDERS)
    )


def sales_by_buyer_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate paid sales by year, currency and buyer region."""
    return customers.sales_by_region(*read_tables(spark, data_dir, ORDERS, ADDRESSES))


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each monthly cohort of new buyers in each subsequent month."""
    return customers.cohort_retention(read_table(spark, data_dir, ORDERS))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose shared identifiers suggest a common owner, and report the purchases between them."""
    return customers.linked_accounts(
        *read_tables(spark, data_dir, CUSTOMERS, PHONES, ORDERS)
    )


def reciprocal_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customers who buy from each other, which bypasses the self-purchase restriction."""
    return customers.reciprocal_trades(read_table(spark, data_dir, ORDERS))


def trade_network_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute the PageRank of each customer in the buyer-seller graph."""
    return customers.trade_network_rank(
        read_table(spark, data_dir, ORDERS), damping, iterations
    )
