"""Seller reports: birthdays, monthly rankings, growth, concentration and fulfilment.

The sales team's reports keep their Spanish column names: ``anio`` and ``mes`` are year and month,
``cantidad_ventas`` counts orders, ``cantidad_productos`` counts units and ``monto_total`` is revenue.
"""

import calendar
import itertools
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.logic import first_matching_label
from stallbook.functions.money import REVENUE, safe_divide, revenue
from stallbook.functions.times import hours_between, month_start
from stallbook.operators import hierarchy
from stallbook.operators.filters import (
    filter_completed,
    filter_created_in,
    filter_dated,
    filter_not_deleted,
    filter_paid_sales,
)
from stallbook.operators.keyed import top_k
from stallbook.operators.ordered import group_total, running_total, scan_groups

# Default parameters for the sales team's two recurring reports.
MOBILE_PHONES = "Celulares y Smartphones"
REPORT_YEAR = 2020
BIRTHDAY_SALES_MONTH = 1
BIRTHDAY_SALES_THRESHOLD = 1500
TOP_SELLERS = 5

SALES_MEASURES = ("cantidad_ventas", "cantidad_productos", "monto_total")
_MONTH_NAMES = "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre".split()


def _monthly_order_counts(
    orders: DataFrame, year: int, month: int
) -> tuple[DataFrame, str]:
    """Return a month's completed order counts per seller and the count column's name, e.g. ``ventas_enero_2020``."""
    count_col = f"ventas_{_MONTH_NAMES[month - 1]}_{year}"
    sales = filter_completed(filter_created_in(orders, year, month))
    return (
        sales.groupBy(F.col("seller_id").alias("customer_id")).agg(
            F.count("*").alias(count_col)
        ),
        count_col,
    )


def birthday_sellers(
    customers: DataFrame,
    orders: DataFrame,
    as_of: date | None = None,
    year: int = REPORT_YEAR,
    month: int = BIRTHDAY_SALES_MONTH,
    threshold: int = BIRTHDAY_SALES_THRESHOLD,
) -> DataFrame:
    """Return non-deleted sellers whose birthday falls on ``as_of`` (default today).

    Only sellers with more than ``threshold`` completed sales in the given month are included.
    """
    as_of = as_of or date.today()
    counts, count_col = _monthly_order_counts(orders, year, month)
    return (
        filter_not_deleted(customers)
        .filter(
            (F.month("birth_date") == as_of.month) & (F.day("birth_date") == as_of.day)
        )
        .join(counts.filter(F.col(count_col) > threshold), "customer_id")
        .select(
            "customer_id", "first_name", "last_name", "email", "birth_date", count_col
        )
        .orderBy(F.desc(count_col), "customer_id")
    )


def _next_leap_day(as_of: date) -> date:
    leap_days = (
        date(year, 2, 29)
        for year in itertools.count(as_of.year)
        if calendar.isleap(year)
    )
    return next(day for day in leap_days if day >= as_of)


def birthday_calendar(
    customers: DataFrame,
    orders: DataFrame,
    as_of: date,
    year: int = REPORT_YEAR,
    month: int = BIRTHDAY_SALES_MONTH,
    threshold: int = BIRTHDAY_SALES_THRESHOLD,
) -> DataFrame:
    """Return the next birthday of each non-deleted seller with sales in the month, ranked by sales within each date."""
    counts, count_col = _monthly_order_counts(orders, year, month)
    months_to_this_year = (as_of.year - F.year("birth_date")) * 12
    birthday_this_year = F.add_months("birth_date", months_to_this_year)
    next_birthday = (
        F.when(
            F.expr("month(birth_date) = 2 AND day(birth_date) = 29"),
            _next_leap_day(as_of),
        )
        .when(birthday_this_year >= as_of, birthday_this_year)
        .otherwise(F.add_months("birth_date", months_to_this_year + 12))
    )
    sellers = (
        filter_not_deleted(customers)
        .select("customer_id", "birth_date", next_birthday.alias("next_birthday"))
        .join(counts.withColumn("most_sales_first", -F.col(count_col)), "customer_id")
    )
    ranked = scan_groups(
        sellers,
        ["next_birthday"],
        ["most_sales_first", "customer_id"],
        place=running_total(F.lit(1)),
    )
    return ranked.select(
        "customer_id",
        "next_birthday",
        F.expr("year(next_birthday) - year(birth_date) AS turning_age"),
        count_col,
        (F.col(count_col) > threshold).alias("qualifies"),
        F.col("place").cast("int").alias("day_rank"),
    )


def filter_by_categories(
    sales: DataFrame, items: DataFrame, category_ids: DataFrame
) -> DataFrame:
    """Filter sales to non-deleted listings assigned directly to the given categories."""
    listings = filter_not_deleted(items).join(category_ids, "category_id", "left_semi")
    return sales.join(listings.select("item_id"), "item_id", "left_semi")


def sales_with_category(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return paid sales of non-deleted listings, enriched with the listing's ``category_id``."""
    return filter_paid_sales(orders).join(
        filter_not_deleted(items).select("item_id", "category_id"), "item_id"
    )


def monthly_totals(sales: DataFrame, *keys: str) -> DataFrame:
    """Aggregate orders, units and revenue by year, month, ``keys`` and the order's ``seller_id``."""
    return (
        filter_dated(sales)
        .groupBy(
            F.year("created_at").alias("anio"),
            F.month("created_at").alias("mes"),
            *keys,
            "seller_id",
        )
        .agg(*_sales_measures(revenue()))
    )


def _sales_measures(revenue_agg: Column) -> list[Column]:
    return [
        expr.alias(name)
        for expr, name in zip(
            (F.count("*"), F.sum("quantity"), revenue_agg), SALES_MEASURES
        )
    ]


def rank_monthly_sellers(
    totals: DataFrame, k: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` sellers per month and ``keys`` by revenue, then units. Null revenue ranks first."""
    order_by = [
        F.desc_nulls_first("monto_total"),
        F.desc("cantidad_productos"),
        "seller_id",
    ]
    return top_k(totals, ["anio", "mes", *keys], order_by, k)


def _join_seller_names(ranked: DataFrame, customers: DataFrame) -> DataFrame:
    """Join seller names after ranking, so that dropping a deleted seller doesn't promote another."""
    names = filter_not_deleted(customers).selectExpr(
        "customer_id AS seller_id",
        "first_name AS nombre_vendedor",
        "last_name AS apellido_vendedor",
    )
    return ranked.join(names, "seller_id")


def _monthly_totals_for_year(
    orders: DataFrame,
    items: DataFrame,
    category_ids: DataFrame,
    year: int,
    currency: str | None,
) -> DataFrame:
    if currency is not None:
        orders = orders.filter(F.col("currency") == currency)
    return monthly_totals(
        filter_by_categories(
            filter_paid_sales(filter_created_in(orders, year)), items, category_ids
        )
    )


def monthly_category_sales(
    orders: DataFrame,
    items: DataFrame,
    categories: DataFrame,
    category: str = MOBILE_PHONES,
    year: int = REPORT_YEAR,
    currency: str | None = None,
) -> DataFrame:
    """Return each seller's monthly totals in a category, excluding subcategories.

    Filters to ``currency`` if given; otherwise amounts are summed across currencies.
    """
    return _monthly_totals_for_year(
        orders, items, hierarchy.named(categories, category), year, currency
    )


def top_sellers_by_month(
    orders: DataFrame,
    items: DataFrame,
    categories: DataFrame,
    customers: DataFrame,
    category: str = MOBILE_PHONES,
    year: int = REPORT_YEAR,
    k: int = TOP_SELLERS,
) -> DataFrame:
    """Return names and totals for a category's top ``k`` sellers per month of ``year``, sorted by month and rank."""
    return _rank_sellers_with_names(
        monthly_category_sales(orders, items, categories, category, year), customers, k
    )


def top_sellers_from_extract(
    extract: DataFrame,
    items: DataFrame,
    categories: DataFrame,
    customers: DataFrame,
    category: str = MOBILE_PHONES,
    year: int = REPORT_YEAR,
    k: int = TOP_SELLERS,
) -> DataFrame:
    """Compute the ``top_sellers_by_month`` ranking from the paid sales extract."""
    sales = filter_by_categories(
        extract.filter(F.col("anio") == year),
        items,
        hierarchy.named(categories, category),
    )
    totals = sales.groupBy("anio", "mes", "seller_id").agg(
        *_sales_measures(F.sum("order_value").cast(REVENUE))
    )
    return _rank_sellers_with_names(totals, customers, k)


def _rank_sellers_with_names(
    totals: DataFrame, customers: DataFrame, k: int
) -> DataFrame:
    return (
        _join_seller_names(rank_monthly_sellers(totals, k), customers)
        .orderBy("mes", "ranking")
        .select("mes", "anio", "nombre_vendedor", "apellido_vendedor", *SALES_MEASURES)
    )


def top_sellers_with_subcategories(
    orders: DataFrame,
    items: DataFrame,
    categories: DataFrame,
    customers: DataFrame,
    currency: str,
    category: str = MOBILE_PHONES,
    year: int = REPORT_YEAR,
    k: int = TOP_SELLERS,
) -> DataFrame:
    """Return the top ``k`` sellers per month in one currency, across a category and its descendants."""
    ranked = rank_monthly_sellers(
        _monthly_totals_for_year(
            orders, items, hierarchy.subtree(categories, category), year, currency
        ),
        k,
    )
    return _join_seller_names(ranked, customers).select(
        "mes", "ranking", "seller_id", *SALES_MEASURES
    )


def top_sellers_every_category(
    orders: DataFrame, items: DataFrame, customers: DataFrame, k: int = TOP_SELLERS
) -> DataFrame:
    """Return the top ``k`` sellers per month, category and currency over the full order history."""
    keys = ("category_id", "currency")
    ranked = rank_monthly_sellers(
        monthly_totals(sales_with_category(orders, items), *keys), k, keys
    )
    ranking_cols = ("category_id", "anio", "mes", "currency", "ranking")
    return _join_seller_names(ranked, customers).select(
        *ranking_cols,
        "seller_id",
        "nombre_vendedor",
        "apellido_vendedor",
        *SALES_MEASURES,
    )


def monthly_growth(orders: DataFrame) -> DataFrame:
    """Compute monthly revenue, month-over-month growth and year-to-date revenue per seller and currency."""
    monthly_sales = (
        filter_dated(filter_paid_sales(orders))
        .groupBy(
            "seller_id", "currency", month_start("created_at").alias("sales_month")
        )
        .agg(F.count("*").alias("orders"), revenue().alias("revenue"))
    )
    # Window partitions hold one row per month, regardless of a seller's order volume.
    history_window = Window.partitionBy("seller_id", "currency").orderBy("sales_month")
    ytd_window = Window.partitionBy(
        "seller_id", "currency", F.year("sales_month")
    ).orderBy("sales_month")
    is_consecutive = F.lag("sales_month").over(history_window) == F.add_months(
        "sales_month", -1
    )
    return (
        monthly_sales.withColumn(
            "previous_revenue",
            F.when(is_consecutive, F.lag("revenue").over(history_window)),
        )
        .withColumn("growth_ratio", safe_divide("revenue", "previous_revenue"))
        .withColumn("year_to_date", F.sum("revenue").over(ytd_window))
    )


def revenue_concentration(orders: DataFrame) -> DataFrame:
    """Rank sellers per currency into ABC tiers: A covers the first 80% of revenue, B the next 15%, C the rest."""
    sellers = (
        filter_paid_sales(orders)
        .groupBy("currency", "seller_id")
        .agg(revenue().alias("revenue"))
        .filter("revenue > 0")
    )
    ranked = scan_groups(
        sellers.withColumn("most_revenue_first", -F.col("revenue")),
        ["currency"],
        ["most_revenue_first", "seller_id"],
        ranking=running_total(F.lit(1)),
        cumulative_revenue=running_total(F.col("revenue")),
        total=group_total(F.col("revenue")),
    )
    prior_sum_x100 = F.expr("(cumulative_revenue - revenue) * 100")
    tier = first_matching_label(
        {
            "A": prior_sum_x100 < F.col("total") * 80,
            "B": prior_sum_x100 < F.col("total") * 95,
        },
        "C",
    )
    return ranked.select(
        "currency",
        "seller_id",
        "revenue",
        "ranking",
        "cumulative_revenue",
        safe_divide("cumulative_revenue", "total").alias("cumulative_share"),
        tier.alias("tier"),
    )


def fulfilment_metrics(orders: DataFrame) -> DataFrame:
    """Compute each seller's cancellation and return counts, and exact median and p90 delivery times."""
    has_valid_delivery = F.expr("delivered_at >= created_at")
    counts = orders.groupBy("seller_id").agg(
        F.count("*").alias("orders"),
        F.expr("count_if(status = 'CANCELLED') AS cancelled"),
        F.expr("count_if(status = 'RETURNED') AS returned"),
        F.count_if(has_valid_delivery).alias("deliveries"),
        F.expr("count_if(delivered_at < created_at) AS delivered_before_created"),
    )
    deliveries = orders.filter(has_valid_delivery).select(
        "seller_id",
        "order_id",
        hours_between("created_at", "delivered_at").alias("hours"),
    )
    counters = {"place": running_total(F.lit(1)), "size": group_total(F.lit(1))}
    ranked = scan_groups(
        deliveries, ["seller_id"], ["hours", "order_id"], rescan=True, **counters
    )
    percentiles = ranked.groupBy("seller_id").agg(
        F.expr("min(hours) FILTER (WHERE place * 2 >= size) AS median_hours"),
        F.expr("min(hours) FILTER (WHERE place * 10 >= size * 9) AS p90_hours"),
    )
    return counts.join(percentiles, "seller_id", "left").select(
        *counts.columns[:-1], "median_hours", "p90_hours", "delivered_before_created"
    )
