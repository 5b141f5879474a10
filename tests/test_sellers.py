"""Tests for the birthday report, monthly seller ranking and category sales."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from stallbook.operators import sellers
from stallbook.plans.sellers import (
    birthday_sellers,
    monthly_category_sales,
    top_sellers_by_month,
)
from tests.builders import LONG_AGO, category, customer, to_dataframe, item, order
from tests.comparison import collect_sorted_rows


def test_birthday_report_requires_order_count_strictly_above_threshold(spark, tables):
    seller_ids = [1] * 1500 + [2] * 1501 + [3] * 1502
    data_dir = tables(
        *(customer(customer_id) for customer_id in range(1, 5)),
        *(
            order(order_id, seller_id=seller_id, payment_status="PENDING")
            for order_id, seller_id in enumerate(seller_ids)
        ),
        order(9000, seller_id=4, quantity=2000),
    )
    report = birthday_sellers(spark, data_dir).collect()
    assert [(row.customer_id, row.ventas_enero_2020) for row in report] == [
        (3, 1502),
        (2, 1501),
    ]


@pytest.mark.parametrize(
    ("as_of", "listed"),
    [(date(2023, 2, 28), 0), (date(2023, 3, 1), 0), (date(2024, 2, 29), 1)],
)
def test_leap_day_birthday_matches_only_on_leap_days(spark, as_of, listed):
    customers = to_dataframe(spark, customer(1, birth_date=date(1992, 2, 29)))
    assert (
        sellers.birthday_sellers(
            customers, to_dataframe(spark, order(1)), as_of, threshold=0
        ).count()
        == listed
    )


def test_birthday_report_defaults_to_today_and_names_column_after_sales_month(spark):
    customers = to_dataframe(
        spark, customer(1, birth_date=date.today().replace(year=1992))
    )
    orders = to_dataframe(
        spark,
        order(1, created_at=datetime(2021, 12, 31, 23, 59, 59, 999_999)),
        order(2, created_at=datetime(2022, 1, 1)),
        order(3, created_at=None),
    )
    report = sellers.birthday_sellers(
        customers, orders, year=2021, month=12, threshold=0
    )
    assert collect_sorted_rows(report, "ventas_diciembre_2021") == [(1,)]


def test_ranking_sorts_null_revenue_first_and_filters_deleted_sellers_after_ranking(
    spark, tables
):
    data_dir = tables(
        *(
            customer(customer_id, deleted_at=LONG_AGO if customer_id == 2 else None)
            for customer_id in range(1, 7)
        ),
        category(1),
        item(1),
        order(1, seller_id=1, unit_price=1),
        order(2, seller_id=2, unit_price=100),
        order(3, seller_id=4, unit_price=30, quantity=2),
        order(4, seller_id=3, unit_price=30, quantity=2),
        order(5, seller_id=5, unit_price=20, quantity=3),
        order(6, seller_id=6, discount=None),
        order(7, seller_id=1, created_at=datetime(2020, 2, 1)),
    )
    ranking = [
        (row.mes, row.nombre_vendedor)
        for row in top_sellers_by_month(spark, data_dir).collect()
    ]
    assert ranking == [
        (1, "First6"),
        (1, "First5"),
        (1, "First3"),
        (1, "First4"),
        (2, "First1"),
    ]


def test_category_sales_exclude_subcategories_and_deleted_listings(spark, tables):
    data_dir = tables(
        category(1, is_active=False),
        category(2, parent_id=1),
        item(1),
        item(2, category_id=2),
        item(3, deleted_at=LONG_AGO),
        order(1, quantity=2, shipping_cost=1, taxes=2, discount=30),
        order(2, currency="USD"),
        order(3, item_id=2),
        order(4, item_id=3),
    )
    assert collect_sorted_rows(monthly_category_sales(spark, data_dir)) == [
        (2020, 1, 1, 2, 3, Decimal(3))
    ]
    assert collect_sorted_rows(
        monthly_category_sales(spark, data_dir, currency="ARS"), "monto_total"
    ) == [(Decimal(-7),)]
    assert collect_sorted_rows(
        monthly_category_sales(spark, data_dir, category="C2"), "cantidad_ventas"
    ) == [(1,)]
