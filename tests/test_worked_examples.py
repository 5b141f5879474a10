"""Report query tests with hand-computed results, covering ties, nulls and boundary values."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from stallbook.plans.catalog import QUERIES
from tests.builders import (
    JANUARY,
    LONG_AGO,
    address,
    category,
    customer,
    deletion,
    signup_payload,
    item,
    minute,
    order,
    phone,
    report,
    request,
    signup,
    snapshot,
    update,
)
from tests.comparison import collect_sorted_rows

CUSTOMERS = (customer(1), customer(2), customer(3))
ONE_SECOND = timedelta(seconds=1)


def september_date(day: int) -> date:
    return date(2025, 9, day)


@pytest.fixture
def answer(spark, tables):
    """Return a function that runs a query on the given rows and collects the selected columns as sorted rows."""
    return lambda query_name, columns, *rows: collect_sorted_rows(
        QUERIES[query_name](spark, tables(*rows)), *columns.split()
    )


def test_birthday_calendar_handles_today_yesterday_and_leap_day(answer):
    customers = [
        *CUSTOMERS,
        customer(4, birth_date=date(2000, 2, 29)),
        customer(5, birth_date=date(1990, 9, 21)),
    ]
    orders = [
        order(order_id, seller_id=seller_id)
        for order_id, seller_id in enumerate([1, 2, 3, 3, 4, 5])
    ]
    rows = [*customers, *orders, order(9, seller_id=2, created_at=datetime(2020, 2, 1))]
    assert answer(
        "seller_birthday_calendar",
        "customer_id next_birthday turning_age day_rank",
        *rows
    ) == [
        (1, september_date(22), 35, 2),
        (2, september_date(22), 35, 3),
        (3, september_date(22), 35, 1),
        (4, date(2028, 2, 29), 28, 1),
        (5, date(2026, 9, 21), 36, 1),
    ]


def test_top_sellers_counts_cyclic_subcategories_once_and_skips_deleted_seller_rank(
    answer,
):
    catalog_rows = [
        category(1, 2),
        category(2, 1),
        category(3),
        item(1, category_id=2),
        item(2, category_id=3),
    ]
    orders = [
        order(1),
        order(2, seller_id=4, quantity=2),
        order(3, currency="USD"),
        order(4, item_id=2),
    ]
    rows = [*CUSTOMERS, customer(4, deleted_at=LONG_AGO), *catalog_rows, *orders]
    assert answer(
        "top_sellers_with_subcategories", "ranking seller_id monto_total", *rows
    ) == [(2, 1, 10)]


def test_top_sellers_ranks_null_revenue_first_and_breaks_ties_by_units(answer):
    orders = [
        order(1),
        order(2, seller_id=2, quantity=2, unit_price=5),
        order(3, seller_id=3, taxes=None),
    ]
    rows = [*CUSTOMERS, item(1, category_id=77), *orders, order(4, currency="ars")]
    assert answer(
        "top_sellers_every_category", "currency ranking seller_id monto_total", *rows
    ) == [
        ("ARS", 1, 3, None),
        ("ARS", 2, 2, 10),
        ("ARS", 3, 1, 10),
        ("ars", 1, 1, 10),
    ]


def test_monthly_growth_spans_year_boundary_but_not_missing_month(answer):
    december = datetime(2019, 12, 31)
    march = datetime(2020, 3, 1)
    orders = [
        order(1, created_at=december),
        order(2, quantity=3),
        order(3, created_at=march),
    ]
    assert answer(
        "seller_monthly_growth", "sales_month growth_ratio year_to_date", *orders
    ) == [
        (date(2019, 12, 1), None, 10),
        (date(2020, 1, 1), 3, 30),
        (date(2020, 3, 1), None, 40),
    ]


def test_revenue_tiers_change_at_exactly_80_and_95_percent(answer):
    orders = [
        order(seller_id, seller_id=seller_id, unit_price=price)
        for seller_id, price in enumerate([80, 15, 5, 0])
    ]
    assert answer(
        "seller_revenue_concentration", "seller_id tier cumulative_share", *orders
    ) == [
        (0, "A", 0.8),
        (1, "B", 0.95),
        (2, "C", 1),
    ]


def test_delivery_percentiles_are_not_interpolated(answer):
    delivered_orders = [
        order(20 + hours, delivered_at=JANUARY + timedelta(hours=hours))
        for hours in (0, 1, 3, 9, -1)
    ]
    columns = (
        "orders cancelled deliveries median_hours p90_hours delivered_before_created"
    )
    assert answer(
        "seller_fulfilment",
        columns,
        *delivered_orders,
        order(9, seller_id=2, status="CANCELLED")
    ) == [
        (1, 1, 0, None, None, 0),
        (5, 0, 4, 1, 9, 1),
    ]


def test_lost_demand_counts_insufficient_stock_and_excludes_inactive_listings(answer):
    requests = [
        request(1, quantity=6),
        request(2, quantity=5),
        request(3, buyer_id=None),
        request(4, item_id=2),
    ]
    columns = "item_id units_sold lost_requests lost_units lost_buyers first_lost_at sold_out_at"
    rows = [*CUSTOMERS, item(1), item(2, status="INACTIVE"), *requests, requests[0]]
    assert answer("lost_demand", columns, *rows) == [
        (1, 5, 2, 7, 1, minute(1), minute(2))
    ]


def test_restock_is_applied_before_request_with_same_timestamp(answer):
    rows = [
        request(1),
        report(2, price=12),
        request(2, quantity=5),
        report(3, stock_quantity=-1),
        request(4),
    ]
    assert answer(
        "purchases_with_restocks", "request_id outcome unit_price stock_after", *rows
    ) == [
        (1, "item_not_found", None, None),
        (2, "accepted", 12, 0),
        (4, "item_not_active", None, 0),
    ]


SNAPSHOT_HISTORY = (
    snapshot(1, 1, september_date(1)),
    snapshot(2, 1, september_date(3)),
    snapshot(3, 1, september_date(4), price=0, status="SOLD"),
    snapshot(4, 1, september_date(5)),
    snapshot(5, 1, september_date(9), currency="USD"),
)


def test_state_periods_span_missing_days_and_restart_when_state_recurs(answer):
    assert answer(
        "item_state_periods",
        "valid_from valid_to last_seen snapshots",
        *SNAPSHOT_HISTORY
    ) == [
        (september_date(1), september_date(4), september_date(3), 2),
        (september_date(4), september_date(5), september_date(4), 1),
        (september_date(5), september_date(9), september_date(5), 1),
        (september_date(9), None, september_date(9), 1),
    ]


def test_price_ratio_requires_same_currency_and_positive_previous_price(answer):
    assert answer(
        "item_price_changes",
        "snapshot_date previous_date price_ratio",
        *SNAPSHOT_HISTORY
    ) == [
        (september_date(4), september_date(3), 0),
        (september_date(5), september_date(4), None),
        (september_date(9), september_date(5), None),
    ]


def test_status_transitions_require_consecutive_days(answer):
    unchanged_snapshots = [
        snapshot(6, 2, september_date(3)),
        snapshot(7, 2, september_date(4)),
    ]
    assert answer(
        "item_status_transitions",
        "snapshot_date from_status to_status share",
        *SNAPSHOT_HISTORY,
        *unchanged_snapshots
    ) == [
        (september_date(4), "ACTIVE", "ACTIVE", 0.5),
        (september_date(4), "ACTIVE", "SOLD", 0.5),
        (september_date(5), "SOLD", "ACTIVE", 1),
    ]


def test_snapshot_gaps_start_on_item_creation_date(answer):
    listings = [
        item(1, created_at=datetime(2025, 9, 2, 23)),
        item(2, created_at=None),
        item(3, created_at=minute(0)),
    ]
    assert answer(
        "snapshot_gaps", "item_id gap_start missing_days", *SNAPSHOT_HISTORY, *listings
    ) == [
        (1, september_date(2), 1),
        (1, september_date(6), 3),
        (1, september_date(10), 5),
        (2, september_date(1), 14),
    ]


def test_drift_uses_latest_snapshot_and_null_safe_status_comparison(answer):
    rows = [*SNAPSHOT_HISTORY, item(1, currency="USD"), item(2, status=None), item(3)]
    rows += [snapshot(6, 2, september_date(1)), snapshot(7, 4, september_date(1))]
    assert answer("snapshot_drift", "item_id drift", *rows) == [
        (2, "changed"),
        (3, "never_snapshotted"),
        (4, "unknown_item"),
    ]


def test_price_index_is_geometric_mean_excluding_zero_prices_and_currency_mismatches(
    answer,
):
    rows = [
        *SNAPSHOT_HISTORY,
        item(1),
        item(2),
        snapshot(6, 2, september_date(1)),
        snapshot(7, 2, september_date(3), price=40),
    ]
    assert answer(
        "category_price_index", "snapshot_date items dearer price_index", *rows
    ) == [
        (september_date(1), 2, 0, 100),
        (september_date(3), 2, 1, pytest.approx(200)),
        (september_date(5), 1, 0, 100),
    ]


def test_latest_report_breaks_ties_by_highest_id_and_preserves_nulls(answer):
    tied_report = report(2, reported_at=minute(1), price=None)
    rows = [
        report(1),
        tied_report,
        tied_report,
        report(3, reported_at=minute(0)),
        report(4, item_id=None),
    ]
    assert answer("latest_item_reports", "report_id price reports", *rows) == [
        (2, None, 3)
    ]


def test_title_matching_ignores_case_and_whitespace_but_not_accents(answer):
    titles = ["Móvil  rojo", " MÓVIL\trojo\n", "Movil rojo", " ", ""]
    listings = [
        item(item_id, title=title, stock_quantity=None)
        for item_id, title in enumerate(titles)
    ]
    rows = [*listings, item(9, title="Móvil rojo", seller_id=2)]
    assert answer("duplicate_listings", "item_id first_item_id group_stock", *rows) == [
        (0, 0, None),
        (1, 0, None),
    ]


def test_listing_ending_today_or_with_null_stock_is_sellable(answer):
    categories = [
        category(1, is_active=None),
        category(2, is_active=False),
        category(3, 2),
        category(4, 4),
    ]
    listings = [
        item(1, end_date=september_date(22), stock_quantity=None),
        item(2, end_date=september_date(21), stock_quantity=0, category_id=3),
        item(3, seller_id=9, category_id=4, deleted_at=LONG_AGO),
    ]
    assert answer(
        "unsellable_active_items", "item_id reason", *CUSTOMERS, *categories, *listings
    ) == [
        *((2, reason) for reason in ("category_hidden", "expired", "no_stock")),
        *((3, reason) for reason in ("category_hidden", "deleted", "seller_gone")),
    ]


def test_stock_cover_uses_exact_28_day_window(answer):
    window_start = datetime(2025, 8, 18)
    orders = [
        order(1, created_at=window_start, quantity=7, status="CANCELLED"),
        order(2, created_at=window_start - ONE_SECOND),
    ]
    rows = [
        item(1),
        item(2),
        *orders,
        order(3, created_at=minute(0)),
        order(4, created_at=minute(-1), quantity=-1),
    ]
    assert answer(
        "stock_cover", "item_id units_28d last_order_at days_of_cover", *rows
    ) == [
        (1, 7, window_start, 20),
        (2, 0, None, None),
    ]


def test_sales_roll_up_to_ancestor_categories_with_distinct_seller_counts(answer):
    catalog_rows = [
        category(1),
        category(2, 1),
        category(3, 3),
        *(item(i, category_id=i) for i in (1, 2, 3)),
    ]
    orders = [order(1), order(2, item_id=2, discount=None), order(3, item_id=3)]
    assert answer(
        "category_sales_rollup",
        "category_id orders direct_orders sellers revenue",
        *catalog_rows,
        *orders
    ) == [
        (1, 2, 1, 1, 10),
        (2, 1, 1, 1, None),
    ]


def test_order_rollup_distinguishes_null_grouping_keys_from_subtotals(answer):
    rows = [order(1), order(2, created_at=None, status=None, quantity=-1)]
    assert answer(
        "order_state_rollup", "depth order_year status orders units buyers", *rows
    )[:5] == [
        (0, "ALL", "ALL", 2, 0, 1),
        (1, "2020", "ALL", 1, 1, 1),
        (1, "UNKNOWN", "ALL", 1, -1, 1),
        (2, "2020", "COMPLETED", 1, 1, 1),
        (2, "UNKNOWN", "UNKNOWN", 1, -1, 1),
    ]


def test_status_history_keeps_null_as_old_value_and_skips_invalid_status(answer):
    updates = [
        update(update_id, "status", status, order_id=1)
        for update_id, status in enumerate([None, "lost", None, "SHIPPED"])
    ]
    assert answer(
        "order_status_history",
        "update_id old_value changed valid_to",
        order(1),
        *updates
    ) == [
        (0, "COMPLETED", True, minute(2)),
        (2, None, False, minute(3)),
        (3, None, True, None),
    ]


def test_order_audit_does_not_flag_orders_on_listing_date_boundaries(answer):
    listing = item(
        1, published_at=JANUARY.date(), end_date=JANUARY.date(), deleted_at=JANUARY
    )
    boundary_orders = [
        order(1),
        order(2, created_at=JANUARY - ONE_SECOND),
        order(3, created_at=JANUARY + ONE_SECOND),
    ]
    invalid_party_orders = [
        order(4, buyer_id=1, seller_id=3, created_at=None),
        order(5, buyer_id=1, item_id=9),
    ]
    assert answer(
        "order_guard_audit",
        "order_id finding",
        listing,
        *boundary_orders,
        *invalid_party_orders
    ) == [
        (2, "before_publication"),
        (3, "after_deletion"),
        (4, "owner_purchase"),
        (4, "seller_mismatch"),
        (5, "self_purchase"),
        (5, "unknown_item"),
    ]


def test_order_price_is_compared_with_latest_snapshot_before_order_date(answer):
    orders = [order(day, created_at=datetime(2025, 9, day, 23)) for day in (1, 5, 12)]
    assert answer(
        "order_price_vs_snapshot",
        "order_id snapshot_date price_difference",
        *SNAPSHOT_HISTORY,
        *orders
    ) == [
        (5, september_date(4), 10),
        (12, september_date(9), None),
    ]


def test_omitted_primary_flag_is_defaulted_and_explicit_null_is_preserved(answer):
    valid_signup = signup(
        1,
        signup_payload(
            1,
            addresses=[{"street": " A "}, {"is_primary": None}],
            phones=[{"is_primary": True}],
        ),
    )
    truncated_signup = signup(2, valid_signup["payload"][:-1])
    assert answer(
        "unpack_signup_contacts",
        "kind list_index contact is_primary defaulted",
        valid_signup,
        valid_signup,
        truncated_signup,
    ) == [
        ("address", 0, " A ", False, True),
        ("address", 1, None, None, False),
        ("phone", 0, None, True, False),
    ]


def test_contact_card_selects_non_deleted_primary_with_highest_id_without_fallback(
    answer,
):
    addresses = [
        address(
            address_id,
            1,
            is_primary=True,
            deleted_at=LONG_AGO if address_id == 3 else None,
        )
        for address_id in (1, 2, 3)
    ]
    rows = [
        customer(1),
        customer(2),
        customer(3, deleted_at=LONG_AGO),
        *addresses,
        phone(1, 1, is_primary=None),
    ]
    assert answer(
        "customer_contact_card",
        "customer_id address_id phone_id live_addresses live_phones",
        *rows
    ) == [
        (1, 2, None, 2, 1),
        (2, None, None, 0, 0),
    ]


def test_customer_role_is_both_for_self_purchase_and_seller_for_listing_only(answer):
    rows = [
        *CUSTOMERS,
        item(1, deleted_at=LONG_AGO),
        order(1, seller_id=2, created_at=None),
    ]
    assert answer("customer_roles", "customer_id role last_order_at", *rows) == [
        (1, "seller", None),
        (2, "both", None),
        (3, "none", None),
    ]


def test_regions_are_normalized_and_buyer_with_two_primary_addresses_counts_once(
    answer,
):
    addresses = [
        address(1, 2, is_primary=True),
        address(2, 2, is_primary=True, state=" córdoba ", country=" "),
    ]
    rows = [*addresses, order(1), order(2), order(3, buyer_id=3)]
    assert answer("sales_by_buyer_region", "country state orders buyers", *rows) == [
        ("UNKNOWN", "CÓRDOBA", 2, 1),
        ("UNKNOWN", "UNKNOWN", 1, 1),
    ]


def test_cohort_retention_uses_calendar_months(answer):
    february = datetime(2020, 2, 1)
    repeat_buyer_orders = [
        order(1, created_at=february - ONE_SECOND),
        order(2, created_at=february),
        order(3, created_at=february),
    ]
    rows = [
        *repeat_buyer_orders,
        order(4, buyer_id=3),
        order(5, buyer_id=3, created_at=LONG_AGO, status="CANCELLED"),
    ]
    assert answer(
        "buyer_cohort_retention", "months_since active_buyers retention", *rows
    ) == [(0, 2, 1), (1, 1, 0.5)]


def test_reciprocal_trade_min_interval_uses_opposite_directions_and_rounds_down(answer):
    reciprocal_order = order(
        3, buyer_id=1, seller_id=2, created_at=JANUARY + 2.9 * ONE_SECOND
    )
    rows = [
        order(1),
        order(2),
        reciprocal_order,
        order(4, buyer_id=3),
        order(5, buyer_id=1),
    ]
    columns = "customer_a customer_b a_bought b_bought closest_seconds"
    assert answer("reciprocal_trades", columns, *rows) == [(1, 2, 1, 2, 2)]


def test_hot_item_threshold_is_inclusive_and_counts_duplicate_requests(answer):
    rows = (
        [request(1)] * 1995
        + [request(2, item_id=2)] * 4
        + [request(3, item_id=3), request(4, item_id=None)]
    )
    columns = "item_id approx_requests total_requests"
    assert answer("approx_hot_items", columns, *rows) == [(1, 1995, 2000), (2, 4, 2000)]


def test_numeric_parsing_rounds_half_away_from_zero_and_detects_overflow(answer):
    cases = [
        ("taxes", "-1.005", "ok", Decimal("-1.01")),
        ("taxes", "9999999999.995", "overflow", None),
        ("taxes", "1\n", "not_a_number", None),
        ("quantity", "-2147483648", "ok", -2147483648),
        ("quantity", "2147483648", "overflow", None),
        ("quantity", "2.5", "not_a_number", None),
        ("discount", None, "missing", None),
    ]
    rows = [
        update(update_id, column, raw_value)
        for update_id, (column, raw_value, _, _) in enumerate(cases)
    ]
    expected = [(update_id, *case[2:]) for update_id, case in enumerate(cases)]
    assert (
        answer("check_numeric_values", "update_id verdict parsed_value", *rows)
        == expected
    )
