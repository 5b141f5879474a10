"""Exact decimal arithmetic for order amounts, and parsing of numeric strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallbook.functions.logic import any_true
from stallbook.functions.text import matches

MONEY = "decimal(12,2)"
ORDER_TOTAL = "decimal(14,2)"
ORDER_VALUE = "decimal(24,2)"
REVENUE = "decimal(38,2)"

INTEGER_PATTERN = r"-?[0-9]+"
AMOUNT_PATTERN = r"-?[0-9]+(\.[0-9]+)?"


def order_subtotal() -> Column:
    """Return quantity times unit price at full precision."""
    return F.expr("quantity * unit_price")


def order_value() -> Column:
    """Return the subtotal plus shipping and taxes, less discount (all amounts, not rates), or null if any is null."""
    # Sum the charges first: they fit 64-bit arithmetic, which is much faster than wide decimal arithmetic.
    return F.expr("quantity * unit_price + (shipping_cost + taxes - discount)")


def total_amount() -> Column:
    """Return the subtotal cast to its storage type, or null on overflow."""
    return order_subtotal().try_cast(ORDER_TOTAL)


def final_price() -> Column:
    """Return the order value cast to its storage type, or null on overflow."""
    return order_value().try_cast(ORDER_TOTAL)


def amounts_overflow() -> Column:
    """Return whether the subtotal or the order value overflows its storage type."""
    return any_true(
        order_subtotal().isNotNull() & total_amount().isNull(),
        order_value().isNotNull() & final_price().isNull(),
    )


def revenue() -> Column:
    """Aggregate order values into an exact sum, which is null only if all of them are null."""
    return F.sum(order_value()).cast(REVENUE)


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two columns as doubles, returning null unless the denominator is positive."""
    return F.when(
        F.col(denominator) > 0,
        F.col(numerator).cast("double") / F.col(denominator).cast("double"),
    )


def parse_integer(text: Column) -> Column:
    """Parse a plain base-10 string as a 32-bit integer, returning null if it is malformed or out of range."""
    return F.when(matches(text, INTEGER_PATTERN), text.try_cast("int"))


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal string as money, rounding half cents away from zero; null if malformed or out of range."""
    return F.when(matches(text, AMOUNT_PATTERN), text.try_cast(MONEY))
