"""The 36 named constraints on the stored tables.

Parquet doesn't enforce constraints, so they are declared here as metadata shared by the audits, the loader
and the feed jobs. Nulls pass all check and foreign key constraints.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallbook.functions.text import matches
from stallbook.model.schema import Table
from stallbook.model.tables import (
    ADDRESSES,
    CATEGORIES,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PHONES,
    SNAPSHOTS,
)

# Allowed values for each enum column.
GENDERS = ("M", "F", "OTHER")
PHONE_TYPES = ("MOBILE", "HOME", "WORK")
ITEM_STATUSES = ("DRAFT", "ACTIVE", "INACTIVE", "SOLD_OUT", "DELETED")
SNAPSHOT_STATUSES = ("DRAFT", "ACTIVE", "INACTIVE", "SOLD", "DELETED")
ORDER_STATUSES = (
    "CREATED",
    "PENDING",
    "PROCESSING",
    "SHIPPED",
    "DELIVERED",
    "RETURNED",
    "CANCELLED",
    "COMPLETED",
)
PAYMENT_STATUSES = ("PENDING", "PROCESSING", "PAID", "FAILED", "REFUNDED")
SHIPPING_STATUSES = (
    "PENDING",
    "PREPARING",
    "IN_TRANSIT",
    "DELIVERED",
    "CANCELLED",
    "RETURNED",
)
PAYMENT_METHODS = ("CREDIT_CARD", "DEBIT_CARD", "TRANSFER")

# Patterns for national ids, emails, zip codes and phone numbers. Each must match the entire value.
DNI_PATTERN = r"[0-9]{7,8}"
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
ZIP_CODE_PATTERN = r"[0-9]{4,10}"
PHONE_NUMBER_PATTERN = r"[0-9]{8,15}"

LIVE_PRIMARY = "is_primary AND deleted_at IS NULL"


@dataclass(frozen=True)
class Rule:
    name: str
    table: Table


@dataclass(frozen=True)
class CheckConstraint(Rule):
    """A row-level constraint on a single column."""

    column: str

    def broken_by(self, value: Column) -> Column:
        """Return a predicate that is true if the value violates the constraint, and false or null otherwise."""
        raise NotImplementedError


@dataclass(frozen=True)
class Matches(CheckConstraint):
    pattern: str

    def broken_by(self, value: Column) -> Column:
        return ~matches(value, self.pattern)


@dataclass(frozen=True)
class OneOf(CheckConstraint):
    allowed: tuple[str, ...]

    def broken_by(self, value: Column) -> Column:
        return ~value.isin(*self.allowed)


@dataclass(frozen=True)
class AtLeast(CheckConstraint):
    minimum: int

    def broken_by(self, value: Column) -> Column:
        return value < self.minimum


@dataclass(frozen=True)
class After(CheckConstraint):
    earlier_column: str

    def broken_by(self, value: Column) -> Column:
        return value <= F.col(self.earlier_column)


@dataclass(frozen=True)
class Unique(Rule):
    """A unique constraint on ``columns``, limited to rows that match the ``among`` predicate."""

    columns: tuple[str, ...]
    among: str = "true"


@dataclass(frozen=True)
class ForeignKey(Rule):
    """A foreign key to ``parent``. Acts as ON DELETE CASCADE if ``cascades`` is set, otherwise ON DELETE RESTRICT."""

    column: str
    parent: Table
    cascades: bool = False


RULES = (
    Matches("CK_CUSTOMER_DNI", CUSTOMERS, "dni", DNI_PATTERN),
    Matches("CK_CUSTOMER_EMAIL", CUSTOMERS, "email", EMAIL_PATTERN),
    OneOf("CK_CUSTOMER_GENDER", CUSTOMERS, "gender", GENDERS),
    Unique("UQ_CUSTOMER_EMAIL", CUSTOMERS, ("email",)),
    Unique("UQ_CUSTOMER_DNI", CUSTOMERS, ("dni",)),
    Matches("CK_ADDRESS_ZIP", ADDRESSES, "zip_code", ZIP_CODE_PATTERN),
    Unique(
        "UQ_CUSTOMER_PRIMARY_ADDRESS", ADDRESSES, ("customer_id",), among=LIVE_PRIMARY
    ),
    ForeignKey(
        "FK_ADDRESS_CUSTOMER", ADDRESSES, "customer_id", CUSTOMERS, cascades=True
    ),
    OneOf("CK_PHONE_TYPE", PHONES, "type", PHONE_TYPES),
    Matches("CK_PHONE_NUMBER", PHONES, "phone_number", PHONE_NUMBER_PATTERN),
    Unique("UQ_PHONE_CUSTOMER", PHONES, ("customer_id", "phone_number")),
    Unique("UQ_CUSTOMER_PRIMARY_PHONE", PHONES, ("customer_id",), among=LIVE_PRIMARY),
    ForeignKey("FK_PHONE_CUSTOMER", PHONES, "customer_id", CUSTOMERS, cascades=True),
    AtLeast("CK_CATEGORY_LEVEL", CATEGORIES, "level", 0),
    Unique("UQ_CATEGORY_NAME", CATEGORIES, ("name",)),
    ForeignKey("FK_CATEGORY_PARENT", CATEGORIES, "parent_id", CATEGORIES),
    AtLeast("CK_ITEM_PRICE", ITEMS, "price", 0),
    AtLeast("CK_ITEM_STOCK", ITEMS, "stock_quantity", 0),
    OneOf("CK_ITEM_STATUS", ITEMS, "status", ITEM_STATUSES),
    After("CK_ITEM_DATES", ITEMS, "end_date", "published_at"),
    ForeignKey("FK_ITEM_SELLER", ITEMS, "seller_id", CUSTOMERS),
    ForeignKey("FK_ITEM_CATEGORY", ITEMS, "category_id", CATEGORIES),
    AtLeast("CK_ORDER_QTY", ORDERS, "quantity", 1),
    AtLeast("CK_ORDER_PRICE", ORDERS, "unit_price", 0),
    OneOf("CK_ORDER_STATUS", ORDERS, "status", ORDER_STATUSES),
    OneOf("CK_PAYMENT_STATUS", ORDERS, "payment_status", PAYMENT_STATUSES),
    OneOf("CK_SHIPPING_STATUS", ORDERS, "shipping_status", SHIPPING_STATUSES),
    OneOf("CK_PAYMENT_METHOD", ORDERS, "payment_method", PAYMENT_METHODS),
    Unique("UQ_ORDER_NUMBER", ORDERS, ("order_number",)),
    ForeignKey("FK_ORDER_BUYER", ORDERS, "buyer_id", CUSTOMERS),
    ForeignKey("FK_ORDER_SELLER", ORDERS, "seller_id", CUSTOMERS),
    ForeignKey("FK_ORDER_ITEM", ORDERS, "item_id", ITEMS),
    AtLeast("CK_SNAPSHOT_PRICE", SNAPSHOTS, "price", 0),
    OneOf("CK_SNAPSHOT_STATUS", SNAPSHOTS, "status", SNAPSHOT_STATUSES),
    Unique("UQ_ITEM_SNAPSHOT_DATE", SNAPSHOTS, ("item_id", "snapshot_date")),
    ForeignKey("FK_SNAPSHOT_ITEM", SNAPSHOTS, "item_id", ITEMS),
)
PRIMARY_CONTACT_KEYS = [
    rule for rule in RULES if isinstance(rule, Unique) and rule.among == LIVE_PRIMARY
]


def get_rules(table: Table, *rule_types: type[Rule]) -> Sequence[Rule]:
    """Return the table's constraints, optionally filtered by type."""
    return [
        rule
        for rule in RULES
        if rule.table is table and isinstance(rule, rule_types or Rule)
    ]


def primary_key(table: Table) -> Unique:
    """Return the unique constraint on the table's primary key."""
    return Unique(f"PK_{table.name.upper()}", table, (table.key,))


def get_column_checks(table: Table, column: str) -> Sequence[CheckConstraint]:
    """Return the check constraints on a column."""
    return [
        check for check in get_rules(table, CheckConstraint) if check.column == column
    ]


def get_referencing_foreign_keys(
    parent: Table, cascading: bool
) -> Sequence[ForeignKey]:
    """Return the foreign keys to ``parent`` that cascade deletes if ``cascading``, otherwise those that restrict them."""
    return [
        rule
        for rule in RULES
        if isinstance(rule, ForeignKey)
        and rule.parent is parent
        and rule.cascades == cascading
    ]


def get_parent_tables(table: Table) -> Sequence[Table]:
    """Return the distinct tables referenced by the table's foreign keys."""
    return list(dict.fromkeys(rule.parent for rule in get_rules(table, ForeignKey)))
