"""Generate small random marketplace datasets with many conflicts. All values, including invalid ones, are synthetic.

Only the table invariants hold: required columns are non-null, stored ids are unique, a listing has at most one
snapshot per day, and messages with the same id are exact duplicates.
"""

import random
from datetime import date, datetime, timedelta

from stallbook.model import rules
from stallbook.model.tables import (
    ADDRESSES,
    CATEGORIES,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PHONES,
)
from stallbook.operators.sellers import MOBILE_PHONES
from tests import builders
from tests.builders import Record

TABLE_SIZES = {
    CUSTOMERS: 30,
    ADDRESSES: 30,
    PHONES: 30,
    CATEGORIES: 24,
    ITEMS: 24,
    ORDERS: 300,
}
# Stored orders and snapshots reference only low ids, so other users and listings can be hard-deleted.
HOT_ID_COUNT = 10
MESSAGE_COUNT = 300

_NEW_VALUES = {
    ORDERS: {
        "status": ["COMPLETED", "COMPLETED", "CANCELLED", "completed"],
        "payment_status": ["PAID", "PAID", "REFUNDED", "PAID "],
        "shipping_status": ["IN_TRANSIT", "LOST"],
        "quantity": [
            "1",
            "007",
            "99",
            "100",
            "101",
            "2147483647",
            "2147483648",
            "0",
            "-1",
            "2.5",
            "+3",
            "٣",
        ],
        "discount": [
            "1.005",
            "-0.004",
            "9999999999.99",
            "9999999999.995",
            "12,50",
            "1e3",
            "0" * 50 + "1",
            "",
        ],
        "taxes": ["0", "9999999999.99", "0." + "4" * 60, "9" * 60, ".5", "5.", "5\n"],
        "shipping_cost": ["7.5", "-9999999999.99", " 1"],
        "unit_price": ["1"],
    },
    CUSTOMERS: {
        "email": [f"user{number}@example.com" for number in range(26, 36)]
        + ["USER1@example.com", "a@b.c"],
        "first_name": ["", "😀" * 50, "x" * 51, "x" * 50 + " "],
        "gender": ["OTHER", "X"],
    },
    ADDRESSES: {
        "street": ["Mitre", "x" * 31],
        "apartment": ["3B", "x" * 21],
        "zip_code": ["2000", "200", "2000\n"],
    },
    PHONES: {"type": ["HOME", "FAX"], "area_code": ["341", "341341"]},
    CATEGORIES: {
        "is_active": ["true", "false", "TRUE"],
        "description": ["", "x" * 256],
        "Name": ["x"],
    },
}


class _RandomValues(random.Random):
    def of(self, *values):
        return self.choice(values)

    def mostly(self, default, *alternatives, odds: float = 0.12):
        return self.choice(alternatives) if self.random() < odds else default

    def row_id(self, max_id: int) -> int:
        """Return a random id up to ``max_id``, skewed toward hot key 1, or occasionally a nonexistent id."""
        return self.mostly(
            self.mostly(self.randint(1, max_id), 1, odds=0.3),
            -1,
            9_000_000_000,
            odds=0.05,
        )

    def price(self):
        return self.mostly(self.of(10, 10, "12.34", 25), 0, "-0.01", "9999999999.99")

    def currency(self) -> str:
        return self.mostly(
            self.mostly("ARS", "USD"), "ars", "PESOS", "ARS  ", "", odds=0.06
        )

    def item_status(self) -> str | None:
        return self.mostly(
            "ACTIVE", *rules.ITEM_STATUSES, "SOLD", "active", None, odds=0.25
        )

    def past(self) -> datetime | None:
        boundary = self.of(
            datetime(2020, 1, 1),
            datetime(2020, 2, 1),
            datetime(2021, 1, 1),
            datetime(2024, 1, 1),
        )
        # DST in America/Santiago skips the first hour of both September dates.
        start = self.mostly(
            boundary,
            datetime(2020, 9, 6),
            datetime(2025, 9, 7),
            datetime(2025, 7, 1),
            odds=0.4,
        )
        day_offset = timedelta(days=self.randint(-9, 9))
        offset = self.of(
            timedelta(), -timedelta(microseconds=1), timedelta(minutes=30), day_offset
        )
        return self.mostly(start + offset, None, odds=0.05)

    def deleted_at(self) -> datetime | None:
        return self.mostly(None, datetime(2020, 6, 1), odds=0.25)

    def times(self, event_column: str | None) -> dict:
        event_time = builders.minute(self.of(0, 1380, 4320) + 15 * self.randint(-2, 12))
        arrival_time = event_time + timedelta(minutes=self.mostly(0, 60, 61, 3000, -30))
        return {"received_at": arrival_time} | (
            {event_column: event_time} if event_column else {}
        )

    def charges(self) -> dict:
        names = ("discount", "taxes", "shipping_cost")
        return {
            name: self.mostly(self.of(0, "1.50"), None, 500, odds=0.05)
            for name in names
        }

    def blanked(self, row: Record) -> Record:
        nullable_columns = [
            name for name in row.table.columns[1:] if not name.endswith("_at")
        ]
        row.update(self.mostly({}, {self.choice(nullable_columns): None}))
        return row


def generate_marketplace(seed: int) -> list[Record]:
    """Generate rows for all twelve tables."""
    dice = _RandomValues(seed)
    stored_rows = [
        *_generate_customers(dice),
        *_generate_catalogue(dice),
        *_generate_history(dice),
    ]
    factories = (
        _generate_request,
        _generate_report,
        _generate_update,
        _generate_deletion,
        _generate_signup,
    )
    messages = [
        dice.blanked(factory(dice, number))
        for factory in factories
        for number in range(1, MESSAGE_COUNT + 1)
    ]
    rows = stored_rows + messages + dice.sample(messages, len(messages) // 10)
    dice.shuffle(rows)
    return rows


def _generate_customers(dice: _RandomValues):
    for row_id in range(1, TABLE_SIZES[CUSTOMERS] + 1):
        default_dni = str(10_000_000 + row_id)
        previous_dni = str(10_000_000 + row_id - 1)
        yield builders.customer(
            row_id,
            first_name=dice.mostly("Ana", "", "x" * 51, "x" * 50 + "  "),
            dni=dice.mostly(
                default_dni, previous_dni, "123456", "1234567\n", "", odds=0.3
            ),
            email=dice.mostly(
                f"user{row_id}@example.com",
                "user1@example.com",
                "USER2@example.com",
                "nobody",
                "",
            ),
            gender=dice.mostly("M", "m"),
            birth_date=dice.of(
                date(1990, 9, 22),
                date(1992, 2, 29),
                date(1985, 9, 21),
                date(2000, 12, 31),
            ),
            deleted_at=dice.deleted_at(),
        )
    for row_id in range(1, TABLE_SIZES[ADDRESSES] + 1):
        address_fields = {
            "state": dice.of("Córdoba", " córdoba ", "", None),
            "zip_code": dice.mostly("2000", "20", None),
        }
        phone_fields = {
            "phone_number": dice.mostly(
                str(40_000_000 + dice.randint(1, 60)), "00000000", "4-1"
            ),
            "type": None,
        }
        for factory, fields in (
            (builders.address, address_fields),
            (builders.phone, phone_fields),
        ):
            flags = {
                "is_primary": dice.of(True, True, True, False, None),
                "deleted_at": dice.deleted_at(),
            }
            yield factory(
                row_id, dice.row_id(TABLE_SIZES[CUSTOMERS]), **fields, **flags
            )


def _generate_catalogue(dice: _RandomValues):
    category_count = TABLE_SIZES[CATEGORIES]
    for row_id in range(1, category_count + 1):
        bad_parent_ids = (row_id, row_id + 1, 99)
        parent_id = (
            None
            if row_id < 3
            else dice.mostly(
                dice.randint(row_id // 2, row_id - 1), *bad_parent_ids, odds=0.15
            )
        )
        name_override = (
            {"name": dice.of(MOBILE_PHONES, MOBILE_PHONES + " ", "C5", "")}
            if dice.random() < 0.15
            else {}
        )
        flags = {
            "level": dice.mostly(1, -1, None),
            "is_active": dice.mostly(True, False, None),
        }
        yield builders.category(row_id, parent_id, **name_override, **flags)
    for row_id in range(1, TABLE_SIZES[ITEMS] + 1):
        yield builders.item(
            row_id,
            **_generate_offer(dice),
            published_at=dice.of(date(2020, 1, 1), date(2019, 1, 1), None),
            end_date=dice.mostly(
                None, date(2020, 1, 1), date(2025, 9, 21), date(2025, 9, 22), odds=0.3
            ),
            created_at=dice.past(),
            deleted_at=dice.deleted_at() if row_id > 1 else None,
        )


def _generate_offer(dice: _RandomValues) -> dict:
    return {
        "seller_id": dice.row_id(TABLE_SIZES[CUSTOMERS]),
        "category_id": dice.row_id(TABLE_SIZES[CATEGORIES]),
        "title": dice.mostly(
            dice.of("Red phone", " red\tPHONE\n", "Ñandú X2"),
            " ",
            "x" * 256,
            "x" * 254 + "   ",
        ),
        "price": dice.price(),
        "currency": dice.currency(),
        "stock_quantity": dice.mostly(
            dice.randint(1, 12), None, 0, -1, 2_147_483_647, odds=0.2
        ),
        "status": dice.item_status(),
    }


def _generate_history(dice: _RandomValues):
    for row_id in range(1, TABLE_SIZES[ORDERS] + 1):
        created_at = dice.past()
        yield builders.order(
            row_id,
            **{
                name: dice.row_id(HOT_ID_COUNT)
                for name in ("buyer_id", "seller_id", "item_id")
            },
            **dice.charges(),
            order_number=f"O-{dice.mostly(row_id, 1)}",
            quantity=dice.mostly(
                dice.randint(1, 3), 0, -2_147_483_648, 100, 2_147_483_647
            ),
            unit_price="9999999999.99" if row_id == 1 else dice.price(),
            currency=dice.currency(),
            status=dice.mostly(
                "COMPLETED", *rules.ORDER_STATUSES, "UNKNOWN", "ALL", None, odds=0.3
            ),
            payment_status=dice.mostly("PAID", "FAILED", "paid", None),
            created_at=created_at,
            delivered_at=dice.mostly(
                (created_at or builders.JANUARY)
                + timedelta(hours=dice.randint(-2, 30)),
                None,
            ),
        )
    days = [date(2025, 8, 30) + timedelta(offset) for offset in range(18)]
    snapshot_keys = [
        (item_id, day) for item_id in (-1, *range(1, HOT_ID_COUNT)) for day in days
    ]
    for row_id, (item_id, day) in enumerate(
        dice.sample(snapshot_keys, len(snapshot_keys) * 3 // 4), start=1
    ):
        state = {
            "price": dice.price(),
            "currency": dice.currency(),
            "status": dice.item_status() or "SOLD",
        }
        yield builders.snapshot(row_id, item_id, day, **state)


def _generate_request(dice: _RandomValues, number: int) -> Record:
    return builders.request(
        number,
        **dice.times("requested_at"),
        **dice.charges(),
        order_number=dice.mostly(
            f"R-{number}",
            f"R-{number // 10}",
            f"R-{number - 1}",
            "O-1",
            "x" * 21,
            odds=0.3,
        ),
        buyer_id=dice.randint(1, TABLE_SIZES[CUSTOMERS] + 1),
        seller_id=dice.row_id(TABLE_SIZES[CUSTOMERS]),
        item_id=dice.row_id(TABLE_SIZES[ITEMS] + 3),
        quantity=dice.mostly(dice.randint(1, 5), 0, -1, 100, 2_000_000_000),
        unit_price=dice.price(),
        currency=dice.currency(),
        payment_method=dice.mostly("TRANSFER", "CASH", odds=0.03),
    )


def _generate_report(dice: _RandomValues, number: int) -> Record:
    item_id = dice.row_id(TABLE_SIZES[ITEMS] + 3)
    timestamps = dice.times("reported_at")
    return builders.report(
        number,
        **timestamps,
        **_generate_offer(dice),
        item_id=item_id,
        updated_by=f"s{number}",
    )


def _generate_update(dice: _RandomValues, number: int) -> Record:
    table = dice.of(ORDERS, ORDERS, CUSTOMERS, *_NEW_VALUES)
    column = dice.mostly(
        dice.choice(list(_NEW_VALUES[table])), next(iter(_NEW_VALUES[table])), odds=0.3
    )
    ids = {table.key: dice.row_id(TABLE_SIZES[CATEGORIES])} | dice.mostly(
        {}, {"customer_id": 2}, odds=0.03
    )
    value = dice.mostly(dice.choice(_NEW_VALUES[table][column]), None, odds=0.06)
    return builders.update(
        number,
        column,
        value,
        **ids,
        **dice.times("changed_at"),
        updated_by=f"u{number}",
    )


def _generate_deletion(dice: _RandomValues, number: int) -> Record:
    tables = dice.sample(
        [CUSTOMERS, ADDRESSES, PHONES, ITEMS, CATEGORIES], dice.mostly(1, 2)
    )
    operation = dice.mostly(
        dice.of("SOFT_DELETE", "RESTORE", "RESTORE", "HARD_DELETE"),
        "restore",
        odds=0.03,
    )
    ids = {table.key: dice.randint(1, TABLE_SIZES[table] + 2) for table in tables}
    return builders.deletion(number, operation, **ids, **dice.times("requested_at"))


def _generate_signup(dice: _RandomValues, number: int) -> Record:
    def generate_primary_flag() -> dict:
        return dice.of(
            {}, {}, {"is_primary": True}, {"is_primary": None}, {"is_primary": False}
        )

    address_fields = {
        "street": dice.mostly("Güemes", "x" * 31, None, odds=0.05),
        "number": "1",
        "city": "Salta",
        "country": "AR",
    }
    fields = {
        "dni": str(
            dice.mostly(
                20_000_000 + number,
                20_000_000 + number - 1,
                10_000_000 + number // 10,
                odds=0.4,
            )
        ),
        "email": dice.mostly(
            f"new{number}", f"new{number + 1}", f"user{number // 8}", odds=0.4
        )
        + "@example.com",
        "birth_date": dice.mostly(
            "2000-02-29", "2001-02-29", "2000-2-9", "2000-02-09 ", None, odds=0.06
        ),
        "addresses": dice.mostly(
            [
                address_fields | generate_primary_flag()
                for _ in range(dice.randint(0, 2))
            ],
            None,
        ),
        "phones": [
            {"phone_number": str(50_000_000 + dice.randint(1, 5)), "country_code": "54"}
            | generate_primary_flag()
            for _ in range(dice.randint(0, 2))
        ],
    }
    fields |= dice.mostly(
        {}, {"notes": {"any": [1]}}, {"dni": 20_000_000}, {"phones": "none"}
    )
    valid_json = builders.signup_payload(number, **fields)
    payload = dice.mostly(
        valid_json, valid_json[:-1], valid_json + "x", f"[{valid_json}]", "", "null"
    )
    return builders.signup(number, payload, **dice.times(None))
