"""Small synthetic tables that violate every data quality expectation except "loaded_at is never null".

Each table is skewed, with a third of its rows on one hot key. The data includes duplicate rows, orphaned
foreign keys, and timestamps on the default run interval boundaries and inside a daylight-saving gap.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import parse_time

TICK = timedelta(microseconds=1)
BOUNDARY_TIMES = [
    "01-01",
    "03-10 02:30",
    "06-30",
    "07-01",
    "10-01",
    "10-27",
    "11-03 01:30",
    "11-26",
    "11-29",
    "12-01",
]
LAST_WEEK_TIMES = [
    "12-20",
    "12-25 02:00",
    "12-26 02:00",
    "12-28",
    "12-29",
    "12-31 23:59:59.999999",
]
LOAD_DELAYS = [
    timedelta(hours=hours)
    for hours in (-30, 0, 0, 1, 2, 26, 50, 74, 120, 121, 146, 2000)
]
MODEL_NAMES = [
    "Atlas",
    "atlas",
    "Atlas ",
    "",
    "Café",
    "Café",
    "Ａ",
    "\U0001f699",
    'a,"b"',
    "Zed",
    "Yew",
]
STATUSES = ["delivered"] * 8 + [
    "Delivered",
    "delivered ",
    "shipped",
    "canceled",
    "unavailable",
    "",
]
PAYMENT_TYPES = ["credit_card"] * 4 + [
    "voucher",
    "voucher",
    "wallet",
    "CREDIT_CARD",
    "",
]
AMOUNTS = [
    Decimal(text)
    for text in ("0.00", "0.01", "-20.00", "10.00", "10.00", "10.00", "98765432109.87")
]


def make_messy_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def skewed_key(cardinality: int) -> int:
        return 0 if rng.random() < 0.4 else rng.randrange(cardinality)

    def skewed_string_key(prefix: str, cardinality: int) -> str:
        key = skewed_key(cardinality)
        return {1: "", 2: f"{prefix.upper()}3", 4: "shared"}.get(key, f"{prefix}{key}")

    def random_timestamp() -> datetime:
        if rng.random() < 0.6:
            return parse_time(
                rng.choice(BOUNDARY_TIMES + LAST_WEEK_TIMES)
            ) + TICK * rng.choice([-1, 0, 0, 1])
        return rng.choice(
            [datetime(2023, 2, 1), parse_time("01-01"), parse_time("09-20")]
        ) + timedelta(minutes=rng.randrange(150_000))

    def random_amount() -> Decimal:
        return (
            rng.choice(AMOUNTS)
            if rng.random() < 0.4
            else Decimal(rng.randrange(30_000)) / 100
        )

    def inject_nulls(*values) -> tuple:
        return tuple(None if rng.random() < 0.07 else value for value in values)

    def make_vehicle_order() -> tuple:
        created_at = random_timestamp()
        return *inject_nulls(
            skewed_key(900),
            skewed_key(120) << 33,
            skewed_key(45),
            random_amount(),
            created_at,
        ), created_at + rng.choice(LOAD_DELAYS)

    def make_customer() -> tuple:
        address = (
            rng.choice(["01000", "1000"]),
            rng.choice(MODEL_NAMES[:4]),
            rng.choice(["AA", "AA", "aa", "BB"]),
        )
        return (
            *inject_nulls(
                skewed_string_key("c", 70), skewed_string_key("p", 90), *address
            ),
            random_timestamp(),
        )

    def make_retail_order() -> tuple:
        purchased_at = random_timestamp()
        timestamps = [
            purchased_at + rng.choice(LOAD_DELAYS) + TICK * rng.randrange(2)
            for _ in range(3)
        ]
        return (
            *inject_nulls(
                skewed_string_key("o", 260),
                skewed_string_key("c", 80),
                rng.choice(STATUSES),
                purchased_at,
                *timestamps[:2],
            ),
            timestamps[2],
        )

    def make_payment() -> tuple:
        sequence_number = rng.choice([1, 1, 1, 1, 2, 2, 3, 0, -1, 32, 33, 2**31 - 1])
        installments = rng.choice([-1, 0, 1, 1, 2, 3, 24])
        return *inject_nulls(
            skewed_string_key("o", 280),
            sequence_number,
            rng.choice(PAYMENT_TYPES),
            installments,
            random_amount(),
        ), random_timestamp() + rng.choice(LOAD_DELAYS)

    def make_table(
        make_row, num_rows: int, duplicate_row: tuple | None = None
    ) -> list[tuple]:
        rows = [make_row() for _ in range(num_rows)]
        rows += rng.choices(rows, k=num_rows // 10) + (
            [duplicate_row] * (num_rows // 8) if duplicate_row else []
        )
        rng.shuffle(rows)
        return rows

    noon = parse_time("03-03 12:00")
    amount = Decimal("10.00")
    return {
        "vehicle_orders": make_table(
            make_vehicle_order, 700, (0, 0, 0, amount, noon, noon)
        ),
        "cars": make_table(
            lambda: inject_nulls(skewed_key(50), skewed_key(24)), 90, (0, 0)
        ),
        "car_models": make_table(
            lambda: inject_nulls(skewed_key(22), rng.choice(MODEL_NAMES)),
            40,
            (0, "Atlas"),
        ),
        "customers": make_table(
            make_customer, 200, ("c0", "p0", "01000", "Atlas", "AA", noon)
        ),
        "retail_orders": make_table(
            make_retail_order, 600, ("o0", "c0", "delivered", noon, noon, noon, noon)
        ),
        "order_payments": make_table(
            make_payment, 600, ("o0", 1, "credit_card", 3, amount, noon)
        ),
    }
