"""Generators for small, random source tables with a high rate of edge cases.

All names and text values are synthetic, and many are deliberately malformed.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support.records import (
    Record,
    calendar,
    make_order_line,
    make_order,
    make_purchase_order,
    make_goods_receipt,
    make_refund,
    update,
)

_START = datetime(2020, 9, 1)
_END = datetime(2020, 12, 21, 3)
_LOCATIONS = {
    0: "MIA-blanks",
    3: "MIA-003",
    4: "MIA-003",
    5: "GVA-Training",
    6: None,
    7: ' MIA-007, "Café"',
    8: "",
    7100000014: "MIA-014",
}
_LOCATION_IDS = [*_LOCATIONS, 99]
_VARIANT_IDS = [52000000000037, 52000000000037, 5, 11, 12, 13, 14, 99]
_OFFSETS = ["-05:00"] * 8 + ["-04:00"] * 2
_OFFSETS += ["+05:30", "-00:30", "Z", "+18:00", "-18:01", "-99:00", "+01", ".5Z", ""]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "2020-02-30T10:00:00-05:00",
    "2020-10-01T24:00:00Z",
    "2020-10-01T23:59:60Z",
    "10/01/2020, 9:00",
]
_INVALID_TIMESTAMPS += [
    "0001-01-01T00:00:00-05:00",
    "0001-01-01T00:00:00Z",
    "9999-12-31T23:59:59-05:00",
]
_CUSTOMERS = [("DP", "014"), ("dp", "014"), ("DP  Sales", "01"), ("DP", None)]
_CUSTOMERS += [(None, None), ("Ana", "Ñu"), ("ana", "Ñu")]
_PRICES = ["2.50"] * 4 + [
    "2.5",
    "1.9999",
    "3",
    "-1.005",
    "0",
    "99999999.9999",
    "3,49",
    "$3",
    "",
    "1.",
    "2\n",
    None,
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[Record]]:
    """Generate records for every source table, keyed by table name."""
    rng = random.Random(seed)
    missing_dates = (date(2020, 10, 5), date(2020, 10, 6), date(2020, 11, 10))
    orders = _generate_orders(rng)
    order_lines = _generate_order_lines(rng, orders)
    known_variant_ids = sorted(set(_VARIANT_IDS) - {99})
    return {
        "locations": [
            {"id": location_id, "name": name}
            for location_id, name in _LOCATIONS.items()
        ],
        "product_variants": [
            {
                "id": variant_id,
                "inventory_item_id": variant_id + 100,
                "_sdc_source_key_id": variant_id % 3,
            }
            for variant_id in known_variant_ids
        ],
        "products": [
            {"id": 0, "product_type": "", "title": "Tea"},
            {"id": 1, "product_type": None, "title": "Açaí"},
        ],
        "calendar_dates": [
            day
            for day in calendar(date(2020, 9, 1), date(2020, 12, 18))
            if day["date"] not in missing_dates
        ],
        "inventory_levels": _generate_stock_updates(rng),
        "product_loads": _generate_catalog_loads(rng),
        "shop_orders": orders[5:],
        "order_line_items": order_lines,
        "refund_line_items": _generate_refunds(rng, order_lines),
        "discount_allocations": _generate_discounts(rng, order_lines),
        "shop_suppliers": [
            {"id": 1, "name": "Goods, Inc. "},
            {"id": 2, "name": None},
            {"id": 3, "name": "Idle"},
        ],
        **_generate_purchasing_tables(rng),
    }


def _random_event_time(rng: random.Random) -> datetime:
    """Sample from a few times of day, mostly near midnight, so that ties and time zone date shifts are frequent."""
    day_offset = rng.choice([rng.randrange(111), rng.randrange(95, 111), 61])
    return _START + timedelta(
        days=day_offset,
        hours=rng.choice([0, 2, 4, 5, 14]),
        minutes=rng.choice([0, 0, 10, 15, 30]),
    )


def _random_arrival_time(rng: random.Random, base_time: datetime) -> datetime:
    delay = timedelta(
        hours=rng.choice([-1, 1, 5, 5, 30, 300, 720, 721]),
        microseconds=rng.choice([0, 0, 1500]),
    )
    return min(base_time + delay, _END)


def _random_timestamp_string(rng: random.Random, event_time: datetime) -> str | None:
    return (
        rng.choice(_INVALID_TIMESTAMPS)
        if rng.random() < 0.05
        else event_time.isoformat() + rng.choice(_OFFSETS)
    )


def _add_duplicates(rng: random.Random, records: list[Record]) -> list[Record]:
    return records + rng.choices(records, k=len(records) // 8)


def _generate_stock_updates(rng: random.Random) -> list[Record]:
    def random_update(
        updated_at: str | None, event_time: datetime, variant_id: int, location_id: int
    ) -> Record:
        available = rng.choice(
            [None, -2, 0, 0, 1, 2, 3, 3, 5, 8, 9, 4000, 2**31 - 1, -(2**31)]
        )
        is_current = rng.choice([True, None, *[False] * 30])
        overrides = {
            "current_indicator": is_current,
            "_sdc_batched_at": _random_arrival_time(rng, event_time),
        }
        return update(updated_at, available, variant_id + 100, location_id, **overrides)

    event_times = [_random_event_time(rng) for _ in range(1500)]
    timestamp_pairs = [
        (_random_timestamp_string(rng, event_time), event_time)
        for event_time in event_times
    ]
    timestamp_pairs += [("2020-11-15T10:20:45-05:00", datetime(2020, 11, 15))] * 30
    updates = [
        random_update(*pair, rng.choice(_VARIANT_IDS), rng.choice(_LOCATION_IDS))
        for pair in timestamp_pairs
    ]
    conflicting_updates = [
        record | {"available": rng.choice([None, 0, 3])}
        for record in rng.sample(updates, 100)
    ]
    redelivered_updates = [
        record | {"_sdc_batched_at": _END} for record in rng.sample(updates, 30)
    ]
    return _add_duplicates(rng, updates + conflicting_updates + redelivered_updates)


def _generate_catalog_loads(rng: random.Random) -> list[Record]:
    def random_attributes() -> Record:
        return {
            "product_id": rng.choice([None, 1, 2]),
            "macro_category": rng.choice([None, "0", "Drinks", "Drinks", "Meals"]),
            "micro_category": rng.choice([None, "0", "Tea", "Tea", "0 "]),
            "target_selection": rng.choice([None, "", "ÉLITE ", "Core", "Exit"]),
            "supplier_status": rng.choice(
                [None, "Active", "active", "Backordered ", "DISCONTINUED"]
            ),
            "unit_cost": rng.choice(
                [None, Decimal(0), Decimal("1.2399"), Decimal("0.5")]
            ),
        }

    product_names = {
        5: ["Green Tea", "Tea\n mix "],
        11: ["green  tea", "Chai"],
        12: ["CHAI", ""],
        13: ["Chaí", None, " "],
    }
    current_attributes = {
        variant_id: random_attributes()
        for variant_id in (*_VARIANT_IDS, 1, None)
        if variant_id != 14
    }
    records = []
    for loaded_at in [
        None,
        *sorted({_random_event_time(rng) + timedelta(days=12) for _ in range(200)}),
    ]:
        for variant_id in rng.sample(
            list(current_attributes), rng.choice([1, 6, 8, 8])
        ):
            if rng.random() < 0.1:
                current_attributes[variant_id] = random_attributes() | {
                    "product_name": rng.choice(product_names.get(variant_id, [None]))
                }
            records.append(
                {"load_date": loaded_at, "variant_id": variant_id}
                | current_attributes[variant_id]
            )
    return _add_duplicates(
        rng,
        records + [record | random_attributes() for record in rng.sample(records, 30)],
    )


def _generate_orders(rng: random.Random) -> list[Record]:
    def random_order(order_id: int, event_time: datetime) -> Record:
        overrides = {
            "cancelled_at": rng.choice([event_time, *[None] * 12]),
            "_sdc_batched_at": _random_arrival_time(rng, event_time),
        }
        location_id = rng.choice([*_LOCATION_IDS, None, None])
        return make_order(
            order_id,
            _random_timestamp_string(rng, event_time),
            location_id,
            rng.choice(_CUSTOMERS),
            **overrides
        )

    return [random_order(order_id, _random_event_time(rng)) for order_id in range(600)]


def _generate_order_lines(rng: random.Random, orders: list[Record]) -> list[Record]:
    order_lines = []
    for order in orders:
        for position in range(rng.choice([0, 1, 2, 3, 8])):
            line_args = (
                rng.choice([None, -1, 0, 1, 1, 1, 2, 7]),
                rng.choice([*_VARIANT_IDS, None]),
                rng.choice(_PRICES),
            )
            overrides = {
                "_sdc_level_0_id": position,
                "product_id": rng.choice([None, 7]),
                "title": rng.choice([None, "", 'A "big",\r\ncup 🍵']),
                "vendor": rng.choice([None, "", " ", "Émile ", "émile", "\tÉmile"]),
                "product_exists": rng.choice([None, True, False]),
                "_sdc_batched_at": _random_arrival_time(rng, order["_sdc_batched_at"]),
            }
            order_lines.append(
                make_order_line(len(order_lines), order["id"], *line_args, **overrides)
            )
    return order_lines


def _generate_refunds(rng: random.Random, order_lines: list[Record]) -> list[Record]:
    def random_refund(refund_id: int, order_line: Record) -> Record:
        subtotal = rng.choice([None, Decimal("1.99")])
        overrides = {
            "subtotal": subtotal,
            "_sdc_batched_at": _random_arrival_time(rng, order_line["_sdc_batched_at"]),
        }
        return make_refund(
            refund_id,
            order_line["id"] if refund_id % 40 else -1,
            rng.choice([None, 0, 1, 1, 9]),
            **overrides
        )

    return _add_duplicates(
        rng,
        [
            random_refund(*pair)
            for pair in enumerate(rng.choices(order_lines[::4], k=300))
        ],
    )


def _generate_discounts(rng: random.Random, order_lines: list[Record]) -> list[Record]:
    def random_discount(order_line: Record) -> Record:
        return {
            "_sdc_source_key_id": order_line["_sdc_source_key_id"],
            "_sdc_level_0_id": order_line["_sdc_level_0_id"] + rng.choice([0, 0, 0, 5]),
            "amount_set__shop_money__amount": rng.choice(
                [None, Decimal("0.25"), Decimal("9.99")]
            ),
        }

    return _add_duplicates(
        rng,
        [random_discount(order_line) for order_line in rng.choices(order_lines, k=300)],
    )


def _generate_purchasing_tables(rng: random.Random) -> dict[str, list[Record]]:
    orders, receipts = [], []
    for order_id in range(400):
        event_time = _random_event_time(rng)
        overrides = {
            "supplier_id": rng.choice([1, 1, 2, 99, None]),
            "location_id": rng.choice([*_LOCATION_IDS, None]),
            "variant_id": rng.choice([*_VARIANT_IDS, None]),
            "due_date": rng.choice(
                [None, event_time.date() + timedelta(days=rng.randint(-1, 3)), date.max]
            ),
            "cancelled_at": rng.choice([None, None, _random_event_time(rng)]),
        }
        ordered_at = rng.choice(
            [event_time] * 9 + [None, datetime(2202, 1, 1), datetime(1900, 1, 1)]
        )
        orders.append(
            make_purchase_order(
                order_id, ordered_at, rng.choice([None, 0, 3, 5, 5, 8]), **overrides
            )
        )
        for _ in range(rng.randrange(4)):
            received_at = rng.choice(
                [
                    None,
                    *(
                        event_time + timedelta(hours=hours)
                        for hours in (-1, 0, 24, 24, 50)
                    ),
                ]
            )
            receipts.append(
                make_goods_receipt(
                    len(receipts),
                    order_id or -1,
                    received_at,
                    rng.choice([None, -2, 0, 2, 3, 5, 9]),
                )
            )
    return {"purchase_orders": orders, "goods_receipts": _add_duplicates(rng, receipts)}
