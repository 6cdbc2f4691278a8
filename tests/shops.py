"""Shop datasets for tests. All names, emails, addresses and passwords are synthetic."""

import json
import random
import uuid
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.schema import (
    CATEGORIES,
    FEEDS,
    ORDER_STATUSES,
    BASE_TABLES,
    TABLES,
    Kind,
)

_BASKET_ENTRY_TYPE = pa.struct(
    [
        ("product_id", pa.int64()),
        ("quantity", pa.int32()),
        ("characteristic_id", pa.int64()),
    ]
)
_ARROW_TYPES = {
    Kind.ID: pa.int64(),
    Kind.INT: pa.int32(),
    Kind.MONEY: pa.decimal128(10, 2),
    Kind.TIME: pa.timestamp("us"),
    Kind.FLAG: pa.bool_(),
    Kind.TEXT: pa.string(),
    Kind.UUID: pa.string(),
    Kind.ID_LIST: pa.list_(pa.int64()),
    Kind.BASKET: pa.list_(_BASKET_ENTRY_TYPE),
}

PASSWORD = "made-up-secret"


def write_rows(path, table, rows):
    columns = {
        field.name: pa.array([row[index] for row in rows], _ARROW_TYPES[field.kind])
        for index, field in enumerate(table.fields)
    }
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_shop(folder, **tables):
    """Write one Parquet file per table from row tuples keyed by table name. Omitted tables are written empty."""
    for table in (*BASE_TABLES, *FEEDS):
        write_rows(
            Path(folder) / f"{table.name}.parquet", table, tables.pop(table.name, [])
        )
    assert not tables
    return str(folder)


def address(
    seq,
    address_id,
    customer_id,
    is_primary,
    changed_at=datetime(2022, 1, 1),
    street="1 Mill Lane",
):
    return (
        seq,
        changed_at,
        address_id,
        customer_id,
        street,
        None,
        "Eastwick",
        "Arland",
        "01234",
        is_primary,
    )


def import_row(seq, target, sent_at=datetime(2023, 1, 5), **fields):
    return (seq, sent_at, target, json.dumps(fields))


# Small enough to calculate every expected result by hand.
SMALL_SHOP = {
    "customers": [
        (1, datetime(2022, 1, 1), "Ada", "Reed", "ada@shop.example", None, False),
        (2, datetime(2022, 1, 1), "Ben", "Reed", "ben@shop.example", None, False),
        (3, datetime(2022, 1, 1), "Cy", "Moor", "cy@shop.example", None, True),
    ],
    "address_changes": [
        address(1, 1, 1, True),
        address(2, 2, 1, True),
        address(3, 3, 2, False),
        address(4, 4, 3, True),
    ],
    "categories": [
        (
            category_id,
            f"Category {category_id}",
            parent_id,
            [3] if category_id == 8 else [],
        )
        for category_id, parent_id in enumerate(
            [None, 1, 1, 1, None, 5, 5, 5, None, 9, 9], start=1
        )
    ],
    "characteristic_values": [
        (number, "Shade", f"Shade {number}") for number in range(1, 6)
    ],
    "products": [
        (1, "Kettle", Decimal(10), Decimal(20), 1),
        (2, "Ladle", Decimal(5), Decimal(15), 2),
        (3, "Tray", Decimal(8), Decimal(18), 3),
    ],
    "order_requests": [
        (1, 1, datetime(2023, 1, 10), 1, [(1, 2, 1)]),
        (2, 2, datetime(2023, 1, 10), 2, [(1, 2, 2), (2, 1, 3)]),
    ],
    "product_updates": [
        (1, datetime(2023, 1, 11), 1, None, None, Decimal(500)),
        (2, datetime(2023, 1, 12), 1, None, Decimal(200), None),
        (3, datetime(2023, 1, 13), 1, "Copper Kettle", None, None),
    ],
}

ALL_BLOCKED_SHOP = SMALL_SHOP | {
    "customers": [(*row[:-1], True) for row in SMALL_SHOP["customers"]]
}


class _EdgeCaseShopGenerator:
    """Generate random rows covering the edge cases the schemas allow: hot keys with a third of the rows, ties,
    timestamps on report boundaries, nulls, duplicates, cycles, orphans, unusual text and malformed payloads.
    """

    TEXTS = (
        "Oak",
        "oak ",
        " OAK",
        "",
        "Écru",
        "Дъб",
        'a,"b"',
        "two\r\nlines",
        "back\\slash",
        r"\N",
        "%0A",
        "🌿",
    )
    BOUNDS = (
        "2022-01-01",
        "2022-10-01",
        "2022-10-03",
        "2022-12-02",
        "2022-12-31",
        "2023-01-01",
        "2022-03-13 02:30",
    )
    STATUSES = (
        *ORDER_STATUSES,
        "payment approved  ",
        "PAYMENT APPROVED",
        "unpaid ",
        " Shipped",
        "",
    )

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.customer_ids = [*range(1, 60), -4, 2**40]
        self.product_ids = [*range(1, 40), 0, -7, 2**41]
        self.category_ids = [*range(1, 56)]
        self.characteristic_ids = [*range(1, 9)]
        self.order_ids = [self.new_order_id() for _ in range(700)]
        self.resent_order_ids = [self.new_order_id() for _ in range(300)]
        self.imported_order_ids = [self.new_order_id() for _ in range(40)]

    def new_order_id(self):
        return str(uuid.UUID(int=self.random.getrandbits(128), version=4))

    def pick(self, *choices):
        return self.random.choice(choices)

    def key(self, known_ids, *extra_ids):
        draw = self.random.random()
        return (
            known_ids[0]
            if draw < 0.33
            else self.pick(*extra_ids) if draw > 0.94 else self.pick(*known_ids)
        )

    def customer(self):
        return self.key(self.customer_ids, 999, 2**40 + 1, 2**40 + 9)

    def product(self):
        return self.key(self.product_ids, 999, 2**41 + 1, 2**41 + 20)

    def characteristic(self):
        return self.key(self.characteristic_ids, 999, 9, 30)

    def price(self):
        return Decimal(
            self.pick(
                "0", "0.05", "4.45", "4.45", "12.50", "19.99", "-1.15", "99999999.99"
            )
        )

    def time(self):
        if self.random.random() < 0.3:
            return datetime.fromisoformat(self.pick(*self.BOUNDS)) + timedelta(
                microseconds=self.pick(0, 0, 0, 1, -1),
                minutes=self.pick(0, 0, 10),
                days=self.pick(0, 0, 7, -7),
            )
        return datetime(2021, 11, 1) + timedelta(
            days=self.random.randrange(440), hours=self.pick(0, 0, 13)
        )

    def feed_time(self, seq, n_rows):
        return datetime(2022, 12, 20) + timedelta(
            days=seq * 30 // n_rows - self.pick(0, 0, 0, 0, 3)
        )

    def delivered(self, rows):
        with_duplicates = [
            *rows,
            *self.random.sample(rows, len(rows) // 10),
            *[rows[5]] * 40,
        ]
        return self.random.sample(with_duplicates, len(with_duplicates))

    def categories(self):
        parents = {
            1: None,
            2: None,
            3: 1,
            4: 2,
            5: 6,
            6: 5,
            7: 5,
            8: 8,
            9: 999,
            10: 9,
            11: 3,
        }
        parents |= {category_id: category_id - 1 for category_id in range(12, 56)}
        return [
            (
                category_id,
                self.pick(*self.TEXTS),
                parent_id,
                self.pick([], [], [1], [2, 2, None], [999, 3]),
            )
            for category_id, parent_id in parents.items()
        ]

    def order_details(self):
        order_ids = [*self.order_ids[20:], self.new_order_id()]
        lines = [
            (order_id, self.product(), self.pick(1, 1, 1, 2, 0, -3))
            for order_id in order_ids
            for _ in range(self.pick(1, 1, 2, 4, 7))
        ]
        bundle_lines = [
            (order_id, product_id, 1)
            for order_id in order_ids[:12]
            for product_id in (2, 3, 11, 0, -7)
        ]
        skewed_lines = [
            (order_ids[0], self.product(), self.pick(1, 2**31 - 1)) for _ in range(900)
        ]
        resent_lines = [
            (order_id, product_id, 1)
            for order_id in self.resent_order_ids
            for product_id in self.pick((1, 2), (1, 2), (2, 1), (1, 2, 2))
        ]
        return lines + bundle_lines + skewed_lines + resent_lines

    def shop_orders(self):
        start = datetime(2022, 5, 1)
        return [
            *(
                (order_id, self.customer(), self.time(), self.pick(*self.STATUSES))
                for order_id in self.order_ids
            ),
            *(
                (
                    order_id,
                    1,
                    start + timedelta(minutes=5 * self.random.randrange(400)),
                    "Unpaid",
                )
                for order_id in self.resent_order_ids
            ),
        ]

    def basket(self):
        entries = [
            (self.product(), self.pick(1, 2, 0, -1), self.characteristic())
            for _ in range(self.pick(1, 2, 4))
        ]
        entries_with_null = [
            *entries,
            self.pick(None, (None, 1, 1), (1, None, 1), (1, 1, None)),
        ]
        return self.pick(*[entries] * 9, entries_with_null, [], None)

    def payload_value(self, table, field):
        if self.random.random() < 0.04:
            return self.pick(
                None,
                "",
                " 1",
                "1\n",
                "1e3",
                "x" * 300,
                "9" * 20,
                "2023-02-30",
                "99999999.995",
                "٣",
            )
        new_categories = range(100, 140)
        generators_by_name = {
            "email": lambda: self.pick(
                "User7@Shop.example  ",
                "hot@shop.example",
                f"{self.random.random()}@x.example",
            ),
            "password_text": lambda: PASSWORD,
            "order_status": lambda: self.pick(*self.STATUSES),
            "order_id": lambda: self.pick(str.upper, str)(
                self.pick(*self.imported_order_ids, *self.order_ids[:9])
            ),
            "customer_id": self.customer,
            "product_id": lambda: f"{self.product():03d}",
            "characteristic_id": self.characteristic,
            "category_id": lambda: self.pick(
                *new_categories,
                *self.category_ids[: 3 if table == CATEGORIES else None],
            ),
            "parent_id": lambda: self.pick(None, None, 1, 4, 998, 999, *new_categories),
        }
        generators_by_kind = {
            Kind.TEXT: lambda: self.pick(
                *self.TEXTS, "🌿" * (field.max_length or 1) + "  "
            ),
            Kind.FLAG: lambda: self.pick("0", "1", 1),
            Kind.INT: lambda: self.pick("1", "-2", 3, "2147483647", "2147483648"),
            Kind.MONEY: lambda: self.pick(
                "1.005", "-1.005", "7", 12345678.905, "099999999.994"
            ),
            Kind.TIME: lambda: self.pick(
                "2020-02-29", "2022-03-13 02:30:00", "2021-05-06 07:08:09.123456"
            ),
        }
        return (generators_by_name.get(field.name) or generators_by_kind[field.kind])()

    def import_row(self, seq, n_rows):
        table = self.pick(*TABLES.values())
        included_fields = [
            field for field in table.payload_fields if self.random.random() > 0.05
        ]
        fields = {
            field.name: self.payload_value(table, field) for field in included_fields
        }
        text = json.dumps(
            fields | self.pick({}, {"Password": PASSWORD}),
            ensure_ascii=self.pick(True, False),
        )
        target = self.pick(*[table.name] * 40, None, "Customers")
        return (
            seq * 3,
            self.feed_time(seq, n_rows),
            target,
            self.pick(*[text] * 60, text[:-4], f"[{text}]", "", None),
        )

    def tables(self):
        def nullable(generate):
            return self.pick(None, generate())

        def text():
            return self.pick(*self.TEXTS)

        def flag():
            return self.pick(True, False, False, None)

        def address_change(seq):
            address_id = self.key(range(1, 120), 120)
            customer_id = (
                self.customer_ids[address_id // 2]
                if self.random.random() < 0.5
                else self.customer()
            )
            street = self.pick(str.upper, str)(f"{self.random.randrange(25)} Mill Lane")
            address_fields = (
                street,
                nullable(text),
                self.pick("Oak", " oak ", "Дъб"),
                "Arland",
                "007",
            )
            return (
                seq,
                self.time(),
                address_id,
                customer_id,
                *address_fields,
                self.pick(True, flag()),
            )

        def order_request(index):
            requested_at = self.feed_time(index, 400)
            customer_id = self.pick(None, *[self.customer()] * 20)
            return (200 - index, index // 2, requested_at, customer_id, self.basket())

        return {
            "customers": [
                (
                    customer_id,
                    nullable(self.time),
                    text(),
                    text(),
                    f"user{customer_id % 50}@shop.example",
                    None,
                    flag(),
                )
                for customer_id in self.customer_ids
            ],
            "categories": self.categories(),
            "characteristic_values": [
                (value_id, self.pick("Shade", "shade "), text())
                for value_id in self.characteristic_ids
            ],
            "products": [
                (
                    product_id,
                    text(),
                    self.price(),
                    self.price(),
                    self.key(self.category_ids, 5, 9, 999),
                )
                for product_id in (*self.product_ids, 77, 78)
            ],
            "product_characteristics": sorted(
                {(self.product(), self.characteristic()) for _ in range(130)}
            ),
            "shop_orders": self.shop_orders(),
            "order_details": self.order_details(),
            "price_history": [
                (seq, self.product(), self.time(), self.price(), self.price())
                for seq in range(400)
            ],
            "address_changes": self.delivered(
                [address_change(seq) for seq in range(-20, 480)]
            ),
            "product_updates": self.delivered(
                [
                    (
                        seq,
                        self.feed_time(seq, 500),
                        self.product(),
                        *map(nullable, (text, self.price, self.price)),
                    )
                    for seq in range(500)
                ]
            ),
            "order_requests": self.delivered(
                [order_request(seq) for seq in range(400)]
            ),
            "import_rows": self.delivered(
                [self.import_row(seq, 1500) for seq in range(1500)]
            ),
        }


def generate_edge_case_tables(seed):
    return _EdgeCaseShopGenerator(seed).tables()


EDGE_CASE_SHOP = generate_edge_case_tables(seed=1)
