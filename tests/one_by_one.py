"""Row-by-row reference implementation of the shop's write rules, used to verify the set-based operators."""

from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import count

from tests.helpers import expected_rows
from tillhouse.schema import ORDER_STATUSES, TABLES, Kind

_VALUE_PARSERS = {
    Kind.ID: int,
    Kind.INT: int,
    Kind.MONEY: lambda text: Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP),
    Kind.TIME: datetime.fromisoformat,
    Kind.FLAG: lambda text: text == "1",
    Kind.TEXT: str,
    Kind.UUID: str.lower,
}


def fold(text):
    return text.rstrip(" ").lower()


def deduplicate_feed(rows):
    """Deduplicate rows by key, which is the first column of every feed."""
    return list({row[0]: row for row in rows}.values())


class ReferenceDatabase:
    """In-memory database that applies writes one row at a time.

    Each write method either applies the change and returns None, or leaves the tables unchanged and
    returns the rejection reason.
    """

    def __init__(self, tables):
        self.rows = defaultdict(
            list, {name: list(rows) for name, rows in tables.items() if name in TABLES}
        )
        self.rows["category_characteristics"] = sorted(
            {
                (row[0], entry)
                for row in self.rows["categories"]
                for entry in row[3]
                if entry is not None
            }
        )
        sources = {
            name: self.rows[name]
            for name in ("customers", "products", "characteristic_values")
        }
        sources["addresses"] = [row[2:] for row in tables.get("address_changes", [])]
        self.ids = {
            name: count(max((row[0] for row in rows), default=0) + 1)
            for name, rows in sources.items()
        }

    def find(self, table, key):
        return next((row for row in self.rows[table] if row[0] == key), None)

    def write_address(self, row):
        if not self.find("customers", row[1]):
            return "orphan"
        other_rows = [old for old in self.rows["addresses"] if old[0] != row[0]]
        updated_rows = [
            (*old[:-1], False) if row[-1] and old[-1] and old[1] == row[1] else old
            for old in other_rows
        ]
        self.rows["addresses"] = [*updated_rows, row]

    def update_product(self, seq, changed_at, product_id, *updates):
        old = self.find("products", product_id)
        if not old:
            return "orphan"
        new = (
            product_id,
            *(
                current if value is None else value
                for value, current in zip(updates, old[1:])
            ),
            old[4],
        )
        if new[2:4] != old[2:4]:
            self.rows["price_history"].append((seq, product_id, changed_at, *old[2:4]))
        self.rows["products"][self.rows["products"].index(old)] = new

    def save_order(
        self, request_id, _, requested_at, customer_id, basket, strict=False
    ):
        customer, basket = self.find("customers", customer_id), basket or []
        if customer and customer[-1] and not strict:
            return "blocked_customer"
        if not customer:
            return "unknown_customer"
        if any(entry is None or None in entry for entry in basket):
            return "null_line_field"
        if not all(self.find("products", entry[0]) for entry in basket):
            return "unknown_product"
        if not all(self.find("characteristic_values", entry[2]) for entry in basket):
            return "unknown_characteristic"
        new_links = {(entry[0], entry[2]) for entry in basket} - set(
            self.rows["product_characteristics"]
        )
        if strict and len(new_links) < len(basket):
            return "duplicate_link"
        self.rows["shop_orders"].append(
            (request_id, customer_id, requested_at, "Received")
        )
        self.rows["order_details"] += [(request_id, *entry[:2]) for entry in basket]
        self.rows["product_characteristics"] += new_links

    def insert(self, seq, target, payload):
        table = TABLES[target]
        values = {
            field.name: (
                None
                if field.secret or payload[field.name] is None
                else _VALUE_PARSERS[field.kind](payload[field.name])
            )
            for field in table.payload_fields
        }
        key = tuple(values.get(column) for column in table.key)
        key_exists = bool(key) and any(
            row[: len(key)] == key for row in self.rows[target]
        )
        if target == "categories" and key_exists:
            return "duplicate"
        if target == "shop_orders" and fold(values["order_status"]) not in map(
            fold, ORDER_STATUSES
        ):
            return "bad_status"
        for fk in table.foreign_keys:
            is_self_reference = fk.parent == target and (values[fk.column],) == key
            if (
                values[fk.column] is not None
                and not is_self_reference
                and not self.find(fk.parent, values[fk.column])
            ):
                return (
                    f"unknown_{fk.column.removesuffix('_id')}"
                    if target == "order_details"
                    else "orphan"
                )
        if key_exists or (
            table.unique
            and fold(values["email"]) in (fold(row[4]) for row in self.rows[target])
        ):
            return "duplicate"
        values |= {"seq": seq, "characteristic_ids": []}
        if table.identity:
            values[table.identity] = next(self.ids[target])
        row = tuple(values[column] for column in table.columns)
        if target == "addresses":
            return self.write_address(row)
        self.rows[target].append(row)


def replay(tables, data_dir, as_of):
    """Replay all four feeds up to `as_of`. Return the database and the rejected writes as (feed, seq, reason)."""
    database = ReferenceDatabase(tables)
    feeds = {
        "import_rows": [
            (
                seq,
                seq,
                sent_at,
                lambda row=(seq, target, payload), error=error: error
                or database.insert(*row),
            )
            for seq, sent_at, target, payload, error in expected_rows(
                data_dir, "checked_imports"
            )
        ],
        "address_changes": [
            (row[0], row[0], row[1], lambda row=row: database.write_address(row[2:]))
            for row in deduplicate_feed(tables["address_changes"])
        ],
        "product_updates": [
            (row[0], row[0], row[1], lambda row=row: database.update_product(*row))
            for row in deduplicate_feed(tables["product_updates"])
        ],
        "order_requests": [
            (row[1], row[0], row[2], lambda row=row: database.save_order(*row))
            for row in deduplicate_feed(tables["order_requests"])
        ],
    }
    timeline = []
    for feed, events in feeds.items():
        watermark = datetime.min
        for seq, key, event_time, write in sorted(events):
            watermark = max(watermark, event_time)
            timeline.append((watermark, feed, seq, key, write))
    outcomes = [
        (feed, seq, write())
        for watermark, feed, seq, _, write in sorted(timeline)
        if watermark <= as_of
    ]
    return database, [outcome for outcome in outcomes if outcome[2]]
