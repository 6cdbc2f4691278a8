"""Schemas, keys and constraints for the shop's ten tables and four change feeds."""

from dataclasses import dataclass
from enum import Enum, auto

RECEIVED = "Received"
UNPAID = "Unpaid"
PAYMENT_APPROVED = "Payment Approved"
PREPARED_TO_SHIP = "Prepared to Ship"
SHIPPED = "Shipped"
# All valid order statuses.
ORDER_STATUSES = (RECEIVED, UNPAID, PAYMENT_APPROVED, PREPARED_TO_SHIP, SHIPPED)


class Kind(Enum):
    """The logical type of a column, which determines its Spark type and text format."""

    ID = auto()
    INT = auto()
    MONEY = auto()
    TIME = auto()
    FLAG = auto()
    TEXT = auto()
    UUID = auto()
    ID_LIST = auto()
    BASKET = auto()

    @property
    def spark_type(self) -> str:
        return _SPARK_TYPES[self]


_SPARK_TYPES = {
    Kind.ID: "bigint",
    Kind.INT: "int",
    Kind.MONEY: "decimal(10,2)",
    Kind.TIME: "timestamp_ntz",
    Kind.FLAG: "boolean",
    Kind.TEXT: "string",
    Kind.UUID: "string",
    Kind.ID_LIST: "array<bigint>",
    Kind.BASKET: "array<struct<product_id: bigint, quantity: int, characteristic_id: bigint>>",
}


class Default(Enum):
    """The default value for a column omitted from an insert."""

    NOW = auto()
    FALSE = auto()


@dataclass(frozen=True)
class Field:
    """A column definition. `assigned` columns are populated at load time; `secret` columns are never displayed."""

    name: str
    kind: Kind
    max_length: int | None = None
    nullable: bool = False
    default: Default | None = None
    allowed: tuple[str, ...] = ()
    assigned: bool = False
    secret: bool = False

    @property
    def spark_type(self) -> str:
        return self.kind.spark_type


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must reference a key in the `parent` table."""

    column: str
    parent: str

    @property
    def parent_key(self) -> str:
        (key,) = TABLES[self.parent].key
        return key


@dataclass(frozen=True)
class Table:
    """A table schema and its constraints. Without a primary key, duplicate rows are allowed and all are counted."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    unique: str | None = None
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.spark_type}" for field in self.fields)

    @property
    def payload_fields(self) -> list[Field]:
        """The fields allowed in an insert payload."""
        return [field for field in self.fields if not field.assigned]

    @property
    def identity(self) -> str | None:
        """The auto-increment key column assigned at load time, if any."""
        return next(
            (
                field.name
                for field in self.fields
                if field.assigned and field.name in self.key
            ),
            None,
        )


@dataclass(frozen=True, kw_only=True)
class Feed(Table):
    """A change log applied in `seq` order. Rows with the same key are duplicate deliveries."""

    time_column: str


CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", Kind.ID, assigned=True),
        Field("created_at", Kind.TIME, nullable=True, default=Default.NOW),
        Field("first_name", Kind.TEXT, 55),
        Field("last_name", Kind.TEXT, 55),
        Field("email", Kind.TEXT, 255),
        Field("password_text", Kind.TEXT, 255, nullable=True, secret=True),
        Field("is_blocked", Kind.FLAG, nullable=True, default=Default.FALSE),
    ),
    key=("customer_id",),
    unique="email",
)

ADDRESSES = Table(
    "addresses",
    (
        Field("address_id", Kind.ID, assigned=True),
        Field("customer_id", Kind.ID),
        Field("address_line1", Kind.TEXT, 255),
        Field("address_line2", Kind.TEXT, 255, nullable=True),
        Field("city", Kind.TEXT, 255),
        Field("country", Kind.TEXT, 255),
        Field("zipcode", Kind.TEXT, 255),
        Field("is_primary", Kind.FLAG, nullable=True, default=Default.FALSE),
    ),
    key=("address_id",),
    foreign_keys=(ForeignKey("customer_id", "customers"),),
)

CATEGORIES = Table(
    "categories",
    (
        Field("category_id", Kind.ID),
        Field("category_name", Kind.TEXT, 255),
        Field("parent_id", Kind.ID, nullable=True),
        Field("characteristic_ids", Kind.ID_LIST, assigned=True),
    ),
    key=("category_id",),
    foreign_keys=(ForeignKey("parent_id", "categories"),),
)

CHARACTERISTIC_VALUES = Table(
    "characteristic_values",
    (
        Field("characteristic_id", Kind.ID, assigned=True),
        Field("characteristic_type", Kind.TEXT, 255),
        Field("characteristic_name", Kind.TEXT, 255),
    ),
    key=("characteristic_id",),
)

CATEGORY_CHARACTERISTICS = Table(
    "category_characteristics",
    (Field("category_id", Kind.ID), Field("characteristic_id", Kind.ID)),
    key=("category_id", "characteristic_id"),
    foreign_keys=(
        ForeignKey("category_id", "categories"),
        ForeignKey("characteristic_id", "characteristic_values"),
    ),
)

PRODUCTS = Table(
    "products",
    (
        Field("product_id", Kind.ID, assigned=True),
        Field("product_name", Kind.TEXT, 50),
        Field("shipping_price", Kind.MONEY),
        Field("selling_price", Kind.MONEY),
        Field("category_id", Kind.ID),
    ),
    key=("product_id",),
    foreign_keys=(ForeignKey("category_id", "categories"),),
)

PRODUCT_CHARACTERISTICS = Table(
    "product_characteristics",
    (Field("product_id", Kind.ID), Field("characteristic_id", Kind.ID)),
    key=("product_id", "characteristic_id"),
    foreign_keys=(
        ForeignKey("product_id", "products"),
        ForeignKey("characteristic_id", "characteristic_values"),
    ),
)

SHOP_ORDERS = Table(
    "shop_orders",
    (
        Field("order_id", Kind.UUID),
        Field("customer_id", Kind.ID),
        Field("order_date", Kind.TIME, default=Default.NOW),
        Field("order_status", Kind.TEXT, 30, allowed=ORDER_STATUSES),
    ),
    key=("order_id",),
    foreign_keys=(ForeignKey("customer_id", "customers"),),
)

ORDER_DETAILS = Table(
    "order_details",
    (
        Field("order_id", Kind.UUID),
        Field("product_id", Kind.ID),
        Field("quantity", Kind.INT),
    ),
    foreign_keys=(
        ForeignKey("order_id", "shop_orders"),
        ForeignKey("product_id", "products"),
    ),
)

PRICE_HISTORY = Table(
    "price_history",
    (
        Field("seq", Kind.ID, assigned=True),
        Field("product_id", Kind.ID),
        Field("price_date", Kind.TIME),
        Field("shipping_price", Kind.MONEY),
        Field("selling_price", Kind.MONEY),
    ),
    foreign_keys=(ForeignKey("product_id", "products"),),
)

ADDRESS_CHANGES = Feed(
    "address_changes",
    (Field("seq", Kind.ID), Field("changed_at", Kind.TIME), *ADDRESSES.fields),
    key=("seq",),
    time_column="changed_at",
)

PRODUCT_UPDATES = Feed(
    "product_updates",
    (
        Field("seq", Kind.ID),
        Field("changed_at", Kind.TIME),
        Field("product_id", Kind.ID),
        Field("product_name", Kind.TEXT, 50, nullable=True),
        Field("shipping_price", Kind.MONEY, nullable=True),
        Field("selling_price", Kind.MONEY, nullable=True),
    ),
    key=("seq",),
    time_column="changed_at",
)

ORDER_REQUESTS = Feed(
    "order_requests",
    (
        Field("request_id", Kind.ID),
        Field("seq", Kind.ID),
        Field("requested_at", Kind.TIME),
        Field("customer_id", Kind.ID, nullable=True),
        Field("basket", Kind.BASKET, nullable=True),
    ),
    key=("request_id",),
    time_column="requested_at",
)

IMPORT_ROWS = Feed(
    "import_rows",
    (
        Field("seq", Kind.ID),
        Field("sent_at", Kind.TIME),
        Field("target_table", Kind.TEXT, nullable=True),
        Field("payload", Kind.TEXT, nullable=True, secret=True),
    ),
    key=("seq",),
    time_column="sent_at",
)

# All ten tables in dependency order (parents before children).
TABLES = {
    table.name: table
    for table in (
        CUSTOMERS,
        ADDRESSES,
        CATEGORIES,
        CHARACTERISTIC_VALUES,
        CATEGORY_CHARACTERISTICS,
        PRODUCTS,
        PRODUCT_CHARACTERISTICS,
        SHOP_ORDERS,
        ORDER_DETAILS,
        PRICE_HISTORY,
    )
}

# A snapshot stores eight tables. Addresses are derived from their change feed, and category links from categories.
BASE_TABLES = tuple(
    table
    for table in TABLES.values()
    if table not in (ADDRESSES, CATEGORY_CHARACTERISTICS)
)

FEEDS = (IMPORT_ROWS, ADDRESS_CHANGES, PRODUCT_UPDATES, ORDER_REQUESTS)
