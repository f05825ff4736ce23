"""Schemas and validation rules for each feed.

Loading, cleaning, auditing and merging are all driven by these definitions, so new feeds and rules
only need to be added here.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

LOAD_TIME = "ingestion_timestamp"

# Metadata columns added during ingestion and merging.
METADATA_COLUMNS = (
    LOAD_TIME,
    "arrived_at",
    "batch_id",
    "file_id",
    "first_batch",
    "key_range",
    "row_no",
    "verdict",
)


@dataclass(frozen=True)
class ForeignKey:
    """A column that must reference the primary key of a valid row in the ``parent`` feed."""

    column: str
    parent: str

    @property
    def fault(self) -> str:
        """The rejection reason for a row with no matching parent, such as ``no_order``."""
        return "no_" + self.column.removesuffix("_id")


@dataclass(frozen=True)
class Feed:
    """The schema and validation rules of a feed.

    Attributes:
        columns: required columns and their SQL types at ingestion. The first is the primary key; the rest,
            in order, break ties between versions of a key with the same load time.
        positive: columns that must be greater than zero.
        allowed: string columns and their allowed values, compared after trimming and lowercasing.
        dates: string columns to parse as dates.
        money: numeric columns to cast to the decimal money type.
        totals: derived money columns, each the product of a quantity and a rounded price.
        foreign_keys: validated against the cleaned parent feed; violations are reported in this order.
    """

    name: str
    columns: Mapping[str, str]
    positive: tuple[str, ...] = ()
    allowed: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    dates: tuple[str, ...] = ()
    money: tuple[str, ...] = ()
    totals: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def attributes(self) -> list[str]:
        return list(self.columns)[1:]

    @property
    def parents(self) -> list[str]:
        return [fk.parent for fk in self.foreign_keys]

    @property
    def schema(self) -> str:
        """The schema of ingested rows, as a DDL string."""
        column_types = {**self.columns, LOAD_TIME: "timestamp_ntz"}
        return ", ".join(
            f"{name} {data_type}" for name, data_type in column_types.items()
        )

    def extras(self, columns: Iterable[str]) -> list[str]:
        """Return the sorted names of source columns that the feed doesn't declare."""
        return sorted(
            set(columns).difference(self.columns, self.totals, METADATA_COLUMNS)
        )

    def decisive(self) -> Feed:
        """Return a copy of the feed pruned to the columns needed to validate a key.

        Ties are broken from left to right, so columns after the last validated one cannot affect the result.
        """
        names = list(self.columns)
        validated_cols = [
            self.key,
            *self.positive,
            *self.allowed,
            *[fk.column for fk in self.foreign_keys],
        ]
        columns = {
            name: self.columns[name]
            for name in names[: max(map(names.index, validated_cols)) + 1]
        }
        return replace(self, columns=columns, dates=(), money=(), totals={})


SHIPMENT_STATUSES = ("shipped", "delivered", "late")

CUSTOMERS = Feed(
    "customers",
    {"customer_id": "bigint", "city": "string", "signup_date": "string"},
    dates=("signup_date",),
)
PRODUCTS = Feed(
    "products",
    {
        "product_id": "bigint",
        "category_id": "bigint",
        "supplier_id": "bigint",
        "price": "double",
    },
    positive=("price",),
    money=("price",),
)
ORDERS = Feed(
    "orders",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "store_id": "bigint",
        "order_date": "string",
        "promotion_id": "bigint",
    },
    dates=("order_date",),
    foreign_keys=(ForeignKey("customer_id", "customers"),),
)
ORDER_ITEMS = Feed(
    "order_items",
    {
        "order_item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "qty": "int",
        "price": "double",
    },
    positive=("price", "qty"),
    money=("price",),
    totals={"total_price": ("qty", "price")},
    foreign_keys=(
        ForeignKey("order_id", "orders"),
        ForeignKey("product_id", "products"),
    ),
)
PAYMENTS = Feed(
    "payments",
    {"payment_id": "bigint", "order_id": "bigint", "amount": "double"},
    positive=("amount",),
    money=("amount",),
    foreign_keys=(ForeignKey("order_id", "orders"),),
)
SHIPMENTS = Feed(
    "shipments",
    {"shipment_id": "bigint", "order_id": "bigint", "status": "string"},
    allowed={"status": SHIPMENT_STATUSES},
    foreign_keys=(ForeignKey("order_id", "orders"),),
)
RETURNS = Feed(
    "returns",
    {"return_id": "bigint", "order_item_id": "bigint", "refund": "double"},
    positive=("refund",),
    money=("refund",),
    foreign_keys=(ForeignKey("order_item_id", "order_items"),),
)

# Listed in dependency order: parent feeds precede the feeds that reference them.
FEEDS: Mapping[str, Feed] = {
    feed.name: feed
    for feed in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS, SHIPMENTS, RETURNS)
}

# The feeds that the star schema is built from.
STAR_FEEDS = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
