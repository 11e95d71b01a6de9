"""Declared schemas, keys, references and length limits of the nine marketplace feeds.

Every feed is read with the schema declared here, never an inferred one, so that a feed whose files drift from the
contract fails at read time instead of silently changing a mart. The same metadata drives validation (NOT NULL,
lengths, score range), deduplication (keys) and referential checks (foreign keys).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STR = T.StringType()
INT = T.IntegerType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)
COORD = T.DecimalType(18, 15)


@dataclass(frozen=True)
class FeedSpec:
    """Declared shape of one feed and of the raw table loaded from it."""

    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def non_key_columns(self) -> list[str]:
        return [c for c in self.columns if c not in self.key]

    @property
    def required(self) -> tuple[str, ...]:
        """Columns that may not be NULL: the key plus the declared NOT NULL columns."""
        return tuple(self.key) + tuple(c for c in self.not_null if c not in self.key)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Declared maximum string lengths: ids 32, zip prefixes 5, states 2, cities and category names 50,
# order status and payment type 20 characters.
ID_LEN, ZIP_LEN, STATE_LEN, NAME_LEN, CODE_LEN = 32, 5, 2, 50, 20

PRODUCT_CATEGORIES = FeedSpec(
    "product_categories",
    _schema(("product_category_name", STR), ("product_category_name_english", STR)),
    key=("product_category_name",),
    max_length={"product_category_name": NAME_LEN, "product_category_name_english": NAME_LEN},
)

CUSTOMERS = FeedSpec(
    "customers",
    _schema(
        ("customer_id", STR),
        ("customer_unique_id", STR),
        ("customer_zip_code_prefix", STR),
        ("customer_city", STR),
        ("customer_state", STR),
    ),
    key=("customer_id",),
    not_null=("customer_unique_id",),
    max_length={
        "customer_id": ID_LEN,
        "customer_unique_id": ID_LEN,
        "customer_zip_code_prefix": ZIP_LEN,
        "customer_city": NAME_LEN,
        "customer_state": STATE_LEN,
    },
)

SELLERS = FeedSpec(
    "sellers",
    _schema(("seller_id", STR), ("seller_zip_code_prefix", STR), ("seller_city", STR), ("seller_state", STR)),
    key=("seller_id",),
    max_length={
        "seller_id": ID_LEN,
        "seller_zip_code_prefix": ZIP_LEN,
        "seller_city": NAME_LEN,
        "seller_state": STATE_LEN,
    },
)

GEOLOCATION = FeedSpec(
    "geolocation",
    _schema(
        ("geolocation_zip_code_prefix", STR),
        ("geolocation_lat", COORD),
        ("geolocation_lng", COORD),
        ("geolocation_city", STR),
        ("geolocation_state", STR),
    ),
    not_null=("geolocation_zip_code_prefix",),
    max_length={
        "geolocation_zip_code_prefix": ZIP_LEN,
        "geolocation_city": NAME_LEN,
        "geolocation_state": STATE_LEN,
    },
)

PRODUCTS = FeedSpec(
    "products",
    _schema(
        ("product_id", STR),
        ("product_category_name", STR),
        ("product_name_length", INT),
        ("product_description_length", INT),
        ("product_photos_qty", INT),
        ("product_weight_g", INT),
        ("product_length_cm", INT),
        ("product_height_cm", INT),
        ("product_width_cm", INT),
    ),
    key=("product_id",),
    max_length={"product_id": ID_LEN, "product_category_name": NAME_LEN},
)

ORDERS = FeedSpec(
    "order_headers",
    _schema(
        ("order_id", STR),
        ("customer_id", STR),
        ("order_status", STR),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    key=("order_id",),
    not_null=("customer_id",),
    max_length={"order_id": ID_LEN, "customer_id": ID_LEN, "order_status": CODE_LEN},
)

ORDER_ITEMS = FeedSpec(
    "order_items",
    _schema(
        ("order_id", STR),
        ("order_item_id", INT),
        ("product_id", STR),
        ("seller_id", STR),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    key=("order_id", "order_item_id"),
    not_null=("product_id", "seller_id"),
    max_length={"order_id": ID_LEN, "product_id": ID_LEN, "seller_id": ID_LEN},
)

ORDER_PAYMENTS = FeedSpec(
    "order_payments",
    _schema(
        ("order_id", STR),
        ("payment_sequential", INT),
        ("payment_type", STR),
        ("payment_installments", INT),
        ("payment_value", MONEY),
    ),
    key=("order_id", "payment_sequential"),
    max_length={"order_id": ID_LEN, "payment_type": CODE_LEN},
)

ORDER_REVIEWS = FeedSpec(
    "order_reviews",
    _schema(
        ("review_id", STR),
        ("order_id", STR),
        ("review_score", INT),
        ("review_comment_title", STR),
        ("review_comment_message", STR),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ),
    key=("review_id",),
    not_null=("order_id",),
    max_length={"review_id": ID_LEN, "order_id": ID_LEN},
)

# Load order: parents before children.
FEEDS: tuple[FeedSpec, ...] = (
    PRODUCT_CATEGORIES,
    CUSTOMERS,
    SELLERS,
    GEOLOCATION,
    PRODUCTS,
    ORDERS,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
)
FEED_BY_NAME = {f.name: f for f in FEEDS}
FEED_NAMES = tuple(f.name for f in FEEDS)

# Review scores must lie in this closed range; a NULL score passes.
SCORE_MIN, SCORE_MAX = 1, 5

# Largest absolute value of each bounded numeric type: money is numeric(10,2), coordinates numeric(18,15).
NUMERIC_LIMITS = {
    "price": 10**8,
    "freight_value": 10**8,
    "payment_value": 10**8,
    "geolocation_lat": 10**3,
    "geolocation_lng": 10**3,
}


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_column: str
    on_delete: str  # "cascade", "restrict" or "set_null"


# The seven declared references, with what deleting a parent does to the child.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("products", "product_category_name", "product_categories", "product_category_name", "set_null"),
    ForeignKey("order_headers", "customer_id", "customers", "customer_id", "restrict"),
    ForeignKey("order_items", "order_id", "order_headers", "order_id", "cascade"),
    ForeignKey("order_items", "product_id", "products", "product_id", "restrict"),
    ForeignKey("order_items", "seller_id", "sellers", "seller_id", "restrict"),
    ForeignKey("order_payments", "order_id", "order_headers", "order_id", "cascade"),
    ForeignKey("order_reviews", "order_id", "order_headers", "order_id", "restrict"),
)

DELIVERED = "delivered"
NOT_APPROVED_STATUSES = ("canceled", "unavailable")
