"""Schemas for the five shop tables, their CDC feeds and the staging tables for requests."""

from dataclasses import replace

from shopmart.schema.table import Default, Field, MinValueRule, Table

PRICE = "decimal(10,2)"
STATUSES = ("pending", "paid", "shipped", "cancelled")
MAX_ID = 2**63 - 1
MAX_QUANTITY = 65_535

# A larger quantity on a new order line is treated as fraud or a typo.
QUANTITY_GUARD = 100

# Sentinel that a client sends for an omitted value.
OMITTED_MARKER = "DEFAULT"


def _id(name: str, parent: Table | None = None) -> Field:
    return Field(name, "bigint", bounds=(0, MAX_ID), parent=parent)


CATEGORIES = Table(
    "shop_categories",
    (_id("category_id"), Field("name", "string", max_length=100, unique=True)),
    generated=True,
)

PRODUCTS = Table(
    "shop_products",
    (
        _id("product_id"),
        _id("category_id", CATEGORIES),
        Field("sku", "string", max_length=32, unique=True),
        Field("name", "string", max_length=150),
        Field("unit_price", PRICE, rule=MinValueRule("price", least=0)),
        Field("created_at", "timestamp", default=Default.RUN_TIME),
    ),
    generated=True,
)

CUSTOMERS = Table(
    "shop_customers",
    (
        _id("customer_id"),
        Field("first_name", "string", max_length=50),
        Field("last_name", "string", max_length=50),
        Field("email", "string", max_length=150, unique=True),
        Field("country", "string", max_length=60),
        Field("signed_up_at", "date"),
    ),
    generated=True,
)

ORDERS = Table(
    "shop_orders",
    (
        _id("order_id"),
        _id("customer_id", CUSTOMERS),
        Field("status", "string", allowed=STATUSES, default="pending"),
        Field("ordered_at", "timestamp_ntz"),
    ),
    generated=True,
)

LINES = Table(
    "shop_order_items",
    (
        _id("order_item_id"),
        _id("order_id", ORDERS),
        _id("product_id", PRODUCTS),
        Field(
            "quantity",
            "int",
            bounds=(0, MAX_QUANTITY),
            rule=MinValueRule("quantity", least=1),
        ),
        Field("unit_price", PRICE),
    ),
    generated=True,
)

# In dependency order: parent tables come before their children.
SHOP_TABLES = (CATEGORIES, PRODUCTS, CUSTOMERS, ORDERS, LINES)

# A change to any of these columns creates a new version in the history (SCD Type 2).
TRACKED_CUSTOMER_COLUMNS = ("first_name", "last_name", "email", "country")
TRACKED_PRODUCT_COLUMNS = ("category_id", "sku", "name", "unit_price")


def _build_feed_table(name: str, table: Table, *extra_fields: Field) -> Table:
    """Define a CDC feed. Each change holds the full after-image; a delete may hold only the id."""
    envelope = (
        Field("change_id", "bigint"),
        Field("op", "string", allowed=("insert", "update", "delete")),
        Field("changed_at", "timestamp"),
        Field("published_at", "timestamp"),
    )
    return Table(
        name, (*envelope, *extra_fields, *(field.plain() for field in table.fields))
    )


CUSTOMER_CHANGES = _build_feed_table("customer_changes", CUSTOMERS)
PRODUCT_CHANGES = _build_feed_table("product_changes", PRODUCTS)
ORDER_CHANGES = _build_feed_table("order_changes", ORDERS, Field("txn_id", "bigint"))
LINE_CHANGES = _build_feed_table("order_item_changes", LINES)

FEEDS = {
    CUSTOMERS: CUSTOMER_CHANGES,
    PRODUCTS: PRODUCT_CHANGES,
    ORDERS: ORDER_CHANGES,
    LINES: LINE_CHANGES,
}

# Staging columns inherit their target column's constraints, but their values are not yet validated.
_REQUEST_FIELDS = (Field("request_id", "bigint"), Field("received_at", "timestamp"))

STAGED_CUSTOMERS = Table(
    "staged_customers",
    (
        *_REQUEST_FIELDS,
        CUSTOMERS["first_name"],
        CUSTOMERS["last_name"],
        CUSTOMERS["email"],
        CUSTOMERS["country"],
        CUSTOMERS["signed_up_at"].as_text(),
    ),
)

STAGED_PRODUCTS = Table(
    "staged_products",
    (
        *_REQUEST_FIELDS,
        PRODUCTS["category_id"],
        PRODUCTS["sku"],
        PRODUCTS["name"],
        PRODUCTS["unit_price"].as_text(),
    ),
)

STAGED_LINES = Table(
    "staged_order_lines",
    (
        *_REQUEST_FIELDS,
        Field("checkout_id", "bigint"),
        ORDERS["customer_id"],
        replace(ORDERS["status"], allowed=(*STATUSES, OMITTED_MARKER)),
        ORDERS["ordered_at"].as_text(),
        LINES["product_id"],
        LINES["quantity"].as_text(),
    ),
)

STAGED_TABLES = (STAGED_CUSTOMERS, STAGED_PRODUCTS, STAGED_LINES)


def derive_table(table: Table, name: str, *extra_fields: Field) -> Table:
    """Define a table with the columns of `table`, nullable and unconstrained, plus extra fields."""
    return Table(
        name,
        (*(Field(f.name, f.type, required=False) for f in table.fields), *extra_fields),
    )


def refusals_of(table: Table, name: str | None = None) -> Table:
    """Define the quarantine table for rejected rows of `table`, with a `reason` column."""
    return derive_table(
        table, name or f"refused_{table.name}", Field("reason", "string")
    )
