"""Star schema of the sales warehouse. Customer, product and category keys reuse the shop's ids."""

from shopmart.schema.shop import CATEGORIES, CUSTOMERS, PRICE, PRODUCTS
from shopmart.schema.table import Field, Table

LINE_REVENUE = "decimal(12,2)"
DATE_KEYS_PER_MONTH = 100

DIM_DATE = Table(
    "dim_date",
    (
        Field("date_key", "int"),
        Field("full_date", "date"),
        Field("year", "smallint"),
        Field("quarter", "tinyint"),
        Field("month", "tinyint"),
        Field("month_name", "string", max_length=20),
        Field("day", "tinyint"),
        Field("day_of_week", "string", max_length=20),
        Field("is_weekend", "boolean"),
    ),
)

DIM_CUSTOMER = Table(
    "dim_customer",
    (
        Field("customer_key", "bigint"),
        CUSTOMERS["first_name"].plain(),
        CUSTOMERS["last_name"].plain(),
        CUSTOMERS["email"].plain(),
        CUSTOMERS["country"].plain(),
        Field("loaded_at", "timestamp"),
    ),
    stamp="loaded_at",
)

DIM_PRODUCT = Table(
    "dim_product",
    (
        Field("product_key", "bigint"),
        PRODUCTS["sku"].plain(),
        PRODUCTS["name"].plain(),
        CATEGORIES["name"].plain("category_name"),
        PRODUCTS["unit_price"].plain("current_price"),
        Field("loaded_at", "timestamp"),
    ),
    stamp="loaded_at",
)

DIM_CATEGORY = Table(
    "dim_category",
    (
        Field("category_key", "bigint"),
        CATEGORIES["name"].plain("category_name"),
        Field("loaded_at", "timestamp"),
    ),
    stamp="loaded_at",
)

FACT_SALES = Table(
    "fact_sales",
    (
        Field("sale_key", "bigint"),
        Field("order_item_id", "bigint", unique=True),
        Field("order_id", "bigint"),
        Field("date_key", "int", parent=DIM_DATE),
        Field("customer_key", "bigint", parent=DIM_CUSTOMER),
        Field("product_key", "bigint", parent=DIM_PRODUCT),
        Field("quantity", "int"),
        Field("unit_price", PRICE),
        Field("revenue", LINE_REVENUE),
    ),
    generated=True,
).arranged_by("date_key", step=DATE_KEYS_PER_MONTH)

FACT_SALES_WITH_CATEGORY = FACT_SALES.with_fields(
    Field("category_key", "bigint", parent=DIM_CATEGORY)
)

# One row per job with its high-water mark: the highest order line id processed.
CONTROL = Table(
    "etl_control",
    (
        Field("job_name", "string", max_length=100),
        Field("last_watermark", "bigint", default=0),
        Field("updated_at", "timestamp"),
    ),
    stamp="updated_at",
)

# Order lines that could not be loaded, with the first of their four parent records that is missing.
ORPHAN_LINES = Table(
    "orphan_lines",
    (
        Field("order_item_id", "bigint"),
        Field("order_id", "bigint"),
        Field("product_id", "bigint"),
        Field(
            "missing_parent",
            "string",
            allowed=("order", "customer", "product", "category"),
        ),
    ),
)
