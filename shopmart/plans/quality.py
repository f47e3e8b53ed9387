"""Data quality reports on stored and staged rows: constraints, types and functional dependencies."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.conditions import first_matching_label
from shopmart.functions.parsing import PARSERS, parse_int
from shopmart.operators.constraints import (
    find_duplicate_rows,
    build_domain_violation_checks,
    explode_findings,
    find_key_violations,
    orphans,
    count_violations,
    with_group_size,
)
from shopmart.operators.dependencies import dependency_violations, minimal_dependencies
from shopmart.operators.joins import union_all
from shopmart.operators.profiling import estimate_distinct, profile_dataframe
from shopmart.runtime.scratch import materialize
from shopmart.schema.shop import (
    CATEGORIES,
    CUSTOMERS,
    FEEDS,
    LINES,
    PRICE,
    PRODUCTS,
    SHOP_TABLES,
    STAGED_CUSTOMERS,
    STAGED_LINES,
    STAGED_PRODUCTS,
    STAGED_TABLES,
)
from shopmart.schema.table import Field, Table
from shopmart.sources.shop import Shop, open_shop
from shopmart.sources.values import literal_rows

CANDIDATE_KEYS = {
    "line": (LINES, ["order_item_id"]),
    "order_product": (LINES, ["order_id", "product_id"]),
    "request": (STAGED_LINES, ["request_id"]),
    "checkout_product": (STAGED_LINES, ["checkout_id", "product_id"]),
}

# Maps each unique column to the tables across which its values must be unique.
UNIQUENESS_SCOPES = {
    "email": (CUSTOMERS, STAGED_CUSTOMERS),
    "sku": (PRODUCTS, STAGED_PRODUCTS),
    "name": (CATEGORIES,),
}

# (table, determinant column, dependent column)
ASSUMED_DEPENDENCIES = (
    (STAGED_LINES, "checkout_id", "customer_id"),
    (STAGED_LINES, "checkout_id", "status"),
    (STAGED_LINES, "checkout_id", "ordered_at"),
    (LINES, "product_id", "unit_price"),
)

DEPENDENCIES = Table(
    "dependencies",
    (
        Field("determinant", "string"),
        Field("dependent", "string"),
        Field("width", "int"),
    ),
    key_width=2,
)

# Maps each data type to the `cast_strict` output column that holds its parsed value.
TYPED_COLUMNS = {
    "int": "int_value",
    PRICE: "decimal_value",
    "date": "date_value",
    "timestamp_ntz": "time_value",
}


def _union_table_reports(
    tables: Iterable[Table], build_report: Callable[[Table], DataFrame]
) -> DataFrame:
    return union_all(
        build_report(table).select(F.lit(table.name).alias("table_name"), "*")
        for table in tables
    )


def _select_deduplicated(shop: Shop, table: Table, column: str) -> DataFrame:
    """Select the id and `column`. Only staged tables can hold duplicates and need deduplicating."""
    df = shop.read(table).select(table.id, column)
    return df.distinct() if table in STAGED_TABLES else df


def _build_finding(field: Field, *details: Column) -> Column:
    return F.struct(F.lit(field.name).alias("column_name"), *details)


def _scan_staged_fields(
    spark: SparkSession, source: str, check_field: Callable[[Field], Column | None]
) -> DataFrame:
    """Apply `check_field` to every staged field and return the findings, in one scan per table."""
    shop = open_shop(spark, source)

    def build_report(table: Table) -> DataFrame:
        checks = [
            check for check in map(check_field, table.fields) if check is not None
        ]
        return explode_findings(shop.read(table), table.id, checks)

    return _union_table_reports(STAGED_TABLES, build_report)


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Report nulls in the required fields of staged requests. Empty strings are not null."""
    return _scan_staged_fields(
        spark,
        source,
        lambda field: F.when(F.col(field.name).isNull(), _build_finding(field)),
    )


def check_domains(spark: SparkSession, source: str) -> DataFrame:
    """Report staged domain violations: overlong strings, unknown statuses, out-of-range numbers."""

    def check_field(field: Field) -> Column | None:
        violation_checks = build_domain_violation_checks(field)
        if not violation_checks:
            return None
        violation = first_matching_label(violation_checks)
        length = (
            F.char_length(field.name)
            if "length" in violation_checks
            else F.lit(None).cast("int")
        )
        finding = _build_finding(
            field, violation.alias("problem"), length.alias("value_length")
        )
        return F.when(violation.isNotNull(), finding)

    return _scan_staged_fields(spark, source, check_field)


def cast_strict(spark: SparkSession, source: str) -> DataFrame:
    """Parse staged number, date and timestamp strings, labelling each 'ok', 'null' or 'bad'."""

    def check_field(field: Field) -> Column | None:
        if not field.meant_as:
            return None
        raw_value = F.col(field.name)
        parsed = PARSERS[field.meant_as](raw_value)
        outcome = (
            F.when(raw_value.isNull(), "null")
            .when(parsed.isNull(), "bad")
            .otherwise("ok")
        )
        typed_values = [
            (parsed if type_ == field.meant_as else F.lit(None).cast(type_)).alias(name)
            for type_, name in TYPED_COLUMNS.items()
        ]
        return _build_finding(
            field, raw_value.alias("raw_value"), outcome.alias("outcome"), *typed_values
        )

    return _scan_staged_fields(spark, source, check_field)


def check_value_rules(spark: SparkSession, source: str) -> DataFrame:
    """Report stored and staged rows with a negative product price or a non-positive quantity.

    Strings that do not parse as a number with at most eight integer digits become null and pass.
    """
    shop = open_shop(spark, source)

    def to_numeric(field: Field) -> Column:
        value = F.col(field.name)
        if field.meant_as == "int":
            return parse_int(value, max_digits=8)
        return PARSERS[field.meant_as](value) if field.meant_as else value

    return union_all(
        shop.read(table)
        .where(~field.rule.holds(to_numeric(field)))
        .select(
            F.lit(table.name).alias("table_name"),
            F.col(table.id).alias("row_id"),
            F.lit(field.rule.name).alias("rule"),
            to_numeric(field).cast(PRICE).alias("value"),
        )
        for table in (*SHOP_TABLES, *STAGED_TABLES)
        for field in table.fields
        if field.rule
    ).distinct()


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """Report stored or staged rows that reference a missing category, customer, order or product."""
    shop = open_shop(spark, source)
    return union_all(
        orphans(_select_deduplicated(shop, table, field.name), field, shop.read).select(
            F.lit(table.name).alias("table_name"),
            F.col(table.id).alias("row_id"),
            F.lit(field.name).alias("column_name"),
            F.col(field.name).alias("missing_id"),
        )
        for table in (*SHOP_TABLES, *STAGED_TABLES)
        for field in table.references
    )


def check_changed_shop(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows that violate each declared constraint after applying the four change feeds.

    Feeds are delivered independently and are not validated, so a replica built from them can
    contain orphans, nulls and duplicate emails that never existed in the source.
    """
    updated_shop = open_shop(spark, source).after_changes()
    return count_violations(SHOP_TABLES, updated_shop.read)


def check_primary_key(spark: SparkSession, source: str) -> DataFrame:
    """Report null or duplicate values of each candidate key. A valid key produces no rows."""
    shop = open_shop(spark, source)
    return union_all(
        find_key_violations(shop.read(table), key).select(
            F.lit(name).alias("key_name"),
            F.col(key[0]).alias("key_1"),
            (F.col(key[1]) if key[1:] else F.lit(None).cast("bigint")).alias("key_2"),
            "row_count",
            "problem",
        )
        for name, (table, key) in CANDIDATE_KEYS.items()
    )


def check_unique_values(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicate emails, SKUs and category names, ignoring case and accents.

    `matching_rows` is the size of the duplicate group and `exact_rows` counts the exact matches.
    """
    shop = open_shop(spark, source)

    def find_duplicates(column: str) -> DataFrame:
        def select_values(table: Table) -> DataFrame:
            return _select_deduplicated(shop, table, column).toDF("row_id", "value")

        scope_values = _union_table_reports(UNIQUENESS_SCOPES[column], select_values)
        return find_duplicate_rows(scope_values, "value", "row_id").withColumn(
            "pool", F.lit(column)
        )

    duplicates = materialize(union_all(map(find_duplicates, UNIQUENESS_SCOPES)))
    return with_group_size(
        duplicates, F.struct("pool", "value"), "row_id", "exact_rows"
    ).drop("pool")


def check_dependencies(spark: SparkSession, source: str) -> DataFrame:
    """Report checkouts with inconsistent lines and products sold at multiple prices."""
    shop = open_shop(spark, source)
    return union_all(
        dependency_violations(shop.read(table), [determinant], dependent).select(
            F.lit(dependent).alias("dependent"),
            F.col(determinant).alias("determinant_id"),
            "distinct_values",
            "row_count",
        )
        for table, determinant, dependent in ASSUMED_DEPENDENCIES
    )


def dependency_discovery(spark: SparkSession, source: str) -> DataFrame:
    """Find all minimal functional dependencies in denormalized order lines to guide normalization."""
    shop = open_shop(spark, source)
    denormalized_lines = (
        shop.lines.drop("quantity")
        .join(shop.products.select("product_id", "category_id"), "product_id")
        .join(shop.orders.drop("ordered_at"), "order_id")
    )
    dependency_rows = [
        (",".join(sorted(determinant)), dependent, len(determinant))
        for determinant, dependent in minimal_dependencies(denormalized_lines)
    ]
    return literal_rows(spark, DEPENDENCIES, dependency_rows)


def profile_columns(spark: SparkSession, source: str) -> DataFrame:
    """Profile every stored and staged column: type, row count, null count and exact cardinality."""
    shop = open_shop(spark, source)
    return _union_table_reports(
        (*SHOP_TABLES, *STAGED_TABLES),
        lambda table: profile_dataframe(shop.read(table)),
    )


def profile_cardinality_approx(spark: SparkSession, source: str) -> DataFrame:
    """Profile every shop and feed column: row count, null count and approximate cardinality.

    Only sketches are shuffled, so this costs little more than reading the tables.
    """
    shop = open_shop(spark, source)
    profiles = _union_table_reports(
        (*SHOP_TABLES, *FEEDS.values()),
        lambda table: profile_dataframe(shop.read(table), estimate_distinct),
    )
    return profiles.drop("position", "data_type").withColumnRenamed(
        "distinct_count", "distinct_estimate"
    )
