"""Check reports with no plain SQL equivalent against exact values or brute-force references."""

import random
import unicodedata
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shopmart.operators.constraints import find_duplicate_rows
from shopmart.operators.profiling import estimate_distinct, profile_dataframe
from shopmart.plans import orders, quality, revenue, views
from shopmart.schema.shop import (
    CATEGORIES,
    CUSTOMER_CHANGES,
    CUSTOMERS,
    FEEDS,
    ORDER_CHANGES,
    SHOP_TABLES,
)
from shopmart.schema.table import Table
from tests.duck import ask
from tests.rows import (
    TINY_SHOP,
    make_change,
    make_df,
    collect_tuples,
    tiny_shop,
    values,
    write_shop,
)


@pytest.fixture(params=["sample_shop", "awkward_shop"])
def folder(request):
    return request.getfixturevalue(request.param)


def close_to(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_preview_returns_distinct_complete_rows(spark, folder):
    preview_rows = set(collect_tuples(orders.order_items_preview(spark, folder)))
    assert len(preview_rows) == 100
    assert preview_rows <= set(ask(folder, "FROM shop_order_items"))


def test_approx_buyer_counts_are_within_tolerance(spark, folder):
    exact_counts = ask(
        folder,
        """SELECT category_id, coalesce(month, 'all'), count(*), count(DISTINCT customer_id)
           FROM (SELECT *, strftime(ordered_at, '%Y-%m') AS month FROM shop_orders)
           JOIN shop_order_items USING (order_id) JOIN shop_products USING (product_id)
           GROUP BY category_id, ROLLUP (month)""",
    )
    expected = [(*row[:3], close_to(row[3])) for row in sorted(exact_counts)]
    assert values(revenue.buyers_per_category_approx(spark, folder)) == expected


def test_approx_cardinalities_are_within_tolerance(spark, folder):
    exact_counts_sql = " UNION ALL ".join(
        f"""SELECT '{table.name}', '{name}', count(*), count(*) - count({name}),
                   count(DISTINCT {name}) FROM {table.name}"""
        for table in (*SHOP_TABLES, *FEEDS.values())
        for name in table.columns
    )
    expected = [
        (*row[:4], close_to(row[4])) for row in sorted(ask(folder, exact_counts_sql))
    ]
    assert values(quality.profile_cardinality_approx(spark, folder)) == expected


def test_sketches_handle_high_cardinality_and_distinguish_empty_string_from_null(spark):
    df = spark.range(300_000).withColumns(
        {"empty": F.lit(""), "none": F.lit(None).cast("int")}
    )
    estimates = dict(
        collect_tuples(
            profile_dataframe(df, estimate_distinct), "column_name", "distinct_count"
        )
    )
    assert estimates == {"id": close_to(300_000), "empty": 1, "none": 0}


def test_approx_quantiles_are_order_totals_within_rank_tolerance(spark, folder):
    totals_by_month = ask(
        folder,
        """SELECT strftime(ordered_at, '%Y-%m'), list(total ORDER BY total)
           FROM (SELECT order_id, sum(quantity * unit_price) AS total
                 FROM shop_order_items GROUP BY ALL)
           JOIN shop_orders USING (order_id) WHERE status <> 'cancelled' GROUP BY ALL""",
    )
    estimates = values(revenue.order_value_quantiles_approx(spark, folder))
    for (month, totals), (label, count, *quantiles) in zip(
        sorted(totals_by_month), estimates, strict=True
    ):
        assert (label, count) == (month, len(totals))
        for probability, value in zip(
            revenue.QUANTILES.values(), quantiles, strict=True
        ):
            ranks = range(
                bisect_left(totals, value) + 1, bisect_right(totals, value) + 1
            )
            assert any(
                abs(rank - probability * count) <= count / 1000 + 1 for rank in ranks
            )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_uniqueness_check_ignores_case_and_accents(
    spark, awkward_shop, settings, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})

    def normalize_text(text):
        decomposed = unicodedata.normalize("NFD", text.casefold())
        return "".join(char for char in decomposed if not unicodedata.combining(char))

    expected = []
    for column, tables in quality.UNIQUENESS_SCOPES.items():
        queries = (f"SELECT '{t.name}', {t.id}, {column} FROM {t.name}" for t in tables)
        rows = [
            row
            for row in ask(awkward_shop, " UNION ".join(queries))
            if row[2] is not None
        ]
        normalized_counts, exact_counts = Counter(
            normalize_text(row[2]) for row in rows
        ), Counter(row[2] for row in rows)
        rows_with_counts = [
            (*row, normalized_counts[normalize_text(row[2])], exact_counts[row[2]])
            for row in rows
        ]
        expected += [row for row in rows_with_counts if row[3] > 1]
    assert values(quality.check_unique_values(spark, awkward_shop)) == sorted(expected)


def test_duplicate_detection_is_sensitive_to_spaces_and_punctuation(spark):
    names = ["Straße", "STRASSE", "a-b", "ab", "ab ", "", "", None, None]
    duplicates_df = find_duplicate_rows(
        make_df(spark, CATEGORIES, enumerate(names)), "name", "category_id"
    )
    assert values(duplicates_df, "category_id") == [(0,), (1,), (5,), (6,)]


def dependencies_by_brute_force(columns, rows):
    def count_distinct(names):
        return len({tuple(row[columns.index(name)] for name in names) for row in rows})

    dependencies = {
        (frozenset(subset), dependent)
        for subset_size in range(1, len(columns))
        for subset in combinations(columns, subset_size)
        for dependent in set(columns) - set(subset)
        if count_distinct(subset) == count_distinct((*subset, dependent))
    }
    return {
        (s, d)
        for s, d in dependencies
        if not any(t < s and e == d for t, e in dependencies)
    }


def test_functional_dependency_discovery_matches_brute_force(spark, awkward_shop):
    columns = "order_item_id order_id product_id unit_price customer_id status category_id".split()
    rows = ask(
        awkward_shop,
        f"""SELECT {", ".join(columns)} FROM shop_order_items JOIN shop_orders USING (order_id)
            JOIN (SELECT product_id, category_id FROM shop_products) USING (product_id)""",
    )
    dependencies = dependencies_by_brute_force(columns, rows)
    expected = sorted(
        (",".join(sorted(s)), dependent, len(s)) for s, dependent in dependencies
    )
    assert values(quality.dependency_discovery(spark, awkward_shop)) == expected


def test_counts_constraint_violations_caused_by_change_feeds(spark, tmp_path):
    first_customer, _, third_customer = TINY_SHOP[CUSTOMERS]
    feeds = {
        CUSTOMER_CHANGES: [
            make_change(1, "delete", 2),
            make_change(2, "update", *third_customer[:3], first_customer[3]),
        ],
        ORDER_CHANGES: [make_change(1, "delete", 1, 1)],
    }
    violation_counts = values(
        quality.check_changed_shop(spark, write_shop(tmp_path, TINY_SHOP | feeds))
    )
    assert ("shop_products", "unit_price:rule", 0) in violation_counts
    assert [row for row in violation_counts if row[2]] == [
        ("shop_customers", "country:null", 1),
        ("shop_customers", "email:unique", 2),
        ("shop_customers", "signed_up_at:null", 1),
        ("shop_order_items", "order_id:parent", 2),
        ("shop_orders", "customer_id:parent", 1),
    ]


def test_order_count_udf_accepts_literal_ids(spark):
    views.define_order_count(tiny_shop(spark))
    query = "SELECT customer_order_count(1), customer_order_count(3), customer_order_count(NULL)"
    assert tuple(spark.sql(query).first()) == (2, 0, 0)
