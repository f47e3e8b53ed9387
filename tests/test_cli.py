"""End-to-end CLI tests, from loading shop data to reporting."""

import shutil
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from shopmart.cli import build_parser, main
from shopmart.commands import OPERATIONS, discover_shop_queries
from shopmart.schema.shop import ORDER_CHANGES
from tests.rows import TINY_SHOP, make_arrow_table, make_change, write_shop

EXPECTED_MONTHLY_REVENUE = [
    (2026, "January", "Books", 80),
    (2026, "January", "Tools", 12),
]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands `@name` to a temp path and returns any `--output` rows."""
    write_shop(tmp_path / "files", TINY_SHOP)

    def run_command(command_line, *extra_args):
        args = [arg.replace("@", f"{tmp_path}/") for arg in command_line.split()]
        main([*args, *extra_args], spark)
        if "--output" not in args:
            return None
        return [tuple(row.values()) for row in pq.read_table(args[-1]).to_pylist()]

    return run_command


def test_every_command_has_help_text(capsys):
    parser = build_parser()
    for command in (*OPERATIONS, *discover_shop_queries()):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([command.__name__, "--help"])
        assert command.__doc__.split()[0] in capsys.readouterr().out


def test_restored_backup_can_be_loaded_verified_and_reported_on(run):
    run("backup @files @backup")
    run("restore @backup @shop")
    run("load @shop @warehouse --job nightly --with-categories")
    run("rewind @warehouse --job nightly --watermark 20")
    run("load @shop @warehouse --job nightly --now 2027-01-01T03:00")
    run("verify @warehouse")
    assert run("report @warehouse --output @months") == EXPECTED_MONTHLY_REVENUE
    assert (
        run("report @warehouse --by quarter --first-day 2026-01-04 --output @none")
        == []
    )
    assert run("reconcile @shop @warehouse --output @drift") == []


def test_orders_are_rolled_forward_from_backup(run, tmp_path):
    deletes = [make_change(n, "delete", n, n) for n in (1, 2)]
    pq.write_table(make_arrow_table(ORDER_CHANGES, deletes), tmp_path / "feed")
    run("backup @files @backup")
    run("roll_forward @backup @feed 2026-10-01T01:00 @then")
    assert sorted(row[0] for row in run("orders_in_year @then --output @orders")) == [
        2,
        3,
    ]


def test_stream_ingests_files_from_inbox(run, tmp_path):
    landing_dir = tmp_path / "inbox" / "shop_order_items"
    landing_dir.mkdir(parents=True)
    shutil.copy(tmp_path / "files" / "shop_order_items.parquet", landing_dir)
    run("follow star @inbox @files @warehouse @progress")
    assert run("report @warehouse --output @months") == EXPECTED_MONTHLY_REVENUE


def test_options_are_parsed_to_their_types(run):
    assert run("products_over_price @files --price 29.99 --output @a") == [
        ("Atlas", 30)
    ]
    by_country = run(
        "customer_emails_by_country @files --countries Norway France --output @b"
    )
    assert [customer_id for customer_id, _ in by_country] == [2, 3]
    assert run("order_line_detail @files --order-id 2 --output @c") == [
        (30, 2, "Atlas", 1, 30)
    ]


def test_sql_resolves_tables_views_and_udf(run):
    statement = """SELECT first_name, customer_order_count(customer_id) AS orders, total
                   FROM order_totals JOIN shop_customers USING (customer_id) WHERE total > 60"""
    assert run("sql @files --output @answer", statement) == [("Ona", 2, 62)]


def test_sql_resolves_star_schema_tables_by_name(run):
    statement = """SELECT year, month_name, category_name, sum(revenue) AS revenue
                   FROM fact_sales
                   JOIN dim_date USING (date_key) JOIN dim_product USING (product_key)
                   WHERE year = :year GROUP BY ALL ORDER BY revenue DESC"""
    assert run("retry @files @warehouse --output @taken") == [
        ("cancelled", 1),
        ("loaded", 3),
    ]
    assert (
        run("warehouse_sql @warehouse --bind year=2026 --output @answer", statement)
        == EXPECTED_MONTHLY_REVENUE
    )


def test_audit_job_records_current_timestamp(run, tmp_path):
    changes = make_arrow_table(
        ORDER_CHANGES, [make_change(1, "update", 1, 1, 1, "shipped")]
    )
    pq.write_table(changes, tmp_path / "files" / "order_changes.parquet")
    started_at = datetime.now(UTC)
    ((*_, changed_at),) = run("order_status_audit @files --output @audit")
    assert started_at <= changed_at <= datetime.now(UTC)


def test_report_raises_on_missing_path(run):
    with pytest.raises(FileNotFoundError):
        run("report @nowhere")
