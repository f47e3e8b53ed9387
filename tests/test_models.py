"""Validate the forecast against a least-squares solver and the risk model on held-out orders."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from shopmart.models import cancellation
from shopmart.models.forecast import category_revenue_forecast, forecast_revenue
from shopmart.models.quantity_limits import learn_limits
from shopmart.schema.shop import CUSTOMERS, LINES, ORDERS
from shopmart.sources.shop import open_shop
from shopmart.sources.store import Store
from tests.duck import ask
from tests.rows import TINY_SHOP, collect_tuples, tiny_shop, values, write_shop


@pytest.mark.parametrize("shop", ["sample_shop", "awkward_shop"])
def test_forecast_matches_least_squares_fit(spark, request, shop):
    folder = request.getfixturevalue(shop)
    sales = ask(
        folder,
        """SELECT category_id, ordered_at::DATE, (quantity * l.unit_price)::DOUBLE
           FROM shop_order_items l JOIN shop_orders USING (order_id)
           JOIN shop_products USING (product_id) WHERE status <> 'cancelled'""",
    )
    start_date = min(day for _, day, _ in sales)
    num_days = (max(day for _, day, _ in sales) - start_date).days + 1
    histories = defaultdict(lambda: np.zeros(num_days))
    for category, day, amount in sales:
        histories[category][(day - start_date).days] += amount
    day_offsets = np.arange(num_days + 28)
    design_matrix = np.column_stack([day_offsets, np.eye(7)[day_offsets % 7]])

    expected = {}
    for category, history in histories.items():
        fitted = design_matrix @ np.linalg.lstsq(design_matrix[:num_days], history)[0]
        for day_offset in range(num_days, num_days + 28):
            expected[category, start_date + timedelta(day_offset)] = fitted[day_offset]
    forecast = {
        row[:2]: row[2]
        for row in collect_tuples(category_revenue_forecast(spark, folder))
    }
    assert forecast == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(("length", "rows"), [(13, 0), (14, 28)])
def test_forecast_requires_two_weeks_of_history(spark, length, rows):
    orders = [
        (n, 1, "paid", datetime(2026, 1, day)) for n, day in ((1, 1), (2, length))
    ]
    lines = [(n, n, 1, 1, Decimal(5)) for n in (1, 2)]
    assert (
        forecast_revenue(tiny_shop(spark, {ORDERS: orders, LINES: lines})).count()
        == rows
    )


@pytest.mark.parametrize(
    ("quantities", "limits"),
    [
        ([1] * 99, []),
        ([1] * 99 + [7], [(1, 1)]),
        ([1] * 98 + [7, 9], [(1, 7)]),
        ([500] * 100, [(1, 100)]),
    ],
)
def test_quantity_limit_uses_p99_and_requires_100_lines(spark, quantities, limits):
    lines = [(n, 1, 1, quantity, Decimal(1)) for n, quantity in enumerate(quantities)]
    assert values(learn_limits(tiny_shop(spark, {LINES: lines}))) == limits


def pairwise_auc(scores, is_cancelled):
    differences = scores[is_cancelled][:, None] - scores[~is_cancelled]
    return np.mean(differences > 0) + np.mean(differences == 0) / 2


def test_risk_model_holdout_auc_is_close_to_true_probability_auc(spark, tmp_path):
    rng, count = np.random.default_rng(1), 6000
    hours = rng.integers(17_000, size=count).tolist()
    order_times = [datetime(2025, 1, 1) + timedelta(hours=n) for n in hours]
    tenures = rng.integers(-5, 300, size=count)
    is_night = np.array([time.hour < 6 for time in order_times])
    true_probabilities = 1 / (
        1 + np.exp(-(0.5 + 1.2 * is_night - 0.5 * np.log1p(tenures.clip(0))))
    )
    is_cancelled = rng.random(count) < true_probabilities
    is_holdout = np.array([time.year == 2026 for time in order_times])
    signup_dates = [
        time.date() - timedelta(int(n))
        for time, n in zip(order_times, tenures, strict=True)
    ]

    def train_and_score(name, labels):
        statuses = np.where(labels, "cancelled", "shipped").tolist()
        tables = {
            CUSTOMERS: [(n, "", "", str(n), "", signup_dates[n]) for n in range(count)],
            ORDERS: [(n, n, statuses[n], order_times[n]) for n in range(count)],
        }
        folder = write_shop(tmp_path / name, tables)
        scored_df = cancellation.order_cancellation_risk(
            spark, folder, f"{folder}/model"
        )
        return folder, np.array([row[2] for row in values(scored_df)])

    folder, risks = train_and_score("true", is_cancelled)
    auc = pairwise_auc(risks, is_cancelled[is_holdout])
    assert (
        auc
        > pairwise_auc(true_probabilities[is_holdout], is_cancelled[is_holdout]) - 0.01
    )

    _, flipped_label_risks = train_and_score("flipped", is_cancelled ^ is_holdout)
    assert flipped_label_risks == pytest.approx(risks)

    model = cancellation.load_model(Store(spark, f"{folder}/model"))
    holdout_df = cancellation.with_features(open_shop(spark, folder)).where(
        "year(ordered_at) = 2026"
    )
    assert cancellation.area_under_curve(holdout_df, model) == pytest.approx(auc)


def test_scores_every_order_without_training_data(spark, tmp_path):
    folder = write_shop(tmp_path, TINY_SHOP)
    scored_df = cancellation.order_cancellation_risk(
        spark, folder, score_from=date(2026, 1, 1)
    )
    assert values(scored_df) == [(1, 1, 0.5), (2, 2, 0.5), (3, 1, 0.5)]
