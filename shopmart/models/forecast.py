"""Forecast daily revenue per category with a linear trend and weekday seasonality.

The least-squares fit has a closed form. The slope is computed from day indices and revenues centred
within each weekday, and each weekday's line passes through its own means. Days without sales add
nothing to the revenue sums, and the sums over day indices depend only on the calendar, so missing
days do not need to be zero-filled.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.functions.money import line_amount, total
from shopmart.plans.measures import sold_orders
from shopmart.runtime.scratch import materialize_with_metrics
from shopmart.sources.shop import Shop, open_shop

WEEK = 7
HORIZON_DAYS = 4 * WEEK

# Two weeks give every weekday the two observations needed to estimate a slope.
MIN_HISTORY_DAYS = 2 * WEEK


def get_daily_category_revenue(shop: Shop) -> DataFrame:
    """Aggregate `revenue` by category and `day`, omitting days without sales."""
    order_dates = sold_orders(shop).select(
        "order_id", F.to_date("ordered_at").alias("day")
    )
    return (
        shop.lines.join(order_dates, "order_id")
        .join(shop.products.select("product_id", "category_id"), "product_id")
        .groupBy("category_id", "day")
        .agg(total(line_amount()).alias("revenue"))
    )


def _extrapolate(
    daily_revenue: DataFrame, start_date: date, history_days: int, horizon: int
) -> DataFrame:
    """Fit on `history_days` days from `start_date` (index 0) and forecast `horizon` more days."""
    indices_by_weekday = [range(weekday, history_days, WEEK) for weekday in range(WEEK)]
    mean_indices = [(indices[0] + indices[-1]) / 2 for indices in indices_by_weekday]
    sum_of_squares = sum((i - mean_indices[i % WEEK]) ** 2 for i in range(history_days))

    def centre_index(day_index: Column) -> Column:
        return day_index - F.get(F.lit(mean_indices), day_index % WEEK)

    history_index = F.datediff("day", F.lit(start_date))
    revenue = F.col("revenue")
    levels = [
        F.sum(F.when(history_index % WEEK == weekday, revenue).otherwise(0)).cast(
            "double"
        )
        / len(indices)
        for weekday, indices in enumerate(indices_by_weekday)
    ]
    # Centred indices are multiples of 0.5, so this sum is exact in decimal arithmetic.
    slope = (
        F.sum(centre_index(history_index).cast("decimal(9,1)") * revenue).cast("double")
        / sum_of_squares
    )
    coefficients = daily_revenue.groupBy("category_id").agg(
        F.array(*levels).alias("levels"), slope.alias("slope")
    )

    forecast_index = F.col("ahead")
    future_indices = F.explode(
        F.sequence(F.lit(history_days), F.lit(history_days + horizon - 1))
    )
    return coefficients.withColumn("ahead", future_indices).select(
        "category_id",
        F.date_add(F.lit(start_date), forecast_index).alias("day"),
        (
            F.get("levels", forecast_index % WEEK)
            + F.col("slope") * centre_index(forecast_index)
        ).alias("forecast"),
    )


def forecast_revenue(shop: Shop, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Return each category's `forecast` for the `horizon` days after the shop's last sale.

    All categories use the same training period, from the shop's first sale to its last. The result
    is empty if that period is shorter than two weeks.
    """
    daily_revenue, metrics = materialize_with_metrics(
        get_daily_category_revenue(shop), first=F.min("day"), last=F.max("day")
    )
    history_days = (
        (metrics["last"] - metrics["first"]).days + 1 if metrics["count"] else 0
    )
    if history_days < MIN_HISTORY_DAYS or horizon < 1:
        return daily_revenue.select(
            "category_id", "day", F.lit(0.0).alias("forecast")
        ).limit(0)
    return _extrapolate(daily_revenue, metrics["first"], history_days, horizon)


def category_revenue_forecast(
    spark: SparkSession, source: str, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast daily revenue per category for the next `horizon` days (four weeks by default)."""
    return forecast_revenue(open_shop(spark, source), horizon)
