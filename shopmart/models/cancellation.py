"""Predict order cancellation risk, since the watermark load never reverses a sale.

The model is a logistic regression on two features known at order time: whether the order was placed
at night, and customer tenure. Orders with the same features and label are aggregated into one
weighted row, so the cost of a training iteration does not depend on the number of orders.
"""

import math
from datetime import date
from logging import getLogger

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmart.functions.times import timestamp_ntz_literal
from shopmart.runtime.scratch import materialize_with_metrics
from shopmart.schema.table import Field, Table
from shopmart.sources.shop import Shop, open_shop
from shopmart.sources.store import Store
from shopmart.sources.values import literal_rows

log = getLogger(__name__)

NIGHT_END_HOUR = 6
FEATURES = ("at_night", "log_days_signed_up")

RISK_MODEL = Table(
    "cancellation_model", (Field("term", "string"), Field("weight", "double"))
)
RISK_QUALITY = Table(
    "cancellation_model_quality",
    (Field("scored_from", "date"), Field("area_under_curve", "double", required=False)),
)


def with_features(shop: Shop) -> DataFrame:
    """Inner join orders to their customers and add the feature columns."""
    tenure_days = F.datediff(F.to_date("ordered_at"), "signed_up_at")
    customers = shop.customers.select("customer_id", "signed_up_at")
    return shop.orders.join(customers, "customer_id").withColumns(
        {
            "at_night": (F.hour("ordered_at") < NIGHT_END_HOUR).cast("double"),
            "log_days_signed_up": F.log1p(F.greatest(tenure_days, F.lit(0))),
        }
    )


def _count_outcomes(orders: DataFrame) -> DataFrame:
    """Count cancelled and shipped `orders` by feature values and `cancelled` label."""
    label = (F.col("status") == "cancelled").cast("double").alias("cancelled")
    labelled_orders = orders.where(F.col("status").isin("cancelled", "shipped"))
    return labelled_orders.groupBy(*FEATURES, label).agg(F.count("*").alias("orders"))


def _count_cancellations() -> Column:
    return F.zeroifnull(F.sum(F.col("orders") * F.col("cancelled")))


def _count_shipments() -> Column:
    return F.zeroifnull(F.sum(F.col("orders") * (1 - F.col("cancelled"))))


def train(orders: DataFrame) -> dict[str, float]:
    """Fit the model on cancelled and shipped orders and return its intercept and feature weights.

    If either class is missing, return an intercept-only model that predicts the smoothed base rate.
    """
    outcomes, class_counts = materialize_with_metrics(
        _count_outcomes(orders),
        cancellations=_count_cancellations(),
        shipments=_count_shipments(),
    )
    if not (class_counts["cancellations"] and class_counts["shipments"]):
        log_odds = math.log(
            (class_counts["cancellations"] + 1) / (class_counts["shipments"] + 1)
        )
        return {"intercept": log_odds, **dict.fromkeys(FEATURES, 0.0)}
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(outcomes)
    model = LogisticRegression(labelCol="cancelled", weightCol="orders").fit(assembled)
    weights = dict(zip(FEATURES, map(float, model.coefficients.toArray()), strict=True))
    return {"intercept": model.intercept, **weights}


def load_model(store: Store) -> dict[str, float]:
    return {row.term: row.weight for row in store.read(RISK_MODEL).collect()}


def risk(model: dict[str, float]) -> Column:
    """Return the predicted cancellation probability, computed from the feature columns."""
    log_odds = sum(
        (F.col(name) * model[name] for name in FEATURES), F.lit(model["intercept"])
    )
    return 1 / (1 + F.exp(-log_odds))


def area_under_curve(orders: DataFrame, model: dict[str, float]) -> float | None:
    """Return the ROC AUC, or None if either class is missing.

    This is the probability that a cancelled order scores above a shipped one, counting ties as
    half. The unpartitioned window holds one row per distinct score, at most two per calendar day.
    """
    counts_by_score = (
        _count_outcomes(orders)
        .groupBy(risk(model).alias("risk"))
        .agg(
            _count_cancellations().alias("cancellations"),
            _count_shipments().alias("shipments"),
        )
    )
    negatives_below = (
        F.sum("shipments").over(Window.orderBy("risk")) - F.col("shipments") / 2
    )
    concordant_pairs = F.sum(F.col("cancellations") * F.col("outscored"))
    auc = F.try_divide(concordant_pairs, F.sum("cancellations") * F.sum("shipments"))
    return counts_by_score.withColumn("outscored", negatives_below).agg(auc).first()[0]


def order_cancellation_risk(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    score_from: date = date(2026, 1, 1),
) -> DataFrame:
    """Train on orders placed before `score_from` and score those placed on or after it.

    The model is saved for reuse, along with its ROC AUC on the scored orders.
    """
    orders = with_features(open_shop(spark, source))
    in_scoring_period = F.col("ordered_at") >= timestamp_ntz_literal(score_from)
    model = train(orders.where(~in_scoring_period))
    scoring_df = orders.where(in_scoring_period)
    auc = area_under_curve(scoring_df, model)
    log.info("area under the ROC curve on scored orders: %s", auc)
    with Store(spark, target).transaction() as txn:
        txn.replace(RISK_MODEL, literal_rows(spark, RISK_MODEL, list(model.items())))
        txn.replace(
            RISK_QUALITY, literal_rows(spark, RISK_QUALITY, [(score_from, auc)])
        )
    return scoring_df.select("order_id", "customer_id", risk(model).alias("risk"))
