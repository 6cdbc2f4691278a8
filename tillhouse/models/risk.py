"""Logistic regression model for the risk that an order stays unpaid.

Features cover the time of day, account age and the customer's payment history in the training set. To avoid target
leakage, they exclude `is_blocked`, which is often set *because* of unpaid orders, and the status of a scored order.
"""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import TRAINING_END
from tillhouse.functions import exprs
from tillhouse.functions.text import has_status
from tillhouse.functions.times import TimeLike, to_datetime, time_sql
from tillhouse.operators.balance import skew_join
from tillhouse.operators.ordered import Sum, with_running_aggregates
from tillhouse.schema import CUSTOMERS, SHOP_ORDERS, UNPAID
from tillhouse.sources.output import Output
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import DataDir, Shop

log = logging.getLogger(__name__)

# Smooth each customer's history with a prior of ten orders, one of them unpaid.
_HISTORY_LOG_ODDS = "ln((unpaid_orders + 1) / (orders - unpaid_orders + 9))"

# All features have low cardinality, so the training orders aggregate into a small table of weighted examples.
FEATURES = {
    "at_night": "hour(order_date) < 6",
    "in_morning": "hour(order_date) BETWEEN 6 AND 11",
    "in_evening": "hour(order_date) >= 18",
    "first_month": "order_date < created_at + INTERVAL 30 DAYS",
    "first_half_year": "order_date < created_at + INTERVAL 182 DAYS",
    "age_unknown": "created_at IS NULL",
    "record": f"floor({_HISTORY_LOG_ODDS} * 20) / 20",
}
_FEATURE_EXPRS = {
    name: f"coalesce(double({expr}), 0)" for name, expr in FEATURES.items()
}


def label_orders(orders: DataFrame) -> DataFrame:
    """Replace the order status with the `is_unpaid` label."""
    return orders.withColumn("is_unpaid", has_status(UNPAID)).drop("order_status")


def customer_records(training: DataFrame) -> DataFrame:
    """Count each customer's total and unpaid training orders."""
    return training.groupBy("customer_id").agg(
        *exprs("count(*) AS orders", "count_if(is_unpaid) AS unpaid_orders")
    )


def _with_customer_history(
    orders: DataFrame, customers: DataFrame, history: DataFrame
) -> DataFrame:
    profiles = customers.select("customer_id", "created_at").join(
        history, "customer_id", "full"
    )
    return skew_join(orders, profiles, "customer_id", "left").fillna(
        0, ["orders", "unpaid_orders"]
    )


def fit_weights(
    training: DataFrame, customers: DataFrame, history: DataFrame
) -> dict[str, float]:
    """Fit the `intercept` and feature weights, excluding each order's own outcome from its customer history."""
    leave_one_out = _with_customer_history(training, customers, history).withColumns(
        {
            "orders": F.expr("orders - 1"),
            "unpaid_orders": F.expr("unpaid_orders - int(is_unpaid)"),
        }
    )
    examples = leave_one_out.groupBy(
        *exprs(
            f"array({', '.join(_FEATURE_EXPRS.values())}) AS features",
            "double(is_unpaid) AS label",
        )
    ).count()
    # One all-zero example per class keeps the fit defined when the training set has a single class or is empty.
    prior = training.sparkSession.sql(
        f"SELECT array_repeat(0D, {len(FEATURES)}), explode(array(0D, 1D)), 1L"
    )
    weighted = materialize(examples.union(prior).hint("rebalance")).withColumn(
        "features", array_to_vector("features")
    )
    model = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4).fit(weighted)
    # Round for reproducibility: further digits depend on the order in which tasks finish.
    weights = (
        float(f"{weight:.5f}")
        for weight in (model.intercept, *model.coefficients.toArray())
    )
    return dict(zip(("intercept", *FEATURES), weights))


def score_orders(
    orders: DataFrame,
    customers: DataFrame,
    history: DataFrame,
    weights: dict[str, float],
) -> DataFrame:
    """Add `risk`, the predicted probability that each order stays unpaid."""
    terms = " + ".join(
        f"{weights[name]!r}D * {expr}" for name, expr in _FEATURE_EXPRS.items()
    )
    return _with_customer_history(orders, customers, history).selectExpr(
        *orders.columns,
        f"1 / (1 + exp(-({weights['intercept']!r}D + {terms}))) AS risk",
    )


def area_under_roc(scored: DataFrame) -> float | None:
    """Compute the ROC AUC of the risk scores, counting ties as half. Return None unless both classes are present."""
    counts = exprs("count_if(is_unpaid) AS unpaid", "count_if(NOT is_unpaid) AS paid")
    counts_by_score = materialize(scored.groupBy("risk").agg(*counts))
    ranked = with_running_aggregates(
        counts_by_score, [], ["risk"], paid_below=Sum("paid")
    )
    concordant_pairs = "sum(unpaid * (paid_below + paid / 2))"
    return ranked.selectExpr(
        f"try_divide({concordant_pairs}, double(sum(unpaid)) * sum(paid))"
    ).first()[0]


def unpaid_order_risk(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    training_end: TimeLike = TRAINING_END,
    model_dir: str | None = None,
) -> DataFrame:
    """Train the unpaid-order risk model on earlier orders, and score later orders with the saved model.

    Writes `customer_records`, `risk_weights.json`, and `evaluation.json` with the area under the ROC curve.
    If `model_dir` points to the output of an earlier run, skips training and scores with that model.
    """
    shop = Shop(spark, data_dir)
    parameters = {"training_end": to_datetime(training_end), "model_dir": model_dir}
    output = Output.for_job(
        "unpaid_order_risk", shop, (SHOP_ORDERS, CUSTOMERS), out_dir, **parameters
    )
    orders = label_orders(shop.orders)
    is_training = F.expr(f"order_date < {time_sql(training_end)}")
    if model_dir is None:
        history = output.publish(
            "customer_records", customer_records(orders.filter(is_training))
        )
        output.publish_figures(
            "risk_weights",
            **fit_weights(orders.filter(is_training), shop.customers, history),
        )

    artifacts = Output(spark, model_dir or output.folder)
    weights = artifacts.read_figures("risk_weights")
    scored = score_orders(
        orders.filter(~is_training),
        shop.customers,
        artifacts.read("customer_records"),
        weights,
    )
    auc = area_under_roc(scored)
    log.info("area under the ROC curve: %s", auc)
    output.publish_figures("evaluation", area_under_roc=auc)
    return scored.select("order_id", "customer_id", "is_unpaid", "risk")
