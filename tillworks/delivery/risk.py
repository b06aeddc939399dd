"""Predict the probability that an order stays unpaid, using only features available when it is placed."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.delivery.tables import with_paid_flag
from tillworks.functions.arithmetic import or_zero
from tillworks.functions.dates import timestamp_literal
from tillworks.operators.spreading import balanced_lookup
from tillworks.plans.staging import stage

# Categorical features with unbounded cardinality.
_OPEN_CATEGORIES = ("device", "city")
_TIMES_OF_DAY = 4
# The precision of a normal prior on each weight. It shrinks cities with few orders towards the base rate.
_PRIOR_PRECISION = 5.0
# The value imputed when an order's cost is missing.
_TYPICAL_COST = 1000


def score_unpaid_risk(
    orders: DataFrame, order_statuses: DataFrame, training_cutoff: date
) -> DataFrame:
    """Score every dated order with a logistic regression fitted to the orders before ``training_cutoff``.

    All features are discrete, so the training orders are aggregated into counts per feature combination, and the
    optimiser iterates over those counts. City and device are target-encoded as smoothed log odds, which stay
    in a DataFrame regardless of cardinality. The fitted weights are then applied as a plain column expression.
    """
    features = _feature_columns()
    order_features = with_paid_flag(
        orders.where("order_dt IS NOT NULL"), order_statuses
    ).select(
        "order_id",
        (F.col("order_dt") < timestamp_literal(training_cutoff)).alias("is_training"),
        (~F.col("marked_paid")).alias("unpaid"),
        *[column.alias(name) for name, column in features.items()],
    )
    agg_exprs = [F.count("*").alias("count"), F.count_if("unpaid").alias("n_unpaid")]
    counts = stage(
        order_features.where("is_training").groupBy(*features).agg(*agg_exprs)
    )
    return _fit_and_score(order_features, counts).select(
        "order_id", "is_training", "unpaid", "risk"
    )


def _feature_columns() -> dict[str, Column]:
    """Build the features: time-of-day bucket, device and city strings, discount flag and log2 cost in steps of 0.5."""
    cost = F.greatest(
        F.coalesce("final_cost", "total_cost", F.lit(_TYPICAL_COST)), F.lit(1)
    )
    return {
        "time_of_day": F.floor(F.hour("order_dt") * _TIMES_OF_DAY / 24),
        "device": F.col("device_type"),
        "city": F.col("city_id").cast("string"),
        "discounted": or_zero("discount") > 0,
        "log_cost": F.rint(2 * F.log2(cost)) / 2,
    }


def _fit_and_score(orders: DataFrame, counts: DataFrame) -> DataFrame:
    """Fit the model on the aggregated label counts and add a ``risk`` column to the orders."""
    n_orders, n_unpaid = counts.agg(F.sum("count"), F.sum("n_unpaid")).fillna(0).first()
    if n_unpaid in (0, n_orders):
        # The training set is empty or has only one class, so fall back to the smoothed base rate.
        return orders.withColumn("risk", F.lit((n_unpaid + 1) / (n_orders + 2)))

    effects = stage(_estimate_category_effects(counts, n_unpaid / n_orders))
    indicators = [
        F.col("discounted"),
        *(F.col("time_of_day") == bucket for bucket in range(_TIMES_OF_DAY)),
    ]
    effect_cols = [or_zero(f"{category}_effect") for category in _OPEN_CATEGORIES]
    terms = [
        term.cast("double") for term in (F.col("log_cost"), *indicators, *effect_cols)
    ]
    training_data = _with_category_effects(counts, effects).select(
        array_to_vector(F.array(*terms)).alias("features"),
        (F.col("n_unpaid") / F.col("count")).alias("label"),
        "count",
    )
    # The estimator scales regParam by the summed label variance, so divide that out.
    penalty = _PRIOR_PRECISION / (n_unpaid * (1 - n_unpaid / n_orders))
    model = GeneralizedLinearRegression(
        family="binomial", weightCol="count", regParam=penalty
    ).fit(stage(training_data))
    log_odds = model.intercept + sum(
        term * float(weight) for term, weight in zip(terms, model.coefficients)
    )
    return _with_category_effects(orders, effects).withColumn(
        "risk", 1 / (1 + F.exp(-log_odds))
    )


def _estimate_category_effects(counts: DataFrame, base_rate: float) -> DataFrame:
    """Estimate the smoothed log odds ratio against ``base_rate`` for each value of each high-cardinality feature."""
    n_unpaid = F.sum("n_unpaid")
    n_paid = F.sum("count") - F.sum("n_unpaid")
    odds_ratio = (n_unpaid * (1 - base_rate) + _PRIOR_PRECISION) / (
        n_paid * base_rate + _PRIOR_PRECISION
    )
    unpivoted = counts.unpivot(
        ["count", "n_unpaid"], list(_OPEN_CATEGORIES), "category", "value"
    )
    return unpivoted.groupBy("category", "value").agg(F.log(odds_ratio).alias("effect"))


def _with_category_effects(rows: DataFrame, effects: DataFrame) -> DataFrame:
    for category in _OPEN_CATEGORIES:
        category_effects = effects.where(F.col("category") == category).select(
            "value", "effect"
        )
        rows = balanced_lookup(
            rows,
            category_effects.toDF(category, f"{category}_effect"),
            [category],
            "left",
        )
    return rows
