"""Predict whether an order will be delivered, using features available when it is placed."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    datediff,
    floor,
    lit,
    log2,
    percentile_approx,
    to_date,
    when,
)

from starmart.functions.text import is_delivered
from starmart.scratch import checkpoint

# Feature hashing handles unseen values without a vocabulary and keeps the model size fixed.
NUM_HASH_FEATURES = 1 << 12
# Order age is measured against this quantile of the order dates, which is robust to far-future outliers.
REFERENCE_DATE_QUANTILE = 0.999


def predict_delivery_probabilities(orders: DataFrame, held_out: Column) -> DataFrame:
    """Return `is_delivered` and predicted `probability` for the `held_out` orders, training on the rest.

    The model is a logistic regression on categorical and bucketed features. Orders with the same label and
    features are first aggregated into one weighted row, so fitting does not iterate over individual orders.
    """
    labelled = orders.withColumn("is_delivered", is_delivered("order_status"))
    training = labelled.where(~held_out)
    holdout = labelled.where(held_out)
    reference_date, delivery_rate = training.agg(
        percentile_approx(to_date("order_date"), REFERENCE_DATE_QUANTILE),
        avg("is_delivered"),
    ).collect()[0]
    if delivery_rate in (None, 0, 1):
        return holdout.select(
            "order_id",
            "is_delivered",
            lit(0.5 if delivery_rate is None else delivery_rate).alias("probability"),
        )

    feature_cols = _build_feature_columns(reference_date)
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
    weighted = checkpoint(
        training.withColumns(feature_cols)
        .groupBy("is_delivered", *feature_cols)
        .count()
    )
    regression = LogisticRegression(
        labelCol="is_delivered",
        weightCol="count",
        regParam=1e-3,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    scored = regression.fit(hasher.transform(weighted)).transform(
        hasher.transform(holdout.withColumns(feature_cols))
    )
    return scored.select(
        "order_id",
        "is_delivered",
        vector_to_array("probability")[1].alias("probability"),
    )


def _build_feature_columns(reference_date: date | None) -> dict[str, Column]:
    """Build the categorical features as string columns. Nulls are treated as a separate category."""
    age_days = datediff(lit(reference_date).cast("date"), "order_date")
    features = {
        "shipper": col("shipper_id"),
        "country": col("ship_country_region"),
        "payment": col("payment_type"),
        "freight_band": _log2_bucket(col("freight_cost")),
        "age_band": _log2_bucket(age_days),
    }
    return {
        name: coalesce(value.cast("string"), lit(""))
        for name, value in features.items()
    }


def _log2_bucket(value: Column) -> Column:
    return floor(log2(when(value < 0, 1).otherwise(value + 1)))
