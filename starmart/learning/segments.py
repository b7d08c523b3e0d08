"""Segment customers by recency, frequency and revenue (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, greatest, lit, log1p

from starmart.plans.measures import LINES, REVENUE, build_sum_exprs
from starmart.plans.views import FactView
from starmart.scratch import checkpoint

RFM_FEATURES = ("recency_days", "line_count", "revenue")


def customer_segments(sales: FactView, n_segments: int = 5, seed: int = 1) -> DataFrame:
    """Return one row per customer with its RFM features and a zero-based k-means `segment`.

    Features are log-transformed and standardised before clustering so that a few very large customers do not
    dominate the segments.
    """
    measures = {"line_count": LINES, "revenue": REVENUE}
    totals = (
        sales.contributions(["customer_key", "calendar_date"], measures)
        .groupBy(col("customer_key").alias("customer_id"))
        .agg(F.max("calendar_date").alias("last_day"), *build_sum_exprs(measures))
    )
    # Initial centroids are sampled by row position, so sort to make runs reproducible.
    totals = checkpoint(totals.sortWithinPartitions("customer_id"))
    last_day = totals.agg(F.max("last_day")).collect()[0][0]
    customers = totals.withColumn(
        "recency_days", datediff(lit(last_day).cast("date"), "last_day")
    )
    if last_day is None:
        return customers.select("customer_id", *RFM_FEATURES, lit(0).alias("segment"))

    log_features = (
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in RFM_FEATURES
    )
    customers = customers.withColumn(
        "logarithms", array_to_vector(array(*log_features))
    )
    scaler = StandardScaler(inputCol="logarithms", outputCol="features", withMean=True)
    features = scaler.fit(customers).transform(customers)
    # Only the row solver handles having fewer distinct customers than segments.
    model = KMeans(
        k=n_segments,
        seed=seed,
        maxIter=50,
        tol=0.01,
        solver="row",
        predictionCol="segment",
    ).fit(features)
    return model.transform(features).select("customer_id", *RFM_FEATURES, "segment")
