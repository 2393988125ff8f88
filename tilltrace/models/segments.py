"""Customer segmentation by order recency, frequency and monetary value (RFM)."""

from __future__ import annotations

import sys

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    datediff,
    floor,
    least,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from tilltrace.functions.numbers import finite_or_null, total
from tilltrace.rules import CUSTOMER_KEY
from tilltrace.sinks.folders import materialize

# Grid cell width, in standard deviations.
_GRID_CELL_SIZE = 0.05


def _fit_centroids(
    customers: DataFrame, features: list[Column], num_segments: int, seed: int
) -> list[list]:
    """Fit k-means and return the centroids in sorted order.

    Customers are pre-aggregated into a fine grid, with each cell represented by its mean and
    weighted by its customer count. Every customer contributes, but k-means iterates only over cells.
    """
    cells = materialize(
        customers.groupBy(*(floor(feature / _GRID_CELL_SIZE) for feature in features))
        .agg(array(*map(avg, features)).alias("mean"), count("*").alias("weight"))
        .select("mean", "weight")
    )
    if len(first_cells := cells.take(num_segments + 1)) <= num_segments:
        return sorted(cell["mean"] for cell in first_cells)
    kmeans = KMeans(
        k=num_segments, weightCol="weight", seed=seed, maxIter=100, tol=2e-3
    )
    model = kmeans.fit(cells.withColumn("features", array_to_vector(col("mean"))))
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def customer_segments(
    orders: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's `recency_days`, `orders`, `revenue` and k-means `segment`.

    The three features are log1p-transformed and standardised before clustering. Segments are
    numbered by recency, most recent first.
    """
    positive_amount = when(finite_or_null("amount") > 0, col("amount"))
    customers = materialize(
        orders.groupBy(*CUSTOMER_KEY).agg(
            F.max("order_day").alias("last_day"),
            count("*").alias("orders"),
            total(positive_amount).alias("revenue"),
        )
    )
    last_day = customers.agg(F.max("last_day")).first()[0]
    recency = datediff(lit(last_day), "last_day").alias("recency_days")
    customers = customers.select("site", "phone", recency, "orders", "revenue")
    if last_day is None:
        return customers.withColumn("segment", lit(0))

    revenue = least("revenue", lit(sys.float_info.max))
    log_features = [log1p(feature) for feature in ("recency_days", "orders", revenue)]
    moments = customers.agg(
        *(array(avg(x), stddev_pop(x)) for x in log_features)
    ).first()
    scaled_features = [
        (feature - mean) * (1 / stddev if stddev > 1e-9 else 0.0)
        for feature, (mean, stddev) in zip(log_features, moments, strict=True)
    ]
    distances = [
        struct(
            sum(
                (x - coord) ** 2
                for x, coord in zip(scaled_features, centroid, strict=True)
            ).alias("distance"),
            lit(segment).alias("segment"),
        )
        for segment, centroid in enumerate(
            _fit_centroids(customers, scaled_features, num_segments, seed)
        )
    ]
    return customers.withColumn("segment", array_min(array(*distances))["segment"])
