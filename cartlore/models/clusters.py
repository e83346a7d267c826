"""Customer segmentation by clustering on recency, frequency and spend, rather than by fixed rules."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlore.analytics.customers.rfm import compute_dated_rfm_metrics
from cartlore.operators.lineage import materialize
from cartlore.periods import REPORT_DATE
from cartlore.sources.readers import read_tables
from cartlore.sources.schemas import ORDER_ITEMS, ORDERS

_FEATURE_COLUMNS = ("days_since_last_order", "total_orders", "total_spent")


def cluster_customers(
    orders: DataFrame,
    order_items: DataFrame,
    as_of: date | None = None,
    num_clusters: int = 7,
) -> DataFrame:
    """Cluster buyers with k-means, numbering the clusters from 1 in descending order of spend.

    Features are log-transformed and standardized, so that neither a large trade account nor a
    feature's scale dominates the distances.
    """
    rfm_metrics = materialize(compute_dated_rfm_metrics(orders, order_items, as_of))
    log_features = F.array(
        *(F.expr(f"log1p(greatest({name}, 0))") for name in _FEATURE_COLUMNS)
    )
    # K-means needs at least two distinct points.
    if not rfm_metrics.agg(F.min(log_features) < F.max(log_features)).first()[0]:
        return rfm_metrics.withColumn("cluster_id", F.lit(1))
    features = rfm_metrics.withColumn("logs", array_to_vector(log_features))
    features = (
        StandardScaler(withMean=True, inputCol="logs", outputCol="features")
        .fit(features)
        .transform(features)
    )
    model = KMeans(k=num_clusters, seed=0, maxIter=40, tol=0.02).fit(features)

    centroid_spend = [
        centroid[_FEATURE_COLUMNS.index("total_spent")]
        for centroid in model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=lambda index: -centroid_spend[index]
    )
    cluster_id = F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast(
        "int"
    )
    return model.transform(features).select(
        *rfm_metrics.columns, cluster_id.alias("cluster_id")
    )


def customer_clusters_query(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Cluster customers into seven segments, as an alternative to the fixed RFM rules."""
    return cluster_customers(*read_tables(spark, data_dir, ORDERS, ORDER_ITEMS), as_of)
