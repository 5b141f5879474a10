"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.logic import coalesce_zero
from stallbook.functions.money import revenue
from stallbook.learning.features import stage_in_deterministic_order
from stallbook.operators.filters import created_before, filter_paid_sales
from stallbook.sources.scratch import run_in_parallel, materialize_with_metrics

RFM_COLUMNS = ("recency_days", "orders", "spend")
# K-means runs on a grid with this many bins per standard deviation; each cell is weighted by its buyer count.
BINS_PER_STDDEV = 10
NUM_INITIALIZATIONS = 3


def compute_buyer_rfm(orders: DataFrame, as_of: date, currency: str) -> DataFrame:
    """Compute each buyer's recency in days, order count and spend from paid orders in ``currency`` before ``as_of``."""
    return (
        created_before(filter_paid_sales(orders), as_of)
        .filter(F.col("currency") == currency)
        .groupBy("buyer_id")
        .agg(
            F.datediff(F.lit(as_of), F.to_date(F.max("created_at"))).alias(
                "recency_days"
            ),
            F.count("*").alias("orders"),
            coalesce_zero(revenue()).alias("spend"),
        )
    )


def segment_buyers(
    orders: DataFrame, as_of: date, currency: str, num_segments: int = 5
) -> DataFrame:
    """Cluster buyers on log-transformed, standardized RFM features. Segment 0 has the lowest spend."""
    log_features = {name: F.log1p(F.greatest(name, F.lit(0))) for name in RFM_COLUMNS}
    buyers, metrics = materialize_with_metrics(
        compute_buyer_rfm(orders, as_of, currency),
        buyers=F.count("*"),
        **{f"mean_{name}": F.avg(value) for name, value in log_features.items()},
        **{
            f"deviation_{name}": F.stddev_pop(value)
            for name, value in log_features.items()
        },
    )
    if not metrics["buyers"]:
        return buyers.withColumn("segment", F.lit(0))
    scaled_features = [
        (value - metrics[f"mean_{name}"]) / (metrics[f"deviation_{name}"] or 1)
        for name, value in log_features.items()
    ]
    cell = F.array(
        *(
            F.rint(feature * BINS_PER_STDDEV) / BINS_PER_STDDEV
            for feature in scaled_features
        )
    )
    # The grid doesn't grow with the number of buyers, so iterations and multiple initializations are cheap.
    cell_counts = buyers.groupBy(cell.alias("cell")).count()
    grid = stage_in_deterministic_order(
        cell_counts.withColumn("features", array_to_vector("cell")), "cell"
    )
    estimators = [
        KMeans(k=num_segments, weightCol="count", seed=seed, tol=0.02, solver="row")
        for seed in range(NUM_INITIALIZATIONS)
    ]
    models = run_in_parallel(
        orders.sparkSession, lambda estimator: estimator.fit(grid), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroid_spends = [
        centroid[RFM_COLUMNS.index("spend")] for centroid in best_model.clusterCenters()
    ]
    clusters_by_spend = sorted(
        range(len(centroid_spends)), key=centroid_spends.__getitem__
    )
    return best_model.transform(
        buyers.withColumn("features", array_to_vector(F.array(*scaled_features)))
    ).select(
        *buyers.columns,
        (F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1)
        .cast("int")
        .alias("segment"),
    )
