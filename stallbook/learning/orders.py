"""Models that predict a new order's failure risk and delivery time.

Both are generalized linear regressions on the same features: target encodings of the order's seller,
listing and buyer, plus a few attributes known when the order is placed.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.times import hours_between, timestamp_literal
from stallbook.learning.features import compute_target_stats, with_target_encoding
from stallbook.operators.filters import created_before
from stallbook.sources.scratch import (
    run_in_parallel,
    materialize,
    materialize_with_metrics,
)

# Smoothing strength: the order count at which a key's own mean and the global mean have equal weight.
TARGET_ENCODING_SMOOTHING = {"seller_id": 20, "item_id": 50, "buyer_id": 50}
BINARY_FEATURES = {
    "pays_by_transfer": "payment_method = 'TRANSFER'",
    "pays_by_debit_card": "payment_method = 'DEBIT_CARD'",
    "is_several": "quantity >= 2",
    "is_bulk": "quantity >= 3",
    "ships_free": "shipping_cost = 0",
    "is_discounted": "discount > 0",
    "is_weekend": "weekday(created_at) >= 5",
    "price_digits": "floor(log10(greatest(unit_price, 1)))",
}
FEATURES = (*(f"{key}_record" for key in TARGET_ENCODING_SMOOTHING), *BINARY_FEATURES)

# Label of a pseudo-observation with all-zero features that keeps the model defined on empty or single-class data.
_NEUTRAL_LABEL = 0.5


def has_failed() -> Column:
    """Return true for cancelled or returned orders, false for completed orders, and null for open orders."""
    return F.expr(
        "CASE WHEN status IN ('CANCELLED', 'RETURNED') THEN true WHEN status = 'COMPLETED' THEN false END"
    )


def delivery_hours() -> Column:
    """Return the hours from order creation to delivery, or null if the timestamps are missing or out of order."""
    return F.when(
        F.expr("delivered_at >= created_at"),
        hours_between("created_at", "delivered_at"),
    )


@dataclass(frozen=True)
class OrderModel:
    """A trained model: the global label mean, target statistics for each encoded key, and the fitted regression."""

    mean: float
    records: Mapping[str, DataFrame]
    regression: GeneralizedLinearRegressionModel

    @classmethod
    def fit(cls, orders: DataFrame, label: Column, family: str) -> Self:
        """Fit a model for the expected value of a non-negative label, using all labelled orders."""
        train_df, metrics = materialize_with_metrics(
            _with_binary_features(orders)
            .select(
                *TARGET_ENCODING_SMOOTHING,
                *BINARY_FEATURES,
                label.cast("double").alias("label"),
            )
            .dropna(),
            mean=(F.coalesce(F.sum("label"), F.lit(0)) + _NEUTRAL_LABEL)
            / (F.count("*") + 1),
        )
        stats_dfs = run_in_parallel(
            orders.sparkSession,
            lambda key: compute_target_stats(train_df, [key], "label"),
            TARGET_ENCODING_SMOOTHING,
        )
        target_stats = dict(zip(TARGET_ENCODING_SMOOTHING, stats_dfs))
        # Aggregate orders with identical features into one weighted row, so solver cost doesn't grow with the history.
        weighted_df = (
            _with_target_encodings(
                train_df, target_stats, metrics["mean"], own_target="label"
            )
            .groupBy(*FEATURES)
            .agg(F.avg("label").alias("label"), F.count("*").alias("orders"))
        )
        prior_df = orders.sparkSession.sql(
            f"SELECT {_NEUTRAL_LABEL}D AS label, 1L AS orders"
        )
        weighted_df = materialize(
            weighted_df.unionByName(prior_df, allowMissingColumns=True).fillna(0)
        )
        estimator = GeneralizedLinearRegression(
            family=family, weightCol="orders", regParam=1e-3, tol=1e-3
        )
        return cls(
            metrics["mean"],
            target_stats,
            estimator.fit(_assemble_features(weighted_df)),
        )

    def predict(self, orders: DataFrame, output_column: str) -> DataFrame:
        """Add predictions as ``output_column``. Unseen or null keys fall back to the global mean."""
        features_df = _assemble_features(
            _with_target_encodings(
                _with_binary_features(orders), self.records, self.mean
            )
        )
        return self.regression.transform(features_df).select(
            *orders.columns, F.col("prediction").alias(output_column)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, which must not already contain a model."""
        tables = {
            **self.records,
            "mean": spark.range(1).select(F.lit(self.mean).alias("mean")),
        }
        run_in_parallel(
            spark, lambda name: tables[name].write.parquet(f"{path}/{name}"), tables
        )
        self.regression.save(f"{path}/regression")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model from ``path``."""
        return cls(
            spark.read.parquet(f"{path}/mean").first()["mean"],
            {
                key: spark.read.parquet(f"{path}/{key}")
                for key in TARGET_ENCODING_SMOOTHING
            },
            GeneralizedLinearRegressionModel.load(f"{path}/regression"),
        )


def _with_binary_features(orders: DataFrame) -> DataFrame:
    return orders.withColumns(
        {
            name: F.expr(f"coalesce(tinyint({expr}), 0Y)")
            for name, expr in BINARY_FEATURES.items()
        }
    )


def _with_target_encodings(
    orders: DataFrame,
    target_stats: Mapping[str, DataFrame],
    global_mean: float,
    own_target: str | None = None,
) -> DataFrame:
    """Add each key's target encoding as a log ratio to the global mean, rounded to steps of about 5%."""
    for key, strength in TARGET_ENCODING_SMOOTHING.items():
        feature_name = f"{key}_record"
        orders = with_target_encoding(
            orders, target_stats[key], feature_name, global_mean, strength, own_target
        )
        orders = orders.withColumn(
            feature_name, F.rint(F.log(F.col(feature_name) / global_mean) * 20) / 20
        )
    return orders


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)


def fit_failure_risk(orders: DataFrame, cutoff: date) -> OrderModel:
    """Fit a model of cancellation or return probability on finished orders created before ``cutoff``."""
    return OrderModel.fit(created_before(orders, cutoff), has_failed(), "binomial")


def fit_delivery_hours(orders: DataFrame, cutoff: date) -> OrderModel:
    """Fit a model of expected delivery time on orders delivered before ``cutoff``."""
    return OrderModel.fit(
        orders.filter(F.col("delivered_at") < timestamp_literal(cutoff)),
        delivery_hours(),
        "poisson",
    )
