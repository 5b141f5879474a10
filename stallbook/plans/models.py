"""Machine learning queries. Models train on data before a cutoff and return later predictions alongside actuals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stallbook.jobs.models import publish_model, published_model
from stallbook.learning import demand, listings, prices, recommendations, segments
from stallbook.learning.orders import (
    delivery_hours,
    fit_delivery_hours,
    fit_failure_risk,
    has_failed,
)
from stallbook.model.tables import CATEGORIES, ITEM_REPORTS, ITEMS, ORDERS, SNAPSHOTS
from stallbook.operators.filters import created_since
from stallbook.plans.context import RUN_DATE, open_warehouse, read_table
from stallbook.sources.warehouse import read_tables

ORDER_CUTOFF = date(2024, 1, 1)
LISTING_CUTOFF = date(2020, 1, 1)
FORECAST_CUTOFF = date(2025, 7, 1)


def predict_order_failure(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = ORDER_CUTOFF,
    train: bool = True,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Predict the probability of cancellation or return for each order created since ``cutoff``.

    The trained model is published to the warehouse. If ``train`` is False, the latest published model is used.
    """
    warehouse = open_warehouse(spark, data_dir, warehouse_dir)
    orders = read_table(spark, data_dir, ORDERS)
    if train:
        model = fit_failure_risk(orders, cutoff)
        publish_model(warehouse, "order_failure", model)
    else:
        model = published_model(warehouse, "order_failure")
    scored = model.predict(created_since(orders, cutoff), "failure_risk")
    return scored.select("order_id", has_failed().alias("failed"), "failure_risk")


def predict_delivery_hours(
    spark: SparkSession, data_dir: str, cutoff: date = ORDER_CUTOFF
) -> DataFrame:
    """Predict the delivery time to quote, in hours, for each order created since ``cutoff``."""
    orders = read_table(spark, data_dir, ORDERS)
    scored = fit_delivery_hours(orders, cutoff).predict(
        created_since(orders, cutoff), "predicted_hours"
    )
    return scored.select(
        "order_id", delivery_hours().alias("actual_hours"), "predicted_hours"
    )


def suggest_item_department(
    spark: SparkSession, data_dir: str, cutoff: date = LISTING_CUTOFF
) -> DataFrame:
    """Predict each new listing's top-level category from its title."""
    return listings.suggest_departments(
        *read_tables(spark, data_dir, ITEMS, CATEGORIES), cutoff
    )


def suggest_item_price(
    spark: SparkSession, data_dir: str, cutoff: date = LISTING_CUTOFF
) -> DataFrame:
    """Suggest a price for each new listing from its currency, its category and the seller's prices in that category."""
    return listings.suggest_prices(read_table(spark, data_dir, ITEMS), cutoff)


def recommend_items(
    spark: SparkSession, data_dir: str, cutoff: date = ORDER_CUTOFF, k: int = 10
) -> DataFrame:
    """Recommend listings to each buyer using collaborative filtering, excluding those they already bought."""
    return recommendations.recommend(
        *read_tables(spark, data_dir, ORDERS, ITEMS), cutoff, k
    )


def segment_buyers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = RUN_DATE,
    currency: str = "ARS",
    k: int = 5,
) -> DataFrame:
    """Segment buyers by recency, frequency and monetary value (RFM), numbering segments by ascending spend."""
    return segments.segment_buyers(
        read_table(spark, data_dir, ORDERS), as_of, currency, k
    )


def forecast_category_demand(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF, days: int = 28
) -> DataFrame:
    """Forecast daily order counts per category over a horizon of ``days`` days."""
    return demand.forecast_orders(
        *read_tables(spark, data_dir, ORDERS, ITEMS), cutoff, days
    )


def detect_price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings with an invalid price, a price change that is an outlier for their category, or a fake discount."""
    return prices.price_anomalies(
        *read_tables(spark, data_dir, SNAPSHOTS, ITEM_REPORTS, ITEMS)
    )
