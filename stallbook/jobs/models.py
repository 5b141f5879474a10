"""Model registry backed by the warehouse. Scoring jobs see a new model only after it is fully written."""

import uuid

from stallbook.learning.orders import OrderModel
from stallbook.sources.warehouse import Warehouse


def publish_model(warehouse: Warehouse, name: str, model: OrderModel) -> None:
    """Save a model and register it as the current version of ``name``."""
    model_path = f"models/{name}/{uuid.uuid4()}"
    model.save(warehouse.spark, f"{warehouse.root}/{model_path}")
    warehouse.commit(marks={f"model/{name}": model_path})


def published_model(warehouse: Warehouse, name: str) -> OrderModel:
    """Load the latest model published under ``name``."""
    model_path = warehouse.mark(f"model/{name}")
    if model_path is None:
        raise LookupError(f"{warehouse.root} holds no model named {name}")
    return OrderModel.load(warehouse.spark, f"{warehouse.root}/{model_path}")
