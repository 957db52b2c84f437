"""Bateia: a layered PySpark sales warehouse that transforms raw extracts into a star schema."""

from bateia.config import Rules
from bateia.layers.model import SalesModel, open_model
from bateia.session import build_session
from bateia.storage.warehouse import LayerNames, Warehouse

__all__ = [
    "LayerNames",
    "Rules",
    "SalesModel",
    "Warehouse",
    "build_session",
    "open_model",
]
