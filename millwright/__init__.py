"""Machine-telemetry analytics and predictive maintenance on Apache Spark."""

from millwright.sources.plant import Plant
from millwright.sources.warehouse import Warehouse

__all__ = ["Plant", "Warehouse"]
