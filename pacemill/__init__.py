"""Wearable activity analytics for large populations, on Apache Spark."""

from pacemill.settings import Settings

__all__ = ["Settings"]
