"""Helpers for embedding model-sized arrays in a query plan as literals."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: list, element_type: str) -> Column:
    """Convert a possibly nested list to one array literal, sent to Spark in a single call."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
