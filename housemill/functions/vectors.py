"""Expressions over embedding arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, forall, lit, size

from housemill.functions.parsing import is_finite

# Embedding dimension of the external sentence encoder.
STORED_DIMENSIONS = 64


def is_valid_vector(
    col_name: str = "embedding", dimensions: int = STORED_DIMENSIONS
) -> Column:
    """Check that a vector has exactly ``dimensions`` elements, all finite. Never returns null."""
    is_valid = (size(col_name) == dimensions) & forall(col_name, is_finite)
    return coalesce(is_valid, lit(False))
