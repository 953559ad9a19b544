"""Literals that are too large to build element by element."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sent to the JVM in one call and constant-folded by the optimiser."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
