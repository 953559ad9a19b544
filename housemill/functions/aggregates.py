"""Deterministic aggregates that do not depend on input row order."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import collect_list, expr, min_by, sort_array, struct

# Each grid is 20 bits finer than the previous one, leaving 33 bits of headroom for exact sums.
_GRID_BITS = (12, 32, 52, 72)


def deterministic_mean(col_name: str) -> Column:
    """Compute the mean of a coordinate column, bitwise reproducible under any partitioning.

    Imputed coordinates become part of a location's natural key. With a plain ``avg``, a rerun
    could differ in the last digit and insert a duplicate location. To avoid this, each value is
    split into parts on fixed binary grids, whose sums are exact and therefore order-independent
    (Demmel and Nguyen, "Fast Reproducible Floating-Point Summation", 2013).
    """
    rounded_exprs = [
        f"rint(`{col_name}` * {2**bits}d) / {2**bits}d" for bits in _GRID_BITS
    ]
    partial_sums = [
        f"sum({finer} - {coarser})"
        for coarser, finer in pairwise(["0", *rounded_exprs])
    ]
    return expr(f"({' + '.join(reversed(partial_sums))}) / count(`{col_name}`)")


def first_by(value: Column, order_cols: Sequence[str]) -> Column:
    """Return ``value`` from the first row ordered by ``order_cols``, ascending with nulls last."""
    sort_keys = ", ".join(f"isnull(`{name}`), `{name}`" for name in order_cols)
    return min_by(value, expr(f"struct({sort_keys})"))


def collect_list_by(value_col: str, order_col: str) -> Column:
    """Collect values sorted by ``order_col`` ascending. Use only for groups of bounded size."""
    return sort_array(collect_list(struct(order_col, value_col)))[value_col]
