"""Fixed-width hashes of wide natural keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def fingerprint(col_names: Sequence[str]) -> Column:
    """Compute a null-safe 16-byte hash of the given columns.

    Grouping and joining on the hash keeps long descriptions and vectors out of shuffles. A single
    64-bit hash would collide among billions of rows. With two, the chance of any collision
    among a trillion rows is about one in 10^15.
    """
    # xxhash64 skips nulls, so include null flags to capture their positions.
    null_flags = ", ".join(f"isnull(`{name}`)" for name in col_names)
    hash_inputs = ", ".join(
        [f"array({null_flags})", *(f"`{name}`" for name in col_names)]
    )
    hex_hashes = (
        f"lpad(hex(xxhash64({seed}, {hash_inputs})), 16, '0')" for seed in (1, 2)
    )
    return expr(f"unhex({' || '.join(hex_hashes)})")
