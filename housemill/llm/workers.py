"""Releases memory that reused Spark Python workers retain from earlier tasks."""

from __future__ import annotations

import ctypes
import gc
import sys

import pyarrow as pa


def release_memory() -> None:
    """Return freed memory to the OS, which neither Arrow nor libc does automatically.

    Otherwise a worker stays at its peak memory usage, leaving less executor memory for later
    heap-intensive stages.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
