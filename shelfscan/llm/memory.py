"""Release freed memory to the OS, since Python workers outlive their tasks and share an executor's memory limit."""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa


def release_memory() -> None:
    """Release unused memory held by Arrow's memory pool and, on Linux, by the C allocator."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
