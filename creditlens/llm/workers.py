"""Care for the Python workers, which live on after a task and run the next ones."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa

Mapper = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def free_memory() -> None:
    """Give unused memory back to the system, where it would otherwise stay with the process."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library's
    if trim is not None:
        trim(0)


def tidy(mapper: Mapper) -> Mapper:
    """``mapper`` for ``mapInArrow``, whose task leaves no memory behind in its worker."""

    def run(batches):
        yield from mapper(batches)
        free_memory()

    return run
