"""Memory of long-lived Python processes, which serve one operator after another."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable

import pyarrow as pa

_in_use: dict[str, Callable[[], None] | None] = {}


def take_over(operator: str, forget: Callable[[], None] | None = None) -> None:
    """Tell that ``operator`` uses this worker now. What another one kept is dropped and given back to the system.

    ``forget`` drops what this operator keeps between its tasks.
    """
    if operator in _in_use:
        return
    for earlier in _in_use.values():
        if earlier is not None:
            earlier()
    _in_use.clear()
    _in_use[operator] = forget
    give_back()


def give_back() -> None:
    """Return memory that this process no longer uses to the system; freed pages otherwise stay with it."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim is not None:
        trim(0)
