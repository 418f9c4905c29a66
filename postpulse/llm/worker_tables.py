"""Large tables that a Python worker keeps for its next task.

Spark hands its Python workers from one job to the next, so tables that one operator
keeps also take memory while others run.  A worker keeps those of one operator, and
operators that need the memory themselves release them first.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable
from typing import Any

_kept: dict[Hashable, Any] = {}


def kept(key: Hashable, build: Callable[[], Any]) -> Any:
    """The tables kept under ``key``; built first if the worker has others or none."""
    if key not in _kept:
        release()
        _kept[key] = build()
    return _kept[key]


def release() -> None:
    """Free what the worker keeps.  The tables refer to each other, hence the collection."""
    if _kept:
        _kept.clear()
        gc.collect()
