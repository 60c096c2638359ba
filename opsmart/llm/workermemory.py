"""What a Python worker process keeps from one task to the next, and how a step that needs the memory frees it."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

_kept: list[Callable] = []


def kept_in_worker(make: Callable) -> Callable:
    """Keep the result of the last call in the process until another step asks for the memory."""
    cached = lru_cache(maxsize=1)(make)
    _kept.append(cached)
    return cached


def free_kept_memory() -> None:
    """Drop what earlier steps of the session left in this worker; they build it again when they need it."""
    for cached in _kept:
        cached.cache_clear()
