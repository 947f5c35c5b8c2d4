"""A bounded memoization cache for the tokenizers, which repeatedly process the same short strings."""

from __future__ import annotations

from collections.abc import Callable, Sized

MAX_KEY_LENGTH = 48


class MemoCache(dict):
    """Memoizes `compute(key)` as `cache[key]`. A hit costs one dictionary lookup; the cache is cleared when full."""

    def __init__(self, compute: Callable, capacity: int) -> None:
        super().__init__()
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: Sized) -> object:
        value = self._compute(key)
        if len(key) <= MAX_KEY_LENGTH:
            if len(self) >= self._capacity:
                self.clear()
            self[key] = value
        return value
