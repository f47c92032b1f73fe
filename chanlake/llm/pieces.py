"""Splitting text into the pieces that byte-pair tokenizers encode one by one."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import regex


class Memo(dict):
    """Remembers computed values by key; starts afresh at ``limit`` entries."""

    def __init__(self, compute: Callable, limit: int = 150_000) -> None:
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


@lru_cache(maxsize=1)
def _rare() -> frozenset[str]:
    """Characters that ``re`` and ``regex`` class differently: non-decimal numbers and four separators."""
    numbers = {chr(c) for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) in ("No", "Nl")}
    return frozenset(numbers | set("\x1c\x1d\x1e\x1f"))


class Splitter:
    """Finds pieces by the ``exact`` pattern, which knows Unicode properties.

    ``quick`` finds the same pieces twice as fast with ``re``, except in texts
    that hold rare characters.
    """

    def __init__(self, exact: str, quick: str) -> None:
        self.exact, self.quick = regex.compile(exact), re.compile(quick)

    def __call__(self, text: str) -> list[str]:
        return (self.quick if _rare().isdisjoint(text) else self.exact).findall(text)
