"""A memory-bounded store of results that keeps what is in frequent use."""

from __future__ import annotations


class RecentResults(dict):
    """Results by key, at most ``2 * size`` of them.

    When ``size`` results are held they become the older half, replacing the
    last one; a result found there is carried over to the newer half.
    """

    def __init__(self, size: int):
        self.size = size
        self.older: dict = {}

    def make_room(self, more: int = 1) -> None:
        """Call before adding ``more`` results."""
        if len(self) + more > self.size:
            self.older = dict(self)
            self.clear()

    def missing(self, keys) -> list:
        """The keys without a result; those of the older half are carried over."""
        missing = []
        for key in keys:
            if key not in self:
                if key in self.older:
                    self[key] = self.older[key]
                else:
                    missing.append(key)
        return missing
