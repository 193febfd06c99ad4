"""A bounded memory for what repeats in a text."""

from __future__ import annotations

from collections.abc import Callable


class Memo(dict):
    """Results of ``make`` by key, for the keys in use of late.

    When ``most`` keys are held they become the older half, from which a key is
    taken back when it is asked for; what stays there until the next turn goes.
    """

    def __init__(self, make: Callable, most: int = 500_000):
        super().__init__()
        self.make, self.most, self.older = make, most, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
