"""Numbers for the distinct words that a process meets, within bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np

#: Uses that keep a word when there are too many.
FREQUENT = 3


class WordNumbers(dict):
    """Numbers words from 0 in the order in which they are first looked up, and counts their uses."""

    def __init__(self, limit: int) -> None:
        super().__init__()
        self.limit = limit
        self.new: list[str] = []
        self.uses = np.zeros(0, np.int64)

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def numbers(self, words: Iterable[str], learn: Callable[[list[str]], None]) -> np.ndarray:
        """The number of each word; ``learn`` gets the new ones, in order of their numbers."""
        found = np.fromiter(map(self.__getitem__, words), np.int64)
        if self.new:
            learn(self.new)
            self.new = []
        self.uses = np.bincount(found, minlength=len(self)) + np.pad(self.uses, (0, len(self) - len(self.uses)))
        return found

    def full(self) -> bool:
        return len(self) > self.limit

    def frequent(self) -> list[str]:
        return [word for word, uses in zip(self, self.uses.tolist(), strict=True) if uses >= FREQUENT]
