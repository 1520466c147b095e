"""Sums over the pieces of texts, where each distinct piece is valued once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np

#: Pieces held at once, and values remembered.
HELD = 200_000
REMEMBERED = 500_000


def lists_of_pieces(pattern, text: str) -> Iterator[list[str]]:
    """All matches of a pattern in a text, in lists of a bounded length."""
    if len(text) <= HELD:
        yield pattern.findall(text)
        return
    found = (m.group() for m in pattern.finditer(text))
    while part := list(islice(found, HELD)):
        yield part


class PieceSums:
    """Adds up ``values`` over the pieces into which ``cut`` divides a text.

    Pieces of several texts are valued together, which suits array code, and
    values are remembered from one call to the next.
    """

    def __init__(self, cut: Callable[[str], Iterable[list[str]]], values: Callable[[list[str]], np.ndarray]):
        self.cut, self.values = cut, values
        self.known: dict[str, float] = {}

    def __call__(self, texts: Iterable[str]) -> tuple[list[float], list[int]]:
        """The sum and the number of pieces of each text."""
        sums: list[float] = []
        sizes: list[int] = []
        waiting: list[tuple[int, list[str]]] = []
        held = 0
        for at, text in enumerate(texts):
            sums.append(0)
            sizes.append(0)
            for part in self.cut(text):
                waiting.append((at, part))
                sizes[at] += len(part)
                held += len(part)
                if held >= HELD:
                    self.settle(waiting, sums)
                    held = 0
        self.settle(waiting, sums)
        return sums, sizes

    def settle(self, waiting: list[tuple[int, list[str]]], sums: list[float]) -> None:
        if len(self.known) > REMEMBERED:
            self.known = {}
        fresh = list(set().union(*(part for _, part in waiting)) - self.known.keys())
        if fresh:
            self.known.update(zip(fresh, self.values(fresh).tolist(), strict=True))
        for at, part in waiting:
            sums[at] += sum(map(self.known.__getitem__, part))
        waiting.clear()
