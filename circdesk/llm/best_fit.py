"""Best-fit-decreasing packing of pieces into windows of a fixed size."""

from __future__ import annotations

import numpy as np


class OpenWindows:
    """Windows with room left, in a segment tree over the room: finds the tightest that still fits."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(self.leaves)]

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += change
            node >>= 1

    def add(self, window: int, room: int) -> None:
        self.by_room[room].append(window)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The window with the least room of at least ``length``, and that room."""
        node = self.leaves + length
        while not self.counts[node]:
            while node & 1:  # a right child: everything to its right lies beyond its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return self.by_room[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Window and offset of each piece, and how many windows it takes. No piece may exceed ``size``."""
    window_of = np.zeros(len(lengths), np.int64)
    offset_of = np.zeros(len(lengths), np.int64)
    windows, opened = OpenWindows(size), 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = windows.take(length)
        if found is None:
            found = opened, size
            opened += 1
        window, room = found
        window_of[piece], offset_of[piece] = window, size - room
        if room > length:
            windows.add(window, room - length)
    return window_of, offset_of, opened
