"""Bin packing by bin completion over a histogram of lengths.

The number of items does not matter here, only how many there are of each
length: a filling of one bin is applied as often as the stock allows.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from math import ceil

import numpy as np

Filling = tuple[tuple[int, int], ...]  # (length, copies), longest first


class _Stock:
    """Items left, by length."""

    def __init__(self, counts: Mapping[int, int]):
        self.count = {k: n for k, n in counts.items() if n > 0}
        self.lengths = sorted(self.count)
        self.total = sum(k * n for k, n in self.count.items())

    def change(self, filling: Filling, times: int) -> None:
        """Take ``times`` bins of ``filling`` out, or put them back if negative."""
        for length, copies in filling:
            old = self.count.get(length, 0)
            new = self.count[length] = old - copies * times
            if old and not new:
                del self.lengths[bisect_left(self.lengths, length)]
            elif new and not old:
                insort(self.lengths, length)
            self.total -= length * copies * times


def fillings(stock: _Stock, capacity: int, width: int, steps: int) -> list[Filling]:
    """Undominated fillings around the longest item, the fullest first.

    A filling is dominated when a longer item left over could stand in for
    one of its items, or when another item would still fit. The first one
    without waste ends the search; at most ``steps`` choices are tried.
    """
    longest = stock.lengths[-1]
    found: list[tuple[int, int, Filling]] = []
    tried = 0

    def undominated(chosen: list[tuple[int, int]], waste: int) -> bool:
        for length, copies in chosen[1:]:
            i = bisect_right(stock.lengths, length)
            while i < len(stock.lengths) and stock.lengths[i] - length <= waste:
                longer = stock.lengths[i]
                if stock.count[longer] > sum(c for x, c in chosen if x == longer):
                    return False
                i += 1
        return True

    def complete(room: int, below: int, chosen: list[tuple[int, int]]) -> bool:
        """Whether to stop: a filling without waste is found, or the steps are spent."""
        nonlocal tried
        i = bisect_right(stock.lengths, min(room, below - 1)) - 1
        if i < 0:
            if undominated(chosen, room):
                found.append((room, len(found), tuple(chosen)))
            return room == 0
        while i >= 0:
            length = stock.lengths[i]
            most = min(stock.count[length], room // length)
            for copies in range(most, max(0, most - 2), -1):
                tried += 1
                if complete(room - copies * length, length, [*chosen, (length, copies)]) or tried > steps:
                    return True
            if room >= 2 * length and stock.count[length] == most:
                break  # all items from here on fit together: leaving this one out is dominated
            i -= 1
        return False

    copies = min(stock.count[longest], capacity // longest)
    complete(capacity - copies * longest, longest, [(longest, copies)])
    if not found:
        found.append((0, 0, ((longest, copies),)))
    return [f for _, _, f in sorted(found)[:width]]


def lower_bound(counts: Mapping[int, int], capacity: int) -> int:
    """Bins that any packing needs: by total length, and by items that share none.

    For each ``small`` up to half a bin: items over ``capacity - small`` share
    with none of at least ``small``, items over half share with none of each
    other, and the rest of at least ``small`` fills what room those leave.
    """
    n = np.zeros(capacity + 1, np.int64)
    n[list(counts)] = list(counts.values())
    items, length = np.cumsum(n), np.cumsum(n * np.arange(capacity + 1))
    half, small = capacity // 2, np.arange(capacity // 2 + 1)
    large = items[capacity - small] - items[half]
    room = capacity * large - (length[capacity - small] - length[half])
    rest = length[half] - np.where(small > 0, length[small - 1], 0)
    spill = np.maximum(0, -(-(rest - room) // capacity))
    return int(max(-(-length[-1] // capacity), (items[-1] - items[half] + spill).max()))


def pack(
    counts: Mapping[int, int], capacity: int, width: int = 4, steps: int = 400, nodes: int = 20_000
) -> list[tuple[Filling, int]]:
    """Fillings and how often each is used, holding every item, in few bins.

    Depth-first branch and bound. Each node completes the bin of the longest
    item left by one of its ``width`` best fillings. The first descent always
    takes the best fit and gives the first incumbent; a branch is cut when
    its waste so far leaves no way to beat the incumbent. It ends at the lower
    bound or after ``nodes`` nodes, with the best packing found: the effort
    is limited, never the items packed.
    """
    if any(not 0 < k <= capacity for k, n in counts.items() if n > 0):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    stock = _Stock(counts)
    bound = lower_bound(stock.count, capacity) if stock.lengths else 0
    best: list[tuple[Filling, int]] | None = None
    fewest, used, visited = 0, 0, 0
    path: list[tuple[Filling, int]] = []
    open_: list[list[Filling]] = []
    descend = True
    while True:
        if descend:
            visited += 1
            if not stock.lengths:
                if best is None or used < fewest:
                    best, fewest = list(path), used
                if fewest <= bound:
                    return best
                open_.append([])
            elif best is not None and used + ceil(stock.total / capacity) >= fewest:
                open_.append([])
            else:
                open_.append(fillings(stock, capacity, width, steps)[::-1])
        if best is not None and visited > nodes:
            return best
        if open_[-1]:
            filling = open_[-1].pop()
            times = min(stock.count[k] // c for k, c in filling)
            stock.change(filling, times)
            used += times
            path.append((filling, times))
            descend = True
        else:
            open_.pop()
            if not open_:
                return best or []
            filling, times = path.pop()
            stock.change(filling, -times)
            used -= times
            descend = False
