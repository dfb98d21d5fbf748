"""Packing of items into bins by a grouping genetic algorithm, on counts of equal items.

Items of one size are interchangeable, so a packing is a table: the contents of a bin, and how many bins
have them.  Its size depends on the number of different sizes, not on the number of items.
"""

from __future__ import annotations

import random
from collections import Counter

#: Contents of a bin, largest size first: (size, items of it), ...
Contents = tuple[tuple[int, int], ...]
Packing = dict[Contents, int]


def free_space(contents: Contents, capacity: int) -> int:
    return capacity - sum(size * n for size, n in contents)


class Stock:
    """Items still to be placed, and which of them fill a space best."""

    def __init__(self, items: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = [0] * (capacity + 1)
        self.sizes = self.mirrored = 0  # a bit for each size in stock; mirrored: bit ``capacity - size``
        for size, n in items.items():
            self.change(size, n)

    def change(self, size: int, by: int) -> None:
        before = self.left[size]
        self.left[size] += by
        if (before > 0) != (self.left[size] > 0):
            self.sizes ^= 1 << size
            self.mirrored ^= 1 << (self.capacity - size)

    def pair(self, space: int) -> tuple[int, ...]:
        """Two items that fill the space exactly, the first as large as possible."""
        both = self.sizes & (self.mirrored >> (self.capacity - space))
        if both and not space & 1 and self.left[space // 2] == 1:
            both &= ~(1 << space // 2)
        size = both.bit_length() - 1
        return (size, space - size) if both else ()

    def filling(self, space: int, draw: random.Random | None) -> tuple[int, ...]:
        """Up to three items that leave as little of the space as can be found, large items first."""
        single = (self.sizes & ((2 << space) - 1)).bit_length() - 1 if space else -1
        if single <= 0 or single == space:
            return (single,) if single > 0 else ()
        for wanted in range(space, single, -1):
            if found := self.pair(wanted):
                return found
            below = self.sizes & ((1 << wanted) - 1)
            if draw:
                below &= (1 << draw.randint(wanted // 4, wanted)) - 1
            for _ in range(6):
                first = below.bit_length() - 1
                if first <= 0:
                    break
                below ^= 1 << first
                self.change(first, -1)
                rest = self.pair(wanted - first)
                self.change(first, 1)
                if rest:
                    return (first, *rest)
        return (single,)


def best_fit(bins: Packing, items: dict[int, int], capacity: int, draw: random.Random | None = None) -> Packing:
    """``bins`` with all ``items`` (size -> number) added, the largest first.

    An item goes to the bin with the least space that holds it, or to a new bin; the items that fill up
    the rest best go with it.  Equal bins are filled alike together.  With ``draw``, ties and the order of
    sizes vary.
    """
    gaps: list[dict[Contents, int]] = [{} for _ in range(capacity + 1)]
    open_gaps = 0  # a bit for each amount of space that some bin has
    for contents, n in bins.items():
        space = free_space(contents, capacity)
        gaps[space][contents] = n
        open_gaps |= 1 << space
    stock = Stock(items, capacity)
    while stock.sizes:
        size = stock.sizes.bit_length() - 1
        if draw and draw.random() < 0.1:
            size = (stock.sizes & ((2 << draw.randint(size // 2, size)) - 1)).bit_length() - 1
            size = size if size > 0 else stock.sizes.bit_length() - 1
        fitting = open_gaps >> size
        space, contents, n = capacity, (), stock.left[size]
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            contents, n = gaps[space].popitem()
        stock.change(size, -1)
        added = Counter((size, *stock.filling(space - size, draw)))
        stock.change(size, 1)
        taken = min(n, *(stock.left[s] // k for s, k in added.items()))
        if fitting and taken < n:
            gaps[space][contents] = n - taken
        elif fitting and not gaps[space]:
            open_gaps ^= 1 << space
        for s, k in added.items():
            stock.change(s, -k * taken)
        new = tuple(sorted((Counter(dict(contents)) + added).items(), reverse=True))
        space -= sum(s * k for s, k in added.items())
        gaps[space][new] = gaps[space].get(new, 0) + taken
        open_gaps |= 1 << space
    return {contents: n for of_gap in gaps for contents, n in of_gap.items()}


def fitness(packing: Packing, capacity: int) -> tuple[int, float]:
    """Fewer bins are better, then fuller and emptier ones rather than equal ones."""
    return -sum(packing.values()), sum(n * (1 - free_space(c, capacity) / capacity) ** 2 for c, n in packing.items())


def cross(own: Packing, other: Packing, items: dict[int, int], capacity: int, draw: random.Random) -> Packing:
    """A child of two packings: well-filled bins of ``other``, then those of ``own`` that they leave whole.

    Injected bins hold items that ``own`` has placed too; its bins with such duplicates are dissolved, and
    what they held besides is placed again by best fit.
    """
    left = dict(items)
    child: Counter[Contents] = Counter()

    def take(packing: Packing, share: float, space: int) -> None:
        groups = [c for c in packing if free_space(c, capacity) <= space]
        draw.shuffle(groups)
        for contents in groups:
            wanted = packing[contents] if draw.random() < share else 0
            n = min([wanted, *(left[size] // held for size, held in contents)])
            if n:
                child[contents] += n
                for size, held in contents:
                    left[size] -= n * held

    take(other, draw.uniform(0.2, 0.8), draw.choice((0, 0, 1, 3)))
    take(own, draw.uniform(0.8, 1.0), draw.choice((0, 2, 8, capacity)))
    return best_fit(child, left, capacity, draw)


def least_bins(items: dict[int, int], capacity: int) -> int:
    """No packing has fewer bins: items larger than half a bin need one each, and all need their space."""
    best = -(-sum(size * n for size, n in items.items()) // capacity)
    for small in range(1, capacity // 2 + 1):
        large = sum(n for size, n in items.items() if size > capacity - small)
        middle = [(size, n) for size, n in items.items() if small <= size <= capacity - small]
        halves = sum(n for size, n in middle if 2 * size > capacity)
        space = halves * capacity - sum(size * n for size, n in middle if 2 * size > capacity)
        rest = sum(size * n for size, n in middle if 2 * size <= capacity) - space
        best = max(best, large + halves + max(0, -(-rest // capacity)))
    return best


def evolve(packings: list[Packing], items: dict[int, int], capacity: int, goal: int, seed: int, children: int = 30,
           population: int = 8) -> list[Packing]:
    """The fittest packings after ``children`` crossovers, or as soon as one has ``goal`` bins; the best first."""
    draw = random.Random(seed)
    packings = list(packings) or [best_fit({}, items, capacity)]
    while len(packings) < population:
        packings.append(best_fit({}, items, capacity, draw))
    rank = lambda p: fitness(p, capacity)
    packings.sort(key=rank, reverse=True)
    for _ in range(children):
        if sum(packings[0].values()) <= goal:
            break
        own, other = sorted(draw.sample(range(len(packings)), 2))
        packings.append(cross(packings[own], packings[other], items, capacity, draw))
        packings.sort(key=rank, reverse=True)
        del packings[population:]
    return packings
