"""Suffix arrays by two-stage sorting, and the repeats that they show."""

from __future__ import annotations

import numpy as np

#: Groups whose letters :func:`aligned_repeats` can tell apart by 16 bits.
MOST_GROUPS = 255


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that starts a byte later; the end is smallest."""
    starts = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
    letters = text[starts]
    return np.repeat(np.concatenate((letters[:-1] < letters[1:], [False])), np.diff(np.append(starts, len(text))))


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, ordered by at least their first ``depth`` bytes.

    Only suffixes smaller than their successors are sorted directly.  Each of the others follows from
    its successor: read in order, the suffixes name those one byte longer in order as well.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    direct = _smaller_than_next(text)
    sizes = np.bincount(text, minlength=256)
    heads = np.cumsum(sizes) - sizes
    order = np.empty(n, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(np.concatenate((text, np.zeros(depth, np.uint8))), depth)
    own = np.flatnonzero(direct)
    own = own[np.argsort(text[own], kind="stable")]
    ends = np.searchsorted(text[own], np.arange(257))
    filled = heads.copy()

    def name_longer(suffixes: np.ndarray) -> None:
        longer = suffixes[suffixes > 0] - 1
        longer = longer[~direct[longer]]
        letters = text[longer]
        longer = longer[np.argsort(letters, kind="stable")]
        counts = np.bincount(letters, minlength=256)
        place = np.arange(len(longer)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(filled, counts)
        order[place] = longer
        filled[:] += counts

    name_longer(np.array([n]))
    for letter in np.flatnonzero(sizes):
        read = heads[letter]
        while read < filled[letter]:  # reading may add to this very bucket
            upto = filled[letter]
            name_longer(order[read:upto])
            read = upto
        bucket = own[ends[letter] : ends[letter + 1]]
        if len(bucket):
            keys = np.ascontiguousarray(windows[bucket]).view(f"S{depth}").ravel()
            bucket = bucket[np.argsort(keys, kind="stable")]
            order[heads[letter] + sizes[letter] - len(bucket) : heads[letter] + sizes[letter]] = bucket
            name_longer(bucket)
    return order


def long_common_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each suffix shares its first ``length`` bytes with the one before it in ``order``."""
    shared = np.zeros(len(order), bool)
    at = np.flatnonzero((order[1:] + length <= len(text)) & (order[:-1] + length <= len(text))) + 1
    for k in (0, length - 1, length // 2):  # most pairs differ here already
        at = at[text[order[at] + k] == text[order[at - 1] + k]]
    windows = np.lib.stride_tricks.sliding_window_view(text, length) if len(text) >= length else None
    for k in range(0, len(at), 20_000):
        part = at[k : k + 20_000]
        shared[part] = (windows[order[part]] == windows[order[part - 1]]).all(axis=1)
    return shared


def repeated_starts(contexts: list[bytes], group: np.ndarray, place: np.ndarray, often: np.ndarray, length: int) -> np.ndarray:
    """Start positions, in all contexts joined, of strings of ``length`` bytes that occur twice in a group.

    ``place`` tells where each context lies in its corpus, so that overlapping contexts don't repeat each
    other; a context marked in ``often`` occurs at several places.
    """
    text = np.frombuffer(b"".join(contexts), np.uint8)
    sizes = np.array([len(c) for c in contexts])
    first = np.cumsum(sizes) - sizes
    order = suffix_array(text, length)
    run = np.cumsum(~long_common_prefixes(text, order, length))
    owner = np.repeat(np.arange(len(contexts)), sizes)[order]
    inside = order + length <= (first + sizes)[owner]
    order, run, owner = order[inside], run[inside], owner[inside]
    key = np.lexsort((group[owner], run))
    order, run, owner = order[key], run[key], owner[key]
    new = np.flatnonzero(np.concatenate(([True], (run[1:] != run[:-1]) | (group[owner][1:] != group[owner][:-1])))) if len(order) else order
    if not len(new):
        return new
    where = place[owner] + order - first[owner]
    twice = (np.minimum.reduceat(where, new) != np.maximum.reduceat(where, new)) | np.logical_or.reduceat(often[owner], new)
    return np.sort(order[np.repeat(twice, np.diff(np.append(new, len(order))))])


def aligned_repeats(texts: list[bytes], group: np.ndarray, before: np.ndarray, often: np.ndarray, length: int, reach: int) -> list[np.ndarray]:
    """For each text, the start positions of strings of ``length`` bytes that another text of its group has at the same place.

    Places are counted from ``before``, the bytes that a text has in front of what its group has in common; up to
    ``reach`` bytes in front of it a string can start.  Groups come one after another, ``MOST_GROUPS`` at most.  Texts marked in
    ``often`` are only compared with, as all of them is known to repeat.

    The suffixes that start at one place are a suffix array of their own.  It follows from that of the next
    place by one stable sort by a byte, as do the lengths that neighbours share.
    """
    n, width = len(texts), reach + length
    first = reach - before  # the column of a text's first byte; all columns of a group are aligned
    sizes = np.array([len(t) for t in texts])
    groups = np.cumsum(np.concatenate(([0], group[1:] != group[:-1])))
    letters = np.repeat((groups * 257).astype(np.uint16), width).reshape(n, width)
    data = np.frombuffer(b"".join(texts), np.uint8)
    at = np.arange(len(data)) + np.repeat(np.arange(n) * width + first - (np.cumsum(sizes) - sizes), sizes)
    letters.ravel()[at] += data.astype(np.uint16) + np.uint16(1)  # 0 stands for no byte
    letters = np.ascontiguousarray(letters.T)
    order, shared = np.arange(n), np.zeros(n + 1, np.int32)  # shared[i]: bytes in common with the suffix before
    found = np.zeros((reach + 1, n), bool)
    for column in range(width - 1, -1, -1):
        own = letters[column][order]
        moved = np.argsort(own, kind="stable")
        order, own = order[moved], own[moved]
        longer = shared[moved] + 1
        apart = np.flatnonzero(moved[1:] != moved[:-1] + 1) + 1
        apart = apart[own[apart] == own[apart - 1]]
        if len(apart):  # those in between went elsewhere: the least of all that lay between the two counts
            between = np.column_stack((moved[apart - 1] + 1, moved[apart] + 1)).ravel()
            longer[apart] = np.minimum.reduceat(shared, between)[::2] + 1
        longer[0] = 0
        longer[1:][own[1:] != own[:-1]] = 0
        shared[:n] = longer
        if column <= reach:
            same = np.flatnonzero(longer >= length)
            found[column, order[same]] = True
            found[column, order[same - 1]] = True
    column = np.arange(reach + 1)[:, None]
    found &= (column >= first) & (column + length <= first + sizes) & ~often
    text, start = np.nonzero(found.T)
    return np.split(start - first[text], np.searchsorted(text, np.arange(1, n)))
