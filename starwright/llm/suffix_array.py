"""Suffix arrays by induced sorting, in NumPy steps over whole buckets."""

from __future__ import annotations

import numpy as np


def _names(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.uint64)


def _order_of_names(names: np.ndarray, depth: int, step: int = 1, order: np.ndarray | None = None) -> np.ndarray:
    """Order of the suffixes of a string of names, by at least their first ``depth`` names.

    Names that occur once are settled. The others are joined with the names ``step`` places on and
    further, as many as fit a 64-bit key, and the longer names are ordered in the same way.
    """
    if order is None:
        order = np.argsort(names)
    held = names[order]
    same = held[1:] == held[:-1]
    tied = np.concatenate((same, [False])) | np.concatenate(([False], same))
    if step >= depth or step >= len(names) or not tied.any():
        return order
    # A name becomes the place of its first holder, so ties can be refined without moving others.
    place = np.maximum.accumulate(np.where(np.concatenate(([True], ~same)), np.arange(len(names)), 0))
    ranks = np.empty(len(names), dtype=np.uint64)
    ranks[order] = place
    some = order[tied]
    bits = len(names).bit_length()
    joined = 64 // bits
    finer = ranks[some]
    padded = np.concatenate((ranks + np.uint64(1), [np.uint64(0)]))
    for k in range(1, joined):
        finer = finer << np.uint64(bits) | padded[np.minimum(some + k * step, len(names))]
    by = np.argsort(finer)
    first = np.concatenate(([True], finer[by[1:]] != finer[by[:-1]]))
    ranks[some[by]] = np.flatnonzero(tied)[np.maximum.accumulate(np.where(first, np.arange(len(by)), 0))]
    order = order.copy()
    order[tied] = some[by]
    return _order_of_names(ranks, depth, joined * step, order)


def _sorted_leftmost_smaller(data: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """The leftmost-smaller positions ``at`` in the order of their suffixes.

    Substrings from one such position to the next are named in order, eight bytes at a time, with
    high bytes behind their end: where one substring starts another, the longer one is smaller.
    The last one runs to the end of the data and is smaller than all that it starts. The order
    holds for the first ``depth`` names, each of two bytes or more.
    """
    length = np.diff(at, append=len(data) - 1) + 1
    padded = np.concatenate((data, np.zeros(int(length.max()) + 8, dtype=np.uint8)))
    behind = np.full(len(at), 255, dtype=np.uint8)
    behind[-1] = 0
    for start in range(0, int(length.max()), 8):
        some = np.flatnonzero(length > start)
        key = np.zeros(len(some), dtype=np.uint64)
        for k in range(start, start + 8):
            own = np.where(length[some] > k, padded[at[some] + k], behind[some])
            key = key << np.uint64(8) | own.astype(np.uint64)
        if start == 0:
            names = _names(key)
            continue
        # Longer substrings share the place of their first bytes; the rest decides within it.
        rest = np.full(len(at), len(at), dtype=np.uint64)
        rest[-1] = 0
        rest[some] = _names(key)
        names = _names(names * np.uint64(len(at) + 1) + rest)
    names = 2 * names + np.uint64(1)
    names[-1] -= np.uint64(1)
    return at[_order_of_names(names, depth)]


def suffix_array(data: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Positions of all suffixes of the bytes ``data`` in ascending order.

    With ``depth``, suffixes that agree in so many bytes may come in any order among each other.

    Suffixes are classed as smaller or larger than the one after them. The leftmost of each run of
    smaller ones are sorted first; one pass over the buckets up and one down induce all others.
    """
    n = len(data)
    if n < 2:
        return np.arange(n)
    change = np.flatnonzero(data[1:] != data[:-1])
    smaller = np.zeros(n, dtype=bool)  # the last suffix, and equal bytes before it, are larger
    if len(change):
        runs = np.diff(change, prepend=-1)
        smaller[:change[-1] + 1] = np.repeat(data[change] < data[change + 1], runs)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    begins = np.concatenate(([0], np.cumsum(np.bincount(data, minlength=256))))
    out = np.full(n, -1, dtype=np.int32)

    def place(found: np.ndarray, heads: np.ndarray, way: int) -> None:
        """Append suffixes to the open end of their buckets, keeping their order."""
        first = data[found]
        order = np.argsort(first, kind="stable")
        counts = np.bincount(first, minlength=256)
        offset = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts)
        out[heads[first[order]] + way * offset] = found[order]
        heads += way * counts

    ordered = np.zeros(0, np.int32)
    if len(leftmost):
        ordered = _sorted_leftmost_smaller(data, leftmost, (depth or n) // 2 + 1).astype(np.int32)
    splits = np.searchsorted(data[ordered], np.arange(257))
    heads = begins[:-1].copy()
    place(np.array([n - 1], dtype=np.int32), heads, 1)
    for c in range(256):
        done = begins[c]
        while done < heads[c]:  # suffixes of this bucket may add more to it
            part, done = out[done:heads[c]], heads[c]
            before = part[part > 0] - 1
            place(before[~smaller[before]], heads, 1)
        before = ordered[splits[c]:splits[c + 1]]
        place(before[before > 0] - 1, heads, 1)
    larger_ends, tails = heads.copy(), begins[1:] - 1
    for c in range(255, -1, -1):
        done = begins[c + 1] - 1
        while done > tails[c]:
            part, done = out[tails[c] + 1:done + 1][::-1], tails[c]
            before = part[part > 0] - 1
            place(before[smaller[before]], tails, -1)
        part = out[begins[c]:larger_ends[c]][::-1]
        before = part[part > 0] - 1
        place(before[smaller[before]], tails, -1)
    return out


def repeats_previous(data: np.ndarray, suffixes: np.ndarray, length: int) -> np.ndarray:
    """Permuted common prefixes: per position, whether its suffix shares ``length`` bytes with the one before it in order.

    ``suffixes`` may leave suffixes out; their positions come out as false.
    """
    previous = np.full(len(data), -1, dtype=np.int64)
    previous[suffixes[1:]] = suffixes[:-1]
    alive = np.flatnonzero((previous >= 0) & (np.arange(len(data)) + length <= len(data)) & (previous + length <= len(data)))
    padded = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
    words = np.lib.stride_tricks.as_strided(padded, (len(data), 8), (1, 1))
    width = min(8, length)
    for start in sorted({*range(0, length - width, width), length - width}):
        one, other = words[alive + start, :width], words[previous[alive] + start, :width]
        if width == 8:
            same = one.reshape(-1).view(np.uint64) == other.reshape(-1).view(np.uint64)
        else:
            same = (one == other).all(axis=1)
        alive = alive[same]
    out = np.zeros(len(data), dtype=bool)
    out[alive] = True
    return out
