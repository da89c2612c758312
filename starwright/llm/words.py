"""Words and word shingles of many texts at once, as 64-bit hashes in NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# Texts are handled in groups of about this many characters, which bounds a task's arrays.
GROUP_CHARS = 2_000_000

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[[*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = True
_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base**0, base**1, ...`` modulo 2**64, at least ``count`` of them."""
    if base not in _powers or len(_powers[base]) < count:
        run = np.full(max(count, 1 << 16), base, dtype=np.uint64)
        run[0] = 1
        _powers[base] = np.cumprod(run, dtype=np.uint64)
    return _powers[base]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit number over all its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def grouped(texts: Iterable[str | None], chars: int = GROUP_CHARS) -> Iterator[list[str]]:
    """``texts`` in order, in groups of about ``chars`` characters; null becomes empty."""
    group, held = [], 0
    for text in texts:
        group.append(text or "")
        held += len(group[-1])
        if held >= chars:
            yield group
            group, held = [], 0
    if group:
        yield group


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of every span ``data[start:end]`` that depends only on the span's content."""
    values = data.astype(np.uint64) + np.uint64(1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(values * powers(_BASE, len(data))[:len(data)], out=total[1:])
    back = powers(pow(_BASE, -1, 1 << 64), len(data) + 1)
    return mixed((total[ends] - total[starts]) * back[starts])


def word_spans(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case words: the joined UTF-8 bytes, word starts and ends, and each text's first word.

    A word is a run of ASCII letters, digits and non-ASCII characters. The last array has one
    more entry than there are texts.
    """
    parts = [t.lower().encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join(parts) + b"\n", dtype=np.uint8)
    inside = np.concatenate(([False], _WORD_BYTE[data]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(p) + 1 for p in parts])
    first = np.concatenate(([0], np.searchsorted(starts, text_ends)))
    return data, starts, ends, first


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each text's first word (one more entry than texts)."""
    data, starts, ends, first = word_spans(texts)
    return span_hashes(data, starts, ends), first


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; of all words together where there are fewer."""
    size = max(1, min(size, len(words)))
    run = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for k in range(size):
        run = run * np.uint64(_BASE) + words[k:k + len(run)]
    return mixed(run)
