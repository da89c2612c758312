"""Context-triggered piecewise hashing: fingerprints that stay alike when parts of a text change.

A rolling hash of the last seven bytes sets chunk boundaries, so an edit moves only the boundaries
near it. Each chunk gives one symbol. A fingerprint reads ``block size:symbols:symbols at twice
the block size``; two fingerprints are compared by edit distance where a block size agrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.storage import bound_batches, group_count
from starwright.llm.words import grouped, mixed, span_hashes

WINDOW = 7
# The block size is the least power of two that gives about this many chunks at most.
CHUNKS = 64
# Longer runs of one symbol say little and are cut to this length.
LONGEST_RUN = 3
# Signatures without a common run of so many symbols (fewer in short ones) count as unlike.
COMMON_RUN = 5
_SYMBOLS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", dtype=np.uint8)
_LOWEST = -(1 << 63)


def _signatures(data: np.ndarray, rolling: np.ndarray, begins: np.ndarray, ends: np.ndarray,
                sizes: np.ndarray) -> list[str]:
    """Chunk symbols of every text ``data[begin:end]`` at its own block size."""
    owner = np.repeat(np.arange(len(begins)), ends - begins)
    at = np.repeat(begins - np.concatenate(([0], np.cumsum(ends - begins)[:-1])), ends - begins) + np.arange(len(owner))
    mask = (sizes - 1).astype(np.uint64)[owner]
    cut = (rolling[at] & mask) == mask
    cut[np.cumsum(ends - begins)[ends > begins] - 1] = True  # a text's end closes its last chunk
    chunk_end, chunk_owner = at[cut] + 1, owner[cut]
    opens = np.concatenate(([True], chunk_owner[1:] != chunk_owner[:-1])) if len(chunk_owner) else np.zeros(0, bool)
    chunk_start = np.where(opens, begins[chunk_owner], np.concatenate(([0], chunk_end[:-1]))[:len(chunk_end)])
    symbols = (span_hashes(data, chunk_start, chunk_end) >> np.uint64(58)).astype(np.int64)
    value = chunk_owner * 64 + symbols
    keep = np.ones(len(value), dtype=bool)
    keep[LONGEST_RUN:] = ~np.logical_and.reduce(
        [value[LONGEST_RUN:] == value[LONGEST_RUN - k:-k or None][:len(value) - LONGEST_RUN]
         for k in range(1, LONGEST_RUN + 1)])
    text = _SYMBOLS[symbols[keep]].tobytes().decode("ascii")
    last = np.searchsorted(chunk_owner[keep], np.arange(len(begins) + 1))
    return [text[a:b] for a, b in zip(last[:-1], last[1:], strict=True)]


def fingerprints(texts: Iterable[str | None]) -> Iterator[str]:
    """The fingerprint of every whole text; null counts as empty."""
    gap = b"\0" * WINDOW  # keeps a text's rolling hash free of the text before it
    for group in grouped(texts):
        parts = [t.encode("utf-8", "replace") for t in group]
        data = np.frombuffer(gap + gap.join(parts) + gap, dtype=np.uint8)
        lengths = np.array([len(p) for p in parts])
        begins = np.cumsum(np.concatenate(([0], lengths[:-1] + WINDOW))) + WINDOW
        rolling = np.zeros(len(data), dtype=np.uint64)
        for back in range(WINDOW):
            rolling[WINDOW:] = rolling[WINDOW:] * np.uint64(257) + data[WINDOW - back:len(data) - back]
        rolling = mixed(rolling)
        sizes = 1 << np.maximum(0, np.ceil(np.log2(np.maximum(lengths, 1) / CHUNKS))).astype(np.int64)
        one = _signatures(data, rolling, begins, begins + lengths, sizes)
        two = _signatures(data, rolling, begins, begins + lengths, sizes * 2)
        for size, a, b in zip(sizes, one, two, strict=True):
            yield f"{size}:{a}:{b}"


def edit_distance(a: str, b: str) -> int:
    """Insertions, deletions and changes between ``a`` and ``b``, a column of the table at a time.

    The column's differences are kept as the bits of two whole numbers, so long inputs stay cheap.
    """
    if len(a) > len(b):
        a, b = b, a
    if not a:
        return len(b)
    where: dict[str, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << i
    full, last = (1 << len(a)) - 1, 1 << (len(a) - 1)
    up, down, distance = full, 0, len(a)
    for c in b:
        same = where.get(c, 0)
        vertical = same | down
        horizontal = (((same & up) + up) ^ up) | same
        rises = down | (full & ~(horizontal | up))
        falls = up & horizontal
        distance += bool(rises & last) - bool(falls & last)
        rises = rises << 1 | 1
        up = (falls << 1 | (full & ~(vertical | rises))) & full
        down = rises & vertical & full
    return distance


def _likeness(a: str, b: str) -> float:
    if a == b:
        return 1.0
    run = min(COMMON_RUN, 1 + min(len(a), len(b)) // 4)
    known = {a[i:i + run] for i in range(len(a) - run + 1)}
    if not a or not b or not any(b[i:i + run] in known for i in range(len(b) - run + 1)):
        return 0.0
    return 1 - edit_distance(a, b) / max(len(a), len(b))


def likeness(one: str, other: str) -> float:
    """Likeness of two fingerprints from 0 to 1; 0 where no block size agrees."""
    (x, x1, x2), (y, y1, y2) = one.split(":"), other.split(":")
    if x == y:
        return max(_likeness(x1, y1), _likeness(x2, y2))
    if int(x) == 2 * int(y):
        return _likeness(x1, y2)
    return _likeness(x2, y1) if int(y) == 2 * int(x) else 0.0


def _followed(frame: pd.DataFrame) -> pd.DataFrame:
    """Fingerprints and comparisons of one run of documents; its guest follows the last of them."""
    frame = frame.assign(text=frame["text"].fillna("")).sort_values(["place", "key", "text"], ascending=[True, False, True])
    own = int((frame["place"] % 2 == 0).sum())
    texts = frame["text"].tolist()[:own + 1]
    edited = [t[:len(t) - len(t) // 2] + n[:len(t) // 2] for t, n in zip(texts[:own], texts[1:], strict=True)]
    marks, edited_marks = list(fingerprints(texts)), list(fingerprints(edited))
    return pd.DataFrame({
        "doc_id": frame["doc_id"].iloc[:own], "n_chars": [len(t) for t in texts[:own]],
        "edited_sha256": [hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in edited],
        "fingerprint": marks[:own], "edited_fingerprint": edited_marks,
        "near_edited": [likeness(a, b) for a, b in zip(marks[:own], edited_marks, strict=True)],
        "near_next": [likeness(a, b) for a, b in zip(marks[:own], marks[1:], strict=True)]})


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint ``docs(doc_id, text)`` and compare each with an edited text and the next one.

    Documents follow each other by falling id, and the first follows the last. The edited text has
    its last ``n_chars // 2`` characters replaced by as many from the start of the next document
    (by all of it where it is shorter). Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``.

    Null texts count as empty; null ids come last; rows that repeat an id follow by text; other
    columns are ignored; an empty table gives an empty result; a single document follows itself.
    """
    bound_batches(docs.sparkSession)
    keyed = docs.select("doc_id", F.coalesce("doc_id", F.lit(_LOWEST)).alias("key"), "text")
    runs = group_count(docs)
    cuts = keyed.select(F.percentile_approx("key", [(i + 1) / runs for i in range(runs)], 100 * runs)).first()[0]
    cuts = np.unique(np.array(cuts or [], dtype=np.int64))

    @F.pandas_udf("int")
    def run_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, key.to_numpy()).astype("int32"))

    # The highest document of each run follows the lowest one of the run above it, as its guest.
    highest = dict(keyed.groupBy(run_of("key").alias("run")).agg(F.max("key")).collect())
    present = sorted(highest)
    guest_of = {highest[low]: high for low, high in zip(present, present[1:] + present[:1], strict=True)}

    @F.pandas_udf("array<int>")
    def places(key: pd.Series) -> pd.Series:
        own = np.searchsorted(cuts, key.to_numpy()) * 2
        return pd.Series([[p, 2 * guest_of[k] + 1] if k in guest_of else [p]
                          for p, k in zip(own.tolist(), key.tolist(), strict=True)])

    return (keyed.withColumn("place", F.explode(places("key")))
            .groupBy(F.expr("place div 2").alias("run")).applyInPandas(
                _followed, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                           "edited_fingerprint string, near_edited double, near_next double"))
