"""Packing of tokenized documents into fixed-length sequences, shortest pack first.

The packer never sees documents, only how many pieces have each length. It places lengths from
the longest to the shortest, each into the emptiest kind of pack that has room, and keeps counts
of packing patterns. Pieces then find their place by their rank among all pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.ordering import with_running_totals
from starwright.llm.storage import bound_batches, checkpointed
from starwright.llm.tokens import encoder

SEQUENCE_LENGTH = 2048


def packing_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences follow each, covering ``histogram`` exactly."""
    by_total: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(capacity + 1)]
    for length in sorted(histogram, reverse=True):
        left, placed = histogram[length], []
        total = min(length, capacity)
        while left and total <= capacity - length:  # existing packs, the emptiest first
            if not by_total[total]:
                total += 1
                continue
            pattern, count = by_total[total].pop()
            used = min(left, count)
            if used < count:
                by_total[total].append((pattern, count - used))
            placed.append((total + length, (*pattern, length), used))
            left -= used
        if left:
            # As many pieces of this length as fit make up each new pack.
            each = capacity // length
            if left >= each:
                placed.append((each * length, (length,) * each, left // each))
            if left % each:
                placed.append((left % each * length, (length,) * (left % each), 1))
        for total, pattern, count in placed:
            by_total[total].append((pattern, count))
    return [x for patterns in by_total for x in patterns]


def _places(patterns: list[tuple[tuple[int, ...], int]], histogram: dict[int, int]) -> np.ndarray:
    """Rows ``first rank, first sequence, offset``; ranks order pieces by falling length."""
    next_rank, rank = {}, 0
    for length in sorted(histogram, reverse=True):
        next_rank[length], rank = rank, rank + histogram[length]
    rows, sequence = [], 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            rows.append((next_rank[length], sequence, offset))
            next_rank[length] += count
            offset += length
        sequence += count
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 3)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Ids of every text with ``end_id`` behind them, cut into pieces of at most ``capacity``.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens``. Null texts count as empty.
    """
    bound_batches(docs.sparkSession)
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = encoder(tokenizer).encode, int(end_id).to_bytes(4, "little")
        for frame in frames:
            rows = []
            for doc_id, raw in zip(frame["doc_id"], encode(frame["text"]), strict=True):
                raw += end
                for start in range(0, len(raw), 4 * capacity):
                    part = raw[start:start + 4 * capacity]
                    rows.append((doc_id, start // 4, len(part) // 4, zlib.crc32(part), len(raw) // 4))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInPandas(
        cut, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Place every id of ``docs(doc_id, text)`` in a sequence of at most ``capacity`` ids.

    Returns one row per piece: the columns of ``token_pieces``, ``sequence_id`` and the piece's
    ``offset`` in its sequence. The driver handles only the length histogram, which has at most
    ``capacity`` entries, and its patterns. Repeated ids stay separate documents, other columns
    are ignored and an empty table gives an empty result.
    """
    pieces = checkpointed(token_pieces(docs, tokenizer, end_id, capacity))
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = _places(packing_patterns(histogram, capacity), histogram)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rank = frame.pop("rank").to_numpy()
            at = places[np.searchsorted(places[:, 0], rank, side="right") - 1]
            yield frame.assign(sequence_id=at[:, 1] + rank - at[:, 0], offset=at[:, 2])

    order = [F.desc("length"), "doc_id", "start"]
    ranked = with_running_totals(pieces, order, {"rank": F.lit(1)})
    return ranked.mapInPandas(place, "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, "
                                     "doc_tokens bigint, sequence_id bigint, offset bigint")
