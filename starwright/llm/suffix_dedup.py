"""Removal of passages that also start in an earlier document, by sharded suffix arrays.

Equal passages must meet in one shard without moving all text there. Every string of the wanted
length names an anchor: the run of 20 bytes in it with the smallest hash. Equal strings name equal
anchors. A first exchange finds the anchors that several documents have. Only their surroundings
go to the shards, each with a suffix array of its own, whose common prefixes show which strings
are equal and the smallest document that has each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.storage import bound_batches, group_count
from starwright.llm.suffix_array import repeats_previous, suffix_array
from starwright.llm.words import grouped, span_hashes
from starwright.llm.worker_memory import take_over

LENGTH = 50
ANCHOR_BYTES = 20
# Stands between texts; the byte never occurs in UTF-8.
GAP = 255
# Texts are cut into strings in groups of so many characters, whose arrays stay in a core's cache.
GROUP_CHARS = 150_000
# A shard sorts about so many bytes at a time; equal strings always fall in the same step.
STEP_BYTES = 1_500_000
_PLACE_BITS = np.uint64(28)
_RUN = np.dtype([("piece", "<u8"), ("first", "<i4"), ("last", "<i4"), ("doc", "<i8")])


def _encoded(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of the texts with a gap behind each, and where each text begins."""
    parts = [t.encode("utf-8", "replace") for t in texts]
    begins = np.cumsum([0, *(len(p) + 1 for p in parts)])
    return np.frombuffer(bytes([GAP]).join(parts) + bytes([GAP]), dtype=np.uint8), begins


def _pieces(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one anchor: first start, end of starts, hash of the anchor."""
    window = LENGTH - ANCHOR_BYTES + 1
    starts = len(data) - LENGTH + 1
    if starts <= 0:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none.astype(np.uint64)
    places = np.arange(len(data) - ANCHOR_BYTES + 1)
    hashes = span_hashes(data, places, places + ANCHOR_BYTES)
    low = (hashes >> _PLACE_BITS) << _PLACE_BITS | places.astype(np.uint64)
    reach = 1
    while 2 * reach <= window:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    low = np.minimum(low[:starts], low[window - reach:window - reach + starts])
    anchor = (low & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    gaps = np.concatenate(([0], np.cumsum(data == GAP)))
    inside = gaps[LENGTH:LENGTH + starts] == gaps[:starts]
    change = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])))
    first = np.flatnonzero(change)
    end = np.append(first[1:], starts)
    return first[inside[first]], end[inside[first]], hashes[anchor[first[inside[first]]]]


def _each_group(frame: pd.DataFrame) -> Iterator[tuple]:
    """Per group of texts: ids, bytes, text begins, and the pieces with the id of their document."""
    take_over("repeated passages")
    ids, start = frame["doc_id"].to_numpy(), 0
    for texts in grouped(frame["text"], GROUP_CHARS):
        data, begins = _encoded(texts)
        first, end, anchor = _pieces(data)
        own = ids[start:start + len(texts)]
        yield own, data, begins, first, end, anchor, own[np.searchsorted(begins, first, side="right") - 1]
        start += len(texts)


def _ragged(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of all entries of the spans that start at ``begins``, one span after the other."""
    ends = np.cumsum(sizes, dtype=np.int64)
    return np.repeat(begins - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def _dealt(frame: pd.DataFrame, anchor: np.ndarray, shards: int, **columns: np.ndarray) -> pd.DataFrame:
    """One row per shard with the entries of ``columns`` whose anchor belongs to it, as bytes."""
    shard = (anchor % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    edges = np.searchsorted(shard[order], np.arange(shards + 1))
    full = np.flatnonzero(np.diff(edges))
    out = {name: [values[order[edges[k]:edges[k + 1]]].tobytes() for k in full] for name, values in columns.items()}
    return pd.DataFrame({"bucket": int(frame["bucket"].iloc[0]), "shard": full, **out})


def _packed(raw: bytes) -> bytes:
    """Ascending 64-bit numbers as the byte columns of their differences, whose high bytes compress well."""
    steps = np.diff(np.frombuffer(raw, "<u8"), prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(raw: bytes) -> np.ndarray:
    columns = np.frombuffer(raw, np.uint8).reshape(8, len(raw) // 8)
    return np.cumsum(np.ascontiguousarray(columns.T).reshape(-1).view("<u8"), dtype=np.uint64)


def _copies(piece: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One place of each different piece, with the smallest ``low`` and largest ``high`` of its copies."""
    order = np.argsort(piece)
    opens = np.flatnonzero(np.concatenate(([True], np.diff(piece[order]) != 0)))
    return order[opens], np.minimum.reduceat(low[order], opens), np.maximum.reduceat(high[order], opens)


def _anchors(shards: int):
    def find(frame: pd.DataFrame) -> pd.DataFrame:
        found = [(anchor, doc) for *_, anchor, doc in _each_group(frame)]
        anchor, doc = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((doc, anchor))
        anchor, doc = anchor[order], doc[order]
        first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1]))) if len(anchor) else np.zeros(0, int)
        last = np.append(first[1:], len(anchor))[:len(first)] - 1
        out = _dealt(frame, anchor[first], shards, anchors=anchor[first], several=doc[first] != doc[last])
        return out.assign(anchors=[_packed(x) for x in out["anchors"]])
    return find


def _shared(frame: pd.DataFrame) -> pd.DataFrame:
    """Of one shard's anchors, those that occur in several documents, for every bucket that has them."""
    own = [_unpacked(x) for x in frame["anchors"]]
    anchor, several = np.concatenate(own), np.concatenate([np.frombuffer(x, bool) for x in frame["several"]])
    order = np.argsort(anchor)
    anchor, several = anchor[order], several[order]
    first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    # A document lies in one bucket, so an anchor that two buckets sent has two documents.
    several = np.logical_or.reduceat(several, first) | (np.diff(first, append=len(anchor)) > 1)
    known = anchor[first[several]]
    kept = [_packed(x[np.isin(x, known, assume_unique=True)].tobytes()) for x in own]
    return pd.DataFrame({"bucket": frame["bucket"], "anchors": kept})


def _surroundings(shards: int):
    def cut(frame: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        known = np.sort(np.concatenate([_unpacked(x) for x in shared["anchors"]] or [np.zeros(0, "<u8")]))
        found = []
        for _, data, _, first, end, anchor, doc in _each_group(frame) if len(known) and len(frame) else ():
            some = np.flatnonzero(known[np.minimum(np.searchsorted(known, anchor), len(known) - 1)] == anchor)
            if len(some):
                size = end[some] + LENGTH - 1 - first[some]
                piece = span_hashes(data, first[some], first[some] + size)
                one, low, high = _copies(piece, doc[some], doc[some])
                text = data[_ragged(first[some][one], size[one])]
                found.append((piece[one], low, high, anchor[some][one], size[one], text))
        if not found:
            return pd.DataFrame({c: [] for c in ("bucket", "shard", "pieces", "docs", "sizes", "steps", "text")})
        piece, low, high, anchor, size, text = (np.concatenate(x) for x in zip(*found, strict=True))
        # Copies within the bucket are sent once, for the smallest and the largest document.
        one, low, high = _copies(piece, low, high)
        begins = (np.cumsum(size) - size)[one]
        piece, anchor, size = piece[one], anchor[one], size[one]
        out = _dealt(frame, anchor, shards, pieces=piece, docs=np.column_stack([low, high]).astype("<i8"),
                     sizes=size.astype("<i4"), steps=(anchor >> np.uint64(40)).astype("<u2"), begins=begins)
        spans = zip(out.pop("begins"), out["sizes"], strict=True)
        return out.assign(text=[text[_ragged(np.frombuffer(x, np.int64), np.frombuffer(y, "<i4"))].tobytes()
                                for x, y in spans])
    return cut


def _first_documents(frame: pd.DataFrame) -> pd.DataFrame:
    """Per bucket, runs of strings of its pieces that start in a document before one of its own."""
    piece, docs, size, step = (np.concatenate([np.frombuffer(x, kind) for x in frame[name]]) for name, kind in
                               (("pieces", "<u8"), ("docs", "<i8"), ("sizes", "<i4"), ("steps", "<u2")))
    docs, begins = docs.reshape(-1, 2), np.cumsum(size, dtype=np.int64) - size
    text = np.frombuffer(b"".join(frame.pop("text")), dtype=np.uint8)
    bucket = np.repeat(frame["bucket"].to_numpy(), [len(x) // 8 for x in frame["pieces"]])
    # Copies that several buckets sent are sorted once.
    one, low, high = _copies(piece, docs[:, 0], docs[:, 1])
    span = np.column_stack([low, high])
    steps, found = 1 + int(size[one].sum()) // STEP_BYTES, []
    for k in range(steps):
        some = np.flatnonzero(step[one] % steps == k)
        if len(some):
            own = one[some]
            runs, of = _earlier_runs(text[_ragged(begins[own], size[own])], size[own], span[some])
            runs["piece"] = piece[own[of]]
            found.append(runs)
    runs = np.concatenate(found)
    runs = runs[np.argsort(runs["piece"], kind="stable")]
    begin, end = (np.searchsorted(runs["piece"], piece, side=side) for side in ("left", "right"))
    runs, last = runs[_ragged(begin, end - begin)], np.repeat(docs[:, 1], end - begin)
    bucket = np.repeat(bucket, end - begin)[runs["doc"] < last]
    runs = runs[runs["doc"] < last]
    order = np.argsort(bucket, kind="stable")
    some, first = np.unique(bucket[order], return_index=True)
    parts = np.split(runs[order], first[1:])
    return pd.DataFrame({"bucket": some, "runs": [x.tobytes() for x in parts[:len(some)]]})


def _earlier_runs(text: np.ndarray, size: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of strings that start in a document before the last one of their piece, and those pieces.

    ``docs`` has the first and last document of each piece. A run also tells its first document.
    """
    owner = np.repeat(np.arange(len(size), dtype=np.int32), size)
    place = np.arange(len(text)) + owner  # pieces are laid out with a gap behind each
    begins = np.cumsum(size, dtype=np.int64) - size + np.arange(len(size))
    data = np.full(len(text) + len(size), GAP, dtype=np.uint8)
    data[place] = text
    order = suffix_array(data, LENGTH)
    piece = np.full(len(data), -1, dtype=np.int32)  # of the string that starts here, if one does
    starts = place - begins[owner] <= size[owner] - LENGTH
    piece[place[starts]] = owner[starts]
    order = order[piece[order] >= 0]  # the others hold a gap, so none of them equals a string
    equal = repeats_previous(data, order, LENGTH)
    opens = np.flatnonzero(~equal[order] | (np.arange(len(order)) == 0))
    least = np.full(len(data), np.iinfo(np.int64).max)
    least[order] = np.repeat(np.minimum.reduceat(docs[piece[order], 0], opens), np.diff(opens, append=len(order)))
    at = np.flatnonzero(piece >= 0)
    at = at[least[at] < docs[piece[at], 1]]
    change = np.concatenate(([True], (np.diff(at) != 1) | (np.diff(least[at]) != 0)))[:len(at)]
    first, last = at[change], at[np.append(change[1:], [True])[:len(at)]]
    runs = np.zeros(len(first), dtype=_RUN)
    runs["doc"], own = least[first], piece[first]
    runs["first"], runs["last"] = first - begins[own], last - begins[own]
    return runs, own


def _removal(as_text: bool):
    """Cuts the marked strings out of every text."""
    def cut(frame: pd.DataFrame, marks: pd.DataFrame) -> pd.DataFrame:
        return _without_marked(frame, marks, as_text)
    return cut


def _without_marked(frame: pd.DataFrame, marks: pd.DataFrame, as_text: bool) -> pd.DataFrame:
    runs = np.concatenate([np.frombuffer(x, _RUN) for x in marks["runs"]] or [np.zeros(0, _RUN)])
    runs = runs[np.argsort(runs["piece"], kind="stable")]
    out = []
    for ids, data, begins, first, end, _, doc in _each_group(frame) if len(frame) else ():
        piece = span_hashes(data, first, end + LENGTH - 1) if len(first) else np.zeros(0, np.uint64)
        low, high = (np.searchsorted(runs["piece"], piece, side=side) for side in ("left", "right"))
        each = high - low
        run = runs[np.repeat(low - np.cumsum(each) + each, each) + np.arange(each.sum())]
        earlier = run["doc"] < np.repeat(doc, each)
        at, run = np.repeat(first, each)[earlier], run[earlier]
        depth = np.zeros(len(data) + 1, dtype=np.int32)
        np.add.at(depth, at + run["first"], 1)
        np.add.at(depth, at + run["last"] + LENGTH, -1)
        removed = np.cumsum(depth[:-1]) > 0
        for doc_id, a, b in zip(ids.tolist(), begins[:-1], begins[1:] - 1, strict=True):
            gone = removed[a:b]
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rest = data[a:b][~gone].tobytes()
            out.append((doc_id, int(b - a), int(gone.sum()), spans, hashlib.sha256(rest).hexdigest(),
                        rest.decode("utf-8", "ignore") if as_text else rest))
    result = pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
    carried = frame.columns.difference(["doc_id", "text", "bucket"])
    return result.assign(**{c: frame[c].to_numpy() for c in carried})


def remove_repeated_passages(docs: DataFrame, carry: Sequence[str] = (), as_text: bool = False) -> DataFrame:
    """Remove from ``docs(doc_id, text)`` what also stands in a document with a smaller id.

    A byte goes if it lies in a string of 50 bytes that also starts in such a document. All strings
    are judged on the input. Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept``:
    ``n_spans`` counts removed runs and ``kept`` has the remaining bytes, which may split a
    character; with ``as_text`` it is text without such halves. Null texts count as empty. Rows with one id don't remove from each other, and null
    ids count as smaller than all others. The columns ``carry`` (strings) follow the result, others
    are ignored; an empty table gives an empty result.
    """
    bound_batches(docs.sparkSession)
    width = group_count(docs)
    carried = {f"carried_{i}": c for i, c in enumerate(carry)}  # their own names may be in use here
    # The lowest number stands for null; all three uses of this frame share one exchange.
    texts = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id"), "text",
                        *[F.col(c).alias(name) for name, c in carried.items()]).withColumn(
        "bucket", F.expr(f"CAST(pmod(xxhash64(doc_id), {width}) AS int)"))
    anchors = texts.groupBy("bucket").applyInPandas(
        _anchors(width), "bucket int, shard int, anchors binary, several binary")
    shared = anchors.groupBy("shard").applyInPandas(_shared, "bucket int, anchors binary")
    pieces = texts.groupBy("bucket").cogroup(shared.groupBy("bucket")).applyInPandas(
        _surroundings(width), "bucket int, shard int, pieces binary, docs binary, sizes binary, steps binary, text binary")
    marks = pieces.groupBy("shard").applyInPandas(_first_documents, "bucket int, runs binary")
    removed = texts.groupBy("bucket").cogroup(marks.groupBy("bucket")).applyInPandas(
        _removal(as_text), "".join(f"{name} string, " for name in carried) + "doc_id bigint, n_bytes bigint, n_removed bigint, "
                           f"n_spans bigint, kept_sha256 string, kept {'string' if as_text else 'binary'}")
    return removed.select(F.expr(f"nullif(doc_id, {-(1 << 63) + 1} - 1)").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                          "kept_sha256", "kept", *[F.col(name).alias(c) for name, c in carried.items()])
