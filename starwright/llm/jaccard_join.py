"""Near-duplicate join on word shingles with Bayesian pruning of candidates.

Texts with the same words in the same order form a class that is compared once. MinHash bands
gather classes into candidate groups. Within a group, pairs are compared a few MinHash values at
a time; a pair is dropped as soon as the posterior probability that its similarity reaches the
threshold falls below a tolerance. The rest is decided exactly on the shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.storage import bound_batches, checkpointed, partitions
from starwright.llm.words import grouped, mixed, shingles, word_hashes
from starwright.llm.worker_memory import take_over
from starwright.operators.graph import linked_components

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# At a similarity of 0.8, all bands miss a pair with a probability of 3 in a million.
BANDS, BAND_VALUES = 32, 5
TOLERANCE = 1e-6
VALUES_PER_STEP = 16
# Larger candidate groups are split into blocks of about this many classes.
BLOCK_CLASSES = 512
# Shingles whose MinHash values a task computes at once; they fit in a core's cache.
SHINGLES_PER_STEP = 50_000
_MULTIPLIERS = mixed(np.arange(1, BANDS * BAND_VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def text_shingles(texts) -> Iterator[tuple[bytes, np.ndarray]]:
    """Per text a key of its word sequence and its shingle hashes, repeats included.

    A text without words has one shingle made from its characters, so such texts match when equal.
    """
    take_over("near duplicates")
    for group in grouped(texts):
        words, first = word_hashes(group)
        for text, a, b in zip(group, first[:-1], first[1:], strict=True):
            own = words[a:b]
            if a == b:
                own = np.array([xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace"))], dtype=np.uint64)
            yield xxhash.xxh3_128_digest(own.tobytes()), shingles(own, SHINGLE_WORDS)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of every shingle set, one row each."""
    joined = np.concatenate(sets)
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    out = np.empty((len(sets), len(_MULTIPLIERS)), dtype=np.uint32)
    for k, by in enumerate(_MULTIPLIERS):
        out[:, k] = np.minimum.reduceat(joined * by, starts) >> np.uint64(32)
    return out


@lru_cache
def least_matches(compared: int, threshold: float) -> int:
    """Fewest equal values among ``compared`` that keep a pair alive.

    With a uniform prior, the similarity after m of n equal values follows Beta(m+1, n-m+1); its
    mass above the threshold t equals the chance of at most m successes in n+1 trials at t.
    """
    mass = 0.0
    for m in range(compared + 1):
        mass += comb(compared + 1, m) * threshold**m * (1 - threshold)**(compared + 1 - m)
        if mass >= TOLERANCE:
            return m
    return compared + 1


def similar_pairs(left: np.ndarray, right: np.ndarray, left_sets: list[np.ndarray],
                  right_sets: list[np.ndarray], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs that reach ``threshold``, given signatures and unique shingles."""
    equal = np.zeros((len(left), len(right)), dtype=np.uint8)
    for k in range(VALUES_PER_STEP):
        equal += left[:, k, None] == right[None, :, k]
    rows, cols = np.nonzero(equal >= least_matches(VALUES_PER_STEP, threshold))
    matches = equal[rows, cols].astype(np.int64)
    for start in range(VALUES_PER_STEP, left.shape[1], VALUES_PER_STEP):
        step = slice(start, start + VALUES_PER_STEP)
        for at in range(0, len(rows), 1 << 16):
            part = slice(at, at + (1 << 16))
            matches[part] += (left[rows[part], step] == right[cols[part], step]).sum(axis=1)
        alive = matches >= least_matches(start + VALUES_PER_STEP, threshold)
        rows, cols, matches = rows[alive], cols[alive], matches[alive]
    if not len(rows):
        return rows, cols
    common = _common_counts(rows, cols, left_sets, right_sets)
    sizes = (np.array([len(s) for s in left_sets])[rows] + np.array([len(s) for s in right_sets])[cols])
    true = common >= threshold * (sizes - common) - 1e-9
    return rows[true], cols[true]


def _common_counts(rows: np.ndarray, cols: np.ndarray, left_sets: list[np.ndarray],
                   right_sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of the pairs ``rows, cols``."""
    if len(rows) < 64:
        return np.array([len(np.intersect1d(left_sets[i], right_sets[j], assume_unique=True))
                         for i, j in zip(rows, cols, strict=True)])
    # Many pairs: 0/1 matrices over a range of the shingles at a time, multiplied.
    some_rows, row_at = np.unique(rows, return_inverse=True)
    some_cols, col_at = np.unique(cols, return_inverse=True)
    sets = [left_sets[i] for i in some_rows] + [right_sets[j] for j in some_cols]
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(some_rows), len(some_cols)), dtype=np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1, width):
        a, b = np.searchsorted(column, (start, start + width))
        has = np.zeros((len(sets), width), dtype=np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        common += has[:len(some_rows)] @ has[len(some_rows):].T
    return common[row_at, col_at].astype(np.int64)


def _smallest_reached(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest id that each entry of ``ids`` reaches over the links ``a, b`` between entries."""
    label = ids.copy()
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        if (new == label).all():
            return label
        label = new


def _compare_groups(frame: pd.DataFrame) -> pd.DataFrame:
    """Links of all groups of one block or pair of blocks: per class a count and one link."""
    found = []
    for (_, i, j), rows in frame.groupby(["component", "i", "j"], sort=False):
        rows = rows.drop_duplicates(["key", "block"]).sort_values(["first_id", "key"])
        ids, keys, copies, block = (rows[c].to_numpy() for c in ("first_id", "key", "copies", "block"))
        sets = [np.unique(np.frombuffer(s, np.uint64)) for s in rows["shingles"]]
        sketch = signatures(sets)
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        if not len(left) or not len(right):
            continue
        a, b = similar_pairs(sketch[left], sketch[right], [sets[k] for k in left], [sets[k] for k in right], THRESHOLD)
        a, b = left[a], right[b]
        if i == j:
            a, b = a[a < b], b[a < b]
        if not len(a):
            continue
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        some = links > 0
        reached = _smallest_reached(np.arange(len(ids)), a, b)[some]
        found.append(pd.DataFrame({"first_id": ids[some], "key": keys[some], "linked_id": ids[reached],
                                   "linked_key": keys[reached], "links": links[some].astype("int64")}))
    empty = pd.DataFrame({"first_id": [], "key": [], "linked_id": [], "linked_key": [], "links": []})
    return pd.concat(found) if found else empty


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group ``docs(doc_id, text)`` by similarity of at least 0.8 on shingles of five words.

    Returns one row per row of ``docs``: ``doc_id``; ``class_id``, the smallest id among the
    documents that it reaches over links; and ``n_links``, the number of documents similar to it,
    copies included. Case and punctuation do not count.

    Null texts count as empty and equal texts without words are copies. Rows with a null id are
    matched with copies only. Repeated ids stay separate rows. Other columns are ignored and an
    empty table gives an empty result.
    """
    bound_batches(docs.sparkSession)
    width = partitions(docs.sparkSession)

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keys, bands, held, size = [], [], [], 0
            for key, hashes in text_shingles(frame["text"]):
                keys.append(key)
                held.append(hashes)
                size += len(hashes)
                if size >= SHINGLES_PER_STEP or len(keys) == len(frame):
                    bands.extend(_bands(signatures(held)))
                    held, size = [], 0
            yield pd.DataFrame({"doc_id": frame["doc_id"], "key": keys, "bands": bands})

    sketched = checkpointed(docs.select("doc_id", "text").mapInPandas(
        sketch, "doc_id bigint, key binary, bands array<bigint>"))
    classes = sketched.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"),
                                          F.first("bands").alias("bands"))
    # One id may lead several classes, so a class goes by its key.
    classes = classes.filter("first_id IS NOT NULL").withColumn("node", F.xxhash64("key"))
    banded = classes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
    candidates = banded.join(shared.filter("hub <> last"), "band").filter("hub <> node")
    groups = checkpointed(linked_components(candidates.select(F.col("node").alias("a"), F.col("hub").alias("b"))))
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_CLASSES).cast("int").alias("n"))
    # A class meets its own block and every other one of its group; i <= j names the pair.
    compared = (groups.join(blocks, "component")
                .join(classes.select("node", "key", "first_id", "copies"), "node")
                .withColumn("block", F.expr("CAST(pmod(xxhash64(node), n) AS int)"))
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
                .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}))

    def shingle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own = list(text_shingles(frame.pop("text")))
            same = np.array([key == bytes(k) for (key, _), k in zip(own, frame["key"], strict=True)], dtype=bool)
            yield frame.assign(shingles=[np.unique(s).tobytes() for _, s in own])[same]

    texts = docs.select(F.col("doc_id").alias("first_id"), "text")
    members = (texts.join(groups.join(classes.select("node", "key", "first_id"), "node").select("first_id", "key"), "first_id")
               .mapInPandas(shingle, "first_id bigint, key binary, shingles binary"))
    linked = checkpointed(
        compared.join(members, ["first_id", "key"])
        .groupBy(F.expr(f"pmod(xxhash64(component, i, j), {4 * width})").alias("task"))
        .applyInPandas(_compare_groups, "first_id bigint, key binary, linked_id bigint, linked_key binary, links bigint"))
    # Ordered by id first, so the smallest class of a component has its smallest id.
    final = linked_components(linked.select(F.struct("first_id", "key").alias("a"), F.struct(
        F.col("linked_id").alias("first_id"), F.col("linked_key").alias("key")).alias("b")))
    per_class = (classes.select("key", "first_id", "copies")
                 .join(linked.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
                 .join(final.select("node.key", F.col("component.first_id").alias("component")), "key", "left")
                 .select("key", F.coalesce("component", "first_id").alias("class_id"),
                         (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return (sketched.select("doc_id", "key").join(per_class, "key", "left")
            .select("doc_id", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links")))


def _bands(sketch: np.ndarray) -> np.ndarray:
    """One hash per band of every signature; equal bands have equal hashes."""
    out = np.empty((len(sketch), BANDS), dtype=np.uint64)
    for band in range(BANDS):
        run = np.full(len(sketch), band, dtype=np.uint64)
        for k in range(band * BAND_VALUES, (band + 1) * BAND_VALUES):
            run = mixed(run + sketch[:, k])
        out[:, band] = run
    return out.view(np.int64)
