"""Benchmark passages in documents, found by latent semantic retrieval and checked word by word.

Passages are vectors of TF-IDF weights over the words of the benchmark. A randomised singular value
decomposition gives a small latent space in which every window of every document is compared with
every benchmark item by cosine. Near pairs are kept where a longest common subsequence of words
covers the item, or covers most of it together with the item's closing words (its answer).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.storage import bound_batches
from starwright.llm.words import grouped, shingles, word_hashes
from starwright.llm.worker_memory import give_back, take_over

# Windows are two neighbouring blocks, so an item of one block lies whole in one of them.
BLOCK_WORDS = 16
RANK, OVERSAMPLING = 256, 32
# Terms whose sketch rows travel together when the tasks' sketches are summed.
TERMS_PER_PART = 512
# Words in a larger share of blocks than this say little about a passage. They weigh nothing, except those of
# items that have mostly such words, as a widely copied item does: these weigh like words of this share.
MOST_COMMON = 0.25
# Runs of so many words lead to such items directly, because rarer words beside them outweigh theirs.
RUN_WORDS = 4
COSINE = 0.4
COVERAGE, COVERAGE_WITH_ANSWER, ANSWER_WORDS = 0.8, 0.6, 5
_CHARS = 1_000_000
_COLUMNS = ["doc_id", "item_id", "coverage", "answer_found", "first_word", "last_word"]


def common_words(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Length of the longest common subsequence, and where in ``words`` it is first complete."""
    where: dict[int, int] = {}
    for i, w in enumerate(item.tolist()):
        where[w] = where.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    left, best, at = full, 0, -1
    for i, w in enumerate(words.tolist()):
        same = left & where.get(w, 0)
        if same:
            left = ((left + same) | (left - same)) & full
            if len(item) - left.bit_count() > best:
                best, at = len(item) - left.bit_count(), i
    return best, at


def _add_rows(total: np.ndarray, group: np.ndarray, rows: np.ndarray, source: np.ndarray) -> None:
    """Add ``rows[source]`` to ``total[group]``, where ``group`` ascends."""
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    sizes = np.diff(starts, append=len(group))
    for k in range(int(sizes.max(initial=0))):  # the k-th entry of every group at once
        some = starts[sizes > k] + k
        total[group[some]] += rows[source[some]]


def _blocks(texts: list[str], vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words and first words of the texts; first block of each text; block and term of each known word."""
    take_over("benchmark leaks")
    words, first = word_hashes(texts)
    count = np.maximum(1, -(-np.diff(first) // BLOCK_WORDS))
    first_block = np.concatenate(([0], np.cumsum(count)))
    term = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    at = np.flatnonzero(vocabulary[term] == words)
    text = np.searchsorted(first, at, side="right") - 1
    return words, first, first_block, first_block[text] + (at - first[text]) // BLOCK_WORDS, term[at]


@dataclass
class PassageIndex:
    """Benchmark items in the latent space; its size depends on the benchmark alone."""

    item_ids: list
    items: list[np.ndarray]
    vocabulary: np.ndarray
    to_latent: np.ndarray  # a row per term: its weight times its latent direction
    latent_items: np.ndarray
    runs: np.ndarray  # sorted hashes of runs of words from items of common words
    run_items: np.ndarray

    def search(self, texts: list[str]) -> Iterator[tuple[int, object, float, bool, int, int]]:
        """Per leak: text number, item, coverage, whether the answer occurs, first and last word."""
        words, first, first_block, block, term = _blocks(texts, self.vocabulary)
        useful = self.to_latent[term, 0] != 0
        block, term = block[useful], term[useful]
        if not len(block):
            return
        latent = np.zeros((first_block[-1], self.to_latent.shape[1]), dtype=np.float32)
        _add_rows(latent, block, self.to_latent, term)
        follows = np.ones((len(latent), 1), dtype=np.float32)
        follows[first_block[1:] - 1] = 0  # a text's last block has no neighbour
        windows = latent + np.roll(latent, -1, axis=0) * follows
        lengths = np.sqrt(np.einsum("ij,ij->i", windows, windows)) + 1e-9
        near, item = np.nonzero(windows @ self.latent_items.T >= COSINE * lengths[:, None])
        if len(self.runs):
            near, item = self._with_runs(near, item, words, first, first_block)
        text = np.searchsorted(first_block, near, side="right") - 1
        seen: dict[tuple[int, int], tuple[int, int]] = {}
        for t, i, b in zip(text.tolist(), item.tolist(), (near - first_block[text]).tolist(), strict=True):
            # Neighbouring windows are one place; a text may hold an item in several places.
            low, high = seen.get((t, i), (b, b))
            if b - high > 2:
                yield from self._checked(words, first, t, i, low, high)
                low = b
            seen[t, i] = (low, b)
        for (t, i), (low, high) in seen.items():
            yield from self._checked(words, first, t, i, low, high)

    def _with_runs(self, near, item, words, first, first_block) -> tuple[np.ndarray, np.ndarray]:
        """The near pairs and those of blocks in which a run of a common item begins."""
        run = word_runs(words)
        low, high = (np.searchsorted(self.runs, run, side=side) for side in ("left", "right"))
        at = np.repeat(np.arange(len(run)), high - low)
        entry = np.repeat(low - np.cumsum(high - low) + high - low, high - low) + np.arange(len(at))
        text = np.searchsorted(first, at, side="right") - 1
        block = first_block[text] + (at - first[text]) // BLOCK_WORDS
        pairs = np.unique(np.column_stack([np.append(near, block), np.append(item, self.run_items[entry])]), axis=0)
        return pairs[:, 0], pairs[:, 1]

    def _checked(self, words, first, t, i, low, high):
        own = self.items[i]
        start = max(first[t], first[t] + low * BLOCK_WORDS - len(own))
        place = words[start:min(first[t + 1], first[t] + (high + 2) * BLOCK_WORDS + len(own))]
        present = set(place.tolist())
        if sum(w in present for w in own.tolist()) < COVERAGE_WITH_ANSWER * len(own):
            return  # no common subsequence can be longer
        common, last = common_words(own, place)
        if common < COVERAGE_WITH_ANSWER * len(own):
            return
        _, back = common_words(own[::-1], place[:last + 1][::-1])
        answer, ends = own[-ANSWER_WORDS:], np.flatnonzero(place == own[-1]) + 1
        found = any(np.array_equal(place[max(0, e - len(answer)):e], answer) for e in ends)
        if common >= COVERAGE * len(own) or found:
            begin = int(start - first[t])
            yield t, self.item_ids[i], common / len(own), found, begin + last - back, begin + last


def word_runs(words: np.ndarray) -> np.ndarray:
    """A hash of the run of words that begins at each word; at the end, of the words left."""
    return shingles(np.append(words, np.zeros(RUN_WORDS - 1, np.uint64)), RUN_WORDS)


def fit_index(docs: DataFrame, benchmark: DataFrame) -> PassageIndex | None:
    """Index ``benchmark(item_id, text)`` with word frequencies from all of ``docs``.

    The benchmark must fit on the driver. Items without words are left out; None if none is left.
    """
    rows = sorted({(r["item_id"], r["text"]) for r in benchmark.select("item_id", "text").collect() if r["text"]}, key=str)
    hashes, first = word_hashes([text for _, text in rows]) if rows else (np.zeros(0, np.uint64), np.zeros(1, int))
    items = [hashes[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
    kept = [(i, own) for (i, _), own in zip(rows, items, strict=True) if len(own)]
    if not kept:
        return None
    vocabulary = np.unique(hashes)

    def frequencies(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, blocks = np.zeros(len(vocabulary), dtype=np.int64), 0
        for frame in frames:
            for group in grouped(frame["text"], _CHARS):
                _, _, first_block, block, term = _blocks(group, vocabulary)
                pairs = np.unique(block * len(vocabulary) + term)
                held += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
                blocks += int(first_block[-1])
        some = np.flatnonzero(held)
        yield pd.DataFrame({"term": np.append(some, -1), "n": np.append(held[some], blocks)})

    counts = {r["term"]: r["n"] for r in docs.select("text").mapInPandas(frequencies, "term bigint, n bigint")
              .groupBy("term").agg(F.sum("n").alias("n")).collect()}  # one row per benchmark word
    blocks = max(1, counts.get(-1, 0))
    share = np.array([max(1, counts.get(i, 0)) for i in range(len(vocabulary))]) / blocks
    weight = np.where(share <= MOST_COMMON, -np.log(np.minimum(share, 1)), 0).astype(np.float32)
    if not weight.any():  # too few documents to tell common words
        weight[:] = 1
    own = np.zeros((len(kept), len(vocabulary)), dtype=np.float32)
    for row, (_, words) in enumerate(kept):
        np.add.at(own[row], np.searchsorted(vocabulary, words), 1)
    # Items of common words only would have no direction, however often they are copied.
    common = [k for k, (_, words) in enumerate(kept) if 2 * (weight[np.searchsorted(vocabulary, words)] > 0).sum() < len(words)]
    for k in common:
        words = np.searchsorted(vocabulary, kept[k][1])
        weight[words] = np.maximum(weight[words], -np.log(MOST_COMMON))
    runs = [word_runs(kept[k][1])[:max(1, len(kept[k][1]) - RUN_WORDS + 1)] for k in common]
    run_items = np.repeat(np.array(common, np.int64), [len(r) for r in runs])
    runs = np.concatenate([np.zeros(0, np.uint64), *runs])
    order = np.argsort(runs)
    own *= weight

    width = min(len(vocabulary), RANK + OVERSAMPLING)
    test = np.random.default_rng(0).standard_normal((len(vocabulary), width)).astype(np.float32)

    weighted = test * weight[:, None]

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros_like(test)
        for frame in frames:
            for group in grouped(frame["text"], _CHARS // 8):
                _, _, first_block, block, term = _blocks(group, vocabulary)
                block, term = block[weight[term] > 0], term[weight[term] > 0]
                projected = np.zeros((int(first_block[-1]), width), dtype=np.float32)
                _add_rows(projected, block, weighted, term)
                order = np.argsort(term, kind="stable")
                _add_rows(total, term[order], projected, block[order])
        total *= weight[:, None]
        for start in range(0, len(total), TERMS_PER_PART):
            yield pd.DataFrame({"start": [start], "part": [total[start:start + TERMS_PER_PART].tobytes()]})

    def summed(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for frame in rows:
            for start, part in zip(frame["start"].tolist(), frame["part"], strict=True):
                sums[start] = sums.get(start, 0) + np.frombuffer(part, np.float32).astype(np.float64)
        for start, total in sums.items():
            yield pd.DataFrame({"start": [start], "part": [total.astype(np.float32).tobytes()]})

    parts = (docs.select("text").mapInPandas(sketch, "start int, part binary")
             .repartition("start").mapInPandas(summed, "start int, part binary").collect())  # one matrix in all
    sketched = np.concatenate([np.frombuffer(r["part"], np.float32) for r in sorted(parts, key=lambda r: r["start"])]
                              or [np.zeros(test.size, np.float32)]).reshape(test.shape)
    # Benchmark passages are rows of the matrix too, heavy enough to shape the latent space.
    norms = np.linalg.norm(own, axis=1, keepdims=True) + 1e-9
    heavy = own / norms * np.sqrt(blocks)
    product = heavy.T @ (heavy @ test) + sketched
    basis, _ = np.linalg.qr(product.astype(np.float64))
    core = (basis.T @ product) @ np.linalg.pinv(basis.T @ test)  # the matrix's square within the basis
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    top = basis @ vectors[:, np.argsort(-values)[:RANK]]
    latent = own @ top
    to_latent = (top * weight[:, None]).astype(np.float32)
    to_latent[weight > 0, 0] += 1e-12
    return PassageIndex([i for i, _ in kept], [w for _, w in kept], vocabulary, to_latent,
                        (latent / (np.linalg.norm(latent, axis=1, keepdims=True) + 1e-9)).astype(np.float32),
                        runs[order], run_items[order])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Places in ``docs(doc_id, text)`` that repeat or paraphrase items of ``benchmark``.

    Returns ``doc_id, item_id, coverage, answer_found, first_word, last_word``: the share of the
    item's words found in order, whether its last words occur together, and the place in words.
    Clean documents have no row. Null and empty texts are clean, rows with null or repeated ids
    are searched like others, and an empty table on either side gives an empty result.
    """
    bound_batches(docs.sparkSession)
    schema = (f"doc_id bigint, item_id {dict(benchmark.dtypes)['item_id']}, coverage double, "
              "answer_found boolean, first_word bigint, last_word bigint")
    index = fit_index(docs, benchmark)
    give_back()  # the session lives on long after the fit
    if index is None:
        return docs.sparkSession.createDataFrame([], schema)
    shared = docs.sparkSession.sparkContext.broadcast(index)  # as large as the benchmark's vocabulary

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids, start = frame["doc_id"].tolist(), 0
            for group in grouped(frame["text"], _CHARS):
                rows = [(ids[start + t], *rest) for t, *rest in shared.value.search(group)]
                start += len(group)
                yield pd.DataFrame(rows, columns=_COLUMNS)

    return docs.select("doc_id", "text").mapInPandas(search, schema)
