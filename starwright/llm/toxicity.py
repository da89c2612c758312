"""Toxicity scores from a support vector machine on a gapped-subsequence string kernel.

Two words are alike as far as they share subsequences of three letters. One other letter may stand
between neighbours, at a lower weight, and signs inside a word are skipped, so ``m.o.r.o.n`` and
``morron`` still resemble the plain word. A sentence is the sum of its words. Landmark words, taken from the labelled texts, give the
Nystrom map in which the machine is linear. A text is as toxic as its worst sentence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.storage import bound_batches
from starwright.llm.words import grouped
from starwright.llm.worker_memory import give_back, take_over

# Offsets of the second and third letter, with the weight of such a subsequence.
SHAPES = [(1, 2, 1.0), (1, 3, 0.7), (2, 3, 0.7), (2, 4, 0.49)]
LANDMARKS = 96
# The machine is fitted on at most so many labelled texts of each kind.
TOXIC_SAMPLE, CLEAN_SAMPLE = 2000, 4000
FIT_ROUNDS = 6
# A landmark occurs in at least so many toxic texts, unless too few words do.
LEAST_TEXTS = 4
THRESHOLD = 0.3
MOST_LETTERS = 100
_CHARS = 100_000
# Sentences whose margins are computed at once, which bounds the memory of the fit.
_ROWS_PER_STEP = 20_000


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case letters and digits of the joined texts, with the word, sentence and text of each.

    Other characters are left out, so those inserted into a word don't matter.
    """
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer("".join(f"{t}\n" for t in lowered).encode("utf-32-le", "replace"), dtype="<u4")
    space = (codes <= 32) | (codes == 0x85) | (codes == 0xA0)
    stop = (codes == ord(".")) | (codes == ord("!")) | (codes == ord("?"))
    at = np.flatnonzero((codes - 97 < 26) | (codes - 48 < 10) | (codes > 0xBF))
    word = np.cumsum(space, dtype=np.int32)
    sentence = np.cumsum((codes == 10) | space & np.concatenate(([False], stop[:-1])), dtype=np.int32)
    text = np.searchsorted(at, np.cumsum([len(t) + 1 for t in lowered]))
    return codes[at], word[at], sentence[at], text


@dataclass
class Landmarks:
    """Landmark words with an index of their subsequences."""

    words: list[str]

    def __post_init__(self):
        codes, word, _, ends = _letters(self.words)
        owner = np.searchsorted(ends, np.arange(len(codes)), side="right")
        # Letters of the landmarks are numbered from 1; all others are 0. Beyond MOST_LETTERS they share numbers.
        alphabet = np.unique(codes)
        self.letters = np.zeros(int(codes.max(initial=0)) + 2, dtype=np.int32)
        self.letters[alphabet] = np.arange(len(alphabet)) % MOST_LETTERS + 1
        self.base = int(self.letters.max()) + 1
        found = [(keys[same], owner[:len(keys)][same], np.full(int(same.sum()), weight))
                 for keys, same, weight in self._subsequences(codes, word)]
        keys, owner, weights = (np.concatenate(x) for x in zip(*found, strict=True))
        self.norms = np.sqrt(np.bincount(owner, weights**2, len(self.words))) + 1e-12
        known, feature = np.unique(keys, return_inverse=True)
        self.table = np.full(self.base**3, -1, dtype=np.int16)
        self.table[known] = np.arange(len(known))
        order = np.argsort(feature, kind="stable")
        self.owner, self.weights = owner[order], weights[order]
        self.first = np.searchsorted(feature[order], np.arange(len(known) + 1))

    def _subsequences(self, codes: np.ndarray, word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Per shape: the three letters from each place as one number, whether they share a word, the weight."""
        letters = self.letters[np.minimum(codes, len(self.letters) - 1)]
        for second, third, weight in SHAPES:
            n = max(0, len(codes) - third)
            keys = (letters[:n] * self.base + letters[second:n + second]) * self.base + letters[third:n + third]
            yield keys, word[:n] == word[third:n + third], weight

    def sentences(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Kernel of every sentence that resembles a landmark with all of them, and its text's number."""
        codes, word, sentence, ends = _letters(texts)
        hits = []
        for keys, same, weight in self._subsequences(codes, word):
            feature = self.table[keys]
            at = np.flatnonzero((feature >= 0) & same)
            hits.append((at, feature[at], np.full(len(at), weight, dtype=np.float32)))
        at, feature, weights = (np.concatenate(x) for x in zip(*hits, strict=True))
        if not len(at):
            return np.zeros((0, len(self.words)), np.float32), np.zeros(0, dtype=np.int64)
        opens = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        size = np.diff(opens, append=len(word))
        number = np.repeat(np.arange(len(opens), dtype=np.int32), size)[at]
        used = np.zeros(len(opens), dtype=bool)
        used[number] = True
        row = np.cumsum(used) - 1
        each = np.diff(self.first)[feature]
        entry = np.repeat(self.first[feature] - np.concatenate(([0], np.cumsum(each)[:-1])), each) + np.arange(each.sum())
        cell = np.repeat(row[number] * len(self.words), each) + self.owner[entry]
        kernel = np.bincount(cell, np.repeat(weights, each) * self.weights[entry], int(used.sum()) * len(self.words))
        kernel = kernel.reshape(-1, len(self.words)).astype(np.float32)
        norms = sum(weight**2 * np.maximum(0, size[used] - third) for _, third, weight in SHAPES) ** 0.5
        kernel /= norms[:, None].astype(np.float32)
        kernel /= self.norms.astype(np.float32)
        kernel *= kernel  # a power of a kernel is a kernel; the fourth lets only close words count
        kernel *= kernel
        place = opens[used]
        starts = np.flatnonzero(np.diff(sentence[place], prepend=-1))
        return np.add.reduceat(kernel, starts), np.searchsorted(ends, place[starts], side="right")


@dataclass
class ToxicityModel:
    """Weights of the landmarks and the curve from a text's worst margin to a probability."""

    landmarks: Landmarks
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """Probability that each whole text is toxic; null counts as empty."""
        take_over("toxicity")
        found = []
        for group in grouped(texts, _CHARS):
            rows, owner = self.landmarks.sentences(group)
            worst = np.full(len(group), self.bias)
            np.maximum.at(worst, owner, rows @ self.weights + self.bias)
            found.append(worst)
        margins = np.concatenate(found) if found else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))

    def score(self, text: str | Column) -> Column:
        """The scores of a text column."""
        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series(self.scores(texts))
        return scored(text)


def _choose_landmarks(texts: list[str], toxic: np.ndarray, count: int) -> list[str]:
    """Words that mark toxic texts, each chosen for the texts that the earlier ones mark least."""
    held = [set(re.findall(r"\w{3,}", t.lower())) for t in texts]
    clean = Counter(w for words, bad in zip(held, toxic, strict=True) if not bad for w in words)
    often = Counter(w for words, bad in zip(held, toxic, strict=True) if bad for w in words)
    ratio = 3 * toxic.sum() / max(1, (~toxic).sum())
    able = {w for w, n in often.items() if n >= LEAST_TEXTS and n > ratio * clean[w]}
    holders: dict[str, list[int]] = {w: [] for w in able}
    for i in np.flatnonzero(toxic):
        for w in held[i] & able:
            holders[w].append(i)
    need, chosen = np.ones(len(texts)), []
    places = {w: np.array(x) for w, x in sorted(holders.items())}
    while places and len(chosen) < count:
        best = max(places, key=lambda w: need[places[w]].sum() - ratio * clean[w])
        need[places.pop(best)] *= 0.7
        chosen.append(best)
    return chosen or sorted(often)[:1] or ["none"]


def _linear_machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights (the last is the bias) that minimise squared hinge losses, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(50):
        inside = y * (x @ w) < 1
        part = x[inside] * cost[inside, None]
        new = np.linalg.solve(ridge + part.T @ x[inside], part.T @ y[inside])
        if np.abs(new - w).max() < 1e-8:
            break
        w = new
    return w


def fit_texts(texts: list[str], toxic: np.ndarray, landmarks: int = LANDMARKS) -> ToxicityModel:
    """Fit the machine on whole texts with labels, on one process.

    A label holds for a text, not for its sentences. So each round trains on the sentence of each
    text that looks worst to the machine of the round before.
    """
    toxic = np.asarray(toxic, dtype=bool)
    marks = Landmarks(_choose_landmarks(texts, toxic, landmarks))
    own, owner = marks.sentences(marks.words)
    gram = np.zeros((len(marks.words), len(marks.words)))
    gram[owner] = own
    values, vectors = np.linalg.eigh((gram + gram.T) / 2)
    root = (vectors / np.sqrt(np.maximum(values, 1e-3))) @ vectors.T
    rows, owners, start = np.zeros((0, len(marks.words)), dtype=np.float32), [], 0
    for group in grouped(texts, _CHARS):
        some, where = marks.sentences(group)
        rows.resize((len(rows) + len(some), len(marks.words)), refcheck=False)  # grows in place
        rows[len(rows) - len(some):] = some
        owners.append(where + start)
        start += len(group)
    owners = np.concatenate(owners)

    def margins_of(weights: np.ndarray) -> np.ndarray:
        return np.concatenate([rows[i:i + _ROWS_PER_STEP] @ weights for i in range(0, max(1, len(rows)), _ROWS_PER_STEP)])

    weights, bias = np.ones(len(marks.words)), 0.0
    y = np.where(toxic, 1.0, -1.0)
    cost = np.where(toxic, len(toxic) / max(1, toxic.sum()), len(toxic) / max(1, (~toxic).sum())) / 2
    for _ in range(FIT_ROUNDS):
        margins = margins_of(weights)
        order = np.lexsort((margins, owners))
        last = order[np.flatnonzero(np.diff(owners[order], append=-1))]
        worst = np.zeros((len(texts), rows.shape[1]))
        worst[owners[last]] = rows[last]
        w = _linear_machine(worst @ root, y, cost)
        weights, bias = root @ w[:-1], float(w[-1])
    top = np.full(len(texts), bias)
    np.maximum.at(top, owners, margins_of(weights) + bias)
    curve = np.array([1.0, 0.0])
    x = np.column_stack([top, np.ones(len(top))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), x.T @ (toxic - p) - 1e-3 * curve)
        curve = curve + np.clip(step, -2, 2)
    return ToxicityModel(marks, weights, bias, float(curve[0]), float(curve[1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, toxic_rows: int = TOXIC_SAMPLE,
                 clean_rows: int = CLEAN_SAMPLE) -> ToxicityModel:
    """Fit on ``docs(doc_id, text)`` with ``labels(doc_id, toxic)``.

    At most ``toxic_rows`` and ``clean_rows`` labelled texts are used, chosen by a hash of their
    id; the choice is the same each time. Rows with a null id or label are not learned from.
    Without any labelled text, every score is the same.
    """
    bound_batches(docs.sparkSession)
    chosen = None
    for label, rows in ((1, toxic_rows), (0, clean_rows)):
        part = (labels.filter(F.col("toxic") == label).select("doc_id", "toxic").distinct()
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
        chosen = part if chosen is None else chosen.union(part)
    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most the rows above
             .select("doc_id", "toxic", F.coalesce("text", F.lit("")).alias("text")).collect())
    found.sort(key=lambda r: (r["doc_id"], r["text"]))
    if not found:
        return ToxicityModel(Landmarks(["none"]), np.zeros(1), 0.0, 0.0, 0.0)
    texts, toxic = [r["text"] for r in found], np.array([r["toxic"] == 1 for r in found])
    del found
    model = fit_texts(texts, toxic)
    del texts
    give_back()  # the session lives on long after the fit
    return model


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for testing: a fixed quarter by the checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2
