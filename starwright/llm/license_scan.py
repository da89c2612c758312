"""License notices in documents, by winnowed fingerprints and banded alignment.

A fingerprint is the hash of a few words side by side. Winnowing keeps the smallest one of every few
neighbours, in templates and texts alike, so a run of words that both have leaves a fingerprint that both
have. An inverted index leads from it to the templates. A word alignment in a narrow band around it then
tells how much of the template is there.

How long a run must be shared depends on the template: its marked words stand side by side, and of a template
without marks, the words that may be missing and the further words cut the rest into so many runs at most.
Fingerprints and windows are as long as that run allows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from starwright.llm.license_notices import NOTICES as NOTICES
from starwright.llm.license_notices import TEMPLATES
from starwright.llm.storage import bound_batches
from starwright.llm.words import grouped, shingles, span_hashes, word_spans

BAND = 8
COVERAGE = 0.8


class Template(NamedTuple):
    """One wording of a notice: its words as hashes, and the runs of them that must stand side by side."""

    name: str
    words: list[int]
    runs: list[list[int]]
    needed: int  # words that must match
    band: int


def lengths(run: int) -> tuple[int, int]:
    """Words of a fingerprint and fingerprints of a window, so that every shared run of ``run`` words leaves one."""
    size = min(3, run // 2 + 1)
    return size, min(run, 5) - size + 1


def winnowed(prints: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest of every ``window`` neighbouring fingerprints."""
    count = len(prints) - window + 1
    if count <= 0:
        return np.zeros(0, dtype=np.int64)
    least = np.min([prints[k:k + count] for k in range(window)], axis=0)
    kept = np.zeros(len(prints), dtype=bool)
    for k in range(window):
        kept[k:k + count] |= prints[k:k + count] == least
    return np.flatnonzero(kept)


def _fingerprints(words: list[int], start: int, stop: int, run: int) -> list[tuple[tuple[int, int], int, int]]:
    """Winnowed fingerprints of ``words[start:stop]``: their lengths, hash and place."""
    size, window = lengths(run)
    prints = shingles(np.array(words[start:stop], dtype=np.uint64), size)
    return [((size, window), int(prints[i]), start + i) for i in winnowed(prints, window).tolist()]


def indexed(templates: Mapping[str, str], coverage: float) -> tuple[list[Template], dict[tuple[int, int], dict[int, list[tuple[int, int]]]]]:
    """All wordings, and by fingerprint lengths an index from fingerprints to wordings and places in them.

    Every text that matches a wording, with up to ``BAND`` further words, has one of its fingerprints.
    """
    found, prints = [], []
    for name, wordings in templates.items():
        for wording in wordings.split("|"):
            data, starts, ends, first = word_spans(re.split(r"[\[\]]", wording))
            if not len(starts):
                continue
            words = span_hashes(data, starts, ends).tolist()
            runs = [range(a, b) for a, b in zip(first[1:-1:2].tolist(), first[2::2].tolist(), strict=True) if a < b]
            needed = max(1, ceil(coverage * len(words) - 1e-9))
            missing = len(words) - needed
            found.append(Template(name, words, [words[r.start:r.stop] for r in runs], needed, max(BAND, missing)))
            if runs:  # all of them are in a matching text
                prints.append([p for r in runs for p in _fingerprints(words, r.start, r.stop, len(r))])
            else:
                prints.append(_fingerprints(words, 0, len(words), ceil(needed / (missing + BAND + 1))))
    uses = Counter(key for own in prints for key in {p[:2] for p in own})
    index: dict[tuple[int, int], dict[int, list[tuple[int, int]]]] = {}
    for number, (t, own) in enumerate(zip(found, prints, strict=True)):
        # Long and rare ones first: they lead to few places in vain. One of a marked run is enough. Of single
        # words, one more than may be missing is.
        own.sort(key=lambda p: (-p[0][0], uses[p[:2]]))
        enough = 1 if t.runs else len(t.words) - t.needed + 1 if own[0][0] == (1, 1) else len(own)
        for kind, value in dict.fromkeys(p[:2] for p in own[:enough]):
            # Wherever the wording has these words: a text may have lost them at one place and kept them at another.
            places = np.flatnonzero(shingles(np.array(t.words, dtype=np.uint64), kind[0]) == np.uint64(value)).tolist()
            index.setdefault(kind, {}).setdefault(value, []).extend((number, place) for place in places)
    return found, index


def reach(template: list[int], words: list[int], band: int) -> tuple[int, int]:
    """Most template words that follow in order within the band, and how many words that takes."""
    row = [0] * (len(words) + 1)  # most matches by number of words taken
    for i, wanted in enumerate(template[:len(words) + band]):
        low = max(0, i - band)
        before = row[low]
        for j in range(low, min(len(words), i + band + 1)):
            here = before + 1 if words[j] == wanted else max(row[j], row[j + 1])
            before, row[j + 1] = row[j + 1], here
    most = max(row)
    return most, row.index(most)


def holds(words: list[int], run: list[int]) -> bool:
    return any(words[i:i + len(run)] == run for i in range(len(words) - len(run) + 1))


def scan_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, coverage: float = COVERAGE) -> DataFrame:
    """Every place in ``docs(doc_id, text)`` that holds at least ``coverage`` of a template's words.

    Returns ``doc_id, license, coverage, first_word, last_word, matched``; ``matched`` is the place
    in lower case. Up to eight further words may stand among a template's words. Templates may hold
    several wordings and mark words that must match, as in ``license_notices``. Where places overlap,
    the template with most matching words counts. Texts without a notice have no row. Null texts
    count as empty, rows with null or repeated ids are scanned like others. ``templates`` is sent to
    every task and must be small.
    """
    bound_batches(docs.sparkSession)
    wordings, index = indexed(templates, coverage)
    known = {kind: np.array(sorted(own), dtype=np.uint64) for kind, own in index.items()}
    different = [set(t.words) for t in wordings]

    def places(texts: list[str]) -> Iterator[tuple]:
        data, starts, ends, first = word_spans(texts)
        words = span_hashes(data, starts, ends)
        candidates = []
        for (size, window), own in known.items():
            prints = shingles(words, size)
            kept = winnowed(prints, window)
            hits = kept[own[np.minimum(np.searchsorted(own, prints[kept]), len(own) - 1)] == prints[kept]]
            owners = np.searchsorted(first, hits, side="right") - 1
            candidates += zip(hits.tolist(), owners.tolist(), [index[size, window][p] for p in prints[hits].tolist()], strict=True)
        found: list[tuple] = []
        for place, text, leads in candidates:
            for number, offset in leads:
                t = wordings[number]
                low = max(int(first[text]), place - offset - t.band)
                high = min(int(first[text + 1]), place - offset + len(t.words) + t.band)
                near = words[low:high].tolist()
                if len(different[number].intersection(near)) < len(different[number]) - len(t.words) + t.needed:
                    continue
                at = place - low
                left, back = reach(t.words[:offset][::-1], near[:at][::-1], t.band)
                right, ahead = reach(t.words[offset + 1:], near[at + 1:], t.band)
                count = left + 1 + right
                if count >= t.needed and all(holds(near[at - back:at + ahead + 1], run) for run in t.runs):
                    found.append((count, count / len(t.words), text, t.name, place - back, place + ahead))
        taken: dict[int, list[tuple[int, int]]] = {}
        for _, share, text, name, a, b in sorted(found, reverse=True):
            if any(a <= last and b >= start for start, last in taken.get(text, ())):
                continue  # another template matches more words here
            taken.setdefault(text, []).append((a, b))
            if data[ends[b]] == ord("+"):  # "GPLv2+" means this version or a later one
                name = name.replace("-only", "-or-later")
            yield (text, name, share, a - int(first[text]), b - int(first[text]),
                   data[starts[a]:ends[b]].tobytes().decode("utf-8", "replace"))

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids, start = frame["doc_id"].tolist(), 0
            for group in grouped(frame["text"]):
                rows = [(ids[start + i], *rest) for i, *rest in places(group)]
                start += len(group)
                yield pd.DataFrame(rows, columns=["doc_id", "license", "coverage", "first_word", "last_word", "matched"])

    return docs.select("doc_id", "text").mapInPandas(
        scan, "doc_id bigint, license string, coverage double, first_word bigint, last_word bigint, matched string")
