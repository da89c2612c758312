"""Near-duplicate join against all pairs of Python sets."""

from __future__ import annotations

import random
from itertools import combinations

from starwright.llm import jaccard_join


def _sets(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else {(text or "",)}


def _expected(rows):
    links, parent = {i: 0 for i, _ in rows}, {i: i for i, _ in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    sets = {i: _sets(t) for i, t in rows}
    for a, b in combinations(sorted(sets), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    return {i: (root(i), links[i]) for i, _ in rows}


def _edited(text, seed, edits):
    r, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[r.randrange(len(words))] = f"edit{r.randrange(10**6)}"
    return " ".join(words)


def test_same_links_as_all_pairs(documents, prose, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_CLASSES", 20)  # several blocks in the large group
    rows = [(i, prose(i, 40 + i)) for i in range(20)]
    rows += [(100 + i, _edited(rows[3][1] + " " + prose(99, 150), i, i % 5)) for i in range(90)]
    rows += [(200 + i, rows[i][1]) for i in range(0, 20, 3)]
    rows += [(300, ""), (301, None), (302, "one two"), (303, "One  two"), (304, "!!!"), (305, "x" * 200_000)]
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in jaccard_join.near_duplicates(documents(rows)).collect()}
    assert got == _expected(rows)


def test_odd_tables(documents):
    assert jaccard_join.near_duplicates(documents([])).count() == 0
    rows = jaccard_join.near_duplicates(documents([(1, "a b"), (1, "a b"), (None, "a b"), (None, "c")])).collect()
    assert sorted((str(r["doc_id"]), str(r["class_id"]), r["n_links"]) for r in rows) == [
        ("1", "1", 2), ("1", "1", 2), ("None", "1", 2), ("None", "None", 0)]


def test_one_id_with_several_texts(documents, prose):
    first, second, third = (prose(i, 80) for i in (1, 2, 3))
    rows = [(5, first), (5, first + " more"), (5, second), (7, second + " more"), (5, third), (3, third + " more"), (5, prose(4, 80))]
    found = jaccard_join.near_duplicates(documents(rows)).collect()
    assert sorted((r["doc_id"], r["class_id"], r["n_links"]) for r in found) == [
        (3, 3, 1), (5, 3, 1), (5, 5, 0), (5, 5, 1), (5, 5, 1), (5, 5, 1), (7, 5, 1)]


def test_pruning_keeps_pairs_at_the_threshold():
    for n in (16, 80, 160):
        assert jaccard_join.least_matches(n, 0.8) < 0.8 * n
    assert jaccard_join.least_matches(160, 0.8) > 0.5 * 160
