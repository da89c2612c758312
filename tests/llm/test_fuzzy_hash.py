"""Piecewise hashes: plain edit distance, neighbours by falling id, and odd tables."""

from __future__ import annotations

import hashlib
import random

import pytest

from starwright.llm import fuzzy_hash


def _plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[j] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_distance():
    r = random.Random(1)
    for _ in range(300):
        a, b = ("".join(r.choices("abc", k=r.randrange(90))) for _ in range(2))
        assert fuzzy_hash.edit_distance(a, b) == _plain_distance(a, b)


def test_likeness_follows_the_kept_share(prose):
    text, other = prose(1, 3000), prose(2, 3000)
    one, changed, unlike, same = fuzzy_hash.fingerprints([text, text[:9000] + "edit" + text[9100:], other, text])
    assert one == same and fuzzy_hash.likeness(one, same) == 1
    assert fuzzy_hash.likeness(one, changed) > 0.85
    assert fuzzy_hash.likeness(one, unlike) == 0


@pytest.mark.parametrize("rows", [
    [(i, f"{i} " * (7 * i % 50)) for i in range(60)], [(5, "alone here")],
    [(3, None), (2, ""), (1, "é" * 70_000), (None, "lost"), (-4, "ab" * 40_000)]])
def test_edits_use_the_next_document(documents, rows):
    got = {r["doc_id"]: r for r in fuzzy_hash.compare_with_next(documents(rows)).collect()}
    order = sorted(rows, key=lambda x: -(1 << 63) if x[0] is None else x[0], reverse=True)
    assert len(got) == len(rows)
    for (i, text), (j, following) in zip(order, order[1:] + order[:1]):
        text, half = text or "", len(text or "") // 2
        edited = text[:len(text) - half] + (following or "")[:half]
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert [got[i]["edited_fingerprint"]] == list(fuzzy_hash.fingerprints([edited]))
        assert got[i]["near_next"] == fuzzy_hash.likeness(got[i]["fingerprint"], got[j]["fingerprint"])


def test_empty_table(documents):
    assert fuzzy_hash.compare_with_next(documents([])).count() == 0
