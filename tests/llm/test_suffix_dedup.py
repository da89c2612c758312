"""Removal of repeated passages against a dictionary of all strings."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from starwright.llm import storage, suffix_dedup

LENGTH = suffix_dedup.LENGTH


def _expected(rows):
    texts = [(-(1 << 63) if i is None else i, (t or "").encode()) for i, t in rows]
    least = {}
    for i, t in texts:
        for p in range(len(t) - LENGTH + 1):
            s = t[p:p + LENGTH]
            least[s] = min(i, least.get(s, i))
    out = []
    for (i, t), (doc_id, _) in zip(texts, rows):
        gone = bytearray(len(t) + 1)
        for p in range(len(t) - LENGTH + 1):
            if least[t[p:p + LENGTH]] < i:
                gone[p:p + LENGTH] = b"\1" * LENGTH
        rest = bytes(c for c, g in zip(t, gone) if not g)
        spans = sum(gone[p] and not (p and gone[p - 1]) for p in range(len(t)))
        out.append((str(doc_id), len(t), sum(gone), spans, hashlib.sha256(rest).hexdigest()))
    return sorted(out)


def _found(frame):
    return sorted((str(r["doc_id"]), r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in frame.collect())


def test_same_as_all_strings(documents, prose):
    r, shared = random.Random(2), [prose(9000 + i, 30) for i in range(6)]
    rows = []
    for i in range(150):
        text = prose(i, r.randrange(60))
        for _ in range(r.randrange(3)):
            passage = r.choice(shared)
            a = r.randrange(len(passage) // 2)
            text = text[:len(text) // 2] + passage[a:a + r.randrange(30, 140)] + text[len(text) // 2:]
        rows.append((i, text))
    rows += [(200 + i, rows[i][1]) for i in range(0, 40, 3)]
    rows += [(300, None), (301, ""), (302, "ab" * 400), (303, "é" + "ab" * 300), (304, "x" * 20_000), (305, "x" * 60),
             (306, rows[3][1][:49]), (307, "é" * 60), (307, "é" * 60), (None, shared[0]), (308, prose(1, 3000))]
    assert _found(suffix_dedup.remove_repeated_passages(documents(rows))) == _expected(rows)


def test_odd_tables(documents):
    assert suffix_dedup.remove_repeated_passages(documents([])).count() == 0
    rows = [(2, "short"), (1, None)]
    assert _found(suffix_dedup.remove_repeated_passages(documents(rows))) == _expected(rows)


def test_carried_columns_keep_their_names_and_values(documents):
    docs = documents({1: "one", 2: "two"}).withColumns({"bucket": F.col("text"), "shard": F.upper("text")})
    found = suffix_dedup.remove_repeated_passages(docs, carry=["bucket", "shard"]).collect()
    assert {(r["doc_id"], r["bucket"], r["shard"]) for r in found} == {(1, "one", "ONE"), (2, "two", "TWO")}


def test_groups_grow_in_number_not_in_size(documents):
    docs = documents({i: "é" * 500 for i in range(100)} | {100: None})
    least = 2 * storage.partitions(docs.sparkSession)
    assert storage.group_count(docs) == storage.group_count(docs.limit(0)) == least
    assert storage.group_count(docs, 1_000) == 100
