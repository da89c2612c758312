"""Source divergence against plain counting with whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from starwright.llm import source_divergence as divergence

SCHEMA = "doc_id bigint, text string, lang string, source string, chunk string, term int"


def plain_counts(rows):
    """The report by one pass over every document, with Python's whole numbers."""
    held, documents, groups = defaultdict(Counter), defaultdict(lambda: defaultdict(set)), defaultdict(set)
    for row, (_, text, lang, source, *_) in enumerate(rows):
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered):
            held[lang, source][term] += 1
            documents[lang][term].add(row)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, ids in documents[lang].items() if len(ids) >= 3]

        def shares(counts):
            size = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // size for t in kept}

        whole = shares(sum((held[lang, s] for s in sources), Counter()))
        own = {s: shares(held[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum((own[s][t] - own[o][t])**2 // own[o][t] for t in kept), o.encode()) for o in sources - {s}]
            terms = [(-((own[s][t] - whole[t])**2 // whole[t]), t.encode()) for t in kept
                     if held[lang, s][t] and own[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                out += [(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)]
    return sorted(out)


def made_up(seed, count):
    """Made-up texts in which one word appears with different punctuation and case."""
    r = random.Random(seed)
    words = ["sol", "Sol,", "(SOL)", "mar", "mar-sol", "Éa", "éa", "été dix", "x1y", "rare", "", "　z", "Ünı", "a.b.a"]
    words += ["w" + "".join(r.choices("abcd", k=3)) for _ in range(300)]
    for i in range(count):
        text = r.choice([" ", "\n", "\t  "]).join(r.choices(words, k=r.randint(0, 40)))
        yield i, r.choice([text, text, text, None]), r.choice(["en", "fr", None]), r.choice(["s1", "s2", "é", None]), "c", 1


def test_report_equals_plain_counting(spark):
    rows = [*made_up(1, 300), (1000, "...", "de", "only", "c", 1), (1001, None, "de", "other", "c", 1)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(7)
    assert sorted(map(tuple, divergence.source_divergence(frame).collect())) == plain_counts(rows)


def test_terms_need_three_documents_whatever_their_spelling(spark):
    # Made-up texts: "sol" is in three documents in three spellings, "mar" in two.
    rows = [(1, "sol mar mar", "en", "a", "", 0), (2, "Sol, mar. mar?", "en", "a", "", 0), (2, "(SOL)", "en", "b", "", 0)]
    found = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == plain_counts(rows)
    assert "mar" not in {x["item"] for x in found}


def test_merging_by_steps_equals_merging_at_once(spark):
    # Made-up documents counted in three parts, whose chunks meet in batches of two rows.
    parts = []
    for part in range(3):
        counts = divergence._ChunkCounts()
        for row, text in enumerate(["a b a", "b c", "B", "a"][part:]):
            counts.add(10 * part + row, 0, row % 2, text)
        parts += counts.batches()
    rows = pa.Table.from_batches(parts).sort_by("item").combine_chunks()
    merged = [r for b in divergence._merged(rows.to_batches(max_chunksize=2)) for r in b.to_pylist()]
    found = {r["item"]: (r["documents"], {x >> 44: x & (1 << 44) - 1 for x in r["sources"]}) for r in merged}
    assert found == {b"a": (3, {0: 3, 1: 2}), b"b": (3, {0: 2, 1: 1}), b"c": (2, {0: 1, 1: 1}), b"B": (3, {0: 2, 1: 1})}


def test_shares_are_exact_for_large_counts():
    counts, total = np.array([0, 1, 10**14, 9 * 10**15 - 1]), 9 * 10**15
    assert divergence.shares(counts, np.int64(total)).tolist() == [1 + 10**9 * (int(c) + 1) // total for c in counts]


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
