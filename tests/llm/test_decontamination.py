"""Leak search against a comparison of every document with every item."""

from __future__ import annotations

import random

import numpy as np

from starwright.llm import decontamination


def _plain_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[-1]))
        row = new
    return row[-1]


def test_common_subsequence():
    r = random.Random(1)
    for _ in range(200):
        a, b = (np.array(r.choices(range(6), k=r.randint(1, 70))) for _ in range(2))
        assert decontamination.common_words(a, b)[0] == _plain_common(a.tolist(), b.tolist())


def test_leaks_and_paraphrases_are_found(spark, documents, prose):
    items = {i: prose(5000 + i, 15 + i) for i in range(40)}
    docs = {i: prose(i, 30 + 7 * i % 300) for i in range(300)}
    leaked = {}
    for i in range(0, 300, 5):
        item, r = i // 5 % 40, random.Random(i)
        words = items[item].split()
        if i % 10:  # a paraphrase: every eighth word changed
            words[::8] = [f"other{r.randrange(999)}" for _ in words[::8]]
        own = docs[i].split()
        at = r.randrange(len(own))
        docs[i] = " ".join(own[:at] + words + own[at:])
        leaked[i] = item
    docs |= {900: None, 901: "", 902: prose(7, 60_000) + " " + items[3].upper()}
    leaked[902] = 3
    benchmark = spark.createDataFrame([*items.items(), (77, None), (78, "")], "item_id bigint, text string")
    found = decontamination.find_leaks(documents(docs), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == set(leaked.items())
    for r in found:
        place = docs[r["doc_id"]].lower().split()[r["first_word"]:r["last_word"] + 1]
        own = items[r["item_id"]].split()
        assert abs(_plain_common(own, place) / len(own) - r["coverage"]) < 1e-9


def test_widely_copied_items_are_found_in_every_copy(spark, documents, prose):
    # Most documents are copies of one item or hold it between other words; the others are unlike it.
    item, short = prose(1, 20), "one two three"
    rows = {i: item for i in range(60)} | {i: prose(i, 40) for i in range(100, 140)}
    rows |= {i: f"{prose(i, 9)} {prose(2, 12)} {item} {prose(3, 12)} {prose(i, 9)}" for i in range(200, 230)}
    rows |= {i: f"{short} {prose(i, 2)}" for i in range(300, 500)}
    benchmark = spark.createDataFrame([(1, item), (2, prose(2, 12)), (3, prose(3, 12)), (4, short)], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(documents(rows), benchmark).collect()}
    assert found == ({(i, 1) for i in (*range(60), *range(200, 230))} | {(i, k) for i in range(200, 230) for k in (2, 3)}
                     | {(i, 4) for i in range(300, 500)})


def test_recall_against_aligning_every_pair(spark, documents, prose):
    # Made-up passages reworded to different degrees: words changed, left out and put in.
    items, rows, expected = {i: prose(5000 + i, 12 + i % 30) for i in range(60)}, {}, set()
    for i in range(400):
        r, k = random.Random(i), i % 60
        words = [w for w in items[k].split() if r.random() > i % 5 / 20]
        words = [x for w in words for x in ([w, f"new{r.randrange(999)}"] if r.random() < i % 4 / 15 else [w])]
        rows[i] = f"{prose(i, r.randrange(60))} {' '.join(words)} {prose(i + 999, r.randrange(60))}"
        own = items[k].split()
        if _plain_common(own, rows[i].split()) >= decontamination.COVERAGE * len(own):
            expected.add((i, k))
    benchmark = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(documents(rows), benchmark).collect()}
    assert len(expected) > 200 and len(found & expected) >= 0.98 * len(expected)


def test_all_documents_shape_the_latent_space(spark, documents, prose, monkeypatch):
    monkeypatch.setattr(decontamination, "RANK", 4)  # fewer directions than the items need
    # Twice the same documents double the whole matrix, so its directions stay.
    docs = [(i, prose((i & -i).bit_length(), 12)) for i in range(1, 6000)]
    benchmark = spark.createDataFrame([(i, prose(i, 12)) for i in range(1, 14)], "item_id bigint, text string")
    one, two = (decontamination.fit_index(documents(rows), benchmark).to_latent for rows in (docs, docs + docs))
    assert np.allclose(one @ one.T, two @ two.T, atol=1e-2)


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id bigint, text string")
    some = spark.createDataFrame([(1, "a b c")], "item_id bigint, text string")
    assert decontamination.find_leaks(documents({1: "a b c"}), none).count() == 0
    assert decontamination.find_leaks(documents([]), some).count() == 0
    assert decontamination.find_leaks(documents({1: "a b c"}), some).count() == 1
