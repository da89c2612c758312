"""Toxicity model: accuracy on held-out texts, changed spellings and odd tables."""

from __future__ import annotations

import random

import numpy as np

from starwright.llm import toxicity

# Mild made-up insults; the other words are random letters.
INSULTS = ["blockhead", "nitwit", "numbskull", "dunderhead"]


def _texts(prose, seeds):
    texts, labels = [], []
    for seed in seeds:
        words, r = prose(seed, 60).split(), random.Random(seed)
        if seed % 3 == 0:
            for insult in r.sample(INSULTS, 2):
                words.insert(r.randrange(60), insult)
        texts.append(" ".join(words))
        labels.append(seed % 3 == 0)
    return texts, np.array(labels)


def test_held_out_texts_and_changed_spellings(prose):
    model = toxicity.fit_texts(*_texts(prose, range(600)))
    texts, labels = _texts(prose, range(1000, 1400))
    assert ((model.scores(texts) >= toxicity.THRESHOLD) == labels).mean() > 0.98
    plain, dotted, doubled, fine = model.scores(
        ["such a numbskull", "such a n.u.m.b.s.k.u.l.l", "such a numbbskull", "such a number"])
    assert plain >= toxicity.THRESHOLD and dotted == plain and doubled > 20 * fine


def test_labels_are_learned_from_tables(spark, documents, prose):
    texts, labels = _texts(prose, range(300))
    docs = documents([*enumerate(texts), (900, None), (901, ""), (None, texts[0]), (902, texts[3] * 2000), (1, texts[1])])
    known = spark.createDataFrame([(i, int(x)) for i, x in enumerate(labels)] + [(900, None), (None, 1)],
                                  "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(docs, known)
    rows = docs.select("doc_id", model.score("text").alias("score")).collect()
    assert len(rows) == 305 and all(0 <= r["score"] <= 1 for r in rows)
    found = {r["doc_id"]: r["score"] >= toxicity.THRESHOLD for r in rows}
    assert found[902] and not found[900] and not found[901]
    unlabelled = toxicity.fit_toxicity(docs, known.limit(0))
    assert documents([]).select(unlabelled.score("text")).count() == 0
    assert docs.select(unlabelled.score("text")).distinct().count() == 1


def test_a_fit_gives_its_memory_back(spark, documents, prose, monkeypatch):
    freed = []
    monkeypatch.setattr(toxicity, "give_back", lambda: freed.append(True))
    texts, labels = _texts(prose, range(60))
    known = spark.createDataFrame([(i, int(x)) for i, x in enumerate(labels)], "doc_id bigint, toxic int")
    toxicity.fit_toxicity(documents([*enumerate(texts)]), known)
    assert freed == [True]
