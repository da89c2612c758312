"""The whole pipeline over a small made-up corpus, with one case for every stage."""

from __future__ import annotations

import corpus_pipeline


def test_every_stage_takes_effect(spark, documents, prose, scratch_dir):
    insults = ["nitwit", "blockhead"]  # made-up labels mark texts with these words
    docs = {i: prose(i, 120) for i in range(200)}
    for i in range(0, 200, 4):
        docs[i] += " " + " ".join(insults)
    docs[301] = docs[1] + " and more"  # near copy
    docs[302] = prose(302, 300) + docs[3][:200]  # repeats a passage
    item = prose(777, 30)
    docs[303] = prose(303, 80) + " " + item
    docs |= {304: None, 305: ""}
    documents(docs).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id bigint, toxic int") \
        .write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    kept, frame = {}, spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        frame = stage(spark, frame, scratch_dir)
        frame.write.parquet(f"{scratch_dir}/{name}")
        frame = spark.read.parquet(f"{scratch_dir}/{name}")
        kept[name] = {r["doc_id"]: r.asDict() for r in frame.collect()}
    clean = {i for i in docs if i >= 200 or i % 4}
    assert set(kept["toxicity"]) == clean
    assert set(kept["near_duplicates"]) == clean - {301, 305}  # an empty text is a copy of a missing one
    passages = kept["repeated_passages"]
    assert set(passages) == clean - {301, 305} and passages[302]["text"] == docs[302][:-200]
    assert passages[302]["n_chars"] == len(docs[302]) - 200 and passages[5]["text"] == docs[5]
    assert set(kept["benchmark_leaks"]) == set(kept["packing"]) == clean - {301, 303, 305}
    assert corpus_pipeline.run(spark, scratch_dir).count() == frame.count()
