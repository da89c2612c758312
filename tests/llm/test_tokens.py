"""Token files, packing, shards and rollups over a few odd documents."""

from __future__ import annotations

import random
import zlib
from array import array
from collections import Counter

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starwright.llm import packing, sharding, token_files, token_rollup
from starwright.llm.tokens import TokenEncoder, tokenizer_path

ROWS = [(3, "two  spaces and\n lines"), (4, "see <|endoftext|> here"), (1, None), (2, ""), (7, "é word " * 3000), (9, "plain text"), (9, "plain text")]


def test_round_trips(spark, documents, scratch_dir):
    path, docs = tokenizer_path(), documents(ROWS)
    plain = Tokenizer.from_file(path)
    whole = {i: array("I", plain.encode(t or "", add_special_tokens=False).ids).tobytes() for i, t in ROWS}
    everything = sum(len(whole[i]) // 4 + 1 for i, _ in ROWS)
    token_files.write_token_files(docs, f"{scratch_dir}/ids", path, end_id=0)
    start = 0
    for r in sorted(token_files.read_token_files(spark, f"{scratch_dir}/ids").collect(), key=lambda r: r["start"]):
        raw = whole[r["doc_id"]] + bytes(4)
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(raw) // 4, zlib.crc32(raw))
        start += r["n_tokens"]
    assert start == everything
    used = {}
    for r in packing.pack_documents(docs, path, end_id=1).collect():
        raw = (whole[r["doc_id"]] + b"\1\0\0\0")[4 * r["start"]:4 * (r["start"] + r["length"])]
        assert zlib.crc32(raw) == r["ids_crc32"]
        used.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in used.values():
        ends = [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert sum(n for places in used.values() for _, n in places) == everything
    assert sorted(used) == list(range(len(used))) and len(used) <= 1 - (-everything // 2048)


def test_words_give_the_ids_of_whole_texts():
    # Made-up texts with every kind of white space, as scraped pages have them.
    r, spaces = random.Random(5), [chr(c) for c in range(0x3001) if chr(c).isspace()]
    texts = ["x \u00a0 \u00a0 y", "a \u00a0 b \u00a0\u00a0 c", " lead", "trail ", "one\u00a0 two", "it 's 'll\n\n so"]
    texts += ["".join(r.choice([" ", " ", "\u00a0", "a", "7", "!", "\u00e9", "'s", r.choice(spaces)]) for _ in range(r.randrange(30)))
              for _ in range(3000)]
    own = TokenEncoder(tokenizer_path())
    assert list(own.encode(texts)) == own._library(texts)


def test_shards_equal_plain_cuts(documents):
    texts = [(i, "é" * (i * 7 % 40)) for i in range(400)] + [(5, None), (5, "x"), (None, "no id")]
    total, before, expected, slots = sum(len((t or "").encode()) + 16 for _, t in texts), 0, [], Counter()
    sized = [(i is not None, i or 0, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t in texts]
    for has_id, i, size, checksum in sorted(sized):
        shard = (2 * before + size) * 8 // (2 * total)
        expected.append((i if has_id else None, size, checksum, shard, slots[shard]))
        slots[shard] += 1
        before += size
    rows = sharding.shard_by_bytes(documents(texts), 8).select("doc_id", "size", "text_crc32", "shard", "slot").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(expected, key=repr)
    assert sharding.shard_by_bytes(documents([]), 8).count() == 0


def test_last_document_of_a_large_table_is_in_the_last_shard(spark):
    for total, size in ((700_000_000, 16), (100 * 10**12, 5000), (10**17, 17)):
        row = spark.range(1).select(sharding.shard_of(F.lit(total - size), F.lit(size), F.lit(total), 40).alias("last"),
                                    sharding.shard_of(F.lit(0), F.lit(size), F.lit(total), 40).alias("first")).first()
        assert tuple(row) == (39, 0)


def test_rollups(spark, documents, scratch_dir):
    token_rollup.open_state(spark, scratch_dir)
    counts = token_rollup.count_tokens(documents(ROWS), tokenizer_path())
    added = counts.withColumn("sign", F.lit(1))
    assert token_rollup.commit_batch(spark, scratch_dir, "a", added)
    assert not token_rollup.commit_batch(spark, scratch_dir, "a", added)
    token_rollup.commit_batch(spark, scratch_dir, "b", token_rollup.changes_between(counts, counts.filter("doc_id <> 7")))
    total = token_rollup.token_totals(spark, scratch_dir).first()
    assert (total["documents"], total["tokens"]) == tuple(counts.filter("doc_id <> 7").agg(F.count("*"), F.sum("tokens")).first())
