"""How the vocabularies of sources differ, from counts of white-space chunks.

Texts hold few different chunks (words with their punctuation) and repeat them often. So chunks are counted
first and brought together, each different chunk is split into terms once, and its terms take over its counts.

Counts travel as one row per chunk or term and language. Such a row also tells whether at least three
documents have it, and names them if there are fewer. Rows can thus be merged without document lists.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from heapq import nsmallest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.storage import bound_batches, checkpointed, shared_folder

# A term is a run of letters: ASCII letters and every character beyond ASCII, here in UTF-8.
TERM = re.compile(rb"[a-z\x80-\xff]+")
LEAST_DOCUMENTS = 3
MOST_TERMS = 200  # terms reported per source
SCALE = 1_000_000_000
# A task hands on its counts when it has so many different chunks, which bounds its memory.
CHUNKS_HELD = 500_000
TERMS_PER_STEP = 4096
# Candidates held per source before they are cut to the best.
TERMS_HELD = 20 * MOST_TERMS
# A source's number and its occurrences in one whole number.
_COUNT_BITS = 44
_COUNT = (1 << _COUNT_BITS) - 1

# ``documents`` is at most 3; below that, ``low`` and ``high`` are the rows of the documents.
_COUNTS = pa.schema([("item", pa.binary()), ("lang", pa.int32()), ("documents", pa.int32()), ("low", pa.int64()),
                     ("high", pa.int64()), ("sources", pa.list_(pa.int64()))])
_COUNTS_SQL = "item binary, lang int, documents int, low bigint, high bigint, sources array<bigint>"


class _ChunkCounts:
    """Chunks of many documents: occurrences per source, documents per language."""

    def __init__(self):
        self.occurrences: dict[int, dict[int, Counter]] = defaultdict(lambda: defaultdict(Counter))
        self.documents: dict[int, Counter] = defaultdict(Counter)
        self.last: dict[int, dict] = defaultdict(dict)
        self.earlier: dict[int, dict] = defaultdict(dict)

    def add(self, row: int, lang: int, source: int, text: str) -> None:
        chunks = text.encode("utf-8", "replace").split()  # at ASCII white space, which no term contains
        self.occurrences[lang][source].update(chunks)
        own, last = set(chunks), self.last[lang]
        self.documents[lang].update(own)
        again = own & last.keys()
        self.earlier[lang].update(zip(again, map(last.__getitem__, again)))
        last.update(dict.fromkeys(own, row))

    def held(self) -> int:
        return sum(map(len, self.last.values()))

    def batches(self) -> Iterator[pa.RecordBatch]:
        for lang, documents in self.documents.items():
            last, earlier, chunks = self.last[lang], self.earlier[lang], list(documents)
            number = dict(zip(chunks, range(len(chunks))))
            owner, packed = [], []
            for source, counts in self.occurrences[lang].items():
                owner.append(np.fromiter(map(number.__getitem__, counts), np.int64, len(counts)))
                packed.append(np.fromiter(counts.values(), np.int64, len(counts)) + (source << _COUNT_BITS))
            n = np.fromiter(documents.values(), np.int64, len(chunks))
            one = np.fromiter(map(last.__getitem__, chunks), np.int64, len(chunks))
            other = np.fromiter((earlier.get(c, last[c]) for c in chunks), np.int64, len(chunks))
            owner, packed = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (owner, packed))
            order = np.argsort(owner, kind="stable")
            rows = _counts(pa.array(chunks, pa.binary()), np.full(len(n), lang), n, np.minimum(one, other),
                           np.maximum(one, other), np.bincount(owner, minlength=len(n)), packed[order])
            for start in range(0, len(n), 50_000):
                yield rows.slice(start, 50_000)


def _counts(items: pa.Array, lang, documents, low, high, sizes, packed) -> pa.RecordBatch:
    """Rows whose lists of sources have ``sizes`` entries of ``packed`` each."""
    enough = documents >= LEAST_DOCUMENTS
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), pa.array(packed))
    return pa.RecordBatch.from_arrays(
        [items, pa.array(lang.astype(np.int32)), pa.array(np.minimum(documents, LEAST_DOCUMENTS).astype(np.int32)),
         pa.array(np.where(enough, 0, low)), pa.array(np.where(enough, 0, high)), lists], schema=_COUNTS)


def _lists(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Sizes and joined entries of the lists of sources."""
    lists = rows.column("sources")
    return pc.list_value_length(lists).to_numpy(zero_copy_only=False), lists.flatten().to_numpy()


def _merge(rows: pa.RecordBatch) -> pa.RecordBatch:
    """One row for neighbours with equal item and language."""
    items, lang = rows.column("item"), rows.column("lang").to_numpy()
    opens = np.concatenate(([True], pc.not_equal(items[1:], items[:-1]).to_numpy(zero_copy_only=False) | (np.diff(lang) != 0)))
    first, group = np.flatnonzero(opens), np.cumsum(opens) - 1
    documents, low, high = (rows.column(c).to_numpy() for c in ("documents", "low", "high"))
    few = documents < LEAST_DOCUMENTS
    least = np.minimum.reduceat(np.where(few, low, np.iinfo(np.int64).max), first)
    most = np.maximum.reduceat(np.where(few, high, -1), first)
    # A document between the first and the last is a third one.
    third = few & ((low > least[group]) & (low < most[group]) | (high > least[group]) & (high < most[group]))
    enough = np.logical_or.reduceat(~few | third, first)
    sizes, packed = _lists(rows)
    owner, source = np.repeat(group, sizes), packed >> _COUNT_BITS
    order = np.lexsort((source, owner))
    owner, source, n = owner[order], source[order], (packed & _COUNT)[order]
    starts = np.flatnonzero(np.concatenate(([True], (np.diff(owner) != 0) | (np.diff(source) != 0))))
    return _counts(items.take(pa.array(first)), lang[first], np.where(enough, LEAST_DOCUMENTS, 1 + (least < most)), least, most,
                   np.bincount(owner[starts], minlength=len(first)), (source[starts] << _COUNT_BITS) + np.add.reduceat(n, starts))


def _merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merged rows of sorted batches. Only the last item stays open, as one row however many it has."""
    held = None
    for rows in batches:
        if rows.num_rows:
            rows = _merge(pa.concat_batches([held, rows]) if held is not None else rows)
            yield rows.slice(0, rows.num_rows - 1)
            held = rows.slice(rows.num_rows - 1)
    if held is not None:
        yield held


def _split_into_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The terms of every chunk with the chunk's counts; a chunk's languages are neighbours, so it is split once."""
    last, found = None, Counter()
    for rows in _merged(batches):
        terms, times, source_row = [], [], []
        for i, chunk in enumerate(rows.column("item").to_pylist()):
            if chunk != last:
                last, found = chunk, Counter(TERM.findall(chunk.lower()))
            terms += found
            times += found.values()
            source_row += [i] * len(found)
        taken = rows.take(pa.array(source_row, pa.int64()))
        sizes, packed = _lists(taken)
        each = np.repeat(np.array(times, np.int64), sizes)
        sources = (packed >> _COUNT_BITS << _COUNT_BITS) + (packed & _COUNT) * each
        yield _counts(pa.array(terms, pa.binary()), *(taken.column(c).to_numpy() for c in ("lang", "documents", "low", "high")),
                      sizes, sources)


def _known_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _merged(batches):
        yield rows.filter(pc.equal(rows.column("documents"), LEAST_DOCUMENTS))


def term_counts(docs: DataFrame, groups: dict[tuple[str, str], tuple[int, int]]) -> DataFrame:
    """Terms that at least three of ``docs(row, lang, source, text)`` of a language have, with counts per source.

    ``groups`` numbers languages and sources. Returns ``lang, term, sources``; the entries of ``sources`` are
    made of a source's number and its count. Two exchanges bring together the rows of a chunk and of a term.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _ChunkCounts()
        for rows in batches:
            for row, lang, source, text in zip(*(rows.column(c).to_pylist() for c in range(4)), strict=True):
                counts.add(row, *groups[lang, source], text)
                if counts.held() >= CHUNKS_HELD:
                    yield from counts.batches()
                    counts = _ChunkCounts()
        yield from counts.batches()

    def together(rows: DataFrame) -> DataFrame:
        return rows.repartition("item").sortWithinPartitions("item", "lang")

    terms = together(docs.mapInArrow(count, _COUNTS_SQL)).mapInArrow(_split_into_terms, _COUNTS_SQL)
    return together(terms).mapInArrow(_known_terms, _COUNTS_SQL).select("lang", F.col("item").cast("string").alias("term"), "sources")


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(SCALE * (counts + 1) / total)``, by long division in steps that don't overflow."""
    rest, found = counts + 1, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        found, rest = found * 1000 + rest // total, rest % total
    return 1 + found


def _divergences(totals: dict[int, np.ndarray], lang_totals: dict[int, int]):
    """Per task, for each language the divergence between all pairs of sources, and each source's best terms.

    ``totals`` and ``lang_totals`` have the denominators of the sources and of the languages.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(t), len(t)), np.int64) for lang, t in totals.items()}
        best: dict[tuple[int, int], list] = defaultdict(list)
        for rows in batches:
            for lang in np.unique(rows.column("lang").to_numpy()).tolist():
                own = rows.filter(pc.equal(rows.column("lang"), lang))
                for start in range(0, own.num_rows, TERMS_PER_STEP):
                    add(own.slice(start, TERMS_PER_STEP), lang, sums[lang], best)
        for lang, total in sums.items():
            i, j = np.nonzero(total)
            yield found_rows(lang, i, j, [None] * len(i), total[i, j])
        for (lang, i), found in best.items():
            if not found:
                continue
            values, terms = zip(*nsmallest(MOST_TERMS, found), strict=True)
            yield found_rows(lang, np.full(len(terms), i), np.full(len(terms), -1), terms, -np.array(values))

    def found_rows(lang: int, i, j, terms, values) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(i), lang, np.int32)), pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)),
             pa.array(terms, pa.binary()), pa.array(values)], ["lang", "i", "j", "term", "value"])

    def add(rows: pa.RecordBatch, lang: int, sums: np.ndarray, best: dict) -> None:
        sizes, packed = _lists(rows)
        counts = np.zeros((len(sums), rows.num_rows), np.int64)
        counts[packed >> _COUNT_BITS, np.repeat(np.arange(rows.num_rows), sizes)] = packed & _COUNT
        total = totals[lang][:, None]
        share = shares(counts, total)
        for i, own in enumerate(share):
            away = own - share
            sums[i] += (away * away // share).sum(axis=1)
        terms = rows.column("term").to_pylist()
        whole = shares(counts.sum(axis=0), np.int64(lang_totals[lang]))
        for i, own in enumerate(share):
            at = np.flatnonzero((counts[i] > 0) & (own > whole))
            away = own[at] - whole[at]
            found = best[lang, i]
            found += zip((-(away * away // whole[at])).tolist(), map(terms.__getitem__, at.tolist()))
            if len(found) > TERMS_HELD:
                found[:] = nsmallest(MOST_TERMS, found)

    return compare


def source_divergence(docs: DataFrame) -> DataFrame:
    """Compare the sources of ``docs(text, lang, source)`` within each language.

    A language keeps the terms that at least three of its documents have. A source or language gives a term
    that occurs ``n`` times in it the share ``p = 1 + floor(10**9 (n + 1) / (N + V))``, with ``N`` occurrences of
    the ``V`` kept terms. Shares ``p`` and ``q`` diverge by ``floor((p - q)**2 / q)``. Returns
    ``lang, source, part, item, value, rank``: part ``pair`` has every other source with the divergence summed
    over all terms, part ``term`` the 200 terms by which a source stands out most from its language.

    Null texts, languages and sources count as empty. Every row is a document, repeated rows and ids too. Other
    columns are ignored, and an empty table gives an empty result. The driver holds one row per language and
    source, of which the result has the square.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    texts = docs.select(F.monotonically_increasing_id().alias("row"),
                        *[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    names: dict[str, list[str]] = {}
    for r in texts.select("lang", "source").distinct().orderBy("lang", "source").collect():
        names.setdefault(r["lang"], []).append(r["source"])
    groups = {(lang, source): (i, j) for i, lang in enumerate(names) for j, source in enumerate(names[lang])}
    folder = shared_folder(spark, "term-counts")
    term_counts(texts, groups).write.parquet(folder)
    counts = spark.read.schema("lang int, term string, sources array<bigint>").parquet(folder)

    kept = {r["lang"]: r["count"] for r in counts.groupBy("lang").count().collect()}
    entry = F.col("entry")
    occurrences = (counts.select("lang", F.explode("sources").alias("entry"))
                   .groupBy("lang", F.shiftright(entry, _COUNT_BITS).alias("source"))
                   .agg(F.sum(entry.bitwiseAND(F.lit(_COUNT))).alias("n")).collect())
    totals = {i: np.full(len(names[lang]), kept[i], np.int64) for i, lang in enumerate(names) if i in kept}
    for r in occurrences:
        totals[r["lang"]][r["source"]] += r["n"]
    # The number of terms counts once in a language's denominator, not once per source.
    lang_totals = {i: int(t.sum()) - (len(t) - 1) * kept[i] for i, t in totals.items()}
    found = checkpointed(counts.select("lang", F.col("term").cast("binary").alias("term"), "sources").mapInArrow(
        _divergences(totals, lang_totals), "lang int, i int, j int, term binary, value bigint"))

    known = F.broadcast(spark.createDataFrame(  # as many rows as languages and sources
        [(lang, source, *key) for (lang, source), key in groups.items()], "lang_name string, source string, lang int, i int"))
    others = known.select("lang", F.col("i").alias("j"), F.col("source").alias("item"))
    sums = found.filter("j >= 0").groupBy("lang", "i", "j").agg(F.sum("value").alias("value"))
    pairs = (known.join(others, "lang").filter("i <> j").join(sums, ["lang", "i", "j"], "left")
             .select("lang_name", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))
    terms = (found.filter("j < 0").join(known, ["lang", "i"])
             .select("lang_name", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value"))
    best = Window.partitionBy("lang_name", "source", "part").orderBy(F.desc("value"), "item")
    return (pairs.unionByName(terms).withColumn("rank", F.row_number().over(best))
            .filter((F.col("part") == "pair") | (F.col("rank") <= MOST_TERMS)).withColumnRenamed("lang_name", "lang"))
