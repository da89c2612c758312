"""Repair of conversation structure by the cheapest edits, with checkpointed dynamic programming.

A conversation should read as an optional system message and then pairs of a user and an assistant
message. Rows can be kept, given another role or deleted, and empty messages inserted. Least costs are
worked out from the last row to the first. Only the cost vectors at every ``sqrt(n)``-th row are stored;
the walk forward recomputes one block at a time and picks the edits. A conversation thus takes one byte a
row, its texts pass by one after the other, and a very long one never lies whole in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.storage import bound_batches, checkpointed

WHITE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
INITIALS = "sua"  # roles are told apart by their first letter; any other is 3
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
# States: nothing yet, after the system message, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {(START, 0): SYSTEM, (START, 1): USER, (SYSTEM, 1): USER, (USER, 2): ASSISTANT, (ASSISTANT, 1): USER}
# Cost of the messages still missing behind the last row.
_END = (0, 2 * COST[INSERT], COST[INSERT], 0)

PLAN_SCHEMA = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
               "cost bigint, audit string")


def _missing(state: int) -> int:
    """The state after the message that has to follow ``state``, which an insertion or a new role gives."""
    return ASSISTANT if state == USER else USER


def _row_edits(code: int, after: tuple[int, ...], state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one row in ``state``: letter, cost up to the end, state after it. ``after`` has the costs behind it."""
    yield DELETE, COST[DELETE] + after[state], state
    initial, fault = divmod(code, 4)
    if fault in (BLANK, DUPLICATE):
        return
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    if (state, initial) in _NEXT:
        then = _NEXT[state, initial]
        yield KEEP, COST[KEEP] + extra + after[then], then
    yield REROLE, COST[REROLE] + extra + after[_missing(state)], _missing(state)


def _costs(code: int, after: tuple[int, ...]) -> list[int]:
    least = [min(cost for _, cost, _ in _row_edits(code, after, state)) for state in range(4)]
    for _ in range(3):  # messages may be inserted before the row
        least = [min(own, COST[INSERT] + least[_missing(state)]) for state, own in enumerate(least)]
    return least


@lru_cache(1 << 16)
def _before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs from every state before a row, less the smallest of them; only differences decide edits."""
    least = _costs(code, after)
    return tuple(c - min(least) for c in least)


@lru_cache(1 << 16)
def _choice(code: int, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The ASCII-least letters of a cheapest way over one row, insertions before it included, and the state then."""
    least, letters = _costs(code, after), ""
    while True:
        edits = [*_row_edits(code, after, state), (INSERT, COST[INSERT] + least[_missing(state)], _missing(state))]
        letter, _, then = min(e for e in edits if e[1] == least[state])
        letters, state = letters + letter, then
        if letter != INSERT:
            return letters, state


def cheapest_edits(codes: bytes) -> str:
    """Letters of the cheapest edits of a conversation whose rows have these codes (``4 * initial + fault``)."""
    block, stored, after = isqrt(len(codes)) + 1, {}, _END
    for i in range(len(codes) - 1, -1, -1):
        if (i + 1) % block == 0 or i + 1 == len(codes):
            stored[i // block] = after
        after = _before(codes[i], after)
    letters, state = [], START
    for number in range(len(stored)):
        part = codes[number * block:(number + 1) * block]
        behind = [stored.pop(number)]
        for code in reversed(part[1:]):
            behind.append(_before(code, behind[-1]))
        for code, costs in zip(part, reversed(behind), strict=True):
            edit, state = _choice(code, costs, state)
            letters.append(edit)
    return "".join(letters) + INSERT * (_END[state] // COST[INSERT])


def _ordered(conversations: DataFrame) -> DataFrame:
    """Rows with a digest of their text, in columns that put each conversation in order."""
    text = F.coalesce("text", F.lit(""))
    return conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"),
                                F.md5(text.cast("binary")).alias("digest"))


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One plan per conversation from its rows in order, which may lie in several batches."""
    names = [part.split(" ")[0] for part in PLAN_SCHEMA.split(", ")]
    current, codes, turns, done = None, None, None, []

    def plan() -> tuple:
        faults, initials = [0] * 4, [c >> 2 for c in codes]
        for c in codes:
            faults[c & 3] += 1
        illegal = sum((a, b) not in ((0, 1), (1, 2), (2, 1)) for a, b in zip(initials, initials[1:]))
        audit = cheapest_edits(bytes(codes))
        letters = iter(audit.replace(INSERT, ""))
        cost = sum(COST[x] for x in audit) + sum(x != DELETE and c & 3 == TRUNCATED for x, c in zip(letters, codes, strict=True))
        first, last, distinct = turns
        gaps = last - first + 1 - distinct if distinct else 0
        return current, gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, cost, audit

    def batch() -> pa.RecordBatch:
        columns = zip(*done, strict=True)
        types = [pa.string() if n == "audit" else pa.int64() for n in names]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    for rows in batches:
        for conv, turn, code in zip(*(rows.column(c).to_pylist() for c in ("conv_id", "turn", "code")), strict=True):
            if codes is None or conv != current:
                if codes is not None:
                    done.append(plan())
                current, codes, turns = conv, bytearray(), (0, 0, 0)
            codes.append(code)
            if turn is not None and (not turns[2] or turn != turns[1]):
                turns = (turns[0] if turns[2] else turn, turn, turns[2] + 1)
        if done:
            yield batch()
            done.clear()
    if codes is not None:
        done.append(plan())
        yield batch()


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation in ``conversations(conv_id, turn, role, text)``.

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the first and the last; ``blank``,
    ``duplicate`` (role and text were there before) and ``truncated`` (no stop at the end), each row counted
    at its first fault; ``illegal``, the neighbours whose roles may not follow each other; ``cost``; and
    ``audit``, a letter per edit: Keep, Rerole, Delete, Insert. Of equally cheap edits it takes the least in ASCII.

    Rows follow each other by turn, nulls first; ties by role and a digest of the text, so the result never
    depends on how rows are stored. Null roles and texts count as empty. Null ids form one conversation.
    Repeated rows are duplicates. Other columns are ignored; an empty table gives an empty result.
    """
    bound_batches(conversations.sparkSession)
    last = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    initial = F.coalesce(*[F.when(F.left("role", F.lit(1)) == x, i) for i, x in enumerate(INITIALS)], F.lit(3))
    light = (_ordered(conversations)
             .select("conv_id", "turn", "role", "digest", initial.alias("initial"), last.alias("last"))
             .withColumn("copy", F.row_number().over(same))
             .withColumn("code", 4 * F.col("initial") + F.when(F.col("last") == "", BLANK).when(F.col("copy") > 1, DUPLICATE)
                         .when(~F.col("last").isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)))
    return (light.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest", "copy")
            .select("conv_id", "turn", "code").mapInArrow(_plans, PLAN_SCHEMA))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's audit, which comes before its rows."""
    audit, at, state, place = "", 0, START, 0

    def inserted(conv) -> Iterator[tuple]:
        nonlocal at, state, place
        while at < len(audit) and audit[at] == INSERT:
            state, at, place = _missing(state), at + 1, place + 1
            yield conv, place, "assistant" if state == ASSISTANT else "user", ""

    def edited(rows: pa.RecordBatch) -> Iterator[tuple]:
        nonlocal audit, at, state, place, current
        for conv, plan, role, text in zip(*(rows.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")), strict=True):
            if plan is not None:
                yield from inserted(current)
                audit, at, state, place, current = plan, 0, START, 0, conv
                continue
            yield from inserted(conv)
            edit, at = audit[at], at + 1
            if edit == DELETE:
                continue
            if edit == REROLE:
                state = _missing(state)
                role = "assistant" if state == ASSISTANT else "user"
            else:
                state = _NEXT[state, INITIALS.index(role[0])]
            place += 1
            yield conv, place, role, text

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True))
        types = (pa.int64(), pa.int64(), pa.string(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                          ["conv_id", "place", "role", "text"])

    current = None
    for rows in batches:
        out = list(edited(rows))
        if out:
            yield batch(out)
    out = list(inserted(current))
    if out:
        yield batch(out)


def repaired_messages(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The messages after the edits of ``plans``: ``conv_id, place, role, text``, with places from 1.

    A conversation's rows lie in one partition, in order, so :func:`conversation_digests` needs no exchange.
    """
    bound_batches(conversations.sparkSession)
    none = F.lit(None)
    rows = (_ordered(conversations)
            .select("conv_id", none.cast("string").alias("audit"), "turn", "role", "digest", "text"))
    heads = plans.select("conv_id", "audit", none.cast("bigint").alias("turn"), none.cast("string").alias("role"),
                         none.cast("string").alias("digest"), none.cast("string").alias("text"))
    return (rows.unionByName(heads).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "digest")
            .select("conv_id", "audit", "role", "text").mapInArrow(_edited, "conv_id bigint, place bigint, role string, text string"))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, from the result of :func:`repaired_messages`."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running, done = None, None, []
        for rows in batches:
            for conv, place, role, text in zip(*(rows.column(c).to_pylist() for c in ("conv_id", "place", "role", "text")), strict=True):
                if place == 1:
                    if running is not None:
                        done.append((current, running.hexdigest()))
                    current, running = conv, hashlib.sha256()
                running.update(f"{'' if place == 1 else chr(10)}{role}:{text}".encode("utf-8", "replace"))
            if done:
                yield _digests(done)
                done = []
        if running is not None:
            yield _digests([(current, running.hexdigest())])

    return messages.mapInArrow(digest, "conv_id bigint, sha256 string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    ids, digests = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "sha256"])


def repair_report(conversations: DataFrame) -> DataFrame:
    """The plan of every conversation with ``repaired_sha256``, the digest of its repaired messages."""
    plans = checkpointed(plan_repairs(conversations))
    digests = conversation_digests(repaired_messages(conversations, plans))
    empty = F.sha2(F.lit("").cast("binary"), 256)
    return (plans.join(digests.withColumnRenamed("conv_id", "of"), F.col("conv_id").eqNullSafe(F.col("of")), "left")
            .select(*plans.columns, F.coalesce("sha256", empty).alias("repaired_sha256")))
