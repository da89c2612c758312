"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

from starwright.llm import conversation_repair as repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string, audit int"
LEGAL = re.compile(r"(s?(ua)+)?")


def brute_force(rows):
    """Faults and edits of one conversation by trying edits in order of cost, then of letters."""
    seen, faults = set(), []
    for role, text in rows:
        body = text.strip(repair.WHITE)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen
                      else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    heap = [(0, "", 0, ())]
    while heap:
        cost, audit, at, out = heapq.heappop(heap)
        initials = "".join(role[:1] or "-" for role, _ in out)
        if at == len(rows) and LEGAL.fullmatch(initials):
            return faults, cost, audit, out
        if not LEGAL.fullmatch(initials) and not LEGAL.fullmatch(initials + "a") and not LEGAL.fullmatch(initials + "ua"):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", at, (*out, (role, ""))))
        if at < len(rows):
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, out))
            if faults[at] in ("", "truncated"):
                extra = faults[at] == "truncated"
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, (*out, rows[at])))
                for role in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2 + extra, audit + "R", at + 1, (*out, (role, rows[at][1]))))


def test_report_matches_a_search_over_all_edits(spark):
    # Made-up chat turns, many of them deliberately faulty.
    r, rows = random.Random(4), []
    for conv in [None, *range(150)]:
        for turn in range(r.randint(1, 6)):
            row = (conv, r.choice([turn, turn + 1, None]), r.choice(["user", "assistant", "system", "user", "assistant", "tool", None]),
                   r.choice(["Hi.", "Yes!", "So\t", "why? \n", "", " ", None, "é", "A. "]), "x", 7)
            rows += [row] * r.choice([1, 1, 1, 2])
    groups = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        groups[conv].append((turn, role or "", text or ""))
    found = {x["conv_id"]: x for x in repair.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found.keys() == groups.keys()
    for conv, own in groups.items():
        own.sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1], hashlib.md5(x[2].encode()).hexdigest()))
        messages = [x[1:] for x in own]
        faults, cost, audit, out = brute_force(messages)
        turns = {t for t, *_ in own if t is not None}
        pairs = ["".join(x[0][:1] or "-" for x in pair) for pair in zip(messages, messages[1:])]
        expected = {
            "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0, "cost": cost, "audit": audit,
            "illegal": sum(p not in ("su", "ua", "au") for p in pairs),
            "repaired_sha256": hashlib.sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest(),
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")}}
        assert {k: found[conv][k] for k in expected} == expected, messages


def test_long_conversation_uses_few_stored_vectors():
    r = random.Random(1)
    codes = bytes(r.choice([4, 8, 4, 8, 5, 9, 6, 15, 0]) for _ in range(20_000))
    audit = repair.cheapest_edits(codes)
    roles, state = [], repair.START
    rows = iter(codes)
    for letter in audit:
        code = next(rows) if letter != "I" else 0
        if letter == "D":
            continue
        state = repair._NEXT[state, code // 4] if letter == "K" else repair._missing(state)
        roles.append("-sua"[state])
    assert LEGAL.fullmatch("".join(roles)) and next(rows, None) is None
    # A conversation that ends in order splits into parts whose audits join up.
    assert repair.cheapest_edits(bytes([4, 8] * 9)) == "K" * 18


def test_empty_table(spark):
    assert repair.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
