"""Rule chains expressed as one ``CASE WHEN`` each, so they fuse into a single projection."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starwright.functions.text import ci, ci_equal


def first_match(
    c: Column,
    rules: Sequence[tuple[Sequence[str], str]],
    equal_rules: Sequence[tuple[int, str, str]] = (),
) -> Column:
    """Replace ``c`` by the target of the first rule whose pattern it contains.

    ``rules`` is an ordered list of (substrings, target). Substrings match ignoring case but not
    accents. ``equal_rules`` are (position, value, target): a whole-value match ignoring case and
    trailing spaces, tried at ``position`` in the chain. Without a match the value is unchanged,
    and NULL stays NULL.
    """
    branches: list[tuple[Column, str]] = []
    for pats, target in rules:
        cond = None
        for p in pats:
            one = F.contains(ci(c), F.lit(p))
            cond = one if cond is None else (cond | one)
        branches.append((cond, target))
    for pos, value, target in sorted(equal_rules, key=lambda r: r[0]):
        branches.insert(pos, (ci_equal(c, value), target))
    out = None
    for cond, target in branches:
        out = F.when(cond, F.lit(target)) if out is None else out.when(cond, F.lit(target))
    return c if out is None else out.otherwise(c)


def map_values(c: Column, mapping: Iterable[tuple[Iterable[str], object]], default: object) -> Column:
    """Map whole values, compared ignoring case and trailing spaces, to targets; else ``default``.

    NULL gets the default as well.
    """
    out = None
    for values, target in mapping:
        cond = None
        for v in values:
            one = ci_equal(c, v)
            cond = one if cond is None else (cond | one)
        out = F.when(cond, F.lit(target)) if out is None else out.when(cond, F.lit(target))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def replace_outliers(c: Column, rules: Sequence[tuple[Column, object]]) -> Column:
    """Replace values by a constant when a rule's condition holds; first rule wins.

    Outliers are replaced, not clamped, and the bounds are strict.
    """
    out = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        out = F.when(cond, v) if out is None else out.when(cond, v)
    return c if out is None else out.otherwise(c)
