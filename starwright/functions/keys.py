"""Deterministic keys that do not depend on partitioning or row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_POSITIVE_MASK = 0x7FFFFFFFFFFFFFFF


def stable_id(*cols: Column) -> Column:
    """A positive 63-bit key hashed from the natural key ``cols``.

    Equal inputs always give the same key, on any cluster and after any retry. Keep the natural
    key beside it: at billions of distinct keys a 63-bit hash can collide.
    """
    h = F.xxhash64(*cols).bitwiseAND(F.lit(_POSITIVE_MASK))
    return F.when(h == 0, F.lit(1)).otherwise(h).cast("bigint")


def member_id(place: Column | str, *cols: Column | str) -> Column:
    """A positive 63-bit key of the row at ``place`` (0, 1, ...) among the rows that share ``cols``.

    Rows of a group get neighbouring keys, 64 to a hash, which take little room in storage and are
    cheap to count. A key stays the same as long as the row keeps its place.
    """
    place = F.col(place) if isinstance(place, str) else place
    block = F.xxhash64(*cols, F.shiftright(place, 6)).bitwiseAND(F.lit(_POSITIVE_MASK - 63))
    # The first 64 keys stay free, so that no key is 0.
    return F.when(block == 0, F.lit(64)).otherwise(block) + place.bitwiseAND(F.lit(63))


def prefixed_key(prefix: str, id_col: Column) -> Column:
    """Business key such as ``P-17``."""
    return F.concat(F.lit(prefix), id_col.cast("string"))
