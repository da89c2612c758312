"""Text comparison with the warehouse's semantics.

Names, cities and categories compare ignoring case and trailing spaces but not accents, and a
letter written with a combining accent equals its precomposed form. Spark's ICU collations give
exactly that: ``UNICODE_CI`` for substring rules, ``UNICODE_CI_RTRIM`` for equality, grouping and
joins. The original value is never rewritten; only comparisons use the collation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUBSTRING_COLLATION = "UNICODE_CI"
EQUALITY_COLLATION = "UNICODE_CI_RTRIM"

# Spanish letters written with a combining accent, and as one character.
COMPOSED = {"a\u0301": "á", "e\u0301": "é", "i\u0301": "í", "o\u0301": "ó", "u\u0301": "ú",
            "u\u0308": "ü", "n\u0303": "ñ"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci(c: Column | str) -> Column:
    """The value under a case-insensitive, accent-sensitive collation, for ``contains`` rules."""
    return F.collate(_col(c), SUBSTRING_COLLATION)


def fold(c: Column | str) -> Column:
    """The value under the equality collation: usable as a join or grouping key."""
    return F.collate(_col(c), EQUALITY_COLLATION)


def ci_equal(c: Column | str, value: str) -> Column:
    """``c`` equals ``value`` ignoring case and trailing spaces."""
    return fold(c) == F.lit(value)


def strip_chars(c: Column | str, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``; other characters stay."""
    return F.translate(_col(c), chars, "")


def comparison_key(c: Column | str) -> Column:
    """Plain text that is the same for all spellings equal under ``fold``, for hashed keys.

    Lower case without trailing spaces, with the combining accents of Spanish joined to their letter.
    """
    key = F.lower(F.rtrim(_col(c)))
    for letter, composed in COMPOSED.items():
        key = F.replace(key, F.lit(letter), F.lit(composed))
    return key
