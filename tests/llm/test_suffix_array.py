"""Suffix arrays against plain sorting."""

from __future__ import annotations

import random

import numpy as np

from starwright.llm.suffix_array import repeats_previous, suffix_array


def test_same_as_sorting():
    r = random.Random(5)
    cases = [b"", b"a", b"aa", b"ab", b"ba", b"mississippi", b"a" * 300, b"ab" * 200, bytes(range(256)), b"\xff\x00\x01"]
    for _ in range(1500):
        letters = r.choice([b"ab", b"abc", bytes(range(256)), b"\x00\xff"])
        text = bytes(r.choices(letters, k=r.randrange(1, 60)))
        cases.append(text * r.randrange(1, 4) + bytes(r.choices(letters, k=r.randrange(9))))
    for text in cases:
        data = np.frombuffer(text, dtype=np.uint8)
        got = suffix_array(data)
        expected = sorted(range(len(text)), key=lambda i: text[i:])
        assert got.tolist() == expected, text
        if text:
            for length in (1, 5, 20):
                same = repeats_previous(data, got, length)
                for a, b in zip(expected, expected[1:]):
                    assert same[b] == (len(text[a:a + length]) == length and text[a:a + length] == text[b:b + length])
