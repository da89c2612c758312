"""License notices planted in made-up prose."""

from __future__ import annotations

import random

import numpy as np

from starwright.llm import license_scan
from starwright.llm.words import word_hashes


def test_notices_are_found_with_their_places(documents, prose):
    docs, expected = {i: prose(i, 20 + i) for i in range(100)}, set()
    for i, (name, notice) in enumerate(license_scan.NOTICES.items()):
        docs[i] += "\n" + notice.upper()
        expected.add((i, name))
    docs[50] = "Released under the MIT License. " + docs[50] + " Released under the very MIT License."
    docs[51] = "released under a license"
    docs |= {900: None, 901: "", 902: prose(1, 50_000) + " Licensed under CC BY-NC 4.0."}
    rows = license_scan.scan_licenses(documents(docs)).collect()
    found = {(r["doc_id"], r["license"]) for r in rows}
    assert expected | {(50, "MIT"), (902, "CC-BY-NC-4.0")} == found
    mit = sorted((r["first_word"], r["last_word"], r["matched"]) for r in rows if r["doc_id"] == 50)
    assert mit[0] == (0, 4, "released under the mit license") and len(mit) == 2
    assert mit[1][2] == "released under the very mit license"


def test_empty_tables(documents):
    assert license_scan.scan_licenses(documents([])).count() == 0
    assert license_scan.scan_licenses(documents({1: "a b c"}), {}).count() == 0
    assert license_scan.scan_licenses(documents({1: "a b c d e f"}), {"short": "a b c d e f"}).count() == 1


def test_versions_and_variants_keep_their_names(documents):
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
              "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
              "option) any later version.")
    bsd = ("Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
           "disclaimer in the documentation and/or other materials provided with the distribution. {}THIS SOFTWARE IS PROVIDED BY")
    named = {
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0-only",
        "This work is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1-only",
        "Licensed under the GNU General Public License, version 3 or later.": "GPL-3.0-or-later",
        "Released under GPLv2+": "GPL-2.0-or-later",
        "This program is free software: you can redistribute it": "GPL, LGPL or AGPL",
        header.format("", 3): "GPL-3.0-or-later", header.format("", 2): "GPL-2.0-or-later",
        header.format("Affero ", 3): "AGPL-3.0-or-later", header.format("Lesser ", 3): "LGPL-3.0-or-later",
        "Licensed under the BSD 2-Clause License.": "BSD-2-Clause",
        "Redistribution and use in source and binary forms": "BSD",
        bsd.format(""): "BSD-2-Clause text",
        bsd.format("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                   "products derived from this software without specific prior written permission. "): "BSD-3-Clause text",
        "Licensed under CC BY-ND 4.0.": "CC-BY-ND-4.0", "Licensed under CC BY 3.0.": "CC-BY-3.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": "ISC",
        "SPDX-License-Identifier: EPL-2.0": "EPL-2.0",
        "Licensed under CC BY 9.0.": None,
    }
    rows = license_scan.scan_licenses(documents(enumerate(named))).collect()
    assert sorted((r["doc_id"], r["license"]) for r in rows) == [(i, name) for i, name in enumerate(named.values()) if name]


def test_every_place_with_enough_words_is_found(documents):
    notice = "Released under the MIT License."
    texts = {1: "Released under an MIT License", 2: f"{notice} {notice}", 3: "released x under y the z mit w license"}
    rows = license_scan.scan_licenses(documents(texts)).collect()
    assert sorted((r["doc_id"], r["license"], r["first_word"], r["last_word"]) for r in rows) == [
        (1, "MIT", 0, 4), (2, "MIT", 0, 4), (2, "MIT", 5, 9), (3, "MIT", 0, 8)]
    few = {"made up": "alpha beta gamma delta epsilon zeta eta theta iota kappa"}
    found = license_scan.scan_licenses(documents({1: "alpha beta gamma x delta epsilon zeta x eta theta"}), few).collect()
    assert [(r["license"], r["coverage"]) for r in found] == [("made up", 0.8)]


def test_alignment_stays_in_the_band():
    assert license_scan.reach([1, 2, 3], [1, 9, 2, 3, 3], 8) == (3, 4)
    assert license_scan.reach([1, 2, 3], [9, 9, 9, 1, 2, 3], 2) == (0, 0)
    assert license_scan.reach([1] * 20, [1], 8) == (1, 1)
    assert license_scan.reach([1], [], 8) == license_scan.reach([], [1], 8) == (0, 0)


def aligned_everywhere(words, t):
    """Most words of a wording that match around any word that it shares with the text."""
    best = 0
    for at, word in enumerate(words):
        for offset in (i for i, own in enumerate(t.words) if own == word):
            left, back = license_scan.reach(t.words[:offset][::-1], words[:at][::-1], t.band)
            right, ahead = license_scan.reach(t.words[offset + 1:], words[at + 1:], t.band)
            if all(license_scan.holds(words[at - back:at + ahead + 1], run) for run in t.runs):
                best = max(best, left + 1 + right)
    return best


def test_finds_what_aligning_every_template_with_every_text_finds(documents, prose):
    draw, texts = random.Random(5), {}
    for i in range(150):  # made-up damage to the notices: words lost, replaced and added
        words = draw.choice(list(license_scan.NOTICES.values())).split("|")[0].replace("[", "").replace("]", "").split()
        for _ in range(draw.randrange(1 + len(words) // 3)):
            at = draw.randrange(len(words))
            words[at:at + draw.randrange(2)] = draw.choice([[], ["extra"]])
            words = words or ["extra"]
        texts[i] = f"{prose(i, 8)} {' '.join(words)} {prose(i + 500, 8)}"
    wordings, _ = license_scan.indexed(license_scan.NOTICES, license_scan.COVERAGE)
    expected = set()
    for i, text in texts.items():
        counts = [aligned_everywhere(word_hashes([text])[0].tolist(), t) for t in wordings]
        if any(n >= t.needed for n, t in zip(counts, wordings, strict=True)):
            expected.add(i)
    found = {r["doc_id"] for r in license_scan.scan_licenses(documents(texts), license_scan.NOTICES).collect()}
    assert found == expected and 30 < len(found) < 150


def test_every_shared_run_leaves_a_fingerprint():
    draw = np.random.default_rng(3)
    for run in range(1, 9):
        size, window = license_scan.lengths(run)
        for _ in range(50):
            shared = draw.integers(0, 5, run).tolist()
            kept = []
            for _ in range(2):
                words = np.array([*draw.integers(9, 99, 6), *shared, *draw.integers(9, 99, 6)], dtype=np.uint64)
                prints = license_scan.shingles(words, size)
                kept.append({(int(prints[i]), int(i)) for i in license_scan.winnowed(prints, window)})
            assert any(6 <= i <= 6 + run - size for _, i in kept[0] & kept[1])
