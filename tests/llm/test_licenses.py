"""The licence scan names the right licence and version, and aligns as well as a plain alignment."""

from __future__ import annotations

import random

import pytest
from headline_analytics.llm.licenses import LEAST_COVERAGE, NoticeFinder, align, known_notices, license_notices

GPL = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as"
    " published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
)
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following"
    " conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the"
    " following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and"
    " the following disclaimer in the documentation and/or other materials provided with the distribution."
)
BSD_NAMES = " 3. Neither the name of Example Works nor the names of its staff may be used to endorse or promote products derived from this software without specific prior written permission."
EXPECTED = [
    (GPL.format(2), ["GPL-2.0-or-later"]),
    (GPL.format(3), ["GPL-3.0-or-later"]),
    (GPL.format(1), []),
    (GPL.format(2).replace("General", "Library General"), ["LGPL-2.0-or-later"]),
    ("Creative Commons Attribution 3.0", ["CC-BY-3.0"]),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
    ("Creative Commons Attribution-ShareAlike 2.5", ["CC-BY-SA-2.5"]),
    (BSD, ["BSD-2-Clause"]),
    (BSD + BSD_NAMES, ["BSD-3-Clause"]),
    ("GNU LESSER GENERAL PUBLIC LICENSE\n  Version 2.1, February 1999", ["LGPL-2.1-only"]),
    ("// SPDX-License-Identifier: MPL-2.0\nint main()", ["MPL-2.0"]),
    ("Licensed under the Apache License, Version 1.1.", []),
    ("Released under the Harbour License. " + "word " * 200_000 + "Released under the MIT License.", ["MIT"]),
    ("The old license was lost under the bridge in 2007.", []),
    ("", []),
    (None, []),
]


def test_licence_and_version(spark):
    rows = [(k, text, "own") for k, (text, _) in enumerate(EXPECTED)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, license string")
    found = license_notices(texts).orderBy("doc_id", "first_word").collect()
    assert [[r["license"] for r in found if r["doc_id"] == k] for k in range(len(EXPECTED))] == [names for _, names in EXPECTED]


def test_every_notice_is_found_as_its_own():
    finder = NoticeFinder(known_notices(), LEAST_COVERAGE)
    for license_id, text in known_notices():
        found = list(finder.find(f"before {text} after".encode()))
        assert [x[0] for x in found] == [license_id], text


def _common(a: list, b: list) -> int:
    """Length of a longest common subsequence, by the full table."""
    row = [0] * (len(b) + 1)
    for x in a:
        before, row = row, [0]
        for k, y in enumerate(b):
            row.append(before[k] + 1 if x == y else max(before[k + 1], row[k]))
    return row[-1]


@pytest.mark.parametrize("seed", range(20))
def test_alignment(seed):
    draw = random.Random(seed)
    template = [b"%d" % k for k in range(60)]
    text = [w for w in template if draw.random() > 0.2]
    for _ in range(8):
        text.insert(draw.randrange(len(text)), b"%d" % draw.randrange(60, 90))
    text[10], text[30] = text[30], text[10]
    text = list(dict.fromkeys(text))
    pairs = align(template, text)
    assert all(template[x] == text[y] for x, y in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:], strict=False))
    assert len(pairs) == _common(template, text)
