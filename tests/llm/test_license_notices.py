"""Heads of full license texts, source tags and short licenses, against a plain search.

The texts around the notices are made up for the tests."""

import re

import numpy as np
import pyarrow as pa
import pytest

from lookback.llm import licenses

AROUND = "seven patient herons watch the river until the evening bell rings and nobody says a word"
HEADS = {
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation, Inc.",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\n Copyright (C) 1989, 1991",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "Apache-2.0": "Apache License\n  Version 2.0, January 2004\n http://www.apache.org/licenses/",
    "MPL-2.0": "Mozilla Public License Version 2.0\n==================================",
    "BSD-3-Clause": "// SPDX-License-Identifier: BSD-3-Clause",
    "CC0-1.0": "# SPDX-License-Identifier: CC0-1.0",
}


@pytest.mark.parametrize("name", HEADS)
def test_heads_and_tags(name):
    text = f"{AROUND}\n{HEADS[name]}\n{AROUND}"
    found = list(licenses.NoticeFinder(licenses.NOTICES).find(pa.array([text])))
    assert [x[1] for x in found] == [name]
    assert len(AROUND) < found[0][2] < found[0][3] <= len(AROUND) + len(HEADS[name]) + 1


def test_every_wording_is_found_wherever_it_stands():
    """Each wording, whole or without its last tenth, at changing places of a long text."""
    finder = licenses.NoticeFinder(licenses.NOTICES)
    draw = np.random.default_rng(5)
    texts, wanted = [], []
    for name, wordings in licenses.NOTICES.items():
        for wording in wordings:
            words = re.sub(r"[{}]", "", wording).split()
            for kept in {len(words), len(words) - len(words) // 10 if "{" not in wording else len(words)}:
                before, behind = ([AROUND.split()[i] for i in draw.integers(0, 16, n)] for n in draw.integers(0, 900, 2))
                texts.append(" ".join(before + words[:kept] + behind))
                wanted.append((name, len(" ".join(before)), len(" ".join(before + words[:kept]))))
    found = {}
    for place, name, start, end, _ in finder.find(pa.array(texts)):
        found.setdefault(place, []).append((name, start, end))
    for i, (name, start, end) in enumerate(wanted):
        names = {x[0] for x in found.get(i, [])}
        # Both long BSD variants begin with the conditions of the shorter one.
        assert name in names or (name.startswith("BSD") and any(x.startswith("BSD") for x in names)), (name, texts[i][start:end])
        assert all(start <= a < b <= end + 1 for _, a, b in found[i]), (name, found[i])


def test_prose_holds_no_license():
    assert not list(licenses.NoticeFinder(licenses.NOTICES).find(pa.array([AROUND * 50, "", None, "public domain software"])))
