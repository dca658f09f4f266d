"""License notices in texts, found by MinHash over overlapping windows.

A notice of t shingles, with s the largest power of two up to t, lies within one of the
windows of 3s shingles that start every s shingles.  Window and notice then share at
least a quarter of their shingles, even if a quarter of the notice is missing, so one of
32 minima is equal with a probability above 0.9999.  Each equal minimum makes a
candidate, and the part of the notice that the window really holds decides.  Where
candidates of several licenses overlap, the one of which most is found counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lookback.llm.storage import read
from lookback.llm.words import PUNCTUATION, SHINGLE_WORDS, WordHasher, groups, random_words, shingles, text_buffer

LEAST_CONTAINED = 0.75
MINIMA = 32

_BSD_START = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
              "that the following conditions are met")
_BSD_CONDITIONS = (
    _BSD_START + ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
    "the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. ")
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or promote "
              "products} derived from this software without specific prior written permission.")


def _gnu(name: str, version: str, date: str, subject: str = "program") -> list[str]:
    """The usual wordings for a license of the GNU family, and the head of its full text."""
    start = (f"This {subject} is free software: you can redistribute it and/or modify it under the terms of the "
             f"{{GNU {name}}} ")
    return [
        f"This work is licensed under the {{GNU {name}}}, {{version {version}}}",
        start + f"as published by the Free Software Foundation, either {{version {version}}} of the License, or (at "
        "your option) any later version.",
        start + f"as published by the Free Software Foundation, {{version {version}}} of the License.",
        start + f"{{version {version}}} as published by the Free Software Foundation.",
        f"{{GNU {name}}} {{Version {version}, {date}}}",
    ]


# Usual wordings of license notices, by SPDX identifier; "BSD" is the beginning that all
# variants share, where no more of the notice follows.  Words in braces tell a version or
# variant from others and must all occur.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "{Apache License Version 2.0}, January 2004",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "AGPL-3.0": _gnu("Affero General Public License", "3", "19 November 2007"),
    "BSD": [_BSD_START],
    "BSD-2-Clause": [_BSD_CONDITIONS, "Licensed under the BSD {2-Clause} License"],
    "BSD-3-Clause": [_BSD_CONDITIONS + "3. " + _BSD_NAMES, "Licensed under the BSD {3-Clause} License"],
    "BSD-4-Clause": [
        _BSD_CONDITIONS + "3. All {advertising materials mentioning features} or use of this software must display the "
        "following acknowledgement: This product includes software developed by the organization. 4. " + _BSD_NAMES,
    ],
    "BSL-1.0": [
        "Permission is hereby granted, free of charge, to any person {or organization} obtaining a copy of the software "
        "and accompanying documentation covered by this license",
        "Distributed under the Boost Software License, Version 1.0.",
    ],
    "CC0-1.0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work",
        "Licensed under {CC0 1.0} Universal",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "GPL-2.0": _gnu("General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu("General Public License", "3", "29 June 2007"),
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.0": _gnu("Library General Public License", "2", "June 1991", "library"),
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "February 1999", "library"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "29 June 2007", "library"),
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "{Mozilla Public License Version 2.0}",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code "
        "form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ],
    "Zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software.",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions",
    ],
}
# Tags in source files.  Names of one word make them too short to be found as shingles.
for _name, _wordings in NOTICES.items():
    if "-" in _name:
        _wordings.append(f"SPDX-License-Identifier: {{{_name}}}")


def _shortest(at: list[int], values: list[int], n: int) -> tuple[int, int]:
    """First and last place of the shortest stretch that holds all ``n`` different values."""
    held: Counter[int] = Counter()
    best, first = (at[0], at[-1]), 0
    for place, value in zip(at, values):
        held[value] += 1
        while held[values[first]] > 1:
            held[values[first]] -= 1
            first += 1
        if len(held) == n and place - at[first] < best[1] - best[0]:
            best = at[first], place
    return best


def _holds(words: list[int], phrase: list[int]) -> bool:
    return any(words[i:i + len(phrase)] == phrase for i in range(len(words) - len(phrase) + 1))


class NoticeFinder:
    """Finds ``notices`` (name -> wordings of at least five words) in texts.  Words that
    a wording has in braces must occur in or directly beside what is found of it."""

    def __init__(self, notices: dict[str, list[str]]):
        self.hasher = WordHasher(separators=PUNCTUATION)
        self.factors = (random_words(MINIMA, seed=7) | np.uint64(1))[:, None]
        self.templates = []
        for name, wordings in notices.items():
            for wording in wordings:
                words, first = self.hasher.words(*text_buffer(pa.array([wording])))
                if len(words) < SHINGLE_WORDS:
                    raise ValueError(f"a notice needs {SHINGLE_WORDS} words or more: {wording!r}")
                found = np.unique(shingles(words, first)[0])
                needed = [self.hasher.words(*text_buffer(pa.array([x])))[0].tolist()
                          for x in re.findall(r"\{(.*?)\}", wording)]
                self.templates.append((name, 1 << (len(found).bit_length() - 1), found,
                                       (found * self.factors).min(axis=1), needed))
        # A window can share a minimum only where one of these shingles occurs.
        self.deciding = np.unique(np.concatenate(
            [t[2][(t[2] * self.factors).argmin(axis=1)] for t in self.templates] or [np.empty(0, np.uint64)]))
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.deciding >> np.uint64(48)] = True

    def find(self, texts: pa.Array) -> Iterator[tuple[int, str, int, int, float]]:
        """Place of the text, name, start and end in characters, and contained part."""
        data, offsets = text_buffer(texts)
        for a, b in groups(offsets):
            part, cuts = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
            starts, ends, first = self.hasher.spans(part, cuts)
            words = self.hasher.hashes(part, starts, ends)
            runs, start = shingles(words, first)
            near = np.flatnonzero(self.maybe[runs >> np.uint64(48)])
            near = near[np.isin(runs[near], self.deciding)]
            for i in np.unique(np.searchsorted(start, near, "right") - 1).tolist():
                if first[i + 1] - first[i] < SHINGLE_WORDS:
                    continue
                text = part[cuts[i]:cuts[i + 1]].tobytes()
                for name, x, y, contained in self._in_text(runs[start[i]:start[i + 1]], words[first[i]:first[i + 1]]):
                    begin, end = (int(starts[first[i] + x] - cuts[i]),
                                  int(ends[first[i] + y + SHINGLE_WORDS - 1] - cuts[i]))
                    begin = len(text[:begin].decode("utf-8", "replace"))
                    yield a + i, name, begin, begin + len(text[:end].decode("utf-8", "replace")[begin:]), contained

    def _in_text(self, runs: np.ndarray, words: np.ndarray) -> Iterator[tuple[str, int, int, float]]:
        """Name, first and last shingle and contained part of each notice."""
        candidates = []
        for step in sorted({t[1] for t in self.templates}):
            edges = np.arange(0, len(runs), step)
            blocks = np.stack([np.minimum.reduceat(runs * f, edges) for f in self.factors[:, 0]])
            minima = blocks.copy()
            for k in (1, 2):
                minima[:, :-k] = np.minimum(minima[:, :-k], blocks[:, k:])
            for name, size, shingle_set, own, needed in self.templates:
                if size != step:
                    continue
                for window in np.flatnonzero((minima == own[:, None]).any(axis=0)).tolist():
                    inside = runs[window * step:(window + 3) * step]
                    at = np.flatnonzero(np.isin(inside, shingle_set))
                    n = len(np.unique(inside[at]))
                    if n < LEAST_CONTAINED * len(shingle_set):
                        continue
                    x, y = (window * step + k for k in _shortest(at.tolist(), inside[at].tolist(), n))
                    near = words[max(0, x - SHINGLE_WORDS):y + 2 * SHINGLE_WORDS].tolist()
                    if all(_holds(near, phrase) for phrase in needed):
                        # A place that adds nothing weighs half as much as a shingle found.
                        candidates.append((y - x + 1 - 3 * n, x, y, name, n / len(shingle_set)))
        # Each place belongs to the license of which most is found there.
        names = {name: i for i, name in enumerate(sorted({c[3] for c in candidates}), 1)}
        owner = np.zeros(len(runs), np.int64)
        found: dict[str, list[tuple[int, int, float]]] = {}
        for _, x, y, name, contained in sorted(candidates):
            if np.isin(owner[x:y + 1], (0, names[name])).all():
                owner[x:y + 1] = names[name]
                found.setdefault(name, []).append((x, y, contained))
        for name, spans in found.items():
            last = None
            for x, y, contained in sorted(spans):
                if last and x <= last[1]:
                    last = last[0], max(y, last[1]), max(contained, last[2])
                else:
                    if last:
                        yield name, *last
                    last = x, y, contained
            yield name, *last


def scan_licenses(docs: DataFrame, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """One row per license notice in the whole texts of ``docs`` (``doc_id``, ``text``):
    ``doc_id``, ``license``, ``start`` and ``end`` in characters (end exclusive) and
    ``contained``, the part of the notice's shingles found.  Overlapping wordings of one
    license are one row.  Null and empty texts have none."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices)
        for batch in batches:
            rows = list(finder.find(batch.column(1)))
            if rows:
                place, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(place)), *map(pa.array, map(list, columns))],
                    names=["doc_id", "license", "start", "end", "contained"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, license string, start long, end long, contained double")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices in all documents."""
    return scan_licenses(read(spark, base_dir, "documents"))
