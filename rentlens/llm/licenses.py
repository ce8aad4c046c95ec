"""License notices inside documents, found by patience alignment with known texts.

Words that are unique both in a notice and in a stretch of text anchor the two to each
other.  The longest run of anchors in the same order stays, and the gaps between them
are aligned in the same way.  The share of the notice's words that found a partner is
its coverage, so notices with changed names, years or line breaks still count.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from rentlens.llm import corpus

COVERAGE = 0.8
_WORD = re.compile(r"\w+")

# Notices by SPDX identifier; forms of one license are told apart by their order.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2"),
    ("MIT", "Released under the MIT License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-4.0", "Licensed under a Creative Commons Attribution 4.0 International License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
]


def longest_rising(values: list[int]) -> list[int]:
    """Places of a longest strictly rising subsequence: patience sorting with back links."""
    tops: list[int] = []
    ends: list[int] = []
    back: list[int] = []
    for at, value in enumerate(values):
        pile = bisect_left(tops, value)
        back.append(ends[pile - 1] if pile else -1)
        tops[pile:pile + 1] = [value]
        ends[pile:pile + 1] = [at]
    path, at = [], ends[-1] if ends else -1
    while at >= 0:
        path.append(at)
        at = back[at]
    return path[::-1]


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Matching places ``(in a, in b)``, rising in both."""
    pairs: list[tuple[int, int]] = []
    gaps = [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:  # equal ends need no anchors
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        places = {w: at for at, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        anchors = [(at, places[w]) for at, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in places]
        chain = [anchors[i] for i in longest_rising([y for _, y in anchors])]
        pairs += chain
        if chain:
            edges = [(a0 - 1, b0 - 1), *chain, (a1, b1)]
            gaps += [(x + 1, u, y + 1, v) for (x, y), (u, v) in zip(edges, edges[1:])]
    return sorted(pairs)


class Notice:
    """A known text, with the words by which a document is tested cheaply."""

    def __init__(self, name: str, text: str, coverage: float):
        self.name, self.coverage = name, coverage
        self.words = _WORD.findall(text.lower())
        # So many different words can't all be missing where the coverage is reached.
        spare, self.needed = int(len(self.words) * (1 - coverage) + 1e-9), []
        counts = Counter(self.words)
        for word in sorted(counts, key=lambda w: (-len(w), w)):
            if spare < 0:
                break
            self.needed.append(word)
            spare -= counts[word]

    def find(self, words: list[str], places: dict[str, list[int]]) -> Iterator[tuple[float, int, int]]:
        """``(coverage, first word, last word)`` of each place where the notice stands."""
        length, done = len(self.words), -1
        slack = length // 4 + 1
        tried = sorted({at - self.words.index(w) for w in self.needed for at in places.get(w, ())})
        for start in tried:
            if start <= done:
                continue
            begin = max(0, start - slack, done + 1)
            pairs = align(self.words, words[begin:start + length + slack])
            if len(pairs) >= self.coverage * length:
                first, done = begin + pairs[0][1], begin + pairs[-1][1]
                yield len(pairs) / length, first, done


def find_licenses(text: str, notices: list[Notice]) -> list[tuple[str, float, int, int]]:
    """``(license, coverage, start, end)`` of every notice in ``text``; positions count characters."""
    lowered = text.lower()
    near = [n for n in notices if any(w in lowered for w in n.needed)]
    if not near:
        return []
    spans = [m.span() for m in _WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in spans]
    wanted = {w for n in near for w in n.needed}
    places: dict[str, list[int]] = {}
    for at, word in enumerate(words):
        if word in wanted:
            places.setdefault(word, []).append(at)
    found = [(cover, spans[a][0], spans[b][1], n.name) for n in near for cover, a, b in n.find(words, places)]
    kept: list[tuple[str, float, int, int]] = []
    for cover, a, b, name in sorted(found, key=lambda f: (-f[0], f[1] - f[2], f[1])):
        if all(b <= start or end <= a for _, _, start, end in kept):  # similar notices: the best one counts
            kept.append((name, cover, a, b))
    return sorted(kept, key=lambda f: f[2])


def scan(docs: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``doc_id, licenses`` of every document: license, coverage, start and end of each notice.

    A text without notices, or a null one, has an empty list.
    """
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        notices = [Notice(name, text, coverage) for name, text in NOTICES]
        for batch in batches:
            found = [[dict(zip(("license", "coverage", "start", "end"), f)) for f in find_licenses(t or "", notices)] for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "licenses": found})

    return docs.select("doc_id", "text").mapInPandas(
        each, "doc_id bigint, licenses array<struct<license: string, coverage: double, start: int, end: int>>")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return scan(corpus.read(spark, folder, "documents"))
