"""Near-duplicate documents: BagMinHash signatures of word shingles, banded and verified.

A text is the bag of its runs of five words.  Every shingle owns a Poisson process
over weight and time; a bag with weight w of the shingle sees the points below w.
Each signature part keeps the first point that falls on it, so two signatures agree
in a part with a probability equal to the weighted Jaccard similarity of the bags.
Weights are cut into ranges 0-1, 1-2, 2-4, 4-8, ..., each with a process of its own:
a bag draws whole ranges at once, thins only its last one, and stops as soon as no
later point can matter, instead of drawing for every unit of weight.

Copies, as judged by their words, stand for each other from the start.  Documents that
share a band of their signature form a family.  Its most central text is compared with all
others shingle by shingle, and what each of them has changed tells which others it is similar
to (see ``families``).  So every link in a family counts, yet its pairs are never listed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm import corpus, families
from rentlens.session import stored

SHINGLE = 5
PERCENT = 80
BANDS, BAND_PARTS = 24, 6
# Characters hashed at once; longer texts are hashed alone.
CHUNK = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LETTER = np.frombuffer(bytes(c + 32 if 65 <= c <= 90 else c for c in range(256)), np.uint8)
_IN_WORD = np.array([48 <= c <= 57 or 97 <= c <= 122 or c >= 128 for c in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finishing steps of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and how many words each text has."""
    data = _LETTER[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    inside = np.concatenate(([False], _IN_WORD[data]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begins, ends = edges[::2], edges[1::2]
    # Words are polynomials over their bytes: differences of running sums, brought to a common power.
    base = 0x2545F4914F6CDD1D
    sums = np.concatenate(([np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(base, len(data)))))
    back = _powers(pow(base, -1, 1 << 64), len(data))
    hashes = mix((sums[ends] - sums[begins]) * back[begins])
    stops = np.cumsum([len(t) + 1 for t in texts])
    upto = np.searchsorted(begins, stops)
    return hashes, np.diff(np.concatenate(([0], upto)))


def shingles(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes and the text that each belongs to; a shorter text is one shingle."""
    doc = np.repeat(np.arange(len(counts)), counts)
    padded = np.concatenate((hashes, np.zeros(SHINGLE - 1, np.uint64)))
    first = np.repeat(np.cumsum(counts) - counts, counts)
    left = np.repeat(counts, counts) - (np.arange(len(hashes)) - first)
    total = np.zeros(len(hashes), np.uint64)
    for k in range(SHINGLE):
        total = total * _ODD + np.where(left > k, padded[k:k + len(hashes)], np.uint64(0))
        total = mix(total + np.uint64(k + 1))
    keep = (left >= SHINGLE) | (np.arange(len(hashes)) == first)
    return total[keep], doc[keep]


def bags(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ``(text, shingle)`` pairs with how often each occurs."""
    order = np.lexsort((hashes, doc))
    h, d = hashes[order], doc[order]
    new = np.concatenate(([True], (h[1:] != h[:-1]) | (d[1:] != d[:-1]))) if len(h) else np.zeros(0, bool)
    at = np.flatnonzero(new)
    return h[at], d[at], np.diff(np.concatenate((at, [len(h)])))


def signatures(h: np.ndarray, doc: np.ndarray, weight: np.ndarray, texts: int, parts: int) -> np.ndarray:
    """One row of ``parts`` 32-bit values for each text."""
    best = np.full(texts * parts, np.inf)
    value = np.zeros(texts * parts, np.uint32)
    top = np.ceil(np.log2(np.maximum(weight, 1))).astype(np.int64)  # last range that the weight reaches
    item = np.repeat(np.arange(len(h)), top + 1)
    level = np.arange(len(item)) - np.repeat(np.cumsum(top + 1) - top - 1, top + 1)
    low = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0)).astype(float)
    width = np.where(level == 0, 1, 1 << np.maximum(level - 1, 0)).astype(float)
    seed = mix(h[item] + level.astype(np.uint64) * _ODD)
    doc, reach, time = doc[item], weight[item] - low, np.zeros(len(item))
    unit = 2.0 ** -53
    while len(seed):
        seed = mix(seed + _ODD)
        time = time - np.log(((seed >> np.uint64(11)).astype(float) + 0.5) * unit) / width
        limit = best.reshape(texts, parts).max(axis=1)
        alive = time < limit[doc]
        seed, doc, reach, width, time = seed[alive], doc[alive], reach[alive], width[alive], time[alive]
        other = mix(seed ^ np.uint64(0xD1B54A32D192ED03))
        seen = ((other >> np.uint64(32)).astype(float) + 0.5) * 2.0 ** -32 * width < reach
        slot = doc[seen] * parts + ((other[seen] & np.uint64(0xFFFFFFFF)) % np.uint64(parts)).astype(np.int64)
        when, tag = time[seen], (seed[seen] & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        order = np.argsort(-when, kind="stable")  # of several points on one part, the first one is written last
        slot, when, tag = slot[order], when[order], tag[order]
        sooner = when < best[slot]
        best[slot[sooner]], value[slot[sooner]] = when[sooner], tag[sooner]
    return value.reshape(texts, parts)


def _chunks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHUNK:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Band keys of each text, and a digest of its words that copies share."""
    for batch in batches:
        texts = [(t or "").encode() for t in batch["text"]]
        for a, b in _chunks(texts):
            hashes, counts = word_hashes(texts[a:b])
            ends = np.cumsum(counts)
            # A text without words is only a copy of the same text.
            copy = [hashlib.md5(hashes[e - n:e].tobytes() if n else b"-" + t).digest()
                    for e, n, t in zip(ends, counts, texts[a:b])]
            rows = signatures(*bags(*shingles(hashes, counts)), b - a, BANDS * BAND_PARTS).astype(np.uint64)
            keys = np.zeros((b - a, BANDS), np.uint64)
            for part in range(BAND_PARTS):
                keys = mix(keys * _ODD + rows[:, part::BAND_PARTS] + np.uint64(1))
            keys = mix(keys + np.arange(BANDS, dtype=np.uint64))  # bands must not meet each other
            yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[a:b], "copy": copy,
                                "bands": [k.view(np.int64) if n else np.zeros(0, np.int64) for k, n in zip(keys, counts)]})


def _list_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bag of each text as a set: the second of two equal shingles counts as another one."""
    for batch in batches:
        texts = [(t or "").encode() for t in batch["text"]]
        for a, b in _chunks(texts):
            h, doc, n = bags(*shingles(*word_hashes(texts[a:b])))
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            items = mix(np.repeat(h, n) + nth.astype(np.uint64) * _ODD).view(np.int64)
            ends = np.searchsorted(np.repeat(doc, n), np.arange(1, b - a))
            yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[a:b], "size": np.bincount(doc, n, b - a).astype(np.int32),
                                "shingles": np.split(items, ends)})


def near_duplicate_classes(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id, class_id, class_size`` for every document; the class is its smallest id.

    Documents of a class are linked by pairs whose bags of five-word shingles
    have a weighted Jaccard similarity of ``percent`` or more.  A text of one
    to four words is a single shingle.  Texts without words, null counting as
    empty, only match the same text.  Ids must be distinct and not null; rows
    without an id are left out.  An empty table gives no rows.
    """
    docs = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    signed = stored(docs.mapInPandas(_sign, "doc_id bigint, copy binary, bands array<bigint>"), "signatures")
    firsts = signed.groupBy("copy").agg(F.min("doc_id").alias("first"))
    copies = signed.select("doc_id", "copy").join(firsts, "copy").select("doc_id", "first")
    signed = signed.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "bands")
    groups = stored(families.around_leaders(signed.select("doc_id", F.col("bands").alias("keys"))), "families")
    contents = stored(docs.join(groups, "doc_id", "left_semi")
                      .mapInPandas(_list_shingles, "doc_id bigint, size int, shingles array<bigint>"), "bags")
    classes = stored(families.linked_classes(groups, contents, percent), "classes")
    named = copies.join(classes, copies["first"] == classes["node"], "left").select(
        "doc_id", F.coalesce("component", "first").alias("class_id"))
    sizes = named.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    return named.join(sizes, "class_id").select("doc_id", "class_id", "class_size")


def classified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicate_classes(corpus.read(spark, folder, "documents"))
