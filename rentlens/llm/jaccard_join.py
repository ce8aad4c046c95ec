"""Exact Jaccard join of word n-gram sets that skips work through relations between sets.

Finding candidates.  Two sets of similar sizes can only differ in so many shingles.
Dealt by hash into one part more than that, they must agree in a whole part.  Each set
is therefore listed under its parts, by their position and content.  A list holds only
texts that are nearly alike, so texts that merely share a passage never meet, and
almost every text is alone in all its lists and skipped as a whole.

Ruling out pairs.  A sketch of a set holds one bit for each of many bins: whether the bin has
an odd number of its shingles.  Two sets differ in at least as many shingles as their sketches
differ in bits, so short sketches rule out nearly every pair that is not similar.  Only the
others are compared shingle by shingle.  Within a short list a task compares brief sketches of
all its sets at once, so pairs that are not similar never become rows.

Deriving answers.  Each list is led by its most central set, which is compared with the others
first.  Then only pairs from different classes are left.  Short lists are searched for them.
In long lists they would be too many; there the answers follow from what each set has more or
less than its leader (see ``families``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from rentlens.llm import corpus, families
from rentlens.llm.near_duplicates import mix
from rentlens.operators.components import connected_components
from rentlens.session import stored

WORDS = 3
PERCENT = 90
# Characters hashed at once; longer texts are hashed alone.
CHUNK = 1 << 20
# Lists of more sets than this are not searched pair by pair.
SHORT_LIST = 128
# Bins of a sketch for each shingle in which similar sets may differ.
BINS = 16
# Most integers of a brief sketch, which goes along to each list of its set.
BRIEF = 16

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.frombuffer(bytes(c + 32 if 65 <= c <= 90 else c for c in range(256)), np.uint8)
_IN_WORD = np.array([c != 32 and not 9 <= c <= 13 for c in range(256)])


def _size_classes() -> np.ndarray:
    """First sizes of the size classes; each class reaches about 1.4 times as far as the one before."""
    starts = [1]
    while starts[-1] < 1 << 31:
        starts.append(max(starts[-1] + 1, starts[-1] * 7 // 5))
    return np.array(starts, np.int64)


_CLASSES = _size_classes()


def shingle_sets(texts: list[bytes], words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, ascending within each text, and how many each text has."""
    data = _LOWER[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    inside = np.concatenate(([False], _IN_WORD[data]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    begins, ends = edges[::2], edges[1::2]
    # A word is a sum over its letters, each mixed with its place in the word.
    letters = np.flatnonzero(inside[1:])
    place = letters - np.repeat(begins, ends - begins)
    spread = mix(data[letters].astype(np.uint64) + (place.astype(np.uint64) + np.uint64(1)) * _ODD)
    word = mix(np.add.reduceat(spread, np.cumsum(ends - begins) - (ends - begins))) if len(begins) else spread
    upto = np.searchsorted(begins, np.cumsum([len(t) + 1 for t in texts]))
    counts = np.diff(np.concatenate(([0], upto)))
    text = np.repeat(np.arange(len(texts)), counts)
    nth = np.arange(len(word)) - np.repeat(upto - counts, counts)
    left = np.repeat(counts, counts) - nth
    padded = np.concatenate((word, np.zeros(words, np.uint64)))
    total = np.zeros(len(word), np.uint64)
    for k in range(words):
        total = mix(total * _ODD + np.where(left > k, padded[k:k + len(word)], np.uint64(k)))
    whole = (left >= words) | (nth == 0)
    shingle, text = total[whole].view(np.int64), text[whole]
    order = np.lexsort((shingle, text))
    shingle, text = shingle[order], text[order]
    new = np.concatenate(([True], (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])))[:len(text)]
    return shingle[new], np.bincount(text[new], minlength=len(texts))


def part_keys(shingles: np.ndarray, sizes: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the parts of each set, and how many keys each set has.

    The larger set of a pair decides the number of parts by its size class.  So a set
    is dealt for its own class and for each further one that a similar set may have.
    """
    own = np.searchsorted(_CLASSES, sizes, "right")
    last = np.searchsorted(_CLASSES, sizes * 100 // percent, "right")
    dealt = np.where(sizes > 0, last - own + 1, 0)
    of = np.repeat(np.arange(len(sizes)), dealt)
    size_class = own[of] + np.arange(len(of)) - np.repeat(np.cumsum(dealt) - dealt, dealt)
    parts = 2 * (_CLASSES[size_class] - 1) * (100 - percent) // (100 + percent) + 1
    first = np.cumsum(parts) - parts
    # Every shingle of a set, once for each class that the set is dealt for.
    begin = (np.cumsum(sizes) - sizes)[of]
    dealing = np.repeat(np.arange(len(of)), sizes[of])
    item = shingles[np.arange(len(dealing)) - np.repeat(np.cumsum(sizes[of]) - sizes[of], sizes[of]) + begin[dealing]]
    item = item.view(np.uint64)
    sums = np.zeros(int(parts.sum()), np.uint64)
    np.add.at(sums, first[dealing] + (mix(item) % parts[dealing].astype(np.uint64)).astype(np.int64), mix(item + _ODD))
    nth = np.arange(len(sums)) - np.repeat(first, parts)
    keys = mix(mix(sums + np.repeat(size_class, parts).astype(np.uint64)) + nth.astype(np.uint64) * _ODD)
    return keys.view(np.int64), np.bincount(of, weights=parts, minlength=len(sizes)).astype(np.int64)


def sketches(shingles: np.ndarray, sizes: np.ndarray, percent: int = PERCENT) -> list[np.ndarray]:
    """For each set, which of its bins hold an odd number of shingles, 64 bins an integer.

    The number of bins is a power of two, so a longer sketch can be folded to a shorter one.
    """
    most = 2 * sizes * (100 - percent) // (100 + percent) + 1
    bins = np.maximum(64, 1 << np.ceil(np.log2(BINS * most)).astype(np.int64))
    ends = np.cumsum(bins)
    inside = mix(shingles.view(np.uint64) ^ _ODD) & np.repeat(bins - 1, sizes).astype(np.uint64)
    held = np.bincount(np.repeat(ends - bins, sizes) + inside.astype(np.int64), minlength=int(ends[-1]))
    return np.split(np.packbits((held & 1).astype(np.uint8)).view(np.int64), ends[:-1] // 64)


def folded(sketch: np.ndarray, length: int) -> np.ndarray:
    """A sketch with the bins of ``length`` integers; one that is no longer than that stays as it is."""
    return np.bitwise_xor.reduce(sketch.reshape(-1, length), axis=0) if len(sketch) > length else sketch


@F.pandas_udf(IntegerType())
def differing_bins(a: pd.Series, b: pd.Series) -> pd.Series:
    """In how many bins two sketches differ; the sets differ in no fewer shingles."""
    found = np.zeros(len(a), np.int32)
    for i, (long, short) in enumerate(zip(a, b)):
        if len(long) < len(short):
            long, short = short, long
        found[i] = np.bitwise_count((folded(long, len(short)) ^ short).view(np.uint64)).sum()
    return pd.Series(found)


def _chunks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > CHUNK:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def _describe(words: int, percent: int):
    """Size, content digest and part keys of each set; the shingles themselves are too many to keep."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch["text"]]
            for a, b in _chunks(texts):
                shingles, sizes = shingle_sets(texts[a:b], words)
                keys, counts = part_keys(shingles, sizes, percent)
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[a:b], "size": sizes,
                                    "content": [hashlib.md5(s.tobytes()).digest() for s in np.split(shingles, np.cumsum(sizes)[:-1])],
                                    "keys": np.split(keys, np.cumsum(counts)[:-1])})
    return describe


def _list_shingles(words: int, percent: int):
    def list_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch["text"]]
            for a, b in _chunks(texts):
                shingles, sizes = shingle_sets(texts[a:b], words)
                found = sketches(shingles, sizes, percent)
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[a:b], "size": sizes,
                                    "sketch": found, "brief": [folded(s, BRIEF) for s in found],
                                    "shingles": np.split(shingles, np.cumsum(sizes)[:-1])})
    return list_shingles


def _with_both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """Pairs ``a, b`` with the size and one column of both sets."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("size").cast("bigint").alias(f"{side}_size"),
                                       F.col(column).alias(f"{side}_{column}")), side)
    return pairs


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar; most others are ruled out by their sketches."""
    total = F.col("a_size") + F.col("b_size")
    possible = stored(_with_both(pairs, sets, "sketch").filter(
        (100 + percent) * differing_bins("a_sketch", "b_sketch") <= (100 - percent) * total).select("a", "b"), "possible_links")
    common = F.size(F.array_intersect("a_shingles", "b_shingles"))
    return _with_both(possible, sets, "shingles").filter((100 + percent) * common >= percent * total).select("a", "b")


def _possible_pairs(percent: int):
    """Pairs of each list whose classes differ and whose brief sketches do not rule them out."""
    def possible(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            left, right = [], []
            for ids, classes, sizes, briefs in batch.itertuples(index=False):
                length = min(map(len, briefs))
                bins = np.stack([folded(b, length) for b in briefs]).view(np.uint64)
                differing = sum(np.bitwise_count(column[:, None] ^ column).astype(np.int64) for column in bins.T)
                total = sizes[:, None].astype(np.int64) + sizes
                a, b = np.nonzero((classes[:, None] < classes) & ((100 + percent) * differing <= (100 - percent) * total))
                left.append(ids[a])
                right.append(ids[b])
            if left:
                yield pd.DataFrame({"a": np.concatenate(left), "b": np.concatenate(right)})
    return possible


def _pairs_across(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``a, b`` of different classes that share a short list and may be similar."""
    # Nearly alike texts share many lists with the same members, which are looked at once.
    alike = (lists.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("component", "doc_id"))).alias("sets"))
             .groupBy("sets").agg(F.min("key").alias("key")))
    members = alike.select("key", F.explode("sets").alias("one")).select("key", "one.*").join(
        sets.select("doc_id", "size", "brief"), "doc_id")
    columns = ["doc_id", "component", "size", "brief"]
    whole = members.groupBy("key").agg(F.collect_list(F.struct(*columns)).alias("sets"))
    return whole.select(*(F.col(f"sets.{c}").alias(c) for c in columns)).mapInPandas(
        _possible_pairs(percent), "a bigint, b bigint").distinct()


def _linked_classes(lists: DataFrame, sets: DataFrame, percent: int, short_list: int) -> DataFrame:
    """``node, component`` for every set that is linked with another one of its ``lists``."""
    stars = families.led(lists).filter(F.col("leader") != F.col("doc_id")).select(F.col("leader").alias("a"), F.col("doc_id").alias("b"))
    links = stored(_similar(stars, sets, percent), "links")
    classes = stored(connected_components(links, "a", "b"), "classes")
    named = lists.join(classes, lists["doc_id"] == classes["node"], "left").select(
        "key", "doc_id", "company", F.coalesce("component", "doc_id").alias("component"))
    several = named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter(
        F.col("low") != F.col("high")).select("key")
    unsettled = stored(named.join(several, "key"), "open_lists")
    links = links.unionByName(_similar(
        _pairs_across(unsettled.filter(F.col("company") <= short_list), sets, percent), sets, percent))
    long_lists = unsettled.filter(F.col("company") > short_list)
    if not long_lists.isEmpty():
        groups = stored(families.led(long_lists), "families")
        links = links.unionByName(families.linked_classes(groups, sets, percent).select(
            F.col("node").alias("a"), F.col("component").alias("b")))
    return connected_components(links, "a", "b")


def similar_components(docs: DataFrame, words: int = WORDS, percent: int = PERCENT,
                       short_list: int = SHORT_LIST) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Two documents are linked when the sets of their runs of ``words`` words, cut at ASCII
    white space and with A-Z in lower case, have a Jaccard similarity of ``percent`` or
    more.  A component is named by its smallest id.  A text with fewer words is one
    shingle.  Null texts count as empty; texts without words are linked with nothing.
    Ids must be distinct; rows without an id are left out, other columns are ignored.
    An empty table gives no rows.  Lists of up to ``short_list`` sets are searched pair by
    pair; the result is the same for any value.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text").filter(F.col("doc_id").isNotNull())
    sets = stored(docs.mapInPandas(
        _describe(words, percent), "doc_id bigint, size int, content binary, keys array<bigint>"), "set_parts")
    firsts = sets.filter(F.col("size") > 0).groupBy("content").agg(F.min("doc_id").alias("first"), F.first("keys").alias("keys"))
    lists = families.shared_lists(firsts.select(F.col("first").alias("doc_id"), "keys"))
    candidates = docs.join(lists, "doc_id", "left_semi").mapInPandas(
        _list_shingles(words, percent), "doc_id bigint, size int, sketch array<bigint>, brief array<bigint>, shingles array<bigint>")
    classes = _linked_classes(lists, stored(candidates, "shingle_sets"), percent, short_list)
    named = firsts.join(classes, firsts["first"] == classes["node"], "left").select(
        "content", F.coalesce("component", "first").alias("component"))
    return sets.join(named, "content", "left").select(
        "doc_id", F.col("size").cast("bigint").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of every document, linked at nine tenths of common three-word shingles."""
    return similar_components(corpus.read(spark, folder, "documents"))
