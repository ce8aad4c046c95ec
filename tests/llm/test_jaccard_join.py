"""The exact n-gram join against a comparison of all pairs."""

import os
import random
import re
from urllib.parse import unquote, urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlens.llm import families, jaccard_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _set(text, n=3):
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def _components(texts, percent=90):
    sets = {i: _set(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    ids = sorted(texts)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            common, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if union and 100 * common >= percent * union:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in ids}


def _variants(rng, origin, count, edits):
    """Copies of a text with a few words changed, most of them to the same few others."""
    for _ in range(count):
        words = list(origin)
        for _ in range(rng.randint(*edits)):
            words[rng.randrange(len(words))] = rng.choice(["one", "two", str(rng.random())])
        yield " ".join(words)


@pytest.mark.parametrize("edits", [(0, 2), (1, 4), (3, 6)])
def test_components_equal_all_pairs(spark, edits):
    rng = random.Random(sum(edits))
    texts = [None, "", " \t\n", "Word", "word", "two words", "two  WORDS", "Élan vital", "élan vital", "a b c d" * 5000]
    for size in (12, 60, 150):
        passage = [f"p{n}" for n in range(size // 2)]
        origin = passage + [str(rng.random()) for _ in range(size // 2)]
        texts += _variants(rng, origin, 70, edits)
        texts += (" ".join(passage + [str(rng.random()) for _ in range(size // 2)]) for _ in range(20))
    texts = dict(enumerate(texts))
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").withColumn("keys", F.lit(1))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_components(docs).collect()}
    assert found == _components(texts)


def test_lists_too_long_for_single_pairs(spark):
    rng = random.Random(5)
    origin = [str(rng.random()) for _ in range(80)]
    texts = dict(enumerate(_variants(rng, origin, 60, (1, 3))))
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in jaccard_join.similar_components(docs, short_list=10).collect()}
    assert found == _components(texts)


def test_a_list_of_sets_that_are_not_similar_gives_no_pairs(spark):
    rng = np.random.default_rng(11)
    shared = rng.integers(-2**63, 2**63, 100)
    sets = [np.concatenate((shared, rng.integers(-2**63, 2**63, 100))) for _ in range(40)]
    sets.append(np.concatenate((sets[0][:-1], sets[1][-1:])))
    found = jaccard_join.sketches(np.concatenate(sets), np.full(41, 200))
    rows = [(n, 200, jaccard_join.folded(s, jaccard_join.BRIEF).tolist()) for n, s in enumerate(found)]
    briefs = spark.createDataFrame(rows, "doc_id bigint, size int, brief array<bigint>")
    lists = briefs.select("doc_id", F.col("doc_id").alias("component"), F.explode(F.array(F.lit(1), F.lit(2))).alias("key"))
    assert [tuple(r) for r in jaccard_join._pairs_across(lists, briefs, 90).collect()] == [(0, 40)]


def test_sketches_never_differ_in_more_bins_than_the_sets_in_shingles():
    rng = np.random.default_rng(3)
    for size in (1, 7, 300, 5000):
        base = np.unique(rng.integers(-2**63, 2**63 - 1, size))
        other = np.unique(np.concatenate((base[size // 8:], rng.integers(-2**63, 2**63 - 1, size // 20))))
        pair = jaccard_join.sketches(np.concatenate((base, other)), np.array([len(base), len(other)]))
        bins = jaccard_join.differing_bins.func(*([p] for p in pair))[0]
        assert bins <= len(np.setxor1d(base, other))
        assert size < 300 or bins > len(np.setxor1d(base, other)) * 3 // 4


def test_long_texts_that_are_not_similar_store_little(spark, monkeypatch):
    """Each of these texts shares some lists with others, but differs from them in many shingles."""
    rng = random.Random(7)
    origin = [f"w{n}" for n in range(2000)]
    texts = []
    for _ in range(60):
        at = rng.randrange(1600)
        texts.append(" ".join(origin[:at] + [str(rng.randrange(10**6)) for _ in range(350)] + origin[at + 350:]))
    written = []

    def stored(df, name, store=jaccard_join.stored):
        table = store(df, name)
        written.extend(os.path.getsize(unquote(urlparse(file).path)) for file in table.inputFiles())
        return table
    monkeypatch.setattr(jaccard_join, "stored", stored)
    monkeypatch.setattr(families, "stored", stored)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert jaccard_join.similar_components(docs).filter("doc_id != component_id").count() == 0
    assert sum(written) < 3 * sum(map(len, texts))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert jaccard_join.similar_components(docs).collect() == []


def test_columns_of_the_query(spark, tmp_path):
    spark.createDataFrame([(1, "a b c"), (2, "A b c"), (None, "a b c")], "doc_id bigint, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    found = jaccard_join.linked_documents(spark, str(tmp_path))
    assert found.dtypes == [("doc_id", "bigint"), ("n_shingles", "bigint"), ("component_id", "bigint")]
    assert sorted(map(tuple, found.collect())) == [(1, 1, 1), (2, 1, 1)]
