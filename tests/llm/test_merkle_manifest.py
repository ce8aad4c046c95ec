"""The manifest against a tree built level by level in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from rentlens.llm import merkle_manifest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row):
    values = [row[SCHEMA.replace(",", "").split()[::2].index(f)] for f in FIELDS]
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _levels(level):
    levels = [level]
    while len(levels[-1]) > 1:
        levels.append([_hash("".join(levels[-1][i:i + 2])) for i in range(0, len(levels[-1]), 2)])
    return levels


def _siblings(levels, at):
    out = ""
    for level in levels[:-1]:
        out += "".join(level[at ^ 1:(at ^ 1) + 1])
        at //= 2
    return out


def _expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))):
        groups.setdefault(row[2], []).append(_leaf(row))
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [_levels(groups[lang]) for lang in langs]
    top = _levels([t[-1][0] for t in trees])
    return sorted((leaf, tree[-1][0], top[-1][0], _hash(_siblings(tree, i) + _siblings(top, n)))
                  for n, tree in enumerate(trees) for i, leaf in enumerate(tree[0]))


@pytest.mark.parametrize("rows", [1, 2, 255, 10000])
def test_untouched_rows_verify(spark, rows):
    langs = [None, "", "de", "é", "en", "en", "en", "en"]
    data = [(i, f"text {i}", langs[i * i % 8], None if i % 3 else "web", None if i % 5 else i) for i in range(rows)]
    if rows > 2:
        data += [data[1], data[1], (None, None, None, None, None), (None, "no id", "en", "web", 1), (rows, "long " * 100000, "en", "", 0)]
    docs = spark.createDataFrame(data, SCHEMA).repartition(5).withColumn("tree", F.lit("clash"))
    found = merkle_manifest.verify(merkle_manifest.build_manifest(docs), docs).collect()
    assert all(r.verified and r.folded_root == r.root for r in found)
    assert sorted((r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == _expected(data)


def test_changed_missing_and_added_rows_fail(spark):
    data = [(i, f"text {i}", "en", "web", i) for i in range(20)]
    manifest = merkle_manifest.build_manifest(spark.createDataFrame(data, SCHEMA))
    copy = [(i, t, lang, s, n + (i == 4)) for i, t, lang, s, n in data if i != 7] + [(99, "new", "en", "web", 1)]
    found = {r.doc_id: r for r in merkle_manifest.verify(manifest, spark.createDataFrame(copy, SCHEMA)).collect()}
    assert sorted(i for i, r in found.items() if not r.verified) == [4, 7, 99]
    assert found[4].folded_root not in (None, found[4].root)
    assert found[7].folded_root is None and found[99].leaf is None


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    manifest = merkle_manifest.build_manifest(docs)
    assert manifest.root is None
    assert merkle_manifest.verify(manifest, docs).collect() == []
