"""Cuts between words: against a regular expression, and restored from the output."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentlens.llm import fill_in_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


@given(st.text(alphabet=" \t\n\x0baé語😀 ", max_size=60), st.integers(1, 9))
def test_index_finds_every_unit(text, block):
    index = fill_in_middle.UnitIndex(text.encode(), block)
    units = UNIT.findall(text)
    assert index.count == len(units)
    assert [index.code_points(n) for n in range(len(units) + 1)] == [
        len("".join(units[:n])) for n in range(len(units) + 1)]


def _docs(spark):
    texts = [None, "", "  ", "one", "has a <S> marker", "é 語 😀 end ", "many words " * 20000] + [f"a{n} b c d < e" for n in range(60)]
    return spark.createDataFrame(list(enumerate(texts)) + [(3, "again"), (None, "no id")], "doc_id bigint, text string")


@pytest.mark.parametrize("suffix_first", [0, 100])
def test_parts_are_reordered_and_restored(spark, suffix_first):
    docs = _docs(spark).withColumn("form", F.lit("clash"))
    made = fill_in_middle.fill_in_middle(docs, percent=100, suffix_first_percent=suffix_first)
    rows = made.withColumn("text", fill_in_middle.restored_text(F.col("output"), F.col("form"))).collect()
    assert sorted(r.text for r in rows) == sorted(r.text or "" for r in docs.collect())
    for r in rows:
        if not r.text or "<S>" in r.text:
            assert (r.form, r.prefix_chars, r.middle_chars, r.output) == ("plain", None, None, r.text)
            continue
        a, b = r.prefix_chars, r.prefix_chars + r.middle_chars
        prefix, middle, suffix = "<P>" + r.text[:a], "<M>" + r.text[a:b], "<S>" + r.text[b:]
        assert r.output == (suffix + prefix + middle if suffix_first else prefix + suffix + middle)


def test_columns_of_the_query(spark, tmp_path):
    _docs(spark).write.parquet(str(tmp_path / "documents.parquet"))
    found = fill_in_middle.transformed_documents(spark, str(tmp_path))
    assert found.dtypes == [("doc_id", "bigint"), ("n", "bigint"), ("form", "string"), ("prefix_chars", "bigint"),
                            ("middle_chars", "bigint"), ("output_sha256", "string"), ("restored_sha256", "string")]
    assert found.count() == 69
    assert fill_in_middle.fill_in_middle(_docs(spark).limit(0)).collect() == []
