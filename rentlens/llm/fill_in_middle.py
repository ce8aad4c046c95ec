"""Fill-in-the-middle training texts: prefix, middle and suffix cut between words, reordered.

A text is cut into units, each a word with the white space before it.  The cuts are drawn as
unit numbers.  To find where they lie, every text gets a Fenwick tree over its blocks of
``BLOCK`` bytes, which holds how many units end and how many code points begin there.  A
descent by powers of two finds the block of a cut and the code points before it, and only
that block is searched for the cut itself.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rentlens.llm import corpus

BLOCK = 4096
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKERS = "|".join((PREFIX, SUFFIX, MIDDLE))

_SPACE = np.array([c == 32 or 9 <= c <= 13 for c in range(256)])


class UnitIndex:
    """Finds the n-th unit of a text, given as UTF-8 bytes."""

    def __init__(self, text: bytes, block: int = BLOCK):
        data = np.frombuffer(text, np.uint8)
        space = _SPACE[data]
        # A unit ends before white space, and with the text.
        self.ends = np.append(~space[:-1] & space[1:], True)[:len(data)]
        self.begins = (data & 0xC0) != 0x80
        self.block = block
        starts = np.arange(0, len(data), block)
        self.units, self.points = (self._tree(np.add.reduceat(marks, starts, dtype=np.int64) if len(data) else starts)
                                   for marks in (self.ends, self.begins))
        self.count = int(np.count_nonzero(self.ends))

    @staticmethod
    def _tree(counts: np.ndarray) -> list[int]:
        """Node i holds the sum of as many counts up to the i-th as the lowest bit of i says."""
        sums = np.concatenate(([0], np.cumsum(counts)))
        node = np.arange(len(sums))
        return (sums - sums[node & (node - 1)]).tolist()

    def code_points(self, units: int) -> int:
        """The number of code points in the first ``units`` units."""
        if units == 0:
            return 0
        at, points, step = 0, 0, 1 << (len(self.units).bit_length() - 1)
        while step:
            if at + step < len(self.units) and self.units[at + step] < units:
                at += step
                units -= self.units[at]
                points += self.points[at]
            step >>= 1
        inside = slice(at * self.block, (at + 1) * self.block)
        end = np.flatnonzero(self.ends[inside])[units - 1] + 1
        return points + int(np.count_nonzero(self.begins[inside][:end]))


@F.pandas_udf(StructType([StructField(name, LongType()) for name in ("n", "first", "second")]))
def _cuts(text: pd.Series, one: pd.Series, two: pd.Series) -> pd.DataFrame:
    """Units of each text, and the code points before each of two cuts drawn by the numbers given."""
    rows = []
    for content, *draws in zip(text, one, two):
        index = UnitIndex(content.encode())
        rows.append((index.count, *(index.code_points(cut) for cut in sorted(d % (index.count + 1) for d in draws))))
    return pd.DataFrame(rows, columns=["n", "first", "second"])


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every document.

    ``percent`` of the texts are reordered, of these ``suffix_first_percent`` as suffix,
    prefix, middle (form 'spm'), the others as prefix, suffix, middle ('psm').  Each part
    follows its marker.  All others stay as they are ('plain'), as do texts that are empty
    or hold a marker; their lengths are null.  ``n`` is the number of units.  The draws
    depend on ``seed`` and the id alone, so rows with equal ids are drawn alike, and a null
    id counts as an empty one.  Null texts are empty; other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        *(d.alias(f"draw{i}") for i, d in enumerate(draws)))
    plain = (F.col("text") == "") | F.col("text").rlike(_MARKERS) | (F.col("draw2") % 100 >= percent)
    form = F.when(plain, "plain").when(F.col("draw3") % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut = texts.select("doc_id", "text", form.alias("form"), _cuts("text", "draw0", "draw1").alias("cut"))
    first, second = F.col("cut.first"), F.col("cut.second")
    prefix = F.concat(F.lit(PREFIX), F.substr("text", F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substr("text", first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substr("text", second + 1))
    changed = F.col("form") != "plain"
    return cut.select(
        "doc_id", F.col("cut.n").alias("n"), "form",
        F.when(changed, first).alias("prefix_chars"), F.when(changed, second - first).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
         .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.col("text")).alias("output"))


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    part = F.split(output, _MARKERS)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def transformed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How each document was cut, with digests of the new text and of the text restored from it."""
    made = fill_in_middle(corpus.read(spark, folder, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
