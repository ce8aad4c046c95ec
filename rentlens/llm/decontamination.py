"""Benchmark passages inside training documents, found through a positional index.

One pass counts how often each benchmark word occurs in the corpus.  The rarest
word of each phrase becomes its anchor.  A second pass stores the postings of the
anchors: document, position, and the words around that place.  A phrase is then
looked up by its anchor alone; the lists of its other words, shifted by their
offsets, are met inside the stored surroundings.  So common words never get
posting lists, and neither texts nor whole lists are moved for a lookup.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.llm import corpus
from rentlens.session import stored

WINDOW = 10
# Anchor words looked up in one pass over the corpus; more take further passes.
TERMS_PER_PASS = 200_000
NOT_WORD = r"[\x00-/:-`{-\x7f]+"


def words(text: Column) -> Column:
    """Words of ``text``: runs of digits, letters and all characters beyond ASCII, A-Z lowered."""
    text = F.coalesce(text, F.lit(""))
    # lower() would change other letters too, so it only gets plain ASCII texts.
    lowered = (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
               .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))
    return F.array_remove(F.split(lowered, NOT_WORD), "")


def item_phrases(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_id, phrase``: each run of ``window`` words of an item, or all words of a shorter one."""
    split = items.select("item_id", words(F.col("text")).alias("w")).filter(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))
    return split.select("item_id", F.explode(starts).alias("s"), "w").select(
        "item_id", F.slice("w", F.col("s"), window).alias("phrase")).distinct()


def with_anchors(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Distinct phrases with the corpus's rarest word of each, ``term``, and its ``offset``."""
    phrases = phrases.select("phrase").distinct()
    terms = phrases.select(F.explode("phrase").alias("term")).distinct()
    corpus_terms = docs.select(F.explode(words(F.col("text"))).alias("term"))
    counts = None
    for block in _blocks(terms):
        found = corpus_terms.join(F.broadcast(block), "term").groupBy("term").agg(F.count(F.lit(1)).alias("n"))
        counts = found if counts is None else counts.unionByName(found)
    placed = phrases.select("phrase", F.posexplode("phrase").alias("offset", "term"))
    # A word that no document has drops its phrases here: they occur nowhere.
    known = placed.join(counts, "term", "left")
    return known.groupBy("phrase").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term", "offset")).alias("rarest")).filter(
        F.col("rarest.n") > 0).select("phrase", "rarest.term", "rarest.offset")


def _blocks(terms: DataFrame) -> list[DataFrame]:
    """``terms`` in blocks that are small enough to send to every task."""
    terms = stored(terms, "terms")
    blocks = max(1, -(-terms.count() // TERMS_PER_PASS))
    return [terms.filter(F.pmod(F.xxhash64("term"), F.lit(blocks)) == b) for b in range(blocks)]


def index_postings(docs: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """Postings of ``terms``: ``term, doc_id, pos, near, lead``.

    ``near`` holds the words from ``reach`` before the place to ``reach`` after
    it, and ``lead`` how many of them come before it.  The empty term stands at
    the end of every document, so its position is the document's word count.
    """
    split = docs.select("doc_id", words(F.col("text")).alias("w"))
    every = split.select("doc_id", "w", F.posexplode(F.array_append("w", F.lit(""))).alias("pos", "term"))
    lead = F.least(F.col("pos"), F.lit(reach))
    near = F.when(F.col("term") != "", F.slice("w", F.col("pos") - lead + 1, lead + reach + 1))
    parts = None
    for n, block in enumerate(_blocks(terms)):
        wanted = block.unionByName(terms.sparkSession.createDataFrame([("",)], "term string")) if n == 0 else block
        part = every.join(F.broadcast(wanted), "term").select(
            "term", "doc_id", "pos", near.alias("near"), lead.alias("lead"))
        parts = part if parts is None else parts.unionByName(part)
    return stored(parts, "postings")


def exact_matches(postings: DataFrame, anchored: DataFrame) -> DataFrame:
    """``doc_id, start, phrase``: every place where a phrase stands word for word."""
    first = F.col("lead") - F.col("offset")
    return (postings.join(anchored, "term").filter(first >= 0)
            .filter(F.slice("near", first + 1, F.size("phrase")) == F.col("phrase"))
            .select("doc_id", (F.col("pos") - F.col("offset")).alias("start"), "phrase"))


def near_matches(postings: DataFrame, anchored: DataFrame, span: int) -> DataFrame:
    """``doc_id, phrase``: documents with all words of a phrase, in any order, within ``span`` words.

    The postings must reach ``span - 1`` words to either side.
    """
    starts = F.sequence(F.greatest(F.col("lead") - span + 2, F.lit(1)), F.col("lead") + 1)
    close = F.exists(starts, lambda s: F.size(F.array_except("phrase", F.slice("near", s, span))) == 0)
    return postings.join(anchored, "term").filter(close).select("doc_id", "phrase").distinct()


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: its words, the words inside benchmark phrases, and the items they come from.

    Columns ``doc_id, n_words, n_hit, n_items, items, contaminated``; ``items``
    are the sorted item ids as strings.  A null text has no words; an item
    without words matches nothing; an item without an id marks words as hit but
    is not listed.  Documents must have distinct ids.  Other columns are ignored.
    """
    phrases = stored(item_phrases(items, window), "phrases")
    anchored = stored(with_anchors(docs, phrases), "anchors")
    postings = index_postings(docs, anchored.select("term").distinct(), window - 1)
    lengths = postings.filter(F.col("term") == "").select("doc_id", F.col("pos").alias("n_words"))
    # Phrases that belong to the same items are told apart no further.
    owners = phrases.groupBy("phrase").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("owners"))
    found = stored(exact_matches(postings.filter(F.col("term") != ""), anchored), "matches")
    ends = found.groupBy("doc_id", "start").agg(F.max(F.col("start") + F.size("phrase")).alias("end"))
    so_far = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    hits = (ends.withColumn("before", F.coalesce(F.max("end").over(so_far), F.lit(0)))
            .groupBy("doc_id").agg(F.sum(F.greatest(
                F.col("end") - F.greatest("start", "before"), F.lit(0))).alias("n_hit")))
    named = (found.select("doc_id", "phrase").join(owners, "phrase").select("doc_id", "owners").distinct()
             .select("doc_id", F.explode("owners").alias("item")).groupBy("doc_id")
             .agg(F.sort_array(F.collect_set("item")).alias("items")))
    none = F.array().cast("array<string>")
    return (lengths.join(hits, "doc_id", "left").join(named, "doc_id", "left").select(
        "doc_id", F.col("n_words").cast("bigint"), F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.size(F.coalesce("items", none)).cast("bigint").alias("n_items"),
        F.coalesce("items", none).alias("items"), (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document checked against every passage of the benchmark."""
    checked = contamination(corpus.read(spark, folder, "documents"), corpus.read(spark, folder, "benchmark"))
    return checked.select(
        "doc_id", "n_words", "n_hit", "n_items",
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
