"""From raw documents to training batches, stage by stage.

Each stage takes the documents that the stage before it kept and is written as a table
before the next one starts, so a lost executor costs at most the work of one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm import corpus, decontamination, near_duplicates, packing, secrets, toxicity
from rentlens.llm.tokens import tokenizer_file
from rentlens.session import prepare, stored


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rejected ids; a document without an id is kept."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(*corpus.DOCUMENT_COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity scorer does not reject."""
    prepare(spark)
    labels = corpus.read(spark, sf_dir, "labels").filter(~toxicity.held_out())
    scores = stored(toxicity.score(docs, toxicity.train(docs, labels)), "toxicity")
    return _without(docs, scores.filter(F.col("score") >= toxicity.REJECTED))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near duplicates."""
    prepare(spark)
    classes = near_duplicates.near_duplicate_classes(docs)
    return _without(docs, classes.filter(F.col("doc_id") != F.col("class_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no ten words in a row with the benchmark."""
    prepare(spark)
    checked = decontamination.contamination(docs, corpus.read(spark, sf_dir, "benchmark"))
    return _without(docs, checked.filter("contaminated"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a marker."""
    prepare(spark)
    return secrets.redact_documents(docs, tokenizer_file(None, "byte_bpe_50k.tiktoken"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in the training batches."""
    prepare(spark)
    return packing.pack(packing.token_counts(docs, tokenizer_file(None, "word_bpe_49k.json")))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = corpus.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
