"""Secrets in texts: known forms, and random strings that a vocabulary can't shorten.

A byte-pair vocabulary covers natural text with few, long tokens.  Random keys fall
apart into tokens of one or two characters, so a low number of characters per token
exposes them whatever their format.  Digests of known lengths and identifiers such
as UUIDs are random by nature and no secrets; they are left out of that test.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm import corpus
from rentlens.llm.tokens import tokenizer_file

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

# A possible key: letters, and whatever else base64 and URLs use.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{12,}")
# Lengths of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 in hexadecimal, UUIDs, and points in time.
KNOWN = re.compile(r"(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128}"
                   r"|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
                   r"|[0-9]{4}-?[0-9]{2}-?[0-9]{2}T[0-9]{2,6}(?:Z|[+-][0-9]{2,4})?)")
# Names made of words and numbers, such as build_2024_final-copy.  Shorter words may be rare ones of any
# language; from 20 letters in one case on, the vocabulary tells words from keys.
_PART = r"(?:[A-Z]?[a-z]{3,}+|(?>[A-Z]{3,}(?=[A-Z][a-z]{3})|[A-Z]{3,})|[0-9]++)"
NAME = re.compile(rf"(?!.*(?:[a-z]{{20}}|[A-Z]{{20}})){_PART}(?:[-_/=+]*{_PART})*[-_/=+]*")
CHARS_PER_TOKEN = 2.2

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REDACTED = "[REDACTED]"


def load_encoding(path: str):
    """The vocabulary of a file of ranks."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def find_spans(text: str, encoding, chars_per_token: float = CHARS_PER_TOKEN) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every secret, sorted; kinds number KINDS.

    Known forms are always reported.  A random string is added where none of
    them covers it.
    """
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known, passed, covered = sorted(spans), 0, 0
    for m in CANDIDATE.finditer(text):
        word = m[0]
        while passed < len(known) and known[passed][0] < m.end():
            covered = max(covered, known[passed][2])
            passed += 1
        if covered > m.start() or KNOWN.fullmatch(word) or NAME.fullmatch(word):
            continue
        if len(word) < chars_per_token * len(encoding.encode_ordinary(word)):
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with each stretch covered by spans replaced by a marker."""
    out, done = [], 0
    for start, _, end in spans:
        if start >= done:
            out += [text[done:start], REDACTED]
        done = max(done, end)
    return "".join([*out, text[done:]])


def scan(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, spans`` of every document: start, kind and end of each secret, sorted.

    Positions count characters.  A null text has no spans.
    """
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(ranks_path)
        for batch in batches:
            spans = [[{"start": s, "kind": KINDS[k], "end": e} for s, k, e in find_spans(t or "", encoding)] for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "spans": spans})

    return docs.select("doc_id", "text").mapInPandas(
        each, "doc_id bigint, spans array<struct<start: int, kind: string, end: int>>")


def redact_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """All documents with their secrets replaced by a marker, and ``n_chars`` to match.

    Texts without secrets stay as they are, null ones included.
    """
    @F.pandas_udf("string")
    def redacted(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = load_encoding(ranks_path)
        for batch in texts:
            yield batch.map(lambda t: redact(t, find_spans(t, encoding)) if t else t)

    changed = docs.withColumn("_text", redacted("text"))
    return changed.select(*[
        F.col("_text").alias("text") if c == "text" else
        F.when(F.col("_text") != F.col("text"), F.char_length("_text").cast("bigint")).otherwise(F.col(c)).alias(c)
        if c == "n_chars" else F.col(c) for c in docs.columns])


def scanned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret in every document: counts of the known forms and all spans."""
    found = scan(corpus.read(spark, folder, "documents"), tokenizer_file(None, "byte_bpe_50k.tiktoken"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))
