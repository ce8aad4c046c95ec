"""Compressed files of token ids: interleaved range asymmetric numeral systems.

All blocks share one table of id frequencies, counted over the whole corpus.  A
block codes the ids of whole documents on many lanes at once: id number i goes to
lane i modulo the lane count.  Blocks depend on nothing but the table, so any of
them can be decoded alone; checkpoints within a block, which hold the state of the
lanes, let several readers share one.  Each block carries a checksum of its ids.

A file is a Parquet table of blocks beside a small table of frequencies, so
writing is as safe against lost executors as any other Spark output.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.llm import corpus
from rentlens.llm.tokens import WordPieceEncoder, tokenizer_file
from rentlens.session import stored, work_path

SCALE_BITS = 20
LANES = 2048
CHECKPOINT_STEPS = 128
BLOCK_IDS = 1 << 19
LOW = np.uint64(1 << 31)
_HEADER = "<4sIIIII"
_MAGIC = b"RTK1"
_U32 = np.uint64(32)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to sum to 2**SCALE_BITS, every id that occurs keeping at least 1."""
    total, room = int(counts.sum()), 1 << SCALE_BITS
    present = counts > 0
    if int(present.sum()) > room:
        raise ValueError("more distinct ids than the frequency table can tell apart")
    scaled = np.where(present, np.maximum(1, np.floor(counts / max(total, 1) * room)), 0).astype(np.int64)
    spare = room - int(scaled.sum())
    order = np.argsort(-scaled, kind="stable")
    if spare >= 0:
        scaled[order[0]] += spare
    for at in order:  # rounding up rare ids is paid for by the most frequent ones
        if spare >= 0:
            break
        taken = min(-spare, int(scaled[at]) - 1)
        scaled[at] -= taken
        spare += taken
    return scaled.astype(np.uint64)


class Codec:
    """Encoder and decoder of blocks for one frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self.freq = frequencies.astype(np.uint64)
        self.begin = np.concatenate(([0], np.cumsum(self.freq)[:-1])).astype(np.uint64)
        self.id_at = np.repeat(np.arange(len(self.freq), dtype=np.uint32), self.freq.astype(np.int64))

    def encode(self, ids: np.ndarray) -> bytes:
        steps, checksum, ids = -(-len(ids) // LANES), zlib.crc32(ids.astype("<u4").tobytes()), ids.astype(np.intp)
        states = np.full(LANES, LOW, dtype=np.uint64)
        words, marks = [], []
        bits, limit_shift = np.uint64(SCALE_BITS), np.uint64(63 - SCALE_BITS)
        for step in range(steps - 1, -1, -1):
            part = ids[step * LANES:(step + 1) * LANES]
            x, f = states[:len(part)], self.freq[part]
            full = x >= (f << limit_shift)
            words.append(x[full].astype(np.uint32))
            x = np.where(full, x >> _U32, x)
            high = x // f
            states[:len(part)] = (high << bits) + (x - high * f) + self.begin[part]
            if step % CHECKPOINT_STEPS == 0:
                marks.append(states.copy())
        # Words are read in the order opposite to that in which they were made.
        sizes = np.array([len(w) for w in reversed(words)], dtype=np.int64)
        read = np.concatenate(([0], np.cumsum(sizes)))
        stream = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
        marks = marks[::-1]
        at = read[np.arange(len(marks)) * CHECKPOINT_STEPS].astype("<u4") if marks else np.zeros(0, "<u4")
        head = struct.pack(_HEADER, _MAGIC, len(ids), LANES, len(marks), len(stream), checksum)
        return b"".join([head, at.tobytes(), *(m.astype("<u8").tobytes() for m in marks),
                         stream.astype("<u4").tobytes()])

    def decode(self, data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
        """Ids from checkpoint ``first`` up to checkpoint ``last``, by default the whole block."""
        magic, n, lanes, marks, n_words, checksum = struct.unpack_from(_HEADER, data)
        if magic != _MAGIC:
            raise ValueError("not a block of token ids")
        at = np.frombuffer(data, "<u4", marks, struct.calcsize(_HEADER))
        states_from = struct.calcsize(_HEADER) + 4 * marks
        stream = np.frombuffer(data, "<u4", n_words, states_from + 8 * lanes * marks)
        if not marks:
            return np.zeros(0, np.uint32)
        states = np.frombuffer(data, "<u8", lanes, states_from + 8 * lanes * first).astype(np.uint64)
        pos, begin = int(at[first]), first * CHECKPOINT_STEPS * lanes
        end = n if last is None else min(n, last * CHECKPOINT_STEPS * lanes)
        out = np.empty(end - begin, np.uint32)
        mask, bits = np.uint64((1 << SCALE_BITS) - 1), np.uint64(SCALE_BITS)
        for start in range(begin, end, lanes):
            width = min(lanes, n - start)
            x = states[:width]
            slot = x & mask
            ids = self.id_at[slot]
            x = self.freq[ids] * (x >> bits) + slot - self.begin[ids]
            empty = np.flatnonzero(x < LOW)
            x[empty] = (x[empty] << _U32) | stream[pos:pos + len(empty)]
            pos += len(empty)
            states[:width] = x
            out[start - begin:start - begin + width] = ids
        # A whole block ends where it began: with untouched lanes and no words left.
        if end == n and ((states != LOW).any() or pos != n_words):
            raise ValueError("token ids are damaged")
        if first == 0 and end == n and zlib.crc32(out.astype("<u4").tobytes()) != checksum:
            raise ValueError("token ids do not match their checksum")
        return out


def _blocks_of(encoder_path: str, end_id: int):
    """Turns documents in order into blocks of ids, each of whole documents."""
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = WordPieceEncoder(encoder_path), np.array([end_id], "<u4").tobytes()
        docs, parts, size, number = [], [], 0, 0

        def close() -> pd.DataFrame:
            ids = np.frombuffer(b"".join(parts), "<u4")
            return pd.DataFrame({"part": [part], "block": [number], "doc_ids": [docs], "n_ids": [len(ids)],
                                 "lengths": [[len(p) // 4 for p in parts]], "ids": [_packed(ids)]})

        for batch in batches:
            for part, doc, text in zip(batch["part"], batch["doc_id"], batch["text"]):
                parts.append(encoder.encode(text or "") + end)
                docs.append(None if pd.isna(doc) else int(doc))
                size += len(parts[-1]) // 4
                if size >= BLOCK_IDS:
                    yield close()
                    docs, parts, size, number = [], [], 0, number + 1
        if docs:
            yield close()
    return blocks


def _packed(ids: np.ndarray) -> bytes:
    """Two bytes an id where all fit, else four; the first byte says which."""
    return b"\x02" + ids.astype("<u2").tobytes() if ids.max(initial=0) < 1 << 16 else b"\x04" + ids.astype("<u4").tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"<u{data[0]}", offset=1).astype(np.uint32)


def _count_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        for data in batch["ids"]:
            found = np.bincount(_unpacked(data), minlength=len(counts))
            found[:len(counts)] += counts
            counts = found
    seen = np.flatnonzero(counts)
    yield pd.DataFrame({"id": seen, "n": counts[seen]})


def write_token_file(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode every text, in ascending ``doc_id`` order, into a token file at ``path``.

    A null text counts as empty; each document ends with ``end_id``.  Documents
    without an id come first.  An empty table gives a file without blocks.  The
    setting for shuffle partitions, which adaptive execution fits to the data, gives
    the number of parts.
    """
    ordered = (docs.select("doc_id", F.col("text"))
               .repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id").select(F.spark_partition_id().alias("part"), "doc_id", "text"))
    raw = stored(ordered.mapInPandas(
        _blocks_of(vocabulary, end_id),
        "part int, block int, doc_ids array<bigint>, n_ids bigint, lengths array<bigint>, ids binary"), "ids")
    counts = raw.select("ids").mapInPandas(_count_ids, "id int, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
    found = counts.toPandas()  # one row for each id of the vocabulary at most
    dense = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, np.int64)
    dense[found["id"]] = found["n"]
    table = scaled_frequencies(dense) if len(found) else np.ones(1, np.uint64)
    used = np.flatnonzero(table)
    docs.sparkSession.createDataFrame(
        [(int(i), int(table[i])) for i in used], "id int, frequency bigint").coalesce(1).write.parquet(f"{path}/frequencies")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(table)
        for batch in batches:
            yield batch.drop(columns="ids").assign(data=[codec.encode(_unpacked(x)) for x in batch["ids"]])

    raw.mapInPandas(encode, "part int, block int, doc_ids array<bigint>, n_ids bigint, lengths array<bigint>, "
                            "data binary").write.parquet(f"{path}/blocks")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token file: ``doc_id, start, n_tokens, ids_crc32`` per document.

    ``start`` counts the ids of all documents before it.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    found = spark.read.parquet(f"{path}/frequencies").toPandas()
    table = np.zeros(int(found["id"].max()) + 1, np.uint64)
    table[found["id"]] = found["frequency"]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(table)
        for batch in batches:
            for part, block, docs, lengths, data in batch.itertuples(index=False):
                ids = codec.decode(data).astype("<u4")
                ends = np.cumsum(lengths)
                begins = ends - lengths
                yield pd.DataFrame({"part": part, "block": block, "doc_id": pd.array(docs, "Int64"), "inside": begins,
                                    "n_tokens": lengths, "ids_crc32": [zlib.crc32(ids[b:e].tobytes()) for b, e in zip(begins, ends)]})

    decoded = blocks.select("part", "block", "doc_ids", "lengths", "data").mapInPandas(
        decode, "part int, block int, doc_id bigint, inside bigint, n_tokens bigint, ids_crc32 bigint")
    earlier = (Window.unboundedPreceding, -1)
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("part_start"))
    starts = blocks.select("part", "block", F.coalesce(F.sum("n_ids").over(
        Window.partitionBy("part").orderBy("block").rowsBetween(*earlier)), F.lit(0)).alias("block_start"))
    return (decoded.join(starts.join(sizes, "part"), ["part", "block"])
            .select("doc_id", (F.col("part_start") + F.col("block_start") + F.col("inside")).alias("start"),
                    "n_tokens", "ids_crc32"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as a token file and report what reading it back gives."""
    docs = corpus.read(spark, folder, "documents")
    path = work_path(spark, "token_files", fresh=True)
    write_token_file(docs, path, tokenizer_file(None, "word_bpe_49k.json"), end_id=2)
    return read_documents(spark, path)
