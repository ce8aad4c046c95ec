"""Toxicity scores that see through disguised spelling.

Insults are often hidden from word lists: letters become digits or signs, are
repeated, or stand apart.  Such spellings are read as the output of a noisy channel.
Each one becomes a lattice of the letters that every character may stand for, and the
Viterbi algorithm picks the path that a character model, counted over the whole corpus,
finds likeliest.  Texts are scored with the restored words beside their plain ones.

What gives a text away is learned from labelled texts: word beginnings, so that
inflected forms count too, that occur in far more toxic texts than chance allows.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm import corpus
from rentlens.session import stored

REJECTED = 0.7
# Labelled texts used for training; more would not change what is learned.
TRAINING_TEXTS = 10_000

# What a disguising character may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou",
}
_SIGNS = re.escape("".join(STANDS_FOR))
_WORD = re.compile(r"[^\W\d_]+")
_SPACED = re.compile(rf"(?<![^\W_])[a-z{_SIGNS}](?: [a-z{_SIGNS}]){{2,}}(?![^\W_])")
_JOINED = re.compile(rf"[a-z{_SIGNS}](?:[._\-][a-z{_SIGNS}]){{2,}}")
_REPEATED = re.compile(r"([a-z])\1\1")
_DISGUISED = re.compile(rf"(?=[{_SIGNS}]*[a-z])(?=[a-z]*[{_SIGNS}])[a-z{_SIGNS}]{{3,}}")
LETTERS = 27  # a to z, and 0 for the edge of a word


def count_letters(docs: DataFrame) -> np.ndarray:
    """How often each run of three characters occurs in the corpus, as a cube."""
    code = np.zeros(256, np.int64)
    for at in range(26):
        code[65 + at] = code[97 + at] = at + 1

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(LETTERS ** 3, np.int64)
        for batch in batches:
            for text in batch["text"]:
                c = code[np.frombuffer(b"  " + (text or "").encode() + b"  ", np.uint8)]
                total += np.bincount(c[:-2] * LETTERS ** 2 + c[1:-1] * LETTERS + c[2:], minlength=LETTERS ** 3)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"run": seen, "n": total[seen]})

    counts = docs.select("text").mapInPandas(count, "run int, n bigint").groupBy("run").agg(F.sum("n").alias("n")).toPandas()
    cube = np.zeros(LETTERS ** 3)
    cube[counts["run"]] = counts["n"]
    return cube.reshape(LETTERS, LETTERS, LETTERS)


class Restorer:
    """Finds disguised words and decodes them under a character model."""

    def __init__(self, counts: np.ndarray):
        pairs = counts.sum(axis=0)
        single = (pairs.sum(axis=0) + 1) / (pairs.sum() + LETTERS)
        after_one = (pairs + 5 * single) / (pairs.sum(axis=1, keepdims=True) + 5)
        after_two = (counts + 5 * after_one[None]) / (counts.sum(axis=2, keepdims=True) + 5)
        self.cost = (-np.log(after_two)).tolist()

    def decode(self, written: str) -> str:
        """The likeliest letters behind ``written``; a run of one character may stand for one letter or two."""
        paths = {(0, 0): (0.0, None)}  # the last two letters: cost, and the way there
        for m in re.finditer(r"(.)\1*", written):
            options = [m[1]] if m[1].isalpha() else list(STANDS_FOR[m[1]])
            options += [o * 2 for o in options] if len(m[0]) > 1 else []
            reached: dict[tuple[int, int], tuple] = {}
            for (a, b), (cost, way) in paths.items():
                for option in options:
                    x, y, total = a, b, cost
                    for letter in option:
                        z = ord(letter) - 96
                        total += self.cost[x][y][z]
                        x, y = y, z
                    if (x, y) not in reached or total < reached[x, y][0]:
                        reached[x, y] = (total, (option, way))
            paths = reached
        _, way = min(((cost + self.cost[a][b][0], way) for (a, b), (cost, way) in paths.items()), key=lambda found: found[0])
        letters = []
        while way:
            option, way = way
            letters.append(option)
        return "".join(reversed(letters))

    def words_in(self, token: str) -> list[str]:
        """Words of a stretch without white space, in lower case; a disguised one is added restored."""
        words = _WORD.findall(token)
        if token.isalpha() and not _REPEATED.search(token):
            return words
        # A sign at the end may be a letter or punctuation; long runs say no more than two characters.
        whole = re.sub(r"(.)\1{2,}", r"\1\1", token.strip(".,;:?\"'").rstrip(".,;:?)\"'"))
        for core in dict.fromkeys((whole, whole.rstrip("!*$|(+.,;:?)\"'"))):
            if _JOINED.fullmatch(core):
                words.append(self.decode(re.sub(r"[._\-]", "", core)))
            elif _DISGUISED.fullmatch(core):
                words.append(self.decode(core))
        words += [self.decode(w) for w in words if w.isascii() and _REPEATED.search(w)]
        return words

    def spaced_words(self, text: str, tokens: set[str]) -> list[str]:
        """Restored runs of letters that stand apart; several words may run together in one."""
        if sum(len(t) == 1 for t in tokens) < 2:
            return []
        return [self.decode(m[0].replace(" ", "")) for m in _SPACED.finditer(text)]


class Scorer:
    """Probability that a text is toxic, from the telling beginnings among its words."""

    def __init__(self, counts: np.ndarray, telling: list[str], weights: list[float]):
        self.counts, self.telling, self.weights = counts, tuple(telling), weights
        self.restorer: Restorer | None = None
        self.known: dict[str, bool] = {}

    def tells(self, token: str) -> bool:
        found = self.known.get(token)
        if found is None:
            if len(self.known) > 200_000:
                self.known.clear()
            found = self.known[token] = any(w.startswith(self.telling) for w in self.restorer.words_in(token))
        return found

    def traits(self, text: str) -> list[float]:
        if self.restorer is None:
            self.restorer = Restorer(self.counts)
        text = text.lower()
        tokens = set(text.split())
        n = sum(map(self.tells, tokens))
        n += sum(t in run for run in self.restorer.spaced_words(text, tokens) for t in self.telling)
        return [1.0, float(n > 0)]

    def score(self, text: str) -> float:
        z = sum(w * x for w, x in zip(self.weights, self.traits(text)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def telling_beginnings(words: DataFrame, toxic_share: float) -> list[str]:
    """Word beginnings that toxic texts have and clean ones hardly ever.

    ``words`` holds ``word, toxic, clean``: in how many different surroundings a
    word was seen in texts of either kind.  Near copies repeat the surroundings,
    so their other words don't pass for telling ones.  A beginning must occur so
    often that chance would not give one such among all that were tried.
    """
    starts = (words.select(F.explode(F.transform(
        F.sequence(F.lit(3), F.least(F.greatest(F.length("word"), F.lit(3)), F.lit(12))),
        lambda n: F.col("word").substr(F.lit(1), n))).alias("start"), "toxic", "clean")
        .groupBy("start").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    starts = stored(starts.filter(F.col("toxic") > 0), "beginnings")
    least = (math.log(max(starts.count(), 1)) + 4.6) / -math.log(min(max(toxic_share, 1e-6), 0.9))
    found = starts.filter((F.col("toxic") >= least) & (F.col("clean") <= 0.05 * F.col("toxic"))).toPandas()
    counts = dict(zip(found["start"], found["toxic"]))
    chosen: list[str] = []
    # Of beginnings that extend each other one is kept: the longest that loses almost nothing.
    for start in sorted(counts, key=lambda w: (-counts[w], w)):
        if not any(start.startswith(c) or c.startswith(start) for c in chosen):
            chosen.append(max((w for w in counts if w.startswith(start) and counts[w] >= 0.95 * counts[start]), key=len))
    return chosen


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> list[float]:
    """Weights of a logistic regression by Newton's method, with a small penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w.tolist()


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> Scorer:
    """Learn from at most ``limit`` labelled texts, chosen by a hash of their id; copies count once.

    ``labels`` holds ``doc_id, toxic``.  The character model is counted over all
    of ``docs``.  Without labelled texts every score is one half.
    """
    counts = count_letters(docs)
    chosen = labels.filter(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = stored(docs.select("doc_id", "text").filter(F.col("text").isNotNull())
                   .join(F.broadcast(chosen), "doc_id").dropDuplicates(["text"]), "labelled")

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        restorer = Restorer(counts)
        for batch in batches:
            for toxic, text in zip(batch["toxic"], batch["text"]):
                tokens = text.lower().split()
                around = zip(["", *tokens], tokens, [*tokens[1:], ""])
                first = {w: f"{a} {b}" for a, token, b in around for w in restorer.words_in(token)}
                yield pd.DataFrame({"word": list(first), "around": list(first.values()), "toxic": toxic})

    seen = texts.mapInPandas(split, "word string, around string, toxic int").select(
        "word", F.xxhash64("around").alias("around"), "toxic").distinct()
    words = seen.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    share = texts.agg(F.avg("toxic")).first()[0]
    if share is None:
        return Scorer(counts, ["\0"], [0.0, 0.0])
    telling = telling_beginnings(words, share) or ["\0"]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(counts, telling, [])
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "traits": [scorer.traits(t) for t in batch["text"]]})

    measured = texts.mapInPandas(measure, "toxic int, traits array<double>").toPandas()
    return Scorer(counts, telling, fit_logistic(np.array(measured["traits"].tolist()), measured["toxic"].to_numpy(float)))


def score(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """``doc_id, score`` of every whole text, from 0 to 1; a null text counts as empty."""
    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [scorer.score(t or "") for t in batch["text"]]})
    return docs.select("doc_id", "text").mapInPandas(each, "doc_id bigint, score double")


def held_out(doc_id: str = "doc_id"):
    """True for the third of the documents that training never sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out third."""
    docs = corpus.read(spark, folder, "documents")
    labels = corpus.read(spark, folder, "labels").filter(~held_out())
    return score(docs, train(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= REJECTED).cast("int").alias("predicted"))
