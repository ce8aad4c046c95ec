"""Token ids of whole texts, fast on text that repeats its words."""

from __future__ import annotations

import os
import re
from array import array
from functools import cache

import numpy as np

# Characters for which this module's split equals the vocabulary file's own:
# ASCII and the letters of Western European languages.
_PLAIN = re.compile(r"[\t\n\r -~À-ÖØ-öø-ÿ]*")
_PIECE = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|'s|'t|'re|'ve|'m|'ll|'d|[^\s0-9a-zß-öø-ÿ]+")
_LETTERS = re.compile(r"[a-zß-öø-ÿ]+")
_GAP = re.compile(r"[ \t\n\r]+")
# Memory for words and word pieces seen before.
REMEMBERED_BYTES = 48 << 20
# What Python needs for an entry beside its characters and ids.
_ENTRY_BYTES = 200


def tokenizer_file(folder: str | None, name: str) -> str:
    """Path of a vocabulary file; the folder defaults to the TOKENIZER_DIR setting."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(path: str):
    """The vocabulary file, read once by each Python process."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _cut_tables() -> tuple[bytes, bytes, bytes]:
    """For each Latin-1 character its lower case, its kind, and the kinds that it is cut from.

    Kinds are bits.  Spaces and apostrophes have none, so nothing is cut beside them.
    """
    lower, kinds, cut_from = bytearray(range(256)), bytearray(256), bytearray(256)
    for code, c in enumerate(map(chr, range(256))):
        if _PLAIN.fullmatch(c) and c not in " \t\n\r'":
            lower[code] = ord(c.lower())
            kinds[code] = 1 if _LETTERS.fullmatch(c.lower()) else 2 if c.isdigit() else 4
            cut_from[code] = 7 if c.isdigit() else 7 - kinds[code]
    return bytes(lower), bytes(kinds), bytes(cut_from)


_LOWER, _KINDS, _CUT_FROM = _cut_tables()


def _pieces(text: str) -> list[str]:
    """A plain text in lower case, cut into its pieces; only words with apostrophes may need more cuts."""
    data = text.encode("latin-1")
    kinds, cut_from = (np.frombuffer(data.translate(table), np.uint8) for table in (_KINDS, _CUT_FROM))
    cuts = np.flatnonzero(kinds[:-1] & cut_from[1:]) + 1
    return np.insert(np.frombuffer(data.translate(_LOWER), np.uint8), cuts, ord(" ")).tobytes().decode("latin-1").split()


class _Words(dict):
    """Ids of words and of their pieces as packed 32-bit integers, computed on first use.

    Once half of the memory is full, the entries become the earlier ones.  Those used
    again are taken over, and the rest is forgotten the next time.
    """

    def __init__(self, path: str):
        from tokenizers import pre_tokenizers

        super().__init__()
        self.whole = _tokenizer(path)
        self.model = self.whole.model
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.bytes_of = {ord(c): level.pre_tokenize_str(c)[0][0]
                         for c in map(chr, [*range(33, 127), *range(0xDF, 0x100)]) if c != "÷"}
        self.earlier: dict[str, bytes] = {}
        self.room = REMEMBERED_BYTES // 2

    def __missing__(self, word: str) -> bytes:
        ids = self.earlier.get(word) or self.computed(word)
        size = len(word) + len(ids) + _ENTRY_BYTES
        if size < REMEMBERED_BYTES // 64:  # long strings hardly ever come again
            if size > self.room:
                self.earlier, self.room = dict(self), REMEMBERED_BYTES // 2
                self.clear()
            self.room -= size
            self[word] = ids
        return ids

    def computed(self, word: str) -> bytes:
        if not _LETTERS.fullmatch(word):
            if not _PLAIN.fullmatch(word) or "<|" in word:
                return array("I", self.whole.encode(word, add_special_tokens=False).ids).tobytes()
            pieces = _PIECE.findall(word.lower())
            if pieces != [word]:
                return b"".join(map(self.__getitem__, pieces))
        # ASCII characters stand for themselves.
        spelled = word if word.isascii() else word.translate(self.bytes_of)
        return array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()


class WordPieceEncoder:
    """Encodes texts with a lower-casing byte-pair vocabulary whose words never join.

    As each word is encoded on its own, the ids of a word seen before are looked
    up.  Plain texts are cut into pieces first, so a word is remembered once, whatever
    its case and the marks around it.  The memory of words is bounded in bytes and ends
    with the encoder.  Words with characters outside the plain range go to the tokenizer itself.
    """

    def __init__(self, path: str):
        self.words = _Words(path)

    def encode(self, text: str) -> bytes:
        """All ids of ``text`` as little-endian unsigned 32-bit integers."""
        words = _pieces(text) if _PLAIN.fullmatch(text) and "<|" not in text else filter(None, _GAP.split(text))
        return b"".join(map(self.words.__getitem__, words))
