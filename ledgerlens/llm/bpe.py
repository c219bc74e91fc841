"""Byte-pair encoding and decoding with a segment tree over pair ranks.

The leaves of a word's tree hold the merge ranks of its adjacent pairs, and
each inner node the least of its two children, so the root names the leftmost
pair of the lowest rank. A merge changes at most three leaves, and each change
climbs to the root; a word of n symbols takes O(n log n) steps, however long
it is. The trees of many words of like length grow side by side in one array.

White space always ends a token, so documents are cut at ASCII white space
and each distinct piece is encoded once for as long as a worker's cache holds
it.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrow import as_bytes, with_columns

_NONE = 1 << 62
_CACHED = 500_000
# Symbols that are merged side by side.
_PLACES = 1 << 18


class MergeRules:
    """Merges in order of rank: each row holds a left, a right and the merged symbol."""

    def __init__(self, rules: np.ndarray):
        keys = rules[:, 0] << 32 | rules[:, 1]
        self.merged, self.ranks = rules[:, 2], np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]

    def ranked(self, left: np.ndarray, right: np.ndarray, places: np.ndarray, width: int) -> np.ndarray:
        """Rank and place of each pair in one number, so that the least is the
        leftmost pair of the lowest rank; ``_NONE`` for pairs without a rule."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.ranks[at] * width + places, _NONE)

    def apply(self, symbols: np.ndarray) -> np.ndarray:
        """Merge each row of ``symbols`` until no pair with a rule is left.

        Rows are filled up with -1, at least one each, and their length is a
        power of two. A merged pair leaves its symbol in the first place and -1
        in the second.
        """
        words, width = symbols.shape
        places = np.arange(width)
        after = np.tile(np.minimum(places + 1, width - 1), (words, 1))
        before = np.tile(places - 1, (words, 1))
        tree = np.full((words, 2 * width), _NONE)
        tree[:, width:-1] = self.ranked(symbols[:, :-1], symbols[:, 1:], places[:-1], width)
        for level in (1 << b for b in reversed(range(width.bit_length() - 1))):
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
        rows = np.arange(words)
        while True:
            rows = rows[tree[rows, 1] != _NONE]
            if not len(rows):
                return symbols
            rank, first = np.divmod(tree[rows, 1], width)
            second = after[rows, first]
            third, previous = after[rows, second], before[rows, first]
            symbols[rows, first], symbols[rows, second] = self.merged[rank], -1
            after[rows, first], before[rows, third] = third, first
            # The place before the first and that after the last hold -1, so
            # their pairs have no rule.
            changed = np.stack([second, first, previous % width])
            tree[rows, width + changed] = np.stack([
                np.full(len(rows), _NONE),
                self.ranked(symbols[rows, first], symbols[rows, third], first, width),
                self.ranked(symbols[rows, previous], symbols[rows, first], previous, width)])
            at = width + changed
            while at[0, 0] > 1:
                at >>= 1
                tree[rows, at] = np.minimum(tree[rows, 2 * at], tree[rows, 2 * at + 1])


def _byte_characters() -> list[str]:
    """The character that byte-level vocabularies write for each byte:
    printable Latin-1 bytes stand for themselves, the others follow U+00FF."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Codec:
    """Encoder and decoder for a byte-level BPE vocabulary file with word ends.

    Ids are written as little-endian unsigned 32-bit integers.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model, steps = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        if model["type"] != "BPE" or spec["decoder"] or [s["type"] for s in steps] != ["Split", "ByteLevel"]:
            raise ValueError("expected a BPE vocabulary with a split pattern, byte-level symbols and no decoder")
        vocabulary, end = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.rules = MergeRules(np.array([(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]))
        self.inner = np.array([vocabulary[c] for c in _byte_characters()])
        self.final = np.array([vocabulary[c + end] for c in _byte_characters()])
        self.words = regex.compile(steps[0]["pattern"]["Regex"])
        self.special = {t["content"].encode(): np.array([t["id"]], dtype="<u4").tobytes() for t in spec["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(sorted(
            (regex.escape(t["content"]) for t in spec["added_tokens"]), key=len, reverse=True)) + ")"
                                 if self.special else r"(?!)")
        self.tokens = {i: t for t, i in [*vocabulary.items(), *((t["content"], t["id"]) for t in spec["added_tokens"])]}
        self.known: dict[bytes, bytes] = {}

    def _encoded_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of distinct words, those of like length merged together."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        widths = 1 << np.frexp(lengths)[1]
        found: dict[bytes, bytes] = {}
        for width in np.unique(widths).tolist():
            alike = np.flatnonzero(widths == width)
            step = max(1, _PLACES // width)
            for some in (alike[i:i + step] for i in range(0, len(alike), step)):
                chosen = [words[i] for i in some.tolist()]
                symbols = np.full((len(some), width), -1)
                letters = np.frombuffer(b"".join(chosen), dtype=np.uint8)
                symbols[np.arange(width) < lengths[some, None]] = self.inner[letters]
                symbols[np.arange(len(some)), lengths[some] - 1] = self.final[letters[np.cumsum(lengths[some]) - 1]]
                left = self.rules.apply(symbols)
                ids = left[left >= 0].astype("<u4").tobytes()
                ends = (4 * np.cumsum((left >= 0).sum(axis=1))).tolist()
                found.update(zip(chosen, map(ids.__getitem__, map(slice, [0, *ends], ends))))
        return found

    def _split(self, piece: bytes) -> list[bytes]:
        """Normalised words, and special tokens as they are, of a piece."""
        words: list[bytes] = []
        for part in self.cut.split(piece.decode("utf-8", "replace")):
            if part.encode() in self.special:
                words.append(part.encode())
                continue
            part = unicodedata.normalize("NFC", part)
            # Lower case goes character by character, without the rule for a
            # final sigma.
            lowered = part.lower() if "\u03a3" not in part else "".join(map(str.lower, part))
            words += [w.encode() for w in self.words.findall(lowered)]
        return words

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode pieces without white space and keep their ids."""
        plain = [p for p in pieces if p.isalpha()]  # ASCII letters only: one word
        lowered = [p.lower() for p in plain]
        mixed = {p: self._split(p) for p in pieces if not p.isalpha()}
        words = set(lowered).union(*mixed.values()).difference(self.special)
        ids = {**self._encoded_words(list(words)), **self.special}
        self.known.update(zip(plain, map(ids.__getitem__, lowered)))
        self.known.update((p, b"".join(map(ids.__getitem__, found))) for p, found in mixed.items())

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """Ids of UTF-8 texts; none for null."""
        split = [(t or b"").split() for t in texts]
        if len(self.known) > _CACHED:
            self.known.clear()
        if new := list(set().union(*split).difference(self.known)):
            self._learn(new)
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes | None) -> str:
        """The tokens' own text with blanks between, special tokens included."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids or b"", dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(definition: str) -> Codec:
    """One codec for each worker process, with its cache."""
    return Codec(definition)


def _definition(docs: DataFrame, path: str):
    with open(path, encoding="utf-8") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, vocabulary: str, *, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``: the token ids of each text as little-endian
    unsigned 32-bit integers. ``vocabulary`` is the path of the vocabulary file
    on the machine that starts the job; null texts have no ids."""
    definition = _definition(docs, vocabulary)
    return with_columns(docs, text, "ids binary", lambda column: [
        pa.array(_codec(definition.value).encode(as_bytes(column)), pa.binary())])


def decode(rows: DataFrame, vocabulary: str, *, ids: str = "ids") -> DataFrame:
    """``rows`` with ``decoded``: the text of the column ``ids``."""
    definition = _definition(rows, vocabulary)
    return with_columns(rows, ids, "decoded string", lambda column: [
        pa.array([_codec(definition.value).decode(i) for i in column.to_pylist()], pa.string())])


def round_trip(docs: DataFrame, vocabulary: str, *, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` and the ``decoded`` text in place of the text, in
    one pass over the documents."""
    definition = _definition(docs, vocabulary)

    def compute(column: pa.Array) -> list[pa.Array]:
        codec = _codec(definition.value)
        ids = codec.encode(as_bytes(column))
        return [pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.string())]

    return with_columns(docs, text, "ids binary, decoded string", compute, drop_source=True)


def _word_vocabulary(vocabulary: str | None) -> str:
    return vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the
    text decoded from them. ``vocabulary`` defaults to the word vocabulary in
    the folder that ``TOKENIZER_DIR`` names."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return round_trip(docs, _word_vocabulary(vocabulary)).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def tokenized(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each text in ``ids``."""
    return encode(docs, _word_vocabulary(vocabulary))
