"""Byte-level BPE: encode texts into token ids and decode ids back into texts.

A text is cut into words by the vocabulary's split pattern, and every word is merged on its
own: its parts and the ranks of all neighbouring pairs lie in two short contiguous lists; the
smallest rank is searched, the boundary it stands for is deleted, and the two ranks beside it
are refreshed, until no pair can merge. Words of more than ``SHORT_WORD`` bytes take the same
merges from a heap, because repeated searching would grow with the square of their length.

Ids travel packed as little-endian unsigned 32-bit integers in a binary column, four bytes a
token. The vocabulary (a file of fixed size) is read once by the driver and broadcast.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SHORT_WORD = 256
CACHED_WORDS = 1 << 18
CACHED_LENGTH = 48
NO_MERGE = 1 << 40
FILE_NAME = "byte_bpe_50k.json"


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file, and its byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens, merges and special tokens of one vocabulary file."""

    def __init__(self, content: dict, name: str):
        self.name = name
        letters = _byte_letters()
        ids = content["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.tokens = {i: bytes(letters[c] for c in token) for token, i in ids.items() if token not in self.special}
        self.tokens |= {i: token.encode() for token, i in self.special.items()}
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, merge in enumerate(content["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.ranks[ids[left] << 20 | ids[right]] = rank
            self.merged.append(ids[left + right])

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        parts = [self.byte_ids[b] for b in word]
        if len(parts) > SHORT_WORD:
            return self._merge_long(parts)
        rank_of, merged = self.ranks.get, self.merged
        ranks = [rank_of(a << 20 | b, NO_MERGE) for a, b in zip(parts, parts[1:])]
        while ranks:
            lowest = min(ranks)
            if lowest == NO_MERGE:
                break
            i = ranks.index(lowest)
            parts[i] = merged[lowest]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank_of(parts[i - 1] << 20 | parts[i], NO_MERGE)
            if i < len(ranks):
                ranks[i] = rank_of(parts[i] << 20 | parts[i + 1], NO_MERGE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same merges in the same order, each found through a heap."""
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i]
            if j < n and (rank := self.ranks.get(parts[i] << 20 | parts[j])) is not None:
                heap.append((rank, i, parts[i], parts[j])) if not ready else heapq.heappush(heap, (rank, i, parts[i], parts[j]))

        ready = False
        for i in range(n - 1):
            offer(i)
        heapq.heapify(heap)
        ready = True
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= n or parts[j] != right:
                continue
            parts[i], parts[j] = self.merged[rank], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return [p for p in parts if p >= 0]


class _Words(dict):
    """Packed ids by word; unknown words are merged on first use, and the size is bounded."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        packed = np.array(self._vocabulary.merge(word.encode()), "<u4").tobytes()
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = packed
        return packed


class Codec:
    """Encodes and decodes single texts."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = vocabulary.tokens
        self._words = _Words(vocabulary)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._special = {text: np.array([i], "<u4").tobytes() for text, i in vocabulary.special.items()}
        longest_first = sorted(map(regex.escape, self._special), key=len, reverse=True)
        self._parts = regex.compile(f"({'|'.join(longest_first)})").split if longest_first else lambda text: [text]

    def encode(self, text: str) -> bytes:
        """Packed ids of ``text``; the strings of special tokens become those tokens."""
        packed_id = self._words.__getitem__
        return b"".join(
            self._special[part] if part in self._special else b"".join(map(packed_id, self._split(part)))
            for part in self._parts(text)
        )

    def decode(self, packed: bytes) -> str:
        """Text of packed ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(packed, "<u4").tolist())).decode("utf-8", "replace")


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a vocabulary file; by default ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], FILE_NAME), "rb") as file:
        content = file.read()
    return Vocabulary(json.loads(content), hashlib.sha256(content).hexdigest())


#: Codecs of this Python worker by vocabulary, so that later tasks find their words merged.
_CODECS: dict[str, Codec] = {}


def _codec(name: str, shared: Broadcast) -> Codec:
    if name not in _CODECS:
        _CODECS[name] = Codec(shared.value)
    return _CODECS[name]


def _converted(docs: DataFrame, column: str, result: str, kind: pa.DataType, method: str, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with ``column`` replaced by ``result``, converted row by row inside Arrow batches."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [c for c in docs.columns if c not in (column, result)]
    name = vocabulary.name

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change, empty = getattr(_codec(name, shared), method), "" if method == "encode" else b""
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                values = pa.array([change(v.as_py() or empty) for v in part.column(part.num_columns - 1)], kind)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], values], names=[*kept, result])

    schema = docs.select(*kept).withColumn(result, F.lit(None).cast("binary" if method == "encode" else "string")).schema
    return docs.select(*kept, column).mapInArrow(convert, schema)


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """Replace the column ``text`` by its packed token ids in the column ``tokens``.

    A null text counts as empty and has no tokens. Every other column stays; one that is
    already called ``tokens`` gives way. Repeated rows are encoded each on its own.
    """
    return _converted(docs, text, tokens, pa.binary(), "encode", vocabulary)


def decode(docs: DataFrame, vocabulary: Vocabulary, tokens: str = "tokens", text: str = "text") -> DataFrame:
    """Replace the column ``tokens`` of packed ids by the text they stand for in ``text``."""
    return _converted(docs, tokens, text, pa.string(), "decode", vocabulary)


def tokenized(docs: DataFrame, vocabulary: Vocabulary, keep_tokens: bool = True) -> DataFrame:
    """Token ids of every document and digests that pin them and their decoded text.

    One row per row of ``docs``: doc_id, n_tokens, ids_sha256 (of the packed ids),
    decoded_sha256 (of the decoded text in UTF-8) and, if kept, tokens (the packed ids). Texts
    are encoded and decoded in one pass, so a task needs one Python worker.
    """
    shared, name = docs.sparkSession.sparkContext.broadcast(vocabulary), vocabulary.name
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", tokens binary" * keep_tokens
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.binary()][: 4 + keep_tokens]
    names = [column.split()[0] for column in schema.split(", ")]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(name, shared)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = []
                for doc_id, text in zip(*(column.slice(start, 1000) for column in batch.columns)):
                    packed = codec.encode(text.as_py() or "")
                    digests = (hashlib.sha256(x).hexdigest() for x in (packed, codec.decode(packed).encode()))
                    rows.append((doc_id.as_py(), len(packed) // 4, *digests, packed)[: len(types)])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return docs.select("doc_id", "text").mapInArrow(convert, schema)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every text of ``documents``: token counts and digests per document."""
    return tokenized(spark.read.parquet(f"{folder}/documents.parquet"), load_vocabulary(), keep_tokens=False)
