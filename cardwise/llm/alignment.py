"""Align the tokens of two tokenizers through the bytes they stand for.

Every tokenizer has an incidence matrix for a text: a row for each token, a column for each byte.
The product of one matrix with the other's transpose holds a number for every two tokens that
overlap, the bytes they share: the overlap links. Places where tokens of both end cut a text into
groups; products of the token-group matrices link tokens that share a group, and since a group's
tokens follow each other, those links are kept as one block each instead of one by one.

Matrices are stored in compressed rows, and products go row by row over non-zero entries only.
Texts are encoded once, several in one matrix; what is kept of each text are its groups' digest
and its linked pairs of ids. How often an id pair is linked in the whole corpus comes from a sum
over those. Pairs that are linked often are few and are sent to every task, at most ``FREQUENT``
of them; the others are joined by shuffle.

The first tokenizer is a byte-level BPE vocabulary, the second a sentencepiece model, whose
pieces start with the blank that it puts before a text; the first gets that blank, too.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.llm import bpe
from cardwise.sources import storage

PIECE_FILE = "piece_bpe_32k.model"
#: Most id pairs whose corpus-wide counts are sent to every task.
FREQUENT = 1 << 18
#: Most distinct id pairs that a task adds up before it passes them on.
HELD = 1 << 20
#: Linked id pairs of a text that have to be looked up by shuffle, and how often each is linked.
RARE = pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())]))
#: Characters of the texts that are aligned in one matrix; a longer text comes alone.
SLICE = 1 << 18


class Rows(NamedTuple):
    """A sparse matrix in compressed rows: row ``i`` has ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def multiply(one: Rows, other: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Non-zero entries of the product of two matrices of ones: row, column, value.

    Every entry (i, k) of ``one`` adds row k of ``other`` to row i of the product. Sums are
    taken over neighbouring equal entries, which suffices where columns ascend in both.
    """
    width = np.diff(other.starts)[one.columns]
    row = np.repeat(np.repeat(np.arange(len(one.starts) - 1), np.diff(one.starts)), width)
    before = np.cumsum(width) - width
    column = other.columns[np.arange(len(row)) + np.repeat(other.starts[one.columns] - before, width)]
    first = np.flatnonzero(np.concatenate(([True], (np.diff(row) != 0) | (np.diff(column) != 0)))[: len(row)])
    return row[first], column[first], np.diff(np.append(first, len(row)))


def token_bytes(sizes: np.ndarray) -> Rows:
    """Incidence of successive tokens of ``sizes`` bytes and the bytes of their text."""
    starts = np.concatenate(([0], np.cumsum(sizes)))
    return Rows(starts, np.arange(starts[-1]))


def transposed(tokens: Rows) -> Rows:
    """Incidence of bytes and tokens, given that of tokens and bytes."""
    n = len(tokens.columns)
    return Rows(np.arange(n + 1), np.repeat(np.arange(len(tokens.starts) - 1), np.diff(tokens.starts)))


def grouped(ends: np.ndarray) -> Rows:
    """Incidence of groups and successive tokens, given the place behind each group's last token."""
    return Rows(np.concatenate(([0], ends)), np.arange(ends[-1] if len(ends) else 0))


def shared_group_links(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens (a, b) that share a group. Their number is the sum of the groups' products of sizes."""
    a, b, _ = multiply(transposed(grouped(a_ends)), grouped(b_ends))
    return a, b


class Aligned(NamedTuple):
    """Tokens of one text or several: links (token of each side, shared bytes) and each side's group ends."""

    a: np.ndarray
    b: np.ndarray
    shared: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray


def align(a_sizes: np.ndarray, b_sizes: np.ndarray) -> Aligned:
    """Overlap links and groups of two sequences of tokens over the same bytes."""
    one, other = token_bytes(a_sizes), token_bytes(b_sizes)
    links = multiply(one, transposed(other))
    ends = np.zeros(one.starts[-1] + 1, bool)
    ends[other.starts[1:]] = True
    a_ends = np.flatnonzero(ends[one.starts[1:]]) + 1
    ends[:] = False
    ends[one.starts[1:]] = True
    return Aligned(*links, a_ends, np.flatnonzero(ends[other.starts[1:]]) + 1)


class Pieces:
    """Encodes texts with a sentencepiece model and knows the bytes of its pieces."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = [self._bytes(i) for i in range(self._model.get_piece_size())]

    def _bytes(self, i: int) -> bytes:
        piece = self._model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


class Aligner:
    """Aligns texts, several at once."""

    def __init__(self, vocabulary: bpe.Vocabulary, pieces: Pieces):
        ordinary = {token: i for i, token in vocabulary.tokens.items() if i not in vocabulary.special.values()}
        self._encode = tiktoken.Encoding(vocabulary.name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ordinary, special_tokens={}).encode_ordinary
        self._pieces = pieces
        self._a_sizes = np.zeros(max(vocabulary.tokens) + 1, np.int64)
        self._a_sizes[list(vocabulary.tokens)] = list(map(len, vocabulary.tokens.values()))
        self._b_sizes = np.array(list(map(len, pieces.bytes)))
        ids = range(max(len(self._a_sizes), len(self._b_sizes)))
        self._written = np.array([b"%d%c" % (i, mark) for mark in b",|;" for i in ids])
        self._step = len(ids)

    def _tokens(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids of both sides for every text; none where their bytes differ from the text's."""
        nothing = np.zeros(0, np.int64)
        for text, b in zip(texts, self._pieces.encode(texts)):
            whole = f" {text}"
            a = np.array(self._encode(whole), np.int64) if text else nothing
            data = whole.encode()
            same = text and self._a_sizes[a].sum() == len(data) and b"".join(map(self._pieces.bytes.__getitem__, b)) == data
            yield (a, np.array(b, np.int64)) if same else (nothing, nothing)

    def links(self, texts: list[str]) -> Iterator[tuple]:
        """Ids of both sides, links and group ends of every text."""
        for a, b in self._tokens(texts):
            found = align(self._a_sizes[a], self._b_sizes[b])
            named = lambda names, columns: [dict(zip(names, row)) for row in zip(*(c.tolist() for c in columns))]
            yield a, b, named(("a", "b", "shared"), found[:3]), named(("a_end", "b_end"), found[3:])

    def digests(self, texts: list[str]) -> Iterator[tuple]:
        """n_a, n_b, n_groups, n_shared (links of tokens that share a group), groups_sha256, pairs and times of every text.

        ``pairs`` are the distinct linked id pairs, packed as 64-bit numbers a << 32 | b, and
        ``times`` how often each is linked.
        """
        tokens = list(self._tokens(texts))
        a, b = (np.concatenate(side) if side else np.zeros(0, np.int64) for side in zip(*tokens))
        found = align(self._a_sizes[a], self._b_sizes[b])
        a_counts, b_counts = np.diff(found.a_ends, prepend=0), np.diff(found.b_ends, prepend=0)
        comma, bar, semicolon = 0, self._step, 2 * self._step
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.repeat(found.b_ends - b_counts, a_counts)] = a + comma
        written[np.arange(len(b)) + np.repeat(found.a_ends, b_counts)] = b + comma
        written[found.a_ends + found.b_ends - b_counts - 1] += bar
        written[found.a_ends + found.b_ends - 1] += semicolon
        pairs = a[found.a] << 32 | b[found.b]
        at_a = at_b = 0
        for own_a, own_b in tokens:
            to_a, to_b = at_a + len(own_a), at_b + len(own_b)
            groups = slice(*np.searchsorted(found.a_ends, (at_a, to_a), "right"))
            text = self._written[written[at_a + at_b : to_a + to_b]].tobytes().translate(None, b"\0")[:-1]  # without the padding
            links = np.sort(pairs[slice(*np.searchsorted(found.a, (at_a, to_a)))])
            first = np.flatnonzero(np.concatenate(([True], links[1:] != links[:-1]))[: len(links)])
            digest = hashlib.sha256(text).hexdigest() if text else ""
            n_shared = int(a_counts[groups] @ b_counts[groups])
            yield len(own_a), len(own_b), groups.stop - groups.start, n_shared, digest, links[first].tobytes(), np.diff(np.append(first, len(links))).astype(np.uint32).tobytes()
            at_a, at_b = to_a, to_b


#: Aligners of this Python worker by their files' digests, so that later tasks find words merged.
_ALIGNERS: dict[str, Aligner] = {}


def _aligner(name: str, files: Broadcast) -> Aligner:
    if name not in _ALIGNERS:
        vocabulary, model = files.value
        _ALIGNERS[name] = Aligner(vocabulary, Pieces(model))
    return _ALIGNERS[name]


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Successive texts, about ``SLICE`` characters at a time, with the number of the first."""
    start, size, held = 0, 0, []
    for text in texts:
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= SLICE:
            yield start, held
            start, size, held = start + len(held), 0, []
    if held:
        yield start, held


def _by_text(docs: DataFrame, vocabulary: bpe.Vocabulary, piece_path: str, schema: str, kinds: list[pa.DataType], method: str) -> DataFrame:
    """doc_id and what ``method`` of an aligner returns for every text."""
    with open(piece_path, "rb") as file:
        model = file.read()
    shared, name = docs.sparkSession.sparkContext.broadcast((vocabulary, model)), vocabulary.name + hashlib.sha256(model).hexdigest()
    names = [column.split()[0] for column in schema.split(", ")]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = getattr(_aligner(name, shared), method)
        for batch in batches:
            for start, texts in _slices(batch.column(1)):
                ids = batch.column(0).slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, t) for c, t in zip(zip(*compute(texts)), kinds))], names=["doc_id", *names])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(convert, f"doc_id long, {schema}")


def token_links(docs: DataFrame, vocabulary: bpe.Vocabulary, piece_path: str) -> DataFrame:
    """Both token sequences of every text and how they hang together: doc_id, a_ids, b_ids, links, groups.

    ``links`` are overlapping tokens (a, b, shared: places in the sequences and common bytes),
    ``groups`` the places (a_end, b_end) behind each group; all tokens of a group are linked
    with each other in the sense of sharing it. A text that is null or empty, or that one side
    does not restore byte by byte, has no tokens. One row per row of ``docs``.
    """
    ids, link, group = pa.list_(pa.int32()), [(n, pa.int32()) for n in ("a", "b", "shared")], [(n, pa.int32()) for n in ("a_end", "b_end")]
    kinds = [ids, ids, pa.list_(pa.struct(link)), pa.list_(pa.struct(group))]
    schema = "a_ids array<int>, b_ids array<int>, links array<struct<a:int,b:int,shared:int>>, groups array<struct<a_end:int,b_end:int>>"
    return _by_text(docs, vocabulary, piece_path, schema, kinds, "links")


def aligned_texts(docs: DataFrame, vocabulary: bpe.Vocabulary, piece_path: str) -> DataFrame:
    """Sizes, groups' digest and linked id pairs of every text: doc_id, n_a, n_b, n_groups, n_shared, groups_sha256, pairs, times. Stored."""
    schema = "n_a long, n_b long, n_groups long, n_shared long, groups_sha256 string, pairs binary, times binary"
    kinds = [pa.int64()] * 4 + [pa.string(), pa.binary(), pa.binary()]
    return storage.stash(_by_text(docs, vocabulary, piece_path, schema, kinds, "digests"), "aligned")


def _unpacked(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs, times and row number of every pair of a batch whose last columns are pairs and times."""
    pairs, times = ([np.frombuffer(v.as_buffer(), kind) for v in column] for column, kind in zip(batch.columns[-2:], (np.int64, np.uint32)))
    rows = np.repeat(np.arange(len(pairs)), list(map(len, pairs)))
    return (np.concatenate(pairs), np.concatenate(times).astype(np.int64), rows) if pairs else (rows, rows, rows)


def _added(pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    known, place = np.unique(pairs, return_inverse=True)
    sums = np.zeros(len(known), np.int64)
    np.add.at(sums, place, times)
    return known, sums


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How often each id pair is linked in all texts: pair, n, best (no pair with the same second id has more). Stored."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.int64), np.zeros(0, np.int64)
        out = lambda: pa.RecordBatch.from_arrays([pa.array(c) for c in held], names=["pair", "n"])
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                pairs, times, _ = _unpacked(batch.slice(start, 500))
                held = _added(np.concatenate((held[0], pairs)), np.concatenate((held[1], times)))
                if len(held[0]) > HELD:
                    yield out()
                    held = np.zeros(0, np.int64), np.zeros(0, np.int64)
        yield out()

    sums = aligned.select("pairs", "times").mapInArrow(add, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    sums = storage.stash(sums, "pair_sums")
    second = lambda: (F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))).alias("second")
    most = sums.groupBy(second()).agg(F.max("n").alias("most"))
    return storage.stash(sums.select("pair", "n", second()).join(most, "second").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "pair_counts")


def _frequent(counts: DataFrame, limit: int) -> tuple[np.ndarray, ...]:
    """The most frequent pairs, by whole powers of two of their counts, ``limit`` of them at most."""
    power = F.floor(F.log2("n"))
    least, total = 64, 0
    for row in sorted(counts.groupBy(power.alias("power")).count().collect(), reverse=True):
        total += row["count"]
        if total > limit:
            break
        least = row["power"]
    found = counts.where(power >= least).toPandas().sort_values("pair")
    return found["pair"].to_numpy(np.int64), found["n"].to_numpy(np.int64), found["best"].to_numpy(bool)


def link_statistics(docs: DataFrame, vocabulary: bpe.Vocabulary, piece_path: str, frequent: int = FREQUENT) -> DataFrame:
    """Tokens, groups and links of every text, and how usual its links are in the corpus.

    One row per row of ``docs``: doc_id, n_a, n_b, n_groups, n_links, n_best (links that no
    other first id has more often with the same second id), count_sum (corpus-wide counts
    summed over the links), groups_sha256, n_shared (pairs of tokens that share a group). Texts without tokens have zeros and an empty digest.
    """
    aligned = aligned_texts(docs, vocabulary, piece_path).withColumn("row", F.monotonically_increasing_id())
    counts = pair_counts(aligned)
    known = docs.sparkSession.sparkContext.broadcast(_frequent(counts, frequent))
    kept = ["row", "doc_id", "n_a", "n_b", "n_groups", "n_shared", "groups_sha256"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = (np.append(column, 0) for column in known.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                pairs, times, rows = _unpacked(part)
                at = np.searchsorted(pair[:-1], pairs)
                found = (pair[at] == pairs) & (at < len(pair) - 1)
                total = lambda values: pa.array(np.bincount(rows, values, part.num_rows).astype(np.int64))
                exact = np.zeros(part.num_rows, np.int64)
                np.add.at(exact, rows, np.where(found, times * n[at], 0))
                rare = [[] for _ in range(part.num_rows)]
                for i in np.flatnonzero(~found).tolist():
                    rare[rows[i]].append((int(pairs[i]), int(times[i])))
                arrays = [*part.columns[:-2], total(times), total(np.where(found, times * best[at], 0)), pa.array(exact), pa.array(rare, RARE)]
                yield pa.RecordBatch.from_arrays(arrays, names=[*kept, "n_links", "n_best", "count_sum", "rare"])

    schema = aligned.select(*kept).withColumns({c: F.lit(0).cast("long") for c in ("n_links", "n_best", "count_sum")})
    schema = schema.withColumn("rare", F.lit(None).cast("array<struct<pair:long,times:long>>")).schema
    found = storage.stash(aligned.select(*kept, "pairs", "times").mapInArrow(look_up, schema), "links")
    rare = found.where(F.size("rare") > 0).select("row", F.inline("rare")).join(counts, "pair")
    rare = rare.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_sum"))
    plus = lambda column, more: (F.col(column) + F.coalesce(more, F.lit(0))).alias(column)
    return found.join(rare, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", plus("n_best", "more_best"), plus("count_sum", "more_sum"), "groups_sha256", "n_shared")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align byte-level BPE and piece tokens of every text of ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return link_statistics(docs, bpe.load_vocabulary(), os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE))
