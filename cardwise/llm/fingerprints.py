"""Document fingerprints: threshold-scaled sketches of hashed shingles.

A fingerprint keeps every shingle hash of a text below one ``FRACTION`` of the hash range, so
its size follows the text's. The same rule for all texts makes fingerprints mergeable (the union
of two is that of both texts together) and lets a short text be looked for in a very long one:
the share of its hashes that the other holds estimates the share of its shingles. A text of a few
words may have no hash that low; its fingerprint is empty and tells nothing.

Shingles are runs of ``SHINGLE_BYTES`` bytes of UTF-8; a shorter text is one shingle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.llm.texts import SpanHasher, slices

SHINGLE_BYTES = 12
FRACTION = 1 / 16
ROWS_AT_ONCE = 500

RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, contained_next double"
)


class Sketcher:
    """Fingerprints of many texts: sorted distinct 32-bit hashes."""

    def __init__(self, shingle_bytes: int = SHINGLE_BYTES, fraction: float = FRACTION):
        self._length, self._limit = shingle_bytes, int(fraction * 2**32)
        self._hash = SpanHasher(lower=False)

    def __call__(self, column: pa.Array) -> Iterator[np.ndarray]:
        for data, offsets in slices(column):
            starts = np.arange(len(data))
            row_end = np.repeat(offsets[1:], np.diff(offsets))
            hashes = (self._hash(data, starts, np.minimum(starts + self._length, row_end)) >> np.uint64(32)).astype(np.uint32)
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                own = hashes[a : max(b - self._length, a) + 1] if b > a else hashes[:0]
                yield np.unique(own[own < self._limit])


def merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Fingerprint of two texts together, from those of each."""
    return np.union1d(a, b)


def compare(a: np.ndarray, b: np.ndarray) -> tuple[float, float]:
    """Estimated share of common shingles among all, and among those of ``a``.

    Two empty fingerprints are alike (1.0); an empty one and another share nothing.
    """
    if not len(a) or not len(b):
        return (1.0, 1.0) if len(a) == len(b) else (0.0, 0.0)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both), both / len(a)


def _text(sketch: np.ndarray) -> str:
    return sketch.astype(">u4").tobytes().hex()


def _position(bounds: list[int], value: Column) -> Column:
    """How many of the sorted ``bounds`` are at most ``value``, by binary search."""
    if not bounds:
        return F.lit(0)
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(F.lit(bounds), at + step - 1) <= value, at + step).otherwise(at))


def in_order(docs: DataFrame, parts: int) -> DataFrame:
    """Documents in ranges of ascending doc_id, each range followed by the first of the next.

    Adds ``range`` and ``own`` (false for the document of the next range; the last range is
    followed by the very first document) and sorts inside ranges. Ranges begin at quantiles of
    doc_id, so they hold about as many documents each; only their bounds reach the driver.
    """
    shares = [i / parts for i in range(parts)]
    found = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", shares, 100 * parts)).first()
    bounds = sorted({b for b in found[1] or () if b > found[0]})
    here = _position(bounds, F.col("doc_id"))
    also = F.when(F.col("doc_id") == F.lit(found[0]), F.lit(len(bounds))).when(F.array_contains(F.lit(bounds), F.col("doc_id")), here - 1) if bounds else F.lit(0)
    places = F.array(F.struct(here.alias("range"), F.lit(True).alias("own")), F.struct(also.alias("range"), F.lit(False).alias("own")))
    return (
        docs.select("doc_id", "text", F.explode(F.filter(places, lambda p: p["range"].isNotNull())).alias("place"))
        .select("place.range", "place.own", "doc_id", "text")
        .repartitionById(len(bounds) + 1, F.col("range"))
        .sortWithinPartitions("range", F.desc("own"), "doc_id", F.xxhash64("text"))
    )


def _with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each document, its edited text and the likeness to the next document."""
    sketcher = Sketcher()
    last: tuple[int, str, np.ndarray] | None = None
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            own, ids = part.column(1).to_pylist(), part.column(2).to_pylist()
            texts = [t or "" for t in part.column(3).to_pylist()]
            pairs = []
            for mine, doc_id, text, sketch in zip(own, ids, texts, sketcher(part.column(3))):
                if last is not None:
                    pairs.append((last, text, sketch))
                last = (doc_id, text, sketch) if mine else None
            edited = [t[: len(t) - len(t) // 4] + after[: len(t) // 4] for (_, t, _), after, _ in pairs]
            rows = []
            for ((doc_id, text, sketch), _, after), new, changed in zip(pairs, edited, sketcher(pa.array(edited, pa.string()))):
                digest = hashlib.sha256(new.encode()).hexdigest()
                near, next_ = compare(sketch, changed), compare(sketch, after)
                rows.append((doc_id, len(text), digest, _text(sketch), _text(changed), near[0], *next_))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=[c.split()[0] for c in RESULT.split(", ")])


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint of every document beside that of an edited copy and of the next document.

    The edited copy has the last quarter of its characters replaced by as many from the start
    of the next document in ascending doc_id (the first document follows the last). Returns
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint (hexadecimal), near_edited,
    near_next (estimated share of common shingles) and contained_next (the estimated share of
    this text's shingles that the next one holds). A null text counts as empty, with an empty fingerprint. Rows that repeat a doc_id
    follow each other in an order fixed by their texts; an only document is followed by itself.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return in_order(docs, parts).mapInArrow(_with_next, RESULT)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every text of ``documents`` and of its edited copy."""
    return fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))
