"""Mine hard negatives: rows of another label that score almost as high as an anchor's positives.

Scores are inner products of integer vectors. Rows are dealt to blocks of one label, stored
column by column, and every anchor meets every block it needs. A block is scanned vertically: it
adds up one dimension after the other for all rows at once, the anchor's largest components
first, while the smallest and largest values of the dimensions still to come bound what every
row can reach. Rows whose bounds rule them out leave the bitmap of candidates, and only what is
left at the end has an exact score.

Two scans are needed: the first finds each anchor's positives in the blocks of its own label,
the second, in all other blocks, the best rows within the score window of each positive.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwise.sources import storage

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: Scores of negatives as hundredths of the positive's score, at least and at most.
LEAST_PERCENT, MOST_PERCENT = 50, 95
#: Rows of a block on average, and dimensions that are added between two looks at the bounds.
BLOCK = 8192
STEP = 8


class Block:
    """Vectors of one label, column by column, with the range of each column."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        self.columns = np.ascontiguousarray(vectors[order].T)
        self.low, self.high = self.columns.min(1), self.columns.max(1)


def _fitted(vector: np.ndarray, size: int) -> np.ndarray:
    """A vector cut or filled with zeros to ``size`` dimensions."""
    return np.pad(vector[:size], (0, max(0, size - len(vector))))


def scan(block: Block, anchor: np.ndarray, stays) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a block that ``stays`` lets through to the end, and their exact scores.

    ``stays(least, most)`` gets bounds of the scores of the rows still in and says which remain.
    """
    anchor = _fitted(anchor, len(block.columns))
    order = np.argsort(-np.abs(anchor), kind="stable")
    reach = np.sort(np.stack((anchor * block.low, anchor * block.high)), 0)[:, order]
    left = reach.sum(1)
    rows, scores = np.arange(len(block.ids)), np.zeros(len(block.ids), np.int64)
    for start in range(0, len(order), STEP):
        part = order[start : start + STEP]
        columns = block.columns[part] if len(rows) == len(block.ids) else block.columns[part[:, None], rows]
        scores = scores + anchor[part] @ columns
        left = left - reach[:, start : start + STEP].sum(1)
        stay = stays(scores + left[0], scores + left[1])
        if not stay.all():
            rows, scores = rows[stay], scores[stay]
        if not len(rows):
            break
    return rows, scores


def best(block: Block, anchor_id: int, anchor: np.ndarray, count: int) -> list[tuple[int, int]]:
    """The ``count`` highest (id, score) of a block but for the anchor itself, ties by smaller id."""

    def stays(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        wanted = min(count + 1, len(least))  # the anchor may be among them
        return most >= np.partition(least, -wanted)[-wanted] if wanted else most > 0

    rows, scores = scan(block, anchor, stays)
    found = [(int(block.ids[rows[i]]), int(scores[i])) for i in np.lexsort((rows, -scores))[: count + 1]]
    return [f for f in found if f[0] != anchor_id][:count]


def best_within(block: Block, anchor: np.ndarray, windows: np.ndarray, count: int) -> Iterator[tuple[int, int, int]]:
    """For each window (least, most) of scores, the ``count`` highest (window, id, score) in it."""

    def stays(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        stay = np.zeros(len(least), bool)
        for low, high in windows:
            surely = least[(least >= low) & (most <= high)]
            floor = np.partition(surely, -count)[-count] if len(surely) >= count else low
            stay |= (most >= max(low, floor)) & (least <= high)
        return stay

    rows, scores = scan(block, anchor, stays)
    order = np.lexsort((rows, -scores))
    for number, (low, high) in enumerate(windows):
        inside = order[(scores[order] >= low) & (scores[order] <= high)][:count]
        yield from ((number, int(block.ids[rows[i]]), int(scores[i])) for i in inside)


class Part(NamedTuple):
    """Successive rows of one block in an Arrow batch; ``positives`` is empty for the block's own rows."""

    block: tuple
    is_anchor: bool
    ids: np.ndarray
    vectors: list[np.ndarray]
    positives: pa.Array


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Part]:
    for batch in batches:
        keys = np.stack([column.to_numpy(zero_copy_only=False).astype(np.int64) for column in batch.columns[:3]])
        cuts = np.concatenate(([0], np.flatnonzero((np.diff(keys) != 0).any(0)) + 1, [batch.num_rows])) if batch.num_rows else []
        for start, stop in zip(cuts, cuts[1:]):
            ids, vectors, positives = (column.slice(start, stop - start) for column in batch.columns[3:])
            ends = np.cumsum(vectors.value_lengths().to_numpy())[:-1]
            yield Part(tuple(keys[:2, start]), bool(keys[2, start]), ids.to_numpy(), np.split(vectors.flatten().to_numpy(), ends), positives)


def _scanned(rows: DataFrame, anchors: DataFrame, schema: str, find) -> DataFrame:
    """What ``find(block, id, vector, positives)`` returns for every anchor and the block it was sent to."""
    names = [column.split()[0] for column in schema.split(", ")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, ids, vectors, block = None, [], [], None
        for part in _parts(batches):
            if part.block != of:
                of, ids, vectors, block = part.block, [], [], None
            if not part.is_anchor:
                ids.append(part.ids)
                vectors += part.vectors
                continue
            if block is None and vectors:
                size = max(map(len, vectors))
                block = Block(np.concatenate(ids), np.stack([_fitted(v, size) for v in vectors]))
            found = [f for own in zip(part.ids.tolist(), part.vectors, part.positives.to_pylist()) for f in find(block, *own)] if block else []
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * len(names))], names=names)

    both = rows.select("label", "block", F.lit(False).alias("is_anchor"), "vec_id", "vector", F.expr(f"CAST(NULL AS {SCORED})").alias("positives"))
    both = both.unionByName(anchors.select("label", "block", F.lit(True).alias("is_anchor"), "vec_id", "vector", "positives"))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return both.repartition(tasks, "label", "block").sortWithinPartitions("label", "block", "is_anchor").mapInArrow(work, schema)


SCORED = "array<struct<positive_id:bigint,positive_score:bigint>>"


def _first(found: DataFrame, count: int, keys: list[str], side: str) -> DataFrame:
    """The ``count`` best rows of each group by score, ties by smaller id, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{side}_score"), f"{side}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    least_percent: int = LEAST_PERCENT,
    most_percent: int = MOST_PERCENT,
    scale: int = SCALE,
) -> DataFrame:
    """Hard negatives of every anchor: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` holds vec_id, embedding and label. Components count as floor(scale * x). An
    anchor's positives are the rows of its label with the highest scores, without itself. For
    each, the best rows of other labels follow whose score is between ``least_percent`` and
    ``most_percent`` hundredths of the positive's. Ties go to the smaller vec_id.

    Rows with a null vec_id, label or vector, or with a null or non-finite component, take no
    part. Of rows that repeat a vec_id, the smallest (label, vector) counts. A shorter vector
    counts as filled with zeros.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(usable, F.lit(False)))
    rows = rows.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
    rows = storage.stash(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "vectors")
    blocks = storage.stash(rows.groupBy("label").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")), "blocks")
    dealt = rows.join(blocks, "label").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    to_all = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    anchors = rows.where(is_anchor)

    def nearest(block: Block, anchor_id: int, anchor: np.ndarray, _: None) -> Iterator[tuple]:
        return ((anchor_id, *found) for found in best(block, anchor_id, anchor, positives))

    own = anchors.join(blocks, "label").select("vec_id", "vector", "label", to_all, F.expr(f"CAST(NULL AS {SCORED})").alias("positives"))
    near = _first(_scanned(dealt, own, "anchor_id long, positive_id long, positive_score long", nearest), positives, ["anchor_id"], "positive")
    near = storage.stash(near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "positives")

    def almost(block: Block, anchor_id: int, anchor: np.ndarray, known: list[dict]) -> Iterator[tuple]:
        scores = [p["positive_score"] for p in known]
        windows = np.array([(-(-least_percent * s // 100), most_percent * s // 100) for s in scores], np.int64)
        for i, *found in best_within(block, anchor, windows, negatives):
            yield anchor_id, known[i]["positive_id"], scores[i], *found

    others = blocks.select(F.col("label").alias("other"), to_all)
    sent = anchors.join(near, F.col("vec_id") == F.col("anchor_id")).join(others, F.col("label") != F.col("other"))
    sent = sent.select("vec_id", "vector", F.col("other").alias("label"), "block", "positives")
    found = _scanned(dealt, sent, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long", almost)
    found = _first(found, negatives, ["anchor_id", "positive_id"], "negative")
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
