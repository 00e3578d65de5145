"""Near-duplicate vectors: every pair above a cosine, by traversing two cover trees at once.

On unit vectors a cosine is a distance, so the triangle inequality holds. Vectors are dealt to
cells around sampled centres, and each cell (in chunks, if large) becomes a cover tree: nested
levels of nodes whose radii halve. Two trees are traversed together: a pair of nodes too far
apart for their covering radii is dropped with everything below it, a pair so close that all
its vectors must be linked is counted at once, and any other pair is split into its children,
down to single vectors, whose cosines are computed exactly. Pairs of cells are pruned by the
same bound before any vector moves.

Equal vectors count as one with a weight. Tasks return the number of links of each vector and
how vectors hang together, never the pairs, so a dense cluster costs no more output than others.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.llm.components import components
from cardwise.sources import storage

COSINE = 0.95
CELL = 2048
MOST_CELLS = 1024
RADII = (0.32, 0.16, 0.08)
#: Bounds are widened by this much, so that rounding never decides a pair; exact cosines do.
SLACK = 1e-7


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _apart(products: np.ndarray) -> np.ndarray:
    """Distance of unit vectors from their dot products."""
    return np.sqrt(np.maximum(2 - 2 * products, 0))


def _matrix(column: list) -> np.ndarray:
    return np.array(column, np.float64)


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[list, ...]]:
    """Columns of successive rows that agree in their first ``keys`` columns."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for _, own in itertools.groupby(rows, key=lambda row: row[:keys]):
        yield tuple(map(list, zip(*own)))


def cover_levels(units: np.ndarray) -> np.ndarray:
    """Centre of the node of every vector on each level of a cover tree, as vector numbers.

    The centre of a node is also a centre on all finer levels.
    """
    distance = _apart(units @ units.T)
    levels = np.zeros((len(RADII), len(units)), np.int64)
    above = [np.arange(len(units))]
    for level, radius in enumerate(RADII):
        nodes = []
        for left in above:
            while len(left):
                near = distance[left[0], left] <= radius
                near[0] = True
                levels[level, left[near]] = left[0]
                nodes.append(left[near])
                left = left[~near]
        above = nodes
    return levels


class Tree:
    """Vectors of one chunk with the nodes they belong to on every level, coarse to fine.

    The last level has a node for every vector. ``children`` are the nodes one level finer,
    listed by parent.
    """

    def __init__(self, ids: np.ndarray, weights: np.ndarray, vectors: np.ndarray, levels: np.ndarray):
        order = np.lexsort((ids, *levels[::-1]))
        self.ids, self.weights, self.vectors = ids[order], weights[order], vectors[order]
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.units = self.vectors / self.lengths[:, None]
        place = {int(v): i for i, v in enumerate(self.ids)}
        totals = np.concatenate(([0], np.cumsum(self.weights)))
        self.starts, self.ends, self.centres, self.radii, self.totals = [], [], [], [], []
        for level in (*levels[:, order], self.ids):
            start = np.flatnonzero(np.append(True, level[1:] != level[:-1]))
            end = np.append(start[1:], len(level))
            centre = np.array([place[int(v)] for v in level[start]])
            reach = _apart((self.units * self.units[np.repeat(centre, end - start)]).sum(1))
            self.starts.append(start)
            self.ends.append(end)
            self.centres.append(centre)
            self.radii.append(np.where(end - start > 1, np.maximum.reduceat(reach, start), 0))
            self.totals.append(totals[end] - totals[start])

    @classmethod
    def unpacked(cls, packed: list[bytes]) -> Tree:
        """Tree from the bytes of its ids, weights, vectors and levels."""
        ids, weights = (np.frombuffer(x, np.int64) for x in packed[:2])
        return cls(ids, weights, np.frombuffer(packed[2]).reshape(len(ids), -1), np.frombuffer(packed[3], np.int64).reshape(-1, len(ids)))

    def children(self, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First child and number of children of nodes of a level."""
        first = np.searchsorted(self.starts[level + 1], self.starts[level][nodes])
        return first, np.searchsorted(self.starts[level + 1], self.ends[level][nodes]) - first


def traverse(one: Tree, other: Tree, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links between two trees: weight linked to each vector of either, and connecting pairs."""
    reach = np.sqrt(2 - 2 * cosine)
    counts = np.zeros(len(one.ids) + 1, np.int64), np.zeros(len(other.ids) + 1, np.int64)
    joins: list[tuple[np.ndarray, np.ndarray]] = []
    products = one.units[one.centres[0]].astype(np.float32) @ other.units[other.centres[0]].T.astype(np.float32)
    widest = min(2.0, reach + one.radii[0].max() + other.radii[0].max())
    a, b = np.nonzero(products >= np.float32(1 - widest**2 / 2 - 1e-5))
    apart = _apart(np.einsum("ij,ij->i", one.units[one.centres[0][a]], other.units[other.centres[0][b]]))
    close = apart <= reach + one.radii[0][a] + other.radii[0][b] + SLACK
    a, b = a[close], b[close]
    for level in range(len(RADII) + 1):
        last = level == len(RADII)
        x, y = one.centres[level][a], other.centres[level][b]
        if last:
            linked = np.einsum("ij,ij->i", one.vectors[x], other.vectors[y]) / (one.lengths[x] * other.lengths[y]) >= cosine
        else:
            apart = _apart(np.einsum("ij,ij->i", one.units[x], other.units[y]))
            bound = one.radii[level][a] + other.radii[level][b]
            linked = apart + bound <= reach - SLACK
        for tree, mine, theirs, nodes, others, count in ((one, 0, 1, a, b, other), (other, 1, 0, b, a, one)):
            np.add.at(counts[mine], tree.starts[level][nodes[linked]], count.totals[level][others[linked]])
            np.add.at(counts[mine], tree.ends[level][nodes[linked]], -count.totals[level][others[linked]])
        joins.append((x[linked], y[linked]))
        for tree, nodes, partner, flip in ((one, a[linked], y[linked], False), (other, b[linked], x[linked], True)):
            nodes, at = np.unique(nodes, return_index=True)
            sizes = tree.ends[level][nodes] - tree.starts[level][nodes]
            members = np.repeat(tree.starts[level][nodes] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            pair = (members, np.repeat(partner[at], sizes))
            joins.append(pair[::-1] if flip else pair)
        if last:
            break
        open_ = ~linked & (apart <= reach + bound + SLACK)
        (first_a, n_a), (first_b, n_b) = one.children(level, a[open_]), other.children(level, b[open_])
        each = n_a * n_b
        within = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        a = np.repeat(first_a, each) + within // np.repeat(n_b, each)
        b = np.repeat(first_b, each) + within % np.repeat(n_b, each)
    return np.cumsum(counts[0])[:-1], np.cumsum(counts[1])[:-1], *(np.concatenate(side) for side in zip(*joins))


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of each member's component among the numbers below ``size``."""
    root = np.arange(size)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        differ = root[a] != root[b]
        a, b = a[differ], b[differ]
    return root


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links of every vector: vec_id, n_links (other vectors at ``cosine`` or above), component_id.

    ``component_id`` is the smallest vec_id reachable by links. A vector that is null, zero or
    empty, or holds a null or non-finite number, has no links; nor have vectors of different
    lengths with each other. One row per row of ``vectors``, equal vectors included.
    """
    spark = vectors.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    usable = F.coalesce((squares > 0) & (squares < float("inf")), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))
    classes = rows.where("embedding IS NOT NULL").groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))
    classes = storage.stash(classes.withColumn("length", F.size("embedding")), "classes")
    wanted = min(MOST_CELLS, -(-classes.count() // CELL))
    centres: dict[int, np.ndarray] = {}
    #: At most MOST_CELLS vectors reach the driver.
    for row in classes.orderBy(F.xxhash64("id")).limit(wanted).collect():
        centres.setdefault(row["length"], []).append(row["embedding"])
    centres = {length: _units(_matrix(own)) for length, own in centres.items()}
    names = classes.columns

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array(batch.column(3).to_pylist(), int)
            cell, away = np.zeros(len(lengths), np.int64), np.full(len(lengths), 2.0)
            for length in np.unique(lengths):
                if length in centres:
                    own = np.flatnonzero(lengths == length)
                    apart = _apart(_units(_matrix(batch.column(0).take(pa.array(own)).to_pylist())) @ centres[length].T)
                    cell[own], away[own] = apart.argmin(1), apart.min(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(away)], names=[*names, "cell", "away"])

    dealt = storage.stash(classes.mapInArrow(assign, classes.withColumns({"cell": F.lit(0).cast("long"), "away": F.lit(0.0)}).schema), "cells")
    cells = dealt.groupBy("length", "cell").agg(F.max("away").alias("radius"), F.ceil(F.count("*") / CELL).cast("int").alias("chunks"))
    has_centre = F.col("length").isin(*centres) if centres else F.lit(False)
    #: A cell for each centre at most; vectors of other lengths are one cell of their own each.
    known = [tuple(r)[:3] for r in cells.where(has_centre).orderBy("length", "cell").collect()]
    reach, near = np.sqrt(2 - 2 * cosine) + SLACK, []
    for (length, i, r), (other, j, q) in itertools.combinations_with_replacement(known, 2):
        own = centres[length]
        if length == other and (i == j or _apart(own[i] @ own[j]) <= r + q + reach):
            near.append((length, i, j) if (i + j) % 2 else (length, j, i))  # so that each cell comes first as often as second
    alone = cells.where(~has_centre).select("length", F.col("cell").alias("one"), F.col("cell").alias("other"))
    pairs = storage.stash(spark.createDataFrame(near, "length int, one long, other long").unionAll(alone), "pairs")
    chunked = (
        dealt.join(cells.select("length", "cell", "chunks"), ["length", "cell"])
        .select("length", "cell", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int").alias("chunk"), "id", "weight", "embedding")
        .repartition(tasks, "length", "cell", "chunk")
        .sortWithinPartitions("length", "cell", "chunk", "id")
    )

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, cell, chunk, ids, weights, embeddings in _groups(batches, 3):
            vectors = _matrix(embeddings)
            packed = [x.tobytes() for x in (np.array(ids), np.array(weights), vectors, np.array(ids)[cover_levels(_units(vectors))])]
            values = [[length[0]], [cell[0]], [chunk[0]], [packed]]
            types = (pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], names=["length", "cell", "chunk", "tree"])

    trees = storage.stash(chunked.mapInArrow(grow, "length int, cell long, chunk int, tree array<binary>"), "trees")
    side = lambda name: trees.select("length", F.col("cell").alias(name), F.col("chunk").alias(f"{name}_chunk"), F.col("tree").alias(f"{name}_tree"))
    paired = (
        side("one")
        .join(pairs, ["length", "one"])
        .join(side("other"), ["length", "other"])
        .where("one != other OR one_chunk <= other_chunk")
        .select((F.col("one") == F.col("other")) & (F.col("one_chunk") == F.col("other_chunk")), "one_tree", "other_tree")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same, *packed in zip(*batch.columns):
                same, sides = same.as_py(), [Tree.unpacked([x.as_py() for x in tree]) for tree in packed]
                counts_a, counts_b, a, b = traverse(*sides, cosine)
                ids = sides[0].ids if same else np.concatenate([s.ids for s in sides])
                root = ids[_roots(len(ids), a, b if same else b + len(sides[0].ids))]
                counts = counts_a if same else np.concatenate([counts_a, counts_b])
                some = counts > 0
                yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(counts[some]), pa.array(root[some])], names=["id", "links", "root"])

    links = storage.stash(paired.mapInArrow(link, "id long, links long, root long"), "links")
    joined = components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    found = (
        classes.join(links.groupBy("id").agg((F.sum("links") - 1).alias("n_links")), "id", "left")
        .join(joined, "id", "left")
        .select("embedding", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    return rows.join(storage.stash(found, "classes"), "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all ``embeddings`` at a cosine of 0.95, and the vector that each group keeps."""
    found = near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
