"""Near-duplicate documents: MinHash candidates, verified step by step with Bayesian bounds.

A document is the set of its five-word shingles. Documents with equal sets are one class from
the start. Classes that agree on a whole band of their MinHash signatures are candidates, and
candidates that hang together form a group; documents of different groups are not compared.
Within a group, signatures are compared a few hashes at a time, and a pair is given up as soon
as the posterior probability that its similarity reaches the threshold falls under ``MISS``.
What survives is verified on the full shingle sets, unless it is already known to hang
together.

A large group is dealt at random to chunks, and a few of its documents go to every chunk. Tasks
compare the documents of one chunk and return only how they hang together. Copies that were
edited apart are often close to their common original alone, so the document of each chunk with
the most likely links is noted, and in a second deal the best of those go to every chunk. Most of
a group of near copies is then one component after work that grows with its size, not with its
square. What that leaves apart is settled exactly: in every band bucket whose documents lie in several components,
the signatures of documents outside the largest one are compared with all others. The pairs that
survive are verified where they are found, the most similar first, and only while their components
are still apart.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwise.llm.components import components
from cardwise.llm.texts import Shingler, mix64
from cardwise.sources import storage

BANDS, ROWS = 32, 8
THRESHOLD_PERCENT = 80
STEP = 16
MISS = 1e-6
#: Most documents, and most bytes of shingle hashes, that are compared at once on average.
CHUNK = 64
CHUNK_BYTES = 1 << 22
#: How many documents of a large group, on average, go to all of its chunks.
BRIDGES = 8
#: Signatures on either side of one comparison of a band bucket.
SIDE = 1024
#: Most bytes of shingle hashes on either side, on average.
SIDE_BYTES = 1 << 24
#: Sides of that comparison: documents outside the bucket's main component against all documents.
ANY_OF_MAIN, ANY, OTHER = 0, 1, 2

_SEEDS = mix64(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))
_FACTORS = ((_SEEDS >> np.uint64(32)).astype(np.uint32) | np.uint32(1))[:, None]
_FLIPS = _SEEDS.astype(np.uint32)[:, None]


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash signature of a set of 64-bit shingle hashes."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    parts = [((short[k : k + 2048] ^ _FLIPS) * _FACTORS).min(1) for k in range(0, len(short), 2048)]
    return np.minimum.reduce(parts)


def band_keys(signature: np.ndarray) -> list[int]:
    """One 64-bit key for each band of a signature."""
    weights = mix64(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    sums = (mix64(signature.reshape(BANDS, ROWS).astype(np.uint64) + np.uint64(1)) * weights).sum(1)
    return mix64(sums + np.arange(BANDS, dtype=np.uint64)).view(np.int64).tolist()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shingler = Shingler()
    for batch in batches:
        rows = []
        for doc_id, shingles in zip(batch.column(0).to_pylist(), shingler(batch.column(1))):
            digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None
            rows.append((doc_id, len(shingles), digest, band_keys(signature(shingles)) if len(shingles) else None))
        types = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
        columns = zip(*rows) if rows else ((),) * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "n_shingles", "digest", "bands"])


def least_matches(percent: int) -> list[int]:
    """Matches needed after each step of compared hashes for a pair to stay in.

    With a uniform prior, ``m`` matches among ``n`` hashes leave similarities distributed as
    Beta(m + 1, n - m + 1); the pair stays while the part above the threshold exceeds ``MISS``.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    above, needed, m = grid >= percent / 100, [], 0
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        while m < n:
            log = m * np.log(grid) + (n - m) * np.log1p(-grid)
            density = np.exp(log - log.max())
            if density[above].sum() > MISS * density.sum():
                break
            m += 1
        needed.append(m)
    return needed


def _survivors(one: np.ndarray, other: np.ndarray, a: np.ndarray, b: np.ndarray, needed: list[int]) -> tuple[np.ndarray, ...]:
    """Pairs (a, b) of rows of two signature tables that stay in to the end, and their matches."""
    matches = np.zeros(len(a), int)
    for step, least in enumerate(needed):
        part = slice(step * STEP, (step + 1) * STEP)
        matches += (one[a, part] == other[b, part]).sum(1)
        stay = matches >= least
        a, b, matches = a[stay], b[stay], matches[stay]
    return a, b, matches


class _Forest:
    """Which names hang together, joined one link at a time."""

    def __init__(self) -> None:
        self._up: dict[int, int] = {}

    def root(self, name: int) -> int:
        while (above := self._up.get(name, name)) != name:
            self._up[name] = self._up.get(above, above)
            name = above
        return name

    def join(self, one: int, other: int) -> None:
        self._up[self.root(one)] = self.root(other)

    def links(self) -> list[tuple[int, int]]:
        return [(name, self.root(name)) for name in list(self._up)]


def _alike(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether the common part of two sets reaches the threshold."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def _grouped(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[Iterator[tuple]]:
    """Rows of successive groups that agree in their first ``keys`` columns, one group at a time."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return (own for _, own in itertools.groupby(rows, key=lambda row: row[:keys]))


def _hub(size: int, a: np.ndarray, b: np.ndarray, matches: np.ndarray, percent: int) -> tuple[int, int]:
    """Which of ``size`` documents is likely to have the most links, and how many."""
    likely = 100 * matches >= percent * BANDS * ROWS
    links = np.bincount(np.concatenate((a[likely], b[likely])), minlength=size)
    return int(links.argmax()), int(links.max())


def _as_links(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*links) if links else ((), ()))], names=["a", "b"])


def _together(rows: DataFrame, keys: list[str], *order: str) -> DataFrame:
    """Bring the rows that agree in ``keys`` into one task, one group after the other."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *keys).sortWithinPartitions(*keys, *order)


def _with_shingles(found: DataFrame) -> DataFrame:
    """``found`` with its last column, the text, replaced by the packed hashes of its shingles."""
    names = [*found.columns[:-1], "shingles"]

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingler(batch.column(len(names) - 1))], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], sets], names=names)

    return found.mapInArrow(shingle, found.select(*names[:-1], F.lit(b"").alias("shingles")).schema)


def _within_chunks(found: DataFrame, percent: int, everywhere: Column, deal: int) -> DataFrame:
    """Links found by comparing the documents of every chunk of a group with each other. Stored.

    Documents for which ``everywhere`` holds go to all chunks of their group; ``deal`` varies
    the chunks of the others. Returns links (a, b) and for each chunk its ``hub`` with its
    likely number of links and the group.
    """
    needed = least_matches(percent)
    names = ["a", "b", "group", "hub", "links"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in _grouped(batches, 2):
            groups, _, ids, packed = zip(*own)
            sets = [np.frombuffer(s, np.uint64) for s in packed]
            signatures, forest = np.stack([signature(s) for s in sets]), _Forest()
            a, b, matches = _survivors(signatures, signatures, *np.triu_indices(len(sets), 1), needed)
            for i in np.argsort(-matches, kind="stable").tolist():
                x, y = int(a[i]), int(b[i])
                if forest.root(ids[x]) != forest.root(ids[y]) and _alike(sets[x], sets[y], percent):
                    forest.join(ids[x], ids[y])
            hub, links = _hub(len(sets), a, b, matches, percent)
            rows = [(x, y, None, None, None) for x, y in forest.links()] + [(None, None, groups[0], ids[hub], links)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)

    own = F.pmod(F.xxhash64("doc_id", F.lit(deal)), F.col("chunks"))
    chunks = F.when(everywhere, F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).otherwise(F.array(own))
    placed = found.select("group", F.explode(chunks).alias("chunk"), "doc_id", "shingles")
    return storage.stash(_together(placed, ["group", "chunk"]).mapInArrow(compare, ", ".join(f"{n} long" for n in names)), "chunk_links")


def _chunk_links(found: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) of all groups, after two deals of those that take several chunks."""
    some = F.pmod(F.xxhash64("doc_id", F.lit("bridge")), F.col("size")) < BRIDGES
    first = _within_chunks(found, percent, some, 0)
    best = Window.partitionBy("group").orderBy(F.desc("links"), "hub")
    hubs = first.where("hub IS NOT NULL").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= BRIDGES)
    hubs = storage.stash(hubs.select(F.col("hub").alias("doc_id"), F.lit(True).alias("is_hub")), "hubs")
    large = found.where("chunks > 1").join(hubs, "doc_id", "left")
    second = _within_chunks(large, percent, F.col("is_hub"), 1)
    return first.unionAll(second).where("a IS NOT NULL").select("a", "b")


def _open_survivors(own: list[tuple], needed: list[int]) -> tuple[np.ndarray, ...]:
    """Pairs of rows of one block that may be alike although their components are apart, and their matches.

    The rows are (band, row, col, side, doc_id, part, signature and bands, ...). A pair that
    shares several bands is returned for the first of them alone.
    """
    band, _, _, sides, ids, parts, packed, *_ = zip(*own)
    sides, ids, parts = np.array(sides), np.array(ids), np.array(parts)
    signatures = np.stack([np.frombuffer(s, np.uint16, BANDS * ROWS) for s in packed])
    keys = np.stack([np.frombuffer(s, np.int64, BANDS, 2 * BANDS * ROWS) for s in packed])
    any_, others, found = np.flatnonzero(sides != OTHER), np.flatnonzero(sides == OTHER), [(np.zeros(0, int),) * 3]
    for start in range(0, len(others), 128):
        a, b = (x.ravel() for x in np.meshgrid(others[start : start + 128], any_, indexing="ij"))
        apart = (parts[a] != parts[b]) & ((sides[b] == ANY_OF_MAIN) | (ids[a] < ids[b]))
        a, b, matches = _survivors(signatures, signatures, a[apart], b[apart], needed)
        first = keys[a, (keys[a] == keys[b]).argmax(1)] == band[0]
        found.append((a[first], b[first], matches[first]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _open_links(large: DataFrame, places: DataFrame, percent: int) -> DataFrame:
    """Links between components that are apart so far although documents of both are alike. Stored.

    ``places`` holds doc_id, band, part, the component of the document, and n_shingles. Only band
    buckets with several parts are looked at, in blocks of bounded size. A first pass moves
    signatures and notes which documents of a block have a likely partner there; a second one brings
    the full sets of those and verifies their pairs on the spot. Pairs are never stored, since their
    number may grow with the square of a group; only how the parts of a block hang together is.
    """
    needed = least_matches(percent)
    block = ["band", "row", "col"]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = [signature(np.frombuffer(s.as_py(), np.uint64)) for s in batch.column(1)]
            short = [s.astype(np.uint16).tobytes() + np.array(band_keys(s)).tobytes() for s in whole]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(short, pa.binary())], names=["doc_id", "signature"])

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in map(list, _grouped(batches, 3)):
            a, b, _ = _open_survivors(own, needed)
            rows = [own[i][:5] for i in np.union1d(a, b).tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ((),) * 5)], names=[*block, "side", "doc_id"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in map(list, _grouped(batches, 3)):
            sets, parts, forest = [np.frombuffer(row[7], np.uint64) for row in own], [row[5] for row in own], _Forest()
            a, b, matches = _open_survivors(own, needed)
            for i in np.argsort(-matches, kind="stable").tolist():
                x, y = int(a[i]), int(b[i])
                if forest.root(parts[x]) != forest.root(parts[y]) and _alike(sets[x], sets[y], percent):
                    forest.join(parts[x], parts[y])
            yield _as_links(forest.links())

    counts = places.groupBy("band", "part").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("hashes"))
    main = F.struct("n", "part")
    sums = [F.sum("n").alias("size"), F.sum("hashes").alias("hashes"), (F.sum("n") - F.max("n")).alias("others"), (F.sum("hashes") - F.max_by("hashes", main)).alias("other_hashes")]
    buckets = counts.groupBy("band").agg(*sums, F.max_by("part", main).alias("main"))
    side = lambda count, hashes: F.ceil(F.greatest(F.col(count) / SIDE, F.col(hashes) * 8 / SIDE_BYTES))
    all_of = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    signed = large.select("doc_id", "shingles").mapInArrow(sign, "doc_id long, signature binary")
    found = places.drop("n_shingles").join(buckets.where("others > 0"), "band").join(signed, "doc_id")
    found = storage.stash(found.withColumns({"rows": side("size", "hashes"), "cols": side("others", "other_hashes")}), "open_bands")
    as_any = found.withColumn("row", F.pmod(F.xxhash64("doc_id"), F.col("rows"))).withColumn("col", all_of("cols")).withColumn("side", F.when(F.col("part") == F.col("main"), ANY_OF_MAIN).otherwise(ANY))
    as_other = found.where("part != main").withColumn("row", all_of("rows")).withColumn("col", F.pmod(F.xxhash64("doc_id"), F.col("cols"))).withColumn("side", F.lit(OTHER))
    placed = as_any.unionByName(as_other).select(*block, "side", "doc_id", "part", "signature")
    likely = storage.stash(_together(placed, block).mapInArrow(screen, "band long, row long, col long, side long, doc_id long"), "open_documents")
    whole = placed.join(likely, [*block, "side", "doc_id"], "left_semi").join(large, "doc_id").select(*placed.columns, "shingles")
    return storage.stash(_together(whole, block).mapInArrow(verify, "a long, b long"), "open_links")


def _joined(links: DataFrame, large: DataFrame, places: DataFrame, percent: int) -> DataFrame:
    """Components of all documents once what the chunks of large groups left apart is settled."""
    found = _open_links(large, places, percent)
    return links if found.isEmpty() else components(links.toDF("a", "b").union(found))


def near_duplicates(docs: DataFrame, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Group of every document: doc_id, n_shingles, component_id (smallest doc_id reachable).

    Two documents are linked if the intersection of their shingle sets is at least ``percent``
    hundredths of the union. A null, empty or blank text has no shingles and no links. Rows
    that repeat a doc_id count as linked. One row per row of ``docs``, in no order.
    """
    sets = storage.stash(docs.select("doc_id", "text").mapInArrow(_sets, "doc_id long, n_shingles long, digest binary, bands array<long>"), "sets")
    classes = storage.stash(sets.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("first_id")), "classes")
    of_first = sets.select("doc_id", "bands").join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    bands = of_first.select("doc_id", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")).where("pivot != last").drop("last")
    bands = storage.stash(bands.join(shared, "band"), "shared_bands")
    groups = components(bands.select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")))
    #: Stored, so that Spark knows their size and moves the texts and bands only where it must.
    groups = storage.stash(groups.join(sets.select(F.col("doc_id").alias("id"), "n_shingles"), "id"), "groups")
    chunks = F.ceil(F.greatest(F.count("*") / CHUNK, F.sum("n_shingles") * 8 / CHUNK_BYTES)).alias("chunks")
    sizes = storage.stash(groups.groupBy("component").agg(F.count("*").alias("size"), chunks), "sizes")
    members = groups.join(sizes, "component").select(F.col("id").alias("doc_id"), F.col("component").alias("group"), "size", "chunks", "n_shingles")
    members = storage.stash(members, "members")
    found = docs.select("doc_id", "text").join(members, "doc_id").select("doc_id", "group", "size", "chunks", "text")
    found = storage.stash(_with_shingles(found), "shingles")
    linked = components(_chunk_links(found, percent))
    large = found.where("chunks > 1").select("doc_id", "shingles")
    parts = members.where("chunks > 1").select("doc_id", "n_shingles").join(linked.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    parts = storage.stash(parts.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("part")), "parts")
    places = bands.join(parts, "doc_id").select("doc_id", "band", "part", "n_shingles")
    linked = _joined(linked, large, places, percent)
    linked = linked.select(F.col("id").alias("first_id"), "component")
    known = classes.join(linked, "first_id", "left").select("digest", F.coalesce("component", "first_id").alias("component"))
    known = storage.stash(known, "classes")
    return sets.join(known, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` at a similarity of 0.85, and the document that each keeps."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(docs, percent=85).withColumn("kept", F.col("doc_id") == F.col("component_id"))
