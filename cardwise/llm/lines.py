"""Drop lines that many documents repeat, with an index of line hashes kept in sorted runs.

The index takes documents in batches. A batch becomes one run: a table bucketed and sorted by
line hash that says in how many documents each line stands and which document is its keeper.
Two runs of one level are merged into one of the next by a merge join of their buckets, which
moves no data between machines, so a corpus of any age has few runs and an addition costs
about its own size. To clean documents, their lines are anti-joined with the lines that the
index knows to be repeated and to have another keeper; what is left stays.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.sources import storage

SPACE = " \t\n\v\f\r"
LEAST_LENGTH = 40
LEAST_DOCUMENTS = 5
BATCHES = 4


def line_key(line: str, least_length: int = LEAST_LENGTH) -> bytes | None:
    """128-bit hash of a line without outer white space and with A-Z as a-z; None if it is short."""
    if len(line) < least_length:
        return None
    line = line.strip(SPACE)
    return hashlib.blake2b(line.encode().lower(), digest_size=16).digest() if len(line) >= least_length else None


def long_lines(docs: DataFrame) -> DataFrame:
    """Distinct keys of the long lines of every document: doc_id, key."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = {line_key(line) for line in (text.as_py() or "").split("\n")} - {None}
                ids += [doc_id] * len(own)
                found += sorted(own)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], names=["doc_id", "key"])

    return docs.select("doc_id", "text").mapInArrow(keys, "doc_id long, key binary")


class LineIndex:
    """Levelled runs of line hashes: key, n_docs, keeper (the largest doc_id that holds the line)."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._levels: list[str | None] = []

    def _store(self, run: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        run.write.bucketBy(self._buckets, "key").sortBy("key").format("parquet").saveAsTable(name)
        return name

    def _merged(self, one: str, other: str) -> str:
        a, b = self._spark.table(one).alias("a"), self._spark.table(other).alias("b")
        count = lambda side: F.coalesce(F.col(f"{side}.n_docs"), F.lit(0))
        both = a.hint("merge").join(b, F.col("a.key") == F.col("b.key"), "full_outer").select(
            F.coalesce("a.key", "b.key").alias("key"),
            (count("a") + count("b")).alias("n_docs"),
            F.greatest("a.keeper", "b.keeper").alias("keeper"),
        )
        name = self._store(both)
        self._drop(one, other)
        return name

    def _drop(self, *names: str) -> None:
        for name in names:
            self._spark.sql(f"DROP TABLE {name}")

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (doc_id, key) as a run, and merge runs as long as a level has two."""
        run = self._store(lines.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")))
        level = 0
        while level < len(self._levels) and self._levels[level]:
            run, self._levels[level] = self._merged(self._levels[level], run), None
            level += 1
        self._levels[level : level + 1] = [run]

    def repeated(self, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
        """Lines found in at least ``least_documents`` documents: key, keeper. Stored."""
        runs = [name for name in self._levels if name]
        while len(runs) > 1:
            runs[:2] = [self._merged(*runs[:2])]
        self._levels = runs
        return storage.stash(self._spark.table(runs[0]).where(F.col("n_docs") >= least_documents).select("key", "keeper"), "repeated")

    def close(self) -> None:
        """Delete the runs."""
        self._drop(*filter(None, self._levels))
        self._levels = []


def without_repeated_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``docs`` with the lines gone that at least five documents hold, but for the largest doc_id.

    Lines count as equal without outer white space and with A-Z as a-z; lines of under 40
    characters always stay. Adds n_lines (before dropping) and n_dropped; columns already
    called so give way. A null text counts as one empty line and becomes an empty text. Rows
    that repeat a doc_id count as documents of their own and keep or lose a line together.
    """
    spark = docs.sparkSession
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch")
    lines = storage.stash(long_lines(docs).select("doc_id", "key", batch), "lines", partition_by="batch")
    index = LineIndex(spark)
    for number in range(batches):
        index.add(lines.where(F.col("batch") == number))
    repeated = index.repeated()
    index.close()
    elsewhere = (lines["key"] == repeated["key"]) & (lines["doc_id"] < repeated["keeper"])
    kept = lines.join(repeated.hint("merge"), elsewhere, "left_anti").groupBy("doc_id").agg(F.collect_set("key").alias("kept_keys"))
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    place = columns.index("text")

    def clean(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts, n_lines, n_dropped = [], [], []
            for text, keys in zip(part.column(place), part.column(len(columns))):
                own = (text.as_py() or "").split("\n")
                known = {None, *(keys.as_py() or ())}
                stay = [line for line in own if line_key(line) in known]
                texts.append("\n".join(stay))
                n_lines.append(len(own))
                n_dropped.append(len(own) - len(stay))
            arrays = [*part.columns[: len(columns)], pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
            arrays[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(arrays, names=[*columns, "n_lines", "n_dropped"])

    schema = docs.select(*columns).withColumns({"n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema
    found = docs.select(*columns).join(kept.withColumnRenamed("doc_id", "kept_id"), F.col("doc_id") == F.col("kept_id"), "left")
    return found.select(*columns, "kept_keys").mapInArrow(clean, schema)


def line_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every text of ``documents``, how many of them are dropped, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
