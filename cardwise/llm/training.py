"""Bounded samples of labelled documents for the models that are trained here.

A model is fitted on at most a fixed number of documents, so training costs the same for any
corpus; the models then score every document. Samples follow a hash of doc_id, so reruns and
lost executors change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.sources import storage

#: Most bytes of text that a model is trained on.
MOST_BYTES = 1 << 25


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its doc_id as text, modulo the number of folds."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int, most_bytes: int = MOST_BYTES) -> tuple[DataFrame, dict[int, float]]:
    """Whole texts of at most ``most`` labelled documents, as many of label 1 as of label 0 if there are.

    Returns (doc_id, text, label) and the weight of a sampled document by label: how many
    labelled documents it stands for. Rows without a 0 or 1 as label are left out. Where the
    texts of a label have more than half of ``most_bytes``, fewer of them are taken.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label")).distinct()
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    half = {value: min(count, most // 2) for value, count in counts.items()}
    parts = [known.where(F.col("label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for v, n in half.items()]
    #: At most ``most`` rows of two numbers.
    chosen = F.broadcast(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])) if parts else F.broadcast(known)
    sample = storage.stash(docs.select("doc_id", "text").join(chosen, "doc_id").withColumn("size", F.octet_length(F.coalesce("text", F.lit("")))), "sample")
    taken, room = {v: [] for v in half}, {v: most_bytes // 2 for v in half}
    for row in sample.select("label", "size", "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").collect():
        if row["size"] <= room[row["label"]]:
            room[row["label"]] -= row["size"]
            taken[row["label"]].append(row["doc_id"])
    if sum(map(len, taken.values())) < sample.count():
        kept = docs.sparkSession.createDataFrame([(i,) for own in taken.values() for i in own], "doc_id long").distinct()
        sample = sample.join(F.broadcast(kept), "doc_id", "left_semi")
    return sample.select("doc_id", "text", "label"), {v: counts[v] / len(own) for v, own in taken.items() if own}
