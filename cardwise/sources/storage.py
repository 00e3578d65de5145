"""Where jobs keep what they write: the shared folder the cluster names in ``spark.checkpoint.dir``.

Jobs write their tables below that folder (or below an explicit output folder) so that a
lost executor never loses a finished step: a rerun reads what is already written. Only a
local session without a configured folder gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of the session; also registers it as the checkpoint folder.

    A local session without one gets a new scratch folder; any other session must name one.
    """
    folder = spark.conf.get(CHECKPOINT_KEY, None)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
        folder = tempfile.mkdtemp(prefix="cardwise-")
        spark.conf.set(CHECKPOINT_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, job: str, base: str, out: str | None = None) -> str:
    """Output folder of a job: ``out`` when given, else one below the shared folder for the input ``base``."""
    return out or os.path.join(shared_dir(spark), "cardwise", job, hashlib.sha256(base.encode()).hexdigest()[:16])


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage that Spark can read."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


def stash(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder below the shared folder and read it back.

    This cuts the lineage: later queries read the stored table (and only the columns they
    need) instead of recomputing ``df``, and a lost executor cannot lose it.
    """
    spark = df.sparkSession
    path = os.path.join(shared_dir(spark), "cardwise", "prepared", uuid.uuid4().hex, name)
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


_MEMO = "_cardwise_prepared"


def remember(spark: SparkSession, key: tuple, build):
    """The value stored under ``key`` for this session, built by ``build()`` on first use.

    Used for prepared inputs that many queries of a session share (each built from the
    delivered tables, then stored with ``stash``).
    """
    store = getattr(spark, _MEMO, None)
    if store is None:
        store = {}
        setattr(spark, _MEMO, store)
    if key not in store:
        store[key] = build()
    return store[key]


def recall(spark: SparkSession, key: tuple):
    """The value that ``remember`` stored under ``key`` in this session, or None."""
    return getattr(spark, _MEMO, {}).get(key)


def forget(spark: SparkSession) -> None:
    """Drop every prepared input of this session; the next query prepares them again."""
    store = getattr(spark, _MEMO, None)
    if store is not None:
        store.clear()
