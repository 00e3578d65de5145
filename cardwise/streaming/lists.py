"""Incremental list merging as REF and DM list files arrive.

List lines of newly delivered files land as Parquet files in a folder (same columns as
``list_rows``). A Structured Streaming query picks them up; each micro-batch

1. appends the new lines to a stored table of all list lines seen (partitioned by file),
2. finds the institution-months whose latest REF or DM file is among the new files, and
3. re-merges just those months from the stored lines, replacing their partitions of the
   merged-list table, and upserts their rows of the merge summary.

A month's REF and DM files may arrive in different batches; re-merging from the stored lines
keeps the month's merged list equal to a batch merge of everything delivered so far. The
streaming checkpoint makes each batch run once even after a restart, and the partition
overwrites make a re-run of a batch harmless.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwise.operators import attribution as A
from cardwise.sources import catalog as cat
from cardwise.sources import storage
from cardwise.sources.tables import read_table

LINE_COLUMNS = ("file_id", "line_no", "acct_key", "holder_name", "list_status")


def merge_batch(spark: SparkSession, new_lines: DataFrame, deliveries: DataFrame, out: str) -> None:
    """Fold one batch of new list lines into the stored lines, merged lists and summary."""
    lines_path = os.path.join(out, "list_lines")
    new_lines.select(*LINE_COLUMNS).write.mode("append").partitionBy("file_id").parquet(lines_path)
    lines = spark.read.parquet(lines_path)

    files = A.latest_list_files(cat.delivery_catalog(deliveries))
    touched = files.join(new_lines.select("file_id").distinct(), "file_id", "left_semi").select("client_id", "month").distinct()
    month_files = files.join(touched, ["client_id", "month"], "left_semi")
    keys = A.list_keys(lines, month_files)
    merged = A.merge_lists(keys).filter(F.col("month").isNotNull())
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("client_id", "month").parquet(os.path.join(out, "merged_lists"))
    summary = A.merge_summary(month_files, keys, A.merge_lists(keys)).filter(F.col("month").isNotNull())
    summary.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month", "client_id").parquet(os.path.join(out, "merge_summary"))


def start_list_merging(
    spark: SparkSession,
    arrivals: str,
    base: str,
    out: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start merging list lines that land in ``arrivals``; catalogue from ``base``.

    With ``available_now`` the query processes what has arrived and stops (a scheduled
    run); otherwise it keeps watching the folder.
    """
    schema = read_table(spark, base, "list_rows").schema
    stream = spark.readStream.schema(schema).parquet(arrivals)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, read_table(spark, base, "deliveries"), out)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", os.path.join(out, "_stream_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
