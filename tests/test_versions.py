"""Versions of merged lists: a new delivery adds one, and stored ones stay as they are."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from cardwise.plans import jobs

#: Made-up deliveries of one institution and month: (file_id, name, day of arrival, keys).
FILES = [
    (1, "1000_Referral_2025.01.csv", 1, ["a1", "a-1", "b2", None]),
    (2, "1000_Direct Mail_2025.01.csv", 2, ["nan", ""]),
    (3, "1000_Direct Mail_2025.01 new.csv", 3, ["b2", "c3"]),
    (4, "1000_Referral_2025.01 new.csv", 4, ["", None]),
]


def deliver(spark, folder: str, files: list) -> None:
    deliveries = [(i, "incoming", name, dt.datetime(2025, 1, day), 9) for i, name, day, _ in files]
    lines = [(i, n, key, None, None) for i, _, _, keys in files for n, key in enumerate(keys)]
    spark.createDataFrame(deliveries, "file_id long, folder string, file_name string, modified_at timestamp_ntz, size_bytes long").write.mode("overwrite").parquet(f"{folder}/deliveries.parquet")
    spark.createDataFrame(lines, "file_id long, line_no int, acct_key string, holder_name string, list_status string").write.mode("overwrite").parquet(f"{folder}/list_rows.parquet")


def test_each_delivery_adds_a_version(spark):
    folder, out = tempfile.mkdtemp(prefix="versions-"), tempfile.mkdtemp(prefix="versions-out-")
    deliver(spark, folder, FILES[:2])
    rows = lambda df: sorted(tuple(r)[2:] for r in df.collect())
    first = (1, 1, 2, 2, 0, 0)
    assert rows(jobs.merged_list_versions(spark, folder, out)) == [(*first, False), (2, 2, 2, 0, 0, 0, True)]
    stored = {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(f"{out}/lists") for f in names if f.startswith("part-")}
    deliver(spark, folder, [*FILES, (5, "1000_Referral_2025.01 late.csv", 1, ["z9"])])  # found late, though written early
    expected = [(*first, False), (2, 2, 2, 0, 0, 0, False), (3, 5, 1, 1, 2, 0, False), (4, 3, 3, 2, 0, 0, False), (5, 4, 2, 0, 1, 0, True)]
    assert rows(jobs.merged_list_versions(spark, folder, out)) == expected
    assert rows(jobs.merged_list_versions(spark, folder, out)) == expected  # nothing new, nothing changed
    now = {f: os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(f"{out}/lists") for f in names}
    assert stored and stored.items() <= now.items()
    keys = lambda df: sorted((r.acct_hash, r.source) for r in df.collect())
    assert keys(jobs.merged_lists(spark, out, 1)) == [("a1", "REF"), ("b2", "REF")]
    assert keys(jobs.current_merged_lists(spark, out)) == [("b2", "DM"), ("c3", "DM")]
    copies = spark.read.option("header", True).csv(f"{out}/lists_csv")
    assert copies.count() == jobs.merged_lists(spark, out).count() == sum(row[2] for row in expected)
