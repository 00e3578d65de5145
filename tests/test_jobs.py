"""Whole jobs: what they write, and that a rerun leaves their tables unchanged."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from cardwise.plans import jobs, loading
from cardwise.sources import storage
from cardwise.sources.tables import Tables


HISTORY_COLUMNS = ["month", "client_id", "ref_status", "dm_status", "ref_rows", "dm_rows", "total_merged"]
HISTORY = "month string, client_id string, ref_status string, dm_status string, ref_rows long, dm_rows long, total_merged long"
MERGED = "client_id string, month string, acct_hash string, source string, raw_key string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_account_load_run_matches_populations(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="load-")
    got = jobs.account_load_run(spark, base, out)
    assert rows(got.select(*loading.populations(spark, base).columns)) == rows(loading.populations(spark, base))
    stored = spark.read.parquet(os.path.join(out, "accounts"))
    assert stored.count() == loading.clean_accounts(spark, base).count()


def test_report_pack_stores_non_empty_reports(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="pack-")
    summary = {r.report: r for r in jobs.report_pack(spark, base, out).collect()}
    assert set(summary) == set(jobs.PACK)
    for name, r in summary.items():
        assert os.path.isdir(os.path.join(out, name)) == r.stored
    assert spark.read.parquet(os.path.join(out, "total_ics")).count() == summary["total_ics"].rows


def test_preview_keeps_totals_and_caps_rows(spark):
    df = spark.createDataFrame(
        [("1000", f"b{i:02d}", i) for i in range(20)] + [("1000", "Total", 190), ("1001", "b1", 1), ("1001", "Total", 1)],
        "client_id string, branch string, count long",
    )
    got = jobs.preview(df, "branch").collect()
    per = {}
    for r in got:
        per.setdefault(r.client_id, []).append(r.branch)
    assert len(per["1000"]) == 12 and "Total" in per["1000"] and "b19" in per["1000"] and "b00" not in per["1000"]
    assert sorted(per["1001"]) == ["Total", "b1"]


def test_statistics_cover_only_the_dumps_of_their_run(spark, data_root):
    """Two different months in one folder: counts do not add up, and earlier history stays."""
    base, later = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="later-")
    out = "file:" + tempfile.mkdtemp(prefix="append-")
    for name in ("dump_rows", "list_rows", "merge_history"):
        os.symlink(os.path.join(base, f"{name}.parquet"), os.path.join(later, f"{name}.parquet"))
    deliveries = Tables(spark, base).deliveries
    gone = F.col("file_name").startswith("1001")
    moved = deliveries.where(~gone).withColumn("file_name", F.regexp_replace("file_name", r"2026\.01", "2026.02"))
    moved.write.parquet(os.path.join(later, "deliveries.parquet"))
    first = {r.client_id: r for r in jobs.append_monthly_run(spark, base, out).collect()}
    history = spark.read.schema(HISTORY).parquet(os.path.join(out, "merge_history")).where("client_id = '1001'")
    kept = rows(history.select(*HISTORY_COLUMNS))
    second = {r.client_id: r for r in jobs.append_monthly_run(spark, later, out).collect()}
    assert set(second) == set(first) - {"1001"}
    assert all(second[c].dump_rows == first[c].dump_rows for c in second)
    again = spark.read.schema(HISTORY).parquet(os.path.join(out, "merge_history")).where("client_id = '1001'")
    assert rows(again.select(*HISTORY_COLUMNS)) == kept


def test_a_report_of_the_pack_is_worked_out_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def look(x):
        seen.add(1)
        return x

    report = spark.range(5).groupBy(F.udf(look, "long")("id").alias("n")).count()
    assert jobs._store_report("r", report, tempfile.mkdtemp(prefix="pack-"))[1:3] == (5, True)
    assert seen.value == 5


def test_account_load_writes_accounts_once_and_returns_only_its_own(spark, data_root, monkeypatch):
    out, stored = tempfile.mkdtemp(prefix="load-"), []
    old = spark.createDataFrame([("0001", 7)], "client_id string, line_no int")
    old.write.partitionBy("client_id").parquet(os.path.join(out, "accounts"))
    stash = storage.stash
    monkeypatch.setattr(storage, "stash", lambda df, name, *a, **k: stored.append(name) or stash(df, name, *a, **k))
    base = os.path.join(data_root, "sf0.001")
    accounts = jobs.load_accounts_store(spark, base, out).accounts
    assert "accounts" not in stored
    assert accounts.where("client_id = '0001'").isEmpty() and accounts.count() == loading.clean_accounts(spark, base).count()
    assert spark.read.parquet(os.path.join(out, "accounts")).count() == accounts.count() + 1
