"""Account loading: activity maps and file windows, and how often the activity cells are moved."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from cardwise.operators import accounts as A
from cardwise.operators import populations as P
from cardwise.plans import inputs
from cardwise.sources import storage

CELLS = "file_id long, line_no int, client_id string, month string, swipes string, spend string"


def cells(spark):
    """Invented cells: a copy that disagrees, padded and unknown months, blank values, an older file."""
    return spark.createDataFrame(
        [
            (1, 1, "1000", "Feb25", "3", "5.00"),
            (1, 1, "1000", "Jan25", " 4 ", "N/A"),
            (1, 1, "1000", " jan25", "2", "9.50"),
            (1, 2, "1000", "Feb25", None, "1.00"),
            (1, 2, "1000", "Mar25", "7", None),
            (1, 2, "1000", "Total", "9", "9.00"),
            (2, 1, "1000", "Feb25", "8", "8.00"),
        ],
        CELLS,
    )


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_activity_maps_and_windows(spark):
    months = A.file_months(cells(spark), spark.createDataFrame([(1,)], "file_id long"))
    got = {r.line_no: {m: tuple(v) for m, v in r.activity.items()} for r in A.activity_maps(cells(spark), months).collect()}
    jan, feb, mar = (dt.date(2025, m, 1) for m in (1, 2, 3))
    assert got == {
        1: {jan: (2, Decimal("9.50")), feb: (3, Decimal("5.00"))},
        2: {feb: (0, Decimal("1.00")), mar: (7, Decimal("0.00"))},
    }
    assert {r.month for r in A.file_windows(months).collect()} == {jan, feb}


def test_month_tags_are_parsed_after_they_are_gathered(spark):
    text = plan(A.file_months(cells(spark), spark.createDataFrame([(1,)], "file_id long")))
    assert "initcap" in text and "Aggregate" not in text[text.index("initcap") :]


def test_cells_are_read_once_and_gathered_before_the_shuffle(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="t-", dir="/tmp"), "cells")
    cells(spark).write.parquet(folder)
    files = spark.createDataFrame([(1, "1000 ODD 2025.04.csv", dt.datetime(2025, 4, 1))], "file_id long, file_name string, modified_at timestamp")
    names = [c for c in A.REQUIRED_COLUMNS if c != "ics_account"]
    rows = spark.createDataFrame([(1, 1, "1000")], "file_id long, line_no int, client_id string").withColumns(
        {c: F.lit("1") for c in ("acct_number", "ics_account", "date_closed", "avg_bal", *names)}
    )
    labels = spark.createDataFrame([], "client_id string, field string, code string, label string")
    text = plan(A.load_accounts(files, rows, spark.read.parquet(folder), labels).accounts)
    assert text.count(f"{folder}]") == 1
    assert "initcap" not in text  # the month tags of cells are not parsed again
    gathered = plan(A.activity_maps(cells(spark), storage.stash(A.file_months(cells(spark), files), "months")))
    moved = [m.start() for m in re.finditer(r"Exchange hashpartitioning\(file_id#\d+L, line_no", gathered)]
    assert len(moved) == 1 and moved[0] < gathered.index("partial_collect_set")


def test_reports_store_the_accounts_once(spark, data_root, monkeypatch):
    stored = []
    stash = storage.stash
    monkeypatch.setattr(storage, "stash", lambda df, name, *a, **k: stored.append(name) or stash(df, name, *a, **k))
    inputs.forget(spark)
    inputs.portfolio(spark, os.path.join(data_root, "sf0.001"))
    assert "portfolio" in stored and "accounts" not in stored


def test_lines_are_sorted_once_after_the_shuffle(spark):
    rows = spark.createDataFrame([(1, 1, "a"), (1, 1, "a"), (1, 2, "a"), (2, 1, "a")], "file_id long, line_no int, acct_number string")
    got = A.current_rows(rows, spark.createDataFrame([(1,)], "file_id long"))
    assert len(re.findall(r"Sort \[file_id#\d+L[^\]]*line_no", plan(got))) == 1
    assert sorted(map(tuple, got.collect())) == [(1, 1, "a"), (1, 2, "a")]


def test_totals_over_the_window_and_over_other_months(spark):
    jan, feb, mar = (dt.date(2025, m, 1) for m in (1, 2, 3))
    activity = {jan: (2, Decimal("1.50")), feb: (3, Decimal("2.25"))}
    rows = [(activity, [jan, feb]), (activity, [feb, mar]), (activity, []), ({}, [jan])]
    df = spark.createDataFrame(rows, f"activity {A.ACTIVITY_TYPE}, months array<date>")
    got = df.select(A.swipes_over(F.col("months")), A.spend_over(F.col("months"))).collect()
    assert list(map(tuple, got)) == [(5, Decimal("3.75")), (3, Decimal("2.25")), (0, Decimal("0.00")), (0, Decimal("0.00"))]


def test_reports_on_programme_accounts_leave_the_others_unread(spark, data_root):
    pf = inputs.portfolio(spark, os.path.join(data_root, "sf0.001"))
    for flag in (P.in_ics(), P.in_open(), P.in_debit(), P.in_closed(), P.in_cohort()):
        assert re.search(r"PartitionFilters: \[[^\]]*p_ics", plan(pf.accounts.filter(flag).select("client_id")))
