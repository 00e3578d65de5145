"""Cleaning and parsing of raw delivered text, on hand-written values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cardwise.functions import bins
from cardwise.functions import cleaning as C
from cardwise.functions.numeric import pct, ratio


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_yes_flags(spark):
    raw = ["Y", " yes", "1", "TRUE", "true", "N", "0", "", "Maybe", None, "\tYes\n"]
    got = [r[0] for r in one_column(spark, raw).select(C.yes_flag("v")).collect()]
    assert got == [True, True, True, True, True, False, False, False, False, False, True]


def test_status_source_product_branch(spark):
    df = one_column(spark, [" o ", "c", None, ""])
    assert [r[0] for r in df.select(C.status_code("v")).collect()] == ["O", "C", "", ""]
    df = one_column(spark, [" DM", "ref", None, "", "Both "])
    assert [r[0] for r in df.select(C.source_label("v")).collect()] == ["DM", "ref", "Blank", "Blank", "Both"]
    df = one_column(spark, ["nan", "NaN", "None", "", None, " 200 "])
    assert [r[0] for r in df.select(C.product_code("v")).collect()] == ["Unknown"] * 5 + ["200"]
    df = one_column(spark, [None, "  ", " 07"])
    assert [r[0] for r in df.select(C.branch_code("v")).collect()] == ["Unknown", "", "07"]


def test_dates(spark):
    raw = ["2025-03-04", "03/04/2025", "2025-03-04 10:11:12", "00/00/0000", "junk", None, " 2025-03-04 "]
    got = [r[0] for r in one_column(spark, raw).select(C.parse_date("v")).collect()]
    d = dt.date(2025, 3, 4)
    assert got == [d, d, d, None, None, None, d]


def test_money_and_counts(spark):
    raw = ["1234.50", "-12.00", "N/A", None, " 7 ", "-"]
    got = [r[0] for r in one_column(spark, raw).select(C.parse_money("v")).collect()]
    assert got == [Decimal("1234.50"), Decimal("-12.00"), Decimal("0.00"), Decimal("0.00"), Decimal("7.00"), Decimal("0.00")]
    got = [r[0] for r in one_column(spark, ["3", "N/A", "-", None, " 12 "]).select(C.parse_count("v")).collect()]
    assert got == [3, 0, 0, 0, 12]


def test_keys_keep_case_and_leading_zeros(spark):
    raw = ["AC-000123", "ac 000123", "ACCT#\t000123", "00-12–34", None, "--"]
    got = [r[0] for r in one_column(spark, raw).select(C.clean_key("v")).collect()]
    assert got == ["AC000123", "ac000123", "ACCT000123", "001234", None, ""]


def test_month_tags(spark):
    got = [r[0] for r in one_column(spark, ["Feb25", "Jan26", "Foo25", "Feb", None]).select(C.month_tag_date("v")).collect()]
    assert got == [dt.date(2025, 2, 1), dt.date(2026, 1, 1), None, None, None]


def test_bins_are_right_closed(spark):
    bal = one_column(spark, ["-1", "0", "1000", "1000.01", "10000", "100000", "100000.01"], "string")
    got = [r[0] for r in bal.select(bins.balance_tier(F.col("v").cast("decimal(18,2)"))).collect()]
    assert got == ["$0 or Less", "$0 or Less", "$0-$1K", "$1K-$5K", "$5K-$10K", "$50K-$100K", "$100K+"]
    ages = spark.createDataFrame([(-1,), (0,), (30,), (31,), (3651,)], "v int")
    got = [r[0] for r in ages.select(bins.age_range("v")).collect()]
    assert got == [None, "0-1 month", "0-1 month", "1-3 months", "10+ years"]


def test_half_even_rounding_and_zero_denominators(spark):
    df = spark.createDataFrame([(1, 8), (1, 32), (3, 0), (5, 400)], "a long, b long")
    got = [tuple(r) for r in df.select(pct("a", "b"), ratio("a", "b")).collect()]
    assert got == [(12.5, 0.12), (3.12, 0.03), (0.0, 0.0), (1.25, 0.01)]
