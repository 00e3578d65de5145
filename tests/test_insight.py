"""Queries across tables on small made-up rows with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from cardwise.plans import cohort, insight, summary

LOG = (
    "client_id string, referrer_name string, issue_date string, referral_code string, purchase_manager string, branch string, "
    "account_holder string, mrdb_account_hash string, cert_id string"
)
DUMP = (
    "file_id long, line_no int, client_id string, acct_number string, ics_account string, debit string, business string, stat_code string, "
    "branch string, source string, prod_code string, curr_bal string, avg_bal string, date_opened string, date_closed string"
)


def account(file_id, line_no, number, status, opened="2025-03-10", balance="10"):
    return (file_id, line_no, "1000", number, "Y", "Y", "N", status, "01", "DM", "100", balance, None, opened, None)


def test_referrals_against_the_dump(spark):
    log = [
        ("1000", "ann", "2025-03-01", "150A1", "Sue", "7", None, "aa", None),
        ("1000", " ANN ", "2025-03-05", "??", "sue ", "07", None, " AA", None),
        ("1000", "bob", "2025-04-01", None, "SUE", None, None, "bb", None),
        ("1000", None, None, None, None, "7", None, "cc", None),
        ("1001", "eve", None, None, "Tim", "", None, None, None),
    ]
    referrals = spark.createDataFrame(log, LOG)
    hashes = spark.createDataFrame([("1000", "Aa ", "00-1"), ("1000", "bb", "002"), ("1000", "cc", "009"), ("1000", None, "001")], "client_id string, account_hash string, acct_number string")
    rows = spark.createDataFrame([account(1, 1, "001", " o"), account(1, 2, "002", "C"), account(1, 3, None, "O")], DUMP)
    files = spark.createDataFrame([(1,)], "file_id long")
    params = spark.createDataFrame([("1000", ["O"])], "client_id string, open_codes array<string>")
    hashed = insight.hashed_accounts(hashes, insight.dump_accounts(rows, files, params))
    assert sorted(map(tuple, insight.conversion(referrals, hashed).collect())) == [("1000", 3, 2, 1, 33.33), ("1001", 0, 0, 0, 0.0)]
    staff = {r["staff"]: tuple(r)[2:] for r in insight.staff_handling(referrals, hashed).collect()}
    assert staff == {"SUE": (3, 33.33, 66.67, 2, 7.0), "TIM": (1, 0.0, 100.0, 0, None)}
    branches = {tuple(r)[:2]: tuple(r)[2:] for r in insight.branch_network(referrals).collect()}
    assert branches == {("1000", "07"): (2, 1, 1, 1.0, 100.0), ("1000", "Unknown"): (1, 1, 1, 1.0, 100.0), ("1001", "Unknown"): (1, 1, 0, 0.0, 100.0)}


def test_changes_between_two_dumps(spark):
    lines = [account(1, 1, "1", "O"), account(1, 2, "2", "O"), account(1, 3, "3", "C"), account(1, 4, "4", "O"), account(1, 5, "5", "O", balance="7")]
    lines += [account(2, 1, "1", "O"), account(2, 2, "2", "C"), account(2, 3, "3", "O"), account(2, 4, "4", "C"), account(2, 5, "4", "O"), account(2, 6, "6", "C")]
    rows = spark.createDataFrame(lines, DUMP)
    params = spark.createDataFrame([("1000", ["O"])], "client_id string, open_codes array<string>")
    before, now = (insight.dump_accounts(rows, spark.createDataFrame([(f,)], "file_id long"), params) for f in (1, 2))
    found = {r["acct_number"]: (r["change"], r["curr_bal"]) for r in insight.changed_accounts(now, before).collect()}
    ten = Decimal("10.00")
    assert found == {"2": ("closed", ten), "3": ("reopened", ten), "5": ("gone", Decimal("7.00")), "6": ("new", ten)}


def test_place_among_peers(spark):
    grades = spark.createDataFrame([("1", "active", 50.0), ("2", "active", 70.0), ("3", "active", 70.0), ("4", "active", 10.0), ("5", "active", None)], "client_id string, metric string, value double")
    found = {r["client_id"]: (r["peers"], r["peer_median"], r["rank"]) for r in insight.among_peers(grades).collect()}
    assert found == {"1": (4, 60.0, 3), "2": (4, 60.0, 1), "3": (4, 60.0, 1), "4": (4, 60.0, 4)}


def test_matrix_totals_agree_with_single_reports(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    cells = summary.branch_product_matrix(spark, base).collect()
    by_branch = {(r.client_id, r.branch): (r.total, r.with_debit, r.pct_debit) for r in cells if r.prod_code == "Total"}
    assert by_branch == {(r.client_id, r.branch): (r.total, r.with_debit, r.pct_debit) for r in summary.debit_by_branch(spark, base).collect()}
    whole = {(r.client_id, r.open_month): r.cohort_size for r in cohort.cohort_activation(spark, base).collect()}
    for r in cohort.activation_by_channel_cohort(spark, base).collect():
        assert isinstance(r.open_month, dt.date) and r.cohort_size <= whole[r.client_id, r.open_month]
    assert insight.account_changes(spark, base).columns == ["client_id", "acct_number", "change", "is_ics", "curr_bal"]
