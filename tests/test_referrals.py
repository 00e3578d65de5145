"""Referral gaps, bursts, scores and leader lists against brute-force answers."""

from __future__ import annotations

import datetime as dt

from cardwise.operators import referrals as R

COLS = (
    "client_id string, referrer_name string, issue_date string, referral_code string, purchase_manager string, "
    "branch string, account_holder string, mrdb_account_hash string, cert_id string"
)


def log(spark):
    # Made-up referral log: names and codes are invented for the test.
    rows = [
        ("1000", " ann ", "2025-01-01", "150A77", "sam", "01", "Jo Smith", "h1", "c1"),
        ("1000", "ANN", "2025-01-01", "PC9", "SAM", "01", "Al Smith", "h2", "c2"),
        ("1000", "Ann", "01/10/2025", "x@EMAIL", None, "01", "Al Smith", "h2", "c3"),
        ("1000", "Ann", "2025-02-01 00:00:00", None, "kim", "01", "Bo Jones Jr", "h3", "c4"),
        ("1000", "Ann", "garbage", "", "kim", "01", "", None, "c5"),
        ("1000", "Bob", "2025-03-01", "Z1", "kim", "02", "Cy Lee", "h9", "c6"),
        ("1000", "  ", "2025-03-01", "Z1", "kim", "02", "Cy Lee", "h9", "c7"),
    ]
    return spark.createDataFrame(rows, COLS)


def test_cleaning_and_channels(spark):
    c = R.clean_referrals(log(spark)).collect()
    assert [r.channel for r in c] == ["BRANCH_STANDARD", "DIGITAL_PROCESS", "EMAIL", "MANUAL", "OTHER", "OTHER", "OTHER"]
    assert c[0].referrer == "ANN" and c[0].staff == "SAM" and c[0].new_account == "H1"
    assert c[6].referrer is None and c[4].issue_date is None


def brute_gaps(rows):
    """Gaps by sorting each referrer's dated referrals in plain Python."""
    out = []
    by = {}
    for r in rows:
        by.setdefault((r.client_id, r.referrer), []).append(r.issue_date)
    for key, dates in by.items():
        dated = sorted(d for d in dates if d is not None)
        for i, d in enumerate(dated):
            gap = None if i == 0 else (d - dated[i - 1]).days
            out.append((*key, d, gap, gap is not None and 0 <= gap <= 14))
        out += [(*key, None, None, False) for d in dates if d is None]
    return sorted(out, key=str)


def test_gaps_match_brute_force(spark):
    rows = R.with_referrer(R.clean_referrals(log(spark)))
    got = sorted((tuple(r) for r in R.referral_gaps(rows).select("client_id", "referrer", "issue_date", "gap_days", "burst").collect()), key=str)
    assert got == brute_gaps(rows.collect())
    ann = [g for g in got if g[1] == "ANN" and g[2] == dt.date(2025, 1, 1)]
    assert sorted(g[3] for g in ann if g[3] is not None) == [0]


def test_scores_and_leaders(spark):
    rows = R.with_referrer(R.clean_referrals(log(spark)))
    scores = R.referrer_scores(rows, R.referral_days(rows))
    s = {r.referrer: r for r in scores.collect()}
    assert (s["ANN"].referrals, s["ANN"].unique_accounts, s["ANN"].active_days, s["ANN"].channels) == (5, 3, 32, 5)
    assert s["BOB"].influence_score is None and s["ANN"].influence_score is not None
    top = R.top_by_score(scores, "referrer", "influence_score", 25).collect()
    assert [(r.rank, r.referrer) for r in top] == [(1, "ANN"), (2, "BOB")]
    staff = {r.staff: r for r in R.staff_multiplier(rows, scores).collect()}
    assert (staff["KIM"].referrals, staff["KIM"].unique_referrers) == (3, 2)


def test_household_network(spark):
    rows = R.with_referrer(R.clean_referrals(log(spark)))
    got = sorted(((r.referrer, r.surname, r.network_size) for r in R.household_network(rows).collect()), key=str)
    want = [("ANN", "Smith", 2), ("ANN", "Smith", 2), ("ANN", "Smith", 2), ("ANN", "Jr", 1), ("ANN", None, 0), ("BOB", "Lee", 1)]
    assert got == sorted(want, key=str)


def test_a_busy_referrer_is_counted_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(R, "PIECE", 7)
    # Made-up log in which one referrer entered most referrals on one day.
    rows = [("1000", "BUSY", dt.date(2025, 1, 1), "Li Wu", "h")] * 100 + [("1000", "BUSY", dt.date(2025, 3, 1), "Li Wu", "g"), ("1000", "ANN", None, "", None)]
    cleaned = spark.createDataFrame([(*r, "OTHER") for r in rows], "client_id string, referrer string, issue_date date, holder string, new_account string, channel string")
    gaps = R.referral_gaps(cleaned)
    assert sorted((tuple(r) for r in gaps.collect()), key=str) == brute_gaps(cleaned.collect())
    assert len({r["task"] for r in gaps.selectExpr("spark_partition_id() task").collect()}) > 4
    scores = {r.referrer: (r.bursts, r.avg_gap) for r in R.referrer_scores(cleaned, R.referral_days(cleaned)).collect()}
    assert scores == {"BUSY": (99, 59 / 100), "ANN": (0, None)}
    networks = [(r.referrer, r.network_size) for r in R.household_network(cleaned).collect()]
    assert sorted(networks) == [("ANN", 0)] + [("BUSY", 2)] * 101
