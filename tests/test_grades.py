"""Hand-worked answers for an institution without debit accounts: grades, status shares, and months without deliveries."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from cardwise.plans import executive, history, summary

#: Made-up deliveries of one institution; its list names two accounts, one of them not in the dump.
TABLES = {
    "deliveries": ("file_id long, folder string, file_name string, modified_at timestamp_ntz, size_bytes long", [(1, "in", "2000 ODD 2026.01.csv", dt.datetime(2026, 1, 9), 1), (2, "in", "2000 referral 2026.01.csv", dt.datetime(2026, 1, 9), 1)]),
    "dump_rows": (
        "file_id long, line_no int, client_id string, acct_number string, ics_account string, debit string, business string, stat_code string, branch string, source string, prod_code string, curr_bal string, avg_bal string, date_opened string, date_closed string",
        [(1, n, "2000", f"a{n}", "Y" if n < 5 else "N", "N", "N", "O" if n < 4 else "C", "01", "REF", "100", "5.00", "5.00", "2025-06-01", None) for n in range(1, 7)],
    ),
    "dump_activity": ("file_id long, line_no int, client_id string, month string, swipes string, spend string", [(1, n, "2000", "Dec25", "1", "2.00") for n in range(1, 7)]),
    "list_rows": ("file_id long, line_no int, acct_key string, holder_name string, list_status string", [(2, 1, "a1", None, None), (2, 2, "zz", None, None)]),
    "institutions": ("client_id string, client_name string, open_codes array<string>, closed_codes array<string>, interchange_rate double, cohort_start string, data_start_date date", [("2000", "Made up", None, None, None, None, None)]),
    "code_labels": ("client_id string, field string, code string, label string", []),
    "merge_history": ("month string, client_id string, ref_status string, dm_status string, ref_rows long, dm_rows long, total_merged long, written_at timestamp_ntz", [("2025.07", "2000", "Present", "Missing", 1, 0, 1, None)]),
    "raw_files": ("file_id long, file_name string, key_column string, header_row long", [(9, "2000_Direct Mail_2026.02.csv", None, None)]),
}


@pytest.fixture(scope="module")
def folder(spark) -> str:
    found = tempfile.mkdtemp(prefix="grades-")
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{found}/{name}.parquet")
    return found


def test_no_debit_accounts_is_a_red_grade(spark, folder):
    grades = {r.metric: (r.value, r.grade) for r in executive.kpi_grades(spark, folder).collect()}
    assert grades == {"activation": (None, "gray"), "active": (0.0, "red"), "penetration": (66.67, "yellow")}
    assert executive.executive_summary(spark, folder).first().active_grade == "red"


def test_listed_but_missing_accounts_are_a_share_of_the_programme(spark, folder):
    found = {r.stat_code: (r["count"], r.pct) for r in summary.ics_by_status(spark, folder).collect()}
    assert found == {"O": (3, 75.0), "C": (1, 25.0), "Not in Data Dump": (1, 25.0), "Total": (5, 100.0)}


def test_calendar_has_the_months_without_files(spark, folder):
    rows = {r.month: r for r in history.delivery_calendar(spark, folder).collect()}
    assert len(rows) == 12 and [m for m in rows if rows[m].merged] == ["2025.07"]
    assert tuple(rows["2025.12"])[2:] == (0, 0, 0, 0, False, ["dm", "dump", "ref"], 10)
    assert tuple(rows["2026.01"])[2:] == (1, 1, 0, 0, False, ["dm"], 0)
    assert tuple(rows["2026.02"])[2:] == (0, 0, 0, 1, False, ["dump", "ref"], 0)
