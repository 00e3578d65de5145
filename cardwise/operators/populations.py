"""Per-institution parameters, reporting windows and report populations.

Every report works on one of a few populations of an institution's accounts:

* ALL: accounts opened on or after the institution's start date, or undated;
* ICS: programme accounts of ALL;
* OPEN: ICS accounts with an open status; DEBIT: OPEN accounts with a debit card;
* CLOSED: ICS accounts with a closed status;
* COHORT: DEBIT accounts opened on or after the cohort start month.

``prepare`` attaches the parameters and window of each institution to its account rows
(a broadcast join of one row per institution) and derives population flags and window
activity totals as plain columns, so a report is a filter plus one aggregation. The filters
name ``p_ics`` too, since stored accounts are parted by it and the others then stay unread.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise import config
from cardwise.functions import cleaning as C
from cardwise.operators.accounts import AccountData, spend_over, swipes_over


def _codes(c: Column, default) -> Column:
    cleaned = F.transform(c, lambda x: F.upper(C.strip(x)))
    fallback = F.array(*[F.lit(x) for x in default])
    return F.when(c.isNull() | (F.size(c) == 0), fallback).otherwise(cleaned)


def client_parameters(institutions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Effective parameters of every institution in the settings table or the catalogue.

    Overrides that are null take the defaults: open codes ``O``, closed codes ``C``, the
    default interchange rate, no start date and no cohort start.
    """
    clients = (
        institutions.select("client_id")
        .unionByName(catalog.filter(F.col("client_id").isNotNull()).select("client_id"))
        .distinct()
    )
    inst = institutions.select(
        "client_id", "open_codes", "closed_codes", "interchange_rate", "data_start_date", "cohort_start"
    )
    rate = F.col("interchange_rate")
    return clients.join(inst, "client_id", "left").select(
        "client_id",
        _codes(F.col("open_codes"), config.DEFAULT_OPEN_CODES).alias("open_codes"),
        _codes(F.col("closed_codes"), config.DEFAULT_CLOSED_CODES).alias("closed_codes"),
        F.when(rate.isNull() | F.isnan(rate), F.lit(config.DEFAULT_INTERCHANGE_RATE))
        .otherwise(rate)
        .cast("double")
        .alias("interchange_rate"),
        F.col("data_start_date").cast("date").alias("data_start_date"),
        C.blank_to_null(C.strip("cohort_start")).alias("cohort_start"),
    )


def client_windows(file_windows: DataFrame, params: DataFrame) -> DataFrame:
    """Reporting window of each institution: union of its current files' window months whose
    first day is on or after its start date. ``client_id, window, window_start``.
    """
    cut = F.col("data_start_date")
    months = (
        file_windows.join(F.broadcast(params.select("client_id", "data_start_date")), "client_id", "left")
        .filter(cut.isNull() | (F.col("month") >= cut))
        .groupBy("client_id")
        .agg(F.array_sort(F.collect_set("month")).alias("window"))
    )
    return months.select("client_id", "window", F.col("window")[0].alias("window_start"))


@dataclass(frozen=True)
class Portfolio:
    """Prepared report input.

    ``accounts``: ALL accounts with parameters, window, population flags and totals.
    ``clients``: one row per institution with a current dump: parameters and window.
    """

    accounts: DataFrame
    clients: DataFrame


def client_table(data: AccountData, params: DataFrame) -> DataFrame:
    """Parameters and window of each institution that has a current dump."""
    windows = client_windows(data.file_windows, params)
    per_client = params.join(windows, "client_id", "left").withColumns(
        {"window": F.coalesce(F.col("window"), F.array().cast("array<date>"))}
    )
    return per_client


def prepare(data: AccountData, params: DataFrame, as_of: _dt.date = config.DEFAULT_AS_OF) -> Portfolio:
    """ALL accounts with parameters, window, population flags and window activity totals.

    ``params`` has one row per institution (at most 10,000: institutions are four-digit
    codes), so it is broadcast to the account rows.
    """
    per_client = client_table(data, params)
    acc = data.accounts.drop("total_swipes", "total_spend", "active", "file_window")
    df = acc.join(F.broadcast(per_client), "client_id", "inner")
    cut = F.col("data_start_date")
    df = df.filter(F.col("date_opened").isNull() | cut.isNull() | (F.col("date_opened") >= cut))

    cohort_from = F.coalesce(C.year_month_start(F.col("cohort_start")), F.col("window_start"))
    is_open = F.array_contains(F.col("open_codes"), F.col("stat_code"))
    is_closed = F.array_contains(F.col("closed_codes"), F.col("stat_code"))
    df = df.withColumns(
        {
            "as_of": F.lit(as_of),
            "n_window": F.size("window"),
            "cohort_from": cohort_from,
            "is_open": is_open,
            "is_closed": is_closed,
            "open_month": C.month_start("date_opened"),
            "total_swipes": swipes_over(F.col("window")),
            "total_spend": spend_over(F.col("window")),
        }
    )
    ics = F.col("is_ics")
    debit = ics & F.col("is_open") & F.col("has_debit")
    cohort_ok = F.col("date_opened").isNotNull() & (
        F.col("cohort_from").isNull() | (F.col("date_opened") >= F.col("cohort_from"))
    )
    accounts = df.withColumns(
        {
            "p_ics": ics,
            "p_open": ics & F.col("is_open"),
            "p_debit": debit,
            "p_closed": ics & F.col("is_closed"),
            "p_cohort": debit & cohort_ok,
            "active": F.col("total_swipes") > 0,
            "age_days": F.coalesce(F.datediff(F.lit(as_of), F.col("date_opened")), F.lit(0)),
        }
    )
    accounts = accounts.drop("open_codes", "closed_codes", "cohort_start")  # no longer needed, and long
    clients = per_client.join(data.file_windows.select("client_id"), "client_id", "left_semi").withColumn(
        "as_of", F.lit(as_of)
    )
    return Portfolio(accounts, clients)


def populations(prepared: DataFrame) -> DataFrame:
    """Population sizes and reporting window of each institution."""
    def n(flag):
        return F.count_if(F.col(flag)).cast("bigint")

    return prepared.groupBy("client_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_all"),
        n("p_ics").alias("n_ics"),
        n("p_open").alias("n_open"),
        n("p_debit").alias("n_debit"),
        n("p_closed").alias("n_closed"),
        n("p_cohort").alias("n_cohort"),
        F.max("n_window").cast("bigint").alias("window_months"),
        F.max("window_start").alias("window_start"),
    )


def in_ics() -> Column:
    """Row belongs to ICS (programme accounts)."""
    return F.col("p_ics")


def in_open() -> Column:
    """Row belongs to OPEN (programme accounts with an open status)."""
    return F.col("p_ics") & F.col("p_open")


def in_debit() -> Column:
    """Row belongs to DEBIT (open programme accounts with a debit card)."""
    return F.col("p_ics") & F.col("p_debit")


def in_closed() -> Column:
    """Row belongs to CLOSED (programme accounts with a closed status)."""
    return F.col("p_ics") & F.col("p_closed")


def in_cohort() -> Column:
    """Row belongs to COHORT (DEBIT accounts opened since the cohort start)."""
    return F.col("p_ics") & F.col("p_cohort")
