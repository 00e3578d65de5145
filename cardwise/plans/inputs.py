"""Build the shared report inputs from a folder of delivered tables.

Every portfolio report reads the same prepared accounts. They are prepared once per session
and input folder and written as a Parquet table in the session's shared folder, so each
report plans and runs over one stored table (reading only the columns it needs) instead of
re-deriving the accounts from the raw deliveries. ``forget`` drops the prepared inputs after the deliveries change, the way
a table cache is refreshed.
"""

from __future__ import annotations

import datetime as _dt
import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardwise import config
from cardwise.operators.accounts import AccountData, load_accounts
from cardwise.operators.populations import Portfolio, client_parameters, prepare
from cardwise.sources import storage
from cardwise.sources.catalog import delivery_catalog
from cardwise.sources.tables import Tables

def account_data(spark: SparkSession, base: str) -> AccountData:
    """Cleaned accounts of the current dumps and their file windows."""
    t = Tables(spark, base)
    return load_accounts(t.deliveries, t.dump_rows, t.dump_activity, t.code_labels)


def parameters(spark: SparkSession, base: str) -> DataFrame:
    """Effective parameters of every institution."""
    t = Tables(spark, base)
    return client_parameters(t.institutions, delivery_catalog(t.deliveries))


def loaded_accounts(spark: SparkSession, base: str) -> AccountData:
    """Cleaned accounts of the current dumps and their file windows, stored once per session."""

    def build() -> AccountData:
        data = account_data(spark, base)
        return AccountData(storage.stash(data.accounts, "accounts"), storage.stash(data.file_windows, "file_windows"))

    return storage.remember(spark, ("accounts", base), build)


def portfolio(spark: SparkSession, base: str, as_of: _dt.date = config.DEFAULT_AS_OF) -> Portfolio:
    """Prepared accounts and institutions for the portfolio reports, stored once per session.

    Starts from the cleaned accounts where the session has stored them; otherwise cleaning and
    preparing are one pass, which stores the accounts only once. Most reports are about programme
    accounts alone, so these are stored apart from the others.
    """

    def build() -> Portfolio:
        data = storage.recall(spark, ("accounts", base)) or account_data(spark, base)
        pf = prepare(data, parameters(spark, base), as_of)
        return Portfolio(storage.stash(pf.accounts, "portfolio", partition_by="p_ics"), storage.stash(pf.clients, "clients"))

    return storage.remember(spark, ("portfolio", base, as_of), build)


def forget(spark: SparkSession) -> None:
    """Drop the prepared inputs of this session; the next report prepares them again."""
    storage.forget(spark)


def portfolio_report(report: Callable[[Portfolio], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """Turn a report over prepared accounts into a query over a folder of delivered tables.

    The report itself stays reachable as ``query.report`` so that a job can run it over
    prepared accounts of its own.
    """

    @functools.wraps(report)
    def query(spark: SparkSession, base: str) -> DataFrame:
        return report(portfolio(spark, base))

    query.report = report
    return query
