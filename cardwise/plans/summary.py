"""Portfolio summary, acquisition-source and status/age/balance reports.

Each report is a filter to one population, one ``groupBy`` on ``client_id`` plus the report's
category, and work on the few aggregated rows (shares, Total rows, unpivots).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.functions import bins
from cardwise.functions.numeric import mean_money, pct, ratio, round_money
from cardwise.operators import attribution as A
from cardwise.operators.populations import Portfolio, in_closed, in_debit, in_ics, in_open
from cardwise.operators.summaries import (
    CLIENT,
    TOTAL,
    count_share_summary,
    crosstab_long,
    metric_table,
    share,
    with_total_row,
)
from cardwise.plans.attribution import attribution
from cardwise.plans.inputs import portfolio, portfolio_report



def _stack_rows(g: DataFrame, label: str, rows: list[tuple[str, F.Column, F.Column]]) -> DataFrame:
    """Turn per-institution figures into one row per label: ``client_id, label, count, pct``."""
    wide = g.select(
        CLIENT,
        *[c.cast("bigint").alias(f"c{i}") for i, (_, c, _) in enumerate(rows)],
        *[p.cast("double").alias(f"p{i}") for i, (_, _, p) in enumerate(rows)],
    )
    parts = ", ".join(f"'{name}', c{i}, p{i}" for i, (name, _, _) in enumerate(rows))
    return wide.select(CLIENT, F.expr(f"stack({len(rows)}, {parts}) as ({label}, count, pct)"))


@portfolio_report
def total_ics(pf: Portfolio) -> DataFrame:
    """All accounts split into programme (in_ics()) and non-programme counts."""
    g = pf.accounts.groupBy(CLIENT).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(in_ics()).alias("i")
    )
    n, i = F.col("n"), F.col("i")
    return _stack_rows(
        g,
        "category",
        [
            ("Total", n, F.lit(100.0)),
            ("ICS Accounts", i, pct(i, n)),
            ("Non-ICS Accounts", n - i, pct(n - i, n)),
        ],
    )


@portfolio_report
def open_ics(pf: Portfolio) -> DataFrame:
    """Open accounts (any programme flag) split into programme and non-programme counts."""
    g = pf.accounts.groupBy(CLIENT).agg(
        F.count_if(F.col("is_open")).alias("n"), F.count_if(F.col("is_open") & in_ics()).alias("i")
    )
    n, i = F.col("n"), F.col("i")
    return _stack_rows(
        g,
        "category",
        [
            ("Total Open", n, F.lit(100.0)),
            ("ICS Accounts", i, pct(i, n)),
            ("Non-ICS Accounts", n - i, pct(n - i, n)),
        ],
    )


def ics_by_status_report(pf: Portfolio, not_in_dump: DataFrame) -> DataFrame:
    """ICS accounts by status code; listed-but-missing accounts as an extra row before Total.

    The extra row's percentage is its count over the ICS accounts, so it can exceed 100.

    ``not_in_dump``: ``client_id, not_in_dump`` from the attribution statistics.
    """
    g = pf.accounts.filter(in_ics()).groupBy(CLIENT, "stat_code").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    g = g.withColumn("pct", share("count"))
    ics = g.groupBy(CLIENT).agg(F.sum("count").alias("ics"))
    extra = (
        not_in_dump.filter(F.col("not_in_dump") > 0)
        .join(pf.clients.select(CLIENT), CLIENT, "left_semi")
        .join(ics, CLIENT, "left")
        .select(
            CLIENT,
            F.lit("Not in Data Dump").alias("stat_code"),
            F.col("not_in_dump").cast("bigint").alias("count"),
            pct(F.col("not_in_dump"), F.coalesce(F.col("ics"), F.lit(0))).alias("pct"),
        )
    )
    return with_total_row(g.unionByName(extra), "stat_code")


def ics_by_status(spark: SparkSession, base: str) -> DataFrame:
    """ICS accounts by status code, with listed accounts missing from the dump as a row."""
    a = attribution(spark, base)
    stats = A.match_statistics(a.annotated, a.lookup).select(CLIENT, "not_in_dump")
    return ics_by_status_report(portfolio(spark, base), stats)


@portfolio_report
def open_by_product(pf: Portfolio) -> DataFrame:
    """Open programme accounts by product code."""
    return count_share_summary(pf.accounts.filter(in_open()), "prod_code", "prod_code")


def _yes_no(c: str) -> F.Column:
    return F.when(F.col(c), F.lit("Yes")).otherwise(F.lit("No"))


@portfolio_report
def open_by_debit(pf: Portfolio) -> DataFrame:
    """Open programme accounts with and without a debit card."""
    return count_share_summary(pf.accounts.filter(in_open()), _yes_no("has_debit"), "debit")


def _debit_crosstab(pf: Portfolio, key: str) -> DataFrame:
    g = pf.accounts.filter(in_open()).groupBy(CLIENT, key).agg(
        F.count_if(~F.col("has_debit")).cast("bigint").alias("no_debit"),
        F.count_if(F.col("has_debit")).cast("bigint").alias("with_debit"),
    )
    totals = g.groupBy(CLIENT).agg(F.sum("no_debit").alias("no_debit"), F.sum("with_debit").alias("with_debit"))
    g = g.unionByName(totals.withColumn(key, F.lit(TOTAL)))
    total = F.col("no_debit") + F.col("with_debit")
    return g.select(
        CLIENT, key, "no_debit", "with_debit", total.cast("bigint").alias("total"), pct(F.col("with_debit"), total).alias("pct_debit")
    )


@portfolio_report
def debit_by_product(pf: Portfolio) -> DataFrame:
    """Open programme accounts by product and debit card, with the debit share."""
    return _debit_crosstab(pf, "prod_code")


@portfolio_report
def debit_by_branch(pf: Portfolio) -> DataFrame:
    """Open programme accounts by branch and debit card, with the debit share."""
    return _debit_crosstab(pf, "branch")


@portfolio_report
def branch_product_matrix(pf: Portfolio) -> DataFrame:
    """Open programme accounts by branch and product, with the debit share of every cell and total."""
    keys = [CLIENT, "branch", "prod_code"]
    cells = pf.accounts.filter(in_open()).groupBy(*keys).agg(F.count("*").alias("total"), F.count_if("has_debit").alias("with_debit"))
    grid = cells.select(CLIENT, "branch").distinct().join(cells.select(CLIENT, "prod_code").distinct(), CLIENT)
    grid = grid.join(cells, keys, "left").fillna(0, ["total", "with_debit"])
    parts = [grid, grid.withColumn("prod_code", F.lit(TOTAL)), grid.withColumn("branch", F.lit(TOTAL)), grid.withColumns({"branch": F.lit(TOTAL), "prod_code": F.lit(TOTAL)})]
    summed = [p.groupBy(*keys).agg(*(F.sum(c).cast("bigint").alias(c) for c in ("total", "with_debit"))) for p in parts]
    every = summed[0].unionByName(summed[1]).unionByName(summed[2]).unionByName(summed[3])
    return every.withColumn("pct_debit", pct(F.col("with_debit"), F.col("total")))


@portfolio_report
def penetration_by_branch(pf: Portfolio) -> DataFrame:
    """Programme penetration of all accounts by branch."""
    g = pf.accounts.groupBy(CLIENT, "branch").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_accounts"), F.count_if(in_ics()).cast("bigint").alias("ics_accounts")
    )
    g = g.withColumn("penetration", pct(F.col("ics_accounts"), F.col("total_accounts")))
    return with_total_row(g, "branch")


# Acquisition source


@portfolio_report
def ics_by_source(pf: Portfolio) -> DataFrame:
    """Programme accounts by acquisition source."""
    return count_share_summary(pf.accounts.filter(in_ics()), "source", "source")


@portfolio_report
def source_by_status(pf: Portfolio) -> DataFrame:
    """Programme accounts cross-counted by source and status code."""
    return crosstab_long(pf.accounts.filter(in_ics()), "source", "stat_code")


@portfolio_report
def source_by_product(pf: Portfolio) -> DataFrame:
    """Open programme accounts cross-counted by source and product."""
    return crosstab_long(pf.accounts.filter(in_open()), "source", "prod_code")


@portfolio_report
def source_by_branch(pf: Portfolio) -> DataFrame:
    """Open programme accounts cross-counted by source and branch."""
    return crosstab_long(pf.accounts.filter(in_open()), "source", "branch")


def open_year(c: str = "date_opened") -> F.Column:
    """Four-digit opening year as text; ``Unknown`` when undated."""
    return F.coalesce(F.date_format(F.col(c), "yyyy"), F.lit("Unknown"))


@portfolio_report
def open_by_account_type(pf: Portfolio) -> DataFrame:
    """Open programme accounts as business or personal."""
    kind = F.when(F.col("is_business"), F.lit("Business")).otherwise(F.lit("Personal"))
    return count_share_summary(pf.accounts.filter(in_open()), kind, "account_type")


@portfolio_report
def source_by_year(pf: Portfolio) -> DataFrame:
    """Open programme accounts cross-counted by source and opening year."""
    rows = pf.accounts.filter(in_open()).withColumn("open_year", open_year())
    return crosstab_long(rows, "source", "open_year")


@portfolio_report
def source_acquisition_mix(pf: Portfolio) -> DataFrame:
    """Monthly programme openings by source, zero-filled over the institution's sources, plus
    a ``Total`` source per month.
    """
    dated = pf.accounts.filter(in_ics() & F.col("date_opened").isNotNull())
    counts = dated.groupBy(CLIENT, "open_month", "source").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    months = counts.select(CLIENT, "open_month").distinct()
    sources = counts.select(CLIENT, "source").distinct()
    grid = months.join(sources, CLIENT).join(counts, [CLIENT, "open_month", "source"], "left")
    grid = grid.fillna(0, ["count"])
    totals = counts.groupBy(CLIENT, "open_month").agg(F.sum("count").cast("bigint").alias("count"))
    return grid.unionByName(totals.withColumn("source", F.lit(TOTAL))).select(CLIENT, "open_month", "source", "count")


# Age, status and balance


def _binned(rows: DataFrame, bin_col: F.Column, name: str, aggs: list[F.Column]) -> DataFrame:
    """Rows grouped by a bin label; rows outside every bin are dropped, also from shares."""
    return rows.withColumn(name, bin_col).filter(F.col(name).isNotNull()).groupBy(CLIENT, name).agg(*aggs)


def _count() -> F.Column:
    return F.count(F.lit(1)).cast("bigint").alias("count")


@portfolio_report
def age_distribution(pf: Portfolio) -> DataFrame:
    """Open programme accounts by account age range."""
    g = _binned(pf.accounts.filter(in_open()), bins.age_range("age_days"), "age_range", [_count()])
    return g.withColumn("pct", share("count"))


@portfolio_report
def closures_by_month(pf: Portfolio) -> DataFrame:
    """Closed programme accounts by closing month (``Unknown`` when undated)."""
    month = F.coalesce(F.date_format("date_closed", "yyyy-MM"), F.lit("Unknown"))
    return count_share_summary(pf.accounts.filter(in_closed()), month, "close_month")


@portfolio_report
def open_vs_closed(pf: Portfolio) -> DataFrame:
    """Total, open and closed programme accounts and their shares."""
    g = pf.accounts.filter(in_ics()).groupBy(CLIENT).agg(
        F.count(F.lit(1)).alias("t"), F.count_if(F.col("is_open")).alias("o"), F.count_if(F.col("is_closed")).alias("c")
    )
    t, o, c = F.col("t"), F.col("o"), F.col("c")
    return metric_table(
        g, [("total", t), ("open", o), ("closed", c), ("pct_open", pct(o, t)), ("pct_closed", pct(c, t))]
    )


@portfolio_report
def balance_tiers(pf: Portfolio) -> DataFrame:
    """Open programme accounts by balance tier."""
    g = _binned(pf.accounts.filter(in_open()), bins.balance_tier("curr_bal"), "balance_tier", [_count()])
    return g.withColumn("pct", share("count"))


@portfolio_report
def ics_status_balance(pf: Portfolio) -> DataFrame:
    """Programme accounts by status code with the mean current balance."""
    g = pf.accounts.filter(in_ics()).groupBy(CLIENT, "stat_code").agg(_count(), mean_money("curr_bal").alias("avg_curr_bal"))
    g = g.withColumn("pct", share("count"))
    return with_total_row(g, "stat_code")


@portfolio_report
def age_vs_balance(pf: Portfolio) -> DataFrame:
    """Open programme accounts by age range with the mean current balance."""
    return _binned(
        pf.accounts.filter(in_open()),
        bins.age_range("age_days"),
        "age_range",
        [_count(), mean_money("curr_bal").alias("avg_curr_bal")],
    )


@portfolio_report
def balance_tier_activity(pf: Portfolio) -> DataFrame:
    """Debit accounts by balance tier with mean window swipes and spend."""
    g = _binned(
        pf.accounts.filter(in_debit()),
        bins.balance_tier("curr_bal"),
        "balance_tier",
        [_count(), F.sum("total_swipes").alias("sw"), F.sum("total_spend").alias("sp")],
    )
    return g.select(
        CLIENT,
        "balance_tier",
        "count",
        ratio(F.col("sw"), F.col("count"), scale=1).alias("avg_swipes"),
        ratio(F.col("sp"), F.col("count")).alias("avg_spend"),
        share("count").alias("pct"),
    )


@portfolio_report
def balance_trajectory(pf: Portfolio) -> DataFrame:
    """Open programme accounts by branch: mean average and current balance and their change."""
    g = pf.accounts.filter(in_open()).groupBy(CLIENT, "branch").agg(
        F.count(F.lit(1)).cast("bigint").alias("accounts"),
        mean_money("avg_bal").alias("mean_avg_bal"),
        mean_money("curr_bal").alias("mean_curr_bal"),
    )
    totals = g.groupBy(CLIENT).agg(
        F.sum("accounts").cast("bigint").alias("accounts"),
        round_money(F.sum(F.col("mean_avg_bal").cast("decimal(38,2)"))).alias("mean_avg_bal"),
        round_money(F.sum(F.col("mean_curr_bal").cast("decimal(38,2)"))).alias("mean_curr_bal"),
    )
    g = g.unionByName(totals.withColumn("branch", F.lit(TOTAL)))
    change = round_money(F.col("mean_curr_bal").cast("decimal(38,2)") - F.col("mean_avg_bal").cast("decimal(38,2)"))
    g = g.withColumn("change_amount", change)
    change_pct = (
        ratio(F.col("change_amount").cast("decimal(38,2)"), F.col("mean_avg_bal").cast("decimal(38,2)")) * 100
    )
    return g.select(
        CLIENT,
        "branch",
        "accounts",
        "mean_avg_bal",
        "mean_curr_bal",
        "change_amount",
        round_money(change_pct).alias("change_pct"),
    )


# Queries of this module, by function name.
QUERIES = (
    "branch_product_matrix",
    "total_ics",
    "open_ics",
    "ics_by_status",
    "open_by_product",
    "open_by_debit",
    "debit_by_product",
    "debit_by_branch",
    "penetration_by_branch",
    "ics_by_source",
    "source_by_status",
    "source_by_product",
    "source_by_branch",
    "open_by_account_type",
    "source_by_year",
    "source_acquisition_mix",
    "age_distribution",
    "closures_by_month",
    "open_vs_closed",
    "balance_tiers",
    "ics_status_balance",
    "age_vs_balance",
    "balance_tier_activity",
    "balance_trajectory",
)
