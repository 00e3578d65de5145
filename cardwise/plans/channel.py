"""Channel deep dives: programme accounts won by direct mail (``DM``) or referral (``REF``).

A channel holds the accounts whose source is exactly its name (``Both`` is in neither). Both
channels are computed in one pass, with ``channel`` as a leading key after ``client_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.functions.numeric import mean_money, pct, ratio, round_money
from cardwise.operators.populations import Portfolio, in_debit, in_ics, in_open
from cardwise.operators.summaries import CLIENT, share, with_total_row
from cardwise.plans.activity import every_month, kpi_aggs, kpi_values, monthly_totals
from cardwise.plans.inputs import portfolio_report
from cardwise.plans.summary import open_year

CHANNELS = ("DM", "REF")
KEYS = (CLIENT, "channel")


def channel_rows(accounts: DataFrame) -> DataFrame:
    """Accounts of either channel, with ``channel`` set to their source."""
    return accounts.filter(F.col("source").isin(*CHANNELS)).withColumn("channel", F.col("source"))


def _inline_per_channel(g: DataFrame, metrics: list[tuple[str, callable]]) -> DataFrame:
    parts = [
        F.struct(F.lit(ch).alias("channel"), F.lit(name).alias("metric"), fn(ch).cast("double").alias("value"))
        for ch in CHANNELS
        for name, fn in metrics
    ]
    return g.select(CLIENT, F.inline(F.array(*parts)))


@portfolio_report
def channel_overview(pf: Portfolio) -> DataFrame:
    """Ten headline figures per channel for its programme accounts."""
    acc = pf.accounts
    aggs = [F.count_if(in_ics()).alias("ics")]
    for ch in CHANNELS:
        c = in_ics() & (F.col("source") == ch)
        o = c & F.col("is_open")
        aggs += [
            F.count_if(c).alias(f"{ch}_t"),
            F.count_if(o).alias(f"{ch}_o"),
            F.count_if(o & F.col("has_debit")).alias(f"{ch}_od"),
            F.sum(F.when(o, F.col("curr_bal"))).alias(f"{ch}_bal"),
            F.sum(F.when(o, F.col("total_swipes"))).alias(f"{ch}_sw"),
            F.sum(F.when(o, F.col("total_spend"))).alias(f"{ch}_sp"),
        ]
    g = acc.groupBy(CLIENT).agg(*aggs)

    def c(ch: str, f: str) -> Column:
        return F.coalesce(F.col(f"{ch}_{f}"), F.lit(0))

    return _inline_per_channel(
        g,
        [
            ("total", lambda ch: c(ch, "t")),
            ("pct_of_ics", lambda ch: pct(c(ch, "t"), F.col("ics"))),
            ("open", lambda ch: c(ch, "o")),
            ("closed", lambda ch: c(ch, "t") - c(ch, "o")),
            ("open_pct", lambda ch: pct(c(ch, "o"), c(ch, "t"))),
            ("open_with_debit", lambda ch: c(ch, "od")),
            ("debit_pct_of_open", lambda ch: pct(c(ch, "od"), c(ch, "o"))),
            ("avg_balance", lambda ch: ratio(c(ch, "bal"), c(ch, "o"))),
            ("avg_swipes", lambda ch: ratio(c(ch, "sw"), c(ch, "o"))),
            ("avg_spend", lambda ch: ratio(c(ch, "sp"), c(ch, "o"))),
        ],
    )


def _open_by(pf: Portfolio, key: str, key_col: Column | None = None, balance: bool = True) -> DataFrame:
    rows = channel_rows(pf.accounts.filter(in_open()))
    if key_col is not None:
        rows = rows.withColumn(key, key_col)
    aggs = [
        F.count(F.lit(1)).cast("bigint").alias("count"),
        F.count_if("has_debit").cast("bigint").alias("debit_count"),
    ]
    if balance:
        aggs.append(mean_money("curr_bal").alias("avg_balance"))
    g = rows.groupBy(*KEYS, key).agg(*aggs)
    cols = [*KEYS, key, "count", share("count", KEYS).alias("pct"), "debit_count", pct(F.col("debit_count"), F.col("count")).alias("debit_pct")]
    if balance:
        cols.append("avg_balance")
    return with_total_row(g.select(*cols), key, keys=KEYS)


@portfolio_report
def channel_by_branch(pf: Portfolio) -> DataFrame:
    """Open programme accounts of each channel by branch with debit share and mean balance."""
    return _open_by(pf, "branch")


@portfolio_report
def channel_by_product(pf: Portfolio) -> DataFrame:
    """Open programme accounts of each channel by product with debit share."""
    return _open_by(pf, "prod_code", balance=False)


@portfolio_report
def channel_by_year(pf: Portfolio) -> DataFrame:
    """Open programme accounts of each channel by opening year."""
    return _open_by(pf, "open_year", open_year())


@portfolio_report
def channel_by_debit(pf: Portfolio) -> DataFrame:
    """Open programme accounts of each channel by debit flag with balance and activity."""
    rows = channel_rows(pf.accounts.filter(in_open())).withColumn(
        "debit", F.when(F.col("has_debit"), F.lit("Yes")).otherwise(F.lit("No"))
    )
    g = rows.groupBy(*KEYS, "debit").agg(
        F.count(F.lit(1)).cast("bigint").alias("count"),
        mean_money("curr_bal").alias("avg_balance"),
        F.sum("total_swipes").cast("bigint").alias("total_swipes"),
        F.sum("total_spend").alias("sp"),
    )
    g = g.select(
        *KEYS,
        "debit",
        "count",
        share("count", KEYS).alias("pct"),
        "avg_balance",
        "total_swipes",
        ratio(F.col("total_swipes"), F.col("count")).alias("avg_swipes"),
        F.coalesce(round_money(F.col("sp")), F.lit(0.0)).alias("total_spend"),
        ratio(F.col("sp"), F.col("count")).alias("avg_spend"),
    )
    return with_total_row(g, "debit", keys=KEYS)


@portfolio_report
def channel_activity(pf: Portfolio) -> DataFrame:
    """Twelve card-activity figures for the debit accounts of each channel."""
    aggs = [a for ch in CHANNELS for a in kpi_aggs(f"{ch}__", in_debit() & (F.col("source") == ch))]
    g = pf.accounts.groupBy(CLIENT).agg(*aggs)
    parts = [
        F.struct(F.lit(ch).alias("channel"), F.lit(m).alias("metric"), v.cast("double").alias("value"))
        for ch in CHANNELS
        for m, v in kpi_values(f"{ch}__")
    ]
    return g.select(CLIENT, F.inline(F.array(*parts)))


@portfolio_report
def channel_activity_by_branch(pf: Portfolio) -> DataFrame:
    """Debit accounts of each channel by branch with activation and mean activity."""
    rows = channel_rows(pf.accounts.filter(in_debit()))
    g = rows.groupBy(*KEYS, "branch").agg(
        F.count(F.lit(1)).cast("bigint").alias("count"),
        F.count_if("active").cast("bigint").alias("active_count"),
        F.sum("total_swipes").alias("sw"),
        F.sum("total_spend").alias("sp"),
    )
    g = g.select(
        *KEYS,
        "branch",
        "count",
        "active_count",
        pct(F.col("active_count"), F.col("count")).alias("activation_pct"),
        ratio(F.col("sw"), F.col("count")).alias("avg_swipes"),
        ratio(F.col("sp"), F.col("count")).alias("avg_spend"),
    )
    return with_total_row(g, "branch", keys=KEYS)


@portfolio_report
def channel_monthly_trends(pf: Portfolio) -> DataFrame:
    """Monthly swipes, spend and active accounts of each channel's debit accounts."""
    rows = channel_rows(pf.accounts.filter(in_debit()))
    return every_month(pf, monthly_totals(rows, ["channel"]), CHANNELS).select(
        *KEYS, "month", "total_swipes", "total_spend", "active_accounts"
    )


# Queries of this module, by function name.
QUERIES = (
    "channel_overview",
    "channel_by_branch",
    "channel_by_debit",
    "channel_by_product",
    "channel_by_year",
    "channel_activity",
    "channel_activity_by_branch",
    "channel_monthly_trends",
)
