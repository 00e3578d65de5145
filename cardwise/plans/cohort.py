"""Cohort reports: activation of opening-month cohorts at milestones, personas, branches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise import config
from cardwise.functions.numeric import pct, ratio
from cardwise.operators import milestones as M
from cardwise.operators.populations import Portfolio, in_cohort
from cardwise.operators.summaries import CLIENT, share, with_total_row
from cardwise.plans.inputs import portfolio_report

KS = [name.lower() for name, _ in config.MILESTONES]


def _cohort(pf: Portfolio) -> DataFrame:
    return M.with_milestones(pf.accounts.filter(in_cohort()))


def _cohort_groups(pf: Portfolio, with_amounts: bool, keys: tuple[str, ...] = (CLIENT, "open_month")) -> DataFrame:
    aggs = [F.count(F.lit(1)).cast("bigint").alias("cohort_size"), F.sum("curr_bal").alias("bal_sum")]
    for k in KS:
        aggs += [
            F.max(f"obs_{k}").alias(f"o_{k}"),
            F.count_if(F.col(f"sw_{k}") > 0).cast("bigint").alias(f"a_{k}"),
        ]
        if with_amounts:
            aggs += [F.sum(f"sw_{k}").alias(f"s_{k}"), F.sum(f"sp_{k}").alias(f"p_{k}")]
    return _cohort(pf).groupBy(*keys).agg(*aggs)


@portfolio_report
def cohort_activation(pf: Portfolio) -> DataFrame:
    """Activation of each opening-month cohort at months 1, 3, 6 and 12 after opening."""
    g = _cohort_groups(pf, with_amounts=False)
    cols = [CLIENT, "open_month", "cohort_size", ratio(F.col("bal_sum"), F.col("cohort_size")).alias("avg_bal")]
    for k in KS:
        obs = F.col(f"o_{k}")
        cols += [
            F.when(obs, F.col(f"a_{k}")).alias(f"active_{k}"),
            F.when(obs, pct(F.col(f"a_{k}"), F.col("cohort_size"))).alias(f"activation_{k}"),
        ]
    return g.select(*cols)




@portfolio_report
def activation_by_channel_cohort(pf: Portfolio) -> DataFrame:
    """Milestone activation of each opening-month cohort, direct mail beside referral."""
    g = _cohort_groups(pf, with_amounts=False, keys=(CLIENT, "source", "open_month")).filter(F.col("source").isin("DM", "REF"))
    cols = [CLIENT, F.col("source").alias("channel"), "open_month", "cohort_size"]
    for k in KS:
        active = F.when(F.col(f"o_{k}"), F.col(f"a_{k}"))
        cols += [active.alias(f"active_{k}"), F.when(F.col(f"o_{k}"), pct(F.col(f"a_{k}"), F.col("cohort_size"))).alias(f"activation_{k}")]
    return g.select(*cols)


@portfolio_report
def cohort_milestones(pf: Portfolio) -> DataFrame:
    """Cohort activation plus mean swipes and spend at each milestone."""
    g = _cohort_groups(pf, with_amounts=True)
    cols = [CLIENT, "open_month", "cohort_size"]
    for k in KS:
        obs = F.col(f"o_{k}")
        size = F.col("cohort_size")
        cols += [
            F.when(obs, F.col(f"a_{k}")).alias(f"active_{k}"),
            F.when(obs, pct(F.col(f"a_{k}"), size)).alias(f"activation_{k}"),
            F.when(obs, ratio(F.col(f"s_{k}"), size)).alias(f"avg_swipes_{k}"),
            F.when(obs, ratio(F.col(f"p_{k}"), size)).alias(f"avg_spend_{k}"),
        ]
    return g.select(*cols)




@portfolio_report
def cohort_heatmap(pf: Portfolio) -> DataFrame:
    """Swipes of each opening-month cohort in each window month."""
    rows = pf.accounts.filter(in_cohort()).select(
        CLIENT, "open_month", "activity", F.explode("window").alias("month")
    )
    g = rows.groupBy(CLIENT, "open_month", "month").agg(F.sum(M.swipes_in(F.col("month"))).alias("s"))
    return g.select(
        CLIENT,
        "open_month",
        "month",
        F.when(F.col("month") >= F.col("open_month"), F.col("s")).cast("bigint").alias("swipes"),
    )




@portfolio_report
def activation_summary(pf: Portfolio) -> DataFrame:
    """Overall activation rate of the cohort population at each milestone."""
    aggs = []
    for k in KS:
        aggs += [
            F.count_if(F.col(f"obs_{k}")).cast("bigint").alias(f"e_{k}"),
            F.count_if(F.col(f"obs_{k}") & (F.col(f"sw_{k}") > 0)).cast("bigint").alias(f"a_{k}"),
        ]
    g = _cohort(pf).groupBy(CLIENT).agg(*aggs)
    parts = ", ".join(f"'{name}', e_{name.lower()}, a_{name.lower()}" for name, _ in config.MILESTONES)
    long = g.select(CLIENT, F.expr(f"stack({len(KS)}, {parts}) as (milestone, eligible, active)"))
    return long.withColumn("rate", pct(F.col("active"), F.col("eligible"), zero_if_undefined=False))




@portfolio_report
def growth_patterns(pf: Portfolio) -> DataFrame:
    """Per cohort, milestone swipe totals and growth between milestones."""
    g = _cohort_groups(pf, with_amounts=True)
    sw = {k: F.when(F.col(f"o_{k}"), F.col(f"s_{k}")).cast("bigint") for k in KS}

    def growth(a, b):
        ok = sw[a].isNotNull() & sw[b].isNotNull() & (sw[a] > 0)
        return F.when(ok, ratio(sw[b] - sw[a], sw[a], scale=4, zero_if_undefined=False))

    return g.select(
        CLIENT,
        "open_month",
        "cohort_size",
        *[sw[k].alias(f"swipes_{k}") for k in KS],
        growth("m1", "m3").alias("growth_m1_m3"),
        growth("m3", "m6").alias("growth_m3_m6"),
        growth("m6", "m12").alias("growth_m6_m12"),
    )




@portfolio_report
def activation_personas(pf: Portfolio) -> DataFrame:
    """Cohort accounts sorted into four activation personas with counts and swipe totals."""
    p = M.persona_accounts(pf.accounts)
    g = p.groupBy(CLIENT, "persona").agg(
        F.count(F.lit(1)).cast("bigint").alias("account_count"),
        F.sum("m1_swipes").cast("bigint").alias("total_m1_swipes"),
        F.sum("m3_swipes").cast("bigint").alias("total_m3_swipes"),
    )
    return g.withColumn("pct", share("account_count"))




@portfolio_report
def branch_activation(pf: Portfolio) -> DataFrame:
    """Cohort accounts by branch with whole-window activation."""
    g = (
        pf.accounts.filter(in_cohort())
        .groupBy(CLIENT, "branch")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("cohort_size"),
            F.count_if(F.col("active")).cast("bigint").alias("active_count"),
        )
    )
    g = g.withColumn("activation_rate", pct(F.col("active_count"), F.col("cohort_size")))
    return with_total_row(g, "branch", rules={"activation_rate": "sum"})




# Queries of this module, by function name.
QUERIES = (
    "activation_by_channel_cohort",
    "cohort_activation",
    "cohort_heatmap",
    "cohort_milestones",
    "activation_summary",
    "growth_patterns",
    "activation_personas",
    "branch_activation",
)
