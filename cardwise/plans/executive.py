"""Executive summary and KPI grades: one headline row and traffic-light grades per institution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwise import config
from cardwise.functions.numeric import pct, round_money
from cardwise.operators import milestones as M
from cardwise.operators.populations import Portfolio
from cardwise.operators.summaries import CLIENT
from cardwise.plans.inputs import portfolio_report

THRESHOLDS = {name: (green, yellow) for name, green, yellow in config.KPI_THRESHOLDS}


def grade(metric: str, value: Column) -> Column:
    """``green``, ``yellow`` or ``red`` against the metric's minimums; ``gray`` for no value."""
    green, yellow = THRESHOLDS[metric]
    return (
        F.when(value.isNull(), F.lit("gray"))
        .when(value >= green, F.lit("green"))
        .when(value >= yellow, F.lit("yellow"))
        .otherwise(F.lit("red"))
    )


def headline_figures(pf: Portfolio) -> DataFrame:
    """Per institution: population counts, debit activity and the M1 activation rate."""
    acc = pf.accounts.withColumn("obs_m1", M.observable(0)).withColumn("sw_m1", M.swipes_in(M.milestone_month(0)))
    debit = F.col("p_debit")
    active_debit = debit & F.col("active")
    g = acc.groupBy(CLIENT).agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if("p_ics").alias("n_ics"),
        F.count_if("p_open").alias("n_open"),
        F.count_if(debit).alias("n_debit"),
        F.count_if(active_debit).alias("n_active"),
        F.sum(F.when(debit, F.col("total_swipes"))).alias("sw"),
        F.sum(F.when(debit, F.col("total_spend"))).alias("sp"),
        F.sum(F.when(active_debit, F.col("total_spend"))).alias("asp"),
        F.count_if(F.col("p_cohort") & F.col("obs_m1")).alias("m1_eligible"),
        F.count_if(F.col("p_cohort") & F.col("obs_m1") & (F.col("sw_m1") > 0)).alias("m1_active"),
        F.max("interchange_rate").alias("rate"),
    )
    return g.withColumns(
        {
            "penetration": pct(F.col("n_ics"), F.col("n_all")),
            "active_rate": pct(F.col("n_active"), F.col("n_debit")),
            "activation_m1": pct(F.col("m1_active"), F.col("m1_eligible"), zero_if_undefined=False),
        }
    )


@portfolio_report
def kpi_grades(pf: Portfolio) -> DataFrame:
    """Activation, active and penetration rates of each institution graded by thresholds."""
    g = headline_figures(pf)
    parts = [
        F.struct(F.lit(m).alias("metric"), v.cast("double").alias("value"), grade(m, v).alias("grade"))
        for m, v in (
            ("activation", F.col("activation_m1")),
            ("active", F.col("active_rate")),
            ("penetration", F.col("penetration")),
        )
    ]
    return g.select(CLIENT, F.inline(F.array(*parts)))


def branch_extremes(pf: Portfolio) -> DataFrame:
    """Top and bottom branch by activation rate per institution.

    Cohort branches are used when the institution has any, else debit branches. Ties go to
    the larger group, then the smaller branch name.
    """
    acc = pf.accounts
    def by_branch(flag: str, source: int) -> DataFrame:
        g = acc.filter(F.col(flag)).groupBy(CLIENT, "branch").agg(
            F.count(F.lit(1)).alias("size"), F.count_if("active").alias("act")
        )
        return g.select(CLIENT, "branch", "size", pct(F.col("act"), F.col("size")).alias("rate"), F.lit(source).alias("src"))

    rows = by_branch("p_cohort", 0).unionByName(by_branch("p_debit", 1)).filter(F.col("rate").isNotNull())
    rows = rows.withColumn("use", F.min("src").over(Window.partitionBy(CLIENT))).filter(F.col("src") == F.col("use"))
    top = Window.partitionBy(CLIENT).orderBy(F.col("rate").desc(), F.col("size").desc(), F.col("branch").asc())
    bottom = Window.partitionBy(CLIENT).orderBy(F.col("rate").asc(), F.col("size").desc(), F.col("branch").asc())
    rows = rows.withColumn("t", F.row_number().over(top)).withColumn("b", F.row_number().over(bottom))
    return rows.groupBy(CLIENT).agg(
        F.max(F.when(F.col("t") == 1, F.col("branch"))).alias("top_branch"),
        F.max(F.when(F.col("t") == 1, F.col("rate"))).alias("top_branch_rate"),
        F.max(F.when(F.col("b") == 1, F.col("branch"))).alias("bottom_branch"),
        F.max(F.when(F.col("b") == 1, F.col("rate"))).alias("bottom_branch_rate"),
    )


def persona_shares(pf: Portfolio) -> DataFrame:
    """Fast-activator and never-activator shares of the persona population."""
    fast, _, _, never = config.PERSONAS
    p = M.persona_accounts(pf.accounts)
    g = p.groupBy(CLIENT).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("persona") == fast).alias("fast"),
        F.count_if(F.col("persona") == never).alias("never"),
    )
    return g.select(
        CLIENT,
        pct(F.col("fast"), F.col("n")).alias("fast_pct"),
        pct(F.col("never"), F.col("n")).alias("never_pct"),
        F.col("never").cast("bigint").alias("never_count"),
    )


@portfolio_report
def executive_summary(pf: Portfolio) -> DataFrame:
    """One row of headline figures per institution with graded penetration and activity."""
    g = headline_figures(pf)
    rate = F.col("rate").cast("decimal(12,8)")
    sp = F.coalesce(F.col("sp"), F.lit(0).cast("decimal(28,2)"))
    asp = F.coalesce(F.col("asp"), F.lit(0).cast("decimal(28,2)"))
    inactive = F.col("n_debit") - F.col("n_active")
    mean_active = F.when(F.col("n_active") > 0, asp.cast("decimal(28,4)") / F.col("n_active").cast("decimal(20,2)"))
    at_risk = F.coalesce(F.bround(inactive.cast("decimal(20,0)") * mean_active * rate, 2).cast("double"), F.lit(0.0))
    out = g.join(branch_extremes(pf), CLIENT, "left").join(persona_shares(pf), CLIENT, "left")
    return out.select(
        CLIENT,
        F.col("n_ics").cast("bigint").alias("ics_count"),
        "penetration",
        F.col("n_open").cast("bigint").alias("open_count"),
        F.coalesce(F.col("active_rate"), F.lit(0.0)).alias("active_rate"),
        F.coalesce(F.col("sw"), F.lit(0)).cast("bigint").alias("total_swipes"),
        round_money(sp).alias("total_spend"),
        F.bround(sp.cast("decimal(28,4)") * rate, 2).cast("double").alias("interchange"),
        at_risk.alias("revenue_at_risk"),
        "top_branch",
        "top_branch_rate",
        "bottom_branch",
        "bottom_branch_rate",
        F.coalesce(F.col("fast_pct"), F.lit(0.0)).alias("fast_pct"),
        F.coalesce(F.col("never_pct"), F.lit(0.0)).alias("never_pct"),
        F.coalesce(F.col("never_count"), F.lit(0).cast("bigint")).alias("never_count"),
        grade("penetration", F.col("penetration")).alias("penetration_grade"),
        grade("active", F.col("active_rate")).alias("active_grade"),
    )


# Queries of this module, by function name.
QUERIES = (
    "executive_summary",
    "kpi_grades",
)
