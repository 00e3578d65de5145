"""Activation-persona reports over cohort accounts whose third month is observable.

The per-persona figures of an institution are gathered in one aggregation into a single
wide row, so the four personas are always present (zero-filled) and shares need no window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise import config
from cardwise.functions import bins
from cardwise.functions.numeric import pct, ratio, round_money, times_rate
from cardwise.operators import milestones as M
from cardwise.operators.populations import Portfolio
from cardwise.operators.summaries import CLIENT, metric_table, with_total_row
from cardwise.plans.inputs import portfolio_report

FAST, SLOW, ONE, NEVER = config.PERSONAS
SHORT = {FAST: "fast", SLOW: "slow", ONE: "one_done", NEVER: "never"}
FIGURES = ("n", "m1", "m3", "sw", "sp", "bal")


def fig(short: str, figure: str) -> Column:
    """One figure of one persona in the wide per-institution row."""
    return F.col(f"{short}_{figure}")


def persona_figures(pf: Portfolio) -> DataFrame:
    """Per institution and persona: accounts (``n``), M1 and M3 swipes, window swipes
    (``sw``), spend (``sp``) and balance (``bal``) sums as ``<persona>_<figure>`` columns,
    their totals as ``all_<figure>``, and the interchange ``rate``.
    """
    p = M.persona_accounts(pf.accounts)
    aggs = [F.max("interchange_rate").alias("rate")]
    zero_money = F.lit(0).cast("decimal(28,2)")
    for name, s in SHORT.items():
        c = F.col("persona") == F.lit(name)
        aggs += [
            F.count_if(c).alias(f"{s}_n"),
            F.coalesce(F.sum(F.when(c, F.col("m1_swipes"))), F.lit(0)).alias(f"{s}_m1"),
            F.coalesce(F.sum(F.when(c, F.col("m3_swipes"))), F.lit(0)).alias(f"{s}_m3"),
            F.coalesce(F.sum(F.when(c, F.col("total_swipes"))), F.lit(0)).alias(f"{s}_sw"),
            F.coalesce(F.sum(F.when(c, F.col("total_spend"))), zero_money).alias(f"{s}_sp"),
            F.coalesce(F.sum(F.when(c, F.col("curr_bal"))), zero_money).alias(f"{s}_bal"),
        ]
    g = p.groupBy(CLIENT).agg(*aggs)
    return g.withColumns({f"all_{f}": sum((fig(s, f) for s in SHORT.values()), F.lit(0)) for f in FIGURES})


def per_persona(g: DataFrame, fields: list[tuple[str, Callable[[str], Column]]]) -> DataFrame:
    """One row per persona (all four) built from the wide per-institution row."""
    parts = [
        F.struct(F.lit(name).alias("persona"), *[fn(s).alias(col) for col, fn in fields]) for name, s in SHORT.items()
    ]
    return g.select(CLIENT, F.inline(F.array(*parts)))


@portfolio_report
def persona_overview(pf: Portfolio) -> DataFrame:
    """All four personas with counts, milestone swipes, window spend and mean balance."""
    return per_persona(
        persona_figures(pf),
        [
            ("account_count", lambda s: fig(s, "n").cast("bigint")),
            ("pct", lambda s: pct(fig(s, "n"), F.col("all_n"))),
            ("total_m1_swipes", lambda s: fig(s, "m1").cast("bigint")),
            ("avg_m1_swipes", lambda s: ratio(fig(s, "m1"), fig(s, "n"))),
            ("total_m3_swipes", lambda s: fig(s, "m3").cast("bigint")),
            ("avg_m3_swipes", lambda s: ratio(fig(s, "m3"), fig(s, "n"))),
            ("total_spend", lambda s: round_money(fig(s, "sp"))),
            ("avg_balance", lambda s: ratio(fig(s, "bal"), fig(s, "n"))),
        ],
    )


@portfolio_report
def persona_contribution(pf: Portfolio) -> DataFrame:
    """Each persona's share of accounts, milestone swipes and window swipes and spend."""
    return per_persona(
        persona_figures(pf),
        [
            ("pct_accounts", lambda s: pct(fig(s, "n"), F.col("all_n"))),
            ("pct_m1_swipes", lambda s: pct(fig(s, "m1"), F.col("all_m1"))),
            ("pct_m3_swipes", lambda s: pct(fig(s, "m3"), F.col("all_m3"))),
            ("pct_swipes", lambda s: pct(fig(s, "sw"), F.col("all_sw"))),
            ("pct_spend", lambda s: pct(fig(s, "sp"), F.col("all_sp"))),
        ],
    )


def persona_pivot(pf: Portfolio, key: str, key_col: Column | None = None) -> DataFrame:
    """Persona counts per group (zero-filled), total and fast-activator share, with Total row."""
    p = M.persona_accounts(pf.accounts)
    if key_col is not None:
        p = p.withColumn(key, key_col).filter(F.col(key).isNotNull())
    g = p.groupBy(CLIENT, key).agg(
        *[F.count_if(F.col("persona") == F.lit(name)).cast("bigint").alias(s) for name, s in SHORT.items()],
        F.count(F.lit(1)).cast("bigint").alias("total"),
    )
    g = g.withColumn("fast_pct", pct(F.col("fast"), F.col("total")))
    return with_total_row(g, key)


@portfolio_report
def persona_by_branch(pf: Portfolio) -> DataFrame:
    """Persona counts per branch."""
    return persona_pivot(pf, "branch")


@portfolio_report
def persona_by_source(pf: Portfolio) -> DataFrame:
    """Persona counts per acquisition source."""
    return persona_pivot(pf, "source")


@portfolio_report
def persona_by_balance(pf: Portfolio) -> DataFrame:
    """Persona counts per balance tier."""
    return persona_pivot(pf, "balance_tier", bins.balance_tier("curr_bal"))


@portfolio_report
def persona_revenue(pf: Portfolio) -> DataFrame:
    """Interchange by persona and the lift from waking a share of never-activated accounts."""
    g = persona_figures(pf)
    rate = F.col("rate")
    slow_avg = ratio(fig("slow", "sp"), fig("slow", "n"))
    total = times_rate(F.col("all_sp"), rate)
    fast = times_rate(fig("fast", "sp"), rate)
    lift = F.bround(
        F.lit(config.NEVER_WAKE_SHARE).cast("decimal(4,2)")
        * fig("never", "n").cast("decimal(20,0)")
        * slow_avg.cast("decimal(20,2)")
        * rate.cast("decimal(12,8)"),
        2,
    )
    return metric_table(
        g,
        [
            ("total_interchange", total),
            ("fast_interchange", fast),
            ("fast_share_pct", pct(fig("fast", "sp"), F.col("all_sp"))),
            ("slow_interchange", times_rate(fig("slow", "sp"), rate)),
            ("fast_avg_spend", ratio(fig("fast", "sp"), fig("fast", "n"))),
            ("slow_avg_spend", slow_avg),
            ("never_count", fig("never", "n")),
            ("lift", lift),
        ],
    )


@portfolio_report
def persona_velocity(pf: Portfolio) -> DataFrame:
    """Days from opening to the first window month starting on or after it, by bucket, for
    fast activators and slow burners; one-and-done accounts get one ``All`` row and never
    activators one ``N/A`` row, as does an empty fast or slow persona (``All``).
    """
    p = M.persona_accounts(pf.accounts)
    first = F.array_min(F.filter(F.col("window"), lambda m: m >= F.col("date_opened")))
    days = F.datediff(first, F.col("date_opened"))
    bucket = bins.first_use_bucket(days)
    labels = config.FIRST_USE_LABELS
    aggs = []
    for name, s in SHORT.items():
        c = F.col("persona") == F.lit(name)
        aggs.append(F.count_if(c).alias(f"{s}_n"))
        if name in (FAST, SLOW):
            aggs += [F.count_if(c & (bucket == F.lit(lb))).alias(f"{s}_b{i}") for i, lb in enumerate(labels)]
    g = p.groupBy(CLIENT).agg(*aggs)

    def row(persona: str, label: str, count: Column, total: Column) -> Column:
        return F.struct(
            F.lit(persona).alias("persona"),
            F.lit(label).alias("bucket"),
            count.cast("bigint").alias("count"),
            pct(count, total).alias("pct"),
        )

    def single(persona: str, label: str) -> Column:
        n = fig(SHORT[persona], "n")
        return F.array(row(persona, label, n, n).withField("pct", F.when(n > 0, F.lit(100.0)).otherwise(F.lit(0.0))))

    def bucketed(persona: str) -> Column:
        s = SHORT[persona]
        n = fig(s, "n")
        rows = F.array(*[row(persona, lb, F.col(f"{s}_b{i}"), n) for i, lb in enumerate(labels)])
        return F.when(n > 0, rows).otherwise(single(persona, "All"))

    rows = F.concat(bucketed(FAST), bucketed(SLOW), single(ONE, "All"), single(NEVER, "N/A"))
    return g.select(CLIENT, F.inline(rows))


@portfolio_report
def persona_cohort_trend(pf: Portfolio) -> DataFrame:
    """Persona mix of each opening-month cohort."""
    p = M.persona_accounts(pf.accounts)
    g = p.groupBy(CLIENT, "open_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        *[F.count_if(F.col("persona") == F.lit(name)).alias(s) for name, s in SHORT.items()],
    )
    return g.select(
        CLIENT, "open_month", "total", *[pct(F.col(s), F.col("total")).alias(f"{s}_pct") for s in SHORT.values()]
    )


# Queries of this module, by function name.
QUERIES = (
    "persona_overview",
    "persona_contribution",
    "persona_by_branch",
    "persona_by_source",
    "persona_by_balance",
    "persona_revenue",
    "persona_velocity",
    "persona_cohort_trend",
)
