"""Card activity, revenue, funnel and performance reports of the debit population.

Window activity totals (``total_swipes``, ``total_spend``, ``active``) are columns of the
prepared account rows, so these reports are one filter and one aggregation; monthly
reports explode each account's window months (at most a few dozen) before aggregating.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise import config
from cardwise.functions import bins
from cardwise.functions.numeric import mean_money, pct, ratio, round_money, sum_money, times_rate
from cardwise.operators import milestones as M
from cardwise.operators.populations import Portfolio, in_debit, in_ics, in_open
from cardwise.operators.summaries import CLIENT, metric_table, side_by_side, with_total_row
from cardwise.plans.inputs import portfolio_report


KPI_NAMES = (
    "accounts",
    "active",
    "pct_active",
    "swipes",
    "spend",
    "swipes_per_account",
    "spend_per_account",
    "swipes_per_active",
    "spend_per_active",
    "spend_per_swipe",
    "avg_balance",
    "avg_balance_active",
)


def kpi_aggs(prefix: str = "", cond: Column | None = None) -> list[Column]:
    """Partial sums behind the twelve activity figures, for the rows where ``cond`` holds."""
    c = cond if cond is not None else F.lit(True)
    act = c & F.col("active")
    return [
        F.count_if(c).alias(f"{prefix}n"),
        F.count_if(act).alias(f"{prefix}a"),
        F.sum(F.when(c, F.col("total_swipes"))).alias(f"{prefix}sw"),
        F.sum(F.when(c, F.col("total_spend"))).alias(f"{prefix}sp"),
        F.sum(F.when(c, F.col("curr_bal"))).alias(f"{prefix}bal"),
        F.sum(F.when(act, F.col("curr_bal"))).alias(f"{prefix}abal"),
    ]


def kpi_values(prefix: str = "") -> list[tuple[str, Column]]:
    """The twelve activity figures from the partial sums of ``kpi_aggs``.

    Per-active figures divide totals over all accounts by the active count.
    """
    def z(name, dtype):
        return F.coalesce(F.col(f"{prefix}{name}"), F.lit(0).cast(dtype))

    n, a = z("n", "bigint"), z("a", "bigint")
    sw, sp = z("sw", "bigint"), z("sp", "decimal(28,2)")
    bal, abal = z("bal", "decimal(28,2)"), z("abal", "decimal(28,2)")
    values = [
        n,
        a,
        pct(a, n),
        sw,
        round_money(sp),
        ratio(sw, n),
        ratio(sp, n),
        ratio(sw, a),
        ratio(sp, a),
        ratio(sp, sw),
        ratio(bal, n),
        ratio(abal, a),
    ]
    return list(zip(KPI_NAMES, values))


def kpi_sides(rows: DataFrame, sides: Sequence[tuple[str, Column]]) -> DataFrame:
    """The twelve activity figures of several account subsets side by side."""
    aggs = [a for name, cond in sides for a in kpi_aggs(f"{name}__", cond)]
    g = rows.groupBy(CLIENT).agg(*aggs)
    g = g.select(CLIENT, *[v.alias(f"{name}__{m}") for name, _ in sides for m, v in kpi_values(f"{name}__")])
    return side_by_side(g, KPI_NAMES, [name for name, _ in sides])


@portfolio_report
def activity_summary(pf: Portfolio) -> DataFrame:
    """Twelve card-activity figures of the debit population."""
    return metric_table(pf.accounts.groupBy(CLIENT).agg(*kpi_aggs("", in_debit())), kpi_values(), (CLIENT,))


def _activity_by(rows: DataFrame, key: str, rate_name: str) -> DataFrame:
    g = rows.groupBy(CLIENT, key).agg(
        F.count(F.lit(1)).cast("bigint").alias("count"),
        F.count_if("active").cast("bigint").alias("active_count"),
        F.sum("total_swipes").alias("sw"),
        F.sum("total_spend").alias("sp"),
    )
    g = g.select(
        CLIENT,
        key,
        "count",
        "active_count",
        pct(F.col("active_count"), F.col("count")).alias(rate_name),
        ratio(F.col("sw"), F.col("count")).alias("avg_swipes"),
        ratio(F.col("sp"), F.col("count")).alias("avg_spend"),
    )
    return with_total_row(g, key, rules={rate_name: "sum"})


@portfolio_report
def activity_by_source(pf: Portfolio) -> DataFrame:
    """Open programme accounts by source with activation and mean activity."""
    return _activity_by(pf.accounts.filter(in_open()), "source", "activation_rate")


@portfolio_report
def activity_by_branch(pf: Portfolio) -> DataFrame:
    """Debit accounts by branch with activation and mean activity."""
    return _activity_by(pf.accounts.filter(in_debit()), "branch", "activation_pct")


@portfolio_report
def activity_by_balance(pf: Portfolio) -> DataFrame:
    """Debit accounts by balance tier with activation and mean swipes."""
    rows = pf.accounts.filter(in_debit()).withColumn("balance_tier", bins.balance_tier("curr_bal"))
    g = rows.filter(F.col("balance_tier").isNotNull()).groupBy(CLIENT, "balance_tier").agg(
        F.count(F.lit(1)).cast("bigint").alias("count"),
        F.count_if("active").cast("bigint").alias("active_count"),
        F.sum("total_swipes").alias("sw"),
    )
    return g.select(
        CLIENT,
        "balance_tier",
        "count",
        "active_count",
        pct(F.col("active_count"), F.col("count")).alias("activation_rate"),
        ratio(F.col("sw"), F.col("count")).alias("avg_swipes"),
    )


def monthly_rows(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per account and window month with that month's swipes and spend."""
    e = rows.select(CLIENT, *keys, "activity", "interchange_rate", F.explode("window").alias("month"))
    return e.select(
        CLIENT, *keys, "month", "interchange_rate", M.swipes_in(F.col("month")).alias("swipes"), M.spend_in(F.col("month")).alias("spend")
    )


def monthly_totals(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per institution (and keys) and window month: swipes, spend and active accounts."""
    m = monthly_rows(rows, keys)
    return m.groupBy(CLIENT, *keys, "month").agg(
        F.sum("swipes").cast("bigint").alias("total_swipes"),
        sum_money("spend").alias("total_spend"),
        F.count_if(F.col("swipes") > 0).cast("bigint").alias("active_accounts"),
        F.max("interchange_rate").alias("interchange_rate"),
    )


def every_month(pf: Portfolio, totals: DataFrame, channels: Sequence[str] = ()) -> DataFrame:
    """``totals`` of months with a row for every window month of every institution (and channel)."""
    keys = [CLIENT, "month"]
    spine = pf.clients.select(CLIENT, "interchange_rate", F.explode("window").alias("month"))
    if channels:
        keys.append("channel")
        spine = spine.withColumn("channel", F.explode(F.array(*map(F.lit, channels))))
    return spine.join(totals.drop("interchange_rate"), keys, "left").fillna(0, ["total_swipes", "total_spend", "active_accounts"])


@portfolio_report
def monthly_trends(pf: Portfolio) -> DataFrame:
    """Monthly swipes, spend and active accounts of the debit population."""
    return every_month(pf, monthly_totals(pf.accounts.filter(in_debit()))).select(CLIENT, "month", "total_swipes", "total_spend", "active_accounts")


@portfolio_report
def activity_dm_vs_ref(pf: Portfolio) -> DataFrame:
    """Activity figures of direct-mail and referral debit accounts side by side."""
    src = F.col("source")
    return kpi_sides(pf.accounts, [("dm", in_debit() & (src == "DM")), ("referral", in_debit() & (src == "REF"))])


@portfolio_report
def business_vs_personal(pf: Portfolio) -> DataFrame:
    """Activity figures of business and personal debit accounts side by side."""
    b = F.col("is_business")
    return kpi_sides(pf.accounts, [("business", in_debit() & b), ("personal", in_debit() & ~b)])


@portfolio_report
def monthly_interchange(pf: Portfolio) -> DataFrame:
    """Monthly debit spend, swipes and estimated interchange revenue."""
    m = every_month(pf, monthly_totals(pf.accounts.filter(in_debit())))
    return m.select(
        CLIENT, "month", "total_spend", "total_swipes", times_rate(F.col("total_spend"), F.col("interchange_rate")).alias("est_interchange")
    )


# Funnel and revenue


@portfolio_report
def activation_funnel(pf: Portfolio) -> DataFrame:
    """Programme accounts through open, debit-carrying and active stages."""
    g = pf.accounts.groupBy(CLIENT).agg(
        F.count_if(in_ics()).alias("s0"),
        F.count_if(in_open()).alias("s1"),
        F.count_if(in_debit()).alias("s2"),
        F.count_if(in_debit() & F.col("active")).alias("s3"),
    )
    names = ["ICS Accounts", "Stat Code O", "With Debit Card", "Active in L12M"]
    parts = []
    for i, name in enumerate(names):
        prev = f"s{i - 1}" if i else f"s{i}"
        parts.append(
            F.struct(
                F.lit(name).alias("stage"),
                F.col(f"s{i}").cast("bigint").alias("count"),
                pct(F.col(f"s{i}"), F.col("s0")).alias("pct_of_ics"),
                (pct(F.col(prev) - F.col(f"s{i}"), F.col(prev)) if i else F.lit(0.0)).alias("dropoff_pct"),
            )
        )
    return g.select(CLIENT, F.inline(F.array(*parts)))


def _revenue_sums(rows: DataFrame, keys: Sequence[str] = (CLIENT,)) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("active").alias("a"),
        F.sum("total_spend").alias("sp"),
        F.sum(F.when(F.col("active"), F.col("total_spend"))).alias("asp"),
        F.max("interchange_rate").alias("rate"),
    )


@portfolio_report
def revenue_impact(pf: Portfolio) -> DataFrame:
    """Interchange earned by debit accounts and revenue at risk from inactive cards."""
    clients = pf.accounts.groupBy(CLIENT).agg(F.max("interchange_rate").alias("rate"))
    g = clients.join(_revenue_sums(pf.accounts.filter(in_debit())).drop("rate"), CLIENT, "left").fillna(0, ["n", "a"])
    n, a, rate = F.col("n"), F.col("a"), F.col("rate")
    sp = F.coalesce(F.col("sp"), F.lit(0).cast("decimal(28,2)"))
    asp = F.coalesce(F.col("asp"), F.lit(0).cast("decimal(28,2)"))
    exact = sp.cast("decimal(28,4)") * rate.cast("decimal(12,8)")
    inactive = n - a
    mean_active = F.when(a > 0, asp.cast("decimal(28,4)") / a.cast("decimal(20,2)"))
    at_risk = F.coalesce(
        F.bround(inactive.cast("decimal(20,0)") * mean_active * rate.cast("decimal(12,8)"), 2).cast("double"), F.lit(0.0)
    )
    return metric_table(
        g,
        [
            ("interchange", F.bround(exact, 2)),
            ("interchange_per_active", ratio(exact, a)),
            ("inactive_count", inactive),
            ("revenue_at_risk", at_risk),
            ("campaign_potential", at_risk),
        ],
    )


def _revenue_by(rows: DataFrame, key: str) -> DataFrame:
    g = _revenue_sums(rows, (CLIENT, key))
    g = g.select(
        CLIENT,
        key,
        F.col("n").cast("bigint").alias("accounts"),
        round_money(F.col("sp")).alias("total_spend"),
        times_rate(F.col("sp"), F.col("rate")).alias("est_interchange"),
        ratio(F.col("sp"), F.col("n")).alias("avg_spend"),
    )
    return with_total_row(g, key)


@portfolio_report
def revenue_by_branch(pf: Portfolio) -> DataFrame:
    """Debit spend and estimated interchange by branch."""
    return _revenue_by(pf.accounts.filter(in_debit()), "branch")


@portfolio_report
def revenue_by_source(pf: Portfolio) -> DataFrame:
    """Debit spend and estimated interchange by acquisition source."""
    return _revenue_by(pf.accounts.filter(in_debit()), "source")


@portfolio_report
def dormant_high_balance(pf: Portfolio) -> DataFrame:
    """Inactive debit accounts holding at least the dormant balance, and their potential."""
    dormant = ~F.col("active") & (F.col("curr_bal") >= config.DORMANT_BALANCE)
    g = pf.accounts.filter(in_debit()).groupBy(CLIENT).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.col("active")).alias("i"),
        F.count_if(dormant).alias("d"),
        F.sum(F.when(dormant, F.col("curr_bal"))).alias("dbal"),
        F.count_if("active").alias("a"),
        F.sum(F.when(F.col("active"), F.col("total_spend"))).alias("asp"),
        F.max("interchange_rate").alias("rate"),
    )
    d = F.col("d")
    dbal = F.coalesce(F.col("dbal"), F.lit(0).cast("decimal(28,2)"))
    mean_active = ratio(F.coalesce(F.col("asp"), F.lit(0)), F.col("a"))
    potential = F.bround(
        d.cast("decimal(20,0)") * mean_active.cast("decimal(20,2)") * F.col("rate").cast("decimal(12,8)"), 2
    )
    return metric_table(
        g,
        [
            ("accounts", F.col("n")),
            ("inactive", F.col("i")),
            ("dormant", d),
            ("pct_dormant_of_inactive", pct(d, F.col("i"))),
            ("dormant_balance_sum", round_money(dbal)),
            ("dormant_balance_mean", ratio(dbal, d)),
            ("mean_active_spend", mean_active),
            ("dormant_potential", potential),
        ],
    )


# Performance


def first_use_month() -> Column:
    """First window month in which the account has swipes; null if none."""
    return F.array_min(F.filter(F.col("window"), lambda m: M.swipes_in(m) > 0))


@portfolio_report
def days_to_first_use(pf: Portfolio) -> DataFrame:
    """Debit accounts by days from opening to the first window month with swipes."""
    rows = pf.accounts.filter(in_debit() & (F.col("n_window") > 0))
    gap = F.datediff(first_use_month(), F.col("date_opened"))
    # greatest() skips nulls, so the null of a never-used or undated account is kept explicitly.
    days = F.when(gap.isNotNull(), F.greatest(gap, F.lit(0)))
    bucket = F.coalesce(bins.first_use_bucket(days), F.lit(config.NEVER_USED))
    g = rows.groupBy(CLIENT).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(bucket == F.lit(label)).alias(f"b{i}") for i, label in enumerate(config.FIRST_USE_LABELS + (config.NEVER_USED,))],
    )
    labels = config.FIRST_USE_LABELS + (config.NEVER_USED,)
    parts = [
        F.struct(F.lit(label).alias("bucket"), F.col(f"b{i}").cast("bigint").alias("count"), pct(F.col(f"b{i}"), F.col("n")).alias("pct"))
        for i, label in enumerate(labels)
    ]
    return g.select(CLIENT, F.inline(F.array(*parts)))


@portfolio_report
def branch_performance_index(pf: Portfolio) -> DataFrame:
    """Debit branches indexed against the institution on activation, swipes, spend and balance."""
    rows = pf.accounts.filter(in_debit())
    sums = [
        F.count_if("active").alias("act"),
        F.sum("total_swipes").alias("sw"),
        F.sum("total_spend").alias("sp"),
        F.sum("curr_bal").alias("bal"),
    ]
    by_branch = rows.groupBy(CLIENT, "branch").agg(F.count(F.lit(1)).alias("n"), *sums)
    overall = by_branch.groupBy(CLIENT).agg(
        *[F.sum(c).alias(f"all_{c}") for c in ("n", "act", "sw", "sp", "bal")]
    )
    g = by_branch.join(overall, CLIENT)

    def index(c: str) -> Column:
        num = F.col(c).cast("decimal(38,6)") * F.col("all_n").cast("decimal(38,6)") * F.lit(100)
        den = F.col("n").cast("decimal(38,6)") * F.col(f"all_{c}").cast("decimal(38,6)")
        return F.when(F.col(f"all_{c}") == 0, F.lit(100.0)).otherwise(F.bround(num / den, 1).cast("double"))

    g = g.select(
        CLIENT,
        "branch",
        F.col("n").cast("bigint").alias("accounts"),
        index("act").alias("activation_index"),
        index("sw").alias("swipe_index"),
        index("sp").alias("spend_index"),
        index("bal").alias("balance_index"),
    )
    four = [F.col(c).cast("decimal(20,1)") for c in ("activation_index", "swipe_index", "spend_index", "balance_index")]
    composite = F.bround((four[0] + four[1] + four[2] + four[3]) / F.lit(4), 1).cast("double")
    return g.withColumn("composite_score", composite)


@portfolio_report
def product_performance(pf: Portfolio) -> DataFrame:
    """Debit accounts by product with activation, mean activity and balance."""
    g = pf.accounts.filter(in_debit()).groupBy(CLIENT, "prod_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("accounts"),
        F.count_if("active").cast("bigint").alias("active_count"),
        F.sum("total_swipes").alias("sw"),
        F.sum("total_spend").alias("sp"),
        mean_money("curr_bal").alias("avg_balance"),
    )
    g = g.select(
        CLIENT,
        "prod_code",
        "accounts",
        "active_count",
        pct(F.col("active_count"), F.col("accounts")).alias("activation_pct"),
        ratio(F.col("sw"), F.col("accounts")).alias("avg_swipes"),
        ratio(F.col("sp"), F.col("accounts")).alias("avg_spend"),
        "avg_balance",
    )
    return with_total_row(g, "prod_code")


# Queries of this module, by function name.
QUERIES = (
    "activity_summary",
    "activity_by_source",
    "activity_by_balance",
    "activity_by_branch",
    "monthly_trends",
    "activity_dm_vs_ref",
    "monthly_interchange",
    "business_vs_personal",
    "activation_funnel",
    "revenue_impact",
    "revenue_by_branch",
    "revenue_by_source",
    "dormant_high_balance",
    "days_to_first_use",
    "branch_performance_index",
    "product_performance",
)
