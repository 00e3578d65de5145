"""Portfolio health reports: closures, net growth, engagement decay and spend concentration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwise import config
from cardwise.functions import bins
from cardwise.functions.numeric import pct
from cardwise.operators.accounts import swipes_over
from cardwise.operators.populations import Portfolio, in_closed, in_debit, in_ics
from cardwise.operators.summaries import CLIENT, count_share_summary, share, with_total_row
from cardwise.plans.inputs import portfolio_report



@portfolio_report
def closure_by_source(pf: Portfolio) -> DataFrame:
    """Closed programme accounts by acquisition source."""
    return count_share_summary(pf.accounts.filter(in_closed()), "source", "source", count_name="closed_count")


@portfolio_report
def closure_by_branch(pf: Portfolio) -> DataFrame:
    """Closed programme accounts by branch."""
    return count_share_summary(pf.accounts.filter(in_closed()), "branch", "branch", count_name="closed_count")


@portfolio_report
def closure_by_account_age(pf: Portfolio) -> DataFrame:
    """Closed programme accounts by their age at closing (or at the reporting date if undated).

    Accounts with a negative age fall in no range but stay in the denominator.
    """
    end = F.coalesce(F.col("date_closed"), F.col("as_of"))
    age = F.when(F.col("date_opened").isNull(), F.lit(0)).otherwise(F.datediff(end, F.col("date_opened")))
    rows = pf.accounts.filter(in_closed()).withColumn("age_range", bins.age_range(age))
    g = rows.groupBy(CLIENT, "age_range").agg(F.count(F.lit(1)).cast("bigint").alias("closed_count"))
    g = g.withColumn("pct", share("closed_count")).filter(F.col("age_range").isNotNull())
    return g


def growth_cut() -> Column:
    """First day of the growth-cut month: the start date, else the first window month."""
    return F.trunc(F.coalesce(F.col("data_start_date"), F.col("window_start")), "month")


@portfolio_report
def net_portfolio_growth(pf: Portfolio) -> DataFrame:
    """Monthly programme openings, closings, net change and running total since the cut."""
    ics = pf.accounts.filter(in_ics()).withColumn("cut", growth_cut())
    opens = ics.filter(F.col("date_opened").isNotNull()).select(
        CLIENT, "cut", F.trunc("date_opened", "month").alias("month"), F.lit(1).alias("o"), F.lit(0).alias("c")
    )
    closes = ics.filter(F.col("date_closed").isNotNull()).select(
        CLIENT, "cut", F.trunc("date_closed", "month").alias("month"), F.lit(0).alias("o"), F.lit(1).alias("c")
    )
    g = opens.unionByName(closes).groupBy(CLIENT, "month").agg(
        F.sum("o").cast("bigint").alias("opens"), F.sum("c").cast("bigint").alias("closes"), F.max("cut").alias("cut")
    )
    g = g.withColumn("net", F.col("opens") - F.col("closes"))
    counted = F.col("cut").isNull() | (F.col("month") >= F.col("cut"))
    w = Window.partitionBy(CLIENT).orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = F.sum(F.when(counted, F.col("net")).otherwise(F.lit(0))).over(w)
    return g.select(
        CLIENT, "month", "opens", "closes", "net", F.when(counted, running).cast("bigint").alias("cumulative")
    )


@portfolio_report
def net_growth_by_source(pf: Portfolio) -> DataFrame:
    """Programme openings and closings since the growth cut by acquisition source."""
    rows = pf.accounts.filter(in_ics()).withColumn("cut", growth_cut())

    def after(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col("cut").isNull() | (F.trunc(c, "month") >= F.col("cut")))

    g = rows.groupBy(CLIENT, "source").agg(
        F.count_if(after("date_opened")).cast("bigint").alias("opens"),
        F.count_if(F.col("p_closed") & after("date_closed")).cast("bigint").alias("closes"),
    )
    g = g.filter((F.col("opens") > 0) | (F.col("closes") > 0))
    g = g.withColumn("net", F.col("opens") - F.col("closes"))
    return with_total_row(g, "source")


@portfolio_report
def closure_rate_trend(pf: Portfolio) -> DataFrame:
    """Monthly programme closures against the portfolio remaining at the start of the month."""
    ics = pf.accounts.filter(in_ics()).groupBy(CLIENT).agg(F.count(F.lit(1)).alias("ics"))
    closed = pf.accounts.filter(in_closed() & F.col("date_closed").isNotNull())
    g = closed.groupBy(CLIENT, F.trunc("date_closed", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("closures")
    )
    w = Window.partitionBy(CLIENT).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    g = g.withColumn("earlier", F.coalesce(F.sum("closures").over(w), F.lit(0))).join(ics, CLIENT)
    size = (F.col("ics") - F.col("earlier")).cast("bigint")
    return g.select(CLIENT, "month", "closures", size.alias("portfolio_size"), pct(F.col("closures"), size).alias("closure_rate"))


@portfolio_report
def engagement_decay(pf: Portfolio) -> DataFrame:
    """Debit accounts by swipes in the first and the second half of the window.

    Institutions with fewer than four window months get no rows.
    """
    rows = pf.accounts.filter(in_debit() & (F.col("n_window") >= 4))
    half = F.floor(F.col("n_window") / 2).cast("int")
    first = swipes_over(F.slice("window", F.lit(1), half))
    second = swipes_over(F.slice("window", half + 1, F.col("n_window") - half))
    active, decayed, late, never = config.DECAY_CLASSES
    cls = (
        F.when((first > 0) & (second > 0), F.lit(active))
        .when(first > 0, F.lit(decayed))
        .when(second > 0, F.lit(late))
        .otherwise(F.lit(never))
    )
    g = rows.groupBy(CLIENT, cls.alias("decay_class")).agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    return g.withColumn("pct", share("count"))


@portfolio_report
def spend_concentration(pf: Portfolio) -> DataFrame:
    """Share of debit spend held by the top 10, 20 and 50 percent of accounts.

    Exact without a global sort: accounts are counted per spend value, values are grouped into
    whole-currency buckets, and running totals run over the bucket table (bounded by the
    spend range, not the account count). Only the bucket holding the k-th largest value is
    opened up, and it holds at most 100 distinct cent values. Tied values contribute
    ``value * clamp(k - accounts before it, 0, its count)``, so ties cannot change the sum.
    """
    values = pf.accounts.filter(in_debit()).groupBy(CLIENT, "total_spend").agg(F.count(F.lit(1)).alias("cnt"))
    values = values.withColumn("bucket", F.floor("total_spend"))
    buckets = values.groupBy(CLIENT, "bucket").agg(
        F.sum("cnt").alias("b_n"), F.sum(F.col("total_spend") * F.col("cnt")).alias("b_s")
    )
    above = Window.partitionBy(CLIENT).orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumns(
        {
            "above_n": F.coalesce(F.sum("b_n").over(above), F.lit(0)),
            "above_s": F.coalesce(F.sum("b_s").over(above), F.lit(0)),
        }
    )
    totals = values.groupBy(CLIENT).agg(F.sum("cnt").alias("n"), F.sum(F.col("total_spend") * F.col("cnt")).alias("s"))
    tops = F.array(*[F.lit(p) for p in config.CONCENTRATION_PCTS])
    targets = totals.filter(F.col("s") != 0).select(CLIENT, "n", "s", F.explode(tops).alias("top_pct"))
    targets = targets.withColumn("k", F.greatest(F.floor(F.col("n") * F.col("top_pct") / 100), F.lit(1)).cast("bigint"))
    edge = targets.join(buckets, CLIENT).filter((F.col("above_n") < F.col("k")) & (F.col("k") <= F.col("above_n") + F.col("b_n")))
    within = Window.partitionBy(CLIENT, "top_pct").orderBy(F.col("total_spend").desc()).rowsBetween(Window.unboundedPreceding, -1)
    part = edge.select(CLIENT, "top_pct", "k", "n", "s", "bucket", "above_n", "above_s").join(values, [CLIENT, "bucket"])
    part = part.withColumn("before", F.col("above_n") + F.coalesce(F.sum("cnt").over(within), F.lit(0)))
    take = F.least(F.greatest(F.col("k") - F.col("before"), F.lit(0)), F.col("cnt"))
    g = part.groupBy(CLIENT, "top_pct", "k", "s").agg(
        (F.max("above_s") + F.sum(F.col("total_spend") * take)).alias("top_s")
    )
    return g.select(
        CLIENT,
        F.col("top_pct").cast("int").alias("top_pct"),
        F.col("k").alias("account_count"),
        pct(F.col("top_s"), F.col("s")).alias("spend_share"),
    )



# Queries of this module, by function name.
QUERIES = (
    "engagement_decay",
    "net_portfolio_growth",
    "spend_concentration",
    "closure_by_source",
    "closure_by_branch",
    "closure_by_account_age",
    "net_growth_by_source",
    "closure_rate_trend",
)
