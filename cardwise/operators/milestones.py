"""Milestone activity and activation personas of cohort accounts.

A milestone reads the account's activity in exactly one month, the opening month plus an
offset (M1 = 0, M3 = 2, M6 = 5, M12 = 11). The milestone is observable only when that month
is in the institution's window; an observable month without a value counts as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise import config
from cardwise.operators.populations import in_cohort


def milestone_month(offset: int) -> Column:
    return F.add_months(F.col("open_month"), offset)


def observable(offset: int) -> Column:
    """The milestone month lies in the institution's window."""
    return F.coalesce(F.array_contains(F.col("window"), milestone_month(offset)), F.lit(False))


def swipes_in(month: Column) -> Column:
    return F.coalesce(F.col("activity")[month]["swipes"], F.lit(0).cast("bigint"))


def spend_in(month: Column) -> Column:
    return F.coalesce(F.col("activity")[month]["spend"], F.lit(0).cast("decimal(18,2)"))


def with_milestones(df: DataFrame) -> DataFrame:
    """Add ``obs_mK``, ``sw_mK`` and ``sp_mK`` for each milestone (K = 1, 3, 6, 12)."""
    cols = {}
    for name, off in config.MILESTONES:
        k = name.lower()
        cols[f"obs_{k}"] = observable(off)
        cols[f"sw_{k}"] = swipes_in(milestone_month(off))
        cols[f"sp_{k}"] = spend_in(milestone_month(off))
    return df.withColumns(cols)


def persona(m1: Column, m3: Column) -> Column:
    """Activation persona from M1 and M3 swipes."""
    fast, slow, one, never = config.PERSONAS
    return (
        F.when((m1 > 0) & (m3 > 0), F.lit(fast))
        .when((m1 == 0) & (m3 > 0), F.lit(slow))
        .when((m1 > 0) & (m3 == 0), F.lit(one))
        .otherwise(F.lit(never))
    )


def persona_accounts(accounts: DataFrame) -> DataFrame:
    """PERSONA population: COHORT accounts whose M3 is observable, with ``persona``,
    ``m1_swipes`` (read even when M1 is not observable) and ``m3_swipes``.
    """
    coh = accounts.filter(in_cohort())
    coh = coh.withColumns({"obs_m3": observable(2)}).filter(F.col("obs_m3"))
    coh = coh.withColumns(
        {"m1_swipes": swipes_in(milestone_month(0)), "m3_swipes": swipes_in(milestone_month(2))}
    )
    return coh.withColumn("persona", persona(F.col("m1_swipes"), F.col("m3_swipes")))
