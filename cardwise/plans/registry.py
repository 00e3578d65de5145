"""Every query of the library by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cardwise.plans import activity, channel, cohort, executive, health, history, insight, jobs, loading, persona, referrals, summary

MODULES = (loading, summary, channel, activity, cohort, persona, executive, health, referrals, insight, history, jobs,)


def queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Name -> query of ``(spark, folder)``, for every public query function of the plan modules."""
    out: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in MODULES:
        for name in getattr(module, "QUERIES", ()):
            out[name] = getattr(module, name)
    return out
