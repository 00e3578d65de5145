"""Referral scoring queries: cleaned log, bursts, referrer and staff scores, leader lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise import config
from cardwise.operators import referrals as R
from cardwise.sources import storage
from cardwise.sources.tables import Tables


def _rows(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned referrals that name a referrer, stored once per session."""
    return storage.remember(
        spark, ("referrals", base), lambda: storage.stash(R.with_referrer(R.clean_referrals(Tables(spark, base).referrals)), "referrals")
    )


def referral_cleaning(spark: SparkSession, base: str) -> DataFrame:
    """The referral log cleaned and tagged with each referral's channel."""
    return R.clean_referrals(Tables(spark, base).referrals)


def referral_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Days since the referrer's previous referral and whether it falls in a burst."""
    return R.referral_gaps(_rows(spark, base))


def scores(spark: SparkSession, base: str) -> DataFrame:
    """Referrer scores, stored once per session."""

    def build() -> DataFrame:
        rows = _rows(spark, base)
        return storage.stash(R.referrer_scores(rows, R.referral_days(rows)), "referrer_scores")

    return storage.remember(spark, ("referrer_scores", base), build)


def referrer_scores(spark: SparkSession, base: str) -> DataFrame:
    """Volume, reach, bursts, channels and influence score of every referrer."""
    return scores(spark, base)


def staff_multiplier(spark: SparkSession, base: str) -> DataFrame:
    """Referrals processed, distinct referrers and multiplier score of every staff member."""
    return R.staff_multiplier(_rows(spark, base), scores(spark, base))


def household_network(spark: SparkSession, base: str) -> DataFrame:
    """Household network size of each referral's referrer and holder surname."""
    return R.household_network(_rows(spark, base))


def top_referrers(spark: SparkSession, base: str) -> DataFrame:
    """The referrers with the highest influence score per institution."""
    return R.top_by_score(scores(spark, base), "referrer", "influence_score", config.TOP_REFERRERS)


def emerging_referrers(spark: SparkSession, base: str) -> DataFrame:
    """Referrers with more than two bursts and their influence score."""
    s = scores(spark, base)
    return s.filter(F.col("bursts") > config.EMERGING_MIN_BURSTS).select("client_id", "referrer", "bursts", "influence_score")


def top_staff(spark: SparkSession, base: str) -> DataFrame:
    """The staff members with the highest multiplier score per institution."""
    return R.top_by_score(staff_multiplier(spark, base), "staff", "multiplier_score", config.TOP_STAFF)


# Queries of this module, by function name.
QUERIES = (
    "referral_cleaning",
    "referral_bursts",
    "referrer_scores",
    "staff_multiplier",
    "household_network",
    "top_referrers",
    "emerging_referrers",
    "top_staff",
)
