"""Referral log cleaning and referrer / staff influence scoring.

The referral log holds one row per referral as entered. One placeholder referrer can hold a
large share of all rows, so no step sorts or collects a referrer's rows in one task:
gaps between referrals are computed on the distinct referral dates of a referrer (bounded by
the calendar, not by the row count), and per-row outputs are re-expanded from counts.
Min-max scaling uses per-institution minimums and maximums from a small aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwise import config
from cardwise.functions import cleaning as C


def _upper_or_null(c: str) -> Column:
    return C.blank_to_null(F.upper(C.strip(c)))


def referral_channel(code: Column) -> Column:
    """Channel of a referral from its trimmed referral code, first match wins."""
    c = C.strip(code)
    branch = None
    for p in config.BRANCH_CODE_PREFIXES:
        part = c.startswith(p)
        branch = part if branch is None else branch | part
    return (
        F.when(c.isNull(), F.lit("MANUAL"))
        .when(branch, F.lit("BRANCH_STANDARD"))
        .when(c.startswith(config.DIGITAL_CODE_PREFIX), F.lit("DIGITAL_PROCESS"))
        .when(F.upper(c).contains("EMAIL"), F.lit("EMAIL"))
        .otherwise(F.lit("OTHER"))
    )


def clean_referrals(referrals: DataFrame) -> DataFrame:
    """One cleaned row per logged referral (repeated lines kept), tagged with its channel."""
    return referrals.select(
        "client_id",
        _upper_or_null("referrer_name").alias("referrer"),
        C.parse_date("issue_date").alias("issue_date"),
        "referral_code",
        _upper_or_null("purchase_manager").alias("staff"),
        "branch",
        C.strip("account_holder").alias("holder"),
        _upper_or_null("mrdb_account_hash").alias("new_account"),
        "cert_id",
        referral_channel(F.col("referral_code")).alias("channel"),
    )


def with_referrer(cleaned: DataFrame) -> DataFrame:
    """Cleaned referrals that name a referrer."""
    return cleaned.filter(F.col("referrer").isNotNull())


#: Most rows that one step of ``repeated`` makes of a row.
PIECE = 1 << 16


def repeated(df: DataFrame, times: str) -> DataFrame:
    """Every row as often as its column ``times`` says, without that column.

    A row that stands for a large share of all rows is cut into pieces first, which are dealt to
    all tasks; so neither a task nor an array grows with it.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = [c for c in df.columns if c != times]
    pieces = df.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(times) - 1) / PIECE))))
    size = F.least(F.lit(PIECE), F.col(times) - F.col("piece") * PIECE).cast("int")
    dealt = pieces.select(*kept, "piece", size.alias("size")).repartition(tasks, *kept, "piece")
    return dealt.select(*kept, F.explode(F.array_repeat(F.lit(True), F.col("size"))).alias("again")).drop("again")


def referral_days(rows: DataFrame) -> DataFrame:
    """One row per referrer and day: ``n`` referrals, and days since the previous one (``first_gap``)."""
    days = rows.where("issue_date IS NOT NULL").groupBy("client_id", "referrer", "issue_date").agg(F.count("*").alias("n"))
    before = F.lag("issue_date").over(Window.partitionBy("client_id", "referrer").orderBy("issue_date"))
    return days.withColumn("first_gap", F.datediff("issue_date", before))


def referral_gaps(rows: DataFrame) -> DataFrame:
    """Per referral: days since the same referrer's previous dated referral and burst flag.

    The first referral of a referrer has no gap; further referrals on the same day have gap
    0. Undated referrals have no gap and are no burst. Computed on one row per referrer and
    date, then expanded back to one row per referral.
    """
    days = referral_days(rows)
    first = days.select("client_id", "referrer", "issue_date", F.col("first_gap").alias("gap_days"))
    more = days.where("n > 1").select("client_id", "referrer", "issue_date", F.lit(0).alias("gap_days"), (F.col("n") - 1).alias("n"))
    with_gap = first.unionByName(repeated(more, "n"))
    undated = rows.filter(F.col("issue_date").isNull()).select(
        "client_id", "referrer", "issue_date", F.lit(None).cast("int").alias("gap_days")
    )
    out = with_gap.unionByName(undated)
    burst = F.coalesce(F.col("gap_days").between(0, config.BURST_MAX_GAP_DAYS), F.lit(False))
    return out.withColumn("burst", burst)


def minmax(c: str, keys: list[str]) -> Column:
    """``(x - min) / (max - min + eps)`` with ``min_<c>`` and ``max_<c>`` joined per group."""
    return (F.col(c) - F.col(f"min_{c}")) / (F.col(f"max_{c}") - F.col(f"min_{c}") + F.lit(config.MINMAX_EPSILON))


def with_group_minmax(df: DataFrame, cols: list[str], keys: list[str]) -> DataFrame:
    """Attach per-group minimum and maximum of each column (one small aggregate, joined)."""
    bounds = df.groupBy(*keys).agg(
        *[F.min(c).alias(f"min_{c}") for c in cols], *[F.max(c).alias(f"max_{c}") for c in cols]
    )
    return df.join(F.broadcast(bounds), keys, "left")


def referrer_scores(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Per institution and referrer: volume, reach, bursts, channels and influence score.

    Gaps and bursts come from ``days`` (``referral_days``): further referrals of a day have gap 0.
    """
    base = rows.groupBy("client_id", "referrer").agg(
        F.count(F.lit(1)).cast("bigint").alias("referrals"),
        F.count_distinct("new_account").cast("bigint").alias("unique_accounts"),
        (F.datediff(F.max("issue_date"), F.min("issue_date")) + 1).cast("int").alias("active_days"),
        F.count_distinct("channel").cast("bigint").alias("channels"),
    )
    in_burst = F.coalesce(F.col("first_gap").between(0, config.BURST_MAX_GAP_DAYS), F.lit(False)).cast("bigint")
    n_gaps = F.sum(F.col("first_gap").isNotNull().cast("bigint") + F.col("n") - 1)
    g = days.groupBy("client_id", "referrer").agg(
        F.sum(in_burst + F.col("n") - 1).alias("bursts"),
        F.when(n_gaps > 0, F.coalesce(F.sum("first_gap"), F.lit(0)) / n_gaps).alias("avg_gap"),
    )
    s = base.join(g, ["client_id", "referrer"], "left").withColumn("bursts", F.coalesce("bursts", F.lit(0).cast("bigint")))
    s = s.withColumn("inv_gap", F.lit(1.0) / (F.col("avg_gap") + F.lit(1.0)))
    scaled = ["unique_accounts", "bursts", "channels", "inv_gap", "active_days"]
    s = with_group_minmax(s, scaled, ["client_id"])
    w = config.INFLUENCE_WEIGHTS
    score = sum((F.lit(wt) * minmax(c, ["client_id"]) for wt, c in zip(w, scaled)), F.lit(0.0))
    score = F.when(F.col("avg_gap").isNotNull(), score)
    return s.select(
        "client_id", "referrer", "referrals", "unique_accounts", "active_days", "bursts", "avg_gap", "channels",
        score.alias("influence_score"),
    )


def staff_multiplier(rows: DataFrame, scores: DataFrame) -> DataFrame:
    """Per institution and staff member: referrals, distinct referrers and multiplier score."""
    staffed = rows.filter(F.col("staff").isNotNull())
    base = staffed.groupBy("client_id", "staff").agg(
        F.count(F.lit(1)).cast("bigint").alias("referrals"),
        F.count_distinct("referrer").cast("bigint").alias("unique_referrers"),
    )
    pairs = staffed.select("client_id", "staff", "referrer").distinct()
    avg = (
        pairs.join(scores.select("client_id", "referrer", "influence_score"), ["client_id", "referrer"], "left")
        .groupBy("client_id", "staff")
        .agg(F.avg("influence_score").alias("avg_referrer_score"))
    )
    s = base.join(avg, ["client_id", "staff"], "left")
    s = with_group_minmax(s, ["avg_referrer_score", "unique_referrers"], ["client_id"])
    wa, wr = config.MULTIPLIER_WEIGHTS
    score = F.lit(wa) * minmax("avg_referrer_score", ["client_id"]) + F.lit(wr) * minmax("unique_referrers", ["client_id"])
    return s.select("client_id", "staff", "referrals", "unique_referrers", "avg_referrer_score", score.alias("multiplier_score"))


def household_network(rows: DataFrame) -> DataFrame:
    """Per referral: distinct new accounts among referrals of the same referrer and holder surname.

    The surname is the last white-space separated word of the holder name. Computed once per
    (institution, referrer, surname) and expanded back to one row per referral.
    """
    words = F.split(C.strip("holder"), r"\s+")
    last = F.element_at(words, -1)
    surname = F.when(C.strip("holder") != "", last)
    g = rows.withColumn("surname", surname).groupBy("client_id", "referrer", "surname").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("new_account").cast("bigint").alias("network_size")
    )
    return repeated(g.select("client_id", "referrer", "surname", "network_size", "n"), "n")


def top_by_score(df: DataFrame, name: str, score: str, k: int) -> DataFrame:
    """The ``k`` highest scores per institution (nulls last, ties by name), ranked from 1.

    The filter on the row number lets Spark cut each group to ``k`` rows before the shuffle.
    """
    w = Window.partitionBy("client_id").orderBy(F.col(score).desc_nulls_last(), F.col(name).asc())
    ranked = df.select("client_id", name, score).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("client_id", F.col("rank").cast("int"), name, score)
