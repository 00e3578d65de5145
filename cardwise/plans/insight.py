"""Queries across tables: referral conversion and handling, account changes, peer comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwise.functions import cleaning as C
from cardwise.functions.numeric import pct, ratio
from cardwise.operators import accounts as AC
from cardwise.operators.referrals import clean_referrals, with_referrer
from cardwise.plans.executive import kpi_grades
from cardwise.plans.inputs import parameters
from cardwise.sources import catalog as cat
from cardwise.sources import storage
from cardwise.sources.tables import Tables

CLIENT = "client_id"


def dump_accounts(dump_rows: DataFrame, files: DataFrame, params: DataFrame) -> DataFrame:
    """Accounts of some dump files: one row per institution and cleaned account number.

    ``is_open`` if any row of the account has an open status; ``opened`` is its earliest opening
    date; ``is_ics`` and ``curr_bal`` come from its first row. Blank numbers are left out.
    """
    rows = AC.clean_rows(dump_rows.join(files.select("file_id"), "file_id", "left_semi"))
    rows = rows.withColumn("acct_number", C.clean_key("acct_number")).filter(F.col("acct_number") != "")
    codes = params.select(CLIENT, "open_codes")
    return rows.join(codes, CLIENT, "left").groupBy(CLIENT, "acct_number").agg(
        F.coalesce(F.bool_or(F.array_contains("open_codes", F.col("stat_code"))), F.lit(False)).alias("is_open"),
        F.min("date_opened").alias("opened"),
        F.min_by(F.struct("is_ics", "curr_bal"), F.struct("file_id", "line_no")).alias("first"),
    )


def hashed_accounts(account_hashes: DataFrame, accounts: DataFrame) -> DataFrame:
    """What the register knows of each account hash: whether any account is open, and the earliest opening."""
    known = account_hashes.select(
        CLIENT, C.blank_to_null(F.upper(C.strip("account_hash"))).alias("new_account"), C.clean_key("acct_number").alias("acct_number")
    )
    known = known.filter(F.col("new_account").isNotNull() & (F.col("acct_number") != "")).distinct()
    return known.join(accounts, [CLIENT, "acct_number"]).groupBy(CLIENT, "new_account").agg(
        F.bool_or("is_open").alias("is_open"), F.min("opened").alias("opened")
    )


def _current_accounts(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return dump_accounts(t.dump_rows, cat.current_dump_files(cat.delivery_catalog(t.deliveries)), parameters(spark, base))


def conversion(referrals: DataFrame, hashed: DataFrame) -> DataFrame:
    """Per institution: distinct referred hashes, those found in the dump, and those still open."""
    referred = clean_referrals(referrals).select(CLIENT, "new_account").distinct().join(hashed, [CLIENT, "new_account"], "left")
    n = lambda c: F.count_if(c).cast("bigint")
    g = referred.groupBy(CLIENT).agg(
        n(F.col("new_account").isNotNull()).alias("referred"), n(F.col("is_open").isNotNull()).alias("found"), n(F.col("is_open")).alias("still_open")
    )
    return g.withColumn("open_pct", pct(F.col("still_open"), F.col("referred")))


def referral_conversion(spark: SparkSession, base: str) -> DataFrame:
    """Share of each institution's referred new accounts that are in its current dump and still open."""
    t = Tables(spark, base)
    return conversion(t.referrals, hashed_accounts(t.account_hashes, _current_accounts(spark, base)))


def staff_handling(referrals: DataFrame, hashed: DataFrame) -> DataFrame:
    """Per staff member: volume, non-standard codes, dependence on one referrer and days to opening."""
    rows = clean_referrals(referrals).filter(F.col("staff").isNotNull())
    days = F.datediff("opened", "issue_date")
    timed = rows.join(hashed.select(CLIENT, "new_account", "opened"), [CLIENT, "new_account"], "left").withColumn("days", F.when(days >= 0, days))
    g = timed.groupBy(CLIENT, "staff", "referrer").agg(
        F.count("*").alias("n"), F.count_if(F.col("channel") == "OTHER").alias("other"), F.count("days").alias("timed"), F.sum("days").alias("days")
    )
    g = g.groupBy(CLIENT, "staff").agg(
        F.sum("n").cast("bigint").alias("referrals"),
        F.sum("other").alias("other"),
        F.coalesce(F.max(F.when(F.col("referrer").isNotNull(), F.col("n"))), F.lit(0)).alias("top"),
        F.sum("timed").cast("bigint").alias("timed"),
        F.sum("days").alias("days"),
    )
    return g.select(
        CLIENT,
        "staff",
        "referrals",
        pct(F.col("other"), F.col("referrals")).alias("exception_pct"),
        pct(F.col("top"), F.col("referrals")).alias("top_referrer_pct"),
        "timed",
        F.when(F.col("timed") > 0, ratio(F.col("days"), F.col("timed"))).alias("avg_days_to_open"),
    )


def staff_processing(spark: SparkSession, base: str) -> DataFrame:
    """How each staff member handles referrals, timed against the openings in the current dump."""
    t = Tables(spark, base)
    return staff_handling(t.referrals, hashed_accounts(t.account_hashes, _current_accounts(spark, base)))


def branch_code(branch: Column) -> Column:
    """Trimmed branch code, a single digit with a leading zero; 'Unknown' if blank."""
    code = C.blank_to_null(C.strip(branch))
    return F.coalesce(F.when(code.rlike("^[0-9]$"), F.concat(F.lit("0"), code)).otherwise(code), F.lit("Unknown"))


def branch_network(referrals: DataFrame) -> DataFrame:
    """Per branch: referrals, referrers, new accounts per referrer, and the share of the busiest one."""
    rows = with_referrer(clean_referrals(referrals)).withColumn("branch", branch_code(F.col("branch")))
    g = rows.groupBy(CLIENT, "branch", "referrer").agg(F.count("*").alias("n")).groupBy(CLIENT, "branch").agg(
        F.sum("n").cast("bigint").alias("referrals"), F.count("*").cast("bigint").alias("referrers"), F.max("n").alias("top")
    )
    opened = rows.select(CLIENT, "branch", "new_account").distinct().groupBy(CLIENT, "branch").agg(F.count("new_account").cast("bigint").alias("new_accounts"))
    return g.join(opened, [CLIENT, "branch"]).select(
        CLIENT,
        "branch",
        "referrals",
        "referrers",
        "new_accounts",
        ratio(F.col("new_accounts"), F.col("referrers")).alias("density"),
        pct(F.col("top"), F.col("referrals")).alias("top_referrer_pct"),
    )


def branch_influence(spark: SparkSession, base: str) -> DataFrame:
    """How dense each branch's referral network is and how far it rests on one referrer."""
    return branch_network(Tables(spark, base).referrals)


def changed_accounts(now: DataFrame, before: DataFrame) -> DataFrame:
    """Accounts that are new, gone, closed or reopened between two states of ``dump_accounts``."""
    a, b = now.alias("a"), before.alias("b")
    both = a.join(b, [CLIENT, "acct_number"], "full_outer")
    change = (
        F.when(F.col("b.first").isNull(), "new")
        .when(F.col("a.first").isNull(), "gone")
        .when(F.col("b.is_open") & ~F.col("a.is_open"), "closed")
        .when(F.col("a.is_open") & ~F.col("b.is_open"), "reopened")
    )
    first = F.coalesce("a.first", "b.first")
    return both.select(CLIENT, "acct_number", change.alias("change"), first["is_ics"].alias("is_ics"), first["curr_bal"].alias("curr_bal")).filter(
        F.col("change").isNotNull()
    )


def account_changes(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Compare each institution's current dump with its previous one; write and return the changes.

    The previous dump is the files of the greatest earlier month. Institutions without one have
    no rows.
    """
    t, params = Tables(spark, base), parameters(spark, base)
    catalog = cat.delivery_catalog(t.deliveries)
    current = cat.current_dump_files(catalog)
    earlier = catalog.filter(F.col("kind") == "dump").join(current.select(CLIENT, "dump_month").distinct(), CLIENT).filter("month < dump_month")
    newest = F.max("month").over(Window.partitionBy(CLIENT))
    previous = earlier.withColumn("newest", newest).filter("month = newest").select("file_id", CLIENT)
    current = current.join(previous, CLIENT, "left_semi")
    found = changed_accounts(dump_accounts(t.dump_rows, current, params), dump_accounts(t.dump_rows, previous, params))
    path = storage.job_dir(spark, "account_changes", base, out)
    found.write.mode("overwrite").parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def among_peers(grades: DataFrame) -> DataFrame:
    """Place of every value among those of the same metric: peers, their median, and rank."""
    peers = Window.partitionBy("metric")
    return grades.filter(F.col("value").isNotNull()).select(
        CLIENT,
        "metric",
        "value",
        F.count("*").over(peers).alias("peers"),
        F.median("value").over(peers).alias("peer_median"),
        F.rank().over(peers.orderBy(F.desc("value"))).cast("bigint").alias("rank"),
    )


def peer_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """Each institution's activation, active-card and penetration rate among all institutions."""
    return among_peers(kpi_grades(spark, base))


QUERIES = ("referral_conversion", "staff_processing", "branch_influence", "account_changes", "peer_benchmark")
