"""Whole jobs: account load, monthly attribution, referral scoring, report pack and preview.

Jobs write every finished step as a table (Parquet, partitioned by institution where rows
are per institution) under their output folder, so a rerun after a lost executor or a stop
finds the written steps, and partitioned overwrites replace only what the run recomputed.
Reports of the pack run over the accounts prepared once for the session, not recomputed
per report.
"""

from __future__ import annotations

import functools
import json
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwise.operators import accounts as AC
from cardwise.operators import attribution as A
from cardwise.operators import populations as P
from cardwise.operators import referrals as R
from cardwise.operators import versions as V
from cardwise.operators.populations import Portfolio
from cardwise.plans import activity, channel, cohort, executive, health, persona, summary
from cardwise.plans.attribution import build_attribution
from cardwise.plans.inputs import parameters, portfolio
from cardwise.sources import catalog as cat
from cardwise.sources import storage
from cardwise.sources.tables import Tables

PREVIEW_ROWS = 12


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), own: DataFrame | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return what was written.

    A partitioned write replaces only the partitions that ``df`` holds. The folder may then
    hold those of earlier runs too, so the rows returned come from a copy of this run's own; or
    from the folder, when ``own`` lists the partitions of ``df``, which saves a large table the copy.
    """
    spark = df.sparkSession
    if not partition_by:
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    if own is None:
        df = storage.stash(df, os.path.basename(path))
    df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    if own is None:
        return df
    return spark.read.schema(df.schema).parquet(path).join(F.broadcast(own), [*partition_by], "left_semi").select(*df.columns)


def load_accounts_store(spark: SparkSession, base: str, out: str) -> AC.AccountData:
    """Clean the current dumps and write the account table, partitioned by institution.

    Institutions with a dump file that lacks a required column (null on every line) are
    reported in ``skipped_files`` and left out. Returns this run's accounts and window months.
    """
    t = Tables(spark, base)
    current = cat.current_dump_files(cat.delivery_catalog(t.deliveries))
    lines = t.dump_rows.join(current.select("file_id"), "file_id", "left_semi")
    skipped = write_table(AC.missing_required_columns(lines), os.path.join(out, "skipped_files"))
    data = AC.load_accounts(t.deliveries, t.dump_rows, t.dump_activity, t.code_labels, skipped)
    loaded = storage.stash(lines.select("client_id").distinct(), "loaded").join(skipped, "client_id", "left_anti")
    return AC.AccountData(
        write_table(data.accounts, os.path.join(out, "accounts"), ("client_id",), loaded),
        write_table(data.file_windows, os.path.join(out, "file_windows"), ("client_id",)),
    )


def account_load_run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load, clean and store every institution's current dump; return its populations."""
    out = storage.job_dir(spark, "account_load", base, out)
    pf = P.prepare(load_accounts_store(spark, base, out), parameters(spark, base))
    return write_table(P.populations(pf.accounts), os.path.join(out, "populations"))


def merged_list_versions(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge the lists anew after each delivery, keep every version, and show what each changed.

    Below the output folder, ``lists`` holds the keys of every version (partitioned by
    institution, month and version), ``lists_csv`` a copy for spreadsheets and ``arrivals`` the
    deliveries behind them. A later run only adds versions for files that arrived since; those
    already stored stay as they are.
    """
    out = storage.job_dir(spark, "list_versions", base, out)
    lists, log = os.path.join(out, "lists"), os.path.join(out, "arrivals")
    known = storage.stash(spark.read.parquet(log), "arrivals") if storage.exists(spark, log) else None
    t = Tables(spark, base)
    states = storage.stash(V.arrivals(cat.delivery_catalog(t.deliveries), t.deliveries, known), "states")
    new = states if known is None else states.join(known.select("file_id"), "file_id", "left_anti")
    used = new.select(F.explode(F.array("ref_file", "dm_file")).alias("file_id")).where("file_id IS NOT NULL").distinct()
    files = states.select("file_id", *V.LIST, "kind").join(used, "file_id", "left_semi")
    merged = storage.stash(V.merged_states(new, A.list_keys(t.list_rows, files)), "merged_states")
    stored = [] if known is None else [known.where("version IS NOT NULL").select(*V.LIST, "position")]
    filled = functools.reduce(DataFrame.unionByName, stored, merged.select(*V.LIST, "position"))
    versions = storage.stash(V.numbered(states, filled), "versions")
    keys = merged.join(versions.select(*V.LIST, "position", "version"), [*V.LIST, "position"]).select(*V.LIST, "version", "acct_hash", "source", "raw_key")
    part = (*V.LIST, "version")
    write_table(keys, lists, part)
    keys.hint("rebalance", *part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", True).partitionBy(*part).csv(os.path.join(out, "lists_csv"))
    arrived = versions if known is None else versions.join(known.select("file_id"), "file_id", "left_anti")
    arrived.select("file_id", *V.LIST, "position", "version").write.mode("append").parquet(log)  # last, so that a stopped run starts over
    return V.changes(versions, merged_lists(spark, out))


def merged_lists(spark: SparkSession, out: str, version: int | None = None) -> DataFrame:
    """Stored merged lists of ``merged_list_versions``: all versions, or the given one of every institution and month."""
    schema = "acct_hash string, source string, raw_key string, client_id string, month string, version int"
    found = spark.read.schema(schema).parquet(os.path.join(out, "lists"))
    return found if version is None else found.where(F.col("version") == version)


def current_merged_lists(spark: SparkSession, out: str) -> DataFrame:
    """The newest stored version of every merged list: client_id, month, version, acct_hash, source, raw_key."""
    log = spark.read.parquet(os.path.join(out, "arrivals"))
    newest = log.groupBy(*V.LIST).agg(F.max("version").alias("version"))
    return merged_lists(spark, out).join(newest, [*V.LIST, "version"], "left_semi").select(*V.LIST, "version", "acct_hash", "source", "raw_key")


def append_monthly_run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Monthly attribution job over every institution, from the tables as they are now.

    Writes the delivery catalogue, the merged lists (per institution and month), the merge
    history (only the months this run changed), the annotated dumps (per institution and dump
    month), the output checks and the match statistics (JSON per institution). Lists, dumps
    and history of earlier runs stay in their folders; checks and statistics cover this run
    alone. Returns the statistics of the institutions whose latest dump passes the dump check.
    """
    out = storage.job_dir(spark, "append_monthly", base, out)
    a = build_attribution(spark, base, store=True)
    write_table(a.catalog, os.path.join(out, "catalog"))
    merged = write_table(a.merged, os.path.join(out, "merged_lists"), ("client_id", "month"))

    summary_rows = A.merge_summary(a.list_files, a.keys, a.merged)
    history_path = os.path.join(out, "merge_history")
    seed = Tables(spark, base).merge_history.select(*A.HISTORY_COLUMNS)
    if not storage.exists(spark, history_path):
        write_table(seed, history_path, ("month",))
    stored = spark.read.schema(seed.schema).parquet(history_path)
    changed_months = summary_rows.select("month").distinct().withColumnRenamed("month", "changed")
    upserted = A.upsert_history(stored, summary_rows)
    write_table(upserted.join(changed_months, F.col("month").eqNullSafe(F.col("changed")), "left_semi"), history_path, ("month",))

    latest = cat.latest_dump_file(a.catalog).filter(F.col("client_id").isNotNull())
    passing = latest.join(a.dump_checks.filter(F.col("status") != "error").select("file_id"), "file_id", "left_semi")
    months = latest.select("client_id", F.coalesce("dump_month", F.lit("unknown")).alias("dump_month"))
    annotated = write_table(a.annotated.join(months, "client_id", "left"), os.path.join(out, "annotated_dumps"), ("client_id", "dump_month"))
    write_table(A.output_validation(annotated), os.path.join(out, "output_checks"))
    newest = A.newest_list_month(merged).withColumnRenamed("list_month", "month")
    lookup = merged.join(newest, ["client_id", "month"], "left_semi").select("client_id", "acct_hash", "source")
    stats = A.match_statistics(annotated, lookup).join(passing.select("client_id"), "client_id", "left_semi")
    stats = write_table(stats, os.path.join(out, "match_statistics_table"))
    stats.write.mode("overwrite").partitionBy("client_id").json(os.path.join(out, "match_statistics"))
    return stats


def referral_scoring_run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Clean the referral log, score referrers and staff, write score tables and leader lists.

    Returns the stored referrer scores.
    """
    out = storage.job_dir(spark, "referral_scoring", base, out)
    cleaned = write_table(R.clean_referrals(Tables(spark, base).referrals), os.path.join(out, "referrals_clean"), ("client_id",))
    rows = R.with_referrer(cleaned)
    write_table(R.referral_gaps(rows), os.path.join(out, "referral_bursts"), ("client_id",))
    scores = write_table(R.referrer_scores(rows, R.referral_days(rows)), os.path.join(out, "referrer_scores"), ("client_id",))
    staff = write_table(R.staff_multiplier(rows, scores), os.path.join(out, "staff_multiplier"), ("client_id",))
    write_table(R.household_network(rows), os.path.join(out, "household_network"), ("client_id",))
    write_table(R.top_by_score(scores, "referrer", "influence_score", 25), os.path.join(out, "top_referrers"))
    write_table(R.top_by_score(staff, "staff", "multiplier_score", 15), os.path.join(out, "top_staff"))
    write_table(scores.filter(F.col("bursts") > 2), os.path.join(out, "emerging_referrers"))
    return scores


# Reports of the pack: name -> report over prepared accounts, with the label column its
# preview keeps Total rows by (None when the report has no Total row).
PACK = {
    "total_ics": (summary.total_ics, "category"),
    "open_ics": (summary.open_ics, "category"),
    "ics_by_status": (summary.ics_by_status, "stat_code"),
    "open_by_product": (summary.open_by_product, "prod_code"),
    "open_by_debit": (summary.open_by_debit, "debit"),
    "debit_by_product": (summary.debit_by_product, "prod_code"),
    "debit_by_branch": (summary.debit_by_branch, "branch"),
    "branch_product_matrix": (summary.branch_product_matrix, "branch"),
    "penetration_by_branch": (summary.penetration_by_branch, "branch"),
    "ics_by_source": (summary.ics_by_source, "source"),
    "source_by_status": (summary.source_by_status, "source"),
    "source_by_product": (summary.source_by_product, "source"),
    "source_by_branch": (summary.source_by_branch, "source"),
    "open_by_account_type": (summary.open_by_account_type, "account_type"),
    "source_by_year": (summary.source_by_year, "source"),
    "source_acquisition_mix": (summary.source_acquisition_mix, "source"),
    "age_distribution": (summary.age_distribution, None),
    "closures_by_month": (summary.closures_by_month, "close_month"),
    "open_vs_closed": (summary.open_vs_closed, None),
    "balance_tiers": (summary.balance_tiers, None),
    "ics_status_balance": (summary.ics_status_balance, "stat_code"),
    "age_vs_balance": (summary.age_vs_balance, None),
    "balance_tier_activity": (summary.balance_tier_activity, None),
    "balance_trajectory": (summary.balance_trajectory, "branch"),
    "channel_overview": (channel.channel_overview, None),
    "channel_by_branch": (channel.channel_by_branch, "branch"),
    "channel_by_debit": (channel.channel_by_debit, "debit"),
    "channel_by_product": (channel.channel_by_product, "prod_code"),
    "channel_by_year": (channel.channel_by_year, "open_year"),
    "channel_activity": (channel.channel_activity, None),
    "channel_activity_by_branch": (channel.channel_activity_by_branch, "branch"),
    "channel_monthly_trends": (channel.channel_monthly_trends, None),
    "activity_summary": (activity.activity_summary, None),
    "activity_by_source": (activity.activity_by_source, "source"),
    "activity_by_balance": (activity.activity_by_balance, None),
    "activity_by_branch": (activity.activity_by_branch, "branch"),
    "monthly_trends": (activity.monthly_trends, None),
    "activity_dm_vs_ref": (activity.activity_dm_vs_ref, None),
    "monthly_interchange": (activity.monthly_interchange, None),
    "business_vs_personal": (activity.business_vs_personal, None),
    "activation_funnel": (activity.activation_funnel, None),
    "revenue_impact": (activity.revenue_impact, None),
    "revenue_by_branch": (activity.revenue_by_branch, "branch"),
    "revenue_by_source": (activity.revenue_by_source, "source"),
    "dormant_high_balance": (activity.dormant_high_balance, None),
    "days_to_first_use": (activity.days_to_first_use, None),
    "branch_performance_index": (activity.branch_performance_index, None),
    "product_performance": (activity.product_performance, "prod_code"),
    "cohort_activation": (cohort.cohort_activation, None),
    "activation_by_channel_cohort": (cohort.activation_by_channel_cohort, None),
    "cohort_heatmap": (cohort.cohort_heatmap, None),
    "cohort_milestones": (cohort.cohort_milestones, None),
    "activation_summary": (cohort.activation_summary, None),
    "growth_patterns": (cohort.growth_patterns, None),
    "activation_personas": (cohort.activation_personas, None),
    "branch_activation": (cohort.branch_activation, "branch"),
    "persona_overview": (persona.persona_overview, None),
    "persona_contribution": (persona.persona_contribution, None),
    "persona_by_branch": (persona.persona_by_branch, "branch"),
    "persona_by_source": (persona.persona_by_source, "source"),
    "persona_by_balance": (persona.persona_by_balance, "balance_tier"),
    "persona_revenue": (persona.persona_revenue, None),
    "persona_velocity": (persona.persona_velocity, None),
    "persona_cohort_trend": (persona.persona_cohort_trend, None),
    "executive_summary": (executive.executive_summary, None),
    "kpi_grades": (executive.kpi_grades, None),
    "engagement_decay": (health.engagement_decay, None),
    "net_portfolio_growth": (health.net_portfolio_growth, None),
    "spend_concentration": (health.spend_concentration, None),
    "closure_by_source": (health.closure_by_source, "source"),
    "closure_by_branch": (health.closure_by_branch, "branch"),
    "closure_by_account_age": (health.closure_by_account_age, None),
    "net_growth_by_source": (health.net_growth_by_source, "source"),
    "closure_rate_trend": (health.closure_rate_trend, None),
}


def _run_pack(spark: SparkSession, base: str, out: str | None, parallel: int) -> tuple[str, list[tuple]]:
    out = storage.job_dir(spark, "report_pack", base, out)
    pf = portfolio(spark, base)
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = [pool.submit(_store_report, name, query.report(pf) if hasattr(query, "report") else query(spark, base), out) for name, (query, _) in PACK.items()]
        results = [f.result() for f in futures]
    return out, results


def _store_report(name: str, report: DataFrame, out: str) -> tuple[str, int, bool, str]:
    """Work one report out once, count its rows and, when it has any, store it."""
    report = report.persist()
    try:
        rows = report.count()
        if rows:
            report.write.mode("overwrite").parquet(os.path.join(out, name))
    finally:
        report.unpersist()
    return name, rows, rows > 0, report.schema.json()


def stored_pack(spark: SparkSession, base: str, parallel: int = 4) -> tuple[str, list[tuple]]:
    """The report pack of this session's input folder, run and stored on first use."""
    return storage.remember(spark, ("report_pack", base), lambda: _run_pack(spark, base, None, parallel))


def report_pack(spark: SparkSession, base: str, out: str | None = None, parallel: int = 4) -> DataFrame:
    """Run every portfolio report for every institution; store each non-empty one.

    All reports read the accounts prepared once for the session. Each report becomes its own
    Parquet dataset ``<out>/<report>``; up to ``parallel`` report
    jobs are submitted at once so small reports keep the cluster busy. Without ``out`` the
    pack goes below the shared folder, once per session and input folder. Returns one row
    per report: name, rows and whether it was stored.
    """
    _, results = _run_pack(spark, base, out, parallel) if out else stored_pack(spark, base, parallel)
    return spark.createDataFrame([r[:3] for r in results], "report string, rows bigint, stored boolean")


def preview(report: DataFrame, label: str | None, rows: int = PREVIEW_ROWS) -> DataFrame:
    """At most ``rows`` rows of a report per institution, its Total rows before any others.

    The other rows are taken in the order of the report's first measure, largest first (ties by the
    remaining columns), so the preview shows the biggest groups.
    """
    keys = ["client_id"]
    measures = [f.name for f in report.schema.fields if f.name not in keys and f.dataType.typeName() in ("long", "double", "integer", "decimal")]
    is_total = F.col(label).isin("Total", "Total Open") if label else F.lit(False)
    order = [F.col(measures[0]).desc_nulls_last()] if measures else []
    order += [F.col(c).asc_nulls_last() for c in report.columns if c not in keys]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.coalesce(is_total, F.lit(False)).desc(), *order))
    return report.withColumn("_n", rank).filter(F.col("_n") <= rows).drop("_n")


def report_preview(spark: SparkSession, base: str) -> DataFrame:
    """Previews of every stored report of the pack: ``report, client_id, row`` (row as JSON)."""
    out, results = stored_pack(spark, base)
    parts = []
    for name, _, stored, schema in results:
        if not stored:
            continue
        report = spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(os.path.join(out, name))
        p = preview(report, PACK[name][1])
        others = [c for c in p.columns if c != "client_id"]
        parts.append(p.select(F.lit(name).alias("report"), "client_id", F.to_json(F.struct(*others)).alias("row")))
    return functools.reduce(DataFrame.unionByName, parts)


QUERIES = (
    "merged_list_versions",
    "account_load_run",
    "append_monthly_run",
    "referral_scoring_run",
    "report_pack",
    "report_preview",
)
