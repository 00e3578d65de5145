"""Account loading: current dumps, cleaning, monthly activity and activity windows.

The raw dump arrives as one row per dump line (``dump_rows``) plus one row per dump line and
month column (``dump_activity``). Loading keeps each line as one typed account row and folds
its months into a bounded ``activity`` map (month -> swipes, spend), so later reports read a
single row per account. The months that each file covers are found and stored first. Both inputs
are then shuffled once on ``(file_id, line_no)``; the join of the two reuses that partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwise.functions import cleaning as C
from cardwise.sources import catalog as cat
from cardwise.sources import storage

ACTIVITY_TYPE = "map<date,struct<swipes:bigint,spend:decimal(18,2)>>"

# Columns an account dump must carry (a column that is null on every line of a file is missing).
REQUIRED_COLUMNS = (
    "ics_account",
    "stat_code",
    "debit",
    "business",
    "date_opened",
    "prod_code",
    "branch",
    "source",
    "curr_bal",
)

ACCOUNT_COLUMNS = (
    "file_id",
    "line_no",
    "client_id",
    "acct_number",
    "is_ics",
    "stat_code",
    "has_debit",
    "is_business",
    "branch",
    "source",
    "prod_code",
    "date_opened",
    "date_closed",
    "curr_bal",
    "avg_bal",
)


def current_rows(dump_rows: DataFrame, current_files: DataFrame) -> DataFrame:
    """Lines of the current dump files, one row per ``(file_id, line_no)``.

    Rows repeated with the same file and line are delivery copies and are dropped; repeated
    account numbers on different lines are kept. The lines are sorted once, after the shuffle, in
    the order that joining them with their activity needs, and each row with one before it dropped.
    """
    rows = dump_rows.join(current_files.select("file_id"), "file_id", "left_semi")
    before = F.lag(F.lit(True)).over(Window.partitionBy("file_id", "line_no").orderBy("line_no"))
    return rows.withColumn("_copy", before).where("_copy IS NULL").drop("_copy")


def missing_required_columns(rows: DataFrame) -> DataFrame:
    """Files whose dump lacks a required column: ``file_id, client_id, missing`` (array)."""
    counts = rows.groupBy("file_id", "client_id").agg(
        *[F.count(c).alias(c) for c in REQUIRED_COLUMNS]
    )
    missing = F.filter(
        F.array(*[F.when(F.col(c) == 0, F.lit(c)) for c in REQUIRED_COLUMNS]), lambda x: x.isNotNull()
    )
    return counts.select("file_id", "client_id", missing.alias("missing")).filter(F.size("missing") > 0)


def clean_rows(rows: DataFrame, *others: str) -> DataFrame:
    """Typed, cleaned account rows (labels not yet applied), with the columns ``others`` as they are."""
    return rows.select(
        "file_id",
        "line_no",
        "client_id",
        "acct_number",
        C.yes_flag("ics_account").alias("is_ics"),
        C.status_code("stat_code").alias("stat_code"),
        C.yes_flag("debit").alias("has_debit"),
        C.yes_flag("business").alias("is_business"),
        C.branch_code("branch").alias("branch"),
        C.source_label("source").alias("source"),
        C.product_code("prod_code").alias("prod_code"),
        C.parse_date("date_opened").alias("date_opened"),
        C.parse_date("date_closed").alias("date_closed"),
        C.parse_money("curr_bal").alias("curr_bal"),
        C.parse_money("avg_bal").alias("avg_bal"),
        *others,
    )


def apply_labels(accounts: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Replace branch and product codes by the institution's display labels where it has one."""
    labels = code_labels.select(
        "client_id", C.strip("field").alias("field"), C.strip("code").alias("code"), "label"
    ).dropDuplicates(["client_id", "field", "code"])
    branch = labels.filter(F.col("field") == "branch").select(
        "client_id", F.col("code").alias("branch"), F.col("label").alias("branch_label")
    )
    product = labels.filter(F.col("field") == "product").select(
        "client_id", F.col("code").alias("prod_code"), F.col("label").alias("prod_label")
    )
    out = accounts.join(branch, ["client_id", "branch"], "left").join(product, ["client_id", "prod_code"], "left")
    return out.withColumns(
        {
            "branch": F.coalesce("branch_label", "branch"),
            "prod_code": F.coalesce("prod_label", "prod_code"),
        }
    ).drop("branch_label", "prod_label")


def parsed_activity(dump_activity: DataFrame, current_files: DataFrame) -> DataFrame:
    """Activity cells of the current dumps with the month parsed and the cells typed.

    Keeps ``swipes_present`` and ``spend_present`` (raw cell not null) for window detection.
    """
    act = dump_activity.join(current_files.select("file_id"), "file_id", "left_semi")
    # Hash the raw cells on the account key first: parsing then runs in every shuffle
    # partition (not in as many tasks as the input has row groups), and the per-account
    # aggregation that follows needs exactly this partitioning, so it adds no exchange.
    act = act.repartition("file_id", "line_no")
    return act.select(
        "file_id",
        "line_no",
        "client_id",
        C.month_tag_date("month").alias("month"),
        C.parse_count("swipes").alias("swipes"),
        C.parse_money("spend").alias("spend"),
        F.col("swipes").isNotNull().alias("swipes_present"),
        F.col("spend").isNotNull().alias("spend_present"),
    ).filter(F.col("month").isNotNull())


def file_months(dump_activity: DataFrame, current_files: DataFrame) -> DataFrame:
    """Months of the current dumps, one row per file and spelling of a month tag.

    Returns ``file_id, client_id, tag, month, swipes_present, spend_present``, where present
    means a raw cell that is not null on some line. Tags that name no month are left out. The
    tags are stored before they are parsed: else Spark would parse that of every cell, to drop
    cells without a month early.
    """
    act = dump_activity.join(F.broadcast(current_files.select("file_id")), "file_id", "left_semi")
    tags = act.groupBy("file_id", "client_id", F.col("month").alias("tag")).agg(
        F.max(F.col("swipes").isNotNull()).alias("swipes_present"), F.max(F.col("spend").isNotNull()).alias("spend_present")
    )
    return storage.stash(tags, "file_tags").withColumn("month", C.month_tag_date("tag")).filter(F.col("month").isNotNull())


def file_windows(months: DataFrame) -> DataFrame:
    """Window months of each file: its months, less those whose swipes or spend are all null.

    Returns ``file_id, client_id, month``; one row per file and window month.
    """
    return (
        months.groupBy("file_id", "client_id", "month")
        .agg(F.max("swipes_present").alias("s"), F.max("spend_present").alias("p"))
        .filter(F.col("s") & F.col("p"))
        .select("file_id", "client_id", "month")
    )


def activity_maps(dump_activity: DataFrame, months: DataFrame) -> DataFrame:
    """One row per dump line: ``file_id, line_no, activity`` (month -> swipes, spend).

    Every delivered month of the line is kept, also months outside the window, because some
    reports read a milestone month even when it is not observable. Copies of a cell count once.
    The cells of a line are gathered before the shuffle, which then moves one row per line.
    They are parsed before they meet their months, so that only numbers are gathered.
    """
    known = months.select("file_id", "tag", F.col("month").alias("k")).distinct()
    cells = dump_activity.join(F.broadcast(known.select("file_id").distinct()), "file_id", "left_semi")
    cells = cells.select("file_id", "line_no", F.col("month").alias("tag"), C.parse_count("swipes").alias("swipes"), C.parse_money("spend").alias("spend"))
    cells = cells.join(F.broadcast(known), ["file_id", "tag"])
    grouped = cells.groupBy("file_id", "line_no").agg(F.sort_array(F.collect_set(F.struct("k", "swipes", "spend"))).alias("e"))
    entries = F.expr("if(size(array_distinct(e.k)) = size(e), e, filter(e, (x, i) -> i = 0 OR e[i - 1].k <> x.k))")
    grouped = grouped.select("file_id", "line_no", entries.alias("e"))
    return grouped.select("file_id", "line_no", F.map_from_arrays("e.k", F.arrays_zip("e.swipes", "e.spend")).alias("activity"))


def _cells_over(months: F.Column) -> F.Column:
    """The account's activity cells of an array of months.

    Most accounts have just the months of their window, and need no search for each month.
    """
    found = F.transform(months, lambda m: F.col("activity")[m])
    return F.when(F.map_keys("activity") == months, F.map_values("activity")).otherwise(found)


def swipes_over(months: F.Column) -> F.Column:
    """Total swipes of the account's activity over an array of months."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(_cells_over(months), zero, lambda acc, x: acc + F.coalesce(x["swipes"], zero))


def spend_over(months: F.Column) -> F.Column:
    """Total spend of the account's activity over an array of months, as decimal(18,2)."""
    zero = F.lit(0).cast("decimal(18,2)")
    return F.aggregate(_cells_over(months), zero, lambda acc, x: (acc + F.coalesce(x["spend"], zero)).cast("decimal(18,2)"))


@dataclass(frozen=True)
class AccountData:
    """The loaded account table and the window months of its files.

    ``accounts``: one row per current dump line (see ``load_accounts``).
    ``file_windows``: ``file_id, client_id, month``, one row per file and window month.
    """

    accounts: DataFrame
    file_windows: DataFrame


def load_accounts(
    deliveries: DataFrame,
    dump_rows: DataFrame,
    dump_activity: DataFrame,
    code_labels: DataFrame,
    skipped_clients: DataFrame | None = None,
) -> AccountData:
    """Cleaned account table of every institution's current dump.

    One row per current dump line with typed, cleaned, labelled columns, the line's
    ``activity`` map, its file's window months (``file_window``) and window totals
    ``total_swipes``, ``total_spend`` and ``active``. Institutions in ``skipped_clients`` are
    left out. A table without a required column fails the load.
    """
    absent = [c for c in REQUIRED_COLUMNS if c not in dump_rows.columns]
    if absent:
        raise ValueError(f"account dumps lack required columns: {', '.join(absent)}")
    catalog = cat.delivery_catalog(deliveries)
    current = cat.current_dump_files(catalog)
    if skipped_clients is not None:
        current = current.join(skipped_clients.select("client_id"), "client_id", "left_anti")
    rows = current_rows(dump_rows, current)
    accounts = apply_labels(clean_rows(rows), code_labels)

    # Stored, or the join of cells and months would parse the tag of every cell again.
    months = storage.stash(file_months(dump_activity, current), "file_months")
    fw = file_windows(months)
    windows = fw.groupBy("file_id").agg(F.array_sort(F.collect_list("month")).alias("file_window"))
    maps = activity_maps(dump_activity, months)

    out = accounts.join(maps, ["file_id", "line_no"], "left").join(windows, "file_id", "left")
    out = out.withColumns(
        {
            "activity": F.coalesce(F.col("activity"), F.create_map().cast(ACTIVITY_TYPE)),
            "file_window": F.coalesce(F.col("file_window"), F.array().cast("array<date>")),
        }
    )
    out = out.withColumns(
        {"total_swipes": swipes_over(F.col("file_window")), "total_spend": spend_over(F.col("file_window"))}
    ).withColumn("active", F.col("total_swipes") > 0)
    return AccountData(out, fw)


def clean_accounts_view(accounts: DataFrame) -> DataFrame:
    """The published columns of the cleaned account table."""
    return accounts.select(*ACCOUNT_COLUMNS, "total_swipes", "total_spend", "active")


def window_activity_long(accounts: DataFrame) -> DataFrame:
    """Long monthly activity: one row per account and month of its file's window."""
    e = accounts.select(
        "file_id", "line_no", "client_id", "activity", F.explode("file_window").alias("month")
    )
    zero_s = F.lit(0).cast("bigint")
    zero_p = F.lit(0).cast("decimal(18,2)")
    return e.select(
        "file_id",
        "line_no",
        "client_id",
        "month",
        F.coalesce(F.col("activity")[F.col("month")]["swipes"], zero_s).alias("swipes"),
        F.coalesce(F.col("activity")[F.col("month")]["spend"], zero_p).alias("spend"),
    )
