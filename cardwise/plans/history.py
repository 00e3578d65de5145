"""Queries over all that institutions ever delivered: the delivery calendar and the activity timeline.

Both lay their months out from dates, so months without any delivery appear, too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwise import config
from cardwise.functions import cleaning as C
from cardwise.functions.numeric import ratio
from cardwise.operators import accounts as A
from cardwise.sources import catalog as cat
from cardwise.sources.tables import Tables

KINDS = ("dm", "dump", "ref")
CALENDAR_MONTHS = 12


def delivery_calendar(spark: SparkSession, base: str) -> DataFrame:
    """What each institution delivered in each of the last twelve months, and what is missing.

    A row for every institution known by its settings or by a file, and every month. ``missing``
    lists the kinds with neither a loaded nor an unread file, ``silent_months`` how many months
    in a row up to this one have no file at all. Files whose name has no month count nowhere.
    """
    t = Tables(spark, base)
    name = lambda files: files.select(cat.file_client("file_name").alias("client_id"), cat.file_kind("file_name").alias("kind"), cat.file_month("file_name").alias("month"))
    files = name(t.deliveries).withColumn("unread", F.lit(False)).unionByName(name(t.raw_files).withColumn("unread", F.lit(True)))
    clients = t.institutions.select("client_id").unionByName(files.select("client_id")).where("client_id IS NOT NULL").distinct()
    months = F.transform(C.months_until(F.lit(config.DEFAULT_AS_OF).cast("date"), CALENDAR_MONTHS), lambda m: F.date_format(m, "yyyy.MM"))
    of_kind = lambda kind: F.count_if((F.col("kind") == kind) & ~F.col("unread")).alias(f"{kind}_files")
    counted = files.where(F.col("kind").isin(*KINDS)).groupBy("client_id", "month").agg(
        of_kind("dump"), of_kind("ref"), of_kind("dm"), F.count_if("unread").alias("unread_files"), F.collect_set("kind").alias("kinds")
    )
    merged = t.merge_history.select("client_id", "month").distinct().withColumn("merged", F.lit(True))
    found = clients.select("client_id", F.explode(months).alias("month")).join(counted, ["client_id", "month"], "left").join(merged, ["client_id", "month"], "left")
    counts = ["dump_files", "ref_files", "dm_files", "unread_files"]
    found = found.fillna(0, counts).fillna(False, ["merged"]).withColumn("kinds", F.coalesce("kinds", F.array().cast("array<string>")))
    so_far = Window.partitionBy("client_id").orderBy("month")
    place = found.withColumn("place", F.row_number().over(so_far)).withColumn("heard", F.max(F.when(F.size("kinds") > 0, F.col("place"))).over(so_far))
    missing = F.array_except(F.array(*map(F.lit, KINDS)), "kinds")
    silent = (F.col("place") - F.coalesce("heard", F.lit(0))).cast("int")
    return place.select("client_id", "month", *counts, "merged", missing.alias("missing"), silent.alias("silent_months"))


def activity_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Card activity of programme accounts in every month that any dump of an institution covers.

    Where several dumps cover a month, those of the newest dump month count. Months between the
    first and the last that no dump covers have nulls. ``swipes_growth`` compares a month with
    the one twelve months before.
    """
    t = Tables(spark, base)
    dumps = cat.delivery_catalog(t.deliveries).where("kind = 'dump' AND client_id IS NOT NULL").select("file_id", "client_id", F.col("month").alias("dump_month"))
    cells = A.parsed_activity(t.dump_activity, dumps).drop("client_id")
    windows = cells.groupBy("file_id", "month").agg(F.max("swipes_present").alias("s"), F.max("spend_present").alias("p")).where("s AND p")
    newest = Window.partitionBy("client_id", "month").orderBy(F.desc_nulls_last("dump_month"))
    used = windows.join(dumps, "file_id").withColumn("rank", F.rank().over(newest)).where("rank = 1").select("file_id", "client_id", "month", "dump_month")
    programme = t.dump_rows.where(C.yes_flag("ics_account")).select("file_id", "line_no").distinct()
    own = cells.join(programme, ["file_id", "line_no"], "left_semi").groupBy("file_id", "month").agg(
        F.count_if(F.col("swipes") > 0).alias("active_accounts"), F.sum("swipes").alias("swipes"), F.sum("spend").alias("spend")
    )
    zero = lambda column: F.coalesce(F.sum(column), F.lit(0))
    covered = used.join(own, ["file_id", "month"], "left").groupBy("client_id", "month").agg(
        F.max("dump_month").alias("dump_month"), zero("active_accounts").alias("active_accounts"), zero("swipes").alias("swipes"), zero("spend").cast("decimal(18,2)").alias("spend")
    )
    span = covered.groupBy("client_id").agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    timeline = span.join(covered, ["client_id", "month"], "left")
    before = F.lag("swipes", 12).over(Window.partitionBy("client_id").orderBy("month"))
    growth = ratio(F.col("swipes") - F.col("before"), F.col("before"), 4, zero_if_undefined=False).cast("double")
    return timeline.withColumn("before", before).select("client_id", "month", "dump_month", "active_accounts", "swipes", "spend", growth.alias("swipes_growth"))


QUERIES = ("delivery_calendar", "activity_timeline")
