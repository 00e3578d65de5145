"""Versions of merged lists: one for each list delivery, none of them ever overwritten.

Every delivered list makes a new state of its institution and month: the last referral list and
the last direct-mail list so far. A state whose merged list has keys becomes the next version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwise.operators import attribution as A

LIST = ["client_id", "month"]


def arrivals(catalog: DataFrame, deliveries: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """List files in order of arrival and the lists that stood after each.

    client_id, month, position (from 1), file_id, kind, ref_file, dm_file. Files are in order of
    modified_at, then file_id; those of ``known`` (earlier arrivals) keep their positions, and
    all others follow them. Files without an institution or a month are left out.
    """
    files = catalog.where(F.col("kind").isin("ref", "dm") & F.col("client_id").isNotNull() & F.col("month").isNotNull())
    files = files.select("file_id", *LIST, "kind").join(deliveries.select("file_id", "modified_at"), "file_id")
    files = files.withColumn("known", F.lit(None).cast("int")) if known is None else files.join(known.select("file_id", F.col("position").alias("known")), "file_id", "left")
    in_order = Window.partitionBy(*LIST).orderBy(F.col("known").asc_nulls_last(), "modified_at", "file_id")
    last = lambda kind: F.last(F.when(F.col("kind") == kind, F.col("file_id")), ignorenulls=True).over(in_order).alias(f"{kind}_file")
    return files.select(*LIST, F.row_number().over(in_order).alias("position"), "file_id", "kind", last("ref"), last("dm"))


def merged_states(states: DataFrame, keys: DataFrame) -> DataFrame:
    """The merged list after each arrival: client_id, month, position, file_id, acct_hash, source, raw_key.

    ``keys`` are the cleaned keys of single files (``attribution.list_keys``). States without
    keys have no rows.
    """
    parts = F.explode(F.filter(F.array(*(F.struct(F.lit(k).alias("kind"), F.col(f"{k}_file").alias("part")) for k in ("ref", "dm"))), lambda p: p["part"].isNotNull()))
    of_state = F.struct("position", F.col("file_id").alias("arrived")).alias("month_state")
    used = states.select("client_id", "month", of_state, parts.alias("p")).select("client_id", F.struct("month", "month_state").alias("month"), "p.*")
    once = keys.where("acct_hash IS NOT NULL").groupBy("file_id", "acct_hash").agg(F.min("raw_key").alias("raw_key"))
    merged = A.merge_lists(used.join(once, F.col("part") == F.col("file_id")))
    return merged.select("client_id", "month.month", "month.month_state.position", F.col("month.month_state.arrived").alias("file_id"), "acct_hash", "source", "raw_key")


def numbered(states: DataFrame, merged: DataFrame) -> DataFrame:
    """``states`` with ``version``: counted from 1 over those that have keys, null for the others."""
    filled = merged.select(*LIST, "position").distinct().withColumn("filled", F.lit(True))
    before = Window.partitionBy(*LIST).orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    found = states.join(filled, [*LIST, "position"], "left")
    return found.withColumn("version", F.when(F.col("filled"), F.count("filled").over(before).cast("int"))).drop("filled")


def changes(versions: DataFrame, merged: DataFrame) -> DataFrame:
    """What each version changed: its keys, and those added, dropped or differently sourced since the one before.

    ``versions`` is the result of ``numbered``, ``merged`` holds each version's keys (client_id,
    month, version, acct_hash, source). One row per version, the highest marked ``is_current``.
    """
    numbers = versions.where("version IS NOT NULL").select(*LIST, "version", "file_id", (F.max("version").over(Window.partitionBy(*LIST)) == F.col("version")).alias("is_current"))
    now = merged.select(*LIST, "version", "acct_hash", F.col("source").alias("now"))
    before = now.select(*LIST, (F.col("version") + 1).alias("version"), "acct_hash", F.col("now").alias("before"))
    both = now.join(before, [*LIST, "version", "acct_hash"], "full_outer")
    counts = both.groupBy(*LIST, "version").agg(
        F.count("now").alias("total_keys"),
        F.count_if(F.col("before").isNull()).alias("added"),
        F.count_if(F.col("now").isNull()).alias("dropped"),
        F.count_if(F.col("now") != F.col("before")).alias("source_changed"),
    )
    return numbers.join(counts, [*LIST, "version"]).select(*LIST, "version", "file_id", "total_keys", "added", "dropped", "source_changed", "is_current")
