"""Delivery catalogue: classify delivered files by institution, kind and month.

Institutions drop files into folders with loosely formatted names. The catalogue reads the
institution from the four leading digits, the kind from keywords and the month from the
first ``YYYY.MM`` in the name, and marks the newest file per institution, kind and month.
The catalogue has one row per delivered file, so it stays small whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwise import config
from cardwise.functions import cleaning as C


def _contains_any(c, words) -> F.Column:
    cond = None
    for w in words:
        part = c.contains(w)
        cond = part if cond is None else (cond | part)
    return cond


def file_kind(file_name) -> F.Column:
    """``dump``, ``ref``, ``dm`` or ``other`` from the lower-cased file name, first match wins."""
    low = F.lower(F.col(file_name) if isinstance(file_name, str) else file_name)
    return (
        F.when(_contains_any(low, config.DUMP_KEYWORDS), F.lit("dump"))
        .when(_contains_any(low, config.REF_KEYWORDS), F.lit("ref"))
        .when(_contains_any(low, config.DM_KEYWORDS), F.lit("dm"))
        .otherwise(F.lit("other"))
    )


def file_client(file_name: str) -> F.Column:
    """Institution of a file: the four digits its name starts with, or null."""
    lead = F.substring(file_name, 1, 4)
    return F.when(lead.rlike(r"^[0-9]{4}$"), lead)


def file_month(file_name: str) -> F.Column:
    """Month of a file: the first ``YYYY.MM`` in its name, or null."""
    return C.blank_to_null(F.regexp_extract(file_name, r"([0-9]{4}\.[0-9]{2})", 1))


def delivery_catalog(deliveries: DataFrame) -> DataFrame:
    """One row per delivered file: ``file_id, client_id, kind, month, is_latest``.

    ``is_latest`` marks the file with the greatest ``modified_at`` (then ``file_id``) among
    files of the same institution, kind and month; it is false for ``other`` files and for
    files with no institution.
    """
    df = deliveries.select(
        "file_id",
        file_client("file_name").alias("client_id"),
        file_kind("file_name").alias("kind"),
        file_month("file_name").alias("month"),
        "modified_at",
    )
    w = Window.partitionBy("client_id", "kind", "month").orderBy(
        F.col("modified_at").desc(), F.col("file_id").desc()
    )
    return df.select(
        "file_id",
        "client_id",
        "kind",
        "month",
        (
            (F.row_number().over(w) == 1) & (F.col("kind") != "other") & F.col("client_id").isNotNull()
        ).alias("is_latest"),
    )


def latest_files(catalog: DataFrame, kind: str) -> DataFrame:
    """The latest file of one kind per institution and month: ``client_id, month, file_id``."""
    return catalog.filter(F.col("is_latest") & (F.col("kind") == kind)).select("client_id", "month", "file_id")


def current_dump_files(catalog: DataFrame) -> DataFrame:
    """Each institution's current dump files: dump files whose month is its greatest.

    An institution whose dump files all lack a month has its newest one. Returns
    ``file_id, client_id, dump_month``.
    """
    dumps = catalog.filter((F.col("kind") == "dump") & F.col("client_id").isNotNull())
    newest = F.max("month").over(Window.partitionBy("client_id"))
    return (
        dumps.withColumn("dump_month", newest)
        .filter((F.col("month") == F.col("dump_month")) | (F.col("dump_month").isNull() & F.col("is_latest")))
        .select("file_id", "client_id", "dump_month")
    )


def latest_dump_file(catalog: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Each institution's single latest dump file among its ``is_latest`` dump files.

    Files listed in ``rejected`` (a ``file_id`` column) are passed over. Ordered by month
    (files without a month first), then ``file_id``. Returns ``client_id, file_id, dump_month``.
    """
    dumps = catalog.filter((F.col("kind") == "dump") & F.col("is_latest"))
    if rejected is not None:
        dumps = dumps.join(rejected.select("file_id"), "file_id", "left_anti")
    order = F.struct(F.col("month").isNotNull(), F.col("month"), F.col("file_id"))
    pick = F.max_by(F.struct(F.col("file_id"), F.col("month").alias("dump_month")), order)
    return dumps.groupBy("client_id").agg(pick.alias("f")).select("client_id", "f.file_id", "f.dump_month")
