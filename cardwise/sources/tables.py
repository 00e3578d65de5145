"""Readers for the delivered tables.

Each delivered table is a Parquet dataset named after the table inside one folder. Reading
goes through ``spark.read.parquet`` so that Catalyst prunes columns and pushes filters into
the scan; callers select only the columns they need.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "deliveries",
    "dump_rows",
    "dump_activity",
    "list_rows",
    "merge_history",
    "referrals",
    "institutions",
    "code_labels",
    "account_hashes",
    "raw_files",
    "raw_lines",
)


def table_path(base: str, name: str) -> str:
    """Location of a delivered table: ``<base>/<name>.parquet`` (file or folder)."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one delivered table."""
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Lazy handles on the delivered tables of one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
