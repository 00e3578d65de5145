"""Account loading queries: cleaned accounts, parameters, populations, long activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwise.operators import accounts as A
from cardwise.operators import populations as P
from cardwise.plans.inputs import loaded_accounts, parameters, portfolio
from cardwise.sources.catalog import delivery_catalog as _catalog
from cardwise.sources.tables import Tables


def delivery_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Every delivered file classified by institution, kind and month, newest file marked."""
    return _catalog(Tables(spark, base).deliveries)


def clean_accounts(spark: SparkSession, base: str) -> DataFrame:
    """One typed, cleaned, labelled row per line of each institution's current dump."""
    return A.clean_accounts_view(loaded_accounts(spark, base).accounts)


def client_parameters(spark: SparkSession, base: str) -> DataFrame:
    """Effective report parameters of each institution: overrides over defaults."""
    return parameters(spark, base)


def populations(spark: SparkSession, base: str) -> DataFrame:
    """Population sizes and reporting window of each institution."""
    return P.populations(portfolio(spark, base).accounts)


def window_activity_long(spark: SparkSession, base: str) -> DataFrame:
    """Monthly swipes and spend per account and window month of its file."""
    return A.window_activity_long(loaded_accounts(spark, base).accounts)


# Queries of this module, by function name.
QUERIES = (
    "delivery_catalog",
    "clean_accounts",
    "client_parameters",
    "populations",
    "window_activity_long",
)
