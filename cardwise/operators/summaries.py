"""Reusable report shapes: grouped summaries with Total rows, crosstabs and KPI tables.

All shapes are computed per institution (``client_id`` leads every grouping). The inputs
are account rows; the first aggregation reduces them to one row per group, and everything
after it (shares, Total rows, unpivots) works on those few aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwise.functions.numeric import pct, round_money

CLIENT = "client_id"
TOTAL = "Total"


def share(col: str, keys: Sequence[str] = (CLIENT,)) -> Column:
    """Percentage of a group value in the sum over the institution's groups (aggregated rows)."""
    return pct(F.col(col), F.sum(col).over(Window.partitionBy(*keys)))


def total_rule(name: str) -> str:
    """Default Total-row rule of a report column: ``pct`` gives 100, ``mean`` averages the
    group rows, ``sum`` adds them up.
    """
    low = name.lower()
    if "pct" in low or low == "penetration":
        return "pct"
    if low.startswith("avg") or "mean" in low or low.startswith("ratio"):
        return "mean"
    return "sum"


def with_total_row(
    df: DataFrame,
    label_col: str,
    keys: Sequence[str] = (CLIENT,),
    rules: dict[str, str] | None = None,
    label: str = TOTAL,
) -> DataFrame:
    """Append one ``Total`` row per institution (and any other leading key).

    Percentage columns give 100, average columns the mean of the group rows (2 dp), other
    columns the sum. ``rules`` overrides the rule of named columns. No Total row is added for
    an institution without group rows.
    """
    rules = rules or {}
    measures = [c for c in df.columns if c not in keys and c != label_col]
    aggs = []
    for c in measures:
        rule = rules.get(c, total_rule(c))
        dtype = df.schema[c].dataType.simpleString()
        if rule == "pct":
            aggs.append(F.lit(100.0).cast(dtype).alias(c))
        elif rule == "mean":
            aggs.append(round_money(F.avg(c)).cast(dtype).alias(c))
        elif rule == "none":
            aggs.append(F.lit(None).cast(dtype).alias(c))
        else:
            aggs.append(F.sum(c).cast(dtype).alias(c))
    totals = df.groupBy(*keys).agg(*aggs).withColumn(label_col, F.lit(label))
    return df.unionByName(totals.select(*df.columns))


def count_share_summary(
    rows: DataFrame, key: Column | str, key_name: str, count_name: str = "count", pct_name: str = "pct",
    total: bool = True,
) -> DataFrame:
    """Count per group and its percentage of the institution's rows, optionally with Total."""
    k = F.col(key) if isinstance(key, str) else key
    g = rows.groupBy(CLIENT, k.alias(key_name)).agg(F.count(F.lit(1)).cast("bigint").alias(count_name))
    g = g.withColumn(pct_name, share(count_name))
    return with_total_row(g, key_name) if total else g


def crosstab_long(rows: DataFrame, row_key: str, col_key: str) -> DataFrame:
    """Long crosstab per institution: every present row value by every present column value,
    zero-filled, plus ``Total`` rows and columns.

    The zero-filled grid is formed from the distinct values of the institution only (two
    small category lists), then ``cube`` adds the margins.
    """
    counts = rows.groupBy(CLIENT, row_key, col_key).agg(F.count(F.lit(1)).alias("n"))
    rvals = counts.select(CLIENT, row_key).distinct()
    cvals = counts.select(CLIENT, col_key).distinct()
    grid = rvals.join(cvals, CLIENT).join(counts, [CLIENT, row_key, col_key], "left").fillna(0, ["n"])
    cubed = grid.cube(CLIENT, row_key, col_key).agg(
        F.sum("n").cast("bigint").alias("count"),
        F.grouping(CLIENT).alias("g_c"),
        F.grouping(row_key).alias("g_r"),
        F.grouping(col_key).alias("g_k"),
    )
    return cubed.filter(F.col("g_c") == 0).select(
        CLIENT,
        F.when(F.col("g_r") == 1, F.lit(TOTAL)).otherwise(F.col(row_key)).alias(row_key),
        F.when(F.col("g_k") == 1, F.lit(TOTAL)).otherwise(F.col(col_key)).alias(col_key),
        "count",
    )


def metric_table(df: DataFrame, metrics: Sequence[tuple[str, Column]], keys: Sequence[str] = (CLIENT,),
                 value_name: str = "value") -> DataFrame:
    """Unpivot named per-institution figures into ``keys..., metric, value`` rows (doubles)."""
    wide = df.select(*keys, *[c.cast("double").alias(f"m{i}") for i, (_, c) in enumerate(metrics)])
    stack = ", ".join(f"'{name}', m{i}" for i, (name, _) in enumerate(metrics))
    return wide.select(*keys, F.expr(f"stack({len(metrics)}, {stack}) as (metric, {value_name})"))


def side_by_side(df: DataFrame, metrics: Sequence[str], sides: Sequence[str], keys: Sequence[str] = (CLIENT,)) -> DataFrame:
    """Per metric, the values of several sides as columns: ``keys..., metric, side1, side2``.

    ``df`` holds columns named ``<side>__<metric>``.
    """
    parts = []
    for i, m in enumerate(metrics):
        vals = ", ".join(f"CAST(`{s}__{m}` AS DOUBLE)" for s in sides)
        parts.append(f"'{m}', {vals}")
    cols = ", ".join(["metric", *sides])
    expr = f"stack({len(metrics)}, {', '.join(parts)}) as ({cols})"
    return df.select(*keys, F.expr(expr))
