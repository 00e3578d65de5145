"""Ordered bins: balance tiers, account-age ranges and days-to-first-use buckets.

Tiers and ranges are right-closed (1000 is in ``$0-$1K``); Spark's ``Bucketizer`` is
left-closed and does not fit, so these are ``when`` chains.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwise import config


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _right_closed(x: Column, edges, labels) -> Column:
    expr = None
    for edge, label in zip(edges, labels):
        cond = x <= F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(x.isNotNull(), F.lit(labels[len(edges)]))


def balance_tier(c) -> Column:
    """Balance tier label of a balance; null balance gives null."""
    return _right_closed(_col(c), config.BALANCE_TIER_EDGES, config.BALANCE_TIER_LABELS)


def balance_tier_order(c) -> Column:
    """Position (0-based) of a balance tier label, for ordering."""
    names = F.array(*[F.lit(x) for x in config.BALANCE_TIER_LABELS])
    return F.array_position(names, _col(c)) - 1


def age_range(days) -> Column:
    """Age range label of an age in days; negative or null ages give null."""
    d = _col(days)
    return F.when(d >= 0, _right_closed(d, config.AGE_RANGE_EDGES, config.AGE_RANGE_LABELS))


def first_use_bucket(days) -> Column:
    """Days-to-first-use bucket of a non-negative day count; null gives null."""
    return _right_closed(_col(days), config.FIRST_USE_EDGES, config.FIRST_USE_LABELS)


def label_order(c, labels) -> Column:
    """Position (0-based) of a label in a fixed vocabulary; unknown labels sort last."""
    names = F.array(*[F.lit(x) for x in labels])
    pos = F.array_position(names, _col(c))
    return F.when(pos > 0, pos - 1).otherwise(F.lit(len(labels)))
