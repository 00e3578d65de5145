"""Cleaning and parsing of raw delivered text into typed values.

All functions return Column expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwise import config


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White-space characters removed from both ends of delivered text.
WHITESPACE = " \t\n\r\f\u000b"


def strip(c) -> Column:
    """Remove leading and trailing white space (tabs and newlines too, unlike ``trim``).

    White space sorts before ``!``, so text that neither starts nor ends below it, which is
    most text, is kept without the slow search for characters to remove.
    """
    x = _col(c)
    padded = (x < "!") | (F.substring(x, -1, 1) < "!")
    return F.when(padded, F.btrim(x, F.lit(WHITESPACE))).otherwise(x)


def blank_to_null(c) -> Column:
    """Null for an empty string, the value otherwise."""
    x = _col(c)
    return F.when(x != "", x)


def yes_flag(c) -> Column:
    """True for YES, Y, TRUE or 1 in any case and padding; false for anything else, null too."""
    return F.coalesce(F.upper(strip(c)).isin(*config.TRUE_FLAG_VALUES), F.lit(False))


def status_code(c) -> Column:
    """Trimmed, upper-cased status code; null becomes the empty string."""
    return F.coalesce(F.upper(strip(c)), F.lit(""))


def source_label(c) -> Column:
    """Trimmed acquisition source with its case kept; null or empty becomes ``Blank``."""
    s = strip(c)
    return F.when(s.isNull() | (s == ""), F.lit("Blank")).otherwise(s)


def product_code(c) -> Column:
    """Trimmed product code; null, empty, ``nan``, ``NaN`` and ``None`` become ``Unknown``."""
    s = strip(c)
    return F.when(s.isNull() | s.isin(*config.MISSING_PRODUCT_VALUES), F.lit("Unknown")).otherwise(s)


def branch_code(c) -> Column:
    """Trimmed branch code; null becomes ``Unknown`` (white space alone becomes empty)."""
    return F.coalesce(strip(c), F.lit("Unknown"))


def parse_date(c) -> Column:
    """Date from ``YYYY-MM-DD``, ``MM/DD/YYYY`` or ``YYYY-MM-DD HH:MM:SS``; anything else is null.

    Only the spelling that the separators allow is tried, since a failed try is slow.
    """
    s = strip(c)
    dashes, slashes = config.DATE_PATTERNS
    return (
        F.when(F.contains(s, F.lit("/")), F.try_to_date(s, slashes))
        .when(F.contains(s, F.lit(":")), F.to_date(F.try_to_timestamp(s, F.lit(config.TIMESTAMP_PATTERN))))
        .otherwise(F.try_to_date(s, dashes))
    )


def parse_money(c) -> Column:
    """Decimal(18,2) amount, white space around it ignored; unparseable text or null gives 0."""
    return F.coalesce(_col(c).try_cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))


def parse_count(c) -> Column:
    """Whole count, white space around it ignored; unparseable text or null gives 0."""
    return F.coalesce(_col(c).try_cast("bigint"), F.lit(0).cast("bigint"))


def clean_key(c) -> Column:
    """Account key with every character other than ASCII letters and digits removed.

    Case and leading zeros are kept. Null stays null; callers drop empty results.
    """
    return F.regexp_replace(_col(c), r"[^A-Za-z0-9]", "")


def month_tag_date(c) -> Column:
    """First day of the month of a ``MonYY`` tag such as ``Feb25`` (years 2000 + YY)."""
    s = strip(c)
    names = F.array(*[F.lit(m) for m in config.MONTH_ABBREVIATIONS])
    month = F.array_position(names, F.initcap(F.substring(s, 1, 3)))
    year = F.substring(s, 4, 2).try_cast("int")
    return F.when(
        (month > 0) & year.isNotNull() & (F.length(s) == 5),
        F.make_date(year + F.lit(2000), month.cast("int"), F.lit(1)),
    )


def month_start(c) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def months_until(last, count: int) -> Column:
    """First days of the ``count`` months that end with the month of a date, in order."""
    end = month_start(last)
    return F.sequence(F.add_months(end, 1 - count), end, F.expr("INTERVAL 1 MONTH"))


def year_month_start(c) -> Column:
    """First day of a ``YYYY-MM`` month text; null when it does not parse."""
    return F.try_to_date(F.concat(strip(c), F.lit("-01")), "yyyy-MM-dd")
