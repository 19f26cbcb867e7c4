"""Scalar column functions: text, time, calendar and numeric transforms.

All return ``Column`` expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_TS = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})$"
ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})$"
MONTH_YEAR = r"^(\d{2})/(\d{4})$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Empty or white-space-only text becomes null; other text is kept as is."""
    c = col_of(c)
    return F.when(c.rlike(r"^\s*$"), F.lit(None)).otherwise(c)


def is_blank(c) -> Column:
    c = col_of(c)
    return c.isNull() | c.rlike(r"^\s*$")


def prefix_before(c, sep: str = "#") -> Column:
    """Text before the first ``sep``, trimmed; the whole trimmed text when absent."""
    return F.trim(F.substring_index(col_of(c), sep, 1))


def _part(c: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(c, pattern, i).cast("int")


def parse_iso_timestamp(c) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` as a naive timestamp; invalid calendar values give null.

    The shape is checked with one regular expression; the cast, which knows no time zone,
    then rejects impossible dates and times (such as February 30 or hour 24).
    """
    c = col_of(c)
    return F.when(c.rlike(ISO_TS), c.try_cast("timestamp_ntz"))


def parse_iso_date(c) -> Column:
    """``yyyy-MM-dd`` as a date; invalid calendar values give null."""
    c = col_of(c)
    ok = c.rlike(ISO_DATE)
    return F.when(ok, F.try_to_date(c, "yyyy-MM-dd"))


def parse_month_year(c) -> Column:
    """``MM/yyyy`` as the first day of that month; month outside 01-12 gives null."""
    c = col_of(c)
    month = _part(c, MONTH_YEAR, 1)
    ok = c.rlike(MONTH_YEAR) & month.between(1, 12)
    return F.when(ok, F.try_to_date(F.concat(F.regexp_extract(c, MONTH_YEAR, 2), F.lit("-"),
                                             F.regexp_extract(c, MONTH_YEAR, 1), F.lit("-01")),
                                    "yyyy-MM-dd"))


def elapsed_days(start, end) -> Column:
    """Floor of the elapsed days from ``start`` to ``end`` (dates count from midnight)."""
    micros = F.timestamp_diff("MICROSECOND", col_of(start).cast("timestamp_ntz"),
                              col_of(end).cast("timestamp_ntz"))
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")


def season(date_col) -> Column:
    """Meteorological season from the month: Spring Mar-May, Summer Jun-Aug, Fall Sep-Nov, Winter Dec-Feb."""
    m = F.month(col_of(date_col))
    return (F.when(m.isNull(), F.lit(None).cast("string"))
            .when(m.between(3, 5), "Spring").when(m.between(6, 8), "Summer")
            .when(m.between(9, 11), "Fall").otherwise("Winter"))


def decade(year) -> Column:
    """Decade label; 1910-1959 share one bin, later years get 'YYYYs', earlier null."""
    y = col_of(year)
    return (F.when(y.isNull() | (y < 1910), F.lit(None).cast("string"))
            .when(y <= 1959, F.lit("1910-1959"))
            .otherwise(F.concat((F.floor(y / 10) * 10).cast("int").cast("string"), F.lit("s"))))


def expit(x) -> Column:
    return 1.0 / (1.0 + F.exp(-col_of(x)))


def safe_log(x, floor: float | None = None) -> Column:
    """Natural log; non-positive input gives null, or ``floor`` when given."""
    x = col_of(x)
    out = F.when(x > 0, F.log(x))
    return out if floor is None else F.coalesce(out, F.lit(floor))


def ascii_tokens(text) -> Column:
    """Lower-cased runs of ASCII letters, in text order."""
    return F.filter(F.split(F.lower(F.regexp_replace(col_of(text), "[^A-Za-z]", " ")), " "),
                    lambda t: t != "")


def word_count(text) -> Column:
    """Number of maximal runs of non-white-space characters (Unicode white space)."""
    return F.regexp_count(col_of(text), F.lit(r"(?U)\S+"))
