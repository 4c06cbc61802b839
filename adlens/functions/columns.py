"""Column expressions shared by the analyses.

All of them are built from Spark's native functions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# A user's events are put in order within one-minute buckets, and consecutive
# buckets are linked through one summary row each.  An ordered window then
# holds one user-minute of events, and a linking window holds at most one row
# per minute of the span, however many events a single cookie has.
ORDER_BUCKET_MICROS = 60 * MICROS_PER_SECOND


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- users -----------------------------------------------------------------

def identified(user: str | Column = "user_id", anonymous: str = "0") -> Column:
    """True for a real cookie: not null and not the unidentified cookie."""
    u = col(user)
    return u.isNotNull() & (u != F.lit(anonymous))


# --- names -----------------------------------------------------------------

def name_tokens(name: str | Column, delimiter: str = "_") -> Column:
    """The name split on a literal delimiter, empty tokens kept."""
    return F.split(col(name), re.escape(delimiter), -1)


def name_token(name: str | Column, offset: int, delimiter: str = "_") -> Column:
    """Zero-based token of a delimited name; null when absent or the name is null."""
    return F.get(name_tokens(name, delimiter), offset)


def token_count(name: str | Column, delimiter: str = "_") -> Column:
    """Number of tokens of a delimited name, 0 for a null name."""
    return F.coalesce(F.array_size(name_tokens(name, delimiter)), F.lit(0))


def starts_with_any(text: str | Column, prefixes: tuple[str, ...]) -> Column:
    """Case-sensitive prefix test; false (not null) for a null text."""
    t = col(text)
    if not prefixes:
        return F.lit(False)
    return F.coalesce(reduce(or_, [t.startswith(p) for p in prefixes]), F.lit(False))


def contains(text: str | Column, marker: str) -> Column:
    """Case-sensitive substring test; null for a null text."""
    return col(text).contains(marker)


def contains_none(text: str | Column, markers: tuple[str, ...]) -> Column:
    """The text is not null and contains none of the markers."""
    t = col(text)
    return reduce(and_, [~t.contains(m) for m in markers], t.isNotNull())


def tier(campaign: str | Column, rules: tuple[tuple[str, str], ...], default: str) -> Column:
    """First rule whose substring occurs in the campaign name; ``default`` otherwise.

    A null name matches no rule.
    """
    c = col(campaign)
    expr = None
    for marker, label in rules:
        cond = F.coalesce(c.contains(marker), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


# --- time ------------------------------------------------------------------

def micros(ts: str | Column) -> Column:
    return F.unix_micros(col(ts))


def whole_seconds(ts: str | Column) -> Column:
    """Seconds since the epoch, the fraction cut off."""
    return F.unix_seconds(col(ts))


def floor_div(numerator: Column, divisor: int) -> Column:
    """Exact floor division of a long column by a positive constant."""
    return ((numerator - F.pmod(numerator, F.lit(divisor))) / F.lit(divisor)).cast("long")


def order_bucket(ts: str | Column) -> Column:
    """The ordering bucket of an instant; buckets sort like the instants in them."""
    return floor_div(micros(ts), ORDER_BUCKET_MICROS)


def whole_days(end: str | Column, start: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, floored, exact to the microsecond."""
    return floor_div(micros(end) - micros(start), MICROS_PER_DAY)


def zone_date(ts: str | Column, offset_hours: int) -> Column:
    """Calendar date of an instant in a fixed-offset zone, independent of the session zone."""
    shifted = micros(ts) + F.lit(offset_hours * 3600 * MICROS_PER_SECOND)
    return F.date_from_unix_date(floor_div(shifted, MICROS_PER_DAY).cast("int"))


# --- dates -----------------------------------------------------------------

def in_dates(date: str | Column, start, end) -> Column:
    """Inclusive reporting-date bounds; either bound may be None."""
    d = col(date)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (d >= F.lit(start))
    if end is not None:
        cond = cond & (d <= F.lit(end))
    return cond
