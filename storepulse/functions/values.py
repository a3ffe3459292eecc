"""Typed values: parsing landed text, normalising labels and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions.text import casefold

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"
EXACT = "decimal(38,8)"

# The three activity types of the store's log, in their canonical spelling.
ACTIVITY_TYPES = ("Browse", "AddToCart", "Purchase")

_TIME_TEXT = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
_NUMBER_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,3})?$"
_INT_TEXT = r"^[+-]?\d{1,10}$"


def parse_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as a zone-less timestamp; NULL unless a real time.

    The exact layout is checked first; the cast to a zone-less timestamp then
    gives NULL for an impossible date (Feb 30) or hour 24, and involves no
    session time zone.
    """
    return F.when(text.rlike(_TIME_TEXT), text.try_cast("timestamp_ntz"))


def is_number(text: Column) -> Column:
    """True for a finite decimal number of any size, false for any other text and NULL."""
    return F.coalesce(text.rlike(_NUMBER_TEXT), F.lit(False))


def parse_money(text: Column) -> Column:
    """A finite decimal number, rounded half up to two places.

    NULL for any other text, and for a number too large for a money column.
    """
    return F.when(text.rlike(_NUMBER_TEXT), text.try_cast(MONEY))


def parse_exact(text: Column) -> Column:
    """A finite decimal number with up to eight places, for sums that are rounded only at their end.

    NULL for any other text, and for numbers of more than 30 digits before the point.
    """
    return F.when(text.rlike(_NUMBER_TEXT), text.try_cast(EXACT))


def parse_int(text: Column) -> Column:
    """A whole number that fits an int, else NULL."""
    fits = text.rlike(_INT_TEXT) & text.cast("long").between(-(2**31), 2**31 - 1)
    return F.when(fits, text.cast("long").cast("int"))


def activity_kind(activity_type: Column) -> Column:
    """Canonical activity type (Browse, AddToCart, Purchase) or NULL.

    The log's types vary in case and surrounding white space; unknown types
    and NULL map to NULL.
    """
    folded = casefold(activity_type)
    # Nearly all rows have the exact spelling, which needs no folding.
    expr = F.when(activity_type.isin(*ACTIVITY_TYPES), activity_type)
    for name in ACTIVITY_TYPES:
        expr = expr.when(folded == name.lower(), F.lit(name))
    return expr


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; 0.0 when the denominator is 0 or NULL."""
    return F.coalesce(ratio(numerator, denominator), F.lit(0.0))


def whole_seconds(start: Column, end: Column) -> Column:
    """(end - start) in whole seconds, truncated toward zero.

    On zone-less timestamps the difference involves no time zone or daylight
    saving shift.
    """
    return F.timestamp_diff("SECOND", start, end)


def money_total(col: Column) -> Column:
    """An exact money sum widened to decimal(38,2)."""
    return col.cast(MONEY_TOTAL)


_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a datetime, with no time-zone conversion."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def ntz_as_instant(ts: Column) -> Column:
    """A zone-less time as the instant with the same UTC wall clock.

    Event-time watermarks need instants; going through epoch microseconds keeps
    the session time zone (and its daylight-saving gaps) out of it.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), ts))


def instant_as_ntz(ts: Column) -> Column:
    """The inverse of ``ntz_as_instant``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))
