"""Growth of a measured value over a baseline, and the alert threshold test.

Both are plain column expressions so they stay inside whole-stage codegen.

* ``growth(cur, base)`` is ``1.0`` when the baseline is 0 (whatever the
  current value), otherwise ``(cur - base) / base``; there is no ``abs`` on the
  baseline, so -100 -> -150 is +50%. NULL on either side gives NULL.
* ``reaches(cur, base, t)`` decides the alert in exact decimals, so
  1.00 -> 1.20 reaches 20% although the double ratio is 0.19999999999999996:
  a zero baseline always reaches, a positive one needs ``cur - base >= t*base``,
  a negative one ``cur - base <= t*base``; NULL never reaches.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from growthwatch.schemas import MONEY


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _threshold(t) -> Column:
    if isinstance(t, Column):
        return t
    return F.lit(Decimal(str(t)))


def growth(cur: Column | str, base: Column | str) -> Column:
    cur, base = _col(cur), _col(base)
    return (
        F.when(cur.isNull() | base.isNull(), F.lit(None).cast("double"))
        .when(base == 0, F.lit(1.0))
        .otherwise((cur - base).cast("double") / base.cast("double"))
    )


def reaches(cur: Column | str, base: Column | str, t) -> Column:
    cur, base, t = _col(cur), _col(base), _threshold(t)
    diff = cur - base
    return (
        F.when(cur.isNull() | base.isNull(), F.lit(False))
        .when(base == 0, F.lit(True))
        .when(base > 0, diff >= t * base)
        .otherwise(diff <= t * base)
    )


def percent_text(g: Column | str) -> Column:
    """``g * 100`` with two decimals and a ``%`` sign: 0.28125 -> ``28.12%``.

    ``format_number`` with the pattern ``0.00`` rounds the binary double half
    to even, exactly like Python's ``f"{g * 100:.2f}"``, and writes no
    thousands separator.
    """
    g = _col(g)
    digits = F.call_function("format_number", g * 100, F.lit("0.00"))
    return F.when(g.isNull(), F.lit(None).cast("string")).otherwise(F.concat(digits, F.lit("%")))


def month_start(d: Column | str) -> Column:
    """First day of the calendar month of a date or timestamp column."""
    return F.trunc(_col(d).cast("date"), "month")


def ntz(value: str | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal (the stamps of the history carry no time zone)."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def to_decimal(c: Column | str) -> Column:
    """Back to the money type after a sum (overflow fails under ANSI mode)."""
    return _col(c).cast(MONEY)
