"""Scalar column functions (all built-in Spark expressions, no Python UDFs).

Each function takes and returns ``Column`` objects so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transaction types that recur on a schedule.
RECURRING_TYPES = ["Bill Payment", "Subscription", "EMI"]


def date_key(d: Column) -> Column:
    """``yyyyMMdd`` text key of a date."""
    return F.date_format(d, "yyyyMMdd")


def day_name(d: Column) -> Column:
    """Full English day name (``Monday`` ... ``Sunday``)."""
    return F.date_format(d, "EEEE")


def month_name(d: Column) -> Column:
    """Full English month name (``January`` ... ``December``)."""
    return F.date_format(d, "MMMM")


def weekday_number(d: Column) -> Column:
    """ISO weekday: 1 = Monday ... 7 = Sunday."""
    return (F.weekday(d) + 1).cast("int")


def weekend_flag(d: Column) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return F.weekday(d).isin(5, 6).cast("int")


def night_flag(hour: Column) -> Column:
    """1 for hours before 6 or from 22 on, else 0 (null stays null)."""
    return ((hour < 6) | (hour >= 22)).cast("int")


def amount_ratio(amount: Column, avg_value: Column) -> Column:
    """Amount against the sender's average value (null when undefined)."""
    return F.try_divide(amount, avg_value + F.lit(1.0))


def amount_deviation(amount: Column, avg_value: Column, cap: float = 10.0) -> Column:
    """|amount - avg| / (avg + 1), capped; null when an input is null or the denominator is 0."""
    raw = F.try_divide(F.abs(amount - avg_value), avg_value + F.lit(1.0))
    return F.when(raw > cap, F.lit(cap)).otherwise(raw)


def recurring_flag(txn_type: Column) -> Column:
    """1 for scheduled payment types; a null type gives 0."""
    return F.coalesce(txn_type.isin(*RECURRING_TYPES), F.lit(False)).cast("int")


def frequency_score(monthly_count: Column, per_month_full: float = 50.0) -> Column:
    """Monthly payment count / 50, capped at 1; null stays null."""
    score = monthly_count.cast("double") / F.lit(per_month_full)
    return F.when(score > 1.0, F.lit(1.0)).otherwise(score)


def pct(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator as a double; null when the denominator is 0."""
    return F.try_divide(F.lit(100.0) * numerator.cast("double"), denominator.cast("double"))


def round_half_up(x: Column, digits: int) -> Column:
    """Round halves away from zero (SQL ``ROUND``)."""
    return F.round(x.cast("double"), digits)


def round_half_even(x: Column, digits: int) -> Column:
    """Scale, round half to even and scale back (the NumPy convention)."""
    scale = float(10 ** digits)
    return F.rint(x.cast("double") * F.lit(scale)) / F.lit(scale)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a zone-less timestamp, read as written.

    Built from its parts, as a cast would shift times around the session zone's clock changes.
    """
    seconds = F.unix_date(ts.cast("date")).cast("long") * 86_400 + F.hour(ts) * 3_600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")
