"""Column expressions shared by the operators and reports.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as decimal so that totals are exact to the cent.
MONEY = "decimal(18,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_coupon_line(coupon_disc: str | Column = "coupon_disc") -> Column:
    """True when the line used a coupon: a discount that is not null, not NaN
    and not zero (``-0.0`` is zero); either sign counts.  Never null."""
    c = col(coupon_disc)
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & (c != F.lit(0.0)), F.lit(False))


def cents(c: str | Column) -> Column:
    """A double money value as an exact decimal; NaN becomes null."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c).cast(MONEY)


def money_sum(c: str | Column) -> Column:
    """Sum of a money column, exact to the cent, nulls (and NaN) ignored."""
    return F.sum(cents(c)).cast(MONEY)


def abs_money_sum(c: str | Column) -> Column:
    """Sum of the absolute value of a discount column, exact to the cent."""
    return F.sum(F.abs(cents(c))).cast(MONEY)


def zero_money(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast(MONEY))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, null when the divisor is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def normalise_label(c: str | Column) -> Column:
    """Normal form of a free-text label: every Unicode white space is a space,
    runs collapse to one, outer spaces go, letters are lower-cased; an empty
    result is null."""
    c = col(c)
    spaced = F.regexp_replace(c, r"\p{IsWhite_Space}+", " ")
    trimmed = F.lower(F.trim(spaced))
    return F.when(trimmed == F.lit(""), F.lit(None).cast("string")).otherwise(trimmed)


# Characters with the Unicode White_Space property, as a regular-expression
# class for engines without that property name.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def normalise_label_sql(column: str) -> str:
    """SQL (DuckDB dialect) of :func:`normalise_label` for check queries."""
    return f"nullif(lower(trim(regexp_replace({column}, '{WHITE_SPACE_CLASS}+', ' ', 'g'))), '')"


def week_of_day(day: str | Column = "day") -> Column:
    """Week number of a history day: ``(day - 1) / 7 + 1`` rounded down."""
    d = col(day)
    return (F.floor((d - F.lit(1)) / F.lit(7)) + F.lit(1)).cast("int")


def interval_low(start: str | Column = "start_day", end: str | Column = "end_day") -> Column:
    """Smaller bound of a campaign interval (a reversed interval counts too)."""
    return F.least(col(start), col(end))


def interval_high(start: str | Column = "start_day", end: str | Column = "end_day") -> Column:
    return F.greatest(col(start), col(end))
