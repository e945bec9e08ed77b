"""Number rules: lenient parsing of sheet cells, exact decimal rounding and
safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.text import clean_text, col_of

# A signed decimal with an optional exponent: '12', '-0.004', '.5', '1.234560E+03'.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Wide enough for sheet amounts with float noise (16 decimals seen) before rounding.
RAW = "decimal(38,18)"
AMOUNT = "decimal(18,2)"
UNIT_COST = "decimal(18,4)"


def is_number(c: Column | str) -> Column:
    """True when the trimmed cell reads as a number."""
    return F.coalesce(clean_text(c).rlike(NUMBER_PATTERN), F.lit(False))


def parse_amount(c: Column | str) -> Column:
    """Trimmed text read as an exact decimal; anything unreadable is 0.

    '1,200', 'abc', 'NIL', '#VALUE!', blank and NULL all give 0.
    """
    t = clean_text(c)
    parsed = F.when(t.rlike(NUMBER_PATTERN), t.try_cast(RAW))
    return F.coalesce(parsed, F.lit(0).cast(RAW))


def round_half_even(c: Column, places: int, to_type: str) -> Column:
    return F.bround(c, places).cast(to_type)


def row_unit_cost(cost_raw: Column, qty_raw: Column) -> Column:
    """Unrounded cost / unrounded quantity, half-even to 4 places, when the
    quantity is positive; otherwise 0.

    Operands are narrowed first, so that Spark's decimal division keeps enough
    fractional digits: 14 for a quantity of up to 8 decimals, 10 for others.
    """
    short = qty_raw.try_cast("decimal(24,8)")
    ratio = F.try_divide(cost_raw.cast("decimal(32,16)"), short)
    fine = F.try_divide(cost_raw.try_cast("decimal(28,18)"), qty_raw)
    rounded = F.bround(F.when(short == qty_raw, ratio).otherwise(F.coalesce(fine, ratio)), 4)
    fits = F.abs(rounded) < F.lit(10**14)
    return (
        F.when(qty_raw > 0, F.when(fits, rounded))
        .otherwise(F.lit(0))
        .cast(UNIT_COST)
    )


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; NULL when the divisor is NULL or 0."""
    n = col_of(num).cast("double")
    d = col_of(den).cast("double")
    return F.when(d != 0, n / d)


def crore(c: Column | str) -> Column:
    """A rupee amount in crore (10,000,000) as a double."""
    return col_of(c).cast("double") / F.lit(1e7)


def crore_label(c: Column | str) -> Column:
    """'1,234.57 Cr': thousands commas, two decimals rounded half-up."""
    rounded = F.round(col_of(c).cast("decimal(38,10)"), 2)
    return F.concat(F.format_number(rounded, 2), F.lit(" Cr"))
