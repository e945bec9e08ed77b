"""Text rules shared by every layout and lookup.

All of them are native Column expressions, so they stay inside whole-stage
codegen; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, as a Java regex character class body.
# Plain trim() only removes ASCII spaces, which leaves tabs and no-break spaces.
WHITE_SPACE = (
    r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
_SPACE_RUN = f"[{WHITE_SPACE}]+"

# The same characters as a literal string for btrim, which strips them from
# both ends without running a regex.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\f\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Whole-cell placeholders that stand for a missing value in the supplemental
# store list: #N/A, N/A, n/a, NA, nan, NaN, NULL, null, None (empty is handled
# by clean_text).
MISSING_TOKENS = ["#N/A", "N/A", "n/a", "NA", "nan", "NaN", "NULL", "null", "None"]


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim all Unicode white space; text that is empty afterwards is NULL."""
    return F.nullif(F.btrim(col_of(c), F.lit(WHITE_SPACE_CHARS)), F.lit(""))


def upper_text(c: Column | str) -> Column:
    """clean_text, then Unicode upper case."""
    return F.upper(clean_text(c))


def collapse_spaces(c: Column | str) -> Column:
    """Upper-cased name with inner white-space runs collapsed to one space."""
    return F.regexp_replace(upper_text(c), _SPACE_RUN, " ")


def drop_every_dot_zero(c: Column | str) -> Column:
    """Remove every '.0' substring, so '105.0' gives '105' and '10.05' gives '105'."""
    return F.replace(col_of(c), F.lit(".0"), F.lit(""))


def drop_trailing_dot_zero(c: Column | str) -> Column:
    """Remove one trailing '.0' ('560001.0' gives '560001')."""
    return F.regexp_replace(col_of(c), r"\.0$", "")


def null_tokens(c: Column | str, tokens: list[str] | None = None) -> Column:
    """clean_text, with whole-value missing tokens turned into NULL."""
    t = clean_text(c)
    return F.when(~t.isin(tokens or MISSING_TOKENS), t)


def fill_default(c: Column, default: str) -> Column:
    return F.coalesce(c, F.lit(default))


def store_code_key(c: Column | str) -> Column:
    """Join key for branch codes: '0006000', '6000', '6000.0' and 'AREA1:06000'
    all give '6000'; '000' gives '0'."""
    t = clean_text(F.substring_index(col_of(c), ":", -1))
    t = drop_trailing_dot_zero(t)
    stripped = F.regexp_replace(t, "^0+", "")
    return F.when(t.isNull(), None).when(stripped == "", "0").otherwise(stripped)
