"""Month labels and month arithmetic.

Snapshots are monthly, keyed by the first day of the month. Period measures
work on a month index (year * 12 + month - 1) so that 'the month before' is a
plain integer step, across year boundaries and gaps alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.text import clean_text, col_of

# English month names in calendar order; the three-letter form is the prefix.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

_FULL = "|".join(MONTH_NAMES)
_SHORT = "|".join(m[:3] for m in MONTH_NAMES)
# A full or three-letter month name, one space, a four-digit year.
MONTH_LABEL_PATTERN = f"^({_FULL}|{_SHORT}) [0-9]{{4}}$"


def _month_number(word: Column) -> Column:
    expr = F.lit(None).cast("int")
    for i, name in enumerate(MONTH_NAMES, start=1):
        expr = F.when(word.isin(name, name[:3]), F.lit(i)).otherwise(expr)
    return expr


def is_month_label(label: Column | str) -> Column:
    return F.coalesce(col_of(label).rlike(MONTH_LABEL_PATTERN), F.lit(False))


def month_start(label: Column | str) -> Column:
    """'June 2026' or 'Jun 2026' -> DATE 2026-06-01; NULL when unreadable."""
    t = clean_text(label)
    word = F.substring_index(t, " ", 1)
    year = F.substring_index(t, " ", -1).try_cast("int")
    num = _month_number(word)
    ok = t.rlike(MONTH_LABEL_PATTERN)
    return F.when(ok, F.make_date(year, num, F.lit(1)))


def full_month_label(label: Column | str) -> Column:
    """Normalise a manifest month label to 'June 2026'."""
    return F.date_format(month_start(label), "MMMM yyyy")


def month_index(d: Column | str) -> Column:
    c = col_of(d)
    return F.year(c) * 12 + F.month(c) - 1


def index_to_date(idx: Column) -> Column:
    return F.make_date((idx / 12).cast("int"), (idx % 12 + 1).cast("int"), F.lit(1))
