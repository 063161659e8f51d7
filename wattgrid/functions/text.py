"""Text cleaning and date parsing helpers (built-in expressions only)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def xml_unescape(c) -> Column:
    """Replace the five predefined XML entities; ``&amp;`` last so it is undone only once."""
    out = _col(c)
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")):
        out = F.replace(out, F.lit(ent), F.lit(ch))
    return out


def parse_day_mon_year(c) -> Column:
    """A date from dd-MMM-yyyy text with an English month in any letter case; else NULL."""
    t = F.trim(_col(c))
    m = F.regexp_extract(t, r"^(\d{1,2})-([A-Za-z]{3})-(\d{4})$", 2)
    fixed = F.concat(F.regexp_extract(t, r"^(\d{1,2})-", 1), F.lit("-"), F.initcap(F.lower(m)), F.lit("-"),
                     F.regexp_extract(t, r"-(\d{4})$", 1))
    return F.when(t.rlike(r"^\d{1,2}-[A-Za-z]{3}-\d{4}$"), F.try_to_date(fixed, "d-MMM-yyyy"))


def parse_int(c) -> Column:
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("int"))


def clean_cell(c) -> Column:
    """Trim; a whole-cell '-' or an empty cell becomes NULL."""
    t = F.trim(_col(c))
    return F.when((t == "-") | (t == ""), None).otherwise(t)
