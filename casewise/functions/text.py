"""Text column expressions for diagnosis and label cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def disease_of(diagnosis) -> Column:
    """Disease name of a diagnosis: the text before the first '|'.

    The whole text when there is no pipe; not trimmed, case kept.  A bare
    '|code' gives the empty string and null stays null.
    """
    return F.substring_index(_col(diagnosis), "|", 1)


def code_of(diagnosis) -> Column:
    """The code after the first '|' up to the next '|' or the end; null without a pipe."""
    d = _col(diagnosis)
    after = F.substring(d, F.instr(d, "|") + F.lit(1), F.lit(1 << 30))
    return F.when(F.instr(d, "|") > 0, F.substring_index(after, "|", 1))


def disease_key(disease) -> Column:
    """Key under which the count table treats spellings as one cell.

    Lower case with trailing spaces (U+0020 only) removed; leading spaces,
    tabs and accents stay significant.
    """
    return F.rtrim(F.lower(_col(disease)))


def strip_whitespace(text) -> Column:
    """Remove leading and trailing whitespace (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def title_case(text) -> Column:
    """First letter upper case and the rest lower case ('JANUARY' -> 'January')."""
    t = _col(text)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))
