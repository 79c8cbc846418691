"""Calendar column expressions: month names, seasons, cyclical position, labels."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first; month number n is MONTH_NAMES[n - 1].
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_name(month_num) -> Column:
    """Full English month name of a month number 1-12, else null."""
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    m = _col(month_num)
    return F.when(m.between(1, 12), F.element_at(names, m.cast("int")))


def month_number(name) -> Column:
    """Month number of a full English month name in any case, else null.

    Abbreviations do not match.  Surrounding whitespace is ignored.
    """
    lookup = F.create_map(*[x for i, m in enumerate(MONTH_NAMES) for x in (F.lit(m.lower()), F.lit(i + 1))])
    key = F.lower(F.regexp_replace(_col(name), r"^\s+|\s+$", ""))
    return F.try_element_at(lookup, key)


def two_seasons(month_num) -> Column:
    """Weather written with stored counts: Rainy for months 6-11, else Sunny."""
    m = _col(month_num)
    return F.when(m.between(6, 11), F.lit("Rainy")).otherwise(F.lit("Sunny"))


def three_seasons(month_num) -> Column:
    """Weather inferred for future months and loose exports.

    Hot for months 3-5, Rainy for 6-11, else Cold.
    """
    m = _col(month_num)
    return (F.when(m.between(3, 5), F.lit("Hot"))
            .when(m.between(6, 11), F.lit("Rainy"))
            .otherwise(F.lit("Cold")))


def month_angle(month_num) -> Column:
    return F.lit(2.0 * math.pi / 12.0) * (_col(month_num).cast("double") - F.lit(1.0))


def month_sin(month_num) -> Column:
    """sin(2*pi*(month-1)/12): calendar position on the unit circle."""
    return F.sin(month_angle(month_num))


def month_cos(month_num) -> Column:
    """cos(2*pi*(month-1)/12)."""
    return F.cos(month_angle(month_num))


def period_label(year, month_num) -> Column:
    """'YYYY-MM' with the month zero-padded."""
    return F.format_string("%04d-%02d", _col(year), _col(month_num))


def period_index(year, month_num) -> Column:
    """Months since year 0: consecutive months differ by one."""
    return _col(year).cast("int") * F.lit(12) + _col(month_num).cast("int") - F.lit(1)


def add_calendar_parts(df, ts: str, date_col: str = "visit_date"):
    """Add the date, year, month number and English month name of ``ts``.

    ``ts`` is a time without zone, so no zone shift is applied.
    """
    return df.withColumns({
        date_col: F.to_date(F.col(ts)),
        "year": F.year(F.col(ts)),
        "month_num": F.month(F.col(ts)),
        "month": month_name(F.month(F.col(ts))),
    })


def utc_time(instant) -> Column:
    """The UTC wall-clock time of a time with zone, whatever the session's zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(instant).cast("timestamp_ntz"))
