"""Date and time Column helpers.

Text dates arrive in several layouts; every parser here is strict and
returns NULL for text it cannot read instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Day-month-year with an English month abbreviation and a two-digit year
#: of the 2000s, e.g. ``05-Jan-21``.
DAY_MON_YY = "dd-MMM-yy"
#: Day-month-year with numbers, e.g. ``29-05-2022``.
DAY_MONTH_YEAR = "dd-MM-yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str, fmt: str) -> Column:
    """Strictly parse text as a date in ``fmt``; NULL when unreadable."""
    return F.try_to_date(_col(c), fmt)


def parse_day_mon_yy(c: Column | str) -> Column:
    """``dd-MMM-yy`` text (year 20yy) as a date; anything else gives NULL."""
    text = _col(c)
    shaped = text.rlike(r"^[0-9]{2}-[A-Za-z]{3}-[0-9]{2}$")
    return F.when(shaped, F.try_to_date(text, DAY_MON_YY))


def format_date(c: Column | str, fmt: str) -> Column:
    """Render a date as text in ``fmt``."""
    return F.date_format(_col(c), fmt)


def parse_clock_with_ignored_meridiem(c: Column | str) -> Column:
    """Timestamp from ``yyyy-MM-dd HH:mm`` followed by a meaningless AM/PM.

    The clock is already 24-hour, so only the first 16 characters are read.
    """
    return F.try_to_timestamp(F.substring(_col(c), 1, 16), F.lit("yyyy-MM-dd HH:mm"))


def parse_timestamp(c: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Strictly parse text as a timestamp in the session time zone."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))
