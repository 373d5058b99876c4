"""Date and time parsing for text timestamps written ``yyyy-MM-dd HH:mm:ss`` with no zone.

All parsers return NULL on bad input instead of failing, whatever the session's
ANSI setting, because they use the ``try_`` family of Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewmart.functions.text import _col

_DATE_WITH_OPTIONAL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$"
_BARE_YEAR = r"^[0-9]{4}$"
_FULL_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_day(c) -> Column:
    """Day of a timestamp text: leading blanks dropped, the first 10 characters read as
    ``yyyy-MM-dd`` when they form a real calendar date, else NULL."""
    return F.try_to_date(F.substring(F.ltrim(_col(c)), 1, 10), "yyyy-MM-dd")


def parse_staged_date(c, bare_year: bool = False) -> Column:
    """Strict date typing used by staging: the whole trimmed text must be ``yyyy-MM-dd``,
    optionally followed by a blank or ``T`` and a time. With ``bare_year`` a lone
    four-digit year gives 1 January of that year. Anything else gives NULL."""
    t = F.trim(_col(c))
    parsed = F.when(t.rlike(_DATE_WITH_OPTIONAL_TIME), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))
    if bare_year:
        parsed = parsed.when(t.rlike(_BARE_YEAR), F.try_to_date(F.concat(t, F.lit("-01-01")), "yyyy-MM-dd"))
    return parsed


def parse_timestamp(c) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` text, blanks at both ends removed, as a zone-less
    ``timestamp_ntz``; anything else, including impossible dates or times, gives NULL."""
    t = F.trim(_col(c))

    def part(pos, length):
        return F.substring(t, pos, length).cast("int")

    return F.when(
        t.rlike(_FULL_TIMESTAMP),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)),
    )


def date_key(d) -> Column:
    """Calendar key ``year*10000 + month*100 + day`` as an int; NULL for a NULL date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_key_to_date(k) -> Column:
    """Inverse of :func:`date_key`."""
    k = _col(k)
    return F.make_date(F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"), (k % 100).cast("int"))


def date_parts(d) -> dict[str, Column]:
    """Calendar year, month and day, plus ISO-8601 week number and week-numbering year."""
    d = _col(d)
    # The ISO week-numbering year is the calendar year of the week's Thursday.
    thursday = F.date_add(d, 4 - F.dayofweek(F.date_add(d, -1)))
    return {
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
        "day": F.dayofmonth(d).cast("int"),
        "week": F.weekofyear(d).cast("int"),
        "iso_year": F.year(thursday).cast("int"),
    }
