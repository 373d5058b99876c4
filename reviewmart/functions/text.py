"""Text helpers: integer parsing, packed-list splitting and null-propagating sums."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?[0-9]+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c, type_: str = "bigint") -> Column:
    """Text with blanks at both ends removed, read as an integer of optional sign and
    digits; anything else (``1.0``, ``None``, empty, out of range) gives NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_INTEGER), t.try_cast(type_))


def lenient_cast(c, type_: str) -> Column:
    """Spark's own cast, returning NULL instead of failing on bad input."""
    return _col(c).try_cast(type_)


def split_tokens(c, sep: str = ",") -> Column:
    """A packed list split at every separator, tokens untrimmed; NULL stays NULL and
    an empty string gives one empty token."""
    return F.split(_col(c), sep)


def clean_tokens(c, sep: str = ",", drop: tuple[str, ...] = ()) -> Column:
    """Tokens of a packed list with blanks at both ends removed, dropping empty tokens
    and the given sentinel words. NULL gives NULL."""
    trimmed = F.transform(split_tokens(c, sep), lambda t: F.trim(t))
    return F.filter(trimmed, lambda t: (t != "") & ~t.isin(*drop) if drop else t != "")


def row_sum(cols) -> Column:
    """Sum of columns within a row; any NULL makes the total NULL."""
    return reduce(add, [_col(c) for c in cols])
