"""Deterministic surrogate keys.

A key is the first 16 hexadecimal digits (64 bits) of the MD5 of the natural key, read as
a signed bigint. It depends on the natural key alone, so it is the
same in every run, partitioning and input order, needs no shuffle, and survives
appends. Among a billion keys two collide with a chance of about 3%; builds and loads look
for that (:func:`reviewmart.operators.quality.key_collisions`). The dense keys in
:mod:`reviewmart.operators.keys` cannot collide.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewmart.functions.text import _col


def encode_parts(cols) -> Column:
    """Unambiguous text encoding of several values: each value is written as its
    length, a colon and the value, NULL as ``~``, joined with ``|``."""
    parts = []
    for c in cols:
        s = _col(c).cast("string")
        parts.append(F.coalesce(F.concat(F.length(s).cast("string"), F.lit(":"), s), F.lit("~")))
    return F.concat_ws("|", *parts)


def hash_key(*cols) -> Column:
    """64-bit MD5 key of one string column, or of the encoding of several columns."""
    text = _col(cols[0]) if len(cols) == 1 else encode_parts(cols)
    return F.conv(F.substring(F.md5(text), 1, 16), 16, -10).cast("bigint")
