"""Cleaning of business attributes, which arrive as Python-literal text.

Flags are ``True``/``False``; enums are quoted, sometimes with a ``u`` prefix;
dicts are Python dict literals whose values are ``True``, ``False`` or ``None``;
the price range is a digit. Everything is done with native string functions
and ``from_json``, never with a Python parser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewmart.functions.text import _col

_QUOTED = r"^u?'(.*)'$"


def clean_flag(c) -> Column:
    """``True`` gives true, ``False`` false, anything else NULL."""
    c = _col(c)
    return F.when(c == "True", F.lit(True)).when(c == "False", F.lit(False)).otherwise(F.lit(None).cast("boolean"))


def clean_enum(c, null_tokens: tuple[str, ...] = ()) -> Column:
    """Removes a ``u'...'`` or ``'...'`` wrapper; ``None`` and the given tokens give NULL."""
    stripped = F.regexp_replace(_col(c), _QUOTED, "$1")
    return F.when(~stripped.isin("None", *null_tokens), stripped)


def clean_flag_map(c) -> Column:
    """A Python dict literal as ``map<string,boolean>``: keys lose any ``u`` prefix and
    quotes, ``True``/``False``/``None`` become true/false/NULL, ``{}`` an empty map;
    ``None`` or NULL give NULL."""
    c = _col(c)
    text = F.regexp_replace(c, r"u?'([^']*)'", '"$1"')
    text = F.regexp_replace(text, r":\s*True\b", ": true")
    text = F.regexp_replace(text, r":\s*False\b", ": false")
    text = F.regexp_replace(text, r":\s*None\b", ": null")
    return F.when(F.trim(c).startswith("{"), F.from_json(text, "map<string,boolean>"))


def clean_price_range(c) -> Column:
    """The integer 1 to 4, else NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[1-4]$"), c.cast("int"))


def has_true_entry(m) -> Column:
    """Whether a flag map holds at least one true value; NULL maps and NULL or false
    entries count as no."""
    return F.coalesce(F.exists(F.map_values(_col(m)), lambda v: F.coalesce(v, F.lit(False))), F.lit(False))
