"""Column expressions: parsing loosely typed text, date parts, keys and attribute cleaning.

Every function returns a native Spark ``Column`` so it stays inside whole-stage
code generation; none of them is a Python UDF.
"""

from reviewmart.functions.attributes import clean_enum, clean_flag, clean_flag_map, clean_price_range, has_true_entry
from reviewmart.functions.dates import (
    date_key,
    date_key_to_date,
    date_parts,
    parse_day,
    parse_staged_date,
    parse_timestamp,
)
from reviewmart.functions.keys import encode_parts, hash_key
from reviewmart.functions.text import clean_tokens, lenient_cast, parse_int, row_sum, split_tokens

__all__ = [
    "clean_enum",
    "clean_flag",
    "clean_flag_map",
    "clean_price_range",
    "clean_tokens",
    "date_key",
    "date_key_to_date",
    "date_parts",
    "encode_parts",
    "hash_key",
    "has_true_entry",
    "lenient_cast",
    "parse_day",
    "parse_int",
    "parse_staged_date",
    "parse_timestamp",
    "row_sum",
    "split_tokens",
]
