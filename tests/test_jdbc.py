"""Database readers and writers without a database: the id-range predicates split
every possible id into exactly one read, and bad arguments are refused."""

from __future__ import annotations

import random
import string

import pytest

from reviewmart.sources.jdbc import ID_ALPHABET, id_range_predicates, scan_jdbc


def _matches(condition: str, value):
    """Evaluates the simple comparisons the predicates use, in byte order."""
    if value is None:
        return "IS NULL" in condition
    ok_any = False
    for alternative in condition.split(" OR "):
        terms = [t.strip() for t in alternative.split(" AND ")]
        ok = True
        for term in terms:
            if term.endswith("IS NULL"):
                ok = False
                continue
            col, op, literal = term.split(" ", 2)
            literal = literal.strip("'")
            a, b = value.encode(), literal.encode()
            ok &= {"<": a < b, "<=": a <= b, ">": a > b, ">=": a >= b}[op]
        ok_any |= ok
    return ok_any


@pytest.mark.parametrize("parts", [1, 3, 16, 64, 100])
def test_predicates_cover_every_id_once(parts):
    rng = random.Random(parts)
    # Made-up ids: 22 characters of the id alphabet, plus odd values outside it.
    ids = ["".join(rng.choice(ID_ALPHABET) for _ in range(22)) for _ in range(2000)]
    ids += [c * 22 for c in ID_ALPHABET] + ["", " x", "é", "~", None, "z" * 30]
    conditions = id_range_predicates("user_id", parts)
    for value in ids:
        assert sum(_matches(c, value) for c in conditions) == 1, value


def test_partitioned_read_needs_bounds(spark):
    with pytest.raises(ValueError):
        scan_jdbc(spark, "jdbc:none", "t", partition_column="id")


def test_load_refuses_unknown_mode():
    from reviewmart.plans.loads import load_warehouse_jdbc

    with pytest.raises(ValueError):
        load_warehouse_jdbc({}, "jdbc:none", mode="merge")


def test_alphabet_is_in_byte_order():
    assert list(ID_ALPHABET) == sorted(ID_ALPHABET) and len(set(ID_ALPHABET)) == 64
    assert set(string.ascii_letters + string.digits + "-_") == set(ID_ALPHABET)
