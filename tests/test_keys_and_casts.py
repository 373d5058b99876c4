"""Dense keys and lenient casts against hand-worked results; all values are made up."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from reviewmart.functions.keys import hash_key
from reviewmart.functions.text import lenient_cast
from reviewmart.operators.keys import dense_keys
from reviewmart.plans import loads


def test_dense_keys_hold_when_the_input_changes_between_reads(spark):
    """Rows drawn anew on each read stand for a range's bounds being sampled anew."""
    ids = spark.range(5000).select(F.concat(F.lit("b"), F.uuid()).alias("business_id"))
    keys = [r.key for r in dense_keys(ids, "business_id", "key", 7).orderBy("business_id").collect()]
    assert keys == list(range(1, 5001))


def test_lenient_cast(spark):
    texts = ["12", " 7 ", "-3", "4.0", "", "x1", None, "99999999999"]
    rows = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "n int, t string")
    found = [r[0] for r in rows.orderBy("n").select(lenient_cast("t", "int")).collect()]
    assert found == [12, 7, -3, None, None, None, None, None]


def test_hashed_keys_use_all_bits(spark):
    ids = [f"id{n}" for n in range(200)]
    found = [r[0] for r in spark.createDataFrame([(i,) for i in ids], "id string").select(hash_key("id")).collect()]
    assert found == [int.from_bytes(hashlib.md5(i.encode()).digest()[:8], "big", signed=True) for i in ids]


def test_loads_report_colliding_keys(spark, tmp_path):
    """Two made-up members share key 7; a repeated row and a NULL key are no collision."""
    users = spark.createDataFrame([(7, "a"), (7, "a"), (8, "b"), (None, "c"), (None, "d")], "user_key long, user_id string")
    assert loads.load_warehouse(spark, {"dim_user": users}, str(tmp_path)).collect()[0].row_count == 5
    more = spark.createDataFrame([(7, "e")], "user_key long, user_id string")
    with pytest.raises(loads.KeyCollisionError, match="dim_user 7"):
        loads.load_warehouse(spark, {"dim_user": more}, str(tmp_path), mode="append")
