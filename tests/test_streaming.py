"""Streams consume landed files in several micro-batches, survive a stop and restart
from their checkpoint, and end with exactly the batch result."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reviewmart import jobs
from reviewmart.schemas import CHECKIN_SCHEMA, REVIEW_SCHEMA
from reviewmart.sources.files import read_source
from reviewmart.streaming import (
    business_running_rating,
    checkin_daily_counts,
    daily_review_counts,
    late_review_report,
    review_ingest,
)
from tests.compare import spark_rows
from tests.conftest import data_dir

PARTS = 4


def land(spark, df, folder, parts, first=0, last=None):
    """Writes the table's lines in arrival order as one file per part, oldest first."""
    ordered = df.withColumn("_pos", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_part", F.ntile(parts).over(_order()))
    for part in range(first + 1, (last or parts) + 1):
        chunk = ordered.where(F.col("_part") == part).orderBy("_pos").drop("_pos", "_part")
        chunk.coalesce(1).write.mode("append").parquet(folder)


def _order():
    from pyspark.sql.window import Window

    return Window.orderBy("_pos")


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="reviewmart-stream-")


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


def test_review_ingest_resumes_without_duplicates(spark, work, odd):
    reviews = read_source(spark, odd, "reviews")
    landing, target, ckpt = (os.path.join(work, d) for d in ("landing", "target", "ckpt"))
    land(spark, reviews, landing, PARTS, 0, 2)
    review_ingest(spark, landing, target, ckpt)
    land(spark, reviews, landing, PARTS, 2, PARTS)
    review_ingest(spark, landing, target, ckpt)
    out = review_ingest(spark, landing, target, ckpt)  # nothing new: no change
    assert out.count() == out.select("review_id").distinct().count()
    assert spark_rows(out) == spark_rows(jobs.stage_reviews(spark, odd))


def test_daily_review_counts_resume(spark, work, odd):
    reviews = read_source(spark, odd, "reviews")
    landing, target, ckpt = (os.path.join(work, d) for d in ("landing", "target", "ckpt"))
    land(spark, reviews, landing, PARTS, 0, 1)
    daily_review_counts(spark, landing, target, ckpt)
    land(spark, reviews, landing, PARTS, 1, PARTS)
    out = daily_review_counts(spark, landing, target, ckpt)
    staged = jobs.stage_reviews(spark, odd).where(F.col("date").isNotNull())
    expected = staged.groupBy(F.col("date").alias("review_date")).agg(
        F.count(F.lit(1)).alias("review_count"), F.coalesce(F.sum("stars"), F.lit(0.0)).alias("stars_sum")
    )
    assert spark_rows(out) == spark_rows(expected)


def test_checkin_daily_counts_match_fact(spark, work, odd):
    checkins = spark.read.schema(CHECKIN_SCHEMA).parquet(os.path.join(odd, "checkins.parquet"))
    landing, target, ckpt = (os.path.join(work, d) for d in ("landing", "target", "ckpt"))
    land(spark, checkins, landing, 3)
    out = checkin_daily_counts(spark, landing, read_source(spark, odd, "businesses"), target, ckpt)
    fact = jobs.fact_checkin(spark, odd).select("business_id", "date_key", "visit_count")
    assert spark_rows(out) == spark_rows(fact)


def test_business_running_rating_matches_batch(spark, work, odd):
    reviews = spark.read.schema(REVIEW_SCHEMA).parquet(os.path.join(odd, "reviews.parquet"))
    landing, target, ckpt = (os.path.join(work, d) for d in ("landing", "target", "ckpt"))
    land(spark, reviews, landing, PARTS)
    out = business_running_rating(
        spark, landing, read_source(spark, odd, "businesses"), read_source(spark, odd, "users"), target, ckpt
    )
    fr = jobs.fact_review(spark, odd).where(F.col("stars").isNotNull())
    expected = fr.groupBy("business_id").agg(F.count(F.lit(1)).alias("review_count"), F.avg("stars").alias("avg_stars"))
    assert spark_rows(out) == spark_rows(expected)


def test_late_review_report_matches_brute_force(spark, work, odd):
    reviews = read_source(spark, odd, "reviews")
    landing, target, ckpt = (os.path.join(work, d) for d in ("landing", "target", "ckpt"))
    land(spark, reviews, landing, PARTS)
    out = late_review_report(spark, landing, target, ckpt, delay_days=30).toPandas()

    # Brute force: lines in arrival order; a review (first arrival only) is late when
    # its time is more than 30 days before the newest time of all earlier lines.
    pdf = reviews.withColumn("_pos", F.monotonically_increasing_id()).toPandas().sort_values("_pos")
    pdf["t"] = pd.to_datetime(pdf["date"].str.strip(), format="%Y-%m-%d %H:%M:%S", errors="coerce")
    newest_before = pdf["t"].cummax().ffill().shift(1)
    pdf["late"] = pdf["t"] < newest_before - pd.Timedelta(days=30)
    first = pdf.drop_duplicates("review_id")
    expected = set(first[first["late"] & first["t"].notna()]["review_id"])
    assert set(out["review_id"]) == expected
    assert len(expected) > 0
    assert (out["days_behind"] > 30).all()


def test_a_redelivered_review_is_not_late(spark, work):
    # Made-up reviews: "a" is on time and comes again after newer ones, in the same run
    # and in a later one; "b" is late when it first arrives.
    landing, target, ckpt = (os.path.join(work, d) for d in ("landing", "target", "ckpt"))

    def deliver(*lines):
        rows = [{"review_id": i, "date": f"{day} 10:00:00"} for i, day in lines]
        spark.createDataFrame(rows, REVIEW_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        return late_review_report(spark, landing, target, ckpt).select("review_id", "days_behind").collect()

    old, new = "2020-01-01", "2020-06-01"
    assert deliver(("a", old), ("n", new), ("a", old), ("b", old)) == [("b", 152)]
    assert deliver(("a", old), ("b", old), ("m", new)) == [("b", 152)]
    assert sorted(deliver(("c", old))) == [("b", 152), ("c", 152)]


def test_named_stream_jobs_go_on_from_their_folder(spark, work, odd):
    first = spark_rows(jobs.stream_review_ingest(spark, odd, work))
    assert spark_rows(jobs.stream_review_ingest(spark, odd, work)) == first == spark_rows(jobs.stage_reviews(spark, odd))


def test_late_reviews_found_in_a_single_batch(spark, work, odd):
    reviews = read_source(spark, odd, "reviews")
    landing, target, ckpt = (os.path.join(work, d) for d in ("landing", "target", "ckpt"))
    land(spark, reviews, landing, 1)
    assert late_review_report(spark, landing, target, ckpt).count() > 0


def test_streams_run_with_scale_settings(spark, work, odd):
    from reviewmart.session import SCALE_SETTINGS, tune_for_scale

    saved = {k: spark.conf.get(k, None) for k in list(SCALE_SETTINGS) + ["spark.sql.shuffle.partitions"]}
    try:
        tune_for_scale(spark, shuffle_partitions=8)
        reviews = read_source(spark, odd, "reviews")
        landing, target, ckpt = (os.path.join(work, d) for d in ("landing", "target", "ckpt"))
        land(spark, reviews, landing, 2)
        out = review_ingest(spark, landing, target, ckpt)
        assert out.count() == reviews.select("review_id").distinct().count()
    finally:
        for key, value in saved.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
