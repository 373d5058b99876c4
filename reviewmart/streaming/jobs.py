"""Streaming versions of the review and check-in jobs.

Sources are folders (or files) of raw lines in Parquet, read with their explicit
schemas as files arrive. ``trigger`` defaults to ``availableNow``: consume what
has landed, in as many micro-batches as ``max_files_per_trigger`` allows, and
stop; a scheduler re-runs the job. Passing a processing-time trigger interval
turns any job into a long-running stream instead.

Redelivered lines are dropped by ``dropDuplicates`` on the natural key. Its state
(one entry per key seen) lives in the checkpoint and is partitioned across tasks
by key; no watermark bounds it, because a late line must still be recognised
as a repeat and must still count. Production deployments use the RocksDB state
store provider so that this state spills to local disk and checkpoints
incrementally.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewmart.functions import date_key, parse_day, parse_staged_date, split_tokens
from reviewmart.schemas import CHECKIN_SCHEMA, REVIEW_SCHEMA
from reviewmart.streaming.sinks import changelog_writer, latest_values


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(writer, trigger_interval: str | None) -> None:
    if trigger_interval:
        query = writer.trigger(processingTime=trigger_interval).start()
    else:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def review_ingest(spark: SparkSession, source: str, target: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, trigger_interval: str | None = None) -> DataFrame:
    """Appends each review id once to the staged review table at ``target`` (Parquet),
    with its date typed as in staging. The file sink commits each micro-batch in
    its own log, so a batch re-run after a restart is never written twice."""
    reviews = read_stream(spark, source, REVIEW_SCHEMA, max_files_per_trigger)
    staged = reviews.dropDuplicates(["review_id"]).withColumn("date", parse_staged_date("date"))
    writer = staged.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    _run(writer.outputMode("append"), trigger_interval)
    return spark.read.parquet(target)


def daily_review_counts(spark: SparkSession, source: str, target: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, trigger_interval: str | None = None) -> DataFrame:
    """Reviews and summed stars per review day, counting late reviews too. Returns
    the current value of every day."""
    reviews = read_stream(spark, source, REVIEW_SCHEMA, max_files_per_trigger).dropDuplicates(["review_id"])
    daily = (
        reviews.withColumn("review_date", parse_staged_date("date"))
        .where(F.col("review_date").isNotNull())
        .groupBy("review_date")
        .agg(F.count(F.lit(1)).alias("review_count"), F.sum("stars").alias("stars_sum"))
    )
    writer = daily.writeStream.outputMode("update").foreachBatch(changelog_writer(target))
    _run(writer.option("checkpointLocation", checkpoint), trigger_interval)
    out = latest_values(spark, target, ["review_date"], ["review_count", "stars_sum"])
    return out.withColumn("stars_sum", F.coalesce("stars_sum", F.lit(0.0)))


def checkin_daily_counts(spark: SparkSession, source: str, businesses: DataFrame, target: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, trigger_interval: str | None = None) -> DataFrame:
    """Visits per known business (NULL for unknown ones) and day from check-in lines.
    Each line is matched to the fixed business table once, before it is exploded."""
    lines = read_stream(spark, source, CHECKIN_SCHEMA, max_files_per_trigger).dropDuplicates(["business_id"])
    known = businesses.select("business_id").distinct().withColumn("_known", F.lit(True))
    lines = lines.join(known, "business_id", "left").withColumn(
        "business_id", F.when(F.col("_known"), F.col("business_id"))
    )
    visits = lines.select("business_id", F.explode(split_tokens("date")).alias("token"))
    daily = visits.groupBy("business_id", date_key(parse_day("token")).alias("date_key")).agg(
        F.count(F.lit(1)).alias("visit_count")
    )
    writer = daily.writeStream.outputMode("update").foreachBatch(changelog_writer(target))
    _run(writer.option("checkpointLocation", checkpoint), trigger_interval)
    return latest_values(spark, target, ["business_id", "date_key"], ["visit_count"])


def business_running_rating(spark: SparkSession, source: str, businesses: DataFrame, users: DataFrame, target: str,
                            checkpoint: str, max_files_per_trigger: int | None = None,
                            trigger_interval: str | None = None) -> DataFrame:
    """Review count and mean stars per business over distinct rated reviews whose
    business and user exist, kept current as reviews arrive."""
    reviews = read_stream(spark, source, REVIEW_SCHEMA, max_files_per_trigger).dropDuplicates(["review_id"])
    reviews = reviews.join(businesses.select("business_id").distinct(), "business_id", "left_semi")
    reviews = reviews.join(users.select("user_id").distinct(), "user_id", "left_semi")
    rating = (
        reviews.where(F.col("stars").isNotNull())
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("review_count"), F.avg("stars").alias("avg_stars"))
    )
    writer = rating.writeStream.outputMode("update").foreachBatch(changelog_writer(target))
    _run(writer.option("checkpointLocation", checkpoint), trigger_interval)
    return latest_values(spark, target, ["business_id"], ["review_count", "avg_stars"])


# Lines whose running maximum is taken in one task.
CHUNK_LINES = 100_000


def _earlier_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What the batches before ``batch_id`` wrote under ``path``, or None before the first."""
    try:
        return spark.read.parquet(path).where(F.col("batch_id") < batch_id)
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def late_review_report(spark: SparkSession, source: str, target: str, checkpoint: str, delay_days: int = 30,
                       max_files_per_trigger: int | None = None, trigger_interval: str | None = None) -> DataFrame:
    """Flags reviews that arrive more than ``delay_days`` behind the newest review that
    arrived before them: an event-time watermark that advances with every line.

    Arrival order is the order in which files landed (modification time, then path)
    and, within a file, the row order, read from the file source's ``_metadata``
    column. The newest earlier time of a line is the greatest of (a) the newest time
    of all earlier batches, kept as a one-row progress entry per batch, (b) the
    newest time of the batch's earlier chunks of ``CHUNK_LINES`` lines, and (c) a
    running maximum over the earlier lines of its own chunk. Only a review's first
    arrival counts: redelivered copies are never flagged, for which each batch keeps
    the ids it has seen. Everything a batch writes stands under its batch id, so a
    re-run batch replaces its own output. Returns every flagged review with how many
    days behind it arrived."""
    reviews = read_stream(spark, source, REVIEW_SCHEMA, max_files_per_trigger)
    arrived = reviews.select(
        "review_id", "business_id", "user_id",
        F.col("_metadata.file_modification_time").alias("_landed"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_pos"),
        F.floor(F.col("_metadata.row_index") / CHUNK_LINES).alias("_chunk"),
        F.try_to_timestamp(F.trim("date"), F.lit("yyyy-MM-dd HH:mm:ss")).alias("event_time"),
    )
    progress_dir, seen_dir, late_dir = (f"{target.rstrip('/')}/{name}" for name in ("progress", "seen", "late"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            flag_late(batch, batch_id)
        finally:
            batch.unpersist()

    def flag_late(batch: DataFrame, batch_id: int) -> None:
        progress = _earlier_batches(batch.sparkSession, progress_dir, batch_id)
        newest_before = progress.agg(F.max("max_event_time")).first()[0] if progress is not None else None
        # One row per chunk of lines, so ordering them all in one task stays cheap.
        chunks = batch.groupBy("_landed", "_file", "_chunk").agg(F.max("event_time").alias("chunk_max"))
        earlier_chunks = Window.orderBy("_landed", "_file", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
        before_chunk = chunks.select("_file", "_chunk", F.max("chunk_max").over(earlier_chunks).alias("before_chunk"))
        earlier_lines = Window.partitionBy("_file", "_chunk").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
        newest = F.greatest(
            F.lit(newest_before).cast("timestamp"), F.col("before_chunk"), F.max("event_time").over(earlier_lines)
        )
        late = (
            batch.join(before_chunk, ["_file", "_chunk"])
            .withColumn("newest_earlier_time", newest)
            .where(F.col("event_time") < F.col("newest_earlier_time") - F.expr(f"INTERVAL {delay_days} DAYS"))
        )
        arrival = F.struct("_landed", "_file", "_pos")
        first = batch.groupBy("review_id").agg(F.min(arrival).alias("_first"))
        flagged = late.join(first, "review_id").where(arrival == F.col("_first"))
        seen = _earlier_batches(batch.sparkSession, seen_dir, batch_id)
        if seen is not None:
            flagged = flagged.join(seen.select("review_id"), "review_id", "left_anti")
        flagged = flagged.select(
            "review_id", "business_id", "user_id", "event_time", "newest_earlier_time",
            F.datediff("newest_earlier_time", "event_time").alias("days_behind"),
        )
        flagged.write.mode("overwrite").parquet(f"{late_dir}/batch_id={batch_id}")
        first.select("review_id").write.mode("overwrite").parquet(f"{seen_dir}/batch_id={batch_id}")
        batch.agg(F.max("event_time").alias("max_event_time")).write.mode("overwrite").parquet(
            f"{progress_dir}/batch_id={batch_id}"
        )

    writer = arrived.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    _run(writer, trigger_interval)
    return spark.read.parquet(late_dir).drop("batch_id")
