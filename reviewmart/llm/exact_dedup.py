"""Exact duplicates by two-pass Bloom filtering.

The first pass turns every text into a digest and finds which positions of a Bloom
filter more than one row sets. Each task sends only the positions it has seen, two bytes
each, and no row. The second pass tests each digest against the filter of
those positions: a row with any position of its own is certainly unique and passes
straight through; only the rows that may be repeated are shuffled and grouped by digest.
The filter only decides which rows travel, so a false positive costs time and never
changes the result.

Texts are equal when they are identical after lower-casing the letters A to Z. A NULL text
counts as empty. Ids must be unique; other columns of the input are ignored.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.llm.tables import drop_ids, read_table
from reviewmart.operators.joins import skew_safe_join
from reviewmart.session import checkpointed

#: A group of copies with at least this share of the possibly repeated rows is joined
#: through a broadcast; there are at most 100 such groups.
HOT_SHARE = 0.01
#: The filter is put together in segments of this many bits, so that a place in one takes two bytes.
SEGMENT_BITS = 1 << 16


def _digests(batches):
    for batch in batches:
        # Lower-casing bytes changes the letters A to Z only.
        digests = [hashlib.sha256((text or "").encode().lower()).digest() for text in batch.column(1).to_pylist()]
        words = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 4)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([d.hex() for d in digests], pa.string()),
             pa.array(words[:, 0]), pa.array(words[:, 1])],
            ["id", "sha256", "hash1", "hash2"])


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, sha256, hash1, hash2)`` per row: the digest of the lower-cased text and two
    64-bit hashes taken from it."""
    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _digests, f"id {id_type}, sha256 string, hash1 long, hash2 long")


def _repeated_positions(digests: DataFrame, n_bits: int) -> np.ndarray:
    """The filter's bits, packed eight to a byte: those that more than one row sets."""
    def seen(batches):
        """A task's positions by segment; those set more than once are listed twice."""
        found = [np.empty(0, dtype=np.int64)]
        for batch in batches:
            found += [column.to_numpy() % n_bits for column in batch.columns]
        positions, counts = np.unique(np.concatenate(found), return_counts=True)
        positions = np.repeat(positions, np.minimum(counts, 2))
        segments, starts = np.unique(positions // SEGMENT_BITS, return_index=True)
        places = np.split((positions % SEGMENT_BITS).astype("<u2"), starts[1:])
        yield pa.RecordBatch.from_arrays(
            [pa.array(segments, pa.int64()), pa.array([part.tobytes() for part in places[:len(segments)]], pa.binary())],
            ["segment", "places"])

    def merge(parts):
        counts = np.bincount(np.frombuffer(b"".join(parts["places"]), dtype="<u2"), minlength=SEGMENT_BITS)
        bits = np.packbits(counts > 1, bitorder="little").tobytes()
        return pd.DataFrame({"segment": parts["segment"].iloc[:1], "bits": [bits]})

    segments = digests.select("hash1", "hash2").mapInArrow(seen, "segment long, places binary").groupBy(
        "segment").applyInPandas(merge, "segment long, bits binary")
    bits = np.zeros(max(n_bits, SEGMENT_BITS) // 8, dtype=np.uint8)
    for segment, part in segments.toLocalIterator():
        start = segment * SEGMENT_BITS // 8
        bits[start:start + len(part)] = np.frombuffer(part, dtype=np.uint8)
    return bits[:n_bits // 8]


def _test_filter(bits: np.ndarray):
    def test(batches):
        for batch in batches:
            maybe = np.ones(batch.num_rows, dtype=bool)
            for column in (2, 3):
                position = batch.column(column).to_numpy() % (8 * len(bits))
                maybe &= (bits[position >> 3] >> (position & 7).astype(np.uint8) & 1).astype(bool)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(maybe)],
                                             ["id", "sha256", "maybe"])
    return test


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     bits_per_row: int = 16, max_filter_bytes: int = 64 << 20) -> DataFrame:
    """One row per input row: ``(id_col, keep_id, group_size, kept, text_sha256)``.

    Of equal texts the row with the largest id stays. The filter grows with the rows up
    to ``max_filter_bytes``; beyond that more unique rows are shuffled (as digests, never
    as texts) and the result stays the same. An empty table gives an empty result."""
    digests = checkpointed(text_digests(docs, id_col, text_col))
    n_bits = 1 << 15
    while n_bits < min(bits_per_row * digests.count(), 8 * max_filter_bytes):
        n_bits *= 2
    bits = docs.sparkSession.sparkContext.broadcast(_repeated_positions(digests, n_bits))
    id_type = digests.schema["id"].dataType.simpleString()
    tested = checkpointed(digests.mapInArrow(lambda batches: _test_filter(bits.value)(batches),
                                             f"id {id_type}, sha256 string, maybe boolean"))
    unique = tested.where(~F.col("maybe")).select(
        "id", "sha256", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    maybe = tested.where("maybe").select("id", "sha256")
    groups = maybe.groupBy("sha256").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    least = max(1000, int(HOT_SHARE * maybe.count()))
    hot = [row[0] for row in groups.where(F.col("group_size") >= least).select("sha256").collect()]
    repeated = skew_safe_join(maybe, groups, "sha256", "inner", hot)
    return unique.unionByName(repeated).select(
        F.col("id").alias(id_col), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"),
        F.col("sha256").alias("text_sha256"))


def document_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents repeat another document's text, and which copy stays."""
    return exact_duplicates(read_table(spark, source_dir, "documents"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text, that with the largest id."""
    return drop_ids(docs, exact_duplicates(docs, id_col, text_col).where(~F.col("kept")), id_col)
