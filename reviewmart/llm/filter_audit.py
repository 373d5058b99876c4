"""How text filters interact: what each removes, in whatever order they are applied.

Each document gets a mask with a bit for every filter that it fails. Four filters look at the
text alone; the fifth fails a text that a document with a smaller id has too, so its bit
depends on all other documents. The documents are read as a stream of files, in micro-batches
up to the last file there is, and the masks are kept right as they arrive:

1. Each task reduces its documents to one row per text and kind (part and labels), so copies
   of one text meet in few rows.
2. The state holds for each text the smallest id seen and that document's kind and mask. If a
   smaller id arrives, the earlier document is taken back from the counter of its mask and
   added to that of the mask for repeated texts.
3. Each micro-batch's changes are summed per counter and written under the batch's number,
   so that a repeated batch replaces its own.

The counters, one per part, label and mask, tell everything about any order of the filters.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from itertools import permutations
from math import factorial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.llm.tables import read_table
from reviewmart.session import new_work_dir
from reviewmart.streaming.sinks import changelog_writer

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"

#: When a text fails, given its UTF-8 bytes and its words (by white space).
TEXT_FILTERS = {
    "A": lambda text, words: len(words) < 100,
    "B": lambda text, words: 100 * len(set(words)) < 80 * len(words),
    "C": lambda text, words: 100 * (len(text) - len(text.translate(None, CAPITALS))) > 10 * len(text.decode()),
    "D": lambda text, words: len(text.translate(None, SYMBOLS)) < len(text),
}
#: Fails texts that a smaller id has too.
REPEATED = "E"
LETTERS = "".join(TEXT_FILTERS) + REPEATED
REPEATED_BIT = 1 << len(TEXT_FILTERS)
_LAST_ID = 2**63 - 1

_KIND = ["part", "good", "toxic", "mask"]
_KIND_TYPE = "part string, good boolean, toxic boolean, mask int"
#: Of the texts of one key: digest, smallest id, and that document's kind.
_STATE_TYPE = "digests array<binary>, ids array<bigint>, parts array<string>, good array<boolean>, toxic array<boolean>, masks array<int>"


def _judge(batches):
    """Digest and mask of each text."""
    for batch in batches:
        digests, masks = [], []
        for text in batch.column(2).cast(pa.large_binary()).to_pylist():
            text = text or b""
            words = text.split()
            masks.append(sum(fails(text, words) << n for n, fails in enumerate(TEXT_FILTERS.values())))
            digests.append(hashlib.sha256(text).digest())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(digests, pa.binary()), pa.array(masks, pa.int32())],
            ["id", "part", "digest", "mask"])


def _combine(batches):
    """One row per text and kind for all documents of a task."""
    batches = [b for b in batches if b.num_rows]
    if batches:
        groups = pa.Table.from_batches(batches).group_by(["digest", *_KIND]).aggregate([("id", "min"), ("id", "count")])
        groups = groups.select(["digest", *_KIND, "id_min", "id_count"]).rename_columns(["digest", *_KIND, "first_id", "n"])
        yield from groups.combine_chunks().to_batches()


def _update_texts(key, frames, state):
    """Changes of the counters when documents arrive whose texts share a key of the state."""
    held = {digest: tuple(first) for digest, *first in zip(*state.get)} if state.exists else {}
    changes = Counter()
    for frame in frames:
        for digest, part, good, toxic, mask, first_id, n in zip(*(frame[c].tolist() for c in ("digest", *_KIND, "first_id", "n"))):
            changes[part, good, toxic, mask | REPEATED_BIT] += n
            old = held.get(digest)
            if old and old[0] < first_id:
                continue
            held[digest] = first_id, part, good, toxic, mask
            for document, change in ((held[digest], 1), (old, -1)):
                if document:
                    _, *kind, mask = document
                    changes[*kind, mask] += change
                    changes[*kind, mask | REPEATED_BIT] -= change
    digests, firsts = held.keys(), held.values()
    state.update((list(digests), *map(list, zip(*firsts))))
    yield pd.DataFrame([(*kind, change) for kind, change in changes.items() if change], columns=[*_KIND, "change"])


def count_masks(docs: DataFrame, labels: DataFrame, work_dir: str, state_keys: int) -> DataFrame:
    """``(part, good, toxic, mask, n)``: documents of each part and label by the filters that
    they fail, from a stream of ``(doc_id, text, part)`` and the fixed table ``labels``. The
    stream's progress and state stay in ``work_dir``; a later call goes on from there and
    returns the counts of all documents so far."""
    spark = docs.sparkSession
    labels = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    no = F.lit(False)
    judged = docs.select(F.coalesce("doc_id", F.lit(_LAST_ID)).alias("id"), F.coalesce("part", F.lit("")).alias("part"), "text").mapInArrow(
        _judge, "id long, part string, digest binary, mask int")
    judged = judged.join(labels, "id", "left").withColumns({"good": F.coalesce("good", no), "toxic": F.coalesce("toxic", no)})
    combined = judged.mapInArrow(_combine, f"digest binary, {_KIND_TYPE}, first_id long, n long")
    changes = combined.withColumn("key", F.pmod(F.xxhash64("digest"), F.lit(state_keys))).groupBy("key").applyInPandasWithState(
        _update_texts, f"{_KIND_TYPE}, change long", _STATE_TYPE, "update", "NoTimeout")

    write = changelog_writer(f"{work_dir}/counts")
    query = changes.writeStream.outputMode("update").option("checkpointLocation", f"{work_dir}/progress").trigger(availableNow=True).foreachBatch(
        lambda batch, number: write(batch.groupBy(*_KIND).agg(F.sum("change").alias("change")), number)).start()
    query.awaitTermination()
    log = spark.read.schema(f"{_KIND_TYPE}, change long").parquet(f"{work_dir}/counts")
    return log.groupBy(*_KIND).agg(F.sum("change").alias("n")).where("n > 0")


def order_effects(counts: DataFrame) -> DataFrame:
    """What each filter does in each order of all filters, per part: documents it keeps and
    removes, those it would have removed if an earlier one had not, those that only it fails,
    good and toxic ones among the removed, and what it removes in all orders together."""
    bit = {letter: 1 << n for n, letter in enumerate(LETTERS)}
    steps = [{"filter_order": "".join(order), "step": n + 1, "own": bit[letter], "earlier": sum(bit[x] for x in order[:n])}
             for order in permutations(LETTERS) for n, letter in enumerate(order)]
    steps = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, own: int, earlier: int>>")
    own, earlier, mask = F.col("s.own"), F.col("s.earlier"), F.col("mask")
    fails, gone = mask.bitwiseAND(own) != 0, mask.bitwiseAND(earlier) != 0

    def total(condition, n=F.col("n")):
        return F.sum(F.when(condition, n).otherwise(0)).cast("bigint")

    # A document that fails k filters is removed by each of them in one order of k.
    in_orders = F.col("n") * (factorial(len(LETTERS)) / F.bit_count(mask)).cast("bigint")
    return counts.select("*", F.explode(steps).alias("s")).groupBy("part", "s.filter_order", "s.step").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(mask == own).alias("unique_fails"),
        total(fails & ~gone & F.col("good")).alias("good_lost"),
        total(fails & ~gone & F.col("toxic")).alias("toxic_lost"),
        total(fails, in_orders).alias("shapley"),
    )


def audit_filters(spark: SparkSession, documents_path: str, labels: DataFrame, part_col: str = "lang",
                  work_dir: str | None = None, state_keys: int = 1 << 16, files_per_batch: int = 1000) -> DataFrame:
    """:func:`order_effects` of the documents stored as Parquet at ``documents_path``, per
    value of ``part_col`` (NULL: the empty string).

    A NULL text counts as empty, a NULL id as larger than all others; other ids are unique.
    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; documents without a label are neither
    good nor toxic. Other columns are ignored. No documents give an empty result. With a
    ``work_dir``, files that have arrived since the last call are added to its counts.

    The state is kept under ``state_keys`` keys, the same number for all calls with one
    ``work_dir``. Each key is updated by a call of its own, so about a hundred texts a key cost
    much less than one."""
    folder, _, name = documents_path.rstrip("/").rpartition("/")
    stream = spark.readStream.schema(spark.read.parquet(documents_path).schema).option("maxFilesPerTrigger", files_per_batch).parquet(
        f"{folder}/{{{name}}}")  # a pattern, since a stream can't be given a single file
    docs = stream.select("doc_id", "text", F.col(part_col).alias("part"))
    return order_effects(count_masks(docs, labels, work_dir or new_work_dir(spark, "filter-audit"), state_keys))


def document_filter_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the five filters act on the documents, per language."""
    state_keys = 1 + read_table(spark, source_dir, "documents").count() // 100
    return audit_filters(spark, f"{source_dir}/documents.parquet", read_table(spark, source_dir, "labels"), state_keys=state_keys)
