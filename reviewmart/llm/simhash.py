"""Near duplicates by SimHash fingerprints that differ in few bits, compared exactly.

Equal fingerprints become one. The rest lie in tiles: the fingerprints of a tile have the same
number of ones in each quarter. Two fingerprints can't be closer than these four population
counts differ in sum, so pairs of tiles that differ by more than the radius are skipped. The
other pairs are compared whole, with an exclusive or and a count of the bits that are left.
No pair within the radius is missed.

A tile holds a bounded number of fingerprints, and a task gets one pair of tiles after the
other. A pair returns at most one link per fingerprint, which join its close ones.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from reviewmart.llm.tables import read_table
from reviewmart.operators.graph import connected_components
from reviewmart.operators.joins import skew_safe_join
from reviewmart.session import checkpointed

SHINGLE_WORDS = 3
SEED = 42
#: Fingerprints in a tile, at most.
TILE = 1024
#: Shingle hashes whose bits are added up at a time.
SLICE = 1 << 14
#: A fingerprint with at least this share of the documents is joined through a broadcast.
HOT_SHARE = 0.01


def fingerprint(text: bytes | None) -> int:
    """The 64-bit SimHash of a text: a bit is 1 if it is set in over half of the hashes of
    the three-word shingles (a shorter text has one, all its words). A to Z are lower-cased."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(SHINGLE_WORDS, len(words))
    hashes = b"".join([xxh64_digest(s, SEED) for s in map(b" ".join, zip(*(words[n:] for n in range(size))))])
    ones, total = np.zeros(64, dtype=np.int64), len(hashes) // 8
    for start in range(0, len(hashes), 8 * SLICE):
        ones += np.unpackbits(np.frombuffer(hashes[start:start + 8 * SLICE], dtype=np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def _fingerprints(batches):
    for batch in batches:
        prints = [fingerprint(text) for text in batch.column(1).cast(pa.large_binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(prints, dtype=np.uint64).view(np.int64))], ["id", "print"])


def _cut_tiles(batches):
    """Rows of one cell that follow each other, up to ``TILE`` in a tile, named by its first id."""
    def tile(cell, held):
        ids, prints = zip(*held)
        return cell, ids[0], ids, prints

    def rows():
        held, cell = [], None
        for batch in batches:
            for own, number, value in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if held and (own != cell or len(held) == TILE):
                    yield tile(cell, held)
                    held = []
                cell = own
                held.append((number, value))
        if held:
            yield tile(cell, held)

    tiles = list(rows())
    if tiles:
        cells, names, ids, prints = zip(*tiles)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cells, pa.int32()), pa.array(names, pa.int64()), pa.array(ids, pa.list_(pa.int64())), pa.array(prints, pa.list_(pa.int64()))],
            ["cell", "tile", "ids", "prints"])


def _neighbours(radius: int) -> list[int]:
    """Differences between the numbers of cells whose counts differ by ``radius`` in sum at
    most; of each pair of opposite ones only the larger. A count takes five bits of a number."""
    steps = [s for s in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius]
    return sorted(n for s in steps if (n := sum(count << 5 * k for k, count in enumerate(s))) >= 0)


def _join_close(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ids linked in pairs: each id and the smallest that links lead to, where they differ."""
    ids, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right, label = ends[:len(left)], ends[len(left):], np.arange(len(ids))
    while True:
        least, before = np.minimum(label[left], label[right]), label.copy()
        np.minimum.at(label, left, least)
        np.minimum.at(label, right, least)
        label = label[label]
        if (label == before).all():
            return ids[label < np.arange(len(ids))], ids[label[label < np.arange(len(ids))]]


def _compare(radius: int):
    def compare(batches):
        for batch in batches:
            found = [(np.zeros(0, dtype=np.int64),) * 2]
            for row in range(batch.num_rows):
                ids, prints, other_ids, other_prints = (batch.column(k)[row].values.to_numpy() for k in range(4))
                differing = prints.view(np.uint64)[:, None] ^ other_prints.view(np.uint64)
                near, far = np.nonzero(np.bitwise_count(differing) <= radius)
                apart = ids[near] != other_ids[far]
                if apart.any():
                    found.append(_join_close(ids[near[apart]], other_ids[far[apart]]))
            src, dst = map(np.concatenate, zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])
    return compare


def close_links(prints: DataFrame, radius: int) -> DataFrame:
    """``(src, dst)`` links between the ids of ``(id, print)`` rows with distinct fingerprints.
    They join exactly those that steps of at most ``radius`` bits lead to."""
    quarters = [F.bit_count(F.shiftrightunsigned("print", 16 * k).bitwiseAND(F.lit(0xFFFF))) for k in range(4)]
    cell = sum(F.shiftleft(count, 5 * k) for k, count in enumerate(quarters)).cast("int")
    n_ranges = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = prints.select(cell.alias("cell"), "id", "print").repartitionByRange(n_ranges, "cell", "print").sortWithinPartitions("cell", "print")
    tiles = checkpointed(cut.mapInArrow(_cut_tiles, "cell int, tile long, ids array<long>, prints array<long>"))

    # There are 17 to the power of 4 cells at most. The tiles of a cell are dealt over as many slots.
    cells = F.broadcast(tiles.groupBy(F.col("cell").alias("other")).agg(F.count(F.lit(1)).alias("slots")))
    others = F.explode(F.transform(F.lit(_neighbours(radius)), lambda step: F.col("cell") + step)).alias("other")
    sent = tiles.select("*", others).join(cells, "other").select(
        "*", F.explode(F.sequence(F.lit(0), F.col("slots").cast("int") - 1)).alias("slot")).drop("slots")
    stay = tiles.select(F.col("cell").alias("other"), F.col("tile").alias("other_tile"), F.col("ids").alias("other_ids"),
                        F.col("prints").alias("other_prints")).join(cells, "other").select(
        "*", F.pmod(F.xxhash64("other_tile"), F.col("slots")).cast("int").alias("slot")).drop("slots")
    pairs = sent.join(stay, ["other", "slot"]).where("cell != other OR tile <= other_tile")
    return pairs.select("ids", "prints", "other_ids", "other_prints").mapInArrow(_compare(radius), "src long, dst long").distinct()


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", radius: int = 3) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` per document: its fingerprint as 16 hexadecimal
    digits, and the smallest id that links lead to, its own included. Two documents link if
    ``radius`` bits of their fingerprints differ at most.

    Ids are unique integers. A NULL or blank text has the fingerprint zero and is linked like
    any other. Other columns are ignored. An empty table gives an empty result."""
    prints = checkpointed(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _fingerprints, "id long, print long"))
    distinct = checkpointed(prints.groupBy("print").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")))
    links = checkpointed(close_links(distinct.select(F.col("first").alias("id"), "print"), radius))
    ends = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    components = connected_components(ends, links).withColumnRenamed("id", "first")
    found = distinct.join(components, "first", "left").select("print", F.coalesce("component", "first").alias("component_id"))
    least = F.lit(max(1000, int(HOT_SHARE * prints.count())))
    hot = [row[0] for row in distinct.where(F.col("copies") >= least).select("print").collect()]
    return skew_safe_join(prints, found, "print", "inner", hot).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents' fingerprints, and which are close to each other."""
    return simhash_components(read_table(spark, source_dir, "documents"))
