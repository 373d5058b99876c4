"""Large graphs in blocks, for computations that pass a number along every edge again and again.

The vertices are dealt over a few blocks, and the edges between two blocks are one row that
holds them as positions in these blocks. This table stays where it is. A round sends every
block's numbers, without any ids, to the rows that begin there, and what these make of them to
the blocks where they end. So a round shuffles twice a number per vertex and block, and not
an id and a number per edge.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.functions.keys import hash_key
from reviewmart.session import checkpointed

#: Blocks of vertices: at least so many, and more where a block would get more vertices (by
#: the root of their number, so that the edges between two blocks stay about as many).
LEAST_BLOCKS, BLOCK_VERTICES = 8, 500_000

PAIR = ["from_block", "to_block"]


def vertex_keys(vertices: DataFrame, vertex: str = "id") -> DataFrame:
    """``(id, key)`` of every distinct vertex, with a 64-bit key. Two ids with one key, of
    which there is a chance of about 3% among a billion, are an error."""
    keyed = checkpointed(vertices.select(F.col(vertex).alias("id")).where(F.col(vertex).isNotNull()).distinct().withColumn("key", edge_key("id")))
    if keyed.groupBy("key").agg(F.count(F.lit(1)).alias("ids")).where("ids > 1").limit(1).count():
        raise ValueError(f"two values of {vertex} have the same 64-bit key")
    return keyed


def edge_key(vertex: str) -> Column:
    """The key of the vertex that a column names."""
    return hash_key(F.col(vertex).cast("string"))


def vertex_blocks(keyed: DataFrame) -> DataFrame:
    """``(block, keys)``: the sorted keys of each block."""
    n = keyed.count()
    n_blocks = max(LEAST_BLOCKS, round(LEAST_BLOCKS * (n / (LEAST_BLOCKS * BLOCK_VERTICES)) ** 0.5))
    return checkpointed(keyed.groupBy(F.pmod("key", F.lit(n_blocks)).cast("int").alias("block")).agg(
        F.sort_array(F.collect_list("key")).alias("keys"), F.lit(n_blocks).alias("n_blocks")))


def _values(table: pa.Table, column: str, row: int = 0) -> np.ndarray:
    return table[column][row].values.to_numpy(zero_copy_only=False)


def _pack(edges: pa.Table, ends: pa.Table) -> pa.Table:
    """Positions of the distinct edges between two blocks, by receiver. Edges from or to an
    unknown vertex are left out."""
    keys = {side: _values(ends, "keys", row) for row, side in enumerate(ends["side"].to_pylist())}
    at, known = {}, np.ones(edges.num_rows, dtype=bool)
    for side, column in (("from", "src"), ("to", "dst")):
        sought = edges[column].to_numpy()
        at[side] = np.minimum(np.searchsorted(keys[side], sought), len(keys[side]) - 1) if side in keys else sought
        known &= keys[side][at[side]] == sought if side in keys else False
    width = len(keys.get("from", ()))
    places = np.unique(at["to"][known] * width + at["from"][known])
    src, dst = (places % width, places // width) if len(places) else (places, places)
    return pa.table({
        "from_block": ends["from_block"][:1], "to_block": ends["to_block"][:1], "n_from": pa.array([width], pa.int32()),
        "n_to": pa.array([len(keys.get("to", ()))], pa.int32()), "src": pa.array([src.astype(np.int32)], pa.list_(pa.int32())),
        "dst": pa.array([dst.astype(np.int32)], pa.list_(pa.int32()))}) if ends.num_rows else pa.table(
        {c: pa.array([], t) for c, t in zip([*PAIR, "n_from", "n_to", "src", "dst"], [pa.int32()] * 4 + [pa.list_(pa.int32())] * 2)})


def edge_blocks(blocks: DataFrame, edges: DataFrame) -> DataFrame:
    """``(from_block, to_block, n_from, n_to, src, dst)`` of edges ``(src, dst)`` between keys.
    Repeated edges count once, those from a vertex to itself or an unknown one not at all."""
    n_blocks = (blocks.select("n_blocks").first() or [LEAST_BLOCKS])[0]
    dealt = edges.where("src != dst").select(*[F.pmod(end, F.lit(n_blocks)).cast("int").alias(name) for end, name in zip(("src", "dst"), PAIR)], "src", "dst")
    others = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    ends = blocks.select(F.col("block").alias("from_block"), others.alias("to_block"), F.lit("from").alias("side"), "keys").unionByName(
        blocks.select(others.alias("from_block"), F.col("block").alias("to_block"), F.lit("to").alias("side"), "keys"))
    packed = dealt.groupBy(*PAIR).cogroup(ends.groupBy(*PAIR)).applyInArrow(
        _pack, "from_block int, to_block int, n_from int, n_to int, src array<int>, dst array<int>").where(F.size("src") > 0)
    return checkpointed(packed.repartition(int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), *PAIR))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(block, received)`` rows whose sum says how many others each vertex of a block names."""
    def count(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                named = np.bincount(batch.column(2)[row].values.to_numpy(), minlength=batch.column(1)[row].as_py())
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:row + 1], pa.array([named.astype(float)], pa.list_(pa.float64()))], ["block", "received"])
    return edges.select("from_block", "n_from", "src").mapInArrow(count, "block int, received array<double>")


def passed_on(edges: DataFrame, numbers: DataFrame, combine: np.ufunc, nothing, kind: str) -> DataFrame:
    """``(block, received)``: what the vertices of each block receive, one row per block that it
    comes from. ``numbers`` holds ``(block, n_blocks, passed)``, a number of type ``kind`` for
    each vertex; ``combine`` joins those that reach the same vertex, ``nothing`` is for none."""
    def receive(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                src, dst, passed = (batch.column(k)[row].values.to_numpy() for k in (2, 3, 4))
                starts = np.flatnonzero(np.append(True, dst[1:] != dst[:-1]))
                received = np.full(batch.column(1)[row].as_py(), nothing, dtype=passed.dtype)
                received[dst[starts]] = combine.reduceat(passed[src], starts)
                yield pa.RecordBatch.from_arrays([batch.column(0)[row:row + 1], pa.array([received], pa.list_(pa.from_numpy_dtype(passed.dtype)))], ["block", "received"])

    sent = numbers.select(F.col("block").alias("from_block"), F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("to_block"), "passed")
    return edges.join(sent, PAIR).select("to_block", "n_to", "src", "dst", "passed").mapInArrow(receive, f"block int, received array<{kind}>")


def update_blocks(numbers: DataFrame, received: DataFrame, combine: np.ufunc, change, schema: str) -> DataFrame:
    """``numbers`` after a round: ``change(row, received)`` gives the new columns of a block from
    its row (arrays by column) and all that its vertices received (None for nothing)."""
    def update(parts: pa.Table, held: pa.Table) -> pa.Table:
        total = None
        for row in range(parts.num_rows):
            part = _values(parts, "received", row)
            total = part if total is None else combine(total, part)
        row = {c: _values(held, c) if pa.types.is_list(held.schema.field(c).type) else held[c][0].as_py() for c in held.column_names}
        new = row | change(row, total)
        return pa.table({c: pa.array([v], pa.list_(pa.from_numpy_dtype(v.dtype))) if isinstance(v, np.ndarray) else pa.array([v], held.schema.field(c).type if c in held.column_names else None)
                         for c, v in new.items()})
    return checkpointed(received.groupBy("block").cogroup(numbers.groupBy("block")).applyInArrow(update, schema))


def differing_ends(edges: DataFrame, numbers: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` pairs of different numbers ``passed`` at the two ends of an edge."""
    def compare(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                src, dst, begins, ends = (batch.column(k)[row].values.to_numpy() for k in range(4))
                pairs = np.stack([begins[src], ends[dst]])
                pairs = np.unique(pairs[:, pairs[0] != pairs[1]], axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["src", "dst"])

    others = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    begins = numbers.select(F.col("block").alias("from_block"), others.alias("to_block"), F.col("passed").alias("begins"))
    ends = numbers.select(others.alias("from_block"), F.col("block").alias("to_block"), F.col("passed").alias("ends"))
    return edges.join(begins, PAIR).join(ends, PAIR).select("src", "dst", "begins", "ends").mapInArrow(compare, "src long, dst long").distinct()
