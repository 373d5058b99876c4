"""Connected components of an undirected graph held as an edge DataFrame.

Min-label propagation with pointer jumping: every vertex starts labelled with
itself; each round a vertex takes the smallest label among itself and its
neighbours, then jumps to its label's label. Labels only decrease and always name
a vertex of the same component, so the loop ends when no label changes, with
every vertex labelled by the smallest vertex of its component. Jumping shortens
label chains geometrically, so long paths need far fewer rounds than their
length. Each round is a join and an aggregation; no vertex's neighbours are ever
collected into one row, and the lineage is cut with ``checkpoint()`` (which
writes under ``spark.checkpoint.dir``) so it does not grow round by round.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.operators.blocks import differing_ends, edge_blocks, edge_key, passed_on, update_blocks, vertex_blocks, vertex_keys
from reviewmart.operators.joins import skew_safe_join
from reviewmart.session import checkpointed as _checkpointed
from reviewmart.session import ensure_checkpoint_dir


def undirected_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every distinct non-self edge, as ``(src, dst)``."""
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    both = e.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        e.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )
    return both.distinct()


def _large_groups(df: DataFrame, col: str, share: float = 0.01, at_least: int = 1000) -> list:
    """Values of ``col`` that hold at least ``share`` of the rows (so at most ``1/share`` of
    them) and at least ``at_least`` rows."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= at_least)
    total = df.count() if counts.limit(1).count() else 0
    return [r[0] for r in counts.where(F.col("n") >= share * total).select(col).collect()] if total else []


def connected_components(vertices: DataFrame, edges: DataFrame, vertex: str = "id") -> DataFrame:
    """``(id, component)`` for every vertex, ``component`` being the smallest vertex id
    of its connected component. ``edges`` holds ``(src, dst)`` pairs between vertices
    of ``vertices``; direction is ignored."""
    ensure_checkpoint_dir(vertices.sparkSession)
    adj = _checkpointed(undirected_edges(edges))
    # A vertex with a huge number of neighbours would put all its edges in one task of
    # the label lookup, and a label that most vertices share all of these in one task of the
    # jump; both are joined through broadcasts of at most 100 rows.
    hot = _large_groups(adj, "dst")
    labels = _checkpointed(vertices.select(F.col(vertex).alias("id")).distinct().withColumn("label", F.col("id")))
    while True:
        # Smallest label among each vertex's neighbours.
        neighbour_labels = labels.withColumnRenamed("id", "dst").withColumnRenamed("label", "nlabel")
        neighbour_min = (
            skew_safe_join(adj, neighbour_labels, "dst", "inner", hot)
            .groupBy("src")
            .agg(F.min("nlabel").alias("nmin"))
            .withColumnRenamed("src", "id")
        )
        step = _checkpointed(labels.join(neighbour_min, "id", "left").select(
            "id", F.col("label").alias("old"), F.least("label", F.coalesce("nmin", "label")).alias("label")
        ))
        if step.where(F.col("label") != F.col("old")).limit(1).count() == 0:
            break
        # Pointer jumping: take the label of the vertex named by the label.
        parent = step.select(F.col("id").alias("label"), F.col("label").alias("plabel"))
        labels = _checkpointed(skew_safe_join(step, parent, "label", "left", _large_groups(step, "label")).select(
            "id", F.least("label", F.coalesce("plabel", "label")).alias("label")
        ))
    return labels.select("id", F.col("label").alias("component"))


#: Rounds in which labels are passed along all edges before the rest is joined by labels.
PASSED_ROUNDS = 6


def grouped_vertices(vertices: DataFrame, edges: DataFrame, vertex: str = "id") -> DataFrame:
    """``(id, group)`` for every distinct vertex of a graph with far more edges than vertices:
    a number that those of one component have in common. Direction is ignored, as are edges
    to unknown vertices.

    Labels are first passed along the edges of the graph in blocks. Most graphs of people are
    done after a few rounds. Where long chains are left, only edges between different labels
    go on to :func:`connected_components`."""
    keyed = vertex_keys(vertices, vertex)
    blocks = vertex_blocks(keyed)
    ends = edges.select(edge_key("src").alias("src"), edge_key("dst").alias("dst"))
    links = edge_blocks(blocks, ends.unionByName(ends.select(F.col("dst").alias("src"), F.col("src").alias("dst"))))

    def smallest(row, received):
        label = row["passed"] if received is None else np.minimum(row["passed"], received)
        return {"passed": label, "changed": bool((label != row["passed"]).any())}

    labels = blocks.select("*", F.col("keys").alias("passed"), F.lit(True).alias("changed"))
    for _ in range(PASSED_ROUNDS):
        received = passed_on(links, labels, np.minimum, np.iinfo(np.int64).max, "long")
        labels = update_blocks(labels, received, np.minimum, smallest, "block int, keys array<long>, n_blocks int, passed array<long>, changed boolean")
        if not labels.where("changed").limit(1).count():
            break
    found = keyed.join(labels.select(F.inline(F.arrays_zip(F.col("keys").alias("key"), F.col("passed").alias("label")))), "key")
    apart = _checkpointed(differing_ends(links, labels))
    if apart.limit(1).count():
        joined = connected_components(apart.select(F.col("src").alias("id")).union(apart.select("dst")), apart)
        joined = joined.select(F.col("id").alias("label"), "component")
        found = skew_safe_join(found, joined, "label", "left", _large_groups(found, "label")).withColumn("label", F.coalesce("component", "label"))
    return found.select("id", F.col("label").alias("group"))
