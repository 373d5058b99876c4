"""Influence of the vertices of a directed graph: being named by influential ones counts more.

``influence(v) = 0.15 + 0.85 * (S + D / N)``: ``S`` sums, over the vertices that name ``v``,
their influence divided by how many they name; ``D`` is the influence of the vertices that
name nobody, shared by all ``N``. The mean is 1.

The equation is applied again and again to a first guess of 1 for all. If a round changes no
value by more than ``x * 0.15``, every value is within the share ``x`` of the exact solution:
later changes add up to less than ``x`` times what the equation itself makes of its constant
0.15. So the rounds stop by a bound that holds for each vertex, not by a fixed number.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.operators.blocks import edge_blocks, edge_key, out_degrees, passed_on, update_blocks, vertex_blocks, vertex_keys

DAMPING = 0.85


def influence(vertices: DataFrame, edges: DataFrame, vertex: str = "id", tolerance: float = 9e-4) -> DataFrame:
    """``(vertex, influence)`` for every distinct vertex, each within the share ``tolerance``
    of the exact value. ``edges`` holds ``(src, dst)``; repeated edges count once, and edges
    from a vertex to itself or to an unknown one not at all.

    The graph is held in blocks (:mod:`reviewmart.operators.blocks`), so that a round shuffles
    no ids and nothing for each edge."""
    keyed = vertex_keys(vertices, vertex)
    blocks = vertex_blocks(keyed)
    links = edge_blocks(blocks, edges.select(edge_key("src").alias("src"), edge_key("dst").alias("dst")))
    schema = "block int, keys array<long>, n_blocks int, named array<double>, value array<double>, passed array<double>, change double, idle double"

    def state(row, value, change):
        """What a vertex passes on to each one that it names, and the influence of those that name nobody."""
        names_somebody = row["named"] > 0
        return {"value": value, "passed": np.divide(value, row["named"], out=np.zeros(len(value)), where=names_somebody),
                "change": float(change), "idle": float(value[~names_somebody].sum())}

    def begin(row, named):
        row = row | {"named": np.zeros(len(row["keys"])) if named is None else named}
        return {"named": row["named"]} | state(row, np.ones(len(row["keys"])), 1.0)

    values = update_blocks(blocks, out_degrees(links), np.add, begin, schema)
    n = keyed.count()
    change, idle = values.agg(F.max("change"), F.sum("idle")).first()
    while n and change > tolerance * (1 - DAMPING):
        def receive(row, received, shared=idle / n):
            value = (1 - DAMPING) + DAMPING * ((0.0 if received is None else received) + shared + np.zeros(len(row["keys"])))
            return state(row, value, np.abs(value - row["value"]).max())
        values = update_blocks(values, passed_on(links, values, np.add, 0.0, "double"), np.add, receive, schema)
        change, idle = values.agg(F.max("change"), F.sum("idle")).first()
    found = values.select(F.inline(F.arrays_zip(F.col("keys").alias("key"), F.col("value").alias("influence"))))
    return keyed.join(found, "key").select(F.col("id").alias(vertex), "influence")
