"""Connected components of a graph given as an edge table.

Alternates two steps that only ever replace an edge by one to a smaller node:
every node's larger neighbours are tied to its smallest neighbour, then its
smaller ones. The graph shrinks to stars around each component's smallest
node in about as many passes as the logarithm of its size. Each pass is a
grouped minimum and a join, and its result is written to the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.materialize import materialize


def _tie_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _tie_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(least, "u").where("v <> m").select("v", "m").union(least.select("u", "m")).toDF("u", "v").distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest reachable node of each node that has a smaller one.

    ``edges`` has two comparable columns; direction, repeats and loops do not
    matter, and edges with a NULL end are ignored. Nodes without edges and the
    roots themselves have no row.
    """
    a, b = edges.columns[:2]
    now = materialize(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                      .where(F.col(a).isNotNull() & F.col(b).isNotNull()).where("u > v").distinct(), "edges")
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    seen = state(now)
    while seen[0]:
        now = materialize(_tie_smaller(_tie_larger(now)), "edges")
        before, seen = seen, state(now)
        if seen == before:
            break
    return now.toDF("node", "root")
