"""Connected components of a graph whose edges are a DataFrame.

Large-star and small-star steps alternate: each re-hangs a node's neighbours on
the smallest node in sight, until every edge leads straight to the smallest node
of its component. The work of a step is linear in the edges and the number of
rounds grows with the logarithm of the longest path. Each step is stored in the
shared folder, so a lost executor doesn't undo earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendsight.llm.tables import stored
from spendsight.operators.broadcast import broadcast_if_small


def _rehang(edges: DataFrame, keep: str) -> DataFrame:
    """Hang the neighbours ``v`` of each ``u`` on the smallest of them and ``u``.

    The minimum is a partial aggregate and joined back, so a node with very
    many neighbours is spread over tasks.
    """
    least = stored(edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least")), "least-neighbours")
    hung = edges.join(broadcast_if_small(least), "u")
    if keep == "larger":
        return hung.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return hung.select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node it is connected with.

    ``edges`` has two columns of comparable ids. Nodes without an edge to another
    node, and components' smallest nodes, are not in the result.
    """
    a, b = edges.columns
    now = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    now, before = stored(now, "edges"), None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        both = now.union(now.select("v", "u"))
        large = stored(_rehang(both, "larger").where("u > v").distinct(), "edges")
        now = stored(_rehang(large, "all").where("u > v").distinct(), "edges")
