"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.storage import shared_table


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang every node's larger neighbours (``large``) or its smaller ones and
    itself below the smallest node among them. ``edges`` has src > dst."""
    if large:
        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        root = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("root"))
        hung = both.where("dst > src").join(root, "src").select(F.col("dst").alias("src"), F.col("root").alias("dst"))
    else:
        root = edges.groupBy("src").agg(F.min("dst").alias("root"))
        hung = (edges.join(root, "src").select(F.col("dst").alias("src"), F.col("root").alias("dst"))
                     .unionByName(root.select("src", F.col("root").alias("dst"))))
    return hung.where("src > dst").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of an undirected graph with the smallest node they reach.

    ``edges`` has two columns of one ordered type. Returns ``node``, ``root``
    for every node that has an edge to another node, except the roots
    themselves. Alternates large-star and small-star steps (Kiveris et al.,
    2014) until nothing changes; each round is written to shared storage.
    NULL ends and self-loops are ignored; an empty graph gives no rows.
    """
    a, b = (F.col(c) for c in edges.columns)
    now = shared_table(edges.select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst"))
                            .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "edges")
    # Order-free digest of the edge set: the loop ends when a round leaves it as it was.
    digest = [F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))]
    before, seen = None, now.agg(*digest).first()
    while seen != before:
        before = seen
        now = shared_table(_star(_star(now, large=True), large=False), "edges")
        seen = now.agg(*digest).first()
    return now.select(F.col("src").alias("node"), F.col("dst").alias("root"))
