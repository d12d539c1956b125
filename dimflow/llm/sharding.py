"""Stable assignment of rows to shards through a weighted hash tree.

Regions hold racks and racks hold shards. A row descends the tree: at each
node every child draws ``-ln(u) / weight`` from a hash of the row's key and
the child's name, and the least draw wins. A child's draw does not depend on
its siblings, so when a weight changes, rows move only into or out of that
subtree, and a new region takes rows from the others without moving any
between them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow.session import read_table

#: A node maps names to nodes; a leaf is (shard number, weight).
Tree = Mapping[str, "Tree | tuple[int, float]"]

#: Rows that are numbered in one group.
GROUP_ROWS = 50_000


def weight(node: Tree | tuple[int, float]) -> float:
    return float(node[1]) if isinstance(node, tuple) else sum(map(weight, node.values()))


def tree_shard(key: Column, node: Tree | tuple[int, float], path: str = "") -> Column:
    """Shard of a key in the tree; NULL keys share one shard."""
    if isinstance(node, tuple):
        return F.lit(node[0])
    draws = []
    for i, (name, child) in enumerate(node.items()):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11)  # 53 bits, as many as a double holds
        draws.append(F.struct((-F.log((bits + 1) * F.lit(2.0 ** -53)) / F.lit(weight(child))).alias("draw"), F.lit(i).alias("child")))
    winner = F.array_min(F.array(*draws))["child"]
    out = F.lit(None).cast("int")
    for i, (name, child) in enumerate(node.items()):
        out = F.when(winner == i, tree_shard(key, child, f"{path}/{name}")).otherwise(out)
    return out


def even_tree(shards: int, racks: int = 2, per_rack: int = 2) -> Tree:
    """Regions of ``racks`` racks with ``per_rack`` shards each, all of weight 1; the last region may be smaller."""
    out: dict[str, dict[str, dict[str, tuple[int, float]]]] = {}
    for s in range(shards):
        region, rack = s // (racks * per_rack), s // per_rack % racks
        out.setdefault(f"region{region}", {}).setdefault(f"rack{rack}", {})[f"shard{s}"] = (s, 1.0)
    return out


def assign_shards(docs: DataFrame, tree: Tree, id_col: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard, gapless from 0.

    Rows are numbered in small groups by hash, and each group starts where the
    groups before it end, so no task sees a whole shard. Equal ids share a
    shard; an empty table stays empty. ``docs`` must not have columns of these
    two names.
    """
    groups = docs.select(id_col).count() // GROUP_ROWS + 1
    key, group = F.col(id_col), F.pmod(F.xxhash64(F.col(id_col), F.lit("slot")), F.lit(groups)).alias("_group")
    where = [tree_shard(key, tree).alias("shard"), group]
    earlier = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    before = (docs.select(*where).groupBy("shard", "_group").count()
                  .select("shard", "_group", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before")))
    place = F.row_number().over(Window.partitionBy("shard", "_group").orderBy(id_col)) - 1
    return (docs.select("*", *where).withColumn("_place", place).join(before, ["shard", "_group"])
                .select(*docs.columns, "shard", (F.col("_before") + F.col("_place")).alias("slot")))


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """All documents in eight shards by id, with the shard each would have if a region of one shard were added."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(docs, even_tree(shards)).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        tree_shard(F.col("doc_id"), even_tree(shards + 1)).alias("grown_shard"))
