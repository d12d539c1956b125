"""Mine hard negatives with a tree of split points that holds distance ranges.

With one more coordinate, which lifts every vector to the length of the longest,
the distance from an anchor falls as the inner product grows. A window of scores
is then a ring around the anchor. A node of the tree has several split points;
a vector belongs to the nearest (Brin, 1995: a geometric near-neighbour access
tree), and every split point knows how near and how far the vectors below each
sibling are. A subtree whose range at any split point misses the ring is left
out with all its vectors; in the leaves that remain every product is computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.llm.storage import shared_table

#: Split points of a node, and rows a leaf is meant to hold.
FANOUT, LEAF_ROWS = 12, 4096

#: The tree is fitted on at most LEAVES * SAMPLE_PER_LEAF vectors; every vector is then put into its leaf.
LEAVES, SAMPLE_PER_LEAF = 2048, 24

#: Vectors in a block of a leaf, and anchors in a block.
BLOCK, ASKED = 2048, 128

#: Blocks of anchors for which a task remembers the scores that a result has to reach.
REMEMBERED = 1000

PACKED = "leaf int, ids binary, labels binary, vectors binary, ranges array<struct<node: int, child: int, point: int, low: double, high: double>>"
FOUND = "block bigint, at int, place int, anchor_id bigint, id bigint, score bigint"


@dataclass
class Node:
    """A leaf, or split points with a child each; ``low`` and ``high`` hold the distances
    from each split point (row) to the vectors below each child (column)."""

    number: int
    points: np.ndarray | None = None
    children: list["Node"] = field(default_factory=list)
    low: np.ndarray | None = None
    high: np.ndarray | None = None


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with a last coordinate that gives all of them the squared length ``longest``."""
    v = vectors.astype(np.float64)
    return np.column_stack([v, np.sqrt(np.maximum(longest - (v * v).sum(axis=1), 0))])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0))


def grow(sample: np.ndarray, leaves: int, numbers: Iterator[int]) -> Node:
    """A tree of about ``leaves`` leaves over the sample; split points are far from each other."""
    node = Node(next(numbers))
    candidates = sample[:FANOUT * 4]
    if leaves < 2 or len(candidates) < 2:
        return node
    chosen, nearest = [0], distances(candidates, candidates[:1])[:, 0]
    while len(chosen) < min(FANOUT, leaves) and nearest.max() > 1e-6 * (1 + np.abs(candidates).max()):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, distances(candidates, candidates[chosen[-1:]])[:, 0])
    if len(chosen) < 2:
        return node
    node.points = candidates[chosen]
    own = distances(sample, node.points).argmin(axis=1)
    node.children = [grow(part, round(leaves * len(part) / len(sample)), numbers)
                     for part in (sample[own == j] for j in range(len(chosen)))]
    return node


def leaves_of(node: Node, vectors: np.ndarray) -> np.ndarray:
    """Number of the leaf each vector belongs to."""
    if node.points is None:
        return np.full(len(vectors), node.number)
    out, own = np.empty(len(vectors), int), distances(vectors, node.points).argmin(axis=1)
    for j, child in enumerate(node.children):
        out[own == j] = leaves_of(child, vectors[own == j])
    return out


def path_ranges(node: Node, leaf: int, vectors: np.ndarray) -> list[dict] | None:
    """Least and greatest distance from the split points on the way to a leaf to some vectors of that leaf."""
    if node.points is None:
        return [] if node.number == leaf else None
    for j, child in enumerate(node.children):
        below = path_ranges(child, leaf, vectors)
        if below is not None:
            d = distances(node.points, vectors)
            return below + [{"node": node.number, "child": j, "point": i, "low": float(lo), "high": float(hi)}
                            for i, (lo, hi) in enumerate(zip(d.min(axis=1), d.max(axis=1)))]
    return None


def leaves_in_rings(node: Node, asked: np.ndarray, inner: np.ndarray, outer: np.ndarray, slack: float) -> set[int]:
    """Leaves that may hold a vector whose distance from any of the asked ones lies in its ring."""
    if node.points is None:
        return {node.number}
    d, found = distances(asked, node.points), set()
    for j, child in enumerate(node.children):
        low, high = node.low[:, j] - slack, node.high[:, j] + slack
        met = ((low - d <= outer[:, None]) & (d - high <= outer[:, None]) & (d + high >= inner[:, None])).all(axis=1)
        if met.any():
            found |= leaves_in_rings(child, asked[met], inner[met], outer[met], slack)
    return found


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    some = np.arange(len(scores)) if len(scores) <= k else np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return some[np.lexsort((ids[some], -scores[some]))[:k]]


class Index:
    """All vectors in the leaves of one tree, in blocks on shared storage."""

    def __init__(self, rows: DataFrame):
        squared = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
        n, longest = rows.agg(F.count("v"), F.max(squared)).first()
        self.longest = longest or 0.0
        # No sum in a product exceeds the longest squared length: below these limits floating point holds it exactly.
        self.number = np.dtype("<f4" if self.longest < 2 ** 24 else "<f8" if self.longest < 2 ** 53 else "<i8")
        leaves = min(n // LEAF_ROWS + 1, LEAVES)
        sample = rows.select("v").orderBy(F.xxhash64("id"), "id").limit(leaves * SAMPLE_PER_LEAF).toPandas()["v"]
        self.tree = grow(lifted(np.stack(sample), self.longest) if len(sample) else np.empty((0, 1)), leaves, iter(range(1 << 31)))
        self.blocks = self.pack(rows, BLOCK, n // LEAF_ROWS + 1)
        for row in (self.blocks.select(F.inline("ranges")).groupBy("node", "child", "point")
                               .agg(F.min("low").alias("low"), F.max("high").alias("high")).collect()):  # as many as the tree has
            node = self._node(self.tree, row.node)
            if node.low is None:
                shape = (len(node.points), len(node.children))
                node.low, node.high = np.full(shape, np.inf), np.full(shape, -np.inf)
            node.low[row.point, row.child], node.high[row.point, row.child] = row.low, row.high

    def _node(self, node: Node, number: int) -> Node:
        """Nodes are numbered in the order of a walk from the root, so a child's subtree ends where the next one's starts."""
        while node.number != number:
            node = [c for c in node.children if c.number <= number][-1]
        return node

    def pack(self, rows: DataFrame, size: int, parts: int, by_leaf: bool = True) -> DataFrame:
        """Blocks of at most ``size`` rows in the order of the leaves; with ``by_leaf`` a block holds rows of one leaf only."""
        tree, longest, number = self.tree, self.longest, self.number

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    v = lifted(batch.column("v").flatten().to_numpy().reshape(batch.num_rows, -1), longest)
                    yield batch.append_column("leaf", pa.array(leaves_of(tree, v), pa.int32()))

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaf = batch.column("leaf").to_numpy()
                ends = np.flatnonzero(np.diff(leaf)) + 1 if by_leaf else []
                for start, end in zip([0, *ends], [*ends, len(leaf)]):
                    for part in (batch.slice(i, min(size, end - i)) for i in range(start, end, size)):
                        ids, labels, v = part.column("id").to_numpy(), part.column("label").to_numpy(), part.column("v").flatten().to_numpy()
                        ranges = path_ranges(tree, leaf[start], lifted(v.reshape(len(ids), -1), longest)) if by_leaf else None
                        yield pa.RecordBatch.from_pylist([{
                            "leaf": int(leaf[start]), "ids": ids.astype("<i8").tobytes(), "labels": labels.astype("<i8").tobytes(),
                            "vectors": v.astype(number).tobytes(), "ranges": ranges}], schema=schema)

        ranges = pa.list_(pa.struct([("node", pa.int32()), ("child", pa.int32()), ("point", pa.int32()), ("low", pa.float64()), ("high", pa.float64())]))
        schema = pa.schema([("leaf", pa.int32()), ("ids", pa.binary()), ("labels", pa.binary()), ("vectors", pa.binary()), ("ranges", ranges)])
        placed = rows.select("id", "label", "v").mapInArrow(place, "id bigint, label bigint, v array<bigint>, leaf int")
        spread = placed.repartitionByRange(parts, "leaf", "id").sortWithinPartitions("leaf", "id")
        return shared_table(spread.mapInArrow(pack, PACKED).select(F.monotonically_increasing_id().alias("block"), "*"), "vectors")

    def search(self, asked: DataFrame, k: int, same_label: bool, own_leaves: bool | None = None) -> DataFrame:
        """The best ``k`` vectors, or a few more, for every wish of the anchors.

        ``asked`` holds blocks of anchors with their ``wanted`` list: the anchor's
        place in the block (``at``), the number of its wish (``place``), and the ``low``est and ``high``est
        score to find, among vectors of the anchor's label or among all others.
        Each block of anchors meets the leaves that a ring of it touches;
        ``own_leaves`` restricts this to the leaves the anchors are in, or to the others.
        """
        tree, longest, number, slack = self.tree, self.longest, self.number, 1e-6 * (1 + np.sqrt(self.longest))

        def read(batch: pa.RecordBatch, i: int, prefix: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            ids, labels, v = (np.frombuffer(batch.column(prefix + c)[i].as_buffer(), t)
                              for c, t in (("ids", "<i8"), ("labels", "<i8"), ("vectors", number)))
            return ids, labels, v.reshape(len(ids), -1)

        def wishes(batch: pa.RecordBatch, i: int) -> list[np.ndarray]:
            return [batch.column("wanted")[i].values.field(c).to_numpy() for c in ("at", "place", "low", "high")]

        def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    v = lifted(read(batch, i)[2], longest)
                    leaves = own = set(leaves_of(tree, v).tolist())
                    if not own_leaves:
                        at, _, low, high = wishes(batch, i)
                        v[:, -1] = 0  # an anchor is not lifted: its distances then depend on the products alone
                        reach = (v[at] * v[at]).sum(axis=1) + longest
                        inner, outer = (np.sqrt(np.maximum(reach - 2 * s, 0)) for s in (high, low))
                        leaves = leaves_in_rings(tree, v[at], inner, outer, slack) - (own if own_leaves is False else set())
                    yield pa.RecordBatch.from_pydict({"asked": pa.array([batch.column("block")[i].as_py()] * len(leaves), pa.int64()),
                                                      "leaf": pa.array(sorted(leaves), pa.int32())})

        def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            reached: dict[int, np.ndarray] = {}  # the k-th best score of each wish so far in this task
            for batch in batches:
                for i in range(batch.num_rows):
                    block = batch.column("block")[i].as_py()
                    (own, own_labels, asked), (ids, labels, v), (at, place, low, high) = read(batch, i), read(batch, i, "met_"), wishes(batch, i)
                    if block not in reached and len(reached) == REMEMBERED:
                        reached.clear()
                    floor = reached.setdefault(block, low.copy())
                    scores = asked @ v.T
                    fits = (labels == own_labels[:, None]) == same_label
                    if same_label:
                        fits &= ids != own[:, None]
                    found = []
                    for w in np.flatnonzero(np.where(fits, scores, -np.inf).max(axis=1)[at] >= floor):
                        s = scores[at[w]]
                        some = np.flatnonzero(fits[at[w]] & (s >= floor[w]) & (s <= high[w]))
                        some = some[best(s[some], ids[some], k)]
                        if len(some) == k:
                            floor[w] = max(floor[w], s[some[-1]])
                        found.append((np.full(len(some), w), ids[some], s[some]))
                    w, found_ids, s = (np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, int),) * 3
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(w), block), pa.int64()), pa.array(at[w], pa.int32()), pa.array(place[w], pa.int32()), pa.array(own[at[w]], pa.int64()),
                        pa.array(found_ids, pa.int64()), pa.array(s.astype(np.int64), pa.int64())], ["block", "at", "place", "anchor_id", "id", "score"])

        visits = asked.mapInArrow(visit, "asked bigint, leaf int").join(self.blocks.select("leaf", F.col("block").alias("met")), "leaf")
        met = self.blocks.select(F.col("block").alias("met"), *[F.col(c).alias(f"met_{c}") for c in ("ids", "labels", "vectors")])
        return (visits.select("asked", "met").join(asked, F.col("asked") == F.col("block")).join(met, "met")
                      .select("block", "ids", "labels", "vectors", "wanted", "met_ids", "met_labels", "met_vectors").mapInArrow(products, FOUND))


def _top(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("block", "at", "place").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _wanted(wishes: DataFrame) -> DataFrame:
    return wishes.groupBy("block").agg(F.collect_list(F.struct("at", "place", "low", "high")).alias("wanted"))


def hard_negatives(rows: DataFrame, positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90) -> DataFrame:
    """For every anchor and each of its positives, the best negatives whose score is a given share of the positive's.

    ``rows`` has ``id``, ``label`` and ``v`` (an array of whole numbers, all of
    one length), and ``anchor``, true for rows to mine for; rows with a NULL in
    any of the first three take no part. Scores are inner products. An anchor's positives are its
    ``positives`` best other rows of its label. The negatives have another
    label and a score of ``lowest`` to ``highest`` percent of the positive's;
    the best ``negatives`` of them are returned, or all if there are fewer:
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``. Ties go to the smaller id. Rows
    with the anchor's own id are never its positives; every row of a repeated
    anchor id is mined for.
    """
    known = rows.select("id", F.col("label").cast("bigint").alias("label"), "v", "anchor").dropna(subset=["id", "label", "v"])
    index, anchors = Index(known), known.where("anchor")
    asked = index.pack(anchors, ASKED, anchors.count() // LEAF_ROWS + 1, by_leaf=False)

    # What the leaves around an anchor hold sets the score that positives from elsewhere have to reach.
    every = asked.select("block", F.explode(F.sequence(F.lit(0), (F.octet_length("ids") / 8).cast("int") - 1)).alias("at"), F.lit(0).alias("place"))
    any_score = every.select("*", F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high"))
    near = shared_table(_top(index.search(asked.join(_wanted(any_score), "block"), positives, True, own_leaves=True), positives), "positives")
    bounds = near.where(F.col("rank") == positives).select("block", "at", F.col("score").cast("double").alias("bound"))
    reaching = any_score.join(bounds, ["block", "at"], "left").withColumn("low", F.coalesce("bound", "low"))
    far = index.search(asked.join(_wanted(reaching), "block"), positives, True, own_leaves=False)
    chosen = shared_table(_top(near.drop("rank").unionByName(far), positives).select(
        "block", "at", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    # The whole scores within the shares; only a score from 0 on leaves room between them.
    base = F.col("positive_score")
    windows = chosen.where(base >= 0).select("block", "at", "place", F.ceil(base * lowest / 100).cast("double").alias("low"),
                                             F.floor(base * highest / 100).cast("double").alias("high"))
    mined = _top(index.search(asked.join(_wanted(windows), "block"), negatives, False), negatives)
    return (mined.join(chosen, ["block", "at", "place"])
                 .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
