"""Exact nearest vectors by inner product, with norm buckets.

Vectors are put into buckets of similar length, longest first. What a query
has found in the first bucket is its bound: a bucket can only add to that if
some cosine in it reaches bound / (query length * bucket length). After LEMP
(Teflioudi et al., 2015) every bucket chooses by that local threshold: a high
one rules vectors out by single coordinates, a low one by their length. All
products that remain are computed, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow.llm.storage import shared_table
from dimflow.session import read_table

#: Vectors in a bucket and queries in a block, at most.
BUCKET, BLOCK = 4096, 512

#: Local cosine threshold from which single coordinates rule out enough, and how many are looked at.
COORDINATES_FROM, COORDINATES = 0.8, 3

BLOCKS = "block bigint, longest double, ids binary, vectors binary"


def scaled(embedding: Column, scale: float) -> Column:
    """Whole numbers floor(scale * x); NULL where a component is missing or not finite."""
    def bad(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    return F.when(~F.exists(embedding, bad), F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def norm_buckets(vectors: DataFrame, rows: int) -> DataFrame:
    """Pack vectors (``id``, ``v``) into blocks of at most ``rows``, ordered by falling length."""
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    parts = vectors.count() // rows + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                some = batch.slice(at, rows)
                yield pa.RecordBatch.from_pydict({
                    "longest": pa.array([some.column(2)[0].as_py()], pa.float64()),
                    "ids": [some.column(0).to_numpy().astype("<i8").tobytes()],
                    "vectors": [some.column(1).flatten().to_numpy().astype("<i8").tobytes()]})

    ordered = (vectors.select("id", "v", length.alias("length"))
                      .repartitionByRange(parts, F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id"))
    packed = ordered.mapInArrow(pack, "longest double, ids binary, vectors binary")
    return shared_table(packed.select(F.monotonically_increasing_id().alias("block"), "*"), "vectors")


def candidates(query: np.ndarray, bound: float, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions in a bucket (by falling length) whose product with the query may reach ``bound``."""
    size = np.sqrt(float((query * query).sum()))
    if bound <= 0 or size == 0 or lengths[0] == 0:
        return np.arange(len(lengths)) if bound <= 0 else np.arange(0)
    threshold = bound / (size * lengths[0]) - 1e-9
    if threshold > 1:
        return np.arange(0)
    long_enough = np.searchsorted(-lengths, -(bound / size - 1e-6), side="right")
    if threshold < COORDINATES_FROM:
        return np.arange(long_enough)
    # cos <= q_f * p_f + sqrt((1 - q_f^2) * (1 - p_f^2)) for any coordinate f of the unit vectors q and p
    focus = np.argsort(-np.abs(query))[:COORDINATES]
    q, p = query[focus] / size, vectors[:long_enough, focus] / lengths[:long_enough, None]
    reach = q * p + np.sqrt((1 - q * q) * np.maximum(1 - p * p, 0))
    return np.flatnonzero((reach >= threshold).all(axis=1))


def best_in_bucket(query: np.ndarray, own: int, bound: float, ids: np.ndarray, vectors: np.ndarray,
                   lengths: np.ndarray, k: int) -> list[tuple[int, int]]:
    """(id, product) of the k best vectors of a bucket that reach ``bound``; ties to the smaller id."""
    some = candidates(query, bound, vectors, lengths)
    some = some[ids[some] != own]
    scores = (vectors[some] * query).sum(axis=1)
    order = np.lexsort((ids[some], -scores))[:k]
    return [(int(i), int(s)) for i, s in zip(ids[some][order], scores[order]) if s >= bound]


def top_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors of largest inner product for every query, its own id left out.

    Both tables have ``id`` (bigint) and ``v`` (array of whole numbers, all of
    one length); rows with NULL ``v`` take no part. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, ties to the smaller id, and
    fewer than ``k`` rows where there are fewer vectors. Every block of
    queries meets every bucket that can still add to it, in a row of bounded
    size.
    """
    buckets = norm_buckets(vectors.where("v is not null"), BUCKET)
    asked = norm_buckets(queries.where("v is not null"), BLOCK)
    order = [r.block for r in buckets.select("block", "longest").orderBy(F.desc("longest"), "block").collect()]
    if not order:
        order = [0]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own, ids = (np.frombuffer(row[c], "<i8") for c in ("asked_ids", "ids"))
                asked, known = (np.frombuffer(row[c], "<i8").reshape(n, -1)
                                for c, n in (("asked", len(own)), ("vectors", len(ids))))
                bounds = np.frombuffer(row["bounds"], "<f8") if row["bounds"] else np.full(len(own), -np.inf)
                lengths = np.sqrt((known * known).sum(axis=1, dtype=np.float64))
                found = [best_in_bucket(q, i, b, ids, known, lengths, k) for q, i, b in zip(asked, own, bounds)]
                bounds = np.array([f[k - 1][1] if len(f) == k else b for f, b in zip(found, bounds)], "<f8")
                rows = [(int(i), v, s) for i, f in zip(own, found) for v, s in f]
                yield pa.RecordBatch.from_pydict({
                    "asked_block": [row["asked_block"]], "bounds": [bounds.tobytes()],
                    "found": pa.array([[{"query_id": i, "vec_id": v, "score": s} for i, v, s in rows]],
                                      pa.list_(pa.struct([(c, pa.int64()) for c in ("query_id", "vec_id", "score")])))})

    result = "asked_block bigint, bounds binary, found array<struct<query_id: bigint, vec_id: bigint, score: bigint>>"
    asked = asked.select(F.col("block").alias("asked_block"), F.col("ids").alias("asked_ids"), F.col("vectors").alias("asked"))
    first = shared_table(asked.withColumn("bounds", F.lit(None).cast("binary")).withColumn("block", F.explode(F.lit(order[:1])))
                              .join(buckets, "block").mapInArrow(search, result), "first")
    found = first.select(F.inline("found"))
    if order[1:]:
        rest = (asked.join(first.select("asked_block", "bounds"), "asked_block")
                     .withColumn("block", F.explode(F.lit(order[1:]))).join(buckets, "block").mapInArrow(search, result))
        found = found.unionByName(rest.select(F.inline("found")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), scaled(F.col("embedding"), 256.0).alias("v"))
    return top_products(vectors, vectors.where("id % 50 = 0"), 5)
