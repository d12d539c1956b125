"""SimHash near-duplicate detection with a covering family of bit masks.

A document's fingerprint sums up its word shingles in 64 bits; near copies
differ in few bits. For radius r the covering family of Pagh (2016) has
2^(r+1) - 1 masks such that any two fingerprints within r bits agree on all
kept bits of at least one mask, so no close pair is ever missed. Exact copies
share a fingerprint and enter the search once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm.components import connected_components
from dimflow.llm.storage import shared_table
from dimflow.session import read_table

SEED = 42
BITS = 64

#: Fingerprints compared at once in one task; larger buckets are compared block by block.
BLOCK = 8192


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text as an unsigned 64-bit number; 0 without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    spans = zip(starts, ends[min(shingle_words, len(words)) - 1:])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def covering_masks(radius: int) -> list[int]:
    """Masks of the covering family, as signed 64-bit numbers."""
    codes = [1 + i % (2 ** (radius + 1) - 1) for i in range(BITS)]
    masks = [sum(1 << i for i, c in enumerate(codes) if (c & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1))]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked_to(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """(member, smallest member of its component) where links are pairs within ``radius`` bits."""
    rest, out = np.unique(np.asarray(members, dtype=np.int64)), []
    while rest.size > 1:
        root, rest, frontier = rest[0], rest[1:], [rest[0]]
        while frontier and rest.size:
            near = np.bitwise_count((rest ^ frontier.pop()).view(np.uint64)) <= radius
            if near.any():
                frontier.extend(rest[near])
                out.extend((int(x), int(root)) for x in rest[near])
                rest = rest[~near]
    return out


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within ``radius`` bits.

    Two fingerprints get the same component from these links as from all
    close pairs, but a bucket of n fingerprints yields fewer than n links.
    """
    keys = prints.select("fp", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("kept"))
        for i, m in enumerate(covering_masks(radius))])).alias("k")).select("fp", "k.*")
    buckets = shared_table(keys.groupBy("mask", "kept")
                               .agg(F.count("fp").alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b"))
                               .where("n > 1"), "buckets")
    pairs = (buckets.where("n = 2").select("a", "b").distinct()
                    .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius))

    @F.pandas_udf("array<struct<a: bigint, b: bigint>>")
    def links(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda members: linked_to(members, radius))

    # A bucket beyond BLOCK is dealt into blocks, and every two of its blocks meet in a group of their own.
    block = F.pmod(F.xxhash64("fp"), F.col("blocks")).alias("i")
    groups = (keys.join(buckets.where("n > 2").select("mask", "kept", F.ceil(F.col("n") / BLOCK).alias("blocks")),
                        ["mask", "kept"])
                  .select("mask", "kept", "fp", block, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("j"))
                  .groupBy("mask", "kept", F.least("i", "j").alias("i"), F.greatest("i", "j").alias("j"))
                  .agg(F.sort_array(F.collect_list("fp")).alias("members"))
                  .select("members").distinct())
    return pairs.unionByName(groups.select(F.inline(links("members"))))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of ``radius`` or fewer bits.

    Returns one row per input row: the id, ``fingerprint`` (bigint holding the
    64 bits) and ``component_id``, the smallest id of the group, itself
    included. Texts without words, NULL texts among them, have fingerprint 0
    and link like any other. Repeated rows come out repeated; an empty table
    gives no rows; other columns are not read.
    """
    @F.pandas_udf("bigint")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    marked = shared_table(docs.select(F.col(id_col).alias("id"), prints(F.col(text_col)).alias("fp")), "fingerprints")
    distinct = marked.groupBy("fp").agg(F.min("id").alias("first"))
    roots = connected_components(fingerprint_links(distinct, radius))
    labelled = distinct.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    component = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    return (marked.join(labelled.join(component, "root").select("fp", "component_id"), "fp")
                  .select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id"))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most 4 differing bits."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
