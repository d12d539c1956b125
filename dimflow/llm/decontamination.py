"""Benchmark passages in training documents, by a prefix-filtered join.

A benchmark item leaks where a document holds ``window`` of its consecutive
words. For exact containment the prefix filter needs one token of each
window, so every window is indexed under its rarest shingle only, with its
place in the window. The documents' shingles are joined with that short index;
a match fixes where the window would start, windows that would stick out of
the document fall away, and the rest are compared word by word. All of it
runs as Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm.storage import shared_table
from dimflow.session import read_table

WINDOW = 10
SHINGLE = 3

NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), upper, lower), NOT_A_WORD), "")


def shingles(words: Column, size: Column) -> Column:
    """Hashes of all runs of ``size`` consecutive words; none in shorter texts."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size)))


def item_windows(benchmark: DataFrame, window: int, id_col: str, text_col: str) -> DataFrame:
    """``item``, ``words``: every run of ``window`` words of each item, or the whole of a shorter one."""
    w = F.col("w")
    starts = F.sequence(F.lit(1), F.greatest(F.size(w) - window + 1, F.lit(1)))
    return (benchmark.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("w"))
                     .where(F.size(w) > 0)
                     .select("item", F.explode(F.transform(starts, lambda i: F.slice(w, i, window))).alias("words"))
                     .distinct())


def _document_shingles(docs: DataFrame, sizes: list[int]) -> DataFrame:
    """``id``, ``at`` (word, from 0) and ``shingle`` for every shingle of the given sizes."""
    w = docs.select("id", words(F.col("text")).alias("w"))
    parts = [w.select("id", F.posexplode(shingles(F.col("w"), F.lit(n))).alias("at", "shingle")) for n in sizes]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def window_index(docs: DataFrame, windows: DataFrame, sizes: list[int], shingle: int) -> DataFrame:
    """Each distinct window under its rarest shingle: ``shingle``, ``offset``, ``window`` and its ``words``.

    Rarity counts all occurrences in all documents.
    """
    size = F.least(F.size("words"), F.lit(shingle))
    tokens = shared_table(windows.select("words").distinct()
                                 .select("words", F.posexplode(shingles(F.col("words"), size)).alias("offset", "shingle")),
                          "windows")
    counts = (_document_shingles(docs, sizes).join(tokens.select("shingle").distinct(), "shingle")
              .groupBy("shingle").count())
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)), "offset", "shingle")).alias("rarest")
    return (tokens.join(counts, "shingle", "left").groupBy("words").agg(rarest)
                  .select("rarest.shingle", "rarest.offset", F.xxhash64("words").alias("window"), "words"))


def covered(hits: Column) -> Column:
    """Number of words inside any of the intervals (``start``, ``n``), each word once."""
    start = F.struct(F.lit(0).alias("reach"), F.lit(0).alias("total"))

    def add(acc: Column, hit: Column) -> Column:
        end = hit["start"] + hit["n"]
        return F.struct(F.greatest(acc["reach"], end).alias("reach"),
                        (acc["total"] + F.greatest(end - F.greatest(acc["reach"], hit["start"]), F.lit(0))).alias("total"))

    return F.aggregate(F.array_sort(hits), start, add, lambda acc: acc["total"])


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, shingle: int = SHINGLE,
                   id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Find every occurrence of benchmark windows in every document.

    Returns one row per row of ``docs``: the id, ``n_words``, ``n_hit``
    (words inside an occurring window) and ``items`` (sorted ids, as strings,
    of the items with occurring windows). NULL and empty texts have no words
    and no hits; items without words match nothing; an item without an id
    counts in ``n_hit`` only. Repeated and missing document ids are fine: each
    row is checked by its own text. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    windows = shared_table(item_windows(benchmark, window, item_id_col, item_text_col), "items")
    # A window shorter than a shingle is its own shingle: at most ``shingle`` sizes.
    sizes = sorted(r[0] for r in windows.select(F.least(F.size("words"), F.lit(shingle))).distinct().collect()) or [shingle]
    index = shared_table(window_index(texts, windows, sizes, shingle), "index")

    start = (F.col("at") - F.col("offset")).alias("start")
    found = (_document_shingles(texts, sizes).join(index, "shingle").select("id", start, "window", "words")
             .where("start >= 0").groupBy("id").agg(F.collect_set(F.struct("start", "window", "words")).alias("found")))

    w = F.col("w")
    exact = F.filter("found", lambda c: F.slice(w, c["start"] + 1, F.size(c["words"])) == c["words"])
    hits = F.coalesce(F.transform(exact, lambda c: F.struct(c["start"], F.size(c["words"]).alias("n"), c["window"])), F.array())
    checked = shared_table(
        texts.join(found.withColumnRenamed("id", "found_id"), F.col("id").eqNullSafe(F.col("found_id")), "left")
             .select("id", words(F.col("text")).alias("w"), "found")
             .select("id", F.size(w).cast("bigint").alias("n_words"), hits.alias("hits"))
             .select("id", "n_words", covered(F.col("hits")).cast("bigint").alias("n_hit"),
                     F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["window"]))).alias("windows")), "checked")

    owners = windows.select(F.xxhash64("words").alias("window"), "item")
    items = (checked.where("n_hit > 0").select("windows").distinct()
                    .select("windows", F.explode("windows").alias("window")).join(owners, "window")
                    .groupBy("windows").agg(F.array_sort(F.collect_set("item")).alias("items")))
    return (checked.join(items, "windows", "left")
                   .select(F.col("id").alias(id_col), "n_words", "n_hit", F.coalesce("items", F.array()).alias("items")))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document, and the items they come from."""
    docs, benchmark = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return benchmark_hits(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
