"""Mix sources to target weights, exact to the word.

Every document has a hash-random key. A source's words are taken in key order:
as many whole passes as its budget holds, and the rest up to a cut. To find the
cut, the keys of a source are split into even ranges, running sums over the
ranges tell in which one the budget ends, and only that range is sorted. The
documents themselves are never moved: each one compares its key with the cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow.llm.storage import shared_table
from dimflow.session import read_table

WORD = r"[^\x20\x09-\x0D]+"

#: Rows in a range of keys, on average over all sources.
RANGE_ROWS = 50_000


def cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``source`` and ``weight``: the distinct sources in code-point order, NULL last, weigh ``weights`` in turn."""
    (name,) = sources.columns
    last = F.col(name).asc_nulls_last()
    placed = shared_table(sources.distinct().repartitionByRange(last).sortWithinPartitions(last)
                                 .select(F.col(name).alias("source"), F.monotonically_increasing_id().alias("at")), "sources")
    part, within = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    parts = placed.groupBy(part.alias("part")).count()
    earlier = F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # one row per partition
    number = F.coalesce("earlier", F.lit(0)) + within
    return (placed.withColumn("part", part).join(parts.select("part", earlier.alias("earlier")), "part")
                  .select("source", F.element_at(F.lit([float(w) for w in weights]), (F.pmod(number, F.lit(len(weights))) + 1).cast("int")).alias("weight")))


def with_targets(sources: DataFrame, passes: int) -> DataFrame:
    """Add ``target``: each source's share by ``weight`` of all words, at most ``passes`` times its ``source_size``.

    What a full source cannot take is shared again by weight among the others.
    Shares are ``level * weight``; each round raises the level by what full
    sources leave over, until no further source is full.
    """
    cap = F.col("source_size") * passes
    total, level, full = sources.agg(F.sum("source_size")).first()[0] or 0, 0.0, -1
    while True:
        over = cap < F.lit(level) * F.col("weight")
        now, held, open_weight = sources.agg(F.count_if(over), F.sum(F.when(over, cap)), F.sum(F.when(~over, F.col("weight")))).first()
        if now == full or not open_weight:
            return sources.withColumn("target", F.least(cap.cast("double"), F.lit(level) * F.col("weight")))
        full, level = now, (total - (held or 0)) / open_weight


def source_cuts(sized: DataFrame, weights: DataFrame, passes: int) -> DataFrame:
    """One row per source: ``source_size``, ``target``, whole passes and where the last one ends.

    ``sized`` has ``source``, ``size`` and ``key``. Documents with a smaller key than
    ``cut`` are taken once more than ``whole`` times; those at the cut give ``rest`` of their ``unit`` words.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    known = weights.select(F.col("source").alias("_source"), "weight")
    sources = with_targets(shared_table(sizes.join(known, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight")), "sources"), passes)
    budget = F.round("target").cast("bigint")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0)).cast("bigint")
    sources = (sources.withColumn("whole", whole).withColumn("left", budget - F.col("whole") * F.col("source_size"))
                      .select(F.col("source").alias("_source"), "source_size", "target", "whole", "left"))

    bits = (sized.count() // RANGE_ROWS).bit_length()
    ranged = sized.withColumn("range", F.shiftright("key", 64 - bits) if bits else F.lit(0).cast("bigint"))
    same = F.col("source").eqNullSafe(F.col("_source"))

    def ending(sums: DataFrame, at: str) -> DataFrame:
        """The row of each source in whose words, summed in the order of ``at``, the budget ends."""
        before = F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy(at).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        return (sums.withColumn("before", before).join(sources.select("_source", "left"), same)
                    .where((F.col("before") <= F.col("left")) & (F.col("left") < F.col("before") + F.col("words"))))

    last = ending(ranged.groupBy("source", "range").agg(F.sum("size").alias("words")), "range").select(
        "_source", F.col("range").alias("_range"), F.col("before").alias("earlier"))
    inside = (ranged.join(last, same & (F.col("range") == F.col("_range")))
                    .groupBy("source", "earlier", "key").agg(F.sum("size").alias("words")))
    # The first row of the range starts where the ranges before it end.
    opened = inside.unionByName(inside.groupBy("source", "earlier").agg(F.lit(None).cast("bigint").alias("key"), F.max("earlier").alias("words")))
    cuts = ending(opened.select("source", "key", "words"), "key").where("key is not null").select(
        F.col("source").alias("_cut_source"), F.col("key").alias("cut"), (F.col("left") - F.col("before")).alias("rest"), F.col("words").alias("unit"))
    # Once stored, its size is known: unless there are very many sources, the documents need not be shuffled to meet it.
    return shared_table(sources.join(cuts, F.col("_source").eqNullSafe(F.col("_cut_source")), "left").drop("_cut_source", "left"), "cuts")


def _sized(docs: DataFrame, *columns: Column, id_col: str, source_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(*columns, F.col(source_col).alias("source"), F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("size"),
                       F.xxhash64(id_col, text_col).alias("key"))


def _taken() -> Column:
    size, key, cut = F.col("size"), F.col("key"), F.col("cut")
    last = F.when(key < cut, size).when(key == cut, F.floor(size * F.col("rest") / F.col("unit"))).otherwise(0)
    return (size * F.col("whole") + last).cast("bigint")


def mixed_sizes(docs: DataFrame, weights: DataFrame, passes: int = 3, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text") -> DataFrame:
    """How many words of every document a mix of the sources takes.

    The mix is as long as all documents together. ``weights`` has ``source``
    and ``weight``; each source gets its share, at most ``passes`` times its
    own size, and documents repeat where a share is larger than its source.
    Returns one row per document: its id, ``source``, ``size`` in words,
    ``source_size``, ``target`` and ``taken``. The choice depends on the data
    alone. A NULL source is a source; a source without a positive weight gives
    nothing; a NULL text has no words. Rows alike in id and text share what is
    taken of them evenly. An empty table stays empty.
    """
    sized = shared_table(_sized(docs, F.col(id_col).alias("id"), id_col=id_col, source_col=source_col, text_col=text_col), "sizes")
    joined = sized.join(source_cuts(sized.drop("id"), weights, passes), F.col("source").eqNullSafe(F.col("_source")))
    return joined.select(F.col("id").alias(id_col), "source", "size", "source_size", "target", _taken().alias("taken"))


def mixed_texts(docs: DataFrame, weights: DataFrame, passes: int = 3, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text") -> DataFrame:
    """The mix itself: a row of ``docs`` for each time it is taken, numbered in ``pass`` from 0.

    The document at a source's cut ends after its last word taken. Shares and
    odd rows are as in :func:`mixed_sizes`; a column ``pass`` of ``docs`` is replaced.
    """
    names = {"id_col": id_col, "source_col": source_col, "text_col": text_col}
    cuts = source_cuts(shared_table(_sized(docs, **names), "sizes"), weights, passes)
    rows = _sized(docs, F.struct("*").alias("row"), **names).join(cuts, F.col("source").eqNullSafe(F.col("_source")))
    uses = F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)
    words = F.least("size", F.col("taken") - F.col("pass") * F.col("size")).cast("int")
    spaced = F.regexp_extract_all(F.col(f"row.{text_col}"), F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    text = F.when(words == F.col("size"), F.col(f"row.{text_col}")).otherwise(F.array_join(F.slice(spaced, 1, words), ""))
    return (rows.withColumn("taken", _taken()).where("taken > 0").withColumn("pass", F.explode(uses))
                .select(*[(text if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in docs.columns if c != "pass"], "pass"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed so that their sources weigh 5, 2 and 1 in turn."""
    docs = read_table(spark, tables_dir, "documents")
    mix = mixed_sizes(docs, cycled_weights(docs.select("source"), (5, 2, 1)))
    return mix.select("doc_id", "size", "source_size", "target", "taken")
