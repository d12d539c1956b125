"""Which labelled documents a classifier may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents a model is fitted on at most; every document is scored.
MAX_LABELLED = 20_000


def held_out(id_col: str = "doc_id") -> Column:
    """True for the third of all documents that models never learn from."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(3)) == 1


def training_texts(docs: DataFrame, labels: DataFrame, label: str, max_labelled: int = MAX_LABELLED,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``max_labelled`` documents outside the held-out third.

    The chosen ids (16 bytes each) are broadcast, so the texts are not shuffled.
    """
    chosen = (labels.select(F.col(id_col).alias("_id"), F.col(label).alias("label"))
                    .where(F.col("label").isin(0, 1) & ~held_out("_id"))
                    .orderBy(F.xxhash64("_id"), "_id", "label").limit(max_labelled))
    return (docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
                .join(F.broadcast(chosen), "_id").select("text", "label"))
