"""Packing documents into training sequences of fixed length.

Documents are cut into full sequences and one shorter piece each. Which
shorter pieces share a sequence is a cutting-stock problem over the histogram
of their lengths (:mod:`dimflow.llm.patterns`). Its patterns are dealt to the
pieces by their rank among all pieces of the same length, so a piece's place
follows from its length and rank alone and no tokens are moved.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow.llm.patterns import cut_patterns
from dimflow.llm.storage import shared_table
from dimflow.llm.tokens import encoder
from dimflow.session import read_table

CAPACITY = 1024

#: Ends every document.
END_ID = 0

#: Rows of (length, task) counts up to which they are broadcast, 24 bytes each; beyond, the pieces are shuffled.
MAX_BROADCAST = 1_000_000

PIECES = ("id {id}, start bigint, length bigint, tokens binary, doc_tokens bigint, part int, place bigint")


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of all documents, ``capacity`` long but for the last of each.

    ``place`` numbers the pieces of one length within the task ``part``.
    """
    fields = pa.schema([("start", pa.int64()), ("length", pa.int64()), ("tokens", pa.binary()),
                        ("doc_tokens", pa.int64()), ("part", pa.int32()), ("place", pa.int64())])
    end = np.array([END_ID], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, placed = encoder(vocabulary).encode, TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):  # tokens take more room than their text
                some, source, rows = batch.slice(at, 256), [], []
                for i, text in enumerate(some.column(1).to_pylist()):
                    ids = encode(text or "") + end
                    for start in range(0, len(ids) // 4, capacity):
                        piece = ids[4 * start:4 * (start + capacity)]
                        source.append(i)
                        rows.append((start, n := len(piece) // 4, piece, len(ids) // 4, part, placed[n]))
                        placed[n] += 1
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), fields)]
                yield pa.RecordBatch.from_arrays([some.column(0).take(pa.array(source)), *columns], ["id", *fields.names])

    return docs.mapInArrow(cut, PIECES.format(id=docs.schema[0].dataType.simpleString()))


class Places:
    """Where the piece of a given length and rank goes."""

    def __init__(self, patterns: list[tuple[list[int], int]]):
        rows, taken, base = [], Counter(), 0
        for lengths, times in patterns:
            offset = 0
            for n, alike in sorted(Counter(lengths).items(), reverse=True):
                rows.append((n, taken[n], alike, base, offset))
                taken[n] += alike * times
                offset += n * alike
            base += times
        self.rows = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece."""
        at = np.searchsorted((self.rows[:, 0] << 48) + self.rows[:, 1], (length << 48) + rank, side="right") - 1
        _, first, alike, base, offset = self.rows[at].T
        return base + (rank - first) // alike, offset + (rank - first) % alike * length


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut documents into pieces and place every piece in a sequence.

    Returns one row per piece: the id, ``start`` (its document's tokens before
    it), ``length``, ``tokens`` (little-endian uint32 ids), ``tokens_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence. Offsets
    leave no gap; only the end of a sequence may need padding. Every document
    ends with id 0, so NULL and empty texts are one piece of one token.
    Repeated rows are packed as often as they occur; an empty table gives no
    rows; other columns are not read.
    """
    pieces = shared_table(cut_documents(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), vocabulary, capacity)
                          .withColumn("tokens_crc32", F.crc32("tokens")), "pieces")
    counts = shared_table(pieces.groupBy("length", "part").count(), "lengths")
    by_length = counts.groupBy("length").agg(F.sum("count").alias("n"), F.count("part").alias("parts")).collect()
    places = Places(cut_patterns({r.length: r.n for r in by_length}, capacity))

    @F.pandas_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = places.find(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    if sum(r.parts for r in by_length) <= MAX_BROADCAST:
        before = F.broadcast(before)
    return (pieces.join(before, ["length", "part"]).withColumn("at", place("length", F.col("before") + F.col("place")))
                  .select(F.col("id").alias(id_col), "start", "length", "tokens", "tokens_crc32", "doc_tokens", "at.*"))


def byte_bpe_vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packing_digest(pieces: DataFrame) -> DataFrame:
    """Places of all pieces, with a checksum in place of the tokens."""
    return pieces.select("doc_id", "start", "length", F.col("tokens_crc32").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of at most 1024 tokens."""
    return packing_digest(pack_documents(read_table(spark, tables_dir, "documents"), byte_bpe_vocabulary()))
