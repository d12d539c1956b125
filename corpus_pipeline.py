"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables folder) and returns a DataFrame; its
result is written before the next stage reads it. All stages but the last keep
the columns of ``documents``. Rows without a ``doc_id`` pass the stages that
drop documents, since nothing can name them for removal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm.decontamination import benchmark_hits
from dimflow.llm.packing import byte_bpe_vocabulary, pack_documents
from dimflow.llm.secrets import redact
from dimflow.llm.simhash import near_duplicates
from dimflow.llm.storage import shared_table
from dimflow.llm.toxicity import REJECT_AT, fit_toxicity, score_toxicity
from dimflow.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose toxicity score reaches the rejection threshold."""
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    scored = score_toxicity(docs.select(F.struct("*").alias("doc"), F.col("text").alias("_text")), model, "_text")
    return scored.where(F.col("score") < REJECT_AT).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates."""
    repeated = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    leaked = benchmark_hits(docs, read_table(spark, tables_dir, "benchmark")).where("n_hit > 0").select("doc_id")
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask credentials in the texts and count the characters of changed texts anew."""
    clean = docs.select(F.struct("*").alias("doc"), redact(F.col("text")).alias("clean"))
    columns = {c: F.col("doc")[c] for c in docs.columns} | {"text": F.col("clean")}
    if "n_chars" in columns:
        changed = ~F.col("clean").eqNullSafe(F.col("doc.text"))
        columns["n_chars"] = F.when(changed, F.length("clean").cast("bigint")).otherwise(F.col("doc.n_chars"))
    return clean.select(*[c.alias(name) for name, c in columns.items()])


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of all remaining documents with their places in training sequences."""
    return pack_documents(docs, byte_bpe_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; every stage's result is a table in shared storage."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = shared_table(stage(spark, docs, tables_dir), name)
    return docs
