"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from dimflow.session import ensure_checkpoint_dir


def shared_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage, so a lost executor never repeats the work before it, and
    gives Spark the true size of the table when it picks a join.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
