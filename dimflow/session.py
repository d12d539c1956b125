"""Session settings the warehouse jobs rely on, and where they keep state."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Wall-clock timestamps are stored without zone; pin the session to UTC so
# that TIMESTAMP values read and print as the wall-clock text they came from.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`SESSION_SETTINGS` to ``spark`` (idempotent)."""
    for k, v in SESSION_SETTINGS.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    return spark


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """``SELECT *`` of one warehouse table stored as ``<dir>/<name>.parquet``."""
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    The setting is read from the session. Only when it is unset, as in a
    local test session, a folder under the system temporary directory is
    chosen, so that ``checkpoint()`` works there too.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        import tempfile
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dimflow-"))
        root = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for a job's own state, under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark)
    path = f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back, for plans that use it several times."""
    path = f"{work_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_rows(spark: SparkSession, rows: list[tuple], ddl: str):
    """A small DataFrame of literal rows (a JVM-side local relation, so no
    Python worker runs when it is read). For bounded driver-side lists only:
    batch statuses, commit markers, schema listings."""
    from datetime import date, datetime

    from pyspark.sql import functions as F
    from pyspark.sql.types import _parse_datatype_string

    schema = _parse_datatype_string(ddl)

    def value(v, dtype):
        if v is None:
            return F.lit(None).cast(dtype)
        if isinstance(v, (datetime, date)):
            return F.lit(v.isoformat(sep=" ") if isinstance(v, datetime) else v.isoformat()).cast(dtype)
        return F.lit(v).cast(dtype)

    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    structs = [F.struct(*[value(v, f.dataType).alias(f.name) for v, f in zip(r, schema.fields)]) for r in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
