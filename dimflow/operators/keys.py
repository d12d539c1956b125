"""Surrogate keys and version keys, numbered where the rows already are.

Rows are dealt by slices of their business key. Within a slice the keys that a
batch brings in are ranked; the key's number is made of that rank, the slice,
and the count of rows staged before the batch, which no rank can exceed. So keys
are unique, grow with load order and depend on the data alone, and numbering
needs neither a join nor another shuffle. The numbers have gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.spec import BATCH

#: Slices that business keys are dealt into, by the first hex digits of their digest.
SLICE_DIGITS = 4
SLICES = 16 ** SLICE_DIGITS

SLICE = "_slice"

#: Rows staged before a row's batch.
BASE = "_base"


def key_column(cols: Sequence[str]) -> Column:
    """Business key as plain decimal text; a composite key is joined with ``|``."""
    if len(cols) == 1:
        return F.col(cols[0]).cast("string")
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def key_slice(cols: Sequence[str]) -> Column:
    """The slice of a business key, from 0 to ``SLICES`` - 1."""
    digest = F.md5(key_column(cols).cast("binary"))
    return F.conv(F.substring(digest, 1, SLICE_DIGITS), 16, 10).cast("int").alias(SLICE)


def batch_bases(spark: SparkSession, runs: Sequence[tuple], start: int = 0) -> DataFrame:
    """``BATCH`` and ``BASE`` for batches given as (time, rows), after ``start`` earlier rows; one row per load run."""
    values, at = [], start
    for batch, rows in sorted(runs):
        values.append(f"(TIMESTAMP_NTZ '{batch}', {at}L)")
        at += rows
    known = ", ".join(values) or "(CAST(NULL AS TIMESTAMP_NTZ), 0L)"
    return spark.sql(f"SELECT * FROM VALUES {known} AS runs({BATCH}, {BASE})")


def number(rank: Column, base: Column | str = BASE) -> Column:
    """Key of the row with this rank, from 1, among those of its slice and batch."""
    base = F.col(base) if isinstance(base, str) else base
    return ((base + rank) * SLICES + F.col(SLICE)).cast("bigint")


def number_sql(stage: str, batch: str, key_text: str, keys: str) -> str:
    """The same number in reference SQL (DuckDB dialect): ``batch`` names a column, ``stage`` the staged table."""
    part = f"CAST('0x' || substr(md5({key_text}), 1, {SLICE_DIGITS}) AS INTEGER)"
    return (f"((SELECT count(*) FROM {stage} earlier WHERE earlier.{BATCH} < {batch})"
            f" + dense_rank() OVER (PARTITION BY {batch}, {part} ORDER BY {keys})) * {SLICES} + {part}")
