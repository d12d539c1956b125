"""Digest of the attributes that a dimension version describes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_sha1_hex(*cols: Column | str) -> Column:
    """Lower-case hex SHA-1 of the values' text joined with no separator;
    NULL when any value is NULL (dates render as ``yyyy-MM-dd``)."""
    return F.sha1(F.concat(*[_c(c).cast("string") for c in cols]))
