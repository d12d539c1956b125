"""Stage text to typed rows, and the rules that reject a batch.

``conform`` projects staged text into the clean schema in one ``select``
(one generated-code stage, no shuffle). It keeps the original text in a
``_raw`` struct, which the winning-row order and the reports need.

A batch is the set of stage rows sharing ``_copy_data_ts``. A row offends
when a strict cast fails, a required column is NULL after casting, or a
text column is longer than its limit; one offending row rejects its whole
batch. Rejection depends only on the batch itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.spec import AUDIT_COLUMNS, BATCH, Entity

RAW = "_raw"


def conform(stage: DataFrame, entity: Entity, typed_already: Sequence[str] = (), also: Sequence[str] = ()) -> DataFrame:
    """Typed clean columns, the audit columns and the staged text.

    ``typed_already``: clean columns that ``stage`` holds beside the staged text, taken as they are.
    ``also``: further columns of ``stage`` to keep.
    """
    cols = []
    for f in entity.fields:
        if f.name in typed_already:
            cols.append(F.col(f.name))
        elif f.stage is not None:
            cols.append(f.parse(F.col(f.stage)).cast(f.dtype).alias(f.name))
    raw = F.struct(*[F.col(s) for s in entity.stage_columns]).alias(RAW)
    typed = stage.select(*cols, *[F.col(a) for a in AUDIT_COLUMNS], raw, *also)
    if entity.enrich is not None:
        typed = entity.enrich(typed)
    return typed.select(*entity.business_columns, *AUDIT_COLUMNS, RAW, *also)


def cast_failures(entity: Entity) -> list[tuple[str, Column]]:
    """(column, condition) for each strict field whose present text failed to parse."""
    out = []
    for f in entity.fields:
        if f.strict and f.stage is not None:
            out.append((f.name, F.col(f"{RAW}.{f.stage}").isNotNull() & F.col(f.name).isNull()))
    return out


def rule_violations(entity: Entity) -> list[tuple[str, str, Column]]:
    """(column, rule, condition) for NOT NULL and maximum-length rules.

    A NULL caused by a failed strict cast is a cast failure, not a NOT NULL
    violation, so it is left out here.
    """
    out = []
    for f in entity.fields:
        if f.required:
            cond = F.col(f.name).isNull()
            if f.strict and f.stage is not None:
                cond = cond & F.col(f"{RAW}.{f.stage}").isNull()
            out.append((f.name, "not_null", cond))
        if f.max_len is not None:
            out.append((f.name, "max_length", F.coalesce(F.char_length(F.col(f.name)) > f.max_len, F.lit(False))))
    return out


def offends(entity: Entity) -> Column:
    """True for a row that rejects its batch."""
    conds = [c for _, c in cast_failures(entity)] + [c for _, _, c in rule_violations(entity)]
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def batch_status(typed: DataFrame, entity: Entity, *more: Column) -> DataFrame:
    """One row per batch: ``batch_ts``, ``rows``, ``bad_rows``, ``rejected``, and ``more`` aggregates.

    A partial-then-final aggregate; its output has one row per load run, so
    it stays small however large the stage table grows.
    """
    bad = offends(entity)
    return (typed.groupBy(F.col(BATCH).alias("batch_ts"))
                 .agg(F.count(F.lit(1)).alias("rows"),
                      F.sum(F.when(bad, 1).otherwise(0)).cast("bigint").alias("bad_rows"), *more)
                 .withColumn("rejected", F.col("bad_rows") > 0))


def rejected_batch_list(typed: DataFrame, entity: Entity) -> list:
    """Batch timestamps that are rejected, collected to the driver.

    There is at most one value per load run, so the list stays tiny at any
    data size, and it lets the applied-rows filter reach the Parquet scan as
    a pushed predicate.
    """
    return [r[0] for r in typed.filter(offends(entity)).select(F.col(BATCH)).distinct().collect()]


def applied_rows(typed: DataFrame, entity: Entity, rejected: list | None = None) -> DataFrame:
    """Stage rows of the batches that are not rejected (``rejected``: the
    rejected batch list when the caller already has it)."""
    if rejected is None:
        rejected = rejected_batch_list(typed, entity)
    if not rejected:
        return typed
    return typed.filter(~F.col(BATCH).isin(rejected))


def with_defaults(df: DataFrame, defaults: dict[str, object], types: dict[str, str] | None = None) -> DataFrame:
    """Add each column of ``defaults`` that ``df`` lacks, holding its default
    value. Columns present keep their values, an explicit NULL included,
    as an INSERT that lists them would."""
    types = types or {}
    out = df
    for name, value in defaults.items():
        if name not in df.columns:
            lit = F.lit(value)
            out = out.withColumn(name, lit.cast(types[name]) if name in types else lit)
    return out
