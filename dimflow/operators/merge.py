"""A general MERGE for DataFrames.

``merge`` applies ordered, conditional WHEN MATCHED / WHEN NOT MATCHED
clauses of a source to a target and returns the target after the merge.
Every condition is judged against the target as it was before the merge;
the first clause whose condition holds wins, and a row that no clause
takes is left as it was. Plain Parquet tables cannot be merged in place, so
the merge is one full outer join of target and source on the keys followed
by one projection that picks each row's clause.

Two source rows matching one target row make the merge ambiguous; such a
row fails the job (``raise_error``) instead of applying an arbitrary one.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class When:
    """One clause. ``condition`` may use ``t.<col>`` (target) and ``s.<col>``
    (source) references; ``values`` maps target columns to expressions
    (columns left out keep the target value on update, NULL on insert);
    ``delete`` removes the matched target row."""

    condition: Column | None = None
    values: dict[str, Column] = field(default_factory=dict)
    delete: bool = False


def t(name: str) -> Column:
    """A target column inside a merge clause."""
    return F.col(f"_t.{name}")


def s(name: str) -> Column:
    """A source column inside a merge clause."""
    return F.col(f"_s.{name}")


def merge(target: DataFrame, source: DataFrame, on: list[str], matched: list[When],
          not_matched: list[When]) -> DataFrame:
    """The target after merging ``source`` into it."""
    cols = target.columns
    tgt = target.select(*on, F.struct(*cols).alias("_t"))
    src = source.select(*on, F.struct(*source.columns).alias("_s"))
    j = tgt.join(src, on, "full_outer")
    both = F.col("_t").isNotNull() & F.col("_s").isNotNull()
    only_src = F.col("_t").isNull()

    dup = F.count(F.col("_s")).over(Window.partitionBy(*on)) > 1
    j = j.withColumn("_ambiguous", F.col("_t").isNotNull() & dup)

    # Index of the clause each row takes (0 = none).
    def pick(clauses: list[When], applies: Column) -> Column:
        out = F.lit(0)
        for i, c in reversed(list(enumerate(clauses, start=1))):
            cond = applies if c.condition is None else applies & F.coalesce(c.condition, F.lit(False))
            out = F.when(cond, F.lit(i)).otherwise(out)
        return out

    j = j.withColumn("_m", pick(matched, both)).withColumn("_n", pick(not_matched, only_src))

    def value(col: str) -> Column:
        out = F.when(F.col("_t").isNotNull(), F.col(f"_t.{col}"))
        for i, c in enumerate(matched, start=1):
            if not c.delete and col in c.values:
                out = F.when(F.col("_m") == i, c.values[col]).otherwise(out)
        for i, c in enumerate(not_matched, start=1):
            expr = c.values.get(col, F.lit(None))
            out = F.when(F.col("_n") == i, expr).otherwise(out)
        return out.alias(col)

    deleted = reduce(lambda a, b: a | b, [F.col("_m") == i for i, c in enumerate(matched, start=1) if c.delete],
                     F.lit(False))
    keep = (F.col("_t").isNotNull() & ~deleted) | (F.col("_n") > 0)
    # The check is part of the row filter, which no later column selection can prune.
    checked = F.when(F.col("_ambiguous") & (F.col("_m") > 0),
                     F.raise_error(F.lit("merge: several source rows match one target row"))).otherwise(keep)
    return j.filter(checked).select(*[value(c) for c in cols])
