"""Change-feed operators: net effect of several batches, per-column
differences of overwrites, and a consumer of the rows it has not yet read."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators.keys import SLICE
from dimflow.operators.upsert import ACTION, BATCH_TS, IS_UPDATE, PREV, SEED, STATE, STEP, Upsert
from dimflow.spec import AUDIT_COLUMNS, Entity


def net_changes(up: Upsert, after) -> DataFrame:
    """Net effect of the batches later than ``after``, as change rows.

    (INSERT, false) for a new key; (DELETE, true) and (INSERT, true) with the
    first old and the last new row of a key that differs in any column (NULL
    equals NULL); nothing for other keys, however often they changed between.
    The states of a key lie together already, so this only adds an aggregate.
    """
    e = up.entity
    keys, body = list(e.keys), [c for c in (*e.business_columns, *AUDIT_COLUMNS) if c not in e.keys]
    ends = (up.states.where(~F.col(SEED) & (F.col(STEP) > F.lit(after).cast("timestamp_ntz")))
              .groupBy(SLICE, *keys, e.surrogate_key)
              .agg(F.min_by(PREV, STEP).alias("_b"), F.max_by(STATE, STEP).alias("_a")))
    old, new = F.col("_b"), F.col("_a")
    changed = old.isNotNull() & ~old.eqNullSafe(new)
    events = F.filter(F.array(
        F.when(changed, F.struct(F.lit("DELETE").alias("x"), F.lit(True).alias("u"), old.alias("r"))),
        F.when(changed | old.isNull(), F.struct(F.lit("INSERT").alias("x"), old.isNotNull().alias("u"), new.alias("r")))),
        lambda x: x.isNotNull())
    images = ends.select(*keys, e.surrogate_key, F.explode(events).alias("_e"))
    return images.select(*keys, e.surrogate_key, *[F.col(f"_e.r.{c}").alias(c) for c in body],
                         F.col("_e.x").alias(ACTION), F.col("_e.u").alias(IS_UPDATE)).select(*e.clean_columns, ACTION, IS_UPDATE)


def changed_columns(entity: Entity, changes: DataFrame, tracked: list[str]) -> DataFrame:
    """Per overwrite (key, batch), the tracked columns whose value changed,
    in ``tracked`` order; NULL against a value counts as a change."""
    keys = list(entity.keys)
    pairs = (changes.filter(F.col(IS_UPDATE))
                    .groupBy(*keys, BATCH_TS)
                    .agg(F.max_by(F.struct(*tracked), F.col(ACTION) == "DELETE").alias("_old"),
                         F.max_by(F.struct(*tracked), F.col(ACTION) == "INSERT").alias("_new")))
    names = F.array(*[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in tracked])
    return pairs.select(*keys, F.col(BATCH_TS).alias("batch_ts"),
                        F.filter(names, lambda x: x.isNotNull()).alias("changed_columns"))


class ChangeConsumer:
    """A reader of a change feed with a saved position (the last batch it
    is done with), kept as a small Parquet table under ``root``, which may be on
    any file system Spark reads. Every move appends a row; the last one counts.

    ``peek`` hands out the unread rows and leaves the position alone; only
    ``acknowledge`` moves it. A consumer that fails in between gets the same
    rows again. What it made of them can be named in the same move, so that
    its result and its position never disagree.
    """

    MOVE = "move int, batch_ts string, result string"

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/{name}.position"
        self._last: tuple | None = None

    def last_move(self) -> tuple[int, str | None, str | None]:
        """Number, batch and result of the last move; read once, as no other consumer may move this position."""
        if self._last is None:
            try:
                row = self.spark.read.schema(self.MOVE).parquet(self.path).orderBy(F.desc("move")).first()
            except AnalysisException:
                row = None
            self._last = tuple(row) if row else (0, None, None)
        return self._last

    def position(self) -> str | None:
        return self.last_move()[1]

    def acknowledge(self, batch_ts: str, result: str | None = None) -> None:
        """Count all rows up to ``batch_ts`` as consumed, with ``result`` as their outcome."""
        move = self.last_move()[0] + 1
        (self.spark.range(1).select(F.lit(move).alias("move"), F.lit(batch_ts).alias("batch_ts"), F.lit(result).cast("string").alias("result"))
             .coalesce(1).write.mode("append").parquet(self.path))
        self._last = move, batch_ts, result

    def seek(self, batch_ts: str) -> None:
        """Set the position explicitly (e.g. a consumer that stopped at a known batch)."""
        self.acknowledge(batch_ts)

    def peek(self, feed: DataFrame) -> DataFrame:
        pos = self.position()
        if pos is None:
            return feed
        return feed.filter(F.col(BATCH_TS) > F.lit(pos).cast("timestamp_ntz"))

    def consume(self, feed: DataFrame, use: Callable[[DataFrame], str | None]) -> bool:
        """Give the unread rows to ``use`` and acknowledge them once it returns, with what it returns.

        Returns whether there were any.
        """
        rows = self.peek(feed)
        last = rows.agg(F.max(BATCH_TS)).collect()[0][0]
        if last is None:
            return False
        self.acknowledge(str(last), use(rows.filter(F.col(BATCH_TS) <= F.lit(last))))
        return True
