"""Daily delivery totals per agent, kept current from the delivery change feed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.entities import DELIVERY
from dimflow.operators.changes import ChangeConsumer
from dimflow.operators.upsert import ACTION, BATCH_TS
from dimflow.plans.loads import DELIVERY_LOAD_SQL, _load
from dimflow.session import stored, work_dir
from dimflow.streaming.runner import run_load

GROUP = ("delivery_agent_id_fk", "work_date")
STATUSES = ("delivered", "cancelled", "returned")

# Reference SQL (DuckDB dialect): the totals counted from the final clean deliveries.
DELIVERY_TOTALS_SQL = (
    "SELECT delivery_agent_id_fk, CAST(created_date AS DATE) AS work_date, count(*) AS deliveries, "
    + ", ".join(f"count(*) FILTER (lower(trim(delivery_status)) = '{s}') AS {s}" for s in STATUSES)
    + " FROM (" + DELIVERY_LOAD_SQL + ") GROUP BY ALL")


def adjusted_totals(totals: DataFrame | None, changes: DataFrame) -> DataFrame:
    """``totals`` (None: empty) with old images of deliveries taken off and new ones added."""
    sign = F.when(F.col(ACTION) == "DELETE", -1).otherwise(1)
    status = F.lower(F.trim("delivery_status"))
    moves = changes.select("delivery_agent_id_fk", F.to_date("created_date").alias("work_date"), sign.cast("bigint").alias("deliveries"),
                           *[F.when(status == s, sign).otherwise(0).cast("bigint").alias(s) for s in STATUSES])
    both = moves if totals is None else totals.unionByName(moves)
    return both.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in ("deliveries", *STATUSES)]).where("deliveries > 0")


def by_batch(changes: DataFrame) -> DataFrame:
    """What the totals need of the change rows, stored in order of their batch, so that an update opens only its own rows."""
    needed = changes.select("delivery_agent_id_fk", "created_date", "delivery_status", ACTION, BATCH_TS)
    return stored(needed.sortWithinPartitions(BATCH_TS), "delivery-changes")


class DeliveryTotals:
    """Stored totals that follow the change feed. A new version of them is
    written beside the old one and takes its place with the consumer's move."""

    def __init__(self, spark, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.consumer = ChangeConsumer(spark, root, "delivery_totals")

    def read(self) -> DataFrame | None:
        _, _, current = self.consumer.last_move()
        return self.spark.read.parquet(current) if current else None

    def store(self, changes: DataFrame) -> str:
        """Write the totals after ``changes``; returns where."""
        number, _, current = self.consumer.last_move()
        before = self.spark.read.parquet(current) if current else None
        path = f"{self.root}/totals/{number + 1}-{uuid.uuid4().hex[:12]}"
        adjusted_totals(before, changes).write.parquet(path)
        return path

    def update(self, feed: DataFrame) -> bool:
        """Take in the change rows not read yet; returns whether there were any."""
        return self.consumer.consume(feed, self.store)


class UpdateFailed(RuntimeError):
    """Raised by an update that is asked to fail after reading its rows."""


def delivery_totals_from_changes(spark, tables_dir, fail_at: int | None = None):
    """Deliveries per agent and day, updated after every batch from the changes alone.

    The update number ``fail_at`` (the middle one by default) fails once after storing its totals, and is repeated.
    """
    load = _load(spark, tables_dir, DELIVERY)
    root = work_dir(spark, "delivery-totals")
    published = run_load(spark, DELIVERY, load.stage, root).read_changes("delivery")
    feed = by_batch(published) if published is not None else None
    totals = DeliveryTotals(spark, root)
    batches = [r.batch_ts for r in sorted(load.runs, key=lambda r: r.batch_ts) if not r.rejected]
    fail_at = len(batches) // 2 if fail_at is None else fail_at

    def fail(changes: DataFrame) -> str:
        raise UpdateFailed(totals.store(changes))

    for i, batch in enumerate(batches):
        published = feed.where(F.col(BATCH_TS) <= F.lit(batch))
        if i == fail_at:
            try:
                totals.consumer.consume(published, fail)
            except UpdateFailed:
                pass
        totals.update(published)
    current = totals.read()
    return current if current is not None else adjusted_totals(None, load.changes)
