"""Apply a published change feed to a clean snapshot.

The new image of a key is its latest INSERT image; keys without one keep
their snapshot row. This is the law every change feed must satisfy, and
the incremental loader uses it to build the next snapshot from the feed it
has just written instead of recomputing the fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.operators.upsert import ACTION, BATCH_TS
from dimflow.spec import Entity


def apply_changes(entity: Entity, snapshot: DataFrame | None, feed: DataFrame) -> DataFrame:
    """Clean table after applying ``feed`` to ``snapshot`` (None: empty)."""
    keys = list(entity.keys)
    cols = entity.clean_columns
    body = [c for c in cols if c not in keys]
    latest = (feed.filter(F.col(ACTION) == "INSERT")
                  .groupBy(*keys)
                  .agg(F.max_by(F.struct(*body), F.col(BATCH_TS)).alias("_r"))
                  .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in body])
                  .select(*cols))
    if snapshot is None:
        return latest
    kept = snapshot.select(*cols).join(latest.select(*keys), keys, "left_anti")
    return kept.unionByName(latest)
