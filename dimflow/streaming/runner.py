"""Incremental, restartable entity loads over the persistent warehouse.

``run_load`` applies every stage batch newer than the clean layer's saved
position: it publishes the change feed of the new batches, and brings the clean
table and the dimension up to date from that feed. A run reads and rewrites only
the parts that its keys belong to. Because each layer keeps its own position, a
load stopped at any point resumes where it stopped: nothing is applied twice and
nothing is lost, and versions keep their own batch time (never the restart time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators.apply import apply_changes
from dimflow.operators.conform import batch_status, conform
from dimflow.operators.governance import tag
from dimflow.operators.keys import BASE, SLICE, batch_bases, key_slice
from dimflow.operators.scd2 import LATEST, OUTCOMES, dimension_columns, dimension_from_changes, first_versions, outcomes
from dimflow.operators.upsert import apply_batches, winning_rows
from dimflow.session import local_rows
from dimflow.spec import BATCH, Entity
from dimflow.streaming.warehouse import PART, Warehouse, token

CHANGE_COLUMNS = ("_action", "_is_update", "_batch_ts")


class LoadStopped(RuntimeError):
    """Raised when a load is asked to stop between the clean and dimension writes."""


def store_changes(wh: Warehouse, entity: Entity, b, feed: DataFrame) -> DataFrame:
    """Write change rows with what versions are numbered from; returns them read back."""
    more = [c for c in feed.columns if c in OUTCOMES]
    return wh.write("changes", entity.name, b, tag(feed.select(*entity.clean_columns, *CHANGE_COLUMNS, SLICE, BASE, *more), entity.tags))


def store_clean(wh: Warehouse, entity: Entity, rows: DataFrame, gather: bool = True) -> None:
    """Replace the parts of the clean table that ``rows`` belong to."""
    put = wh.replace_parts if gather else wh.fill_parts
    put("clean", entity.name, tag(rows.select(*entity.clean_columns, wh.part(key_slice(entity.keys))), entity.tags))


def store_versions(wh: Warehouse, entity: Entity, b, versions: DataFrame, gather: bool = True) -> None:
    """Replace the current versions in the parts concerned, and add those that the run up to ``b`` closed."""
    dim = entity.dimension
    part = F.when(F.col(dim.current), wh.part(key_slice(entity.keys))).otherwise(F.lit(f"b{token(b)}"))
    put = wh.replace_parts if gather else wh.fill_parts
    put("dim", entity.name, tag(versions.select(*dimension_columns(entity), part.alias(PART)), entity.tags))


def resume(wh: Warehouse, entity: Entity) -> None:
    """Bring clean table and dimension up to the committed change feed.

    A stopped run may have left parts half replaced, so those it touched are
    built anew from all change rows of their keys.
    """
    name = entity.name

    def pending(layer: str, upto):
        at = wh.position(name, layer)
        if upto is None or (at is not None and at >= upto):
            return None
        parts = {p for m in wh.committed(name, "changes") if (at is None or m.b > at) and m.b <= upto for p in m.parts}
        return wh.read_changes(name, upto=upto, numbered=True).where(wh.part(F.col(SLICE)).isin(list(parts)))

    done = wh.committed(name, "changes")
    feed = pending("clean", done[-1].b if done else None)
    if feed is not None:
        store_clean(wh, entity, apply_changes(entity, None, feed))
        wh.commit("clean", name, done[-1].b, done[-1].rows)
    end, versioned = wh.position(name, "clean"), wh.position(name, "dim")
    feed = pending("dim", end) if entity.dimension else None
    if feed is not None:
        closed = F.col(entity.dimension.end)
        late = F.lit(True) if versioned is None else closed.isNull() | (closed.cast("timestamp_ntz") > F.lit(versioned))
        store_versions(wh, entity, end, dimension_from_changes(entity, feed).where(late))
        wh.commit("dim", name, end)


def run_load(spark: SparkSession, entity: Entity, stage: DataFrame, root: str, upto=None,
             batches_per_run: int | None = None, stop_before_dimension: bool = False, wh: Warehouse | None = None) -> Warehouse:
    """Apply the stage batches newer than the saved clean position (and at
    most ``upto``), ``batches_per_run`` at a time (all at once by default).

    Pass the warehouse ``wh`` of an earlier run to spare reading its progress again.
    """
    wh = wh or Warehouse(spark, root)
    name = entity.name
    resume(wh, entity)
    done = wh.committed(name, "clean")
    typed = conform(stage, entity)
    if done:
        typed = typed.filter(F.col(BATCH) > F.lit(done[-1].b))
    if upto is not None:
        typed = typed.filter(F.col(BATCH) <= F.lit(upto).cast("timestamp_ntz"))
    status = batch_status(typed, entity, F.collect_set(wh.part(key_slice(entity.keys))).alias("parts"))
    runs = sorted(status.collect(), key=lambda r: r.batch_ts)  # one row per load run
    applied = [r for r in runs if not r.rejected]
    rejected = [r for r in runs if r.rejected]
    if runs:
        wh.commit("stage", name, runs[-1].batch_ts)
    if rejected:
        bad = [(r.batch_ts, r.bad_rows) for r in rejected]
        wh.write("rejected", name, rejected[-1].batch_ts, local_rows(spark, bad, "batch_ts timestamp_ntz, bad_rows bigint"))
        wh.commit("rejected", name, rejected[-1].batch_ts)
    earlier = done[-1].rows if done else 0
    bases = batch_bases(spark, [(r.batch_ts, r.rows) for r in runs], earlier)
    step = batches_per_run or max(len(applied), 1)
    for i in range(0, len(applied), step):
        chunk = applied[i:i + step]
        end, parts = chunk[-1].batch_ts, sorted({p for r in chunk for p in r.parts})
        rows = earlier + sum(r.rows for r in runs if r.batch_ts <= end)
        winners = winning_rows(typed.filter(F.col(BATCH).isin([r.batch_ts for r in chunk])), entity)
        before = wh.read("clean", name, parts)
        first = before is None  # its change rows tell all that the other layers need, without another shuffle
        changes = apply_batches(entity, winners, bases, before).changes
        feed = store_changes(wh, entity, end, outcomes(entity, changes) if first else changes)
        wh.commit("changes", name, end, rows, parts)
        store_clean(wh, entity, feed.where(LATEST) if first else apply_changes(entity, before, feed), gather=not first)
        wh.commit("clean", name, end, rows)
        if stop_before_dimension and i + step >= len(applied):
            raise LoadStopped(f"{name}: stopped after the clean write of {end}")
        if entity.dimension is not None:
            versions = first_versions(entity, feed) if first else dimension_from_changes(entity, feed, wh.read("dim", name, parts))
            store_versions(wh, entity, end, versions, gather=not first)
            wh.commit("dim", name, end)
    return wh


def full_refresh(spark: SparkSession, entity: Entity, stage: DataFrame, root: str) -> Warehouse:
    """Empty the entity's clean table and dimension, then reload every stage batch."""
    Warehouse(spark, root).reset(entity.name)
    return run_load(spark, entity, stage, root)
