"""Recompute single keys in all layers of the warehouse: after a correction of
the stage table, or when rows of a batch arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.operators.apply import apply_changes
from dimflow.operators.conform import conform
from dimflow.operators.keys import batch_bases
from dimflow.operators.scd2 import LATEST, dimension_columns, dimension_from_changes, first_versions
from dimflow.operators.upsert import apply_batches, winning_rows
from dimflow.plans.loads import EntityLoad
from dimflow.spec import BATCH, Entity
from dimflow.streaming.runner import store_changes, store_clean, store_versions
from dimflow.streaming.warehouse import Warehouse

#: Up to so many keys are sent to every task, and the layers are searched for them where they lie.
FEW = 2_000_000


def sought(keys: DataFrame) -> DataFrame:
    """Persisted ``keys`` as the right side of a join with a whole layer: without a shuffle of the layer where they are few."""
    return F.broadcast(keys) if keys.count() <= FEW else keys


def replace_keys(wh: Warehouse, entity: Entity, stage: DataFrame | None, gone: DataFrame, corrected: EntityLoad | None = None) -> None:
    """Replace everything the layers of ``entity`` hold on the keys in ``gone``.

    ``stage`` is the corrected stage table, to be stored with the layers (None: it is
    kept elsewhere). ``corrected`` is the load of it,
    whose batches now apply to these keys; without it the keys vanish. Known
    keys keep their surrogate key, all other keys their rows. The corrected
    layers form a new epoch; should the job stop in between, ``run_load`` over
    the corrected stage table rebuilds what is missing.
    """
    name, keys, sk = entity.name, list(entity.keys), entity.surrogate_key
    end, applied = wh.position(name, "stage"), wh.position(name, "clean")
    rows = wh.committed(name, "clean")[-1].rows if applied else 0
    empty = EntityLoad(wh.spark, entity, (corrected.stage if stage is None else stage).limit(0))
    clean = wh.read("clean", name) or empty.clean
    feed = wh.read_changes(name, numbered=True, noted=corrected is None) or empty.upsert.changes
    dim = (wh.read("dim", name) or empty.dimension) if entity.dimension is not None else None
    wh.reset(name)
    gone = gone.distinct().persist()  # needed in every layer, and never stored
    listed = sought(gone)
    kept_clean, kept_feed, kept_dim = (t and t.join(listed, keys, "left_anti").select(*t.columns) for t in (clean, feed, dim))
    if stage is not None:
        wh.write("stage", name, end, stage)
    wh.commit("stage", name, end)
    if corrected is not None:
        runs = [(r.batch_ts, r.rows) for r in corrected.runs]
        applied = max((r.batch_ts for r in corrected.runs if not r.rejected), default=None)
        known = clean.join(listed, keys, "left_semi").select(*keys, F.col(sk).alias("_known"))
        winners = winning_rows(corrected.applied.join(listed, keys, "left_semi"), entity)
        fresh = apply_batches(entity, winners, batch_bases(wh.spark, runs, rows)).changes
        rows += sum(n for _, n in runs)
        numbered = fresh.join(known, keys, "left").withColumn(sk, F.coalesce("_known", sk))
        fresh = wh.write("corrections", name, end, numbered.select(*feed.columns))
        kept_feed = kept_feed.unionByName(fresh)
        kept_clean = kept_clean.select(*entity.clean_columns).unionByName(apply_changes(entity, None, fresh))
        if entity.dimension is not None:
            kept_dim = kept_dim.unionByName(dimension_from_changes(entity, fresh).select(*dimension_columns(entity)))
    if applied is not None:
        stored = store_changes(wh, entity, applied, kept_feed)
        if LATEST in feed.columns:  # the change rows left tell all that the other layers need
            kept_clean, kept_dim = stored.where(LATEST), entity.dimension and first_versions(entity, stored)
        store_clean(wh, entity, kept_clean, gather=False)
        if entity.dimension is not None:
            store_versions(wh, entity, applied, kept_dim, gather=False)
        for layer in ("changes", "clean", "dim"):
            wh.commit(layer, name, applied, rows, [])
    gone.unpersist()


def replay_late_rows(wh: Warehouse, entity: Entity, known: DataFrame, late: DataFrame) -> None:
    """Correct all layers for stage rows that came after their batch was passed.

    ``known`` are the stage rows of all passed batches that came in time. Only
    the keys of late rows are computed anew, and those of batches that the late rows get rejected.
    """
    before, after = EntityLoad(wh.spark, entity, known), EntityLoad(wh.spark, entity, known.unionByName(late))
    turned = sorted(set(before.rejected) ^ set(after.rejected))
    touched = conform(late, entity)
    if turned:
        touched = touched.unionByName(after.typed.where(F.col(BATCH).isin(turned)))
    replace_keys(wh, entity, None, touched.select(*entity.keys).dropna(), after)
