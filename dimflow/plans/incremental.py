"""Queries that run the persistent, incremental loader: streaming loads, a
resumed load, a full refresh, a change-feed consumer and a single MERGE.

Each query keeps its warehouse in a fresh folder under the cluster's
checkpoint folder, so it starts from empty targets and never touches
another run's files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.entities import CUSTOMER, DELIVERY, ENTITIES, LOCATION, RESTAURANT
from dimflow.operators.changes import ChangeConsumer
from dimflow.operators.conform import conform, with_defaults
from dimflow.operators.merge import When, merge, s, t
from dimflow.operators.upsert import clean_as_of
from dimflow.plans.loads import CUSTOMER_LOAD_SQL, DELIVERY_LOAD_SQL, EntityLoad, _load
from dimflow.session import configure, read_table, work_dir
from dimflow.sources.stage_table import StageTable
from dimflow.spec import AUDIT_COLUMNS, BATCH, Entity
from dimflow.streaming.runner import LoadStopped, full_refresh, run_load
from dimflow.streaming.stream import stream_load
from dimflow.streaming.warehouse import Warehouse

CONSUMER_POSITION = "2024-03-15 00:00:00"

# Reference SQL (DuckDB dialect): a streamed or resumed customer load must give
# exactly the dimension of the one-pass load.
CUSTOMER_STREAM_LOAD_SQL = CUSTOMER_LOAD_SQL
CUSTOMER_LOAD_RESTART_SQL = CUSTOMER_LOAD_SQL
DELIVERY_STREAM_UPSERT_SQL = DELIVERY_LOAD_SQL


def _applied_batches(load) -> list:
    return sorted(r[0] for r in load.status.filter(~F.col("rejected")).select("batch_ts").collect())


def committed_layer(spark, wh: Warehouse, layer: str, entity, tables_dir):
    """A committed layer, or an empty table of the right schema when no batch
    was ever applied (for instance when every batch was rejected)."""
    df = wh.read(layer, entity.name)
    if df is not None:
        return df
    empty = EntityLoad(spark, entity, read_table(spark, tables_dir, entity.stage_table).limit(0))
    return empty.dimension if layer == "dim" else empty.clean


def _middle(batches: list):
    return batches[len(batches) // 2] if batches else None


def customer_stream_load(spark, tables_dir):
    """Customer load run as a stream over the stage table; returns the dimension."""
    configure(spark)
    root = work_dir(spark, "customer-stream")
    wh = stream_load(spark, CUSTOMER, tables_dir, f"{CUSTOMER.stage_table}.parquet", root)
    return committed_layer(spark, wh, "dim", CUSTOMER, tables_dir)


def delivery_stream_upsert(spark, tables_dir):
    """Delivery clean table kept current from a stream of stage batches."""
    configure(spark)
    root = work_dir(spark, "delivery-stream")
    wh = stream_load(spark, DELIVERY, tables_dir, f"{DELIVERY.stage_table}.parquet", root)
    return committed_layer(spark, wh, "clean", DELIVERY, tables_dir)


def resume_after_stop(spark, entity, stage, root, stop_at) -> Warehouse:
    """Run the load, stop it after the clean write of ``stop_at`` (before its
    dimension write), then start it again from the saved progress."""
    try:
        run_load(spark, entity, stage, root, upto=stop_at, stop_before_dimension=True)
    except LoadStopped:
        pass
    return run_load(spark, entity, stage, root)


def customer_load_restart(spark, tables_dir, stop_at=None):
    """Customer load stopped between its clean and dimension writes, then resumed.

    By default it stops at the middle applied batch of the history.
    """
    load = _load(spark, tables_dir, CUSTOMER)
    if stop_at is None:
        stop_at = _middle(_applied_batches(load))
    root = work_dir(spark, "customer-restart")
    if stop_at is None:
        wh = run_load(spark, CUSTOMER, load.stage, root)
    else:
        wh = resume_after_stop(spark, CUSTOMER, load.stage, root, stop_at)
    return committed_layer(spark, wh, "dim", CUSTOMER, tables_dir)


def restaurant_full_refresh(spark, tables_dir):
    """Empty the restaurant clean table and dimension and rebuild both from all stage batches.

    The targets first hold a half-finished earlier run (stopped after the
    clean write of the middle batch), which the refresh must discard.
    """
    load = _load(spark, tables_dir, RESTAURANT)
    middle = _middle(_applied_batches(load))
    root = work_dir(spark, "restaurant-refresh")
    if middle is not None:
        try:
            run_load(spark, RESTAURANT, load.stage, root, upto=middle, stop_before_dimension=True)
        except LoadStopped:
            pass
    wh = full_refresh(spark, RESTAURANT, load.stage, root)
    return committed_layer(spark, wh, "dim", RESTAURANT, tables_dir)


def pending_changes(spark, tables_dir, position: str = CONSUMER_POSITION):
    """Restaurant change rows a consumer positioned at ``position`` has not read yet (a peek)."""
    load = _load(spark, tables_dir, RESTAURANT)
    consumer = ChangeConsumer(spark, work_dir(spark, "restaurant-consumer"), "restaurant_changes")
    consumer.seek(position)
    return consumer.peek(load.changes)


def location_merge_clauses(compare: list[str], insert_only: list[str], columns: list[str]):
    """The location clean merge as clauses: update when a compared column
    differs (NULL equals NULL), keeping insert-only columns; insert new keys."""
    differs = reduce(lambda a, b: a | b, [~t(c).eqNullSafe(s(c)) for c in compare])
    update = When(differs, {c: s(c) for c in columns if c not in insert_only})
    insert = When(None, {c: s(c) for c in columns})
    return [update], [insert]


def generic_merge(spark, tables_dir):
    """The latest applied location batch merged into the clean table as it was
    before that batch, with ordered conditional clauses."""
    load = _load(spark, tables_dir, LOCATION)
    batches = _applied_batches(load)
    cols = [*LOCATION.business_columns, *AUDIT_COLUMNS]
    if not batches:
        return load.clean.select(*cols)
    last = batches[-1]
    target = clean_as_of(load.upsert, batches[-2]).select(*cols) if len(batches) > 1 else None
    source = load.winners.filter(F.col(BATCH) == F.lit(last)).select(*cols)
    if target is None:
        return source
    matched, not_matched = location_merge_clauses(list(LOCATION.compare), list(LOCATION.insert_only), cols)
    return merge(target, source, list(LOCATION.keys), matched, not_matched)


def insert_select(target_path: str, rows) -> None:
    """Append typed rows to a table folder with no key matching."""
    rows.write.mode("append").parquet(target_path)


def customer_bulk_insert(spark, tables_dir):
    """The initial customer batch appended to an empty clean table as typed rows, without key matching.

    Every staged line becomes a row, repeated lines and keys included; the
    surrogate key only has to be unique.
    """
    configure(spark)
    stage = read_table(spark, tables_dir, CUSTOMER.stage_table)
    first = stage.agg(F.min(BATCH)).collect()[0][0]
    typed = conform(stage.filter(F.col(BATCH) == F.lit(first)), CUSTOMER)
    rows = typed.select((F.monotonically_increasing_id() + 1).alias(CUSTOMER.surrogate_key),
                        *CUSTOMER.business_columns, *AUDIT_COLUMNS)
    target = f"{work_dir(spark, 'customer-bulk')}/customer"
    insert_select(target, rows)
    return spark.read.parquet(target)


def insert_short_feed(entity: Entity, feed: DataFrame, target_path: str, load_ts) -> None:
    """Insert a typed feed that lacks some columns into the empty clean table at ``target_path``.

    A missing column gets its declared default, or NULL where it has none; the
    load time is ``load_ts``. A NULL that the feed gives stays NULL.
    """
    defaults = {f.name: f.default for f in entity.fields} | dict.fromkeys(AUDIT_COLUMNS) | {BATCH: load_ts}
    types = {f.name: f.dtype for f in entity.fields} | {"_stg_file_name": "string", "_stg_file_md5": "string",
                                                        "_stg_file_load_ts": "timestamp_ntz", BATCH: "timestamp_ntz"}
    rows = with_defaults(feed, defaults, types)
    insert_select(target_path, rows.select((F.monotonically_increasing_id() + 1).alias(entity.surrogate_key),
                                           *entity.business_columns, *AUDIT_COLUMNS))


def stage_landed_files(spark, entity: Entity, landing: str, stage_path: str, batch_ts) -> DataFrame | None:
    """Append the files of a landing folder that were not loaded before to the tagged stage table.

    They form batch ``batch_ts``. Returns the whole stage table, which ``run_load``
    applies from the last batch it knows on; None while no file was ever loaded.
    """
    configure(spark)
    table = StageTable(spark, stage_path, entity.stage_columns, entity.stage_tags)
    table.load(landing, batch_ts)
    return table.read()


def saved_positions(wh: Warehouse, entity: Entity, stage: DataFrame) -> DataFrame:
    """Last committed batch of each layer of ``entity``, and how many batches of ``stage`` came after it."""
    layers = {"stage": "stage", "clean": "clean"} | ({"dimension": "dim"} if entity.dimension else {})
    at = {layer: F.lit(wh.position(entity.name, stored)).cast("timestamp_ntz") for layer, stored in layers.items()}
    counts = stage.select(BATCH).distinct().agg(
        *[F.count_if(t.isNull() | (F.col(BATCH) > t)).alias(layer) for layer, t in at.items()])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(entity.name).alias("entity"), F.lit(layer).alias("layer"), t.alias("last_batch_ts"),
                 F.col(layer).alias("batches_behind")) for layer, t in at.items()])))


def load_positions(spark, tables_dir):
    """Last batch that the incremental loader committed, per entity and layer, to find layers that lag."""
    configure(spark)
    root = work_dir(spark, "load-positions")
    parts = []
    for e in ENTITIES.values():
        stage = read_table(spark, tables_dir, e.stage_table)
        parts.append(saved_positions(run_load(spark, e, stage, root), e, stage))
    return reduce(DataFrame.unionByName, parts)
