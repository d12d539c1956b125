"""Reconciliation and data-quality reports across all entities.

Each report is one aggregate (or a few) per entity, unioned; the per-entity
outputs are keyed by batch, file or column, so they stay small while the
scans and partial aggregates run over the full stage tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.entities import ADDRESS, AGENT, CUSTOMER, DELIVERY, LOCATION, MENU, RESTAURANT
from dimflow.operators.conform import RAW, cast_failures, rule_violations
from dimflow.operators.keys import SLICE, key_column
from dimflow.operators.scd2 import literal_location_merge
from dimflow.operators.upsert import ACTION, BATCH_TS, PREV, SEED, STATE, STEP, WON
from dimflow.plans.loads import EntityLoad, _load, load_all
from dimflow.session import stored
from dimflow.spec import AUDIT_COLUMNS, BATCH, Entity

ALL = [LOCATION, RESTAURANT, CUSTOMER, ADDRESS, MENU, AGENT, DELIVERY]
WITH_DIMENSION = [e for e in ALL if e.dimension is not None]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def rejected_batches(spark, tables_dir):
    """Stage batches rejected whole, with the number of offending rows."""
    out = []
    for e in ALL:
        st = _load(spark, tables_dir, e).status
        out.append(st.filter(F.col("rejected")).select(F.lit(e.name).alias("entity"), "batch_ts", "bad_rows"))
    return _union(out)


def rejected_rows(spark, tables_dir):
    """Every stage row that rejects its batch, with its file and the rules it
    breaks (``column:cast``, ``column:not_null``, ``column:max_length``), so
    the file can be corrected and sent again."""
    out = []
    for e in ALL:
        typed = _load(spark, tables_dir, e).typed
        checks = [(c, "cast", cond) for c, cond in cast_failures(e)] + rule_violations(e)
        broken = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(f"{c}:{r}"))
                                    for c, r, cond in checks]), lambda x: x.isNotNull())
        out.append(typed.select(F.lit(e.name).alias("entity"), F.col(BATCH).alias("batch_ts"),
                                F.col("_stg_file_name").alias("file_name"),
                                F.col(f"{RAW}.{e.first_stage_column}").alias("key_text"),
                                broken.alias("broken_rules"))
                        .filter(F.size("broken_rules") > 0))
    return _union(out)


def required_field_violations(spark, tables_dir):
    """Rows breaking a NOT NULL or maximum-length rule, per entity, batch, column and rule."""
    out = []
    for e in ALL:
        typed = _load(spark, tables_dir, e).typed
        rules = rule_violations(e)
        aggs = [F.sum(F.when(cond, 1).otherwise(0)).cast("bigint").alias(f"_v{i}") for i, (_, _, cond) in enumerate(rules)]
        counts = typed.groupBy(F.col(BATCH).alias("batch_ts")).agg(*aggs)
        arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"), F.col(f"_v{i}").alias("violations"))
                        for i, (c, r, _) in enumerate(rules)])
        out.append(counts.select(F.lit(e.name).alias("entity"), "batch_ts", F.inline(arr))
                         .filter(F.col("violations") > 0))
    return _union(out)


def lenient_cast_nulls(spark, tables_dir):
    """Present stage text that a lenient cast turned into NULL, per entity and column."""
    out = []
    for e in ALL:
        lenient = [f for f in e.fields if f.lenient]
        if not lenient:
            continue
        typed = _load(spark, tables_dir, e).typed
        aggs = [F.sum(F.when(F.col(f"{RAW}.{f.stage}").isNotNull() & F.col(f.name).isNull(), 1).otherwise(0))
                 .cast("bigint").alias(f.name) for f in lenient]
        counts = typed.agg(*aggs)
        arr = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.coalesce(F.col(f.name), F.lit(0)).alias("failed"))
                        for f in lenient])
        out.append(counts.select(F.lit(e.name).alias("entity"), F.inline(arr)))
    return _union(out)


def _typed_key(e: Entity, typed: DataFrame) -> DataFrame:
    ok = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in e.keys])
    return typed.filter(ok).withColumn("key_value", key_column(list(e.keys)))


def duplicate_business_keys(spark, tables_dir):
    """Business keys held by several stage rows of one batch."""
    out = []
    for e in ALL:
        typed = _typed_key(e, _load(spark, tables_dir, e).typed)
        out.append(typed.groupBy(F.col(BATCH).alias("batch_ts"), "key_value")
                        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct(F.col(RAW)).alias("variants"))
                        .filter(F.col("lines") > 1)
                        .select(F.lit(e.name).alias("entity"), "batch_ts", "key_value",
                                "lines", F.col("variants").cast("bigint")))
    return _union(out)


def layer_row_counts(spark, tables_dir):
    """Rows per entity in stage, clean and dimension after all batches."""
    parts = []
    loads = load_all(spark, tables_dir, ALL)
    none = F.lit(None).cast("bigint")
    for e in ALL:
        load = loads[e.name]
        name = F.lit(e.name).alias("entity")
        parts.append(load.stage.agg(F.count(F.lit(1)).alias("stage_rows"))
                     .select(name, "stage_rows", none.alias("clean_rows"), none.alias("dim_rows"),
                             none.alias("current_rows")))
        parts.append(load.clean.agg(F.count(F.lit(1)).alias("clean_rows"))
                     .select(name, none.alias("stage_rows"), "clean_rows", none.alias("dim_rows"),
                             none.alias("current_rows")))
        if e.dimension is not None:
            cur = e.dimension.current
            parts.append(load.versions.agg(
                F.count(F.lit(1)).alias("dim_rows"),
                F.count(F.when(F.col(cur), 1)).alias("current_rows"))
                .select(name, none.alias("stage_rows"), none.alias("clean_rows"), "dim_rows", "current_rows"))
    return (_union(parts).groupBy("entity")
                         .agg(*[F.max(c).alias(c) for c in ("stage_rows", "clean_rows", "dim_rows", "current_rows")]))


def version_churn(spark, tables_dir):
    """Keys, versions, current rows and change frequency of each dimension."""
    out = []
    loads = load_all(spark, tables_dir, WITH_DIMENSION)
    for e in WITH_DIMENSION:
        dim = loads[e.name].versions
        key = e.keys[0]
        per_key = dim.groupBy(key).agg(F.count(F.lit(1)).alias("_v"),
                                       F.sum(F.when(F.col(e.dimension.current), 1).otherwise(0)).alias("_c"))
        out.append(per_key.agg(F.count(F.lit(1)).alias("keys"),
                               F.coalesce(F.sum("_v"), F.lit(0)).cast("bigint").alias("versions"),
                               F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("current"),
                               F.count(F.when(F.col("_v") >= 2, 1)).alias("changed_keys"),
                               F.max("_v").cast("bigint").alias("max_versions"))
                          .select(F.lit(e.name).alias("entity"), "keys", "versions", "current", "changed_keys",
                                  "max_versions"))
    return _union(out)


def _applied_batches(load: EntityLoad) -> DataFrame:
    return load.status.filter(~F.col("rejected")).select("batch_ts")


def merge_change_counts(spark, tables_dir):
    """Keys inserted and updated, and versions opened and closed, per entity and applied batch.

    All counts come from one aggregate over the fold's states: a new key is
    an insert and opens a version; a changed known key is an update, and
    also closes and opens a version when a tracked column changed.
    """
    out = []
    loads = load_all(spark, tables_dir, ALL)
    for e in ALL:
        load = loads[e.name]
        st = load.upsert.core.filter(~F.col(SEED))
        inserted = F.col(PREV).isNull()
        updated = F.col(PREV).isNotNull() & F.col("_changed")
        aggs = [F.count(F.when(inserted, 1)).alias("inserted"), F.count(F.when(updated, 1)).alias("updated")]
        if e.dimension is not None:
            tracked = reduce(lambda a, b: a | b, [~F.col(f"{STATE}.{c}").eqNullSafe(F.col(f"{PREV}.{c}"))
                                                  for c in e.dimension.tracked])
            aggs.append(F.count(F.when(updated & tracked, 1)).alias("_versioned"))
        counts = st.groupBy(F.col(STEP).alias("batch_ts")).agg(*aggs)
        base = _applied_batches(load).join(counts, "batch_ts", "left")
        ins = F.coalesce(F.col("inserted"), F.lit(0)).cast("bigint")
        upd = F.coalesce(F.col("updated"), F.lit(0)).cast("bigint")
        if e.dimension is not None:
            ver = F.coalesce(F.col("_versioned"), F.lit(0)).cast("bigint")
            opened, closed = ins + ver, ver
        else:
            opened = closed = F.lit(None).cast("bigint")
        out.append(base.select(F.lit(e.name).alias("entity"), "batch_ts", ins.alias("inserted"),
                               upd.alias("updated"), (ins + 2 * upd).alias("change_rows"),
                               opened.alias("opened"), closed.alias("closed")))
    return _union(out)


def noop_resends(spark, tables_dir):
    """Known keys whose incoming row repeats the current clean values, per entity and applied batch."""
    out = []
    loads = load_all(spark, tables_dir, ALL)
    for e in ALL:
        load = loads[e.name]
        st = load.upsert.core.filter(~F.col(SEED) & F.col(PREV).isNotNull())
        same = reduce(lambda a, b: a & b, [F.col(f"{WON}.{c}").eqNullSafe(F.col(f"{PREV}.{c}")) for c in e.business_columns])
        counts = st.groupBy(F.col(STEP).alias("batch_ts")).agg(
            F.sum(F.when(same, 1).otherwise(0)).cast("bigint").alias("unchanged_keys"))
        out.append(_applied_batches(load).join(counts, "batch_ts", "left")
                   .select(F.lit(e.name).alias("entity"), "batch_ts",
                           F.coalesce("unchanged_keys", F.lit(0)).cast("bigint").alias("unchanged_keys")))
    return _union(out)


def late_arriving_updates(spark, tables_dir):
    """Overwrites whose applied row is older, by its own modified time, than the row it replaced."""
    out = []
    for e in [RESTAURANT, CUSTOMER, ADDRESS, MENU, AGENT, DELIVERY]:
        load = _load(spark, tables_dir, e)
        m = e.modified
        st = load.upsert.core.filter(~F.col(SEED) & F.col(PREV).isNotNull())
        new, old = F.col(f"{WON}.{m}"), F.col(f"{PREV}.{m}")
        key = key_column(list(e.keys))
        out.append(st.filter(new.isNotNull() & old.isNotNull() & (new < old))
                     .select(F.lit(e.name).alias("entity"), key.alias("key_value"), F.col(STEP).alias("batch_ts"),
                             new.cast("timestamp_ntz").alias("new_modified"), old.cast("timestamp_ntz").alias("old_modified")))
    return _union(out)


def change_feed_replay_check(spark, tables_dir):
    """Per entity and applied batch: keys where the previous snapshot plus the
    batch's change rows does not rebuild the next snapshot (0 when correct)."""
    out = []
    loads = load_all(spark, tables_dir, ALL)
    for e in ALL:
        load = loads[e.name]
        keys = list(e.keys)
        cols = [*e.business_columns, *AUDIT_COLUMNS]
        states, feed, img = load.upsert.core.filter(~F.col(SEED)), load.upsert.feed, F.struct(*cols)
        # Snapshots and change rows lie by the slices of their keys already, so they meet without another shuffle.
        rows = {name: F.when(F.col(row).isNotNull(), F.struct(*[F.col(f"{row}.{c}").alias(c) for c in cols])).alias(name)
                for name, row in (("_before", PREV), ("_after", STATE))}
        images = {name: F.when(F.col(ACTION) == action, img).alias(name) for name, action in (("_del", "DELETE"), ("_ins", "INSERT"))}
        met = (states.select(SLICE, *keys, F.col(STEP).alias(BATCH_TS), *rows.values())
                     .unionByName(feed.select(SLICE, *keys, BATCH_TS, *images.values()), allowMissingColumns=True)
                     .groupBy(SLICE, *keys, BATCH_TS).agg(*[F.max(name).alias(name) for name in (*rows, *images)]))
        before = F.col("_before")
        removed = F.col("_del").isNotNull() & F.col("_del").eqNullSafe(before)
        rebuilt = F.when(F.col("_ins").isNotNull(), F.col("_ins")).when(removed, F.lit(None)).otherwise(before)
        stray_delete = F.col("_del").isNotNull() & ~removed
        bad = stray_delete | ~rebuilt.eqNullSafe(F.col("_after"))
        counts = met.groupBy(BATCH_TS).agg(F.sum(F.when(bad, 1).otherwise(0)).cast("bigint").alias("mismatched_keys"))
        out.append(_applied_batches(load).join(counts.withColumnRenamed(BATCH_TS, "batch_ts"), "batch_ts", "left")
                   .select(F.lit(e.name).alias("entity"), "batch_ts",
                           F.coalesce("mismatched_keys", F.lit(0)).cast("bigint").alias("mismatched_keys")))
    return _union(out)


#: Declared foreign keys: child entity, column, parent entity.
REFERENCES = [
    ("restaurant", "location_id_fk", "location"),
    ("agent", "location_id_fk", "location"),
    ("menu", "restaurant_id_fk", "restaurant"),
    ("address", "customer_id_fk", "customer"),
    ("delivery", "delivery_agent_id_fk", "agent"),
    ("delivery", "customer_address_id_fk", "address"),
]


def orphan_references(spark, tables_dir):
    """Clean rows whose declared foreign key has no parent row in the final clean tables.

    Each clean table is computed once and gives its own keys and the keys it
    refers to; one join over all relations then finds those without a parent.
    """
    held = []
    for name, load in load_all(spark, tables_dir, ALL).items():
        e = load.entity
        own = F.struct(F.lit(name).alias("parent"), key_column(list(e.keys)).alias("key"), F.lit(None).cast("string").alias("relation"))
        refers = [F.struct(F.lit(parent).alias("parent"), F.col(fk).cast("string").alias("key"), F.lit(f"{child}.{fk}").alias("relation"))
                  for child, fk, parent in REFERENCES if child == name]
        held.append(load.clean.select(key_column(list(e.keys)).alias("child_key"), F.inline(F.array(own, *refers))))
    keys = stored(_union(held).where("key is not null"), "references")
    parents = keys.where("relation is null").select("parent", "key")
    return (keys.where("relation is not null").join(parents, ["parent", "key"], "left_anti")
                .select("relation", "child_key", F.col("key").alias("missing_key")))


def scd2_integrity_report(spark, tables_dir):
    """Keys whose version history breaks the dimension rules, per dimension."""
    out, loads = [], load_all(spark, tables_dir, WITH_DIMENSION)
    dims = [("literal_location", LOCATION, literal_location_merge(loads[LOCATION.name].upsert.changes))]
    for e in WITH_DIMENSION:
        dims.append((e.dimension.table, e, loads[e.name].versions))
    far = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    for name, e, dim in dims:
        d = e.dimension
        key = e.keys[0]
        tracked_dim = [F.col(c) for c in d.tracked]
        clean = loads[e.name].clean.select(
            F.col(key).cast("string").alias("key_value"),
            F.struct(*[(F.col(c).cast(d.casts[c]) if c in d.casts else F.col(c)).alias(c) for c in d.tracked]).alias("_clean_t"))
        v = dim.select(F.col(key).cast("string").alias("key_value"), F.col(d.start).cast("timestamp_ntz").alias("_s"),
                       F.col(d.end).cast("timestamp_ntz").alias("_e"), F.col(d.current).alias("_c"),
                       F.struct(*tracked_dim).alias("_t"))
        # Written by one job, in which versions and clean rows share the shuffle of the staged text.
        both = stored(v.unionByName(clean, allowMissingColumns=True), "versions")
        v, clean = both.where("_c is not null").select(*v.columns), both.where("_clean_t is not null").select(*clean.columns)
        w = Window.partitionBy("key_value").orderBy("_s", "_e")
        whole = Window.partitionBy("key_value")
        seq = v.select("*", F.max(F.coalesce(F.col("_e"), far)).over(
                           w.rowsBetween(Window.unboundedPreceding, -1)).alias("_max_prev_end"),
                       (F.max("_s").over(whole) > F.col("_s")).alias("_has_later"))
        starts = v.select("key_value", F.col("_s").alias("_e"))
        unmatched_end = (seq.filter(F.col("_e").isNotNull() & F.col("_has_later"))
                            .join(starts, ["key_value", "_e"], "left_anti")
                            .select("key_value").distinct().withColumn("_gap", F.lit(1)))
        per_key = (seq.join(clean, "key_value", "left")
                      .groupBy("key_value").agg(
                          F.sum(F.when(F.col("_c"), 1).otherwise(0)).alias("_cur"),
                          F.max(F.when(F.col("_max_prev_end") > F.col("_s"), 1)).alias("_overlap"),
                          F.max(F.when(F.col("_c") & ~F.col("_t").eqNullSafe(F.col("_clean_t")), 1)).alias("_differs")))
        k = per_key.join(unmatched_end, "key_value", "left")
        probs = F.array(
            F.when(F.col("_cur") == 0, F.lit("no_current")),
            F.when(F.col("_cur") >= 2, F.lit("many_current")),
            F.when(F.col("_overlap").isNotNull(), F.lit("overlap")),
            F.when(F.col("_gap").isNotNull(), F.lit("gap")),
            F.when(F.col("_differs").isNotNull(), F.lit("differs_from_clean")),
        )
        out.append(k.select(F.lit(name).alias("dimension"), "key_value",
                            F.explode(F.filter(probs, lambda x: x.isNotNull())).alias("problem")))
    return _union(out)
