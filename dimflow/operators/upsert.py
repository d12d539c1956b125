"""SCD type 1 upsert of stage batches into the clean table, and the change
feed it publishes.

Applying batches one after another is a fold over each key's batches in
load order. Every rule of the clean tables (overwrite, keep-first columns,
the guarded overwrite of locations) only looks at the key's own earlier
state, so the fold runs as window functions partitioned by key:

1. ``winning_rows``: one row per (key, batch), found after the staged text
   is dealt by slices of the key. This is the only shuffle of a load.
2. ``apply_batches``: one window pass per key over its batches (at most one
   row per load run per key) yields the clean state after each batch, the
   change events, and the final snapshot.

All windows run on one distribution, by slices of the key: the fold, the
numbering of new keys and the versions of a dimension share it.

The same function applies a single daily batch to an existing table
(``prior``), or to those slices of it that the batch touches. Applying N
batches at once gives exactly what N sequential applications give.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.operators.conform import RAW, conform
from dimflow.operators.keys import BASE, SLICE, key_slice, number
from dimflow.spec import AUDIT_COLUMNS, BATCH, Entity

SEED = "_seed"
STEP = "_step"
STATE = "_state"
PREV = "_prev"
WON = "_won"
ACTION = "_action"
IS_UPDATE = "_is_update"
BATCH_TS = "_batch_ts"


def winning_rows(applied: DataFrame, entity: Entity) -> DataFrame:
    """One row per (key, batch): latest modified time (NULL lowest), then
    latest file time, then greatest file name, then greatest staged text in
    column order (exact repeats are the same row).

    Only the staged text is shuffled; the winner's other columns are cast from
    it afterwards. The rows come dealt by the slice of their key, as
    ``apply_batches`` needs them."""
    keys = list(entity.keys)
    staged = F.struct(
        F.col(entity.modified).alias("o1"),
        F.col("_stg_file_load_ts").alias("o2"),
        F.col("_stg_file_name").alias("o3"),
        F.col(RAW).alias("o4"),
        F.col("_stg_file_md5").alias("o5"),
    )
    dealt = applied.select(key_slice(keys), *keys, BATCH, staged.alias("_w")).repartition(SLICE)
    won = dealt.groupBy(SLICE, *keys, BATCH).agg(F.max("_w").alias("_w"))
    rows = won.select(SLICE, *keys, BATCH, F.col("_w.o2").alias("_stg_file_load_ts"), F.col("_w.o3").alias("_stg_file_name"),
                        F.col("_w.o5").alias("_stg_file_md5"), "_w.o4.*")
    return conform(rows, entity, typed_already=keys, also=[SLICE]).select(*entity.business_columns, *AUDIT_COLUMNS, SLICE)


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


class Upsert:
    """Lazy results of applying batches to a clean table; each part is built
    on first use, so a query pays only for what it reads.

    ``states``: one row per (key, applied batch that mentions it) holding the
    clean row after that batch (``_state``), the row before it (``_prev``),
    the batch's winning row as cast (``_won``), ``_step`` (the batch) and
    change flags. ``clean``: the clean table after the last batch.
    ``changes``: the change feed, one row per image. ``core`` and ``feed``:
    ``states`` and ``changes`` without the surrogate key, for plans that do
    not need it (dimensions, counts, checks), so they skip the key numbering.
    All but ``states`` also carry the key's slice, and the feeds the base of
    their batch, from which versions are numbered.
    """

    def __init__(self, entity: Entity, builders: dict):
        self.entity = entity
        self._builders = builders
        self._built: dict[str, DataFrame] = {}

    def _get(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    states = property(lambda self: self._get("states"))
    clean = property(lambda self: self._get("clean"))
    changes = property(lambda self: self._get("changes"))
    core = property(lambda self: self._get("core"))
    feed = property(lambda self: self._get("feed"))


def apply_batches(entity: Entity, winners: DataFrame, bases: DataFrame, prior: DataFrame | None = None) -> Upsert:
    """Apply the winning rows of one or more batches, in batch order, to
    ``prior`` (the clean table before them; None for an empty table).

    ``bases`` has a row for each of the batches, see :func:`dimflow.operators.keys.batch_bases`.
    """
    keys = list(entity.keys)
    sk = entity.surrogate_key
    body = [c for c in entity.business_columns if c not in keys]
    clean_cols = [*entity.business_columns, *AUDIT_COLUMNS]

    seq = winners.join(F.broadcast(bases), BATCH).select(
        *clean_cols, SLICE, BASE, F.lit(None).cast("bigint").alias(sk), F.lit(False).alias(SEED), F.col(BATCH).alias(STEP))
    if prior is not None:
        seq = seq.unionByName(prior.select(*clean_cols, key_slice(keys), F.lit(None).cast("bigint").alias(BASE), sk, F.lit(True).alias(SEED),
                                           F.lit(None).cast("timestamp_ntz").alias(STEP))).repartition(SLICE)

    w = Window.partitionBy(SLICE, *keys).orderBy(F.col(SEED).desc(), F.col(STEP))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    # Pass 1: per-row facts that need the key's earlier rows.
    facts = [F.first(F.col(sk)).over(upto).alias("_seed_sk"), F.first(F.col(BASE)).over(upto).alias("_first_base"),
             (F.row_number().over(w) == 1).alias("_first_row")]
    for c in entity.insert_only:
        facts.append(F.first(F.col(c)).over(upto).alias(f"_first_{c}"))
    if entity.keep_first_copy_ts:
        facts.append(F.first(F.col(BATCH)).over(upto).alias("_first_copy_ts"))
    if entity.compare is not None:
        diffs = [_differs(F.col(c), F.first(F.col(c)).over(upto) if c in entity.insert_only
                          else F.lag(F.col(c)).over(w)) for c in entity.compare]
        facts.append(reduce(lambda a, b: a | b, diffs).alias("_differs"))
    p1 = seq.select(*keys, SLICE, BASE, SEED, STEP, *body, *AUDIT_COLUMNS, *facts)

    # Pass 2: the clean row after this batch.
    state = {k: F.col(k) for k in keys}
    for c in body:
        state[c] = F.col(f"_first_{c}") if c in entity.insert_only else F.col(c)
    audit = {a: F.col(a) for a in AUDIT_COLUMNS}
    if entity.compare is not None:
        overwrite = F.col("_first_row") | F.col("_differs")
        kept = F.last(F.when(overwrite, F.struct(*[F.col(a) for a in AUDIT_COLUMNS])),
                      ignorenulls=True).over(upto)
        audit = {a: kept[a] for a in AUDIT_COLUMNS}
    if entity.keep_first_copy_ts:
        audit[BATCH] = F.col("_first_copy_ts")
    state_struct = F.struct(*[state[c].alias(c) for c in entity.business_columns],
                            *[audit[a].alias(a) for a in AUDIT_COLUMNS])
    won = F.struct(*[F.col(c) for c in entity.business_columns])
    p2 = p1.select(*keys, SLICE, BASE, SEED, STEP, "_seed_sk", "_first_base", state_struct.alias(STATE), won.alias(WON))

    # Pass 3: the row before it, and whether this is the key's last batch.
    stepped = p2.select("*", F.lag(F.col(STATE)).over(w).alias(PREV), F.lead(F.lit(1)).over(w).isNull().alias("_last"))
    changed = F.col(PREV).isNull() | _differs(F.col(STATE), F.col(PREV))
    parts = [SEED, STEP, "_last", STATE, PREV, WON, changed.alias("_changed"), SLICE, BASE]

    def core() -> DataFrame:
        return stepped.select(*keys, *parts)

    def states() -> DataFrame:
        # Keys of the prior table have no first base and form groups of their own.
        rank = F.dense_rank().over(Window.partitionBy(SLICE, "_first_base").orderBy(*keys))
        ranked = stepped.withColumn("_rank", rank)
        new = number(F.col("_rank"), "_first_base")
        return ranked.select(*keys, F.coalesce("_seed_sk", new).alias(sk), *parts)

    def clean() -> DataFrame:
        return up.states.filter(F.col("_last")).select(
            sk, *[F.col(c) if c in keys else F.col(f"{STATE}.{c}").alias(c) for c in clean_cols], SLICE)

    def feed_of(rows: DataFrame, extra: list[str]) -> DataFrame:
        ins_new = F.when(F.col(PREV).isNull(),
                         F.struct(F.lit("INSERT").alias("a"), F.lit(False).alias("u"), F.col(STATE).alias("r")))
        del_old = F.when(F.col(PREV).isNotNull() & F.col("_changed"),
                         F.struct(F.lit("DELETE").alias("a"), F.lit(True).alias("u"), F.col(PREV).alias("r")))
        ins_upd = F.when(F.col(PREV).isNotNull() & F.col("_changed"),
                         F.struct(F.lit("INSERT").alias("a"), F.lit(True).alias("u"), F.col(STATE).alias("r")))
        events = rows.filter(~F.col(SEED)).select(
            *keys, *extra, SLICE, BASE, STEP,
            F.explode(F.filter(F.array(ins_new, del_old, ins_upd), lambda x: x.isNotNull())).alias("_e"))
        # Keys stay top-level columns so the feed keeps the key partitioning
        # of the fold, and windows over the feed need no new shuffle.
        return events.select(*keys, *extra, *[F.col(f"_e.r.{c}").alias(c) for c in clean_cols if c not in keys],
                             F.col("_e.a").alias(ACTION), F.col("_e.u").alias(IS_UPDATE),
                             F.col(STEP).alias(BATCH_TS), SLICE, BASE)

    up = Upsert(entity, {
        "core": core,
        "states": states,
        "clean": clean,
        "changes": lambda: feed_of(up.states, [sk]),
        "feed": lambda: feed_of(up.core, []),
    })
    return up


def clean_states(up: Upsert) -> DataFrame:
    """Clean row of each key after each applied batch that mentions it,
    with ``_step`` = that batch (seed rows of a prior snapshot excluded)."""
    e = up.entity
    return up.states.filter(~F.col(SEED)).select(
        e.surrogate_key, *[F.col(f"{STATE}.{c}").alias(c) for c in [*e.business_columns, *AUDIT_COLUMNS]],
        STEP, "_changed")


def clean_as_of(up: Upsert, t) -> DataFrame:
    """The clean table after the last applied batch at or before ``t``."""
    e = up.entity
    s = clean_states(up).filter(F.col(STEP) <= F.lit(t).cast("timestamp_ntz"))
    w = Window.partitionBy(*e.keys).orderBy(F.col(STEP).desc())
    return (s.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
             .select(e.surrogate_key, *e.business_columns, *AUDIT_COLUMNS))
