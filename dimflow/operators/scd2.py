"""Versioned (SCD type 2) dimensions maintained from a clean table's change
feed.

A change feed row is an image of a clean row: (INSERT, false) for a new key,
and a (DELETE, true) / (INSERT, true) pair for an overwrite. A new key opens
a version; an overwrite whose tracked columns differ from the old image
(NULL equals NULL) closes the key's current version and opens one. The old
image of an overwrite always equals the current version in the tracked
columns, so the comparison needs no lookup into the dimension.

All windows run on slices of the business key, the distribution the change
feed already has, so versions are found and numbered without another shuffle
of the feed. A version ends where the key's next one starts; applying changes
to a stored dimension therefore needs its current rows only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.operators.keys import BASE, SLICE, key_slice, number
from dimflow.operators.upsert import ACTION, BATCH_TS, IS_UPDATE
from dimflow.spec import Entity


#: What becomes of the change rows of a first run, see :func:`outcomes`.
LATEST, PLACE, UNTIL = OUTCOMES = ("_latest", "_place", "_until")


def _any_differs(cols: list[str], prev: str) -> Column:
    return reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"{prev}.{c}")) for c in cols])


def _marked(entity: Entity, changes: DataFrame) -> DataFrame:
    """The change rows with ``_opens``: whether they open a version."""
    keys, tracked = list(entity.keys), list(entity.dimension.tracked)
    w = Window.partitionBy(SLICE, *keys).orderBy(F.col(BATCH_TS), F.col(ACTION))
    prev = F.lag(F.struct(F.col(ACTION).alias("a"), F.col(BATCH_TS).alias("b"),
                          *[F.col(c) for c in tracked])).over(w)
    paired_delete = (F.col("_p").isNotNull() & (F.col("_p.a") == "DELETE") & (F.col("_p.b") == F.col(BATCH_TS)))
    opens = (F.col(ACTION) == "INSERT") & (~F.col(IS_UPDATE) | ~paired_delete | _any_differs(tracked, "_p"))
    return changes.withColumn("_p", prev).withColumn("_opens", opens).drop("_p")


def opened_versions(entity: Entity, changes: DataFrame) -> DataFrame:
    """Versions opened by the change rows: key, its slice, tracked columns,
    ``_start``, and the batch's base where the changes carry it."""
    keys, tracked = list(entity.keys), list(entity.dimension.tracked)
    base = [c for c in changes.columns if c == BASE]
    marked = _marked(entity, changes.select(*keys, SLICE, *base, *tracked, ACTION, IS_UPDATE, BATCH_TS))
    return marked.filter("_opens").select(*keys, SLICE, *base, *tracked, F.col(BATCH_TS).alias("_start"))


def outcomes(entity: Entity, changes: DataFrame) -> DataFrame:
    """The change rows of a first run, with what becomes of them.

    ``_latest`` marks the image that each key is left with. A row that opens a
    version has the version's place among those of its slice and batch, and
    the start of the key's next version. The rows lie together by key when they
    leave the fold, so finding this out here spares dealing them again for
    the clean table and for the dimension.
    """
    keys = list(entity.keys)
    last = F.lead(F.lit(1)).over(Window.partitionBy(SLICE, *keys).orderBy(BATCH_TS, ACTION)).isNull()
    changes = changes.withColumn(LATEST, last)
    if entity.dimension is None:
        return changes
    following = F.lead(BATCH_TS).over(Window.partitionBy(SLICE, *keys, "_opens").orderBy(BATCH_TS))
    place = F.row_number().over(Window.partitionBy(SLICE, BATCH_TS, "_opens").orderBy(*keys))
    return (_marked(entity, changes).withColumn(UNTIL, F.when(F.col("_opens"), following))
                                    .withColumn(PLACE, F.when(F.col("_opens"), place)).drop("_opens"))


def first_versions(entity: Entity, changes: DataFrame) -> DataFrame:
    """The dimension after a first run, from change rows with their ``outcomes``, and the slice of each key."""
    dim = entity.dimension
    opened = changes.where(F.col(PLACE).isNotNull()).select(
        *entity.keys, SLICE, BASE, PLACE, *dim.tracked, F.col(BATCH_TS).alias("_start"), F.col(UNTIL).cast(dim.validity_type).alias("_end"))
    return _typed(entity, opened).withColumnRenamed("_end", dim.end).withColumn(dim.current, F.col(dim.end).isNull())


def _typed(entity: Entity, versions: DataFrame) -> DataFrame:
    """The dimension's columns up to the start, and the slice. Versions with a ``BASE`` also get their version key:
    a key opens at most one version per batch, so its place among those of its slice and batch is its own."""
    dim = entity.dimension
    out = []
    if BASE in versions.columns:
        place = F.row_number().over(Window.partitionBy(SLICE, "_start").orderBy(*entity.keys))
        out.append(number(F.col(PLACE) if PLACE in versions.columns else place).alias(dim.hash_key))
    for c in dim.columns:
        out.append(F.col(c).cast(dim.casts[c]).alias(c) if c in dim.casts else F.col(c))
    return versions.select(*out, F.col("_start").cast(dim.validity_type).alias(dim.start), SLICE,
                           *[c for c in versions.columns if c == "_end"])


def dimension_from_changes(entity: Entity, changes: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """The versions after applying ``changes`` to ``prior`` (None: empty), with the slice of their key.

    ``prior`` has the dimension's own columns. Its closed versions stay as they
    are and may be left out; then the result lacks them too. Changes without
    ``BASE`` give versions without a version key, for queries that do not read it.
    """
    dim = entity.dimension
    keys = list(entity.keys)
    if SLICE not in changes.columns:
        changes = changes.withColumn(SLICE, key_slice(keys))
    rows, closed = _typed(entity, opened_versions(entity, changes)), F.lit(None).cast(dim.validity_type)
    if prior is not None:
        old = prior.select(*[c for c in rows.columns if c != SLICE], dim.end).withColumn(SLICE, key_slice(keys))
        rows, closed = rows.withColumn(dim.end, closed).unionByName(old), F.col(dim.end)
    following = F.lead(dim.start).over(Window.partitionBy(SLICE, *keys).orderBy(dim.start))
    ended = rows.withColumn(dim.end, F.coalesce(closed, following))
    return ended.withColumn(dim.current, F.col(dim.end).isNull()).select(*[c for c in rows.columns if c not in (SLICE, dim.end)],
                                                                        dim.end, dim.current, SLICE)


def dimension_columns(entity: Entity) -> list[str]:
    dim = entity.dimension
    return [dim.hash_key, *dim.columns, dim.start, dim.end, dim.current]


def literal_location_merge(changes: DataFrame) -> DataFrame:
    """The location dimension merge taken literally: a change row matches
    every dimension row, current or closed, with the same location id and
    active flag, judged against the dimension before its batch.

    Each (location_id, active_flag) pair is therefore inserted once, by the
    first INSERT image carrying it; every later DELETE image with that pair
    closes it again (the latest one sets the end time). One aggregation per
    pair expresses the whole sequence of merges.
    """
    from dimflow.entities import LOCATION
    dim = LOCATION.dimension
    pair = ["location_id", "active_flag"]
    cols = [c for c in dim.columns if c not in pair]
    ins = (changes.filter(F.col(ACTION) == "INSERT")
                  .groupBy(SLICE, *pair)
                  .agg(F.min_by(F.struct(*cols), F.col(BATCH_TS)).alias("_v"), F.min(BASE).alias(BASE),
                       F.min(BATCH_TS).alias("_start")))
    dels = changes.filter(F.col(ACTION) == "DELETE").select(*pair, F.col(BATCH_TS).alias("_del"))
    closing = (ins.select(*pair, "_start").join(dels, pair)
                  .filter(F.col("_del") > F.col("_start"))
                  .groupBy(*pair).agg(F.max("_del").alias("_end")))
    rows = ins.join(closing, pair, "left")
    versions = rows.select(*pair, SLICE, BASE, *[F.col(f"_v.{c}").alias(c) for c in cols], "_start",
                           F.col("_end").cast(dim.validity_type).alias("_end"))
    return (_typed(LOCATION, versions).withColumnRenamed("_end", dim.end).withColumn(dim.current, F.col(dim.end).isNull())
                                      .select(*dimension_columns(LOCATION)))
