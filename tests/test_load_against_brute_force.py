"""The one-pass, window-based load must equal applying the batches one by
one, for every entity, on the small tables and on the odd tables (nulls,
repeated rows and repeated keys)."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from brute import brute_load
from dimflow.entities import ENTITIES
from dimflow.operators.conform import offends
from dimflow.plans.loads import EntityLoad
from dimflow.spec import AUDIT_COLUMNS, BATCH


def _rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _dicts(rows, cols):
    return Counter(tuple(r[c] for c in cols) for r in rows)


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("name", list(ENTITIES))
def test_entity_matches_sequential_application(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    load = EntityLoad.read(spark, tables, name)
    e = load.entity
    typed = load.typed.withColumn("_bad", offends(e))
    rows = [r.asDict(recursive=False) for r in typed.collect()]
    bad = {r[BATCH] for r in rows if r["_bad"]}
    clean, changes, dim = brute_load(e, rows, bad)

    cols = [*e.business_columns, *AUDIT_COLUMNS]
    assert _rows(load.clean, cols) == _dicts(clean, cols)

    ch_cols = [*cols, "_action", "_is_update", "_batch_ts"]
    assert _rows(load.changes, ch_cols) == _dicts(changes, ch_cols)

    if e.dimension is not None:
        d = e.dimension
        got = load.dimension.select(*d.columns, F.col(d.start).cast("timestamp_ntz").alias("_start"),
                                    F.col(d.end).cast("timestamp_ntz").alias("_end"))
        exp = []
        for v in dim:
            row = {c: v[c] for c in d.columns}
            for c, t in d.casts.items():
                row[c] = None if row[c] is None else str(row[c])
            exp.append({**row, "_start": v["_start"], "_end": v["_end"]})
        dcols = [*d.columns, "_start", "_end"]
        assert _rows(got, dcols) == _dicts(exp, dcols)


@pytest.mark.parametrize("name", list(ENTITIES))
def test_surrogate_keys_unique_and_stable(spark, small, name):
    load = EntityLoad.read(spark, small, name)
    e = load.entity
    sk = e.surrogate_key
    clean = load.clean
    assert clean.select(sk).distinct().count() == clean.count()
    # A key keeps its surrogate key in every change row.
    per_key = load.changes.groupBy(*e.keys).agg(F.count_distinct(sk).alias("n"))
    assert per_key.filter(F.col("n") > 1).count() == 0
    # Keys inserted by a later batch get larger keys.
    first = load.changes.filter((F.col("_action") == "INSERT") & ~F.col("_is_update"))
    by_batch = first.groupBy("_batch_ts").agg(F.min(sk).alias("lo"), F.max(sk).alias("hi")).orderBy("_batch_ts").collect()
    for a, b in zip(by_batch, by_batch[1:]):
        assert a["hi"] < b["lo"]


def test_keys_do_not_depend_on_partitioning(spark, small):
    stage = EntityLoad.read(spark, small, "menu").stage
    loads = [EntityLoad(spark, ENTITIES["menu"], s) for s in (stage, stage.repartition(7))]
    assert len({frozenset((r.menu_id, r.menu_sk) for r in ld.clean.collect()) for ld in loads}) == 1
    assert len({frozenset((r.menu_dim_hk, r.menu_id) for r in ld.dimension.collect()) for ld in loads}) == 1
