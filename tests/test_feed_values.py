"""Queries over the change feed, compared with plain loops over the same rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from brute import brute_load
from dimflow.entities import ADDRESS, AGENT, CUSTOMER, DELIVERY, RESTAURANT
from dimflow.operators.conform import offends
from dimflow.plans import derived, incremental, reports
from dimflow.plans.loads import EntityLoad
from dimflow.spec import AUDIT_COLUMNS, BATCH


def _typed(spark, tables, entity):
    rows = [r.asDict() for r in EntityLoad.read(spark, tables, entity).typed.withColumn("_bad", offends(entity)).collect()]
    return rows, {r[BATCH] for r in rows if r["_bad"]}


def _overwrites(changes, key):
    """(old, new) images by key and batch."""
    pairs = {}
    for r in changes:
        if r["_is_update"]:
            pairs.setdefault((r[key], r["_batch_ts"]), {})[r["_action"]] = r
    return {k: (p["DELETE"], p["INSERT"]) for k, p in pairs.items()}


@pytest.fixture(scope="module")
def customers(spark, small):
    return _typed(spark, small, CUSTOMER)


def test_changed_columns(spark, small):
    _, changes, _ = brute_load(RESTAURANT, *_typed(spark, small, RESTAURANT))
    expected = {k: [c for c in RESTAURANT.dimension.tracked if old[c] != new[c]]
                for k, (old, new) in _overwrites(changes, "restaurant_id").items()}
    got = {(r.restaurant_id, r.batch_ts): r.changed_columns for r in derived.changed_columns(spark, small).collect()}
    assert any(expected.values()) and got == expected


def test_late_arriving_updates(spark, small, customers):
    _, changes, _ = brute_load(CUSTOMER, *customers)
    expected = {k for k, (old, new) in _overwrites(changes, "customer_id").items()
                if old["modified_dt"] and new["modified_dt"] and new["modified_dt"] < old["modified_dt"]}
    late = reports.late_arriving_updates(spark, small).where("entity = 'customer'").collect()
    assert expected and {(r.key_value, r.batch_ts) for r in late} == expected
    assert all(r.new_modified < r.old_modified for r in late)


def test_net_changes(spark, small, customers):
    rows, bad = customers
    cols = [*CUSTOMER.business_columns, *AUDIT_COLUMNS]

    def clean(upto):
        kept, _, _ = brute_load(CUSTOMER, [r for r in rows if str(r[BATCH]) <= upto], bad)
        return {r["customer_id"]: tuple(r[c] for c in cols) for r in kept}

    before, after = clean(derived.NET_FROM), clean(derived.NET_TO)
    expected = Counter()
    for k, row in after.items():
        if k not in before:
            expected[("INSERT", False, *row)] += 1
        elif before[k] != row:
            expected.update([("DELETE", True, *before[k]), ("INSERT", True, *row)])
    got = Counter((r["_action"], r["_is_update"], *[r[c] for c in cols]) for r in derived.net_changes(spark, small).collect())
    assert expected and got == expected


def test_bulk_insert_keeps_every_line_of_the_first_batch(spark, small, customers):
    rows, _ = customers
    first = min(r[BATCH] for r in rows)
    got = incremental.customer_bulk_insert(spark, small)
    cols = CUSTOMER.business_columns
    assert Counter(tuple(r[c] for c in cols) for r in got.collect()) == Counter(tuple(r[c] for c in cols) for r in rows if r[BATCH] == first)
    assert got.agg(F.count_distinct("customer_sk")).first()[0] == got.count()


def test_noop_resends(spark, small, customers):
    rows, bad = customers
    known, expected = {}, {}
    for batch in sorted({r[BATCH] for r in rows} - bad):
        won, _, _ = brute_load(CUSTOMER, [r for r in rows if r[BATCH] == batch], bad)
        images = {r["customer_id"]: tuple(r[c] for c in CUSTOMER.business_columns) for r in won}
        expected[batch] = sum(known.get(k) == image for k, image in images.items())
        known |= images
    got = {r.batch_ts: r.unchanged_keys for r in reports.noop_resends(spark, small).where("entity = 'customer'").collect()}
    assert any(expected.values()) and got == expected


@pytest.mark.parametrize("query, fact, parent, fk, values", [
    (derived.delivery_agent_asof, DELIVERY, AGENT, "delivery_agent_id_fk",
     {"agent_name": "name", "vehicle_type": "vehicle_type", "agent_status": "status", "rating": "rating"}),
    (derived.delivery_address_asof, DELIVERY, ADDRESS, "customer_address_id_fk",
     {"customer_id_fk": "customer_id_fk", "city": "city", "pincode": "pincode", "locality": "locality", "address_type": "address_type"}),
], ids=["agent", "address"])
def test_versions_at_delivery_time(spark, small, query, fact, parent, fk, values):
    versions = {}
    for v in EntityLoad.read(spark, small, parent).dimension.collect():
        versions.setdefault(v[parent.keys[0]], []).append(v)
    expected = {}
    for d in EntityLoad.read(spark, small, fact).clean.collect():
        at = d.delivery_date
        valid = [v for v in versions.get(d[fk], []) if at and v.eff_start_date <= at and (v.eff_end_date is None or at < v.eff_end_date)]
        assert len(valid) <= 1
        expected[tuple(d[k] for k in fact.keys)] = (
            *[valid[0][c] if valid else None for c in values.values()], valid[0].eff_start_date if valid else None)
    rows = query(spark, small).collect()
    got = {tuple(r[k] for k in fact.keys): (*[r[c] for c in values], r.version_start) for r in rows}
    assert len(rows) == len(expected) and got == expected and any(v[-1] for v in got.values())
