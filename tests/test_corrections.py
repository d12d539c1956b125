"""Corrections of loaded tables, compared with plain loops and with loads that never saw the corrected rows."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dimflow.entities import CUSTOMER, MENU
from dimflow.plans import corrections
from dimflow.plans.loads import EntityLoad
from dimflow.session import read_table, work_dir
from dimflow.spec import BATCH
from dimflow.streaming import replay
from dimflow.streaming.runner import run_load


def _rows(df, *left_out):
    return Counter(tuple(r) for r in df.drop(*left_out).collect())


def test_backed_out_file_was_never_loaded(spark, small):
    stage = read_table(spark, small, "stage_menu")
    day = stage.where(F.col(BATCH) >= F.lit(corrections.BACK_OUT_FROM).cast("timestamp_ntz")).agg(F.min(BATCH)).first()[0]
    file = stage.where(F.col(BATCH) == F.lit(day)).agg(F.min("_stg_file_name")).first()[0]
    got = corrections.menu_file_backout(spark, small).cache()
    expected = EntityLoad(spark, MENU, stage.where(F.col("_stg_file_name") != file)).dimension
    assert _rows(got, "menu_dim_hk") == _rows(expected, "menu_dim_hk")
    assert got.select("menu_dim_hk").distinct().count() == got.count()


def test_batch_rejected_for_the_file_alone_applies_after_its_removal(spark):
    from helpers import stage_frame

    def item(key, name, price="10"):
        return {"menuid": key, "restaurantid": "1", "itemname": name, "description": "d", "price": price}

    stage = stage_frame(spark, MENU, [
        ("2024-01-01 02:00:00", "a.csv", [item("1", "tea"), item("2", "rice")]),
        ("2024-01-02 02:00:00", "b.csv", [item("1", "chai"), item("3", "dal")]),
        ("2024-01-02 02:00:00", "bad.csv", [item("2", "soup", "free")])])
    wh = run_load(spark, MENU, stage, work_dir(spark, "backout-test"))
    assert wh.read("clean", "menu").count() == 2
    corrections.back_out_file(wh, MENU, stage, "bad.csv")
    expected = EntityLoad(spark, MENU, stage.where("_stg_file_name != 'bad.csv'"))
    assert _rows(wh.read("dim", "menu"), "menu_dim_hk") == _rows(expected.dimension, "menu_dim_hk")
    assert _rows(wh.read("clean", "menu"), "menu_sk") == _rows(expected.clean, "menu_sk")
    assert _rows(wh.read_changes("menu"), "menu_sk") == _rows(expected.changes, "menu_sk")
    assert {r.menu_id: r.menu_sk for r in wh.read("clean", "menu").collect()}.keys() == {1, 2, 3}


def test_sound_rows_of_rejected_batches_are_won_back(spark):
    from dimflow.entities import ADDRESS
    from helpers import stage_frame

    def home(key, city, owner="1"):
        return {"addressid": key, "customerid": owner, "city": city}

    stage = stage_frame(spark, ADDRESS, [
        ("2024-01-01 02:00:00", "a.csv", [home("1", "Pune"), home("2", "Agra")]),
        ("2024-01-02 02:00:00", "b.csv", [home("1", "Delhi"), home("3", "Kochi", "7"), home("x", "Goa"), home("x", "Goa")]),
        ("2024-01-03 02:00:00", "c.csv", [home("1", "Pune"), home("3", "Kochi", "8")]),
        ("2024-01-04 02:00:00", "d.csv", [home("y", "Goa")])])
    wh = run_load(spark, ADDRESS, stage, work_dir(spark, "quarantine-test"))
    before = {(r.address_id, r.eff_start_date): r.customer_address_hk for r in wh.read("dim", "address").collect()}
    bad = corrections.quarantine_bad_rows(wh, ADDRESS, stage)
    kept = wh.read("stage", "address")
    assert _rows(bad.unionByName(kept)) == _rows(stage) and bad.count() == 3
    expected = EntityLoad(spark, ADDRESS, stage.where("addressid in ('1', '2', '3')"))
    dim = wh.read("dim", "address")
    assert _rows(dim, "customer_address_hk") == _rows(expected.dimension, "customer_address_hk")
    assert _rows(wh.read("clean", "address"), "customer_address_sk") == _rows(expected.clean, "customer_address_sk")
    now = {(r.address_id, r.eff_start_date): r.customer_address_hk for r in dim.collect()}
    assert len(set(now.values())) == len(now) == 5 and [now[k] for k in before if k[0] == 2] == [before[k] for k in before if k[0] == 2]
    assert corrections.quarantine_bad_rows(wh, ADDRESS, kept).isEmpty()


def test_inactive_customers(spark, small):
    from dimflow.entities import ADDRESS, DELIVERY
    loads = {e.name: EntityLoad.read(spark, small, e) for e in (CUSTOMER, ADDRESS, DELIVERY)}
    since = corrections.INACTIVE_SINCE
    last, homes = {}, defaultdict(list)
    for r in loads["delivery"].clean.collect():
        if r.delivery_date is not None:
            last[r.customer_address_id_fk] = max(last.get(r.customer_address_id_fk, ""), str(r.delivery_date))
    for r in loads["address"].clean.collect():
        homes[str(r.customer_id_fk)].append(r.address_id)
    lines = Counter(r.customerid for r in loads["customer"].stage.collect())
    address_versions = Counter(r.address_id for r in loads["address"].dimension.collect())
    starts = defaultdict(list)
    for r in loads["customer"].dimension.collect():
        starts[r.customer_id].append(str(r.eff_start_date))
    expected = {}
    for c, begun in starts.items():
        visited = max((last.get(a, "") for a in homes[c]), default="")
        if min(begun) < since and visited < since:
            expected[c] = (visited or None, lines[c], len(begun), len(homes[c]), sum(address_versions[a] for a in homes[c]))
    got = {r.customer_id: (str(r.last_delivery) if r.last_delivery else None, *r[2:])
           for r in corrections.inactive_customer_erasure(spark, small).collect()}
    assert len(expected) > 10 and got == expected


def test_erased_keys_leave_every_layer(spark, small):
    stage = read_table(spark, small, "stage_customer")
    wh = run_load(spark, CUSTOMER, stage, work_dir(spark, "erasure-test"))
    ids = wh.read("clean", "customer").select("customer_id").orderBy("customer_id").limit(20)
    gone = [r[0] for r in ids.collect()]
    layers = ("clean", "dim")
    before = [_rows(t.where(~F.col("customer_id").isin(gone))) for t in (*(wh.read(x, "customer") for x in layers), wh.read_changes("customer"))]
    corrections.erase_keys(wh, CUSTOMER, stage, ids)
    assert [_rows(t) for t in (*(wh.read(x, "customer") for x in layers), wh.read_changes("customer"))] == before
    assert _rows(wh.read("stage", "customer")) == _rows(stage.where(~F.col("customerid").isin(gone) | F.col("customerid").isNull()))


@pytest.mark.parametrize("few", [0, 100])
def test_corrected_layers_are_stored_where_their_rows_lie(spark, monkeypatch, few):
    """Whether the keys are few or many; surrogate and version keys of all other rows stay."""
    from helpers import stage_frame

    def person(key, name):
        return {"customerid": key, "name": name}

    stage = stage_frame(spark, CUSTOMER, [
        ("2024-01-01 02:00:00", "a.csv", [person(str(i), "Asha") for i in range(30)]),
        ("2024-01-02 02:00:00", "b.csv", [person(str(i), "Ravi") for i in range(0, 40, 2)])])
    wh = run_load(spark, CUSTOMER, stage, work_dir(spark, "erasure-test"))
    kept = F.col("customer_id").cast("int") % 3 > 0

    def layers():
        return [wh.read("clean", "customer"), wh.read("dim", "customer"), wh.read_changes("customer")]

    before, gone = [_rows(t.where(kept)) for t in layers()], wh.read("clean", "customer").where(~kept).select("customer_id")
    monkeypatch.setattr(replay, "FEW", few)
    monkeypatch.setattr(wh, "replace_parts", None)  # gathers the rows of each part in another shuffle
    corrections.erase_keys(wh, CUSTOMER, stage, gone)
    assert [_rows(t) for t in layers()] == before
    corrections.erase_keys(wh, CUSTOMER, wh.read("stage", "customer"), gone)
    assert [_rows(t) for t in layers()] == before


def test_menu_history_by_source_time(spark, small):
    load = EntityLoad.read(spark, small, MENU)
    won, tracked = defaultdict(dict), MENU.dimension.tracked
    for r in load.applied.collect():
        at = r.modified_dt or r.created_dt
        order = (r._stg_file_load_ts, r._stg_file_name, [(x is not None, x or "") for x in r._raw])
        if at and (at not in won[r.menu_id] or order > won[r.menu_id][at][0]):
            won[r.menu_id][at] = order, tuple(r[c] for c in tracked)
    expected = set()
    for key, times in won.items():
        versions = []
        for at in sorted(times):
            if not versions or versions[-1][0] != times[at][1]:
                versions.append((times[at][1], at))
        ends = [at for _, at in versions[1:]] + [None]
        expected |= {(key, *values, at, end) for (values, at), end in zip(versions, ends)}
    got = [tuple(r) for r in corrections.menu_history_by_source_time(spark, small).collect()]
    assert len(got) == len(expected) and set(got) == expected
