"""Edge cases of loading, versioning and parsing, on small stage tables built
here. All names, phone numbers and e-mail addresses are made up for the test."""

from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from dimflow.entities import ADDRESS, AGENT, CUSTOMER, DELIVERY, LOCATION, MENU, RESTAURANT
from dimflow.operators.scd2 import dimension_from_changes, literal_location_merge
from dimflow.plans.loads import EntityLoad
from helpers import stage_frame, ts

D1, D2, D3 = "2024-01-01 02:00:00", "2024-01-02 02:00:00", "2024-01-03 02:00:00"


def _customer(cid, name, email="x@mail.example", modified=None, dob="1990-01-01"):
    return {"customerid": cid, "name": name, "mobile": "9000000000", "email": email, "loginbyusing": "Mobile",
            "gender": "Male", "dob": dob, "createddate": "2023-01-01 00:00:00", "modifieddate": modified}


def test_a_b_a_gives_three_versions_with_three_keys(spark):
    stage = stage_frame(spark, CUSTOMER, [
        (D1, "f1.csv", [_customer("1", "A")]),
        (D2, "f2.csv", [_customer("1", "B")]),
        (D3, "f3.csv", [_customer("1", "A")]),
    ])
    dim = EntityLoad(spark, CUSTOMER, stage).dimension.collect()
    assert [r["name"] for r in sorted(dim, key=lambda r: r["eff_start_date"])] == ["A", "B", "A"]
    assert len({r["customer_hk"] for r in dim}) == 3
    assert sum(r["is_current"] for r in dim) == 1


def test_null_to_value_closes_the_old_version(spark):
    stage = stage_frame(spark, CUSTOMER, [
        (D1, "f1.csv", [_customer("1", "A", email=None)]),
        (D2, "f2.csv", [_customer("1", "A", email="a@mail.example")]),
    ])
    dim = EntityLoad(spark, CUSTOMER, stage).dimension.orderBy("eff_start_date").collect()
    assert [(r["email"], r["is_current"]) for r in dim] == [(None, False), ("a@mail.example", True)]
    assert dim[0]["eff_end_date"] == dim[1]["eff_start_date"]


def test_version_keys_are_unique_and_number_on(spark):
    days = [(d, f"{d}.csv", [_customer(str(k), f"{k}{d}") for k in range(5)]) for d in (D1, D2, D3)]
    load = EntityLoad(spark, CUSTOMER, stage_frame(spark, CUSTOMER, days))
    keys = {(r.customer_id, r.eff_start_date): r.customer_hk for r in load.dimension.collect()}
    assert len(set(keys.values())) == len(keys) == 15
    feed = load.upsert.changes
    stored = dimension_from_changes(CUSTOMER, feed.where(F.col("_batch_ts") < F.lit(D2).cast("timestamp_ntz")))
    later = dimension_from_changes(CUSTOMER, feed.where(F.col("_batch_ts") >= F.lit(D2).cast("timestamp_ntz")), stored)
    assert {(r.customer_id, r.eff_start_date): r.customer_hk for r in later.collect()} == keys


def test_unchanged_resend_opens_no_version(spark):
    row = {"restaurantid": "7", "name": "Cafe", "pricing_for_2": "450", "activeflag": "Active"}
    stage = stage_frame(spark, RESTAURANT, [(D1, "f1.csv", [row]), (D2, "f2.csv", [row])])
    load = EntityLoad(spark, RESTAURANT, stage)
    assert load.dimension.count() == 1
    clean = load.clean.collect()[0]
    # The restaurant keeps the batch that inserted it.
    assert clean["_copy_data_ts"] == ts(D1) and clean["_stg_file_name"] == "f2.csv"


def test_first_owner_and_first_name_are_kept(spark):
    addr = [(D1, "a1.csv", [{"addressid": "5", "customerid": "100", "city": "Pune"}]),
            (D2, "a2.csv", [{"addressid": "5", "customerid": "200", "city": "Agra"}])]
    a = EntityLoad(spark, ADDRESS, stage_frame(spark, ADDRESS, addr)).clean.collect()[0]
    assert (a["customer_id_fk"], a["city"]) == (100, "Agra")
    agent = {"deliveryagentid": "9", "phone": "9111111111", "vehicletype": "Bike", "locationid": "1"}
    ag = [(D1, "g1.csv", [{**agent, "name": "First"}]), (D2, "g2.csv", [{**agent, "name": "Second"}])]
    g = EntityLoad(spark, AGENT, stage_frame(spark, AGENT, ag)).clean.collect()[0]
    assert g["name"] == "First"


def test_delivery_under_a_new_agent_is_a_second_row(spark):
    d = {"deliveryid": "1", "orderid": "10", "addressid": "3", "createddate": "2024-01-01 10:00:00",
         "modifieddate": "2024-01-01 10:00:00"}
    stage = stage_frame(spark, DELIVERY, [(D1, "d1.csv", [{**d, "deliveryagentid": "1"}]),
                                          (D2, "d2.csv", [{**d, "deliveryagentid": "2"}])])
    assert EntityLoad(spark, DELIVERY, stage).clean.count() == 2


def test_latest_modified_time_wins_within_a_batch(spark):
    stage = stage_frame(spark, CUSTOMER, [(D1, "f.csv", [
        _customer("1", "Old", modified="2024-01-01 01:00:00"),
        _customer("1", "New", modified="2024-01-01 05:00:00"),
        _customer("1", "NullTime", modified=None),
    ])])
    assert EntityLoad(spark, CUSTOMER, stage).clean.collect()[0]["name"] == "New"


def test_bad_rows_reject_their_batch_only(spark):
    good = {"deliveryid": "1", "orderid": "10", "deliveryagentid": "1", "addressid": "3"}
    bad = {**good, "deliveryid": "x1"}
    stage = stage_frame(spark, DELIVERY, [(D1, "d1.csv", [good]), (D2, "d2.csv", [bad, {**good, "orderid": "11"}])])
    load = EntityLoad(spark, DELIVERY, stage)
    assert load.clean.count() == 1
    status = {r["batch_ts"]: (r["rejected"], r["bad_rows"]) for r in load.status.collect()}
    assert status[ts(D2)] == (True, 1) and status[ts(D1)] == (False, 0)
    # A lenient cast keeps the batch and gives NULL.
    r = {"restaurantid": "7", "name": "Cafe", "pricing_for_2": "Rs 450"}
    clean = EntityLoad(spark, RESTAURANT, stage_frame(spark, RESTAURANT, [(D1, "r.csv", [r])])).clean.collect()
    assert clean[0]["pricing_for_two"] is None
    # A menu item without a price breaks NOT NULL and rejects the batch.
    m = {"menuid": "1", "restaurantid": "7", "itemname": "Tea", "description": "hot", "price": "free"}
    assert EntityLoad(spark, MENU, stage_frame(spark, MENU, [(D1, "m.csv", [m])])).clean.count() == 0


def test_parsing_rules(spark):
    m = {"menuid": "1", "restaurantid": "7", "itemname": "  Tea  ", "description": "hot\t", "price": "10.005"}
    rows = [{**m, "menuid": str(i), "availability": a} for i, a in enumerate(["TRUE", "False", "yes", " true"])]
    clean = EntityLoad(spark, MENU, stage_frame(spark, MENU, [(D1, "m.csv", rows)])).clean.orderBy("menu_id").collect()
    assert [r["availability"] for r in clean] == [True, False, None, None]
    assert clean[0]["item_name"] == "Tea" and clean[0]["description"] == "hot\t"
    assert clean[0]["price"] == Decimal("10.01")
    c = EntityLoad(spark, CUSTOMER, stage_frame(spark, CUSTOMER, [(D1, "c.csv", [_customer("1", "A", dob="2024-02-30")])]))
    assert c.clean.collect()[0]["dob"] is None


GOLDEN_INITIAL = [
    ("1", "New Delhi", "Delhi", "110001", "Yes", "2024-01-01 09:00:00", "2024-01-01 09:00:00"),
    ("2", "Mumbai", "Maharashtra", "400001", "Yes", "2024-01-01 09:00:00", "2024-01-01 09:00:00"),
    ("3", "Bengaluru", "Karnataka", "560001", "Yes", "2024-01-01 09:00:00", "2024-01-01 09:00:00"),
    ("4", "Jaipur", "Rajasthan", "302001", "Yes", "2024-01-01 09:00:00", "2024-01-01 09:00:00"),
    ("5", "Chandigarh", "Punjab", "160001", "Yes", "2024-01-01 09:00:00", None),
]
GOLDEN_DELTA = [
    ("1", "New Delhi", "Delhi", "110002", "Yes", "2024-01-01 09:00:00", "2024-01-02 09:00:00"),
    ("2", "Mumbai", "Maharashtra", "400002", "Yes", "2024-01-01 09:00:00", "2024-01-02 09:00:00"),
    ("3", "Bangalore", "Karnataka", "560001", "Yes", "2024-01-01 09:00:00", "2024-01-02 09:00:00"),
    ("4", "Jaipur", "Rajasthan", "302001", "No", "2024-01-01 09:00:00", "2024-01-02 09:00:00"),
    ("6", "Leh", "Ladakh", "194101", "Yes", "2024-01-02 09:00:00", None),
    ("7", "Pune", "Maharashtra", "411001", "Yes", "2024-01-02 09:00:00", None),
    ("8", "Jammu", "Jammu and Kashmir", "180001", "Yes", "2024-01-02 09:00:00", None),
]


def _golden(spark):
    names = LOCATION.stage_columns
    stage = stage_frame(spark, LOCATION, [
        ("2024-01-01 00:00:00", "initial/location/location.csv", [dict(zip(names, r)) for r in GOLDEN_INITIAL]),
        ("2024-01-02 00:00:00", "delta/location/delta-day02.csv", [dict(zip(names, r)) for r in GOLDEN_DELTA]),
    ])
    return EntityLoad(spark, LOCATION, stage)


def test_golden_location_scenario(spark):
    load = _golden(spark)
    assert load.stage.count() == 12
    assert load.clean.count() == 8
    ch = load.changes.filter(F.col("_batch_ts") == ts("2024-01-02 00:00:00"))
    kinds = Counter((r["_action"], r["_is_update"]) for r in ch.collect())
    assert kinds == {("DELETE", True): 4, ("INSERT", True): 4, ("INSERT", False): 3}
    dim = load.dimension.collect()
    assert len(dim) == 12 and sum(r["current_flag"] for r in dim) == 8
    literal = literal_location_merge(load.upsert.changes).collect()
    assert len(literal) == 9 and sum(r["current_flag"] for r in literal) == 5
    current_ids = {r["location_id"] for r in literal if r["current_flag"]}
    assert not ({1, 2, 3} & current_ids)


def test_golden_enrichment(spark):
    clean = {(r["city"], r["state"]): r for r in _golden(spark).changes.collect()}
    expected = {
        ("New Delhi", "Delhi"): ("DL", True, True, "Tier-3"),
        ("Mumbai", "Maharashtra"): ("MH", False, True, "TIER-1"),
        ("Bengaluru", "Karnataka"): ("KA", False, False, "TIER-1"),
        ("Bangalore", "Karnataka"): ("KA", False, True, "Tier-3"),
        ("Jaipur", "Rajasthan"): ("RJ", False, True, "Tier-2"),
        ("Chandigarh", "Punjab"): ("PB", False, True, "Tier-2"),
        ("Leh", "Ladakh"): ("LA", True, True, "Tier-3"),
        ("Pune", "Maharashtra"): ("MH", False, False, "TIER-1"),
        ("Jammu", "Jammu and Kashmir"): ("JK", True, True, "Tier-3"),
    }
    for k, v in expected.items():
        r = clean[k]
        assert (r["state_code"], r["is_union_territory"], r["capital_city_flag"], r["city_tier"]) == v


def test_a_final_line_break_is_no_date(spark):
    from dimflow.functions import casts
    parsers = {casts.to_date: "2024-01-01", casts.ts_space: "2024-01-01 10:00:00", casts.ts_space_ntz: "2024-01-01 10:00:00",
               casts.ts_t: "2024-01-01T10:00:00", casts.ts_space_nanos: "2024-01-01 10:00:00.5", casts.ts_either_micros: "2024-01-01T10:00:00.5"}
    for parse, text in parsers.items():
        got = spark.createDataFrame([(text,), (text + "\n",), (text + "\r\n",)], "t string").select(parse("t").isNotNull()).collect()
        assert [r[0] for r in got] == [True, False, False], parse.__name__


def test_a_final_line_break_rejects_a_strict_batch(spark):
    row = {"deliveryid": "1", "orderid": "2", "deliveryagentid": "3", "addressid": "4"}
    stage = stage_frame(spark, DELIVERY, [(D1, "a.csv", [{**row, "createddate": "2024-01-01 10:00:00"}]),
                                          (D2, "b.csv", [{**row, "createddate": "2024-01-01 10:00:00\n"}])])
    assert EntityLoad(spark, DELIVERY, stage).rejected == [ts(D2)]
