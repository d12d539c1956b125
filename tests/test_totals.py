"""Delivery totals that follow the change feed, against a count over the final deliveries."""

from collections import Counter

import pytest

from dimflow.entities import DELIVERY
from dimflow.plans.totals import DeliveryTotals, by_batch
from dimflow.plans.loads import EntityLoad
from dimflow.session import work_dir
from helpers import stage_frame


def report(key, agent, status, day="05"):
    return {"deliveryid": key, "orderid": "1", "deliveryagentid": agent, "addressid": "4", "deliverystatus": status,
            "createddate": day and f"2024-01-{day} 10:00:00"}


@pytest.mark.parametrize("fail_at", [0, 1, 2])
def test_totals_follow_changes_through_a_failure(spark, fail_at):
    stage = stage_frame(spark, DELIVERY, [
        ("2024-01-01 02:00:00", "a.csv", [report("1", "1", "Assigned"), report("2", "1", " delivered "), report("3", "2", None, None)]),
        ("2024-01-02 02:00:00", "b.csv", [report("1", "1", "Cancelled"), report("1", "2", "Assigned"), report("3", "2", "Returned", "06")]),
        ("2024-01-03 02:00:00", "c.csv", [report("1", "1", "DELIVERED"), report("2", "1", " delivered ")])])
    load = EntityLoad(spark, DELIVERY, stage)
    totals = DeliveryTotals(spark, work_dir(spark, "totals-test"))
    for i, run in enumerate(sorted(r.batch_ts for r in load.runs)):
        published = load.changes.where(load.changes._batch_ts <= run)
        if i == fail_at:
            with pytest.raises(ZeroDivisionError):
                totals.consumer.consume(published, lambda rows: totals.store(rows) and 1 / 0)
        assert totals.update(published) and not totals.update(published)
    expected = Counter()
    for r in load.clean.collect():
        status = (r.delivery_status or "").strip().lower()
        for column in ("deliveries", status):
            expected[r.delivery_agent_id_fk, r.created_date and r.created_date.date(), column] += 1
    got = Counter({(r.delivery_agent_id_fk, r.work_date, c): r[c] for r in totals.read().collect()
                   for c in ("deliveries", "delivered", "cancelled", "returned") if r[c]})
    assert got == Counter({k: n for k, n in expected.items() if k[2] in ("deliveries", "delivered", "cancelled", "returned")})


def test_change_rows_are_stored_in_order_of_their_batch(spark):
    stage = stage_frame(spark, DELIVERY, [
        (f"2024-01-0{day} 02:00:00", f"{day}.csv", [report(str(i), "1", f"Step {day}") for i in range(20)]) for day in (1, 2, 3)])
    changes = EntityLoad(spark, DELIVERY, stage).changes
    files = {}
    for r in by_batch(changes).select("_batch_ts", "_metadata.file_path", "_metadata.row_index").orderBy("row_index").collect():
        files.setdefault(r.file_path, []).append(r._batch_ts)
    assert sum(map(len, files.values())) == changes.count() == 100
    assert all(batches == sorted(batches) for batches in files.values())
