"""The delivery fact on hand-built status rows."""

from datetime import datetime

from dimflow.entities import DELIVERY
from dimflow.plans.deliveries import delivery_milestones, promised_minutes
from helpers import stage_frame
from pyspark.sql import functions as F


def test_milestones_agents_and_promise(spark, tmp_path):
    def row(status, at, agent="1", address="7", estimate=None):
        return {"deliveryid": "5", "orderid": "9", "deliveryagentid": agent, "addressid": address, "deliverystatus": status,
                "estimatedtime": estimate, "createddate": "2024-01-01 10:00:00", "modifieddate": at}

    first = [row(" assigned ", "2024-01-01 10:05:00", estimate="ASAP"), row("Assigned", "2024-01-01 10:01:00", estimate="30-40 min")]
    later = [row("DELIVERED", "2024-01-01 11:00:00", agent="3", address="8", estimate="20"), row("Delivered", "2024-01-01 11:00:00", agent="2", address="9"),
             row(None, None, agent="4")]
    stage = stage_frame(spark, DELIVERY, [("2024-01-03 01:00:00", "b.csv", first + first), ("2024-01-02 01:00:00", "a.csv", later)])
    stage.write.parquet(f"{tmp_path}/stage_delivery.parquet")
    (got,) = delivery_milestones(spark, str(tmp_path)).collect()
    assert (got.delivery_id, got.order_id_fk, got.delivery_agent_id_fk, got.customer_address_id_fk) == (5, 9, 3, 8)
    assert (got.assigned_at, got.delivered_at, got.picked_up_at) == (datetime(2024, 1, 1, 10, 1), datetime(2024, 1, 1, 11), None)
    assert got.promised_minutes == 40


def test_promised_minutes(spark):
    texts = {"35": 35, "35m": 35, "35 min": 35, " 35 Mins": 35, "35 minutes": 35, "30-40 min": 40, "1 hr 10 min": 70, "ASAP": None, "": None, "35 km": None}
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.m for r in frame.select("t", promised_minutes(F.col("t")).alias("m")).collect()} == texts
