"""The delivery fact and the reports on it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimflow.entities import ADDRESS, DELIVERY
from dimflow.plans.loads import _load

#: Column of the fact: status that sets it.
MILESTONES = {
    "assigned_at": "assigned", "picked_up_at": "picked up", "out_for_delivery_at": "out for delivery",
    "delivered_at": "delivered", "cancelled_at": "cancelled", "returned_at": "returned",
}


def promised_minutes(text: Column) -> Column:
    """Minutes that an estimate promises: ``35 min``, the end of ``30-40 min``, or ``1 hr 10 min``; else NULL."""
    text = F.lower(F.trim(text))

    def number(pattern: str, group: int) -> Column:
        return F.nullif(F.regexp_extract(text, pattern, group), F.lit("")).try_cast("bigint")

    return F.coalesce(number(r"\A(?:\d+ *- *)?(\d+) *(?:m|mins?|minutes?)?\z", 1),
                      number(r"\A(\d+) *hr *(\d+) *mins?\z", 1) * 60 + number(r"\A(\d+) *hr *(\d+) *mins?\z", 2))


def delivery_milestones(spark, tables_dir):
    """One row per delivery: when it reached each status, its last agent and address, and the promised minutes.

    One aggregate over the applied stage rows; repeated rows and the order of batches change nothing.
    """
    status, at, minutes = F.lower(F.trim("delivery_status")), F.col("modified_date"), promised_minutes(F.col("estimated_time"))
    last = F.max(F.struct(at, "delivery_agent_id_fk", "customer_address_id_fk")).alias("last")
    first = F.min(F.when(minutes.isNotNull(), F.struct(at.isNull(), at, (-minutes).alias("minutes")))).alias("first")
    reached = [F.min(F.when(status == name, at)).alias(column) for column, name in MILESTONES.items()]
    return (_load(spark, tables_dir, DELIVERY).applied.groupBy("delivery_id", "order_id_fk").agg(last, first, *reached)
            .select("delivery_id", "order_id_fk", "last.delivery_agent_id_fk", "last.customer_address_id_fk",
                    *MILESTONES, (-F.col("first.minutes")).alias("promised_minutes")))


def city_delivery_report(spark, tables_dir):
    """Deliveries per city and month: how many arrived, failed or came late, and how long they took."""
    city = _load(spark, tables_dir, ADDRESS).clean.select("address_id", F.lower(F.trim("city")).alias("city"))
    facts = delivery_milestones(spark, tables_dir)
    seconds = F.unix_seconds(F.col("delivered_at").cast("timestamp")) - F.unix_seconds(F.col("assigned_at").cast("timestamp"))
    rows = (facts.join(city, facts["customer_address_id_fk"] == city["address_id"], "left")
                 .select("city", F.trunc("assigned_at", "month").alias("month"), *MILESTONES, "promised_minutes",
                         seconds.alias("seconds")))
    late = F.col("delivered_at") > F.col("assigned_at") + F.make_dt_interval(mins=F.col("promised_minutes").cast("int"))
    return rows.groupBy("city", "month").agg(
        F.count(F.lit(1)).alias("deliveries"), *[F.count(f"{name}_at").alias(name) for name in ("delivered", "cancelled", "returned")],
        F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
        *[F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY seconds)").cast("bigint").alias(name)
          for name, share in (("median_seconds", 0.5), ("p90_seconds", 0.9))])
