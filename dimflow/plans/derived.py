"""Queries over one entity's clean history, change feed or dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.entities import ADDRESS, AGENT, CUSTOMER, DELIVERY, LOCATION, MENU, RESTAURANT
from dimflow.functions.hashing import concat_sha1_hex
from dimflow.functions.casts import to_id
from dimflow.operators.asof import asof_join, hot_keys
from dimflow.operators.changes import changed_columns as changed_columns_of
from dimflow.operators.changes import net_changes as net_changes_of
from dimflow.operators.conform import conform
from dimflow.operators.upsert import STEP, clean_states
from dimflow.plans.loads import CUSTOMER_CLEAN_SQL, EntityLoad, _load
from dimflow.spec import AUDIT_COLUMNS, BATCH

# Reference SQL (DuckDB dialect): the digest of each final customer row's attributes.
DIMENSION_HASH_KEY_SQL = (
    "SELECT customer_id, sha1(customer_id || name || mobile || email || login_by_using || gender"
    " || CAST(dob AS VARCHAR) || CAST(anniversary AS VARCHAR) || preferences) AS sha1_hex FROM ("
    + CUSTOMER_CLEAN_SQL + ")")

NET_FROM = "2024-02-01 00:00:00"
NET_TO = "2024-02-15 00:00:00"
AS_OF = "2024-02-15 12:00:00"


def net_changes(spark, tables_dir, t1: str = NET_FROM, t2: str = NET_TO):
    """Net effect of all customer changes between two points of the load
    history, as a reader that missed the batches in between sees it."""
    stage = _load(spark, tables_dir, CUSTOMER).stage
    known = EntityLoad(spark, CUSTOMER, stage.where(F.col(BATCH) <= F.lit(t2).cast("timestamp_ntz")))
    return net_changes_of(known.upsert, t1)


def changed_columns(spark, tables_dir):
    """For every restaurant overwrite, the tracked columns whose value changed."""
    load = _load(spark, tables_dir, RESTAURANT)
    return changed_columns_of(RESTAURANT, load.changes, list(RESTAURANT.dimension.tracked))


def surrogate_keys(spark, tables_dir):
    """Surrogate key of every menu item and the batch that first inserted it."""
    up = _load(spark, tables_dir, MENU).upsert
    st = clean_states(up)
    return st.groupBy("menu_id").agg(F.first("menu_sk").alias("menu_sk"), F.min(STEP).alias("first_batch_ts"))


def latest_per_key(spark, tables_dir):
    """The stage row a merge applies, per menu item and batch (rejected batches included)."""
    load = _load(spark, tables_dir, MENU)
    stage_cols = [*MENU.stage_columns, *AUDIT_COLUMNS]
    typed = conform(load.stage, MENU).filter(F.col("menu_id").isNotNull())
    best = F.max(F.struct(F.col("modified_dt").alias("o1"), F.col("_stg_file_load_ts").alias("o2"),
                          F.col("_stg_file_name").alias("o3"), F.col("_raw").alias("o4"),
                          F.col("_stg_file_md5").alias("o5")))
    won = typed.groupBy("menu_id", BATCH).agg(best.alias("_w"))
    return won.select("menu_id", *[F.col(f"_w.o4.{c}").alias(c) for c in MENU.stage_columns],
                      F.col("_w.o3").alias("_stg_file_name"), F.col("_w.o2").alias("_stg_file_load_ts"),
                      F.col("_w.o5").alias("_stg_file_md5"), BATCH).select("menu_id", *stage_cols)


def dimension_hash_key(spark, tables_dir):
    """SHA-1 digest of the concatenated customer attributes that keys a customer version."""
    clean = _load(spark, tables_dir, CUSTOMER).clean
    return clean.select("customer_id", concat_sha1_hex(
        "customer_id", "name", "mobile", "email", "login_by_using", "gender",
        F.date_format("dob", "yyyy-MM-dd"), F.date_format("anniversary", "yyyy-MM-dd"),
        "preferences").alias("sha1_hex"))


def menu_price_history(spark, tables_dir):
    """Every price change of every menu item, from consecutive dimension versions."""
    dim = _load(spark, tables_dir, MENU).versions
    w = Window.partitionBy("menu_id").orderBy("eff_start_date")
    return (dim.select("menu_id", "eff_start_date", "price", F.lag("price").over(w).alias("old_price"),
                       (F.row_number().over(w) > 1).alias("_has_prev"))
               .filter(F.col("_has_prev") & ~F.col("price").eqNullSafe(F.col("old_price")))
               .select("menu_id", F.col("eff_start_date").alias("changed_at"), "old_price",
                       F.col("price").alias("new_price")))


def restaurant_as_of(spark, tables_dir, t: str = AS_OF):
    """Every restaurant as its dimension described it at moment ``t``."""
    dim = _load(spark, tables_dir, RESTAURANT).dimension
    at = F.lit(t).cast("timestamp")
    return dim.filter((F.col("eff_start_date") <= at) & (F.col("eff_end_date").isNull() | (at < F.col("eff_end_date"))))


def agent_phone_conflicts(spark, tables_dir):
    """Phones held by two or more current delivery agents."""
    dim = _load(spark, tables_dir, AGENT).versions
    cur = dim.filter(F.col("is_current")).select("phone", "delivery_agent_id")
    return (cur.groupBy("phone")
               .agg(F.count_distinct("delivery_agent_id").alias("agents"),
                    F.sort_array(F.collect_set("delivery_agent_id")).alias("agent_ids"))
               .filter(F.col("agents") >= 2)
               .select("phone", F.col("agents").cast("bigint"), "agent_ids"))


def delivery_reassignments(spark, tables_dir):
    """Deliveries held under more than one agent in the clean delivery table."""
    clean = _load(spark, tables_dir, DELIVERY).clean
    return (clean.groupBy("delivery_id", "order_id_fk")
                 .agg(F.count_distinct("delivery_agent_id_fk").alias("agents"),
                      F.sort_array(F.collect_set("delivery_agent_id_fk")).alias("agent_ids"),
                      F.max_by("delivery_agent_id_fk",
                               F.struct("modified_date", "delivery_agent_id_fk")).alias("latest_agent"))
                 .filter(F.col("agents") >= 2)
                 .select("delivery_id", "order_id_fk", F.col("agents").cast("bigint"), "agent_ids", "latest_agent"))


def current_menu_catalog(spark, tables_dir):
    """Current menu items with their current restaurant and its current location."""
    menu = _load(spark, tables_dir, MENU).versions.filter(F.col("is_current"))
    rest = _load(spark, tables_dir, RESTAURANT).versions.filter(F.col("is_current"))
    loc = _load(spark, tables_dir, LOCATION).versions.filter(F.col("current_flag"))
    r = rest.select(F.col("restaurant_id"), F.col("name").alias("restaurant_name"), F.col("location_id_fk"))
    lo = loc.select("location_id", "city", "state_code", "city_tier")
    return (menu.select("menu_id", "item_name", "price", "availability", "restaurant_id_fk")
                .join(r, F.col("restaurant_id_fk") == F.col("restaurant_id"), "left")
                .join(lo, F.col("location_id_fk") == F.col("location_id"), "left")
                .select("menu_id", "item_name", "price", "availability", "restaurant_id", "restaurant_name",
                        "city", "state_code", "city_tier"))


def _stage_ids(spark, tables_dir, column: str) -> DataFrame:
    return _load(spark, tables_dir, DELIVERY).stage.select(to_id(F.col(column)).alias("_id"))


def delivery_agent_asof(spark, tables_dir):
    """Each delivery with the agent version valid at its delivery time."""
    deliveries = _load(spark, tables_dir, DELIVERY).clean
    dim = _load(spark, tables_dir, AGENT).versions
    versions = dim.select(F.col("delivery_agent_id").alias("_vk"), F.col("name").alias("agent_name"),
                          "vehicle_type", F.col("status").alias("agent_status"), "rating",
                          F.col("eff_start_date").alias("version_start"), F.col("eff_end_date").alias("_end"))
    facts = deliveries.select("delivery_id", "order_id_fk", "delivery_agent_id_fk", "delivery_date")
    hot = hot_keys(_stage_ids(spark, tables_dir, "deliveryagentid"), "_id")
    out = asof_join(spark, facts, versions, "delivery_agent_id_fk", "_vk", "delivery_date", "version_start", "_end",
                    hot=hot)
    return out.select("delivery_id", "order_id_fk", "delivery_agent_id_fk", "delivery_date", "agent_name",
                      "vehicle_type", "agent_status", "rating", "version_start")


def delivery_address_asof(spark, tables_dir):
    """Each delivery with the customer address version valid at its delivery time."""
    deliveries = _load(spark, tables_dir, DELIVERY).clean
    dim = _load(spark, tables_dir, ADDRESS).versions
    versions = dim.select(F.col("address_id").alias("_vk"), "customer_id_fk", "city", "pincode", "locality",
                          "address_type",
                          F.col("eff_start_date").cast("timestamp_ntz").alias("version_start"),
                          F.col("eff_end_date").cast("timestamp_ntz").alias("_end"))
    facts = deliveries.select("delivery_id", "order_id_fk", "delivery_agent_id_fk", "customer_address_id_fk",
                              "delivery_date")
    hot = hot_keys(_stage_ids(spark, tables_dir, "addressid"), "_id")
    out = asof_join(spark, facts, versions, "customer_address_id_fk", "_vk", "delivery_date", "version_start", "_end",
                    hot=hot)
    return out.select("delivery_id", "order_id_fk", "delivery_agent_id_fk", "customer_address_id_fk",
                      "customer_id_fk", "city", "pincode", "locality", "address_type",
                      F.col("version_start").cast("timestamp").alias("version_start"))
