"""The seven food-delivery entities of the warehouse, described as data.

Field order is the clean table's column order; ``stage`` is the staged CSV
column each value comes from (CSV fields bind by position, in the order the
stage fields appear here).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.functions import casts as C
from dimflow.functions import geo
from dimflow.spec import Dimension, Entity, Field


def _enrich_location(df: DataFrame) -> DataFrame:
    return (df.withColumn("state_code", geo.state_code(F.col("state")))
              .withColumn("is_union_territory", geo.is_union_territory(F.col("state")))
              .withColumn("capital_city_flag", geo.is_capital(F.col("state"), F.col("city")))
              .withColumn("city_tier", geo.city_tier(F.col("city"))))


LOCATION = Entity(
    name="location",
    stage_table="stage_location",
    clean_table="restaurant_location",
    surrogate_key="restaurant_location_sk",
    fields=(
        Field("location_id", "bigint", "locationid", C.to_id, strict=True, required=True),
        Field("city", "string", "city", C.keep, required=True, max_len=100),
        Field("state", "string", "state", C.keep, required=True, max_len=100),
        Field("state_code", "string", required=True),
        Field("is_union_territory", "boolean", default=False),
        Field("capital_city_flag", "boolean", default=False),
        Field("city_tier", "string"),
        Field("zip_code", "string", "zipcode", C.keep, required=True, max_len=10),
        Field("active_flag", "string", "activeflag", C.keep, required=True, max_len=10),
        Field("created_ts", "timestamp", "createddate", C.ts_space, strict=True, required=True),
        Field("modified_ts", "timestamp", "modifieddate", C.ts_space, strict=True),
    ),
    keys=("location_id",),
    modified="modified_ts",
    enrich=_enrich_location,
    compare=("city", "state", "state_code", "is_union_territory", "capital_city_flag", "city_tier",
             "zip_code", "active_flag", "modified_ts"),
    insert_only=("created_ts",),
    dimension=Dimension(
        table="restaurant_location_dim",
        hash_key="restaurant_location_hk",
        tracked=("city", "state", "state_code", "is_union_territory", "capital_city_flag", "city_tier",
                 "zip_code", "active_flag"),
        columns=("location_id", "city", "state", "state_code", "is_union_territory", "capital_city_flag",
                 "city_tier", "zip_code", "active_flag"),
        start="eff_start_dt", end="eff_end_dt", current="current_flag",
    ),
)

RESTAURANT = Entity(
    name="restaurant",
    stage_table="stage_restaurant",
    clean_table="restaurant",
    surrogate_key="restaurant_sk",
    fields=(
        Field("restaurant_id", "bigint", "restaurantid", C.to_id, lenient=True, required=True),
        Field("name", "string", "name", C.keep, required=True, max_len=100),
        Field("cuisine_type", "string", "cuisinetype", C.keep),
        Field("pricing_for_two", "decimal(10,2)", "pricing_for_2", lambda c: C.to_decimal(c, 10, 2), lenient=True),
        Field("restaurant_phone", "string", "restaurant_phone", C.keep, max_len=15, tag="SENSITIVE"),
        Field("operating_hours", "string", "operatinghours", C.keep, max_len=100),
        Field("location_id_fk", "bigint", "locationid", C.to_id, lenient=True),
        Field("active_flag", "string", "activeflag", C.keep, max_len=10),
        Field("open_status", "string", "openstatus", C.keep, max_len=10),
        Field("locality", "string", "locality", C.keep, max_len=100),
        Field("restaurant_address", "string", "restaurant_address", C.keep),
        Field("latitude", "decimal(9,6)", "latitude", lambda c: C.to_decimal(c, 9, 6), lenient=True),
        Field("longitude", "decimal(9,6)", "longitude", lambda c: C.to_decimal(c, 9, 6), lenient=True),
        Field("created_dt", "timestamp", "createddate", C.ts_space_nanos, lenient=True),
        Field("modified_dt", "timestamp", "modifieddate", C.ts_space_nanos, lenient=True),
    ),
    keys=("restaurant_id",),
    modified="modified_dt",
    keep_first_copy_ts=True,
    dimension=Dimension(
        table="restaurant_dim",
        hash_key="restaurant_hk",
        tracked=("name", "cuisine_type", "pricing_for_two", "restaurant_phone", "operating_hours",
                 "location_id_fk", "active_flag", "open_status", "locality", "restaurant_address",
                 "latitude", "longitude"),
        columns=("restaurant_id", "name", "cuisine_type", "pricing_for_two", "restaurant_phone",
                 "operating_hours", "location_id_fk", "active_flag", "open_status", "locality",
                 "restaurant_address", "latitude", "longitude"),
    ),
)

CUSTOMER = Entity(
    name="customer",
    stage_table="stage_customer",
    clean_table="customer",
    surrogate_key="customer_sk",
    fields=(
        Field("customer_id", "string", "customerid", C.keep, required=True),
        Field("name", "string", "name", C.keep, required=True, max_len=100),
        Field("mobile", "string", "mobile", C.keep, max_len=15, tag="PII"),
        Field("email", "string", "email", C.keep, max_len=100, tag="EMAIL"),
        Field("login_by_using", "string", "loginbyusing", C.keep, max_len=50),
        Field("gender", "string", "gender", C.keep, max_len=10, tag="PII"),
        Field("dob", "date", "dob", C.to_date, lenient=True, tag="PII"),
        Field("anniversary", "date", "anniversary", C.to_date, lenient=True),
        Field("preferences", "string", "preferences", C.keep),
        Field("created_dt", "timestamp", "createddate", C.ts_either_micros, lenient=True),
        Field("modified_dt", "timestamp", "modifieddate", C.ts_either_micros, lenient=True),
    ),
    keys=("customer_id",),
    modified="modified_dt",
    dimension=Dimension(
        table="customer_dim",
        hash_key="customer_hk",
        tracked=("name", "mobile", "email", "login_by_using", "gender", "dob", "anniversary", "preferences"),
        columns=("customer_id", "name", "mobile", "email", "login_by_using", "gender", "dob", "anniversary",
                 "preferences"),
    ),
)

ADDRESS = Entity(
    name="address",
    stage_table="stage_address",
    clean_table="customer_address",
    surrogate_key="customer_address_sk",
    fields=(
        Field("address_id", "bigint", "addressid", C.to_id, strict=True, required=True),
        Field("customer_id_fk", "bigint", "customerid", C.to_id, strict=True),
        Field("flat_no", "string", "flatno", C.keep),
        Field("house_no", "string", "houseno", C.keep),
        Field("floor", "string", "floor", C.keep),
        Field("building", "string", "building", C.keep),
        Field("landmark", "string", "landmark", C.keep),
        Field("locality", "string", "locality", C.keep),
        Field("city", "string", "city", C.keep),
        Field("pincode", "string", "pincode", C.keep),
        Field("state", "string", "state", C.keep),
        Field("coordinates", "string", "coordinates", C.keep),
        Field("primary_flag", "string", "primaryflag", C.keep),
        Field("address_type", "string", "addresstype", C.keep),
        Field("created_date", "timestamp", "createddate", C.ts_t, lenient=True),
        Field("modified_date", "timestamp", "modifieddate", C.ts_t, lenient=True),
    ),
    keys=("address_id",),
    modified="modified_date",
    insert_only=("customer_id_fk",),
    dimension=Dimension(
        table="customer_address_dim",
        hash_key="customer_address_hk",
        tracked=("customer_id_fk", "flat_no", "house_no", "floor", "building", "landmark", "locality", "city",
                 "pincode", "state", "coordinates", "primary_flag", "address_type"),
        columns=("address_id", "customer_id_fk", "flat_no", "house_no", "floor", "building", "landmark",
                 "locality", "city", "state", "pincode", "coordinates", "primary_flag", "address_type"),
        casts={"customer_id_fk": "string"},
    ),
)

MENU = Entity(
    name="menu",
    stage_table="stage_menu",
    clean_table="menu",
    surrogate_key="menu_sk",
    fields=(
        Field("menu_id", "bigint", "menuid", C.to_id, lenient=True, required=True),
        Field("restaurant_id_fk", "bigint", "restaurantid", C.to_id, lenient=True, required=True),
        Field("item_name", "string", "itemname", C.trim_spaces, required=True),
        Field("description", "string", "description", C.trim_spaces, required=True),
        Field("price", "decimal(10,2)", "price", lambda c: C.to_decimal(c, 10, 2), lenient=True, required=True),
        Field("category", "string", "category", C.trim_spaces),
        Field("availability", "boolean", "availability", C.parse_bool_word, lenient=True),
        Field("item_type", "string", "itemtype", C.trim_spaces),
        Field("created_dt", "timestamp_ntz", "createddate", C.ts_iso_ntz, lenient=True),
        Field("modified_dt", "timestamp_ntz", "modifieddate", C.ts_iso_ntz, lenient=True),
    ),
    keys=("menu_id",),
    modified="modified_dt",
    dimension=Dimension(
        table="menu_dim",
        hash_key="menu_dim_hk",
        tracked=("restaurant_id_fk", "item_name", "description", "price", "category", "availability", "item_type"),
        columns=("menu_id", "restaurant_id_fk", "item_name", "description", "price", "category", "availability",
                 "item_type"),
        validity_type="timestamp_ntz",
    ),
)

AGENT = Entity(
    name="agent",
    stage_table="stage_agent",
    clean_table="delivery_agent",
    surrogate_key="delivery_agent_sk",
    fields=(
        Field("delivery_agent_id", "bigint", "deliveryagentid", C.to_id, lenient=True, required=True),
        Field("name", "string", "name", C.keep, required=True),
        Field("phone", "string", "phone", C.keep, required=True),
        Field("vehicle_type", "string", "vehicletype", C.keep, required=True),
        Field("location_id_fk", "bigint", "locationid", C.to_id, lenient=True, required=True),
        Field("status", "string", "status", C.keep),
        Field("gender", "string", "gender", C.keep),
        Field("rating", "decimal(4,2)", "rating", lambda c: C.to_decimal(c, 4, 2), lenient=True),
        Field("created_dt", "timestamp_ntz", "createddate", C.ts_iso_ntz, lenient=True),
        Field("modified_dt", "timestamp_ntz", "modifieddate", C.ts_iso_ntz, lenient=True),
    ),
    keys=("delivery_agent_id",),
    modified="modified_dt",
    insert_only=("name",),
    dimension=Dimension(
        table="delivery_agent_dim",
        hash_key="delivery_agent_hk",
        tracked=("name", "phone", "vehicle_type", "location_id_fk", "status", "gender", "rating"),
        columns=("delivery_agent_id", "name", "phone", "vehicle_type", "location_id_fk", "status", "gender",
                 "rating"),
        validity_type="timestamp_ntz",
    ),
)

DELIVERY = Entity(
    name="delivery",
    stage_table="stage_delivery",
    clean_table="delivery",
    surrogate_key="delivery_sk",
    fields=(
        Field("delivery_id", "bigint", "deliveryid", C.to_id, strict=True, required=True),
        Field("order_id_fk", "bigint", "orderid", C.to_id, strict=True, required=True),
        Field("delivery_agent_id_fk", "bigint", "deliveryagentid", C.to_id, strict=True, required=True),
        Field("delivery_status", "string", "deliverystatus", C.keep),
        Field("estimated_time", "string", "estimatedtime", C.keep),
        Field("customer_address_id_fk", "bigint", "addressid", C.to_id, strict=True, required=True),
        Field("delivery_date", "timestamp_ntz", "deliverydate", C.ts_space_ntz, strict=True),
        Field("created_date", "timestamp_ntz", "createddate", C.ts_space_ntz, strict=True),
        Field("modified_date", "timestamp_ntz", "modifieddate", C.ts_space_ntz, strict=True),
    ),
    keys=("delivery_id", "order_id_fk", "delivery_agent_id_fk"),
    modified="modified_date",
)

ENTITIES = {e.name: e for e in (LOCATION, RESTAURANT, CUSTOMER, ADDRESS, MENU, AGENT, DELIVERY)}
