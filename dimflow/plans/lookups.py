"""How individual staged values are enriched and parsed: one row per
distinct value, so that the rules can be inspected against real text.

Each is a ``distinct`` (partial-then-final aggregate) over one or a few
stage columns followed by the same column expressions the loads use.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.functions import casts as C
from dimflow.functions import geo
from dimflow.session import configure, read_table


def _sql_text(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


# Reference SQL (DuckDB dialect) for the lookups, over the stage tables as views.
STATE_CODE_SQL = (
    "SELECT state, CASE state "
    + " ".join(f"WHEN {_sql_text(k)} THEN {_sql_text(v)}" for k, v in geo.STATE_CODES.items())
    + " END AS state_code FROM (SELECT DISTINCT state FROM stage_location WHERE state IS NOT NULL)"
)
UNION_TERRITORY_SQL = (
    "SELECT state, coalesce(state IN (" + ", ".join(_sql_text(s) for s in geo.UNION_TERRITORIES)
    + "), false) AS is_union_territory FROM (SELECT DISTINCT state FROM stage_location)"
)
CAPITAL_FLAG_SQL = (
    "SELECT state, city, coalesce((state, city) IN ("
    + ", ".join(f"({_sql_text(a)}, {_sql_text(b)})" for a, b in geo.CAPITAL_CITIES)
    + "), false) AS capital_city_flag FROM (SELECT DISTINCT state, city FROM stage_location)"
)
CITY_TIER_SQL = (
    "SELECT city, CASE WHEN city IN (" + ", ".join(_sql_text(c) for c in geo.TIER_1_CITIES) + ") THEN 'TIER-1' "
    "WHEN city IN (" + ", ".join(_sql_text(c) for c in geo.TIER_2_CITIES) + ") THEN 'Tier-2' "
    "ELSE 'Tier-3' END AS city_tier FROM (SELECT DISTINCT city FROM stage_location)"
)
AGENT_RATING_SQL = r"""
SELECT raw_rating,
       CASE WHEN regexp_matches(raw_rating, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$')
            THEN TRY_CAST(trim(raw_rating) AS DECIMAL(4,2)) END AS rating
FROM (SELECT DISTINCT rating AS raw_rating FROM stage_agent WHERE rating IS NOT NULL)
"""
MENU_TEXT_CLEANING_SQL = """
WITH v AS (
    SELECT DISTINCT column_name, raw_value FROM (
        SELECT 'itemname' AS column_name, itemname AS raw_value FROM stage_menu
        UNION ALL SELECT 'description', description FROM stage_menu
        UNION ALL SELECT 'category', category FROM stage_menu
        UNION ALL SELECT 'itemtype', itemtype FROM stage_menu
        UNION ALL SELECT 'availability', availability FROM stage_menu)
    WHERE raw_value IS NOT NULL)
SELECT column_name, raw_value,
       CASE WHEN column_name = 'availability'
            THEN CASE WHEN lower(raw_value) IN ('true', 'false') THEN lower(raw_value) END
            ELSE trim(raw_value, ' ') END AS cleaned
FROM v
"""
DECIMAL_CASTS_SQL = r"""
WITH v AS (
    SELECT DISTINCT column_name, raw_value FROM (
        SELECT 'pricing_for_2' AS column_name, pricing_for_2 AS raw_value FROM stage_restaurant
        UNION ALL SELECT 'latitude', latitude FROM stage_restaurant
        UNION ALL SELECT 'longitude', longitude FROM stage_restaurant)
    WHERE raw_value IS NOT NULL)
SELECT column_name, raw_value,
       CASE WHEN NOT regexp_matches(raw_value, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$') THEN NULL
            WHEN column_name = 'pricing_for_2' THEN TRY_CAST(trim(raw_value) AS DECIMAL(10,2))::DECIMAL(16,6)
            ELSE TRY_CAST(trim(raw_value) AS DECIMAL(9,6))::DECIMAL(16,6) END AS parsed
FROM v
"""
DATE_PARSING_SQL = r"""
WITH v AS (
    SELECT DISTINCT column_name, raw_value FROM (
        SELECT 'dob' AS column_name, dob AS raw_value FROM stage_customer
        UNION ALL SELECT 'anniversary', anniversary FROM stage_customer
        UNION ALL SELECT 'createddate', createddate FROM stage_customer
        UNION ALL SELECT 'modifieddate', modifieddate FROM stage_customer)
    WHERE raw_value IS NOT NULL)
SELECT column_name, raw_value,
       CASE WHEN column_name IN ('dob', 'anniversary') AND regexp_matches(raw_value, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN TRY_CAST(raw_value AS DATE) END AS parsed_date,
       CASE WHEN column_name NOT IN ('dob', 'anniversary')
             AND regexp_matches(raw_value, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$')
            THEN TRY_CAST(replace(raw_value, 'T', ' ') AS TIMESTAMP) END AS parsed_ts
FROM v
"""


def _stage(spark, tables_dir, name) -> DataFrame:
    configure(spark)
    return read_table(spark, tables_dir, name)


def _values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct non-NULL (column_name, raw_value) over ``columns``."""
    parts = [df.select(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns]
    return reduce(lambda a, b: a.unionByName(b), parts).filter(F.col("raw_value").isNotNull()).distinct()


def location_state_code(spark, tables_dir):
    """Two-letter code of each state name seen in location stage rows."""
    s = _stage(spark, tables_dir, "stage_location").select("state").filter(F.col("state").isNotNull()).distinct()
    return s.select("state", geo.state_code(F.col("state")).alias("state_code"))


def location_union_territory(spark, tables_dir):
    """Union-territory flag of each state name seen in location stage rows."""
    s = _stage(spark, tables_dir, "stage_location").select("state").distinct()
    return s.select("state", geo.is_union_territory(F.col("state")).alias("is_union_territory"))


def location_capital_flag(spark, tables_dir):
    """Capital flag of each (state, city) pair seen in location stage rows."""
    s = _stage(spark, tables_dir, "stage_location").select("state", "city").distinct()
    return s.select("state", "city", geo.is_capital(F.col("state"), F.col("city")).alias("capital_city_flag"))


def location_city_tier(spark, tables_dir):
    """Tier label of each city name seen in location stage rows."""
    s = _stage(spark, tables_dir, "stage_location").select("city").distinct()
    return s.select("city", geo.city_tier(F.col("city")).alias("city_tier"))


def menu_text_cleaning(spark, tables_dir):
    """Trimmed menu text fields and the boolean read from availability text."""
    v = _values(_stage(spark, tables_dir, "stage_menu"), ["itemname", "description", "category", "itemtype",
                                                             "availability"])
    avail = C.parse_bool_word(F.col("raw_value")).cast("string")
    return v.select("column_name", "raw_value",
                    F.when(F.col("column_name") == "availability", avail)
                     .otherwise(C.trim_spaces(F.col("raw_value"))).alias("cleaned"))


def customer_date_parsing(spark, tables_dir):
    """Dates and date-times parsed from customer stage text."""
    v = _values(_stage(spark, tables_dir, "stage_customer"), ["dob", "anniversary", "createddate", "modifieddate"])
    is_date = F.col("column_name").isin("dob", "anniversary")
    return v.select("column_name", "raw_value",
                    F.when(is_date, C.to_date(F.col("raw_value"))).alias("parsed_date"),
                    F.when(~is_date, C.ts_either_micros(F.col("raw_value"))).alias("parsed_ts"))


def agent_rating_parse(spark, tables_dir):
    """Two-decimal rating parsed from each agent rating text."""
    s = _stage(spark, tables_dir, "stage_agent").select(F.col("rating").alias("raw_rating"))
    s = s.filter(F.col("raw_rating").isNotNull()).distinct()
    return s.select("raw_rating", C.to_decimal(F.col("raw_rating"), 4, 2).alias("rating"))


def restaurant_decimal_casts(spark, tables_dir):
    """Price and coordinates parsed from restaurant stage text under lenient casting."""
    v = _values(_stage(spark, tables_dir, "stage_restaurant"), ["pricing_for_2", "latitude", "longitude"])
    price = C.to_decimal(F.col("raw_value"), 10, 2)
    coord = C.to_decimal(F.col("raw_value"), 9, 6)
    return v.select("column_name", "raw_value",
                    F.when(F.col("column_name") == "pricing_for_2", price.cast("decimal(16,6)"))
                     .otherwise(coord.cast("decimal(16,6)")).alias("parsed"))
