"""Queries whose result plain SQL can state, compared with DuckDB running
that SQL over the same Parquet tables."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import duckdb
import pytest

from dimflow.plans import derived, governance, incremental, load_sql, loads, lookups, reports, totals
from dimflow.sources import stage

CASES = [
    (loads.customer_clean, loads.CUSTOMER_CLEAN_SQL),
    (loads.customer_changes, loads.CUSTOMER_CHANGES_SQL),
    (loads.customer_load, loads.CUSTOMER_LOAD_SQL),
    (loads.updates_only, loads.UPDATES_ONLY_SQL),
    (loads.delivery_load, loads.DELIVERY_LOAD_SQL),
    (loads.location_literal_scd2, load_sql.LOCATION_LITERAL_SCD2_SQL),
    (reports.rejected_batches, load_sql.REJECTED_BATCHES_SQL),
    (reports.required_field_violations, load_sql.REQUIRED_FIELD_VIOLATIONS_SQL),
    (reports.duplicate_business_keys, load_sql.DUPLICATE_BUSINESS_KEYS_SQL),
    (reports.orphan_references, load_sql.ORPHAN_REFERENCES_SQL),
    (derived.delivery_reassignments, load_sql.DELIVERY_REASSIGNMENTS_SQL),
    (derived.latest_per_key, load_sql.LATEST_PER_KEY_SQL),
    (stage.daily_load_summary, load_sql.DAILY_LOAD_SUMMARY_SQL),
    (reports.lenient_cast_nulls, load_sql.LENIENT_CAST_NULLS_SQL),
    (reports.layer_row_counts, load_sql.LAYER_ROW_COUNTS_SQL),
    (reports.version_churn, load_sql.VERSION_CHURN_SQL),
    (reports.merge_change_counts, load_sql.MERGE_CHANGE_COUNTS_SQL),
    (derived.current_menu_catalog, load_sql.CURRENT_MENU_CATALOG_SQL),
    (incremental.restaurant_full_refresh, load_sql.RESTAURANT_FULL_REFRESH_SQL),
    (derived.restaurant_as_of, load_sql.RESTAURANT_AS_OF_SQL),
    (governance.masked_restaurant_dim, load_sql.MASKED_RESTAURANT_DIM_SQL),
    (incremental.pending_changes, load_sql.PENDING_CHANGES_SQL),
    (derived.surrogate_keys, load_sql.SURROGATE_KEYS_SQL),
    (derived.menu_price_history, load_sql.MENU_PRICE_HISTORY_SQL),
    (derived.agent_phone_conflicts, load_sql.AGENT_PHONE_CONFLICTS_SQL),
    (incremental.delivery_stream_upsert, incremental.DELIVERY_STREAM_UPSERT_SQL),
    (totals.delivery_totals_from_changes, totals.DELIVERY_TOTALS_SQL),
    (derived.dimension_hash_key, derived.DIMENSION_HASH_KEY_SQL),
    (governance.masked_customer_dim, governance.MASKED_CUSTOMER_DIM_SQL),
    (incremental.customer_stream_load, incremental.CUSTOMER_STREAM_LOAD_SQL),
    (incremental.customer_load_restart, incremental.CUSTOMER_LOAD_RESTART_SQL),
    (lookups.location_state_code, lookups.STATE_CODE_SQL),
    (lookups.location_union_territory, lookups.UNION_TERRITORY_SQL),
    (lookups.location_capital_flag, lookups.CAPITAL_FLAG_SQL),
    (lookups.location_city_tier, lookups.CITY_TIER_SQL),
    (lookups.agent_rating_parse, lookups.AGENT_RATING_SQL),
    (lookups.menu_text_cleaning, lookups.MENU_TEXT_CLEANING_SQL),
    (lookups.restaurant_decimal_casts, lookups.DECIMAL_CASTS_SQL),
    (lookups.customer_date_parsing, lookups.DATE_PARSING_SQL),
    (stage.files_by_prefix, stage.FILES_BY_PREFIX_SQL),
    (stage.skip_loaded_files, stage.SKIP_LOADED_FILES_SQL),
    (stage.copy_history, stage.COPY_HISTORY_SQL),
    (stage.heavy_hitter_agents, stage.HEAVY_HITTER_AGENTS_SQL),
    (stage.landed_file_listing, stage.LANDED_FILE_LISTING_SQL),
]


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    return v


def _duck(tables, sql):
    con = duckdb.connect()
    for name in ("stage_location", "stage_restaurant", "stage_customer", "stage_address", "stage_menu",
                 "stage_agent", "stage_delivery", "lineage_edges"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    cols, expected = _duck(tables, sql)
    df = query(spark, tables)
    assert df.columns == cols
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert Counter(got) == Counter(expected)


GENERATED = ["location", "restaurant", "customer", "address", "menu", "agent"]


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("entity", GENERATED)
@pytest.mark.parametrize("kind", ["clean", "changes", "load"])
def test_entity_layers_match_sql(spark, request, folder, entity, kind):
    from dimflow.entities import ENTITIES
    tables = request.getfixturevalue(folder)
    build = {"clean": load_sql.clean_sql, "changes": load_sql.changes_sql, "load": load_sql.dimension_sql}[kind]
    sql = build(ENTITIES[entity])
    query = getattr(loads, f"{entity}_{kind}")
    cols, expected = _duck(tables, sql)
    df = query(spark, tables)
    assert df.columns == cols
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    assert Counter(got) == Counter(expected)
