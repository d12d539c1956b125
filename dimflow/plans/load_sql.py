"""Reference SQL (DuckDB dialect) for the clean tables, change feeds and
dimensions of the restaurant, address, menu and agent loads, over the stage
tables registered as views under their names.

The SQL states the load rules without the one-pass fold: it casts each
field, rejects batches, picks each batch's winning row, then walks each
key's applied batches with ordinary window functions (first value for
keep-first columns, ``lag`` for the previous state). Tests compare the
Spark queries with it.
"""

from __future__ import annotations

from dimflow.entities import ADDRESS, AGENT, CUSTOMER, DELIVERY, LOCATION, MENU, RESTAURANT
from dimflow.functions import casts as C
from dimflow.functions import geo
from dimflow.operators.keys import number_sql
from dimflow.spec import AUDIT_COLUMNS, Entity

_NUMBER = r"'^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'"
_DATE = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}$'"
_SPACE_TS = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'"
_T_TS = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$'"
_NANOS_TS = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?$'"
_ISO_TS = (r"'^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
           r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?\s*$'")
_EITHER_TS = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$'"
_OFFSET = r"'(Z|[+-][0-9]{2}(:?[0-9]{2})?)\s*$'"


def _cast_sql(parse, col: str, dtype: str) -> str:
    """SQL for one field's parse rule."""
    if parse is C.keep:
        return col
    if parse is C.to_id:
        return f"CASE WHEN regexp_matches({col}, {_NUMBER}) THEN TRY_CAST(TRY_CAST(trim({col}) AS DECIMAL(38,0)) AS BIGINT) END"
    if dtype.startswith("decimal"):
        return f"CASE WHEN regexp_matches({col}, {_NUMBER}) THEN TRY_CAST(trim({col}) AS {dtype.upper()}) END"
    if parse is C.to_date:
        return f"CASE WHEN regexp_matches({col}, {_DATE}) THEN TRY_CAST({col} AS DATE) END"
    if parse in (C.ts_space, C.ts_space_ntz):
        return f"CASE WHEN regexp_matches({col}, {_SPACE_TS}) THEN TRY_CAST({col} AS TIMESTAMP) END"
    if parse is C.ts_t:
        return f"CASE WHEN regexp_matches({col}, {_T_TS}) THEN TRY_CAST(replace({col}, 'T', ' ') AS TIMESTAMP) END"
    if parse is C.ts_space_nanos:
        return f"CASE WHEN regexp_matches({col}, {_NANOS_TS}) THEN TRY_CAST(substr({col}, 1, 26) AS TIMESTAMP) END"
    if parse is C.ts_either_micros:
        return (f"CASE WHEN regexp_matches({col}, {_EITHER_TS}) "
                f"THEN TRY_CAST(replace({col}, 'T', ' ') AS TIMESTAMP) END")
    if parse is C.ts_iso_ntz:
        local = f"replace(trim(regexp_replace(trim({col}), {_OFFSET}, '')), 'T', ' ')"
        return f"CASE WHEN regexp_matches({col}, {_ISO_TS}) THEN TRY_CAST({local} AS TIMESTAMP) END"
    if parse is C.parse_bool_word:
        return f"CASE lower({col}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    if parse is C.trim_spaces:
        return f"trim({col}, ' ')"
    raise ValueError(f"no SQL for {parse}")


def _text(v: str) -> str:
    return "'" + v.replace("'", "''") + "'"


def _enrichment_sql() -> dict[str, str]:
    """Location enrichment over the staged ``r_state`` and ``r_city``."""
    codes = " ".join(f"WHEN {_text(k)} THEN {_text(v)}" for k, v in geo.STATE_CODES.items())
    pairs = ", ".join(f"({_text(a)}, {_text(b)})" for a, b in geo.CAPITAL_CITIES)
    return {
        "state_code": f"CASE r_state {codes} END",
        "is_union_territory": "coalesce(r_state IN (" + ", ".join(_text(x) for x in geo.UNION_TERRITORIES) + "), false)",
        "capital_city_flag": f"coalesce((r_state, r_city) IN ({pairs}), false)",
        "city_tier": ("CASE WHEN r_city IN (" + ", ".join(_text(c) for c in geo.TIER_1_CITIES) + ") THEN 'TIER-1' "
                      "WHEN r_city IN (" + ", ".join(_text(c) for c in geo.TIER_2_CITIES) + ") THEN 'Tier-2' "
                      "ELSE 'Tier-3' END"),
    }


def _offending(e: Entity) -> str:
    """SQL condition: the typed row rejects its batch."""
    out = []
    for f in e.fields:
        if f.strict:
            out.append(f"(r_{f.stage} IS NOT NULL AND {f.name} IS NULL)")
        if f.required:
            out.append(f"{f.name} IS NULL")
        if f.max_len is not None:
            out.append(f"coalesce(length({f.name}) > {f.max_len}, false)")
    return " OR ".join(out)


def _typed_sql(e: Entity) -> str:
    """CTEs ``raw`` (staged text as ``r_<column>``) and ``typed``."""
    derived = _enrichment_sql() if e.enrich is not None else {}
    typed = [f"{_cast_sql(f.parse, 'r_' + f.stage, f.dtype)} AS {f.name}" if f.stage else f"{derived[f.name]} AS {f.name}"
             for f in e.fields]
    raw = [f"{s} AS r_{s}" for s in e.stage_columns]
    return ("WITH raw AS (SELECT " + ", ".join(raw) + ", " + ", ".join(AUDIT_COLUMNS) + f" FROM {e.stage_table}),\n"
            "typed AS (SELECT " + ", ".join(typed) + ", * FROM raw)")


def _batches_sql(e: Entity) -> str:
    """CTEs ``typed``, ``bad`` and ``won`` (one winning row per key and batch)."""
    keys = ", ".join(e.keys)
    order = ", ".join([f"{e.modified} DESC NULLS LAST", "_stg_file_load_ts DESC NULLS LAST",
                       "_stg_file_name DESC NULLS LAST", *[f"r_{s} DESC NULLS LAST" for s in e.stage_columns],
                       "_stg_file_md5 DESC NULLS LAST"])
    return (
        _typed_sql(e) + ",\n"
        "bad AS (SELECT DISTINCT _copy_data_ts FROM typed WHERE " + _offending(e) + "),\n"
        "won AS (SELECT * FROM typed WHERE _copy_data_ts NOT IN (SELECT _copy_data_ts FROM bad)\n"
        f"    QUALIFY row_number() OVER (PARTITION BY {keys}, _copy_data_ts ORDER BY {order}) = 1),\n"
    )


def _key_text(e: Entity) -> str:
    parts = [f"CAST({k} AS VARCHAR)" for k in e.keys]
    return parts[0] if len(parts) == 1 else "concat_ws('|', " + ", ".join(parts) + ")"


def _states_sql(e: Entity) -> str:
    """CTE ``states``: the clean row of each key after each applied batch
    (``state_row``), the row before it (``prev_row``), ``first_batch`` and ``sk``."""
    keys = ", ".join(e.keys)
    by_key = f"PARTITION BY {keys} ORDER BY _copy_data_ts"
    upto = f"({by_key} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    audit = "struct_pack(" + ", ".join(AUDIT_COLUMNS) + ")"
    cols = []
    pre = ""
    source = "won"
    if e.compare is not None:
        # Guarded overwrite: a batch overwrites only when a compared column
        # differs from the current row; the audit columns are those of the
        # last overwrite.
        differs = " OR ".join(
            f"{c} IS DISTINCT FROM first_value({c}) OVER ({by_key})" if c in e.insert_only
            else f"{c} IS DISTINCT FROM lag({c}) OVER ({by_key})" for c in e.compare)
        pre = (f"guarded AS (SELECT *, row_number() OVER ({by_key}) = 1 OR {differs} AS overwrites FROM won),\n"
               f"audited AS (SELECT *, last_value(CASE WHEN overwrites THEN {audit} END IGNORE NULLS) OVER {upto}"
               " AS kept FROM guarded),\n")
        source = "audited"
    for c in [*e.business_columns, *AUDIT_COLUMNS]:
        if e.compare is not None and c in AUDIT_COLUMNS:
            cols.append(f"kept.{c} AS {c}")
        elif c in e.insert_only:
            cols.append(f"first_value({c}) OVER ({by_key}) AS {c}")
        elif c == "_copy_data_ts" and e.keep_first_copy_ts:
            cols.append(f"min(_copy_data_ts) OVER (PARTITION BY {keys}) AS {c}")
        else:
            cols.append(c)
    state = "struct_pack(" + ", ".join([*e.business_columns, *AUDIT_COLUMNS]) + ")"
    return (
        pre + "folded AS (SELECT " + ", ".join(cols) + ", _copy_data_ts AS batch,"
        f" min(_copy_data_ts) OVER (PARTITION BY {keys}) AS first_batch FROM {source}),\n"
        f"states AS (SELECT *, {state} AS state_row, lag({state}) OVER (PARTITION BY {keys} ORDER BY batch) AS prev_row,"
        f" {number_sql(e.stage_table, 'first_batch', _key_text(e), keys)} AS sk FROM folded)\n"
    )


def clean_sql(e: Entity) -> str:
    keys = ", ".join(e.keys)
    cols = ", ".join(e.business_columns + list(AUDIT_COLUMNS))
    return (_batches_sql(e) + _states_sql(e)
            + f"SELECT sk AS {e.surrogate_key}, {cols} FROM states"
            + f" QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY batch DESC) = 1")


def changes_sql(e: Entity) -> str:
    cols = [*e.business_columns, *AUDIT_COLUMNS]
    new = ", ".join(f"state_row.{c} AS {c}" for c in cols)
    old = ", ".join(f"prev_row.{c} AS {c}" for c in cols)
    return (_batches_sql(e) + _states_sql(e)
            + f"SELECT sk AS {e.surrogate_key}, {new}, 'INSERT' AS _action, prev_row IS NOT NULL AS _is_update,"
              " batch AS _batch_ts FROM states WHERE prev_row IS NULL OR prev_row IS DISTINCT FROM state_row\n"
            + f"UNION ALL SELECT sk, {old}, 'DELETE', true, batch FROM states"
              " WHERE prev_row IS NOT NULL AND prev_row IS DISTINCT FROM state_row")


def dimension_sql(e: Entity) -> str:
    d = e.dimension
    keys = ", ".join(e.keys)
    tracked = "struct_pack(" + ", ".join(d.tracked) + ")"
    cols = ", ".join(f"CAST({c} AS {d.casts[c].upper()}) AS {c}" if c in d.casts else c for c in d.columns)
    vtype = "TIMESTAMP"
    return (_batches_sql(e) + _states_sql(e).rstrip("\n") + ",\n"
            + f"marked AS (SELECT *, lag({tracked}) OVER (PARTITION BY {keys} ORDER BY batch) AS prev_tracked FROM states),\n"
            + f"opened AS (SELECT * FROM marked WHERE prev_tracked IS NULL OR prev_tracked IS DISTINCT FROM {tracked}),\n"
            + f"versions AS (SELECT *, lead(batch) OVER (PARTITION BY {keys} ORDER BY batch) AS end_batch FROM opened)\n"
            + f"SELECT {number_sql(e.stage_table, 'batch', _key_text(e), keys)} AS {d.hash_key}, {cols},"
              f" CAST(batch AS {vtype}) AS {d.start}, CAST(end_batch AS {vtype}) AS {d.end},"
              f" end_batch IS NULL AS {d.current} FROM versions")


RESTAURANT_CLEAN_SQL = clean_sql(RESTAURANT)
RESTAURANT_CHANGES_SQL = changes_sql(RESTAURANT)
RESTAURANT_LOAD_SQL = dimension_sql(RESTAURANT)
ADDRESS_CLEAN_SQL = clean_sql(ADDRESS)
ADDRESS_CHANGES_SQL = changes_sql(ADDRESS)
ADDRESS_LOAD_SQL = dimension_sql(ADDRESS)
MENU_CLEAN_SQL = clean_sql(MENU)
MENU_CHANGES_SQL = changes_sql(MENU)
MENU_LOAD_SQL = dimension_sql(MENU)
AGENT_CLEAN_SQL = clean_sql(AGENT)
AGENT_CHANGES_SQL = changes_sql(AGENT)
AGENT_LOAD_SQL = dimension_sql(AGENT)

LOCATION_CLEAN_SQL = clean_sql(LOCATION)
LOCATION_CHANGES_SQL = changes_sql(LOCATION)
LOCATION_LOAD_SQL = dimension_sql(LOCATION)

# The literal location merge: each (location id, active flag) pair is opened
# by its first INSERT image and closed by the latest later DELETE image.
LOCATION_LITERAL_SCD2_SQL = (
    "WITH ch AS (" + LOCATION_CHANGES_SQL + "),\n"
    "ins AS (SELECT location_id, active_flag, min(_batch_ts) AS batch,"
    " arg_min(struct_pack(city, state, state_code, is_union_territory, capital_city_flag, city_tier, zip_code),"
    " _batch_ts) AS v FROM ch WHERE _action = 'INSERT' GROUP BY ALL),\n"
    "closing AS (SELECT i.location_id, i.active_flag, max(d._batch_ts) AS end_batch FROM ins i"
    " JOIN ch d ON d._action = 'DELETE' AND d.location_id = i.location_id AND d.active_flag = i.active_flag"
    " AND d._batch_ts > i.batch GROUP BY ALL)\n"
    "SELECT " + number_sql("stage_location", "batch", "CAST(location_id AS VARCHAR)", "location_id, active_flag") +
    " AS restaurant_location_hk, location_id, v.city AS city, v.state AS state, v.state_code AS state_code,"
    " v.is_union_territory AS is_union_territory, v.capital_city_flag AS capital_city_flag, v.city_tier AS city_tier,"
    " v.zip_code AS zip_code, active_flag, CAST(batch AS TIMESTAMP) AS eff_start_dt,"
    " CAST(end_batch AS TIMESTAMP) AS eff_end_dt, end_batch IS NULL AS current_flag"
    " FROM ins LEFT JOIN closing USING (location_id, active_flag)")

# Queries derived from those tables.
RESTAURANT_FULL_REFRESH_SQL = RESTAURANT_LOAD_SQL
RESTAURANT_AS_OF_SQL = ("SELECT * FROM (" + RESTAURANT_LOAD_SQL + ") WHERE eff_start_date <= TIMESTAMP '2024-02-15 12:00:00'"
                        " AND (eff_end_date IS NULL OR TIMESTAMP '2024-02-15 12:00:00' < eff_end_date)")
MASKED_RESTAURANT_DIM_SQL = ("SELECT * REPLACE ('**PHONE**' AS restaurant_phone) FROM (" + RESTAURANT_LOAD_SQL + ")")
PENDING_CHANGES_SQL = ("SELECT * FROM (" + RESTAURANT_CHANGES_SQL + ") WHERE _batch_ts > TIMESTAMP '2024-03-15 00:00:00'")
SURROGATE_KEYS_SQL = ("SELECT menu_id, menu_sk, _batch_ts AS first_batch_ts FROM (" + MENU_CHANGES_SQL + ")"
                      " WHERE _action = 'INSERT' AND NOT _is_update")
MENU_PRICE_HISTORY_SQL = (
    "SELECT menu_id, eff_start_date AS changed_at, old_price, price AS new_price FROM ("
    "SELECT *, lag(price) OVER w AS old_price, row_number() OVER w AS n FROM (" + MENU_LOAD_SQL + ")"
    " WINDOW w AS (PARTITION BY menu_id ORDER BY eff_start_date)) WHERE n > 1 AND old_price IS DISTINCT FROM price")
AGENT_PHONE_CONFLICTS_SQL = (
    "SELECT phone, count(DISTINCT delivery_agent_id) AS agents, list_sort(list(DISTINCT delivery_agent_id)) AS agent_ids"
    " FROM (" + AGENT_LOAD_SQL + ") WHERE is_current GROUP BY phone HAVING count(DISTINCT delivery_agent_id) >= 2")
CURRENT_MENU_CATALOG_SQL = (
    "WITH m AS (" + MENU_LOAD_SQL + "), r AS (" + RESTAURANT_LOAD_SQL + "), l AS (" + LOCATION_LOAD_SQL + ")\n"
    "SELECT m.menu_id, m.item_name, m.price, m.availability, r.restaurant_id, r.name AS restaurant_name,"
    " l.city, l.state_code, l.city_tier FROM m"
    " LEFT JOIN r ON r.restaurant_id = m.restaurant_id_fk AND r.is_current"
    " LEFT JOIN l ON l.location_id = r.location_id_fk AND l.current_flag"
    " WHERE m.is_current")


ALL = [LOCATION, RESTAURANT, CUSTOMER, ADDRESS, MENU, AGENT, DELIVERY]


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(f"SELECT * FROM ({p})" for p in parts)


REJECTED_BATCHES_SQL = _union([
    _typed_sql(e) + f"\nSELECT '{e.name}' AS entity, _copy_data_ts AS batch_ts,"
    f" count(*) FILTER (WHERE {_offending(e)}) AS bad_rows FROM typed GROUP BY ALL HAVING bad_rows > 0"
    for e in ALL])

LENIENT_CAST_NULLS_SQL = _union([
    _typed_sql(e) + "\nSELECT * FROM (" + " UNION ALL ".join(
        f"SELECT '{e.name}' AS entity, '{f.name}' AS column_name,"
        f" count(*) FILTER (WHERE r_{f.stage} IS NOT NULL AND {f.name} IS NULL) AS failed FROM typed"
        for f in e.fields if f.lenient) + ")"
    for e in ALL if any(f.lenient for f in e.fields)])


def _count(sql: str, what: str = "count(*)") -> str:
    return f"(SELECT {what} FROM ({sql}))"


LAYER_ROW_COUNTS_SQL = _union([
    f"SELECT '{e.name}' AS entity, (SELECT count(*) FROM {e.stage_table}) AS stage_rows,"
    f" {_count(clean_sql(e))} AS clean_rows,"
    + (f" {_count(dimension_sql(e))} AS dim_rows,"
       f" {_count(dimension_sql(e), f'count(*) FILTER (WHERE {e.dimension.current})')} AS current_rows"
       if e.dimension else " CAST(NULL AS BIGINT) AS dim_rows, CAST(NULL AS BIGINT) AS current_rows")
    for e in ALL])

VERSION_CHURN_SQL = _union([
    f"SELECT '{e.name}' AS entity, count(*) AS keys, coalesce(sum(v), 0) AS versions, coalesce(sum(c), 0) AS current,"
    " count(*) FILTER (WHERE v >= 2) AS changed_keys, max(v) AS max_versions FROM ("
    f"SELECT {e.keys[0]}, count(*) AS v, count(*) FILTER (WHERE {e.dimension.current}) AS c"
    f" FROM ({dimension_sql(e)}) GROUP BY 1)"
    for e in ALL if e.dimension])


def _merge_counts_sql(e: Entity) -> str:
    applied = (_typed_sql(e) + ",\nbad AS (SELECT DISTINCT _copy_data_ts FROM typed WHERE " + _offending(e) + ")\n"
               "SELECT DISTINCT _copy_data_ts AS batch_ts FROM typed"
               " WHERE _copy_data_ts NOT IN (SELECT _copy_data_ts FROM bad)")
    counts = ("SELECT _batch_ts AS batch_ts,"
              " count(*) FILTER (WHERE _action = 'INSERT' AND NOT _is_update) AS inserted,"
              " count(*) FILTER (WHERE _action = 'INSERT' AND _is_update) AS updated,"
              f" count(*) AS change_rows FROM ({changes_sql(e)}) GROUP BY 1")
    if e.dimension:
        d = e.dimension
        dim = dimension_sql(e)
        versions = (f"SELECT CAST({d.start} AS TIMESTAMP) AS batch_ts, count(*) AS opened FROM ({dim}) GROUP BY 1")
        closes = (f"SELECT CAST({d.end} AS TIMESTAMP) AS batch_ts, count(*) AS closed FROM ({dim})"
                  f" WHERE {d.end} IS NOT NULL GROUP BY 1")
        opened, closed = "coalesce(o.opened, 0)", "coalesce(x.closed, 0)"
        joins = f" LEFT JOIN ({versions}) o USING (batch_ts) LEFT JOIN ({closes}) x USING (batch_ts)"
    else:
        opened, closed, joins = "CAST(NULL AS BIGINT)", "CAST(NULL AS BIGINT)", ""
    return (f"SELECT '{e.name}' AS entity, a.batch_ts, coalesce(c.inserted, 0) AS inserted,"
            " coalesce(c.updated, 0) AS updated, coalesce(c.change_rows, 0) AS change_rows,"
            f" {opened} AS opened, {closed} AS closed"
            f" FROM ({applied}) a LEFT JOIN ({counts}) c USING (batch_ts){joins}")


MERGE_CHANGE_COUNTS_SQL = _union([_merge_counts_sql(e) for e in ALL])


def _rules(e: Entity) -> list[tuple[str, str, str]]:
    out = []
    for f in e.fields:
        if f.required:
            cond = f"{f.name} IS NULL" + (f" AND r_{f.stage} IS NULL" if f.strict and f.stage else "")
            out.append((f.name, "not_null", cond))
        if f.max_len is not None:
            out.append((f.name, "max_length", f"coalesce(length({f.name}) > {f.max_len}, false)"))
    return out


REQUIRED_FIELD_VIOLATIONS_SQL = _union([
    _typed_sql(e) + "\nSELECT * FROM (" + " UNION ALL ".join(
        f"SELECT '{e.name}' AS entity, _copy_data_ts AS batch_ts, '{c}' AS column_name, '{r}' AS rule,"
        f" count(*) FILTER (WHERE {cond}) AS violations FROM typed GROUP BY ALL"
        for c, r, cond in _rules(e)) + ") WHERE violations > 0"
    for e in ALL])


DUPLICATE_BUSINESS_KEYS_SQL = _union([
    _typed_sql(e) + f"\nSELECT '{e.name}' AS entity, _copy_data_ts AS batch_ts, {_key_text(e)} AS key_value,"
    " count(*) AS lines, count(DISTINCT struct_pack(" + ", ".join(f"r_{s}" for s in e.stage_columns) + "))"
    " AS variants FROM typed WHERE " + " AND ".join(f"{k} IS NOT NULL" for k in e.keys)
    + " GROUP BY ALL HAVING count(*) > 1"
    for e in ALL])

DELIVERY_REASSIGNMENTS_SQL = (
    "SELECT delivery_id, order_id_fk, count(DISTINCT delivery_agent_id_fk) AS agents,"
    " list_sort(list(DISTINCT delivery_agent_id_fk)) AS agent_ids,"
    " arg_max(delivery_agent_id_fk, struct_pack(modified_date, delivery_agent_id_fk)) AS latest_agent"
    " FROM (" + clean_sql(DELIVERY) + ") GROUP BY ALL HAVING count(DISTINCT delivery_agent_id_fk) >= 2")

_RELATIONS = [
    (RESTAURANT, "location_id_fk", LOCATION, "location_id"),
    (AGENT, "location_id_fk", LOCATION, "location_id"),
    (MENU, "restaurant_id_fk", RESTAURANT, "restaurant_id"),
    (ADDRESS, "customer_id_fk", CUSTOMER, "customer_id"),
    (DELIVERY, "delivery_agent_id_fk", AGENT, "delivery_agent_id"),
    (DELIVERY, "customer_address_id_fk", ADDRESS, "address_id"),
]

ORPHAN_REFERENCES_SQL = _union([
    f"SELECT '{child.name}.{fk}' AS relation, {_key_text(child)} AS child_key, CAST({fk} AS VARCHAR) AS missing_key"
    f" FROM ({clean_sql(child)}) c WHERE {fk} IS NOT NULL AND CAST({fk} AS VARCHAR) NOT IN"
    f" (SELECT CAST({pk} AS VARCHAR) FROM ({clean_sql(parent)}) WHERE {pk} IS NOT NULL)"
    for child, fk, parent, pk in _RELATIONS])

LATEST_PER_KEY_SQL = (
    _typed_sql(MENU) + "\nSELECT menu_id, " + ", ".join(f"r_{s} AS {s}" for s in MENU.stage_columns)
    + ", _stg_file_name, _stg_file_load_ts, _stg_file_md5, _copy_data_ts FROM typed WHERE menu_id IS NOT NULL"
    " QUALIFY row_number() OVER (PARTITION BY menu_id, _copy_data_ts ORDER BY modified_dt DESC NULLS LAST,"
    " _stg_file_load_ts DESC NULLS LAST, _stg_file_name DESC NULLS LAST, "
    + ", ".join(f"r_{s} DESC NULLS LAST" for s in MENU.stage_columns) + ", _stg_file_md5 DESC NULLS LAST) = 1")


def _daily_summary_sql(e: Entity) -> str:
    return (
        _typed_sql(e) + ",\n"
        "bad AS (SELECT DISTINCT _copy_data_ts FROM typed WHERE " + _offending(e) + "),\n"
        f"fl AS (SELECT _stg_file_name, _stg_file_md5, _copy_data_ts, count(*) AS n,"
        f" max(_stg_file_load_ts) AS modified FROM {e.stage_table} GROUP BY ALL),\n"
        "firsts AS (SELECT _stg_file_name, _stg_file_md5, min(_copy_data_ts) AS first_batch FROM fl GROUP BY ALL),\n"
        "by_name AS (SELECT _stg_file_md5, _stg_file_name, min(_copy_data_ts) AS name_first FROM fl GROUP BY ALL)\n"
        f"SELECT '{e.name}' AS entity, fl._copy_data_ts AS batch_ts, count(*) AS files, CAST(sum(n) AS BIGINT) AS rows,"
        " count(*) FILTER (WHERE modified < fl._copy_data_ts - INTERVAL 24 HOURS) AS late_files,"
        " count(*) FILTER (WHERE f.first_batch < fl._copy_data_ts) AS reloaded_files,"
        " count(*) FILTER (WHERE EXISTS (SELECT 1 FROM by_name b WHERE b._stg_file_md5 = fl._stg_file_md5"
        " AND b._stg_file_name <> fl._stg_file_name AND b.name_first < fl._copy_data_ts)) AS resent_files,"
        " fl._copy_data_ts IN (SELECT _copy_data_ts FROM bad) AS rejected"
        " FROM fl JOIN firsts f USING (_stg_file_name, _stg_file_md5) GROUP BY fl._copy_data_ts"
    )


DAILY_LOAD_SUMMARY_SQL = _union([_daily_summary_sql(e) for e in ALL])
