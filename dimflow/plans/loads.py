"""Entity loads: stage batches -> clean table -> change feed -> dimension.

``EntityLoad`` wires the operators for one entity over its whole stage
table. Every public function here takes ``(spark, tables_dir)`` and returns
a lazy DataFrame; ``tables_dir`` holds one ``<table>.parquet`` per table.

Plan shape per entity (see ``explain``): one Parquet scan with the rejected
batches pushed down as a filter, and one exchange by key slice, on which the
choice of each batch's winning row, the fold, the numbering of keys and the
versions all run.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.entities import ADDRESS, AGENT, CUSTOMER, DELIVERY, ENTITIES, LOCATION, MENU, RESTAURANT
from dimflow.operators.conform import applied_rows, batch_status, conform
from dimflow.operators.governance import tag
from dimflow.operators.keys import BASE, SLICE, batch_bases, number_sql
from dimflow.operators.scd2 import dimension_columns, dimension_from_changes, literal_location_merge
from dimflow.operators.upsert import Upsert, apply_batches, winning_rows
from dimflow.session import configure, read_table
from dimflow.spec import Entity

CHANGE_COLUMNS = ("_action", "_is_update", "_batch_ts")

# Reference SQL (DuckDB dialect) for the customer tables over the stage table
# as a view. Casts, batch rejection and the winning row of each batch are
# shared; the clean table takes each key's latest applied state, with the
# surrogate key numbered within its first batch and slice; the change feed pairs
# each state with the one before it; the dimension opens a version whenever the
# tracked columns change, numbered in the same way by its own first batch.
_CUSTOMER_BATCHES_SQL = r"""
WITH typed AS (
    SELECT customerid AS customer_id, name, mobile, email, loginbyusing AS login_by_using, gender,
           CASE WHEN regexp_matches(dob, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(dob AS DATE) END AS dob_d,
           CASE WHEN regexp_matches(anniversary, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN TRY_CAST(anniversary AS DATE) END AS anniversary_d,
           preferences,
           CASE WHEN regexp_matches(createddate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$')
                THEN TRY_CAST(replace(createddate, 'T', ' ') AS TIMESTAMP) END AS created_dt,
           CASE WHEN regexp_matches(modifieddate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$')
                THEN TRY_CAST(replace(modifieddate, 'T', ' ') AS TIMESTAMP) END AS modified_dt,
           customerid, loginbyusing, dob, anniversary, createddate, modifieddate,
           _stg_file_name, _stg_file_load_ts, _stg_file_md5, _copy_data_ts
    FROM stage_customer),
bad AS (
    SELECT DISTINCT _copy_data_ts FROM typed
    WHERE customer_id IS NULL OR name IS NULL OR length(name) > 100 OR length(email) > 100
       OR length(mobile) > 15 OR length(login_by_using) > 50 OR length(gender) > 10),
won AS (
    SELECT * FROM typed WHERE _copy_data_ts NOT IN (SELECT _copy_data_ts FROM bad)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, _copy_data_ts
        ORDER BY modified_dt DESC NULLS LAST, _stg_file_load_ts DESC NULLS LAST, _stg_file_name DESC NULLS LAST,
                 customerid DESC NULLS LAST, name DESC NULLS LAST, mobile DESC NULLS LAST, email DESC NULLS LAST,
                 loginbyusing DESC NULLS LAST, gender DESC NULLS LAST, dob DESC NULLS LAST,
                 anniversary DESC NULLS LAST, preferences DESC NULLS LAST, createddate DESC NULLS LAST,
                 modifieddate DESC NULLS LAST, _stg_file_md5 DESC NULLS LAST) = 1)
"""

_CUSTOMER_SK = number_sql("stage_customer", "first_batch", "customer_id", "customer_id")

CUSTOMER_CLEAN_SQL = _CUSTOMER_BATCHES_SQL + """,
latest AS (
    SELECT *, min(_copy_data_ts) OVER (PARTITION BY customer_id) AS first_batch FROM won
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _copy_data_ts DESC) = 1)
SELECT """ + _CUSTOMER_SK + """ AS customer_sk,
       customer_id, name, mobile, email, login_by_using, gender, dob_d AS dob, anniversary_d AS anniversary,
       preferences, created_dt, modified_dt, _stg_file_name, _stg_file_load_ts, _stg_file_md5, _copy_data_ts
FROM latest
"""

CUSTOMER_CHANGES_SQL = _CUSTOMER_BATCHES_SQL + """,
seq AS (
    SELECT *, lag(_copy_data_ts) OVER (PARTITION BY customer_id ORDER BY _copy_data_ts) AS prev_batch,
           min(_copy_data_ts) OVER (PARTITION BY customer_id) AS first_batch
    FROM won),
numbered AS (
    SELECT customer_id, """ + _CUSTOMER_SK + """ AS customer_sk
    FROM (SELECT DISTINCT customer_id, first_batch FROM seq)),
images AS (
    SELECT customer_id, name, mobile, email, login_by_using, gender, dob_d, anniversary_d, preferences, created_dt, modified_dt, _stg_file_name, _stg_file_load_ts, _stg_file_md5, _copy_data_ts,
           'INSERT' AS _action, prev_batch IS NOT NULL AS _is_update, _copy_data_ts AS _batch_ts
    FROM seq
    UNION ALL
    SELECT p.customer_id, p.name, p.mobile, p.email, p.login_by_using, p.gender, p.dob_d, p.anniversary_d, p.preferences, p.created_dt, p.modified_dt, p._stg_file_name, p._stg_file_load_ts, p._stg_file_md5, p._copy_data_ts,
           'DELETE', true, s._copy_data_ts
    FROM seq s JOIN seq p ON p.customer_id = s.customer_id AND p._copy_data_ts = s.prev_batch)
SELECT n.customer_sk, i.customer_id, name, mobile, email, login_by_using, gender, dob_d AS dob,
       anniversary_d AS anniversary, preferences, created_dt, modified_dt, _stg_file_name, _stg_file_load_ts,
       _stg_file_md5, _copy_data_ts, _action, _is_update, _batch_ts
FROM images i JOIN numbered n ON n.customer_id = i.customer_id
"""

# Reference SQL (DuckDB dialect): the change rows of overwrites only.
UPDATES_ONLY_SQL = "SELECT * FROM (" + CUSTOMER_CHANGES_SQL + ") WHERE _is_update"


_SQL_NUMBER = r"'^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'"
_SQL_DATETIME = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'"


def _sql_id(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, {_SQL_NUMBER}) "
            f"THEN TRY_CAST(TRY_CAST(trim({col}) AS DECIMAL(38,0)) AS BIGINT) END")


def _sql_ts(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, {_SQL_DATETIME}) THEN TRY_CAST({col} AS TIMESTAMP) END"


_DELIVERY_RAW = ["deliveryid", "orderid", "deliveryagentid", "deliverystatus", "estimatedtime", "addressid",
                 "deliverydate", "createddate", "modifieddate"]
_DELIVERY_IDS = {"delivery_id": "deliveryid", "order_id_fk": "orderid", "delivery_agent_id_fk": "deliveryagentid",
                 "customer_address_id_fk": "addressid"}
_DELIVERY_TS = {"delivery_date": "deliverydate", "created_date": "createddate", "modified_date": "modifieddate"}

# Reference SQL (DuckDB dialect) for the clean delivery table: strict casts
# reject a batch, the winning row per (delivery, order, agent) and batch, the
# latest applied row per key, and its surrogate key.
DELIVERY_LOAD_SQL = (
    "WITH typed AS (SELECT "
    + ", ".join(f"{_sql_id(raw)} AS {name}" for name, raw in _DELIVERY_IDS.items())
    + ", deliverystatus AS delivery_status, estimatedtime AS estimated_time, "
    + ", ".join(f"{_sql_ts(raw)} AS {name}" for name, raw in _DELIVERY_TS.items())
    + ", " + ", ".join(_DELIVERY_RAW)
    + ", _stg_file_name, _stg_file_load_ts, _stg_file_md5, _copy_data_ts FROM stage_delivery),\n"
    "bad AS (SELECT DISTINCT _copy_data_ts FROM typed WHERE "
    + " OR ".join(f"{name} IS NULL" for name in _DELIVERY_IDS)
    + " OR " + " OR ".join(f"({raw} IS NOT NULL AND {name} IS NULL)" for name, raw in _DELIVERY_TS.items())
    + "),\n"
    "won AS (SELECT * FROM typed WHERE _copy_data_ts NOT IN (SELECT _copy_data_ts FROM bad)\n"
    "    QUALIFY row_number() OVER (PARTITION BY delivery_id, order_id_fk, delivery_agent_id_fk, _copy_data_ts\n"
    "    ORDER BY modified_date DESC NULLS LAST, _stg_file_load_ts DESC NULLS LAST, _stg_file_name DESC NULLS LAST, "
    + ", ".join(f"{raw} DESC NULLS LAST" for raw in _DELIVERY_RAW)
    + ", _stg_file_md5 DESC NULLS LAST) = 1),\n"
    "latest AS (SELECT *, min(_copy_data_ts) OVER (PARTITION BY delivery_id, order_id_fk, delivery_agent_id_fk)"
    " AS first_batch FROM won\n"
    "    QUALIFY row_number() OVER (PARTITION BY delivery_id, order_id_fk, delivery_agent_id_fk"
    " ORDER BY _copy_data_ts DESC) = 1)\n"
    "SELECT " + number_sql("stage_delivery", "first_batch", "concat_ws('|', delivery_id, order_id_fk, delivery_agent_id_fk)",
                           "delivery_id, order_id_fk, delivery_agent_id_fk") + " AS delivery_sk,"
    " delivery_id, order_id_fk, delivery_agent_id_fk, delivery_status, estimated_time, customer_address_id_fk,"
    " delivery_date, created_date, modified_date, _stg_file_name, _stg_file_load_ts, _stg_file_md5, _copy_data_ts"
    " FROM latest"
)


_CUSTOMER_TRACKED = "name, mobile, email, login_by_using, gender, dob_d, anniversary_d, preferences"

CUSTOMER_LOAD_SQL = _CUSTOMER_BATCHES_SQL + """,
marked AS (
    SELECT *, lag(struct_pack(""" + _CUSTOMER_TRACKED + """))
              OVER (PARTITION BY customer_id ORDER BY _copy_data_ts) AS prev_tracked
    FROM won),
opened AS (
    SELECT * FROM marked
    WHERE prev_tracked IS NULL OR prev_tracked IS DISTINCT FROM struct_pack(""" + _CUSTOMER_TRACKED + """)),
versions AS (
    SELECT *, _copy_data_ts AS start_batch, lead(_copy_data_ts) OVER (PARTITION BY customer_id ORDER BY _copy_data_ts) AS end_batch
    FROM opened)
SELECT """ + number_sql("stage_customer", "start_batch", "customer_id", "customer_id") + """ AS customer_hk,
       customer_id, name, mobile, email, login_by_using, gender, dob_d AS dob, anniversary_d AS anniversary,
       preferences, _copy_data_ts AS eff_start_date, end_batch AS eff_end_date, end_batch IS NULL AS is_current
FROM versions
"""


@dataclass
class EntityLoad:
    """All layers of one entity, computed lazily from its stage table."""

    spark: SparkSession
    entity: Entity
    stage: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str, entity: Entity | str) -> "EntityLoad":
        e = ENTITIES[entity] if isinstance(entity, str) else entity
        return cls(spark, e, read_table(spark, tables_dir, e.stage_table))

    @cached_property
    def typed(self) -> DataFrame:
        return conform(self.stage, self.entity)

    @cached_property
    def status(self) -> DataFrame:
        """One row per batch: ``batch_ts``, ``rows``, ``bad_rows``, ``rejected``."""
        return batch_status(self.typed, self.entity)

    @cached_property
    def runs(self) -> list:
        """The rows of ``status``, one per load run."""
        return self.status.collect()

    @cached_property
    def rejected(self) -> list:
        """Timestamps of the batches that are rejected whole."""
        return [r.batch_ts for r in self.runs if r.rejected]

    @cached_property
    def applied(self) -> DataFrame:
        return applied_rows(self.typed, self.entity, self.rejected)

    @cached_property
    def winners(self) -> DataFrame:
        return winning_rows(self.applied, self.entity)

    @cached_property
    def upsert(self) -> Upsert:
        return apply_batches(self.entity, self.winners, batch_bases(self.spark, [(r.batch_ts, r.rows) for r in self.runs]))

    @property
    def tagged_stage(self) -> DataFrame:
        return tag(self.stage, self.entity.stage_tags)

    @property
    def clean(self) -> DataFrame:
        return tag(self.upsert.clean.select(*self.entity.clean_columns), self.entity.tags)

    @property
    def changes(self) -> DataFrame:
        return tag(self.upsert.changes.select(*self.entity.clean_columns, *CHANGE_COLUMNS), self.entity.tags)

    @property
    def dimension(self) -> DataFrame:
        dim = dimension_from_changes(self.entity, self.upsert.feed).select(*dimension_columns(self.entity))
        return tag(dim, self.entity.tags)

    @property
    def versions(self) -> DataFrame:
        """The dimension without its version key, which spares numbering the versions."""
        return dimension_from_changes(self.entity, self.upsert.feed.drop(BASE)).drop(SLICE)


def _load(spark: SparkSession, tables_dir: str, entity: Entity) -> EntityLoad:
    configure(spark)
    return EntityLoad.read(spark, tables_dir, entity)


def load_all(spark: SparkSession, tables_dir: str, entities: list[Entity]) -> dict[str, EntityLoad]:
    """Loads of several entities whose rejected batches are found by one job."""
    loads = {e.name: _load(spark, tables_dir, e) for e in entities}
    rows = reduce(DataFrame.union, [ld.status.select("*", F.lit(name).alias("entity")) for name, ld in loads.items()]).collect()
    for name, ld in loads.items():
        ld.__dict__["runs"] = [r for r in rows if r.entity == name]
    return loads


# Clean tables (latest state per key).
def location_clean(spark, tables_dir):
    """Latest typed, enriched location per id; overwritten only when a compared column changes."""
    return _load(spark, tables_dir, LOCATION).clean


def restaurant_clean(spark, tables_dir):
    """Latest typed restaurant per id; ``_copy_data_ts`` keeps the insert batch."""
    return _load(spark, tables_dir, RESTAURANT).clean


def customer_clean(spark, tables_dir):
    """Latest typed customer per id (the id text is kept as is)."""
    return _load(spark, tables_dir, CUSTOMER).clean


def address_clean(spark, tables_dir):
    """Latest typed customer address per id; the first owner is kept."""
    return _load(spark, tables_dir, ADDRESS).clean


def menu_clean(spark, tables_dir):
    """Latest typed, trimmed menu item per id."""
    return _load(spark, tables_dir, MENU).clean


def agent_clean(spark, tables_dir):
    """Latest typed delivery agent per id; the first name is kept."""
    return _load(spark, tables_dir, AGENT).clean


def delivery_load(spark, tables_dir):
    """Clean delivery table keyed by (delivery, order, agent); the batch applied last wins."""
    return _load(spark, tables_dir, DELIVERY).clean


# Change feeds.
def location_changes(spark, tables_dir):
    """Old and new images of every location row each batch inserted or changed."""
    return _load(spark, tables_dir, LOCATION).changes


def restaurant_changes(spark, tables_dir):
    """Old and new images of every restaurant row each batch inserted or changed."""
    return _load(spark, tables_dir, RESTAURANT).changes


def customer_changes(spark, tables_dir):
    """Old and new images of every customer row each batch inserted or changed."""
    return _load(spark, tables_dir, CUSTOMER).changes


def address_changes(spark, tables_dir):
    """Old and new images of every address row each batch inserted or changed."""
    return _load(spark, tables_dir, ADDRESS).changes


def menu_changes(spark, tables_dir):
    """Old and new images of every menu row each batch inserted or changed."""
    return _load(spark, tables_dir, MENU).changes


def agent_changes(spark, tables_dir):
    """Old and new images of every agent row each batch inserted or changed."""
    return _load(spark, tables_dir, AGENT).changes


def delivery_changes(spark, tables_dir):
    """Old and new images of every delivery row each batch inserted or changed."""
    return _load(spark, tables_dir, DELIVERY).changes


# Dimensions (one row per version).
def location_load(spark, tables_dir):
    """Versioned location dimension after all batches."""
    return _load(spark, tables_dir, LOCATION).dimension


def restaurant_load(spark, tables_dir):
    """Versioned restaurant dimension after all batches."""
    return _load(spark, tables_dir, RESTAURANT).dimension


def customer_load(spark, tables_dir):
    """Versioned customer dimension after all batches."""
    return _load(spark, tables_dir, CUSTOMER).dimension


def address_load(spark, tables_dir):
    """Versioned customer address dimension after all batches."""
    return _load(spark, tables_dir, ADDRESS).dimension


def menu_load(spark, tables_dir):
    """Versioned menu dimension after all batches."""
    return _load(spark, tables_dir, MENU).dimension


def agent_load(spark, tables_dir):
    """Versioned delivery agent dimension after all batches."""
    return _load(spark, tables_dir, AGENT).dimension


def location_literal_scd2(spark, tables_dir):
    """The location dimension as the literal merge on (location id, active flag) leaves it."""
    load = _load(spark, tables_dir, LOCATION)
    return literal_location_merge(load.upsert.changes)


def updates_only(spark, tables_dir):
    """Customer change rows of overwrites only: each old image with its new image."""
    ch = _load(spark, tables_dir, CUSTOMER).changes
    return ch.filter(F.col("_is_update"))

