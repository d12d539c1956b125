"""Corrections of tables that are already loaded: a file backed out, customers
erased, and a history put in the order of the source's own times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.entities import ADDRESS, CUSTOMER, DELIVERY, MENU
from dimflow.operators.conform import conform, offends
from dimflow.plans.incremental import committed_layer
from dimflow.plans.loads import EntityLoad, _load
from dimflow.session import work_dir
from dimflow.spec import AUDIT_COLUMNS, BATCH, Entity
from dimflow.streaming.replay import replace_keys, sought
from dimflow.streaming.runner import run_load
from dimflow.streaming.warehouse import Warehouse

BACK_OUT_FROM = "2024-02-01 00:00:00"
INACTIVE_SINCE = "2024-02-01 00:00:00"


def back_out_file(wh: Warehouse, entity: Entity, stage: DataFrame, file_name: str) -> None:
    """Correct all layers to what they would be had the file never been loaded.

    Only keys that the file held are computed anew, and those of batches that
    were rejected because of its rows and now apply.
    """
    wrong = F.col("_stg_file_name") == file_name
    back_out_rows(wh, entity, stage, stage.where(wrong), stage.where(~wrong))


def back_out_rows(wh: Warehouse, entity: Entity, stage: DataFrame, wrong: DataFrame, kept: DataFrame) -> None:
    """Correct all layers to what they would be had the ``wrong`` rows of ``stage`` never been loaded, but only the ``kept`` ones."""
    before, after = EntityLoad(wh.spark, entity, stage), EntityLoad(wh.spark, entity, kept)
    freed = sorted(set(before.rejected) - set(after.rejected))
    touched = conform(wrong, entity)
    if freed:
        touched = touched.unionByName(after.typed.where(F.col(BATCH).isin(freed)))
    replace_keys(wh, entity, kept, touched.select(*entity.keys).dropna(), after)


def quarantine_bad_rows(wh: Warehouse, entity: Entity, stage: DataFrame) -> DataFrame:
    """Move the rows that reject their batch from ``stage`` to a quarantine table, and apply the rest of these batches.

    The sound rows take effect at the time their batch was due, so histories
    may start earlier or gain versions in between. Returns the quarantined
    rows; where there are none, nothing changes.
    """
    typed = conform(stage, entity)
    rows = ["_raw.*", *AUDIT_COLUMNS]
    bad = typed.where(offends(entity)).select(*rows)
    if bad.isEmpty():
        return bad
    bad = wh.write("quarantine", entity.name, wh.position(entity.name, "stage"), bad)
    back_out_rows(wh, entity, stage, bad, typed.where(~offends(entity)).select(*rows))
    return bad


def address_quarantine_recovery(spark, tables_dir):
    """The address dimension after the sound rows of rejected batches were won back, their bad rows set aside."""
    stage = _load(spark, tables_dir, ADDRESS).stage
    wh = run_load(spark, ADDRESS, stage, work_dir(spark, "address-recovery"))
    if wh.position(ADDRESS.name, "stage") is not None:
        quarantine_bad_rows(wh, ADDRESS, stage)
    return committed_layer(spark, wh, "dim", ADDRESS, tables_dir)


def menu_file_backout(spark, tables_dir, since: str = BACK_OUT_FROM):
    """The menu dimension after one wrongly loaded file was backed out of every layer.

    The file is the first by name in the earliest batch at or after ``since``.
    """
    stage = _load(spark, tables_dir, MENU).stage
    wh = run_load(spark, MENU, stage, work_dir(spark, "menu-backout"))
    first = stage.where(F.col(BATCH) >= F.lit(since).cast("timestamp_ntz")).agg(F.min(F.struct(BATCH, "_stg_file_name"))).first()[0]
    if first is not None:
        back_out_file(wh, MENU, stage, first["_stg_file_name"])
    return committed_layer(spark, wh, "dim", MENU, tables_dir)


def inactive_customers(lines: DataFrame, customers: DataFrame, addresses: DataFrame, address_versions: DataFrame,
                       deliveries: DataFrame, since: str) -> tuple[DataFrame, DataFrame]:
    """Customers known before ``since`` without a delivery from then on, with what each layer holds on them, and their addresses.

    ``lines`` are the staged customers, ``customers`` their versions; ``addresses`` and ``deliveries`` are clean tables.
    """
    t = F.lit(since).cast("timestamp_ntz")
    visits = deliveries.groupBy(F.col("customer_address_id_fk").alias("address_id")).agg(F.max("delivery_date").alias("last"))
    homes = addresses.select("address_id", F.col("customer_id_fk").cast("string").alias("customer_id")).dropna()
    versions = address_versions.groupBy("address_id").agg(F.count(F.lit(1)).alias("versions"))
    by_owner = homes.join(visits, "address_id", "left").join(versions, "address_id", "left").groupBy("customer_id").agg(
        F.max("last").cast("timestamp_ntz").alias("last_delivery"), F.count(F.lit(1)).alias("addresses"),
        F.sum("versions").alias("address_versions"))
    lines = lines.groupBy(F.col("customerid").alias("customer_id")).agg(F.count(F.lit(1)).alias("customer_rows"))
    known = customers.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"), F.min("eff_start_date").cast("timestamp_ntz").alias("since"))
    record = (known.where(F.col("since") < t).join(by_owner, "customer_id", "left")
                   .where(F.col("last_delivery").isNull() | (F.col("last_delivery") < t)).join(lines, "customer_id")
                   .select("customer_id", "last_delivery", "customer_rows", "versions",
                           *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("addresses", "address_versions")]))
    return record, homes


def erase_keys(wh: Warehouse, entity: Entity, stage: DataFrame, gone: DataFrame) -> None:
    """Remove all rows of the keys in ``gone`` from the stage table and every layer.

    Readers no longer see them; the folders of earlier epochs are for the owner of the storage to delete.
    """
    (key,) = entity.keys
    parse = entity.field(key).parse
    gone = gone.distinct().persist()
    staged = stage.join(sought(gone), parse(stage[entity.field(key).stage]) == gone[key], "left_anti")
    replace_keys(wh, entity, staged, gone)
    gone.unpersist()


def inactive_customer_erasure(spark, tables_dir, since: str = INACTIVE_SINCE):
    """Erase customers without recent deliveries, and their addresses, from every layer; returns the record of it."""
    customers, addresses, deliveries = (_load(spark, tables_dir, e) for e in (CUSTOMER, ADDRESS, DELIVERY))
    root = work_dir(spark, "erasure")
    stored = [(load, run_load(spark, load.entity, load.stage, root)) for load in (customers, addresses)]
    versions, address_versions = (committed_layer(spark, wh, "dim", load.entity, tables_dir) for load, wh in stored)
    record, homes = inactive_customers(customers.stage, versions, committed_layer(spark, stored[1][1], "clean", ADDRESS, tables_dir),
                                       address_versions, deliveries.clean, since)
    record.write.parquet(f"{root}/record")
    record = spark.read.parquet(f"{root}/record")
    gone = {"customer": record.select("customer_id"), "address": homes.join(record, "customer_id", "left_semi").select("address_id")}
    for load, wh in stored:
        e, (key,) = load.entity, load.entity.keys
        if wh.position(e.name, "stage") is not None:
            erase_keys(wh, e, load.stage, gone[e.name].withColumnRenamed(gone[e.name].columns[0], key))
    return record


def menu_history_by_source_time(spark, tables_dir):
    """Menu versions in the order of the source's own times, whatever order the files were loaded in.

    Rows without any time are left out. Repeated files and batches change nothing.
    """
    load = _load(spark, tables_dir, MENU)
    tracked = list(MENU.dimension.tracked)
    timed = load.applied.withColumn("_time", F.coalesce("modified_dt", "created_dt")).where("_time is not null")
    won = timed.groupBy("menu_id", "_time").agg(F.max(F.struct(
        "_stg_file_load_ts", "_stg_file_name", "_raw", "_stg_file_md5", BATCH)).alias("w"))
    staged = won.select("menu_id", "w._stg_file_load_ts", "w._stg_file_name", "w._stg_file_md5", f"w.{BATCH}", "w._raw.*")
    rows = conform(staged, MENU, typed_already=["menu_id"]).withColumn("valid_from", F.coalesce("modified_dt", "created_dt"))
    w = Window.partitionBy("menu_id").orderBy("valid_from")
    opened = (rows.select("menu_id", *tracked, "valid_from", F.lag(F.struct(*tracked)).over(w).alias("before"))
                  .where(~F.col("before").eqNullSafe(F.struct(*tracked))))
    return opened.select("menu_id", *tracked, "valid_from", F.lead("valid_from").over(w).alias("valid_to"))
