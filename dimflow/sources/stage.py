"""Queries over the stage layer's audit columns: which files were loaded,
when, how often, and which rows came from which file.

A "file" is a distinct (``_stg_file_name``, ``_stg_file_md5``); a "file
load" adds the batch (``_copy_data_ts``). All reports aggregate stage rows
to file loads first (a partial-then-final aggregate whose output is one row
per file load), and only then reason about files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.entities import ENTITIES
from dimflow.operators.conform import batch_status, conform
from dimflow.session import configure, read_table
from dimflow.spec import BATCH

FILE = ["_stg_file_name", "_stg_file_md5"]
PREFIX = "delta/restaurant/day-0"
HISTORY_SINCE = "2024-03-01 00:00:00"


# Reference SQL (DuckDB dialect) for the stage-file reports, over the stage tables as views.
FILES_BY_PREFIX_SQL = """
SELECT * FROM stage_restaurant WHERE starts_with(_stg_file_name, 'delta/restaurant/day-0')
"""
SKIP_LOADED_FILES_SQL = """
SELECT s.* FROM stage_restaurant s
JOIN (SELECT _stg_file_name, _stg_file_md5, min(_copy_data_ts) AS first_ts
      FROM stage_restaurant GROUP BY ALL) f
  ON s._stg_file_name = f._stg_file_name AND s._stg_file_md5 = f._stg_file_md5 AND s._copy_data_ts = f.first_ts
"""
COPY_HISTORY_SQL = """
SELECT _stg_file_name AS file_name, _copy_data_ts AS loaded_at, max(_stg_file_md5) AS file_md5,
       max(_stg_file_load_ts) AS file_modified, count(*) AS row_count
FROM stage_menu WHERE _copy_data_ts >= TIMESTAMP '2024-03-01 00:00:00'
GROUP BY _stg_file_name, _copy_data_ts
"""
HEAVY_HITTER_AGENTS_SQL = """
WITH c AS (SELECT deliveryagentid AS delivery_agent_id, count(*)::DOUBLE AS approx_rows
           FROM stage_delivery WHERE deliveryagentid IS NOT NULL GROUP BY 1),
     t AS (SELECT count(*)::DOUBLE AS total FROM stage_delivery)
SELECT delivery_agent_id, approx_rows, approx_rows / total AS share FROM c, t WHERE approx_rows >= 0.01 * total
"""
LANDED_FILE_LISTING_SQL = " UNION ALL ".join(
    f"""SELECT '{entity}' AS entity, _stg_file_name AS file_name, _stg_file_md5 AS file_md5,
           arg_min(n, _copy_data_ts) AS lines, count(*) AS loads, min(_copy_data_ts) AS first_loaded,
           max(_copy_data_ts) AS last_loaded, arg_min(modified, _copy_data_ts) AS file_modified
    FROM (SELECT _stg_file_name, _stg_file_md5, _copy_data_ts, count(*) AS n, max(_stg_file_load_ts) AS modified
          FROM stage_{entity} GROUP BY 1, 2, 3)
    GROUP BY 1, 2, 3"""
    for entity in ("location", "restaurant", "customer", "address", "menu", "agent", "delivery"))


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def file_loads(stage: DataFrame) -> DataFrame:
    """One row per file load: rows added and the file's modification time."""
    return stage.groupBy(*FILE, BATCH).agg(F.count(F.lit(1)).alias("rows"),
                                           F.max("_stg_file_load_ts").alias("file_modified"))


def rows_by_prefix(stage: DataFrame, prefix: str) -> DataFrame:
    """Stage rows whose file path starts with ``prefix`` byte for byte (a
    folder when it ends in ``/``, one file when it is a full name). The
    predicate reaches the Parquet reader as a pushed ``StringStartsWith``."""
    return stage.filter(F.col("_stg_file_name").startswith(prefix))


def first_loads(stage: DataFrame) -> DataFrame:
    """The earliest batch that loaded each file."""
    return stage.groupBy(*FILE).agg(F.min(BATCH).alias(BATCH))


def skip_loaded(stage: DataFrame) -> DataFrame:
    """Only the rows a loader that skips already-loaded files would load:
    a file load is kept when no earlier batch loaded the same (name,
    checksum).

    The first-load table has one row per file, so adaptive execution joins
    it as its real size allows.
    """
    return stage.join(first_loads(stage), [*FILE, BATCH], "left_semi").select(*stage.columns)


def load_history(stage: DataFrame, since: str | None = None, hours: int | None = None, now=None) -> DataFrame:
    """One row per file copied at or after ``since``, or within the last
    ``hours`` before ``now`` (the time of the run when not given)."""
    if since is not None:
        start = F.lit(since).cast("timestamp_ntz")
    else:
        clock = F.lit(now).cast("timestamp_ntz") if now is not None else F.localtimestamp()
        start = F.timestamp_add("HOUR", F.lit(-(hours or 1)), clock)
    recent = stage.filter(F.col(BATCH) >= start)
    return (recent.groupBy("_stg_file_name", BATCH)
                  .agg(F.max("_stg_file_md5").alias("file_md5"), F.max("_stg_file_load_ts").alias("file_modified"),
                       F.count(F.lit(1)).alias("row_count"))
                  .select(F.col("_stg_file_name").alias("file_name"), F.col(BATCH).alias("loaded_at"), "file_md5",
                          "file_modified", "row_count"))


def file_listing(stage: DataFrame) -> DataFrame:
    """Every file once: lines of its first load, number of loads, first and last load."""
    fl = file_loads(stage)
    return (fl.groupBy(*FILE)
              .agg(F.min_by("rows", F.col(BATCH)).alias("lines"), F.count(F.lit(1)).alias("loads"),
                   F.min(BATCH).alias("first_loaded"), F.max(BATCH).alias("last_loaded"),
                   F.min_by("file_modified", F.col(BATCH)).alias("file_modified"))
              .select(F.col("_stg_file_name").alias("file_name"), F.col("_stg_file_md5").alias("file_md5"),
                      "lines", "loads", "first_loaded", "last_loaded", "file_modified"))


def run_summary(stage: DataFrame, status: DataFrame) -> DataFrame:
    """Per batch: files, rows, late files (modified over 24 hours before the
    batch), files loaded again, content resent under another name, and
    whether the load rejected the batch."""
    fl = file_loads(stage)
    by_file = Window.partitionBy(*FILE)
    fl = fl.withColumn("_first", F.min(BATCH).over(by_file))
    first_by_name = fl.groupBy("_stg_file_md5", "_stg_file_name").agg(F.min(BATCH).alias("_fb"))
    m1 = first_by_name.groupBy("_stg_file_md5").agg(F.min("_fb").alias("_m1"),
                                                    F.min_by("_stg_file_name", F.col("_fb")).alias("_n1"))
    m2 = (first_by_name.join(m1, "_stg_file_md5")
                       .filter(F.col("_stg_file_name") != F.col("_n1"))
                       .groupBy("_stg_file_md5").agg(F.min("_fb").alias("_m2")))
    fl = fl.join(m1, "_stg_file_md5", "left").join(m2, "_stg_file_md5", "left")
    other_name_before = F.when(F.col("_stg_file_name") != F.col("_n1"), F.col("_m1")).otherwise(F.col("_m2"))
    late = F.col("file_modified") < F.col(BATCH) - F.expr("INTERVAL 24 HOURS")
    per_batch = fl.groupBy(F.col(BATCH).alias("batch_ts")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("rows").cast("bigint").alias("rows"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_files"),
        F.sum(F.when(F.col("_first") < F.col(BATCH), 1).otherwise(0)).cast("bigint").alias("reloaded_files"),
        F.sum(F.when(other_name_before < F.col(BATCH), 1).otherwise(0)).cast("bigint").alias("resent_files"))
    return per_batch.join(status.select("batch_ts", "rejected"), "batch_ts", "left")


# Registered queries.
def files_by_prefix(spark, tables_dir, prefix: str = PREFIX):
    """Restaurant stage rows from files whose path starts with a prefix."""
    configure(spark)
    return rows_by_prefix(read_table(spark, tables_dir, "stage_restaurant"), prefix)


def skip_loaded_files(spark, tables_dir):
    """Restaurant stage rows a loader that skips already-loaded files would have loaded."""
    configure(spark)
    return skip_loaded(read_table(spark, tables_dir, "stage_restaurant"))


def copy_history(spark, tables_dir, since: str = HISTORY_SINCE):
    """Recent file loads into the menu stage, with their row counts."""
    configure(spark)
    return load_history(read_table(spark, tables_dir, "stage_menu"), since)


def landed_file_listing(spark, tables_dir):
    """Every landed file of every entity once, with checksum, lines and load history."""
    configure(spark)
    out = []
    for e in ENTITIES.values():
        listing = file_listing(read_table(spark, tables_dir, e.stage_table))
        out.append(listing.select(F.lit(e.name).alias("entity"), "*"))
    return _union(out)


def daily_load_summary(spark, tables_dir):
    """Each load run per entity: files, rows, late files, reloads, resends and rejection."""
    configure(spark)
    out = []
    for e in ENTITIES.values():
        stage = read_table(spark, tables_dir, e.stage_table)
        status = batch_status(conform(stage, e), e)
        out.append(run_summary(stage, status).select(F.lit(e.name).alias("entity"), "batch_ts", "files", "rows",
                                                     "late_files", "reloaded_files", "resent_files", "rejected"))
    return _union(out)


def approx_distinct_keys_per_batch(spark, tables_dir, lg_registers: int = 15):
    """Estimated distinct business-key texts per entity and batch (HyperLogLog sketches).

    With 2^15 registers a 5% error is over eight standard deviations at any
    count, and small counts are exact. A sketch is one binary value of at most
    some 30 KB, so the plan stays small and a batch of any size costs one pass
    and a tiny shuffle.
    """
    configure(spark)
    out = []
    for e in ENTITIES.values():
        stage = read_table(spark, tables_dir, e.stage_table)
        key = F.concat(F.lit("k"), e.first_stage_column)  # a sketch leaves out empty text
        out.append(stage.groupBy(F.col(BATCH).alias("batch_ts"))
                        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_registers)).cast("double").alias("approx_keys"))
                        .select(F.lit(e.name).alias("entity"), "batch_ts", "approx_keys"))
    return _union(out)


def heavy_hitter_agents(spark, tables_dir, threshold: float = 0.01):
    """Delivery agents carrying at least ``threshold`` of all delivery stage rows.

    Counts are exact: a partial-then-final aggregate on the agent text
    combines the hot agent's rows map-side, so the count itself never
    concentrates rows in one task.
    """
    configure(spark)
    stage = read_table(spark, tables_dir, "stage_delivery")
    total = stage.count()
    counts = (stage.filter(F.col("deliveryagentid").isNotNull())
                   .groupBy(F.col("deliveryagentid").alias("delivery_agent_id"))
                   .agg(F.count(F.lit(1)).cast("double").alias("approx_rows")))
    return (counts.filter(F.col("approx_rows") >= F.lit(threshold * total))
                  .select("delivery_agent_id", "approx_rows",
                          (F.col("approx_rows") / F.lit(float(total))).alias("share")))
