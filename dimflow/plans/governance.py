"""Personal-data tags, masked views and lineage over declared edges."""

from __future__ import annotations

from pyspark.sql import functions as F

from dimflow.entities import CUSTOMER, RESTAURANT
from dimflow.operators.governance import mask, reachable, tags_of
from dimflow.plans.incremental import committed_layer
from dimflow.plans.loads import CUSTOMER_LOAD_SQL, _load
from dimflow.session import configure, local_rows, read_table, work_dir
from dimflow.streaming.runner import run_load

# Reference SQL (DuckDB dialect): the customer dimension with tagged columns masked.
MASKED_CUSTOMER_DIM_SQL = (
    "SELECT customer_hk, customer_id, name, '**PII**' AS mobile, '**EMAIL**' AS email, login_by_using,"
    " '**PII**' AS gender, '**PII**' AS dob, anniversary, preferences, eff_start_date, eff_end_date, is_current"
    " FROM (" + CUSTOMER_LOAD_SQL + ")")

LINEAGE_START = "clean.customer"
COLUMN_STARTS = (("downstream", "stage.customer", "mobile"), ("upstream", "consumption.customer_dim", "customer_hk"))


def tagged_columns(spark, tables_dir):
    """Tags carried by customer and restaurant columns in the stage, clean and dimension layers.

    The layers are written by the loader and the tags read back from the stored
    tables, so a tag lost on the way (for instance by a cast) is missing here.
    """
    root, rows = work_dir(spark, "tagged-layers"), []
    for e in (CUSTOMER, RESTAURANT):
        _load(spark, tables_dir, e).tagged_stage.write.parquet(f"{root}/stage/{e.name}")
        stage = spark.read.parquet(f"{root}/stage/{e.name}")
        wh = run_load(spark, e, stage, root)
        layers = (("stage", e.stage_table, stage),
                  ("clean", e.clean_table, committed_layer(spark, wh, "clean", e, tables_dir)),
                  ("dimension", e.dimension.table, committed_layer(spark, wh, "dim", e, tables_dir)))
        for layer, table, df in layers:
            for column, value in tags_of(df).items():
                rows.append((layer, table, column, value))
    return local_rows(spark, rows, "layer string, table_name string, column_name string, tag string")


def masked_customer_dim(spark, tables_dir):
    """Customer dimension for readers without personal-data rights: tagged columns masked."""
    return mask(_load(spark, tables_dir, CUSTOMER).dimension)


def masked_restaurant_dim(spark, tables_dir):
    """Restaurant dimension with the sensitive phone column masked."""
    return mask(_load(spark, tables_dir, RESTAURANT).dimension)


def table_lineage(spark, tables_dir, start: str = LINEAGE_START):
    """Tables upstream and downstream of ``start`` through the declared edges."""
    configure(spark)
    edges = read_table(spark, tables_dir, "lineage_edges")
    down = edges.select(F.col("src_table").alias("src_t"), F.col("dst_table").alias("dst_t"))
    up = edges.select(F.col("dst_table").alias("src_t"), F.col("src_table").alias("dst_t"))
    starts = spark.range(1).select(F.lit(start).alias("start"), F.lit(start).alias("t"))
    out = []
    for direction, e in (("downstream", down), ("upstream", up)):
        r = reachable(spark, e, starts, ["t"])
        out.append(r.select(F.lit(direction).alias("direction"), F.col("t").alias("table_name"),
                            F.col("depth").cast("int").alias("depth")))
    return out[0].unionByName(out[1])


def column_lineage(spark, tables_dir, starts=COLUMN_STARTS):
    """Columns upstream or downstream of the start columns through column-level edges."""
    configure(spark)
    edges = read_table(spark, tables_dir, "lineage_edges").filter(
        F.col("src_column").isNotNull() & F.col("dst_column").isNotNull())
    fwd = edges.select(F.col("src_table").alias("src_t"), F.col("src_column").alias("src_c"),
                       F.col("dst_table").alias("dst_t"), F.col("dst_column").alias("dst_c"))
    back = edges.select(F.col("dst_table").alias("src_t"), F.col("dst_column").alias("src_c"),
                        F.col("src_table").alias("dst_t"), F.col("src_column").alias("dst_c"))
    out = None
    for direction, table, column in starts:
        s = spark.range(1).select(F.lit(f"{table}.{column}").alias("start"), F.lit(table).alias("t"),
                                  F.lit(column).alias("c"))
        r = reachable(spark, fwd if direction == "downstream" else back, s, ["t", "c"])
        part = r.select("start", F.lit(direction).alias("direction"), F.col("t").alias("table_name"),
                        F.col("c").alias("column_name"), F.col("depth").cast("int").alias("depth"))
        out = part if out is None else out.unionByName(part)
    return out
