"""The incremental load as a Structured Streaming query.

``run_load`` runs in ``foreachBatch`` of a file stream over the stage table,
with the stream's checkpoint in the warehouse root. A micro-batch may hold
several stage batches, or part of one; any grouping into micro-batches gives
the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.spec import BATCH, Entity
from dimflow.streaming.replay import replay_late_rows
from dimflow.streaming.runner import resume, run_load
from dimflow.streaming.warehouse import Warehouse


def stream_load(spark: SparkSession, entity: Entity, source_dir: str, source_name: str, root: str,
                max_files_per_trigger: int | None = None) -> Warehouse:
    """Run the load as a file stream over the table ``<source_dir>/<source_name>``,
    one file or a folder of them, until all available input is processed.

    Every micro-batch first goes to an inbox under ``root``. If it only brings
    batches newer than the clean table, they are applied on top. If it brings
    rows of a batch already passed, because the batch arrived late or in
    several files, the keys of these rows are first replayed from the inbox.
    """
    table = f"{source_dir.rstrip('/')}/{source_name}"
    schema = spark.read.parquet(table).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern (its last letter in brackets) the path may name a file as well as a folder.
    stream = reader.parquet(f"{table[:-1]}[{table[-1]}]")
    inbox = f"{root.rstrip('/')}/inbox/{entity.name}"

    def each(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        arrival = f"{inbox}/micro_batch={batch_id}"
        batch.write.mode("overwrite").parquet(arrival)
        wh = Warehouse(session, root)
        passed = wh.position(entity.name, "stage")
        rows = session.read.schema(schema).parquet(inbox)
        if passed is not None:
            resume(wh, entity)
            in_time = rows.where(F.col(BATCH) <= F.lit(passed))
            late = in_time.where(F.col("micro_batch") == batch_id).select(*schema.names)
            if not late.isEmpty():
                replay_late_rows(wh, entity, in_time.where(F.col("micro_batch") != batch_id).select(*schema.names), late)
        run_load(session, entity, rows.select(*schema.names), root, wh=wh)

    query = (stream.writeStream.foreachBatch(each)
                   .option("checkpointLocation", f"{root}/_stream/{entity.name}")
                   .trigger(availableNow=True)
                   .start())
    query.awaitTermination()
    return Warehouse(spark, root)
