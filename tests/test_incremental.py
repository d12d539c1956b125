"""The persistent loader: any grouping of batches into runs, a stop between
the clean and dimension writes, a stream, and a full refresh all give the
same tables as the one-pass load."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dimflow.entities import CUSTOMER, DELIVERY, RESTAURANT
from dimflow.plans.incremental import resume_after_stop
from dimflow.plans.loads import EntityLoad
from dimflow.session import work_dir
from dimflow.streaming import replay
from dimflow.streaming.runner import full_refresh, run_load
from dimflow.streaming.stream import stream_load
from dimflow.streaming.warehouse import Warehouse
from helpers import stage_frame


def _same(a, b, drop):
    ca = [c for c in a.columns if c not in drop]
    x, y = a.select(*ca), b.select(*ca)
    return x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


def _applied(load):
    return sorted(r[0] for r in load.status.filter(~F.col("rejected")).select("batch_ts").collect())


@pytest.mark.parametrize("per_run", [30])
def test_runs_of_any_size_equal_one_pass(spark, small, per_run):
    load = EntityLoad.read(spark, small, CUSTOMER)
    root = work_dir(spark, "test-chunks")
    wh = run_load(spark, CUSTOMER, load.stage, root, batches_per_run=per_run)
    assert _same(wh.read("dim", "customer"), load.dimension, set())
    assert _same(wh.read("clean", "customer"), load.clean, set())
    feed = wh.read_changes("customer")
    assert _same(feed, load.changes, set())


def test_rerun_adds_nothing(spark, small):
    load = EntityLoad.read(spark, small, DELIVERY)
    root = work_dir(spark, "test-rerun")
    run_load(spark, DELIVERY, load.stage, root)
    wh = run_load(spark, DELIVERY, load.stage, root)
    assert _same(wh.read("clean", "delivery"), load.clean, set())
    assert wh.read_changes("delivery").count() == load.changes.count()


def test_restart_between_clean_and_dimension(spark, small):
    load = EntityLoad.read(spark, small, CUSTOMER)
    batches = _applied(load)
    for k in (batches[0], batches[len(batches) // 2], batches[-1]):
        root = work_dir(spark, "test-restart")
        wh = resume_after_stop(spark, CUSTOMER, load.stage, root, k)
        assert _same(wh.read("dim", "customer"), load.dimension, set())


def test_stream_equals_batch(spark, small):
    root = work_dir(spark, "test-stream")
    wh = stream_load(spark, CUSTOMER, small, "stage_customer.parquet", root)
    load = EntityLoad.read(spark, small, CUSTOMER)
    assert _same(wh.read("dim", "customer"), load.dimension, set())
    # Starting the stream again finds no new input and changes nothing.
    wh2 = stream_load(spark, CUSTOMER, small, "stage_customer.parquet", root)
    assert _same(wh2.read("dim", "customer"), load.dimension, set())


def test_full_refresh_discards_earlier_state(spark, small):
    load = EntityLoad.read(spark, small, RESTAURANT)
    batches = _applied(load)
    root = work_dir(spark, "test-refresh")
    run_load(spark, RESTAURANT, load.stage, root, upto=batches[len(batches) // 2])
    once = full_refresh(spark, RESTAURANT, load.stage, root).read("dim", "restaurant")
    assert _same(once, load.dimension, {"restaurant_hk"})
    twice = full_refresh(spark, RESTAURANT, load.stage, root).read("dim", "restaurant")
    assert _same(twice, once, set())


@pytest.fixture(scope="module")
def in_parts(spark, small, tmp_path_factory):
    """The customer stage table as a folder of four part files, each holding rows of most batches."""
    folder = tmp_path_factory.mktemp("parts")
    stage = spark.read.parquet(f"{small}/stage_customer.parquet")
    stage.repartition(4, "customerid").write.parquet(f"{folder}/stage_customer.parquet")
    return str(folder)


@pytest.mark.parametrize("files_per_trigger", [None, 2])
def test_stream_over_a_folder_applies_split_and_late_batches(spark, small, in_parts, files_per_trigger):
    wh = stream_load(spark, CUSTOMER, in_parts, "stage_customer.parquet", work_dir(spark, "test-parts"), files_per_trigger)
    load = EntityLoad.read(spark, small, CUSTOMER)
    assert wh.read("clean", "customer").count() > 0
    assert _same(wh.read("clean", "customer"), load.clean, {"customer_sk"})
    assert _same(wh.read("dim", "customer"), load.dimension, {"customer_hk"})


@pytest.mark.parametrize("layer", ["clean", "dim"])
def test_stop_while_parts_are_replaced_then_new_batches(spark, small, monkeypatch, layer):
    """Half of the parts of a layer are lost, as after a crash while Spark swaps folders."""
    load = EntityLoad.read(spark, small, CUSTOMER)
    batches, root = _applied(load), work_dir(spark, "test-part-stop")
    run_load(spark, CUSTOMER, load.stage, root, upto=batches[3])
    replace = Warehouse.replace_parts

    def stop(self, at, entity, df):
        if at != layer:
            return replace(self, at, entity, df)
        touched = df.withColumn(df.columns[0], F.lit(None).cast(df.schema[0].dataType)).where("part like '%1' or part like '%2'")
        replace(self, at, entity, touched)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, "replace_parts", stop)
        with pytest.raises(RuntimeError):
            run_load(spark, CUSTOMER, load.stage, root, upto=batches[len(batches) // 2])
    wh = run_load(spark, CUSTOMER, load.stage, root)
    assert _same(wh.read_changes("customer"), load.changes, set())
    assert _same(wh.read("clean", "customer"), load.clean, set())
    assert _same(wh.read("dim", "customer"), load.dimension, set())


def _files(root, layer):
    folder = Path(root.replace("file:", "", 1)) / layer
    return {str(p): p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_a_run_replaces_only_the_parts_of_its_keys(spark):
    def people(day, keys):
        return [(f"2024-01-{day:02d} 02:00:00", f"{day}.csv", [{"customerid": str(k), "name": f"{k} on {day}"} for k in keys])]

    root, first = work_dir(spark, "test-parts"), people(1, range(2000))
    wh = run_load(spark, CUSTOMER, stage_frame(spark, CUSTOMER, first), root, wh=Warehouse(spark, root, 128))
    assert wh.read("clean", "customer").count() == 2000
    for day, keys in ((2, [7]), (3, [7, 5000])):
        before = {layer: _files(root, layer) for layer in ("clean", "dim")}
        first += people(day, keys)
        run_load(spark, CUSTOMER, stage_frame(spark, CUSTOMER, first), root, wh=Warehouse(spark, root, 128))
        for layer, old in before.items():
            now = _files(root, layer)
            replaced = {f for f in old if now.get(f) != old[f]}
            assert len(old) >= 100 and 1 <= len(replaced) <= len(keys)
            assert not any("part=b" in f for f in replaced)  # no closed version is ever rewritten
    expected = EntityLoad(spark, CUSTOMER, stage_frame(spark, CUSTOMER, first))
    wh = Warehouse(spark, root)
    assert _same(wh.read("dim", "customer"), expected.dimension, set()) and _same(wh.read("clean", "customer"), expected.clean, set())


def test_a_late_row_recomputes_its_own_keys(spark, tmp_path, monkeypatch):
    """The second file brings rows of a passed batch, one of which rejects another passed batch."""
    def day(d, *rows):
        return (f"2024-01-0{d} 02:00:00", f"{d}.csv", [{"customerid": k, "name": n} for k, n in rows])

    files = [[day(1, ("1", "Ann"), ("2", "Bo")), day(2, ("1", "Anna"), ("3", "Cy")), day(3, ("2", "Bob"))],
             [day(1, ("4", "Di")), day(2, ("5", None)), day(4, ("1", "Anne"))]]
    folder, replayed = str(tmp_path / "late.parquet"), []
    replace = replay.replace_keys
    monkeypatch.setattr(replay, "replace_keys", lambda wh, e, stage, gone, after: (
        replayed.extend(sorted({r[0] for r in gone.collect()})), replace(wh, e, stage, gone, after)))
    root = work_dir(spark, "test-late")
    for file in files:
        stage_frame(spark, CUSTOMER, file).coalesce(1).write.mode("append").parquet(folder)
        wh = stream_load(spark, CUSTOMER, str(tmp_path), "late.parquet", root)
    expected = EntityLoad(spark, CUSTOMER, spark.read.parquet(folder))
    assert replayed == ["1", "3", "4", "5"]
    assert _same(wh.read("dim", "customer"), expected.dimension, {"customer_hk"})
    assert _same(wh.read_changes("customer"), expected.changes, {"customer_sk"})
    keys = [r.customer_hk for r in wh.read("dim", "customer").collect()]
    assert len(set(keys)) == len(keys)


def test_staged_rows_are_dealt_once_for_all_layers(spark, small, tmp_path):
    """A load shuffles the staged text, and nothing after it: the fold, the versions and the check of the feed use that distribution."""
    load = EntityLoad.read(spark, small, CUSTOMER)
    for layer in (load.clean, load.changes, load.dimension):
        plan = layer._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
    wh = run_load(spark, CUSTOMER, load.stage, str(tmp_path))
    feed = wh.spark.read.parquet(wh.folder("changes", "customer"))
    assert feed.where("_latest").count() == load.clean.count()
    assert feed.where("_place is not null").count() == load.dimension.count()
    assert _same(wh.read("clean", "customer"), load.clean, set())
    assert _same(wh.read("dim", "customer"), load.dimension, set())
