"""Load runs over a landing folder. The customers and files are made up for the test."""

from datetime import datetime

from dimflow.entities import CUSTOMER
from dimflow.operators.governance import tags_of
from dimflow.plans.incremental import saved_positions, stage_landed_files
from dimflow.streaming.runner import run_load


def test_runs_load_new_files_only_and_save_positions(spark, tmp_path):
    landing, root = tmp_path / "landing", str(tmp_path / "warehouse")
    landing.mkdir()

    def land(name, *people):
        lines = [",".join([key, person, *["\\N"] * (len(CUSTOMER.stage_columns) - 2)]) for key, person in people]
        (landing / name).write_text("\n".join([",".join(CUSTOMER.stage_columns), *lines]) + "\n")

    def run(day):
        stage = stage_landed_files(spark, CUSTOMER, str(landing), f"{root}/stage/customer", datetime(2024, 1, day))
        return (stage, None) if stage is None else (stage, run_load(spark, CUSTOMER, stage, root))

    land("day 1+[a].csv", ("1", "Ann"), ("2", "Bo"))
    stage, _ = run(1)
    assert stage.count() == 2 and tags_of(stage) == CUSTOMER.stage_tags
    assert run(2)[0].count() == 2
    land("copy.csv", ("1", "Ann"), ("2", "Bo"))  # known content under a new name
    land("day 1+[a].csv", ("1", "Anna"))  # new content under a known name
    assert run(3)[0].count() == 5
    land("long.csv", ("3", "x" * 101))  # a name over the limit rejects the batch
    stage, wh = run(4)
    versions = {(r.name, r.eff_start_date.day, r.is_current) for r in wh.read("dim", "customer").collect()}
    assert ("Bo", 1, True) in versions and all(name != "x" * 101 for name, _, _ in versions)
    positions = {r.layer: (r.last_batch_ts.day, r.batches_behind) for r in saved_positions(wh, CUSTOMER, stage).collect()}
    assert positions == {"stage": (4, 0), "clean": (3, 1), "dimension": (3, 1)}
