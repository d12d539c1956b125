"""Landed CSV files: dialect, audit columns, all-or-nothing loads and
skipping files already loaded. The file contents are made up for the test."""

import gzip
import hashlib
import os
from datetime import datetime, timezone

import pytest

from dimflow.session import work_dir
from dimflow.sources import csv_files, stage_table
from dimflow.sources.csv_files import list_files, preview_file, read_csv
from dimflow.sources.stage_table import StageTable

COLS = ["id", "name", "note"]
HEADER = "id,name,note\n"


def _write(root, rel, text, gz=False):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode("utf-8")
    if gz:
        data = gzip.compress(data)
    with open(path, "wb") as fh:
        fh.write(data)
    return hashlib.md5(data).hexdigest()


def _load(spark, root, path, run):
    table = StageTable(spark, path, COLS)
    table.load(root, run)
    return table


def test_dialect_and_audit_columns(spark):
    root = work_dir(spark, "test-landing").replace("file:", "", 1)
    md5_a = _write(root, "initial/x/a b+c.csv", HEADER + '1,"Doe, J","say ""hi"""\n2,\\N,""\n3,"multi\nline",plain\n')
    md5_b = _write(root, "delta/x/day-02.csv.gz", HEADER + "4,gz,ok\n", gz=True)
    stage = work_dir(spark, "test-stage")
    run = datetime(2024, 1, 2, 3, 4, 5)
    rows = {r["id"]: r for r in _load(spark, root, f"{stage}/t", run).read().collect()}
    assert rows["1"]["name"] == "Doe, J" and rows["1"]["note"] == 'say "hi"'
    assert rows["2"]["name"] is None and rows["2"]["note"] == ""
    assert rows["3"]["name"] == "multi\nline"
    assert rows["4"]["name"] == "gz"
    assert rows["1"]["_stg_file_name"] == "initial/x/a b+c.csv" and rows["1"]["_stg_file_md5"] == md5_a
    assert rows["4"]["_stg_file_name"] == "delta/x/day-02.csv.gz" and rows["4"]["_stg_file_md5"] == md5_b
    assert all(r["_copy_data_ts"] == run for r in rows.values())
    mtime = datetime.fromtimestamp(os.path.getmtime(os.path.join(root, "initial/x/a b+c.csv")), timezone.utc)
    mtime = mtime.replace(tzinfo=None)
    assert abs((rows["1"]["_stg_file_load_ts"] - mtime).total_seconds()) < 1
    assert preview_file(spark, os.path.join(root, "initial/x/a b+c.csv"), COLS, 2).count() == 2
    assert list_files(spark, root).count() == 2


@pytest.mark.parametrize("bad", ["5,too,many,fields\n", "6,too-few\n"])
def test_malformed_line_loads_nothing(spark, bad):
    root = work_dir(spark, "test-landing").replace("file:", "", 1)
    _write(root, "initial/x/good.csv", HEADER + "1,a,b\n")
    _write(root, "initial/x/bad.csv", HEADER + "2,a,b\n" + bad)
    stage = f"{work_dir(spark, 'test-stage')}/t"
    with pytest.raises(Exception):
        _load(spark, root, stage, datetime(2024, 1, 1))
    assert StageTable(spark, stage, COLS).read() is None


def test_a_run_opens_new_files_only(spark, monkeypatch):
    root = work_dir(spark, "test-landing").replace("file:", "", 1)
    for i in range(20):
        _write(root, f"initial/x/{i}.csv", HEADER + f"{i},a,b\n")
    stage, opened = f"{work_dir(spark, 'test-stage')}/t", []

    def listing(spark, root, checksum=False, paths=None):
        opened.extend(paths or [] if checksum else [])
        return list_files(spark, root, checksum, paths)

    monkeypatch.setattr(stage_table, "list_files", listing)
    assert _load(spark, root, stage, datetime(2024, 1, 1)).read().count() == 20 and len(opened) == 20
    opened.clear()
    assert _load(spark, root, stage, datetime(2024, 1, 2)).read().count() == 20 and not opened
    _write(root, "delta/x/b.csv", HEADER + "20,c,d\n")
    _write(root, "initial/x/3.csv", HEADER + "3,changed,b\n")  # new content under a known name
    os.utime(os.path.join(root, "initial/x/4.csv"), (1, 1))  # known content with another time
    table = _load(spark, root, stage, datetime(2024, 1, 3))
    assert len(opened) == 3
    assert sorted(r.id for r in table.read().where("day(_copy_data_ts) = 3").collect()) == ["20", "3"]
    opened.clear()
    _load(spark, root, stage, datetime(2024, 1, 4))
    assert not opened


def test_a_run_that_dies_shows_nothing_and_can_be_repeated(spark, monkeypatch):
    root = work_dir(spark, "test-landing").replace("file:", "", 1)
    _write(root, "a.csv", HEADER + "1,a,b\n")
    stage = f"{work_dir(spark, 'test-stage')}/t"
    _load(spark, root, stage, datetime(2024, 1, 1))
    _write(root, "b.csv", HEADER + "2,a,b\n2,a,b\n")
    with monkeypatch.context() as patched:
        patched.setattr(StageTable, "_finish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            _load(spark, root, stage, datetime(2024, 1, 2))
    assert [r.id for r in StageTable(spark, stage, COLS).read().collect()] == ["1"]
    assert sorted(r.id for r in _load(spark, root, stage, datetime(2024, 1, 2)).read().collect()) == ["1", "2", "2"]


def test_large_files_are_checksummed_in_blocks(spark, monkeypatch):
    root = work_dir(spark, "test-landing").replace("file:", "", 1)
    digests = {_write(root, f"big {i}+.csv", HEADER + "1,a,b\n" * 5000) for i in range(2)} | {_write(root, "s.csv", HEADER)}
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 1000)
    assert {r.md5 for r in list_files(spark, root, checksum=True).collect()} == digests


def test_prefix_selects_folder_file_or_name_start(spark):
    root = work_dir(spark, "test-landing").replace("file:", "", 1)
    _write(root, "delta/x/day-01 a+b.csv", HEADER + "1,a,b\n")
    _write(root, "delta/x/day-02.csv", HEADER + "2,a,b\n")
    _write(root, "delta/y/day-01.csv", HEADER + "3,a,b\n")

    def ids(prefix):
        return sorted(r["id"] for r in read_csv(spark, root, COLS, prefix).collect())

    assert ids("delta/x/") == ["1", "2"]
    assert ids("delta/x/day-01 a+b.csv") == ["1"]
    assert ids("delta/") == ["1", "2", "3"]
    assert ids("Delta/") == []


@pytest.mark.parametrize("name, note, tasks", [("plain", '"a, ""b"""', 2), ("broken", '"a\nb"', 1), ("stray", 'a"b,"c\nd"', 1), ("return", '"a\rb"', 1)])
def test_large_files_are_split_only_between_records(spark, monkeypatch, name, note, tasks):
    root = work_dir(spark, "test-landing").replace("file:", "", 1)
    columns = COLS + ["more"] if name == "stray" else COLS
    _write(root, f"initial/x/{name} [1].csv", ",".join(columns) + "\n" + "".join(f'{i},"",{note}\n' for i in range(20000)))
    path = f"{work_dir(spark, 'test-stage')}/t"
    monkeypatch.setattr(csv_files, "SPLIT_BYTES", 1000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        table = StageTable(spark, path, columns)
        table.load(root, datetime(2024, 1, 1))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    rows = table.read()
    assert rows.select("id").distinct().count() == rows.count() == 20000
    note = {"plain": 'a, "b"', "broken": "a\nb", "stray": 'a"b', "return": "a\rb"}[name]
    assert [tuple(r) for r in rows.select("name", "note").distinct().collect()] == [("", note)]
    written = rows.select("_metadata.file_path").distinct().count()
    assert written >= tasks if tasks > 1 else written == 1
