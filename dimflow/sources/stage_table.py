"""An all-text stage table that landed CSV files are copied into, run by run.

Every run writes its rows to a folder of its own and then, as one small file,
the ledger of the files it read. Readers only open folders that the ledger
names, so the rows of a run appear all at once, and those of a run that died
never do; it can simply be started again. The ledger also tells which files are
known, by name, size and modification time, so a run opens new files only.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators.governance import tag
from dimflow.sources import csv_files
from dimflow.sources.csv_files import list_files, read_csv, with_audit, with_broken_lines

LEDGER = "file_name string, length bigint, modified timestamp_ntz, md5 string, batch_ts timestamp_ntz, folder string"


class StageTable:
    """The stage table under ``path``; its columns carry ``tags``."""

    def __init__(self, spark: SparkSession, path: str, columns: Sequence[str], tags: Mapping[str, str] | None = None):
        self.spark, self.path, self.columns, self.tags = spark, path.rstrip("/"), list(columns), dict(tags or {})

    def ledger(self) -> DataFrame:
        """Every file that a finished run has seen: its identity, the run's time, and the folder
        that holds its rows (NULL where another run had loaded the same content under the same name)."""
        reader = self.spark.read.schema(LEDGER).option("recursiveFileLookup", "true")
        try:
            return reader.parquet(f"{self.path}/files")
        except AnalysisException:  # no run has finished yet
            return self.spark.sql("SELECT " + ", ".join(f"CAST(NULL AS {c.split()[1]}) AS {c.split()[0]}" for c in LEDGER.split(", "))).limit(0)

    def read(self) -> DataFrame | None:
        """All rows of the finished runs (None: there are none yet)."""
        folders = sorted(r[0] for r in self.ledger().select("folder").dropna().distinct().collect())  # one per run
        return self.spark.read.parquet(*[f"{self.path}/rows/{f}" for f in folders]) if folders else None

    def load(self, landing: str, batch_ts, only_new: bool = True) -> bool:
        """Copy the landed files as the run ``batch_ts``; a malformed line anywhere fails it whole.

        ``only_new`` skips files whose name and content an earlier run loaded. A file with
        known name, size and modification time is taken for unchanged. Returns whether the run added rows.
        """
        ledger, listed = self.ledger(), list_files(self.spark, landing)
        if only_new:
            listed = listed.join(ledger, ["file_name", "length", "modified"], "left_anti")
        paths = self._paths(listed)
        if not paths:
            return False
        folder = f"{batch_ts:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        known = ledger.select("file_name", "md5", F.lit(only_new).alias("known")).distinct()
        files = (list_files(self.spark, landing, True, list(paths)).join(known, ["file_name", "md5"], "left")
                 .withColumn("folder", F.when(~F.coalesce("known", F.lit(False)), F.lit(folder))).persist())
        new = self._paths(files.where("folder is not null"))
        if new:
            split = self._splittable(files, new)
            groups = [(split, True), ([p for p in new if p not in split], False)]
            rows = reduce(DataFrame.unionByName, [with_audit(read_csv(self.spark, paths, self.columns, by_line=by_line), files, batch_ts)
                                                  for paths, by_line in groups if paths])
            tag(rows, self.tags).write.parquet(f"{self.path}/rows/{folder}")
        self._finish(folder, files.select("file_name", "length", "modified", "md5", F.lit(batch_ts).cast("timestamp_ntz").alias("batch_ts"), "folder"))
        files.unpersist()
        return bool(new)

    def _finish(self, folder: str, entries: DataFrame) -> None:
        """Make the run visible: its ledger entries are one file, which is there or isn't."""
        entries.coalesce(1).write.parquet(f"{self.path}/files/{folder}")

    def _splittable(self, files: DataFrame, new: Mapping[str, int]) -> list[str]:
        """Those of the ``new`` files that are large and that several tasks can read."""
        large = [p for p, size in new.items() if size > csv_files.SPLIT_BYTES and not p.endswith(".gz")]
        broken = self._paths(files.join(with_broken_lines(self.spark, large), "_file_path", "left_semi")) if large else {}
        return [p for p in large if p not in broken]

    @staticmethod
    def _paths(files: DataFrame) -> dict[str, int]:
        """Paths to read, with sizes; Spark lists the files of a scan on the driver in any case. A path may hold letters that patterns use."""
        return {re.sub(r"([\\*?{}\[\]])", r"\\\1", r.path): r.length for r in files.select("path", "length").collect()}
