"""Persistent layers of the warehouse on plain Parquet, with per-layer
progress.

Layout under a root folder (any Hadoop-compatible path)::

    clean/<entity>/e=<epoch>/part=s<n>/       clean rows, by slices of their key
    dim/<entity>/e=<epoch>/part=s<n>/         current versions, by slices of their key
    dim/<entity>/e=<epoch>/part=b<batch>/     versions that the run up to <batch> closed
    changes/<entity>/e=<epoch>/b=<batch>/     change rows of the run up to <batch>
    rejected/<entity>/e=<epoch>/b=<batch>/    batches the load rejected
    progress/<entity>/<layer>-<epoch>-<batch>/  one-row commit marker

Markers of the stage layer name the last stage batch a load saw. Data folders
of that layer hold the stage table after a correction (``stage/<entity>/...``).

A run replaces only the parts its rows belong to (Spark's dynamic partition
overwrite), and never a closed version. A layer's progress advances after its
data is written, with a small marker that Spark writes (so it exists only if its
job committed). The change rows are committed first: should a run stop while it
replaces parts, they hold all it takes to build these parts again. ``reset``
starts a new epoch, which empties every layer for readers without deleting anything.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.operators.keys import BASE, SLICE, SLICES
from dimflow.operators.scd2 import OUTCOMES
from dimflow.session import local_rows

PART = "part"

#: Every correction writes whole layers, so they are packed more tightly than by default.
CODEC = "zstd"

MARKER = "layer string, epoch int, b timestamp_ntz, rows bigint, parts array<string>"


class Marker(NamedTuple):
    """``rows``: stage rows up to the batch; ``parts``: those a run's change rows belong to."""

    layer: str
    epoch: int
    b: datetime | None
    rows: int | None
    parts: list[str] | None


def token(b) -> str:
    """Folder-safe text of a batch timestamp."""
    if isinstance(b, str):
        b = datetime.fromisoformat(b)
    return b.strftime("%Y%m%dT%H%M%S%f")


class Warehouse:
    """``parts`` is the number of slices that the clean tables and the current versions are stored in, up to 65,536.

    It must stay the same for the life of a warehouse. A changed row costs
    the rewriting of its part, so choose it to give parts of about a gigabyte.
    """

    def __init__(self, spark: SparkSession, root: str, parts: int = 32):
        self.spark = spark
        self.root = root.rstrip("/")
        self.parts = parts
        self._cache: dict[str, list[Marker]] = {}

    # Progress.
    def _markers(self, entity: str) -> list[Marker]:
        """All commit markers of ``entity``, read once (one small job; there is one marker per committed write)."""
        if entity not in self._cache:
            try:
                df = self.spark.read.option("recursiveFileLookup", "true").schema(MARKER).parquet(f"{self.root}/progress/{entity}")
                self._cache[entity] = [Marker(*r) for r in df.collect()]
            except AnalysisException:
                self._cache[entity] = []
        return self._cache[entity]

    def _commit(self, entity: str, *marker) -> None:
        m = Marker(*marker)
        known = self._markers(entity)
        name = f"{m.layer}-{m.epoch}-{token(m.b) if m.b is not None else 'start'}"
        local_rows(self.spark, [m], MARKER).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/progress/{entity}/{name}")
        known.append(m)

    def epoch(self, entity: str) -> int:
        return max((m.epoch for m in self._markers(entity)), default=0)

    def committed(self, entity: str, layer: str) -> list[Marker]:
        """The markers of ``layer`` in the current epoch, by batch."""
        e = self.epoch(entity)
        return sorted((m for m in self._markers(entity) if m.layer == layer and m.epoch == e and m.b is not None), key=lambda m: m.b)

    def position(self, entity: str, layer: str):
        """Last committed batch of ``layer`` in the current epoch (None: empty)."""
        done = self.committed(entity, layer)
        return done[-1].b if done else None

    def reset(self, entity: str) -> None:
        """Empty every layer of ``entity`` for readers by starting a new epoch."""
        self._commit(entity, "reset", self.epoch(entity) + 1, None, None, None)

    def commit(self, layer: str, entity: str, b, rows: int | None = None, parts: Sequence[str] | None = None) -> None:
        self._commit(entity, layer, self.epoch(entity), b, rows, list(parts) if parts is not None else None)

    # Data.
    def folder(self, layer: str, entity: str) -> str:
        return f"{self.root}/{layer}/{entity}/e={self.epoch(entity)}"

    def write(self, layer: str, entity: str, b, df: DataFrame) -> DataFrame:
        """Write ``df`` as the ``layer`` data of the run up to ``b`` and return it read back."""
        p = f"{self.folder(layer, entity)}/b={token(b)}"
        df.write.mode("overwrite").option("compression", CODEC).parquet(p)
        return self.spark.read.parquet(p)

    def part(self, key_slice: Column) -> Column:
        """The part that holds a slice of keys."""
        return F.format_string("s%05d", F.floor(key_slice * self.parts / SLICES)).alias(PART)

    def replace_parts(self, layer: str, entity: str, df: DataFrame) -> None:
        """Replace the parts of ``layer`` that ``df`` has rows of; all others stay untouched."""
        self.fill_parts(layer, entity, df.hint("rebalance", F.col(PART)))

    def fill_parts(self, layer: str, entity: str, df: DataFrame) -> None:
        """The same without a shuffle that gathers the rows of a part; every task adds a file to each part."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", CODEC)
           .partitionBy(PART).parquet(self.folder(layer, entity)))

    def read(self, layer: str, entity: str, parts: Sequence[str] | None = None) -> DataFrame | None:
        """A committed clean table or dimension, or only some ``parts`` of it (None: empty).

        The stage table after a correction is read whole.
        """
        b = self.position(entity, layer)
        if b is None:
            return None
        try:
            if layer == "stage":
                return self.spark.read.parquet(f"{self.folder(layer, entity)}/b={token(b)}")
            df = self.spark.read.parquet(self.folder(layer, entity))
        except AnalysisException:  # no row was ever written
            return None
        return (df if parts is None else df.where(F.col(PART).isin(list(parts)))).drop(PART)

    def read_changes(self, entity: str, after=None, upto=None, numbered: bool = False, noted: bool = False) -> DataFrame | None:
        """Change rows of the committed runs with batch in (after, upto].

        ``numbered``: with each row's key slice and the base of its batch.
        ``noted``: also with their outcomes, where a first run noted them and no other run followed.
        """
        bs = [m.b for m in self.committed(entity, "changes") if (after is None or m.b > after) and (upto is None or m.b <= upto)]
        if not bs:
            return None
        feed = self.spark.read.parquet(*[f"{self.folder('changes', entity)}/b={token(b)}" for b in bs])
        return feed.drop(*(() if noted and len(bs) == 1 else OUTCOMES), *(() if numbered else (SLICE, BASE)))
