"""Landed CSV files: listing, checksums, in-place preview and rows with audit
columns. :mod:`dimflow.sources.stage_table` copies them into a stage table.

Dialect: comma separated, one header line, optional double quotes with
inner quotes doubled, ``\\N`` for NULL, ``""`` for empty text, gzip by file
extension. Fields bind by position to the declared stage columns; a line
with too few or too many fields fails the whole load.

Audit columns: ``_stg_file_name`` is the path relative to the landing root
(spaces and ``+`` intact), ``_stg_file_load_ts`` the file's modification
time, ``_stg_file_md5`` the MD5 of the file's bytes, ``_copy_data_ts`` the
one time of the load run. File identity comes from the ``binaryFile``
source, joined to the CSV rows on ``_metadata.file_path`` (the same
encoding on both sides). A ``binaryFile`` row holds a whole file, so larger
files are read in blocks for their checksum.

A quoted field may hold line breaks, so one task reads a whole file. Large files
without such fields (see :func:`with_broken_lines`) can be split among tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "multiLine": "true",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
    "recursiveFileLookup": "true",
}


#: Files above this size are read in blocks for their checksum.
WHOLE_FILE_BYTES, BLOCK_BYTES = 256 << 20, 8 << 20

#: Plain files above this size are split among tasks where their records are single lines.
SPLIT_BYTES = 32 << 20

#: A line whose quotes all belong to fields that begin and end in it.
WHOLE_FIELDS = r'^(?:[^"]*+(?<![^,])"[^"]*+(?:""[^"]*+)*+"(?![^,]))*+[^"]*+\z'

#: Lines with more quotes are not matched, since Java's patterns recurse for each of them.
MOST_QUOTES = 500


def with_broken_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``_file_path`` of those files in which some line may not be a record of its own."""
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    whole = (F.when(line.contains("\r") | ~line.rlike(r"[^\x00-\x20]") | (quotes > MOST_QUOTES), False)
             .when(quotes == 0, True).otherwise(line.rlike(WHOLE_FIELDS)))
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(paths)
    return lines.where(~whole).select(F.col("_metadata.file_path").alias("_file_path")).distinct()


def read_csv(spark: SparkSession, path: str | list[str], columns: list[str], prefix: str | None = None, by_line: bool = False) -> DataFrame:
    """All-text rows of the CSV files under ``path`` (a file, a folder or a list of files),
    field ``n`` named after ``columns[n]``.

    ``prefix`` keeps only files whose path relative to ``path`` starts with
    it, byte for byte: a folder when it ends in ``/``, one file when it is a
    full name, otherwise every name beginning with it.

    ``by_line`` splits files among tasks; every line must be a record of its own.
    """
    schema = StructType([StructField(c, StringType()) for c in columns])
    rows = spark.read.schema(schema).options(**CSV_OPTIONS | {"multiLine": str(not by_line).lower()}).csv(path)
    if prefix is None:
        return rows
    return rows.filter(_relative(F.col("_metadata.file_path"), path, decode=True).startswith(prefix))


def _relative(path_col, root: str, decode: bool = False):
    """Path below ``root``. ``decode`` undoes the percent-encoding of
    ``_metadata.file_path`` (only ``%xx`` sequences; a ``+`` stays a plus)."""
    base = root.rstrip("/")
    base = re.sub(r"^file:(//)?", "", base)
    rel = F.regexp_extract(path_col, re.escape(base) + r"/(.*)$", 1)
    if decode:
        rel = F.url_decode(F.regexp_replace(rel, r"\+", "%2B"))
    return rel


@F.pandas_udf(StringType())
def md5_in_blocks(paths: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """MD5 of the files at some URIs, in constant memory."""
    def md5(uri: str) -> str:
        system, path = fs.FileSystem.from_uri(quote(re.sub("^file:/+", "file:///", uri), safe=":/@"))
        digest = hashlib.md5()
        with system.open_input_stream(path) as stream:
            while block := stream.read(BLOCK_BYTES):
                digest.update(block)
        return digest.hexdigest()

    for batch in paths:
        yield batch.map(md5)


def list_files(spark: SparkSession, root: str, checksum: bool = False, paths: list[str] | None = None) -> DataFrame:
    """One row per file under ``root`` (or only those of ``paths``): path,
    relative name, size, modification time and (when ``checksum``) the MD5 of
    its bytes. Without ``checksum`` no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths or root)
    cols = [F.col("_metadata.file_path").alias("_file_path"), F.col("path"), _relative(F.col("path"), root).alias("file_name"),
            F.col("length"), F.col("modificationTime").cast("timestamp_ntz").alias("modified")]
    if not checksum:
        return files.select(*cols)
    small = files.where(F.col("length") <= WHOLE_FILE_BYTES).select(*cols, F.md5(F.col("content")).alias("md5"))
    large = files.where(F.col("length") > WHOLE_FILE_BYTES).select(*cols, md5_in_blocks("path").alias("md5"))
    return small.unionByName(large)


def with_audit(rows: DataFrame, files: DataFrame, batch_ts) -> DataFrame:
    """Add the four audit columns to CSV rows read from ``files`` (as :func:`list_files` describes them)."""
    files = files.select("_file_path", "file_name", "modified", "md5")
    joined = rows.select("*", F.col("_metadata.file_path").alias("_file_path")).join(files, "_file_path")
    return joined.select(*rows.columns,
                         F.col("file_name").alias("_stg_file_name"),
                         F.col("modified").alias("_stg_file_load_ts"),
                         F.col("md5").alias("_stg_file_md5"),
                         F.lit(batch_ts).cast("timestamp_ntz").alias("_copy_data_ts"))


def preview_file(spark: SparkSession, path: str, columns: list[str], n: int = 10) -> DataFrame:
    """Up to ``n`` data lines of one landed file, read in place by position."""
    return read_csv(spark, path, columns).limit(n)
