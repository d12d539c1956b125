"""Column tags, masking policies and lineage reachability.

Tags live in each column's ``StructField.metadata`` under ``"tag"``. They
survive Parquet writes and renames but not a ``cast``, so every layer
re-attaches them after its last projection. Masking replaces the values of
tagged columns by a constant in a single ``select``, so a masked view of a
table costs no more than reading it.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.session import ensure_checkpoint_dir

TAG_KEY = "tag"
TAG_VALUES = ("PII", "PRICE", "SENSITIVE", "EMAIL")

# Masking policies: tag -> text that replaces every value of a tagged column.
MASKS = {"PII": "**PII**", "EMAIL": "**EMAIL**", "SENSITIVE": "**PHONE**"}


def tag(df: DataFrame, tags: dict[str, str]) -> DataFrame:
    """Attach ``tags`` ({column: tag}) to columns of ``df`` that exist."""
    for col, value in tags.items():
        if value not in TAG_VALUES:
            raise ValueError(f"unknown tag {value!r}; allowed: {TAG_VALUES}")
        if col in df.columns:
            df = df.withMetadata(col, {TAG_KEY: value})
    return df


def tags_of(df: DataFrame) -> dict[str, str]:
    """{column: tag} of the tagged columns of ``df``."""
    return {f.name: f.metadata[TAG_KEY] for f in df.schema.fields if TAG_KEY in (f.metadata or {})}


def mask(df: DataFrame, masks: dict[str, str] | None = None) -> DataFrame:
    """Replace every value (NULL included) of each tagged column whose tag has
    a policy by the policy's text; other columns are unchanged."""
    masks = MASKS if masks is None else masks
    tags = tags_of(df)
    cols = []
    for name in df.columns:
        t = tags.get(name)
        cols.append(F.lit(masks[t]).alias(name) if t in masks else F.col(name))
    return df.select(*cols)


def reachable(spark: SparkSession, edges: DataFrame, starts: DataFrame, node_cols: list[str]) -> DataFrame:
    """Breadth-first reachability over a directed edge table.

    ``edges`` has ``src_<c>`` and ``dst_<c>`` for each node column ``c``;
    ``starts`` has ``start`` and the node columns. Returns (start, node
    columns, depth) for every node reachable from each start, the start
    itself excluded, with depth = fewest edges. Each level is one join of
    the frontier with the edges; the frontier is checkpointed to the
    cluster's checkpoint folder so the plan does not grow with depth.
    """
    ensure_checkpoint_dir(spark)
    src = [F.col(f"src_{c}").alias(c) for c in node_cols]
    e = edges.select(*src, *[F.col(f"dst_{c}") for c in node_cols]).dropna(subset=node_cols).distinct()
    seen = starts.select("start", *node_cols).withColumn("depth", F.lit(0)).checkpoint()
    frontier = seen
    for depth in count(1):
        step = (frontier.join(e, node_cols)
                        .select("start", *[F.col(f"dst_{c}").alias(c) for c in node_cols])
                        .distinct()
                        .join(seen, ["start", *node_cols], "left_anti")
                        .withColumn("depth", F.lit(depth))
                        .checkpoint())
        if step.isEmpty():
            break
        seen = seen.unionByName(step).checkpoint()
        frontier = step
    return seen.filter(F.col("depth") > 0)
