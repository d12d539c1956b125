"""As-of join of facts to dimension versions, safe against hot keys.

A fact row takes the version of its key whose ``[start, end)`` range holds
the fact's time (NULL end is open). The join is an equi-join on the key
plus a range filter. One key may carry a large share of all facts (for
deliveries, one agent holds about a tenth), which would put that share in
one task. Keys holding at least ``hot_share`` of the facts (so at most
``1 / hot_share`` of them, a proven bound) are found with one aggregate;
their facts are spread over ``salts`` sub-keys by a hash of the fact row and
their few versions are copied to every sub-key. Other keys join unsalted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_SHARE = 0.01
SALTS = 32


def hot_keys(facts: DataFrame, key: str, hot_share: float = HOT_SHARE) -> list:
    """Keys holding at least ``hot_share`` of ``facts``; at most 1/hot_share values."""
    counts = facts.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).collect()[0][0] or 0
    if total == 0:
        return []
    limit = int(1 / hot_share) + 1
    rows = counts.filter(F.col("_n") >= F.lit(hot_share * total)).limit(limit).collect()
    return [r[0] for r in rows if r[0] is not None]


def asof_join(spark: SparkSession, facts: DataFrame, versions: DataFrame, fact_key: str, version_key: str,
              fact_time: str, start: str, end: str, hot: list | None = None, hot_share: float = HOT_SHARE,
              salts: int = SALTS) -> DataFrame:
    """Left join of every fact row to the version valid at its time.

    ``hot`` may name the hot keys up front (found on a cheaper input such as
    the raw stage rows); it only steers the salting, never the result.
    """
    if hot is None:
        hot = hot_keys(facts, fact_key, hot_share)
    is_hot_fact = F.col(fact_key).isin(hot) if hot else F.lit(False)
    is_hot_version = F.col(version_key).isin(hot) if hot else F.lit(False)
    fact_cols = facts.columns
    salted_facts = facts.withColumn(
        "_salt", F.when(is_hot_fact, F.pmod(F.xxhash64(*fact_cols), F.lit(salts))).otherwise(F.lit(0)))
    salted_versions = versions.withColumn(
        "_salt", F.explode(F.when(is_hot_version, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))))
    cond = ((F.col(fact_key) == F.col(version_key)) & (salted_facts["_salt"] == salted_versions["_salt"])
            & (F.col(start) <= F.col(fact_time)) & (F.col(end).isNull() | (F.col(fact_time) < F.col(end))))
    return salted_facts.join(salted_versions, cond, "left").drop("_salt")
