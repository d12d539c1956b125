"""Generic MERGE: ordered clauses judged against the target before the merge."""

import pytest
from pyspark.sql import functions as F

from dimflow.operators.merge import When, merge, s, t


def _rows(df):
    return sorted(tuple(r) for r in df.orderBy("id").collect())


def test_first_matching_clause_wins_and_unmatched_rows_stay(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20), (3, "c", 30)], "id int, v string, n int")
    source = spark.createDataFrame([(1, "x", 11), (2, "y", 99), (4, "z", 40)], "id int, v string, n int")
    matched = [When(s("n") > 50, {"v": s("v"), "n": s("n")}), When(None, {"v": F.concat(t("v"), s("v"))})]
    not_matched = [When(s("n") > 100, {"id": s("id"), "v": F.lit("big"), "n": s("n")}),
                   When(None, {"id": s("id"), "v": s("v"), "n": s("n")})]
    out = merge(target, source, ["id"], matched, not_matched)
    assert _rows(out) == [(1, "ax", 10), (2, "y", 99), (3, "c", 30), (4, "z", 40)]


def test_delete_clause_and_condition_on_target(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    source = spark.createDataFrame([(1, "q"), (2, "r")], "id int, v string")
    out = merge(target, source, ["id"], [When(t("v") == "a", delete=True)], [])
    assert _rows(out) == [(2, "b")]


def test_two_source_rows_for_one_target_fail(spark):
    target = spark.createDataFrame([(1, "a")], "id int, v string")
    source = spark.createDataFrame([(1, "x"), (1, "y")], "id int, v string")
    out = merge(target, source, ["id"], [When(None, {"v": s("v")})], [])
    for some in (out, out.select("v")):
        with pytest.raises(Exception, match="several source rows"):
            some.collect()


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_location_merge_of_last_batch_equals_the_load(spark, request, folder):
    from dimflow.plans.incremental import generic_merge
    from dimflow.plans.loads import location_clean
    tables = request.getfixturevalue(folder)
    merged = generic_merge(spark, tables)
    clean = location_clean(spark, tables).select(*merged.columns)
    assert merged.exceptAll(clean).count() == 0 and clean.exceptAll(merged).count() == 0
