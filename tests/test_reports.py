"""Reports checked against direct computations on the same tables."""

from collections import defaultdict, deque

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dimflow.plans import derived, governance, reports
from dimflow.sources import stage as stage_queries
from helpers import stage_frame


def _bfs(edges, start):
    graph = defaultdict(set)
    for a, b in edges:
        graph[a].add(b)
    depth = {start: 0}
    todo = deque([start])
    while todo:
        n = todo.popleft()
        for m in graph[n]:
            if m not in depth:
                depth[m] = depth[n] + 1
                todo.append(m)
    depth.pop(start)
    return depth


def test_table_lineage_matches_bfs(spark, small):
    t = pq.read_table(f"{small}/lineage_edges.parquet").to_pylist()
    edges = {(r["src_table"], r["dst_table"]) for r in t}
    down = _bfs(edges, "clean.customer")
    up = _bfs({(b, a) for a, b in edges}, "clean.customer")
    got = {(r["direction"], r["table_name"]): r["depth"] for r in governance.table_lineage(spark, small).collect()}
    exp = {("downstream", k): v for k, v in down.items()} | {("upstream", k): v for k, v in up.items()}
    assert got == exp


def test_column_lineage_matches_bfs(spark, small):
    t = pq.read_table(f"{small}/lineage_edges.parquet").to_pylist()
    edges = {((r["src_table"], r["src_column"]), (r["dst_table"], r["dst_column"])) for r in t
             if r["src_column"] is not None and r["dst_column"] is not None}
    got = {(r["start"], r["direction"], r["table_name"], r["column_name"]): r["depth"]
           for r in governance.column_lineage(spark, small).collect()}
    exp = {}
    for k, v in _bfs(edges, ("stage.customer", "mobile")).items():
        exp[("stage.customer.mobile", "downstream", *k)] = v
    for k, v in _bfs({(b, a) for a, b in edges}, ("consumption.customer_dim", "customer_hk")).items():
        exp[("consumption.customer_dim.customer_hk", "upstream", *k)] = v
    assert got == exp


def test_change_feed_replays_and_dimensions_are_sound(spark, small):
    assert reports.change_feed_replay_check(spark, small).filter(F.col("mismatched_keys") != 0).count() == 0
    bad = reports.scd2_integrity_report(spark, small).filter(F.col("dimension") != "literal_location")
    assert bad.count() == 0


def test_replay_check_joins_no_snapshots(spark, small):
    """Snapshots and change rows meet where they lie, without a join that would shuffle both."""
    plan = reports.change_feed_replay_check(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "FullOuter" not in plan


def test_integrity_report_stores_versions_with_clean_rows(spark, small, monkeypatch):
    """One job per dimension computes both, so they share the shuffle of the staged text."""
    written = []
    monkeypatch.setattr(reports, "stored", lambda df, purpose: written.append(df.columns) or df)
    reports.scd2_integrity_report(spark, small)
    assert len(written) == 7 and all({"_t", "_clean_t"} <= set(columns) for columns in written)


def test_merge_counts_law(spark, small):
    rows = reports.merge_change_counts(spark, small).collect()
    assert rows and all(r["change_rows"] == r["inserted"] + 2 * r["updated"] for r in rows)


def test_approx_distinct_within_five_percent(spark, data_root):
    tables = f"{data_root}/sf0.01"
    est = {(r["entity"], r["batch_ts"]): r["approx_keys"]
           for r in stage_queries.approx_distinct_keys_per_batch(spark, tables).collect()}
    from dimflow.entities import ENTITIES
    for e in ENTITIES.values():
        st = spark.read.parquet(f"{tables}/{e.stage_table}.parquet")
        exact = st.groupBy("_copy_data_ts").agg(F.count_distinct(e.first_stage_column).alias("n")).collect()
        for r in exact:
            assert abs(est[(e.name, r["_copy_data_ts"])] - r["n"]) <= 0.05 * r["n"]


def test_distinct_key_estimates_need_a_small_plan_and_count_empty_text(spark, tmp_path):
    from dimflow.entities import ENTITIES
    for e in ENTITIES.values():
        keys = ["", "", "a", "A", "a ", None] if e.name == "menu" else [None]
        rows = [("2024-01-01 00:00:00", "f.csv", [{e.first_stage_column: k} for k in keys])]
        stage_frame(spark, e, rows).write.parquet(f"{tmp_path}/{e.stage_table}.parquet")
    est = stage_queries.approx_distinct_keys_per_batch(spark, str(tmp_path))
    assert {r["entity"]: r["approx_keys"] for r in est.collect()} == {name: 4.0 if name == "menu" else 0.0 for name in ENTITIES}
    plan = est._jdf.queryExecution().sparkPlan()
    nodes, widest = [plan], 0
    while nodes:
        node = nodes.pop()
        widest = max(widest, node.output().size())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    assert widest < 100


def test_heavy_hitters_are_exact(spark, small):
    st = pq.read_table(f"{small}/stage_delivery.parquet").to_pandas()
    total = len(st)
    counts = st["deliveryagentid"].dropna().value_counts()
    exp = {k: v for k, v in counts.items() if v >= 0.01 * total}
    got = {r["delivery_agent_id"]: r["approx_rows"] for r in stage_queries.heavy_hitter_agents(spark, small).collect()}
    assert got == exp


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_asof_join_finds_at_most_one_version(spark, request, folder):
    tables = request.getfixturevalue(folder)
    out = derived.delivery_agent_asof(spark, tables)
    clean = derived._load(spark, tables, derived.DELIVERY).clean
    assert out.count() == clean.count()
    keys = ["delivery_id", "order_id_fk", "delivery_agent_id_fk"]
    assert out.groupBy(*keys).count().filter(F.col("count") > 1).count() == 0


def test_consumer_peek_and_consume(spark, small):
    from dimflow.entities import RESTAURANT
    from dimflow.operators.changes import ChangeConsumer
    from dimflow.session import work_dir
    feed = derived._load(spark, small, RESTAURANT).changes
    consumer = ChangeConsumer(spark, work_dir(spark, "test-consumer"), "restaurant_changes")
    consumer.seek("2024-03-15 00:00:00")
    first = consumer.peek(feed).count()
    assert first == consumer.peek(feed).count()
    assert first == feed.filter(F.col("_batch_ts") > F.lit("2024-03-15 00:00:00").cast("timestamp_ntz")).count()
    with pytest.raises(ZeroDivisionError):  # a consumer that fails after reading gets the same rows again
        consumer.consume(feed, lambda rows: rows.count() / 0)
    assert consumer.peek(feed).count() == first
    seen = []
    assert consumer.consume(feed, lambda rows: seen.append(rows.count())) and seen == [first]
    assert not consumer.consume(feed, seen.append)
    assert consumer.peek(feed).count() == 0


def test_duplicate_keys_match_pandas(spark, small):
    from dimflow.entities import CUSTOMER
    st = pq.read_table(f"{small}/stage_customer.parquet").to_pandas()
    st = st[st["customerid"].notna()]
    fields = CUSTOMER.stage_columns
    exp = {}
    for (b, k), g in st.groupby(["_copy_data_ts", "customerid"]):
        if len(g) > 1:
            exp[(b.to_pydatetime(), k)] = (len(g), len(g[fields].astype(object).where(g[fields].notna(), None)
                                                       .apply(tuple, axis=1).unique()))
    got = {(r["batch_ts"], r["key_value"]): (r["lines"], r["variants"])
           for r in reports.duplicate_business_keys(spark, small).filter(F.col("entity") == "customer").collect()}
    assert got == exp


def test_rejected_rows_add_up_to_rejected_batches(spark, odd):
    per_batch = {(r["entity"], r["batch_ts"]): r["bad_rows"] for r in reports.rejected_batches(spark, odd).collect()}
    rows = reports.rejected_rows(spark, odd).groupBy("entity", "batch_ts").count().collect()
    assert {(r["entity"], r["batch_ts"]): r["count"] for r in rows} == per_batch
