"""Source mixes against a plain loop, on small rows with a NULL source, NULL and empty texts and repeated rows."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dimflow.llm import mixing

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, source string, text string, size string, pass int"


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(5)
    out = []
    for i in range(300):
        source = ("a", "b", "b", "b", "é", "z", None)[i % 7]
        n = pick.choice([0, 1, 7, 40, 400]) if source != "a" else 3
        out.append((i, source, " ".join(f"w{i}_{k}" for k in range(n)) + pick.choice(["", " ", "\n\t"]), "x", 9))
    return [*out, (900, "b", None, "x", 9), (901, "only-empty", "", "x", 9), out[3], out[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def expected_targets(sizes: dict, passes: int) -> dict:
    """Share all words by weight; what full sources leave over is shared again."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
    while left > 1e-9 and open_:
        share, left = left / sum(weight[s] for s in open_), 0.0
        for s in sorted(open_, key=str):
            target[s] += share * weight[s]
            if target[s] > passes * sizes[s]:
                left += target[s] - passes * sizes[s]
                target[s] = float(passes * sizes[s])
        open_ = {s for s in open_ if target[s] < passes * sizes[s]}
    return target


@pytest.mark.parametrize("range_rows", [50_000, 10])
def test_every_source_gives_its_share(docs, rows, monkeypatch, range_rows):
    monkeypatch.setattr(mixing, "RANGE_ROWS", range_rows)
    weights = mixing.cycled_weights(docs.select("source"), (5, 2, 1))
    got = mixing.mixed_sizes(docs, weights).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, source, text, *_ in rows:
        sizes[source] += len(WORDS.findall(text or ""))
    for r in got:
        taken[r.source] += r.taken
        assert r.source_size == sizes[r.source] and 0 <= r.taken <= 3 * r["size"]
    assert len(got) == len(rows)
    for source, target in expected_targets(sizes, 3).items():
        assert next(r.target for r in got if r.source == source) == pytest.approx(target)
        assert abs(taken[source] - target) <= 3  # repeated rows at the cut share it evenly
    assert sorted(map(str, got)) == sorted(map(str, mixing.mixed_sizes(docs.repartition(7), weights).collect()))


def test_the_mix_holds_the_words_taken(docs):
    weights = mixing.cycled_weights(docs.select("source"), (5, 2, 1))
    taken, seen = defaultdict(int), defaultdict(int)
    for r in mixing.mixed_sizes(docs, weights).collect():
        taken[r.doc_id] += r.taken
    whole = {r.doc_id: r.text for r in docs.collect()}
    mix = mixing.mixed_texts(docs, weights)
    assert mix.columns == docs.columns
    for r in mix.collect():
        seen[r.doc_id] += len(WORDS.findall(r.text))
        assert whole[r.doc_id].startswith(r.text) and r["size"] == "x"
    assert seen == {i: n for i, n in taken.items() if n}


def test_sources_without_weight_and_empty_tables(spark, docs):
    weights = spark.createDataFrame([("b", 1.0), ("z", 0.0)], "source string, weight double")
    got = mixing.mixed_sizes(docs, weights)
    assert {r.source for r in got.where("taken > 0").collect()} == {"b"}
    assert mixing.mixed_sizes(docs.limit(0), weights).count() == 0
    assert mixing.mixed_texts(docs.limit(0), mixing.cycled_weights(docs.limit(0).select("source"), (1,))).count() == 0
    assert mixing.mixed_sizes(docs.where(F.col("text") == ""), weights).agg(F.sum("taken")).first()[0] == 0
