"""Hard negatives against a full sort of all products."""

import numpy as np
import pytest

from dimflow.llm import negatives

SCHEMA = "id bigint, label int, v array<bigint>, anchor boolean, leaf string"


def expected(rows):
    rows = [r for r in rows if None not in r[:3]]
    ids, labels = (np.array([r[c] for r in rows]) for c in (0, 1))
    v, out = np.array([r[2] for r in rows]), []
    for a in (i for i, r in enumerate(rows) if r[3]):
        scores = v @ v[a]
        order = np.lexsort((ids, -scores))
        for p in [x for x in order if labels[x] == labels[a] and ids[x] != ids[a]][:5]:
            fit = [x for x in order if labels[x] != labels[a] and 30 * scores[p] <= 100 * scores[x] <= 90 * scores[p]][:10]
            out += [(ids[a], ids[p], k, ids[x], scores[p], scores[x]) for k, x in enumerate(fit, 1)]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.mark.parametrize("leaf_rows", [2048, 20])
@pytest.mark.parametrize("clusters", [1, 12])
def test_negatives_equal_a_full_sort(spark, monkeypatch, leaf_rows, clusters):
    monkeypatch.setattr(negatives, "LEAF_ROWS", leaf_rows)
    monkeypatch.setattr(negatives, "BLOCK", 16)
    draw = np.random.default_rng(clusters)
    centres = draw.normal(0, 200, (clusters, 6))
    v = (centres[draw.integers(0, clusters, 400)] + draw.normal(0, 30, (400, 6))).astype(int)
    v[50:120] = v[50]  # a large group of copies, all tied
    v[130] = 0
    rows = [(i, int(draw.integers(0, 3)), [int(x) for x in v[i]], i % 13 == 0, "x") for i in range(400)]
    rows += [(900, None, [1] * 6, True, "x"), (901, 1, None, True, "x"), (902, 77, [5] * 6, True, "x")]
    got = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA))
    assert sorted(tuple(r) for r in got.collect()) == expected(rows)


def test_subtrees_outside_the_ring_are_left_out(spark, monkeypatch):
    monkeypatch.setattr(negatives, "LEAF_ROWS", 20)
    draw = np.random.default_rng(1)
    v = (np.repeat(np.eye(10) * 5000, 40, axis=0) + draw.normal(0, 10, (400, 10))).astype(int)
    rows = spark.createDataFrame([(i, 1, [int(x) for x in v[i]], False, "x") for i in range(400)], SCHEMA.replace("label int", "label bigint"))
    index = negatives.Index(rows)
    leaves = index.blocks.select("leaf").distinct().count()
    near = 2 * index.longest - 2 * 0.9 * index.longest
    asked = np.append(v[0].astype(float), 0.0)[None]
    met = negatives.leaves_in_rings(index.tree, asked, np.zeros(1), np.sqrt([near]), 1e-3)
    assert leaves >= 10 and len(met) <= leaves / 4


def test_no_anchors_and_no_rows(spark):
    rows = spark.createDataFrame([(1, 1, [1, 2], False, "x"), (2, 2, [1, 2], None, "x")], SCHEMA)
    assert negatives.hard_negatives(rows).count() == 0
    assert negatives.hard_negatives(rows.limit(0)).count() == 0
