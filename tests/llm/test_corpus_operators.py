"""Corpus operators against brute-force versions and exact round trips, on
small rows with NULLs, empty and long texts, ties, repeated rows and extra columns."""

import json
import random
import re
import time
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dimflow.llm import decontamination, licenses, packing, passages, quality, secrets, sharding, simhash, topk, toxicity

SCHEMA = "doc_id bigint, text string, fp string, id string"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice("abcdefghijk") + pick.choice(["lo", "ra", "ti", "mun", "Set"]) + str(pick.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 400).split(" ")
    near = [" ".join(base[:i * 9] + ["changed"] + base[i * 9 + 1:]) for i in range(1, 12)]
    return [None, "", "  \n", "Short text", "Short text", prose(2, 6000), " ".join(base), *near, *(prose(i, 80) for i in range(10, 20)),
            "end <|endoftext|> of  <|endoftext|><|endoftext|>\n one<|endoftext|>"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The other columns' names clash with those the operators use inside."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_equal_all_pairs(docs, none, texts):
    prints = [simhash.fingerprint(t, 4) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (p, root[i]) for i, p in enumerate(prints)}
    assert root[1] == 0 and root[4] == 3
    assert simhash.near_duplicates(none).count() == 0


def test_covering_masks_keep_every_close_pair_together():
    masks = simhash.covering_masks(2)
    for flips in combinations(range(64), 2):
        assert any(not any(m >> i & 1 for i in flips) for m in masks)


def test_large_buckets_are_linked_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    prints = [(1 << i) for i in range(40)]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp bigint"), 2).collect()
    reached = {prints[0]}
    for _ in prints:
        reached |= {x for a, b in links if a in reached or b in reached for x in (a, b)}
    assert reached == set(prints)


def test_top_products_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(0, 1, (300, 8)) * draw.integers(1, 9, (300, 1)) * 20).astype(int)
    vectors[10:20] = vectors[10]  # ties
    rows = [(i, [int(x) for x in v]) for i, v in enumerate(vectors)] + [(900, None)]
    table = spark.createDataFrame(rows, "id bigint, v array<bigint>")
    for size in (4096, 40):
        with pytest.MonkeyPatch.context() as patched:
            patched.setattr(topk, "BUCKET", size)
            got = topk.top_products(table, table.where("id % 7 = 3"), 5).orderBy("query_id", "rank").collect()
        want = []
        for q in range(3, 300, 7):
            scores = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:5]
            want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)]
        assert [tuple(r) for r in got] == want
    assert topk.top_products(table.limit(0), table.limit(0), 5).count() == 0


def test_embeddings_with_missing_or_infinite_components_take_no_part(spark):
    rows = [([0.5, -0.001],), ([float("nan"), 1.0],), ([None, 1.0],), ([float("inf"), 1.0],), (None,)]
    got = spark.createDataFrame(rows, "e array<float>").select(topk.scaled(F.col("e"), 256.0).alias("v")).collect()
    assert [r.v for r in got] == [[128, -1], None, None, None, None]


def test_benchmark_hits_equal_a_scan_of_all_windows(spark, docs, none, texts):
    items = [(7, " ".join(texts[5].split(" ")[100:130])), (8, "SHORT Text"), (8, "SHORT Text"), (9, None), (10, "..."), (None, texts[12])]
    bench = spark.createDataFrame(items, "item_id int, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(len(w) - 9, 1) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(item)
    want = {}
    for i, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for window, owners in windows.items():
            for at in range(len(w) - len(window) + 1):
                if tuple(w[at:at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found |= owners
        want[i] = (len(w), len(hit), sorted(str(x) for x in found if x is not None))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.benchmark_hits(docs, bench).collect()}
    assert got == want and want[3][1] == 2
    assert decontamination.benchmark_hits(none, bench).count() == 0
    assert decontamination.benchmark_hits(docs, bench.limit(0)).where("n_hit > 0").count() == 0


def test_packing_is_an_exact_round_trip(docs, none, texts):
    from tokenizers import Tokenizer
    vocabulary = packing.byte_bpe_vocabulary()
    reference = Tokenizer.from_file(vocabulary)
    rows = packing.pack_documents(docs, vocabulary).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(p.tokens for p in pieces), "<u4").tolist()
        assert ids == [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(p.tokens_crc32 == zlib.crc32(p.tokens) and p.doc_tokens == len(ids) for p in pieces)
    by_sequence = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 1024
    assert packing.pack_documents(none, vocabulary).count() == 0


@pytest.mark.parametrize("text", ["a  b", " a", "a ", "a\n b", "it's  1234 €5 x  y", "x\t\ty \n",
                                  "end <|endoftext|> of", "a  <|endoftext|>  b<|endoftext|>c <|endoftext", "<|endoftext|>"])
def test_tokens_of_odd_white_space(text):
    from tokenizers import Tokenizer

    from dimflow.llm.tokens import encoder
    vocabulary = packing.byte_bpe_vocabulary()
    assert np.frombuffer(encoder(vocabulary).encode(text), "<u4").tolist() == Tokenizer.from_file(vocabulary).encode(text).ids


def test_shards_are_numbered_without_gaps_and_grow_by_moving_rows_in_only(spark, none, monkeypatch):
    monkeypatch.setattr(sharding, "GROUP_ROWS", 100)
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), sharding.tree_shard(F.col("id"), sharding.even_tree(9)).alias("grown"))
    got = sharding.assign_shards(rows, sharding.even_tree(8)).collect()
    for s in range(8):
        slots = sorted(r.slot for r in got if r.shard == s)
        assert slots == list(range(len(slots))) and 250 < len(slots) < 500
    assert all(r.grown in (r.shard, 8) for r in got) and any(r.grown == 8 for r in got)
    assert sharding.assign_shards(none, sharding.even_tree(8)).count() == 0


def test_secret_spans():
    # Made-up credentials.
    key = "q8Zr2LmX0vT5bNw7KdYs3HfGu9Ej1PcA"
    text = f'é API_key: "{key}" token=short AKIA{"Q" * 16} {"0a" * 10} my credentials {key[::-1]} here and {key} there'
    found = secrets.find_spans(text)
    assert [(kind, text[a:b]) for kind, a, b, _ in found] == [
        ("assign", f'API_key: "{key}'), ("access", "AKIA" + "Q" * 16), ("hex", "0a" * 10), ("novel", key[::-1])]
    assert secrets.find_spans(None) == secrets.find_spans("") == []


@pytest.mark.parametrize("name", ["aws_secret_access_key=", "encryption_key: ", "private_key = ", "SIGNING_KEY=", '"accessKey": "'])
@pytest.mark.parametrize("alphabet, size", [("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", n) for n in (40, 344, 1600)]
                         + [("0123456789ABCDEF", n) for n in (64, 88, 512)])
def test_long_keys_after_compound_names(name, alphabet, size):
    pick = random.Random(size)
    for _ in range(20):
        key = "".join(pick.choice(alphabet) for _ in range(size))  # made up for the test
        text = f"the client reads {name}{key} from its settings"
        assert ("novel", key) in [(kind, text[a:b]) for kind, a, b, _ in secrets.find_spans(text)]


@pytest.mark.parametrize("name", [
    "figure-12-comparison-of-methods", "customer_address_line_2_normalized", "/wiki/2014_FIFA_World_Cup_Final",
    "123e4567-e89b-12d3-a456-426614174000", "AbstractUserTokenFactoryBean2Impl"])
def test_names_near_sensitive_words_are_no_secrets(name):
    assert secrets.find_spans(f"the private key and the auth token are described in {name} below") == []


def test_words_that_only_contain_a_sensitive_one():
    for text in ("monkey", "MONKEY", "keyboard", "Keyboard", "author", "tokenizer", "secretary"):
        assert not secrets.SENSITIVE.search(text)


def test_redaction_leaves_other_texts_alone(spark, docs, texts):
    got = docs.select("doc_id", secrets.redact(F.col("text")).alias("t")).orderBy("doc_id").collect()
    assert [r.t for r in got] == texts
    secret = spark.createDataFrame([("token = 0123456789abcdef0123 end",)], "t string")  # made up for the test
    assert secret.select(secrets.redact(F.col("t"))).first()[0] == "[REDACTED] end"


def test_licenses_are_found_wherever_they_stand():
    known = tuple(sorted(licenses.TEMPLATES.items()))
    for i, (name, text) in enumerate(known):
        found = licenses.find_licenses(f"{prose(i, 37 + i)} {text}. {prose(i + 50, 300)}", known)
        assert name in [f[0] for f in found]
    assert licenses.find_licenses(prose(3, 9000), known) == licenses.find_licenses(None, known) == []


@pytest.mark.parametrize("notice, name", [
    ("Licensed under the MIT License", "MIT"), ("Distributed under the MIT License", "MIT"), ("Licensed under CC BY 4.0", "CC-BY-4.0"),
    ("CC BY-NC-ND 4.0", "CC-BY-NC-ND-4.0"), ("Apache License 2.0", "Apache-2.0"), ("GNU Affero General Public License v3", "AGPL-3.0"),
    ("This work is licensed under the GNU General Public License, version 2", "GPL-2.0"),
    ("This work is licensed under the GNU General Public License, version 3", "GPL-3.0"),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
     "License as published by the Free Software Foundation; either version 2.1 of the License", "LGPL-2.1")])
def test_usual_wordings_and_versions_of_licenses(notice, name):
    known = tuple(sorted([*licenses.TEMPLATES.items(), *licenses.WORDINGS]))
    assert [f[0] for f in licenses.find_licenses(f"{prose(1, 50)} {notice}. {prose(2, 90)}", known)] == [name]


def test_repeated_passages_are_found_with_their_places(spark, none):
    shared = prose(99, 120).split(" ")
    changed = [w if i % 30 else "other" for i, w in enumerate(shared)]
    rows = [(1, f"{prose(4, 200)} {' '.join(shared)}"), (2, f"{' '.join(shared)} {prose(5, 90)}"),
            (3, f"{prose(6, 70)} {' '.join(changed)} {prose(7, 33)}"), (4, prose(8, 500)), (5, None), (6, ""), (None, " ".join(shared))]
    got = {r.doc_id: r for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert set(got) == {2, 3}
    assert (got[2].first_word, got[2].end_word, got[2].source_id, got[2].source_first, got[2].source_end) == (0, 120, 1, 200, 320)
    assert got[3].source_id == 1 and got[3].first_word == 71 and got[3].end_word == 190
    assert passages.repeated_passages(none).count() == 0


@pytest.mark.parametrize("first, between, second", [(100, 150, 60), (1000, 2000, 100), (60, 40, 60)])
def test_every_passage_of_two_documents_is_found(spark, first, between, second):
    one, two = prose(21, first), prose(22, second)
    rows = [(i, f"{prose(30 + i, 80)} {one} {prose(40 + i, between)} {two} {prose(50 + i, 80)}") for i in (1, 2)]
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).orderBy("first_word").collect()
    assert [(r.first_word, r.end_word) for r in got] == [(80, 80 + first), (80 + first + between, 80 + first + between + second)]


def test_passages_with_many_changed_words_are_found(spark):
    rows, pick = [], random.Random(5)
    for i in range(120):
        n, share = [(60, 0.1), (60, 0.15), (100, 0.2)][i % 3]
        words = prose(3000 + i, n).split(" ")
        changed = set(pick.sample(range(2, n - 2), int(n * share)))
        other = [f"other{i}x{k}" if k in changed else w for k, w in enumerate(words)]
        rows += [(2 * i, f"{prose(4000 + i, 60)} {' '.join(words)}"), (2 * i + 1, f"{' '.join(other)} {prose(5000 + i, 60)}")]
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len({r.doc_id for r in got if r.source_id == r.doc_id - 1}) >= 116


def test_passages_made_of_older_lines_are_found(spark):
    rows = []
    for i in range(0, 200, 4):
        one, two = prose(6000 + i, 45), prose(7000 + i, 45)
        rows += [(i + k, f"{prose(8000 + i + k, 70)} {text} {prose(9000 + i + k, 70)}")
                 for k, text in enumerate([one, two, f"{one} {two}", f"{one} {two}"])]
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.source_id, r.first_word, r.end_word) for r in got} == {(i + 3, i + 2, 70, 160) for i in range(0, 200, 4)}


def test_a_text_is_hashed_once_for_all_its_excerpts(monkeypatch):
    hashed, word_hashes = [], passages.word_hashes
    monkeypatch.setattr(passages, "word_hashes", lambda text: hashed.append(text) or word_hashes(text))
    texts, chains = ["one two three", "one two three", "four five", "", "one two three"], range(5)
    wanted = [[{"chain": i, "side": 0, "begin": 1, "end": 3}] for i in chains]
    batches = [pa.RecordBatch.from_pydict({"text": texts[a:b], "wanted": wanted[a:b]}) for a, b in ((0, 1), (1, 5))]
    got = [r for batch in passages.excerpts(iter(batches)) for r in batch.to_pylist()]
    assert hashed == ["one two three", "four five", "", "one two three"]
    assert [(r["chain"], r["words"]) for r in got] == [(i, word_hashes(texts[i]).astype(np.uint32)[1:3].tobytes()) for i in chains]


def test_first_holders_of_seeds_that_fill_several_ranges(spark):
    pick = random.Random(8)
    rows = [(pick.randrange(400), at, 7 if at % 3 == 0 else pick.randrange(900)) for at in range(3000)]
    first, holders = {}, {}
    for doc, at, seed in rows:
        first[seed] = min(first.get(seed, (doc, at)), (doc, at))
        holders.setdefault(seed, set()).add(doc)
    table = spark.createDataFrame(rows, "id bigint, at int, seed bigint")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = passages.first_holders(table).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {tuple(r) for r in got if r.id != r.source_id} == {(*r, *first[r[2]]) for r in rows if r[0] != first[r[2]][0]}
    assert {(r.seed, r.id, r.at) for r in got if r.id == r.source_id} >= {(s, *f) for s, f in first.items() if len(holders[s]) > 1}


def test_near_copies_of_very_long_texts_are_aligned_in_seconds():
    draw = np.random.default_rng(4)
    one = draw.integers(0, 2**32, 50_000).astype(np.uint32)
    two = np.where(draw.random(one.size) < 0.05, 7, one).astype(np.uint32)
    two = np.concatenate([two[:20_000], draw.integers(0, 2**32, 30).astype(np.uint32), two[20_010:]])
    begun = time.monotonic()
    (a, a_end, b, b_end, equal), = passages.align(one, two)
    assert time.monotonic() - begun < 20
    assert a < 10 and b < 10 and a_end > 49_990 and b_end > 50_010 and equal >= 0.98 * (one[20_010:] == two[20_030:]).mean() * 50_000


def test_the_same_line_over_and_over_is_aligned():
    line = np.arange(9, dtype=np.uint32)
    (a, a_end, _, _, equal), = passages.align(np.tile(line, 2000), np.tile(line, 2100)[4:])
    assert a_end - a > 17_900 and equal > 17_000


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: a few carry one of two bad words, others are shouted or repeated."""
    rows = []
    for i in range(600):
        text, toxic, junk = prose(1000 + i, 60 + i % 90), i % 5 == 0, i % 4 == 1
        if toxic:
            text = text.replace(" ", f" {('vilegrub', 'vilegrubber', 'snarkoid')[i % 3]} ", 3)
        rows.append((i, (text.upper() + " ") * 2 if junk else text, int(not junk), int(toxic)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, quality int, toxic int")


@pytest.mark.parametrize("label", ["toxic", "quality"])
def test_classifiers_on_held_out_documents(labelled, docs, label):
    texts, labels = labelled.select("doc_id", "text"), labelled.select("doc_id", label)
    fit, score, least = ((toxicity.fit_toxicity, toxicity.score_toxicity, 0.7) if label == "toxic"
                         else (quality.fit_quality, quality.score_quality, 0.5))
    model = fit(texts, labels)
    held = score(labelled, model).where("pmod(crc32(cast(cast(doc_id as string) as binary)), 3) = 1").collect()
    right = sum((r.score >= least) == (r[label] == 1) for r in held)
    assert right >= 0.95 * len(held) > 100
    assert all(0 <= r.score <= 1 for r in score(docs, model).collect())
    unlabelled = fit(texts, labels.limit(0))
    assert score(docs, unlabelled).where("score between 0 and 1").count() == docs.count()


def test_a_toxic_passage_scores_alike_wherever_it_stands():
    bad = ["vilegrub", "snarkoid", "grimlout", "mudwort"]  # made-up words
    model = toxicity.ToxicityModel({t: (50, 0) for w in bad for t in toxicity.tokens(w)}, toxic=100, clean=900)
    passage, calm = " ".join(bad), " " + "calm " * 200
    (*_, alone), = model.passages(passage)[1]
    found = model.passages(calm.join([*bad, passage, passage]))[1]
    assert [round(s, 9) for a, b, s in found if b - a == 4] == [round(alone, 9)] * 2


def test_segments_are_the_maximal_ones():
    found = toxicity.segments([(0, 4.0), (1, -5.0), (2, 3.0), (3, -3.0), (4, 1.0), (5, 2.0), (6, -2.0), (7, 2.0)], neutral=1.0)
    assert found == [(0, 1, 4.0), (2, 3, 3.0), (4, 6, 3.0), (7, 8, 2.0)]


def test_segments_equal_repeated_splitting_at_the_best_one():
    def split(scores, at=0):
        """The highest segment, then those on its left and right."""
        sums = [(sum(scores[i:j]), i - j, -i) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        best, size, i = max(sums, default=(0, 0, 0))
        if best <= 0:
            return []
        i, j = -i, -i - size
        return [*split(scores[:i], at), (at + i, at + j, best), *split(scores[j:], at + j)]

    pick = random.Random(6)
    for _ in range(200):
        scores = [pick.choice((-1, 1)) * (pick.randrange(1, 2**30) / 2**20) for _ in range(pick.randrange(1, 25))]
        assert toxicity.segments(list(enumerate(scores))) == split(scores)


def test_many_telling_words_take_linear_time():
    begun = time.monotonic()
    assert len(toxicity.segments([(40 * i, 2.0) for i in range(100_000)])) == 100_000
    assert time.monotonic() - begun < 5


def test_vocabulary_has_no_unknown_special_tokens():
    with open(packing.byte_bpe_vocabulary(), encoding="utf-8") as f:
        assert [t["content"] for t in json.load(f)["added_tokens"]] == ["<|endoftext|>"]
