"""Spelling groups against a comparison of all pairs of words."""

import random
from itertools import product

import pytest

from dimflow.llm.spelling import document_words, spelling_groups, word_counts


def near(a: str, b: str) -> bool:
    """Exactly one inserted, deleted or replaced character apart."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("letters", ["ab", "aé÷z"])
def test_groups_equal_all_pairs(spark, letters):
    pick = random.Random(3)
    words = {"".join(pick.choice(letters) for _ in range(pick.randrange(1, 8))) for _ in range(150)}
    n = {w: pick.choice([1, 1, 2, 5, 10, 60, 400, 2000]) for w in words}
    near_of = {w: {v for v in words if near(w, v)} for w in words}
    form = {}
    for w in words:
        best = min(near_of[w], key=lambda v: (-n[v], v), default=None)
        if best is not None and n[best] >= 5 * n[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    rows = [(None, 3, "x"), ("lost", None, "x"), *[(w, c, "x") for w, c in n.items()]]
    got = spelling_groups(spark.createDataFrame(rows, "word string, n bigint, prefix string")).collect()
    assert {tuple(r) for r in got} == {(w, form.get(w), root(w), n[w], len(near_of[w]), n.get(form.get(w))) for w in words}
    assert any(form.get(form.get(w)) for w in words)


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Naïve ÉTAT, x2y $word$ WORD"), (2, None), (3, ""), (4, "word " * 5000)], "doc_id bigint, text string")
    words = document_words(docs)
    assert [r.word for r in words.where("doc_id = 1").collect()] == ["naïve", "État", "x", "y", "word", "word"]
    assert [tuple(r) for r in word_counts(words, 4, 2).collect()] == [("word", 5002)]
    assert spelling_groups(word_counts(document_words(docs.limit(0)), 1, 1)).count() == 0


def test_a_whole_alphabet_in_one_place(spark):
    words = ["".join(p) for p in product("abcdefghij", repeat=3)]
    got = spelling_groups(spark.createDataFrame([(w, 10) for w in words], "word string, n bigint"))
    assert got.where("n_near = 27 and form is null and root = word").count() == len(words)
