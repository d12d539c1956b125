"""Group spelling variants of a vocabulary with permuterm rotations.

A word followed by a terminator is rotated to every start. Whatever edit turns
one word into another, there is a rotation that ends in the edited character:
what comes before it is the same prefix for both words if a character was
replaced, and the whole rotation of the shorter word if one was inserted. So
rotations sorted by that prefix put all words one edit apart side by side. The
words of a group differ in that one character only, which bounds its size by
the alphabet, and one scan of a group tells each word how many neighbours it
has there and which is the most frequent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.llm.storage import shared_table

RUN = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Marks the end of a word in its rotations; sorts before all letters and occurs in no word.
END = "$"


def lower_ascii(word: Column) -> Column:
    """A-Z in lower case, all other characters as they are."""
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def word_counts(words: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``word`` and ``n`` for words of at least ``min_length`` code points that occur ``min_count`` times or more."""
    return (words.where(F.char_length("word") >= min_length).groupBy("word")
                 .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def rotations(vocabulary: DataFrame) -> DataFrame:
    """``prefix``, ``word``, ``n``, ``whole`` and ``first`` for every rotation of every word.

    Each place in a word gives two: the rotation that ends in the character
    there, without that character, and the ``whole`` one that starts there.
    ``first`` marks characters that differ from the one before: removing any
    letter of a run gives the same word, which must count once.
    """
    word, at, n = F.col("word"), F.col("at"), F.char_length("word")
    places = vocabulary.select("word", "n", F.explode(F.sequence(F.lit(0), n)).alias("at"))
    head, here = F.substring(word, F.lit(1), at), F.substring(word, at + 1, F.lit(1))
    before = F.when(at > 0, F.substring(word, at, F.lit(1))).otherwise(F.lit(""))
    kept = F.concat(F.substring(word, at + 2, n), F.lit(END), head)
    whole = F.concat(F.substring(word, at + 1, n), F.lit(END), head)
    variants = F.array(F.when(at < n, F.struct(kept.alias("prefix"), F.lit(False).alias("whole"), (here != before).alias("first"))),
                       F.struct(whole.alias("prefix"), F.lit(True).alias("whole"), F.lit(False).alias("first")))
    return places.select("word", "n", F.inline(F.filter(variants, lambda v: v.isNotNull())))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best``, the most frequent near word as (n, word), for words that have any.

    Words are near if they differ by exactly one inserted, deleted or replaced
    code point. Ties in ``best`` go to the smallest word in code-point order.
    ``vocabulary`` has distinct, non-NULL ``word`` and ``n``.
    """
    group = Window.partitionBy("prefix")
    ranked = group.orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    top = F.struct("n", "word")
    others = F.when(F.col("whole"), F.count_if("first").over(group)).otherwise(
        F.count_if(~F.col("whole")).over(group) - 1 + F.when(F.col("first"), F.count_if("whole").over(group)).otherwise(0))
    best = F.when(F.first(top).over(ranked)["word"] == F.col("word"), F.nth_value(top, 2).over(ranked)).otherwise(F.first(top).over(ranked))
    scanned = rotations(vocabulary).select("word", others.alias("near"), best.alias("best")).where("best is not null")
    # The least (-n, word) is the most frequent word, and the smallest of these.
    least = F.min(F.struct((-F.col("best.n")).alias("n"), F.col("best.word").alias("word")))
    return (scanned.groupBy("word").agg(F.sum("near").alias("n_near"), least.alias("best"))
                   .select("word", "n_near", F.struct((-F.col("best.n")).alias("n"), F.col("best.word").alias("word")).alias("best")))


def chain_ends(links: DataFrame) -> DataFrame:
    """``word`` and ``root``: the end of the chain that starts with each link (``word``, ``to``).

    The chains must not close. Every round doubles the distance covered, so
    their number grows with the logarithm of the longest chain.
    """
    now = shared_table(links.select("word", F.col("to").alias("root")), "chains")
    while True:
        step = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = shared_table(now.join(step, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                 F.col("further").isNotNull().alias("moved")), "chains")
        now = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return now


def spelling_groups(vocabulary: DataFrame, ratio: int = 5) -> DataFrame:
    """Lead every rare spelling to the frequent one it is a variant of.

    ``vocabulary`` has distinct ``word`` and ``n``, how often it occurs; other
    columns are ignored, and so are rows with NULL in either. Returns one row per word: ``form``, its most
    frequent near word if that is at least ``ratio`` (2 or more) times as frequent, with
    its count ``form_n``, else NULL; ``root``, where following the forms ends
    (the word itself without a form); and ``n_near``, the number of near words.
    """
    known = shared_table(vocabulary.select("word", "n").dropna(), "vocabulary")
    near = near_words(known)
    has_form = F.col("best.n") >= F.col("n") * ratio
    formed = shared_table(known.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(has_form, F.col("best.word")).alias("form"), F.when(has_form, F.col("best.n")).alias("form_n")), "forms")
    roots = chain_ends(formed.where("form is not null").select("word", F.col("form").alias("to")))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``word``: every run of letters in whole texts, with A-Z in lower case. NULL texts hold no words."""
    runs = docs.select(F.col(id_col).alias("doc_id"), F.explode(F.regexp_extract_all(text_col, F.lit(RUN), F.lit(0))).alias("word"))
    return runs.select("doc_id", lower_ascii(F.col("word")).alias("word"))
