"""Passages that repeat across documents, exactly or with small changes.

Each text is sampled by minimizers: of any 6 consecutive 5-word shingles the
one with the least hash is a seed, so two texts that share 10 words in a row
share a seed, and passages with every fifth word changed still share some. Every
seed points from each document that holds it to the first one that does; a
passage in a thousand documents gives a thousand matches, not a million. Where
the seeds of a passage point to different documents, runs of them point to their
own first holder too, so that documents that share a text made of older lines
meet each other. Matches between two documents are chained in order, with a cost
for gaps, through Fenwick trees. The words around each chain are then aligned to
find where its passages begin and end and how much of them is equal.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimflow.llm.storage import shared_table
from dimflow.llm.wordhash import shingle_hashes, word_hashes
from dimflow.session import read_table

SHINGLE, WINDOW = 5, 6

#: Consecutive repeated seeds that are linked as one where their first holders differ.
RUN = 4

#: Words that a passage has at least, and the share of them that must be equal in both documents.
PASSAGE, EQUAL = 50, 0.8

#: What a match adds to its chain, and what each word between two matches costs in either document.
WORTH, BETWEEN = 16.0, 0.1

#: A chain goes on over gaps of this many words, and over none of twice as many.
GAP = 48

#: Words beyond the outer seeds in which a passage may still go on.
MARGIN = 64

#: Words that are aligned at once.
PIECE = 200


def _over_window(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every WINDOW consecutive values, by doubling."""
    width = 1
    while width < WINDOW:
        step = min(width, WINDOW - width)
        values, width = pick(values[:-step], values[step:]), width + step
    return values


def seeds(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of a text's minimizers."""
    hashes = shingle_hashes(word_hashes(text), SHINGLE)
    if len(hashes) <= WINDOW:
        at = hashes.argmin(keepdims=True) if hashes.size else np.empty(0, dtype=np.int64)
    else:
        # The least of some window equals the greatest of the minima of all windows around it.
        minima = np.pad(_over_window(hashes, np.minimum), WINDOW - 1)
        at = np.flatnonzero(_over_window(minima, np.maximum) == hashes)
    return at, hashes[at].view(np.int64)


class _Ends:
    """Best chain by where it ends in the source, within ``GAP`` words: a Fenwick tree of maxima."""

    def __init__(self) -> None:
        self.tree = [(0.0, -1)] * (GAP + 1)

    def add(self, at: int, chain: tuple[float, int]) -> None:
        at += 1
        while at <= GAP:
            self.tree[at] = max(self.tree[at], chain)
            at += at & -at

    def best_before(self, at: int) -> tuple[float, int]:
        best = (0.0, -1)
        while at:
            best = max(best, self.tree[at])
            at &= at - 1
        return best


def chains(at: np.ndarray, source_at: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Collinear chains of matches: first and last word in both documents.

    Neighbouring matches at equal distance are one fragment. A fragment extends
    the best of all chains that end before it, and near it, in both documents.
    Chains farther back take no part, however long they are: there is one tree
    for each square of ``GAP`` words, and only the nearest four are asked.
    """
    a, b = np.unique(np.stack([at, source_at]), axis=1)
    order = np.lexsort((a, a - b))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.append(True, (np.diff(a - b) != 0) | (np.diff(a) > GAP)))
    last = np.append(first[1:], len(a)) - 1
    score = (WORTH * (last - first + 1) - 2 * BETWEEN * (a[last] - a[first])).tolist()
    begin, end = (list(zip(a[at].tolist(), b[at].tolist())) for at in (first, last))
    before, trees = [-1] * len(first), {}
    # At equal places a fragment looks for its predecessor before others end there.
    steps = [(x, 0, i) for i, (x, _) in enumerate(begin)] + [(x, 1, i) for i, (x, _) in enumerate(end)]
    for _, ends, i in sorted(steps) if len(first) > 1 else ():
        x, y = (end if ends else begin)[i]
        row, column = x // GAP, y // GAP
        if ends:
            trees.setdefault((row, column), _Ends()).add(y % GAP, (score[i] + BETWEEN * (x + y), i))
            continue
        near = [(trees.get((r, c)), y % GAP if c == column else GAP) for r in (row - 1, row) for c in (column - 1, column)]
        found, link = max((tree.best_before(at) for tree, at in near if tree), default=(0.0, -1))
        if found > BETWEEN * (x + y):
            score[i], before[i] = score[i] + found - BETWEEN * (x + y), link
    out, used = [], set()
    for i in sorted(range(len(first)), key=lambda i: (-score[i], i)):
        tail, head = i, None
        while i >= 0 and i not in used:
            used.add(i)
            head, i = i, before[i]
        if head is not None:
            out.append((begin[head][0], end[tail][0] + SHINGLE, begin[head][1], end[tail][1] + SHINGLE))
    return sorted(out)


def _cuts(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Places where two long word lists can be cut alike, about ``PIECE`` words apart."""
    sides = []
    for words in (a, b):
        shingles, at, count = np.unique(shingle_hashes(words.astype(np.uint64), SHINGLE), return_index=True, return_counts=True)
        sides.append((shingles[count == 1], at[count == 1]))
    _, i, j = np.intersect1d(sides[0][0], sides[1][0], assume_unique=True, return_indices=True)
    pairs = sorted(zip(sides[0][1][i].tolist(), sides[1][1][j].tolist()))
    # The longest ascending row of shingles that occur once on both sides.
    lowest, held, before = [], [], []
    for n, (_, y) in enumerate(pairs):
        k = bisect_left(lowest, y)
        before.append(held[k - 1] if k else -1)
        lowest[k:k + 1], held[k:k + 1] = [y], [n]
    row, n = [], held[-1] if held else -1
    while n >= 0:
        row.append(pairs[n])
        n = before[n]
    cuts = [(0, 0)]
    for x, y in [*row[::-1], (len(a), len(b))]:
        (x0, y0), wide = cuts[-1], max(x - cuts[-1][0], y - cuts[-1][1])
        if wide >= PIECE or x == len(a):
            parts = max(wide // (2 * PIECE), 1)  # without a common shingle, both sides are cut evenly
            cuts += [(x0 + (x - x0) * k // parts, y0 + (y - y0) * k // parts) for k in range(1, parts + 1)]
    return cuts


def equal_blocks(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs of equal words in order: begin in both lists and length. Takes time in proportion to the lists."""
    cuts = _cuts(a, b) if max(len(a), len(b)) > 2 * PIECE else [(0, 0), (len(a), len(b))]
    out: list[tuple[int, int, int]] = []
    for (i, j), (i_end, j_end) in zip(cuts, cuts[1:]):
        for x, y, n in SequenceMatcher(None, a[i:i_end].tolist(), b[j:j_end].tolist(), autojunk=False).get_matching_blocks()[:-1]:
            if out and (out[-1][0] + out[-1][2], out[-1][1] + out[-1][2]) == (i + x, j + y):
                x, y, n = out[-1][0] - i, out[-1][1] - j, out.pop()[2] + n
            out.append((i + x, j + y, n))
    return out


def align(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Common passages of two word lists: begin and end in both, and the number of equal words.

    Where too few words of the whole are equal, it is split at gaps into the
    longest parts that hold enough. A single equal word counts if it stands in
    line with its neighbours, but no passage begins or ends with one.
    """
    if len(a) == len(b) and (a == b).all():
        return [(0, len(a), 0, len(b), len(a))] if len(a) >= PASSAGE else []
    every = equal_blocks(a, b)
    drift = [None, *(x - y for x, y, _ in every), None]
    blocks = [m for i, m in enumerate(every) if m[2] > 1 or drift[i + 1] in (drift[i], drift[i + 2])]
    at_a, at_b, size = np.array(blocks, dtype=np.int64).reshape(-1, 3).T
    equal = np.concatenate([[0], np.cumsum(size)])
    out, parts = [], [(0, len(blocks))]
    while parts:
        low, high = parts.pop()
        for n in range(high - low, 0, -1):
            first, last = slice(low, high - n + 1), slice(low + n - 1, high)
            length = np.maximum(at_a[last] + size[last] - at_a[first], at_b[last] + size[last] - at_b[first])
            held = equal[low + n:high + 1] - equal[first]
            fits = np.flatnonzero((length >= PASSAGE) & (held >= EQUAL * length) & (size[first] > 1) & (size[last] > 1))
            if fits.size:
                k = fits[held[fits].argmax()]
                i, j = low + int(k), low + int(k) + n
                out.append(tuple(map(int, (at_a[i], at_a[j - 1] + size[j - 1], at_b[i], at_b[j - 1] + size[j - 1], held[k]))))
                parts += [(low, i), (j, high)]
                break
    return sorted(out)


def outermost(passages: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Passages (begin and end in both documents, equal words) that do not lie within another one in both."""
    out: list[tuple[int, ...]] = []
    for p in sorted(set(passages), key=lambda p: (p[0] - p[1], p)):
        if not any(q[0] <= p[0] and p[1] <= q[1] and q[2] <= p[2] and p[3] <= q[3] for q in out):
            out.append(p)
    return sorted(out)


def first_holders(seeds: DataFrame) -> DataFrame:
    """Link every row (id, at, seed) of a seed that several ids hold to its first holder: ``source_id``, ``source_at``.

    The rows are sorted over the cluster by seed and id; a task passes once over
    its range and remembers one row. A seed in very many documents fills several
    ranges. Each range therefore reports who comes first for its first and last
    seed, which settles such seeds.
    """
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(rows: pa.Table, which: np.ndarray, source: np.ndarray, edge: bool) -> list[pa.RecordBatch]:
            out, first = rows.take(pa.array(which)), rows.take(pa.array(source))
            return (out.append_column("source_id", first["id"]).append_column("source_at", first["at"])
                       .append_column("edge", pa.array(np.full(len(which), edge))).combine_chunks().to_batches())

        only, held, told, head = np.zeros(1, dtype=np.int64), None, False, None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            fresh = int(held is not None)  # the remembered row stands before the new ones
            if held is not None:
                rows = pa.concat_tables([held, rows]).combine_chunks()
            seed, ids = rows["seed"].to_numpy(), rows["id"]
            starts = np.append(True, seed[1:] != seed[:-1])
            source = np.maximum.accumulate(np.where(starts, np.arange(len(seed)), 0))
            other = pc.not_equal(ids, ids.take(pa.array(source))).to_numpy()
            others = np.flatnonzero(other)
            head = seed[0] if head is None else head
            leading = fresh + np.flatnonzero((seed == head)[fresh:] & ~other[fresh:])
            yield from linked(rows, leading, source[leading], True)
            # The first holder is its own source, once, as soon as a second one turns up.
            firsts = np.unique(source[others])
            which = np.concatenate([firsts[int(told and 0 in firsts):], others])
            yield from linked(rows, which, source[which], False)
            last = int(source[-1])
            told = last in firsts or (told and last == 0)
            held = rows.slice(last, 1)
        if held is not None:
            yield from linked(held, only, only, True)

    kind = seeds.schema["id"].dataType.simpleString()
    found = shared_table(
        seeds.select("id", "at", "seed").repartitionByRange("seed", "id").sortWithinPartitions("seed", "id", "at")
             .mapInArrow(follow, f"id {kind}, at int, seed bigint, source_id {kind}, source_at int, edge boolean"), "links")
    edges = (found.where("edge").groupBy("seed").agg(F.min(F.struct("id", "at")).alias("first"), F.max("id").alias("last"))
                  .where("first.id < last"))
    return (found.join(F.broadcast(edges), "seed", "left").where("not edge or last is not null")
                 .select("id", "at", "seed", F.coalesce("first.id", "source_id").alias("source_id"),
                         F.coalesce("first.at", "source_at").alias("source_at")))


def mixed_runs(links: DataFrame) -> DataFrame:
    """Runs of ``RUN`` repeated seeds in a row, as seeds of their own, unless one first holder has them all in that order."""
    in_text = Window.partitionBy("id").orderBy("at", "seed")
    row = [F.struct("seed", "source_id", "source_at"), *(F.lead(F.struct("seed", "source_id", "source_at"), k).over(in_text)
                                                          for k in range(1, RUN))]
    runs = links.select("id", "at", F.array(*row).alias("run"))
    in_order = [(F.col("run")[k]["source_id"] == F.col("run")[k - 1]["source_id"])
                & (F.col("run")[k]["source_at"] - F.col("run")[k - 1]["source_at"]).between(1, GAP) for k in range(1, RUN)]
    return (runs.where(F.col("run")[RUN - 1].isNotNull() & ~reduce(and_, in_order))
                .select("id", "at", F.xxhash64("run.seed").alias("seed")))


def excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted words of each text; rows of one text that follow each other share its word hashes."""
    last, words = None, None
    for batch in batches:
        for text, wanted in zip(batch.column(0), batch.column(1)):
            text, wanted = text.as_py(), wanted.as_py()
            if words is None or text != last:  # the shares of a text come one after another
                last, words = text, word_hashes(text).astype(np.uint32)
            for at in range(0, len(wanted), 1000):
                some = wanted[at:at + 1000]
                yield pa.RecordBatch.from_pydict({
                    "chain": pa.array([w["chain"] for w in some], pa.int64()), "side": pa.array([w["side"] for w in some], pa.int32()),
                    "begin": pa.array([w["begin"] for w in some], pa.int32()),
                    "words": pa.array([words[w["begin"]:w["end"]].tobytes() for w in some], pa.binary())})


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of ``PASSAGE`` words or more that a document shares with an earlier one.

    Returns the document's id, ``first_word``, ``end_word``, ``source_id`` (the
    smallest id that holds the seeds), ``source_first``, ``source_end`` and
    ``equal_words``. NULL, empty and short texts share nothing; rows without
    an id and rows that repeat an id are compared with other ids only.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [seeds(text.as_py()) for text in batch.column(1)]
            if found:
                row = np.repeat(np.arange(len(found)), [len(at) for at, _ in found])
                at, seed = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(at.astype(np.int32)), pa.array(seed)],
                                                 ["id", "at", "seed"])

    kind = texts.schema["id"].dataType.simpleString()
    sampled = shared_table(texts.mapInArrow(sample, f"id {kind}, at int, seed bigint"), "seeds")
    links = first_holders(sampled)
    links = links.unionByName(first_holders(mixed_runs(links))).where("id != source_id")

    @F.pandas_udf("array<struct<first: int, end: int, source_first: int, source_end: int>>")
    def chain(matches: pd.Series) -> pd.Series:
        return matches.map(lambda m: chains(m >> 32, m & 0xFFFFFFFF))

    pairs = (links.groupBy("id", "source_id")
                  .agg(F.collect_list(F.shiftleft(F.col("at").cast("bigint"), 32) + F.col("source_at")).alias("matches"))
                  .where("size(matches) > 1").select("id", "source_id", F.inline(chain("matches"))))
    found = shared_table(pairs.where(F.col("end") - F.col("first") > SHINGLE)
                              .select(F.monotonically_increasing_id().alias("chain"), "*"), "chains")

    # Both documents of a chain send the words around it; the texts are read once more, the chains are small.
    def part(doc: str, begin: str, end: str, side: int) -> DataFrame:
        return found.select(F.col(doc).alias("id"), F.struct(
            "chain", F.lit(side).alias("side"), F.greatest(F.col(begin) - MARGIN, F.lit(0)).alias("begin"),
            (F.col(end) + MARGIN).alias("end")).alias("part"))

    parts = part("id", "first", "end", 0).unionByName(part("source_id", "source_first", "source_end", 1))

    cut = (texts.join(parts.groupBy("id", F.pmod(F.hash("part.chain"), F.lit(16)).alias("share"))
                           .agg(F.collect_list("part").alias("wanted")), "id").select("text", "wanted")
                .mapInArrow(excerpts, "chain bigint, side int, begin int, words binary"))

    @F.pandas_udf("array<struct<a: int, a_end: int, b: int, b_end: int, equal_words: int>>")
    def aligned(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([align(np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)) for x, y in zip(a, b)], dtype=object)

    both = (cut.groupBy("chain").agg(*[F.max(F.when(F.col("side") == i, F.struct("begin", "words"))).alias(s) for i, s in enumerate("xy")])
               .select("chain", F.col("x.begin").alias("x"), F.col("y.begin").alias("y"), F.inline(aligned("x.words", "y.words")))
               .select("chain", "equal_words", *[(F.col(s) + F.col(c)).alias(name) for s, c, name in (
                   ("x", "a", "first_word"), ("x", "a_end", "end_word"), ("y", "b", "source_first"), ("y", "b_end", "source_end"))]))
    places = ["first_word", "end_word", "source_first", "source_end", "equal_words"]

    @F.pandas_udf("array<struct<first_word: int, end_word: int, source_first: int, source_end: int, equal_words: int>>")
    def whole(passages: pd.Series) -> pd.Series:
        return passages.map(lambda found: outermost([tuple(p[c] for c in places) for p in found]))

    # Neighbouring chains may see the same passage, one of them only in part.
    return (found.select("chain", "id", "source_id").join(both, "chain")
                 .groupBy("id", "source_id").agg(F.collect_set(F.struct(*places)).alias("passages"))
                 .select(F.col("id").alias(id_col), "source_id", F.inline(whole("passages")))
                 .select(id_col, "first_word", "end_word", "source_id", "source_first", "source_end", "equal_words"))


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share with earlier ones."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
