"""Toxic passages as maximum-scoring segments of token log-odds.

Every word gets the log-odds of coming from a toxic document. The estimate is
hierarchical: a word's Dirichlet prior is centred on the estimate for its
stem, so an unseen inflection scores like its relatives. One linear scan
(Ruzzo and Tompa, 1999) finds all maximal segments of high score, and the
extreme-value law of such maxima (Karlin and Altschul, 1990) tells how often
clean text of that length would hold one as high.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import exp, log, log1p

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm.labelled import MAX_LABELLED, held_out, training_texts
from dimflow.session import read_table

words_of = re.compile(r"[^\W\d_]+").findall

#: Lengths of the stems that back a word up, shortest first; the word itself comes last.
STEMS = (4, 5, 6)

#: Strength of the Dirichlet prior, in documents.
PRIOR = 2.0

#: What a word of no evidence costs a segment.
NEUTRAL = 0.15

#: Words within which a repeated word counts less.
NEARBY = 50

#: Log-odds below which a word counts as neutral.
LEAST = 1.0

#: Surprise above which a passage counts: clean text holds one in 1 of 20 documents by chance.
SIGNIFICANT = 3.0

#: Words remembered between documents in one task.
MEMO = 200_000

REJECT_AT = 0.7


def tokens(word: str) -> list[str]:
    """Stems of a word (marked by a final ``-``), then the word."""
    return [word[:n] + "-" for n in STEMS if len(word) >= n] + [word]


def segments(scores: list[tuple[int, float]], neutral: float = NEUTRAL) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, end, score), in linear time.

    ``scores`` has the position and score of the words with evidence; each
    other word costs ``neutral``.
    """
    # First, end, sum before, sum after, and the nearest segment to the left that starts from a lower sum.
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for at, score in scores:
        total -= neutral * (at - last - 1)
        before, total, last = total, total + score, at
        if score <= 0:
            continue
        first, end, left, k = at, at + 1, before, len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= left:
                k = found[k][4]
            if k < 0 or found[k][3] >= total:
                break
            first, _, left, _, lower = found[k]
            del found[k:]
            k = lower
        found.append((first, end, left, total, k))
    return [(a, b, after - before) for a, b, before, after, _ in found]


@dataclass
class ToxicityModel:
    """Document counts of tokens, the law of chance maxima, and the scale of the final score."""

    #: Toxic and clean documents that hold each token, for tokens of two toxic documents or more.
    counts: dict[str, tuple[int, int]]
    toxic: int = 0
    clean: int = 0
    decay: float = 1.0
    rate: float = 1.0
    slope: float = 1.0
    offset: float = 0.0
    memo: dict[tuple[str, int | None], float] = field(default_factory=dict, repr=False)

    def log_odds(self, word: str, left_out: int | None = None) -> float:
        """Log-odds of a word, each token's prior centred between its stem's share and the base rate.

        ``left_out``: the label of a training document that holds the word, whose count is taken back.
        """
        base = share = (self.toxic + 1) / (self.toxic + self.clean + 2)
        for token in tokens(word):
            y, n = self.counts.get(token, (0, 0))
            y, n = y - (left_out == 1), n - (left_out == 0)
            if y < 2:
                break
            share = (y + PRIOR * (share + base) / 2) / (y + n + PRIOR)
        return log(share / (1 - share)) - log(base / (1 - base))

    def passages(self, text: str | None, left_out: int | None = None) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words, and the maximal segments of a text.

        Words come in bursts, so the k-th occurrence of a word among ``NEARBY`` words adds 1/k^2 of its
        log-odds. Occurrences farther back do not matter: a passage scores alike wherever it stands.
        """
        words, memo = words_of((text or "").lower()), self.memo
        if len(memo) > MEMO:
            memo.clear()
        telling = {}
        for w in set(words):
            if (w, left_out) not in memo:
                memo[w, left_out] = self.log_odds(w, left_out)
            if memo[w, left_out] > LEAST:
                telling[w] = memo[w, left_out]
        recent: dict[str, list[int]] = {}
        scores = []
        for i, w in enumerate(words) if telling else ():
            if w in telling:
                recent[w] = [at for at in recent.get(w, ()) if i - at < NEARBY] + [i]
                scores.append((i, telling[w] / len(recent[w]) ** 2))
        return len(words), segments(scores)

    def surprise(self, n_words: int, score: float) -> float:
        """Minus the log of how many segments as high a clean text of that length holds by chance; at least 0."""
        return max(0.0, self.decay * score - log(self.rate * max(n_words, 1)))

    def evidence(self, n_words: int, scores: list[float]) -> float:
        """Log of the surprise at the highest segment, which clean text of any length rarely has."""
        return log1p(self.surprise(n_words, max(scores, default=0.0)))

    def score(self, text: str | None) -> float:
        n, found = self.passages(text)
        return 1 / (1 + exp(-(self.slope * self.evidence(n, [s for *_, s in found]) + self.offset)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, float]:
    """Slope and offset of a one-variable logistic regression, by Newton's method with halved steps."""
    design, beta = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    target = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))

    def loss(b: np.ndarray) -> float:
        z = (design * b).sum(axis=1)
        return float((np.logaddexp(0, z) - target * z).sum() + ridge / 2 * (b * b).sum())

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip((design * beta).sum(axis=1), -30, 30)))
        hessian = np.einsum("ni,nj->ij", design * (p * (1 - p))[:, None], design) + ridge * np.eye(2)
        step = np.linalg.solve(hessian, (design * (target - p)[:, None]).sum(axis=0) - ridge * beta)
        while loss(beta + step) > loss(beta) and np.abs(step).max() > 1e-9:
            step = step / 2
        beta = beta + step
    return max(float(beta[0]), 0.0), float(beta[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn word scores and calibration from at most ``max_labelled`` labelled documents.

    Without a toxic or a clean example every text scores the labels' base rate.
    """
    train = training_texts(docs, labels, label, max_labelled)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for row in batch.to_pylist():
                found = {t for w in set(words_of(row["text"].lower())) for t in tokens(w)}
                seen[row["label"]].update(found | {""})
        every = sorted(set(seen[0]) | set(seen[1]))
        yield pa.RecordBatch.from_pydict({"token": pa.array(every, pa.string()),
                                          "toxic": pa.array([seen[1][t] for t in every], pa.int64()),
                                          "clean": pa.array([seen[0][t] for t in every], pa.int64())})

    counts = (train.mapInArrow(count, "token string, toxic bigint, clean bigint")
                   .groupBy("token").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    # Only tokens of at least two toxic documents can carry evidence; the fitting sample bounds their number.
    rows = {r.token: (r.toxic, r.clean) for r in counts.where("toxic >= 2 or token = ''").collect()}
    toxic, clean = rows.pop("", (0, 0))
    model = ToxicityModel(rows if toxic and clean else {}, toxic, clean)
    if not model.counts:
        model.offset = log((toxic + 1) / (clean + 1))
        return model

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.passages(t, int(y)) for t, y in zip(batch["text"], batch["label"])]
            yield pd.DataFrame({"label": batch["label"].astype("int64"), "n": [n for n, _ in found],
                                "scores": [[s for *_, s in segs] for _, segs in found]})

    fitted = train.mapInPandas(measure, "label bigint, n bigint, scores array<double>").toPandas()
    calm = fitted[fitted["label"] == 0]
    # High segments of clean text thin out as rate * exp(-decay * score) a word; both by maximum likelihood.
    chance = np.array([s for scores in calm["scores"] for s in scores if s > LEAST])
    model.decay = (chance.size + 1) / (float((chance - LEAST).sum()) + 1)
    model.rate = (chance.size + 1) / max(int(calm["n"].sum()), 1) * exp(model.decay * LEAST)
    x = np.array([model.evidence(n, scores) for n, scores in zip(fitted["n"], fitted["scores"])])
    model.slope, model.offset = _logistic(x, fitted["label"].to_numpy(dtype=float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1 and higher for toxic texts, to every row.

    NULL and empty texts score like clean ones; repeated rows score alike.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    return docs.withColumn("score", score(F.col(text_col)))


def toxic_passages(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per significant passage: id, first word, end word (exclusive) and its surprise above chance."""
    @F.pandas_udf("array<struct<first: int, end: int, surprise: double>>")
    def find(texts: pd.Series) -> pd.Series:
        found = map(model.passages, texts)
        return pd.Series([[(a, b, model.surprise(n, s)) for a, b, s in segs if model.surprise(n, s) > SIGNIFICANT] for n, segs in found])

    return docs.select(F.col(id_col), F.inline(find(F.col(text_col))))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out third."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return (score_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, labels))
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= REJECT_AT).cast("int").alias("predicted")))
