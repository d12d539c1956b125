"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages, and only the document is labelled. Every
passage is encoded, a gated attention (Ilse et al., 2018) learns which
passages tell the quality of the whole, and the attention-weighted mean of
the encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm.labelled import held_out, training_texts
from dimflow.session import read_table

#: Words in a passage.
PASSAGE = 64

#: Labelled documents that the model is fitted on at most.
MAX_LABELLED = 4_000

FEATURES, ENCODED, GATE, STEPS, RATE = 8, 8, 6, 300, 0.05


def passages(text: str | None) -> np.ndarray:
    """One row of features for each passage; an empty text is one passage of zeros."""
    words = (text or "").split()
    rows = []
    for at in range(0, len(words), PASSAGE):
        some = words[at:at + PASSAGE]
        n, letters = len(some), "".join(some)
        rows.append((1.0, len(set(some)) / n, sum(map(eq, some, some[1:])) / n, sum(map(str.isupper, some)) / n,
                     sum(map(str.isalpha, some)) / n, sum(map(str.isalnum, some)) / n,
                     len(letters) / n / 10, n / PASSAGE))
    return np.array(rows or [(0.0,) * FEATURES], dtype=np.float64)


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    # Small matrices: einsum starts no threads of its own inside a Spark process.
    return np.einsum("ij,jk->ik", a, b)


class QualityModel:
    """Encoder, gated attention and scorer; ``weights`` are plain arrays."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed).normal
        self.weights = {"encode": draw(0, 0.5, (FEATURES, ENCODED)), "tanh": draw(0, 0.5, (ENCODED, GATE)),
                        "gate": draw(0, 0.5, (ENCODED, GATE)), "attend": draw(0, 0.5, (GATE, 1)),
                        "score": draw(0, 0.5, (ENCODED, 1)), "offset": np.zeros((1, 1))}
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for the passages ``x`` of the bags that begin at ``starts``."""
        w, bag = self.weights, np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
        h = np.tanh(_times(x, w["encode"]))
        t, g = np.tanh(_times(h, w["tanh"])), 1 / (1 + np.exp(-_times(h, w["gate"])))
        e = _times(t * g, w["attend"])
        e = np.exp(e - np.maximum.reduceat(e, starts)[bag])
        a = e / np.add.reduceat(e, starts)[bag]
        z = np.add.reduceat(a * h, starts)
        return {"bag": bag, "h": h, "t": t, "g": g, "a": a, "z": z,
                "p": 1 / (1 + np.exp(-np.clip(_times(z, w["score"]) + w["offset"], -30, 30)))}

    def gradient(self, x: np.ndarray, starts: np.ndarray, y: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the weighted log loss."""
        w, f = self.weights, self.forward(x, starts)
        d = importance * (f["p"] - y)
        dz = (d * w["score"].T)[f["bag"]]
        da = (dz * f["h"]).sum(axis=1, keepdims=True)
        de = f["a"] * (da - np.add.reduceat(f["a"] * da, starts)[f["bag"]])
        dt, dg = de * w["attend"].T * f["g"] * (1 - f["t"] ** 2), de * w["attend"].T * f["t"] * f["g"] * (1 - f["g"])
        dh = f["a"] * dz + _times(dt, w["tanh"].T) + _times(dg, w["gate"].T)
        return {"encode": _times(x.T, dh * (1 - f["h"] ** 2)), "tanh": _times(f["h"].T, dt), "gate": _times(f["h"].T, dg),
                "attend": _times((f["t"] * f["g"]).T, de), "score": _times(f["z"].T, d), "offset": d.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray) -> QualityModel:
        """Train on all bags at once with Adam, both classes weighing the same."""
        x, starts = np.concatenate(bags), np.cumsum([0, *(len(b) for b in bags[:-1])])
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        x, y = (x - self.mean) / self.scale, labels.reshape(-1, 1).astype(float)
        importance = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, STEPS + 1):
            for k, g in self.gradient(x, starts, y, importance).items():
                g = g + 1e-5 * self.weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                self.weights[k] = self.weights[k] - RATE * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
        return self

    def score(self, text: str | None) -> float:
        return float(self.forward((passages(text) - self.mean) / self.scale, np.array([0]))["p"][0, 0])


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", max_labelled: int = MAX_LABELLED) -> QualityModel:
    """Learn from at most ``max_labelled`` labelled documents outside the held-out third.

    Without any, the model keeps its first weights.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"].astype("int64"), "bag": [passages(t).ravel() for t in batch["text"]]})

    rows = training_texts(docs, labels, label, max_labelled).mapInPandas(encode, "label bigint, bag array<double>").toPandas()
    bags = [np.asarray(b).reshape(-1, FEATURES) for b in rows["bag"]]
    return QualityModel().fit(bags, rows["label"].to_numpy()) if bags else QualityModel()


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1 and higher for better texts, to every row; NULL counts as an empty text."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return docs.withColumn("score", score(F.col(text_col)))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out third."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return (score_quality(docs.select("doc_id", "text"), fit_quality(docs, labels))
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
