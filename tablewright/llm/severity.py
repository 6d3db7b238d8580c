"""Predict how toxic documents are, with an ordinal regression on the words that toxic documents share.

The grades are ordered: 0 for clean, then 1 to 3. The model has one weight per feature, shared by all grades, and one
threshold per step between grades: P(grade >= k) = sigmoid(score - threshold_k). Its result is the expected grade.
Features are words and word beginnings, the latter for inflected forms.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.text import documents, stored

#: Labelled documents that the model is fitted on, at most; each distinct text counts once.
SAMPLE = 10_000
#: Features kept, at most: the ones that tell toxic documents best.
MAX_FEATURES = 2_000
#: Marked words in a document labelled toxic from which it gets grade 2 and grade 3. The labels only say yes or no.
GRADE_STEPS = (3, 6)
GRADES = len(GRADE_STEPS) + 1
BEGINNINGS = range(4, 8)
REMEMBERED = 1_000_000

_WORD = re.compile(r"[^\W\d_]+")


def features_of(word: str) -> list[str]:
    """The word's beginnings from short to long, then the word itself."""
    return [*(word[:n] + "*" for n in BEGINNINGS if n <= len(word)), word]


@dataclass
class SeverityModel:
    """Weights by feature, and one threshold per grade above 0, in rising order."""

    weights: dict[str, float]
    thresholds: list[float]
    known: dict[str, tuple[str, ...]] = field(default_factory=dict, repr=False)

    def marks(self, text: str | None) -> Counter:
        """How often each of the model's features stands in a text. Only the most general one of a word counts."""
        found: Counter = Counter()
        for word in _WORD.findall((text or "").lower()):
            own = self.known.get(word)
            if own is None:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                own = self.known[word] = tuple(f for f in features_of(word) if f in self.weights)[:1]
            if own:
                found[own[0]] += 1
        return found

    def at_least(self, text: str | None) -> np.ndarray:
        """P(grade >= k) for k = 1, 2, ..."""
        score = sum(self.weights[f] * np.log1p(n) for f, n in self.marks(text).items())
        return 1 / (1 + np.exp(np.clip(np.array(self.thresholds) - score, -50, 50)))


def _count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        n = {True: Counter(), False: Counter()}
        for text, toxic in zip(batch["text"], batch["toxic"]):
            n[bool(toxic)].update({f for w in set(_WORD.findall(text.lower())) for f in features_of(w)})
        rows = [(f, n[True][f], n[False][f]) for f in n[True]] + [(f, 0, c) for f, c in n[False].items() if f not in n[True]]
        yield pd.DataFrame(rows, columns=["feature", "toxic", "clean"])


def _count_marks(batches: Iterator[pd.DataFrame], model: SeverityModel) -> Iterator[pd.DataFrame]:
    for batch in batches:
        marks = [model.marks(text) for text in batch["text"]]
        yield pd.DataFrame({"toxic": batch["toxic"].astype(bool), "features": [list(m) for m in marks],
                            "counts": [list(m.values()) for m in marks]})


def fit_ordinal(x: np.ndarray, grades: np.ndarray, steps: int = 400, rate: float = 0.5, decay: float = 1e-4
                ) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of a cumulative-link model, by gradient descent with momentum and non-negative gaps."""
    weights, thresholds = np.zeros(x.shape[1]), np.arange(1.0, GRADES + 1)
    reached = grades[:, None] >= np.arange(1, GRADES + 1)
    speed_w, speed_t = np.zeros_like(weights), np.zeros_like(thresholds)
    for _ in range(steps):
        expected = 1 / (1 + np.exp(np.clip(thresholds - (x @ weights)[:, None], -50, 50)))
        error = (expected - reached) / len(x)
        speed_w = 0.9 * speed_w - rate * (x.T @ error.sum(1) + decay * weights)
        speed_t = 0.9 * speed_t + rate * error.sum(0)
        weights, thresholds = weights + speed_w, np.maximum.accumulate(thresholds + speed_t)
    return weights, thresholds


def train(docs: DataFrame, labels: DataFrame) -> SeverityModel:
    """Fit on at most ``SAMPLE`` distinct texts of labelled documents, picked by the hash of their text.

    Rows without a text, an id or a label are left out. With no toxic or no clean document, nothing can be learned: the
    model then has no features and predicts grade 0.
    """
    # Only hashes of the texts are shuffled to meet their labels.
    versions = docs.where(F.col("text").isNotNull()).select("doc_id", F.xxhash64("text").alias("version"))
    labelled = versions.join(labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic"), "doc_id")
    picked = (labelled.groupBy("version").agg(F.max("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
              .orderBy("version").limit(SAMPLE))
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
                    .select("text", F.col("toxic") > 0).toDF("text", "toxic").repartition(12), "labelled-sample")
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(True, 0), sizes.get(False, 0)
    nothing = SeverityModel({}, [50.0] * GRADES)
    if not n_toxic or not n_clean:
        return nothing
    share = (F.col("toxic") + 0.5) / n_toxic / ((F.col("clean") + 0.5) / n_clean)
    typical = (sample.mapInPandas(_count_features, "feature string, toxic long, clean long")
               .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
               .where((F.col("toxic") >= max(3, 0.01 * n_toxic)) & (share > 20))
               .orderBy(F.col("toxic").desc(), "feature").limit(MAX_FEATURES).collect())
    names = {r["feature"]: k for k, r in enumerate(typical)}
    if not names:
        return nothing
    marks = sample.mapInPandas(partial(_count_marks, model=SeverityModel(dict.fromkeys(names, 0.0), [])),
                               "toxic boolean, features array<string>, counts array<long>").toPandas()
    x = np.zeros((len(marks), len(names)), dtype="f4")
    for row, (features, counts) in enumerate(zip(marks["features"], marks["counts"])):
        x[row, [names[f] for f in features]] = np.log1p(np.asarray(counts, dtype="f4"))
    marked = marks["counts"].map(sum).to_numpy()
    grades = np.where(marks["toxic"], 1 + np.searchsorted(GRADE_STEPS, marked, side="right"), 0)
    weights, thresholds = fit_ordinal(x, grades)
    return SeverityModel(dict(zip(names, map(float, weights))), [float(t) for t in thresholds])


def _predict(batches: Iterator[pd.DataFrame], model: SeverityModel) -> Iterator[pd.DataFrame]:
    for batch in batches:
        chances = np.array([model.at_least(text) for text in batch["text"]]).reshape(-1, GRADES)
        yield pd.DataFrame({"doc_id": batch["doc_id"], "severity": chances.sum(1), "grade": (chances >= 0.5).sum(1),
                            "toxic": chances[:, 0] >= 0.5})


def predict(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Per row of (doc_id, text): expected severity from 0 to 3, the median grade and whether it is toxic at all.

    A null or empty text has no features and gets the base rate. Repeated rows are repeated.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        partial(_predict, model=model), "doc_id long, severity double, grade int, toxic boolean")


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Severity of every document, from a model fitted on the labelled ones."""
    docs = documents(spark, folder)
    return predict(docs, train(docs, spark.read.parquet(f"{folder}/labels.parquet")))
