"""Document quality by a small network over pooled word vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lede.llm.labelled import labelled_sample
from lede.llm.word_vectors import pooled_vectors, train_vectors

SAMPLE_ROWS = 20_000
HIDDEN = 32
EPOCHS = 60
BATCH = 256
CALIBRATION_SHARE = 0.2


def logistic_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - labels * logits))


@dataclass
class Network:
    """Two layers with a ReLU between them, standardized inputs and a temperature."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def hidden(self, inputs: np.ndarray) -> np.ndarray:
        return np.maximum(inputs @ self.weights[0] + self.weights[1], 0)

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return self.hidden((vectors - self.mean) / self.scale) @ self.weights[2] + self.weights[3]

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(vectors) / self.temperature, -30, 30)))


def train_network(vectors: np.ndarray, labels: np.ndarray) -> Network:
    """Fit by Adam on most rows; the rest choose the temperature with the least loss."""
    random = np.random.default_rng(0)
    order = random.permutation(len(labels))
    held = order[: int(len(order) * CALIBRATION_SHARE)]
    rows = order[len(held) :]
    inputs = vectors.shape[1]
    network = Network(
        vectors[rows].mean(0),
        vectors[rows].std(0) + 1e-6,
        [random.normal(0, (2 / inputs) ** 0.5, (inputs, HIDDEN)), np.zeros(HIDDEN), random.normal(0, 0.1, HIDDEN), np.zeros(1)],
    )
    data = (vectors - network.mean) / network.scale
    first, second, step = [np.zeros_like(w) for w in network.weights], [np.zeros_like(w) for w in network.weights], 0
    for _ in range(EPOCHS):
        random.shuffle(rows)
        for start in range(0, len(rows), BATCH):
            batch = rows[start : start + BATCH]
            hidden = network.hidden(data[batch])
            error = 1 / (1 + np.exp(-np.clip(hidden @ network.weights[2] + network.weights[3], -30, 30))) - labels[batch]
            back = error[:, None] * network.weights[2] * (hidden > 0)
            slopes = [data[batch].T @ back, back.sum(0), hidden.T @ error, error.sum(keepdims=True)]
            step += 1
            for weight, slope, mean, square in zip(network.weights, slopes, first, second, strict=True):
                slope = slope / len(batch) + 1e-4 * weight
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                weight -= 0.003 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    if len(held):
        logits = network.logits(vectors[held])
        network.temperature = min(np.geomspace(0.25, 8, 41), key=lambda t: logistic_loss(logits / t, labels[held]))
    return network


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier good) of every whole text.

    Word vectors come from all documents. The network learns from at most
    SAMPLE_ROWS labelled texts outside the held-out fold, whose pooled vectors are
    all that reaches the driver. Null and empty texts have a zero vector and
    score like any text of no direction; repeated rows score alike. Without
    labels every score is 0.5.
    """
    context = docs.sparkSession.sparkContext
    vectors = context.broadcast(train_vectors(docs))  # a few MB, whatever the corpus

    @F.pandas_udf("array<float>")
    def pooled(texts: pd.Series) -> pd.Series:
        return pd.Series(list(pooled_vectors(texts, vectors.value)))

    sample = labelled_sample(docs, labels, "quality", SAMPLE_ROWS).select("label", pooled("text").alias("vector")).toPandas()
    if sample.empty:
        return docs.select("doc_id", F.lit(0.5).alias("score"))
    network = train_network(np.stack(sample["vector"]), sample["label"].to_numpy(dtype=float))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(network.probabilities(pooled_vectors(texts, vectors.value)))

    return docs.select("doc_id", score("text").alias("score"))
