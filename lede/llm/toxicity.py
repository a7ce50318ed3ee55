"""Toxicity scores by weak supervision.

Voters label every text, a generative model works out how far each can be
trusted, and a linear classifier learns from the labels that this model infers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lede.llm.labelled import labelled_sample
from lede.llm.staging import write_stage
from lede.llm.voters import LEXICONS, Lexicon, toxic_stems, vote_matrix

SAMPLE_ROWS = 20_000
TRAINING_ROWS = 20_000
EM_ROUNDS = 50


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


class LabelModel:
    """Estimates, without labels, how often each voter fires on toxic and on clean texts.

    A two-class mixture is fitted to the counts of vote patterns by expectation
    maximization. Voters that agree more than their classes explain are
    correlated; each voter's evidence is divided by its number of effective
    copies, so one signal seen by many voters isn't counted many times.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        votes = vote_matrix(codes)
        self.weights = np.ones(votes.shape[1])
        toxic = np.clip(votes[:, LEXICONS:].mean(1), 0.001, 0.9)  # repeated, varied and dense insults
        for _ in range(EM_ROUNDS):
            mass = np.stack([(1 - toxic) * counts, toxic * counts]) + 1e-9
            self.prior = mass.sum(1) / mass.sum()
            self.rates = (mass @ votes + [[0.001], [0.5]]) / (mass.sum(1, keepdims=True) + 1)
            self.weights = 1 / self.copies(votes, mass)
            toxic = self.posterior(codes)

    def copies(self, votes: np.ndarray, mass: np.ndarray) -> np.ndarray:
        """One plus the sum of each voter's positive correlations with others within a class."""
        shares = mass / mass.sum()
        centred = [votes - rates for rates in self.rates]
        covariance = sum((part * share[:, None]).T @ part for part, share in zip(centred, shares, strict=True))
        scale = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
        return np.clip(covariance / np.outer(scale, scale), 0, 1).sum(0).clip(1)

    def posterior(self, codes: np.ndarray) -> np.ndarray:
        """The probability that texts with these votes are toxic."""
        votes, rates = vote_matrix(codes), np.clip(self.rates, 1e-6, 1 - 1e-6)
        fired, silent = np.log(rates[1] / rates[0]), np.log((1 - rates[1]) / (1 - rates[0]))
        evidence = (votes * fired + (1 - votes) * silent) @ self.weights
        return sigmoid(evidence + np.log(self.prior[1] / self.prior[0]))


def text_features(hits: list[np.ndarray], votes: np.ndarray, entries: int) -> np.ndarray:
    """Which entries each text has, and which patterns fire."""
    matrix = np.zeros((len(hits), entries))
    for row, found in zip(matrix, hits, strict=True):
        row[found] = 1
    return np.hstack([matrix, vote_matrix(votes)])


def fit_linear(features: np.ndarray, targets: np.ndarray, rows: np.ndarray, steps: int = 400) -> np.ndarray:
    """Logistic regression on probabilities as targets; the last weight is the intercept."""
    data = np.hstack([features, np.ones((len(features), 1))])
    weights, speed = np.zeros(data.shape[1]), np.zeros(data.shape[1])
    total = rows.sum()
    for _ in range(steps):
        slope = data.T @ (rows * (sigmoid(data @ weights) - targets)) / total + 1e-5 * weights
        speed = 0.9 * speed - 2.0 * slope
        weights += speed
    return weights


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of every whole text.

    Labels only help to find a corpus's own insults, in a sample of at most
    SAMPLE_ROWS labelled texts outside the held-out fold. Votes are counted over
    all documents; the driver gets one count for each combination of votes, and
    at most TRAINING_ROWS texts' hits to train on. Null and empty texts score as
    texts without insults, and repeated rows score alike. Without labels the
    voters use the general lexicon alone.
    """
    lexicon_stems = toxic_stems(write_stage(labelled_sample(docs, labels, "toxic", SAMPLE_ROWS), "labelled"))

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(lexicon_stems)
        for batch in batches:
            texts = batch["text"].fillna("")
            hits = [lexicon.hits(text) for text in texts]
            votes = [lexicon.votes(found, text.count(" ") + 1) for found, text in zip(hits, texts, strict=True)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "votes": votes, "hits": [sorted(set(found)) for found in hits]})

    ids = docs.select(F.col("doc_id").cast("string"), "text")
    voted = write_stage(ids.mapInPandas(vote, "doc_id string, votes int, hits array<int>"), "votes")
    patterns = voted.groupBy("votes").count().toPandas()
    if patterns.empty:
        return voted.select(F.col("doc_id").cast("long"), F.lit(0.0).alias("score"))
    model = LabelModel(patterns["votes"].to_numpy(), patterns["count"].to_numpy(dtype=float))

    kinds = voted.groupBy("votes", "hits").count()
    # A random draw by hash, in which frequent kinds are likelier; it favours no kind of insult.
    chance = (F.xxhash64("votes", "hits").bitwiseAND((1 << 52) - 1) + 1) / float(1 << 52)
    training = kinds.orderBy(-F.log(chance) / F.sqrt("count"), "hits").limit(TRAINING_ROWS).toPandas()
    entries = len(Lexicon(lexicon_stems).entries)
    weights = fit_linear(
        text_features(training["hits"].tolist(), training["votes"].to_numpy(), entries),
        model.posterior(training["votes"].to_numpy()),
        np.sqrt(training["count"].to_numpy(dtype=float)),
    )

    @F.pandas_udf("double")
    def score(hits: pd.Series, votes: pd.Series) -> pd.Series:
        features = text_features(hits.tolist(), votes.to_numpy(), entries)
        return pd.Series(sigmoid(features @ weights[:-1] + weights[-1]))

    return voted.select(F.col("doc_id").cast("long"), score("hits", "votes").alias("score"))
