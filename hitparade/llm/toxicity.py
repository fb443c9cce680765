"""Toxicity categories predicted by a chain of linear classifiers.

Categories go together: a threat is seldom polite otherwise. A classifier chain
uses that. It predicts the categories one after the other, and each model sees
the probabilities of the earlier ones besides the text. In training those
probabilities come from models that have not seen the document (out-of-fold
predictions); otherwise later models would trust them too much.

Text features are words and word beginnings, which also cover inflected forms.
Training uses a bounded sample of the labelled documents; the model is small
and scores every document in one pass.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.llm.batches import slices
from hitparade.plans.workspace import checkpointed

#: Labelled documents used for training at most, on average: half with and half without any category.
TRAINING_DOCS = 12_000
FEATURES = 600
MIN_FEATURE_DOCS = 5
FOLDS = 3
STEMS = (4, 5, 6)
WORD = re.compile(r"\w+")


def text_features(text: str) -> set[str]:
    """The text's words, and the beginnings of longer words marked with a star."""
    words = set(WORD.findall(text.lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) >= n} for n in STEMS))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_linear(x: np.ndarray, y: np.ndarray, steps: int = 300, decay: float = 1e-4) -> np.ndarray:
    """Logistic regression by accelerated gradient steps; the last weight is the constant.

    Both classes weigh the same. With one class only, the constant answers alone.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    weights = np.zeros(x.shape[1], np.float32)
    if not len(y) or y.min() == y.max():
        weights[-1] = 10 if len(y) and y[0] else -10
        return weights
    share = np.where(y > 0, 0.5 / y.mean(), 0.5 / (1 - y.mean())).astype(np.float32) / len(y)
    # The curvature is at most a quarter of the largest eigenvalue; rows' mean squares bound it.
    rate = 4 / float((share * (x * x).sum(axis=1)).sum())
    ahead = weights.copy()
    for k in range(steps):
        slope = x.T @ (share * (_sigmoid(x @ ahead) - y)) + decay * ahead
        new = ahead - rate * slope
        ahead = new + k / (k + 3) * (new - weights)
        weights = new
    return weights


def _predict(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _sigmoid(x @ weights[:-1] + weights[-1])


@dataclass(frozen=True)
class Chain:
    """Category names in order, the features' columns, and one weight vector per category."""

    categories: tuple[str, ...]
    columns: dict[str, int]
    weights: tuple[np.ndarray, ...]

    def matrix(self, texts: list[str]) -> np.ndarray:
        x = np.zeros((len(texts), len(self.columns)), np.float32)
        for row, text in enumerate(texts):
            for feature in text_features(text) & self.columns.keys():
                x[row, self.columns[feature]] = 1
        return x

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """One column per category, each fed to the models after it."""
        x = self.matrix(texts)
        for weights in self.weights:
            x = np.hstack([x, _predict(x, weights).astype(np.float32)[:, None]])
        return x[:, len(self.columns) :]


def _fit_weights(x: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, ...]:
    fold = np.arange(len(x)) % FOLDS
    found = []
    for y in labels.T:
        unseen = np.zeros((len(x), 1), np.float32)
        for f in range(FOLDS):
            unseen[fold == f, 0] = _predict(x[fold == f], fit_linear(x[fold != f], y[fold != f]))
        found.append(fit_linear(x, y))
        x = np.hstack([x, unseen])
    return tuple(found)


def training_sample(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...], size: int) -> DataFrame:
    """text and categories (0 or 1) of about ``size`` labelled documents at most, chosen by a hash of doc_id."""
    usable = labels.select("doc_id", *[F.col(c).cast("int") for c in categories]).dropna()
    toxic = F.greatest(*categories, F.lit(0)) > 0
    n_toxic, n_clean = usable.agg(F.count_if(toxic), F.count_if(~toxic)).first()
    share = F.when(toxic, size / 2 / max(1, n_toxic)).otherwise(size / 2 / max(1, n_clean))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), 1_000_000) < share * 1_000_000)
    texts = docs.select("doc_id", "text").where("text is not null")
    # The sample has a fixed size, so it can be sent to wherever the texts are.
    return texts.join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id")).select("text", *categories)


def _telling_features(sample: DataFrame, categories: tuple[str, ...]) -> list[str]:
    """The features whose share of toxic documents is farthest from the overall share."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            seen, bad = Counter(), Counter()
            for text, is_toxic in zip(batch["text"], batch[list(categories)].any(axis=1)):
                found = text_features(text)
                seen.update(found)
                if is_toxic:
                    bad.update(found)
            yield pd.DataFrame([(f, n, bad[f]) for f, n in seen.items()], columns=["feature", "docs", "toxic_docs"])

    share = sample.agg(F.avg((F.greatest(*categories, F.lit(0)) > 0).cast("int"))).first()[0] or 0.0
    counts = sample.mapInPandas(run, "feature string, docs long, toxic_docs long").groupBy("feature").agg(
        F.sum("docs").alias("docs"), F.sum("toxic_docs").alias("toxic_docs"))
    worth = F.abs(F.col("toxic_docs") - F.col("docs") * share) / F.sqrt("docs")
    best = counts.where(F.col("docs") >= MIN_FEATURE_DOCS).orderBy(worth.desc(), "feature").limit(FEATURES)
    return [r["feature"] for r in best.collect()]


def fit_chain(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...],
              training_docs: int = TRAINING_DOCS) -> Chain:
    """Learn the chain from ``labels`` (doc_id and one 0/1 column per category).

    Rows with a null label are left out. A category without examples gets
    probability near 0.
    """
    return fit_sample(training_sample(docs, labels, categories, training_docs), categories)


def fit_sample(sample: DataFrame, categories: tuple[str, ...]) -> Chain:
    """Learn the chain from all of ``sample``: text and one 0/1 column per category, of bounded size."""
    sample = checkpointed(sample.select("text", *categories))
    columns = {f: i for i, f in enumerate(_telling_features(sample, categories))}
    names = [f"y{i}" for i in range(len(categories))]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            found = [[columns[f] for f in text_features(t) & columns.keys()] for t in batch["text"]]
            yield pd.DataFrame({"found": found, **{n: batch[c] for n, c in zip(names, categories)}})

    # At most the size of the sample, with a few small numbers per document.
    rows = sample.mapInPandas(run, ", ".join(["found array<int>", *[f"{n} int" for n in names]])).toPandas()
    x = np.zeros((len(rows), len(columns)), np.float32)
    for row, found in enumerate(rows["found"]):
        x[row, found] = 1
    return Chain(categories, columns, _fit_weights(x, rows[names].to_numpy(np.float32).reshape(len(rows), len(names))))


def score(docs: DataFrame, chain: Chain) -> DataFrame:
    """doc_id and the probability of every category, for every document.

    A null text counts as empty. Repeated rows are scored one by one, other
    columns are ignored, and an empty table gives an empty result.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            found = chain.probabilities([t or "" for t in batch["text"]]).astype(float)
            yield pd.DataFrame({"doc_id": batch["doc_id"], **{c: found[:, i] for i, c in enumerate(chain.categories)}})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        run, ", ".join([f"doc_id {kind}", *[f"{c} double" for c in chain.categories]])
    )


def find_toxic(docs: DataFrame, chain: Chain, threshold: float = 0.5) -> DataFrame:
    """The documents with at least one category above ``threshold``, with all probabilities."""
    return score(docs, chain).where(F.greatest(*chain.categories, F.lit(0.0)) > threshold)
