"""Toxicity by a chain of linear classifiers.

The categories are predicted one after the other. Each model sees the text and
what the earlier models said about it. While training, "what they said" comes
from models that did not see the row (out-of-fold predictions), so that a later
model learns how far it can trust the earlier ones on new texts.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.llm.words import hash_words, split_words

# Category names in chain order, and the condition on a label row that means "yes".
CATEGORIES = {"low_quality": "quality = 0", "toxic": "toxic = 1"}
THRESHOLD = 0.5

# The models are fitted on at most this many labelled documents, drawn by a hash of the id.
SAMPLE_ROWS = 8_000
FEATURE_BITS = 20
STEM_BYTES = (4, 5, 6)
FOLDS = 3
ROUNDS = 120
LEAST_DOCUMENTS = 3


def features(text: str | None) -> np.ndarray:
    """Hashed words of a text and the beginnings of its longer words, each once."""
    words = set(split_words(text))
    stems = {word[:n] + b"*" for word in words for n in STEM_BYTES if len(word) > n}
    return np.unique(hash_words([*words, *stems]) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


class Linear:
    """Logistic regression on present features, each scaled by how one-sided it is."""

    def __init__(self, rows: list[np.ndarray], extra: np.ndarray, wanted: np.ndarray):
        yes, every = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)
        for row, label in zip(rows, wanted, strict=True):
            every[row] += 1
            yes[row] += label
        n_yes = wanted.sum()
        scale = np.log((yes + 0.5) / (n_yes + 1)) - np.log((every - yes + 0.5) / (len(rows) - n_yes + 1))
        # A feature whose rate hardly differs between the classes only adds noise.
        spread = np.sqrt(1 / (yes + 0.5) + 1 / (every - yes + 0.5))
        scale[(every < LEAST_DOCUMENTS) | (np.abs(scale) < 3 * spread)] = 0
        used = np.flatnonzero(scale)
        column = np.full(1 << FEATURE_BITS, -1)
        column[used] = np.arange(len(used))
        kept = [column[row][scale[row] != 0] for row in rows]
        flat = np.concatenate([*kept, np.zeros(0, int)])
        owner = np.repeat(np.arange(len(rows)), [len(row) for row in kept])
        value = scale[used]
        weight, more, bias = np.zeros(len(used)), np.zeros(extra.shape[1]), 0.0
        slopes = np.full(len(used) + len(more) + 1, 1e-8)
        for _ in range(ROUNDS):
            score = np.bincount(owner, (weight * value)[flat], len(rows)) + extra @ more + bias
            miss = wanted - 1 / (1 + np.exp(-np.clip(score, -30, 30)))
            slope = np.concatenate([
                np.bincount(flat, miss[owner], len(used)) * value - 0.1 * weight, miss @ extra - 0.1 * more, [miss.sum()]])
            slopes += slope**2
            step = 0.3 * slope / np.sqrt(slopes)
            weight, more, bias = weight + step[:len(used)], more + step[len(used):-1], bias + step[-1]
        self.weights = np.zeros(1 << FEATURE_BITS, np.float32)
        self.weights[used] = weight * value
        self.more, self.bias = more, bias

    def probability(self, row: np.ndarray, extra: list[float]) -> float:
        score = np.clip(self.weights[row].sum() + self.bias + np.dot(extra, self.more), -30, 30)
        return float(1 / (1 + np.exp(-score)))


class Chain:
    """One linear model per category; each gets the probabilities of those before it."""

    def __init__(self, rows: list[np.ndarray], labels: np.ndarray):
        self.models = []
        said = np.zeros((len(rows), 0))
        fold = np.arange(len(rows)) % FOLDS
        for k in range(labels.shape[1]):
            self.models.append(Linear(rows, said, labels[:, k]))
            if k + 1 == labels.shape[1]:
                break
            column = np.zeros((len(rows), 1))
            for held in range(FOLDS):
                seen, new = np.flatnonzero(fold != held), np.flatnonzero(fold == held)
                model = Linear([rows[i] for i in seen], said[seen], labels[seen, k])
                column[new, 0] = [model.probability(rows[i], said[i].tolist()) for i in new]
            said = np.hstack([said, column])

    def probabilities(self, text: str | None) -> list[float]:
        row, said = features(text), []
        for model in self.models:
            said.append(model.probability(row, said))
        return said


def fit(docs: DataFrame, labels: DataFrame, categories: dict[str, str] = CATEGORIES,
        sample_rows: int = SAMPLE_ROWS) -> Chain:
    """Fit the chain on a bounded sample of labelled documents (``doc_id``, ``text``).

    One task fits it, since the sample is small; the driver only gets the weights.
    """
    chosen = (labels.where("doc_id is not null").dropDuplicates(["doc_id"])
              .select("doc_id", *[F.coalesce(F.expr(rule), F.lit(False)).cast("double").alias(name)
                                  for name, rule in categories.items()])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(row=[features(text) for text in batch["text"]])

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [batch for batch in batches if len(batch)]
        if not held:
            return
        rows = pd.concat(held).sort_values("doc_id")
        chain = Chain(list(rows["row"]), rows[list(categories)].to_numpy(float))
        yield pd.DataFrame({"chain": [pickle.dumps(chain)]})

    kinds = "".join(f", `{name}` double" for name in categories)
    # The sample is bounded, so it can be sent to where the texts are.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
            .mapInPandas(run, f"doc_id long{kinds}, row array<int>"))
    found = rows.repartition(1).mapInPandas(train, "chain binary").first()
    return pickle.loads(found.chain) if found else Chain([], np.zeros((0, len(categories))))


def classify(docs: DataFrame, labels: DataFrame, categories: dict[str, str] = CATEGORIES,
             threshold: float = THRESHOLD) -> DataFrame:
    """Probability of each category for every whole text.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and the columns
    that the categories' conditions name. Returns ``doc_id``, one column per
    category, and ``rejected``: whether the last category exceeds ``threshold``.
    There is one row per row of ``docs``, repeated ones included; other columns are
    left out. A missing text is judged as an empty one. Without labels nothing is
    rejected.
    """
    chain = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, categories))
    names = list(categories)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame([chain.value.probabilities(text) for text in batch["text"]], columns=names)
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = rows.mapInPandas(run, "doc_id long" + "".join(f", `{name}` double" for name in names))
    return scored.withColumn("rejected", F.col(names[-1]) > threshold)


def documents_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Categories of the whole ``documents`` table, learned from ``labels``."""
    return classify(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                    spark.read.parquet(f"{sf_dir}/labels.parquet"))
