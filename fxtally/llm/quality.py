"""Text quality by a convolutional network over bytes, in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally.llm.common import doc_fold, documents, text_bytes

#: Bytes a filter sees, number of filters, and bytes between chunks, each two strides long.
WIDTH, FILTERS, STRIDE = 5, 16, 512
#: Labelled documents that the network learns from, at most.
TRAIN_DOCS = 4000
#: Passes over the sample, documents per step, learning rate.
EPOCHS, BATCH, RATE = 8, 32, 0.01
#: Documents scoring lower are taken for low quality.
THRESHOLD = 0.3
#: Inputs are bytes, and 256 more for bytes that repeat what stood shortly before.
SYMBOLS = 512
#: Distances at which a repeated run of four bytes is noticed.
LAGS = range(2, 17)


def symbols(text: bytes) -> np.ndarray:
    """Bytes of a text, raised by 256 where the last four also stood a short way before."""
    data = np.frombuffer(b"\0" * (WIDTH - 1) + text + b"\0", np.uint8)
    out = data.astype(np.int64)
    if len(data) > 4:
        four = data[3:].astype(np.uint32)
        for i in range(3):
            four |= data[i : len(data) - 3 + i].astype(np.uint32) << np.uint32(8 * (i + 1))
        again = np.zeros(len(four), bool)
        for lag in LAGS:
            again[lag:] |= four[lag:] == four[:-lag]
        out[3:][again] += 256
    return out


@dataclass
class ByteNetwork:
    """Filters over bytes, largest response per chunk, then one logistic unit.

    The unit sees, for every filter, the largest and the mean of the chunks'
    responses, so both a short bad passage and its share of the text count.
    """

    filters: np.ndarray  # WIDTH x SYMBOLS x FILTERS
    bias: np.ndarray  # FILTERS
    weights: np.ndarray  # 2 * FILTERS + 1

    @classmethod
    def fresh(cls, seed: int = 7) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        filters = rng.normal(0, 0.1, (WIDTH, SYMBOLS, FILTERS)).astype(np.float32)
        return cls(filters, np.zeros(FILTERS, np.float32), rng.normal(0, 0.1, 2 * FILTERS + 1).astype(np.float32))

    def pooled(self, text: bytes, places: bool = False) -> tuple[np.ndarray, np.ndarray | None, np.ndarray]:
        """Largest response of each filter in each chunk, where it was, and the inputs."""
        x = symbols(text)
        n = len(x) - WIDTH + 1
        top, spots = [], []
        for start in range(0, n, STRIDE):
            stop = min(start + STRIDE, n)
            response = self.filters[0].take(x[start:stop], axis=0)
            for k in range(1, WIDTH):
                response += self.filters[k].take(x[start + k : stop + k], axis=0)
            top.append(response.max(axis=0))
            if places:
                spots.append(response.argmax(axis=0) + start)
        top = np.stack(top)
        spots = np.stack(spots) if places else None
        if len(top) > 1:  # a chunk is two neighbouring strides, each read once
            if places:
                spots = np.where(top[:-1] >= top[1:], spots[:-1], spots[1:])
            top = np.maximum(top[:-1], top[1:])
        return np.tanh(np.maximum(top + self.bias, 0)), spots, x

    def features(self, top: np.ndarray) -> np.ndarray:
        return np.concatenate([top.max(axis=0), top.mean(axis=0), [1]]).astype(np.float32)

    def score(self, text: bytes) -> float:
        """Probability that a whole text is of high quality."""
        top, _, _ = self.pooled(text)
        return float(1 / (1 + np.exp(-np.clip(self.features(top) @ self.weights, -30, 30))))


def train(samples: list[tuple[bytes, int]]) -> ByteNetwork:
    """Learn a network from texts and labels 0 or 1, by Adam on the log loss."""
    net, rng = ByteNetwork.fresh(), np.random.default_rng(11)
    params = [net.filters, net.bias, net.weights]
    state = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(samples))
        for i in range(0, len(order), BATCH):
            grads, batch = [np.zeros_like(p) for p in params], order[i : i + BATCH]
            for j in batch:
                text, label = samples[j]
                top, spots, x = net.pooled(text, places=True)
                features = net.features(top)
                error = (1 / (1 + np.exp(-np.clip(features @ net.weights, -30, 30))) - label) / len(batch)
                grads[2] += error * features
                back = np.tile(net.weights[FILTERS : 2 * FILTERS] / len(top), (len(top), 1))
                back[top.argmax(axis=0), np.arange(FILTERS)] += net.weights[:FILTERS]
                back *= error * (1 - top**2) * (top > 0)
                grads[1] += back.sum(axis=0)
                for k in range(WIDTH):
                    np.add.at(grads[0][k], (x[spots + k], np.arange(FILTERS)), back)
            step += 1
            rate = RATE * (1 - epoch / EPOCHS)
            for p, g, (m, v) in zip(params, grads, state):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return net


def fit_quality(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """Learn quality from a bounded sample of labelled documents.

    Takes at most ``TRAIN_DOCS`` labelled ids, chosen by a hash of the id,
    outside the held-out fold, with their whole texts.  Rows without a label or id are not used.  Without
    any sample the network scores everything by its first weights.
    """
    chosen = (
        labels.where("quality in (0, 1) and doc_id is not null")
        .where(doc_fold(F.col("doc_id")) != 0)
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(TRAIN_DOCS)
    )
    text = text_bytes(F.col("text"))
    rows = docs.select("doc_id", text.alias("text")).join(F.broadcast(chosen), "doc_id")
    sample = sorted((bytes(r.text), r.quality) for r in rows.select("text", "quality").limit(TRAIN_DOCS).collect())
    return train(sample)


def quality_score(text: Column, network: ByteNetwork) -> Column:
    """Score of each whole text, 0 to 1; null counts as empty."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([network.score(t) for t in texts], dtype="float64")

    return scored(text_bytes(text))


def drop_low_quality(docs: DataFrame, network: ByteNetwork, threshold: float = THRESHOLD) -> DataFrame:
    """Documents whose score reaches the threshold, with their own columns only."""
    scored = docs.select(F.struct("*").alias("row"), quality_score(docs["text"], network).alias("score"))
    return scored.where(F.col("score") >= threshold).select("row.*")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The table of labelled documents: doc_id, quality, toxic."""
    return spark.read.parquet(f"{folder}/labels.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned outside the held-out fold."""
    docs = documents(spark, folder)
    network = fit_quality(docs, read_labels(spark, folder))
    return docs.select(
        "doc_id", (doc_fold(F.col("doc_id")) == 0).alias("held_out"), quality_score(F.col("text"), network).alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
