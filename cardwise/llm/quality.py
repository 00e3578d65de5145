"""Document quality by attention over passages, learned from labels of whole documents.

A text is cut into passages of ``PASSAGE_BYTES``. Each is encoded by a small layer over its
byte frequencies and a few word statistics. A gated attention layer weighs the passages of a
document, and the weighted sum of their encodings gives its score; so a document can be told
by the few passages that matter, though nobody labelled passages. The network is trained in
numpy on a bounded sample of labelled documents and scores all passages of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.llm.texts import SpanHasher, slices, word_spans
from cardwise.llm.training import fold, labelled_sample

PASSAGE_BYTES = 1024
MOST_TRAINING = 4000
ENCODED, GATED = 24, 12
EPOCHS, BATCH, RATE = 30, 64, 0.01
BYTES = 129
FEATURES = BYTES + 4


class PassageFeatures:
    """Features of all passages of many texts, and the first passage of each text."""

    def __init__(self) -> None:
        self._hash = SpanHasher(lower=True)

    def __call__(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for data, offsets in slices(column):
            lengths = np.diff(offsets)
            passages = np.maximum(1, -(-lengths // PASSAGE_BYTES))
            first = np.concatenate(([0], np.cumsum(passages)))
            of_byte = np.repeat(first[:-1], lengths) + (np.arange(len(data)) - np.repeat(offsets[:-1], lengths)) // PASSAGE_BYTES
            total = int(first[-1])
            counts = np.bincount(of_byte * BYTES + np.minimum(data, BYTES - 1), minlength=total * BYTES).reshape(total, BYTES)
            starts, ends, first_word = word_spans(data, offsets)
            words = self._hash(data, starts, ends)
            where = of_byte[starts]
            again = np.zeros((2, len(words)), bool)
            for k in (1, 2):
                again[k - 1, k:] = words[k:] == words[:-k]
            number = np.bincount(where, minlength=total)
            per_word = lambda values: np.bincount(where, values, minlength=total) / np.maximum(number, 1)
            plain = (data[ends - 1] | 32) - 97 < 26 if len(ends) else np.zeros(0, bool)
            columns = [per_word(again[0]), per_word(again[1]), per_word(plain), np.minimum(per_word(ends - starts), 40) / 40]
            yield np.column_stack([np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)), *columns]).astype(np.float32), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Encoder, gated attention and output weights, trained with Adam."""

    def __init__(self, seed: int = 11):
        random = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, ENCODED), "encode_0": (ENCODED,), "tanh": (ENCODED, GATED), "gate": (ENCODED, GATED), "attend": (GATED,), "out": (ENCODED,), "out_0": (1,)}
        self.w = {k: (random.normal(0, s[0] ** -0.5, s) if not k.endswith("_0") else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}
        self._moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.w.items()}
        self._steps = 0

    def _forward(self, passages: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        w, starts, sizes = self.w, first[:-1], np.diff(first)
        encoded = np.tanh(passages @ w["encode"] + w["encode_0"])
        told, gate = np.tanh(encoded @ w["tanh"]), _sigmoid(encoded @ w["gate"])
        weight = (told * gate) @ w["attend"]
        weight = np.exp(weight - np.repeat(np.maximum.reduceat(weight, starts), sizes))
        weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
        pooled = np.add.reduceat(weight[:, None] * encoded, starts)
        return encoded, told, gate, weight, pooled, _sigmoid(pooled @ w["out"] + w["out_0"])

    def score(self, passages: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each document; ``first`` has its first passage's row."""
        return self._forward(passages, first)[-1]

    def learn(self, passages: np.ndarray, first: np.ndarray, labels: np.ndarray, weights: np.ndarray, rate: float) -> None:
        """One step against the weighted log loss of a few documents."""
        w, starts, sizes = self.w, first[:-1], np.diff(first)
        encoded, told, gate, weight, pooled, scores = self._forward(passages, first)
        error = ((scores - labels) * weights / weights.sum()).astype(np.float32)
        to_passage = np.repeat(error[:, None] * w["out"], sizes, axis=0)
        pull = (to_passage * encoded).sum(1)
        attention = weight * (pull - np.repeat(np.add.reduceat(weight * pull, starts), sizes))
        back_told = attention[:, None] * w["attend"] * gate * (1 - told**2)
        back_gate = attention[:, None] * w["attend"] * told * gate * (1 - gate)
        back = (weight[:, None] * to_passage + back_told @ w["tanh"].T + back_gate @ w["gate"].T) * (1 - encoded**2)
        slopes = {"encode": passages.T @ back, "encode_0": back.sum(0), "tanh": encoded.T @ back_told, "gate": encoded.T @ back_gate}
        slopes |= {"attend": (told * gate).T @ attention, "out": pooled.T @ error, "out_0": error.sum(keepdims=True)}
        self._steps += 1
        for k, slope in slopes.items():
            mean, square = self._moments[k]
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            w[k] -= rate * (mean / (1 - 0.9**self._steps)) / (np.sqrt(square / (1 - 0.999**self._steps)) + 1e-8)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = MOST_TRAINING) -> AttentionModel:
    """Fit a model to all passages of at most ``most`` labelled documents."""
    sample, weight_of = labelled_sample(docs, labels, label, most)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [passages[a:b].tobytes() for passages, first in PassageFeatures()(batch.column(1)) for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(rows, pa.binary())], names=["doc_id", "label", "passages"])

    rows = sorted(sample.mapInArrow(features, "doc_id long, label int, passages binary").collect())
    model, random = AttentionModel(), np.random.default_rng(5)
    texts = [np.frombuffer(r["passages"], np.float32).reshape(-1, FEATURES) for r in rows]
    answers = np.array([r["label"] for r in rows], np.float32)
    weights = np.array([weight_of[r["label"]] for r in rows], np.float32)
    for epoch in range(EPOCHS if rows else 0):
        for picked in np.array_split(random.permutation(len(rows)), max(1, len(rows) // BATCH)):
            first = np.concatenate(([0], np.cumsum([len(texts[i]) for i in picked])))
            model.learn(np.concatenate([texts[i] for i in picked]), first, answers[picked], weights[picked], RATE * (1 - epoch / EPOCHS))
    return model


def score(docs: DataFrame, model: AttentionModel, result: str = "score") -> DataFrame:
    """``docs`` with the probability that each text is of good quality in the column ``result``.

    A null text counts as empty: one passage without bytes. Repeated rows score alike; a
    column already called ``result`` gives way.
    """
    columns = [c for c in docs.columns if c != result]
    place = columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = PassageFeatures()
        for batch in batches:
            scores = [model.score(*part).astype(np.float64) for part in features(batch.column(place))]
            found = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], names=[*columns, result])

    kept = docs.select(*columns)
    return kept.mapInArrow(predict, kept.withColumn(result, F.lit(0.0)).schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every text of ``documents``, learned from two of three folds of ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = train(docs, labels.where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
