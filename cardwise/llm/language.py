"""Language identification: averaged embeddings of hashed subwords and a linear softmax.

A text is the average of the embeddings of its subwords: runs of three and four bytes of a
word and its borders, hashed to ``BUCKETS`` rows. Embeddings and output weights are trained
together by stochastic gradient descent in numpy on a bounded sample, as many documents of
each language as possible, and a temperature fitted on a part kept aside makes the scores
probabilities, so that a text can be rejected below a chosen certainty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.llm.texts import mix64, slices
from cardwise.llm.training import fold

BUCKETS = 4096
DIMENSIONS = 16
MOST_TRAINING = 4000
#: Documents that a language trains with at least, on average, if it has more.
FEWEST = 8
#: Texts whose subwords are counted in one matrix.
ROWS_AT_ONCE = 500
EPOCHS = 30
BATCH = 50
RATE = 0.5
UNKNOWN = "und"

_WEIGHTS = mix64(np.arange(1, 5, dtype=np.uint64)) | np.uint64(1)


def _letters() -> np.ndarray:
    """Code of each byte: lower-case letters and all non-ASCII bytes as they are, A-Z as a-z, else 0."""
    codes = np.zeros(256, np.uint64)
    for byte in (*range(97, 123), *range(128, 256)):
        codes[byte] = byte
    codes[65:91] = codes[97:123]
    return codes


_LETTERS = _letters()


def subword_counts(column: pa.Array) -> Iterator[np.ndarray]:
    """How often each subword bucket occurs, as a matrix with a row per text, for successive texts."""
    for data, offsets in slices(column, most_rows=ROWS_AT_ONCE):
        codes = _LETTERS[data]
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        cells = []
        for length in (3, 4):
            n = len(codes) - length + 1
            if n <= 0:
                continue
            sums = sum(codes[k : n + k] * _WEIGHTS[k] for k in range(length)) + np.uint64(length)
            whole = (row[:n] == row[length - 1 :]) & np.logical_and.reduce([codes[k : n + k] > 0 for k in range(1, length - 1)])
            buckets = (mix64(sums[whole]) % np.uint64(BUCKETS)).astype(np.int64)
            cells.append(row[:n][whole] * BUCKETS + buckets)
        flat = np.concatenate(cells) if cells else np.zeros(0, np.int64)
        yield np.bincount(flat, minlength=(len(offsets) - 1) * BUCKETS).reshape(-1, BUCKETS)


def _averages(counts: np.ndarray) -> np.ndarray:
    return (counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Score of every subword for every language, already divided by the temperature."""

    languages: list[str]
    scores: np.ndarray
    offsets: np.ndarray

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the likeliest language and its probability, for each row of counts."""
        chances = _softmax(_averages(counts) @ self.scores + self.offsets)
        return chances.argmax(1), chances.max(1)


def _softmax(values: np.ndarray) -> np.ndarray:
    raised = np.exp(values - values.max(1, keepdims=True))
    return raised / raised.sum(1, keepdims=True)


def fit(texts: np.ndarray, answers: np.ndarray, languages: list[str], seed: int = 7) -> LanguageModel:
    """Train on averaged subword counts; a tenth of the rows only sets the temperature."""
    random = np.random.default_rng(seed)
    order = random.permutation(len(texts))
    aside, train = order[: len(order) // 10], order[len(order) // 10 :]
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = random.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    offsets = np.zeros(len(languages), np.float32)
    scale = np.float32(1 / max(np.sqrt((texts**2).sum(1)).mean(), 1e-3)) if len(texts) else np.float32(1)
    wanted = np.eye(len(languages), dtype=np.float32)[answers]
    for epoch in range(EPOCHS):
        rate = np.float32(RATE * (1 - epoch / EPOCHS))
        for rows in np.array_split(random.permutation(train), max(1, len(train) // BATCH)):
            inputs = texts[rows] * scale
            hidden = inputs @ embeddings
            error = (_softmax(hidden @ weights + offsets) - wanted[rows]) / max(1, len(rows))
            back = error @ weights.T
            weights -= rate * (hidden.T @ error)
            offsets -= rate * error.sum(0)
            embeddings -= rate * (inputs.T @ back)
    scores = scale * (embeddings @ weights)
    raw = texts[aside] @ scores + offsets
    loss = lambda t: -np.log(np.maximum(_softmax(raw / t)[np.arange(len(aside)), answers[aside]], 1e-9)).mean()
    temperature = min(np.geomspace(0.5, 20, 40), key=loss) if len(aside) else 1.0
    return LanguageModel(languages, (scores / temperature).astype(np.float32), (offsets / temperature).astype(np.float32))


def train(docs: DataFrame, most: int = MOST_TRAINING) -> LanguageModel | None:
    """Fit a model to the text and non-null lang of at most about ``most`` documents.

    Every language gives about the same number of documents if it has them, and ``FEWEST`` even
    where there are very many languages. None without labels.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    step = 1 << 30
    shares = F.create_map(*(F.lit(x) for lang in languages for x in (lang, int(min(1, max(FEWEST, most / len(sizes)) / sizes[lang]) * step))))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(step)) < F.element_at(shares, F.col("lang")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r.astype("<f2").tobytes() for part in subword_counts(batch.column(2)) for r in _averages(part) * 256]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows, pa.binary())], names=["doc_id", "lang", "average"])

    rows = sorted(sample.mapInArrow(count, "doc_id long, lang string, average binary").collect())
    texts = np.frombuffer(b"".join(r["average"] for r in rows), "<f2").reshape(-1, BUCKETS).astype(np.float32) / 256
    return fit(texts, np.array([languages.index(r["lang"]) for r in rows], int), languages)


def identify(docs: DataFrame, model: LanguageModel | None, reject_below: float = 0.0) -> DataFrame:
    """Language of every document: doc_id, lang_pred, score (the probability of the prediction).

    ``und`` with score 0 where the text is null or has no letter (or nothing was learned), and
    ``und`` with its score where the probability is under ``reject_below``. One row per row.
    """
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[str, float]] = []
            for counts in subword_counts(batch.column(1)):
                found += [(model.languages[i], float(p)) for i, p in zip(*model.predict(counts))] if model else [(UNKNOWN, 0.0)] * len(counts)
            told = [(lang if p >= reject_below else UNKNOWN, p) if ok else (UNKNOWN, 0.0) for (lang, p), ok in zip(found, batch.column(2).to_pylist())]
            names, scores = zip(*told) if told else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"]
            )

    return docs.select("doc_id", "text", readable).mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every text of ``documents``, learned from two of three folds of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = train(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
