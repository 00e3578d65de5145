"""Toxicity by a support vector machine with a gapped string kernel.

Two words are alike as far as they share triples of letters in the same order, each triple
weighing ``DECAY`` for every character that it spans; so an insult stays close to itself with
characters inserted or left out. Letters set apart by blanks count as one word.

The kernel is approximated by landmark words (Nystroem): a word is described by its likeness
to each landmark, and a linear support vector machine separates those descriptions. Since the
kernel is a product of explicit features, the machine folds into one table with a weight for
every triple, with which all words of all documents are scored.

Labels belong to whole documents. Training therefore alternates between picking the words of
each toxic document that give it away and fitting the machine to those words against the
words of clean documents, the most confusable first. A document's score comes from its worst
word and from the number of its bad words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.llm.texts import mix64, slices, word_spans
from cardwise.llm.training import fold, labelled_sample

DECAY = 0.7
SPAN = 6
BITS = 6
BORDER = 27
LANDMARKS = 256
MOST_TRAINING = 3000
ROUNDS = 4
EXPLAINED = 3
NEGATIVES = 8_000
COST = 2.0
THRESHOLD = 0.3


def _symbols() -> np.ndarray:
    """Symbol of each byte: letters 1-26 in either case, non-ASCII bytes by their last bits, others 0."""
    symbols = np.zeros(256, np.int32)
    symbols[97:123] = symbols[65:91] = np.arange(1, 27)
    symbols[128:192] = 28 + np.arange(64) % 32
    return symbols


_SYMBOLS = _symbols()


def letter_runs(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes, first and end byte of each word, and each row's first word, for successive texts.

    Neighbouring words of one byte form one word together. Every row begins with a line feed,
    so that there is a byte before every word.
    """
    for data, offsets in slices(pc.binary_join_element_wise("\n", pc.fill_null(column, ""), ""), 1 << 17):
        starts, ends, first = word_spans(data, offsets)
        single = ends - starts == 1
        joined = np.zeros(len(starts), bool)
        joined[1:] = single[1:] & single[:-1] & (starts[1:] - starts[:-1] == 2)
        joined[first[:-1][first[:-1] < len(starts)]] = False
        number = np.concatenate(([0], np.cumsum(~joined)))
        yield data, starts[~joined], ends[np.append(~joined[1:], True)] if len(ends) else ends, number[first]


def triples(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, float, np.ndarray]]:
    """Feature of every triple of a word, grouped by span and place of the middle letter.

    Yields the number of positions, the weight and, by the position of the first letter, the
    triple's number; 0 where there is none.
    """
    symbols = _SYMBOLS[data]
    symbols[starts - 1] = BORDER
    last = np.zeros(len(data), np.int32)
    last[starts - 1] = np.diff(ends, prepend=0)
    room = np.cumsum(last) - np.arange(len(data)) - 1
    for span in range(2, SPAN + 1):
        n = len(data) - span
        if n <= 0:
            return
        outer = symbols[:n] << 2 * BITS | symbols[span:]
        outer[(room[:n] < span) | (symbols[:n] == 0) | (symbols[span:] == 0)] = 0
        for middle in range(1, span):
            inner = symbols[middle : n + middle]
            yield n, DECAY ** (span + 1), np.where((outer > 0) & (inner > 0), outer | inner << BITS, 0)


def weigh(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Product of the normalised features of every word with a table of triple weights."""
    if not len(starts):
        return np.zeros(0)
    sums, squares = np.zeros(len(data)), np.zeros(len(data))
    for n, weight, found in triples(data, starts, ends):
        sums[:n] += weight * table[found]
        squares[:n] += weight**2 * (found > 0)
    total = np.add.reduceat(squares, starts - 1)
    return np.where(total > 0, np.add.reduceat(sums, starts - 1) / np.sqrt(np.maximum(total, 1e-12)), 0)


def _described(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalised features of single words: word number, triple, value."""
    text = np.frombuffer(b"\n" + b"\n".join(words) + b"\n", np.uint8)
    lengths = np.array([len(w) for w in words])
    starts = np.cumsum(lengths + 1) - lengths
    of_byte = np.repeat(np.arange(len(words)), lengths + 1)
    cells: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for n, weight, found in triples(text, starts, starts + lengths):
        at = np.flatnonzero(found)
        cells.append((of_byte[at], found[at], np.full(len(at), weight)))
    word, triple, value = (np.concatenate(c) for c in zip(*cells))
    norm = np.sqrt(np.bincount(word, value**2, len(words)))
    order = np.argsort(word, kind="stable")
    return word[order], triple[order], (value / norm[word])[order]


def _likeness(words: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    """Kernel between every word and every landmark."""
    mark, triple, value = _described(landmarks)
    known, column = np.unique(triple, return_inverse=True)
    features = np.zeros((len(known) + 1, len(landmarks)), np.float32)
    np.add.at(features, (column, mark), value)
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for start in range(0, len(words), 500):
        word, triple, value = _described(words[start : start + 500])
        at = np.minimum(np.searchsorted(known, triple), len(known) - 1)
        shared = known[at] == triple
        word, rows = word[shared], features[at[shared]] * value[shared, None].astype(np.float32)
        if len(word):
            firsts = np.flatnonzero(np.diff(word, prepend=-1))
            out[start + word[firsts]] = np.add.reduceat(rows, firsts)
    return out


def _machine(inputs: np.ndarray, answers: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, by Newton steps."""
    inputs = np.column_stack([inputs, np.ones(len(inputs))])
    found = np.zeros(inputs.shape[1])
    for _ in range(25):
        wrong = answers * (inputs @ found) < 1
        near = inputs[wrong] * (COST * weights[wrong])[:, None]
        new = np.linalg.solve(np.eye(len(found)) + near.T @ inputs[wrong], near.T @ answers[wrong])
        if np.allclose(new, found, atol=1e-6):
            break
        found = new
    return found


@dataclass
class ToxicityModel:
    """Weight of every triple, offset of the machine, and the logistic curve of document scores."""

    table: np.ndarray
    offset: float
    curve: np.ndarray

    def words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Decision value of every word; above 0 it counts as bad."""
        return weigh(data, starts, ends, self.table) + self.offset

    def score(self, values: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability that each document is toxic, from the values of its words."""
        return 1 / (1 + np.exp(-np.clip(_summary(values, first) @ self.curve, -30, 30)))


def _summary(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Worst value, number of bad words (logarithm) and 1, for each document."""
    out = np.column_stack([np.full(len(first) - 1, -2.0), np.zeros(len(first) - 1), np.ones(len(first) - 1)])
    some = np.flatnonzero(np.diff(first))
    if len(some):
        out[some, 0] = np.clip(np.maximum.reduceat(values, first[some]), -2, 2)
        out[some, 1] = np.log1p(np.add.reduceat((values > 0).astype(float), first[some]))
    return out


def _telling(words: list[bytes], documents: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """First guess of the words that give toxic documents away: 1 for those, -1 for the others.

    It looks at runs of five bytes in words and their borders that are much rarer in clean
    documents. One after the other, the run found in most toxic documents is taken, until every
    document is explained ``EXPLAINED`` times; so words that merely come along, as in copies of
    one toxic document, are passed over.
    """
    size = 1 << 20
    text = np.frombuffer(b" " + b"  ".join(words) + b"      ", np.uint8).astype(np.uint64)
    lengths = np.array([len(w) for w in words]) + 2
    firsts = np.cumsum(lengths) - lengths
    counts = np.maximum(1, lengths - 4)
    runs = sum(text[k : len(text) - 4 + k] << np.uint64(8 * k) for k in range(5))
    runs = (mix64(runs) % np.uint64(size)).astype(np.int32)

    def runs_of(own: np.ndarray) -> np.ndarray:
        n = counts[own]
        return runs[np.repeat(firsts[own] - (np.cumsum(n) - n), n) + np.arange(n.sum())]

    found = [np.unique(runs_of(own)) for own in documents]
    seen = np.zeros((2, size), np.int64)
    for own, bad in zip(found, toxic.astype(int)):
        seen[bad, own] += 1
    telling = np.log((seen[1] + 0.1) / max(1, toxic.sum())) - np.log((seen[0] + 1) / max(1, (~toxic).sum())) > 1.5
    left = [own[telling[own]] for own, bad in zip(found, toxic) if bad]
    explained, open_ = np.zeros(len(left), int), np.where(telling, seen[1], 0)
    taken = np.zeros(size, bool)
    while open_.max() >= max(2, 0.002 * len(left)):
        best = open_.argmax()
        taken[best], open_[best] = True, 0
        for i, own in enumerate(left):
            if explained[i] < EXPLAINED and own[min(np.searchsorted(own, best), len(own) - 1)] == best if len(own) else False:
                explained[i] += 1
                if explained[i] == EXPLAINED:
                    open_[own] -= 1
    every = runs_of(np.arange(len(words)))
    return np.where(np.maximum.reduceat(taken[every].astype(int), np.cumsum(counts) - counts), 1.0, -1.0)


def _values(words: list[bytes], table: np.ndarray, offset: float) -> np.ndarray:
    """Decision value of single words."""
    found = []
    for start in range(0, len(words), 20_000):
        part = words[start : start + 20_000]
        lengths = np.array([len(w) for w in part])
        starts = np.cumsum(lengths + 1) - lengths
        found.append(weigh(np.frombuffer(b"\n" + b"\n".join(part), np.uint8), starts, starts + lengths, table) + offset)
    return np.concatenate(found)


def _curve(summary: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Logistic regression with a small ridge, by Newton steps."""
    found = np.zeros(summary.shape[1])
    ridge = np.diag([0.5, 0.5, 0.01])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(summary @ found, -30, 30)))
        slope = summary.T @ (weights * (chance - toxic)) + ridge @ found
        bend = (summary * (weights * np.maximum(chance * (1 - chance), 1e-4))[:, None]).T @ summary + ridge
        found = found - np.linalg.solve(bend, slope)
    return found


def fit(texts: list[bytes], toxic: np.ndarray, weights: np.ndarray, seed: int = 3) -> ToxicityModel:
    """Train on labelled documents given by their distinct words, one a line; every fifth only shapes the curve."""
    random = np.random.default_rng(seed)
    table, offset = np.zeros(1 << 3 * BITS), -1.0
    number: dict[bytes, int] = {}
    documents = [np.array([number.setdefault(w, len(number)) for w in text.split(b"\n") if w], np.int64) for text in texts]
    words = list(number)
    del number
    values = np.full(len(words), offset)
    if toxic.any() and not toxic.all():
        learn = [i for i in range(len(texts)) if i % 5 and len(documents[i])]
        bad = [documents[i] for i in learn if toxic[i]]
        clean = np.unique(np.concatenate([documents[i] for i in learn if not toxic[i]] or [np.zeros(0, np.int64)]))
        values = _telling(words, [documents[i] for i in learn], toxic[learn])
        for round_ in range(ROUNDS if bad and len(clean) else 0):
            least = [min(0.7, values[own].max()) if round_ else 0.0 for own in bad]
            witness, times = np.unique(np.concatenate([own[values[own] >= v] for own, v in zip(bad, least)]), return_counts=True)
            if not len(witness):
                break
            rest = np.setdiff1d(clean, witness)
            hard = rest[np.argsort(-values[rest], kind="stable")[: NEGATIVES // 2]]
            against = np.concatenate([hard, random.choice(rest, min(len(rest), NEGATIVES // 2), replace=False)])
            marks = np.unique(np.concatenate([witness[np.argsort(-times, kind="stable")[: LANDMARKS // 2]], hard[: LANDMARKS // 4], against[-LANDMARKS // 4 :]]))
            landmarks = [words[i] for i in marks]
            size, turn = np.linalg.eigh(_likeness(landmarks, landmarks).astype(float))
            kept = size > 1e-4 * size.max()
            spread = turn[:, kept] / np.sqrt(size[kept])
            inputs = _likeness([words[i] for i in (*witness, *against)], landmarks) @ spread
            answers = np.repeat([1.0, -1.0], [len(witness), len(against)])
            machine = _machine(inputs, answers, np.concatenate([times, np.ones(len(against))]))
            mark, triple, value = _described(landmarks)
            table = np.bincount(triple, value * (spread @ machine[:-1])[mark], 1 << 3 * BITS)
            offset = float(machine[-1])
            values = _values(words, table, offset)
    model = ToxicityModel(table, offset, np.array([0.0, 0.0, -2.0]))
    aside = [i for i in range(len(texts)) if not i % 5]
    if len(aside) > 10:
        first = np.concatenate(([0], np.cumsum([len(documents[i]) for i in aside])))
        own = np.concatenate([documents[i] for i in aside])
        model.curve = _curve(_summary(values[own] if table.any() else np.full(len(own), offset), first), toxic[aside], weights[aside])
    return model


def train(docs: DataFrame, labels: DataFrame, most: int = MOST_TRAINING) -> ToxicityModel:
    """Fit a model to all words of at most ``most`` labelled documents."""
    sample, weight_of = labelled_sample(docs, labels, "toxic", most)

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data, starts, ends, first in letter_runs(batch.column(1)):
                text, spans = data.tobytes().lower(), list(zip(starts.tolist(), ends.tolist()))
                for a, b in zip(first[:-1], first[1:]):
                    rows.append(b"\n".join(sorted({text[s:e] for s, e in spans[a:b]})))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(rows, pa.binary())], names=["doc_id", "label", "words"])

    rows = sorted(sample.mapInArrow(distinct, "doc_id long, label int, words binary").collect())
    toxic = np.array([r["label"] == 1 for r in rows], bool)
    return fit([bytes(r["words"]) for r in rows], toxic, np.array([weight_of[r["label"]] for r in rows], float))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Probability that each text is toxic: doc_id, score.

    A null, empty or blank text has no words and gets the score of a clean document. Repeated
    rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            scores = [known.score(known.words(data, starts, ends), first) for data, starts, ends, first in letter_runs(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores) if scores else np.zeros(0))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every text of ``documents``, learned from three of four folds of ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = train(docs, labels.where(~held_out))
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score", predicted)
