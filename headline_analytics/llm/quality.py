"""A quality classifier for documents, trained on labelled ones.

Word vectors come from random indexing: each term has a fixed random vector of
few non-zero places, and a term's context vector is the sum of its neighbours'
random vectors over the training texts.  A document is the mean of its terms'
context vectors, with the share of terms that repeat their neighbour.  A network
with one hidden layer turns that into a score, and a temperature fitted on rows
kept apart turns scores into probabilities.

A word gives two terms: its letters in lower case, hashed, and its shape, which
keeps case and punctuation ("Word," is ``Aa,``), so words never seen still count.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headline_analytics.llm.words import texts_of
from headline_analytics.session import load_table, spread

#: Labelled rows used for training, those with the least hashes of their ids.
TRAINING_ROWS = 8_000
TERMS = 1 << 14
SHAPES = 1 << 10
DIMENSIONS = 48
NONZERO = 4
REACH = 2
HIDDEN = 32
GOOD = 0.7
TRAINING_TASKS = 16
REMEMBERED_WORDS = 300_000
SEED = 7

_LETTERS = bytes(65 if 65 <= b < 91 else 48 if 48 <= b < 58 else 97 if 97 <= b < 123 or b >= 128 else b for b in range(256))
_RUNS = re.compile(rb"(.)\1+", re.S)
_INK = re.compile(rb"[^0-9A-Za-z\x80-\xff]+")


class TermReader:
    """Splits texts into numbered terms and remembers the terms of each word."""

    def __init__(self) -> None:
        self.words: dict[bytes, tuple[int, int]] = {}

    def _terms(self, word: bytes) -> tuple[int, int]:
        letters = xxhash.xxh3_64_intdigest(_INK.sub(b"", word).lower()) % TERMS
        shape = xxhash.xxh3_64_intdigest(_RUNS.sub(rb"\1", word.translate(_LETTERS))) % SHAPES
        return letters, TERMS + shape

    def read(self, text: bytes) -> np.ndarray:
        """The terms of ``text``: a row of letters and shape for each word."""
        words = text.split()
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        for word in set(words).difference(self.words):
            self.words[word] = self._terms(word)
        return np.array([self.words[x] for x in words], np.int64).reshape(-1, 2)


_reader = TermReader()


def random_vectors() -> np.ndarray:
    """The fixed sparse random vector of every term, with places of +1 and -1."""
    draw = np.random.default_rng(SEED)
    vectors = np.zeros((TERMS + SHAPES, DIMENSIONS), np.float32)
    places = np.argsort(draw.random(vectors.shape), axis=1)[:, :NONZERO]
    np.put_along_axis(vectors, places, draw.choice([-1, 1], places.shape).astype(np.float32), axis=1)
    return vectors


def context_sums(terms: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """For each word, the sum of the random vectors of the words up to two places away."""
    own = vectors[terms].sum(axis=1)
    padded = np.concatenate([np.zeros((REACH, DIMENSIONS), np.float32), own, np.zeros((REACH, DIMENSIONS), np.float32)])
    return sum(padded[k : k + len(own)] for k in range(2 * REACH + 1)) - own


def _add_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    vectors, sums = random_vectors(), np.zeros((TERMS + SHAPES, DIMENSIONS), np.float32)
    for batch in batches:
        for text in texts_of(batch.column("text")):
            terms = _reader.read(text)
            if len(terms):
                around = context_sums(terms, vectors)
                for column in terms.T:
                    np.add.at(sums, column, around)
    used = np.flatnonzero(np.abs(sums).sum(axis=1))
    yield pa.record_batch({"term": pa.array(used), "vector": pa.array(list(sums[used]), pa.list_(pa.float32()))})


def pooled(text: bytes, vectors: np.ndarray) -> np.ndarray:
    """A document's input to the network; zeros for a text without words."""
    terms = _reader.read(text)
    out = np.zeros(2 * DIMENSIONS + 1, np.float32)
    if len(terms):
        for k, column in enumerate(terms.T):
            used, counts = np.unique(column, return_counts=True)
            out[k * DIMENSIONS : (k + 1) * DIMENSIONS] = counts @ vectors[used] / len(terms)
        out[-1] = np.mean(terms[1:, 0] == terms[:-1, 0]) if len(terms) > 1 else 0
    return out


@dataclass
class QualityModel:
    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.maximum((inputs - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2)[:, 0]

    def score(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(inputs) / self.temperature)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def train_network(inputs: np.ndarray, labels: np.ndarray, steps: int = 1500, batch: int = 256, rate: float = 3e-3, decay: float = 1e-3) -> tuple:
    """Fit the two layers with Adam on shuffled batches; returns mean, scale and layers."""
    draw = np.random.default_rng(SEED)
    mean, scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-3
    x = (inputs - mean) / scale
    layers = [draw.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), draw.normal(0, HIDDEN**-0.5, (HIDDEN, 1)), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, steps + 1):
        rows = draw.integers(0, len(x), min(batch, len(x)))
        hidden = np.maximum(x[rows] @ layers[0] + layers[1], 0)
        error = (sigmoid(hidden @ layers[2] + layers[3]) - labels[rows, None]) / len(rows)
        back = error @ layers[2].T * (hidden > 0)
        gradients = [x[rows].T @ back + decay * layers[0], back.sum(axis=0), hidden.T @ error + decay * layers[2], error.sum(axis=0)]
        for k, g in enumerate(gradients):
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            layers[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return mean, scale, layers


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits under which the labels are likeliest."""
    choices = np.geomspace(0.25, 8, 60)
    loss = [-np.log(np.where(labels == 1, sigmoid(logits / t), sigmoid(-logits / t)) + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def train_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Train on at most ``rows`` of the labelled documents ``labels(doc_id, quality)``.

    A fifth of them serves only to fit the temperature.  Rows without a label, an
    id or a matching document are left out.  Labels of one kind can't tell documents
    apart, so every document then scores 1, or 0 if all labelled ones are bad; without
    labels it scores 1.
    """
    spark = docs.sparkSession
    chosen = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "quality")
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").repartition(TRAINING_TASKS, "doc_id")
    sums = np.zeros((TERMS + SHAPES, DIMENSIONS), np.float32)
    for part in sample.mapInArrow(_add_contexts, "term long, vector array<float>").toArrow().to_batches():
        np.add.at(sums, part.column(0).to_numpy(), np.array(part.column(1).to_pylist(), np.float32).reshape(-1, DIMENSIONS))
    vectors = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-6)
    shared = spark.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = [pooled(x, shared.value) for x in texts_of(batch.column("text"))]
            yield pa.record_batch([batch.column("doc_id"), batch.column("quality"), pa.array(inputs, pa.list_(pa.float32()))], ["doc_id", "quality", "inputs"])

    data = sample.mapInArrow(pool, "doc_id long, quality int, inputs array<float>").toPandas().sort_values("doc_id")
    if data["quality"].nunique() < 2:
        same = 40.0 if (data["quality"] == 1).all() else -40.0
        width = 2 * DIMENSIONS + 1
        layers = [np.zeros((width, 1)), np.zeros(1), np.zeros((1, 1)), np.full(1, same)]
        return QualityModel(vectors, np.zeros(width), np.ones(width), layers, 1.0)
    inputs, quality = np.stack(data["inputs"].to_list()).astype(float), data["quality"].to_numpy()
    apart = np.arange(len(data)) % 5 == 4
    mean, scale, layers = train_network(inputs[~apart], quality[~apart])
    model = QualityModel(vectors, mean, scale, layers, 1.0)
    if apart.any():
        model.temperature = fit_temperature(model.logits(inputs[apart]), quality[apart])
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of good quality, to every row of ``docs(..., text)``.

    Null and blank texts get the score of a text without words.  A column that is
    already named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        inputs = [pooled((x or "").encode(), shared.value.vectors) for x in texts]
        return pd.Series(shared.value.score(np.stack(inputs)) if inputs else [], dtype="float64")

    return docs.withColumn("score", score("text"))


def held_out() -> Column:
    """Whether a document's labels are kept from training: a quarter, by checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table, from a model that never saw the held-out labels."""
    docs = spread(load_table(spark, data_dir, "documents")).select("doc_id", "text")
    labels = load_table(spark, data_dir, "labels")
    model = train_quality_model(docs, labels.where(~held_out()))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
