"""Score the quality of texts with a small convolutional network over their bytes.

Each byte is looked up in a learned embedding. Learned filters slide over the
text, ``WINDOW`` bytes wide and ``STRIDE`` bytes apart. The text is covered by
chunks of ``CHUNK`` bytes that overlap by half, and each filter keeps its
strongest response per chunk. The mean and the maximum over all chunks then go
through a logistic layer to one probability. The mean keeps the score of a long
text from being decided by one odd passage, the maximum still shows that there
is one.

Only the strongest responses carry a gradient, so training costs little more
than scoring.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.llm.common import map_texts, table
from marketlane.llm.training import fold, labelled_texts

DIMENSIONS = 8
FILTERS = 24
STRIDE = 4
WINDOW = 12
CHUNK = 512
HALF = CHUNK // 2
WINDOWS = HALF // STRIDE  # filter positions in half a chunk
PAD = 256  # an embedding row of its own, after those of the 256 byte values
SLICE_BYTES = 1 << 20  # texts are embedded in slices of about this size

# Training sample: about this many texts of each label, with excerpts of MAX_TRAIN_BYTES from longer ones.
TEXTS_PER_LABEL = 1000
MAX_TRAIN_BYTES = 20_000
EPOCHS = 14
BATCH = 32
LEARNING_RATE = 0.01


def padded(text: str | None) -> np.ndarray:
    """Byte values of a text, padded to whole half chunks with at least one window's width to spare."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    whole = -(-(len(data) + WINDOW) // HALF) * HALF
    return np.concatenate([data.astype(np.int32), np.full(whole - len(data), PAD, np.int32)])


@dataclass
class QualityModel:
    embedding: np.ndarray  # (257, DIMENSIONS)
    filters: np.ndarray  # (WINDOW * DIMENSIONS, FILTERS)
    bias: np.ndarray  # (FILTERS,)
    weights: np.ndarray  # (2 * FILTERS,): for the means, then the maxima
    offset: np.ndarray  # (1,)

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.bias, self.weights, self.offset]

    def responses(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(strides, responses): embedded bytes by stride, and filter responses at every stride.

        A window spans several strides, so its response is a sum of products of
        shifted strides; no window is copied. The last positions lack bytes and
        get the value of an empty response.
        """
        strides = self.embedding[data].reshape(-1, STRIDE * DIMENSIONS)
        parts = self.filters.reshape(WINDOW // STRIDE, STRIDE * DIMENSIONS, FILTERS)
        whole = len(strides) - len(parts) + 1
        out = np.full((len(strides), FILTERS), -np.inf, np.float32)
        out[:whole] = sum(strides[i : i + whole] @ part for i, part in enumerate(parts))
        return strides, out

    def halves(self, data: np.ndarray) -> np.ndarray:
        """Strongest response of each filter in each half chunk of one padded text, read in slices."""
        found, step = [], SLICE_BYTES // HALF * HALF
        for start in range(0, len(data), step):
            _, out = self.responses(data[start : start + step + WINDOW - STRIDE])
            whole = min(step, len(data) - start) // STRIDE
            found.append(out[:whole].reshape(-1, WINDOWS, FILTERS).max(axis=1))
        return np.maximum(np.concatenate(found) + self.bias, 0)

    def score(self, text: str | None) -> float:
        """Probability that the text is of good quality; an empty text is scored by its padding."""
        halves = self.halves(padded(text))
        chunks = np.maximum(halves[:-1], halves[1:]) if len(halves) > 1 else halves
        features = np.concatenate([chunks.mean(axis=0, dtype=np.float64), chunks.max(axis=0)])
        return float(1 / (1 + np.exp(-np.clip(features @ self.weights + self.offset[0], -30, 30))))


def new_model(rng: np.random.Generator) -> QualityModel:
    shapes = ((257, DIMENSIONS), (WINDOW * DIMENSIONS, FILTERS), (FILTERS,), (2 * FILTERS,), (1,))
    scales = (0.5, 0.15, 0.0, 0.1, 0.0)
    return QualityModel(*[rng.normal(0, 1, shape).astype(np.float32) * scale for shape, scale in zip(shapes, scales)])


def gradients(model: QualityModel, data: np.ndarray, label: int) -> list[np.ndarray]:
    """Gradient of the log loss of one padded text for each of the model's parameters."""
    strides, out = model.responses(data)
    out = out.reshape(-1, WINDOWS, FILTERS)
    where = out.argmax(axis=1)
    halves = np.take_along_axis(out, where[:, None], axis=1)[:, 0] + model.bias
    active = halves > 0
    halves = np.maximum(halves, 0)
    count = max(1, len(halves) - 1)
    # Each chunk's response comes from the stronger of its two halves.
    source = np.arange(count)[:, None] + (halves[1:] > halves[:-1] if len(halves) > 1 else 0)
    source = np.broadcast_to(source, (count, FILTERS))
    chunks = np.take_along_axis(halves, source, axis=0)
    top = chunks.argmax(axis=0)
    columns = np.arange(FILTERS)
    features = np.concatenate([chunks.mean(axis=0), chunks[top, columns]])
    error = 1 / (1 + np.exp(-np.clip(features @ model.weights + model.offset[0], -30, 30))) - label
    pull = np.zeros_like(halves)
    np.add.at(pull, (source, columns), error * model.weights[:FILTERS] / count)
    pull[source[top, columns], columns] += error * model.weights[FILTERS:]
    pull *= active

    half, column = np.nonzero(pull)
    force = pull[half, column].astype(np.float32)
    first = half * WINDOWS + where[half, column]
    by_filters, by_embedding = np.zeros_like(model.filters), np.zeros_like(model.embedding)
    windows = np.concatenate([strides[first + i] for i in range(WINDOW // STRIDE)], axis=1) * force[:, None]
    np.add.at(by_filters.T, column, windows)
    positions = data[(first * STRIDE)[:, None] + np.arange(WINDOW)]
    np.add.at(by_embedding, positions, (model.filters.T[column] * force[:, None]).reshape(-1, WINDOW, DIMENSIONS))
    return [by_embedding, by_filters, pull.sum(axis=0), error * features, np.array([error])]


def train(sample: list[tuple[str, int]], seed: int = 7) -> QualityModel:
    """Fit a model on (text, label) pairs with Adam steps; equal samples give equal models.

    Labels count alike, however many texts each has. Without texts, or with one
    label only, the model is left to say little or that label.
    """
    rng = np.random.default_rng(seed)
    model = new_model(rng)
    texts = [(padded(text), int(label)) for text, label in sample]
    share = {label: sum(found == label for _, found in texts) / len(texts) * 2 for label in {x for _, x in texts}}
    first = [np.zeros_like(p) for p in model.parameters()]
    second = [np.zeros_like(p) for p in model.parameters()]
    steps, step = max(1, EPOCHS * -(-len(texts) // BATCH)), 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), BATCH):
            batch = [texts[i] for i in order[start : start + BATCH]]
            found = [[g / share[label] for g in gradients(model, data, label)] for data, label in batch]
            step += 1
            rate = LEARNING_RATE * (1 - (step - 1) / steps)
            for parameter, m, v, *each in zip(model.parameters(), first, second, *found, strict=True):
                slope = sum(each) / len(batch)
                m += 0.1 * (slope - m)
                v += 0.01 * (slope * slope - v)
                parameter -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return model


def score_quality(docs: DataFrame, model: QualityModel, **columns: str) -> DataFrame:
    """Quality of each document: (doc_id, score, predicted), one row per input row.

    ``score`` is the probability of good quality and ``predicted`` is 1 from 0.5
    on. A null text is scored like an empty one; repeated rows are scored alike.
    """

    def work(texts):
        scores = [model.score(text) for text in texts]
        return scores, [int(score >= 0.5) for score in scores]

    return map_texts(docs, lambda: work, "score double, predicted int", **columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of a folder with a model trained on its ``labels`` table.

    A third of the documents, chosen by their ids, is ``held_out``: the model
    never learns from their labels, so they show how well it does.
    """
    docs = table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = train(labelled_texts(docs, labels, TEXTS_PER_LABEL, MAX_TRAIN_BYTES))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
