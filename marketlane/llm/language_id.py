"""Identify the language of texts with averaged subword embeddings.

Every run of three and of four bytes of the lower-cased text is hashed to a
bucket. The embeddings of all buckets are averaged and a linear softmax layer
turns the average into language probabilities. Both are trained together by
stochastic gradient descent, on whole texts and on short cuttings of them, so
that a text of a few words is recognised too.

A part of the sample is held back to calibrate the model: it scales the
probabilities until they match how often the model is right, and sets the
probability up to which its predictions were wrong at least as often as right.
Predictions up to that probability are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlane.llm.common import map_texts, small_batches, table
from marketlane.llm.training import fold, labelled_texts

BUCKETS = 1 << 15
DIMENSIONS = 16
GRAMS = (3, 4)
BLOCK_BYTES = 1 << 20

# Training sample: about this many texts of each language, with excerpts of MAX_TRAIN_BYTES from longer ones.
TEXTS_PER_LANGUAGE = 600
MAX_TRAIN_BYTES = 20_000
EPOCHS = 6
LEARNING_RATE = 2.0
CALIBRATION_SHARE = 5  # every fifth text is held back

UNKNOWN = "und"


def buckets(data: np.ndarray, size: int) -> np.ndarray:
    """Bucket of every run of ``size`` bytes."""
    wide = data.astype(np.uint32)
    code = np.full(max(0, len(wide) - size + 1), size, np.uint32)
    for i in range(size):
        code = code * np.uint32(0x01000193) ^ wide[i : i + len(code)]
    return (code ^ code >> np.uint32(15)) & np.uint32(BUCKETS - 1)


def as_bytes(text: str) -> np.ndarray:
    """Lower-cased UTF-8 bytes with a space at either end, which marks word limits."""
    return np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)


def has_letters(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max())
    return odds / odds.sum()


@dataclass
class LanguageModel:
    """``scores`` holds each bucket's contribution per language: its embedding times the softmax weights."""

    languages: list[str]
    scores: np.ndarray
    scale: float = 1.0
    reject_up_to: float = 0.0

    def logits(self, text: str) -> np.ndarray:
        """Mean score over all byte runs of the text, read in blocks of bounded size."""
        data, total, runs = as_bytes(text), np.zeros(len(self.languages)), 0
        for size in GRAMS:
            for start in range(0, max(0, len(data) - size + 1), BLOCK_BYTES):
                found = buckets(data[start : start + BLOCK_BYTES + size - 1], size)
                total += self.scores[found].sum(axis=0, dtype=np.float64)
                runs += len(found)
        return total / max(runs, 1)

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, calibrated probability); ``und`` and 0 for a text without letters or if no language was learned."""
        if not self.languages or not has_letters(text):
            return UNKNOWN, 0.0
        chances = softmax(self.logits(text) * self.scale)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def cuttings(text: str, rng: np.random.Generator) -> list[str]:
    """The text itself and twice a few consecutive words of it."""
    words, found = text.split(), [text]
    for length in rng.integers(1, 12, 2):
        start = int(rng.integers(0, max(1, len(words) - length)))
        found.append(" ".join(words[start : start + length]))
    return found


def calibrate(model: LanguageModel, texts: list[tuple[str, int]]) -> None:
    """Set the scale of the scores and the rejection limit from held-back (text, language index) pairs."""
    if not texts:
        return
    logits = [(model.logits(text), language) for text, language in texts]
    loss = {
        scale: -sum(np.log(softmax(scores * scale)[language] + 1e-12) for scores, language in logits)
        for scale in np.geomspace(0.1, 10, 41)
    }
    model.scale = float(min(loss, key=loss.get))
    balance = 0
    for score, right in sorted((softmax(x * model.scale).max(), x.argmax() == language) for x, language in logits):
        balance += -1 if right else 1
        if balance >= 0:
            model.reject_up_to = float(score)


def train(sample: list[tuple[str, str]], seed: int = 7) -> LanguageModel:
    """Fit a model on (text, language) pairs; equal samples give equal models."""
    languages = sorted({language for _, language in sample})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    rng = np.random.default_rng(seed)
    taught, held_back = [], []
    for i, (text, language) in enumerate(sample):
        group = held_back if i % CALIBRATION_SHARE == CALIBRATION_SHARE - 1 else taught
        group += [(cut, languages.index(language)) for cut in cuttings(text, rng)]
    counted = []
    for text, language in taught:
        data = as_bytes(text)
        found, times = np.unique(np.concatenate([buckets(data, size) for size in GRAMS]), return_counts=True)
        counted.append((found, (times / max(1, times.sum())).astype(np.float32)[:, None], language))
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    steps, step = EPOCHS * len(counted), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(counted)):
            found, share, language = counted[i]
            rate = LEARNING_RATE * (1 - step / steps)
            mean = (embeddings[found] * share).sum(axis=0)
            error = softmax(mean @ weights).astype(np.float32)
            error[language] -= 1
            pull = weights @ error
            weights -= 0.1 * rate * np.outer(mean, error)
            embeddings[found] -= rate * share * pull
            step += 1
    model = LanguageModel(languages, embeddings @ weights)
    calibrate(model, held_back)
    return model


def train_on(docs: DataFrame, learnable: F.Column | None = None) -> LanguageModel:
    """Train on a bounded sample of the rows of ``docs`` (doc_id, text, lang) that are ``learnable``."""
    known = docs if learnable is None else docs.where(learnable)
    labels = known.select("doc_id", F.col("lang").alias("label"))
    return train(labelled_texts(known, labels, TEXTS_PER_LANGUAGE, MAX_TRAIN_BYTES))


def identify_languages(docs: DataFrame, model: LanguageModel, **columns: str) -> DataFrame:
    """Language of each document: (doc_id, lang_pred, score, rejected), one row per input row.

    ``score`` is the calibrated probability of ``lang_pred``. A null text, an
    empty one or one without a letter is ``und`` with score 0. ``rejected`` marks
    those and every prediction up to the model's limit. Repeated rows are each
    predicted, alike.
    """

    def work(texts):
        found = [model.predict(text) for text in texts]
        return [*zip(*found), [score <= model.reject_up_to for _, score in found]]

    return map_texts(docs, lambda: work, "lang_pred string, score double, rejected boolean", **columns)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` (text, lang, ...) whose language the model can tell.

    All columns stay as they are, but a missing ``lang`` is filled in. A model
    that has learned no language can't tell any apart, so every row with a letter
    is kept.
    """

    def kept(text: str | None, score: float) -> bool:
        return score > model.reject_up_to if model.languages else has_letters(text)

    def run(batches):
        for batch in small_batches(batches):
            text, lang = (batch.schema.get_field_index(name) for name in ("text", "lang"))
            texts = batch.column(text).to_pylist()
            found = [model.predict(text) for text in texts]
            languages = pa.array([language for language, _ in found], type=batch.schema.field(lang).type)
            filled = batch.set_column(lang, "lang", pc.coalesce(batch.column(lang), languages))
            yield filled.filter(pa.array([kept(text, score) for text, (_, score) in zip(texts, found)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document of a folder.

    A quarter of the documents, chosen by their ids, is ``held_out``: the model
    never learns from them, so they show how well it does.
    """
    docs = table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = identify_languages(docs, train_on(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
