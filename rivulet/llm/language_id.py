"""Language identification by averaged embeddings of hashed subwords.

Subwords are runs of three and of four bytes within a word, its borders included. Each
hashes to a bucket with an embedding. A text is the mean of its subwords' embeddings,
and a linear softmax over it gives the languages' probabilities. Embeddings and weights
are trained together by stochastic gradient descent on a bounded sample; a fifth of it
is kept apart to calibrate the probabilities, and to find below which one a prediction
should be rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.storage import hidden, small_batches
from rivulet.llm.words import utf8

BUCKETS, DIMENSIONS = 4096, 16
#: Labelled documents that a model is trained on, shared evenly among the languages.
SAMPLE = 4000
#: Share of the accepted predictions that should be right.
ACCURACY = 0.99
#: The prediction for a text without letters.
UNKNOWN = "und"

#: ASCII letters in lower case; other ASCII characters end a word.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
#: Texts are counted together up to about so many bytes.
_AT_ONCE = 1 << 19


def subword_counts(texts: list[bytes]) -> np.ndarray:
    """How many subwords of each whole text fall into each bucket."""
    data = np.frombuffer(b" " + b"  ".join(t.translate(_FOLD) for t in texts) + b"  ", np.uint8)
    rows = np.repeat(np.arange(len(texts), dtype=np.int64) * BUCKETS, [len(t) + 2 for t in texts])
    letter, wide = data != 32, data.astype(np.uint32)
    three = (wide[:-2] * np.uint32(0x9E3779B1) ^ wide[1:-1]) * np.uint32(0x85EBCA77) ^ wide[2:]
    found = [(three, letter[1:-1])]
    if len(data) > 3:
        found.append(((three[:-1] * np.uint32(0xC2B2AE3D)) ^ wide[3:], letter[1:-2] & letter[2:-1]))
    places = [rows[:len(inside)][inside[:len(rows)]] + ((code * np.uint32(0x27D4EB2F)) >> np.uint32(20))[:len(rows)][inside[:len(rows)]]
              for code, inside in found]
    return np.bincount(np.concatenate(places), minlength=len(texts) * BUCKETS).reshape(-1, BUCKETS)


def _in_parts(texts: list[bytes]) -> list[list[bytes]]:
    parts, size = [[]], 0
    for text in texts:
        if parts[-1] and (size + len(text) > _AT_ONCE or len(parts[-1]) >= 256):
            parts.append([])
            size = 0
        parts[-1].append(text)
        size += len(text)
    return parts


def _shares(counts: np.ndarray) -> np.ndarray:
    return (counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)


def _softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(1, keepdims=True))
    return raised / raised.sum(1, keepdims=True)


@dataclass
class Model:
    """Embeddings of the buckets, weights of the languages, and the calibration."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    sharpness: float = 1.0
    accept: float = 0.0

    def scores(self, shares: np.ndarray) -> np.ndarray:
        return shares @ self.embeddings @ self.weights + self.biases

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        found = [_softmax(self.sharpness * self.scores(_shares(subword_counts(part)))) for part in _in_parts(texts)]
        return np.concatenate(found)


def _descend(model: Model, shares: np.ndarray, labels: np.ndarray, rounds: int = 30, batch: int = 32, rate: float = 0.5) -> None:
    """Stochastic gradient descent on the log loss, with a falling step size.

    Shares of single subwords are small, so embeddings take longer steps than weights.
    """
    random, steps = np.random.default_rng(0), max(1, rounds * len(labels) // batch)
    for step in range(steps):
        picked = random.integers(0, len(labels), batch)
        here = shares[picked]
        means = here @ model.embeddings
        wrong = _softmax(means @ model.weights + model.biases)
        wrong[np.arange(batch), labels[picked]] -= 1
        pace = rate * (1 - step / steps) / batch
        back = wrong @ model.weights.T
        model.weights -= pace * (means.T @ wrong)
        model.biases -= pace * wrong.sum(0)
        model.embeddings -= 200 * pace * (here.T @ back)


def _calibrate(model: Model, shares: np.ndarray, labels: np.ndarray) -> None:
    """Scale the scores to the best likelihood, then find the least probability at which
    the predictions are as accurate as asked."""
    scores, rows = model.scores(shares), np.arange(len(labels))
    losses = {s: -np.log(_softmax(s * scores)[rows, labels] + 1e-9).mean() for s in np.geomspace(0.1, 10, 41)}
    model.sharpness = float(min(losses, key=losses.get))
    found = _softmax(model.sharpness * scores)
    order = np.argsort(-found.max(1), kind="stable")
    right = np.cumsum(found.argmax(1)[order] == labels[order]) / (rows + 1)
    good = np.flatnonzero(right >= ACCURACY)
    model.accept = float(found.max(1)[order][good[-1]]) if len(good) else 1.0


def train(docs: DataFrame, sample: int = SAMPLE) -> Model | None:
    """A model of the languages in column ``lang``, from ``sample`` documents at most.

    The sample depends on the texts alone: each language gives those with the smallest
    hashes. Rows without text or lang are left out; if none are left, there is no model.
    """
    labelled = small_batches(docs).select(docs["lang"], docs["text"]).where("lang is not null and text is not null")
    hashed = labelled.withColumn("hash", F.xxhash64("text"))
    distinct = hashed.select("lang", "hash").distinct()
    languages = sorted(row["lang"] for row in distinct.select("lang").distinct().collect())
    if not languages:
        return None
    ranked = distinct.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("hash")))
    last = ranked.where(F.col("n") <= max(1, sample // len(languages))).groupBy("lang").agg(F.max("hash").alias("last"))
    # Copies of a text count once. Only texts of the sample are moved.
    picked = hashed.join(F.broadcast(last), "lang").where("hash <= last").groupBy("lang", "hash").agg(F.first("text").alias("text"))

    def count(texts: pa.Array) -> pa.Array:
        return pa.array([_shares(subword_counts([t])).tobytes() for t in utf8(texts)], pa.binary())

    count.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    rows = picked.select("lang", "hash", F.arrow_udf(count, "binary")("text").alias("shares")).toPandas().sort_values(["hash", "lang"])
    shares = np.frombuffer(b"".join(rows["shares"]), np.float32).reshape(-1, BUCKETS)
    labels = np.searchsorted(languages, rows["lang"].to_numpy(str))
    random = np.random.default_rng(0)
    model = Model(languages, random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32),
                  np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32))
    kept = np.arange(len(labels)) % 5 == 4
    _descend(model, shares[~kept], labels[~kept])
    _calibrate(model, *((shares[kept], labels[kept]) if kept.any() else (shares, labels)))
    return model


def predicted(text: Column, model: Model | None) -> Column:
    """The likeliest language of each whole text, its probability, and whether that is
    high enough to rely on. Null texts and those without letters are ``und``, at 0."""
    def predict(texts: pa.Array) -> pa.Array:
        found = model.probabilities(utf8(texts))
        best = found.max(1).astype(float)
        return pa.StructArray.from_arrays(
            [pa.array([model.languages[i] for i in found.argmax(1)], pa.string()), pa.array(best), pa.array(best >= model.accept)],
            names=["lang", "probability", "accepted"])

    kind = "lang string, probability double, accepted boolean"
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("probability"), F.lit(False).alias("accepted"))
    if model is None:
        return unknown
    predict.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), F.arrow_udf(predict, kind)(text)).otherwise(unknown)


def identify(docs: DataFrame, held_out: Column) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``accepted``; columns of these names are
    replaced. The model learns from the rows that aren't ``held_out``, and every row of
    ``docs`` stays."""
    model = train(docs.where(~F.coalesce(held_out, F.lit(False))))
    (found,) = hidden(docs, "found")
    told = small_batches(docs).withColumn(found, predicted(docs["text"], model))
    return told.withColumns({"lang_pred": F.col(f"{found}.lang"), "score": F.col(f"{found}.probability"),
                             "accepted": F.col(f"{found}.accepted")}).drop(found)
