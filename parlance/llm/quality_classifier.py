"""A supervised quality classifier over subword embeddings.

Every word, every run of three to five characters inside it and every pair of
neighbouring words that are equal is hashed to one of many learned vectors. A
document is the average of its vectors, and a softmax layer gives the
probability of the good class. Training is stochastic gradient descent in numpy.

The softmax layer is linear, so for scoring each vector is reduced to its
contribution to the difference of the two outputs, one number per bucket.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parlance.llm.arrow import add_columns

GRAMS = (3, 4, 5)
BLOCK = 1 << 18  # characters that are hashed at once
# Empty features in every average, so that a few words alone don't decide.
NEUTRAL = 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix(h: np.ndarray, bits: int) -> np.ndarray:
    h = (h ^ (h >> np.uint64(29))) * _MULTIPLIER
    return (h >> np.uint64(64 - bits)).astype(np.int32)


def feature_blocks(text: str, bits: int) -> Iterator[np.ndarray]:
    """Buckets of all features of a text, a bounded number of characters at a time.

    Words are cut at white space. A block ends at the end of a word, unless one
    word alone is longer.
    """
    at = 0
    while at < len(text):
        end = at + BLOCK
        if end < len(text):
            border = text.rfind(" ", at, end)
            end = border + 1 if border > at else end
        yield _features(text[at:end], bits)
        at = end


def _features(text: str, bits: int) -> np.ndarray:
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    space = (codes == 32) | (codes - np.uint64(9) < 5)
    codes[space] = 32  # a word's first and last runs hold the space around it
    found = []
    grams = codes.copy()
    inner = np.zeros(len(codes), bool)  # runs with a space between their first and last character
    for n in range(2, max(GRAMS) + 1):
        size = len(codes) - n + 1
        if size <= 0:
            break
        inner = inner[:size] | space[n - 2:n - 2 + size] if n > 2 else inner[:size]
        grams = (grams[:size] * np.uint64(1_000_003)) ^ codes[n - 1:n - 1 + size]
        if n in GRAMS:
            found.append(_mix(grams[~inner] + np.uint64(n), bits))
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    if not len(starts):
        return np.empty(0, np.int32)
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    # A word's hash: its characters mixed with their places in the word, summed.
    lengths = ends - starts
    inside = np.repeat(starts, lengths)
    at = np.flatnonzero(~space)
    mixed = (codes[at] + np.uint64(77)) * ((at - inside).astype(np.uint64) * np.uint64(2) + np.uint64(1)) * _MULTIPLIER
    words = np.add.reduceat(mixed ^ (mixed >> np.uint64(31)), np.concatenate([[0], np.cumsum(lengths)[:-1]]))
    found.append(_mix(words, bits))
    repeats = int(np.count_nonzero(words[1:] == words[:-1]))
    found.append(np.full(repeats, _mix(np.array([1], np.uint64), bits)[0]))
    return np.concatenate(found)


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket contributions to the log odds of the good class, and their bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """Probability of the good class; a text without words has the bias alone."""
        bits = int(len(self.weights)).bit_length() - 1
        total, n = 0.0, 0
        for buckets in feature_blocks(text, bits):
            total += float(self.weights[buckets].sum(dtype=np.float64))
            n += len(buckets)
        return float(1 / (1 + np.exp(-np.clip(total / (n + NEUTRAL) + self.bias, -500, 500))))


def train(texts: Sequence[str], labels: Sequence[int], bits: int = 18, dim: int = 8, epochs: int = 8,
          rate: float = 1.0, seed: int = 7) -> QualityModel:
    """Learn bucket vectors and the softmax layer from texts labelled 0 or 1.

    Without examples of both classes the score is the share of the good class,
    smoothed by one example of each.
    """
    y = np.asarray(labels, np.int64)
    good = (y.sum() + 1) / (len(y) + 2)
    prior = float(np.log(good / (1 - good)))
    if len(set(y.tolist())) < 2:
        return QualityModel(np.zeros(1 << bits, np.float32), prior)
    docs = []
    for text in texts:
        buckets, counts = np.unique(np.concatenate([*feature_blocks(text, bits), np.empty(0, np.int32)]),
                                    return_counts=True)
        docs.append((buckets, (counts / (counts.sum() + NEUTRAL)).astype(np.float32)))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (1 << bits, dim)).astype(np.float32)
    out = rng.normal(0, 0.1, (dim, 2)).astype(np.float32)
    bias = np.array([0.0, prior], np.float32)
    steps, done = epochs * len(docs), 0
    for _ in range(epochs):
        for i in rng.permutation(len(docs)):
            buckets, shares = docs[i]
            step = rate * (1 - done / steps)
            done += 1
            hidden = shares @ vectors[buckets]
            logits = hidden @ out + bias
            p = np.exp(logits - logits.max())
            p /= p.sum()
            p[y[i]] -= 1  # gradient of the loss by the logits
            back = out @ p
            out -= step * np.outer(hidden, p)
            bias -= 0.05 * step * p
            # Averaging makes single gradients tiny; scale them by the number of buckets.
            vectors[buckets] -= step * np.outer(shares * min(len(buckets), 200), back)
    contributions = vectors @ (out[:, 1] - out[:, 0])
    return QualityModel(contributions.astype(np.float32), float(bias[1] - bias[0]))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, id_col: str = "doc_id",
                    label_col: str = "quality") -> DataFrame:
    """At most ``rows`` labelled texts, chosen by a hash of the id.

    Rows without an id, a label of 0 or 1 or a text don't count. Only the chosen
    ids, which are few, are sent to the scan of the documents.
    """
    chosen = (labels.where(labels[id_col].isNotNull() & labels[label_col].isin(0, 1))
              .groupBy(F.col(id_col).alias("chosen_id")).agg(F.min(label_col).alias("label"))
              .orderBy(F.xxhash64("chosen_id"), "chosen_id").limit(rows))
    texts = docs.select(docs[id_col].alias("text_id"), docs["text"].alias("text")).where("text IS NOT NULL")
    return (texts.join(F.broadcast(chosen), F.col("text_id") == F.col("chosen_id"))
            .select("text_id", "text", "label").orderBy("text_id", "text").limit(rows))


def fit(docs: DataFrame, labels: DataFrame, rows: int = 3000, **options) -> QualityModel:
    """Train on a bounded sample of at most ``rows`` labelled documents."""
    sample = labelled_sample(docs, labels, rows).collect()
    return train([r["text"] for r in sample], [r["label"] for r in sample], **options)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Append ``score``, the probability that the whole text is of good quality.

    Only the text counts. A null text is scored like an empty one, by the bias.
    An input column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    def make():
        own = QualityModel(*shared.value)
        return lambda texts: [pa.array([own.score(t or "") for t in texts], pa.float64())]

    return add_columns(docs, text_col, T.StructType([T.StructField("score", T.DoubleType(), False)]), make)
