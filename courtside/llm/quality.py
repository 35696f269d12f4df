"""Document quality by a factorisation machine.

A document is a sparse vector of hashed words, binned structure statistics of its text (shares of
letters, capitals, digits and symbols, word and line lengths, repetition) and its declared length.
The machine adds a weight per feature and a low-rank interaction for every pair of features.  The
sum over pairs costs time linear in the number of features, because

    sum_{i<j} <v_i, v_j> x_i x_j = 1/2 * sum_f ((sum_i v_if x_i)^2 - sum_i v_if^2 x_i^2).

It is trained on the driver on a bounded sample of labelled documents and scores every document
inside the task that reads it.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.common import in_fold, labelled_sample, map_slices, share, type_of, utf8

WORD_SLOTS = 1 << 16
BINS = 16
N_STATISTICS = 13
N_FEATURES = WORD_SLOTS + N_STATISTICS * BINS


def _byte_classes() -> np.ndarray:
    """For each byte value, its membership of: upper, lower, digit, blank, sentence mark, other
    ASCII symbol, beyond ASCII."""
    table = np.zeros((256, 7))
    for b in range(256):
        c = chr(b)
        kind = (6 if b > 127 else 0 if c.isupper() else 1 if c.islower() else 2 if c.isdigit()
                else 3 if c.isspace() else 4 if c in ".,;:'\"-?" else 5)
        table[b, kind] = 1
    return table


def document_features(text: bytes | None, declared_chars: int | None,
                      classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one document; a null text counts as empty."""
    text = text or b""
    words = Counter(text.split())
    total = max(sum(words.values()), 1)
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ classes / max(len(text), 1)
    lines = text.count(b"\n") + 1
    statistics = [
        *(math.sqrt(s) for s in shares),
        min(len(text) / total / 20, 1),
        len(words) / total,
        max(words.values(), default=0) / total,
        min(math.log2(total) / 16, 1),
        min(math.log2(total / lines + 1) / 12, 1),
        0 if declared_chars is None else min(math.log2(max(declared_chars, 0) + 2) / 24, 1),
    ]
    index = [zlib.crc32(word) % WORD_SLOTS for word in words]
    index += [WORD_SLOTS + k * BINS + min(int(s * BINS), BINS - 1) for k, s in enumerate(statistics)]
    values = np.full(len(index), 1 / math.sqrt(len(words) + 1))
    values[len(words):] = 1 / math.sqrt(N_STATISTICS)
    return np.array(index, np.int64), values


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, index: np.ndarray, values: np.ndarray) -> float:
        terms = self.factors[index] * values[:, None]
        pairs = ((terms.sum(axis=0) ** 2) - (terms ** 2).sum(axis=0)).sum() / 2
        return float(self.bias + self.weights[index] @ values + pairs)

    def probability(self, index: np.ndarray, values: np.ndarray) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.margin(index, values)))))


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], rank: int = 4, epochs: int = 12,
          batch: int = 128, rate: float = 0.1, decay: float = 1e-5,
          seed: int = 7) -> FactorisationMachine:
    """Minimise the logistic loss by mini-batch AdaGrad.  Without examples every score is 0.5."""
    rng = np.random.default_rng(seed)
    weights = np.zeros(N_FEATURES)
    factors = rng.normal(0, 0.05, (N_FEATURES, rank))
    seen_w, seen_v, bias = np.full(N_FEATURES, 1e-6), np.full((N_FEATURES, rank), 1e-6), 0.0
    if examples:
        share = (sum(y for *_, y in examples) + 1) / (len(examples) + 2)
        bias = math.log(share / (1 - share))
    for _ in range(epochs if examples else 0):
        order = rng.permutation(len(examples))
        for start in range(0, len(order), batch):
            part = [examples[i] for i in order[start:start + batch]]
            index = np.concatenate([i for i, _, _ in part])
            x = np.concatenate([v for _, v, _ in part])
            starts = np.cumsum([0] + [len(i) for i, _, _ in part[:-1]])
            row = np.repeat(np.arange(len(part)), [len(i) for i, _, _ in part])
            terms = factors[index] * x[:, None]
            sums = np.add.reduceat(terms, starts, axis=0)
            margin = bias + np.add.reduceat(weights[index] * x, starts) \
                + (sums ** 2 - np.add.reduceat(terms ** 2, starts, axis=0)).sum(axis=1) / 2
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30)))
                     - np.array([y for *_, y in part])) / len(part)
            bias -= rate * error.sum()
            step = np.bincount(index, error[row] * x, N_FEATURES) + decay * weights
            seen_w += step ** 2
            weights -= rate * step / np.sqrt(seen_w)
            slope = (error[row] * x)[:, None] * (sums[row] - terms)
            for f in range(rank):
                step = np.bincount(index, slope[:, f], N_FEATURES) + decay * factors[:, f]
                seen_v[:, f] += step ** 2
                factors[:, f] -= rate / 4 * step / np.sqrt(seen_v[:, f])
    return FactorisationMachine(bias, weights.astype(np.float32), factors.astype(np.float32))


def _inputs(documents: DataFrame, *more: str) -> DataFrame:
    return documents.select(*more, utf8("text"), F.col("n_chars").cast("long"))


def fit_quality(documents: DataFrame, labels: DataFrame, max_rows: int = 8_000) -> FactorisationMachine:
    """Fit on the labelled documents, at most ``max_rows`` of them."""
    sample = labelled_sample(documents, labels, "quality", max_rows)

    def featurise():
        classes = _byte_classes()

        def rows(label, text, n_chars):
            for y, t, n in zip(label, text, n_chars):
                index, values = document_features(t, n, classes)
                yield index.astype(np.int32).tobytes(), values.astype(np.float32).tobytes(), y
        return rows

    found = map_slices(_inputs(sample, "_label"), "i binary, v binary, y int", featurise).collect()
    found.sort(key=lambda r: (zlib.crc32(r.i), r.i, r.y))
    return train([(np.frombuffer(r.i, np.int32), np.frombuffer(r.v, np.float32), r.y) for r in found])


def score_quality(documents: DataFrame, model: FactorisationMachine) -> DataFrame:
    """(doc_id, score): the probability that a document is good, for every row of ``documents``.

    Texts are read whole; null and empty texts get the score of a text without words.  Repeated
    rows are scored each.
    """
    shared = share(documents.sparkSession, model)

    def scorer():
        machine, classes = shared(), _byte_classes()

        def rows(doc_id, text, n_chars):
            for d, t, n in zip(doc_id, text, n_chars):
                yield d, machine.probability(*document_features(t, n, classes))
        return rows

    return map_slices(_inputs(documents, "doc_id"),
                      f"doc_id {type_of(documents, 'doc_id')}, score double", scorer)


def quality_scores(documents: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1,
                   threshold: float = 0.5) -> DataFrame:
    """Score every document with a model fitted outside one fold of the ids.

    Returns doc_id, held_out (the id lies in that fold), score and predicted (1 from
    ``threshold`` on).
    """
    model = fit_quality(documents.where(~in_fold(F.col("doc_id"), folds, fold)),
                        labels.where(~in_fold(F.col("doc_id"), folds, fold)))
    return score_quality(documents, model).select(
        "doc_id", in_fold(F.col("doc_id"), folds, fold).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
