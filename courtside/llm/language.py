"""Language identification by error-correcting output codes.

Every language gets a codeword of +1/-1 bits.  One linear classifier per bit, over hashed character
n-grams, predicts that bit; the language whose codeword has the smallest weighted loss against all
predicted bits wins.  A wrong bit or two is corrected by the distance between codewords, and a
document whose two nearest codewords are almost equally near is flagged as ambiguous.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.common import in_fold, map_slices, share, type_of, utf8

SLOTS = 1 << 13
UNKNOWN = "und"


def codewords(n_classes: int, seed: int = 11) -> np.ndarray:
    """A matrix of +1/-1, one row per class.  Up to six classes get every possible split into two
    sides; more get the best of several random codes, by the distance of their nearest rows."""
    if n_classes < 2:
        return np.ones((n_classes, 1))
    if n_classes <= 6:
        splits = [s for s in itertools.product((1, -1), repeat=n_classes - 1) if -1 in s]
        return np.array([[1] * len(splits), *zip(*splits)], float)
    rng, bits = np.random.default_rng(seed), int(np.ceil(10 * np.log2(n_classes)))
    draws = (np.where(rng.random((n_classes, bits)) < 0.5, 1.0, -1.0) for _ in range(50))
    return max(draws, key=lambda m: (bits - (m @ m.T + bits * np.eye(n_classes) * -2)).min())


PIECE = 1 << 20  # bytes of one text handled at a time


def gram_slots(text: bytes) -> np.ndarray:
    """Slots of the hashed one- to three-byte grams of a text, lower-cased, edges as blanks."""
    b = np.frombuffer(b" " + text.lower() + b" ", np.uint8).astype(np.uint32)
    two = b[:-1] * np.uint32(257) + b[1:]
    three = two[:-1] * np.uint32(263) + b[2:]
    return np.concatenate([b[1:-1] * np.uint32(2654435761), (two + np.uint32(7)) * np.uint32(2246822519),
                           (three + np.uint32(13)) * np.uint32(3266489917)]) >> np.uint32(19)


def gram_shares(text: bytes) -> np.ndarray:
    """Share of every slot among a text's n-grams."""
    counts = np.zeros(SLOTS)
    for start in range(0, len(text), PIECE):
        counts += np.bincount(gram_slots(text[start:start + PIECE]), minlength=SLOTS)
    return (counts / max(counts.sum(), 1)).astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray      # languages x bits
    weights: np.ndarray   # slots x bits
    bias: np.ndarray      # bits
    trust: np.ndarray     # weight of each bit's loss in decoding

    def bits(self, text: bytes) -> np.ndarray:
        """Margin of every bit classifier; long texts are read piece by piece, whole."""
        total, n = np.zeros(self.code.shape[1]), 0
        for start in range(0, len(text), PIECE):
            slots = gram_slots(text[start:start + PIECE])
            total += self.weights[slots].sum(axis=0, dtype=np.float64)
            n += len(slots)
        return total / max(n, 1) + self.bias

    def decode(self, margins: np.ndarray) -> tuple[str, float, float]:
        """Nearest language, its share of the evidence, and the runner-up's share."""
        loss = (np.logaddexp(0, -self.code * margins) * self.trust).sum(axis=1)
        share = np.exp(loss.min() - loss)
        share /= share.sum()
        order = np.argsort(-share, kind="stable")
        return (self.languages[order[0]], float(share[order[0]]),
                float(share[order[1]]) if len(order) > 1 else 0.0)


def train(x: np.ndarray, languages: list[str], steps: int = 300,
          decay: float = 1e-4) -> LanguageModel:
    """Fit all bit classifiers together by gradient steps on the logistic loss.  ``x`` has a row
    of n-gram shares per document and is used up."""
    names = sorted(set(languages))
    code = codewords(len(names))
    centre = x.mean(axis=0)
    x -= centre  # in place: this is the largest table on the driver
    spread = np.sqrt(np.einsum("ij,ij->j", x, x) / len(x)) + np.float32(1e-4)
    x /= spread
    y = code[[names.index(name) for name in languages]].astype(np.float32)
    # every language weighs the same, however many of the sampled documents it has
    count = np.array([languages.count(name) for name in names])
    share = (1 / count[[names.index(name) for name in languages]] / len(names)).astype(np.float32)
    w, b = np.zeros((SLOTS, code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)
    rate = np.float32(20 / SLOTS)
    for _ in range(steps if len(names) > 1 else 0):
        slope = -y / (1 + np.exp(np.clip(y * (x @ w + b), -30, 30))) * share[:, None]
        w -= rate * (x.T @ slope + np.float32(decay) * w)
        b -= rate * slope.sum(axis=0)
    right = ((x @ w + b) * y > 0).mean(axis=0)
    trust = np.clip(np.log((right + 0.01) / (1.01 - right)), 0.1, None)
    scaled = w / spread[:, None]
    return LanguageModel(names, code, scaled, b - centre @ scaled, trust / trust.mean())


def identify(text: bytes | None, model: LanguageModel | None) -> tuple[str, float, float]:
    """Language, its share of the evidence and the runner-up's; ``und`` for a text without
    letters."""
    if text is None or model is None or not any(map(str.isalpha, text.decode("utf-8", "replace"))):
        return UNKNOWN, 0.0, 0.0
    return model.decode(model.bits(text))


def fit_languages(documents: DataFrame, max_rows: int = 4_000) -> LanguageModel | None:
    """Fit on documents with a known language: about ``max_rows`` of them, spread evenly over the
    languages and, within each, by a hash of the id.  None if there are none."""
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull()
                            & (F.col("lang") != UNKNOWN))
    counts = known.groupBy("lang").count()
    each = max(1, max_rows // max(1, counts.count()))
    # every language's share of ids to take; one pass, and no language's rows need to meet
    shares = counts.select("lang", (F.lit(float(each)) / F.col("count")).alias("_share"))
    chosen = known.select("doc_id", "lang", "text").join(F.broadcast(shares), "lang") \
        .where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("_share") * float(1 << 30))

    def featurise():
        def rows(lang, text):
            for name, t in zip(lang, text):
                shares = gram_shares(t)
                used = np.flatnonzero(shares)
                yield name, used.astype(np.int16).tobytes(), shares[used].tobytes()
        return rows

    rows = map_slices(chosen.select("lang", utf8("text")),
                      "lang string, slots binary, shares binary", featurise).collect()
    if not rows:
        return None
    rows.sort()
    x = np.zeros((len(rows), SLOTS), np.float32)
    for k, row in enumerate(rows):
        x[k, np.frombuffer(row.slots, np.int16)] = np.frombuffer(row.shares, np.float32)
    return train(x, [row.lang for row in rows])


def predict_language(documents: DataFrame, model: LanguageModel | None,
                     margin: float = 0.2) -> DataFrame:
    """(doc_id, lang_pred, score, runner_up_score, ambiguous) for every row of ``documents``.

    ``score`` is the chosen language's share of the evidence, 0 to 1.  Null texts and texts
    without any letter are ``und`` with score 0.  ``ambiguous`` marks texts whose two best
    languages lie within ``margin``.
    """
    shared = share(documents.sparkSession, model)

    def predictor():
        def rows(doc_id, text):
            for d, t in zip(doc_id, text):
                name, score, second = identify(t, shared())
                yield d, name, score, second, score - second < margin
        return rows

    return map_slices(documents.select("doc_id", utf8("text")),
                      f"doc_id {type_of(documents, 'doc_id')}, lang_pred string, score double, "
                      "runner_up_score double, ambiguous boolean", predictor)


def language_predictions(documents: DataFrame, folds: int = 3, fold: int = 1) -> DataFrame:
    """Predict every document's language with a model fitted outside one fold of the ids; adds
    ``held_out`` (the id lies in that fold)."""
    model = fit_languages(documents.where(~in_fold(F.col("doc_id"), folds, fold)))
    return predict_language(documents, model).select(
        "doc_id", in_fold(F.col("doc_id"), folds, fold).alias("held_out"), "lang_pred", "score",
        "runner_up_score", "ambiguous")


def keep_identified(documents: DataFrame, margin: float = 0.2) -> DataFrame:
    """The documents whose language is recognised.

    Null texts and texts without letters go, and so do texts that two languages fit almost equally
    well: the nearest codewords lie within ``margin``.  These mix languages or belong to none.  Rows pass through whole, so repeated ids and further columns of any name stay as they are.
    """
    shared = share(documents.sparkSession, fit_languages(documents))
    place = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [identify(t.as_py().encode() if t.is_valid else None, shared()) for t in batch.column(place)]
            yield batch.filter(pa.array([name != UNKNOWN and first - second >= margin
                                         for name, first, second in found], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
