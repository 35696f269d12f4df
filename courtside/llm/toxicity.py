"""Toxicity of documents, with disguised words restored first.

Writers hide insults behind look-alike characters, spacing, punctuation and repeated letters.  Each
suspicious token becomes a lattice of the letters it may stand for; a Viterbi search finds the
reading that a character language model of the corpus, together with the cost of each disguise,
makes likeliest.  Restored words and their beginnings are then looked up in a lexicon of evidence
learned from labelled documents.  The strongest finds decide the score, and how often they occur: a
beginning that insults share may also start a harmless word now and then.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.common import in_fold, labelled_sample, map_slices, share, type_of, utf8

#: What a character may stand for besides itself.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c"}
#: Log-probabilities of the disguises: a look-alike, a character put in between, a repeated letter.
SUBSTITUTED, INSERTED, REPEATED = -0.7, -0.7, -1.5
EDGES = " .,;:?!\"'()[]{}*#%&$|_-~<>/=\\"
SPACED = re.compile(r"(?<!\w)(?:\S[ .\-_*]){2,}\S(?!\w)")
DOUBLED, DRAWN_OUT = re.compile(r"(.)\1+"), re.compile(r"(.)\1\1")
LONGEST = 8  # letters of the longest word beginning
GRAM = 4
SYMBOLS = 32
#: How a lexicon may be chosen: least excess of toxic documents with a feature, in standard deviations,
#: and fewest of them.
STRICTNESS = [(8.0, 5), (5.0, 5), (5.0, 3), (3.5, 3), (3.5, 2)]


def _symbol(byte: int) -> int:
    """0 for a word edge, 1 to 26 for ASCII letters of either case, the rest for other letters."""
    letter = (byte | 32) - 96
    return letter if byte < 128 and 1 <= letter <= 26 else 27 + byte % 5 if byte > 127 else 0


SYMBOL = np.array([_symbol(b) for b in range(256)], np.int32)


def gram_counts(documents: DataFrame) -> np.ndarray:
    """Counts of all runs of GRAM characters over every text of the corpus.

    Each task adds up its own texts and hands on one row per run of characters it saw; there are
    at most SYMBOLS ** GRAM of them, however large the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS ** GRAM, np.int64)
        edge = b" " * (GRAM - 1)
        for batch in batches:
            texts = edge + edge.join(t.as_py() for t in batch.column(0) if t.is_valid) + edge
            for start in range(0, len(texts) - GRAM + 1, 1 << 21):
                codes = SYMBOL[np.frombuffer(texts[start:start + (1 << 21) + GRAM - 1], np.uint8)]
                grams = codes[:1 - GRAM]
                for k in range(1, GRAM):
                    grams = grams * SYMBOLS + codes[k:len(codes) - GRAM + 1 + k]
                total += np.bincount(grams, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["gram", "n"])

    rows = documents.select(utf8("text")).mapInArrow(count, "gram long, n long") \
        .groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(SYMBOLS ** GRAM)
    table[rows["gram"].to_numpy(np.int64)] = rows["n"]
    return table


class CharacterModel:
    """Log-probability of a letter after the three before it, backed off to the one before it."""

    def __init__(self, counts: np.ndarray) -> None:
        grams = counts.reshape(-1, SYMBOLS)
        pairs = counts.reshape(-1, SYMBOLS, SYMBOLS).sum(axis=0) + 0.1
        short = np.tile(pairs / pairs.sum(axis=1, keepdims=True), (SYMBOLS ** (GRAM - 2), 1))
        self.table = np.log((grams + 5 * short) / (grams.sum(axis=1, keepdims=True) + 5)).astype(np.float32)

    def restore(self, token: str) -> str:
        """Likeliest plain reading of a disguised token (its letters, lower case)."""
        size, table = SYMBOLS ** (GRAM - 1), self.table
        # per context of the last three letters: score, last source character, letters so far
        paths = {0: (0.0, "", "")}
        for c in token:
            options = [(x, SUBSTITUTED) for x in LOOK_ALIKES.get(c, "")]
            if c.isalpha():
                options.append((c, 0.0))
            following: dict[int, tuple[float, str, str]] = {}
            for context, (score, last, letters) in paths.items():
                moves = [(context, score + REPEATED if c == last else score + INSERTED, letters)] \
                    if c == last or not c.isalnum() else []
                for letter, cost in options:
                    new = int(SYMBOL[letter.encode()[-1]])
                    moves.append(((context * SYMBOLS + new) % size,
                                  score + cost + float(table[context, new]), letters + letter))
                for place, value, written in moves:
                    if place not in following or value > following[place][0]:
                        following[place] = (value, c, written)
            paths = following or paths
        return max((score + float(table[context, 0]), letters)
                   for context, (score, _, letters) in paths.items())[1]


def features_of(word: str) -> list[str]:
    """A word itself (marked by a full stop) and its beginnings, which inflected forms share."""
    return [word + ".", *(word[:n] for n in range(4, LONGEST + 1) if len(word) >= n)]


def single(word: str) -> str:
    """A word with every repeated letter written once."""
    return DOUBLED.sub(r"\1", word)


class Restorer:
    """Features of a text's words after restoring disguised ones: all of them, or those in
    ``wanted``.  Tokens it has seen are remembered."""

    def __init__(self, model: CharacterModel, wanted: dict[str, float] | None = None,
                 most: int = 300_000) -> None:
        self.model, self.wanted, self.most = model, wanted, most
        self.known: dict[str, tuple[str, ...]] = {}
        self.stems = {single(f.rstrip("."))[:LONGEST] for f in wanted or ()}

    def filtered(self, features: Iterable[str]) -> tuple[str, ...]:
        return tuple(f for f in features if self.wanted is None or f in self.wanted)

    def may_hide(self, word: str) -> bool:
        """Whether some reading of a word with repeated letters can have a wanted feature: any
        reading, written with single letters, begins as the word itself does."""
        letters = single(word)
        return len(letters) < len(word) and (
            self.wanted is None or any(letters[:n] in self.stems for n in range(1, LONGEST + 1)))

    def token_features(self, token: str) -> tuple[str, ...]:
        plain, open_end = token.strip(EDGES), token.rstrip(EDGES)
        found = []
        if plain.isalpha() and not DRAWN_OUT.search(plain):
            found = features_of(plain)
            if (plain == open_end or open_end[0] not in LOOK_ALIKES) and not self.may_hide(plain):
                return self.filtered(found)
        if any("a" <= c <= "z" for c in plain):
            found += features_of(self.model.restore(open_end))
        return self.filtered(dict.fromkeys(found))

    def text_features(self, text: bytes | None) -> dict[str, float]:
        """Features of a text, each with its share of the text's words."""
        lowered = (text or b"").decode("utf-8", "replace").lower()
        tokens = Counter(lowered.split())
        if len(self.known) > self.most:
            self.known.clear()
        known = self.known
        for token in tokens:
            if token not in known:
                known[token] = self.token_features(token)
        found: Counter[str] = Counter()
        for token, n in tokens.items():
            for f in known[token]:
                found[f] += n
        # letters set apart, the first and last of which may touch punctuation
        if sum(n for token, n in tokens.items() if len(token) == 1) > 1:
            for run in SPACED.findall(lowered):  # a word may start at any of them
                joined = self.model.restore(run.replace(" ", ""))
                found.update(self.filtered(f for k in range(len(joined))
                                           for f in features_of(joined[k:k + LONGEST])[1:]))
        words = tokens.total()
        return {f: n / words for f, n in found.items()}


@dataclass
class ToxicityModel:
    characters: CharacterModel
    evidence: dict[str, float]
    weights: np.ndarray  # of what ``measure`` returns

    def measure(self, features: dict[str, float]) -> tuple[float, float, float, float]:
        """1, the strongest evidence, how many features carry evidence, and how densely."""
        found = [(self.evidence[f], share) for f, share in features.items() if f in self.evidence]
        return (1.0, max((e for e, _ in found), default=0.0), math.log1p(len(found)),
                10 * math.sqrt(max((e * share for e, share in found), default=0.0)))

    def probability(self, features: dict[str, float]) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights @ self.measure(features), -30, 30))))


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Newton's method with a light ridge, which keeps separable data finite."""
    w = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1]) * 0.05
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
    return w


def unseen_loss(x: np.ndarray, y: np.ndarray, parts: int = 5) -> float:
    """Logistic loss on each part of the rows under weights fitted to the other parts."""
    loss, part = 0.0, np.arange(len(y)) % parts
    for k in range(parts):
        odds = x[part == k] @ fit_logistic(x[part != k], y[part != k])
        loss += np.logaddexp(0, np.where(y[part == k] > 0, -odds, odds)).sum()
    return loss


def fit_toxicity(documents: DataFrame, labels: DataFrame, corpus: DataFrame,
                 max_rows: int = 20_000, prior: float = 8.0) -> ToxicityModel:
    """Learn from labelled ``documents``, at most ``max_rows`` of them; the character model reads
    all of ``corpus``.

    Three quarters of the labelled documents give the lexicon: features that stand in more toxic
    documents than chance explains.  A feature's evidence is its share of toxic documents, pulled
    towards the average by ``prior`` documents.  The rest of the labelled documents decide which of
    STRICTNESS makes the lexicon and how much the evidence counts.  Without labels, no text is toxic.
    """
    spark = documents.sparkSession
    characters = CharacterModel(gram_counts(corpus))
    shared = share(spark, characters)
    sample = labelled_sample(documents, labels, "toxic", max_rows) \
        .select("_label", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0).alias("tune"), utf8("text"))

    def counter():
        restorer = Restorer(shared())

        def rows(label, tune, text):
            seen, toxic = Counter(), Counter()
            for y, t in zip(label, text):
                features = restorer.text_features(t).keys()
                seen.update(features)
                if y:
                    toxic.update(features)
            return [(f, n, toxic[f]) for f, n in seen.items()]
        return rows

    counted = map_slices(sample.where("not tune"), "feature string, n long, toxic long", counter) \
        .groupBy("feature").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    base = labels.where(F.col("toxic").isin(0, 1)).agg(F.avg("toxic")).first()[0] or 0
    base = min(max(base, 0.001), 0.999)
    expected, spread = F.col("n") * base, F.sqrt(F.col("n") * (base * (1 - base)))
    rows = counted.withColumn("excess", (F.col("toxic") - expected) / spread).where(
        (F.col("toxic") >= min(n for _, n in STRICTNESS)) & (F.col("excess") >= min(x for x, _ in STRICTNESS))).collect()
    prior_odds = math.log(base / (1 - base))
    shares = {r.feature: (r.toxic + prior * base) / (r.n + prior) for r in rows}
    start = np.array([prior_odds, 0.0, 0.0, 0.0])
    models = [ToxicityModel(characters, {r.feature: math.log(p / (1 - p)) - prior_odds for r in rows
                                         if r.excess >= least and r.toxic >= fewest for p in (shares[r.feature],)}, start)
              for least, fewest in STRICTNESS]
    rules = share(spark, [m.evidence for m in models])

    def measurer():
        partial = [ToxicityModel(shared(), rule, start) for rule in rules()]
        restorer = Restorer(shared(), {f: e for m in partial for f, e in m.evidence.items()})

        def rows(label, tune, text):
            for y, t in zip(label, text):
                features = restorer.text_features(t)
                yield from ((k, float(y), *m.measure(features)) for k, m in enumerate(partial))
        return rows

    measured = map_slices(sample.where("tune"), "rule int, y double, one double, top double, many double, dense double",
                          measurer).collect()
    if not measured:
        return models[0]
    tables = [np.array(sorted(r[1:] for r in measured if r.rule == k)) for k in range(len(models))]
    best = min(range(len(models)), key=lambda k: unseen_loss(tables[k][:, 1:], tables[k][:, 0]))
    models[best].weights = fit_logistic(tables[best][:, 1:], tables[best][:, 0])
    return models[best]


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score): probability that a document is toxic, for every row, on its whole text.

    Null and empty texts get the score of a text without any evidence.
    """
    shared = share(documents.sparkSession, model)

    def scorer():
        own = shared()
        restorer = Restorer(own.characters, own.evidence)

        def rows(doc_id, text):
            return [(d, own.probability(restorer.text_features(t))) for d, t in zip(doc_id, text)]
        return rows

    return map_slices(documents.select("doc_id", utf8("text")),
                      f"doc_id {type_of(documents, 'doc_id')}, score double", scorer)


def toxicity_scores(documents: DataFrame, labels: DataFrame, folds: int = 4, fold: int = 2,
                    threshold: float = 0.3) -> DataFrame:
    """Score every document with a model whose labels come from outside one fold of the ids.

    Returns doc_id, held_out (the id lies in that fold), score and predicted (1 from
    ``threshold`` on).
    """
    outside = ~in_fold(F.col("doc_id"), folds, fold)
    model = fit_toxicity(documents.where(outside), labels.where(outside), documents)
    return score_toxicity(documents, model).select(
        "doc_id", in_fold(F.col("doc_id"), folds, fold).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
