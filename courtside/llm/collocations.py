"""Collocations: phrases whose words occur together more than apart, mined with word-level FM-indexes.

The corpus is cut into shards.  In each, words become numbers and a bidirectional FM-index is built:
the Burrows-Wheeler transforms of the word sequence and of its reverse.  A phrase is an interval in
both, and widening it by a word on either side gives the intervals, and so the counts, of all longer
phrases at once, up to the longest phrase wanted.

Counts are then summed over the shards, in two steps, as nearly all phrases of a corpus are rare.
First every shard sends a hash and a count for each of its phrases, packed; hashes whose sum is too
small can't belong to a frequent phrase.  The others go back to the shards that hold them, which
walk their index again, only along those phrases, and send these as packed lists of text with their
counts.  Lists of the same part of all hashes are added up together, so each frequent phrase leaves
as one row, however many shards hold it.  Sums over the text are exact: hashes only decide what is
looked at and where it is added up.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.common import shard_numbers, squeeze, unsqueeze, utf8
from courtside.session import ensure_checkpoint_dir

SHARD_WORDS = 2_000_000
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
PIECE_END = re.compile(rb"[.,;:!?\n-\r]+")
END = b"."                       # stands between pieces; no word can hold it
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Phrases(NamedTuple):
    """Phrases of one length: where each lies in both transforms, how often it occurs, its hash, its
    words, and which shorter phrase it widens."""

    low: np.ndarray
    reverse_low: np.ndarray
    count: np.ndarray
    hash: np.ndarray
    words: np.ndarray


def transform(words: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The word before each place, places being in order of the ``depth`` words from there on; and
    where each entry's own place stands in that order."""
    rank, known = words.astype(np.int64), 1
    while known < max(depth, 2):  # order by twice as many words each time
        pair = rank << 32 | np.roll(rank, -known)
        order = np.argsort(pair, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(pair[order]) != 0)])
        rank = np.empty_like(new)
        rank[order] = new
        known *= 2
    before = np.roll(words, 1)[order]
    step = np.empty(len(words), np.int64)
    step[np.argsort(before, kind="stable")] = np.arange(len(words))
    return before, step


class WordIndex:
    """Bidirectional FM-index of a sequence of word numbers, in which 0 ends a piece."""

    def __init__(self, words: np.ndarray, hashes: np.ndarray, depth: int = 4) -> None:
        self.hashes = hashes
        self.sides = transform(words, depth), transform(words[::-1], depth)
        count = np.bincount(words, minlength=len(hashes))
        self.start = np.cumsum(count) - count
        self.count = count

    def single_words(self) -> Phrases:
        words = np.flatnonzero(self.count[1:]) + 1
        return Phrases(self.start[words], self.start[words], self.count[words], self.hashes[words], words[:, None])

    def widen(self, phrases: Phrases, left: bool) -> Phrases:
        """All phrases one word longer, with the new word on the left or on the right."""
        before, step = self.sides[0 if left else 1]
        low, other = (phrases.low, phrases.reverse_low) if left else (phrases.reverse_low, phrases.low)
        owner = np.repeat(np.arange(len(low)), phrases.count)
        begin = np.cumsum(phrases.count) - phrases.count
        place = np.arange(len(owner)) + np.repeat(low - begin, phrases.count)
        key = owner << 32 | before[place]
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.diff(key[order], prepend=-1))
        count = np.diff(first, append=len(key))
        key = key[order[first]]
        owner, word = key >> 32, key & 0xFFFFFFFF
        # in the other transform, a phrase's places are ordered by the word that widens it
        shifted = other[owner] + first - begin[owner]
        moved = step[place[order[first]]]
        real = word > 0
        owner, word, moved, shifted, count = (x[real] for x in (owner, word, moved, shifted, count))
        length = phrases.words.shape[1]
        old, new = phrases.hash[owner], self.hashes[word]
        both = [word[:, None], phrases.words[owner]]
        with np.errstate(over="ignore"):
            mixed = new * FACTOR ** np.uint64(length) + old if left else old * FACTOR + new
        return Phrases(*((moved, shifted) if left else (shifted, moved)), count, mixed,
                       np.hstack(both if left else both[::-1]))

    def phrases(self, longest: int, wanted: np.ndarray | None = None) -> Iterator[Phrases]:
        """All phrases of up to ``longest`` words, length by length.

        With ``wanted``, sorted hashes, only phrases with one of these are returned and widened: a
        phrase is never more frequent than its parts.
        """
        found = self.single_words()
        for length in range(1, longest + 1):
            if wanted is not None:
                at = np.minimum(np.searchsorted(wanted, scatter(found.hash)), len(wanted) - 1)
                keep = wanted[at] == scatter(found.hash)
                found = Phrases(*(x[keep] for x in found))
            if not len(found.count):
                return
            yield found
            if length < longest:
                found = self.widen(found, left=length % 2 == 1)


def scatter(hashes: np.ndarray) -> np.ndarray:
    """48 well-mixed bits of every hash."""
    h = hashes ^ hashes >> np.uint64(31)
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(16)


def pack(keys: np.ndarray) -> bytes:
    """Sorted numbers as their compressed differences, low bytes with low bytes."""
    return squeeze(np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T)


def unpack(data: bytes) -> np.ndarray:
    steps = unsqueeze(data, np.uint8).reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view(np.uint64)[:, 0], dtype=np.uint64)


class Numbers(dict):
    """Numbers words as they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def stretches(text: bytes, size: int = 1 << 23) -> Iterator[bytes]:
    """A text in parts of about ``size`` bytes, cut at ends of pieces."""
    start = 0
    while len(text) - start > size:
        end = PIECE_END.search(text, start + size)
        if not end:
            break
        yield text[start:end.end()]
        start = end.end()
    yield text[start:]


def shards_of(documents: DataFrame) -> DataFrame:
    """(shard, lang, size, words, names): word sequences of about SHARD_WORDS words in one language,
    with the words they number."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, held = shard_numbers(), {}

        def shard(lang: str) -> pa.RecordBatch:
            names, parts, _ = held.pop(lang)
            words = np.concatenate(parts)
            return pa.RecordBatch.from_pydict({
                "shard": [next(numbers)], "lang": [lang], "size": [int((words > 0).sum())],
                "words": [squeeze(words)], "names": [squeeze(np.frombuffer(b"\n".join(names), np.uint8))]})

        for batch in batches:
            for lang, text in ((lang, part) for lang, whole in zip(batch.column(0).to_pylist(), batch.column(1))
                               for part in stretches(whole.as_py())):
                words = PIECE_END.sub(b" . ", text.translate(LOWER)).split()
                names, parts, size = held.get(lang) or (Numbers({END: 0}), [], 0)
                parts.append(np.array([0, *map(names.__getitem__, words), 0], np.int32))
                held[lang] = names, parts, size + len(words)
                if size + len(words) > SHARD_WORDS:
                    yield shard(lang)
        for lang in list(held):
            yield shard(lang)

    return documents.where(F.col("text").isNotNull()) \
        .select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), utf8("text")) \
        .mapInArrow(build, "shard long, lang string, size long, words binary, names binary").where("size > 0")


def load_index(lang: str, words: bytes, names: bytes, longest: int) -> tuple[WordIndex, list[bytes]]:
    """A shard's index and its words.  The hash of a word depends on the language as well."""
    spelled = unsqueeze(names, np.uint8).tobytes().split(b"\n")
    salt = blake2b(lang.encode(), digest_size=16).digest()
    hashes = np.frombuffer(b"".join(blake2b(w, digest_size=8, key=salt).digest() for w in spelled), np.uint64)
    return WordIndex(unsqueeze(words, np.int32), hashes, longest), spelled


def frequent_hashes(shards: DataFrame, buckets: int, longest: int, least: int) -> DataFrame:
    """(shard, wanted): for every shard, packed hashes of its phrases that may occur ``least`` times
    in the corpus.  Each of ``buckets`` tasks sums an equal part of all hashes."""
    edges = np.array([(k << 48) // buckets for k in range(buckets + 1)], np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, lang, words, names in zip(*(c.to_pylist() for c in batch.columns)):
                index, _ = load_index(lang, words, names, longest)
                hashes, counts = (np.concatenate(x) for x in zip(*(
                    (scatter(p.hash), np.minimum(p.count, least)) for p in index.phrases(longest))))
                order = np.argsort(hashes)
                hashes, counts = hashes[order], counts[order].astype(np.int32)
                cuts = np.searchsorted(hashes, edges).tolist()
                full = [(k, i, j) for k, (i, j) in enumerate(pairwise(cuts)) if i < j]
                yield pa.RecordBatch.from_pydict({
                    "bucket": pa.array([k for k, _, _ in full], pa.int32()), "shard": [shard] * len(full),
                    "hashes": [pack(hashes[i:j]) for _, i, j in full],
                    "counts": [squeeze(counts[i:j]) for _, i, j in full]})

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []

        def settled() -> Iterator[pa.RecordBatch]:
            hashes = np.concatenate([h for _, h, _ in held])
            order = np.argsort(hashes, kind="stable")
            first = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[0]]))
            total = np.add.reduceat(np.concatenate([c for _, _, c in held])[order], first, dtype=np.int64)
            enough = hashes[order[first[total >= least]]]
            if len(enough):
                for shard, own, _ in held:
                    found = own[enough[np.minimum(np.searchsorted(enough, own), len(enough) - 1)] == own]
                    if len(found):
                        yield pa.RecordBatch.from_pydict({"shard": [shard], "wanted": [pack(found)]})

        for batch in batches:
            for bucket, *entry in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket != current and held:
                    yield from settled()
                    held = []
                current = bucket
                held.append((entry[0], unpack(entry[1]), unsqueeze(entry[2], np.int32)))
        if held:
            yield from settled()

    partitions = min(buckets, int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return shards.select("shard", "lang", "words", "names") \
        .mapInArrow(send, "bucket int, shard long, hashes binary, counts binary") \
        .repartition(partitions, "bucket").sortWithinPartitions("bucket") \
        .mapInArrow(judge, "shard long, wanted binary")


def phrase_counts(documents: DataFrame, longest: int = 4, least: int = 30,
                  bucket_words: int = 2_000_000) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, words, count) of all phrases that occur at least ``least`` times in a language,
    and (lang, n), the number of words in each."""
    ensure_checkpoint_dir(documents.sparkSession)
    shards = shards_of(documents).checkpoint()
    sizes = shards.groupBy("lang").agg(F.sum("size").alias("n"))
    total = shards.agg(F.sum("size")).first()[0] or 0
    wanted = frequent_hashes(shards, 1 + total // bucket_words, longest, least) \
        .groupBy("shard").agg(F.collect_list("wanted").alias("wanted"))

    # a part holds at most longest * 8 * bucket_words / least different frequent phrases
    parts = 1 + total // (8 * bucket_words)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words, names, hashes in zip(*(c.to_pylist() for c in batch.columns)):
                index, spelled = load_index(lang, words, names, longest)
                for found in index.phrases(longest, np.sort(np.concatenate([unpack(h) for h in hashes]))):
                    part = scatter(found.hash) % np.uint64(parts)
                    for k in np.unique(part).tolist():
                        here = np.flatnonzero(part == k)
                        text = b"\n".join(b" ".join(map(spelled.__getitem__, w)) for w in found.words[here].tolist())
                        yield pa.RecordBatch.from_pydict({
                            "part": pa.array([k], pa.int32()), "lang": [lang],
                            "words": pa.array([found.words.shape[1]], pa.int32()),
                            "phrases": [squeeze(np.frombuffer(text, np.uint8))], "counts": [squeeze(found.count[here])]})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for (_, lang, words), same in groupby(lists, itemgetter(0, 1, 2)):
            sums = defaultdict(int)
            for *_, phrases, counts in same:
                for phrase, count in zip(unsqueeze(phrases, np.uint8).tobytes().split(b"\n"),
                                         unsqueeze(counts, np.int64).tolist()):
                    sums[phrase] += count
            enough = [(phrase, count) for phrase, count in sums.items() if count >= least]
            for start in range(0, len(enough), 100_000):
                phrases, counts = zip(*enough[start:start + 100_000])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(phrases)), pa.array(phrases, pa.binary()).cast(pa.string()),
                     pa.array([words] * len(phrases), pa.int32()), pa.array(counts, pa.int64())],
                    names=["lang", "phrase", "words", "count"])

    partitions = min(parts, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return shards.join(wanted, "shard").select("lang", "words", "names", "wanted") \
        .mapInArrow(spell, "part int, lang string, words int, phrases binary, counts binary") \
        .repartition(partitions, "part").sortWithinPartitions("part", "lang", "words") \
        .mapInArrow(add_up, "lang string, phrase string, words int, count long"), sizes


def collocations(documents: DataFrame, longest: int = 4, least: int = 30, share: int = 80,
                 top: int = 2000) -> DataFrame:
    """The strongest collocations of every language.

    Texts are lower-cased (A-Z) and cut into pieces at punctuation and line ends, and pieces into
    words at blanks.  A phrase of 2 to ``longest`` words that occurs a >= ``least`` times is cut in
    two where floor(2000000 * a / (l + r)) is smallest, l and r being how often its parts occur (ties:
    the earliest cut); that number is its score, a million for words that never occur apart.  Phrases
    inside a longer one that occurs at least ``share`` percent as often are left out.

    Returns lang, rank, phrase, a, l, r, n (words in the language) and score: the first ``top`` of
    each language by score, then a, then phrase.  A null language is ``und``; null texts hold no words.
    """
    counts, sizes = phrase_counts(documents, longest, least)
    counts = counts.checkpoint()
    words = F.split("phrase", " ")

    def part(start: int | str, length: str) -> Column:
        return F.array_join(F.slice("_w", F.expr(str(start)), F.expr(length)), " ")

    longer = counts.where("words > 1").withColumn("_w", words)
    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))) \
        .select("lang", "phrase", "k", F.col("count").alias("a"), part(1, "k").alias("left"),
                part("k + 1", "words - k").alias("right"))
    known = counts.select("lang", "phrase", "count")
    both = cuts.join(known.toDF("lang", "left", "l"), ["lang", "left"]) \
        .join(known.toDF("lang", "right", "r"), ["lang", "right"]) \
        .withColumn("score", F.expr("CAST(2000000 AS DECIMAL(7, 0)) * CAST(a AS DECIMAL(20, 0)) "
                                    "div (CAST(l AS DECIMAL(20, 0)) + r)"))
    scored = both.groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "a", "l", "r")).alias("_s")).select("lang", "phrase", "_s.*")
    # of all longer phrases around one, those longer by a word are the most frequent, so they decide
    inside = longer.where("words > 2").select("lang", F.col("count").alias("most"), F.explode(F.array(
        part(1, "words - 1"), part(2, "words - 1"))).alias("phrase")) \
        .groupBy("lang", "phrase").agg(F.max("most").alias("most"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.join(inside, ["lang", "phrase"], "left") \
        .where(F.col("most").isNull() | (100 * F.col("most") < share * F.col("a"))) \
        .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top) \
        .join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
