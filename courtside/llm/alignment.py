"""Alignment of two tokenizers over a corpus: which of their tokens cover the same bytes, how often.

A text is cut into words at single spaces, where both tokenizers start a new token whatever came
before.  Each distinct word of a slice of documents is encoded and aligned once; a document is the
sum of its words.

Most groups of tokens are one token of each vocabulary with the same bytes.  A table from A-ids to
B-ids of the same bytes, made beforehand, recognises them; they are counted in vectors as long as the
vocabulary.  Only the pairs of the other, irregular groups are shuffled: summed over all slices, and
every slice gets back the sums of the pairs that it holds.
"""

from __future__ import annotations

import hashlib
import os
import re
from itertools import chain, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.common import map_slices, share, shard_numbers, squeeze, type_of, unsqueeze, utf8
from courtside.session import ensure_checkpoint_dir

#: A single space between two characters that are not white space.
WORD_EDGE = re.compile(r"(?<=\S) (?=\S)")
BLANK = "▁"


def byte_level_symbols() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: printable Latin-1
    characters stand for themselves, the others are numbered from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Vocabularies:
    """Both tokenizers, the bytes of all their tokens, and the B-id with the bytes of each A-id."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = SentencePieceProcessor(model_proto=pieces)
        symbols, known = byte_level_symbols(), self.a.get_vocab(with_added_tokens=False)
        self.a_bytes = [b""] * (max(known.values()) + 1)
        for token, k in known.items():
            self.a_bytes[k] = bytes(symbols[c] for c in token if c in symbols)
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace(BLANK, " ").encode()
                        for k, p in enumerate(map(self.b.id_to_piece, range(self.b.vocab_size())))]
        # whole pieces come after single bytes, so they win where both have the same bytes
        same = {self.b_bytes[k]: k for k in sorted(range(len(self.b_bytes)), key=lambda k: not self.b.is_byte(k))
                if not (self.b.is_control(k) or self.b.is_unknown(k))}
        self.same = np.array([same.get(t, -1) for t in self.a_bytes], np.int64)
        self.a_size, self.b_size = (np.array(list(map(len, t)), np.int64) for t in (self.a_bytes, self.b_bytes))
        self.pieces = [f"{k}{sign}" for signs, size in ((",|", len(self.a_size)), (",;", len(self.b_size)))
                       for sign in signs for k in range(size)]  # ids as text, by what follows them

    def encode(self, words: list[str]) -> list[np.ndarray]:
        """Tokens per word and all token ids, first of A and then of B, for words that stand after a
        space.  A word has none where a tokenizer loses bytes."""
        found: list[list[np.ndarray]] = []
        for some in (words[k:k + 2_000] for k in range(0, len(words), 2_000)):  # encodings take much memory
            tokens = []
            for word, x, y in zip(some, self.a.encode_batch_fast([" " + w for w in some], add_special_tokens=False),
                                  self.b.encode(some, num_threads=1)):
                x, target = x.ids, b" " + word.encode()
                whole = b"".join(map(self.a_bytes.__getitem__, x)) == target \
                    == b"".join(map(self.b_bytes.__getitem__, y))
                tokens.append((x, y) if whole else ((), ()))
            found.append([part for side in zip(*tokens) for part in (
                np.fromiter(map(len, side), np.int64), np.fromiter(chain.from_iterable(side), np.int64))])
        return [np.concatenate(parts) for parts in zip(*found)] or [np.zeros(0, np.int64)] * 4


class AlignedWords:
    """The groups and links of distinct words, all worked out together.

    Both tokenizers cover the same bytes, so the ends of their tokens are places on one line.  Ends
    that both have cut it into groups; ends that either has cut it into links.
    """

    def __init__(self, vocabularies: Vocabularies, words: list[str]) -> None:
        self.n_a, a, self.n_b, b = vocabularies.encode(words)
        self.known = self.n_a > 0
        a_end, b_end = np.cumsum(vocabularies.a_size[a]), np.cumsum(vocabularies.b_size[b])
        shared, ends = np.intersect1d(a_end, b_end, assume_unique=True), np.union1d(a_end, b_end)
        word_end = np.concatenate([[0], a_end])[np.cumsum(self.n_a)]
        # tokens of each group, and the place where the group's tokens start
        a_cut, b_cut = (np.searchsorted(end, shared, side="right") for end in (a_end, b_end))
        single = (np.diff(a_cut, prepend=0) == 1) & (np.diff(b_cut, prepend=0) == 1)
        self.n_groups = np.diff(np.searchsorted(shared, word_end, side="right"), prepend=0)
        self.n_links = np.diff(np.searchsorted(ends, word_end, side="right"), prepend=0)
        self.a, self.b = a[np.searchsorted(a_end, ends)], b[np.searchsorted(b_end, ends)]
        self.plain = single[np.searchsorted(shared, ends)] & (vocabularies.same[self.a] == self.b)
        # as text: a group's A tokens, then its B tokens, each with the sign that follows it
        spelled = np.empty(len(a) + len(b), np.int64)
        for ids, cut, other, before, skip, size in (
                (a, a_cut, b_cut, True, 0, len(vocabularies.a_size)),
                (b, b_cut, a_cut, False, 2 * len(vocabularies.a_size), len(vocabularies.b_size))):
            last = np.zeros(len(ids), np.int64)
            last[cut - 1] = size
            passed = np.concatenate([[0], other])[:-1] if before else other
            spelled[np.arange(len(ids)) + np.repeat(passed, np.diff(cut, prepend=0))] = skip + last + ids
        spelled = list(map(vocabularies.pieces.__getitem__, spelled.tolist()))
        self.names = ["".join(spelled[i:j]) for i, j in pairwise([0, *np.cumsum(self.n_a + self.n_b).tolist()])]


def align(documents: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """How the tokens of two tokenizers cover each document, and how common their links are.

    ``byte_level_file`` (A) is a byte-level BPE of the ``tokenizers`` library, ``piece_file`` (B) a
    ``sentencepiece`` model whose pieces never hold a blank after another character.  Both read the
    text after a space; special strings are plain text.  Returns, for every row of ``documents``:

    * doc_id, n_a and n_b (tokens),
    * n_groups (smallest stretches where tokens of both end together),
    * n_links (pairs of an A and a B token that overlap),
    * n_best (links whose pair of ids is, over the whole corpus, as common as any of its B id),
    * count_sum (over the links, how many links of the corpus have the same pair of ids),
    * groups_sha256 (digest of the groups as text).

    A null or empty text, or one whose bytes a tokenizer does not keep, has no tokens: zeros and ''.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    with open(byte_level_file, encoding="utf-8") as source:
        byte_level = source.read()
    with open(piece_file, "rb") as source:
        pieces = source.read()
    files = share(spark, (byte_level, pieces))
    here = Vocabularies(byte_level, pieces)
    width, same = len(here.b_bytes), here.same

    def encode():
        vocabularies, numbers = Vocabularies(*files()), shard_numbers()

        def rows(doc_id, text):
            ids: dict[str, int] = {}
            docs = [[ids.setdefault(w, len(ids)) for w in WORD_EDGE.split(t.decode())] if t else [] for t in text]
            words = AlignedWords(vocabularies, list(ids))
            docs = [d if words.known[d].all() else [] for d in docs]
            flat = np.array([w for d in docs for w in d], np.int32)
            times = np.repeat(np.bincount(flat, minlength=len(ids)), words.n_links)
            plain = np.bincount(words.a[words.plain], times[words.plain], len(vocabularies.same))
            keys, slot = np.unique(words.a * width + words.b, return_inverse=True)
            irregular = np.bincount(slot[~words.plain], times[~words.plain], len(keys))
            names = words.names
            yield (next(numbers),
                   [(d, *(int(n[w].sum()) for n in (words.n_a, words.n_b, words.n_groups, words.n_links)),
                     hashlib.sha256("".join(map(names.__getitem__, w))[:-1].encode()).hexdigest() if w else "", len(w))
                    for d, w in zip(doc_id, docs)],
                   squeeze(flat), squeeze(slot.astype(np.int32)), squeeze(words.n_links.astype(np.int32)), squeeze(keys),
                   [(int(a) * width + int(vocabularies.same[a]), int(plain[a])) for a in np.flatnonzero(plain)],
                   [(int(k), int(keys[k]), int(irregular[k])) for k in np.flatnonzero(irregular)])
        return rows

    kind = type_of(documents, "doc_id")
    slices = map_slices(
        documents.select("doc_id", utf8("text")),
        f"shard long, docs array<struct<doc_id: {kind}, n_a: long, n_b: long, n_groups: long, n_links: long, "
        "groups_sha256: string, words: int>>, flat binary, slot binary, links binary, keys binary, "
        "plain array<struct<key: long, n: long>>, irregular array<struct<slot: int, key: long, n: long>>",
        encode).checkpoint()

    irregular = slices.select("shard", F.explode("irregular").alias("_i")).select("shard", "_i.*")
    totals = irregular.select("key", "n").union(slices.select(F.explode("plain").alias("_p")).select("_p.*")) \
        .groupBy("key").agg(F.sum("n").alias("total")).checkpoint()
    # one number for each id of a vocabulary, so at most as many rows as that has ids
    most = np.zeros(width, np.int64)
    for r in totals.groupBy((F.col("key") % width).alias("b")).agg(F.max("total").alias("n")).collect():
        most[r.b] = r.n
    regular = spark.createDataFrame([(k * width + int(b),) for k, b in enumerate(same) if b >= 0], "key long")
    fixed = np.zeros(len(same), np.int64)
    for r in totals.join(F.broadcast(regular), "key").collect():
        fixed[r.key // width] = r.total
    known = share(spark, (fixed, most, same))
    back = irregular.join(totals, "key").groupBy("shard") \
        .agg(F.collect_list(F.struct("slot", "total")).alias("totals"))

    def finish():
        fixed, most, same = known()

        def rows(docs, flat, slot, links, keys, totals):
            for d, w, s, n, k, t in zip(docs, flat, slot, links, keys, totals):
                k, s = unsqueeze(k, np.int64), unsqueeze(s, np.int32)
                n, w = unsqueeze(n, np.int32), unsqueeze(w, np.int32)
                a, b = k // width, k % width
                total = np.where(same[a] == b, fixed[a], 0)
                if t:
                    total[[x["slot"] for x in t]] = [x["total"] for x in t]
                # sums over the links of a word, then over the words of a document
                ends = np.cumsum([0] + [x["words"] for x in d])
                sums = []
                for value in ((total == most[b]).astype(np.int64), total):
                    word = np.diff(np.concatenate([[0], np.cumsum(value[s])])[np.cumsum(n)], prepend=0)
                    sums.append(np.diff(np.concatenate([[0], np.cumsum(word[w])])[ends]).tolist())
                for x, best, count in zip(d, *sums):
                    yield (x["doc_id"], x["n_a"], x["n_b"], x["n_groups"], x["n_links"], best, count, x["groups_sha256"])
        return rows

    return map_slices(slices.join(back, "shard", "left").select("docs", "flat", "slot", "links", "keys", "totals"),
                      f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                      "count_sum long, groups_sha256 string", finish)
