"""Benchmark decontamination by Wu-Manber multi-pattern search over words.

Every run of ``window`` consecutive words of a benchmark item is a pattern (an item with fewer
words is one pattern).  Patterns of one length are searched together: a window slides over the
document, the block of words at its end is looked up in a shift table, and a block that no pattern
contains lets the window jump almost its whole length.  Where the shift is zero, the patterns
hashed under that last block are compared with the document's words directly.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.common import map_slices, share, type_of, utf8

#: ASCII letters (lower-cased), digits and every byte beyond ASCII make words; the rest separates.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122
                   else 32 for b in range(256))
BLOCK = 3
MIX, MASK = 1_000_003, (1 << 42) - 1  # products of both fit 64 bits


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class PatternSet:
    """Patterns of one length, as places in a text of word numbers, with their Wu-Manber tables.

    ``shift`` tells, by a hash of the block of words at the window's end, how far the window may jump.
    Where that is nothing, ``ends`` (sorted hashes of the patterns' last blocks) names the ``places``
    to compare.
    """

    def __init__(self, text: np.ndarray, places: np.ndarray, length: int) -> None:
        self.length, self.block = length, min(BLOCK, length)
        self.jump = length - self.block + 1
        self.slots = 1 << max(12, int(8 * len(places)).bit_length())
        shift = np.full(self.slots, self.jump, np.uint8 if self.jump < 256 else np.int64)
        for skip in range(self.jump):  # the smallest jump is written last, and stays
            end = self.jump - 1 - skip
            keys = self.keys(text, places + skip)
            shift[keys & self.slots - 1] = end
        order = np.argsort(keys, kind="stable")
        self.shift, self.ends, self.places = shift, keys[order], places[order]

    def keys(self, text: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Hash of the block that starts at each place; ``search`` works it out word by word."""
        found = np.zeros(len(at), np.int64)
        for k in range(self.block):
            found = (found * MIX + text[at + k]) & MASK
        return found

    def search(self, words: list[int], text: bytes, packed: bytes) -> Iterator[tuple[int, int]]:
        """(start, place of the pattern) of every occurrence in a document of word numbers; ``packed``
        and ``text`` are the document's and the patterns' numbers as bytes."""
        end, length, block, jump = self.length, self.length, self.block, self.jump
        shift, last = self.shift, self.slots - 1
        while end <= len(words):
            key = 0
            for word in words[end - block:end]:
                if word < 0:  # no pattern holds this word
                    step = jump
                    break
                key = (key * MIX + word) & MASK
            else:
                step = int(shift[key & last])
            if step == 0:
                low, high = np.searchsorted(self.ends, (key, key + 1)).tolist()
                here = packed[4 * (end - length):4 * end]
                for place in self.places[low:high].tolist():
                    if text[4 * place:4 * (place + length)] == here:
                        yield end - length, place
                step = 1
            end += step


class Patterns:
    """All patterns of a block of benchmark items."""

    def __init__(self, items: list[tuple[object, bytes]], window: int) -> None:
        self.numbers: dict[bytes, int] = {}
        found = [(item, words) for item, words in ((item, words_of(text)) for item, text in items) if words]
        self.items = [item for item, _ in found]
        sizes = np.array([len(words) for _, words in found], np.int64)
        self.starts = np.cumsum(sizes) - sizes
        text = np.array([self.numbers.setdefault(w, len(self.numbers)) for _, words in found for w in words], np.int32)
        self.text, self.sets = text.tobytes(), []
        for length in np.unique(np.minimum(sizes, window)).tolist():
            mine = np.minimum(sizes, window) == length
            places = np.concatenate([np.arange(start, start + size - length + 1)
                                     for start, size in zip(self.starts[mine].tolist(), sizes[mine].tolist())])
            self.sets.append(PatternSet(text, places, length))

    def mark(self, words: list[bytes], hit: bytearray) -> set:
        """Mark the words inside any occurrence, and return the items that occur."""
        known, found = list(map(self.numbers.get, words, repeat(-1))), set()
        packed = array("i", known).tobytes()
        for patterns in self.sets:
            for start, place in patterns.search(known, self.text, packed):
                hit[start:start + patterns.length] = b"\1" * patterns.length
                found.add(place)
        return {self.items[k] for k in np.searchsorted(self.starts, sorted(found), side="right") - 1}


def search_texts(texts: list[bytes | None], blocks: list[Callable[[], Patterns]]) -> list[tuple[int, int, set]]:
    """For each text the number of words, of words inside any occurrence, and the items that occur."""
    words = [words_of(t) for t in texts]
    hits, found = [bytearray(len(w)) for w in words], [set() for _ in words]
    for block in blocks:  # one is open at a time
        patterns = block()
        for w, hit, items in zip(words, hits, found):
            items |= patterns.mark(w, hit)
    return [(len(w), sum(hit), items) for w, hit, items in zip(words, hits, found)]


def _pattern_blocks(benchmark: DataFrame, window: int, block_bytes: int) -> list[Callable[[], Patterns]]:
    """The benchmark's patterns in blocks of about ``block_bytes`` of text, each sent by itself.

    A worker keeps a single block open; of several, it keeps the compressed form and opens one after
    the other, so its memory is that of one block and a fraction of the benchmark's text.
    """
    items = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()) \
        .select("item_id", utf8("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = 1 + total // block_bytes
    return [share(benchmark.sparkSession, Patterns(
        [(r.item_id, bytes(r.text)) for r in
         items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k).collect()], window), keep=count == 1)
        for k in range(count)]


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 13,
                  least: int = 20, block_bytes: int = 16_000_000) -> DataFrame:
    """How much of each document repeats benchmark items.

    Returns, for every row of ``documents``: doc_id, n_words, n_hit (words inside an occurrence of
    any pattern), n_items, items_sha256 (digest of the item ids, sorted as text and joined by
    commas), contaminated (at least one word in ``least`` is hit) and item_ids.  A null text has no
    words.  Items with a null id or text, or without words, match nothing.
    """
    shared = _pattern_blocks(benchmark, window, block_bytes)

    def searcher():
        def rows(doc_id, text):
            for d, (n, hits, found) in zip(doc_id, search_texts(text, shared)):
                names = sorted(map(str, found))
                yield (d, n, hits, len(names), hashlib.sha256(",".join(names).encode()).hexdigest(),
                       0 < hits and n <= least * hits, names)
        return rows

    return map_slices(documents.select("doc_id", utf8("text")),
                      f"doc_id {type_of(documents, 'doc_id')}, n_words long, n_hit long, n_items long, "
                      "items_sha256 string, contaminated boolean, item_ids array<string>", searcher)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 13, least: int = 20,
                      block_bytes: int = 16_000_000) -> DataFrame:
    """``documents`` without the contaminated ones, judged by the rule of ``contamination``.

    Rows pass through whole, in the task that reads them.
    """
    shared = _pattern_blocks(benchmark, window, block_bytes)
    place = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text.as_py().encode() if text.is_valid else None for text in batch.column(place)]
            yield batch.filter(pa.array([hits == 0 or n > least * hits for n, hits, _ in search_texts(texts, shared)],
                                        pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
