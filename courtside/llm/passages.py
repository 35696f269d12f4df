"""Removal of repeated passages, to the byte, by prefix-free parsing.

A byte goes if it lies in a string of ``length`` bytes that also starts anywhere else in the
corpus.  Sorting every position of the corpus would show all such strings, but needs many times the
corpus' size.  Prefix-free parsing sorts far fewer things:

* A rolling hash marks one trigger in every string of ``length`` bytes: the place of its smallest
  hash.  Equal strings have the same trigger, wherever they stand.  The strings of one trigger
  follow each other, and the stretch they cover is a phrase.
* The dictionary of phrases is put in order by trigger, then by content.  Phrases that stand there
  more than once repeat as a whole, which settles nearly all of a repetitive corpus.
* Only phrases that share a trigger but differ can share a part.  Of each such phrase, one
  occurrence is taken apart into runs of a few strings, ordered by the bytes all strings of a run
  have in common, and then, where those are shared but the runs differ, into single strings.

Hashes are compared instead of strings, at least 96 bits of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from courtside.llm.common import map_slices, type_of, unused, utf8, whole_groups
from courtside.session import ensure_checkpoint_dir

GRAM = 64            # bytes under the rolling hash that picks triggers
RUN = 8              # strings that are compared together before they are compared one by one
CHUNK = 1 << 18      # bytes hashed at a time; a place in a chunk fits in the low bits of a hash
ROWS = "key long, mark long, row long, first long, last long, state int"
REPEATED, DIFFERS, LATER = 1, 2, 4
SPREAD = 0x5851F42D4C957F2D  # an odd number that spreads places over all keys


class RollingHash:
    """Hashes of any stretches of one chunk of bytes, from running sums in 64-bit arithmetic."""

    def __init__(self, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self.values = rng.integers(0, 1 << 64, 256, np.uint64)
        base = int(rng.integers(1 << 62, 1 << 63)) * 2 + 1
        self.powers, self.inverse = (np.cumprod(np.full(CHUNK, b % (1 << 64), np.uint64))
                                     for b in (base, pow(base, -1, 1 << 64)))

    def read(self, chunk: np.ndarray) -> None:
        self.sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(self.values[chunk] * self.powers[:len(chunk)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self.inverse[start]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0x9E3779B97F4A7C15)
        return h ^ (h >> np.uint64(29))


def chunks_of(texts: Iterable[tuple[int, bytes]], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pack texts into chunks: (bytes, start of every string of ``length`` bytes within one text,
    pieces), where a piece is (place in the chunk, number of the row, offset in the text).  Long
    texts run over several chunks that overlap by less than one string."""
    held, pieces, size = [], [], 0

    def packed():
        data = np.frombuffer(b"".join(held), np.uint8)
        starts = [np.arange(at, at + len(part) - length + 1) for (at, _, _), part in zip(pieces, held)]
        return data, np.concatenate(starts), np.array(pieces, np.int64)

    for row, text in texts:
        for offset in range(0, len(text) - length + 1, CHUNK - length + 1):
            part = text[offset:offset + CHUNK]
            if size + len(part) > CHUNK:
                yield packed()
                held, pieces, size = [], [], 0
            held.append(part)
            pieces.append((size, row, offset))
            size += len(part)
    if held:
        yield packed()


def phrases_of(rolling: RollingHash, data: np.ndarray, starts: np.ndarray, pieces: np.ndarray,
               length: int) -> list[np.ndarray]:
    """Columns (trigger hash, phrase hash, row, first, last) of a chunk's phrases; first and last are
    the starts of the strings that share the trigger, as offsets in their text."""
    rolling.read(data)
    grams = np.arange(len(data) - GRAM + 1)
    hashes = rolling.of(grams, grams + GRAM)
    # smallest hash in every run of grams, by doubling; the place in the low bits breaks ties
    low = (hashes & ~np.uint64(CHUNK - 1)) | grams.astype(np.uint64)
    span, width = length - GRAM + 1, 1
    while 2 * width <= span:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    if width < span:
        low = np.minimum(low[:width - span], low[span - width:])
    trigger = (low[starts] & np.uint64(CHUNK - 1)).astype(np.int64)
    piece = np.searchsorted(pieces[:, 0], starts, side="right") - 1
    edge = np.flatnonzero((np.diff(trigger) != 0) | (np.diff(piece) != 0))
    first, last = np.concatenate([[0], edge + 1]), np.concatenate([edge, [len(starts) - 1]])
    begin, end, where = starts[first], starts[last], pieces[piece[first]]
    mark = rolling.of(begin, end + length) + (end - begin).astype(np.uint64)
    shift = where[:, 2] - where[:, 0]
    return [hashes[trigger[first]].view(np.int64), mark.view(np.int64), where[:, 1], begin + shift, end + shift]


def compare(key: np.ndarray, mark: np.ndarray, row: np.ndarray, first: np.ndarray,
            state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order entries by (key, mark) and judge each by its neighbours.

    Returns the order, the new states in it (REPEATED: another entry is equal; LATER: an equal entry
    of another row or place comes before it; DIFFERS: first of its kind under a key that has several
    kinds) and which entries come first under their key.
    """
    order = np.lexsort((first, row, mark, key))
    key, mark, row, first, state = (x[order] for x in (key, mark, row, first, state))
    head = np.concatenate([[True], key[1:] != key[:-1]])
    kind = head | np.concatenate([[True], mark[1:] != mark[:-1]])
    size = np.diff(np.append(np.flatnonzero(kind), len(key)))
    kinds = np.add.reduceat(kind.astype(np.int64), np.flatnonzero(head))
    state[np.repeat(size, size) > 1] |= REPEATED
    state[(row != np.repeat(row[kind], size)) | (first != np.repeat(first[kind], size))] |= LATER
    state[kind & (kinds[np.cumsum(head) - 1] > 1)] |= DIFFERS
    return order, state, head


def send(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Judge a slice's own entries and hand on what other slices must see.

    One entry per key travels under that key, so a passage of very many documents is one row per
    slice there.  All others are settled here and travel spread out; repeated neighbours as one.
    """
    key, mark, row, first, last = columns
    order, state, head = compare(key, mark, row, first, np.zeros(len(key), np.int32))
    key, mark, row, first, last = (c[order] for c in columns)
    settled = ~head & (state == REPEATED | LATER)
    keep = ~settled
    key = np.where(head, key, row * 31 + first * SPREAD)
    r, f, l = row[settled], first[settled], last[settled]
    if len(r):
        order = np.lexsort((f, r))
        r, f, l = r[order], f[order], l[order]
        cut = np.flatnonzero((r[1:] != r[:-1]) | (f[1:] != l[:-1] + 1))
        begin, end = np.concatenate([[0], cut + 1]), np.concatenate([cut, [len(r) - 1]])
        r, f, l = r[begin], f[begin], l[end]
    joined = [np.concatenate(pair) for pair in (
        (key[keep], r * 37 + f * SPREAD), (mark[keep], r), (row[keep], r), (first[keep], f),
        (last[keep], l), (state[keep], np.full(len(r), REPEATED | LATER, np.int32)))]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in joined],
                                     names=["key", "mark", "row", "first", "last", "state"])


def settle(entries: DataFrame) -> DataFrame:
    """Bring the entries of each key together and return those that repeat or differ, as
    (row, first, last, state)."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, mark, *rest, state in whole_groups(batches):
            order, state, _ = compare(key, mark, *rest[:2], state)
            found = state > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(c[order][found]) for c in rest] + [pa.array(state[found])],
                names=["row", "first", "last", "state"])

    n = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return entries.repartition(n, "key").sortWithinPartitions("key") \
        .mapInArrow(judge, "row long, first long, last long, state int")


def with_packed_text(rows: DataFrame) -> DataFrame:
    """``rows`` with their texts compressed one by one, as shuffles carry them several times."""
    place = rows.columns.index("text")
    schema = StructType([StructField("text", BinaryType()) if k == place else field
                         for k, field in enumerate(rows.schema)])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            columns = batch.columns
            columns[place] = pa.array([packer.compress(t.as_py().encode()) if t.is_valid else None
                                       for t in columns[place]], pa.binary())
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return rows.mapInArrow(pack, schema)


def unpacked(text: bytes | None) -> bytes:
    return zstandard.decompress(text) if text else b""


def numbered_texts(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes]]:
    return ((row, text.as_py()) for row, text in zip(batch.column("row").to_pylist(), batch.column("text"))
            if text.is_valid)


def phrase_entries(rows: DataFrame, length: int) -> DataFrame:
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling, held = RollingHash(1), []
        for batch in batches:
            for chunk in chunks_of(numbered_texts(batch), length):
                held.append(phrases_of(rolling, *chunk, length))
                if len(held) == 64:
                    yield from send([np.concatenate(c) for c in zip(*held)])
                    held = []
        if held:
            yield from send([np.concatenate(c) for c in zip(*held)])

    return rows.select("row", "text").mapInArrow(parse, ROWS)


def trigger_of(rolling: RollingHash, data: np.ndarray) -> int:
    """Place of the smallest hash in the bytes that all strings of a phrase have in common."""
    rolling.read(data)
    grams = np.arange(len(data) - GRAM + 1)
    return int(np.argmin(rolling.of(grams, grams + GRAM) & ~np.uint64(CHUNK - 1)))


def runs_of(hashes: list[RollingHash], text: np.ndarray, first: int, last: int, length: int,
            run: int) -> list[np.ndarray]:
    """Columns (key, mark, first, last) of the runs of ``run`` strings that meet first..last.

    Runs are counted from the trigger, so equal strings of different texts fall into equal places
    of their runs.  The key covers the bytes that all strings of a run share, the mark all bytes of
    the run; a run at the edge of a text has fewer strings, and so a mark of its own.
    """
    trigger = last + trigger_of(hashes[0], text[last:first + length]) if run > 1 else last
    top = trigger - run * np.arange((trigger - last) // run, (trigger - first) // run + 1)
    begin, end = np.maximum(top - run + 1, 0), np.minimum(top, len(text) - length)
    base = int(begin.min())
    for h in hashes[1:]:
        h.read(text[base:int(end.max()) + length])
    key = hashes[1].of(top - base, top - base - run + 1 + length)
    mark = hashes[2].of(begin - base, end - base + length) + (end - begin).astype(np.uint64)
    return [key.view(np.int64), mark.view(np.int64) >> 32, begin, end]


def run_entries(rows: DataFrame, length: int, run: int) -> DataFrame:
    """Entries of the runs in the stretches that ``rows``, with packed texts, lists in ``parts``."""
    def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, size = [RollingHash(seed) for seed in (1, 2, 3)], [], 0
        for batch in batches:
            for row, text, parts in zip(*(batch.column(c) for c in ("row", "text", "parts"))):
                text, row = np.frombuffer(unpacked(text.as_py()), np.uint8), row.as_py()
                found = [np.concatenate(c) for c in zip(*(
                    runs_of(hashes, text, part["first"], part["last"], length, run) for part in parts.as_py()))]
                # a run that two neighbouring phrases both meet counts once
                _, once = np.unique(np.stack([found[0], *found[2:]]), axis=1, return_index=True)
                key, mark, *place = (c[once] for c in found)
                held.append([key, mark, np.full(len(key), row), *place])
                size += len(key)
                if size > 300_000:
                    yield from send([np.concatenate(c) for c in zip(*held)])
                    held, size = [], 0
        if held:
            yield from send([np.concatenate(c) for c in zip(*held)])

    return rows.select("row", "text", "parts").mapInArrow(take_apart, ROWS)


def with_repeats(documents: DataFrame, length: int, which: int = REPEATED) -> DataFrame:
    """``documents`` with packed texts and one more column, the last: the ranges (first, last) of
    starts of repeated strings, null if there are none.  ``which`` is REPEATED for all occurrences or
    LATER for all but one of each.

    Rows are told apart by a hash of id and text.  Rows equal in both repeat each other and get the
    same ranges, so it does not matter that they share a hash.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = documents.select(F.xxhash64("doc_id", "text").alias("row"), "text")
    phrases = settle(phrase_entries(rows.select("row", utf8("text")), length)).checkpoint()
    ranges = F.collect_list(F.struct("first", "last"))

    def apart(entries: DataFrame, run: int) -> DataFrame:
        parts = entries.where(F.col("state").bitwiseAND(DIFFERS) > 0).groupBy("row").agg(ranges.alias("parts"))
        return settle(run_entries(with_packed_text(rows).join(parts, "row"), length, run))

    runs = apart(phrases, RUN).checkpoint()
    key, found = unused(documents, "_row"), unused(documents, "_repeats")
    repeats = phrases.union(runs).union(apart(runs, 1)).where(F.col("state").bitwiseAND(which) > 0) \
        .groupBy(F.col("row").alias(key)).agg(ranges.alias(found))
    return with_packed_text(documents.withColumn(key, F.xxhash64("doc_id", "text"))) \
        .join(repeats, key, "left").drop(key)


def cut_out(text: bytes, repeats: list[dict] | None, length: int) -> tuple[bytes, int]:
    """What is left of a text without its repeated strings, and the number of cuts."""
    kept, at, cuts = [], 0, 0
    for first, last in sorted((r["first"], r["last"]) for r in repeats or ()):
        if first > at or not cuts:
            kept.append(text[at:first])
            cuts += 1
        at = max(at, last + length)
    return b"".join([*kept, text[at:]]), cuts


def repeated_passages(documents: DataFrame, length: int = 200) -> DataFrame:
    """What removing repeated passages does to every row of ``documents``.

    Returns doc_id, n_bytes, n_removed, n_spans (separate cuts) and kept_sha256 (digest of the
    remaining bytes).  Every occurrence goes, the first included; matches never run from one text
    into another.  A null text is empty.
    """
    def summarise():
        def rows(doc_id, text, repeats):
            for d, t, r in zip(doc_id, text, repeats):
                t = unpacked(t)
                rest, cuts = cut_out(t, r, length)
                yield d, len(t), len(t) - len(rest), cuts, hashlib.sha256(rest).hexdigest()
        return rows

    found = with_repeats(documents.select("doc_id", "text"), length)
    return map_slices(found, f"doc_id {type_of(documents, 'doc_id')}, n_bytes long, n_removed long, "
                      "n_spans long, kept_sha256 string", summarise)


def remove_passages(documents: DataFrame, length: int = 200) -> DataFrame:
    """``documents`` with repeated passages cut out of ``text``; n_chars, if there, is counted anew.

    Of every string of ``length`` bytes one occurrence stays, in the row that comes first by a hash of
    id and text.  A character that a cut leaves incomplete goes.  Null texts stay null, and a text
    found whole in others becomes empty.  Whole rows that repeat count as one, and stay alike.
    """
    names = documents.columns
    place = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [cut_out(unpacked(t.as_py()), r.as_py(), length)[0].decode("utf-8", "ignore")
                     if t.is_valid else None for t, r in zip(batch.column(place), batch.column(len(names)))]
            columns = batch.columns[:len(names)]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    kept = with_repeats(documents, length, LATER).mapInArrow(cut, documents.schema)
    return kept.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) \
        if "n_chars" in names else kept
