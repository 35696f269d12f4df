"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A document's 64-bit fingerprint takes the majority of each bit over the hashes of its word
shingles, so similar texts differ in few bits.  Fingerprints within a small Hamming distance are
linked by a self-join of a binary trie: pairs of nodes are walked down together, differing bits
are added up, and a pair is dropped as soon as it exceeds the distance.

To spread the join, fingerprints are cut into one block more than the allowed distance: two that
link must agree on at least one whole block, so each block value is a subtree of its own trie, in
which the walk starts with no bits spent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.common import map_slices, type_of, unused, utf8, whole_groups
from courtside.session import ensure_checkpoint_dir

ONE = np.uint64(1)


def fingerprint(text: bytes | None, words: int, digest: Callable[[bytes], int]) -> int:
    """Majority bits over the hashes of all runs of ``words`` words, repeats included."""
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    runs = zip(*(parts[k:] for k in range(words))) if len(parts) >= words else [parts]
    hashes = np.array([digest(b" ".join(run)) for run in runs], np.dtype(">u8"))
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, words: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, row, fp) for every row: a hash of id and text, and the fingerprint as a signed
    64-bit number.

    ASCII letters are lower-cased and ASCII white space separates words.  A text of fewer words
    than a shingle is one shingle; null and empty texts get 0.
    """
    def maker():
        from xxhash import xxh64_intdigest

        def digest(shingle: bytes) -> int:
            return xxh64_intdigest(shingle, seed)

        def rows(doc_id, row, text):
            return [(d, r, fingerprint(t, words, digest)) for d, r, t in zip(doc_id, row, text)]
        return rows

    return map_slices(documents.select("doc_id", F.xxhash64("doc_id", "text"), utf8("text")),
                      f"doc_id {type_of(documents, 'doc_id')}, row long, fp long", maker)


def trie_pairs(values: np.ndarray, starts: np.ndarray, distance: int,
               most: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (i, j) index arrays of all pairs within ``distance`` bits inside each tree.

    Tree k holds ``values[starts[k]:starts[k + 1]]``, sorted and distinct.  A trie node is a range
    that shares its leading bits, so within it the numbers whose next bit is 0 come first.  At most
    about ``most`` node pairs are widened at a time, which bounds memory however dense the numbers.
    """
    ones: dict[int, np.ndarray] = {}  # per bit, how many of the numbers before each place have it

    def middle(low: np.ndarray, high: np.ndarray, bit: int) -> np.ndarray:
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum(values >> np.uint64(bit) & ONE, dtype=np.int32)])
        return high - (ones[bit][high] - ones[bit][low])

    roots = starts[:-1], starts[1:]
    stack = [(63, *roots, *roots, np.zeros(len(starts) - 1, np.int8))]
    while stack:
        bit, a0, a1, b0, b1, spent = stack.pop()
        if len(a0) > most:
            half = len(a0) // 2
            stack += [(bit, *(x[part] for x in (a0, a1, b0, b1, spent)))
                      for part in (slice(half), slice(half, None))]
            continue
        leaves = (a1 - a0 == 1) & (b1 - b0 == 1)
        if leaves.any():  # two single numbers: all their bits at once
            i, j = a0[leaves], b0[leaves]
            near = (i < j) & (np.bitwise_count(values[i] ^ values[j]) <= distance)
            if near.any():
                yield i[near], j[near]
            a0, a1, b0, b1, spent = (x[~leaves] for x in (a0, a1, b0, b1, spent))
        if not len(a0):
            continue
        am, bm = middle(a0, a1, bit), middle(b0, b1, bit)
        grown = []
        for low, high, other_low, other_high, cost in ((a0, am, b0, bm, 0), (am, a1, bm, b1, 0),
                                                       (a0, am, bm, b1, 1), (am, a1, b0, bm, 1)):
            keep = (low < high) & (other_low < other_high) & (spent + cost <= distance) \
                & (low <= other_low)  # a node paired with itself has its mixed children once
            grown.append([x[keep] for x in (low, high, other_low, other_high, spent + np.int8(cost))])
        stack.append((bit - 1, *(np.concatenate(x) for x in zip(*grown))))


def spanning_links(values: np.ndarray, starts: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that group the numbers of each tree as all pairs within ``distance`` do: each linked
    number with the smallest of its group."""
    root = np.arange(len(values))

    def find(x: np.ndarray) -> np.ndarray:
        while (root[x] != x).any():
            x = root[x]
        return x

    for i, j in trie_pairs(values, starts, distance):
        while len(i):
            a, b = find(i), find(j)
            apart = a != b
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        root = root[root]
    top = find(np.arange(len(values)))
    moved = np.flatnonzero(top != np.arange(len(values)))
    return values[moved], values[top[moved]]


def fingerprint_links(prints: DataFrame, distance: int = 2, crowd: int = 200_000) -> DataFrame:
    """(a, b): links between distinct fingerprints ``fp`` that connect exactly those which pairs
    within ``distance`` differing bits connect.

    A subtree of more than ``crowd`` fingerprints is dealt in parts, and every two parts meet in a
    task of their own, so no task holds more however many share a block.
    """
    blocks = distance + 1
    bounds = [64 * k // blocks for k in range(blocks + 1)]
    value = F.array(*[F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(
        F.shiftleft("fp", bounds[k]), 64 - bounds[k + 1] + bounds[k]).alias("value"))
        for k in range(blocks)])
    dealt = prints.select("fp").distinct().select("fp", F.explode(value).alias("_b")).select("fp", "_b.*")
    sizes = dealt.groupBy("block", "value").count().where(F.col("count") > 1)
    parts = F.ceil(F.col("count") / crowd).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    # part p of n meets every part, itself included: keys (p, q) and (q, p) are the same task
    keys = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda q: F.struct(
        F.least(q, F.col("own")).alias("p"), F.greatest(q, F.col("own")).alias("q")))
    groups = dealt.join(sizes.withColumn("parts", parts).drop("count"), ["block", "value"]) \
        .withColumn("own", own).withColumn("key", F.explode(keys)) \
        .select(F.xxhash64("block", "value", "key").alias("subtree"), "fp").distinct()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, fp in whole_groups(batches):
            fp = fp.view(np.uint64)
            order = np.lexsort((fp, key))
            key, fp = key[order], fp[order]
            starts = np.concatenate([[0], np.flatnonzero(np.diff(key)) + 1, [len(key)]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(x.view(np.int64)) for x in spanning_links(fp, starts, distance)], names=["a", "b"])

    n = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return groups.repartition(n, "subtree").sortWithinPartitions("subtree") \
        .mapInArrow(join, "a long, b long").distinct()


def connected_numbers(links: DataFrame) -> DataFrame:
    """(node, root): every linked number with the smallest number of its connected component.

    Each round first ties all larger neighbours of a number to its smallest one, then all smaller
    ones (large star, small star); rounds repeat until the links form stars around their smallest
    numbers.  Every step is a grouped aggregate and a join, so no component meets in one task.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .where("a != b").distinct().checkpoint()
    state = None
    while True:
        # equal links give equal signatures; they are stars as soon as a round leaves them as they were
        before, state = state, edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) \
                .union(edges.select("b", "b")).distinct()
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a") \
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        ends = F.array(F.struct(F.col("a"), F.col("m").alias("b")),
                       F.struct(F.col("b").alias("a"), F.col("m").alias("b")))
        edges = large.join(low, "a").select(F.explode(ends).alias("e")).select("e.*") \
            .where("a != b").distinct().checkpoint()


def grouped(documents: DataFrame, words: int, distance: int) -> DataFrame:
    """(doc_id, row, fp, first): first is the (doc_id, row) that comes first in the row's group."""
    ensure_checkpoint_dir(documents.sparkSession)
    prints = fingerprints(documents, words).checkpoint()
    roots = connected_numbers(fingerprint_links(prints, distance)).checkpoint()
    # equal fingerprints are joined once, however many documents share one; null ids come last
    firsts = prints.groupBy("fp").agg(F.min(F.struct(F.isnull("doc_id").alias("none"), "doc_id", "row")).alias("first")) \
        .join(roots, F.col("fp") == F.col("node"), "left") \
        .select("fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = firsts.groupBy("root").agg(F.min("first").alias("first"))
    return prints.join(firsts.select("fp", "root").join(smallest, "root").drop("root"), "fp")


def near_duplicates(documents: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; component_id is
    the smallest doc_id that links reach, its own included (null only if no id is known there).
    """
    return grouped(documents, words, distance).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"))


def keep_one_of_each(documents: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest doc_id.

    Of rows that repeat both id and text one stays; different texts under one id are different
    documents.
    """
    row = unused(documents, "_row")
    kept = grouped(documents, words, distance).select("first.doc_id", F.col("first.row").alias(row)).distinct()
    numbered = documents.withColumn(row, F.xxhash64("doc_id", "text"))
    return numbered.join(kept, (numbered[row] == kept[row]) & numbered["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi") \
        .dropDuplicates(["doc_id", row]).drop(row)
