"""Removal of repeated lines, sentences or clauses across a corpus.

Texts are cut into units, by default at line ends and punctuation.  Units are normalised, so case,
spacing and punctuation do not hide a repetition, and reduced to digests.  Every digest's earliest
occurrence, by document id and place, is kept.  Later ones are cut out of the original bytes where
enough of them follow each other: short phrases that recur by convention are no copied passage.
"""

from __future__ import annotations

import hashlib
import re
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.common import map_slices, type_of, utf8

#: Letters become lower case; everything but letters, digits and bytes beyond ASCII separates words.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32
              for b in range(256))
CLAUSES = r"[\n.!?,;:]+[ \t\r]*"
LINES = r"\n"


def units_of(text: bytes, separator: bytes) -> list[tuple[int, int, list[bytes]]]:
    """(start, end, words) of every unit that has a word, in bytes; a unit ends after its separator."""
    found, start = [], 0
    for end in [m.end() for m in re.finditer(separator, text)] + [len(text)]:
        words = text[start:end].translate(PLAIN).split()
        if words:
            found.append((start, end, words))
        start = end
    return found


def repeated_units(documents: DataFrame, separator: str = CLAUSES) -> DataFrame:
    """(doc_id, row, number, first_doc_id) of every unit that repeats an earlier one; ``number`` counts a
    text's units, and doc_id and row, the XXH64 of the text, tell different texts under one id apart.

    Occurrences of a digest in one slice of documents travel together, so a line that stands in a
    third of all documents is one row per slice in the only shuffle.
    """
    pattern = separator.encode()

    def cut():
        def rows(doc_id, row, text):
            places: dict[bytes, list] = {}
            for d, r, t in zip(doc_id, row, text):
                for number, (_, _, words) in enumerate(units_of(t, pattern)):
                    digest = hashlib.blake2b(b" ".join(words), digest_size=16).digest()
                    places.setdefault(digest, []).append((d, r, number))
            return list(places.items())
        return rows

    kind = type_of(documents, "doc_id")
    units = map_slices(documents.where(F.col("text").isNotNull() & F.col("doc_id").isNotNull())
                       .select("doc_id", F.xxhash64("text"), utf8("text")),
                       f"digest binary, places array<struct<doc_id: {kind}, row: long, number: int>>", cut)
    first = F.min(F.array_min("places")).over(Window.partitionBy("digest"))
    return units.withColumn("first", first).select("first", F.explode("places").alias("place")) \
        .where(F.col("place") > F.col("first")).select("place.*", F.col("first.doc_id").alias("first_doc_id"))


def cut_runs(text: bytes, units: list[tuple[int, int, list[bytes]]], repeated: list[int],
             min_run: int) -> tuple[bytes, list[tuple[int, int]]]:
    """What is left of a text without its runs of ``repeated`` units (their numbers, in order) that hold
    ``min_run`` words, and (start, length) of each run.  Stretches without a word do not break a run."""
    runs, kept, at = [], [], 0
    for _, run in groupby(enumerate(repeated), lambda x: x[1] - x[0]):
        run = [units[number] for _, number in run]
        if sum(len(words) for _, _, words in run) >= min_run:
            start, end = run[0][0], run[-1][1]
            runs.append((start, end - start))
            kept.append(text[at:start])
            at = end
    return b"".join([*kept, text[at:]]), runs


def remove_repeated_units(documents: DataFrame, separator: str = CLAUSES, min_run: int = 20) -> DataFrame:
    """Every document without the runs of units that repeat earlier ones.

    A run is cut if its units hold at least ``min_run`` words together; 1 removes every repeated unit.
    What stays of repetitions are shorter runs, and units that differ from all others in a word, such as
    the sentence in which a copied passage begins.

    Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 (digest of the remaining bytes), removed
    (start and length of each cut, as offsets into the original bytes), repeated (start, length and
    first_doc_id of every repeated unit, cut or not) and text (what remains).  Rows equal in id and
    text are one document; different texts under one id are different documents; null texts are empty;
    rows with a null id are kept whole.
    """
    kind = type_of(documents, "doc_id")
    pattern = separator.encode()
    repeated = repeated_units(documents, separator).groupBy("doc_id", "row").agg(
        F.sort_array(F.collect_set(F.struct("number", "first_doc_id"))).alias("repeated"))
    joined = documents.select("doc_id", F.xxhash64("text").alias("row"), utf8("text")) \
        .join(repeated, ["doc_id", "row"], "left").select("doc_id", "text", "repeated")

    def cut_out():
        def rows(doc_id, text, repeated):
            for d, t, again in zip(doc_id, text, repeated):
                t, again = t or b"", again or []
                units = units_of(t, pattern) if again else []
                rest, runs = cut_runs(t, units, [u["number"] for u in again], min_run)
                found = [(units[u["number"]][0], units[u["number"]][1] - units[u["number"]][0], u["first_doc_id"])
                         for u in again]
                yield (d, len(t), len(t) - len(rest), len(runs), hashlib.sha256(rest).hexdigest(), runs, found,
                       rest.decode("utf-8", "replace"))
        return rows

    return map_slices(joined, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                      "removed array<struct<start: long, length: long>>, repeated array<struct<start: long, "
                      f"length: long, first_doc_id: {kind}>>, text string", cut_out)
