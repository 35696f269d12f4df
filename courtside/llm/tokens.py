"""Token counts with a ready-made tokenizer, huge documents included.

Ordinary texts are encoded whole, in batches.  A huge text is encoded in overlapping chunks, whose
memory does not depend on its length, and the chunks are spliced where they resynchronise: at a
token that both encodings start at the same character right after white space.  The tokenizer
splits text at white space before it merges anything, so what follows such a boundary is encoded
the same whatever came before, and the splice is exact.  Where an overlap holds no such boundary
(one endless word), the chunk is widened until it does or the text ends.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from courtside.llm.common import map_slices, type_of, utf8


def common_boundary(text: str, left: list[int], right: list[int], after: int) -> int | None:
    """First character past ``after`` where both chunks start a token right after white space."""
    known = set(left)
    for place in right[bisect_left(right, after):]:
        if place in known and text[place - 1] in " \t\r\n":
            return place
    return None


def count_in_chunks(text: str, starts_of: Callable[[str], list[int]], chunk: int, overlap: int) -> int:
    """Number of tokens of ``text``; ``starts_of`` gives the first character of each token."""
    total, begin, end, share = 0, 0, chunk, overlap
    left = starts_of(text[:end])
    while end < len(text):
        start = max(end - share, begin + 1)
        right = [start + s for s in starts_of(text[start:start + chunk + share])]
        splice = common_boundary(text, left, right, start + 1)
        if splice is None:  # no agreement: read on from the last splice, with a wider overlap
            end, share = begin + 2 * (end - begin), 2 * share
            left = [begin + s for s in starts_of(text[begin:end])]
            continue
        total += bisect_left(left, splice)
        left = right[bisect_left(right, splice):]
        begin, end, share = splice, start + chunk + share, overlap
    return total + len(left)


def count_tokens(documents: DataFrame, tokenizer_file: str, limit: int = 2048,
                 huge_chars: int = 200_000, overlap: int = 2_000,
                 batch_chars: int = 500_000) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``documents``.

    ``tokenizer_file`` is a file of the ``tokenizers`` library; it is read here and travels with
    the job.  Nothing is added, cut or padded; special strings in a text count as that library
    takes them by default.  A null text is empty and has no tokens.  ``huge_chars`` is the length
    from which a text is encoded in chunks; it changes memory, not counts.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        shared = documents.sparkSession.sparkContext.broadcast(source.read())

    def counter():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def starts_of(text: str) -> list[int]:
            return [start for start, _ in tokenizer.encode(text, add_special_tokens=False).offsets]

        def encoded(texts: list[str]) -> Iterator[int]:
            batch, size = [], 0
            for text in [*texts, None]:
                if text is None or size + len(text) > batch_chars:
                    yield from map(len, tokenizer.encode_batch_fast(batch, add_special_tokens=False))
                    batch, size = [], 0
                if text is not None:
                    batch.append(text)
                    size += len(text)

        def rows(doc_id, text):
            decoded = [(t or b"").decode("utf-8", "replace") for t in text]
            ordinary = encoded([t for t in decoded if len(t) < huge_chars])
            for d, t, whole in zip(doc_id, text, decoded):
                n = next(ordinary) if len(whole) < huge_chars \
                    else count_in_chunks(whole, starts_of, huge_chars // 2, overlap)
                yield d, len(t or b""), n, n > limit
        return rows

    return map_slices(documents.select("doc_id", utf8("text")),
                      f"doc_id {type_of(documents, 'doc_id')}, n_bytes long, n_tokens long, "
                      "over_limit boolean", counter)
