"""Operators with one right answer, against plain versions on small rows made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from courtside.llm import alignment, collocations, decontamination, exact_search, line_dedup, mixing, neighbours, passages, simhash, tokens

DOCUMENTS = "doc_id long, text string, source string, n_chars long"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = [rng.choice("abcdefé") * rng.randint(1, 3) + rng.choice("xyz") for _ in range(40)]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    base = [prose(250) for _ in range(5)]
    made = []
    for i in range(90):
        kind, text = rng.random(), rng.choice(base)
        start = rng.randrange(len(text) // 2)
        made.append(text if kind < .2 else prose(20) + "\n" + text[start:start + rng.randint(150, 600)] + prose(30)
                    if kind < .7 else "ab" * rng.randint(50, 300) if kind < .8 else prose(150))
    made += ["", None, "!!!", " \n ", "é" * 333, prose(1)]
    table = [(i, t, rng.choice(["a", "b", "c", None]), None) for i, t in enumerate(made)]
    return table + table[:3] + [(None, base[0], "a", 1), (7, "another text under a known id", "b", 3)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


def in_order(found):
    return sorted((tuple(r) for r in found), key=str)


def test_repeated_passages_match_a_count_of_all_strings(documents, rows):
    length, seen = 200, Counter()
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    for _, text in texts:
        seen.update(text[i:i + length] for i in range(len(text) - length + 1))
    expected = []
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        expected.append((doc_id, len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    assert in_order(passages.repeated_passages(documents).collect()) == in_order(expected)


def test_one_copy_of_a_repeated_passage_stays(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choice("abcdefgh ") for _ in range(900)) for _ in range(6)]
    shared = "".join(rng.choice("ijklmnop ") for _ in range(700))
    rows = [(i, t[:300] + shared[50 * i:] + t[300:]) for i, t in enumerate(texts)] + [(9, texts[5] * 2), (9, texts[5] * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = {r.doc_id: r.text for r in passages.remove_passages(docs).collect()}
    # a string that all six texts hold stands in one of them only, and nothing unique is lost
    for start in range(250, 500, 20):
        assert sum(shared[start:start + 200] in t for t in kept.values()) == 1
    # a few characters next to the passage may be the same by chance
    assert all(kept[i].startswith(texts[i][:290]) and kept[i].endswith(texts[i][310:]) for i in range(5))
    assert passages.remove_passages(docs.where("doc_id < 9 and doc_id > 9")).count() == 0


def components(prints, distance):
    """Smallest id reachable from each row, by comparing all pairs."""
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if root[i] > root[j] and (a ^ b).bit_count() <= distance:
                    root[i], changed = root[j], True
    return root


def test_near_duplicates_match_all_pairs(documents, rows):
    def plain(text):
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    prints = [plain(r[1]) for r in rows]
    root = components(prints, 2)
    first = {k: min((rows[i][0] for i in range(len(rows)) if root[i] == k and rows[i][0] is not None), default=None)
             for k in set(root)}
    expected = [(r[0], f"{p:016x}", first[k]) for r, p, k in zip(rows, prints, root)]
    assert in_order(simhash.near_duplicates(documents).collect()) == in_order(expected)
    kept = simhash.keep_one_of_each(documents)
    assert kept.columns == documents.columns and kept.count() == len(set(root))


@pytest.mark.parametrize("crowd", [200_000, 40])
def test_dense_fingerprints_are_linked_as_all_pairs_would(spark, crowd):
    rng = random.Random(9)
    centres = [rng.getrandbits(64) for _ in range(3)]
    prints = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6)))
                     for c in centres for _ in range(100)})
    frame = spark.createDataFrame([(int(np.uint64(p).view(np.int64)),) for p in prints], "fp long")
    links = simhash.connected_numbers(simhash.fingerprint_links(frame, 2, crowd)).collect()
    groups, expected = {}, {}
    for r in links:
        groups.setdefault(r.root, set()).add(r.node % (1 << 64))
    for p, k in zip(prints, components(prints, 2)):
        expected.setdefault(k, set()).add(p)
    assert sorted(map(sorted, groups.values())) == sorted(sorted(g) for g in expected.values() if len(g) > 1)


def test_contamination_matches_a_search_of_every_window(spark):
    rng = random.Random(2)
    items = [(i, " ".join(rng.choice("abcdef") for _ in range(n))) for i, n in enumerate([30, 14, 13, 5, 2, 0])]
    items += [(9, None), (None, "a b c")]
    texts = [" ".join(rng.choice("abcdefg") for _ in range(60)) + "; " + (rng.choice(items[:5])[1]).upper() + " É!"
             for _ in range(60)] + ["", None, "A-b"]
    expected = []
    for i, text in enumerate(texts):
        words, found, hit = decontamination.words_of(text and text.encode()), set(), set()
        for item, pattern in items:
            target = decontamination.words_of(pattern and pattern.encode())
            n = min(13, len(target))
            for s in range(len(target) - n + 1 if n and item is not None else 0):
                for at in range(len(words) - n + 1):
                    if words[at:at + n] == target[s:s + n]:
                        found.add(str(item))
                        hit.update(range(at, at + n))
        names = sorted(found)
        expected.append((i, len(words), len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(),
                         bool(hit) and 20 * len(hit) >= len(words), names))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (16_000_000, 20):
        got = decontamination.contamination(docs, benchmark, block_bytes=block).collect()
        assert in_order(got) == in_order(expected)
    assert decontamination.drop_contaminated(docs, benchmark).count() == sum(not r[5] for r in expected)


@pytest.mark.parametrize("separator", [line_dedup.CLAUSES, line_dedup.LINES])
@pytest.mark.parametrize("min_run", [1, 6])
def test_repeated_units_match_a_walk_through_all_texts(spark, separator, min_run):
    rng = random.Random(8)
    clauses = [" ".join(rng.choice("abcdé") * rng.randint(1, 2) for _ in range(rng.randint(1, 4))) for _ in range(90)]
    texts = ["".join(rng.choice(clauses).title() + rng.choice([", ", "\n", ". ", "!!\n", "\n--\n"])
                     for _ in range(rng.randint(0, 12))) for _ in range(120)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (5, texts[7] + "x"), (None, texts[0]), (200, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    place = {r.text: r.place for r in docs.select("text", F.xxhash64("text").alias("place")).collect()}
    seen, expected = set(), {}
    for doc_id, text in sorted({r for r in rows if None not in r}, key=lambda r: (r[0], place[r[1]])):
        text, units, start = text.encode(), [], 0
        for end in [m.end() for m in re.finditer(separator.encode(), text)] + [len(text)]:
            words = re.findall(rb"[0-9a-z\x80-\xff]+", text[start:end].lower())
            if words:
                units.append((start, end, len(words), tuple(words) in seen))
                seen.add(tuple(words))
            start = end
        gone, at = bytearray(len(text)), 0
        while at < len(units):
            end = at
            while end < len(units) and units[end][3]:
                end += 1
            if end > at and sum(u[2] for u in units[at:end]) >= min_run:
                gone[units[at][0]:units[end - 1][1]] = b"\1" * (units[end - 1][1] - units[at][0])
            at = end + 1
        expected[doc_id, text] = (bytes(b for b, g in zip(text, gone) if not g).decode(), sum(u[3] for u in units))
    expected = [(d, *expected.get((d, (t or "").encode()), (t or "", 0))) for d, t in rows]
    docs = docs.withColumn("row", F.lit(0)).repartition(3)
    got = line_dedup.remove_repeated_units(docs, separator, min_run).collect()
    assert in_order((r.doc_id, r.text, len(r.repeated)) for r in got) == in_order(expected)
    assert all(r.n_removed == sum(s.length for s in r.removed) and r.n_spans == len(r.removed) for r in got)
    assert line_dedup.remove_repeated_units(docs.limit(0)).count() == 0


def test_token_counts_are_the_library_s(spark, documents, rows):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    extra = [(500, "don't <|endoftext|> 12,5 ÉÉ  x" * 90, "a", 0), (501, "x" * 3000, "a", 0)]
    expected = [(r[0], len((r[1] or "").encode()), n := len(plain.encode(r[1] or "", add_special_tokens=False)), n > 2048)
                for r in rows + extra]
    docs = documents.union(spark.createDataFrame(extra, DOCUMENTS))
    for huge in (200_000, 300):  # the second takes most texts apart
        got = tokens.count_tokens(docs, path, huge_chars=huge, overlap=20).collect()
        assert in_order(got) == in_order(expected)


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(400, 12)).astype(np.float32)
    matrix[50:70] = matrix[50]  # ties
    table = [(i, [float(x) for x in v]) for i, v in enumerate(matrix)]
    odd = [(1000, None), (1002, [float("nan")] + [1.0] * 11), (1003, [None] + [1.0] * 11), (None, [1.0] * 12),
           (1050, [2.0, 1.0])]
    frame = spark.createDataFrame(table + odd, "vec_id long, embedding array<float>")
    return matrix.astype(float), frame.selectExpr("vec_id % 7 as tile", "*", "vec_id as side").repartition(5)


GRIDS = [{}, {"query_block": 3, "group": 90}]


@pytest.mark.parametrize("grid", GRIDS)
def test_neighbours_match_all_distances(spark, vectors, grid):
    matrix, frame = vectors
    frame = frame.select("vec_id", "embedding").union(
        spark.createDataFrame([(1001, [0.0] * 12), (1100, [])], "vec_id long, embedding array<float>"))
    got = in_order(neighbours.nearest_neighbours(frame, frame.where("vec_id % 50 = 0"), 10, **grid).collect())
    expected = []
    for q in range(0, 400, 50):
        far = np.sqrt(((matrix - matrix[q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(400), far)) if i != q][:10]
        expected += [(q, k + 1, int(i), far[i]) for k, i in enumerate(order)]
    assert [r[:3] for r in got] == [r[:3] for r in in_order(expected)]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in in_order(expected)], rel=1e-12)


@pytest.mark.parametrize("grid", GRIDS)
def test_largest_products_match_all_products(vectors, grid):
    matrix, frame = vectors
    codes = [[int(np.floor(1024 * x)) for x in v] for v in matrix]
    got = exact_search.largest_products(frame, frame.where("vec_id % 50 = 0"), 10, **grid).collect()
    expected = []
    for q in range(0, 400, 50):
        scores = sorted((-sum(x * y for x, y in zip(codes[q], v)), i) for i, v in enumerate(codes) if i != q)
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:10])]
    assert in_order(got) == in_order(expected)


def test_products_beyond_doubles_stay_exact(spark):
    rows = [(0, [2.0 ** 20, 3.0]), (1, [2.0 ** 20, 1.0]), (2, [2.0 ** 20, 2.0]), (3, [2.0 ** 90, 0.0]), (3, [2.0 ** 90, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = exact_search.largest_products(frame, frame.where("vec_id = 0")).collect()
    assert [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r.rank)] == [
        (3, 2 ** 63 - 1), (3, 2 ** 63 - 1), (2, 2 ** 60 + 6 * 2 ** 20), (1, 2 ** 60 + 3 * 2 ** 20)]


def test_searches_of_nothing_find_nothing(spark, vectors):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for search in (neighbours.nearest_neighbours, exact_search.largest_products):
        assert search(none, none).count() == search(vectors[1], none).count() == search(none, vectors[1]).count() == 0


def test_mixture_meets_its_targets(spark):
    rng = random.Random(3)
    made = [(i, "w " * int(rng.expovariate(1 / 80)), s, 0) for i, s in
            enumerate(rng.choices(["a", "b", "c", "d", None], [50, 20, 10, 5, 5], k=4000))]
    docs = spark.createDataFrame(made, DOCUMENTS)
    rows = mixing.mixture(docs).collect()
    again = mixing.mixture(docs.repartition(5)).collect()
    assert in_order(rows) == in_order(again) and len(rows) == len(made)
    source = {r[0]: r[2] for r in made}
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r.taken <= 2 * r.size and r.size == len(made[r.doc_id][1].split())
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for s in target:
        assert target[s] <= 2 * sizes[s] + 1e-6 and abs(taken[s] - target[s]) < 0.05 * target[s] + 500
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in rows)


def test_alignment_matches_a_look_at_every_pair_of_tokens(spark, documents, rows):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    names = {i: t for t, i in a.get_vocab().items()}
    symbols = alignment.byte_level_symbols()
    odd = ["The cat's <|endoftext|> sat  on\n\n the mat, 12,5% of <s> time .", "▁ blank", " ", "a é́ \U0001f600\tb\x00 ",
           "Unbelievable tokenisation of understandable sentences", "I can 't  . x\x85 y　 z"]
    extra = [(600 + i, t * n, "a", 0) for i, t in enumerate(odd) for n in (1, 3)]
    docs = documents.union(spark.createDataFrame(extra, DOCUMENTS)).withColumn("shard", F.lit("x"))
    found, count = [], Counter()
    for r in rows + extra:
        text = r[1] or ""
        x = a.encode(" " + text, add_special_tokens=False).ids if text else []
        y = b.encode(text) if text else []
        left = [bytes(symbols[c] for c in names[i]) for i in x]
        right = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                 for i, p in zip(y, map(b.id_to_piece, y))]
        if not text or b"".join(left) != (" " + text).encode() or b"".join(right) != (" " + text).encode():
            found.append((r[0], [], [], [], []))
            continue
        ends = [np.cumsum(list(map(len, side))).tolist() for side in (left, right)]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        links = []
        j = 0
        for i, end in enumerate(ends[0]):
            start = end - len(left[i])
            while ends[1][j] <= start:
                j += 1
            k = j
            while k < len(y) and ends[1][k] - len(right[k]) < end:
                links.append((x[i], y[k]))
                k += 1
        groups, low = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(t) for t, e in zip(ids, side) if low < e <= cut)
                                   for ids, side in zip((x, y), ends)))
            low = cut
        count.update(links)
        found.append((r[0], x, y, groups, links))
    most = Counter()
    for (_, right), n in count.items():
        most[right] = max(most[right], n)
    expected = [(d, len(x), len(y), len(g), len(l), sum(count[p] == most[p[1]] for p in l), sum(count[p] for p in l),
                 hashlib.sha256(";".join(g).encode()).hexdigest() if g else "") for d, x, y, g, l in found]
    assert in_order(alignment.align(docs, *files).collect()) == in_order(expected)
    assert alignment.align(docs.limit(0), *files).count() == 0


@pytest.mark.parametrize("shard_words", [2_000_000, 400])
def test_collocations_match_counts_of_all_phrases(spark, monkeypatch, shard_words):
    rng = random.Random(12)
    phrases = ["new york city", "of the", "in  front\tof", "à la carte", "ha ha ha", "the a b the"]
    rows = [(i, rng.choice("., \n").join(" ".join(rng.choice([*phrases, *"abcdeFGé"]) for _ in range(rng.randint(1, 9)))
                                         for _ in range(8)), rng.choice(["en", "fr", None, "und"])) for i in range(200)]
    rows += [(900, None, "en"), (901, " .,. ", "xx"), (902, "", None), (None, "Of THE", "en")]
    least, count, size = 8, Counter(), Counter()
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", text or ""):
            words = [w for w in re.split("[ \t]+", piece.lower()) if w]
            size[lang or "und"] += len(words)
            for k in range(1, 5):
                count.update((lang or "und", tuple(words[i:i + k])) for i in range(len(words) - k + 1))
    kept = {key: a for key, a in count.items() if a >= least}
    best = {}
    for (lang, w), a in kept.items():
        inside = any(other == lang and len(v) > len(w) and 100 * b >= 80 * a
                     and any(v[i:i + len(w)] == w for i in range(len(v))) for (other, v), b in kept.items())
        if len(w) > 1 and not inside:
            score, k = min((2_000_000 * a // (count[lang, w[:k]] + count[lang, w[k:]]), k) for k in range(1, len(w)))
            best.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), count[lang, w[:k]], count[lang, w[k:]]))
    expected = [(lang, i + 1, p.decode(), -a, l, r, size[lang], -s) for lang, found in best.items()
                for i, (s, a, p, l, r) in enumerate(sorted(found)[:20])]
    monkeypatch.setattr(collocations, "SHARD_WORDS", shard_words)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("size", F.lit(1))
    got = collocations.collocations(docs.repartition(3), least=least, top=20)
    assert len(expected) == 60 and in_order(got.collect()) == in_order(expected)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_frequent_phrases_are_spelled_once_however_many_shards_hold_them(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_WORDS", 6)
    docs = spark.createDataFrame([(i, "en", "red fox runs. red fox") for i in range(40)], "doc_id long, lang string, text string")
    counts, _ = collocations.phrase_counts(docs.repartition(4), least=30, bucket_words=10)
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert not any("phrase" in line for line in plan.splitlines() if "Aggregate" in line)  # rows are final as they come
    assert sorted((r.phrase, r.words, r["count"]) for r in counts.collect()) == [
        ("fox", 1, 80), ("fox runs", 2, 40), ("red", 1, 80), ("red fox", 2, 80), ("red fox runs", 3, 40), ("runs", 1, 40)]
