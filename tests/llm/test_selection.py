"""Repeated passages, importance resampling and vector codes against plain Python versions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from vectag.llm.importance import intern, resample
from vectag.llm.repeats import remove_repeats
from vectag.llm.vector_codes import compress_vectors, nearest


def slow_removal(rows, window):
    """(kept text, words, removed words) of every row, by comparing all windows."""
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    first = {}
    for (i, _), w in zip(rows, split):
        for p in range(len(w) - window + 1):
            key = tuple(w[p:p + window])
            first[key] = min(first.get(key, math.inf), math.inf if i is None else i)
    found = []
    for (i, _), w in zip(rows, split):
        gone = set()
        for p in range(len(w) - window + 1):
            if first[tuple(w[p:p + window])] < (math.inf if i is None else i):
                gone.update(range(p, p + window))
        found.append((" ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    return found


def made_up_texts(seed, vocabulary, n=120):
    """Texts made up for the test: passages cut from each other, copies, loops and short rows."""
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        parts = []
        for _ in range(rng.randint(1, 5)):
            kind = rng.random()
            if texts and kind < 0.5:
                words = rng.choice(texts).split()
                start = rng.randint(0, len(words))
                parts += words[start:start + rng.randint(1, 90)]
            elif kind < 0.6:
                parts += [f"w{rng.randint(0, 3)}" for _ in range(rng.randint(1, 3))] * rng.randint(1, 60)
            else:
                parts += [f"w{int(rng.paretovariate(0.6)) % vocabulary}" for _ in range(rng.randint(1, 120))]
        texts.append(rng.choice([" ", "\n", "\t "]).join(parts))
    return texts + texts[:5]


@pytest.mark.parametrize("seed, vocabulary, window", [(1, 500, 50), (2, 3, 20), (3, 40, 12), (4, 100000, 50)])
def test_repeated_passages(spark, seed, vocabulary, window):
    texts = made_up_texts(seed, vocabulary)
    ids = random.Random(seed).sample(range(-50, 1000), len(texts))
    rows = [*zip(ids, texts), (2000, None), (2001, ""), (2002, " \n"), (None, texts[0]), (ids[3], texts[3]),
            (ids[4], texts[5] + " é end"), (2003, "again and " * 3000), (2004, "again and " * 400)]
    table = spark.createDataFrame([(i, t, "x", 7) for i, t in rows], "doc_id long, text string, kept string, place int")
    got = sorted(map(repr, ((r.doc_id, r.kept, r.n_words, r.n_removed) for r in remove_repeats(table, window).collect())))
    assert got == sorted(map(repr, ((i, *found) for (i, _), found in zip(rows, slow_removal(rows, window)))))
    assert remove_repeats(table.limit(0), window).count() == 0


def slow_draw(docs, target, percent, least, most_words, buckets, seed):
    def grams(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return w, [" ".join(w[i:i + n]) for n in range(1, most_words + 1) for i in range(len(w) - n + 1)]

    def bucket(gram):
        return zlib.crc32(gram.encode()) % buckets

    s, t = (Counter(bucket(g) for text in texts for g in grams(text)[1]) for texts in ([x for _, x in docs], target))
    S, T = sum(s.values()), sum(t.values())
    rows = []
    for i, text in docs:
        w, found = grams(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets))))
                     for b in map(bucket, found))
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))),
                     None, len(w)])
    best = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    for place, row in enumerate(best[:len(best) * percent // 100], 1):
        row[4] = place
    return sorted(map(repr, (tuple(r[:5]) for r in rows)))


@pytest.mark.parametrize("most_words", [1, 3])
def test_importance_resampling(spark, most_words):
    rng = random.Random(5)
    docs = [(i, " ".join(rng.choice(["Sea", "sun", "été", "x9", "a-b", "Ünder"]) + str(int(rng.paretovariate(1)))
                         for _ in range(rng.randint(0, 60)))) for i in range(300)]
    docs += [(900, None), (901, ""), (None, "one two " * 20), (5, docs[5][1]), (902, "long " * 50_000)]
    target = ["sea1 sun2 sun2 x9", None, "the sea1 été1"]
    got = resample(spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int"),
                   spark.createDataFrame([(t,) for t in target], "text string"), 10, 20, most_words, 97, 3)
    assert sorted(repr(tuple(r)) for r in got.collect()) == slow_draw(docs, target, 10, 20, most_words, 97, 3)
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resample(empty, empty).count() == 0


def test_interned_grams():
    grams = [b"a", b"b", b"a", b"", b"a b", b"b"] * 40
    slot, bucket, count = intern(grams, 11)
    assert len({(g, s) for g, s in zip(grams, slot)}) == len(set(grams)) == (count > 0).sum()
    assert all(bucket[s] == zlib.crc32(g) % 11 and count[s] == grams.count(g) for g, s in zip(grams, slot))


def slow_codes(rows, positions=8, entries=16, rounds=6):
    rows = sorted(rows)
    width = len(rows[0][1]) // positions
    parts = [[[math.floor(4096 * x) for x in v[p * width:(p + 1) * width]] for p in range(positions)] for _, v in rows]
    books = [[part[p] for part in parts[:entries]] for p in range(positions)]

    def best(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            homes = [best(part[p], book)[1] for part in parts]
            books[p] = [[sum(c) // len(c) for c in zip(*own)] if (own := [x[p] for x, h in zip(parts, homes) if h == e])
                        else entry for e, entry in enumerate(book)]
    found = [[best(part[p], books[p]) for p in range(positions)] for part in parts]
    return [(i, bytes(e for _, e in f), sum(d for d, _ in f)) for (i, _), f in zip(rows, found)], books


@pytest.mark.parametrize("n, scale", [(400, 0.2), (9, 3.0), (200, 4000.0)])
def test_vector_codes(spark, n, scale):
    rng = np.random.default_rng(n)
    rows = [(int(i), (scale * rng.normal(size=32)).tolist()) for i in rng.permutation(n) * 3]
    rows += [(5000 + i, rows[0][1]) for i in range(40)] + [rows[1]]
    bad = [(1, None), (2, [0.0] * 31 + [math.nan]), (4, [math.inf] + [0.0] * 31), (7, [None] * 32), (9000, [1.0]),
           (8, []), (10, [1e300] * 32), (None, [0.0] * 32)]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows + bad], "vec_id long, embedding array<double>, code string, salt int")
    coded, books = compress_vectors(table, ["salt"])
    expected, slow_books = slow_codes(rows)
    assert books.tolist() == slow_books
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in coded.collect()) == sorted(expected)
    coded, books = compress_vectors(table.where("vec_id = 1"))
    assert books is None and coded.count() == 0


def test_ties_go_to_the_lower_entry():
    entry, distance = nearest(np.array([[1, 0], [4, 4]]), np.array([[0, 0], [2, 0], [0, 0]]))
    assert entry.tolist() == [0, 1] and distance.tolist() == [1, 20]
