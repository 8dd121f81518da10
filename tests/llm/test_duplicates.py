"""Exact and near duplicates against brute force over small tables."""

import hashlib
import re

import numpy as np
import pytest
import xxhash

from vectag.operators.components import connected_components
from vectag.llm.exact_dedup import deduplicate_exact
from vectag.llm.simhash import fingerprint, link_groups, near_duplicates, near_pairs

LONG = "one two three four five six seven eight nine ten " * 3000
# Made up for the test: copies that differ in white space, nulls, empty texts and a very long one.
ROWS = [(5, "a  b\n", "x"), (3, "a b ", "x"), (9, "a\tb\x0b", None), (4, "ab", "x"), (7, None, "x"), (8, "", "y"),
        (6, " ", "y"), (2, LONG, "z"), (1, LONG + "\n", "z"), (10, "A b ", "z"), (11, " a", "z")]
SCHEMA = "doc_id long, text string, size string"  # "size" clashes with a column used inside


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def slow_fingerprint(text, n=4):
    w = words(text)
    runs = [" ".join(w[i:i + n]) for i in range(len(w) - n + 1)] or [" ".join(w)]
    if not w:
        return 0
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_exact_copies(spark):
    rows = ROWS + [(100 + i, "copied text", "hot") for i in range(700)]
    got = {r.doc_id: tuple(r)[1:] for r in deduplicate_exact(spark.createDataFrame(rows, SCHEMA)).collect()}
    groups = {}
    for i, text, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    assert got == {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
                   for text, ids in groups.items() for i in ids}


def test_exact_copies_with_odd_identifiers(spark):
    rows = [(None, "a"), (2, "a"), (2, "a"), (None, "b")]
    got = deduplicate_exact(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 1, True), (2, 3, False), (2, 3, True), (2, 3, True)]


@pytest.mark.parametrize("operator", [deduplicate_exact, near_duplicates])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b c", "a b c d", "A b c D e É é f", LONG])
def test_fingerprint(text):
    assert fingerprint(text or "", 4) & (1 << 64) - 1 == slow_fingerprint(text)


@pytest.mark.parametrize("n, group", [(1, 1), (70, 70), (130, 65), (900, 7), (2100, 2100)])
def test_near_pairs_match_popcount(n, group):
    rng = np.random.default_rng(n)
    prints = rng.integers(0, 2**63, max(1, n // 5), dtype=np.uint64)[rng.integers(0, max(1, n // 5), n)]
    for _ in range(4):
        prints = prints ^ np.uint64(1) << rng.integers(0, 64, n, dtype=np.uint64)
    groups = np.arange(n) // group
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    i, j = np.nonzero(near & (groups[:, None] == groups))
    pairs = [(a, b) for x, y in near_pairs(prints, groups, 4) for a, b in zip(x.tolist(), y.tolist())]
    assert len(set(pairs)) == len(pairs) and set(pairs) == {(a, b) for a, b in zip(i.tolist(), j.tolist()) if a < b}
    root = link_groups(prints, groups, 4)
    assert all(root[a] == root[b] for a, b in pairs) and (root <= np.arange(n)).all()


def test_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr("vectag.llm.simhash.PART", 8)  # so that crowded buckets are split
    rng = np.random.default_rng(3)
    base = [" ".join(f"w{k}" for k in rng.integers(0, 500, 120)) for _ in range(12)]
    rows = ROWS + [(50 + i, base[i % 12].replace(" ", f" x{i} ", i % 3), "x") for i in range(120)]
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id)
           for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {i: slow_fingerprint(text) for i, text, _ in rows}
    lead = {i: i for i in prints}
    for _ in rows:
        for a in prints:
            lead[a] = min(lead[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    assert got == {i: (prints[i], lead[i]) for i in prints}


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(60, 50), (50, 60), (70, 70), (None, 3), (99, 50), (41, 30)]
    star = [(1000, 1000 + i) for i in range(1, 300)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 42)} | {60: 50, 99: 50} | {1000 + i: 1000 for i in range(1, 300)}
