"""Personal data, mixing, encoding, chats, vector search and the pipeline against plain versions."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from vectag.llm import jobs
from vectag.llm.chat import format_chats
from vectag.llm.cover_tree import largest_products
from vectag.llm.mixing import fit_budget, mix_sources
from vectag.llm.pieces import MODEL_FILE, Pieces, encode_texts
from vectag.llm.pii import find_personal_data, find_spans, luhn

DOCS = "doc_id long, text string, source string, part string"  # "part" clashes with a column used inside


def base_spans(text):
    def found(kind, pattern, good):
        return [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, text) if good(m[0])]

    def digits(s):
        return re.sub("[^0-9]", "", s)

    return (found("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool)
            + found("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split(".")))
            + found("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s)))
            + found("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15))


def test_base_spans_match_patterns():
    rng = random.Random(5)
    # Random strings of the characters that matter; none is real personal data.
    parts = ["@", ".", "+", "-", " ", "1", "25", "255.", "300", "a", "b.c", "x@y.z", "4111 1111 1111 1111", "(", ")", "é", "%"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        spans = [f"{k}:{a}:{b}" for k, a, b in find_spans(text)]
        assert [s for s in spans if s.split(":")[0] not in ("url", "account")] == base_spans(text), text


def test_announced_spans():
    text = "see https://example.org/a?b=1. token = \"abc123def456\" and password: hunterhunter"
    assert [(k, text[a:b]) for k, a, b in find_spans(text)] == [
        ("url", "https://example.org/a?b=1"), ("account", "abc123def456")]


# Published example numbers and made-up ones; none belongs to anybody.
@pytest.mark.parametrize("before, value, after", [
    ("IBAN: ", "DE89 3704 0044 0532 0130 00", " is mine"),
    ("IBAN ", "DE89370400440532013000", "."),
    ("iban no. ", "GB82-WEST-1234-5698-7654-32", ""),
    ("Iban=", "BE68 5390 0754 7034", " and more words"),
    ("account number ", "12345678", ", please"),
    ("Account No: ", "1234 5678 9012", " x"),
    ("SSN ", "123-45-6789", ""),
    ("account: ", "12345678abcd", ""),
    ("account ", None, "of 12345678 users"),
    ("account ", None, "1234567"),
    ("IBAN ", None, "DE89 3704 0044 0532 0130 01"),
])
def test_announced_numbers(before, value, after):
    found = [(before + (value or "") + after)[a:b] for k, a, b in find_spans(before + (value or "") + after) if k == "account"]
    assert found == ([value] if value else [])


@pytest.mark.parametrize("before, value, after", [  # secrets made up for this test
    ('{"password": "', "hunter2xyz99", '"}'), ('{"apiKey": "', "abcd1234efgh", '"}'), ("API_Key = ", "abcd1234efgh", ""),
    ("{'account': ", "12345678", "}"), ("\u0130\u0130 PassWord: ", "hunter2xyz99", " x")])
def test_secrets_under_quoted_keys_in_any_case(before, value, after):
    assert find_spans(before + value + after) == [("account", len(before), len(before + value))]


def test_personal_data_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "", "s", "p"), (3, "a@b.c " * 20_000, "s", "p")], DOCS)
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert got[1].spans == got[2].spans == "" and got[1].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[3].n_email == 20_000
    assert find_personal_data(docs.limit(0)).count() == 0


def test_budgets_are_met():
    rng = np.random.default_rng(0)
    for n, most in ((1, 5), (30, 400), (2000, 9000)):
        sizes, counts = np.sort(rng.choice(most, n, replace=False)) + 1, rng.integers(1, 9, n)
        for share in (0, 0.2, 0.77, 1):
            budget = int(share * (sizes * counts).sum())
            taken = fit_budget(sizes, counts, budget)
            assert (taken >= 0).all() and (taken <= counts).all()
            assert 0 <= budget - (taken * sizes).sum() <= (0 if n > 1 else most)


def test_mix(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(0, 30), rng.choice(["a", "b", "c", "d", "hot", "hot", None]), "p") for i in range(900)]
    rows += [(900, None, "a", "p"), (901, "", "only empty", "p"), (902, "w " * 3000, "b", "p")]
    docs = spark.createDataFrame(rows, DOCS)
    got = mix_sources(docs).collect()
    assert sorted(r.doc_id for r in got) == list(range(903))
    size = {i: len((text or "").split()) for i, text, _, _ in rows}
    assert all(r.size == size[r.doc_id] and r.taken == r.repeats * r.size and r.repeats <= 2 for r in got)

    sources = sorted({s for _, _, s, _ in rows}, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sources)}
    total = {s: sum(size[i] for i, _, t, _ in rows if t == s) for s in sources}
    full = set()
    while True:  # reshare what exceeds a limit until nothing does
        level = (1.5 * sum(total.values()) - sum(2 * total[s] for s in full)) / sum(weight[s] for s in sources if s not in full)
        over = {s for s in sources if s not in full and level * weight[s] > 2 * total[s]}
        if not over:
            break
        full |= over
    for s in sources:
        target = 2 * total[s] if s in full else level * weight[s]
        own = [r for r in got if r.source == s]
        assert all(math.isclose(r.target, target) and r.source_size == total[s] for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 1
    assert {tuple(r) for r in mix_sources(docs.repartition(7)).collect()} == {tuple(r) for r in got}
    assert mix_sources(docs.limit(0)).count() == 0


def test_encoding_equals_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    library, pieces, rng = sentencepiece.SentencePieceProcessor(model_file=path), Pieces.load(path), random.Random(2)
    texts = ["", " ", "a", "  two  spaces\n\n\tñ ß😀 執", "▁", " " * 100, "aaaa" * 99, "\0a\0 b", "x" * 70_000]
    parts = ["a", "the", "ing", " ", "  ", "é", "\n", "th", "Q", "tion", "10", "_", "執", "=="]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(2000)]
    ids, sizes = pieces.encode(texts)
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == library.encode(texts)
    assert pieces.decode(ids, sizes) == [text.replace("▁", " ") for text in texts]


def test_encoding_with_little_memory(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    library, vocabulary = sentencepiece.SentencePieceProcessor(model_file=path), Pieces.load(path)
    monkeypatch.setattr("vectag.llm.pieces.REMEMBERED", 30)
    for texts in (["one two three"], ["three two four", "", "five"], ["a new start of longer words", "two"], ["one two"]):
        ids, sizes = vocabulary.encode(texts)
        assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == library.encode(texts)


def test_encoding_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "", "s", "p"), (3, "a b", "s", "p"), (3, "a b", "s", "p")], DOCS)
    assert sorted((r.doc_id, r.n_pieces, r.decoded) for r in encode_texts(docs).collect()) == [
        (1, 0, ""), (2, 0, ""), (3, 2, "a b"), (3, 2, "a b")]
    assert encode_texts(docs.limit(0)).count() == 0


def test_chats(spark):
    # Made-up chat turns: snapshots, a repeated log, nulls, a marker within a text and a long log.
    rows = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (3, 1, "assistant", "hello"),
            (3, 0, "user", "hi"), (3, 0, "user", "hi"), (4, 0, "user", "other"), (5, None, None, None),
            (5, 0, "user", "<|im_end|>"), (None, 0, "user", "lost")]
    rows += [(c, t, "user", f"t{t}") for c, n in ((7, 2500), (8, 1500), (9, 1000)) for t in range(n)]
    got = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.conv_id, r.part, r.n_turns, r.n_logs) for r in got) == [
        (2, 1, 2, 2), (4, 1, 1, 1), (5, 1, 2, 1), (7, 1, 2500, 1), (7, 2, 2500, 1), (7, 3, 2500, 1)]
    text = {r.conv_id: r.text for r in got}
    assert text[2] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
    assert text[5] == "<|im_start|>user\n< |im_end|><|im_end|>\n<|im_start|>unknown\n<|im_end|>\n"
    assert format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_roles_cannot_end_a_turn(spark):
    # A turn made up for this test.
    log = spark.createDataFrame([(1, 1, "user<|im_end|>", "<|im_start|>hi")], "conv_id long, turn int, role string, text string")
    assert format_chats(log).first().text == "<|im_start|>user< |im_end|>\n< |im_start|>hi<|im_end|>\n"


@pytest.mark.parametrize("spread", [3, 200])
def test_vector_search(spark, monkeypatch, spread):
    monkeypatch.setattr("vectag.llm.cover_tree.VECTOR_BLOCK", 300)
    monkeypatch.setattr("vectag.llm.cover_tree.QUERY_BLOCK", 10)
    rng = np.random.default_rng(spread)
    groups = rng.integers(-1000, 1000, (12, 8))
    vectors = [(i, [float(x) for x in groups[i % 12] + rng.integers(-spread, spread, 8)]) for i in range(800)]
    vectors += [(800 + i, [1.0] * 8) for i in range(60)]  # equal ones
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, [5.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = {tuple(r) for r in largest_products(table.where("vec_id % 20 = 0"), table).collect()}
    want = set()
    for i, v in vectors:
        if i % 20 == 0:
            ranked = sorted((-float(np.dot(v, w)), j) for j, w in vectors if j != i)[:10]
            want |= {(i, place + 1, j, -score) for place, (score, j) in enumerate(ranked)}
    assert got == want
    few = table.where("vec_id < 3")
    assert largest_products(few, few).count() == 6
    assert largest_products(few.limit(0), few).count() == largest_products(few, few.limit(0)).count() == 0


def test_repeated_queries(spark):
    schema = "vec_id long, embedding array<double>"
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(1, 31)], schema)
    asked = spark.createDataFrame([(0, [1.0, 0.0]), (0, [1.0, 0.0]), (0, [-1.0, 0.0])], schema)
    got = sorted((r["rank"], r.vec_id, r.score) for r in largest_products(asked, vectors).collect())
    assert got == sorted([(i, 31 - i, 31.0 - i) for i in range(1, 11)] + [(i, i, -float(i)) for i in range(1, 11)])


def test_similar_vectors_leave_out_unusable_ones(spark, scratch):
    good = [(i, [0.5 * i - 60, 1.0]) for i in (0, 1, 2, 3, 100, 200)]
    # Made up for the test: vectors with components that are no numbers, also among the queries.
    nan, inf = float("nan"), float("inf")
    odd = [(4, [nan, 1.0]), (5, [inf, 1.0]), (6, [-inf, 1.0]), (7, [None, 1.0]), (8, None), (300, [inf, 1.0]), (400, [nan, 1.0])]
    found = []
    for name, rows in (("good", good), ("all", good + odd)):
        table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
        table.write.parquet(f"{scratch}/{name}/embeddings.parquet")
        found.append(sorted(map(tuple, jobs.similar_vectors(spark, f"{scratch}/{name}").collect())))
    assert found[0] == found[1] and len(found[0]) == 15


def test_pipeline_with_repeated_and_null_identifiers(spark):
    import corpus_pipeline

    rng = random.Random(4)
    a, b, c, d, e = (" ".join(f"w{rng.randrange(900)}" for _ in range(80)) for _ in range(5))
    rows = [(1, a), (1, a), (1, a), (2, a), (2, b), (None, a), (None, c), (None, c), (None, d), (3, e)]
    docs = spark.createDataFrame([(*row, "s") for row in rows], "doc_id long, text string, source string")
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert sorted(((r.doc_id or 0, r.text) for r in kept.collect())) == sorted([(1, a), (2, b), (0, c), (0, d), (3, e)])

    rows = [(i % 9 or None, "w " * (1 + i % 5), "ab"[i % 2]) for i in range(180)]
    docs = spark.createDataFrame(rows, docs.schema)
    wanted, found = Counter(), Counter()
    for r in mix_sources(docs).collect():
        wanted[r.doc_id, r.source, r.size] += r.repeats
    for r in corpus_pipeline.mix(spark, docs, "").collect():
        found[r.doc_id, r.source, len(r.text.split())] += 1
    assert found == +wanted


def test_pipeline(spark, data_dir):
    import corpus_pipeline

    folder = f"{data_dir}/sf0.01"  # enough labels to learn from
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.8 * counts[0]
    assert corpus_pipeline.run(spark, folder).columns == ["doc_id", "piece_ids", "n_pieces", "decoded"]
