"""Secret spans against Python's regular expressions, and held-out strings.

All credentials in this file are made up for the test.
"""

import hashlib
import random
import re
import string

from cumulus.llm import secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.I | re.A)


def plain_spans(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [f"{secrets.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found)]


def test_base_spans_equal_plain_matching(spark):
    rng = random.Random(2)
    parts = ["password", "PassWd", "token", "api_key", "apikey", "SECRET", " ", "  ", "=", ":", '"',
             "'", "abc", "deadbeef", "0123456789abcdef", "AKIA", "AKIAABCDEFGHIJKLMN", "é🙂", "\n", "x",
             "a.b=c-d/e+f_g", "ordinary", "words", ",", "Q" * 9]
    texts = [None, "", "password = tokens: abcdefghijkl", "password=secret:abcdefghijklmnop",
             "token = 0123456789abcdef0123 " * 500, "plain text without anything " * 3_000]
    texts += ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(1_500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = secrets.find_secrets(docs).select("doc_id", secrets._written(
        secrets.F.col("base")).alias("spans")).collect()
    assert len(got) == len(texts)
    for row in got:
        assert row.spans == ",".join(plain_spans(texts[row.doc_id])), texts[row.doc_id]


def test_random_strings_are_told_from_identifiers(spark):
    rng = random.Random(4)
    words = ["account", "manager", "service", "internal", "transaction", "report", "customer",
             "update", "connection", "registry", "monthly", "archive"]
    prose = [" ".join(rng.choices(words, k=60)) for _ in range(300)]
    known = [f"token = {''.join(rng.choices(string.ascii_letters + string.digits, k=32))}"
             for _ in range(200)]
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=40)) for _ in range(100)]
    names = ["_".join(rng.choices(words, k=4)) for _ in range(100)]
    texts = prose + known + [f"use {k} now" for k in keys] + [f"call {n} now" for n in names]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.added for r in secrets.find_secrets(docs).collect()}
    caught = [found[i] for i in range(500, 600)]
    assert sum(len(c) == 1 for c in caught) >= 95
    assert all((s.start, s.end) == (4, 44) for c in caught for s in c)
    assert sum(bool(found[i]) for i in range(600, 700)) <= 2
    assert not any(found[i] for i in range(500))


def test_copies_of_one_secret_do_not_shape_the_model(spark):
    rng = random.Random(6)

    def key(size):
        return "".join(rng.choices(string.ascii_letters + string.digits, k=size))

    words = ["account", "manager", "service", "internal", "transaction", "report", "customer"]
    texts = [f"use {key(40)} now" for _ in range(100)]
    texts += [f"token = {key(32)}" for _ in range(200)]
    texts += [" ".join(rng.choices(words, k=60)) for _ in range(300)]
    copied = f"{' '.join(words)} token = {key(40)}"

    def caught(copies):
        docs = spark.createDataFrame(list(enumerate(texts + [copied] * copies)),
                                     "doc_id long, text string")
        return {r.doc_id for r in secrets.find_secrets(docs).collect() if r.added}

    once = caught(1)
    assert len(once) > 80 and caught(5_000) == once


def test_short_random_keys_are_judged(spark):
    rng = random.Random(7)

    def key(size):
        return "".join(rng.choices(string.ascii_letters + string.digits, k=size))

    words = ["account", "manager", "service", "internal", "transaction", "report", "customer"]
    names = ["account_manager1", "internal_service", "customer-report", "transaction_report"]
    texts = [f"use {key(16 + i % 4)} now" for i in range(100)] + [f"call {n} now" for n in names]
    texts += [f"token = {key(32)}" for _ in range(1_000)]
    texts += [" ".join(rng.choices(words, k=60)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id for r in secrets.find_secrets(docs).collect() if r.added}
    assert len(found) >= 80 and max(found) < 100


def test_identifiers_late_in_long_texts_are_learned(spark):
    docs = spark.createDataFrame([("plain words " * 500 + "zqzqzq " * 500,)], "text string")
    found = docs.select(secrets.spans_of("assign", secrets.F.col("text")).alias("base"))
    ratios = secrets.log_ratios(found, docs, "text").first().ratios
    seen, unseen = ((ord("z") - secrets.FIRST_CODE) * secrets.CODES + ord(c) - secrets.FIRST_CODE
                    for c in "qx")
    assert ratios[seen] < ratios[unseen] - 1


def test_document_report(spark, tmp_path):
    rows = [(1, "token = abcdefghijklmnop", "x"), (1, None, "y"), (None, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, base string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {(r.doc_id, r.n_assign, r.n_access, r.n_hex, r.base_sha256, r.spans)
           for r in secrets.document_secrets(spark, str(tmp_path)).collect()}
    digest = [hashlib.sha256(s.encode()).hexdigest() for s in ("assign:0:24", "")]
    assert got == {(1, 1, 0, 0, digest[0], "assign:0:24"), (1, 0, 0, 0, digest[1], ""),
                   (None, 0, 0, 0, digest[1], "")}
    assert secrets.find_secrets(docs.limit(0)).count() == 0
