"""Spelling variants against a plain comparison of all words."""

import random
import re
from collections import Counter

import pytest

from cumulus.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(texts, length, uses, ratio):
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts
                   for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in runs.items() if len(w) >= length and c >= uses}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("seed,ratio", [(1, 2), (2, 3), (3, 10)])
def test_variants_equal_a_comparison_of_all_words(spark, seed, ratio):
    rng = random.Random(seed)
    letters = "aabéB"
    texts = [" ".join("".join(rng.choices(letters, k=rng.randrange(1, 7)))
                      for _ in range(int(rng.paretovariate(0.7)) % 3_000)) for _ in range(80)]
    texts += ["aaaaaa " * 3_000 + "aaaaa×" * 250 + "baaaa1" * 20 + "$aaaa$", None, "", "É é"]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    got = spelling.group_variants(docs, least_ratio=ratio, least_length=3, least_uses=2).collect()
    want = plain(texts, 3, 2, ratio)
    assert len(got) == len(want) > 100
    assert set(map(tuple, got)) == want
    assert sum(w[1] is not None for w in want) > 2


def test_roots_end_long_chains(spark):
    forms = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(11)] + [("v", "w10")],
                                  "word string, form string")
    roots = spelling.last_forms(forms, 10**12).collect()
    assert len(roots) == 12 and {r.root for r in roots} == {"w11"}


def test_without_words(spark):
    docs = spark.createDataFrame([(None,), ("",), ("short",)], "text string")
    assert spelling.group_variants(docs).collect() == []
    assert spelling.group_variants(docs.limit(0)).collect() == []
