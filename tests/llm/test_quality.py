"""Quality selection and rules on invented texts, held out from learning."""

import random
from collections import Counter

import numpy as np
import pytest

from cumulus.llm import quality_classifier, quality_rules

WORDS = "a river runs past old houses and people walk along it each evening with their dogs".split()


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(9)

    def text(good):
        words = rng.choices(WORDS, k=rng.randrange(12, 150))
        if not good:
            words = rng.choice([[w.upper() + "!!" for w in words], [w + "###" for w in words],
                                [w for w in words[:9] for _ in range(12)]])
        return "\n".join(" ".join(words[i:i + 20]) for i in range(0, len(words), 20))

    return [(i, text(i % 5 > 0), int(i % 5 > 0), "x") for i in range(900)]


SCHEMA = "doc_id long, text string, quality int, importance string"


def test_selection_keeps_good_texts(spark, labelled):
    docs = spark.createDataFrame(labelled, SCHEMA)
    labels = docs.select("doc_id", "quality").filter("doc_id % 3 = 0")
    rated = {r.doc_id: r.selected for r in quality_classifier.resample(docs, labels).collect()}
    held_out = [(rated[i], bool(good)) for i, _, good, _ in labelled if i % 3]
    assert sum(kept == good for kept, good in held_out) >= 0.98 * len(held_out)
    kept = quality_classifier.select_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, selected in rated.items() if selected}


def test_kth_largest_key(spark):
    rng = np.random.default_rng(0)
    keys = np.r_[rng.normal(size=6_000), np.full(3_000, 0.25), 1e9]
    frame = spark.createDataFrame([(float(k),) for k in keys], "key double")
    for k in (1, 2, 2_000, 5_000, len(keys)):
        assert quality_classifier.kth_largest(frame, k) == np.sort(keys)[-k]


def test_selection_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, None, "x"), (1, "", None, "x"), (None, "w " * 90_000, 1, "y")],
                                 SCHEMA)
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_classifier.select_documents(docs, none).count() == 3
    assert quality_classifier.resample(docs.limit(0), none).count() == 0
    assert quality_rules.judge_documents(docs.limit(0), None).count() == 0


def plain_repeats(words):
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    return len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)})


def test_measures_equal_plain_counts():
    rng = random.Random(1)
    for size in [0, 1, 4, 5, 6, 9, 10, *range(12, 60)] * 6:
        words = rng.choices(["é", "b", "c#", "d|", "\xa0"], k=size)
        text = "".join(w + rng.choice([" ", "\n", "\t ", "\n\n"]) for w in words)
        got = quality_rules.judge(text, None)
        lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
        again = plain_repeats(words)
        failed = size < 10 or 100 * again > 20 * size
        assert got == (size, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
                       sum(line in lines[:i] for i, line in enumerate(lines)), again, failed,
                       not failed, 1.0)
    assert quality_rules.judge(None, None)[:6] == (0, 0, 0, 0, 0, True)


def test_decoding_finds_the_best_sequence():
    rng = np.random.default_rng(5)
    for _ in range(50):
        field = quality_rules.LineField(rng.normal(size=(3, 2)), rng.normal(size=(2, 2)))
        x = rng.normal(size=(6, 3))
        own = x @ field.features

        def total(labels):
            return sum(own[t, y] for t, y in enumerate(labels)) + sum(
                field.follows[a, b] for a, b in zip(labels, labels[1:]))

        best = max(np.ndindex(*[2] * 6), key=total)
        assert tuple(field.decode(x)) == best


def test_rules_tell_good_texts_held_out(spark, labelled):
    docs = spark.createDataFrame(labelled, SCHEMA)
    field = quality_rules.learn_field(docs, docs.select("doc_id", "quality").filter("doc_id % 3 = 0"))
    rows = quality_rules.judge_documents(docs.filter("doc_id % 3 > 0"), field).collect()
    good = {i: bool(g) for i, _, g, _ in labelled}
    passed = [r for r in rows if not r.base_failed]
    assert len(passed) > 200 and any(not good[r.doc_id] for r in passed)
    assert sum(r.kept == good[r.doc_id] for r in passed) >= 0.98 * len(passed)


def test_rules_learn_boilerplate_from_anywhere_in_a_text(spark):
    rng = random.Random(8)

    def text(good):
        lines = [" ".join(rng.choices(WORDS, k=8)) for _ in range(160)]
        return "\n".join(lines if good else lines[:70] + [x.upper() + " ###!!" for x in lines[70:]])

    docs = spark.createDataFrame([(i, text(i % 2), i % 2, "x") for i in range(180)], SCHEMA)
    field = quality_rules.learn_field(docs, docs.select("doc_id", "quality").filter("doc_id % 3 = 0"))
    rows = quality_rules.judge_documents(docs.filter("doc_id % 3 > 0"), field).collect()
    assert not any(r.base_failed for r in rows)
    assert sum(r.kept == bool(r.doc_id % 2) for r in rows) >= 0.98 * len(rows)
