"""The source mix against its promises on small invented rows."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cumulus.llm import mixing

SCHEMA = "doc_id long, text string, source string, size long, start string, target string"


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, s, 0, "x", "y") for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    made = [(i, "w " * rng.choice([1, 3, 40, 900]), "a" if i % 3 else rng.choice(["b", "c", "B", None]))
            for i in range(900)]
    return made + [(2_000, "w\t" * 50_000, "c"), (2_001, None, "a"), (2_002, "", "a"), (2_003, " ", "empty")]


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Hand out all words by weight, again and again, until no source overflows."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target, left, open_ = {}, share * sum(sizes.values()), set(names)
    while open_:
        per = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if per * weight[s] > most * sizes[s]}
        if not full:
            target |= {s: per * weight[s] for s in open_}
            break
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_words_taken_meet_the_targets(spark, rows):
    got = mixing.words_taken(docs_of(spark, rows)).collect()
    source = {i: s for i, _, s in rows}
    words = {i: len((t or "").split()) for i, t, _ in rows}
    sizes = defaultdict(int)
    for i, s in source.items():
        sizes[s] += words[i]
    target, taken = plain_targets(sizes), defaultdict(int)
    assert len(got) == len(rows)
    for r in got:
        assert r["size"] == words[r.doc_id] and r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(target[source[r.doc_id]])
        assert 0 <= r.taken <= 2 * r["size"]
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    again = mixing.words_taken(docs_of(spark, rows[::-1]))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got))


@pytest.mark.parametrize("seed", range(4))
def test_targets_share_all_words_among_many_sources(spark, seed):
    rng = random.Random(seed)
    sizes = {f"s{k:02}": rng.randrange(50, 5_000) for k in range(20)} | {None: 70}
    rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    assert got == pytest.approx(plain_targets(sizes))
    assert sum(got.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert sum(got[s] < 2 * sizes[s] for s in sizes) > 1


def test_schedule_keeps_weights_in_every_stretch(spark):
    sources = spark.createDataFrame([(1, 5_000.0), (2, 2_500.0), (3, 100.0), (4, 0.0)],
                                    "source_no int, target double")
    slots = sorted(map(tuple, mixing.schedule(sources, 10).collect()))
    assert len({s for s, *_ in slots}) == len(slots) == 760
    for no, blocks in ((1, 500), (2, 250), (3, 10)):
        assert [b for _, n, b in slots if n == no] == list(range(blocks))
        for low in range(0, 1_024, 128):
            here = sum(1 for s, n, _ in slots if n == no and low <= s < low + 128)
            assert abs(here - blocks / 8) <= 1


def test_blocks_are_full_and_whole(spark, rows):
    placed = mixing.place_documents(docs_of(spark, rows))
    per_slot = mixing.mix(placed, 500).groupBy("source_no", "slot").agg(
        F.sum(F.col("to_word") - F.col("from_word")).alias("n")).collect()
    short = defaultdict(int)
    for r in per_slot:
        assert r.n <= 500
        short[r.source_no] += r.n < 500
    assert max(short.values()) <= 1


def test_taken_documents_keep_their_columns(spark, rows):
    docs = docs_of(spark, rows + [(2_000, "again", "c"), (None, "no id", "b")])
    got = mixing.take_documents(docs)
    assert got.columns == docs.columns
    kept = {(r.doc_id, r.text, r.source) for r in got.collect()}
    assert kept <= {(i, t, s) for i, t, s in rows} | {(2_000, "again", "c"), (None, "no id", "b")}


def test_without_rows_or_words(spark):
    assert mixing.words_taken(docs_of(spark, [])).collect() == []
    assert [r.taken for r in mixing.words_taken(docs_of(spark, [(1, None, None)])).collect()] == [0]
    assert mixing.take_documents(docs_of(spark, [])).collect() == []
