"""Exact and near duplicates against brute-force versions on small rows."""

import hashlib
import re

import numpy as np
import pytest
import xxhash

from cumulus.llm import exact_dedup, simhash
from cumulus.llm.components import components

SCHEMA = "doc_id long, text string, digest string, row string, block int"

# Invented rows: repeats, white-space variants, ties, nulls and empty texts.
ROWS = [
    (5, "a b c", "x", "r", 1), (3, "ab c", "y", "r", 1), (9, "a  b  c", "z", None, None),
    (7, "a  b  c", None, "s", 2), (1, None, "n", "t", 3), (2, "", "e", "t", 3),
    (4, " \t\n", "w", "t", 3), (6, "only one", "u", "v", 4), (6, "only one", "u", "v", 4),
    (None, "ghost", "g", "v", 4), (8, "ghost", "g", "v", 4), (10, "a b c", "q", "v", 5),
    (11, "word " * 30_000, "long", "v", 6),
]


def squeezed(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def stays(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(squeezed(text), []).append((len(text or ""), doc_id))
    best = {}
    for key, members in groups.items():
        longest = max(n for n, _ in members)
        ids = [i for n, i in members if n == longest and i is not None]
        best[key] = (min(ids) if ids else None, len(members))
    return best


def test_marks_the_longest_then_first_copy(spark):
    got = exact_dedup.mark_copies(spark.createDataFrame(ROWS, SCHEMA)).collect()
    best = stays(ROWS)
    expected = [(i, *best[squeezed(t)], i == best[squeezed(t)][0],
                 hashlib.sha256(squeezed(t).encode()).hexdigest()) for i, t, *_ in ROWS]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))


def test_dropping_copies_keeps_one_whole_row_per_text(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    got = exact_dedup.drop_copies(docs)
    assert got.columns == docs.columns
    rows = got.collect()
    best = stays(ROWS)
    assert sorted(squeezed(r.text) for r in rows) == sorted(best)
    assert all(r.doc_id == best[squeezed(r.text)][0] for r in rows)
    assert {tuple(r) for r in rows} <= set(ROWS)


def test_a_full_filter_only_costs_shuffles(spark):
    rows = [(i, f"text {i % 70_000}", "", "", 0) for i in range(100_000)]
    digests = spark.createDataFrame(rows, SCHEMA).select(
        exact_dedup.digest_of("text").alias("digest"))
    for blocks in (1, exact_dedup.filter_blocks(100_000)):
        cells = exact_dedup.repeated_cells(digests, blocks)
        maybe, alone = exact_dedup.split_repeated(digests, cells, blocks)
        assert maybe.count() + alone.count() == 100_000
        assert alone.distinct().count() == alone.count() <= 40_000
        assert alone.join(maybe, "digest").count() == 0
    assert alone.count() > 38_000


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64)
               if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", "  ", "one", "One two", "a b c d", "A B c d e f",
                                  "É é x y z w", "so it goes " * 500])
def test_fingerprint_of_odd_texts(text):
    assert simhash.fingerprint(None if text is None else text.encode()) == plain_fingerprint(text)


def test_pairs_within_four_bits_share_a_key_of_every_chain_length():
    rng = np.random.default_rng(3)
    for length in (2, 3, 4):
        masks = simhash.chain_masks(length)
        for _ in range(3_000):
            bits = rng.choice(64, size=rng.integers(0, 5), replace=False)
            x = sum(1 << int(b) for b in bits)
            assert any(x & m == 0 for m in masks)
            assert simhash.within_chain(np.array([x], dtype=np.uint64))[0]
    far = np.array([31, 1 << 63 | 0b1111], dtype=np.uint64)
    assert not simhash.within_chain(far).any()


def closure(pairs, nodes):
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(name[a], name[b])
            if (name[a], name[b]) != (low, low):
                name[a] = name[b] = low
                changed = True
    return name


@pytest.mark.parametrize("block", [4, simhash.BLOCK])
def test_links_join_what_all_pairs_would(spark, block):
    rng = np.random.default_rng(7)
    fps = {0}
    for centre in rng.integers(0, 1 << 62, size=12).tolist():
        for _ in range(25):
            flips = rng.choice(64, size=rng.integers(0, 5), replace=False)
            fps.add(centre ^ sum(1 << int(b) for b in flips))
    fps = sorted(fps)
    signed = [f - (1 << 64) if f >> 63 else f for f in fps]
    frame = spark.createDataFrame([(s, s) for s in signed], "rep long, fp long")
    links = [tuple(r) for r in simhash.near_links(frame, len(fps), block).collect()]
    brute = [(a, b) for i, a in enumerate(signed) for b in signed[:i]
             if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    assert closure(links, signed) == closure(brute, signed)
    named = {r.node: r.component for r in components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert {s: named.get(s, s) for s in signed} == closure(brute, signed)


def test_near_copies_name_the_smallest_id(spark):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(4, base, "", "", 0), (2, base + " tail", "", "", 0), (3, "quite another text here", "", "", 0),
            (9, None, "", "", 0), (8, "", "", "", 0), (None, base.upper(), "", "", 0), (4, base, "", "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_copies(docs).collect()}
    bits = {t: plain_fingerprint(t) for _, t, *_ in rows}
    assert (bits[base] ^ bits[base + " tail"]).bit_count() <= 4
    groups = {4: 2, 2: 2, None: 2, 3: 3, 9: 8, 8: 8}
    assert got == {(i, f"{bits[t]:016x}", groups[i]) for i, t, *_ in rows}
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 2, 3, 8]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.mark_copies(docs).collect() == []
    assert exact_dedup.drop_copies(docs).collect() == []
    assert simhash.near_copies(docs).collect() == []
    assert simhash.drop_near_copies(docs).collect() == []
