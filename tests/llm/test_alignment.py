"""Token alignment against the tokenizers' libraries and sets of offsets."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cumulus.llm import alignment
from cumulus.llm.pieces import MODEL_FILE
from cumulus.llm.token_counts import byte_names
from tests.llm.test_tokenizers import FOLDER, ODD, PARTS


@pytest.fixture(scope="module")
def files():
    return (alignment.read_ranks(os.path.join(FOLDER, alignment.RANKS_FILE)),
            alignment.read_model(os.path.join(FOLDER, MODEL_FILE)))


def plain_groups(texts):
    """Groups of ids cut at common ends, from both libraries."""
    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(FOLDER, MODEL_FILE))
    byte_of = {name: byte for byte, name in enumerate(byte_names())}
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        spelled_a = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        spelled_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                     for i, p in zip(b, map(second.id_to_piece, b))]
        data = (" " + (text or "")).encode()
        if not text or b"".join(spelled_a) != data or b"".join(spelled_b) != data:
            yield []
            continue
        ends_a = np.cumsum([len(s) for s in spelled_a]).tolist()
        ends_b = np.cumsum([len(s) for s in spelled_b]).tolist()
        groups, low = [], 0
        for high in sorted(set(ends_a) & set(ends_b)):
            groups.append(([i for i, e in zip(a, ends_a) if low < e <= high],
                           [i for i, e in zip(b, ends_b) if low < e <= high]))
            low = high
        yield groups


def written(groups):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


def test_groups_and_links_equal_a_plain_alignment(spark, files):
    rng = random.Random(4)
    texts = [t for t in ODD if len(t) < 2_000] + [None] + [
        "".join(rng.choices(PARTS, k=rng.randrange(1, 60))) for _ in range(800)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, groups string").repartition(3)
    aligned = alignment.align_documents(docs, *files).persist()
    rows = sorted(alignment.weigh_links(aligned, alignment.count_links(aligned)).collect(),
                  key=lambda r: r.doc_id)
    want = list(plain_groups(texts))
    assert [r.groups for r in rows] == list(map(written, want))
    assert [r.n_a for r in rows] == [sum(len(a) for a, _ in g) for g in want]
    assert [r.n_b for r in rows] == [sum(len(b) for _, b in g) for g in want]
    counts = Counter((a[-1], b[-1]) for g in want for a, b in g)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for row, groups in zip(rows, want):
        links = [(a[-1], b[-1]) for a, b in groups]
        assert row.n_groups == len(links) and row.count_sum == sum(counts[x] for x in links)
        assert row.n_best == sum(counts[x] == best[x[1]] for x in links)


def test_common_ends_of_any_rows():
    rng = random.Random(8)
    for _ in range(500):
        size = rng.randrange(1, 80)
        a, b = (np.array(sorted({*rng.sample(range(1, size + 1), rng.randrange(size)), size}))
                for _ in "ab")
        at_a, at_b = alignment.common_ends(a, b)
        assert a[at_a].tolist() == b[at_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_tables_without_rows_or_tokens(spark, files):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "▁")], "doc_id long, text string")
    for table, n in ((docs, 3), (docs.limit(0), 0)):
        aligned = alignment.align_documents(table, *files)
        rows = alignment.weigh_links(aligned, alignment.count_links(aligned)).collect()
        assert [(r.n_a, r.groups, r.n_best, r.count_sum) for r in rows] == [(0, "", 0, 0)] * n
