"""Token counts and pieces against the tokenizers' own libraries."""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from cumulus.llm import byte_pairs, pieces, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
# Invented texts that hit endings, white-space runs, special tokens and many scripts.
ODD = ["", " ", "  ", "a ", " a", "don't we'll'll ''s  's x", "  a \n b  ", " \n", "\r\n\r\n x",
       "<|endoftext|> a<|endoftext|>", "'tis 'Re 12ab", "a'", "x 're'", " '", "▁x ▁▁",
       "\x1c\x1d a \x85 b\xa0c", "\x00", "🙂🙂 héllo wörld 中文 字", "<s> </s> <unk> <0x0A>",
       "࢏\U00010d4a ͸", "a" * 5_000, " " * 700 + "x" + "\n" * 300, "'s" * 400]
PARTS = ["a", "b", "th", "e", " ", "  ", "\n", "'", "'s", "'re", "1", "23", "!", "?!", "é", "中",
         "🙂", "\t", "ing", "The", "ß", "_", "▁", "<|endoftext|>", "\xa0"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return ODD + ["".join(rng.choices(PARTS, k=rng.randrange(1, 60))) for _ in range(3_000)]


def test_token_counts_equal_the_library(texts):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        counted = token_counts.count_tokens(texts, file.read())
    library = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert counted.tolist() == [len(e.ids) for e in library]


def test_scan_gives_the_same_cuts_for_any_chunk(texts):
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), dtype="<u4")
    symbols = token_counts.symbols_of(codes, np.cumsum([len(t) + 1 for t in texts]) - 1)
    cuts = [token_counts.piece_starts(symbols, chunk) for chunk in (1, 7, 256, len(symbols))]
    assert all((c == cuts[0]).all() for c in cuts)


def test_forgetting_states_changes_nothing(texts, monkeypatch):
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    expected = token_counts.count_tokens(texts, tokenizer)
    monkeypatch.setattr(token_counts, "MAX_STATES", 50)
    monkeypatch.setattr(token_counts, "BLOCK_CHARS", 2_000)
    assert (token_counts.count_tokens(texts, tokenizer) == expected).all()


def test_pieces_equal_the_library(texts, monkeypatch):
    path = os.path.join(FOLDER, pieces.MODEL_FILE)
    library = SentencePieceProcessor(model_file=path)
    table = pieces.WordTable(pieces.read_model(path))
    for limit in (pieces.MAX_TABLE_CHARS, 500):
        monkeypatch.setattr(pieces, "MAX_TABLE_CHARS", limit)
        monkeypatch.setattr(pieces, "GROUP_CHARS", limit)
        encoded = [ids.tolist() for ids in table.encode(texts)]
        assert encoded == library.encode(texts, add_bos=True, add_eos=True)
        assert [table.decode(np.array(ids)) for ids in encoded] == library.decode(encoded)


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(FOLDER, byte_pairs.RANKS_FILE))


def test_byte_pairs_equal_the_library(texts, ranks, monkeypatch):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    vocabulary = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = Encoding("own", pat_str=pattern, mergeable_ranks=vocabulary, special_tokens={})
    every = "".join(chr(c) + "a" for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    texts = [*texts, every, None]
    table = byte_pairs.PairTable(ranks)
    for limit in (byte_pairs.MAX_TABLE_CHARS, 500):
        monkeypatch.setattr(byte_pairs, "MAX_TABLE_CHARS", limit)
        encoded = list(table.encode(texts))
        assert [ids.tolist() for ids, _ in encoded] == [library.encode_ordinary(t or "") for t in texts]
        assert [table.bytes.join(*row) for row in encoded] == [(t or "").encode() for t in texts]


def test_tables_of_byte_pairs(spark, ranks):
    rows = [(1, "Some wörds", 3), (2, None, 3), (2, "", None), (None, "Some wörds", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, made int")
    back = byte_pairs.decode_documents(byte_pairs.encode_documents(docs, ranks), ranks).collect()
    assert [bytes(r.decoded).decode() for r in back] == ["Some wörds", "", "", "Some wörds"]
    assert [r.tokens.ends[-1:] for r in back] == [[11], [], [], [11]]
    digests = byte_pairs.round_trip_digests(docs, ranks).collect()
    assert [r.n_tokens for r in digests] == [len(r.tokens.ids) for r in back]
    assert digests[1].decoded_sha256 == hashlib.sha256(b"").hexdigest()
    assert byte_pairs.round_trip_digests(docs.limit(0), ranks).count() == 0


def test_tables_of_texts(spark):
    rows = [(1, "Some words", 3), (2, None, 3), (2, "", None), (None, "Some words", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, made int")
    model = pieces.read_model(os.path.join(FOLDER, pieces.MODEL_FILE))
    back = pieces.decode_documents(pieces.encode_documents(docs, model), model)
    assert [r.decoded for r in back.collect()] == ["Some words", "", "", "Some words"]
    digests = pieces.round_trip_digests(docs, model).collect()
    assert [r.n_tokens for r in digests] == [len(r.ids) for r in back.collect()]
    assert digests[1].decoded_sha256 == hashlib.sha256(b"").hexdigest()
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    assert [r.n for r in token_counts.with_token_counts(docs, path, name="n").collect()] == [2, 0, 0, 2]
    none = docs.limit(0)
    assert pieces.round_trip_digests(none, model).count() == 0
    assert token_counts.with_token_counts(none, path).count() == 0
