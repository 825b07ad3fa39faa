"""Byte-level pair encoding and decoding with vectorised pre-tokenisation.

A pattern of letters, numbers, other signs and white space cuts a text before its
bytes are merged.  No pattern is matched here: every character is looked up in an
array of classes, and the cuts follow from a scan over small transition functions,
which can be composed in any grouping and so run over many stretches side by side.
The slices between cuts are merged once per distinct slice and numbered; a text is
a row of such numbers.

Each token keeps the byte offset where it ends.  Decoding writes the bytes of all
tokens to their offsets at once, and gives bytes: a token may end inside a character.

Null and empty texts have no tokens.  Special tokens written out in a text are
ordinary text.  Rows that repeat an id are encoded each on their own, and other
columns may have any name.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding

from cumulus.llm.common import read_table
from cumulus.llm.token_counts import BLANK, END, LETTER, NUMBER, OTHER, piece_starts, symbols_of

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
GROUP_CHARS = 1 << 20         # characters cut side by side
MAX_TABLE_CHARS = 1 << 24     # of distinct slices, about 200 MB with Python's own overhead


def _encoding(pattern: str, ranks: dict[bytes, int]) -> Encoding:
    return Encoding("slices", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point, as the encoding library's own patterns see it."""
    every = np.arange(0x110000, dtype="<u4")
    every[0xD800:0xE000] = 0x21          # surrogates are no characters
    text = every.tobytes().decode("utf-32-le")
    table = np.full(len(every), OTHER, dtype=np.uint8)
    single = {bytes([b]): b for b in range(256)}
    for pattern, symbol in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", BLANK)):
        matched = bytes(_encoding(pattern, single).encode_ordinary(text)).decode()
        table[np.frombuffer(matched.encode("utf-32-le"), dtype="<u4")] = symbol
    return table


def text_groups(texts: Iterable[str | None], chars: int = GROUP_CHARS) -> Iterator[list[str]]:
    """Consecutive whole texts, about ``chars`` characters at a time."""
    group, held = [], 0
    for text in texts:
        group.append(text or "")
        held += len(group[-1])
        if held > chars:
            yield group
            group, held = [], 0
    if group:
        yield group


class TokenBytes:
    """The bytes of every token of a vocabulary, laid end to end by id."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array(list(map(len, tokens)), dtype=np.int64)
        self.place = np.r_[0, np.cumsum(self.sizes)]
        self.data = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """The byte offset at which each token of a row ends."""
        return np.cumsum(self.sizes[ids])

    def join(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        """Every token's bytes written to its offset."""
        if not len(ids):
            return b""
        sizes = self.sizes[ids]
        at = np.arange(ends[-1]) + np.repeat(self.place[ids] - (ends - sizes), sizes)
        return self.data[at].tobytes()


class _Numbers(dict):
    """Numbers slices in order of first sight and lists the new ones."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, piece: str) -> int:
        self[piece] = number = len(self)
        self.new.append(piece)
        return number


class PairTable:
    """Token ids of distinct slices, laid end to end, and the bytes of every token."""

    def __init__(self, ranks_file: bytes, classes: np.ndarray | None = None):
        pairs = map(bytes.split, ranks_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.merger = _encoding(r"(?s:.+)", ranks)
        self.classes = character_classes() if classes is None else classes
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.bytes = TokenBytes(tokens)
        self.forget()

    def forget(self) -> None:
        self.numbers, self.chars = _Numbers(), 0
        self.ids = np.zeros(0, dtype=np.int32)
        self.begin = np.zeros(1, dtype=np.int64)

    def _merge(self, pieces: list[str]) -> None:
        found = list(map(self.merger.encode_ordinary, pieces))
        self.begin = np.r_[self.begin, self.begin[-1] + np.cumsum(list(map(len, found)))]
        self.ids = np.r_[self.ids, np.array([i for ids in found for i in ids], dtype=np.int32)]
        self.chars += sum(map(len, pieces))

    def encode(self, texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Of each text the ids, and the byte offset where each of them ends."""
        for group in text_groups(texts):
            yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if self.chars > MAX_TABLE_CHARS:
            self.forget()
        joined = "\n".join([*texts, ""])
        codes = np.frombuffer(joined.encode("utf-32-le"), dtype="<u4")
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        symbols = symbols_of(codes, ends, self.classes)
        starts = np.flatnonzero(piece_starts(symbols))
        real = symbols[starts] != END
        stops = np.r_[starts[1:], len(codes)][real]
        starts = starts[real]
        slices = [joined[a:b] for a, b in zip(starts.tolist(), stops.tolist())]
        numbers = np.fromiter(map(self.numbers.__getitem__, slices), np.int64, len(slices))
        if self.numbers.new:
            self._merge(self.numbers.new)
            self.numbers.new = []
        length = self.begin[numbers + 1] - self.begin[numbers]
        before = np.r_[0, np.cumsum(length)]
        ids = self.ids[np.arange(before[-1]) + np.repeat(self.begin[numbers] - before[:-1], length)]
        cuts = before[np.searchsorted(starts, ends)]
        for part in np.split(ids, cuts[:-1]):
            yield part, self.bytes.ends(part)


@lru_cache(maxsize=1)
def pair_table(ranks_file: bytes) -> PairTable:
    return PairTable(ranks_file)


def read_ranks(path: str) -> bytes:
    """The rank file as bytes, which travel to the workers with the task."""
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, ranks: bytes, text_col: str = "text",
                     name: str = "tokens") -> DataFrame:
    """``docs`` with a column ``name`` of ``ids`` and the byte offsets of their ``ends``."""

    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = pair_table(ranks)
        for texts in batches:
            yield pd.DataFrame(list(table.encode(texts)), columns=["ids", "ends"])

    udf = F.pandas_udf(encoded, "ids array<int>, ends array<long>")
    return docs.withColumn(name, udf(F.col(text_col)))


def decode_documents(docs: DataFrame, ranks: bytes, tokens_col: str = "tokens",
                     name: str = "decoded") -> DataFrame:
    """``docs`` with the bytes of each row of tokens in column ``name``."""

    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        table = pair_table(ranks)
        for rows in batches:
            yield pd.Series([None if ids is None else table.bytes.join(ids, ends)
                             for ids, ends in zip(rows["ids"], rows["ends"])], dtype=object)

    return docs.withColumn(name, F.pandas_udf(decoded, "binary")(F.col(tokens_col)))


def round_trip_digests(docs: DataFrame, ranks: bytes, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Per document the count and digest of its ids and the digest of their bytes.

    Ids are hashed as little-endian unsigned 32-bit numbers.  Encoding, decoding
    and hashing happen in one pass, so neither ids nor texts leave the worker.
    """

    def digested(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = pair_table(ranks)
        for texts in batches:
            yield pd.DataFrame(
                [(len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                  hashlib.sha256(table.bytes.join(ids, ends)).hexdigest())
                 for ids, ends in table.encode(texts)],
                columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    udf = F.pandas_udf(digested, "n_tokens long, ids_sha256 string, decoded_sha256 string")
    return docs.select(F.col(id_col), udf(F.col(text_col)).alias("made")).select(id_col, "made.*")


def pair_round_trips(spark: SparkSession, data_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded to byte pairs and decoded again, as digests."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return round_trip_digests(read_table(spark, data_dir, "documents"), ranks)
