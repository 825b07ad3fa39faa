"""SentencePiece encoding and decoding by a table of distinct marked words.

The tokenizer writes a space as a marker and never puts a marker behind another
character inside one piece.  So a text falls into marked words (markers, then
everything up to the next marker) whose segmentation does not depend on their
neighbours.  Each distinct marked word is segmented once and numbered; a text is
a row of such numbers, and its ids are looked up by position.  Texts in natural
language repeat most words, so the tokenizer itself sees little of the data.

The table belongs to a worker and starts anew when it grows past a bound.  Ids
carry the begin and end marks.  Null and empty texts are just these two.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cumulus.llm.common import read_table

MARK = "▁"
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")
MAX_TABLE_CHARS = 1 << 24     # about 150 MB with ids and Python's own overhead
GROUP_CHARS = 1 << 22         # characters segmented at a time
MODEL_FILE = "piece_bpe_32k.model"


class _Numbers(dict):
    """Numbers marked words in order of first sight and lists the new ones."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class WordTable:
    """Ids of distinct marked words, laid end to end."""

    def __init__(self, model: bytes):
        self.pieces = SentencePieceProcessor(model_proto=model)
        inner = re.compile(f"[^{MARK}]{MARK}")
        if any(inner.search(self.pieces.id_to_piece(i)) for i in range(len(self.pieces))):
            raise ValueError("pieces of this model cross white-space markers")
        self.forget()

    def forget(self) -> None:
        self.numbers, self.chars = _Numbers(), 0
        self.ids = np.zeros(0, dtype=np.int32)
        self.begin = np.zeros(1, dtype=np.int64)

    def _segment(self, words: list[str]) -> None:
        # The tokenizer adds one marker itself; of a lone marker nothing is left.
        lone = [self.pieces.piece_to_id(MARK)]
        found = [ids or lone for ids in self.pieces.encode([w[1:] for w in words], num_threads=1)]
        self.begin = np.r_[self.begin, self.begin[-1] + np.cumsum([len(ids) for ids in found])]
        self.ids = np.r_[self.ids, np.fromiter(chain.from_iterable(found), dtype=np.int32)]
        self.chars += sum(map(len, words))

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, with begin and end."""
        texts = iter(texts)
        while group := _take_chars(texts, GROUP_CHARS):
            yield from self._encode_group(group)

    def _encode_group(self, texts: list[str]) -> list[np.ndarray]:
        if self.chars > MAX_TABLE_CHARS:
            self.forget()
        numbers, counts = [], []
        for text in texts:
            words = MARKED_WORD.findall(MARK + text.replace(" ", MARK)) if text else []
            numbers += map(self.numbers.__getitem__, words)
            counts.append(len(words))
        if self.numbers.new:
            self._segment(self.numbers.new)
            self.numbers.new = []
        words = np.array(numbers, dtype=np.int64)
        length = self.begin[words + 1] - self.begin[words]
        ends = np.r_[0, np.cumsum(length)]
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.begin[words] - ends[:-1], length)]
        cuts = ends[np.cumsum(counts)]
        marks = [np.array([i], dtype=np.int32) for i in (self.pieces.bos_id(), self.pieces.eos_id())]
        return [np.concatenate([marks[0], part, marks[1]]) for part in np.split(ids, cuts[:-1])]

    def decode(self, ids: np.ndarray) -> str:
        return self.pieces.decode(ids.tolist())


def _take_chars(texts: Iterator[str | None], chars: int) -> list[str]:
    """The next texts, up to about ``chars`` characters; empty at the end."""
    group, held = [], 0
    for text in texts:
        group.append(text or "")
        held += len(group[-1])
        if held > chars:
            break
    return group


@lru_cache(maxsize=1)
def word_table(model: bytes) -> WordTable:
    return WordTable(model)


def read_model(path: str) -> bytes:
    """The model file as bytes, which travel to the workers with the task."""
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, model: bytes, text_col: str = "text",
                     name: str = "ids") -> DataFrame:
    """``docs`` with the ids of each whole text in column ``name``."""

    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = word_table(model)
        for texts in batches:
            yield pd.Series(list(table.encode(texts)), dtype=object)

    udf = F.pandas_udf(encoded, "array<int>")
    return docs.withColumn(name, udf(F.col(text_col)))


def decode_documents(docs: DataFrame, model: bytes, ids_col: str = "ids",
                     name: str = "decoded") -> DataFrame:
    """``docs`` with the text of each row of ids in column ``name``; null stays null."""

    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = word_table(model)
        for rows in batches:
            yield pd.Series([None if ids is None else table.decode(ids) for ids in rows],
                            dtype=object)

    udf = F.pandas_udf(decoded, "string")
    return docs.withColumn(name, udf(F.col(ids_col)))


def round_trip_digests(docs: DataFrame, model: bytes, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Per document the count and digest of its ids and the digest of their text.

    Ids are hashed as little-endian unsigned 32-bit numbers.  Encoding, decoding
    and hashing happen in one pass, so neither ids nor texts leave the worker.
    """

    def digested(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        table = word_table(model)
        for texts in batches:
            rows = []
            for ids in table.encode(texts):
                rows.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                             hashlib.sha256(table.decode(ids).encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    udf = F.pandas_udf(digested, "n_tokens long, ids_sha256 string, decoded_sha256 string")
    return docs.select(F.col(id_col), udf(F.col(text_col)).alias("made")).select(id_col, "made.*")


def piece_round_trips(spark: SparkSession, data_dir: str,
                      tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded to pieces and decoded again, as digests."""
    model = read_model(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return round_trip_digests(read_table(spark, data_dir, "documents"), model)
