"""Alignment of two tokenizers' tokens over the same text.

A byte-level tokenizer reads a space and the text; a piece tokenizer reads the text
and adds that space itself.  Both give tokens that spell the same bytes, so the
offsets where a token of each ends cut the text into groups.  Most groups hold one
token of each: along such a stretch the two rows of offsets are equal at a constant
shift of their indexes.  Probes of doubling length compare whole stretches at the
current shift and jump over them; where they differ, single steps find the next
common end and give the new shift.

The tokens that close a group are linked.  One of two linked tokens is always an
ending of the other, so the vocabularies bound the number of different links: below
a million for vocabularies of 50,000.  A table of that size goes to every worker.

Null and empty texts, and texts that a tokenizer does not spell back exactly, have
no tokens and no groups.  Repeated rows are aligned and counted each on their own,
and other columns may have any name.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cumulus.llm.byte_pairs import PairTable, TokenBytes, read_ranks, text_groups
from cumulus.llm.common import read_table, stored
from cumulus.llm.pieces import MARK, MODEL_FILE, WordTable, read_model
from cumulus.llm.token_counts import character_symbols

RANKS_FILE = "byte_bpe_50k.tiktoken"
GROUP_CHARS = 1 << 19
ALIGNED = ("n_a long, n_b long, n_groups long, groups string, "
           "link_a array<int>, link_b array<int>, link_n array<int>")


def link_key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One number for each pair of ids."""
    return a.astype(np.int64) << 32 | b


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the tokens in either row that end where a token of the other does.

    Both rows of offsets rise and close at the same offset.
    """
    ends_a, ends_b = ends_a.astype(np.int64), ends_b.astype(np.int64)
    raw_a, raw_b, one_a, one_b = ends_a.tobytes(), ends_b.tobytes(), ends_a.data, ends_b.data
    runs, a, b, n = [], 0, 0, len(ends_a)

    def equal(skip: int, size: int) -> bool:
        return (raw_a[8 * (a + skip):8 * (a + skip + size)]
                == raw_b[8 * (b + skip):8 * (b + skip + size)])

    while a < n:
        run, size = 0, 1
        while a + run + size <= n and equal(run, size):
            run, size = run + size, size * 2
        while size > 1:
            size //= 2
            if a + run + size <= n and equal(run, size):
                run += size
        if not run:
            while (left := one_a[a]) != (right := one_b[b]):
                if left < right:
                    a += 1
                else:
                    b += 1
            run = 1
        runs.append((a, b, run))
        a, b = a + run, b + run
    first_a, first_b, size = np.array(runs, dtype=np.int64).reshape(-1, 3).T
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    return np.repeat(first_a, size) + within, np.repeat(first_b, size) + within


class Aligner:
    """Both tokenizers, and the names by which groups are written out."""

    def __init__(self, ranks: bytes, model: bytes):
        self.pairs, self.words = PairTable(ranks, character_symbols()), WordTable(model)
        pieces = self.words.pieces
        self.piece_bytes = TokenBytes([
            bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace(MARK, " ").encode()
            for i in range(len(pieces)) for piece in [pieces.id_to_piece(i)]])
        self.offset = 2 * len(self.pairs.bytes.sizes)
        self.names = [f"{i}{mark}" for size, marks in (
            (self.offset // 2, ",|"), (len(pieces), ",;")) for i in range(size) for mark in marks]

    def align(self, texts: list[str]) -> Iterator[tuple]:
        """Of each text the fields of ``ALIGNED``."""
        pairs = self.pairs.encode(" " + t for t in texts)
        for text, (a, ends_a), b in zip(texts, pairs, self.words.encode(texts)):
            b, data = b[1:-1], b" " + text.encode()
            ends_b = self.piece_bytes.ends(b)
            if not text or self.pairs.bytes.join(a, ends_a) != data or \
                    self.piece_bytes.join(b, ends_b) != data:
                yield 0, 0, 0, "", [], [], []
                continue
            last_a, last_b = common_ends(ends_a, ends_b)
            links, times = np.unique(link_key(a[last_a], b[last_b]), return_counts=True)
            yield (len(a), len(b), len(last_a), self._written(a, b, last_a, last_b),
                   links >> 32, links & 0xFFFFFFFF, times)

    def _written(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """Groups as text: ``a1,a2|b1;a3|b2,b3``."""
        names = np.empty(len(a) + len(b), dtype=np.int64)
        own_a, own_b = 2 * a.astype(np.int64), 2 * b.astype(np.int64) + self.offset
        own_a[last_a] += 1
        own_b[last_b] += 1
        # Before a token of one row stand its own row's earlier tokens and the
        # other row's tokens of earlier groups, for the second row also of its own.
        names[np.arange(len(a)) + np.repeat(np.r_[0, last_b[:-1] + 1], np.diff(last_a, prepend=-1))] = own_a
        names[np.arange(len(b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))] = own_b
        return "".join(map(self.names.__getitem__, names.tolist()))[:-1]


@lru_cache(maxsize=1)
def aligner(ranks: bytes, model: bytes) -> Aligner:
    return Aligner(ranks, model)


def align_documents(docs: DataFrame, ranks: bytes, model: bytes, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: the id, token counts, groups, and its different links.

    ``groups`` writes both tokenizers' ids group by group.  The ``link_`` columns
    list each linked pair of ids once with the number of times it occurs.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = StructType([rows.schema["id"], *StructType.fromDDL(ALIGNED)])

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = aligner(ranks, model)
        for batch in batches:
            at = 0
            for texts in text_groups(batch["text"], GROUP_CHARS):
                made = pd.DataFrame(both.align(texts), columns=schema.names[1:])
                made.insert(0, "id", batch["id"].iloc[at:at + len(texts)].array)
                yield made
                at += len(texts)

    return rows.mapInPandas(aligned, schema).withColumnRenamed("id", id_col)


def count_links(aligned: DataFrame) -> DataFrame:
    """``a, b, count``: how often the whole corpus links two ids."""
    links = F.explode(F.arrays_zip("link_a", "link_b", "link_n")).alias("link")
    return aligned.select(links).groupBy(
        F.col("link.link_a").alias("a"), F.col("link.link_b").alias("b")).agg(
        F.sum("link.link_n").alias("count"))


def weigh_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum``.

    ``n_best`` counts the links that are the most frequent one of their second id,
    ties included; ``count_sum`` adds up the corpus-wide counts of all links.
    """
    table = counts.toPandas()      # bounded by the vocabularies
    table["best"] = table["count"] == table.groupby("b")["count"].transform("max")
    table["link"] = link_key(table["a"].to_numpy(), table["b"].to_numpy())
    table = table.sort_values("link")
    links, count, best = (table[c].to_numpy() for c in ("link", "count", "best"))

    def weighed(first: pd.Series, second: pd.Series, times: pd.Series) -> pd.DataFrame:
        rows = []
        for a, b, n in zip(first, second, times):
            at = np.searchsorted(links, link_key(a, b))
            rows.append((int(n @ best[at]), int(n @ count[at])))
        return pd.DataFrame(rows, columns=["n_best", "count_sum"])

    udf = F.pandas_udf(weighed, "n_best long, count_sum long")
    return aligned.withColumn("weighed", udf("link_a", "link_b", "link_n")).select(
        "*", "weighed.*").drop("weighed")


def aligned_documents(spark: SparkSession, data_dir: str,
                      tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's groups, as counts and a digest, and how common its links are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_documents(read_table(spark, data_dir, "documents"),
                              read_ranks(os.path.join(folder, RANKS_FILE)),
                              read_model(os.path.join(folder, MODEL_FILE)))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    kept = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return weigh_links(kept, count_links(kept)).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best",
        "count_sum", "groups_sha256")
