"""Quality selection by importance resampling over hashed n-grams.

Two generative models give the chance of every hashed n-gram: one learned from
texts labelled good, one from the whole raw corpus.  A text's importance is the
sum of the log ratios of its n-grams.  Adding Gumbel noise and taking the k
largest sums draws k texts without replacement, in proportion to importance.

N-grams are three neighbouring bytes, and one more for a word that repeats the
word before it.  k is the number of texts whose importance reaches the value
that best parts good from bad labelled texts.

Null and empty texts have importance zero.  Without labels of both kinds nothing
is rejected.  Rows without an id share one draw of noise, as do rows that repeat
an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.common import read_table, stored, text_of

BUCKETS = 1 << 13                 # the last one counts repeated words
PIECE = 1 << 20                   # bytes hashed at a time
TRAINING_TEXTS = 12_000           # most labelled texts that are learned from
GOOD_LOST = 20                    # a good text lost weighs as much as so many bad ones kept
BINS, FEW = 1_000, 1_000          # histogram of keys, and keys that may reach the driver
SEED = 11


def ngram_counts(text: bytes | None) -> np.ndarray:
    """How often each hashed n-gram occurs in a text."""
    text = text or b""
    counts = np.zeros(BUCKETS)
    for low in range(0, len(text) - 2, PIECE):
        codes = np.frombuffer(text[low:low + PIECE + 2], dtype=np.uint8).astype(np.uint32)
        grams = codes[:-2] | codes[1:-1] << 8 | codes[2:] << 16
        hashed = (grams * np.uint32(2_654_435_761)) >> np.uint32(19)
        counts += np.bincount(hashed, minlength=BUCKETS)
    words = text.split()
    counts[-1] = sum(map(eq, words, words[1:]))
    return counts


def raw_counts(docs: DataFrame, text_col: str) -> np.ndarray:
    """Counts over the whole corpus; each task adds up its own texts first."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS)
        for batch in batches:
            for text in batch["text"]:
                total += ngram_counts(text)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": total})

    rows = (docs.select(F.col(text_col).cast("binary").alias("text"))
            .mapInPandas(add, "bucket int, n double").groupBy("bucket").agg(F.sum("n").alias("n"))
            .toPandas())
    total = np.zeros(BUCKETS)
    total[rows["bucket"]] = rows["n"]
    return total


def log_chances(counts: np.ndarray) -> np.ndarray:
    return np.log((counts + 1) / (counts.sum() + len(counts)))


def best_cut(importance: np.ndarray, good: np.ndarray) -> float:
    """The value that parts good from bad, in the middle of the gap it falls in."""
    order = np.argsort(importance)
    value, good = importance[order], good[order].astype(bool)
    lost = np.r_[0, np.cumsum(good)] * GOOD_LOST + np.r_[np.cumsum(~good[::-1])[::-1], 0]
    at = int(np.argmin(lost))
    if at == 0:
        return float(value[0]) - 1
    return float(value[at - 1] + value[min(at, len(value) - 1)]) / 2


def learn(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str,
          good_col: str) -> tuple[np.ndarray, float] | None:
    """Log ratios of all n-grams and the importance that good texts reach."""
    chosen = (labels.filter(F.col(good_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(good_col).cast("int").alias("good"))
              .orderBy(F.xxhash64("id"), "id").limit(TRAINING_TEXTS))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")
                        ).join(F.broadcast(chosen), "id").select("text", "good")

    def target(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS)
        for batch in batches:
            for text in batch["text"][batch["good"] == 1]:
                total += ngram_counts(text)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": total})

    wanted = (texts.mapInPandas(target, "bucket int, n double").groupBy("bucket")
              .agg(F.sum("n").alias("n")).orderBy("bucket").toPandas()["n"].to_numpy())
    if not wanted.sum():
        return None
    ratios = log_chances(wanted) - log_chances(raw_counts(docs, text_col))
    rated = texts.select("good", importance(F.col("text"), ratios).alias("value")).toPandas()
    if rated["good"].nunique() < 2:
        return None
    return ratios, best_cut(rated["value"].to_numpy(), rated["good"].to_numpy())


def importance(text: Column, ratios: np.ndarray) -> Column:
    """Sum of the log ratios of a text's n-grams."""

    def rated(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([float(ngram_counts(t) @ ratios) for t in texts], dtype=float)

    return F.pandas_udf(rated, "double")(text.cast("binary"))


def gumbel(id_col: str) -> Column:
    """Noise that depends on the id alone, so that reruns draw the same texts."""
    share = (F.shiftrightunsigned(F.xxhash64(F.lit(SEED), id_col), 11) + 0.5) / float(1 << 53)
    return -F.log(-F.log(share))


def kth_largest(keys: DataFrame, k: int) -> float:
    """The k-th largest ``key``, from histograms that narrow down to few keys."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    above = 0
    while True:
        inside = keys.filter(F.col("key").between(low, high))
        step = (high - low) / BINS
        if inside.count() <= FEW or not step or low + step == low:
            return sorted((r.key for r in inside.orderBy(F.desc("key")).limit(FEW).collect()),
                          reverse=True)[min(k - above, FEW) - 1]
        bins = inside.groupBy(F.floor((F.col("key") - low) / step).alias("bin")).agg(
            F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
        for row in bins.orderBy(F.desc("bin")).collect():
            if above + row.n >= k:
                low, high = row.low, row.high
                break
            above += row.n


def resample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             good_col: str = "quality") -> DataFrame:
    """Per row of ``docs``: the id, its ``importance``, noisy ``key``, and ``selected``."""
    learned = learn(docs, labels, id_col, text_col, good_col)
    if learned is None:
        return docs.select(id_col, F.lit(0.0).alias("importance"), gumbel(id_col).alias("key"),
                           F.lit(True).alias("selected"))
    ratios, cut = learned
    rated = stored(docs.select(F.col(id_col), importance(F.col(text_col), ratios)
                               .alias("importance")), "importance")
    keyed = rated.withColumn("key", F.col("importance") + gumbel(id_col))
    k = rated.filter(F.col("importance") >= cut).count()
    least = kth_largest(keyed.select("key"), k) if k else float("inf")
    return keyed.withColumn("selected", F.col("key") >= least)


def select_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text", good_col: str = "quality") -> DataFrame:
    """``docs`` without the texts that were not drawn, all columns kept.

    The importance is computed where the text lies, so no text is shuffled.
    """
    learned = learn(docs, labels, id_col, text_col, good_col)
    if learned is None:
        return docs
    ratios, cut = learned
    value = importance(F.col("row")[text_col], ratios)
    rated = stored(docs.select(F.struct("*").alias("row")).select(
        F.col("row")[id_col].alias("id"), value.alias("importance")), "importance")
    k = rated.filter(F.col("importance") >= cut).count()
    least = kth_largest(rated.select((F.col("importance") + gumbel("id")).alias("key")), k) \
        if k else float("inf")
    return (docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"))
            .filter(value + gumbel("id") >= least).select("row.*"))


def selected_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its importance and whether it was drawn."""
    return resample(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                    read_table(spark, data_dir, "labels"))
