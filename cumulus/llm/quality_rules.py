"""Quality rules: hard limits, then line labels from a conditional random field.

Texts with fewer than ten words, or with over a fifth of their words inside
repeated five-word windows, fail at once.  The lines of the others are labelled
content or boilerplate together: a linear-chain conditional random field weighs
each line's features and the labels of neighbouring lines, and Viterbi decoding
finds the best sequence.  The share of characters in content lines decides.

The field is trained on a bounded sample of labelled texts whose lines take the
label of their text, with one stretch of lines from anywhere in each text.  The
share that parts good from bad texts is learned from the same texts as wholes.
Without labels of both kinds only the hard limits apply.  Null and empty texts
have no words and fail.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.common import SPACES, read_table
from cumulus.llm.quality_classifier import best_cut

SYMBOLS = b"#*$%&|<>"
LEAST_WORDS, MOST_REPEATED, WINDOW = 10, 20, 5
TRAINING_TEXTS, TRAINING_LINES = 3_000, 64
ROUNDS, STEP = 120, 0.5
SHARPER = 4                   # weights still grow after the last step, all by about as much
SPLIT_WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall
REPORT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, content_share double")


def count_of(characters: bytes, text: str) -> int:
    """How many of some ASCII characters a text has."""
    data = text.encode()
    return len(data) - len(data.translate(None, characters))


def repeated_words(words: list[str]) -> int:
    """Words inside windows of five that occur at least twice in the text."""
    if len(words) <= WINDOW:
        return 0
    one = pd.factorize(np.array(words, dtype=object))[0].astype(np.int64)
    n = int(one.max()) + 1
    if n == len(words):
        return 0
    two = pd.factorize(one[:-1] * n + one[1:])[0].astype(np.int64)
    four = pd.factorize(two[:-2] * (int(two.max()) + 1) + two[2:])[0].astype(np.int64)
    five = pd.factorize(four[:-1] * n + one[4:])[0]
    again = np.bincount(five)[five] > 1
    inside = np.zeros(len(words), dtype=bool)
    for shift in range(WINDOW):
        inside[shift:shift + len(again)] |= again
    return int(inside.sum())


def fails(words: list[str]) -> bool:
    """The hard limits: too few words, or too many inside repeated windows."""
    return len(words) < LEAST_WORDS or 100 * repeated_words(words) > MOST_REPEATED * len(words)


def repeated_lines(lines: list[str]) -> int:
    """Lines with a word that are equal to an earlier line."""
    worded = [line for line in lines if line.strip(SPACES)]
    return len(worded) - len(set(worded))


def line_features(lines: list[str]) -> np.ndarray:
    """What the field sees of each line, each value between 0 and 1."""
    rows, seen = [], set()
    for line in lines:
        words, size = SPLIT_WORDS(line), max(1, len(line))
        count = max(1, len(words))
        letters = sum(map(str.isupper, words))
        rows.append((
            1.0, min(1.0, 10 * count_of(SYMBOLS, line) / size),
            letters / count, sum(map(eq, words, words[1:])) / count, 1 - len(set(words)) / count,
            min(1.0, 3 * line.count("!") / count), min(1.0, count / 50), float(line in seen),
            float(line[-1:] in ".!?"), float(not words)))
        seen.add(line)
    return np.array(rows)


@dataclass
class LineField:
    """Weights of the features per label and of each pair of labels.

    Label 1 is content.  ``least_share`` is the content share that good texts reach.
    """

    features: np.ndarray
    follows: np.ndarray
    least_share: float = 0.0

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The best labels of a text's lines (Viterbi)."""
        (bad_bad, bad_good), (good_bad, good_good) = self.follows.tolist()
        bad = good = 0.0
        back = []
        for at, (own_bad, own_good) in enumerate((features @ self.features).tolist()):
            if at:
                to_bad = bad + bad_bad >= good + good_bad, bad + bad_good > good + good_good
                bad, good = (max(bad + bad_bad, good + good_bad),
                             max(bad + bad_good, good + good_good))
                back.append((0 if to_bad[0] else 1, 0 if to_bad[1] else 1))
            bad, good = bad + own_bad, good + own_good
        labels = [int(good >= bad)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return np.array(labels[::-1])

    def content_share(self, text: str) -> float:
        """The share of a text's characters that lie in content lines."""
        lines = text.split("\n")
        sizes = np.array([len(line) for line in lines], dtype=float)
        if not sizes.sum():
            return 0.0
        return float(sizes @ self.decode(line_features(lines)) / sizes.sum())


def fit_field(texts: list[np.ndarray], good: np.ndarray) -> LineField:
    """Maximise the likelihood of the lines' labels by gradient steps.

    All texts move in step, line by line, through the forward and backward sums.
    """
    n, steps, width = len(texts), max(map(len, texts)), texts[0].shape[1]
    x, real = np.zeros((steps, n, width)), np.zeros((steps, n))
    for i, rows in enumerate(texts):
        x[:len(rows), i], real[:len(rows), i] = rows, 1
    label = np.eye(2)[good.astype(int)]
    weight = np.where(good == 1, 0.5 / max(1, good.sum()), 0.5 / max(1, (1 - good).sum()))
    features, follows = np.zeros((width, 2)), np.zeros((2, 2))
    for _ in range(ROUNDS):
        own = x @ features
        ahead, after = np.zeros((steps, n, 2)), np.zeros((steps, n, 2))
        ahead[0] = own[0]
        for t in range(1, steps):
            moved = np.logaddexp(ahead[t - 1, :, :1] + follows[0], ahead[t - 1, :, 1:] + follows[1])
            ahead[t] = np.where(real[t, :, None] > 0, moved + own[t], ahead[t - 1])
        for t in range(steps - 2, -1, -1):
            next_ = own[t + 1] + after[t + 1]
            moved = np.logaddexp(next_[:, :1] + follows[:, 0], next_[:, 1:] + follows[:, 1])
            after[t] = np.where(real[t + 1, :, None] > 0, moved, 0)
        total = np.logaddexp(ahead[-1, :, 0], ahead[-1, :, 1])
        chance = np.exp(ahead + after - total[None, :, None]) * real[..., None]
        pair = np.exp(ahead[:-1, :, :, None] + follows + (own[1:] + after[1:])[:, :, None, :]
                      - total[None, :, None, None]) * real[1:, :, None, None]
        lines = weight * real / np.maximum(1, real.sum(axis=0))
        features += STEP * np.einsum("tnf,tnl->fl", x, (label - chance) * lines[..., None]) \
            - 1e-4 * features
        seen = label[:, :, None] * label[:, None, :]
        follows += STEP * np.einsum("tnab,tn->ab", seen * real[1:, :, None, None] - pair, lines[1:]) \
            - 1e-4 * follows
    return LineField(features * SHARPER, follows)


def training_stretch(text: str) -> np.ndarray:
    """Features of one stretch of a text's lines, any of them equally likely."""
    features = line_features(text.split("\n"))
    start = zlib.crc32(text.encode()) % -(-len(features) // TRAINING_LINES) * TRAINING_LINES
    return features[start:start + TRAINING_LINES]


def learn_field(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                good_col: str = "quality") -> LineField | None:
    """Train on at most ``TRAINING_TEXTS`` labelled texts that pass the hard limits."""
    chosen = (labels.filter(F.col(good_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(good_col).cast("int").alias("good"))
              .orderBy(F.xxhash64("id"), "id").limit(TRAINING_TEXTS))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), "id").select("good", "text")

    def passing(batch: pd.DataFrame) -> pd.DataFrame:
        return batch[[not fails(SPLIT_WORDS(t or "")) for t in batch["text"]]]

    def featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = passing(batch)
            stretches = list(map(training_stretch, batch["text"]))
            yield pd.DataFrame({"good": batch["good"].array, "n_lines": list(map(len, stretches)),
                                "lines": [part.ravel() for part in stretches]})

    rows = texts.mapInPandas(featured, "good int, n_lines int, lines array<double>").toPandas()
    if rows["good"].nunique() < 2:
        return None
    lines = [np.array(a).reshape(n, -1) for a, n in zip(rows["lines"], rows["n_lines"])]
    field = fit_field(lines, rows["good"].to_numpy())

    def shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in map(passing, batches):
            yield pd.DataFrame({"good": batch["good"].array, "share": [
                field.content_share(t) for t in batch["text"]]})

    shares = texts.mapInPandas(shared, "good int, share double").toPandas()
    field.least_share = best_cut(shares["share"].to_numpy(), shares["good"].to_numpy())
    return field


def judge(text: str | None, field: LineField | None) -> tuple:
    """All measures of one text, in the order of ``REPORT``."""
    text = text or ""
    words = SPLIT_WORDS(text)
    again = repeated_words(words)
    failed = len(words) < LEAST_WORDS or 100 * again > MOST_REPEATED * len(words)
    share = field.content_share(text) if field else 1.0
    return (len(words), len(text) - count_of(SPACES.encode(), text), count_of(SYMBOLS, text),
            repeated_lines(text.split("\n")), again, failed,
            not failed and (field is None or share >= field.least_share), share)


def judge_documents(docs: DataFrame, field: LineField | None, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: the id and the measures and verdict of its whole text."""
    names = [part.split()[0] for part in REPORT.split(", ")]

    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([judge(t, field) for t in texts], columns=names)

    report = F.pandas_udf(judged, REPORT)(F.col(text_col)).alias("report")
    return docs.select(F.col(id_col), report).select(id_col, "report.*")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its measures and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    field = learn_field(docs, read_table(spark, data_dir, "labels"))
    return judge_documents(docs, field)
