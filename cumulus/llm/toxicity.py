"""Toxicity by a weighted finite-state grammar over clauses.

The words of a clause become symbols, which small transducers rewrite one after the
other: a verb of harm and the person it is done to make a threat; insults and threats
are marked when a negation governs them, when they aim at somebody, and when they
report another's words.  Composed, the transducers are one table, and a second table
reads the clause backwards for what stands behind an insult.  So "you are no idiot" and
"'you idiot', he said" do not count like "you idiot, i do not care".  A text's score is
a logistic function of the weighted readings of its clauses.

Insulting words and word beginnings are learned from labelled texts: they occur
behind many different words in toxic texts and hardly ever in others.  Counting
different preceding words keeps copies of one text from teaching their own
vocabulary.  Only texts are read, never other columns of a document.

Null and empty texts get the score of a text without any reading.  Without
labels of both kinds, only threats count.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.common import read_table, text_of

# Symbols.  The first eight are readings: an insult or a threat, plain, aimed at somebody,
# negated or reported.
PLAIN, AIMED, NEGATED, REPORTED = range(4)
INSULT, THREAT = 0, 4
HARM, YOU, TO_YOU, PERSON, NEGATION, REPORT, BREAK, WORD = range(8, 16)

# English, German, French and Spanish words by symbol.
LEXICON = {word: symbol for symbol, words in {
    HARM: "kill hurt destroy beat stab bring töte töten schlage schlagen tuer frapper matar golpear",
    YOU: "you",
    TO_YOU: "dich dir te toi vous",
    PERSON: "your he she they him her them du ihr er sie tu il elle eres usted él ella",
    NEGATION: "not no never isn't aren't don't won't nicht kein keine nie ne pas jamais nunca jamás",
    REPORT: "said says called wrote claimed quoted sagte nannte schrieb disait appelé écrit dijo "
            "llamó escribió",
}.items() for word in words.split()}
CLAUSE_ENDS = ".!?;:\n"
NEXT_END = re.compile(f"[{CLAUSE_ENDS}]").search
WORDS = re.compile(r"[^\W\d_](?:[^\W\d_]|['’](?=[^\W\d_]))*|,").findall

TRAINING_TEXTS = 12_000               # most labelled texts that are learned from
STEM_LENGTHS = (4, 5, 6)
LEAST_RATIO = 4.0                     # natural log of toxic against other use
LEAST_SOURCES = 3                     # different texts that a stem must be found in
PREDICTED = 0.7


def marked(symbol: int, mark: int) -> int:
    """A reading with the stronger of its own mark and ``mark``; other symbols as they are."""
    if symbol >= HARM or symbol >= THREAT and mark == AIMED:      # threats always aim
        return symbol
    return symbol // 4 * 4 + max(symbol % 4, mark)


# Transducers: from a state and a symbol to the next state and what is written.

def threats(state: int, symbol: int) -> tuple[int, int]:
    """A verb of harm up to one word before "you", or up to two words after "dich", "te"."""
    if symbol in (YOU, TO_YOU) and state in (1, 2) or symbol == HARM and state >= 3:
        return 0, THREAT
    if symbol in (HARM, TO_YOU):
        return (1 if symbol == HARM else 3), symbol
    return {1: 2, 3: 4, 4: 5}.get(state, 0), symbol


def negations(state: int, symbol: int) -> tuple[int, int]:
    """A negation governs what follows it, up to a comma."""
    state = {NEGATION: 1, BREAK: 0}.get(symbol, state)
    return state, marked(symbol, NEGATED) if state else symbol


def closing_negations(state: int, symbol: int) -> tuple[int, int]:
    """Read backwards: a negation that closes its part of the clause governs all of it."""
    if symbol == BREAK:
        return 0, symbol
    state = state or (2 if symbol == NEGATION else 1)
    return state, marked(symbol, NEGATED) if state == 2 else symbol


def targets(state: int, symbol: int) -> tuple[int, int]:
    """A clause that names a person aims its insults at them."""
    written = marked(symbol, AIMED) if state else symbol
    return int(state or symbol in (YOU, TO_YOU, PERSON) or THREAT <= symbol < HARM), written


def reports(state: int, symbol: int) -> tuple[int, int]:
    """A verb of speech makes the whole clause another's words."""
    return int(state or symbol == REPORT), marked(symbol, REPORTED) if state else symbol


def composed(*steps: Callable[[int, int], tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """One table for transducers that each read what the one before writes."""
    number, queue, table = {(0,) * len(steps): 0}, [(0,) * len(steps)], []
    for states in queue:
        table.append([])
        for written in range(WORD + 1):
            after = []
            for step, state in zip(steps, states):
                state, written = step(state, written)
                after.append(state)
            if tuple(after) not in number:
                number[tuple(after)] = len(queue)
                queue.append(tuple(after))
            table[-1].append((number[tuple(after)], written))
    return table


FORWARD = composed(threats, negations, targets, reports)
BACKWARD = composed(closing_negations, targets, reports)


def rewritten(symbols: Iterable[int], table: list[list[tuple[int, int]]]) -> list[int]:
    state, out = 0, []
    for symbol in symbols:
        state, written = table[state][symbol]
        out.append(written)
    return out


@dataclass
class Grammar:
    """Insulting stems, a weight for each reading, and the weight of none."""

    stems: list[str]
    weights: np.ndarray
    bias: float


def learn_stems(texts: DataFrame) -> list[str]:
    """Words ("word$") and beginnings ("wor") that toxic texts use as insults.

    ``texts`` has ``text`` and ``toxic``.  A stem is kept when chance alone would
    hardly give any stem such a share of toxic uses, other texts use it far less,
    and it is not the odd vocabulary of one or two texts.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}']+"), F.lit(0))
    numbered = texts.select("toxic", F.xxhash64("text").alias("source"),
                            F.concat(F.array(F.lit("")), words).alias("w"))
    pairs = numbered.select("toxic", "source", F.explode(F.arrays_zip(
        F.slice("w", 1, F.size("w") - 1).alias("before"),
        F.slice("w", 2, F.size("w")).alias("word"))).alias("p")).select("toxic", "source", "p.*")
    stems = F.array(F.concat("word", F.lit("$")), *(
        F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in STEM_LENGTHS))
    used = (pairs.groupBy("word", "before").agg(F.min("toxic").alias("toxic"),
                                                F.min("source").alias("source"))
            .select("toxic", "source", F.explode(stems).alias("stem")).filter("stem is not null")
            .groupBy("stem").agg(F.count_distinct("source").alias("sources"),
                                 F.sum("toxic").alias("toxic"),
                                 F.sum(1 - F.col("toxic")).alias("other")))
    total = used.filter("stem like '%$'").agg(F.sum("toxic"), F.sum("other"), F.count("*")).first()
    if not total[0] or not total[1]:
        return []
    share = total[0] / (total[0] + total[1])
    least = math.log(total[2] * 20) / -math.log(share)
    ratio = F.log((F.col("toxic") + 0.5) / total[0]) - F.log((F.col("other") + 0.5) / total[1])
    # Each kept stem needs ``least`` toxic uses, which bounds their number.
    kept = {r.stem for r in used.filter(
        (F.col("toxic") >= least) & (ratio >= LEAST_RATIO)
        & (F.col("sources") >= LEAST_SOURCES)).select("stem").collect()}
    return sorted(s for s in kept if not any(s[:n] in kept for n in STEM_LENGTHS if n < len(s)))


class Reader:
    """Readings of a text's clauses.  Only clauses with an insult or a verb of harm are read."""

    def __init__(self, stems: list[str]):
        self.stems = set(stems)
        self.search = ahocorasick.Automaton()
        for word in [*(s.rstrip("$") for s in stems), *(w for w, s in LEXICON.items() if s == HARM)]:
            self.search.add_word(word, word)
        self.search.make_automaton()

    def symbol(self, word: str) -> int:
        if word == ",":
            return BREAK
        if f"{word}$" in self.stems or any(word[:n] in self.stems for n in STEM_LENGTHS):
            return INSULT
        return LEXICON.get(word, WORD)

    def readings(self, text: str | None) -> np.ndarray:
        """How often each reading occurs in the text."""
        counts, lower, high = np.zeros(8), (text or "").lower(), -1
        for end, _ in self.search.iter(lower):
            if end < high:
                continue
            low = 1 + max(lower.rfind(mark, max(high, 0), end) for mark in CLAUSE_ENDS)
            close = NEXT_END(lower, end)
            low, high = max(low, high), close.start() if close else len(lower)
            symbols = rewritten(map(self.symbol, WORDS(lower[low:high])), FORWARD)
            for symbol in rewritten(reversed(symbols), BACKWARD):
                if symbol < HARM:
                    counts[symbol] += 1
        return counts


def fit_weights(readings: np.ndarray, toxic: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Penalised logistic regression by Newton steps; weights start at one."""
    x = np.c_[np.minimum(readings, 3), np.ones(len(readings))]
    prior = np.r_[np.full(8, 4.0), -4.0]
    weights, pull = prior.copy(), np.r_[np.full(8, 0.3), 0.01]
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - toxic) + pull * (weights - prior)
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(pull + 1e-6)
        weights = weights - np.clip(np.linalg.solve(curve, slope), -3, 3)
    return np.maximum(weights[:8], 0.0), float(weights[8])


def learn_grammar(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", toxic_col: str = "toxic") -> Grammar:
    """Learn stems and weights from at most ``TRAINING_TEXTS`` labelled texts.

    The sample is the same in every run.  Eight counts per text reach the driver.
    """
    chosen = (labels.filter(F.col(toxic_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(toxic_col).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(TRAINING_TEXTS))
    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text")).join(
        F.broadcast(chosen), "id").select("text", "toxic")
    stems = learn_stems(texts)
    reader = Reader(stems)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [reader.readings(t) for t in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "readings": rows})

    found = texts.mapInPandas(read, "toxic int, readings array<double>").toPandas()
    rows = np.array(found["readings"].tolist(), dtype=float).reshape(-1, 8)
    return Grammar(stems, *fit_weights(rows, found["toxic"].to_numpy(dtype=float)))


def score_documents(docs: DataFrame, grammar: Grammar, text_col: str = "text",
                    name: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 in column ``name``; higher is more toxic."""

    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = Reader(grammar.stems)
        for texts in batches:
            counts = np.array([reader.readings(t) for t in texts]).reshape(-1, 8)
            total = np.minimum(counts, 3) @ grammar.weights + grammar.bias
            yield pd.Series(1 / (1 + np.exp(-total)))

    return docs.withColumn(name, F.pandas_udf(scored, "double")(F.col(text_col)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its score, learned from two thirds of the labels.

    A checksum of the id holds the other third out.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    grammar = learn_grammar(docs, labels.filter(~held_out))
    return score_documents(docs, grammar).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= PREDICTED).cast("int").alias("predicted"))
