"""Token counts from a byte-pair tokenizer compiled to finite-state transducers.

Two deterministic transducers replace the tokenizer.

The splitter cuts a text into words, numbers, punctuation and white space.  It
has eight states, so the effect of a stretch of text is a map from states to
states.  Texts are laid end to end and cut in chunks; the maps of all chunks are
computed side by side and composed by a parallel prefix scan, after which every
chunk knows its first state and marks its cuts.  A very long text is therefore
no slower than many short ones.

The counter reads the bytes of one such piece.  A state holds the vocabulary
entries that may still be completed, each with the token before it, and a
transition is annotated with the change in the number of tokens.  States are
made when a text first needs them and are forgotten when there are too many.
Each cut resets the counter, so all pieces run side by side and sums remain.

Null and empty texts have no tokens.  A special token written out in a text
counts as one token, as in the tokenizer's own library.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import category

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cumulus.llm.common import read_table

LIMIT = 1_024                # tokens above which a text is over the limit
CHUNK = 256                  # characters per chunk of the prefix scan
BLOCK_CHARS = 1 << 18        # characters counted side by side
MAX_STATES = 300_000         # about 170 MB in a worker

# Symbols of the splitter: letters, numbers, other signs, an apostrophe that opens
# a one- or two-letter ending, white space by what follows it, and a text's end.
LETTER, NUMBER, OTHER, SHORT, LONG, BLANK, SPACE, BREAK, END = range(9)
# Its states: a fresh start, runs of four kinds, a space that joins the next
# piece, and one or two letters left of an ending.
FRESH, WORD, DIGITS, SIGNS, GAP, JOINS, ONE_LEFT, TWO_LEFT = range(8)


@lru_cache(maxsize=1)
def character_symbols() -> np.ndarray:
    """The symbol of every code point, before its neighbours are considered.

    Libraries follow different Unicode versions.  Where the two at hand disagree
    about a character, the tokenizer's own splitter decides.
    """
    every = np.arange(0x110000, dtype="<u4")
    every[0xD800:0xE000] = 0x21
    text = every.tobytes().decode("utf-32-le")
    table = np.full(len(text), OTHER, dtype=np.uint8)
    for pattern, symbol in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER),
                            (r"\p{White_Space}+", BLANK)):
        for found in regex.finditer(pattern, text):
            table[found.start():found.end()] = symbol
    kinds = {"L": LETTER, "N": NUMBER}
    older = np.fromiter((kinds.get(category(c)[0], OTHER) for c in text), dtype=np.uint8)
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for code in np.flatnonzero((table != older) & (table != BLANK)).tolist():
        table[code] = next((symbol for symbol, beside in ((LETTER, "a"), (NUMBER, "1"))
                            if len(split(beside + text[code])) == 1), OTHER)
    return table


@lru_cache(maxsize=1)
def splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state and "a piece starts here", indexed by symbol and state."""
    after, cuts = np.zeros((9, 8), dtype=np.intp), np.ones((9, 8), dtype=bool)
    runs = {LETTER: WORD, NUMBER: DIGITS, OTHER: SIGNS, SHORT: SIGNS, LONG: SIGNS, BLANK: GAP}
    for symbol in range(9):
        for state in range(8):
            run = runs.get(symbol)
            if state in (ONE_LEFT, TWO_LEFT) and symbol != END:
                after[symbol, state] = FRESH if state == ONE_LEFT else ONE_LEFT
                cuts[symbol, state] = False
            elif run is not None and (state == run or state == JOINS and symbol != BLANK):
                after[symbol, state] = run
                cuts[symbol, state] = False
            elif symbol in (SHORT, LONG):
                after[symbol, state] = ONE_LEFT if symbol == SHORT else TWO_LEFT
            elif run is not None:
                after[symbol, state] = run
            else:
                after[symbol, state] = JOINS if symbol == SPACE else FRESH
    return after, cuts


def symbols_of(codes: np.ndarray, ends: np.ndarray,
               classes: np.ndarray | None = None) -> np.ndarray:
    """Symbols of code points; ``ends`` are the positions that close a text.

    ``classes`` replaces :func:`character_symbols`.
    """
    symbols = (character_symbols() if classes is None else classes)[codes]
    symbols[ends] = END
    blank = symbols == BLANK
    before_text = blank[:-1] & ~blank[1:] & (symbols[1:] != END)
    spot = np.flatnonzero(before_text)
    symbols[spot] = np.where(codes[spot] == 32, SPACE, BREAK)
    for spot in np.flatnonzero(codes == 39):
        after = codes[spot + 1:spot + 3].tobytes().decode("utf-32-le", "replace")
        if symbols[spot] != END and symbols[spot + 1] != END:
            if after[:1] in ("s", "t", "m", "d"):
                symbols[spot] = SHORT
            elif after in ("re", "ve", "ll") and symbols[spot + 2] != END:
                symbols[spot] = LONG
    return symbols


def piece_starts(symbols: np.ndarray, chunk: int = CHUNK) -> np.ndarray:
    """Whether a piece starts at each symbol, by a prefix scan over chunk maps."""
    after, cuts = splitter()
    n = -(-len(symbols) // chunk)
    grid = np.full(n * chunk, END, dtype=np.intp)
    grid[:len(symbols)] = symbols
    grid = np.ascontiguousarray(grid.reshape(n, chunk).T)
    flat_after, flat_cuts = after.ravel(), cuts.ravel()
    maps = np.repeat(np.arange(8, dtype=np.intp)[:, None], n, axis=1)
    for row in grid:
        maps = flat_after.take(row * 8 + maps)
    step = 1
    while step < n:
        maps = np.concatenate([maps[:, :step], np.take_along_axis(
            maps[:, step:], maps[:, :-step], axis=0)], axis=1)
        step *= 2
    state = np.concatenate([[FRESH], maps[FRESH, :-1]])
    starts = np.empty((chunk, n), dtype=bool)
    for at, row in enumerate(grid):
        key = row * 8 + state
        starts[at] = flat_cuts.take(key)
        state = flat_after.take(key)
    return starts.T.ravel()[:len(symbols)]


def byte_names() -> list[str]:
    """The printable character by which vocabulary files write each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    names = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [names[b] for b in range(256)]


class Transitions:
    """Transitions in a hash table of arrays, looked up many at a time.

    A key is a state and a byte.  Few bytes ever follow a state, so this holds
    far more states than a row of 256 for each.
    """

    def __init__(self, bits: int = 16):
        self.bits, self.filled = bits, 0
        self.keys = np.full(1 << bits, -1, dtype=np.int64)
        self.after = np.zeros(1 << bits, dtype=np.int32)
        self.tokens = np.zeros(1 << bits, dtype=np.int8)

    def slots_of(self, keys: np.ndarray) -> np.ndarray:
        """The slot that holds each key, or the free one where it belongs."""
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        slots = (mixed >> np.uint64(64 - self.bits)).astype(np.int64)
        held = self.keys.take(slots)
        taken = np.flatnonzero((held != keys) & (held >= 0))
        while len(taken):
            moved = slots[taken] + 1 & len(self.keys) - 1
            slots[taken] = moved
            held = self.keys.take(moved)
            taken = taken[(held != keys[taken]) & (held >= 0)]
        return slots

    def add(self, keys: np.ndarray, after: np.ndarray, tokens: np.ndarray) -> None:
        """Add distinct new keys; at least half of the slots stay free."""
        if 2 * (self.filled + len(keys)) > len(self.keys):
            wider = Transitions((2 * (self.filled + len(keys))).bit_length())
            held = np.flatnonzero(self.keys >= 0)
            wider.add(self.keys[held], self.after[held], self.tokens[held])
            self.__dict__ = wider.__dict__
        self.filled += len(keys)
        while len(keys):
            slots = self.slots_of(keys)
            self.keys[slots] = keys        # of keys that want one slot, one gets it
            won = self.keys[slots] == keys
            self.after[slots[won]], self.tokens[slots[won]] = after[won], tokens[won]
            keys, after, tokens = keys[~won], after[~won], tokens[~won]


class Counter:
    """The counting transducer; states appear as texts need them."""

    def __init__(self, tokenizer_json: str):
        self.merger = Tokenizer.from_str(tokenizer_json).model
        names = byte_names()
        byte_of = {name: byte for byte, name in enumerate(names)}
        self.children: dict[int, int] = {}
        self.inner: set[int] = {0}
        self.token: dict[int, str] = {}
        size = 1
        for token in json.loads(tokenizer_json)["model"]["vocab"]:
            node = 0
            for name in token:
                key = node << 8 | byte_of[name]
                self.inner.add(node)
                if key not in self.children:
                    self.children[key] = size
                    size += 1
                node = self.children[key]
            self.token[node] = token
        self.follows: dict[tuple[int, int], bool] = {}
        self.forget()

    def forget(self) -> None:
        self.states: list[tuple] = []
        self.number: dict[tuple, int] = {}
        self.moves = Transitions()
        self._number(((0, -1, 0),))

    def _number(self, state: tuple) -> int:
        if state not in self.number:
            self.number[state] = len(self.states)
            self.states.append(state)
        return self.number[state]

    def _may_follow(self, before: int, token: int) -> bool:
        """Whether merging the two tokens' text gives back just these two."""
        key = (before, token)
        if key not in self.follows:
            parts = [self.token[node] for node in key if node >= 0]
            self.follows[key] = [t.value for t in self.merger.tokenize("".join(parts))] == parts
        return self.follows[key]

    def _transition(self, state: int, byte: int) -> tuple[int, int]:
        """The state after ``byte``, and the change in the number of tokens.

        Exactly one token can end here and follow what was counted before it.
        """
        moved = [(self.children.get(node << 8 | byte), before, count)
                 for node, before, count in self.states[state]]
        token, total = next((node, count + 1) for node, before, count in moved
                            if node in self.token and self._may_follow(before, node))
        going = [(node, before, count - total) for node, before, count in moved
                 if node in self.inner]
        return self._number((*going, (0, token, 0))), total

    def count(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens of the pieces of ``data`` that begin at ``starts``."""
        if len(self.states) > MAX_STATES:
            self.forget()
        if len(self.follows) > 4 * MAX_STATES:
            self.follows.clear()
        order = np.argsort(-lengths, kind="stable")
        at, long = starts[order], np.sort(lengths)
        state, totals = np.zeros(len(at), dtype=np.int64), np.zeros(len(at), dtype=np.int64)
        for step in range(int(long[-1]) if len(long) else 0):
            n = len(long) - int(np.searchsorted(long, step, side="right"))
            key = state[:n] * 256 + data[at[:n] + step]
            slots = self.moves.slots_of(key)
            new = np.unique(key[self.moves.keys.take(slots) < 0])
            if len(new):
                made = np.array([self._transition(k >> 8, k & 255) for k in new.tolist()])
                self.moves.add(new, *made.T)
                slots = self.moves.slots_of(key)
            totals[:n] += self.moves.tokens.take(slots)
            state[:n] = self.moves.after.take(slots)
        result = np.empty(len(at), dtype=np.int64)
        result[order] = totals
        return result


@lru_cache(maxsize=2)
def compiled(tokenizer_json: str) -> tuple[Counter, str | None]:
    """The counter of a tokenizer file, and a pattern of its special tokens."""
    special = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
    return Counter(tokenizer_json), "|".join(map(regex.escape, special)) or None


def count_tokens(texts: list[str], tokenizer_json: str) -> np.ndarray:
    """Tokens of each text."""
    counter, special = compiled(tokenizer_json)
    totals = np.zeros(len(texts), dtype=np.int64)
    parts, owners, held = [], [], 0
    for i, text in enumerate(texts):
        cut = regex.split(special, text) if special else [text]
        totals[i] += len(cut) - 1
        for part in filter(None, cut):
            parts.append(part)
            owners.append(i)
            held += len(part)
        if held > BLOCK_CHARS or i == len(texts) - 1 and parts:
            np.add.at(totals, owners, _count_block(parts, counter))
            parts, owners, held = [], [], 0
    return totals


def _count_block(parts: list[str], counter: Counter) -> np.ndarray:
    joined = "\n".join([*parts, ""])
    codes = np.frombuffer(joined.encode("utf-32-le"), dtype="<u4")
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    symbols = symbols_of(codes, ends)
    starts = np.flatnonzero(piece_starts(symbols))
    width = 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
    place = np.r_[0, np.cumsum(width)]
    begin, stop = place[starts], place[np.r_[starts[1:], len(codes)]]
    pieces = symbols[starts] != END
    counts = counter.count(np.frombuffer(joined.encode(), dtype=np.uint8), begin[pieces],
                           (stop - begin)[pieces])
    owner = np.searchsorted(ends, starts[pieces])
    return np.bincount(owner, weights=counts, minlength=len(parts)).astype(np.int64)


def with_token_counts(docs: DataFrame, tokenizer_path: str, text_col: str = "text",
                      name: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text in column ``name``."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(count_tokens([t or "" for t in texts], tokenizer_json))

    udf = F.pandas_udf(counted, "long")
    return docs.withColumn(name, udf(F.col(text_col)))


def document_token_counts(spark: SparkSession, data_dir: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the limit."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_token_counts(docs, path).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"))
