"""Near-duplicates by SimHash, with candidates pruned on a ring of segments.

A fingerprint's 64 bits form a ring of five segments.  If two fingerprints
differ in at most four bits, some segment starts a chain whose differences stay
within their proportional share all the way: after k segments at most 4k/5 bits,
so none in the first segment, at most one in the first two, two in the first
three, and so on.  Pairs are only compared when they agree on the bits that such
a chain implies; the chain is tested before the full distance.

Equal fingerprints are grouped before any comparison.  A group of fingerprints
that share a key is compared inside bounded blocks, and reports a spanning
forest of its links instead of all pairs; that keeps every component whole.

A text is lower-cased (A-Z), split at ASCII white space and hashed in windows of
four words; a shorter text is one window, and a text without words (null, empty)
has fingerprint zero.  Null ids take part but never name a component unless all
its ids are null.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.common import join_groups, read_table, stored
from cumulus.llm.components import components

WORDS, MAX_BITS, SEED = 4, 4, 42
SEGMENTS = (13, 13, 13, 13, 12)     # bits, from the lowest
BLOCK = 2_048                       # fingerprints compared in one block
SMALL = 8                           # units up to this size report all their links
HASHES = 1 << 16                    # shingle hashes counted at a time


def fingerprint(text: bytes | None, words: int = WORDS) -> int:
    """The SimHash of one text as an unsigned number."""
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    joined, ends, at = b" ".join(parts), [], -1
    for part in parts:
        at += len(part) + 1
        ends.append(at)
    starts = [0, *(end + 1 for end in ends)]
    n = max(1, len(parts) - words + 1)
    last = min(words, len(parts)) - 1
    counts = np.zeros(64, dtype=np.int64)
    for low in range(0, n, HASHES):
        hashed = np.fromiter(
            (xxhash.xxh64_intdigest(joined[starts[i]:ends[i + last]], SEED)
             for i in range(low, min(n, low + HASHES))), dtype="<u8")
        counts += np.unpackbits(hashed.view(np.uint8).reshape(-1, 8), axis=1,
                                bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int = WORDS) -> DataFrame:
    """``id, fp`` per row; the fingerprint as a signed long."""

    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts],
                         dtype=np.uint64).astype(np.int64)

    udf = F.pandas_udf(hashed, "long")
    return docs.select(F.col(id_col).cast("long").alias("id"),
                       udf(F.col(text_col).cast("binary")).alias("fp"))


def chain_masks(chain: int) -> list[int]:
    """Bit masks of which two fingerprints within four bits share at least one.

    For every start the first segment must agree.  The next ``chain - 1`` are
    cut in halves; as the first k of them hold at most k differing bits, at
    least k of their 2k halves agree.
    """
    lows = np.concatenate([[0], np.cumsum(SEGMENTS)])
    masks = []
    for start in range(len(SEGMENTS)):
        halves = []
        for step in range(1, chain):
            s = (start + step) % len(SEGMENTS)
            low, half = int(lows[s]), SEGMENTS[s] // 2
            halves += [((1 << half) - 1) << low,
                       ((1 << (SEGMENTS[s] - half)) - 1) << (low + half)]
        first = ((1 << SEGMENTS[start]) - 1) << int(lows[start])
        for agreeing in combinations(range(len(halves)), chain - 1):
            if all(sum(h < 2 * k for h in agreeing) >= k for k in range(1, chain)):
                masks.append(first | sum(halves[h] for h in agreeing))
    return masks


def chain_length(fingerprint_count: int) -> int:
    """Longer chains for larger tables, so that few unrelated fingerprints meet."""
    return 2 if fingerprint_count < 1 << 20 else 3 if fingerprint_count < 1 << 27 else 4


def within_chain(x: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Whether differences ``x`` pass: a chain within its shares, then all bits."""
    low, parts = 0, []
    for bits in SEGMENTS:
        parts.append(np.bitwise_count(x >> np.uint64(low) & np.uint64((1 << bits) - 1)))
        low += bits
    passed = np.zeros(x.shape, dtype=bool)
    for start in range(len(parts)):
        total, ok = np.zeros(x.shape, dtype=np.int64), np.ones(x.shape, dtype=bool)
        for step in range(len(parts)):
            total = total + parts[(start + step) % len(parts)]
            ok &= total * len(parts) <= max_bits * (step + 1)
        passed |= ok
    return passed & (np.bitwise_count(x) <= max_bits)


def spanning_links(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of links that join what can be joined within one block."""
    left, a, b = np.arange(len(fps)), [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = within_chain(fps[left] ^ fps[at])
            if near.any():
                found = left[near]
                a += [at] * len(found)
                b += found.tolist()
                queue += found.tolist()
                left = left[~near]
    return np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)


def _block_links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links within runs of equal ``unit``; a run may span frames."""
    rest = None
    for frame in frames:
        if rest is not None:
            frame = pd.concat([rest, frame], ignore_index=True)
        last = frame["unit"].iloc[-1] if len(frame) else None
        rest = frame[frame["unit"] == last]
        yield _links_of(frame[frame["unit"] != last])
    if rest is not None:
        yield _links_of(rest)


def _links_of(rows: pd.DataFrame) -> pd.DataFrame:
    """All links of small units, spanning links of the others."""
    unit, rep = rows["unit"].to_numpy(), rows["rep"].to_numpy()
    fps = rows["fp"].to_numpy().astype(np.uint64)
    cuts = np.flatnonzero(np.r_[True, unit[1:] != unit[:-1]]) if len(unit) else np.zeros(0, int)
    sizes = np.diff(np.r_[cuts, len(unit)])
    small = np.repeat(sizes <= SMALL, sizes)
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for step in range(1, SMALL):
        low = np.flatnonzero((unit[step:] == unit[:-step]) & small[step:])
        low = low[within_chain(fps[low] ^ fps[low + step])]
        a.append(rep[low])
        b.append(rep[low + step])
    for low, size in zip(cuts[sizes > SMALL], sizes[sizes > SMALL]):
        x, y = spanning_links(fps[low:low + size])
        a.append(rep[low + x])
        b.append(rep[low + y])
    return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})


def near_links(groups: DataFrame, n: int, block: int = BLOCK) -> DataFrame:
    """Links ``a, b`` between rows ``rep, fp`` (distinct fingerprints) within four bits.

    Not all links, but enough to join everything that all links would join.  A
    key shared by more than ``block`` fingerprints is cut in blocks, and every
    two blocks meet in a unit of their own.
    """
    masks = chain_masks(chain_length(n))
    keyed = groups.select("rep", "fp", F.explode(F.array(*[
        F.struct(F.lit(i).cast("short").alias("mask"),
                 F.col("fp").bitwiseAND(_signed(m)).alias("bits"))
        for i, m in enumerate(masks)])).alias("key"))
    sizes = (keyed.groupBy("key").count().filter("count > 1")
             .select("key", F.ceil(F.col("count") / block).alias("blocks")))
    other = F.explode(F.expr("sequence(0L, blocks - 1)"))
    units = (keyed.join(sizes, "key")
             .withColumn("own", F.pmod(F.xxhash64("fp"), F.col("blocks")))
             .select("rep", "fp", "key", "own", "blocks", other.alias("other"))
             .filter("blocks = 1 or other != own")
             .select("rep", "fp", F.xxhash64("key", F.least("own", "other"),
                                             F.greatest("own", "other")).alias("unit")))
    return (units.repartition("unit").sortWithinPartitions("unit")
            .mapInPandas(_block_links, "a long, b long"))


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask)


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                words: int = WORDS) -> DataFrame:
    """Per row of ``docs``: the id, ``fingerprint`` (hex) and ``component_id``.

    The component is named by its smallest id, over links of at most four bits.
    """
    rows = stored(fingerprints(docs, id_col, text_col, words), "fingerprints")
    groups = stored(rows.groupBy("fp").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
                    .select("fp", "first", "copies", F.col("fp").alias("rep")), "distinct-fingerprints")
    links = stored(near_links(groups.select("rep", "fp"), groups.count()), "near-links")
    joined = components(links)
    named = stored(groups.join(joined, groups["fp"] == joined["node"], "left").select(
        "fp", "first", "copies", F.coalesce("component", "fp").alias("component")), "components")
    names = stored(named.groupBy("component").agg(
        F.min("first").alias("component_id"), F.count("*").alias("fingerprints")), "component-names")
    of = join_groups(named.select("fp", "copies", "component"), names, "component",
                     size="fingerprints")
    of = stored(of.select("fp", "copies", "component_id"), "named-fingerprints")
    return join_groups(rows, of, "fp", size="copies").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the document of smallest id of each component, all columns kept.

    Rows without an id stay, and rows that repeat an id stay or go together.
    """
    dropped = (near_copies(docs, id_col, text_col).filter(F.col("component_id") != F.col(id_col))
               .select(F.col(id_col).alias("_dropped")))
    return docs.join(dropped, docs[id_col] == dropped["_dropped"], "left_anti")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and component."""
    return near_copies(read_table(spark, data_dir, "documents"))
