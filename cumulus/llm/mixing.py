"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end as a stream of words,
repeated as often as needed, and cut into blocks of equal size.  The schedule is
the van der Corput sequence: the point of a slot falls into one source's share
of the cumulative block counts, so every stretch of the schedule holds each
source close to its weight.  The n-th slot of a source takes its n-th block.

Weights go to the sources in order of code point, null last, and repeat when
there are more sources than weights.  A target above ``max_repeats`` times its
source's words stops there, and the excess is shared among the others by weight
until none is above.  Only a source's last block is cut short, at its target.

Null and empty texts hold no words and are never taken.  Documents without a
source form a source of their own.  Other columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.llm.common import WORD, read_table, stored, text_of, with_offsets

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5                 # words in the mix, as a share of all words
MAX_REPEATS = 2
BLOCK_WORDS = 2_048
BUCKET_ROWS = 8_192         # rows whose offsets one task sums at a time


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_no, source_size, target`` from rows of ``source, size``.

    The windows below span one row per source, not the documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = totals.withColumn("source_no", F.row_number().over(by_name)).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)),
                               (F.col("source_no") - 1) % len(weights) + 1))
    # Sources reach their limits in order of limit per weight.  The first that
    # the remaining words cannot fill sets the words per weight for the rest;
    # sources behind it would give lower values.
    ranked = ranked.withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
    fill = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before, rest = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(
        0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * share
              - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
    levels = ranked.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level")))
        .over(everything))
    return levels.select(
        "source", "source_no", "source_size",
        F.when(F.col("level").isNull(), F.col("limit")).otherwise(
            F.least("limit", F.col("level") * F.col("weight"))).alias("target"))


def _buckets(rows: int) -> Column:
    """The leading bits of ``place``, enough for buckets of bounded size."""
    bits = max(1, (max(1, rows) // BUCKET_ROWS).bit_length())
    return F.shiftrightunsigned("place", 64 - bits)


def place_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", seed: int = 1, **targets) -> DataFrame:
    """Every document's place in its source's shuffled stream of words.

    Columns ``id, size, source_no, source_size, target, start``.
    """
    sizes = stored(docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(source_col).alias("source"),
        F.regexp_count(text_of(text_col), F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.length(text_col)).alias("place")), "word-counts")
    sources = source_targets(sizes, **targets)
    rows = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).select(
        "id", "size", "place", "source_no", "source_size", "target")
    return with_offsets(rows, "source_no", _buckets(sizes.count()),
                        [F.col("place"), F.col("id"), F.col("size")], F.col("size"),
                        "start").drop("place")


def schedule(sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``slot, source_no, block``: which source's next block each slot takes.

    ``sources`` has one row per source with ``source_no`` and ``target``.  A
    source owns as many consecutive points of the grid as it has blocks; the
    slot of a point is the point with its bits reversed.  Slots whose point no
    source owns stay empty.
    """
    upto = Window.orderBy("source_no")
    owned = sources.select("source_no", F.ceil(F.col("target") / block_words).alias("blocks"))
    owned = owned.withColumn("end", F.sum("blocks").over(upto)).withColumn(
        "bits", F.length(F.bin(F.max("end").over(Window.partitionBy()))))
    pieces = owned.filter("blocks > 0").select(
        "source_no", "bits", "end", F.explode(F.expr(
            f"sequence(end - blocks, end - 1, {BUCKET_ROWS}L)")).alias("low"))
    points = pieces.repartition("source_no", "low").select(
        "source_no", "bits", F.explode(F.expr(
            f"sequence(low, least(low + {BUCKET_ROWS}, end) - 1)")).alias("point"))
    slots = points.select("source_no", "bits", F.conv(F.reverse(F.lpad(
        F.bin("point"), F.col("bits"), F.lit("0"))), 2, 10).cast("long").alias("slot"))
    stretch = F.expr("slot div shiftleft(1L, greatest(bits - 10, 13))")
    return with_offsets(slots, "source_no", stretch, [F.col("slot")], F.lit(1), "block").select(
        "slot", "source_no", "block")


def mix(placed: DataFrame, block_words: int = BLOCK_WORDS,
        max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mix: which words of which document each slot takes, in order.

    Columns ``slot, source_no, start, id, from_word, to_word`` (end exclusive).
    """
    slots = schedule(placed.select("source_no", "target").distinct(), block_words)
    passes = placed.filter("size > 0").select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))).alias("pass")).withColumn(
        "low", F.col("start") + F.col("pass") * F.col("source_size")).withColumn(
        "high", F.least(F.col("low") + F.col("size"), F.floor("target")))
    parts = passes.filter("low < high").select("*", F.explode(F.expr(
        f"sequence(low div {block_words}, (high - 1) div {block_words})")).alias("block"))
    begin = F.greatest(F.col("low"), F.col("block") * block_words)
    end = F.least(F.col("high"), (F.col("block") + 1) * block_words)
    # Spark takes the schedule for as small as the table of sources that it is
    # unfolded from, and would broadcast it.
    return parts.join(slots.hint("merge"), ["source_no", "block"]).select(
        "slot", "source_no", "start", "id", (begin - F.col("low")).alias("from_word"),
        (end - F.col("low")).alias("to_word"))


def words_taken(docs: DataFrame, id_col: str = "doc_id", **columns) -> DataFrame:
    """Per document its size, its source's size and target, and the words taken."""
    placed = stored(place_documents(docs, id_col, **columns), "word-places")
    taken = mix(placed).groupBy("source_no", "start").agg(
        F.sum(F.col("to_word") - F.col("from_word")).alias("words"))
    return placed.join(taken, ["source_no", "start"], "left").select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        F.when(F.col("size") > 0, F.coalesce("words", F.lit(0))).otherwise(0)
        .cast("long").alias("taken"))


def take_documents(docs: DataFrame, id_col: str = "doc_id", **columns) -> DataFrame:
    """``docs`` mixed as whole documents: a row for each pass that takes its start.

    Rows that repeat an id are each returned as often as the one taken most.
    """
    placed = stored(place_documents(docs, id_col, **columns), "word-places")
    starts = mix(placed).filter("from_word = 0").groupBy("source_no", "start", "id").count()
    often = starts.groupBy("id").agg(F.max("count").cast("int").alias("_times"))
    often = often.withColumnRenamed("id", "_taken_id")
    return (docs.select(F.struct("*").alias("row"), F.col(id_col).alias("_doc_id"))
            .join(often, F.col("_doc_id").eqNullSafe(F.col("_taken_id")))
            .select("row", F.explode(F.array_repeat(F.lit(0), F.col("_times"))))
            .select("row.*"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words that the mix takes from it."""
    return words_taken(read_table(spark, data_dir, "documents"))
