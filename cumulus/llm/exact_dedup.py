"""Exact deduplication that shuffles only rows whose text may repeat.

Two passes over the digests of all texts.  The first counts how often each cell
of a Bloom filter is hit and keeps the cells hit at least twice; the second
tests every row against them.  A row with a cell of its own is certainly alone
and passes straight through.  The others are grouped by digest, so false
positives of the filter cost a shuffle but never change a result.

Texts are equal when they are identical without ASCII white space.  Of equal
texts the row with the most characters stays, then the one with the smallest id.
Null and empty texts are equal to each other.  A null id loses every tie.  Rows
that repeat an id with the same text share one answer in :func:`mark_copies`;
:func:`drop_copies` keeps one of them.  Other columns of the input are passed
through untouched, whatever their names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.common import SPACES, join_groups, read_table, stored, text_of

BLOCK_CELLS = 32_768          # cells in one bitmap of Spark's bitmap functions
CELLS_PER_ROW = 16            # about 1.5 % of unique rows pass for repeated ones
MAX_BLOCKS = 32_768           # 128 MB of bitmaps: the most that is broadcast


def digest_of(text_col: str) -> Column:
    """SHA-256 of the text without white space, in lower-case hex."""
    squeezed = reduce(lambda text, space: F.replace(text, F.lit(space), F.lit("")), SPACES,
                      text_of(text_col))
    return F.sha2(squeezed.cast("binary"), 256)


def _cells(blocks: int) -> list[Column]:
    """The block of a digest's hash and its two cells inside that block."""
    hashed = F.xxhash64("digest")
    cell = BLOCK_CELLS - 1
    return [hashed.bitwiseAND(blocks - 1).cast("int").alias("block"),
            F.shiftrightunsigned(hashed, 49).cast("int").alias("cell_a"),
            F.shiftrightunsigned(hashed, 34).bitwiseAND(cell).cast("int").alias("cell_b")]


def _is_set(cell: str) -> Column:
    """Whether the bitmap ``cells`` holds ``cell``; null when there is no bitmap."""
    return F.expr(f"shiftright(cast(conv(hex(substring(cells, {cell} div 8 + 1, 1)), 16, 10)"
                  f" as int), {cell} % 8) & 1 = 1")


def repeated_cells(digests: DataFrame, blocks: int) -> DataFrame:
    """First pass: one bitmap per block of the cells that two or more rows hit.

    At most ``MAX_BLOCKS`` rows of 4 KB, however large the table is.
    """
    hits = digests.select(*_cells(blocks)).select(
        "block", F.explode(F.array_distinct(F.array("cell_a", "cell_b"))).alias("cell"))
    return (hits.groupBy("block", "cell").count().filter("count > 1")
            .groupBy("block").agg(F.bitmap_construct_agg(F.col("cell").cast("long"))
                                  .alias("cells")))


def filter_blocks(rows: int) -> int:
    """Blocks for a table of ``rows`` rows: a power of two within the bound.

    Past the bound more unique rows pass the filter and shuffle; results stay
    the same.
    """
    wanted = max(1, rows * CELLS_PER_ROW // BLOCK_CELLS)
    return min(MAX_BLOCKS, 1 << (wanted - 1).bit_length())


def split_repeated(rows: DataFrame, cells: DataFrame, blocks: int) -> tuple[DataFrame, DataFrame]:
    """Second pass: the rows that may repeat, and those that certainly do not.

    ``rows`` needs a ``digest`` column and no other outside a struct.
    """
    tested = (rows.select("*", *_cells(blocks)).join(F.broadcast(cells), "block", "left")
              .withColumn("maybe", F.coalesce(
                  _is_set("cell_a") & _is_set("cell_b"), F.lit(False))))
    return (tested.filter("maybe").select(*rows.columns),
            tested.filter("not maybe").select(*rows.columns))


def _preference(n_chars: Column, doc_id: Column) -> Column:
    """Greatest for the row that stays: longest text, then smallest id."""
    return F.struct(n_chars.alias("n_chars"), F.bitwise_not(doc_id).alias("inverse_id"))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: the row that stays for it, and its group's size.

    Columns: the id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    """
    digests = stored(docs.select(F.col(id_col).cast("long").alias("id"),
                                 F.length(text_of(text_col)).alias("n_chars"),
                                 digest_of(text_col).alias("digest")), "digests")
    blocks = filter_blocks(digests.count())
    repeated, alone = split_repeated(digests, repeated_cells(digests, blocks), blocks)
    groups = stored(repeated.groupBy("digest").agg(
        F.max(_preference(F.col("n_chars"), F.col("id"))).alias("best"),
        F.count("*").alias("group_size")), "text-groups")
    marked = join_groups(repeated, groups, "digest").select(
        "id", F.bitwise_not("best.inverse_id").alias("keep_id"), "group_size", "digest")
    alone = alone.select("id", F.col("id").alias("keep_id"),
                         F.lit(1).cast("long").alias("group_size"), "digest")
    return marked.unionByName(alone).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept.

    Only rows that may repeat are shuffled with their texts, and each task
    first reduces its own to one row per digest.
    """
    rows = docs.select(F.struct("*").alias("row"), digest_of(text_col).alias("digest"))
    blocks = filter_blocks(docs.count())
    cells = stored(repeated_cells(rows.select("digest"), blocks), "repeated-cells")
    repeated, alone = split_repeated(rows, cells, blocks)
    kept = repeated.groupBy("digest").agg(F.max_by("row", _preference(
        F.length(F.coalesce(F.col("row")[text_col], F.lit(""))),
        F.col("row")[id_col].cast("long"))).alias("row"))
    return alone.select("row.*").unionByName(kept.select("row.*"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return mark_copies(read_table(spark, data_dir, "documents"))
