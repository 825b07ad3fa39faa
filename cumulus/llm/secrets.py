"""Secrets in texts: known shapes, and strings that look random to Markov models.

Three patterns find assignments to password-like names, access keys and long
hexadecimal numbers.  Any other long run of key characters is judged by two
character-level Markov models, one of random strings and one of ordinary
identifiers.  Each pair of neighbouring characters adds its log-likelihood
ratio; runs with a high sum and a high mean are reported as ``random``.

The models are trained on the texts themselves: the values of matched patterns
are labelled random, words from anywhere in a bounded sample of texts ordinary.
Equal values and equal texts count once, so copies do not shape the models.
Both start from equal counts, so a corpus without any secret yields a model in
which random strings are uniform.

Spans count code points from zero, end exclusive.  Null and empty texts have
none.  Everything is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.common import read_table, text_of

KINDS = ("assign", "access", "hex", "random")
# Per kind: a cheap test, the pattern with the value as its only group, and the
# fewest characters of the value.
PATTERNS = {
    "assign": (r"(?i:pass|secret|token|api_?key)",
               r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 12),
    "access": (r"AKIA[A-Z0-9]{14}", r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"[0-9a-f]{16}", r"([0-9a-f]{16,})", 16),
    "random": (r"[A-Za-z0-9+/_-]{16}", r"([A-Za-z0-9+/_-]{16,})", 16),
}
# Ordinary identifiers for training are shorter than any run that is judged.
ORDINARY = r"(?<![A-Za-z0-9+/_-])[A-Za-z_][A-Za-z0-9_-]{3,14}(?![A-Za-z0-9+/_-])"
SPAN = "struct<start:int,end:int,kind:int,value:string>"
FIRST_CODE, CODES = 43, 80            # key characters lie between "+" and "z"
TRAINING_TEXTS, TRAINING_WORDS = 4_000, 200
TRAINING_SECRETS = 20_000
LEAST_SUM, LEAST_MEAN = 12.0, 0.6     # natural-log ratios


def spans_of(kind: str, text: Column) -> Column:
    """All matches of one kind, from left to right without overlap.

    Each match is found together with the text before it, so positions are
    running sums of lengths.
    """
    test, pattern, least = PATTERNS[kind]
    whole = F.lit(rf"(?s)\G(.*?)({pattern})")
    gaps, found, values = (F.regexp_extract_all(text, whole, F.lit(i)) for i in (1, 2, 3))
    parts = F.arrays_zip(gaps.alias("gap"), found.alias("found"), values.alias("value"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["found"])
        span = F.struct(start.alias("start"), end.alias("end"),
                        F.lit(KINDS.index(kind)).alias("kind"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(
            F.length(part["value"]) >= least, F.concat(state["spans"], F.array(span)))
            .otherwise(state["spans"]).alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(test), F.aggregate(parts, start, add, lambda s: s["spans"])
                  ).otherwise(none)


def _pairs(value: str, label: int) -> list[Column]:
    """The neighbouring characters of a string as one number each."""
    code = F.transform(F.split(F.col(value), ""), lambda c: F.ascii(c) - FIRST_CODE)
    pairs = F.zip_with(F.slice(code, 1, F.size(code) - 1), F.slice(code, 2, F.size(code)),
                       lambda a, b: a * CODES + b)
    return [F.explode(pairs).alias("pair"), F.lit(label).alias("random")]


def _by_hash(df: DataFrame, column: str, rows: int) -> DataFrame:
    """A repeatable sample of at most ``rows`` rows."""
    return df.orderBy(F.xxhash64(column), column).limit(rows)


def _about(df: DataFrame, column: str, rows: int) -> DataFrame:
    """About twice ``rows`` different values chosen by hash, so that one task can sort them."""
    share = min(1.0, 2 * rows / max(1, df.agg(F.approx_count_distinct(column)).first()[0]))
    chosen = F.shiftrightunsigned(F.xxhash64(column), 33) <= int(share * (1 << 31))
    return df.filter(chosen).select(column).distinct()


def log_ratios(found: DataFrame, docs: DataFrame, text_col: str) -> DataFrame:
    """One row: the log-likelihood ratio of every pair of key characters.

    ``found`` has the matched spans of the patterns in ``base``.
    """
    secrets = _by_hash(found.filter(F.size("base") > 0).select(F.explode("base.value").alias(
        "value")).filter(F.length("value") < 200).distinct(), "value", TRAINING_SECRETS)
    words = F.regexp_extract_all(text_of(text_col), F.lit(ORDINARY), F.lit(0))
    # Few words of each text, from anywhere in it, so that long texts do not outweigh others.
    dealt = F.sort_array(F.transform(words, lambda word, at: F.struct(
        F.xxhash64(word, at).alias("hash"), word.alias("word"))))
    some = F.slice(dealt, 1, TRAINING_WORDS)["word"]
    sample = _by_hash(_about(docs, text_col, TRAINING_TEXTS).select(some.alias("words"))
                      .filter(F.size("words") > 0), "words", TRAINING_TEXTS)
    ordinary = sample.select(F.explode("words").alias("value"))
    seen = (secrets.select(*_pairs("value", 1)).unionByName(ordinary.select(*_pairs("value", 0)))
            .filter(F.col("pair").between(0, CODES * CODES - 1))
            .groupBy("pair").agg(F.sum("random").alias("random"),
                                 F.sum(1 - F.col("random")).alias("ordinary")))
    every = docs.sparkSession.range(CODES * CODES).select(F.col("id").cast("int").alias("pair"))
    counts = every.join(seen, "pair", "left").fillna(0)
    firsts = counts.groupBy(F.expr(f"pair div {CODES}").alias("first")).agg(
        F.sum("random").alias("all_random"), F.sum("ordinary").alias("all_ordinary"))

    def chance(n: str, total: str) -> Column:
        return (F.col(n) + 0.5) / (F.col(total) + 0.5 * CODES)

    ratios = counts.join(firsts, F.expr(f"pair div {CODES}") == F.col("first")).select(
        "pair", F.log(chance("random", "all_random") / chance("ordinary", "all_ordinary"))
        .alias("ratio"))
    return ratios.agg(F.array_sort(F.collect_list(F.struct("pair", "ratio")))["ratio"]
                      .alias("ratios"))


def _ratio_sum(value: Column) -> Column:
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c) - FIRST_CODE)
    return F.aggregate(codes, F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")),
                       lambda s, c: F.struct(c.alias("last"), (s["sum"] + F.when(
                           s["last"] < 0, 0.0).otherwise(F.get("ratios", s["last"] * CODES + c))
                       ).alias("sum")), lambda s: s["sum"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: the id, ``base`` spans of the patterns and ``added`` ones.

    Spans are sorted by start, then kind, and carry the matched value.
    """
    text = text_of("text")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = rows.select("id", F.sort_array(F.concat(
        *(spans_of(kind, text) for kind in KINDS[:3]))).alias("base"), spans_of(
        "random", text).alias("runs"))
    model = log_ratios(found, rows, "text")
    free = F.filter("runs", lambda run: ~F.exists("base", lambda b: (
        b["start"] < run["end"]) & (run["start"] < b["end"])))
    random = F.filter("free", lambda run: F.greatest(
        LEAST_SUM - _ratio_sum(run["value"]),
        LEAST_MEAN * F.length(run["value"]) - _ratio_sum(run["value"])) <= 0)
    # The model is one row of fixed size.
    return (found.select("id", "base", free.alias("free"), model.scalar().alias("ratios"))
            .select(F.col("id").alias(id_col), "base", random.alias("added")))


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number, digest and list of its secrets' spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long")

    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(_written(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        _written(F.sort_array(F.concat("base", "added"))).alias("spans"))
