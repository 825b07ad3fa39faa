"""Data-quality checks that return rows instead of raising.

A check is a small rule object.  :func:`run_checks` evaluates any number of
rules over one DataFrame in a single fused aggregate (plus one grouped
count per uniqueness rule), optionally per series, and returns one result
row per rule (and series).  Gates decide what a failed result stops.

Result columns: ``check_name, row_count, checked, in_range, failed_count,
share, lo, hi, mostly, latest, passed, severity``.  Fields a rule does not
use are null.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

RESULT_FIELDS = {
    "check_name": "string", "row_count": "bigint", "checked": "bigint",
    "in_range": "bigint", "failed_count": "bigint", "share": "double", "lo": "double",
    "hi": "double", "mostly": "double", "latest": "timestamp_ntz", "passed": "boolean",
    "severity": "string",
}


class CheckFailed(RuntimeError):
    """Raised by a blocking gate whose checks did not all pass."""


class ContractError(RuntimeError):
    """Raised when a table's columns drift from its declared contract."""


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp_ntz")


@dataclass(frozen=True)
class NotNull:
    """Fails on any null in ``column`` (NaN is not null)."""
    column: str
    name: str | None = None
    severity: str = "ERROR"

    @property
    def check_name(self) -> str:
        return self.name or f"not_null:{self.column}"

    def aggregates(self, i: int) -> list[Column]:
        return [F.count_if(F.col(self.column).isNull()).alias(f"_c{i}_failed")]

    def result(self, i: int) -> dict[str, Column]:
        failed = F.col(f"_c{i}_failed")
        return {"failed_count": failed, "passed": failed == 0}


@dataclass(frozen=True)
class InRange:
    """Inclusive bounds over non-null values.

    Passes when there are no values or when at least ``mostly`` of them are
    in range.
    """
    column: str
    lo: float
    hi: float
    mostly: float = 1.0
    name: str | None = None
    severity: str = "ERROR"

    @property
    def check_name(self) -> str:
        return self.name or f"range:{self.column}"

    def aggregates(self, i: int) -> list[Column]:
        c = F.col(self.column)
        return [F.count(c).alias(f"_c{i}_checked"),
                F.count_if(c.between(F.lit(self.lo), F.lit(self.hi))).alias(f"_c{i}_in")]

    def result(self, i: int) -> dict[str, Column]:
        checked, inside = F.col(f"_c{i}_checked"), F.col(f"_c{i}_in")
        share = F.try_divide(inside.cast("double"), checked.cast("double"))
        passed = (checked == 0) | (share >= F.lit(self.mostly))
        return {"checked": checked, "in_range": inside, "failed_count": checked - inside,
                "share": share, "lo": F.lit(float(self.lo)), "hi": F.lit(float(self.hi)),
                "mostly": F.lit(float(self.mostly)), "passed": passed}


@dataclass(frozen=True)
class Expression:
    """Fails on rows where ``predicate`` is false; null is not a failure."""
    name: str
    predicate: str
    severity: str = "ERROR"

    @property
    def check_name(self) -> str:
        return self.name

    def aggregates(self, i: int) -> list[Column]:
        return [F.count_if(~F.expr(self.predicate)).alias(f"_c{i}_failed")]

    def result(self, i: int) -> dict[str, Column]:
        failed = F.col(f"_c{i}_failed")
        return {"failed_count": failed, "passed": failed == 0}


@dataclass(frozen=True)
class RowCount:
    """At least ``min_rows`` rows."""
    min_rows: int = 1
    name: str = "row_count"
    severity: str = "ERROR"

    @property
    def check_name(self) -> str:
        return self.name

    def aggregates(self, i: int) -> list[Column]:
        return []

    def result(self, i: int) -> dict[str, Column]:
        ok = F.col("_rows") >= self.min_rows
        return {"failed_count": F.when(ok, 0).otherwise(1).cast("bigint"), "passed": ok}


@dataclass(frozen=True)
class Recency:
    """The newest ``column`` value is at least ``as_of - days``.

    With ``ignore_future`` only values at or before ``as_of`` count and the
    check fails when none remain; otherwise future values count and an
    empty input passes.
    """
    column: str
    as_of: object
    days: int = 1
    ignore_future: bool = False
    name: str | None = None
    severity: str = "ERROR"

    @property
    def check_name(self) -> str:
        return self.name or ("recent_ignore_future" if self.ignore_future else "recency")

    def aggregates(self, i: int) -> list[Column]:
        c = F.col(self.column)
        if self.ignore_future:
            c = F.when(c <= _ts(self.as_of), c)
        return [F.max(c).alias(f"_c{i}_latest")]

    def result(self, i: int) -> dict[str, Column]:
        latest = F.col(f"_c{i}_latest")
        cutoff = _ts(self.as_of) - F.make_dt_interval(F.lit(self.days))
        passed = F.coalesce(latest >= cutoff, F.lit(not self.ignore_future))
        return {"latest": latest.cast("timestamp_ntz"),
                "failed_count": F.when(passed, 0).otherwise(1).cast("bigint"),
                "passed": passed}


@dataclass(frozen=True)
class Unique:
    """Counts key values (no part null) that occur in more than one row."""
    columns: tuple[str, ...]
    name: str | None = None
    severity: str = "ERROR"

    @property
    def check_name(self) -> str:
        return self.name or "unique:" + ",".join(self.columns)


def _result_struct(rule, i: int) -> Column:
    values = rule.result(i)
    fields = []
    for field, dtype in RESULT_FIELDS.items():
        if field == "check_name":
            value = F.lit(rule.check_name)
        elif field == "row_count":
            value = F.col("_rows")
        elif field == "severity":
            value = F.lit(rule.severity)
        else:
            value = values.get(field, F.lit(None))
        fields.append(value.cast(dtype).alias(field))
    return F.struct(*fields)


def _unique_counts(df: DataFrame, rule: Unique, keys: Sequence[str]) -> DataFrame:
    """Per series: rows, key values in more than one row, and rows that carry them."""
    no_null = F.lit(True)
    for c in rule.columns:
        no_null = no_null & F.col(c).isNotNull()
    counts = (df.groupBy(*dict.fromkeys([*keys, *rule.columns])).agg(F.count("*").alias("_n"))
              .withColumn("_dup", no_null & (F.col("_n") > 1)))
    return counts.groupBy(*keys).agg(
        F.sum("_n").alias("_rows"), F.count_if("_dup").alias("_dup_keys"),
        F.coalesce(F.sum(F.when(F.col("_dup"), F.col("_n"))), F.lit(0)).alias("_dup_rows"))


def _unique_results(counts: DataFrame, rule: Unique, keys: Sequence[str]) -> DataFrame:
    fields = {
        "check_name": F.lit(rule.check_name), "row_count": F.coalesce("_rows", F.lit(0)),
        "checked": F.col("_dup_rows"), "failed_count": F.col("_dup_keys"),
        "passed": F.col("_dup_keys") == 0, "severity": F.lit(rule.severity),
    }
    return counts.select(*keys, *[fields.get(f, F.lit(None)).cast(t).alias(f)
                                  for f, t in RESULT_FIELDS.items()])


def run_checks(df: DataFrame, rules: Sequence, keys: Sequence[str] = ()) -> DataFrame:
    """Evaluate ``rules`` over ``df``, per series when ``keys`` are given.

    For uniqueness rules ``checked`` holds the number of rows that carry a
    duplicated key value.  Over an empty input without keys every rule still
    returns a row.
    """
    keys = list(keys)
    plain = [r for r in rules if not isinstance(r, Unique)]
    parts = []
    if plain:
        aggs = [F.count("*").alias("_rows")]
        for i, rule in enumerate(plain):
            aggs.extend(rule.aggregates(i))
        grouped = df.groupBy(*keys).agg(*aggs)
        results = F.array(*[_result_struct(rule, i) for i, rule in enumerate(plain)])
        parts.append(grouped.select(*keys, F.inline(results)))
    for rule in rules:
        if isinstance(rule, Unique):
            parts.append(_unique_results(_unique_counts(df, rule, keys), rule, keys))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def check_measures(df: DataFrame, rules: Sequence, by: str) -> DataFrame:
    """What ``rules`` count for each value of ``by``, for :func:`measured_results` to add up.

    Uniqueness is counted within a value of ``by``, which the key must determine.
    """
    aggs = [F.count("*").alias("_rows")]
    for i, rule in enumerate(rules):
        if isinstance(rule, Recency):
            rule = replace(rule, ignore_future=False)
        if not isinstance(rule, Unique):
            aggs.extend(rule.aggregates(i))
    out = df.groupBy(by).agg(*aggs)
    for i, rule in enumerate(rules):
        if isinstance(rule, Unique):
            counts = _unique_counts(df, rule, [by])
            out = out.join(counts.select(by, F.col("_dup_keys").alias(f"_c{i}_dup_keys"),
                                         F.col("_dup_rows").alias(f"_c{i}_dup_rows")), by)
    return out


def measured_results(measures: DataFrame, rules: Sequence) -> DataFrame:
    """The results :func:`run_checks` gives over all rows behind ``measures``.

    A recency rule that ignores the future sees the latest time of each measured
    value, so these should be as fine as the rule's column.
    """
    aggs = [F.coalesce(F.sum("_rows"), F.lit(0)).alias("_rows")]
    for i, rule in enumerate(rules):
        own = [c for c in measures.columns if c.startswith(f"_c{i}_")]
        if isinstance(rule, Recency):
            aggs.extend(replace(rule, column=own[0]).aggregates(i))
        else:
            aggs.extend(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in own)
    total = measures.agg(*aggs)
    plain = [_result_struct(rule, i) for i, rule in enumerate(rules) if not isinstance(rule, Unique)]
    out = total.select(F.inline(F.array(*plain)))
    for i, rule in enumerate(rules):
        if isinstance(rule, Unique):
            out = out.unionByName(_unique_results(total.select("_rows", *(
                F.col(f"_c{i}{c}").alias(c) for c in ("_dup_keys", "_dup_rows"))), rule, ()))
    return out


def gate(results: DataFrame, what: str = "checks") -> list:
    """Raise :class:`CheckFailed` unless every result passed.

    Collects only the names of failed checks, however many series failed them.
    """
    failed = results.filter(~F.col("passed")).select("check_name").distinct().collect()
    if failed:
        names = sorted(r["check_name"] for r in failed)
        raise CheckFailed(f"{what} failed: {', '.join(names)}")
    return failed


def passing_keys(results: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Series whose every check passed, to gate later steps by a semi join."""
    return (results.groupBy(*keys).agg(F.bool_and("passed").alias("_ok"))
            .filter("_ok").select(*keys))


def freshness(df: DataFrame, as_of, warn_hours: float, error_hours: float,
              keys: Sequence[str] = ("station_id",), column: str = "ts_utc") -> DataFrame:
    """Age of each series' newest ``column`` value, graded pass/warn/error.

    Age is negative when the newest value lies after ``as_of``.
    """
    latest = df.groupBy(*keys).agg(F.max(column).alias("latest"))
    seconds = (F.unix_micros(_ts(as_of).cast("timestamp"))
               - F.unix_micros(F.col("latest").cast("timestamp"))) / 1e6
    age = seconds / 3600.0
    status = (F.when(age > error_hours, "error").when(age > warn_hours, "warn")
              .otherwise("pass"))
    return latest.select(*keys, F.col("latest").cast("timestamp_ntz").alias("latest"),
                         age.alias("age_hours"), status.alias("status"))


def day_coverage(hourly: DataFrame, keys: Sequence[str] = ("station_id",),
                 column: str = "temperature_2m") -> DataFrame:
    """Hours present per series and UTC day, against the 24 a full day has.

    The daily rollup counts partial days as they are; this report shows which
    days are partial and how many hours carry a value of ``column``.
    """
    day = F.to_date(F.col("ts_utc")).cast("timestamp_ntz")
    hour = F.date_trunc("hour", F.col("ts_utc").cast("timestamp"))
    agg = hourly.groupBy(*keys, day.alias("day_utc")).agg(
        F.count_distinct(hour).alias("hours_present"),
        F.count_distinct(F.when(F.col(column).isNotNull(), hour)).alias("hours_with_value"))
    return agg.select(*keys, "day_utc", "hours_present", "hours_with_value",
                      (F.lit(24) - F.col("hours_present")).alias("missing_hours"),
                      ((F.col("hours_present") == 24) & (F.col("hours_with_value") == 24))
                      .alias("complete"))


# -- schema contracts -------------------------------------------------------

def type_name(dtype: DataType) -> str:
    """DDL name of a type, upper case: BIGINT, DOUBLE, TIMESTAMP_NTZ, ..."""
    return dtype.simpleString().upper()


def contract_rows(actual: StructType, contract: StructType) -> list[tuple]:
    """(column, expected, actual, status) for the union of column names.

    Names compare exactly; nullability is ignored.
    """
    expected = {f.name: type_name(f.dataType) for f in contract.fields}
    found = {f.name: type_name(f.dataType) for f in actual.fields}
    names = [f.name for f in contract.fields] + [n for n in found if n not in expected]
    rows = []
    for name in names:
        e, a = expected.get(name), found.get(name)
        if e is None:
            status = "extra"
        elif a is None:
            status = "missing"
        elif e != a:
            status = "type_mismatch"
        else:
            status = "ok"
        rows.append((name, e, a, status))
    return rows


def contract_report(spark: SparkSession, tables: dict[str, StructType],
                    contract: StructType) -> DataFrame:
    """One row per (table, column) comparing each table's schema to ``contract``."""
    rows = [(table, *row) for table, schema in tables.items()
            for row in contract_rows(schema, contract)]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, expected_type string, "
              "actual_type string, status string")


def enforce_contract(df: DataFrame, contract: StructType) -> DataFrame:
    """Return ``df`` unchanged if its columns match ``contract``, else raise.

    Run before a write so that drift stops the write.
    """
    bad = [r for r in contract_rows(df.schema, contract) if r[3] != "ok"]
    if bad:
        detail = "; ".join(f"{n} {s} (expected {e}, got {a})" for n, e, a, s in bad)
        raise ContractError(f"schema contract violated: {detail}")
    return df


# -- suites -------------------------------------------------------------------

STAGED_COLUMNS = ["ts_utc", "latitude", "longitude", "temperature_2m",
                  "relative_humidity_2m", "precipitation", "wind_speed_10m"]

STAGED_RANGES = [("latitude", -90, 90), ("longitude", -180, 180),
                 ("temperature_2m", -80, 60), ("relative_humidity_2m", 0, 100),
                 ("precipitation", 0, 1000), ("wind_speed_10m", 0, 200)]

DAILY_COLUMNS = ["day_utc", "avg_temp_2m", "min_temp_2m", "max_temp_2m", "avg_wind_10m",
                 "total_precipitation"]

DAILY_RANGES = [("avg_temp_2m", -80, 60), ("min_temp_2m", -80, 60),
                ("max_temp_2m", -80, 60), ("avg_wind_10m", 0, 150),
                ("total_precipitation", 0, 1000)]


def raw_basic_suite() -> list:
    """Blocking checks on raw rows: time and temperature present, temperature
    plausible for 99 % of values."""
    return [NotNull("ts_utc", "ts_utc_not_null"),
            NotNull("temperature_2m", "temperature_not_null"),
            InRange("temperature_2m", -50, 60, 0.99, "temperature_between")]


def source_suite() -> list:
    """Checks declared on the raw source: time, temperature and
    precipitation present."""
    return [NotNull(c) for c in ("ts_utc", "temperature_2m", "precipitation")]


def raw_temperature_suite() -> list:
    return [NotNull("temperature_2m", "temperature_not_null")]


def staging_suite(keys: Sequence[str] = ("station_id",)) -> list:
    """The fifteen staging tests."""
    return ([RowCount()]
            + [NotNull(c) for c in STAGED_COLUMNS]
            + [Unique((*keys, "ts_utc"))]
            + [InRange(c, lo, hi) for c, lo, hi in STAGED_RANGES])


def daily_suite(as_of, keys: Sequence[str] = ("station_id",), tolerance: float = 0.0) -> list:
    """The seventeen daily tests; ``tolerance`` relaxes min <= mean <= max."""
    tol = f" + {tolerance!r}" if tolerance else ""
    return ([RowCount(),
             Recency("day_utc", as_of, 1, False, "recency"),
             Recency("day_utc", as_of, 1, True, "recent_ignore_future")]
            + [NotNull(c) for c in DAILY_COLUMNS]
            + [Unique((*keys, "day_utc"))]
            + [InRange(c, lo, hi) for c, lo, hi in DAILY_RANGES]
            + [Expression("min_le_avg", f"min_temp_2m <= avg_temp_2m{tol}"),
               Expression("max_ge_avg", f"max_temp_2m{tol} >= avg_temp_2m")])

