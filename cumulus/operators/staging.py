"""From the raw version log to the staging table.

The raw log holds one row per (load, station, hour); a later load revises
earlier hours.  Staging keeps exactly one row per station-hour: the version
from the highest load, ties broken by the highest row id.  Incremental
refreshes only re-read raw rows inside a lookback window behind each
station's latest staged hour and merge them into the existing table.

Every operator takes ``keys``, the series columns (``station_id`` by
default); the time column is ``ts_utc``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.operators.sizing import broadcast_if_small
from cumulus.schemas import STAGED_HOURLY

KEYS = ("station_id",)
EPOCH = "1970-01-01 00:00:00"

STAGED_COLUMNS = [f.name for f in STAGED_HOURLY.fields]
VALUE_COLUMNS = ["latitude", "longitude", "temperature_2m", "relative_humidity_2m",
                 "precipitation", "wind_speed_10m"]


def cast_hourly(raw: DataFrame, keys: Sequence[str] = KEYS,
                carry: Sequence[str] = ()) -> DataFrame:
    """Cast raw rows to the staged schema and drop the lineage columns.

    Values are not filtered or changed; humidity becomes a double.  Columns
    named in ``carry`` are kept after the staged ones.
    """
    extra = [k for k in keys if k != "station_id"]
    return raw.select(
        *[F.col(k) for k in extra],
        F.col("station_id").cast("bigint").alias("station_id"),
        F.col("ts_utc").cast("timestamp_ntz").alias("ts_utc"),
        *[F.col(c).cast("double").alias(c) for c in VALUE_COLUMNS],
        *[F.col(c) for c in carry],
    )


def latest_cutoffs(target: DataFrame, keys: Sequence[str] = KEYS,
                   lookback_days: int = 3) -> DataFrame:
    """Per series: its latest staged hour minus the lookback."""
    return (target.groupBy(*keys)
            .agg(F.max("ts_utc").alias("_latest"))
            .select(*keys, (F.col("_latest") - F.make_dt_interval(F.lit(lookback_days)))
                    .alias("_cutoff")))


def lookback_filter(raw: DataFrame, target: DataFrame, keys: Sequence[str] = KEYS,
                    lookback_days: int = 3) -> DataFrame:
    """Raw rows at or after their series' cutoff.

    The cutoff is the series' latest ``ts_utc`` in ``target`` minus
    ``lookback_days``; a series absent from the target starts at the epoch.
    The cutoffs (one row per series) are broadcast when their measured size
    allows, so the raw log is filtered where it is read and only rows inside
    the lookback reach a shuffle.
    """
    cutoffs = broadcast_if_small(latest_cutoffs(target, keys, lookback_days))
    joined = raw.join(cutoffs, list(keys), "left")
    cutoff = F.coalesce(F.col("_cutoff"), F.lit(EPOCH).cast("timestamp_ntz"))
    return joined.filter(F.col("ts_utc") >= cutoff).select(*raw.columns)


def latest_per_key(raw: DataFrame, keys: Sequence[str] = KEYS,
                   order: Sequence[Column] | None = None) -> DataFrame:
    """One whole row per series-hour: the newest version.

    Newest means highest ``load_id``, then highest ``row_id``.  A null in the
    newest version replaces older values.  The window partitions by series
    and hour, so even a very hot station spreads over many tasks; Spark
    applies the rank limit on both sides of the shuffle.
    """
    order = list(order) if order is not None else [F.col("load_id").desc(),
                                                   F.col("row_id").desc()]
    w = Window.partitionBy(*keys, "ts_utc").orderBy(*order)
    return (raw.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1).drop("_rank"))


def upsert_by_key(target: DataFrame, delta: DataFrame,
                  unique_key: Sequence[str] = ("station_id", "ts_utc")) -> DataFrame:
    """Target rows whose key is not in the delta, plus every delta row.

    ``delta`` is read twice (its keys and its rows): pass a stored frame.
    Only target rows on the UTC dates the delta touches take part in the
    anti join; rows of other dates pass through without a shuffle.
    """
    time_col = unique_key[-1]
    days = F.to_date(F.col(time_col))
    touched = broadcast_if_small(delta.select(days.alias("_day")).distinct())
    dated = target.withColumn("_day", days)
    untouched = dated.join(touched, "_day", "left_anti").drop("_day")
    candidates = dated.join(touched, "_day", "left_semi").drop("_day")
    keep = candidates.join(delta.select(*unique_key), list(unique_key), "left_anti")
    return untouched.unionByName(keep).unionByName(delta.select(*target.columns))


def full_refresh(raw: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """The staging table rebuilt from the whole raw log."""
    return cast_hourly(latest_per_key(raw, keys), keys)


def incremental_delta(raw: DataFrame, target: DataFrame, keys: Sequence[str] = KEYS,
                      lookback_days: int = 3) -> DataFrame:
    """The staged rows an incremental refresh writes: newest versions inside
    each series' lookback."""
    window = lookback_filter(raw, target, keys, lookback_days)
    return cast_hourly(latest_per_key(window, keys), keys)


def stage_hourly(raw: DataFrame, target: DataFrame | None, keys: Sequence[str] = KEYS,
                 lookback_days: int = 3,
                 materialize: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """The whole staging model.

    With no target this is a full refresh.  Otherwise the lookback delta is
    merged into the target by (series, hour); raw versions older than the
    lookback never change staging.  ``materialize`` (for example a table
    store's ``stage``) stores the delta once so the merge does not recompute
    it from the raw log.
    """
    if target is None:
        return full_refresh(raw, keys)
    delta = incremental_delta(raw, target, keys, lookback_days)
    if materialize is not None:
        delta = materialize(delta)
    return upsert_by_key(target.select(*delta.columns), delta, [*keys, "ts_utc"])


def incremental_and_full(raw: DataFrame, target: DataFrame, keys: Sequence[str] = KEYS,
                         lookback_days: int = 3,
                         materialize: Callable[[DataFrame], DataFrame] | None = None
                         ) -> tuple[DataFrame, DataFrame]:
    """The incremental refresh and the full rebuild from one shuffle of raw.

    Both pick a newest version per series-hour; the incremental pick only
    considers rows inside the lookback.  Ordering eligible rows first gives
    both picks from windows over the same partitioning.  ``materialize``
    stores the picked rows once, since both results and the merge read them.
    """
    cutoffs = broadcast_if_small(latest_cutoffs(target, keys, lookback_days))
    cutoff = F.coalesce(F.col("_cutoff"), F.lit(EPOCH).cast("timestamp_ntz"))
    marked = (raw.join(cutoffs, list(keys), "left")
              .withColumn("_in", F.col("ts_utc") >= cutoff).drop("_cutoff"))
    part = Window.partitionBy(*keys, "ts_utc")
    newest = [F.col("load_id").desc(), F.col("row_id").desc()]
    ranked = (marked
              .withColumn("_all", F.row_number().over(part.orderBy(*newest)))
              .withColumn("_inc", F.row_number().over(
                  part.orderBy(F.col("_in").desc(), *newest))))
    flags = (ranked.withColumn("_is_full", F.col("_all") == 1)
             .withColumn("_is_inc", (F.col("_inc") == 1) & F.col("_in"))
             .filter(F.col("_is_full") | F.col("_is_inc")))
    picked = cast_hourly(flags, keys, carry=("_is_full", "_is_inc"))
    if materialize is not None:
        picked = materialize(picked)
    full = picked.filter("_is_full").drop("_is_full", "_is_inc")
    delta = picked.filter("_is_inc").drop("_is_full", "_is_inc")
    inc = upsert_by_key(target.select(*delta.columns), delta, [*keys, "ts_utc"])
    return inc, full


def staging_diff(incremental: DataFrame, full: DataFrame,
                 keys: Sequence[str] = KEYS) -> DataFrame:
    """Keys where two staging tables disagree.

    One row per series-hour present in only one table, or present in both
    with a value unequal (two nulls are equal).  ``differs`` lists the
    unequal columns in table order.
    """
    key = [*keys, "ts_utc"]
    a = incremental.select(*key, *[F.col(c).alias(f"i_{c}") for c in VALUE_COLUMNS],
                           F.lit(True).alias("in_incremental"))
    b = full.select(*key, *[F.col(c).alias(f"f_{c}") for c in VALUE_COLUMNS],
                    F.lit(True).alias("in_full"))
    joined = a.join(b, key, "full_outer")
    both = F.col("in_incremental").isNotNull() & F.col("in_full").isNotNull()
    unequal = [F.when(~F.col(f"i_{c}").eqNullSafe(F.col(f"f_{c}")), F.lit(c))
               for c in VALUE_COLUMNS]
    differs = F.when(both, F.concat_ws(",", *unequal))
    out = joined.select(
        *key,
        F.coalesce("in_incremental", F.lit(False)).alias("in_incremental"),
        F.coalesce("in_full", F.lit(False)).alias("in_full"),
        differs.alias("differs"),
    )
    return out.filter(~F.col("in_incremental") | ~F.col("in_full") | (F.col("differs") != ""))
