"""Forecast-service payloads: fetching, parsing, flattening and loading.

A payload body is a JSON object whose ``hourly`` member holds parallel
arrays: ``time`` (``yyyy-MM-ddTHH:mm``, UTC) and one array per measure.
Bodies are parsed once into a variant; array lengths, members and elements
are read from it with built-in expressions, so the whole path stays in the
JVM.  Station and coordinates always come from the request row, never from
the body.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.functions.dates import parse_hour
from cumulus.functions.replies import json_document

# Measures requested from the forecast service, in table order.
HOURLY_FIELDS = ["temperature_2m", "relative_humidity_2m", "precipitation", "wind_speed_10m"]

# Rejection reasons, in the order they are tested.
REASONS = ["http_status", "no_body", "invalid_json", "no_hourly", "no_time", "missing_field",
           "length_mismatch"]

PAYLOAD_COLUMNS = ["fetch_id", "station_id", "latitude", "longitude", "fetched_at",
                   "received_at", "http_status", "body"]


# -- fetching ---------------------------------------------------------------

class HttpTransport:
    """GETs the forecast endpoint with the standard library.

    Returns ``(status, body)``; an HTTP error keeps its status and body, a
    network error gives status 0 and no body.  Picklable, so it runs on
    executors.
    """

    def __init__(self, endpoint: str, timeout: float = 30.0):
        self.endpoint = endpoint
        self.timeout = timeout

    def __call__(self, params: dict) -> tuple[int, str | None]:
        url = f"{self.endpoint}?{urllib.parse.urlencode(params)}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return 0, None


def request_params(latitude: float, longitude: float, past_days: int | None,
                   forecast_days: int | None, fields: Sequence[str] = HOURLY_FIELDS) -> dict:
    """Query parameters of one hourly request in UTC."""
    params = {"latitude": latitude, "longitude": longitude, "hourly": ",".join(fields),
              "timezone": "UTC"}
    if past_days is not None:
        params["past_days"] = int(past_days)
    if forecast_days is not None:
        params["forecast_days"] = int(forecast_days)
    return params


def fetch_payloads(stations: DataFrame, transport: Callable[[dict], tuple[int, str | None]],
                   concurrency: int = 8) -> DataFrame:
    """One request per station row; the reply body is kept as text.

    ``stations`` needs ``station_id, latitude, longitude`` and may carry
    ``past_days`` and ``forecast_days``.  Requests run on executors, at most
    ``concurrency`` at a time (one per partition).  A remote call inside a
    lazy plan repeats on every action, so persist the result once (the
    callers write it to a table) before using it twice.
    """
    cols = stations.columns
    past = F.col("past_days") if "past_days" in cols else F.lit(None).cast("int")
    ahead = F.col("forecast_days") if "forecast_days" in cols else F.lit(None).cast("int")
    requests = stations.select("station_id", "latitude", "longitude",
                               past.alias("past_days"), ahead.alias("forecast_days"))

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                params = request_params(
                    row.latitude, row.longitude,
                    None if pd.isna(row.past_days) else row.past_days,
                    None if pd.isna(row.forecast_days) else row.forecast_days)
                fetched = dt.datetime.now(dt.timezone.utc)
                status, body = transport(params)
                received = dt.datetime.now(dt.timezone.utc)
                out.append((int(row.station_id), float(row.latitude), float(row.longitude),
                            pd.Timestamp(fetched), pd.Timestamp(received), int(status), body))
            yield pd.DataFrame(out, columns=["station_id", "latitude", "longitude",
                                             "fetched_at", "received_at", "http_status",
                                             "body"])

    schema = ("station_id BIGINT, latitude DOUBLE, longitude DOUBLE, fetched_at TIMESTAMP, "
              "received_at TIMESTAMP, http_status INT, body STRING")
    fetched = requests.repartition(concurrency).mapInPandas(call, schema)
    fetch_id = F.xxhash64("station_id", "fetched_at").bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    return fetched.select(fetch_id.alias("fetch_id"), *[c for c in
                                                       ["station_id", "latitude", "longitude",
                                                        "fetched_at", "received_at",
                                                        "http_status", "body"]])


# -- parsing ----------------------------------------------------------------

def _arr(v: Column, path: str, element: str = "variant") -> Column:
    return F.try_variant_get(v, path, f"array<{element}>")


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Classify each fetch and measure its arrays.

    Repeated deliveries of a fetch count once.  Adds ``usable`` (status 200,
    a body that is valid JSON, and an object ``hourly``), ``reason`` (the
    first failing test, null when usable), ``n_times`` (length of
    ``hourly.time``; 0 when usable without one, null when unusable) and the
    lengths of the measure arrays (null when absent).  The parsed body is
    kept as the variant column ``_v`` for later steps.
    """
    body = F.col("body")
    v = json_document(body)
    # Repeated deliveries are identical rows: a hash aggregate on all columns
    # removes them without sorting the bodies.
    df = payloads.select(*PAYLOAD_COLUMNS).distinct().withColumn("_v", v)
    hourly_kind = F.schema_of_variant(F.try_variant_get(F.col("_v"), "$.hourly", "variant"))
    has_hourly = F.coalesce(hourly_kind.startswith("OBJECT"), F.lit(False))
    status_ok = F.coalesce(F.col("http_status") == 200, F.lit(False))
    reason = (F.when(~status_ok, "http_status")
              .when(body.isNull(), "no_body")
              .when(F.col("_v").isNull(), "invalid_json")
              .when(~has_hourly, "no_hourly"))
    df = df.withColumn("reason", reason).withColumn("usable", F.col("reason").isNull())
    n_time = F.array_size(_arr(F.col("_v"), "$.hourly.time"))
    df = df.withColumn("n_times", F.when(F.col("usable"), F.coalesce(n_time, F.lit(0)))
                       .cast("int"))
    for field, name in zip(HOURLY_FIELDS, ["n_temperature", "n_humidity", "n_precipitation",
                                           "n_wind"]):
        df = df.withColumn(name, F.array_size(_arr(F.col("_v"), f"$.hourly.{field}"))
                           .cast("int"))
    return df


def quarantine_reasons(parsed: DataFrame) -> DataFrame:
    """Fetches that cannot be ingested or ingest with gaps, with the first
    reason that applies, and whether they arrived over an hour late."""
    lengths = ["n_temperature", "n_humidity", "n_precipitation", "n_wind"]
    missing = F.lit(False)
    mismatch = F.lit(False)
    for n in lengths:
        missing = missing | F.col(n).isNull()
        mismatch = mismatch | (F.col(n) != F.col("n_times"))
    reason = F.coalesce(F.col("reason"),
                        F.when(F.col("n_times") == 0, "no_time")
                        .when(missing, "missing_field")
                        .when(mismatch, "length_mismatch"))
    late = F.col("received_at") > F.col("fetched_at") + F.make_dt_interval(F.lit(0), F.lit(1))
    return (parsed.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("fetch_id", "station_id", "http_status", "reason",
                    F.coalesce(late, F.lit(False)).alias("received_late")))


def explode_hourly(parsed: DataFrame) -> DataFrame:
    """One row per element of ``hourly.time`` of each usable fetch.

    ``pos`` is the element index; each measure is the element at ``pos`` of
    its array, null when the array is absent, shorter, or null there;
    elements beyond the length of ``time`` are dropped.
    """
    usable = parsed.filter("usable")
    v = F.col("_v")
    arrays = [_arr(v, f"$.hourly.{f}", "double").alias(f"_{f}") for f in HOURLY_FIELDS]
    # The arrays are read from the body once per payload, in a projection of
    # their own: expressions written next to the generator would be evaluated
    # once per exploded element instead.
    prepared = usable.select("fetch_id", "station_id", "latitude", "longitude", "fetched_at",
                             _arr(v, "$.hourly.time", "string").alias("_time"), *arrays)
    kept = [c for c in prepared.columns if c != "_time"]
    flat = prepared.select(*kept, F.posexplode("_time").alias("pos", "time_text"))
    return flat.select(
        "fetch_id", F.col("pos").cast("int").alias("pos"), "station_id", "time_text",
        parse_hour("time_text").alias("ts_utc"), "latitude", "longitude",
        *[F.get(F.col(f"_{f}"), F.col("pos")).alias(f) for f in HOURLY_FIELDS],
        "fetched_at")


EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in kilometres."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlon = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def grid_drift(parsed: DataFrame) -> DataFrame:
    """Per station: how far the grid point a payload reports lies from the
    requested coordinates, over usable fetches that report one."""
    v = F.col("_v")
    lat = F.try_variant_get(v, "$.latitude", "double")
    lon = F.try_variant_get(v, "$.longitude", "double")
    drift = haversine_km(F.col("latitude"), F.col("longitude"), lat, lon)
    per_fetch = parsed.filter("usable").select("station_id", drift.alias("drift_km"))
    return (per_fetch.filter(F.col("drift_km").isNotNull()).groupBy("station_id")
            .agg(F.count("*").alias("fetches"), F.avg("drift_km").alias("mean_drift_km"),
                 F.max("drift_km").alias("max_drift_km")))


def row_id(*parts: Column | str) -> Column:
    """A row id that spells out the row's identity, so no two rows can share one."""
    return F.concat_ws("-", *[F.col(p) if isinstance(p, str) else p for p in parts])


def humidity_integer(col: Column | str) -> Column:
    """Humidity as BIGINT, rounded half away from zero."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, 0).cast("bigint")
