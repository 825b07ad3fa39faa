"""Declared schemas of the stored tables and of derived results."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, DataType, DateType, DoubleType,
                               IntegerType,
                               LongType, StringType, StructField, StructType, TimestampNTZType,
                               TimestampType)

_TYPES = {"BIGINT": LongType(), "INT": IntegerType(), "DOUBLE": DoubleType(), "DATE": DateType(),
          "STRING": StringType(), "BOOLEAN": BooleanType(), "TIMESTAMP": TimestampType(),
          "TIMESTAMP_NTZ": TimestampNTZType()}


def _type(name: str) -> DataType:
    name = name.strip().upper()
    if name.startswith("ARRAY<") and name.endswith(">"):
        return ArrayType(_type(name[6:-1]))
    return _TYPES[name]


def ddl(text: str) -> StructType:
    """A flat schema from ``name TYPE, ...`` without needing a session."""
    fields = []
    for part in text.split(","):
        name, dtype = part.split(None, 1)
        fields.append(StructField(name, _type(dtype), True))
    return StructType(fields)

# Input tables, as stored.
STATIONS = ddl(
    "station_id BIGINT, station_name STRING, latitude DOUBLE, longitude DOUBLE, "
    "elevation_m DOUBLE, network STRING, poll_hour INT, past_days INT, forecast_days INT, "
    "active BOOLEAN, created_at TIMESTAMP")

PAYLOADS = ddl(
    "fetch_id BIGINT, station_id BIGINT, latitude DOUBLE, longitude DOUBLE, "
    "fetched_at TIMESTAMP, received_at TIMESTAMP, http_status INT, body STRING")

RAW_HOURLY = ddl(
    "row_id STRING, load_id BIGINT, station_id BIGINT, ts_utc TIMESTAMP_NTZ, "
    "latitude DOUBLE, longitude DOUBLE, temperature_2m DOUBLE, relative_humidity_2m BIGINT, "
    "precipitation DOUBLE, wind_speed_10m DOUBLE")

STAGED_HOURLY = ddl(
    "station_id BIGINT, ts_utc TIMESTAMP_NTZ, latitude DOUBLE, longitude DOUBLE, "
    "temperature_2m DOUBLE, relative_humidity_2m DOUBLE, precipitation DOUBLE, "
    "wind_speed_10m DOUBLE")

LOAD_RUNS = ddl(
    "event_id BIGINT, job_name STRING, station_id BIGINT, load_id BIGINT, status STRING, "
    "event_time TIMESTAMP, rows_written BIGINT, message STRING")

REPLIES = ddl(
    "request_id BIGINT, station_id BIGINT, requested_at TIMESTAMP, model STRING, "
    "input_days ARRAY<STRING>, http_status INT, response STRING")

TABLES = {
    "stations": STATIONS,
    "payloads": PAYLOADS,
    "raw_hourly": RAW_HOURLY,
    "staged_hourly": STAGED_HOURLY,
    "load_runs": LOAD_RUNS,
    "replies": REPLIES,
}

# Derived tables.
DAILY = ddl(
    "station_id BIGINT, day_utc TIMESTAMP_NTZ, avg_temp_2m DOUBLE, min_temp_2m DOUBLE, "
    "max_temp_2m DOUBLE, avg_wind_10m DOUBLE, total_precipitation DOUBLE")

ENRICHED = ddl(
    "station_id BIGINT, request_id BIGINT, day_utc STRING, avg_temp_2m DOUBLE, "
    "min_temp_2m DOUBLE, max_temp_2m DOUBLE, avg_wind_10m DOUBLE, total_precipitation DOUBLE, "
    "label STRING, summary STRING")

MODEL = ddl(
    "station_id BIGINT, trained BOOLEAN, strategy STRING, available_days BIGINT, "
    "required_days BIGINT, baseline_temp DOUBLE, mae DOUBLE, trained_points BIGINT, "
    "test_points BIGINT, coef DOUBLE, intercept DOUBLE, horizon_days BIGINT")

FORECAST = ddl(
    "station_id BIGINT, step INT, forecast_day_utc TIMESTAMP_NTZ, pred_avg_temp_2m DOUBLE")

def with_fields(schema: StructType, extra: str) -> StructType:
    """``schema`` followed by the fields of the ``name TYPE, ...`` list ``extra``."""
    return StructType(list(schema.fields) + list(ddl(extra).fields))


# Tables a reader may query before anything was loaded.
READABLE_BEFORE_FIRST_LOAD = {"daily": DAILY, "forecast": FORECAST, "enriched": ENRICHED}

# The hourly measures, in table order.
MEASURES = ["temperature_2m", "relative_humidity_2m", "precipitation", "wind_speed_10m"]

# The daily measures, in table order.
DAILY_MEASURES = ["avg_temp_2m", "min_temp_2m", "max_temp_2m", "avg_wind_10m",
                  "total_precipitation"]
