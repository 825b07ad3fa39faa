"""A plain-Python statement of the reply rules, row by row, for tests."""

from __future__ import annotations

import contextlib
import datetime as dt
import json
import re

import duckdb
import pandas as pd

WS = " \t\n\r\f\v"
ALLOWED = {"clear", "cloudy", "rainy", "windy"}
DAY_RE = re.compile(r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2})(:\d{2})?(?:\.\d+)?"
                    r"(Z|[+-]\d{2}:\d{2})?)?$")


def compact(value) -> str:
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _no_constants(name):
    raise ValueError(name)


def strict(text):
    return json.loads(text, parse_constant=_no_constants)


def content(response):
    """(kind, text) of a reply body."""
    try:
        body = strict(response)
        message = body["choices"][0]["message"]
        if not isinstance(message, dict) or "content" not in message:
            return "absent", None
        value = message["content"]
    except (ValueError, KeyError, IndexError, TypeError):
        return "absent", None
    if value is None:
        return "null", None
    if isinstance(value, str):
        return "string", value
    if isinstance(value, list):
        parts = []
        for p in value:
            if isinstance(p, dict):
                t = p.get("text", "")
                parts.append(t if isinstance(t, str) else compact(t))
            elif isinstance(p, str):
                parts.append(p)
            else:
                parts.append(compact(p))
        return "parts", "".join(parts)
    return "other", None


FENCED = re.compile(r"```[^\n]*\n(.*?)(?:```)?", re.S)
OUTER_BRACKETS = re.compile(r"\[.*\]", re.S)


def extract(text):
    """The array in free-form text, or None: all of it, else its outermost brackets."""
    inside = FENCED.fullmatch(text.strip(WS))
    body = inside[1] if inside else text
    for candidate in [body, *OUTER_BRACKETS.findall(body)]:
        with contextlib.suppress(ValueError):
            if isinstance(value := strict(candidate.strip(WS)), list):
                return value
    return None


def _truthy_error(body):
    return isinstance(body, dict) and bool(body.get("error"))


def review(row):
    """(reason, array) of one reply row."""
    if row.http_status != 200:
        return "http", None
    try:
        body = strict(row.response)
    except ValueError:
        body = None
    if _truthy_error(body):
        return "error", None
    if not isinstance(body, dict):
        return "no_content", None
    kind, text = content(row.response)
    if kind not in ("string", "parts"):
        return "no_content", None
    arr = extract(text)
    if arr is None:
        return "no_array", None
    if len(arr) != len(row.input_days):
        return "length_mismatch", None
    return None, arr


def member(el, name):
    if not isinstance(el, dict) or el.get(name) is None:
        return None
    v = el[name]
    return v if isinstance(v, str) else compact(v)


def day_key(text):
    if text is None:
        return None
    m = DAY_RE.match(text.strip(WS))
    if not m:
        return None
    day, hm, sec, off = m.groups()
    try:
        base = dt.datetime.strptime(f"{day} {hm or '00:00'}{sec or ':00'}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    if off and off != "Z":
        sign = 1 if off[0] == "+" else -1
        hours, minutes = int(off[1:3]), int(off[4:6])
        if hours > 18:
            return None
        base -= sign * dt.timedelta(hours=hours, minutes=minutes)
    return base.strftime("%Y-%m-%d")


def load(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    replies = con.execute(f"SELECT * FROM '{data_dir}/replies.parquet'").fetchdf()
    daily = con.execute(f"""
        SELECT station_id, strftime(date_trunc('day', ts_utc), '%Y-%m-%d') AS day,
               avg(temperature_2m) AS avg_temp_2m, min(temperature_2m) AS min_temp_2m,
               max(temperature_2m) AS max_temp_2m, avg(wind_speed_10m) AS avg_wind_10m,
               sum(precipitation) AS total_precipitation
        FROM '{data_dir}/staged_hourly.parquet' GROUP BY 1, 2""").fetchdf()
    return replies, daily


def elements(replies):
    out, verdicts = [], {}
    for row in replies.itertuples(index=False):
        reason, arr = review(row)
        verdicts[row.request_id] = reason
        if arr is None:
            continue
        for pos, el in enumerate(arr):
            out.append((row.request_id, row.station_id, pos, member(el, "day_utc"),
                        member(el, "label"), member(el, "summary")))
    return out, verdicts


def attach(replies, rows, verdicts, only=None):
    by_day = {}
    for r in rows:
        if r[3] is not None:
            by_day.setdefault((r[0], r[3]), []).append(r)
    out = []
    for row in replies.itertuples(index=False):
        if verdicts[row.request_id] is not None or (only and row.request_id not in only):
            continue
        for day in row.input_days:
            matches = by_day.get((row.request_id, day), [])
            if not matches:
                out.append((row.request_id, row.station_id, day, None, None))
            for m in matches:
                out.append((row.request_id, row.station_id, day, m[4], m[5]))
    return out


def newest(replies, verdicts):
    ok = replies[replies["request_id"].map(lambda r: verdicts[r] is None)]
    ok = ok.sort_values(["requested_at", "request_id"], ascending=False)
    return set(ok.groupby("station_id").head(1)["request_id"])


def enriched(data_dir):
    replies, daily = load(data_dir)
    rows, verdicts = elements(replies)
    chosen = newest(replies, verdicts)
    labelled = attach(replies, rows, verdicts, chosen)
    measures = {(r.station_id, r.day): r for r in daily.itertuples(index=False)}
    out = []
    for req, station, day, label, summary in labelled:
        d = measures.get((station, day))
        vals = [None] * 5 if d is None else [d.avg_temp_2m, d.min_temp_2m, d.max_temp_2m,
                                              d.avg_wind_10m, d.total_precipitation]
        out.append((station, req, day, *vals, label, summary))
    return replies, daily, verdicts, chosen, out


def frame(rows, columns):
    return pd.DataFrame(rows, columns=columns)
