"""Labelling daily rows with a chat model, and reading its replies.

Requests are built per station from its newest daily rows, sent through an
injected client on executors, and stored in the shape of the ``replies``
table.  Stored replies are validated and unpacked with column expressions
(:mod:`cumulus.functions.replies`), joined back to the requested days and
gated.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import http.client
import json
import os
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cumulus.functions import replies as rf
from cumulus.functions.dates import day_key
from cumulus.functions.labels import MODEL_LABELS, rule_label
from cumulus.operators.reports import latest_days

KEYS = ("station_id",)

SYSTEM_MESSAGE = (
    "You label daily weather observations. Reply with JSON only: an array with exactly one "
    "object per input row, in the same order.")

USER_TEMPLATE = (
    "Here are {n} daily weather rows as a JSON array, newest first:\n{rows}\n"
    "Return a JSON array of the same length. For each row give an object with day_utc copied "
    "exactly from the input, label set to one of clear, cloudy, rainy, windy, and summary: a "
    "French sentence of at most 20 words describing the day.")


# -- requests ---------------------------------------------------------------

def build_prompts(daily: DataFrame, keys: Sequence[str] = KEYS, n: int = 30,
                  batch_size: int = 30) -> DataFrame:
    """One labelling request per series and batch of its ``n`` newest days.

    Each request packs at most ``batch_size`` rows, newest first, as a JSON
    array (nulls written as JSON null) into a system and a user message.
    Groups are bounded by ``batch_size``.
    """
    newest = latest_days(daily, keys, n).withColumn(
        "batch", ((F.col("day_rank") - 1) / batch_size).cast("int"))
    obj = F.struct(F.date_format("day_utc", "yyyy-MM-dd").alias("day_utc"), "avg_temp_2m",
                   "min_temp_2m", "max_temp_2m", "avg_wind_10m", "total_precipitation")
    grouped = newest.groupBy(*keys, "batch").agg(
        F.sort_array(F.collect_list(F.struct("day_rank", obj.alias("o")))).alias("_rows"))
    rows = F.transform("_rows", lambda r: r["o"])
    rows_json = F.to_json(rows, {"ignoreNullFields": "false"})
    user = F.format_string(USER_TEMPLATE.replace("{n}", "%d").replace("{rows}", "%s"),
                           F.size("_rows"), rows_json)
    return grouped.select(
        *keys, "batch",
        F.size("_rows").cast("int").alias("n_rows"),
        F.element_at(rows, 1)["day_utc"].alias("newest_day"),
        F.element_at(rows, -1)["day_utc"].alias("oldest_day"),
        rows_json.alias("rows_json"),
        F.transform(rows, lambda r: r["day_utc"]).alias("input_days"),
        F.lit(SYSTEM_MESSAGE).alias("system_message"),
        user.alias("user_message"))


class HttpChatClient:
    """POSTs one chat-completion request; returns ``(status, body)``.

    An HTTP error keeps its status and body; a timeout or another network error
    gives status 0 and an empty body, so the reply is quarantined like any bad one.
    The bearer token is read from the environment variable ``token_env`` on
    the executor that sends the request, so it never travels in a column.
    """

    def __init__(self, endpoint: str, model: str, token_env: str = "CHAT_API_TOKEN",
                 temperature: float = 0.2, max_tokens: int = 700, timeout: float = 120.0):
        self.endpoint = endpoint
        self.model = model
        self.token_env = token_env
        self.temperature = temperature
        self.max_tokens = max_tokens
        self.timeout = timeout

    def __call__(self, system: str, user: str) -> tuple[int, str]:
        token = os.environ.get(self.token_env)
        if not token:
            raise RuntimeError(f"environment variable {self.token_env} is not set")
        payload = {"model": self.model, "temperature": self.temperature,
                   "max_tokens": self.max_tokens,
                   "messages": [{"role": "system", "content": system},
                                {"role": "user", "content": user}]}
        req = urllib.request.Request(
            self.endpoint, data=json.dumps(payload).encode("utf-8"), method="POST",
            headers={"Authorization": f"Bearer {token}", "Content-Type": "application/json"})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (OSError, http.client.HTTPException):
            return 0, ""


class ReplyLedger:
    """Answers kept one by one in a folder that all machines share.

    An answer is on disk before the next request is sent.  A task that is killed, or a
    whole job started again, finds the answers it had and sends only the other
    requests.  Only answers with status 200 are kept; failed requests are sent again.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def answer(self, model: str, system: str, user: str,
               client: Callable[[str, str], tuple[int, str]]) -> tuple[dt.datetime, int, str]:
        """When the request was sent, and its status and body; sent only if unanswered."""
        files, folder = (FileSystem.from_uri(self.folder) if "://" in self.folder or
                         self.folder.startswith("file:") else (LocalFileSystem(), self.folder))
        request = json.dumps([model, system, user])
        path = f"{folder}/{hashlib.sha256(request.encode()).hexdigest()}.json"
        if files.get_file_info(path).type == FileType.File:
            with files.open_input_stream(path) as stream:
                asked, status, body = json.loads(stream.read())
            return dt.datetime.fromisoformat(asked), status, body
        asked = dt.datetime.now(dt.timezone.utc)
        status, body = client(system, user)
        if status == 200:
            files.create_dir(folder)
            draft = f"{path}.{uuid.uuid4().hex}"
            with files.open_output_stream(draft) as stream:
                stream.write(json.dumps([asked.isoformat(), status, body]).encode())
            files.move(draft, path)            # readers never see half an answer
        return asked, status, body


def complete_prompts(prompts: DataFrame, client: Callable[[str, str], tuple[int, str]],
                     model: str, keys: Sequence[str] = KEYS, concurrency: int = 8,
                     ledger: ReplyLedger | None = None) -> DataFrame:
    """Send each request through ``client`` and keep the raw reply.

    Runs on executors, at most ``concurrency`` requests at a time.  The
    result has the columns of the ``replies`` table, so stored and live
    replies are read the same way.  Remote calls repeat on every action of a lazy
    plan and when a task is retried, except for requests that a ``ledger`` holds
    the answer to.
    """
    cols = [*keys, "batch", "input_days", "system_message", "user_message"]

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                if ledger is None:
                    asked = dt.datetime.now(dt.timezone.utc)
                    status, body = client(row.system_message, row.user_message)
                else:
                    asked, status, body = ledger.answer(model, row.system_message,
                                                        row.user_message, client)
                out.append((int(row.station_id), int(row.batch), pd.Timestamp(asked),
                            list(row.input_days), int(status), body))
            yield pd.DataFrame(out, columns=["station_id", "batch", "requested_at",
                                             "input_days", "http_status", "response"])

    schema = ("station_id BIGINT, batch INT, requested_at TIMESTAMP, input_days ARRAY<STRING>, "
              "http_status INT, response STRING")
    answered = prompts.select(*cols).repartition(concurrency).mapInPandas(call, schema)
    request_id = (F.xxhash64("station_id", "batch", "requested_at")
                  .bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)))
    return answered.select(request_id.alias("request_id"), "station_id", "requested_at",
                           F.lit(model).alias("model"), "input_days", "http_status",
                           "response")


# -- replies ----------------------------------------------------------------

def flatten_replies(replies: DataFrame) -> DataFrame:
    """``request_id, station_id, content_kind, content_text`` per reply."""
    flat = rf.flatten_content("response")
    return replies.select("request_id", "station_id", flat["content_kind"].alias("content_kind"),
                          flat["content_text"].alias("content_text"))


def extracted_arrays(flat: DataFrame) -> DataFrame:
    """The JSON array recovered from each non-null content text."""
    arr = rf.extract_json_array("content_text")
    return (flat.filter(F.col("content_text").isNotNull())
            .select("request_id", arr.alias("array_json"))
            .select("request_id", F.col("array_json").isNotNull().alias("ok"),
                    F.json_array_length("array_json").cast("int").alias("n_elements"),
                    "array_json"))


def _truthy(v: Column) -> Column:
    """Python-style truthiness of a JSON value (absent counts as false)."""
    text = F.to_json(v)
    return v.isNotNull() & ~text.isin("null", "false", "0", "0.0", '""', "[]", "{}")


def review_replies(replies: DataFrame) -> DataFrame:
    """Each reply with its verdict.

    Adds ``reason`` (null when accepted): ``http`` (status not 200),
    ``error`` (a truthy ``error`` member), ``no_content`` (the body is not
    a JSON object or content is neither a string nor a list of parts),
    ``no_array`` (no JSON array in the content) or ``length_mismatch``
    (array length differs from the number of requested days).  Adds
    ``array_json`` for accepted replies.
    """
    body = rf.json_document("response")
    is_object = F.coalesce(F.schema_of_variant(body).startswith("OBJECT"), F.lit(False))
    error = _truthy(F.try_variant_get(body, "$.error", "variant"))
    content = rf.reply_content("response")
    kind = rf.content_kind(content)
    text = rf.content_text(content, "response")
    df = replies.select("*", is_object.alias("_obj"), error.alias("_err"), kind.alias("_kind"),
                        text.alias("_text"))
    df = df.withColumn("_arr", F.when(F.col("_kind").isin("string", "parts"),
                                      rf.extract_json_array("_text")))
    reason = (F.when(F.coalesce(F.col("http_status") != 200, F.lit(True)), "http")
              .when(F.col("_obj") & F.col("_err"), "error")
              .when(~F.col("_obj") | ~F.col("_kind").isin("string", "parts"), "no_content")
              .when(F.col("_arr").isNull(), "no_array")
              .when(F.json_array_length("_arr") != F.size("input_days"), "length_mismatch"))
    return (df.withColumn("reason", reason)
            .withColumn("array_json", F.when(F.col("reason").isNull(), F.col("_arr")))
            .drop("_obj", "_err", "_kind", "_text", "_arr"))


def reply_elements(reviewed: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per element of each accepted reply's array, with the reply's ``carry`` columns."""
    accepted = reviewed.filter(F.col("reason").isNull())
    members = rf.object_members("array_json", ("day_utc", "label", "summary"))
    exploded = accepted.select("request_id", "station_id", *carry,
                               F.posexplode(members).alias("pos", "_el"))
    return exploded.select("request_id", "station_id", F.col("pos").cast("int").alias("pos"),
                           "_el.day_utc", "_el.label", "_el.summary", *carry)


def labelled_days(reviewed: DataFrame, allowed: Sequence[str] = tuple(MODEL_LABELS)) -> DataFrame:
    """The requested days that each accepted reply gave an allowed label, one row each.

    ``label`` and ``summary`` come from the first element for the day; ``labels``
    lists the different labels that the reply gave it.
    """
    elements = reply_elements(reviewed, carry=("requested_at", "input_days"))
    valid = elements.filter(F.col("label").isin(*allowed)
                            & F.array_contains("input_days", F.col("day_utc")))
    return valid.groupBy("station_id", "day_utc", "request_id", "requested_at").agg(
        F.min_by(F.struct("label", "summary"), "pos").alias("first"),
        F.sort_array(F.collect_set("label")).alias("labels")).select(
        "station_id", "day_utc", "request_id", "requested_at", "first.*", "labels")


def label_history(days: DataFrame) -> DataFrame:
    """The newest label of every station-day, from rows of :func:`labelled_days`."""
    newest = F.max_by(F.struct("request_id", "label", "summary"),
                      F.struct("requested_at", "request_id"))
    given = F.size(F.array_distinct(F.flatten(F.collect_set("labels"))))
    return days.groupBy("station_id", "day_utc").agg(
        newest.alias("newest"), F.count_distinct("request_id").alias("requests"),
        given.cast("bigint").alias("distinct_labels")).select(
        "station_id", "day_utc", "newest.*", "requests", "distinct_labels")


def token_use(reviewed: DataFrame) -> DataFrame:
    """Tokens that requests used per model and UTC date, and those of rejected replies.

    A count that is absent or no whole number of at least zero is unknown and adds
    nothing.
    """
    body = rf.json_document("response")

    def tokens(name: str) -> Column:
        count = F.try_variant_get(body, f"$.usage.{name}", "variant")
        number = F.when(F.schema_of_variant(count) == "BIGINT",
                        F.try_variant_get(count, "$", "bigint"))
        return F.when(number >= 0, number).alias(name)

    counts = reviewed.select("model", F.to_date("requested_at").alias("day"),
                             F.col("reason").isNull().alias("ok"), tokens("prompt_tokens"),
                             tokens("completion_tokens"))
    both = [F.coalesce(c, F.lit(0)) for c in ("prompt_tokens", "completion_tokens")]
    unknown = F.col("prompt_tokens").isNull() | F.col("completion_tokens").isNull()
    return counts.groupBy("model", "day").agg(
        F.count("*").alias("requests"), F.count_if("ok").alias("accepted"),
        F.sum(both[0]).alias("prompt_tokens"), F.sum(both[1]).alias("completion_tokens"),
        F.sum(F.when(F.col("ok"), 0).otherwise(both[0] + both[1])).alias("rejected_tokens"),
        F.count_if(unknown).alias("unknown_usage"))


def element_day_keys(elements: DataFrame) -> DataFrame:
    """Each element's day as given and normalised to a UTC ``yyyy-MM-dd``."""
    return elements.select("request_id", "pos", F.col("day_utc").alias("day_text"),
                           day_key("day_utc").alias("day_key"))


def attach_labels(reviewed: DataFrame, elements: DataFrame) -> DataFrame:
    """Every requested day of each accepted reply with the labels returned
    for exactly that day string.

    A day matched by k elements gives k rows, an unmatched day one row with
    null label and summary; elements for other days give no row.
    """
    days = (reviewed.filter(F.col("reason").isNull())
            .select("request_id", "station_id", F.explode("input_days").alias("day_utc")))
    labels = elements.filter(F.col("day_utc").isNotNull()).select(
        "request_id", "day_utc", "label", "summary")
    return days.join(labels, ["request_id", "day_utc"], "left").select(
        "request_id", "station_id", "day_utc", "label", "summary")


def newest_accepted(reviewed: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Per series, the accepted request with the greatest ``requested_at``,
    then the greatest ``request_id``."""
    w = Window.partitionBy(*keys).orderBy(F.col("requested_at").desc(),
                                          F.col("request_id").desc())
    return (reviewed.filter(F.col("reason").isNull())
            .withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank"))


def enrich(labelled: DataFrame, daily: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Labelled request days with the daily measures of the same day.

    ``day_utc`` stays the requested day string; the measures come from the
    daily row whose day formatted ``yyyy-MM-dd`` equals it, null otherwise.
    """
    measures = daily.select(*keys, F.date_format("day_utc", "yyyy-MM-dd").alias("day_utc"),
                            "avg_temp_2m", "min_temp_2m", "max_temp_2m", "avg_wind_10m",
                            "total_precipitation")
    return labelled.join(measures, [*keys, "day_utc"], "left").select(
        *keys, "request_id", "day_utc", "avg_temp_2m", "min_temp_2m", "max_temp_2m",
        "avg_wind_10m", "total_precipitation", "label", "summary")


def enrichment_stats(enriched: DataFrame, requests: DataFrame,
                     keys: Sequence[str] = KEYS) -> DataFrame:
    """Input, labelled, unlabelled and persisted rows per series."""
    counts = enriched.groupBy(*keys, "request_id").agg(
        F.count("label").alias("enriched_rows"),
        F.count_if(F.col("label").isNull()).alias("null_labels"),
        F.count("*").alias("persisted_rows"))
    sizes = requests.select("request_id", F.size("input_days").cast("bigint").alias("input_rows"))
    return counts.join(sizes, "request_id").select(
        *keys, "request_id", "input_rows", "enriched_rows", "null_labels", "persisted_rows")


def label_gate(enriched: DataFrame, series: DataFrame, keys: Sequence[str] = KEYS,
               allowed: Sequence[str] = tuple(MODEL_LABELS), max_null_rate: float = 0.01
               ) -> DataFrame:
    """Per series: rows present, only allowed labels (exact), few nulls.

    ``series`` lists the series to judge; one without enriched rows fails
    with a null rate of 1.0.
    """
    label = F.col("label")
    counts = enriched.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.count_if(label.isNotNull() & ~label.isin(*allowed)).alias("invalid_labels"),
        F.count_if(label.isNull()).alias("null_labels"))
    out = series.select(*keys).distinct().join(counts, list(keys), "left")
    rows = F.coalesce("row_count", F.lit(0)).cast("bigint")
    invalid = F.coalesce("invalid_labels", F.lit(0)).cast("bigint")
    nulls = F.coalesce("null_labels", F.lit(0)).cast("bigint")
    rate = F.when(rows == 0, F.lit(1.0)).otherwise(nulls / rows)
    return out.select(*keys, rows.alias("row_count"), invalid.alias("invalid_labels"),
                      nulls.alias("null_labels"), rate.alias("null_rate"),
                      ((rows > 0) & (invalid == 0) & (rate <= max_null_rate)).alias("passed"))


def rule_vs_model(enriched: DataFrame, daily: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Agreement between model labels and rule labels on the same days."""
    rules = daily.select(*keys, F.date_format("day_utc", "yyyy-MM-dd").alias("day_utc"),
                         rule_label().alias("rule_label"))
    model = enriched.filter(F.col("label").isNotNull()).select(*keys, "day_utc", "label")
    both = model.join(rules, [*keys, "day_utc"])
    return both.groupBy(*keys).agg(
        F.count("*").alias("compared"),
        F.count_if(F.col("label") == F.col("rule_label")).alias("agreeing")
    ).withColumn("agreement_rate", F.col("agreeing") / F.col("compared"))
