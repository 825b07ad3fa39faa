"""Enrichment jobs: stored model replies to labelled daily rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.operators import enrich as en
from cumulus.plans.common import log
from cumulus.plans.daily import DAILY_ROLLUP_SQL, staged_daily
from cumulus.sources.tables import TableStore, read_table

ENRICHED_COLUMNS = ["station_id", "request_id", "day_utc", "avg_temp_2m", "min_temp_2m",
                    "max_temp_2m", "avg_wind_10m", "total_precipitation", "label", "summary"]
ALL_DAYS = 2**31 - 1         # as many as a row number can count

FLATTEN_CONTENT_SQL = """
WITH r AS (
    SELECT request_id, station_id,
           CASE WHEN json_valid(response)
                THEN json_extract(response, '$.choices[0].message.content') END AS content
    FROM replies)
SELECT request_id, station_id,
       CASE WHEN content IS NULL THEN 'absent'
            WHEN json_type(content) = 'NULL' THEN 'null'
            WHEN json_type(content) = 'VARCHAR' THEN 'string'
            WHEN json_type(content) = 'ARRAY' THEN 'parts'
            ELSE 'other' END AS content_kind,
       CASE WHEN json_type(content) = 'VARCHAR' THEN content ->> '$'
            WHEN json_type(content) = 'ARRAY' THEN array_to_string(list_transform(
                json_extract(content, '$[*]'),
                lambda x: CASE json_type(x)
                     WHEN 'OBJECT' THEN coalesce(
                         CASE WHEN json_type(x, '$.text') = 'VARCHAR' THEN x ->> '$.text'
                              ELSE CAST(json_extract(x, '$.text') AS VARCHAR) END, '')
                     WHEN 'VARCHAR' THEN x ->> '$'
                     ELSE CAST(x AS VARCHAR) END), '')
       END AS content_text
FROM r"""

WS = r"' \t\n\r\f\v'"

# Reply review in SQL: content text, fence stripping, strict array recovery,
# verdict, and the accepted arrays.
_REVIEW_SQL = f"""
WITH b AS (
    SELECT *, json_valid(response) AS valid FROM replies),
c AS (
    SELECT *,
           CASE WHEN valid THEN json_type(response) END AS body_type,
           CASE WHEN valid THEN json_extract(response, '$.error') END AS err,
           CASE WHEN valid THEN json_extract(response, '$.choices[0].message.content') END
               AS content
    FROM b),
k AS (
    SELECT *,
           CASE WHEN content IS NULL THEN 'absent'
                WHEN json_type(content) = 'NULL' THEN 'null'
                WHEN json_type(content) = 'VARCHAR' THEN 'string'
                WHEN json_type(content) = 'ARRAY' THEN 'parts'
                ELSE 'other' END AS kind,
           CASE WHEN json_type(content) = 'VARCHAR' THEN content ->> '$'
                WHEN json_type(content) = 'ARRAY' THEN array_to_string(list_transform(
                    json_extract(content, '$[*]'),
                    lambda x: CASE json_type(x)
                         WHEN 'OBJECT' THEN coalesce(
                             CASE WHEN json_type(x, '$.text') = 'VARCHAR' THEN x ->> '$.text'
                                  ELSE CAST(json_extract(x, '$.text') AS VARCHAR) END, '')
                         WHEN 'VARCHAR' THEN x ->> '$'
                         ELSE CAST(x AS VARCHAR) END), '')
           END AS text
    FROM c),
t0 AS (SELECT *, trim(text, {WS}) AS t FROM k),
t1 AS (
    SELECT *,
           CASE WHEN starts_with(t, '```') THEN trim(regexp_replace(
                    CASE WHEN strpos(t, chr(10)) > 0 THEN substr(t, strpos(t, chr(10)) + 1)
                         ELSE t END, '```$', ''), {WS})
                ELSE t END AS cleaned
    FROM t0),
t2 AS (
    SELECT *,
           CASE WHEN strpos(cleaned, '[') > 0 AND strpos(cleaned, ']') > 0
                 AND length(cleaned) - strpos(reverse(cleaned), ']') + 1 > strpos(cleaned, '[')
                THEN substr(cleaned, strpos(cleaned, '['),
                            length(cleaned) - strpos(reverse(cleaned), ']') + 2
                            - strpos(cleaned, '[')) END AS sliced
    FROM t1),
t3 AS (
    SELECT *,
           CASE WHEN json_valid(cleaned) AND json_type(cleaned) = 'ARRAY' THEN json(cleaned)
                WHEN json_valid(sliced) AND json_type(sliced) = 'ARRAY' THEN json(sliced)
           END AS arr
    FROM t2)
SELECT *,
       CASE WHEN http_status <> 200 THEN 'http'
            WHEN body_type = 'OBJECT' AND err IS NOT NULL
                 AND CAST(err AS VARCHAR) NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{{}}')
                 THEN 'error'
            WHEN body_type IS DISTINCT FROM 'OBJECT' OR kind NOT IN ('string', 'parts')
                 THEN 'no_content'
            WHEN arr IS NULL THEN 'no_array'
            WHEN json_array_length(arr) <> len(input_days) THEN 'length_mismatch'
       END AS reason
FROM t3"""

EXTRACT_JSON_ARRAY_SQL = f"""
SELECT request_id, arr IS NOT NULL AS ok, CAST(json_array_length(arr) AS INTEGER) AS n_elements,
       CAST(arr AS VARCHAR) AS array_json
FROM ({_REVIEW_SQL}) WHERE text IS NOT NULL"""


def _member(name: str) -> str:
    return (f"CASE WHEN json_type(el) <> 'OBJECT' THEN NULL "
            f"WHEN json_type(el, '$.{name}') IS NULL OR json_type(el, '$.{name}') = 'NULL' "
            f"THEN NULL WHEN json_type(el, '$.{name}') = 'VARCHAR' THEN el ->> '$.{name}' "
            f"ELSE CAST(json_extract(el, '$.{name}') AS VARCHAR) END")


_ELEMENTS_SQL = f"""
WITH a AS (
    SELECT request_id, station_id, json_extract(arr, '$[*]') AS els
    FROM ({_REVIEW_SQL}) WHERE reason IS NULL),
e AS (
    SELECT request_id, station_id, unnest(els) AS el,
           CAST(generate_subscripts(els, 1) - 1 AS INTEGER) AS pos
    FROM a)
SELECT request_id, station_id, pos, {_member("day_utc")} AS day_utc,
       {_member("label")} AS label, {_member("summary")} AS summary
FROM e"""

PARSE_COMPLETIONS_SQL = _ELEMENTS_SQL

LABEL_HISTORY_SQL = f"""
WITH valid AS (
    SELECT e.*, r.requested_at FROM ({_ELEMENTS_SQL}) e JOIN replies r USING (request_id)
    WHERE list_contains(r.input_days, e.day_utc)
      AND e.label IN ('clear', 'cloudy', 'rainy', 'windy')),
counts AS (
    SELECT station_id, day_utc, count(DISTINCT request_id) AS requests,
           count(DISTINCT label) AS distinct_labels
    FROM valid GROUP BY ALL)
SELECT station_id, day_utc, request_id, label, summary, requests, distinct_labels
FROM valid JOIN counts USING (station_id, day_utc)
QUALIFY row_number() OVER (PARTITION BY station_id, day_utc
                           ORDER BY requested_at DESC, request_id DESC, pos) = 1"""

# The days to ask for; prompts are built from them.
PLAN_MISSING_LABELS_SQL = f"""
WITH missing AS (
    SELECT station_id, strftime(day_utc, '%Y-%m-%d') AS day FROM ({DAILY_ROLLUP_SQL})
    EXCEPT SELECT station_id, day_utc FROM ({LABEL_HISTORY_SQL})),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY day DESC) - 1 AS place FROM missing)
SELECT station_id, CAST(place // 30 + 1 AS INTEGER) AS request_no,
       array_agg(day ORDER BY day DESC) AS input_days
FROM placed GROUP BY ALL"""


def _tokens(name: str) -> str:
    return (f"CASE WHEN json_valid(response) AND json_type(response, '$.usage.{name}') = 'UBIGINT' "
            f"THEN CAST(json_extract(response, '$.usage.{name}') AS BIGINT) END")


LABELLING_TOKEN_USE_SQL = f"""
WITH t AS (
    SELECT model, CAST(requested_at AS DATE) AS day, reason,
           {_tokens("prompt_tokens")} AS prompt, {_tokens("completion_tokens")} AS completion
    FROM ({_REVIEW_SQL}))
SELECT model, day, count(*) AS requests, count(*) FILTER (WHERE reason IS NULL) AS accepted,
       sum(coalesce(prompt, 0))::BIGINT AS prompt_tokens,
       sum(coalesce(completion, 0))::BIGINT AS completion_tokens,
       coalesce(sum(coalesce(prompt, 0) + coalesce(completion, 0))
                FILTER (WHERE reason IS NOT NULL), 0)::BIGINT AS rejected_tokens,
       count(*) FILTER (WHERE prompt IS NULL OR completion IS NULL) AS unknown_usage
FROM t GROUP BY model, day"""

DAY_KEY_SQL = rf"""
WITH e AS (SELECT request_id, pos, day_utc AS day_text FROM ({_ELEMENTS_SQL})),
m AS (
    SELECT *, regexp_extract(trim(day_text, {WS}),
        '^(\d{{4}}-\d{{2}}-\d{{2}})(?:[ T](\d{{2}}:\d{{2}})(:\d{{2}})?(?:\.\d+)?'
        || '(Z|[+-]\d{{2}}:\d{{2}})?)?$', ['d', 'hm', 'sec', 'off']) AS g,
        regexp_full_match(trim(day_text, {WS}),
        '(\d{{4}}-\d{{2}}-\d{{2}})(?:[ T](\d{{2}}:\d{{2}})(:\d{{2}})?(?:\.\d+)?'
        || '(Z|[+-]\d{{2}}:\d{{2}})?)?') AS ok
    FROM e),
p AS (
    SELECT *, try_strptime(g.d || ' ' || CASE WHEN g.hm = '' THEN '00:00' ELSE g.hm END
                           || CASE WHEN g.sec = '' THEN ':00' ELSE g.sec END,
                           '%Y-%m-%d %H:%M:%S') AS local_ts,
           CASE WHEN g.off IN ('', 'Z') THEN 0
                ELSE (CASE WHEN starts_with(g.off, '-') THEN -1 ELSE 1 END)
                     * (TRY_CAST(substr(g.off, 2, 2) AS INTEGER) * 60
                        + TRY_CAST(substr(g.off, 5, 2) AS INTEGER)) END AS off_min,
           coalesce(g.off NOT IN ('', 'Z') AND (TRY_CAST(substr(g.off, 2, 2) AS INTEGER) > 18
                    OR TRY_CAST(substr(g.off, 5, 2) AS INTEGER) > 59), false) AS bad_off
    FROM m)
SELECT request_id, pos, day_text,
       CASE WHEN coalesce(ok, false) AND NOT bad_off AND local_ts IS NOT NULL
            THEN strftime(local_ts - off_min * INTERVAL 1 MINUTE, '%Y-%m-%d') END AS day_key
FROM p"""

_ATTACH_SQL = f"""
WITH r AS (SELECT * FROM ({_REVIEW_SQL}) WHERE reason IS NULL),
d AS (SELECT request_id, station_id, unnest(input_days) AS day_utc FROM r),
e AS (SELECT * FROM ({_ELEMENTS_SQL}) WHERE day_utc IS NOT NULL)
SELECT d.request_id, d.station_id, d.day_utc, e.label, e.summary
FROM d LEFT JOIN e ON d.request_id = e.request_id AND d.day_utc = e.day_utc"""

ATTACH_LABELS_SQL = _ATTACH_SQL

_ENRICHED_SQL = f"""
WITH chosen AS (
    SELECT request_id FROM ({_REVIEW_SQL}) WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY station_id
                               ORDER BY requested_at DESC, request_id DESC) = 1),
a AS (SELECT * FROM ({_ATTACH_SQL}) WHERE request_id IN (SELECT request_id FROM chosen)),
daily AS ({DAILY_ROLLUP_SQL})
SELECT a.station_id, a.request_id, a.day_utc, d.avg_temp_2m, d.min_temp_2m, d.max_temp_2m,
       d.avg_wind_10m, d.total_precipitation, a.label, a.summary
FROM a LEFT JOIN daily d
  ON d.station_id = a.station_id AND strftime(d.day_utc, '%Y-%m-%d') = a.day_utc"""

ENRICH_FROM_STORED_REPLIES_SQL = _ENRICHED_SQL

ENRICHMENT_STATS_SQL = f"""
WITH e AS ({_ENRICHED_SQL})
SELECT e.station_id, e.request_id, CAST(len(any_value(r.input_days)) AS BIGINT) AS input_rows,
       count(e.label) AS enriched_rows, count(*) FILTER (WHERE e.label IS NULL) AS null_labels,
       count(*) AS persisted_rows
FROM e JOIN replies r USING (request_id)
GROUP BY e.station_id, e.request_id"""

LABEL_GATE_SQL = f"""
WITH e AS ({_ENRICHED_SQL}),
s AS (SELECT DISTINCT station_id FROM replies),
c AS (
    SELECT station_id, count(*) AS n,
           count(*) FILTER (WHERE label IS NOT NULL
                            AND label NOT IN ('clear', 'cloudy', 'rainy', 'windy')) AS bad,
           count(*) FILTER (WHERE label IS NULL) AS nulls
    FROM e GROUP BY station_id)
SELECT s.station_id, coalesce(c.n, 0) AS row_count, coalesce(c.bad, 0) AS invalid_labels,
       coalesce(c.nulls, 0) AS null_labels,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 1.0 ELSE c.nulls / c.n END AS null_rate,
       coalesce(c.n, 0) > 0 AND coalesce(c.bad, 0) = 0
       AND (CASE WHEN coalesce(c.n, 0) = 0 THEN 1.0 ELSE c.nulls / c.n END) <= 0.01 AS passed
FROM s LEFT JOIN c USING (station_id)"""

LABEL_RULE_VS_MODEL_SQL = f"""
WITH e AS (SELECT * FROM ({_ENRICHED_SQL}) WHERE label IS NOT NULL),
r AS (
    SELECT station_id, strftime(day_utc, '%Y-%m-%d') AS day_utc,
           CASE WHEN total_precipitation > 1 THEN 'rainy'
                WHEN avg_temp_2m >= 26 THEN 'clear'
                WHEN avg_temp_2m <= 8 THEN 'cloudy' ELSE 'mild' END AS rule_label
    FROM ({DAILY_ROLLUP_SQL}))
SELECT e.station_id, count(*) AS compared,
       count(*) FILTER (WHERE e.label = r.rule_label) AS agreeing,
       count(*) FILTER (WHERE e.label = r.rule_label) / count(*) AS agreement_rate
FROM e JOIN r ON e.station_id = r.station_id AND e.day_utc = r.day_utc
GROUP BY e.station_id"""


def _reviewed(spark: SparkSession, data_dir: str, store: TableStore | None = None,
              job: str = "replies") -> DataFrame:
    """Replies with their verdict and recovered array, parsed once and stored.

    Several branches of each job read the verdicts; storing them once keeps
    the JSON parsing and the strict-JSON helper out of every branch and cuts
    the lineage a lost executor would have to replay.
    """
    store = store or TableStore.for_job(spark, job)
    return store.stage(en.review_replies(read_table(spark, data_dir, "replies")), "reviewed")


def flatten_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored reply's first-choice message content as one text."""
    return en.flatten_replies(read_table(spark, data_dir, "replies"))


def extract_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON array of day labels recovered from each reply's content."""
    return en.extracted_arrays(en.flatten_replies(read_table(spark, data_dir, "replies")))


def parse_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted replies unpacked to one row per returned day object.

    Rejected replies are written to a quarantine table with their reason.
    """
    store = TableStore.for_job(spark, "parse_completions")
    reviewed = _reviewed(spark, data_dir, store)
    quarantine = reviewed.filter(F.col("reason").isNotNull()).select(
        "request_id", "station_id", "requested_at", "http_status", "reason")
    store.replace(quarantine, "quarantined_replies")
    return en.reply_elements(reviewed)


def day_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days named in accepted replies, normalised to UTC ``yyyy-MM-dd``."""
    return en.element_day_keys(en.reply_elements(_reviewed(spark, data_dir, job="day_key")))


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested days of accepted replies joined to the labels returned."""
    reviewed = _reviewed(spark, data_dir, job="attach_labels")
    return en.attach_labels(reviewed, en.reply_elements(reviewed))


def _enriched(spark: SparkSession, data_dir: str, store: TableStore,
              daily: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    reviewed = _reviewed(spark, data_dir, store)
    chosen = en.newest_accepted(reviewed)
    labelled = en.attach_labels(chosen, en.reply_elements(chosen))
    daily = staged_daily(spark, data_dir, store) if daily is None else daily
    enriched = en.enrich(labelled, daily).select(*ENRICHED_COLUMNS)
    return reviewed, chosen, enriched


def enrich_from_stored_replies(spark: SparkSession, data_dir: str,
                               store: TableStore | None = None) -> DataFrame:
    """The enriched daily table from each station's newest accepted reply.

    Replaces the enriched table, quarantines rejected replies, records the
    enrichment counts per station and runs the label gate on what was
    written (all stored beside the table).  Given the ``store`` of the hourly job,
    the measures are those of its daily table.
    """
    store = store or TableStore.for_job(spark, "enrich_from_stored_replies")
    reviewed, chosen, enriched = _enriched(spark, data_dir, store)
    store.replace(reviewed.filter(F.col("reason").isNotNull()).select(
        "request_id", "station_id", "requested_at", "http_status", "reason"),
        "quarantined_replies")
    out = store.replace(enriched, "enriched")
    store.replace(en.enrichment_stats(out, chosen), "enrichment_stats")
    gate = store.replace(en.label_gate(out, reviewed), "label_gate")
    failing = gate.filter(~F.col("passed")).count()
    if failing:
        log.warning("enrich_from_stored_replies: %d stations failed the label gate", failing)
    return out


def enrichment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input, labelled, unlabelled and persisted rows per station."""
    store = TableStore.for_job(spark, "enrichment_stats")
    _, chosen, enriched = _enriched(spark, data_dir, store)
    return en.enrichment_stats(enriched, chosen)


def label_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's enriched labels gated on presence, vocabulary and nulls."""
    store = TableStore.for_job(spark, "label_gate")
    reviewed, _, enriched = _enriched(spark, data_dir, store)
    return en.label_gate(enriched, reviewed)


def label_history(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The newest valid model label of every station-day over all stored replies.

    Given the ``store`` of an earlier run, only replies that its history lacks are
    read and added.
    """
    store = store or TableStore.for_job(spark, "label_history")
    replies = read_table(spark, data_dir, "replies")
    if store.exists("labelled_days"):
        known = store.read("labelled_days").select("request_id").distinct()
        replies = replies.join(known, "request_id", "left_anti")
    store.append(en.labelled_days(en.review_replies(replies)), "labelled_days")
    return en.label_history(store.read("labelled_days"))


def labelling_token_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens used by labelling requests per model and day, and how many were wasted."""
    return en.token_use(en.review_replies(read_table(spark, data_dir, "replies")))


def label_rule_vs_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often model labels agree with the rule labels, per station."""
    store = TableStore.for_job(spark, "label_rule_vs_model")
    daily = store.stage(staged_daily(spark, data_dir), "daily")
    _, _, enriched = _enriched(spark, data_dir, store, daily)
    return en.rule_vs_model(enriched, daily)


def build_prompts(spark: SparkSession, data_dir: str,
                  store: TableStore | None = None) -> DataFrame:
    """One labelling request per station from its 30 newest daily rows."""
    prompts = en.build_prompts(staged_daily(spark, data_dir, store))
    return prompts.select("station_id", "n_rows", "newest_day", "oldest_day", "rows_json",
                          "system_message", "user_message")


def plan_missing_labels(spark: SparkSession, data_dir: str,
                        store: TableStore | None = None) -> DataFrame:
    """Labelling requests for every station-day that has no valid label yet.

    The daily request covers the newest days only; these also reach days whose replies
    were rejected or never came.  Requests hold 30 days, newest first, and are stored for
    the labelling run.
    """
    store = store or TableStore.for_job(spark, "plan_missing_labels")
    labelled = label_history(spark, data_dir, store).select("station_id", F.col("day_utc").alias("day"))
    missing = (staged_daily(spark, data_dir, store)
               .withColumn("day", F.date_format("day_utc", "yyyy-MM-dd"))
               .join(labelled, ["station_id", "day"], "left_anti"))
    requests = en.build_prompts(missing, n=ALL_DAYS)
    return store.replace(requests.select(
        "station_id", (F.col("batch") + 1).alias("request_no"), "input_days", "rows_json",
        "system_message", "user_message"), "planned_requests")


def enrich_daily(daily: DataFrame, client: Callable[[str, str], tuple[int, str]], model: str,
                 store: TableStore, n: int = 30, batch_size: int = 30) -> DataFrame:
    """Label each station's newest days through a live model.

    Builds the requests, sends them once and stores the replies before
    reading them, then validates, joins and persists like the stored-reply
    job.  Answers are kept in the store one by one: a job started again on the same
    store and days sends only requests without one.  Returns the enriched table.
    """
    prompts = en.build_prompts(daily, n=n, batch_size=batch_size)
    replies = store.replace(en.complete_prompts(
        prompts, client, model, ledger=en.ReplyLedger(store.path("_answers"))), "replies")
    reviewed = store.stage(en.review_replies(replies), "reviewed")
    store.replace(reviewed.filter(F.col("reason").isNotNull()).select(
        "request_id", "station_id", "requested_at", "http_status", "reason"),
        "quarantined_replies")
    labelled = en.attach_labels(reviewed, en.reply_elements(reviewed))
    out = store.replace(en.enrich(labelled, daily).select(*ENRICHED_COLUMNS), "enriched")
    store.replace(en.enrichment_stats(out, reviewed.filter(F.col("reason").isNull())),
                  "enrichment_stats")
    store.replace(en.label_gate(out, reviewed), "label_gate")
    return out
