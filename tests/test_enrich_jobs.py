import json
import math
import os
import uuid

import pytest

from cumulus.functions import replies as rf
from cumulus.functions.dates import day_key as day_key_expr
from cumulus.operators.enrich import HttpChatClient, ReplyLedger, complete_prompts
from cumulus.plans import enrich
from tests import reply_rules as ref
from tests.oracle import assert_matches, rows_of, scale_dir

SCALES = ["sf0.001", "sf0.01", "odd"]


def _same_bag(got, expected):
    g = sorted(rows_of(got), key=repr)
    e = sorted(rows_of(expected), key=repr)
    assert len(g) == len(e)
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)


@pytest.mark.parametrize("scale", SCALES)
def test_flatten_content_matches_sql(spark, data_root, scale):
    data_dir = scale_dir(data_root, scale)
    assert_matches(enrich.flatten_content(spark, data_dir), enrich.FLATTEN_CONTENT_SQL, data_dir)


@pytest.mark.parametrize("scale", SCALES)
def test_extract_json_array(spark, data_root, scale):
    data_dir = scale_dir(data_root, scale)
    replies, _ = ref.load(data_dir)
    expected = []
    for row in replies.itertuples(index=False):
        kind, text = ref.content(row.response)
        if text is None:
            continue
        arr = ref.extract(text)
        expected.append((row.request_id, arr is not None, None if arr is None else len(arr),
                         None if arr is None else ref.compact(arr)))
    got = [(r.request_id, r.ok, r.n_elements,
            None if r.array_json is None else ref.compact(json.loads(r.array_json)))
           for r in enrich.extract_json_array(spark, data_dir).collect()]
    _same_bag(got, expected)


@pytest.mark.parametrize("scale", SCALES)
def test_parse_completions(spark, data_root, scale):
    data_dir = scale_dir(data_root, scale)
    replies, _ = ref.load(data_dir)
    expected, _ = ref.elements(replies)
    got = [tuple(r) for r in enrich.parse_completions(spark, data_dir).collect()]
    _same_bag(got, expected)


@pytest.mark.parametrize("scale", SCALES)
def test_day_key(spark, data_root, scale):
    data_dir = scale_dir(data_root, scale)
    replies, _ = ref.load(data_dir)
    rows, _ = ref.elements(replies)
    expected = [(r[0], r[2], r[3], ref.day_key(r[3])) for r in rows]
    got = [tuple(r) for r in enrich.day_key(spark, data_dir).collect()]
    _same_bag(got, expected)


@pytest.mark.parametrize("scale", SCALES)
def test_attach_labels(spark, data_root, scale):
    data_dir = scale_dir(data_root, scale)
    replies, _ = ref.load(data_dir)
    rows, verdicts = ref.elements(replies)
    expected = ref.attach(replies, rows, verdicts)
    got = [tuple(r) for r in enrich.attach_labels(spark, data_dir).collect()]
    _same_bag(got, expected)


@pytest.mark.parametrize("scale", SCALES)
def test_enrich_stats_gate_and_agreement(spark, data_root, scale):
    data_dir = scale_dir(data_root, scale)
    replies, daily, verdicts, chosen, rows = ref.enriched(data_dir)
    got = [tuple(r) for r in enrich.enrich_from_stored_replies(spark, data_dir).collect()]
    _same_bag(got, rows)

    sizes = {r.request_id: len(r.input_days) for r in replies.itertuples(index=False)}
    stats = {}
    for station, req, _day, *_vals, label, _summary in rows:
        s = stats.setdefault(station, [req, sizes[req], 0, 0, 0])
        s[2] += label is not None
        s[3] += label is None
        s[4] += 1
    expected = [(st, *v) for st, v in stats.items()]
    got = [tuple(r) for r in enrich.enrichment_stats(spark, data_dir).collect()]
    _same_bag(got, expected)

    gate = []
    for station in set(replies["station_id"]):
        mine = [r for r in rows if r[0] == station]
        n = len(mine)
        invalid = sum(1 for r in mine if r[8] is not None and r[8] not in ref.ALLOWED)
        nulls = sum(1 for r in mine if r[8] is None)
        rate = 1.0 if n == 0 else nulls / n
        gate.append((station, n, invalid, nulls, rate, n > 0 and invalid == 0 and rate <= 0.01))
    got = [tuple(r) for r in enrich.label_gate(spark, data_dir).collect()]
    _same_bag(got, gate)

    rule = {}
    for d in daily.itertuples(index=False):
        p, t = d.total_precipitation, d.avg_temp_2m
        p = None if p is None or (isinstance(p, float) and math.isnan(p)) else p
        t = None if t is None or (isinstance(t, float) and math.isnan(t)) else t
        label = ("rainy" if p is not None and p > 1 else "clear" if t is not None and t >= 26
                 else "cloudy" if t is not None and t <= 8 else "mild")
        rule[(d.station_id, d.day)] = label
    agree = {}
    for station, _req, day, *_v, label, _s in rows:
        if label is None or (station, day) not in rule:
            continue
        a = agree.setdefault(station, [0, 0])
        a[0] += 1
        a[1] += label == rule[(station, day)]
    expected = [(st, c, a, a / c) for st, (c, a) in agree.items()]
    got = [tuple(r) for r in enrich.label_rule_vs_model(spark, data_dir).collect()]
    _same_bag(got, expected)


# Model replies below are made up for the test.
CONTENT_CASES = [
    ("[[1, 2], [3]]", 2), ("[]", 0), ('{"days": [3, 4, 5]}', 3),
    ('note: [{"k": [1]}, 4] ok?', 2), ("[6] and an open [", 1),
    ("```sql\n[5]", 1), ("```[7, 8]```", 2), ("~~~\n[9]\n~~~", 1),
    ("see [1], then [2, 3]", None), ("]5[", None), ("", None), ("[1, 2", None),
    ("[1e400]", None), ("[NaN]", None), ("[" * 100_000, None), ('["\\ud800"]', None),
]


def test_extract_json_array_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in CONTENT_CASES], "t string")
    got = [r.a for r in df.select(rf.extract_json_array("t").alias("a")).collect()]
    for (text, n), a in zip(CONTENT_CASES, got):
        assert (None if a is None else len(json.loads(a))) == n, text


def test_parts_are_concatenated(spark):
    # A made-up reply whose content is a list of unlike parts.
    content = '["Days: ", {"text": "[1", "type": "t"}, {"type": "rule"}, 2.0, null, ' \
              '{"text": {"b": 3.0, "a": [true]}}, {"text": null}, "{\\"text\\": 4}"]'
    df = spark.createDataFrame([(f'{{"choices": [{{"message": {{"content": {content}}}}}]}}',)],
                               "r string")
    row = df.select(rf.flatten_content("r").alias("c")).first().c
    assert row.content_kind == "parts"
    assert row.content_text == 'Days: [12.0null{"b":3.0,"a":[true]}null{"text": 4}'


def test_members_keep_their_text(spark):
    df = spark.createDataFrame([('[{"a": 1.0, "b": {"y": 1, "x": 2.0}}, {"a": null, "b": " é"}, '
                                 '"{}", 5, null, {"a": "1.0"}]',)], "t string")
    got = df.select(rf.object_members("t", ("a", "b")).alias("m")).first().m
    assert [m and tuple(m) for m in got] == [
        ("1.0", '{"y":1,"x":2.0}'), (None, " é"), None, None, None, ("1.0", None)]


class CountingClient:
    """A made-up service that notes every request and breaks down after some."""

    def __init__(self, folder, works_for):
        self.folder, self.works_for = folder, works_for

    def __call__(self, system, user):
        if len(os.listdir(self.folder)) >= self.works_for:
            raise RuntimeError("worker lost")
        open(os.path.join(self.folder, uuid.uuid4().hex), "w").close()
        return (200, f"re: {user}") if user != "busy" else (503, "")


def test_answered_requests_are_never_sent_again(spark, tmp_path):
    sent = tmp_path / "sent"
    sent.mkdir()
    prompts = spark.createDataFrame([(i, 0, ["2026-03-01"], "s", f"q{i}" if i else "busy")
                                     for i in range(12)], "station_id long, batch int, "
                                    "input_days array<string>, system_message string, user_message string")
    ledger = ReplyLedger(f"file://{tmp_path}/answers")

    def ask(works_for):
        return complete_prompts(prompts, CountingClient(str(sent), works_for), "m", concurrency=1,
                                ledger=ledger).collect()

    with pytest.raises(Exception, match="worker lost"):
        ask(7)
    assert len(list(sent.iterdir())) == 7
    replies = ask(100)
    assert {r.station_id: r.response for r in replies} == {
        i: f"re: q{i}" if i else "" for i in range(12)}
    assert 12 <= len(list(sent.iterdir())) <= 13          # only the failed one may repeat
    before = len(list(sent.iterdir()))
    assert sorted(r.requested_at for r in ask(100) if r.station_id) == sorted(
        r.requested_at for r in replies if r.station_id)
    assert len(list(sent.iterdir())) == before + 1


def test_a_timeout_gives_a_reply(monkeypatch):
    def late(*_, **__):
        raise TimeoutError

    monkeypatch.setattr("urllib.request.urlopen", late)
    monkeypatch.setenv("CHAT_API_TOKEN", "made-up")
    assert HttpChatClient("http://unused.invalid", "m")("s", "u") == (0, "")


def test_one_json_value_and_nothing_else(spark):
    texts = {'{"a": 1}': True, ' \t{"a": 1}\r\n': True, "[1, 2]\n": True, "3": True, "null": True,
             '{"a": 1} oops': False, '{"a": 1}{"b": 2}': False, '{"a": 1}, {"b": 2}': False,
             '{"a": 1': False, "": False, " ": False, '{"hourly":{}}] }': False, '{"a": 1}]': False,
             '{"a": 1}}': False, "1]": False, "1}": False, '1, "v": 2': False, "1,": False}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.ok for r in df.select("t", rf.json_document("t").isNotNull().alias("ok")).collect()}
    assert got == texts


@pytest.mark.parametrize("text,expected", [
    ("2026-03-03", "2026-03-03"), (" 2026-03-03 ", "2026-03-03"),
    ("2026-03-03T23:30:00-02:00", "2026-03-04"), ("2026-03-03 01:00+02:00", "2026-03-02"),
    ("2026-03-03T12:00:00.123Z", "2026-03-03"), ("2026-02-30", None), ("03/03/2026", None),
    ("2026-03-03 25:00", None), (None, None)])
def test_day_key_cases(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(day_key_expr("t").alias("k")).first().k == expected
    assert ref.day_key(text) == expected


def test_build_prompts_json(spark, sf001):
    prompts = enrich.build_prompts(spark, sf001).collect()
    assert prompts
    for p in prompts:
        rows = json.loads(p.rows_json)
        assert len(rows) == p.n_rows <= 30
        assert rows[0]["day_utc"] == p.newest_day and rows[-1]["day_utc"] == p.oldest_day
        assert [r["day_utc"] for r in rows] == sorted((r["day_utc"] for r in rows), reverse=True)
        assert set(rows[0]) == {"day_utc", "avg_temp_2m", "min_temp_2m", "max_temp_2m",
                                "avg_wind_10m", "total_precipitation"}
        assert p.rows_json in p.user_message
        for word in ("clear", "cloudy", "rainy", "windy", "20"):
            assert word in p.user_message


def test_rejected_reply_reasons(spark, sf001):
    from cumulus.operators import enrich as en
    from cumulus.sources.tables import read_table
    reviewed = en.review_replies(read_table(spark, sf001, "replies"))
    replies, _ = ref.load(sf001)
    _, verdicts = ref.elements(replies)
    got = {r.request_id: r.reason for r in reviewed.select("request_id", "reason").collect()}
    assert got == verdicts


SQL_CASES = [
    (enrich.extract_json_array, enrich.EXTRACT_JSON_ARRAY_SQL),
    (enrich.parse_completions, enrich.PARSE_COMPLETIONS_SQL),
    (enrich.day_key, enrich.DAY_KEY_SQL),
    (enrich.attach_labels, enrich.ATTACH_LABELS_SQL),
    (enrich.enrich_from_stored_replies, enrich.ENRICH_FROM_STORED_REPLIES_SQL),
    (enrich.enrichment_stats, enrich.ENRICHMENT_STATS_SQL),
    (enrich.label_gate, enrich.LABEL_GATE_SQL),
    (enrich.label_rule_vs_model, enrich.LABEL_RULE_VS_MODEL_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, scale):
    data_dir = scale_dir(data_root, scale)
    assert_matches(job(spark, data_dir), sql, data_dir)
