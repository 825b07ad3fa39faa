"""Archives are read back whole, and one record at a time."""

import hashlib

import zstandard

from cumulus.llm import warc

# Invented pages: equal payloads above and below the limit, nulls, odd addresses.
LONG = "<p>é</p>" * 200
ROWS = [(1, "http://a.example/ü?q=a b", LONG, "x"), (7, "http://b.example/\r\nX: y", LONG, "x"),
        (3, None, LONG, "x"), (4, "http://c.example/", None, "x"), (5, "http://c.example/", "", "x"),
        (6, "http://d.example/", "short", None), (8, "http://d.example/", "short", "x"),
        (None, "http://e.example/", "WARC/1.1\r\n\r\n", "x"), (9, "u", "z" * 3_000_000, "x")]


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 2_000)
    pages = spark.createDataFrame(ROWS, "page_id long, url string, html string, digest string")
    index = warc.write_archives(pages, f"file://{tmp_path}/archives")
    got = {r.page_id: r for r in warc.read_archives(index).collect()}
    assert len(got) == len(ROWS)
    for page_id, _, html, _ in ROWS:
        payload, row = (html or "").encode(), got[page_id]
        revisits = html == LONG and page_id != 7
        assert (row.payload_bytes, row.payload_digest, row.record_type, row.refers_to) == (
            len(payload), hashlib.sha1(payload).hexdigest(),
            "revisit" if revisits else "response", 7 if revisits else None)
        assert bytes(row.payload) == (b"" if revisits else payload)
    for row in index.collect():
        assert (row.frame_start, row.frame_size) in warc.seek_table(row.bundle)
        fields, payload = warc.read_record(*row[1:])
        assert fields["WARC-Record-ID"] == warc._name(row.page_id)
        assert payload == bytes(got[row.page_id].payload)


def test_bundles_are_plain_zstandard(spark, tmp_path):
    pages = spark.createDataFrame([r[:3] for r in ROWS[:3]], "page_id long, url string, html string")
    index = warc.write_archives(pages, f"file://{tmp_path}/archives")
    records = 0
    for bundle in {r.bundle for r in index.collect()}:
        with open(bundle.removeprefix("file://"), "rb") as file:
            plain = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
        records += len(list(warc.parse_records(plain)))
    assert records == 3


def test_without_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    index = warc.write_archives(pages, f"file://{tmp_path}/none")
    assert warc.read_archives(index).count() == 0
