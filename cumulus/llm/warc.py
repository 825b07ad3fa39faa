"""WARC archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own, so a reader can
fetch one record without the rest of its bundle.  Each bundle ends in a seek
table in the public seekable format: a skippable frame with the compressed and
plain size of every frame.  An index maps each record to its bundle, its frame,
and its offset inside the frame.

Pages with equal payloads are stored once: the page with the largest id becomes
the response, the others revisit it.  Payloads under ``LEAST_SHARED`` bytes are
always stored.  A null payload counts as empty and a null address gets a name
made of the page's id.  Rows without an id are all stored as responses with no
id in their name, and so are rows that repeat the response's id.

Tasks write bundles to the shared folder under a name of their own and report
only what they finished, so a lost or repeated task leaves no half-read bundle.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow.fs
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.common import fresh_path, join_groups, read_table, stored
from cumulus.llm.exact_dedup import filter_blocks, repeated_cells, split_repeated

LEAST_SHARED = 1_000
FRAME_BYTES = 1 << 20           # plain bytes after which a frame is closed
BUNDLE_BYTES = 1 << 28          # compressed bytes after which a bundle is closed
FRAMES_PER_TASK = 16
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
VERSION = b"WARC/1.1\r\n"
DATE = "1970-01-01T00:00:00Z"   # pages carry no time of capture
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, bundle string, frame_start long, frame_size long, record_start long"


def _name(page_id: int | None) -> str:
    return "<urn:page:none>" if page_id is None else f"<urn:page:{page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; a revisit carries the payload's digest and size only."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _name(page_id), "WARC-Date": DATE,
        "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url else _name(page_id)[1:-1],
        "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "text/html; charset=utf-8",
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _name(refers_to), "WARC-Profile": REVISIT,
                   "X-Payload-Length": str(len(payload))}
        payload = b""
    fields["Content-Length"] = str(len(payload))
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode()
    return VERSION + head + b"\r\n" + payload + b"\r\n\r\n"


def parse_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, fields and payload of each record of a plain frame."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at + len(VERSION):end].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        stop = end + 4 + int(fields["Content-Length"])
        yield at, fields, data[end + 4:stop]
        at = stop + 4


class BundleWriter:
    """Writes records to one bundle, frame by frame."""

    def __init__(self, folder: str):
        self.files, root = pyarrow.fs.FileSystem.from_uri(folder)
        self.name = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        self.files.create_dir(root, recursive=True)
        # By default the stream would compress once more, going by the file's name.
        self.out = self.files.open_output_stream(f"{root}/{self.name.rsplit('/', 1)[1]}",
                                                 compression=None)
        self.frames: list[tuple[int, int]] = []
        self.written, self.plain, self.index, self.waiting = 0, bytearray(), [], []

    def add(self, page_id: int | None, data: bytes) -> None:
        self.waiting.append((page_id, len(self.plain)))
        self.plain += data
        if len(self.plain) >= FRAME_BYTES:
            self._close_frame()

    def _close_frame(self) -> None:
        if not self.plain:
            return
        packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.plain))
        self.out.write(packed)
        self.index += [(i, self.name, self.written, len(packed), at) for i, at in self.waiting]
        self.frames.append((len(packed), len(self.plain)))
        self.written, self.plain, self.waiting = self.written + len(packed), bytearray(), []

    def close(self) -> pd.DataFrame:
        """Write the seek table; return the index of this bundle's records."""
        self._close_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
        table += struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()
        return pd.DataFrame(self.index, columns=["page_id", "bundle", "frame_start", "frame_size",
                                                 "record_start"]).astype({"page_id": "Int64"})


def seek_table(bundle: str) -> list[tuple[int, int]]:
    """Start and packed size of every frame, read from the end of a bundle."""
    files, path = pyarrow.fs.FileSystem.from_uri(bundle)
    with files.open_input_file(path) as file:
        size = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{bundle} has no seek table")
        entries = file.read_at(8 * count, size - 9 - 8 * count)
    at, frames = 0, []
    for packed, _ in struct.iter_unpack("<II", entries):
        frames.append((at, packed))
        at += packed
    return frames


def read_frame(bundle: str, start: int, size: int) -> bytes:
    """One frame of a bundle, decompressed on its own."""
    files, path = pyarrow.fs.FileSystem.from_uri(bundle)
    with files.open_input_file(path) as file:
        return zstandard.ZstdDecompressor().decompress(file.read_at(size, start))


def read_record(bundle: str, frame_start: int, frame_size: int,
                record_start: int) -> tuple[dict[str, str], bytes]:
    """The record that a row of the index points at."""
    data = read_frame(bundle, frame_start, frame_size)
    return next(parse_records(data[record_start:]))[1:]


def _payload(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def with_originals(pages: DataFrame) -> DataFrame:
    """``page_id, url, html`` plus ``original``: the response a page revisits.

    Originals are found among digests alone.  Pages whose digest cannot repeat keep
    their place; only the others are shuffled with their payload.
    """
    large = F.octet_length(_payload("html")) >= LEAST_SHARED
    digest = F.when(large, F.sha1(_payload("html"))).alias("digest")
    digests = stored(pages.select("page_id", digest).filter("digest is not null"), "page-digests")
    blocks = filter_blocks(digests.count())
    cells = stored(repeated_cells(digests, blocks), "repeated-cells")
    shared = stored(split_repeated(digests, cells, blocks)[0].groupBy("digest").agg(
        F.max("page_id").alias("largest"), F.count("*").alias("group_size"))
        .filter("group_size > 1"), "shared-digests")
    rows = pages.select(F.struct("page_id", "url", _payload("html").alias("html")).alias("page"), digest)
    repeated, alone = split_repeated(rows.filter("digest is not null"), cells, blocks)
    found = join_groups(repeated, shared, "digest", "left").select("page", "largest")
    single = alone.unionByName(rows.filter("digest is null")).select(
        "page", F.lit(None).cast(shared.schema["largest"].dataType).alias("largest"))
    return found.unionByName(single).select("page.*", F.when(
        F.col("page.page_id") != F.col("largest"), F.col("largest")).alias("original"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page as a record; return the index of all records.

    The index is stored, so reading it never writes the archives again.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = None
        for batch in batches:
            for page_id, url, html, original in zip(*(batch[c] for c in batch.columns)):
                writer = writer or BundleWriter(folder)
                page_id, original = (None if pd.isna(i) else int(i) for i in (page_id, original))
                writer.add(page_id, record(page_id, url, bytes(html), original))
                if writer.written >= BUNDLE_BYTES:
                    yield writer.close()
                    writer = None
        if writer:
            yield writer.close()

    return stored(with_originals(pages).mapInPandas(write, INDEX), "archive-index")


def read_archives(index: DataFrame) -> DataFrame:
    """All records of the indexed bundles: ids, type, payload and its size and digest.

    Frames are spread over all tasks, whatever the size of their bundles.
    """

    def page_of(name: str | None) -> int | None:
        number = (name or "none").strip("<>").rsplit(":", 1)[1 if name else 0]
        return None if number == "none" else int(number)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for frame in batch.itertuples(index=False):
                rows = []
                for _, fields, payload in parse_records(read_frame(*frame)):
                    digest = base64.b32decode(fields["WARC-Payload-Digest"].split(":")[1]).hex()
                    if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"{fields['WARC-Record-ID']} does not match its digest")
                    rows.append((page_of(fields["WARC-Record-ID"]),
                                 int(fields.get("X-Payload-Length", len(payload))), digest,
                                 fields["WARC-Type"], page_of(fields.get("WARC-Refers-To")), payload))
                yield pd.DataFrame(rows, columns=columns).astype(
                    {"page_id": "Int64", "refers_to": "Int64"})

    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    frames = index.select("bundle", "frame_start", "frame_size").distinct()
    # Few bytes name much work, so the number of tasks goes by frames, not by size.
    tasks = -(-frames.count() // FRAMES_PER_TASK) or 1
    return frames.repartition(tasks, "bundle", "frame_start").mapInPandas(read, "page_id long, payload_bytes long, payload_digest string, "
                                    "record_type string, refers_to long, payload binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to archives and read back from them."""
    pages = read_table(spark, data_dir, "pages")
    index = write_archives(pages, fresh_path(spark, "archives"))
    return read_archives(index).drop("payload")
