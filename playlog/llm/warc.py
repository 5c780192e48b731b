"""WARC archives compressed with Zstandard: one frame per record, the dictionary in front."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.dedup import join_groups
from playlog.llm.texts import column_type
from playlog.sources.scratch import stored

DICTIONARY_FRAME = 0x184D2A5D  # magic number of the skippable frame that holds the dictionary
ARCHIVE_BYTES = 16_000_000
SAMPLE_PAGES = 400  # pages the dictionary is trained on, each up to SAMPLE_CHARS characters
SAMPLE_CHARS = 20_000
DICTIONARY_BYTES = 64_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
LEAST_REVISIT = 100  # payloads below this many bytes are always stored in full


def train_dictionary(pages: DataFrame, id_col: str, html_col: str) -> bytes:
    """A Zstandard dictionary from a bounded sample of pages; empty if there are too few to train on.

    It only makes frames smaller: what is read back does not depend on it.
    """
    text = F.substring(html_col, 1, SAMPLE_CHARS).alias("t")
    sample = pages.where(F.length(html_col) > 0).orderBy(F.xxhash64(id_col)).select(text).limit(SAMPLE_PAGES).toArrow()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [t.encode() for t in sample["t"].to_pylist()]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def revisits(pages: DataFrame, id_col: str, html_col: str) -> DataFrame:
    """(id, refers_to) of the pages whose payload a page with a smaller id also has."""
    payload = F.coalesce(F.col(html_col), F.lit(""))
    hashed = pages.select(id_col, F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size"))
    hashes = stored(hashed.where(F.col("size") >= LEAST_REVISIT).drop("size"), "payload-hashes")
    groups = hashes.groupBy("digest").agg(F.min(id_col).alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    found = join_groups(hashes, groups, "digest", "n", hashes.count())
    return found.where(F.col("refers_to") != F.col(id_col)).select(id_col, "refers_to").dropDuplicates([id_col])


def record(page, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, which states the payload's length, and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = "".join(c for c in url or "" if c > " ")
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        fields[3:3] = [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one record per page into archives of about ARCHIVE_BYTES.

    The table at `path` has one row per archive, whose `content` is byte for
    byte a .warc.zst file: written by Spark, it works on any store and a
    repeated task leaves no second copy. Of pages with equal payloads of at
    least LEAST_REVISIT bytes the one with the smallest id is stored in full and
    the others revisit it. Null payloads and addresses count as empty. Pages
    should have different ids: of rows that repeat an id, all are written alike.
    """
    dictionary, date = train_dictionary(pages, id_col, html_col), dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    linked = pages.select(id_col, url_col, html_col).join(revisits(pages, id_col, html_col), id_col, "left")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None, write_content_size=True
        )
        lead = struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary
        frames, size = [lead], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                page, url, html, refers_to = row
                frames.append(writer.compress(record(page, url, (html or "").encode(), refers_to, date)))
                size += len(frames[-1])
                if size >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_pydict({"content": pa.array([b"".join(frames)], pa.binary())})
                    frames, size = [lead], 0
        if size:
            yield pa.RecordBatch.from_pydict({"content": pa.array([b"".join(frames)], pa.binary())})

    linked.mapInArrow(pack, "content binary").write.parquet(path)


def frames_of(archive: bytes) -> Iterator[bytes]:
    """The decoded records of one .warc.zst archive, a frame at a time.

    The dictionary comes from the skippable frame in front, itself compressed
    or not, if there is one; other skippable frames are passed over.
    """
    view, dictionary = memoryview(archive), None
    while len(view):
        if len(view) < 8:
            raise ValueError("archive ends inside a frame")
        magic, size = struct.unpack("<II", view[:8])
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if len(view) < 8 + size:
                raise ValueError("archive ends inside a skippable frame")
            if magic == DICTIONARY_FRAME and size and dictionary is None:
                held = bytes(view[8 : 8 + size])
                if held[:4] == zstandard.FRAME_HEADER:
                    held = zstandard.ZstdDecompressor().decompress(held)
                dictionary = zstandard.ZstdCompressionDict(held)
            view = view[8 + size :]
            continue
        reader = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        parts, at = [], 0
        while not reader.eof:
            if at >= len(view):
                raise ValueError("archive ends inside a record's frame")
            parts.append(reader.decompress(view[at : at + 65536]))
            at += 65536
        view = view[min(at, len(view)) - len(reader.unused_data) :]
        yield b"".join(parts)


def header_fields(head: bytes) -> dict[str, str]:
    """Field names in lower case and their values; the first line is left out."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def unchunked(body: bytes) -> bytes:
    """The content of a body sent in chunks, each after a line with its length."""
    parts, at = [], 0
    while True:
        line, found, _ = body[at : at + 1000].partition(b"\r\n")
        size = int(line.split(b";")[0], 16)
        at += len(line) + 2
        if not found or at + size > len(body):
            raise ValueError("payload ends inside a chunk")
        if size == 0:
            return b"".join(parts)
        parts.append(body[at : at + size])
        at += size + 2


def digests(payload: bytes) -> set[str]:
    """The ways in which archives write the digest of a payload."""
    return {"sha256:" + hashlib.sha256(payload).hexdigest(), "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()}


def parse_record(data: bytes) -> tuple[dict[str, str], int | None, bytes]:
    """(WARC fields in lower case, length of the full payload, payload) of one record.

    Only responses have a payload. The length is null if a revisit does not
    state it. ValueError if the record lacks a required field, is not of its
    stated length or does not match its digest.
    """
    head, found, rest = data.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"WARC/"):
        raise ValueError("no WARC header")
    fields = header_fields(head)
    if missing := [name for name in REQUIRED if name not in fields]:
        raise ValueError(f"record lacks {missing}")
    length = int(fields["content-length"])
    if rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record is not of its stated length {length}")
    if fields["warc-type"] not in ("response", "revisit"):
        return fields, None, b""
    http, _, body = rest[:length].partition(b"\r\n\r\n")
    answer = header_fields(http)
    stated = int(answer["content-length"]) if answer.get("content-length", "").isdigit() else None
    if fields["warc-type"] == "revisit":
        if body:
            raise ValueError("a revisit holds a payload")
        return fields, stated, b""
    chunked = "chunked" in answer.get("transfer-encoding", "").lower()
    payload = unchunked(body) if chunked else body
    if "warc-truncated" not in fields:
        if stated is not None and not chunked and len(payload) != stated:
            raise ValueError(f"payload is not of its stated length {stated}")
        digest = fields.get("warc-payload-digest", "")
        if digest.startswith(("sha1:", "sha256:")) and digest not in digests(payload) | digests(body):
            raise ValueError("payload does not match its digest")
    return fields, len(payload), payload


def read_archives(archives: DataFrame, content_col: str = "content", id_type: str = "bigint", with_payload: bool = False) -> DataFrame:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to) of every response and revisit.

    `archives` has one archive per row: the table that `write_archives` wrote, or
    .warc.zst files read with the binaryFile source. Archives made elsewhere name
    their records by other identifiers: read those with `id_type` "string".
    Records of other types, such as requests, are checked and passed over;
    payloads sent in chunks are put together. `payload_digest` is the SHA-256 of
    a response's payload; a revisit has the digest it states. A damaged archive
    fails.
    """

    def name(uri: str | None) -> str | None:
        return uri.strip("<>").removeprefix("urn:page:") or None if uri else None

    def rows_of(archive: bytes) -> Iterator[tuple]:
        for fields, size, payload in map(parse_record, frames_of(archive)):
            kind = fields["warc-type"]
            if kind in ("response", "revisit"):
                digest = hashlib.sha256(payload).hexdigest() if kind == "response" else fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
                about = name(fields["warc-record-id"]), fields.get("warc-target-uri"), size, digest, kind, name(fields.get("warc-refers-to"))
                yield (*about, *[payload] * with_payload)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                found = rows_of(archive.as_py())
                while rows := list(islice(found, 1000)):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", *["payload"] * with_payload]
    types = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), *[pa.binary()] * with_payload]
    schema = "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string"
    read = archives.select(content_col).mapInArrow(unpack, schema + ", payload binary" * with_payload)
    return read.withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})


def archive_round_trip(spark: SparkSession, pages: DataFrame, path: str, id_col: str = "page_id") -> DataFrame:
    """Write the pages' archives to `path` and read every record back."""
    write_archives(pages, path, id_col)
    return read_archives(spark.read.parquet(path), id_type=column_type(pages, id_col))
