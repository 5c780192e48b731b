import base64
import hashlib

import pytest
import zstandard

from playlog.llm.warc import LEAST_REVISIT, archive_round_trip, frames_of, parse_record, read_archives, write_archives


def pages(spark, rows):
    return spark.createDataFrame([(i, u, h, "x") for i, u, h in rows], "page_id long, url string, html string, digest string").repartition(3)


def made():
    """Invented pages: repeated, short, empty and odd payloads."""
    body = "<html><body>" + "some page text " * 20 + "</body></html>"
    rows = [(i, f"http://h{i}.example/a b", f"{body}{i % 7}") for i in range(40)]
    return rows + [
        (40, None, None), (41, "", ""), (42, "u", "x" * (LEAST_REVISIT - 1)), (43, "u", "x" * (LEAST_REVISIT - 1)), (44, "u", "x" * LEAST_REVISIT),
        (45, "u", "x" * LEAST_REVISIT), (46, "u\r\nInjected: 1", "a\r\n\r\nb\0é🙂" * 50), (47, "u", "long " * 400_000), (48, "u", None),
    ]


def test_archives_give_back_every_page(spark, tmp_path):
    rows = made()
    first = {}
    for i, _, html in rows:
        first.setdefault(html or "", i)
    want = []
    for i, _, html in rows:
        data = (html or "").encode()
        of = first[html or ""] if len(data) >= LEAST_REVISIT and first[html or ""] != i else None
        want.append((i, len(data), hashlib.sha256(data).hexdigest(), "response" if of is None else "revisit", of))
    found = archive_round_trip(spark, pages(spark, rows), str(tmp_path / "w")).drop("url").collect()
    assert sorted(map(tuple, found)) == sorted(want)

    texts = {i: (html or "").encode() for i, _, html in rows}
    for r in read_archives(spark.read.parquet(str(tmp_path / "w")), with_payload=True).collect():
        assert r["payload"] == (texts[r["page_id"]] if r["record_type"] == "response" else b"")


def test_pages_without_ids_and_empty_tables(spark, tmp_path):
    rows = [(None, "u", "p" * 200), (3, "u", "p" * 200), (3, "u", "p" * 200), (None, "v", None)]
    found = archive_round_trip(spark, pages(spark, rows), str(tmp_path / "a")).collect()
    assert sorted((r["page_id"] or 0, r["payload_bytes"]) for r in found) == [(0, 0), (0, 200), (3, 200), (3, 200)]
    assert archive_round_trip(spark, pages(spark, []), str(tmp_path / "b")).count() == 0


def test_damaged_archives_fail(spark, tmp_path):
    write_archives(pages(spark, made()[:5]), str(tmp_path / "w"))
    archive = spark.read.parquet(str(tmp_path / "w")).first()["content"]
    records = list(frames_of(archive))
    with pytest.raises(ValueError, match="ends inside"):
        list(frames_of(archive[:-3]))
    for damaged in (records[0][:-5], records[0].replace(b"some page", b"other page", 1), records[0].replace(b"some", b"none", 1)):
        with pytest.raises(ValueError):
            parse_record(damaged)


def test_archives_made_elsewhere_give_every_page(spark):
    """Made-up records as crawlers write them: with other types between the pages and bodies sent in chunks."""

    def made(kind, block, *more):
        head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{kind}-{len(block)}>", "WARC-Date: 2024-01-01T00:00:00Z", *more]
        return "\r\n".join([*head, f"Content-Length: {len(block)}"]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    plain, chunked = b"HTTP/1.1 200 OK\r\n\r\nno length", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n5\r\nhello\r\n7;x=y\r\n chunks\r\n0\r\n\r\n"
    digest = "sha1:" + base64.b32encode(hashlib.sha1(b"hello chunks").digest()).decode()
    records = [
        made("warcinfo", b"software: made up"), made("request", b"GET / HTTP/1.1\r\n\r\n"), made("response", plain, "WARC-Target-URI: http://a.example/"),
        made("response", chunked, f"WARC-Payload-Digest: {digest}"), made("metadata", b""), made("revisit", b"", f"WARC-Payload-Digest: {digest}"),
    ]
    archive = b"".join(map(zstandard.ZstdCompressor().compress, records))
    found = read_archives(spark.createDataFrame([(bytearray(archive),)], "content binary"), id_type="string", with_payload=True).collect()
    assert [(r["record_type"], r["payload_bytes"], bytes(r["payload"])) for r in found] == [
        ("response", 9, b"no length"), ("response", 12, b"hello chunks"), ("revisit", None, b""),
    ]
    assert found[0]["url"] == "http://a.example/" and found[1]["payload_digest"] == hashlib.sha256(b"hello chunks").hexdigest()
    for damaged in (records[3].replace(b"hello", b"jello"), records[2].replace(b"WARC-Date", b"X-Date"), records[3].replace(b"7;x", b"f;x")):
        with pytest.raises(ValueError):
            parse_record(damaged)
