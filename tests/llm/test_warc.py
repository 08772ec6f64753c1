import base64
import hashlib

import zstandard
from pyarrow import fs

from pricelens.llm.warc import archived_pages, read_archive, seek_table, write_archive


def expected(pages):
    """Result rows by a plain pass over (page_id, html)."""
    last = {}
    for i, html in pages:
        last[html or ""] = max(i, last.get(html or "", i))
    out = []
    for i, html in pages:
        payload, to = (html or "").encode(), last[html or ""]
        out.append((i, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "response" if to == i else "revisit", None if to == i else to))
    return sorted(out, key=str)


def test_corpus(spark, sf_dir):
    pages = [(r["page_id"], r["html"]) for r in spark.read.parquet(f"{sf_dir}/pages.parquet").collect()]
    assert sorted((tuple(r) for r in archived_pages(spark, sf_dir).collect()), key=str) == expected(pages)


def test_odd_pages(spark, tmp_path):
    # Made-up pages: line breaks that look like record ends, repeats, nulls, a long one.
    pages = [(1, None), (2, ""), (3, "a\r\n\r\nWARC/1.1\r\n"), (4, "a\r\n\r\nWARC/1.1\r\n"), (5, "é" * 700_000), (6, "x"), (4, "a\r\n\r\nWARC/1.1\r\n")]
    rows = [(i, None if i == 6 else f"http://x/{i}\r\nWARC-Type: y", html, "z") for i, html in pages]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, bundle string").coalesce(1)
    index = write_archive(table, f"file://{tmp_path}/a")
    found = read_archive(index).collect()
    assert sorted(((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in found), key=str) == expected(pages)
    assert {r["page_id"]: r["payload"].decode() for r in found if r["record_type"] == "response"} == {2: "", 4: pages[2][1], 5: pages[4][1], 6: "x"}
    one = read_archive(index.filter("page_id = 6")).collect()
    assert [(r["url"], r["payload"]) for r in one] == [(None, b"x")]
    assert [r["record_type"] for r in read_archive(write_archive(table.filter("page_id < 3"), f"file://{tmp_path}/b", min_bytes=1)).collect()] == ["response"] * 2
    assert read_archive(write_archive(table.limit(0), f"file://{tmp_path}/c")).collect() == []


def test_bundles_are_plain_zstandard_with_a_seek_table(spark, tmp_path):
    table = spark.createDataFrame([(i, "http://x", f"{i}" * 400_000) for i in range(6)], "page_id long, url string, html string").coalesce(1)
    index = write_archive(table, f"file://{tmp_path}/a").collect()
    (bundle,) = {r["bundle"] for r in index}
    assert seek_table(bundle) == sorted({(r["frame_start"], r["frame_bytes"]) for r in index})
    assert len(seek_table(bundle)) > 1
    system, path = fs.FileSystem.from_uri(bundle)
    with system.open_input_stream(path, compression=None) as f:
        whole = zstandard.ZstdDecompressor().stream_reader(f.read(), read_across_frames=True).read()
    assert whole.count(b"WARC/1.1\r\n") == 6
