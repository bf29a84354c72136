"""Pages written as WARC bundles and read back; all pages are made up for the tests."""

from __future__ import annotations

import glob
import hashlib

import zstandard
from pyspark.sql import functions as F

from reelsense.llm.warc_archive import (Bundle, archived_pages, find_records, frame_places, parse_record, read_archives,
                                        warc_record, with_originals, write_archives)

LONG, SHORT = "<p>ä</p>" * 200, "<p>short</p>"
PAGES = [(1, "http://a.example/x y\r\nX: 1", LONG), (2, None, LONG), (3, "http://b.example", LONG + "!"), (4, "http://c.example", SHORT),
         (5, "http://c.example", SHORT), (6, "", None), (7, "http://d.example", ""), (None, "http://e.example", LONG)]


def test_equal_payloads_are_stored_once(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    rows = {r["page_id"]: r for r in archived_pages(spark, str(tmp_path)).collect()}
    assert len(rows) == len(PAGES)
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        assert (rows[page_id]["payload_bytes"], rows[page_id]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
    assert {i: r["refers_to"] for i, r in rows.items() if r["record_type"] == "revisit"} == {1: 2, None: 2}
    assert rows[1]["url"] == "http://a.example/x%20y%0D%0AX:%201" and rows[2]["url"] is None


def test_bundles_are_plain_zstandard_and_seekable(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", f"{i}" * 90_000) for i in range(12)],
                                  "page_id long, url string, html string").coalesce(1)
    write_archives(with_originals(pages, f"{tmp_path}/shared"), f"{tmp_path}/bundles", bundle_bytes=1)
    files = sorted(glob.glob(f"{tmp_path}/bundles/part-*"))
    assert len(files) > 2  # a bundle ends as soon as it has a frame
    found = 0
    for path in files:
        bundle = open(path, "rb").read()
        with zstandard.ZstdDecompressor().stream_reader(bundle, read_across_frames=True) as reader:
            plain = reader.read()
        at = 0
        while at < len(plain):
            record, at = parse_record(plain, at)
            assert find_records(bundle, record["record_id"]) == [record]
            found += 1
        assert find_records(bundle, "page:99") == []
    assert found == 12 == read_archives(spark, f"{tmp_path}/bundles").count()


def test_frames_hold_whole_records():
    bundle, digest = Bundle(), hashlib.sha1(b"x" * 200_000).hexdigest()
    for i in range(5):
        bundle.add(f"page:{i % 3}", warc_record(f"page:{i % 3}", None, b"x" * 200_000, digest, None))
    data = bundle.finish()
    assert len(frame_places(data)) == 6  # five frames and the index
    assert len(find_records(data, "page:0")) == 2


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).collect() == []
