"""Archives are read back exactly, and their merged index is in order."""

from __future__ import annotations

import base64
import hashlib
import random

from skysieve.llm.warc import (capture_histories, merged_order, page_captures, read_index,
                               write_archives)


def direct(pages: list) -> dict:
    found, first = {}, {}
    for page_id, html in sorted(pages):
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        start = first.setdefault(data, page_id)
        found[page_id] = (len(data), digest, "response" if start == page_id else "revisit",
                          None if start == page_id else start)
    return found


def test_merge_equals_sorting():
    rng = random.Random(2)
    for k in range(12):
        runs = [sorted(rng.randrange(9) for _ in range(rng.randrange(6))) for _ in range(k)]
        at, out = [0] * k, []
        for run in merged_order(runs):
            out.append(runs[run][at[run]])
            at[run] += 1
        assert out == sorted(x for run in runs for x in run)


def test_odd_pages(spark, tmp_path):
    html = [None, "", "a\r\n\r\nWARC/1.1\r\n", "a\r\n\r\nWARC/1.1\r\n", "é\x00\n", "é\x00\n", "\r\n\r\n", "x" * 300_000, " "]
    urls = [None, "http://B.example.com/x y", "https://www.a.example.com:80/p?q=1#f", "no url", "HTTP://a.example.com"]
    rows = [(50 - i, urls[i % 5], h, "kept out") for i, h in enumerate(html)] + [(None, "u", "h", "")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string").repartition(3)
    write_archives(pages, str(tmp_path / "a"), "2026-01-01T00:00:00Z")
    found = capture_histories(read_index(spark, str(tmp_path / "a"))).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == direct(
        [(r[0], r[2]) for r in rows[:-1]])
    keys = [(r.url_key, r.captured, r.page_id) for r in found]
    assert keys == sorted(keys) and ("com,example,a)/p?q=1", "2026-01-01T00:00:00Z", 48) in keys
    write_archives(pages.limit(0), str(tmp_path / "b"), "2026-01-01T00:00:00Z")
    assert capture_histories(read_index(spark, str(tmp_path / "b"))).count() == 0


def test_table(spark, odd):
    pages = [(r.page_id, r.html) for r in spark.read.parquet(f"{odd}/pages.parquet").collect()]
    found = page_captures(spark, odd).collect()
    assert len(found) == len(pages)
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == direct(pages)
