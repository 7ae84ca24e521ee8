"""WARC archives of crawled pages, and an ordered index of their captures.

Pages are written as WARC 1.1 records; a payload that occurs again becomes a
revisit of its first record. Every archive is sorted, so its index is a
sorted run. Runs are cut into ranges of (URL key, time, page), and each range
merges its pieces of all runs with a loser tree into capture histories that
are in order over the whole result.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skysieve.llm.tables import kept
from skysieve.session import new_run_dir, shuffle_partitions

_CRLF = "\r\n"
_END = 2 * _CRLF  # also ends every record
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

CAPTURES = ("url_key string, captured string, page_id bigint, payload_bytes bigint, payload_digest string, "
            "record_type string, refers_to bigint, archive string, offset bigint, length bigint")


def payload_digest(payload: Column) -> Column:
    """Base-32 SHA-1 of a string's UTF-8 bytes."""
    digits = F.sha1(payload)  # five hex digits are four of base 32
    groups = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def url_key(url: Column) -> Column:
    """A URL in sortable form: host parts reversed, then path and query, without scheme or fragment."""
    url = F.lower(F.regexp_replace(F.coalesce(url, F.lit("")), r"#.*|\s", ""))
    host = F.regexp_extract(url, r"^(?:[a-z][a-z0-9+.-]*://)?(?:www\d*\.)?([^/:?]*)", 1)
    rest = F.regexp_extract(url, r"^(?:[a-z][a-z0-9+.-]*://)?[^/?]*(.*)$", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _headed(first: str, fields: dict[str, Column]) -> Column:
    """A header block; fields that are null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(_CRLF)) for name, value in fields.items()]
    return F.concat(F.lit(first + _CRLF), *[F.coalesce(x, F.lit("")) for x in lines], F.lit(_CRLF))


def write_archives(pages: DataFrame, path: str, captured: str, least_bytes: int = 0) -> None:
    """Write a WARC record per row of ``pages`` (page_id, url, html) to a new folder.

    Of equal payloads with ``least_bytes`` bytes or more, the record with the
    smallest page_id is the response and the others revisit it. A null html is an
    empty payload, a null url an empty one; rows without page_id are left out, and
    rows that repeat a page_id are written each. ``captured`` is the time of the
    crawl, as in 2026-03-01T00:00:00Z.
    """
    html = F.coalesce("html", F.lit(""))
    read = pages.filter("page_id is not null").select(
        "page_id", "url", html.alias("html"), payload_digest(html).alias("digest"), F.octet_length(html).alias("bytes"))
    # Only what repeats is joined back, so that the pages themselves mostly stay where they are.
    marks = kept(read.select("page_id", "digest", "bytes").filter(F.col("bytes") >= least_bytes), "payloads")
    first = marks.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
    revisits = kept(marks.join(first.filter("first < last"), "digest").filter("page_id > first")
                    .select("page_id", "digest", "first").distinct(), "revisits")
    again = F.col("first").isNotNull()
    http = _headed("HTTP/1.1 200 OK", {"Content-Type": F.lit("text/html; charset=utf-8"),
                                      "Content-Length": F.col("bytes").cast("string")})
    block = F.concat(http, F.when(again, "").otherwise(F.col("html")))
    header = _headed("WARC/1.1", {
        "WARC-Type": F.when(again, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id")),
        "WARC-Date": F.lit(captured),
        "WARC-Target-URI": F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "WARC-Refers-To": F.when(again, _record_id(F.col("first"))),
        "WARC-Profile": F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "URL-Key": url_key(F.col("url")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length("block").cast("string")})
    (read.join(revisits, ["page_id", "digest"], "left").withColumn("block", block)
     .sortWithinPartitions(url_key(F.col("url")), "page_id")
     .select(F.concat(header, "block").alias("value"))
     .write.option("lineSep", _END).text(path))


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split(_CRLF)[1:])


def _page(record_id: str | None) -> int | None:
    return int(record_id[len("<urn:page:"):-1]) if record_id else None


def _records(archive: str, data: bytes) -> Iterator[tuple]:
    """A row of :data:`CAPTURES` per record; a payload that doesn't fit its digest is an error."""
    at, end = 0, _END.encode()
    while at < len(data):
        body = data.index(end, at) + len(end)
        head = _fields(data[at:body - len(end)])
        close = body + int(head["Content-Length"])
        payload = data.index(end, body) + len(end)
        http = _fields(data[body:payload - len(end)])
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        if head["WARC-Type"] == "response":
            found = base64.b32encode(hashlib.sha1(data[payload:close]).digest()).decode()
            if found != digest or close - payload != int(http["Content-Length"]):
                raise ValueError(f"{archive}: the record at byte {at} is damaged")
        yield (head["URL-Key"], head["WARC-Date"], _page(head["WARC-Record-ID"]), int(http["Content-Length"]),
               digest, head["WARC-Type"], _page(head.get("WARC-Refers-To")), archive, at, close - at)
        at = close + len(end)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The captures in a folder of archives, each archive's in its own order."""
    names = [f.split()[0] for f in CAPTURES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(*batch.columns, strict=True):
                rows = list(_records(name.as_py().rpartition("/")[2], data.as_py()))
                if rows:
                    yield pa.RecordBatch.from_pydict({
                        n: pa.array(column, pa.string() if isinstance(rows[0][i], str) else pa.int64())
                        for i, (n, column) in enumerate(zip(names, zip(*rows, strict=True), strict=True))})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("path", "content").mapInArrow(run, CAPTURES)


def merged_order(runs: Sequence[Sequence]) -> Iterator[int]:
    """Merge sorted runs: yields, in order of their keys, the run that the next key comes from.

    A loser tree: every inner node remembers the run that lost there, so the next
    winner takes one comparison for each level.
    """
    k = len(runs)
    at = [0] * k
    losers = [-1] * k

    def before(a: int, b: int) -> bool:
        if at[a] == len(runs[a]) or at[b] == len(runs[b]):
            return at[a] < len(runs[a])
        return (runs[a][at[a]], a) < (runs[b][at[b]], b)

    def play(run: int) -> int:
        """Send a run up from its leaf; returns the winner, or -1 where a rival is still missing."""
        node = (run + k) // 2
        while node:
            rival = losers[node]
            if rival < 0:
                losers[node] = run
                return -1
            if before(rival, run):
                losers[node], run = run, rival
            node //= 2
        return run

    winner = -1
    for run in range(k):
        winner = max(winner, play(run))
    while winner >= 0 and at[winner] < len(runs[winner]):
        yield winner
        at[winner] += 1
        winner = play(winner)


def capture_histories(index: DataFrame) -> DataFrame:
    """All captures by URL key, time and page: the merged runs of every archive."""
    key = ["url_key", "captured", "page_id"]
    ranged = (index.repartitionByRange(shuffle_partitions(index.sparkSession), *key)
              .sortWithinPartitions("archive", "offset"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not sum(map(len, held)):
            return
        rows = pa.Table.from_batches(held).combine_chunks()
        keys = list(zip(*(rows[c].to_pylist() for c in key), strict=True))
        archive = rows["archive"].combine_chunks().dictionary_encode().indices.to_numpy()
        starts = np.flatnonzero(np.r_[True, archive[1:] != archive[:-1]])
        runs = [keys[a:b] for a, b in zip(starts, [*starts[1:], len(keys)], strict=True)]
        came_from = np.fromiter(merged_order(runs), np.int64, len(keys))
        place = np.argsort(came_from, kind="stable")  # where each run's captures go, run by run
        order = np.empty(len(keys), np.int64)
        order[place] = np.arange(len(keys))
        yield from rows.take(pa.array(order)).to_batches()

    return ranged.mapInArrow(run, index.schema)


def page_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the ``pages`` table, read the archives back and order their captures.

    The table has no capture times, so all records carry one.
    """
    path = new_run_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet"), path, "2026-03-01T00:00:00Z")
    return capture_histories(read_index(spark, path))
