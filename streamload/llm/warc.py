"""Web archives: writing pages as WARC records, reading them back, and an ordered capture index.

Every page becomes a record of a gzipped WARC file.  A payload that was
captured before is not stored again: its record only refers to the one that
has it.  The index of all captures is merged from the sorted runs that the
readers of the files produce, in the order of URL key and time.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamload.llm.frames import materialize
from streamload.sources.tables import read_table
from streamload.workspace import run_folder

# Ends a header, and also every record.
GAP = "\r\n\r\n"
# Payloads below this many bytes are stored each time; a reference would save little.
LEAST_SHARED = 1000
_ID = "urn:x-page:"


def _base32(hex_digest: Column) -> Column:
    """A SHA-1 digest in hexadecimal as base 32: five hexadecimal digits are four of base 32."""
    groups = [F.lpad(F.conv(F.substring(hex_digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", html: str = "html",
                  captured_at: Column | None = None) -> None:
    """Write a WARC record per row into gzipped files under ``folder``.

    The payload is the page in UTF-8, NULL as empty.  Of equal payloads of at
    least ``LEAST_SHARED`` bytes the one with the largest id is stored; the
    others are revisits that refer to it.  Rows with a NULL id are always
    stored.  ``captured_at`` defaults to the time of writing.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), payload.alias("payload"),
                        F.octet_length(payload).alias("size"), F.sha1(payload.cast("binary")).alias("digest"),
                        (F.current_timestamp() if captured_at is None else captured_at).alias("at"))
    shared = rows.where((F.col("size") >= LEAST_SHARED) & F.col("id").isNotNull()).select(
        "id", "digest", F.sha2(F.col("payload").cast("binary"), 256).alias("full"))
    stored = shared.groupBy("digest", "full").agg(F.max("id").alias("refers"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = shared.join(stored, ["digest", "full"]).where("id != refers").select("id", "refers").distinct()
    rows = rows.join(revisits, "id", "left")

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit(GAP))
    again = F.col("refers").isNotNull()
    block = F.when(again, http).otherwise(F.concat(http, "payload"))
    target = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A")
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit(f"\r\nWARC-Record-ID: <{_ID}"), F.coalesce(F.col("id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: "), F.date_format(F.to_utc_timestamp("at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), target, F.lit("\r\nWARC-Payload-Digest: sha1:"), _base32(F.col("digest")),
        F.when(again, F.concat(F.lit(f"\r\nWARC-Refers-To: <{_ID}"), "refers", F.lit(
            ">\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block), F.lit(GAP))
    rows.select(F.concat(header, block)).write.option("compression", "gzip").option("lineSep", GAP).text(folder)


def url_key(url: str) -> str:
    """Sort key that keeps a site together: host labels from the last to the first, then the rest."""
    rest = url.partition("://")[2]
    cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    return ",".join(reversed(rest[:cut].lower().split("."))) + ")" + rest[cut:].partition("#")[0]


_CAPTURE = pa.schema([("key", pa.string()), ("at", pa.string()), ("id", pa.string()), ("url", pa.string()), ("type", pa.string()),
                      ("payload_bytes", pa.int64()), ("digest", pa.string()), ("refers", pa.string()), ("file", pa.string()),
                      ("offset", pa.int64()), ("payload", pa.binary())])


def _capture(header: bytes, block: bytes, file: str, offset: int, payloads: bool) -> dict:
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    http, _, payload = block.partition(GAP.encode())
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    kind = fields["WARC-Type"]
    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"{file}: the payload at {offset} does not match its digest")
    name = lambda field: fields.get(field, "").strip("<>").removeprefix(_ID) or None
    return {"key": url_key(fields["WARC-Target-URI"]), "at": fields["WARC-Date"], "id": name("WARC-Record-ID"),
            "url": fields["WARC-Target-URI"], "type": kind, "payload_bytes": int(http.rpartition(b": ")[2]), "digest": digest,
            "refers": name("WARC-Refers-To"), "file": file, "offset": offset,
            "payload": payload if payloads and kind == "response" else None}


def _records(payloads: bool):
    """Parse the records of whole files, given as what stands between gaps, in order."""
    gap = GAP.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, held, at, body, need = None, bytearray(), 0, 0, 0
        for batch in batches:
            out = []
            for part, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name != file:
                    file, held, at, body, need = name, bytearray(), 0, 0, 0
                held += part + gap
                while len(held) > need:
                    if held == gap:  # the file is over: its last payload ends in a line end, which came as a part of its own
                        break
                    if not body:  # a header is complete
                        body = held.index(gap) + 4
                        need = body + int(held[:body - 4].rpartition(b"Content-Length: ")[2]) + 3
                    else:
                        out.append(_capture(bytes(held[:body - 4]), bytes(held[body:need - 3]), file, at, payloads))
                        at += need + 1
                        del held[:need + 1]
                        body = need = 0
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=_CAPTURE)
    return run


def read_archive(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """One row per record of the gzipped WARC files under ``folder``; a damaged payload raises an error."""
    lines = spark.read.option("lineSep", GAP).text(folder).select(F.col("value").cast("binary"), "_metadata.file_name")
    return lines.mapInArrow(_records(payloads), "key string, at string, id string, url string, type string, payload_bytes bigint, "
                            "digest string, refers string, file string, offset bigint, payload binary")


def merge_runs(runs: list[list]) -> Iterator[tuple[int, int]]:
    """Merge sorted lists with a loser tree: (list, index) of each element in order, ties from the earlier list.

    Inner nodes keep the loser of the match played there, so the next winner
    takes one comparison per level.
    """
    k = len(runs)
    at, losers = [0] * k, [-1] * k

    def beats(a: int, b: int) -> bool:
        if at[a] == len(runs[a]) or at[b] == len(runs[b]):
            return at[a] < len(runs[a])
        x, y = runs[a][at[a]], runs[b][at[b]]
        return x < y or x == y and a < b

    def play(run: int) -> int:
        node = (run + k) // 2
        while node:
            if losers[node] < 0:  # still waiting for an opponent
                losers[node] = run
                return -1
            if beats(losers[node], run):
                losers[node], run = run, losers[node]
            node //= 2
        return run
    winner = -1
    for run in range(k):
        winner = max(winner, play(run))
    while k and at[winner] < len(runs[winner]):
        yield winner, at[winner]
        at[winner] += 1
        winner = play(winner)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The captures of one range of keys in order, merged from the runs they come from."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    runs: dict[int, list] = {}
    for i, row in enumerate(zip(*(table.column(c).to_pylist() for c in ("run", "key", "at", "file", "offset")))):
        runs.setdefault(row[0], []).append((*row[1:], i))
    lists = [sorted(runs[r]) for r in sorted(runs)]  # in order already, unless a fetch was repeated
    order = pa.array([lists[run][i][-1] for run, i in merge_runs(lists)])
    yield from table.take(order).drop_columns(["run"]).combine_chunks().to_batches()


def capture_index(records: DataFrame) -> DataFrame:
    """All captures in the order of URL key, time, file and offset; ``position`` grows in that order.

    Each task that reads archives sorts its captures into a run.  Ranges of
    the order, cut so that even one much-captured URL may span several, then
    receive their part of every run and merge the parts.
    """
    order = ["key", "at", "file", "offset"]
    runs = materialize(records.drop("payload").withColumn("run", F.spark_partition_id()).sortWithinPartitions(*order))
    schema = runs.drop("run").schema
    return runs.repartitionByRange(*order).mapInArrow(_merged, schema).withColumn("position", F.monotonically_increasing_id())


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all crawled pages and list what the archives hold, in the order of their capture index."""
    archive = run_folder(spark, "warc")
    pages = read_table(spark, folder, "pages")
    write_archive(pages, archive)
    kind = pages.schema["page_id"].dataType
    return capture_index(read_archive(spark, archive)).select(
        F.col("id").cast(kind).alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("refers").cast(kind).alias("refers_to"), "position", F.col("key").alias("url_key"),
        "file", "offset")
